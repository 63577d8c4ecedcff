"""Join events to the airport table by airport code. All functions support streaming DataFrames.

The table may contain duplicate rows and codes. No join hints are used: Spark broadcasts the airport side when it is
smaller than ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_endpoint_airports(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Join each event to the airport rows for its origin or destination. Unmatched events yield one null-padded row.

    Equivalent to a left join on ``start_airport = iata OR dest_airport = iata``, which Spark would run as a nested
    loop join. Exploding each event into its lookup codes allows two hash joins instead.
    """
    airport_codes = airports.select(F.col("iata").alias("_other_end")).distinct()
    flagged = events.join(
        airport_codes, _dest_unless_origin() == F.col("_other_end"), "left"
    )
    has_dest_match = F.col("_other_end").isNotNull()
    join_keys = F.when(
        has_dest_match, F.array("start_airport", "_other_end")
    ).otherwise(F.array("start_airport"))
    pairs = flagged.withColumn("_code", F.explode(join_keys)).join(
        airports, F.col("_code") == F.col("iata"), "left"
    )
    return pairs.filter(F.col("iata").isNotNull() | ~has_dest_match).drop(
        "_other_end", "_code"
    )


def with_pair_count(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``pairs``, the number of rows ``join_endpoint_airports`` would produce per event, without generating them."""
    code_counts = airports.groupBy("iata").count()
    with_counts = with_lookup_column(
        with_lookup_column(events, F.col("start_airport"), code_counts, "_at_start"),
        _dest_unless_origin(),
        code_counts,
        "_at_end",
    )
    match_count = F.zeroifnull("_at_start") + F.zeroifnull("_at_end")
    return with_counts.withColumn("pairs", F.greatest(match_count, F.lit(1))).drop(
        "_at_start", "_at_end"
    )


def with_state(
    df: DataFrame, airports: DataFrame, code_col: str, output_col: str = "state"
) -> DataFrame:
    """Add the state for each airport code, taking the minimum if there are several to avoid join fan-out."""
    return with_lookup_column(
        df, F.col(code_col), airports.groupBy("iata").agg(F.min("state")), output_col
    )


def with_lookup_column(
    df: DataFrame, join_key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Add a column from ``lookup``, a (code, value) table with one row per code. Unmatched codes get null."""
    return df.join(
        lookup.toDF("_listed", output_col), join_key == F.col("_listed"), "left"
    ).drop("_listed")


def _dest_unless_origin() -> Column:
    """Return the destination, or null if it equals the origin, so an airport row matches an event at most once."""
    return F.nullif("dest_airport", "start_airport")
