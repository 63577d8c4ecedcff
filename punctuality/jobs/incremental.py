"""Incremental loads that merge new events into tables without reprocessing earlier events.

Loads are idempotent by load name and rewrite only the affected date partitions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.operators.daily_stats import daily_state_stats, measure_sums
from punctuality.operators.flights import (
    FLIGHT_STATE_SCHEMA,
    combine_flight_states,
    build_flight_states,
)
from punctuality.operators.sketches import (
    AIRCRAFT_SKETCH_SCHEMA,
    build_aircraft_sketches,
    merge_sketches,
)
from punctuality.schemas import DAILY_STATS_SCHEMA, FLIGHT_KEY, STATS_KEY
from punctuality.sinks.tables import KeyedTable


def daily_stats_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily statistics table, partitioned by day. ``restated`` flags all rows of a day with multiple loads."""
    return KeyedTable(
        spark,
        path,
        {**DAILY_STATS_SCHEMA, "restated": "boolean"},
        STATS_KEY,
        F.to_date("day"),
    )


def upsert_daily_stats(
    table: KeyedTable, events: DataFrame, airports: DataFrame, load_name: str
) -> bool:
    """Add statistics for new events, however late, to the stored totals. Returns False for an already applied load."""
    return table.merge(
        daily_state_stats(events, airports).withColumn("restated", F.lit(False)),
        load_name,
        _merge_stats,
    )


def flight_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the flight state table, partitioned by scheduled departure date.

    Use ``build_flight_records`` to convert the states to records.
    """
    return KeyedTable(
        spark,
        path,
        FLIGHT_STATE_SCHEMA,
        FLIGHT_KEY,
        F.to_date("scheduled_departure_time"),
    )


def upsert_flights(table: KeyedTable, events: DataFrame, load_name: str) -> bool:
    """Merge new events into the flight table; load order does not matter. Returns False for an already applied load."""
    return table.merge(build_flight_states(events), load_name, combine_flight_states)


def aircraft_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of arriving-aircraft sketches per state and day, partitioned by month."""
    return KeyedTable(
        spark, path, AIRCRAFT_SKETCH_SCHEMA, STATS_KEY, F.trunc("day", "month")
    )


def upsert_aircraft_summaries(
    table: KeyedTable, events: DataFrame, airports: DataFrame, load_name: str
) -> bool:
    """Merge sketches of new events into the stored sketches. Returns False for an already applied load."""
    return table.merge(
        build_aircraft_sketches(events, airports), load_name, _merge_summaries
    )


def _merge_stats(stored: DataFrame, new: DataFrame) -> DataFrame:
    combined_df = stored.withColumn("restated", F.lit(True)).unionByName(new)
    totals_df = combined_df.groupBy(*STATS_KEY).agg(
        *measure_sums(), F.bool_or("restated").alias("restated")
    )
    return totals_df.withColumn(
        "restated", F.bool_or("restated").over(Window.partitionBy("day"))
    )


def _merge_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    return merge_sketches(stored.unionByName(new), *STATS_KEY)
