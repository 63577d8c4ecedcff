"""Key salting and time bucketing to mitigate skew in stream-stream joins.

A flight normally has one departure and one arrival, but a stuck producer or a placeholder key can turn any flight into
a hot key at any time. Streaming joins have no adaptive query execution and would compare all its events in one task,
so every flight's join key is extended with a time bucket (``period``) and salt columns (``*_lane``).

Every replicated event is a state row, and writing and evicting those rows dominates the cost of a join. Periods are
therefore relative to each flight's scheduled departure, so a typical flight's events do not cross a period boundary.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import has, is_kind
from punctuality.functions.times import HOUR, diff_seconds
from punctuality.schemas import ARRIVAL, DEPARTURE, EVENT_TIME, FLIGHT_KEY

# An arrival matches a departure of the same flight if it follows within this many seconds.
MAX_FLIGHT_DURATION = 12 * HOUR

# Salt buckets per side. N buckets split a flight's pairs in one period N^2 ways and multiply the state size by N.
DEFAULT_SALT_BUCKETS = 2
DEPARTURE_LANE = "departure_lane"
ARRIVAL_LANE = "arrival_lane"
SALTED_PERIOD_KEY = ("period", DEPARTURE_LANE, ARRIVAL_LANE)
SALTED_PERIOD_GROUP_KEY = ("stretch", DEPARTURE_LANE)
JOIN_KEY_COLUMN = "cell"

_PERIODS_PER_GROUP = 4
_JOIN_SIDES = {DEPARTURE: "departure", ARRIVAL: "arrival"}


def find_skewed_flights(
    events: DataFrame, more_than: int, events_per_lane: int = 10_000
) -> DataFrame:
    """Return flights whose event count exceeds ``more_than``, with a suggested salt bucket count for each side."""
    counts = [
        F.count_if(is_kind(event_type)).alias(side)
        for event_type, side in _JOIN_SIDES.items()
    ]
    buckets = [
        (F.floor(F.max(side) / events_per_lane) + 1).alias(f"{side}_lanes")
        for side in _JOIN_SIDES.values()
    ]
    return (
        events.filter(is_kind(*_JOIN_SIDES) & has(*FLIGHT_KEY, EVENT_TIME))
        .groupBy(*FLIGHT_KEY, _period_index(F.unix_seconds(EVENT_TIME)))
        .agg(*counts)
        .groupBy(*FLIGHT_KEY)
        .agg(*buckets, F.sum(F.col("departure") + F.col("arrival")).alias("events"))
        .filter(F.col("events") > more_than)
    )


def salt_events(
    events: DataFrame,
    num_buckets: int,
    *hashed_cols: str,
    sides: Sequence[str] = (DEPARTURE_LANE, ARRIVAL_LANE),
) -> DataFrame:
    """Add the salt columns in ``sides``, hashing ``event_id`` for ``hashed_cols`` and exploding the rest.

    Each exploded column replicates the event across all ``num_buckets`` salt values.
    """
    if num_buckets < 1:
        raise ValueError(f"there has to be at least one lane, got {num_buckets}")
    for col in sides:
        salt = F.pmod(F.xxhash64(F.lit(col), "event_id"), F.lit(num_buckets)).cast(
            "int"
        )
        events = events.withColumn(
            col,
            salt if col in hashed_cols else F.explode(F.lit(list(range(num_buckets)))),
        )
    return events


def with_join_key(
    events: DataFrame, key_cols: Sequence[str], *columns: str
) -> DataFrame:
    """Select a composite join key, the event time and ``columns``.

    The join key concatenates the flight key and the numeric ``key_cols``, all of which must be non-null.

    A join stores its key three times per state row and sorts the state by key bytes. A single string is smaller than
    separate columns, and prefixing it with the scheduled departure gives locality to events received together. A raw
    timestamp is stored little-endian and would lose that locality.
    """
    string_cols = ["airline", "flight_number", "start_airport"]
    # Length prefixes prevent key collisions when a value contains the separator.
    join_key = F.concat_ws(
        " ",
        F.unix_micros("scheduled_departure_time"),
        *key_cols,
        *map(F.octet_length, string_cols[:-1]),
        *string_cols,
    )
    return events.select(join_key.alias(JOIN_KEY_COLUMN), EVENT_TIME, *columns)


def with_event_period(events: DataFrame) -> DataFrame:
    """Add the ``period`` in which each event occurred. Period 0 starts at the flight's scheduled departure."""
    return events.withColumn("period", _flight_period())


def with_departure_join_period(departures: DataFrame) -> DataFrame:
    """Add the single ``period`` on which each departure is joined to its arrivals."""
    return with_event_period(departures).withColumn(
        "period", _departure_join_period(F.col("period"))
    )


def explode_departure_periods(arrivals: DataFrame) -> DataFrame:
    """Replicate each arrival to the join periods of its candidate departures: one for period 0, otherwise two."""
    periods = [_departure_join_period(_flight_period() - offset) for offset in (1, 0)]
    return arrivals.withColumn("period", F.explode(F.array_distinct(F.array(*periods))))


def explode_period_groups(events: DataFrame, looking_back: int = 0) -> DataFrame:
    """Replicate each event to its period group (``stretch``) and, if different, that of ``looking_back`` periods ago.

    A group spans several periods, which suits the sparse output of ``select_boundary_arrivals``. Group 0 is centered
    on the scheduled departure, so a typical arrival needs no replication.
    """
    shifted_period = _flight_period() + _PERIODS_PER_GROUP // 2
    period_groups = [
        F.floor((shifted_period - offset) / _PERIODS_PER_GROUP)
        for offset in (0, looking_back)
    ]
    return events.withColumn(
        "stretch", F.explode(F.array_distinct(F.array(*period_groups)))
    )


def select_boundary_arrivals(arrivals: DataFrame) -> DataFrame:
    """Reduce arrivals to the key and time of the earliest and latest per flight and period. A few others may remain.

    A departure with any matching arrival also matches the latest in its own period or the earliest in the next, so
    these two are sufficient. A streaming aggregation would not emit them until the period closed. Instead, each Arrow
    batch is partially aggregated, once on read and again after repartitioning by flight and period.
    """
    group_cols = [*FLIGHT_KEY, "period"]

    # This function is nested so it is pickled by value and executors do not need this package installed.
    def select_min_max(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            bounds = table.group_by(group_cols).aggregate(
                [(EVENT_TIME, "min"), (EVENT_TIME, "max")]
            )
            bound_tables = (
                bounds.select([*group_cols, f"{EVENT_TIME}_{agg}"])
                for agg in ("min", "max")
            )
            combined = pa.concat_tables(
                bound.rename_columns(table.column_names) for bound in bound_tables
            )
            yield from combined.group_by(table.column_names).aggregate([]).cast(
                table.schema
            ).to_batches()

    df = with_event_period(arrivals).select(*group_cols, EVENT_TIME)
    return (
        df.mapInArrow(select_min_max, df.schema)
        .repartition(*group_cols)
        .mapInArrow(select_min_max, df.schema)
    )


def _period_index(seconds: Column) -> Column:
    return F.floor(seconds / MAX_FLIGHT_DURATION)


def _flight_period() -> Column:
    return _period_index(diff_seconds(EVENT_TIME, "scheduled_departure_time"))


def _departure_join_period(period: Column) -> Column:
    """Map early departures in period -1 to period 0, so that period 0 arrivals need no lookback."""
    return F.when(period == -1, 0).otherwise(period)
