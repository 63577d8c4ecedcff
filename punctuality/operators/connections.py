"""Count connections missed due to delays without enumerating every pair of flights.

At a hub, the number of (arrival, onward flight) pairs grows quadratically with traffic. Indexing an airline's
departures from an airport by scheduled time turns each arrival's connections into an index range, which decomposes
into a few aligned blocks with power-of-two sizes. Within each block, a running total ordered by actual time gives the
number of flights that had already departed. Only the two ends of a range, which are shorter than the smallest block,
are compared flight by flight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import has, is_kind
from punctuality.functions.times import DAY, MINUTE, floor_timestamp, shift_timestamp
from punctuality.operators.flights import get_latest_events
from punctuality.operators.ordered import OrderedGroups
from punctuality.schemas import ARRIVAL, DEPARTURE
from punctuality.workspace import materialize

SHORTEST_CHANGE = 30 * MINUTE
LONGEST_CHANGE = 180 * MINUTE

_PLACE = ["airline", "airport"]
_ARRIVAL = ["airport", "day", "event_id"]

# Each block level sorts the departures again, which costs more than comparing an arrival with a block of this size.
_LOWEST_LEVEL = 7
_SMALLEST_BLOCK = 1 << _LOWEST_LEVEL


def count_missed_connections(events: DataFrame) -> DataFrame:
    """Count connections, ``missed`` connections and stranded arrivals per airport and scheduled arrival day.

    A connection is a departure on the same airline scheduled 30 to 180 minutes after an arrival. It is missed if it
    departed less than 30 minutes after the inbound flight landed. A stranded arrival missed all of its connections.
    """
    schedule = materialize(
        _to_index_ranges(_build_schedule_timeline(events)), "schedule"
    )
    departures = schedule.filter(has("number")).select(
        *_PLACE, "event_id", "time", "number"
    )
    arrivals = schedule.filter(F.col("offered") > 0).drop("number")

    missed = _count_missed_in_partial_blocks(arrivals, departures).unionByName(
        _count_missed_in_full_blocks(arrivals, departures)
    )
    counts = arrivals.select(*_ARRIVAL, "offered").unionByName(
        missed, allowMissingColumns=True
    )
    per_arrival = counts.groupBy(*_ARRIVAL).agg(
        F.sum("offered").alias("offered"), F.zeroifnull(F.sum("lost")).alias("lost")
    )
    return per_arrival.groupBy(F.col("airport").alias("dest_airport"), "day").agg(
        F.count("*").alias("connecting_arrivals"),
        F.sum("offered").alias("connections"),
        F.sum("lost").alias("missed"),
        F.count_if(F.col("lost") == F.col("offered")).alias("stranded_arrivals"),
    )


def _build_schedule_timeline(events: DataFrame) -> DataFrame:
    """Build a timeline of departures and connection window bounds, with a running count of scheduled departures.

    ``time`` is the actual departure time or, for an arrival, the earliest time its passengers could depart.
    """
    is_departure = is_kind(DEPARTURE)
    fields = {
        "destination": F.when(~is_departure, F.col("dest_airport")),
        "due": F.when(~is_departure, F.col("scheduled_arrival_time")),
        "time": F.when(is_departure, F.col("departure_time")).otherwise(
            F.col("arrival_time")
        ),
    }
    bounds = F.array(
        shift_timestamp("due", SHORTEST_CHANGE),
        shift_timestamp("due", LONGEST_CHANGE, micros=1),
    )
    movements = get_latest_events(
        events.withColumns(fields), [DEPARTURE, ARRIVAL], list(fields)
    ).select(
        "airline",
        F.when(is_departure, F.col("start_airport"))
        .otherwise(F.col("destination"))
        .alias("airport"),
        "event_id",
        F.explode(
            F.when(is_departure, F.array("scheduled_departure_time")).otherwise(bounds)
        ).alias("scheduled"),
        F.when(is_departure, F.col("time"))
        .otherwise(shift_timestamp("time", SHORTEST_CHANGE))
        .alias("time"),
        is_departure.cast("int").alias("departs"),
        floor_timestamp("due", DAY).alias("day"),
    )
    timeline = movements.filter(has("airport", "scheduled", "time"))
    ordered_groups = OrderedGroups.of(
        timeline, _PLACE, ["scheduled", "departs", "event_id"]
    )
    return ordered_groups.with_running_total("ahead", F.col("departs")).rows.select(
        *timeline.columns, "ahead"
    )


def _to_index_ranges(timeline: DataFrame) -> DataFrame:
    """Assign each departure an index (``number``) and each arrival with connections an index range ``[low, high)``."""
    departure_index = F.when(F.col("departs") == 1, F.col("ahead") - 1).alias("number")
    # Groups have at most two rows, so partial aggregation is not worth a hash table on top of the running total's sort.
    return (
        timeline.repartition("event_id", "time")
        .groupBy(*_PLACE, "event_id", "day", "time", departure_index)
        .agg(F.min("ahead").alias("low"), F.max("ahead").alias("high"))
        .withColumn("offered", F.col("high") - F.col("low"))
        .filter(has("number") | (F.col("offered") > 0))
    )


def _count_missed_in_partial_blocks(
    arrivals: DataFrame, departures: DataFrame
) -> DataFrame:
    """Count missed connections (``lost``) in partially covered minimum-size blocks, at most two per arrival."""
    low = F.col("low")
    high = F.col("high")
    index = F.col("number")
    outer_blocks = F.array_distinct(
        F.array(F.shiftright(low, _LOWEST_LEVEL), F.shiftright(high - 1, _LOWEST_LEVEL))
    )
    start = F.col("block") * _SMALLEST_BLOCK
    partial_blocks = arrivals.withColumn("block", F.explode(outer_blocks)).filter(
        (start < low) | (high < start + _SMALLEST_BLOCK)
    )
    block = F.shiftright(index, _LOWEST_LEVEL).alias("block")
    outbound = departures.select(*_PLACE, block, index, F.col("time").alias("left_at"))
    is_missed = (low <= index) & (index < high) & (F.col("left_at") < F.col("time"))
    return (
        partial_blocks.join(outbound, [*_PLACE, "block"])
        .filter(is_missed)
        .select(*_ARRIVAL, F.lit(1).alias("lost"))
    )


def _count_missed_in_full_blocks(
    arrivals: DataFrame, departures: DataFrame
) -> DataFrame:
    """Count missed connections (``lost``) in each full block of an arrival's range. Unused blocks are not sorted."""
    long_ranges = arrivals.filter(F.col("offered") >= _SMALLEST_BLOCK)
    max_range_size = long_ranges.agg(F.max("offered")).first()[0]
    # The ranges are read several times below. If there are none, limit(0) lets Spark prune those scans.
    ranges = (
        materialize(long_ranges, "long-ranges")
        if max_range_size
        else long_ranges.limit(0)
    )
    levels = range(_LOWEST_LEVEL, (max_range_size or _SMALLEST_BLOCK).bit_length())
    key_cols = [*_PLACE, "size", "block"]

    covering_blocks = F.array_compact(
        F.array(*(block for level in levels for block in _boundary_blocks(level)))
    )
    inbound = ranges.select(
        *_PLACE,
        "event_id",
        "day",
        "time",
        F.lit(0).alias("departs"),
        F.inline(covering_blocks)
    )
    departure_blocks = F.array(
        *(_block_key(level, F.shiftright("number", level)) for level in levels)
    )
    outbound = departures.select(
        *_PLACE,
        "event_id",
        "time",
        F.lit(1).alias("departs"),
        F.inline(departure_blocks)
    )
    timeline = outbound.join(
        inbound.select(*key_cols).distinct(), key_cols, "semi"
    ).unionByName(inbound, allowMissingColumns=True)
    ordered_blocks = OrderedGroups.of(
        timeline, key_cols, ["time", "departs", "event_id"]
    )

    running_totals = ordered_blocks.with_running_total("lost", F.col("departs")).rows
    return running_totals.filter(F.col("departs") == 0).select(*_ARRIVAL, "lost")


def _boundary_blocks(level: int) -> tuple[Column, Column]:
    """Return the blocks at this level that lie within ``[low, high)`` but whose parents do not, or nulls."""
    first = F.shiftright(F.col("low") + (1 << level) - 1, level)
    end = F.shiftright("high", level)
    return (
        F.when((first < end) & (first % 2 == 1), _block_key(level, first)),
        F.when((first < end) & (end % 2 == 1), _block_key(level, end - 1)),
    )


def _block_key(level: int, block_index: Column) -> Column:
    return F.struct(
        F.lit(1 << level).cast("bigint").alias("size"), block_index.alias("block")
    )
