"""Data quality checks for malformed messages, late events, invalid airport codes and distance mismatches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import has, is_kind
from punctuality.functions.geography import great_circle_miles
from punctuality.functions.times import DAY, floor_timestamp, diff_seconds
from punctuality.operators.alerts import ALERT_STEP
from punctuality.operators.decoding import decode_csv_events
from punctuality.operators.endpoints import with_lookup_column
from punctuality.operators.ordered import OrderedGroups
from punctuality.schemas import (
    ARRIVAL,
    CANCELLATION,
    DEPARTURE,
    EVENT_SCHEMA,
    EVENT_TIME,
    ROUTE_KEY,
)

# A reported distance may differ from the great-circle distance by the sum of these absolute and relative tolerances.
DISTANCE_TOLERANCE_MILES = 1
DISTANCE_TOLERANCE_RATIO = 0.1


def with_quarantine_reason(messages: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check that a CSV message fails, or null if it is valid."""
    lacks_departure_times = is_kind(DEPARTURE) & ~has(
        "departure_time", "scheduled_departure_time"
    )
    lacks_arrival_times = is_kind(ARRIVAL) & ~has(
        "arrival_time", "scheduled_arrival_time"
    )
    reason = (
        F.when(~has("payload") | (F.octet_length("payload") == 0), "empty")
        .when(F.col("field_count") < len(EVENT_SCHEMA), "short_line")
        .when(~has(EVENT_TIME), "bad_event_time")
        .when(~is_kind(ARRIVAL, DEPARTURE, CANCELLATION), "unknown_kind")
        .when(lacks_departure_times | lacks_arrival_times, "missing_times")
    )
    return decode_csv_events(messages).select(*messages.columns, reason.alias("reason"))


def find_late_events(
    events: DataFrame, alert_watermark_delay: int, stats_watermark_delay: int
) -> DataFrame:
    """Return events more than ``alert_watermark_delay`` seconds behind ``front_time``, the prior maximum event time.

    ``day_closed`` is true if the event's day ended at least ``stats_watermark_delay`` seconds before ``front_time``.
    """
    day_closed = (
        _seconds_past_period_end(DAY, "front_time") >= stats_watermark_delay
    ).alias("day_closed")
    late_events = _with_max_event_time(events).rows.filter(
        _event_time_lag() > alert_watermark_delay
    )
    return late_events.select(
        "event_id",
        EVENT_TIME,
        "front_time",
        _event_time_lag().alias("lag_seconds"),
        day_closed,
    )


def sweep_watermark_delays(events: DataFrame, delays: Sequence[int]) -> DataFrame:
    """For each watermark delay in seconds, count the late events and those that a stream could have dropped.

    ``lost_arrivals`` were received after the first of their two alert windows closed, ``lost_day_events`` after their
    daily window closed. Only arrivals advance the alert watermark. Counts are worst case: they assume the watermark
    is updated after every event.
    """
    delay = F.col("wait_seconds")
    exploded_delays = F.explode(F.lit(sorted(set(delays)))).alias("wait_seconds")
    arrival_event_time = F.when(is_kind(ARRIVAL), F.col(EVENT_TIME))
    ordered_events = _with_max_event_time(events, "info_type").with_earlier_max(
        "alert_front", arrival_event_time
    )
    late_events = ordered_events.rows.filter(_event_time_lag() > min(delays))
    late_counts = (
        late_events.select("*", exploded_delays)
        .groupBy(delay)
        .agg(
            F.count_if(_event_time_lag() > delay).alias("late_events"),
            F.count_if(
                is_kind(ARRIVAL)
                & (_seconds_past_period_end(ALERT_STEP, "alert_front") >= delay)
            ).alias("lost_arrivals"),
            F.count_if(_seconds_past_period_end(DAY, "front_time") >= delay).alias(
                "lost_day_events"
            ),
        )
    )
    return (
        events.sparkSession.range(1)
        .select(exploded_delays)
        .join(late_counts, "wait_seconds", "left")
        .fillna(0)
    )


def audit_airport_codes(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the airport codes in events flagged as ``unknown``, ``duplicate`` or ``no_state``, with event counts."""
    endpoints = events.select(
        F.posexplode(F.array(*ROUTE_KEY)).alias("end", "code")
    ).filter(has("code"))
    event_counts = endpoints.groupBy("code").agg(
        F.count_if(F.col("end") == 0).alias("origin_events"),
        F.count_if(F.col("end") == 1).alias("destination_events"),
    )
    airport_counts = airports.groupBy(F.col("iata").alias("code")).agg(
        F.count("*").alias("airport_rows"), F.count("state").alias("states")
    )
    row_count = F.zeroifnull("airport_rows")
    problem = (
        F.when(row_count == 0, "unknown")
        .when(row_count > 1, "duplicate")
        .when(F.col("states") == 0, "no_state")
    )
    audited_codes = event_counts.join(airport_counts, "code", "left").select(
        "code",
        problem.alias("problem"),
        row_count.alias("airport_rows"),
        "origin_events",
        "destination_events",
    )
    return audited_codes.filter(has("problem"))


def diff_airport_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the codes ``added`` or ``removed`` between snapshots, or whose ``states`` or ``labels`` changed.

    A code has changed if its row count differs for any state, or for any combination of name, city and state.
    ``event_count`` is the number of events with the code as origin or destination.
    """
    label_cols = ("iata", "state", "name", "city")
    snapshots = old_snapshot.select(*label_cols, F.lit(1), F.lit(0)).union(
        new_snapshot.select(*label_cols, F.lit(0), F.lit(1))
    )
    count_exprs = [F.sum(column).alias(column) for column in ("old_rows", "new_rows")]
    counts_differ = F.bool_or(F.col("old_rows") != F.col("new_rows"))
    by_label = (
        snapshots.toDF(*label_cols, "old_rows", "new_rows")
        .filter(has("iata"))
        .groupBy(*label_cols)
        .agg(*count_exprs)
    )
    by_state = by_label.groupBy("iata", "state").agg(
        counts_differ.alias("relabelled"), *count_exprs
    )
    by_code = by_state.groupBy("iata").agg(
        counts_differ.alias("moved"),
        F.bool_or("relabelled").alias("changed"),
        *count_exprs
    )
    change_type = F.when(F.col("old_rows") == 0, "added").when(
        F.col("new_rows") == 0, "removed"
    )
    change_type = change_type.when(F.col("moved"), "states").otherwise("labels")

    event_counts = (
        events.select(F.explode(F.array_distinct(F.array(*ROUTE_KEY))).alias("iata"))
        .groupBy("iata")
        .count()
    )
    changed_codes = (
        by_code.filter("changed")
        .withColumn("change", change_type)
        .join(event_counts, "iata", "left")
    )
    return changed_codes.select(
        "iata",
        "change",
        "old_rows",
        "new_rows",
        F.zeroifnull("count").alias("event_count"),
    )


def check_route_distances(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Per route with valid coordinates, compute the great-circle distance and count departures outside tolerance."""
    valid_airports = airports.filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    coordinates = valid_airports.groupBy("iata").agg(
        F.min(F.struct("latitude", "longitude"))
    )
    distance_counts = (
        events.filter(is_kind(DEPARTURE) & has("distance"))
        .groupBy(*ROUTE_KEY, "distance")
        .count()
    )
    distance_counts = with_lookup_column(
        distance_counts, F.col("start_airport"), coordinates, "start"
    )
    distance_counts = with_lookup_column(
        distance_counts, F.col("dest_airport"), coordinates, "end"
    )
    expected_miles = F.col("great_circle_miles")
    is_mismatch = (
        F.abs(F.col("distance") - expected_miles)
        > DISTANCE_TOLERANCE_MILES + DISTANCE_TOLERANCE_RATIO * expected_miles
    )
    return (
        distance_counts.filter(has("start", "end"))
        .withColumn(
            "great_circle_miles", great_circle_miles(F.col("start"), F.col("end"))
        )
        .groupBy(*ROUTE_KEY, "great_circle_miles")
        .agg(
            F.sum("count").alias("event_count"),
            F.sum(F.when(is_mismatch, F.col("count")).otherwise(0)).alias(
                "mismatch_count"
            ),
        )
    )


def _with_max_event_time(events: DataFrame, *columns: str) -> OrderedGroups:
    """Sort timestamped events in ingestion order and add the maximum event time seen before each."""
    timestamped_events = events.filter(has(EVENT_TIME)).select(
        "event_id", EVENT_TIME, *columns
    )
    return OrderedGroups.of(
        timestamped_events, keys=[], order=["event_id"]
    ).with_earlier_max("front_time", F.col(EVENT_TIME))


def _event_time_lag() -> Column:
    return diff_seconds("front_time", EVENT_TIME)


def _seconds_past_period_end(period_seconds: int, max_time_col: str) -> Column:
    """Return the seconds from the end of the event's tumbling window of ``period_seconds`` to ``max_time_col``."""
    return (
        diff_seconds(max_time_col, floor_timestamp(EVENT_TIME, period_seconds))
        - period_seconds
    )
