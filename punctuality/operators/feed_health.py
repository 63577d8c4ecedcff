"""Data quality metrics for the feed: latency, completeness, parse failures and resent events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import has, is_kind
from punctuality.functions.parsing import parse_as, split_lines
from punctuality.functions.times import DAY, HOUR, floor_timestamp, diff_seconds
from punctuality.operators.decoding import (
    FULL_CSV_EVENT_SCHEMA,
    decode_csv_events,
    split_fields,
)
from punctuality.operators.flights import pivot_latest_events
from punctuality.operators.percentiles import compute_exact_percentiles
from punctuality.schemas import ARRIVAL, CANCELLATION, DEPARTURE, EVENT_TIME, FLIGHT_KEY

# The timestamp column reported by each event kind.
_REPORTED_TIME_COLUMNS = {
    DEPARTURE: "departure_time",
    ARRIVAL: "arrival_time",
    CANCELLATION: "cancelation_time",
}


def compute_hourly_latency(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of ingestion latency, in seconds, per hour of receipt."""
    lags = events.select(
        floor_timestamp("received_at", HOUR).alias("hour_start"),
        diff_seconds("received_at", EVENT_TIME).alias("lag"),
    )
    percentiles = {"p50_lag": 50, "p90_lag": 90, "p99_lag": 99, "max_lag": 100}
    return compute_exact_percentiles(
        lags, ["hour_start"], "lag", percentiles
    ).withColumnRenamed("size", "events")


def check_completeness(events: DataFrame) -> DataFrame:
    """Count flights with an arrival event but no departure event, or vice versa, per airline and scheduled day.

    A flight that departed and was then cancelled counts as complete.
    """
    flights = pivot_latest_events(events, dict.fromkeys(_REPORTED_TIME_COLUMNS, ()))
    departed = has("departed_event_id")
    arrived = has("arrived_event_id")
    cancelled = has("cancelled_event_id")
    return flights.groupBy(
        "airline", floor_timestamp("scheduled_departure_time", DAY).alias("day")
    ).agg(
        F.count("*").alias("flights"),
        F.count_if(arrived & ~departed).alias("missing_departures"),
        F.count_if(departed & ~arrived & ~cancelled).alias("missing_arrivals"),
    )


def find_corrections(events: DataFrame) -> DataFrame:
    """Find resent events per flight and kind, with the change in reported time from the first version to the last."""
    reported_time = F.coalesce(
        *(
            F.when(is_kind(kind), F.col(column))
            for kind, column in _REPORTED_TIME_COLUMNS.items()
        )
    )
    versions = events.filter(
        is_kind(*_REPORTED_TIME_COLUMNS) & has(*FLIGHT_KEY)
    ).groupBy(*FLIGHT_KEY, "info_type")
    return versions.agg(
        F.count("*").alias("copies"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
        diff_seconds(
            F.max_by(reported_time, "event_id"), F.min_by(reported_time, "event_id")
        ).alias("shift_seconds"),
    ).filter(F.col("copies") > 1)


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count the missing, empty, unparseable and parseable values of each CSV field.

    Decoding silently converts the first three to null, so use this profile to detect format changes.
    """
    position = F.col("position")
    cells = split_fields(messages, "fields").select(
        "fields",
        F.posexplode(F.lit(list(FULL_CSV_EVENT_SCHEMA.values()))).alias(
            "position", "kind"
        ),
    )
    raw_value = F.get("fields", position)
    dtypes = sorted(set(FULL_CSV_EVENT_SCHEMA.values()))
    is_parseable = F.coalesce(
        *(
            F.when(F.col("kind") == dtype, parse_as(raw_value, dtype).isNotNull())
            for dtype in dtypes
        )
    )
    quality_flags = cells.select(
        position, (raw_value == "").alias("is_empty"), is_parseable.alias("is_read")
    )
    counts = quality_flags.groupBy(position).agg(
        F.count_if(~has("is_empty")).alias("absent_count"),
        F.count_if("is_empty").alias("empty_count"),
        F.count_if(~F.col("is_empty") & ~F.col("is_read")).alias("unreadable_count"),
        F.count_if(~F.col("is_empty") & F.col("is_read")).alias("readable_count"),
    )
    return counts.select(
        F.get(F.lit(list(FULL_CSV_EVENT_SCHEMA)), position).alias("field"), "*"
    )


def audit_files(files: DataFrame, header_length: int) -> DataFrame:
    """Report the message counts and event-time range that publishing each ``(file_path, file_text)`` would produce.

    ``lost_events`` counts lines dropped as headers despite having an event time. Files in subdirectories are marked
    ``skipped``; their contents are neither published nor counted.
    """
    is_skipped = F.col("file_path").contains("/")
    line_array = F.when(~is_skipped, split_lines("file_text"))
    lines = files.select(
        "file_path", F.posexplode_outer(line_array).alias("position", "payload")
    )
    is_published = F.col("position") >= header_length
    published_event_time = F.when(is_published, F.col(EVENT_TIME))
    per_file = decode_csv_events(lines, {EVENT_TIME: "timestamp"}).groupBy(
        "file_path", is_skipped.alias("skipped")
    )
    return per_file.agg(
        F.count_if(is_published).alias("messages"),
        F.count(published_event_time).alias("timed_events"),
        F.count_if(~is_published & has(EVENT_TIME)).alias("lost_events"),
        F.min(published_event_time).alias("first_event_time"),
        F.max(published_event_time).alias("last_event_time"),
    )
