"""Aggregate events into flights. Events can be resent or corrected, so only the latest per flight and kind is used."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from punctuality.functions.events import (
    LATE_THRESHOLD_SECONDS,
    ON_TIME_THRESHOLD_SECONDS,
    arrival_delay,
    has,
    is_kind,
)
from punctuality.functions.times import diff_seconds
from punctuality.schemas import (
    ARRIVAL,
    CANCELLATION,
    DEPARTURE,
    EVENT_SCHEMA,
    FLIGHT_KEY,
    Schema,
)

FieldsByKind = Mapping[str, Sequence[str]]

CANCELLATION_REASON_CODES = ("A", "B", "C", "D")

# The fields and status that each event kind contributes to a flight record, highest precedence first.
_RECORD_FIELDS: FieldsByKind = {
    ARRIVAL: ("dest_airport", "tail_number", "arrival_time"),
    DEPARTURE: ("dest_airport", "tail_number", "departure_time"),
    CANCELLATION: ("dest_airport", "tail_number", "cancelation_time"),
}
_STATUS_BY_KIND = {ARRIVAL: "arrived", DEPARTURE: "departed", CANCELLATION: "cancelled"}

FLIGHT_STATE_SCHEMA: Schema = {
    **{column: EVENT_SCHEMA[column] for column in FLIGHT_KEY},
    **{f"{_STATUS_BY_KIND[kind]}_event_id": "bigint" for kind in _RECORD_FIELDS},
    **{
        f"{_STATUS_BY_KIND[kind]}_{column}": EVENT_SCHEMA[column]
        for kind, columns in _RECORD_FIELDS.items()
        for column in columns
    },
}


def get_latest_events(
    events: DataFrame, kind: str | Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the flight key, ``event_id`` and ``columns`` of each flight's latest event of the given kind.

    Multiple kinds are processed in a single pass and yield one row per flight and kind, identified by ``info_type``.
    """
    kinds, extra_keys = ([kind], []) if isinstance(kind, str) else (kind, ["info_type"])
    latest = (F.max_by(column, "event_id").alias(column) for column in columns)
    return _group_by_flight(events.filter(is_kind(*kinds)), *extra_keys).agg(
        F.max("event_id").alias("event_id"), *latest
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the latest event per flight and kind. Events with an incomplete key are all retained."""
    key_cols = [*reversed(FLIGHT_KEY), "info_type"]
    fallback_key = F.when(~has(*key_cols), F.col("event_id"))
    latest = (
        F.max_by(column, "event_id").alias(column)
        for column in events.columns
        if column not in key_cols
    )
    return events.groupBy(*key_cols, fallback_key).agg(*latest).select(*events.columns)


def pivot_latest_events(events: DataFrame, fields_by_kind: FieldsByKind) -> DataFrame:
    """Pivot the ID and given fields of the latest event of each kind into one row per flight, using a single shuffle.

    Columns are prefixed with the kind's status, e.g. ``arrived_event_id``, and are null if the event is missing.
    """
    pivot_cols = (
        F.when(is_kind(kind), F.col(column)).alias(f"{_STATUS_BY_KIND[kind]}_{column}")
        for kind, columns in fields_by_kind.items()
        for column in ("event_id", *columns)
    )
    return _keep_latest_per_flight(
        events.filter(is_kind(*fields_by_kind)).select(*FLIGHT_KEY, *pivot_cols),
        fields_by_kind,
    )


def build_flight_states(events: DataFrame) -> DataFrame:
    """Build the state needed to update each flight's record incrementally, matching ``FLIGHT_STATE_SCHEMA``."""
    return pivot_latest_events(events, _RECORD_FIELDS)


def combine_flight_states(some: DataFrame, others: DataFrame) -> DataFrame:
    """Merge two sets of flight states. The merge is order-independent and idempotent."""
    return _keep_latest_per_flight(some.unionByName(others), _RECORD_FIELDS)


def build_flight_records(states: DataFrame) -> DataFrame:
    """Build one record per flight, resolving status and details by precedence: arrived, departed, then cancelled."""

    def select_by_precedence(values: Sequence[Column]) -> Column:
        arrived, departed, cancelled = values
        return (
            F.when(has("arrived_event_id"), arrived)
            .when(has("departed_event_id"), departed)
            .otherwise(cancelled)
        )

    def get_status_columns(column: str) -> list[Column]:
        return [F.col(f"{status}_{column}") for status in _STATUS_BY_KIND.values()]

    return states.select(
        *FLIGHT_KEY,
        select_by_precedence(
            [F.lit(status) for status in _STATUS_BY_KIND.values()]
        ).alias("status"),
        select_by_precedence(get_status_columns("dest_airport")).alias("dest_airport"),
        select_by_precedence(get_status_columns("tail_number")).alias("tail_number"),
        F.col("departed_departure_time").alias("departure_time"),
        F.col("arrived_arrival_time").alias("arrival_time"),
        F.col("cancelled_cancelation_time").alias("cancelation_time"),
        F.greatest(*get_status_columns("event_id")).alias("last_event_id"),
    )


def build_airline_scorecard(events: DataFrame) -> DataFrame:
    """Summarize flights, cancellations, diversions, on-time rate (under 15 minutes late) and mean delay per airline."""
    with_delay = events.withColumn("delay", arrival_delay())
    flights = pivot_latest_events(
        with_delay, {ARRIVAL: ("diverted", "delay"), DEPARTURE: (), CANCELLATION: ()}
    )
    return flights.groupBy("airline").agg(
        F.count("*").alias("flights"),
        F.count("cancelled_event_id").alias("cancelled_flights"),
        F.count_if("arrived_diverted").alias("diverted_flights"),
        F.count("arrived_delay").alias("timed_flights"),
        F.avg((F.col("arrived_delay") < ON_TIME_THRESHOLD_SECONDS).cast("int")).alias(
            "on_time_share"
        ),
        F.avg("arrived_delay").alias("mean_delay"),
    )


def find_chronically_late_flights(events: DataFrame, min_flights: int) -> DataFrame:
    """Find the months in which a daily flight was cancelled or arrived over 30 minutes late more than half the time."""
    with_delay = events.withColumn("delay", arrival_delay())
    flights = pivot_latest_events(
        with_delay, {ARRIVAL: ("delay",), DEPARTURE: (), CANCELLATION: ()}
    )
    month = F.trunc("scheduled_departure_time", "month").alias("month_start")
    monthly_counts = flights.groupBy(
        "airline", "flight_number", "start_airport", month
    ).agg(
        F.count("*").alias("flights"),
        F.count_if(F.col("arrived_delay") > LATE_THRESHOLD_SECONDS).alias(
            "late_flights"
        ),
        F.count_if(has("cancelled_event_id") & ~has("arrived_event_id")).alias(
            "cancelled_flights"
        ),
    )
    disrupted_count = F.col("late_flights") + F.col("cancelled_flights")
    return monthly_counts.filter(
        (F.col("flights") >= min_flights) & (2 * disrupted_count > F.col("flights"))
    )


def summarize_cancellations(events: DataFrame) -> DataFrame:
    """Summarize cancellations and notice periods per airline and reason.

    Free-text reasons map to ``other`` and missing reasons to ``unknown``.
    """
    raw_reason = F.col("cancellation_reason")
    reason = (
        F.when(raw_reason.isin(*CANCELLATION_REASON_CODES), raw_reason)
        .when(raw_reason != "", "other")
        .otherwise("unknown")
    )
    notice_seconds = diff_seconds("scheduled_departure_time", "cancelation_time")
    enriched = events.withColumns({"reason": reason, "notice": notice_seconds})
    cancellations = get_latest_events(enriched, CANCELLATION, ["reason", "notice"])
    return cancellations.groupBy("airline", "reason").agg(
        F.count("*").alias("cancellations"),
        F.avg("notice").alias("mean_notice_seconds"),
        F.count_if(F.col("notice") < 0).alias("cancelled_after_schedule"),
    )


def _keep_latest_per_flight(df: DataFrame, fields_by_kind: FieldsByKind) -> DataFrame:
    latest = (
        F.max_by(
            f"{_STATUS_BY_KIND[kind]}_{column}", f"{_STATUS_BY_KIND[kind]}_event_id"
        ).alias(f"{_STATUS_BY_KIND[kind]}_{column}")
        for kind, columns in fields_by_kind.items()
        for column in ("event_id", *columns)
    )
    return _group_by_flight(df).agg(*latest)


def _group_by_flight(df: DataFrame, *extra_keys: str) -> GroupedData:
    """Group by the flight key and ``extra_keys``, dropping rows with an incomplete flight key.

    The timestamp comes first because string aggregates sort their input and the timestamp resolves most comparisons.
    """
    return df.filter(has(*FLIGHT_KEY)).groupBy(*reversed(FLIGHT_KEY), *extra_keys)
