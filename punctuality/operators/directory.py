"""Current, historical and point-in-time views of the airport topic.

The functions take decoded airport messages. Messages for each code are ordered by ``msg_time``, then ``msg_offset``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import has, is_kind
from punctuality.operators.ordered import OrderedGroups
from punctuality.schemas import AIRPORT_SCHEMA, DEPARTURE, EVENT_TIME, Schema
from punctuality.workspace import materialize

DIRECTORY_ENTRY: Schema = {
    **AIRPORT_SCHEMA,
    "msg_time": "timestamp",
    "msg_offset": "bigint",
}
DESCRIPTION = ("name", "city", "state")

_MESSAGE_ORDER = ("msg_time", "msg_offset")


def get_latest_airports(records: DataFrame) -> DataFrame:
    """Return the latest record for each airport code. Null fields are not filled from older records."""
    latest = F.max_by(F.struct(*DIRECTORY_ENTRY), F.struct(*_MESSAGE_ORDER)).alias(
        "latest"
    )
    return records.filter(has("iata")).groupBy("iata").agg(latest).select("latest.*")


def with_origin(events: DataFrame, directory: DataFrame) -> DataFrame:
    """Enrich each event with its origin airport's fields, or nulls if the airport is not in the directory."""
    return events.join(
        directory.select(*AIRPORT_SCHEMA),
        F.col("start_airport") == F.col("iata"),
        "left",
    )


def build_airport_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each airport's name, city and state, with version numbers and validity periods."""
    attributes = F.struct(*DESCRIPTION)
    messages = records.filter(has("iata")).select("iata", *_MESSAGE_ORDER, *DESCRIPTION)
    versioned_messages = (
        OrderedGroups.of(messages, ["iata"], _MESSAGE_ORDER)
        .with_previous("before", attributes)
        .with_running_total(
            "version", (~attributes.eqNullSafe(F.col("before"))).cast("int")
        )
        .rows
    )
    agg_exprs = (
        F.min("msg_time").alias("valid_from"),
        F.count("*").alias("message_count"),
    )
    versions = materialize(
        versioned_messages.groupBy("iata", "version", *DESCRIPTION).agg(*agg_exprs),
        "versions",
    )
    end_times = versions.select(
        "iata",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["iata", "version"], "left").select(
        "iata", "version", *DESCRIPTION, "valid_from", "valid_to", "message_count"
    )


def departures_with_origin_as_of(events: DataFrame, records: DataFrame) -> DataFrame:
    """As-of join each departure to its origin's latest record at or before the event time, with no lookback limit.

    Departures and records are unioned into one timeline per airport code and the latest record is forward-filled, so
    no departure is compared with more than one record.
    """
    departures = events.filter(is_kind(DEPARTURE)).select(
        "event_id", "start_airport", EVENT_TIME
    )
    updates = records.filter(has("iata")).select(
        F.col("iata").alias("start_airport"),
        F.col("msg_time").alias(EVENT_TIME),
        F.struct(F.col("msg_offset").alias("airport_offset"), *DESCRIPTION).alias(
            "update"
        ),
    )
    timeline = departures.unionByName(updates, allowMissingColumns=True)
    # Airport records have a null event ID and nulls sort first, so they precede departures with the same timestamp.
    ordered_groups = OrderedGroups.of(
        timeline, ["start_airport"], [EVENT_TIME, "event_id", "update.airport_offset"]
    )
    forward_filled = ordered_groups.with_previous("record", F.col("update")).rows
    return forward_filled.filter(has("event_id")).select(
        "event_id", "start_airport", EVENT_TIME, "record.*"
    )
