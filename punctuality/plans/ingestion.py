"""Ingestion queries: file publishing, message decoding, validation and deduplication."""

from pyspark.sql import DataFrame, SparkSession

from punctuality.jobs.publish import publish_files
from punctuality.operators import decoding
from punctuality.plans import shared_sql as sql
from punctuality.plans.replay import ReplayContext
from punctuality.sources.airport_file import preview_airports, read_airport_file
from punctuality.sources.archive import Archive
from punctuality.sources.topics import FolderTopic
from punctuality.streaming import ingestion


def publish_flight_files(
    spark: SparkSession, data_dir: str, header_length: int = 1
) -> DataFrame:
    """Bulk-load the flight files into a topic and return the published ``(key, value)`` messages."""
    replay = ReplayContext(spark, data_dir)
    topic = FolderTopic(replay.path("topic"))
    publish_files(replay.restore_flight_files(header_length), topic)
    return topic.published(spark)


PUBLISH_FLIGHT_FILES_SQL = f"""
    WITH points AS (
        SELECT payload, [unicode(c)::BIGINT FOR c IN regexp_extract_all(payload, '(?s).')] AS points
        FROM {sql.FILE_LINES}),
    units AS (
        SELECT payload, flatten([if(p < 65536, [p], [55296 + (p - 65536) // 1024, 56320 + (p & 1023)]) FOR p IN points])
               AS units
        FROM points),
    hashed AS (
        SELECT payload, list_reduce([0] || units, lambda h, unit: (31 * h + unit) & 4294967295) AS unsigned FROM units)
    SELECT if(unsigned < 2147483648, unsigned, unsigned - 4294967296)::VARCHAR AS key, payload AS value FROM hashed
"""


def load_airport_file(
    spark: SparkSession, data_dir: str, header: bool = False
) -> DataFrame:
    """Read the airport CSV file into typed rows, including malformed ones, and print a ten-row preview."""
    airports = read_airport_file(
        spark, ReplayContext(spark, data_dir).restore_airport_file(), header
    )
    preview_airports(airports)
    return airports


LOAD_AIRPORT_FILE_SQL = f"SELECT * FROM {sql.LIVE_AIRPORTS}"


def decode_csv_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message of the CSV topic into a typed event with 20 fields."""
    events = decoding.decode_csv_events(
        Archive(spark, data_dir).table("flight_messages")
    )
    return events.select("msg_offset", *decoding.CSV_EVENT_SCHEMA)


DECODE_CSV_EVENTS_SQL = f"SELECT * EXCLUDE (msg_time, payload, fields, {sql.CAUSE_FIELDS}) FROM {sql.csv_events()}"


def event_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each departure and arrival in the CSV topic with the date from its event-time string."""
    return decoding.label_event_days(Archive(spark, data_dir).table("flight_messages"))


EVENT_DAY_LABELS_SQL = """
    SELECT msg_offset, fields[25] AS info_type,
           CASE WHEN strftime(try_strptime(fields[24], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = fields[24]
                THEN left(fields[24], 10) END AS day_label
    FROM (SELECT msg_offset, string_split(payload, ',') AS fields FROM flight_messages)
    WHERE fields[25] IN ('A', 'D')
"""


def stream_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON flight topic and decode each message into a typed event with 25 fields."""
    replay = ReplayContext(spark, data_dir)
    events = ingestion.json_event_table(spark, replay.path("events"))
    replay.run(
        ingestion.start_json_events, replay.stream("flight_json_messages"), events
    )
    return events.read()


STREAM_JSON_EVENTS_SQL = f"SELECT * EXCLUDE (msg_time) FROM {sql.JSON_EVENTS}"


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the CSV topic into valid and invalid messages, and return the invalid ones with their ``reason``."""
    replay = ReplayContext(spark, data_dir)
    outputs = ingestion.quarantine_table(spark, replay.path("messages"))
    replay.run(ingestion.start_quarantine, replay.stream("flight_messages"), outputs)
    return ingestion.read_output(outputs, ingestion.QUARANTINED).select(
        "msg_offset", "reason", "payload"
    )


QUARANTINE_BAD_MESSAGES_SQL = f"""
    SELECT msg_offset,
           CASE WHEN coalesce(payload, '') = '' THEN 'empty'
                WHEN len(fields) < 25 THEN 'short_line'
                WHEN order_column IS NULL THEN 'bad_event_time'
                WHEN info_type NOT IN ('A', 'D', 'C') THEN 'unknown_kind'
                WHEN info_type = 'D' AND {sql.DEPARTURE_DELAY} IS NULL
                  OR info_type = 'A' AND {sql.ARRIVAL_DELAY} IS NULL THEN 'missing_times' END AS reason,
           payload
    FROM {sql.csv_events()} WHERE reason IS NOT NULL
"""


def unify_event_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the timestamped events of the CSV and JSON topics into a date-partitioned table with a common schema."""
    replay = ReplayContext(spark, data_dir)
    outputs = ingestion.unified_table(spark, replay.path("unified"))
    feeds = replay.stream("flight_messages"), replay.stream("flight_json_messages")
    replay.run(ingestion.start_unified_feed, *feeds, outputs)
    return ingestion.read_output(outputs, ingestion.EVENTS).select(
        *ingestion.UNIFIED_EVENT_SCHEMA
    )


UNIFY_EVENT_FEEDS_SQL = f"""
    SELECT feed, msg_offset, order_column::DATE AS event_date, {sql.EVENT_FIELDS}
    FROM (
        SELECT 'csv' AS feed, * REPLACE (
            flight_number::VARCHAR AS flight_number,
            MAP {{'1': true, 'true': true, '0': false, 'false': false}}[lower(diverted)] AS diverted,
            MAP {{'1': true, 'true': true, '0': false, 'false': false}}[lower(cancelled)] AS cancelled)
        FROM {sql.csv_events()}
        UNION ALL BY NAME
        SELECT 'json' AS feed, * FROM {sql.JSON_EVENTS})
    WHERE order_column IS NOT NULL
"""


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the CSV topic by payload, keeping the offset and timestamp of one message per payload."""
    replay = ReplayContext(spark, data_dir)
    deduplicated = ingestion.message_table(spark, replay.path("passed"))
    replay.run(
        ingestion.start_replay_filter,
        replay.stream_in_batches("flight_messages"),
        deduplicated,
    )
    return deduplicated.read().select("payload", "msg_offset", "msg_time")
