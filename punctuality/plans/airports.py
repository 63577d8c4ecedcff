"""Queries on the airport topic: latest records, version history and flight enrichment."""

from pyspark.sql import DataFrame, SparkSession

from punctuality.operators import decoding, directory
from punctuality.plans import shared_sql as sql
from punctuality.plans.replay import ReplayContext
from punctuality.schemas import AIRPORT_SCHEMA, EVENT_TIME
from punctuality.sources.archive import Archive
from punctuality.streaming.directory import (
    directory_table,
    enriched_event_table,
    start_directory,
    start_origin_lookup,
)


def decode_json_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each airport topic message into a typed record of 14 fields. Malformed messages yield nulls."""
    records = decoding.decode_json_airports(
        Archive(spark, data_dir).table("airport_messages")
    )
    return records.select("msg_offset", *AIRPORT_SCHEMA)


DECODE_JSON_AIRPORTS_SQL = f"SELECT * EXCLUDE (msg_time) FROM {sql.AIRPORT_RECORDS}"


def stream_airport_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the airport stream and return its output table, which holds the latest record per airport code."""
    replay = ReplayContext(spark, data_dir)
    airports = directory_table(spark, replay.path("directory"))
    replay.run(start_directory, replay.stream("airport_messages"), airports)
    return airports.read().select(*AIRPORT_SCHEMA)


STREAM_AIRPORT_DIRECTORY_SQL = f"""
    SELECT {sql.AIRPORT_FIELDS} FROM {sql.AIRPORT_RECORDS} WHERE iata IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY msg_time DESC, msg_offset DESC) = 1
"""


def stream_origin_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each JSON flight message with the latest record for its origin airport."""
    replay = ReplayContext(spark, data_dir)
    airports = directory_table(spark, replay.path("directory"))
    enriched_events = enriched_event_table(spark, replay.path("enriched"))
    replay.run(start_directory, replay.stream("airport_messages"), airports)
    replay.run(
        start_origin_lookup,
        replay.stream("flight_json_messages"),
        airports,
        enriched_events,
    )
    event_cols = (
        "msg_offset",
        "airline",
        "flight_number",
        "start_airport",
        EVENT_TIME,
        "info_type",
    )
    return enriched_events.read().select(*event_cols, "iata", *directory.DESCRIPTION)


STREAM_ORIGIN_LOOKUP_SQL = f"""
    SELECT msg_offset, airline, flight_number, start_airport, order_column, info_type, iata, name, city, state
    FROM {sql.JSON_EVENTS} LEFT JOIN ({STREAM_AIRPORT_DIRECTORY_SQL}) ON iata = start_airport
"""


def airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each airport's name, city and state, with validity periods."""
    return directory.build_airport_history(
        decoding.decode_json_airports(
            Archive(spark, data_dir).table("airport_messages")
        )
    )


AIRPORT_HISTORY_SQL = f"""
    WITH marked AS (
        SELECT *, [name, city, state] IS DISTINCT FROM
                  lag([name, city, state]) OVER (PARTITION BY iata ORDER BY msg_time, msg_offset) AS starts
        FROM {sql.AIRPORT_RECORDS} WHERE iata IS NOT NULL),
    numbered AS (
        SELECT *, (count_if(starts) OVER (PARTITION BY iata ORDER BY msg_time, msg_offset))::BIGINT AS version
        FROM marked)
    SELECT iata, version, name, city, state, min(msg_time) AS valid_from,
           lead(min(msg_time)) OVER (PARTITION BY iata ORDER BY version) AS valid_to, count(*) AS message_count
    FROM numbered GROUP BY iata, version, name, city, state
"""


def origin_airport_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived departure to its origin airport record as of the event time."""
    archive = Archive(spark, data_dir)
    records = decoding.decode_json_airports(archive.table("airport_messages"))
    return directory.departures_with_origin_as_of(archive.events(), records)


ORIGIN_AIRPORT_AS_OF_SQL = f"""
    WITH records AS MATERIALIZED {sql.AIRPORT_RECORDS}
    SELECT event_id, start_airport, order_column, msg_offset AS airport_offset, name, city, state
    FROM flight_events LEFT JOIN records ON iata = start_airport AND msg_time <= order_column
    WHERE info_type = 'D'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time DESC, msg_offset DESC) = 1
"""
