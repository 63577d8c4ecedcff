"""Maintain a lookup table of the latest airport records and use it to enrich flight events.

Joining the two streams directly would require unbounded state, so events are joined to the table instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from punctuality.operators.decoding import decode_json_airports, decode_json_events
from punctuality.operators.directory import (
    DIRECTORY_ENTRY,
    get_latest_airports,
    with_origin,
)
from punctuality.schemas import AIRPORT_SCHEMA, EVENT_SCHEMA
from punctuality.sinks.tables import AppendTable, KeyedTable
from punctuality.streaming.runner import StreamRunner


def directory_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the latest record for each airport code, with its message's position in the topic."""
    return KeyedTable(spark, path, DIRECTORY_ENTRY, ["iata"])


def start_directory(
    runner: StreamRunner, messages: DataFrame, directory: KeyedTable
) -> StreamingQuery:
    """Upsert each micro-batch of airport messages. An out-of-order record never overwrites a newer one."""

    def upsert_batch(batch_df: DataFrame, load_id: str) -> bool:
        return directory.merge(get_latest_airports(batch_df), load_id, _keep_latest)

    return runner.start_loads(
        "airport-directory",
        decode_json_airports(messages).select(*DIRECTORY_ENTRY),
        upsert_batch,
    )


def enriched_event_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of decoded events enriched with all fields of their origin airport."""
    return AppendTable(
        spark, path, {"msg_offset": "bigint", **EVENT_SCHEMA, **AIRPORT_SCHEMA}
    )


def start_origin_lookup(
    runner: StreamRunner, messages: DataFrame, directory: KeyedTable, table: AppendTable
) -> StreamingQuery:
    """Write each JSON flight event with its origin airport, re-reading the lookup table for every micro-batch."""

    def enrich_batch(batch_df: DataFrame, load_id: str) -> bool:
        return table.append(with_origin(batch_df, directory.read()), load_id)

    return runner.start_loads(
        "origin-lookup",
        decode_json_events(messages).select("msg_offset", *EVENT_SCHEMA),
        enrich_batch,
    )


def _keep_latest(stored: DataFrame, new: DataFrame) -> DataFrame:
    return get_latest_airports(stored.unionByName(new))
