"""Streaming traffic counts per destination.

The stream stores per-minute counts, which ``compute_sliding_traffic`` sums into ten-minute windows at read time.
Maintaining the sliding windows directly would take ten times the shuffle, state and writes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctuality.operators.traffic import count_traffic_per_minute
from punctuality.sinks.tables import KeyedTable
from punctuality.streaming.runner import LARGE_STATE_SETTINGS, StreamRunner
from punctuality.streaming.waits import STATS_WAIT, in_real_time, wait_for_late


def minute_traffic_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of event counts per minute and destination, partitioned by day."""
    schema = {"minute": "timestamp", "dest_airport": "string", "event_count": "bigint"}
    return KeyedTable(
        spark, path, schema, ["minute", "dest_airport"], F.to_date("minute")
    )


def start_destination_traffic(
    runner: StreamRunner,
    events: DataFrame,
    airports: DataFrame,
    table: KeyedTable,
    wait: int = STATS_WAIT,
) -> StreamingQuery:
    """Start a query that upserts per-minute counts into ``table``, including minutes that are still open."""
    counts_df = in_real_time(
        count_traffic_per_minute(wait_for_late(events, wait), airports)
    )
    return runner.start_loads(
        "destination-traffic",
        counts_df,
        table.upsert,
        "update",
        settings=LARGE_STATE_SETTINGS,
    )
