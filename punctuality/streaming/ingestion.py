"""Streaming jobs that clean and ingest the input topics, with exactly-once output across restarts.

Jobs that route messages write their outputs as ``output=<name>`` partitions of a single table. The outputs are written
in one pass over the topic and committed atomically, so a crash cannot leave a message in both or in neither.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctuality.functions.events import has
from punctuality.operators.decoding import decode_json_events, unify_feeds
from punctuality.operators.quality import with_quarantine_reason
from punctuality.schemas import EVENT_SCHEMA, EVENT_TIME, MESSAGE_SCHEMA, Schema
from punctuality.sinks.console import print_all, show
from punctuality.sinks.tables import StreamTable
from punctuality.streaming.runner import LARGE_STATE_SETTINGS, StreamRunner

# Values of the ``output`` partition column in the quarantine and unified feed tables.
USABLE, QUARANTINED = "usable", "quarantined"
EVENTS, UNDATED = "events", "undated"

UNIFIED_EVENT_SCHEMA: Schema = {
    "feed": "string",
    "msg_offset": "bigint",
    "event_date": "date",
    **EVENT_SCHEMA,
}

# Payloads are first deduplicated per salt bucket to limit skew, so only one copy per bucket reaches the final task.
_DEDUP_SALT_BUCKETS = 64


def read_output(table: StreamTable, output: str) -> DataFrame:
    """Read one ``output`` partition of the table. The other partitions are pruned."""
    return table.read().filter(F.col("output") == output).drop("output")


def json_event_table(spark: SparkSession, path: str) -> StreamTable:
    """Return the table of decoded events and their message offsets."""
    return StreamTable(spark, path, {"msg_offset": "bigint", **EVENT_SCHEMA})


def start_json_events(
    runner: StreamRunner, messages: DataFrame, table: StreamTable
) -> StreamingQuery:
    """Write every message from the JSON flight topic as a flat, typed event."""
    return runner.start("json-events", table.writer(decode_json_events(messages)))


def start_json_console(
    runner: StreamRunner, messages: DataFrame, preview: int | None = None
) -> StreamingQuery:
    """Print the decoded events from the JSON flight topic, limited to ``preview`` rows per micro-batch if set."""

    def print_events(batch_df: DataFrame, load_id: str) -> None:
        if preview is None:
            print_all(batch_df, f"Events, batch {load_id}")
        else:
            show(batch_df, f"Events, batch {load_id}", preview)

    return runner.start_loads(
        "json-console", decode_json_events(messages).select(*EVENT_SCHEMA), print_events
    )


def quarantine_table(spark: SparkSession, path: str) -> StreamTable:
    """Return the table of raw messages, partitioned into ``USABLE`` and ``QUARANTINED`` (with a ``reason``)."""
    return StreamTable(
        spark,
        path,
        {**MESSAGE_SCHEMA, "reason": "string", "output": "string"},
        divided_by=["output"],
    )


def start_quarantine(
    runner: StreamRunner, messages: DataFrame, table: StreamTable
) -> StreamingQuery:
    """Split the CSV flight topic into valid messages and quarantined messages with a rejection reason."""
    output = F.when(has("reason"), QUARANTINED).otherwise(USABLE)
    return runner.start(
        "quarantine",
        table.writer(with_quarantine_reason(messages).withColumn("output", output)),
    )


def unified_table(spark: SparkSession, path: str) -> StreamTable:
    """Return the table of both feeds' ``EVENTS``, partitioned by date, and ``UNDATED`` messages with their payload."""
    schema = {**UNIFIED_EVENT_SCHEMA, **MESSAGE_SCHEMA, "output": "string"}
    return StreamTable(spark, path, schema, divided_by=["output", "event_date"])


def start_unified_feed(
    runner: StreamRunner,
    csv_messages: DataFrame,
    json_messages: DataFrame,
    table: StreamTable,
) -> StreamingQuery:
    """Ingest the CSV and JSON flight topics into one typed table, routing messages with no event time to ``UNDATED``.

    Topics are roughly ordered by time, so each task writes to few date partitions and no shuffle is needed.
    """
    has_event_time = has(EVENT_TIME)
    routed_df = unify_feeds(csv_messages, json_messages).withColumns(
        {
            "output": F.when(has_event_time, EVENTS).otherwise(UNDATED),
            "payload": F.when(~has_event_time, F.col("payload")),
        }
    )
    return runner.start("unified-feed", table.writer(routed_df))


def message_table(spark: SparkSession, path: str) -> StreamTable:
    """Return the table of raw messages."""
    return StreamTable(spark, path, MESSAGE_SCHEMA)


def start_replay_filter(
    runner: StreamRunner, messages: DataFrame, table: StreamTable
) -> StreamingQuery:
    """Deduplicate non-null payloads with no time limit, emitting each in the micro-batch where it first appears.

    The state holds SHA-256 digests rather than payloads. Which duplicate in that batch is kept is nondeterministic.
    """
    dedup_keys = {
        "digest": F.unhex(F.sha2("payload", 256)),
        "lane": F.pmod(
            F.xxhash64("msg_offset", "msg_time"), F.lit(_DEDUP_SALT_BUCKETS)
        ),
    }
    pre_deduped_df = (
        messages.filter(has("payload"))
        .withColumns(dedup_keys)
        .dropDuplicates(["digest", "lane"])
    )
    return runner.start(
        "replay-filter",
        table.writer(pre_deduped_df.dropDuplicates(["digest"])),
        settings=LARGE_STATE_SETTINGS,
    )
