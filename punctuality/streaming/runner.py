"""Start checkpointed streaming queries and await their termination."""

import hashlib
import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from punctuality.session import ADAPTIVE_SETTING, overridden

# Takes a micro-batch and a load ID that is stable across replays. Returns False if it skipped the batch unread.
BatchHandler = Callable[[DataFrame, str], bool | None]
Settings = Mapping[str, str]

TRIGGER_INTERVAL = "30 seconds"

# For state that grows with the number of events: store it on disk in RocksDB, checkpoint only the changelog, and
# disable row count tracking, which needs a read before each write.
LARGE_STATE_SETTINGS: Settings = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For checkpoints on local disk, where Spark's default file manager spawns several subprocesses per rename and
# Hadoop already keeps a checksum for each file.
LOCAL_CHECKPOINT_SETTINGS: Settings = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_POLL_SECONDS = 0.2
_REPORT_SECONDS = 10

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries under a checkpoint root, either indefinitely or until the backlog is processed.

    ``settings`` override the session configuration for these queries only.
    """

    spark: SparkSession
    checkpoint_root: str
    backlog_only: bool = False
    settings: Settings = field(default_factory=dict)

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        interval: str = TRIGGER_INTERVAL,
        settings: Settings | None = None,
    ) -> StreamingQuery:
        """Start the named query, resuming from its checkpoint if one exists."""
        checkpoint = f"{self.checkpoint_root}/{name}"
        trigger = (
            {"availableNow": True}
            if self.backlog_only
            else {"processingTime": interval}
        )
        named_writer = writer.queryName(
            f"{name}-{hashlib.sha256(checkpoint.encode()).hexdigest()[:8]}"
        )
        with overridden(self.spark, {**self.settings, **(settings or {})}):
            return (
                named_writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )

    def start_loads(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: BatchHandler,
        output_mode: str = "append",
        interval: str = TRIGGER_INTERVAL,
        settings: Settings | None = None,
    ) -> StreamingQuery:
        """Like ``start``, for outputs with no built-in sink: pass each batch and its load ID to ``batch_handler``."""
        # The query ID is stored in the checkpoint, so batch 0 of a new checkpoint is not mistaken for a replay.
        query_id: Future[str] = Future()
        # Spark disables adaptive query execution for stateful streams; restore the setting for the batch handler.
        adaptive_settings = {ADAPTIVE_SETTING: self.spark.conf.get(ADAPTIVE_SETTING)}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with overridden(batch_df.sparkSession, adaptive_settings):
                if batch_handler(batch_df, f"{query_id.result()}-{batch_id}") is False:
                    # Force evaluation: Spark only commits a batch's state while computing it.
                    batch_df.write.format("noop").mode("append").save()

        query = self.start(
            name,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            interval,
            settings,
        )
        query_id.set_result(query.id)
        return query

    def wait(self, *queries: StreamingQuery) -> None:
        """Block until the job ends, stop any remaining queries, and raise the first failure.

        A long-running job ends when any query terminates. A backlog-only job ends when all queries finish or one
        fails. Batches that drop late rows are logged while waiting.
        """
        last_logged_ids, last_logged_at = dict.fromkeys(queries, -1), time.monotonic()
        try:
            running = list(queries)
            while running:
                polled, running = running, [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                if (
                    running != polled
                    or time.monotonic() > last_logged_at + _REPORT_SECONDS
                ):
                    last_logged_ids |= {
                        query: _log_late_rows(query, last_logged_ids[query])
                        for query in polled
                    }
                    last_logged_at = time.monotonic()
                if len(running) < len(queries) and not self.backlog_only:
                    return
        finally:
            for query in queries:
                query.stop()


def _log_late_rows(query: StreamingQuery, last_batch_id: int) -> int:
    """Log how many rows the watermark dropped in each batch after ``last_batch_id``, and return the latest batch ID.

    For aggregations, the count refers to partial aggregates rather than input rows.
    """
    batches = [
        progress
        for progress in query.recentProgress
        if progress.batchId > last_batch_id
    ]
    for progress in batches:
        if num_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            logger.warning(
                "%s dropped %d late rows in batch %d",
                query.name,
                num_dropped,
                progress.batchId,
            )
    # An idle query reports progress under the next batch's ID, so ignore updates without input rows.
    return max(
        (progress.batchId for progress in batches if progress.numInputRows),
        default=last_batch_id,
    )
