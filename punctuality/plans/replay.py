"""Replay the production jobs against an archive, for backfills and for testing changes.

Archived topic dumps, file contents and serving rows are restored to their production formats, so the jobs run unchanged.
Checkpoints and outputs are written to a new directory under the cluster's shared scratch directory.
"""

import math
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctuality.folders import write_as_files
from punctuality.functions.times import utc_timestamp_literal
from punctuality.session import is_local_mode
from punctuality.settings import WriteMode
from punctuality.sinks.database import Database, get_embedded_database
from punctuality.sinks.serving import ServingTable
from punctuality.sources.airport_file import read_airport_file
from punctuality.sources.archive import TABLE_SCHEMAS, Archive
from punctuality.sources.flight_files import FlightFiles
from punctuality.sources.topics import read_parquet_stream
from punctuality.streaming.runner import LOCAL_CHECKPOINT_SETTINGS, StreamRunner
from punctuality.workspace import new_scratch_path

# Config prefix for the database in which serving tables are created: ``.url``, ``.user`` and ``.password``.
DATABASE_SETTINGS_PREFIX = "spark.punctuality.database"

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class ReplayContext(Archive):
    """An archive with a new scratch directory for job checkpoints and outputs."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark, data_dir)
        self.root = new_scratch_path(spark, "replay")
        # Streaming queries cannot coalesce shuffle partitions, so use one per core unless configured otherwise.
        num_partitions = (
            spark.conf.get(_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
        settings = {
            _PARTITIONS_SETTING: str(num_partitions),
            **(LOCAL_CHECKPOINT_SETTINGS if is_local_mode(spark) else {}),
        }
        self.runner = StreamRunner(
            spark, self.path("checkpoints"), backlog_only=True, settings=settings
        )

    def path(self, name: str) -> str:
        """Return the path for a named output under the scratch directory."""
        return f"{self.root}/{name}"

    def run(self, start_query: Callable[..., StreamingQuery], *args: object) -> None:
        """Start or resume a streaming query and wait until it has processed all available data."""
        self.runner.wait(start_query(self.runner, *args))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream with all data available up front, so no rows arrive late."""
        return read_parquet_stream(self.spark, self.location(name), TABLE_SCHEMAS[name])

    def stream_in_batches(self, name: str, num_batches: int = 3) -> DataFrame:
        """Stream a table in roughly ``num_batches`` micro-batches, copying it only if it has too few files."""
        df, path = self.table(name), self.location(name)
        if len(df.inputFiles()) < num_batches:
            path = self.path(f"{name}-in-batches")
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            ).parquet(path)
            df = self.spark.read.schema(df.schema).parquet(path)
        return read_parquet_stream(
            self.spark,
            path,
            TABLE_SCHEMAS[name],
            math.ceil(len(df.inputFiles()) / num_batches),
        )

    def streams_around_stop(self, name: str, stop_time: str) -> Iterator[DataFrame]:
        """Yield a topic stream twice: with messages received before ``stop_time`` (UTC), then with the rest appended."""
        path = self.path(f"{name}-around-stop")
        is_before_stop = F.col("msg_time") < utc_timestamp_literal(stop_time)
        for predicate in (is_before_stop, ~is_before_stop):
            self.table(name).filter(predicate).write.mode("append").parquet(path)
            yield read_parquet_stream(self.spark, path, TABLE_SCHEMAS[name])

    def loads_around(self, increment_from: str) -> dict[str, DataFrame]:
        """Split events into an initial load, received before ``increment_from`` (UTC), and an incremental load."""
        is_incremental = F.col("received_at") >= utc_timestamp_literal(increment_from)
        return {
            "first-load": self.events().filter(~is_incremental),
            "increment": self.events().filter(is_incremental),
        }

    def restore_airport_file(self) -> str:
        """Restore the airport CSV file from its archived lines and return the path."""
        path = self.path("airport-file")
        self.table("airport_lines").sortWithinPartitions("line_no").select(
            "line_text"
        ).write.text(path)
        return path

    def live_airports(self) -> DataFrame:
        """Read airports from the restored CSV file, as the production jobs do."""
        return read_airport_file(self.spark, self.restore_airport_file())

    def restore_flight_files(self, header_length: int) -> FlightFiles:
        """Restore the archived flight files, placing all nested files in a single subdirectory.

        Each file is named by a hash of its path, because archived contents are decompressed and paths are arbitrary.
        """
        output_dir = self.path("flight-files")
        files = self.table("flight_files")
        files = files.withColumns(
            {"name": F.sha2("file_path", 256), "content": F.col("file_text")}
        )
        is_nested = F.col("file_path").contains("/")
        write_as_files(files.filter(~is_nested), output_dir)
        write_as_files(files.filter(is_nested), f"{output_dir}/nested")
        return FlightFiles(self.spark, output_dir, header_length)

    def empty_serving_table(self) -> ServingTable:
        """Return a uniquely named serving table, not yet created, in the configured database (embedded by default)."""
        url, user, password = (
            self.spark.conf.get(f"{DATABASE_SETTINGS_PREFIX}.{key}", None)
            for key in ("url", "user", "password")
        )
        database = (
            Database(url, user, password) if url else get_embedded_database(self.spark)
        )
        return ServingTable(self.spark, database, f"replay_{uuid.uuid4().hex}")

    def restore_serving_table(self) -> ServingTable:
        """Create a new serving table and load the archived rows into it."""
        table = self.empty_serving_table()
        table.create()
        table.write(self.table("delays"), WriteMode.APPEND)
        return table
