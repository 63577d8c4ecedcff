"""Parquet sink tables.

Append-only streams use Spark's built-in file sink through ``StreamTable``. Plain Parquet has no equivalent for batch
jobs and upserts, so ``AppendTable`` and ``KeyedTable`` are written in loads, each identified by a load ID. A load is
atomic and idempotent, and its cost does not grow with the table's history. Concurrent writers are not supported.
"""

import re
import uuid
import zlib
from collections import deque
from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from punctuality.folders import Folder
from punctuality.schemas import Schema, to_ddl

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# A keyed table partition is compacted once it spans more than this many directories.
MAX_FOLDERS_PER_PART = 8
# Number of versions to retain. A reader must finish within this many loads, or its files may be deleted.
VERSIONS_KEPT = 20


def conform_to_schema(rows: DataFrame, layout: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return rows.selectExpr(
        *(f"CAST(`{column}` AS {data_type})" for column, data_type in layout.items())
    )


class StreamTable:
    """An append-only, exactly-once sink for a single stream, partitioned by the ``divided_by`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Schema,
        divided_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.divided_by = divided_by

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends to this table."""
        writer = (
            conform_to_schema(stream_df, self.layout)
            .writeStream.format("parquet")
            .option("path", self.path)
        )
        return writer.partitionBy(*self.divided_by)

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return (
            self.spark.read.schema(to_ddl(self.layout))
            .parquet(self.path)
            .select(*self.layout)
        )


class _IdempotentTable:
    """Base class that records committed loads at paths derived from their IDs, to detect replays without a listing."""

    def __init__(self, spark: SparkSession, path: str, layout: Schema) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._folder = Folder(spark, self.path)

    @staticmethod
    def _entry(load: str) -> str:
        """Return the load's relative path, hash-bucketed because file systems limit the entries per directory."""
        if not re.fullmatch(r"[\w.-]+", load, re.ASCII):
            raise ValueError(
                f"a load name may hold letters, digits, '_', '.' and '-', got {load!r}"
            )
        return f"loads/{zlib.crc32(load.encode()) % 256:02x}/load-{load}"


class AppendTable(_IdempotentTable):
    """An append-only table. Like a checkpoint, each load is written to a staging path and committed by a rename."""

    def read(self) -> DataFrame:
        """Read the rows of all committed loads."""
        paths = [f"{self.path}/loads"] if self._folder.has("loads") else []
        return (
            self.spark.read.schema(to_ddl(self.layout))
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def append(self, rows: DataFrame, load: str) -> bool:
        """Append the rows. Return False, without evaluating them, if the load is already committed."""
        if self._folder.has(self._entry(load)):
            return False
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        conform_to_schema(rows, self.layout).write.parquet(f"{self.path}/{staging_dir}")
        self._folder.move(staging_dir, self._entry(load))
        return True


class KeyedTable(_IdempotentTable):
    """A table with one row per key. A load touches only the partitions that its rows belong to.

    ``part`` derives a row's partition from its key, such as its date. Without it the table has a single partition.
    Each load writes new data directories and then a manifest listing all active ones; readers use the latest manifest.
    A writer deletes only the superseded directories that it wrote itself, never those of an earlier run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Schema,
        key: Sequence[str],
        part: Column | None = None,
    ) -> None:
        super().__init__(spark, path, layout)
        self.key = key
        self._part = part
        self._receipts = Folder(spark, f"{self.path}/_receipts")
        self._own_receipts: deque[str] = deque()
        self._own_folders: set[str] = set()

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._current_rows(self.current_parts().values())

    def upsert(self, updates_df: DataFrame, load: str) -> bool:
        """Insert or replace rows by key. ``updates_df`` must have one row per key.

        Only the updates are written, apart from occasional compaction. Return False if the load is already committed.
        """
        return self.merge(updates_df, load, None)

    def merge(
        self, updates_df: DataFrame, load: str, merge_fn: MergeFunction | None
    ) -> bool:
        """Merge updates that have one row per key, rewriting existing partitions as ``merge_fn(existing, updates)``.

        Return False, without evaluating the updates, if the load is already committed.
        """
        manifests = self._receipts.names()
        if self._folder.has(self._entry(load)) or any(
            manifest.endswith(f"@{load}") for manifest in manifests
        ):
            return False
        version = int(manifests[-1].partition("@")[0]) + 1 if manifests else 0
        existing = self.current_parts()
        incoming = self._write_parts(updates_df, version)
        partitions = existing | {
            partition: existing.get(partition, []) + dirs
            for partition, dirs in incoming.items()
        }
        if merge_fn and (overlap := existing.keys() & incoming.keys()):
            inputs = (
                self._current_rows([side[partition] for partition in overlap])
                for side in (existing, incoming)
            )
            partitions |= self._write_parts(merge_fn(*inputs), version)
        elif to_compact := [
            dirs for dirs in partitions.values() if len(dirs) > MAX_FOLDERS_PER_PART
        ]:
            partitions |= self._write_parts(self._current_rows(to_compact), version)

        manifest = f"{version:010d}@{load}"
        self._receipts.write_lines(manifest, chain(*partitions.values()))
        self._own_receipts.append(manifest)
        if len(self._own_receipts) > VERSIONS_KEPT:
            self._retire(self._own_receipts.popleft())
        return True

    def current_parts(self) -> dict[str, list[str]]:
        """Map each partition to its active directories, relative to the table path."""
        manifests = self._receipts.names()
        return _group_by_partition(
            self._receipts.read_lines(manifests[-1]) if manifests else []
        )

    def _current_rows(self, partitions: Collection[list[str]]) -> DataFrame:
        """Read the latest version of each key, deduplicating only the partitions that span multiple directories."""
        df = self._scan(dirs[0] for dirs in partitions if len(dirs) == 1).drop(
            "_version"
        )
        if uncompacted_dirs := [
            directory for dirs in partitions if len(dirs) > 1 for directory in dirs
        ]:
            latest = F.max_by(F.struct(*self.layout), "_version").alias("latest")
            df = df.union(
                self._scan(uncompacted_dirs)
                .groupBy(*self.key)
                .agg(latest)
                .select("latest.*")
            )
        return df

    def _scan(self, dirs: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{directory}" for directory in dirs]
        return self.spark.read.schema(
            to_ddl({**self.layout, "_version": "int"})
        ).parquet(*paths)

    def _write_parts(self, rows: DataFrame, version: int) -> dict[str, list[str]]:
        rows = conform_to_schema(rows, self.layout).withColumn(
            "_version", F.lit(version)
        )
        if self._part is None:
            partitioned_df = rows.selectExpr("*", "'all' AS part")
        else:
            # Rebalance so that a small partition is written as one file and a large one is split across tasks.
            partitioned_df = rows.withColumn("part", self._part).hint(
                "rebalance", "part"
            )
        out_dir = f"{version:010d}-{uuid.uuid4().hex}"
        partitioned_df.write.partitionBy("part").parquet(f"{self.path}/{out_dir}")
        self._own_folders.add(out_dir)
        return _group_by_partition(
            f"{out_dir}/{name}"
            for name in Folder(self.spark, f"{self.path}/{out_dir}").names()
        )

    def _retire(self, manifest: str) -> None:
        """Archive a manifest and delete this writer's directories up to its version that the next manifest omits."""
        version, _, load = manifest.partition("@")
        self._folder.move(f"_receipts/{manifest}", self._entry(load))
        active_dirs = {
            directory.partition("/")[0]
            for directory in self._receipts.read_lines(self._own_receipts[0])
        }
        for directory in [
            name
            for name in self._own_folders - active_dirs
            if name.partition("-")[0] <= version
        ]:
            self._folder.remove(directory)
            self._own_folders.remove(directory)


def _group_by_partition(dirs: Iterable[str]) -> dict[str, list[str]]:
    partitions: dict[str, list[str]] = {}
    for directory in dirs:
        partitions.setdefault(directory.rpartition("=")[2], []).append(directory)
    return partitions
