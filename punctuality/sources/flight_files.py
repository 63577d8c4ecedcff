"""Line-based reader for a directory of flight CSV files.

Every top-level file is read, regardless of its name. Lines end at LF, CRLF or CR; blank lines are kept, and a trailing
newline adds no extra line. Spark's built-in file sources skip names that start with ``_`` or ``.``, and either fail the
job or suppress the error on a truncated file, so tasks open the files through PyArrow instead.
"""

import io
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.folders import Folder
from punctuality.functions.events import has
from punctuality.schemas import Schema
from punctuality.workspace import materialize

PUBLISHED, UNREADABLE = "published", "unreadable"
FILE_REPORT_SCHEMA: Schema = {
    "file_path": "string",
    "status": "string",
    "message_count": "bigint",
    "value_bytes": "bigint",
    "error": "string",
}

_CODECS = {"gz": "gzip", "bz2": "bz2", "lz4": "lz4", "zst": "zstd"}
_TASK_BYTES = 128 << 20
_BATCH_CHARACTERS = 1 << 20


@dataclass(frozen=True)
class FlightFiles:
    """Reader for the top-level files in ``folder``, skipping ``header_length`` header lines in each.

    Tasks read input splits of ``piece_bytes``. Compressed files are not split, and a header must fit in the first
    split. Each split yields its lines and then a status row, and a file is accepted only if all its splits were fully
    decoded as UTF-8. The scan is materialized on first use, so the lines and report agree even if files change later.
    """

    spark: SparkSession
    folder: str
    header_length: int = 1
    piece_bytes: int = _TASK_BYTES

    def __post_init__(self) -> None:
        if self.header_length < 0:
            raise ValueError(
                f"the header length cannot be negative, got {self.header_length}"
            )

    def lines(self) -> DataFrame:
        """Return ``(file_path, line)`` for every non-header line of the readable files."""
        failed_df = self._scan.filter(has("error")).select("file_path")
        return (
            self._scan.filter(has("line"))
            .select("file_path", "line")
            .join(failed_df, "file_path", "left_anti")
        )

    def report(self) -> DataFrame:
        """Return one ``FILE_REPORT_SCHEMA`` row per file, with its line and byte counts or its read error."""
        metric_cols = ("message_count", "value_bytes")
        statuses_by_file = self._scan.filter(~has("line")).groupBy("file_path")
        stats_df = statuses_by_file.agg(
            F.min("error").alias("error"),
            *(F.sum(col).alias(col) for col in metric_cols),
        )
        metrics = {
            col: F.when(has("error"), 0).otherwise(F.col(col)) for col in metric_cols
        }
        status = F.when(has("error"), UNREADABLE).otherwise(PUBLISHED)
        return stats_df.withColumns({**metrics, "status": status}).select(
            *FILE_REPORT_SCHEMA
        )

    @cached_property
    def _scan(self) -> DataFrame:
        fs, base_path = Folder(self.spark, self.folder).for_tasks()
        header_length = self.header_length
        metric_types = {"message_count": pa.int64(), "value_bytes": pa.int64()}
        schema = pa.schema(
            {
                "file_path": pa.string(),
                "line": pa.string(),
                **metric_types,
                "error": pa.string(),
            }
        )

        # These functions are nested so they are pickled by value and executors do not need this package installed.
        def find_next_line_start(file: pa.NativeFile, offset: int) -> int:
            """Align a nonzero offset to the end of its line, so that adjacent splits agree on their boundary."""
            reader = io.TextIOWrapper(
                file.get_stream(offset, file.size() - offset), "latin-1", newline=""
            )
            return offset and offset + len(reader.readline())

        def read_split_lines(
            name: str, codec: str | None, start: int, end: int
        ) -> Iterator[pa.Array]:
            with fs.open_input_file(f"{base_path}/{name}") as file:
                start_pos = find_next_line_start(file, start)
                end_pos = find_next_line_start(file, end)
                reader = io.TextIOWrapper(
                    pa.input_stream(
                        file.get_stream(start_pos, end_pos - start_pos), codec
                    ),
                    "utf-8",
                )
                list(itertools.islice(reader, 0 if start else header_length))
                while lines := reader.readlines(_BATCH_CHARACTERS):
                    yield pc.utf8_rtrim(pa.array(lines), "\n")

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                statuses = []
                for split in batch.to_pylist():
                    statuses.append(
                        status := {
                            "file_path": split["name"],
                            **dict.fromkeys(metric_types, 0),
                        }
                    )
                    try:
                        for lines in read_split_lines(**split):
                            status["message_count"] += len(lines)
                            status["value_bytes"] += pc.sum(
                                pc.binary_length(lines)
                            ).as_py()
                            null_arrays = [
                                pa.nulls(len(lines), data_type)
                                for data_type in schema.types[2:]
                            ]
                            yield pa.record_batch(
                                [
                                    pa.repeat(split["name"], len(lines)),
                                    lines,
                                    *null_arrays,
                                ],
                                schema,
                            )
                    except (OSError, ValueError) as error:
                        status["error"] = f"{type(error).__name__}: {error}"
                yield pa.RecordBatch.from_pylist(statuses, schema)

        schema_ddl = "file_path string, line string, message_count long, value_bytes long, error string"
        return materialize(
            self._pieces().mapInArrow(read_splits, schema_ddl), "flight-files"
        )

    def _pieces(self) -> DataFrame:
        """Return the input splits as ``(name, codec, start, end)``, distributed evenly across partitions."""
        fs, base_path = Folder(self.spark, self.folder).for_tasks()
        sizes = {
            file.base_name: file.size
            for file in fs.get_file_info(FileSelector(base_path))
            if file.is_file
        }
        listing = pa.table(
            {
                "name": pa.array(sizes, pa.string()),
                "size": pa.array(sizes.values(), pa.int64()),
            }
        )
        codec = F.coalesce(
            *(
                F.when(F.col("name").endswith(f".{ext}"), name)
                for ext, name in _CODECS.items()
            )
        )
        size = F.greatest("size", F.lit(1))
        split_size = F.when(codec.isNull(), self.piece_bytes).otherwise(size)
        start = F.explode(F.sequence(F.lit(0), size - 1, split_size))
        end = F.least(F.col("start") + split_size, "size")
        splits_df = self.spark.createDataFrame(listing).withColumn("start", start)
        splits_df = splits_df.select(
            "name", codec.alias("codec"), "start", end.alias("end")
        )
        num_partitions = (
            sum(sizes.values()) // _TASK_BYTES
            + self.spark.sparkContext.defaultParallelism
        )
        return splits_df.repartition(num_partitions, "name", "start")
