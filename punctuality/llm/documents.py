"""Shared helpers for reading documents and attaching operator results.

Documents have a ``text`` column and, for corpus-level operators, an integer ``doc_id``. Every operator returns one
row per input row (so empty input gives empty output) and follows these rules:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Texts are never truncated.
- A document is identified by its id and text. Rows that duplicate both get the same result. Different texts with the
  same id are separate documents, ordered by a hash of the text where order matters.
- A row without an id gets a surrogate id, derived from its text, that is larger than any id below 2**62.
- Other columns pass through unchanged, including nulls. A column with the same name as a result is overwritten.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY = ["id", "tag"]
DOCUMENT_KEY_SCHEMA = "id long, tag int"
CHUNK_BYTES = 4 << 20

_MIN_SURROGATE_ID = 7 << 60
_SHARD_BYTES = 8 << 20
_BITMAP_FILTER_WORDS = 1 << 18
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def document_text(column: str = "text") -> Column:
    """Return the column as a valid UTF-8 string, with nulls replaced by the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_id() -> Column:
    """Return ``doc_id``, or a surrogate id derived from the text if it is null."""
    return F.coalesce(
        F.col("doc_id").cast("long"),
        F.shiftrightunsigned(F.xxhash64(document_text()), 4) + _MIN_SURROGATE_ID,
    )


def key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns: ``id`` and ``tag``, a hash that distinguishes texts with the same id."""
    return [document_id().alias("id"), F.hash(document_text()).alias("tag")]


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select only the ``DOCUMENT_KEY`` and ``text`` columns."""
    return documents.select(*key_columns(), document_text().alias("text"))


def join_texts(keys_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` on ``DOCUMENT_KEY``. A bounded-size bitmap filters out most unmatched texts before the shuffle."""
    key_hash = F.xxhash64(*DOCUMENT_KEY)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_FILTER_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    in_bitmap = (word_index == F.col("word")) & (F.getbit("bits", bit_index) == 1)
    return (
        select_key_and_text(documents)
        .join(F.broadcast(bitmap), in_bitmap, "semi")
        .join(keys_df, DOCUMENT_KEY)
    )


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``DOCUMENT_KEY``. Unmatched documents get nulls."""
    join_keys = [_temp_column_name() for _ in DOCUMENT_KEY]
    temp_column = _temp_column_name()
    packed = results.select(
        *DOCUMENT_KEY, F.struct(*results.drop(*DOCUMENT_KEY).columns)
    ).toDF(*join_keys, temp_column)
    joined = documents.withColumns(dict(zip(join_keys, key_columns()))).join(
        packed, join_keys, "left"
    )
    return expand_struct(joined, F.col(temp_column)).drop(temp_column, *join_keys)


def expand_struct(documents: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_column = _temp_column_name()
    with_struct = documents.withColumn(temp_column, struct)
    return with_struct.withColumns(
        {
            field: F.col(temp_column)[field]
            for field in with_struct.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def apply_chunked_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it the columns in chunks of bounded size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield func(*chunk.flatten())

    _limit_arrow_batch_size(SparkSession.active())
    arguments = F.struct(
        *(column.alias(f"argument_{index}") for index, column in enumerate(columns))
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(arguments)


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit suited to rows containing text."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_chunks(batches: Iterable, chunk_bytes: int = CHUNK_BYTES) -> Iterator:
    """Merge or split Arrow batches or arrays into chunks of about ``chunk_bytes``. A larger row gets its own chunk."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) > chunk_bytes * 3 / 4:
            yield from _split_oversized_batches(buffered, chunk_bytes)
            buffered = []
    if buffered:
        yield from _split_oversized_batches(buffered, chunk_bytes)


def estimate_shard_count(documents: DataFrame) -> int:
    """Estimate the number of shards needed for each to fit in task memory, assuming one record per word."""
    total_bytes = (
        documents.select(F.sum(F.octet_length(document_text()))).first()[0] or 0
    )
    return max(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_bytes / _SHARD_BYTES),
    )


def _split_oversized_batches(batches: list, chunk_bytes: int) -> Iterator:
    concat = pa.concat_arrays if isinstance(batches[0], pa.Array) else pa.concat_batches
    batch = concat(batches) if len(batches) > 1 else batches[0]
    num_chunks = min(len(batch), round(batch.nbytes / chunk_bytes))
    if num_chunks > 1:
        rows_per_chunk = math.ceil(len(batch) / num_chunks)
        for start in range(0, len(batch), rows_per_chunk):
            yield from _split_oversized_batches(
                [batch.slice(start, rows_per_chunk)], chunk_bytes
            )
    elif len(batch):
        yield batch


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. By default a task holds several 64 MiB copies off-heap."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
