"""Materialize intermediate tables to shared storage so that jobs can recover from executor loss."""

import math
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from punctuality.session import overridden
from punctuality.workspace import materialize, new_scratch_path

# Upstream shuffle files are not needed once a table is written, so clean them up eagerly. The tables hold text, hashes
# and packed numbers, which barely benefit from dictionary encoding or a higher compression level.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
# Task startup costs as much as processing a small shard, and grouping several shards also reduces skew.
_SHARDS_PER_BUCKET = 4
# Spark's bucket limit. Beyond it, each task processes more shards sequentially.
_MAX_BUCKETS = 100_000


def store(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to shared storage and return a DataFrame that reads them back."""
    with overridden(rows.sparkSession, _WRITE_SETTINGS):
        return materialize(rows, label)


def bucket_count(num_shards: int) -> int:
    """Return the bucket count for a table of about ``num_shards`` rows, each sized to fit one task's memory."""
    return min(math.ceil(num_shards / _SHARDS_PER_BUCKET), _MAX_BUCKETS)


def write_bucketed(
    dfs: Iterable[DataFrame], label: str, key: str, num_shards: int
) -> DataFrame:
    """Like ``store``, but append ``dfs`` to a bucketed table so joins and aggregations on ``key`` avoid a shuffle."""
    table_name = f"punctuality_{uuid.uuid4().hex}"
    path = None
    for df in dfs:
        spark = df.sparkSession
        path = path or new_scratch_path(spark, label)
        with overridden(spark, _WRITE_SETTINGS):
            df.write.bucketBy(bucket_count(num_shards), key).saveAsTable(
                table_name, "parquet", "append", path=path
            )
    table = spark.table(table_name)
    # The table is external, so dropping it only removes the catalog entry. The DataFrame can still read the files.
    spark.sql(f"DROP TABLE {table_name}")
    return table
