"""Spark session settings that the library depends on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
SLICE_ROWS_SETTING = "spark.punctuality.sliceRows"

_DEFAULT_SLICE_ROWS = 100_000


def build_session(app_name: str) -> SparkSession:
    """Build the session for a CLI job. Master, memory and shuffle partitions are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Use UTC for parsing naive timestamps and for day boundaries, regardless of the cluster's time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share this machine's disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of an ordered group or graph to process in a single slice."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
