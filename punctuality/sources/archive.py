"""Reader for the archive, a directory of Parquet tables that record the live system's inputs and outputs."""

from pyspark.sql import DataFrame, SparkSession

from punctuality.schemas import (
    AIRPORT_SCHEMA,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    SERVING_SCHEMA,
    Schema,
    to_ddl,
)
from punctuality.session import use_utc

TABLE_SCHEMAS: dict[str, Schema] = {
    "flight_events": {"event_id": "bigint", **EVENT_SCHEMA, "received_at": "timestamp"},
    "airports": {**AIRPORT_SCHEMA, "airport_id": "bigint"},
    "flight_messages": MESSAGE_SCHEMA,
    "flight_json_messages": MESSAGE_SCHEMA,
    "airport_messages": MESSAGE_SCHEMA,
    "flight_files": {"file_path": "string", "file_text": "string"},
    "airport_lines": {"line_no": "bigint", "line_text": "string"},
    "delays": SERVING_SCHEMA,
}


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet with an archive table's schema, which skips inference and reads timezone-naive values as UTC."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(path)


class Archive:
    """Reader for the archive in ``base_path``. Creating an instance sets the session time zone to UTC."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        use_utc(spark)
        self.spark = spark
        self.folder = str(base_path).rstrip("/")

    def location(self, table_name: str) -> str:
        """Return the table's path, which may be a single file or a directory."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read one of the tables in ``TABLE_SCHEMAS``."""
        return read_table(self.spark, self.location(table_name), table_name)

    def events(self) -> DataFrame:
        """Read the typed flight events."""
        return self.table("flight_events")

    def airports(self) -> DataFrame:
        """Read the typed airport reference data for the events."""
        return self.table("airports")
