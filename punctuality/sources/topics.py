"""Message topics backed by Kafka, or by a directory when no broker is available.

Both implementations read ``(msg_offset, msg_time, payload)`` and accept ``(key, value)`` for writing.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from punctuality.schemas import MESSAGE_SCHEMA, Schema, to_ddl

# Default input topic names.
FLIGHTS_TOPIC = "flights-input"
AIRPORTS_TOPIC = "airports-input"


class Topic(Protocol):
    """Interface that jobs use to read from and write to a topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a streaming DataFrame."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages with at-least-once delivery."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes the messages with at-least-once delivery."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``min_partitions`` increases decoding parallelism for a topic with few or skewed partitions, and
    ``max_offsets_per_trigger`` limits the micro-batch size while a job works through a backlog.
    """

    brokers: str
    name: str
    starting_offsets: str = "latest"
    min_partitions: int | None = None
    max_offsets_per_trigger: int | None = None

    def __post_init__(self) -> None:
        if not self.brokers or not self.name:
            raise ValueError("a Kafka topic needs brokers and a name")

    def read_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "minPartitions": self.min_partitions,
            "maxOffsetsPerTrigger": self.max_offsets_per_trigger,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def write_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink. All in-sync replicas must acknowledge each message."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a streaming DataFrame."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""
        messages.select("key", "value").write.format("kafka").options(
            **self.write_options()
        ).save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes the messages."""
        return (
            messages.select("key", "value")
            .writeStream.format("kafka")
            .options(**self.write_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, such as an archived dump.

    Supports either one streaming writer or any number of batch writes. Messages get a timestamp but no offset.
    """

    path: str
    max_files_per_trigger: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a streaming DataFrame, starting from the oldest file."""
        return read_parquet_stream(
            spark, self.path, MESSAGE_SCHEMA, self.max_files_per_trigger
        )

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        _to_received_messages(messages).write.mode("append").parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends the messages."""
        return (
            _to_received_messages(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def published(self, spark: SparkSession) -> DataFrame:
        """Read the ``(key, value)`` of every message published so far."""
        return (
            spark.read.schema("key string, payload string")
            .parquet(self.path)
            .toDF("key", "value")
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, dropping the key and remaining metadata."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("payload"),
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Recursively read the Parquet files at ``path`` as a streaming DataFrame."""
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _to_received_messages(messages: DataFrame) -> DataFrame:
    return messages.select(
        "key", F.current_timestamp().alias("msg_time"), F.col("value").alias("payload")
    )
