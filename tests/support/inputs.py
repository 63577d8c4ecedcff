"""Builders for small synthetic inputs: event and airport dictionaries, tables, CSV lines and messages."""

import json
import os
import time
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from punctuality.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, Schema, to_json_key
from punctuality.sources.archive import TABLE_SCHEMAS
from punctuality.sources.topics import read_parquet_stream

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}

# Two airports in one state and one in another. Tests use ZZZ and YYY as unknown airport codes.
AIRPORTS = [
    {"iata": "AAA", "name": "Alpha Field", "city": "Alpha", "state": "NY"},
    {"iata": "BBB", "name": "Bravo Field", "city": "Bravo", "state": "NY"},
    {"iata": "CCC", "name": "Charlie, Intl", "city": "Charlie", "state": "CA"},
]


def at(day: int, time_of_day: str = "00:00") -> datetime:
    """Return a timestamp on the given day of March 2025."""
    return datetime.fromisoformat(f"2025-03-{day:02d} {time_of_day}")


def minutes(amount: float) -> timedelta:
    return timedelta(minutes=amount)


def departure(when: datetime, late: float = 0, **fields: object) -> dict:
    """Build a departure event delayed by ``late`` minutes."""
    departure_fields = {
        "departure_time": when,
        "scheduled_departure_time": when - minutes(late),
    }
    return _make_event("D", when, {**departure_fields, **fields})


def arrival(when: datetime, late: float = 0, **fields: object) -> dict:
    """Build an arrival event for a one-hour flight delayed by ``late`` minutes."""
    departure_time = when - minutes(60)
    arrival_fields = {
        "arrival_time": when,
        "scheduled_arrival_time": when - minutes(late),
    }
    departure_fields = {
        "departure_time": departure_time,
        "scheduled_departure_time": departure_time - minutes(late),
    }
    return _make_event("A", when, {**arrival_fields, **departure_fields, **fields})


def _make_event(event_type: str, when: datetime, fields: dict) -> dict:
    flight = {
        "airline": "XA",
        "flight_number": "1",
        "tail_number": "N1",
        "start_airport": "ZZZ",
        "dest_airport": "CCC",
    }
    return {
        **flight,
        "info_type": event_type,
        "order_column": when,
        "received_at": when,
        **fields,
    }


def numbered(events: Iterable[dict], start_id: int = 1) -> list[dict]:
    """Assign a sequential ``event_id`` to each event, preserving existing IDs."""
    return [
        {"event_id": event_id, **event}
        for event_id, event in enumerate(events, start_id)
    ]


def csv_line(event: Mapping[str, object]) -> str:
    return ",".join(
        "" if event.get(column) is None else str(event[column])
        for column in EVENT_SCHEMA
    )


def json_payload(record: Mapping[str, object]) -> str:
    return json.dumps(
        {to_json_key(column): value for column, value in record.items()}, default=str
    )


def create_arrow_table(
    schema: Schema, records: Iterable[Mapping[str, object]]
) -> pa.Table:
    """Create an Arrow table with the given schema, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(records),
        pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()),
    )


def create_df(
    spark: SparkSession, schema: Schema, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, records))


def create_df_from_rows(
    spark: SparkSession, schema: Schema, rows: Iterable[tuple]
) -> DataFrame:
    return create_df(
        spark, schema, (dict(zip(schema, row, strict=True)) for row in rows)
    )


def create_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return create_df(spark, TABLE_SCHEMAS["flight_events"], numbered(events))


def create_airports_df(
    spark: SparkSession, airports: Iterable[dict] = AIRPORTS
) -> DataFrame:
    return create_df(spark, TABLE_SCHEMAS["airports"], airports)


def make_messages(payloads: Iterable[str | None], start_offset: int = 0) -> list[dict]:
    """Build messages with sequential offsets and timestamps one second apart."""
    return [
        {
            "msg_offset": offset,
            "msg_time": at(1) + timedelta(seconds=offset),
            "payload": payload,
        }
        for offset, payload in enumerate(payloads, start_offset)
    ]


def create_messages_df(
    spark: SparkSession, payloads: Iterable[str | None]
) -> DataFrame:
    return create_df(spark, MESSAGE_SCHEMA, make_messages(payloads))


def write_archive(archive_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a Parquet archive and return its path. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


class FileStreamSource:
    """A streaming source directory that tests add files to incrementally."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        schema: Schema = TABLE_SCHEMAS["flight_events"],
    ) -> None:
        folder.mkdir(parents=True)
        self.spark = spark
        self.folder = folder
        self.layout = schema
        self._files = self._rows = 0
        self._opened = time.time()

    def add(self, *records: dict) -> None:
        """Write records to a new file. Spark orders files by mtime, so mtimes are set one second apart."""
        path = self.folder / f"{self._files:04d}.parquet"
        pq.write_table(
            create_arrow_table(self.layout, numbered(records, self._rows + 1)), path
        )
        os.utime(path, (self._opened + self._files,) * 2)
        self._files += 1
        self._rows += len(records)

    def send(self, *payloads: str | None) -> None:
        self.add(*make_messages(payloads, self._rows))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        return read_parquet_stream(
            self.spark, str(self.folder), self.layout, files_per_batch
        )
