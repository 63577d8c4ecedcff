"""Test the file and Kafka sources. The malformed files and lines are synthetic."""

import gzip
import logging

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from punctuality.folders import write_as_files
from punctuality.schemas import AIRPORT_SCHEMA
from punctuality.sources.airport_file import preview_airports, read_airport_file
from punctuality.sources.flight_files import FlightFiles
from punctuality.sources.topics import KafkaTopic, from_kafka_records
from tests.support.inputs import at, create_df_from_rows
from tests.support.results import collect_records, collect_sorted_rows

AIRPORTS_CSV = (
    "Id,Name,City,Country,IATA,ICAO,Latitude,Longitude,Altitude,Timezone,DST,TimezoneName,Type,State\n"
    '3,"Charlie, Intl", Çay ,US,CCC,\\N,33.5,-118.5,512 ft,-3.5,"",America/Los_Angeles,airport,CA,extra\n'
    "\n"
    "4,Short\n"
)

FILES = {
    "lf 100% é.csv": b"head\na1\n\na1\n",
    "crlf.csv": "head\r\nb1\r\né𝄞".encode(),
    "cr.csv": b"head\rc1\r",
    "header-only.csv": b"head\n",
    "empty.csv": b"",
    "packed.csv.gz": gzip.compress(b"head\nd1\nd2\n"),
    "long.csv": "\n".join(["head", *(f"e{number}" for number in range(500))]).encode(),
    "_a.csv": b"head\nf1\n",
    ".a.csv": b"head\ng1\n",
    "old/nested.csv": b"head\nnested\n",
    "day=1/looks partitioned.csv": b"head\nnested\n",
}
EXPECTED_LINES = [
    ["a1", "", "a1"],
    ["b1", "é𝄞"],
    ["c1"],
    [],
    ["d1", "d2"],
    [f"e{n}" for n in range(500)],
    ["f1"],
    ["g1"],
]


def write_files(directory, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def test_malformed_airport_rows_are_retained(spark, tmp_path):
    path = write_files(tmp_path, {"airports.csv": AIRPORTS_CSV.encode()})
    header, malformed, truncated = collect_records(read_airport_file(spark, path))
    assert (header["airport_id"], header["iata"], header["latitude"]) == (
        None,
        "IATA",
        None,
    )
    assert list(malformed.values()) == [
        *(3, "Charlie, Intl", " Çay ", "US", "CCC", "\\N", 33.5, -118.5),
        *(None, None, None, "America/Los_Angeles", "airport", "CA"),
    ]
    assert truncated == {
        **dict.fromkeys(AIRPORT_SCHEMA),
        "airport_id": 4,
        "name": "Short",
    }
    assert collect_records(read_airport_file(spark, path, header=True)) == [
        malformed,
        truncated,
    ]


def test_preview_shows_ten_airports(spark, capsys):
    preview_airports(spark.range(25).select(F.lit("an airport").alias("name")))
    assert capsys.readouterr().out.count("an airport") == 10


@pytest.mark.parametrize(
    ("header_length", "piece_bytes"), [(1, 1 << 20), (3, 700), (1, 5), (0, 1)]
)
def test_headers_are_skipped_regardless_of_file_name_and_split_size(
    spark, tmp_path, header_length, piece_bytes
):
    files = FlightFiles(
        spark, write_files(tmp_path / "März 100%", FILES), header_length, piece_bytes
    )
    actual = [line for (line,) in collect_sorted_rows(files.lines(), "line")]
    assert actual == sorted(
        line for lines in EXPECTED_LINES for line in ["head", *lines][header_length:]
    )


def test_write_as_files_preserves_bytes_and_rejects_path_traversal(spark, tmp_path):
    schema = {"name": "string", "content": "binary"}
    output_dir = tmp_path / "files"
    contents = {"_hidden": "head\r\né\r\n".encode(), "raw.gz": b"\xff", "empty": b""}
    write_as_files(
        create_df_from_rows(spark, schema, contents.items()), str(output_dir)
    )
    assert {file.name: file.read_bytes() for file in output_dir.iterdir()} == contents
    with pytest.raises(Py4JJavaError, match="is a path"):
        write_as_files(
            create_df_from_rows(spark, schema, [("../outside", b"")]), str(output_dir)
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["files"]


def test_negative_header_length_is_rejected(spark):
    with pytest.raises(ValueError, match="header length"):
        FlightFiles(spark, "anywhere", header_length=-1)


def test_kafka_options():
    topic = KafkaTopic("broker:9092", "flights-input", min_partitions=64)
    connection_options = {"kafka.bootstrap.servers": "broker:9092"}
    read_options = {
        "subscribe": "flights-input",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
    assert topic.read_options() == {**connection_options, **read_options}
    assert topic.write_options() == {
        **connection_options,
        "topic": "flights-input",
        "kafka.acks": "all",
    }


def test_kafka_records_are_converted_to_messages(spark):
    schema = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    records_df = create_df_from_rows(
        spark, schema, [(b"1", "é,1".encode(), 0, 7, at(1)), (None, None, 0, 8, at(2))]
    )
    assert collect_sorted_rows(from_kafka_records(records_df)) == [
        (7, at(1), "é,1"),
        (8, at(2), None),
    ]
