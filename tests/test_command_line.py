"""End-to-end CLI tests that use directories in place of Kafka topics. All credentials are dummy values."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from punctuality import cli
from punctuality.cli import batch, streams
from punctuality.cli.arguments import PASSWORD_ENV_VAR
from punctuality.schemas import AIRPORT_SCHEMA, MESSAGE_SCHEMA
from punctuality.sinks.database import Database
from punctuality.sinks.serving import ServingTable
from punctuality.streaming.runner import StreamRunner
from tests.support.inputs import (
    AIRPORTS,
    FileStreamSource,
    arrival,
    at,
    csv_line,
    departure,
    json_payload,
)
from tests.support.results import collect_sorted_rows

FLIGHT = {"start_airport": "AAA", "scheduled_departure_time": at(1, "10:00")}
EVENTS = [
    departure(at(1, "10:05"), **FLIGHT),
    arrival(at(1, "12:01"), late=45, **FLIGHT),
    departure(at(1, "13:00"), flight_number="2"),
    departure(at(5), flight_number="3"),
    arrival(at(5), late=45, flight_number="4"),
]
APPLICATION_ARGS = {
    "-D": "60",
    "-N": "2",
    "--mode": "A",
    "--brokers": "broker:9092",
    "--database": "jdbc:postgresql://host/name",
    "--user": "someone",
    "--password": "made-up",
    "--alert-topic": "alerts",
    "--airports": "airports.csv",
}
INVALID_ARGS = [
    {"--mode": "B"},
    {"-D": "-1"},
    {"-N": "two"},
    {"--database": "host/name"},
]


def words(options: dict[str, str | None]) -> list[str]:
    return [
        arg
        for name, value in options.items()
        if value is not None
        for arg in (name, value)
    ]


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temporary directory containing every type of input."""
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "flights.csv").write_text(
        "\n".join(["header", *map(csv_line, EVENTS)])
    )
    airport_lines = (
        ",".join(f'"{airport.get(column, "")}"' for column in AIRPORT_SCHEMA)
        for airport in AIRPORTS
    )
    (tmp_path / "airports.csv").write_text("\n".join(airport_lines))
    FileStreamSource(spark, tmp_path / "events").add(*EVENTS)
    topics = {
        "csv": map(csv_line, EVENTS),
        "json": map(json_payload, EVENTS),
        "ports": map(json_payload, AIRPORTS),
    }
    for name, payloads in topics.items():
        FileStreamSource(spark, tmp_path / "topics" / name, MESSAGE_SCHEMA).send(
            *payloads
        )

    def run_command(command_line: str) -> None:
        _, job = cli.prepare_job(
            [arg.replace("~", str(tmp_path)) for arg in command_line.split()]
        )
        job(spark)

    return run_command


@pytest.fixture
def login(serving) -> str:
    return f"--database {serving.database.url} --user app --password made-up --table {serving.name}"


@pytest.mark.parametrize(
    "mistake", [*({name: None} for name in APPLICATION_ARGS), *INVALID_ARGS], ids=str
)
def test_run_rejects_missing_or_invalid_arguments_before_starting_spark(
    mistake, monkeypatch, capsys
):
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    monkeypatch.setattr(
        cli, "build_session", lambda name: pytest.fail("Spark was started")
    )
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", *words({**APPLICATION_ARGS, **mistake})])
    assert "usage:" in capsys.readouterr().err


def test_password_can_be_set_by_environment_variable(monkeypatch):
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    assert (
        cli.prepare_job(["run", *words({**APPLICATION_ARGS, "--password": None})])[0]
        == "run"
    )


@pytest.mark.parametrize(
    "name", [subcommand.name for subcommand in (*streams.COMMANDS, *batch.COMMANDS)]
)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.prepare_job([name, "--help"])
    assert f"punctuality {name}" in capsys.readouterr().out


@pytest.mark.parametrize(("mode", "stats_every"), [("A", 30_000), ("C", 60_000)])
def test_run_sets_trigger_intervals_and_exits_when_one_query_stops(
    spark, command, login, mode, stats_every
):
    topic_args = "--brokers folder:~/topics --flights-topic csv --alert-topic alerts --checkpoints ~/checkpoints"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            command,
            f"run -D 60 -N 2 --mode {mode} {topic_args} --airports ~/airports.csv {login}",
        )
        while (
            not future.done()
            and sum(query.lastProgress is not None for query in spark.streams.active)
            < 2
        ):
            time.sleep(0.2)
        alerts_query, stats_query = sorted(
            spark.streams.active, key=lambda query: query.name
        )
        intervals_ms = [
            query._jsq.streamingQuery().trigger().intervalMs()
            for query in (alerts_query, stats_query)
        ]
        alerts_query.stop()
        future.result(timeout=60)
    assert intervals_ms == [30_000, stats_every]
    assert spark.streams.active == []


def test_query_failure_stops_other_queries_and_propagates(spark, tmp_path, feed):
    def fail_batch(batch_df, load_id):
        raise OSError("the database is away")

    feed.add(departure(at(1)))
    stream_runner = StreamRunner(spark, str(tmp_path / "checkpoints"))
    healthy_query = stream_runner.start(
        "healthy", feed.stream().writeStream.format("noop")
    )
    with pytest.raises(StreamingQueryException, match="the database is away"):
        stream_runner.wait(
            healthy_query,
            stream_runner.start_loads("failing", feed.stream(), fail_batch),
        )
    assert not healthy_query.isActive


def test_backfill_populates_new_serving_table(spark, command, login, serving):
    command(
        f"backfill ~/files --airports ~/airports.csv {login}_new --rejects ~/rejects --load march"
    )
    assert (
        ServingTable(spark, Database(serving.database.url), f"{serving.name}_new")
        .read()
        .count()
        == 3
    )


STREAM_ARGS = "--checkpoints ~/checkpoints --backlog-only"
TOPIC_ARGS = f"{STREAM_ARGS} --brokers folder:~/topics"


@pytest.mark.parametrize(
    ("lines", "rows"),
    [
        ([f"json-events {TOPIC_ARGS} --json-topic json"], 5),
        ([f"event-counts {TOPIC_ARGS} --json-topic json"], 2),
        ([f"quarantine {TOPIC_ARGS} --flights-topic csv"], 5),
        ([f"drop-replays {TOPIC_ARGS} --flights-topic csv"], 5),
        ([f"unify-feeds {TOPIC_ARGS} --flights-topic csv --json-topic json"], 10),
        ([f"flight-pairing {STREAM_ARGS} --events ~/events"], 1),
        ([f"overdue-flights {STREAM_ARGS} --events ~/events"], 1),
        ([f"aircraft-status {STREAM_ARGS} --events ~/events"], 1),
        ([f"disruption-sessions {STREAM_ARGS} --events ~/events"], 1),
        (
            [
                f"destination-traffic {STREAM_ARGS} --events ~/events --airports ~/airports.csv"
            ],
            4,
        ),
        (["restate-stats --events ~/events --airports ~/airports.csv --load first"], 3),
        (["merge-flights --events ~/events --load first"], 4),
        (
            [
                f"airport-directory {TOPIC_ARGS} --airports-topic ports --output ~/directory",
                f"origin-lookup {TOPIC_ARGS} --json-topic json --directory ~/directory",
            ],
            5,
        ),
        (
            [
                "learn-thresholds --events ~/events -D 0 --load first --output ~/thresholds",
                f"adaptive-alerts -D 60 -N 1 {TOPIC_ARGS} --flights-topic csv --thresholds ~/thresholds",
            ],
            2,
        ),
    ],
    ids=lambda value: value[-1].split()[0] if isinstance(value, list) else "",
)
def test_command_writes_expected_row_count(spark, tmp_path, command, lines, rows):
    for command_line in (*lines[:-1], f"{lines[-1]} --output ~/output"):
        command(command_line)
    files = [str(file) for file in (tmp_path / "output").rglob("*.parquet")]
    assert spark.read.parquet(*files).count() == rows


def test_query_command_prints_or_writes_results(
    spark, tmp_path, command, odd_archive, capsys
):
    command(f"query airline_scorecard {odd_archive}")
    assert "on_time_share" in capsys.readouterr().out
    command(f"query airline_scorecard {odd_archive} --output ~/scorecard")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "scorecard")), "airline"
    ) == [("XA",), ("XB",)]
