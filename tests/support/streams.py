"""Helpers for running streaming queries, simulating failures and inspecting state."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from punctuality.streaming.runner import StreamRunner


def run(
    runner: StreamRunner, start_job: Callable[..., StreamingQuery], *args: object
) -> StreamingQuery:
    """Start or resume a job and return its query after all available input has been processed."""
    query = start_job(runner, *args)
    runner.wait(query)
    return query


def simulate_crash_before_last_commit(runner: StreamRunner) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the sink write, forcing a batch replay."""
    for commits_dir in Path(runner.checkpoint_root).glob("*/commits"):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def count_state_rows(query: StreamingQuery) -> int:
    """Return the total number of state store rows after the query's last batch."""
    return sum(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    )


def read_join_state(runner: StreamRunner, query_name: str, side: str) -> DataFrame:
    """Read the ``key`` and ``value`` of the state rows on the ``left`` or ``right`` side of a stream-stream join."""
    return (
        runner.spark.read.format("statestore")
        .option("joinSide", side)
        .load(f"{runner.checkpoint_root}/{query_name}")
    )
