"""Shared pytest fixtures, including the Spark session and sample archives."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from punctuality.schemas import MESSAGE_SCHEMA
from punctuality.session import SLICE_ROWS_SETTING, overridden
from punctuality.sinks.database import get_embedded_database
from punctuality.sinks.serving import ServingTable
from punctuality.streaming.runner import LOCAL_CHECKPOINT_SETTINGS, StreamRunner
from punctuality.workspace import SHARED_FOLDER_SETTING
from tests.support.inputs import AIRPORTS, FileStreamSource, numbered, write_archive
from tests.support.odd_archive import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(SHARED_FOLDER_SETTING, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_archive(sample_folder: str) -> str:
    return os.path.join(sample_folder, "sf0.01")


@pytest.fixture(scope="session")
def large_archive(sample_folder: str) -> str:
    return os.path.join(sample_folder, "sf0.1")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(params=["sample_archive", "odd_archive"])
def archive(request: pytest.FixtureRequest) -> str:
    """Provide the realistic archive and the edge-case one, whose groups are all treated as too large for one task."""
    if request.param == "odd_archive":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(request.param)


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a helper that runs a query on an archive of the given events, default airports and any extra tables."""

    def run_query(
        query: Callable[..., DataFrame],
        events: Iterable[dict] = (),
        **tables: list[dict],
    ) -> DataFrame:
        default_tables = {"flight_events": numbered(events), "airports": AIRPORTS}
        return query(spark, write_archive(tmp_path, default_tables | tables))

    return run_query


@pytest.fixture
def runner(spark: SparkSession, tmp_path: Path) -> StreamRunner:
    """Return a runner whose queries stop after processing the backlog and resume from their checkpoint on restart."""
    return StreamRunner(
        spark,
        str(tmp_path / "checkpoints"),
        backlog_only=True,
        settings=LOCAL_CHECKPOINT_SETTINGS,
    )


@pytest.fixture
def feed(spark: SparkSession, tmp_path: Path) -> FileStreamSource:
    """Return a streaming source of typed events."""
    return FileStreamSource(spark, tmp_path / "feed")


@pytest.fixture
def topic(spark: SparkSession, tmp_path: Path) -> FileStreamSource:
    """Return a streaming source of raw messages."""
    return FileStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)


@pytest.fixture
def serving(spark: SparkSession) -> ServingTable:
    table = ServingTable(
        spark, get_embedded_database(spark), f"delays_{uuid.uuid4().hex}"
    )
    table.create()
    return table


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the slice size so that a group of a few dozen rows is treated as too large for one task."""
    with overridden(spark, {SLICE_ROWS_SETTING: "32"}):
        yield
