"""Test that every built-in query with reference SQL matches the result of running that SQL in DuckDB."""

import inspect
from datetime import datetime, timedelta

import pytest

from punctuality.plans.catalogue import discover_queries
from tests.support.inputs import (
    AIRPORTS,
    arrival,
    csv_line,
    departure,
    make_messages,
    numbered,
    write_archive,
)
from tests.support.results import assert_same_result, run_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
WITHOUT_SQL = [name for name, statement in SQL_STATEMENTS.items() if not statement]


@pytest.mark.parametrize(
    "name", [name for name, statement in SQL_STATEMENTS.items() if statement]
)
def test_query_matches_reference_sql(spark, archive, name):
    assert_same_result(
        QUERIES[name](spark, archive), run_sql(archive, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_adaptive_alerts",
        "stream_destination_traffic",
        "stream_disruption_sessions",
        "stream_flight_pairing",
        "stream_overdue_flights",
    ],
)
def test_watermarked_stream_includes_pre_epoch_events(spark, tmp_path, name):
    departure_time = datetime(1969, 7, 16, 13, 32)
    later_time = datetime(1969, 7, 24)
    arrival_event = arrival(
        departure_time + timedelta(hours=2),
        late=45,
        scheduled_departure_time=departure_time,
    )
    events = [
        departure(departure_time),
        arrival_event,
        departure(departure_time, flight_number="2"),
        departure(later_time),
        arrival(later_time, late=45),
    ]
    messages = make_messages(map(csv_line, [*events, arrival_event]))
    tables = {
        "flight_events": numbered(events),
        "flight_messages": messages,
        "airports": AIRPORTS,
    }
    archive = write_archive(tmp_path, tables)
    expected = run_sql(archive, SQL_STATEMENTS[name])
    assert expected.num_rows
    assert_same_result(QUERIES[name](spark, archive), expected)


@pytest.mark.parametrize(
    "name", [*WITHOUT_SQL, "publish_flight_files", "late_event_audit"]
)
def test_empty_archive_returns_no_rows(spark, tmp_path, name):
    """These queries iterate, fit models or write data before returning, so they could fail on empty input."""
    assert QUERIES[name](spark, write_archive(tmp_path, {})).isEmpty()


def test_only_approximate_model_graph_and_nondeterministic_queries_lack_sql():
    """Other test modules validate these queries using brute-force results and holdout accuracy."""
    modules = {QUERIES[name].__module__.rpartition(".")[2] for name in WITHOUT_SQL}
    assert modules == {"estimates", "predictions", "network", "ingestion"}
