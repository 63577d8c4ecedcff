"""Tests for missed connection counts: high-volume hubs, edge-case rows, and the amount of data scanned and sorted."""

import random

import pytest

from punctuality.operators import connections, ordered
from punctuality.plans.flights import MISSED_CONNECTIONS_SQL, missed_connections
from punctuality.schemas import FLIGHT_KEY
from punctuality.workspace import materialize
from tests.support.inputs import (
    arrival,
    at,
    departure,
    minutes,
    numbered,
    write_archive,
)
from tests.support.results import assert_same_result, collect_sorted_rows, run_sql


def make_outbound_departure(
    flight_suffix: object, after: float, late: float = 0, **fields: object
) -> dict:
    """Build a departure from CCC scheduled ``after`` minutes past midnight."""
    return (
        departure(
            at(2) + minutes(after + late),
            late,
            flight_number=f"D{flight_suffix}",
            start_airport="CCC",
        )
        | fields
    )


def make_inbound_arrival(
    flight_suffix: object, after: float, late: float = 0, **fields: object
) -> dict:
    return (
        arrival(at(2) + minutes(after + late), late, flight_number=f"A{flight_suffix}")
        | fields
    )


@pytest.mark.usefixtures("tiny_slices")
def test_counts_match_naive_join_for_all_range_lengths_and_alignments(spark, tmp_path):
    rng = random.Random(5)
    events = [
        make_outbound_departure(i, i / 4, rng.randint(-5, 90)) for i in range(1100)
    ]
    events += [
        make_inbound_arrival(i, i / 4, rng.randint(-20, 260)) for i in range(-730, 1000)
    ]
    events += [
        make_outbound_departure(i, 60, i % 9, airline="XB") for i in range(256)
    ] + [make_inbound_arrival(0, 0, 34, airline="XB")]
    archive = write_archive(tmp_path, {"flight_events": numbered(events)})
    assert_same_result(
        missed_connections(spark, archive), run_sql(archive, MISSED_CONNECTIONS_SQL)
    )


def test_events_are_scanned_once_and_short_ranges_are_not_sorted_again(
    answer, monkeypatch, capsys
):
    materialized_dfs = []

    def materialize_spy(df, label):
        df.explain()
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    for module in (connections, ordered):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    events = [
        *(make_outbound_departure(i, 30 + i) for i in range(40)),
        make_inbound_arrival(1, 0, 10),
    ]
    assert collect_sorted_rows(answer(missed_connections, events)) == [
        ("CCC", at(2), 1, 40, 10, 0)
    ]
    assert (
        sum(
            "FileScan" in line and "info_type" in line
            for line in capsys.readouterr().out.splitlines()
        )
        == 1
    )
    assert sum(df.count() for df in materialized_dfs) < 3 * len(events)


def test_incomplete_events_are_dropped_and_duplicate_ids_merge_only_arrivals(answer):
    events = [
        make_outbound_departure(1, 40, event_id=900),
        make_outbound_departure(1, 40, event_id=900),
        make_outbound_departure(2, 40, event_id=900),
        make_outbound_departure(3, 90),
    ]
    events += [
        make_inbound_arrival(1, 0, 20, event_id=901),
        make_inbound_arrival(2, 0, event_id=901),
        make_inbound_arrival(3, 0, 100),
    ]
    events += [
        make_outbound_departure(4, 40),
        make_outbound_departure(4, 40, departure_time=None),
        make_inbound_arrival(4, 0),
        make_inbound_arrival(4, 0, arrival_time=None),
    ]
    for column in (*FLIGHT_KEY, "info_type", "event_id"):
        events += [
            make_outbound_departure(column, 40, **{column: None}),
            make_inbound_arrival(column, 0, **{column: None}),
        ]
    events += [
        make_inbound_arrival(5, 0, dest_airport=None),
        make_inbound_arrival(6, 0, scheduled_arrival_time=None),
    ]
    events += [
        make_outbound_departure(7, 40, airline="", start_airport=""),
        make_inbound_arrival(7, 0, airline="", dest_airport=""),
    ]
    assert collect_sorted_rows(answer(missed_connections, events)) == [
        ("", at(2), 1, 1, 0, 0),
        ("CCC", at(2), 2, 9, 5, 1),
    ]


def test_empty_input_returns_no_rows(answer):
    assert answer(missed_connections).isEmpty()
