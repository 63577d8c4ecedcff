"""Test the graph queries against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime
from unittest.mock import Mock

import pytest

from punctuality.operators.components import connected_components
from punctuality.operators.network import find_earliest_arrivals
from punctuality.operators.pagerank import pagerank
from punctuality.plans import network
from punctuality.workspace import materialize
from tests.support import brute_force
from tests.support.inputs import arrival, at, create_events_df, create_df_from_rows
from tests.support.results import sort_rows, collect_sorted_rows

EDGE_SCHEMA = {"source": "string", "target": "string", "weight": "bigint"}


@pytest.mark.parametrize("tables", ["sample_archive", "odd_archive"])
def test_airport_pagerank_matches_brute_force(spark, request, tables):
    archive = request.getfixturevalue(tables)
    departures = brute_force.read_archived_events(
        archive, "D", "start_airport", "dest_airport"
    )
    routes = ((event["start_airport"], event["dest_airport"]) for event in departures)
    expected = brute_force.pagerank(
        Counter(route for route in routes if route[0] != route[1])
    )
    assert dict(
        collect_sorted_rows(network.airport_pagerank(spark, archive))
    ) == pytest.approx(expected, abs=1e-9)


def test_pagerank_with_dangling_nodes_converges_in_few_iterations(spark, monkeypatch):
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr("punctuality.operators.pagerank.materialize", materialize_spy)
    rng = random.Random(5)
    nodes = [f"n{i}" for i in range(24)]
    edges = Counter(
        (rng.choice(nodes[:20]), rng.choice([*nodes, *["hub"] * 8])) for _ in range(150)
    )
    edges["never reached", "hub"] = 1
    edges_df = create_df_from_rows(
        spark, EDGE_SCHEMA, ((*edge, weight) for edge, weight in edges.items())
    )
    scores_df = pagerank(edges_df, tolerance=1e-7)
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        brute_force.pagerank(edges), abs=1e-7
    )
    assert 3 < materialize_spy.call_count < 30


@pytest.mark.parametrize(
    "settings", [{"damping": 1}, {"damping": -0.1}, {"tolerance": 0}]
)
def test_pagerank_rejects_invalid_damping_or_tolerance(spark, settings):
    with pytest.raises(ValueError, match="damping"):
        pagerank(create_df_from_rows(spark, EDGE_SCHEMA, []), **settings)


def test_earliest_arrivals_match_brute_force(spark, archive):
    legs = brute_force.read_archived_events(
        archive, "A", "start_airport", "dest_airport", "departure_time", "arrival_time"
    )
    expected = brute_force.earliest_arrivals(legs, "QXH", datetime(2025, 2, 18))
    assert (
        dict(collect_sorted_rows(network.earliest_arrival_from_hub(spark, archive)))
        == expected
    )


def test_connections_require_30_minute_layover_and_can_beat_direct_flight(spark):
    def make_leg(
        origin: str, destination: str, departure_time: str, arrival_time: str
    ) -> dict:
        return arrival(
            at(2, arrival_time),
            start_airport=origin,
            dest_airport=destination,
            departure_time=at(2, departure_time),
        )

    legs = [
        make_leg("HUB", "TOO EARLY", "05:59", "07:00"),
        make_leg("HUB", "A", "06:00", "07:00"),
        make_leg("A", "MISSED", "07:29:59.5", "08:00"),
        make_leg("A", "B", "07:30", "08:00"),
        make_leg("HUB", "B", "06:00", "12:00"),
        make_leg("B", "C", "08:30", "09:00"),
        make_leg("B", "HUB", "08:30", "09:00"),
        make_leg("B", "BACKWARDS", "09:00", "09:00"),
    ]
    arrivals_df = find_earliest_arrivals(
        create_events_df(spark, legs), "HUB", "2025-03-02 06:00"
    )
    assert collect_sorted_rows(arrivals_df) == [
        ("A", at(2, "07:00")),
        ("B", at(2, "08:00")),
        ("C", at(2, "09:00")),
    ]


def test_disruption_clusters_match_breadth_first_search(spark, archive):
    def make_node(time: datetime, airport: str) -> tuple[datetime, str]:
        return time.replace(minute=0, second=0, microsecond=0), airport

    edges = (
        (
            make_node(event["departure_time"], event["start_airport"]),
            make_node(event["arrival_time"], event["dest_airport"]),
        )
        for event in brute_force.read_late_arrivals(archive, "departure_time")
    )
    expected = [
        (airport, hour, *reversed(min(cluster)), len(cluster))
        for cluster in brute_force.find_connected_components(edges)
        for hour, airport in cluster
    ]
    assert collect_sorted_rows(
        network.disruption_clusters(spark, archive)
    ) == sort_rows(expected)


@pytest.mark.usefixtures("tiny_slices")
def test_connected_components_handles_long_path_star_and_cycles(spark):
    path = random.Random(9).sample(range(1000, 1600), 600)
    star = [(0, leaf) for leaf in range(1, 300)]
    cycles = [(2000, 2000), (2001, 2002), (2002, 2001)]
    edges = [*itertools.pairwise(path), *star, *cycles]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(
            create_df_from_rows(spark, {"a": "bigint", "b": "bigint"}, edges)
        )
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, brute_force.find_connected_components(edges))
    )
