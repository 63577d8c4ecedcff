"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from punctuality.jobs.incremental import (
    upsert_aircraft_summaries,
    aircraft_summary_table,
)
from punctuality.operators import sketches
from punctuality.plans import estimates
from tests.support import brute_force
from tests.support.inputs import create_airports_df, arrival, at, create_events_df
from tests.support.results import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_archive", "odd_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, archive):
    abs_delays = defaultdict(list)
    for event in brute_force.read_archived_events(
        archive, "A", "dest_airport", "order_column", "scheduled_arrival_time"
    ):
        delay = brute_force.diff_seconds(
            event["order_column"], event["scheduled_arrival_time"]
        )
        abs_delays[event["dest_airport"]].append(abs(delay))

    actual_rows = collect_sorted_rows(estimates.approx_delay_quantiles(spark, archive))
    assert {row[0]: row[1] for row in actual_rows} == {
        airport: len(values) for airport, values in abs_delays.items()
    }
    for airport, count, *quantiles in actual_rows:
        sorted_delays = sorted(abs_delays[airport])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def test_distinct_aircraft_estimate_is_within_ten_percent(spark, archive):
    reference_sql = """
        SELECT state, day, count(*), count(DISTINCT tail_number)
        FROM (SELECT *, date_trunc('day', order_column)::TIMESTAMP AS day FROM flight_events)
        LEFT JOIN (SELECT iata, min(state) AS state FROM airports GROUP BY iata) ON iata = dest_airport
        WHERE info_type = 'A' AND day IS NOT NULL AND tail_number <> '' GROUP BY state, ROLLUP (day)"""
    actual_rows = collect_sorted_rows(
        estimates.approx_distinct_aircraft(spark, archive)
    )
    exact_rows = collect_sorted_rows(run_sql(archive, reference_sql))
    assert [row[:3] for row in actual_rows] == [row[:3] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(actual_rows, exact_rows, strict=True):
        assert estimate >= 1
        assert estimate == pytest.approx(exact_count, rel=0.1, abs=2)


def test_stored_sketches_stay_small_and_merge_across_loads(spark, tmp_path):
    table = aircraft_summary_table(spark, str(tmp_path))
    for load_id, tail_numbers in {
        "first": range(20_000),
        "second": range(10_000, 30_000),
    }.items():
        arrivals_df = create_events_df(
            spark, (arrival(at(2), tail_number=f"N{number}") for number in tail_numbers)
        )
        upsert_aircraft_summaries(
            table, arrivals_df, create_airports_df(spark), load_id
        )

    ((sketch,),) = collect_sorted_rows(table.read(), "sketch")
    assert len(sketch) < 9000
    expected = [
        ("CA", day, 40_000, pytest.approx(30_000, rel=0.05)) for day in (None, at(2))
    ]
    assert (
        collect_sorted_rows(sketches.estimate_distinct_aircraft(table.read()))
        == expected
    )


def assert_heavy_routes(
    actual_rows: list[tuple], exact_counts: Counter, min_share: float
) -> None:
    tolerance = min_share / 2 * exact_counts.total()
    estimated_counts = {(origin, dest): count for origin, dest, count in actual_rows}
    assert len(estimated_counts) == len(actual_rows)
    assert {
        route for route, count in exact_counts.items() if count >= 2 * tolerance
    } <= estimated_counts.keys()
    assert all(
        exact_counts[route] >= tolerance
        and abs(count - exact_counts[route]) <= tolerance
        for route, count in estimated_counts.items()
    )


def test_heavy_late_routes_include_all_frequent_routes_and_exclude_rare_ones(
    spark, archive
):
    exact_counts = Counter(
        (event["start_airport"], event["dest_airport"])
        for event in brute_force.read_late_arrivals(archive)
    )
    assert_heavy_routes(
        collect_sorted_rows(estimates.approx_heavy_late_routes(spark, archive)),
        exact_counts,
        0.002,
    )


def test_heavy_late_routes_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = Counter({(f"R{number}", "CCC"): 1 for number in range(30_000)})
    exact_counts.update({('"', "a,b"): 12_000, ("", "AAA"): 10_500, ("AAA", ""): 5_000})
    late_arrivals = (
        arrival(at(2), late=45, start_airport=origin, dest_airport=dest)
        for origin, dest in exact_counts.elements()
    )
    assert_heavy_routes(
        collect_sorted_rows(
            sketches.find_frequent_late_routes(
                create_events_df(spark, late_arrivals), 0.18
            )
        ),
        exact_counts,
        0.18,
    )
