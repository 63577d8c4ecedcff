"""Test the reports on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from punctuality.plans import reports, statistics
from punctuality.schemas import MEASURES
from tests.support.inputs import AIRPORTS, arrival, at, departure
from tests.support.results import collect_sorted_rows


def test_local_hour_stats_merge_repeated_dst_hour_and_default_to_utc(answer):
    airports = [
        {"iata": "AAA", "timezone_name": name}
        for name in ("America/Bogus", "America/New_York", "Europe/Paris")
    ]
    dst_end_cases = [
        (datetime(2025, 11, 2, hour, 30), delay)
        for hour, delay in ((5, 2), (6, -3), (7, 1))
    ]
    events = [
        departure(event_time, delay, start_airport="AAA")
        for event_time, delay in [*dst_end_cases, (at(2, "04:59"), 0)]
    ]
    result = answer(
        reports.airport_local_hour_stats,
        [*events, departure(at(2, "04:59"))],
        airports=airports,
    )
    assert collect_sorted_rows(result) == [
        ("AAA", date(2025, 3, 1), 23, "America/New_York", 1, 0),
        ("AAA", date(2025, 11, 2), 1, "America/New_York", 2, 120),
        ("AAA", date(2025, 11, 2), 2, "America/New_York", 1, 60),
        ("ZZZ", date(2025, 3, 2), 4, "UTC", 1, 0),
    ]


def test_rolling_week_uses_calendar_days_and_weights_by_event_count(answer):
    events = [
        arrival(at(day), delay)
        for day, delay in ((1, 1), (1, 2), (7, 6), (8, -2), (15, 5), (29, 7))
    ]
    assert collect_sorted_rows(answer(reports.airport_rolling_week, events)) == [
        ("CCC", at(1), 2, 2, 90.0, None),
        ("CCC", at(7), 1, 3, 180.0, None),
        ("CCC", at(8), 1, 2, 120.0, 90.0),
        ("CCC", at(15), 1, 1, 300.0, 120.0),
        ("CCC", at(29), 1, 1, 420.0, None),
    ]


def test_outlier_detection_requires_seven_days_and_nonzero_mad(answer):
    daily_delays = {
        "AAA": [1, 2, 3, 4, 5, 6, 7, 60],
        "BBB": [1, 2, 3, 4, 5, 60],
        "CCC": [1, 1, 1, 1, 1, 1, 60],
    }
    events = [
        arrival(at(day), delay, dest_airport=code)
        for code in daily_delays
        for day, delay in enumerate(daily_delays[code], 1)
    ]
    score = pytest.approx((3600 - 270) / (1.4826 * 120))
    assert collect_sorted_rows(answer(reports.unusual_airport_days, events)) == [
        ("AAA", at(8), 3600.0, 270.0, score)
    ]


def test_worst_airports_break_ties_by_code_and_compute_share_of_state_total(answer):
    delays = {"DDD": 4, "BBB": 2, "AAA": 2, "CCC": 2, "EEE": -9}
    events = [
        arrival(at(1), delay, dest_airport=code)
        for code, delay in {**delays, "YYY": 50}.items()
    ]
    airports = [{"iata": code, "state": "NY"} for code in delays]
    assert collect_sorted_rows(
        answer(reports.worst_airports_per_state, events, airports=airports)
    ) == [
        (at(1), "NY", 1, "DDD", 240, 0.4),
        (at(1), "NY", 2, "AAA", 120, 0.2),
        (at(1), "NY", 3, "BBB", 120, 0.2),
    ]


def test_flow_matrix_uses_min_state_and_exclusive_late_threshold(answer):
    events = [arrival(at(1), delay, start_airport="AAA") for delay in (30, 31)]
    events += [arrival(at(1), arrival_time=None, dest_airport=None), departure(at(1))]
    result = answer(
        reports.state_flow_matrix,
        events,
        airports=[*AIRPORTS, {"iata": "AAA", "state": "NJ"}],
    )
    assert collect_sorted_rows(result) == [
        (None, None, 1, 0, None),
        ("NJ", "CA", 2, 1, 1830.0),
    ]


def test_route_percentiles_are_discrete_and_computed_per_direction(answer):
    events = [arrival(at(1), delay) for delay in range(-1, 9)]
    events.append(arrival(at(1), 2, start_airport="CCC", dest_airport="ZZZ"))
    assert collect_sorted_rows(answer(reports.route_delay_percentiles, events)) == [
        ("CCC", "ZZZ", 1, 120, 120, 120, 120),
        ("ZZZ", "CCC", 10, 180, 420, 480, 480),
    ]


def test_delay_cause_breakdown_counts_only_positive_delays(answer):
    events = [
        arrival(at(1), weather_delay=10, airline_delay=10, security_delay=0),
        arrival(at(1), weather_delay=20, airline_delay=-5),
        arrival(at(1), late_aircraft_delay=7, dest_airport="YYY"),
        departure(at(1), weather_delay=99),
    ]
    assert collect_sorted_rows(answer(reports.delay_cause_breakdown, events)) == [
        (None, "late_aircraft", 1, 7, 1.0),
        ("CA", "airline", 1, 10, 0.25),
        ("CA", "weather", 2, 30, 0.75),
    ]


def test_rollup_starts_weeks_on_monday_and_distinguishes_null_state_from_subtotal(
    answer,
):
    events = [
        departure(at(2, "23:59:59"), 1),
        arrival(at(3), -2),
        departure(at(3), 3, dest_airport="YYY"),
    ]
    first_week = date(2025, 2, 24)
    second_week = date(2025, 3, 3)
    assert collect_sorted_rows(answer(statistics.state_stats_rollup, events)) == [
        ("all", None, None, 2, 240, 1, 120),
        ("state", None, None, 1, 180, 0, 0),
        ("state", "CA", None, 1, 60, 1, 120),
        ("state_week", None, second_week, 1, 180, 0, 0),
        ("state_week", "CA", first_week, 1, 60, 0, 0),
        ("state_week", "CA", second_week, 0, 0, 1, 120),
        ("week", None, first_week, 1, 60, 0, 0),
        ("week", None, second_week, 1, 180, 1, 120),
    ]


def test_stats_by_role_group_by_event_location_and_sum_only_positive_delays(answer):
    events = [
        departure(at(1), 5, start_airport="AAA"),
        arrival(at(1), -5, start_airport="AAA"),
        arrival(at(1), 2),
    ]
    assert collect_sorted_rows(
        answer(statistics.daily_state_stats_by_role, events), "state", *MEASURES
    ) == [
        ("CA", 0, 0, 2, 120),
        ("NY", 1, 300, 0, 0),
    ]


def test_stats_without_replays_count_only_latest_event_version(answer):
    events = [
        departure(at(1, "10:05"), 5),
        departure(at(1, "10:07"), 7),
        *[departure(at(1), 1, airline=None)] * 2,
    ]
    assert collect_sorted_rows(
        answer(statistics.daily_state_stats_without_replays, events), *MEASURES
    ) == [(3, 540, 0, 0)]
