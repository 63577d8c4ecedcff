"""Tests for batch alert queries on small synthetic inputs, with hand-computed expected results."""

from punctuality.plans import alerts
from tests.support.inputs import arrival, at, departure, minutes
from tests.support.results import collect_sorted_rows


def make_double_counted_arrival(event_time, late: float = 45, **fields: object) -> dict:
    """Build an arrival between two known airports, which counts twice and so triggers an alert on its own."""
    return arrival(event_time, late, start_airport="AAA", **fields)


def test_adjacent_windows_merge_into_one_episode_across_midnight(answer):
    events = [
        make_double_counted_arrival(at(1, "23:51")),
        make_double_counted_arrival(at(2, "00:06")),
        make_double_counted_arrival(at(2, "00:07")),
        make_double_counted_arrival(at(2, "00:26")),
    ]
    assert collect_sorted_rows(answer(alerts.alert_episodes, events)) == [
        ("CCC", at(1, "23:45"), at(2, "00:15"), 4, 4),
        ("CCC", at(2, "00:20"), at(2, "00:35"), 2, 2),
    ]


def test_threshold_sweep_excludes_thirty_minutes_and_includes_upper_bound(answer):
    events = [
        make_double_counted_arrival(at(1), 30),
        make_double_counted_arrival(at(1), -60),
        arrival(at(1), 61, dest_airport=None),
    ]
    rows = collect_sorted_rows(answer(alerts.alert_threshold_sweep, events))
    assert len(rows) == 24
    assert [row for row in rows if row[2:] != (0, 0)] == [
        (30, 1, 2, 1),
        (30, 2, 2, 1),
        (60, 1, 4, 1),
        (60, 2, 2, 1),
        (120, 1, 4, 1),
        (120, 2, 2, 1),
    ]


def test_contributing_arrivals_are_listed_once_per_alert_window(answer):
    events = [
        make_double_counted_arrival(at(1, "12:00")),
        make_double_counted_arrival(at(1, "12:09"), -90),
        make_double_counted_arrival(at(1, "12:05"), 91),
        make_double_counted_arrival(at(1, "12:15")),
    ]
    assert collect_sorted_rows(answer(alerts.alert_contributing_arrivals, events)) == [
        (at(1, "12:00"), "CCC", 4, 1, "XA", "1", "AAA", 2700),
        (at(1, "12:00"), "CCC", 4, 2, "XA", "1", "AAA", -5400),
    ]


def test_inbound_interval_includes_departure_time_and_excludes_arrival_time(answer):
    arrival_schedule = {"scheduled_arrival_time": at(1, "12:00")}
    second_flight = {"flight_number": "2", "scheduled_departure_time": at(1, "10:40")}
    events = [
        departure(at(1, "09:00"), **arrival_schedule),
        departure(at(1, "10:40"), **arrival_schedule, **second_flight),
    ]
    events.append(arrival(at(1, "11:10"), **second_flight))
    expected = [
        (at(1, time_of_day), "CCC", 2) for time_of_day in ("10:40", "10:50", "11:00")
    ]
    assert collect_sorted_rows(answer(alerts.inbound_flight_alerts, events)) == expected


def test_alert_covers_departures_from_issue_time_to_one_hour_later_inclusive(answer):
    delays_by_time = {
        "12:09:59": 31,
        "12:10": 31,
        "12:40": 30,
        "13:15": 0,
        "13:15:00.5": 0,
    }
    events = [
        departure(at(1, time_of_day) + minutes(delay), delay, start_airport="CCC")
        for time_of_day, delay in delays_by_time.items()
    ]
    assert collect_sorted_rows(
        answer(
            alerts.alert_hit_rate,
            [
                make_double_counted_arrival(at(1, "12:01")),
                *events,
                departure(at(1, "12:30")),
            ],
        )
    ) == [
        ("CCC", 5, 3, 2, 1, 1 / 3, 0.5),
        ("ZZZ", 1, 0, 0, 0, None, None),
    ]
