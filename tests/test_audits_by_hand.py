"""Tests for feed and airport audits on small synthetic inputs, with hand-computed expected results."""

import math

import pytest

from punctuality.plans import airports, feed_health, ingestion, quality
from punctuality.settings import AlertRule
from punctuality.streaming.alerts import alert_window_table, start_alert_log
from tests.support.inputs import (
    create_airports_df,
    arrival,
    at,
    csv_line,
    departure,
    json_payload,
    make_messages,
    minutes,
)
from tests.support.results import collect_sorted_rows
from tests.support.streams import run


def airport_messages(*records: tuple[int, dict]) -> list[dict]:
    """Build messages for airport AAA with increasing offsets from (day received, record) pairs."""
    return [
        {
            "msg_offset": offset,
            "msg_time": at(day),
            "payload": json_payload({"iata": "AAA", **record}),
        }
        for offset, (day, record) in enumerate(records)
    ]


def test_airport_history_starts_new_version_when_attributes_change_or_revert(answer):
    old = {"name": "Old"}
    new = {"name": "Old", "state": "NY"}
    messages = airport_messages(
        (2, {**old, "altitude": 5}), (1, old), (3, new), (3, old), (4, {"iata": None})
    )
    assert collect_sorted_rows(
        answer(airports.airport_history, airport_messages=messages)
    ) == [
        ("AAA", 1, "Old", None, None, at(1), at(3), 2),
        ("AAA", 2, "Old", None, "NY", at(3), at(3), 1),
        ("AAA", 3, "Old", None, None, at(3), None, 1),
    ]


def test_as_of_join_uses_latest_record_at_or_before_departure(answer):
    messages = airport_messages(
        (2, {"name": "First", "city": "Town"}),
        (2, {"name": "Second"}),
        (9, {"name": "Third"}),
    )
    events = [
        departure(event_time, start_airport="AAA")
        for event_time in (at(1, "23:59:59"), at(2), at(8))
    ] + [departure(at(9))]
    result_df = answer(airports.origin_airport_as_of, events, airport_messages=messages)
    assert collect_sorted_rows(
        result_df, "event_id", "airport_offset", "name", "city"
    ) == [
        (1, None, None, None),
        (2, 1, "Second", None),
        (3, 1, "Second", None),
        (4, None, None, None),
    ]


def test_late_event_audit_flags_lag_over_five_minutes_and_closes_day_after_24_hours(
    answer,
):
    event_times = (at(3), at(2, "23:55"), at(2, "23:54:59"), at(1, "23:59:59"))
    assert collect_sorted_rows(
        answer(quality.late_event_audit, map(departure, event_times))
    ) == [
        (3, event_times[2], at(3), 301, False),
        (4, event_times[3], at(3), 86_401, True),
    ]


def test_late_wait_sweep_matches_arrivals_dropped_by_alert_stream(
    spark, tmp_path, answer, runner, feed
):
    arrival_times = ("12:01", "12:09:59", "12:02", "12:10", "12:03", "12:06", "14:00")
    events = [
        departure(at(1, "13:00")),
        *(
            arrival(at(1, time_of_day), 45, dest_airport=time_of_day)
            for time_of_day in arrival_times
        ),
    ]
    sweep_df = answer(quality.late_wait_sweep, events).filter("wait_seconds <= 900")
    assert collect_sorted_rows(sweep_df) == [
        (0, 6, 3, 0),
        (60, 6, 2, 0),
        (300, 6, 1, 0),
        (900, 6, 0, 0),
    ]

    window_table = alert_window_table(spark, str(tmp_path / "windows"))
    for event in events:
        feed.add(event)
        run(
            runner,
            start_alert_log,
            feed.stream(),
            create_airports_df(spark),
            AlertRule(60, 1),
            window_table,
        )
    assert collect_sorted_rows(
        window_table.read().groupBy("dest_airport").count().filter("count < 2")
    ) == [("12:03", 1)]


def test_airport_code_audit_flags_unknown_duplicate_and_missing_state(answer):
    airport_records = [
        {"iata": "AAA", "state": "NY"},
        {"iata": "BBB"},
        *[{"iata": "CCC", "state": "CA"}] * 2,
    ]
    routes = [("AAA", "CCC"), ("CCC", "CCC"), ("aaa", "BBB"), ("", None)]
    events = [
        departure(at(1), start_airport=origin, dest_airport=dest)
        for origin, dest in routes
    ]
    assert collect_sorted_rows(
        answer(quality.airport_code_audit, events, airports=airport_records)
    ) == [
        ("", "unknown", 0, 1, 0),
        ("BBB", "no_state", 1, 0, 1),
        ("CCC", "duplicate", 2, 1, 2),
        ("aaa", "unknown", 0, 1, 0),
    ]


def test_edition_changes_are_classified_by_code_then_state_then_label(answer):
    old_entries = [("AAA", "Same"), ("BBB", "Once"), ("CCC", "Old"), ("DDD", None)]
    old_records = [{"iata": code, "name": name} for code, name in old_entries]
    new_entries = [
        ("AAA", "Same"),
        ("BBB", "Once"),
        ("BBB", "Once"),
        ("CCC", "New"),
        ("ZZZ", ""),
        ("", "No code"),
    ]
    lines = [
        {"line_no": line_no, "line_text": f"9,{name},,,{code}"}
        for line_no, (code, name) in enumerate(new_entries, 1)
    ]
    events = [departure(at(1)), departure(at(1), start_airport="CCC")]
    assert collect_sorted_rows(
        answer(
            quality.airport_edition_changes,
            events,
            airports=old_records,
            airport_lines=lines,
        )
    ) == [
        ("BBB", "states", 1, 2, 0),
        ("CCC", "labels", 1, 1, 2),
        ("DDD", "removed", 1, 0, 0),
        ("ZZZ", "added", 0, 1, 1),
    ]


def test_great_circle_distance_tolerance_is_one_mile_plus_ten_percent(answer):
    locations = [
        ("ZZZ", 0.0, 0.0),
        ("ZZZ", -91.0, 0.0),
        ("CCC", 0.0, 90.0),
        ("CCC", 1.0, 0.0),
    ]
    airport_records = [
        dict(zip(("iata", "latitude", "longitude"), location)) for location in locations
    ]
    events = [
        departure(at(1), distance=miles) for miles in (6841, 6842, 5596, 5595, None)
    ]
    events += [departure(at(1), distance=miles, dest_airport="ZZZ") for miles in (1, 2)]
    assert collect_sorted_rows(
        answer(quality.route_distance_check, events, airports=airport_records)
    ) == [
        ("ZZZ", "CCC", pytest.approx(3958.8 * math.pi / 2), 4, 2),
        ("ZZZ", "ZZZ", 0.0, 2, 1),
    ]


def test_feed_latency_is_grouped_by_hour_received(answer):
    events = [
        departure(at(1, "09:55"), received_at=at(1, "09:55") + minutes(lag))
        for lag in (1, 2, 4, 5)
    ]
    assert collect_sorted_rows(answer(feed_health.feed_latency_by_hour, events)) == [
        (at(1, "09:00"), 3, 120, 240, 240, 240),
        (at(1, "10:00"), 1, 300, 300, 300, 300),
    ]


def test_cancelled_flight_is_not_counted_as_missing_arrival(answer):
    event_types = {"1": "DA", "2": "A", "3": "D", "4": "DC", "5": "DD"}
    events = [
        departure(at(1), flight_number=number, info_type=event_type)
        for number in event_types
        for event_type in event_types[number]
    ]
    assert collect_sorted_rows(answer(feed_health.feed_completeness, events)) == [
        ("XA", at(1), 5, 1, 2)
    ]


def test_event_corrections_compare_first_and_last_versions(answer):
    events = [departure(at(1) + minutes(delay), delay) for delay in (5, 9, 3)] + [
        arrival(at(1, "01:00"))
    ]
    assert collect_sorted_rows(answer(feed_health.event_corrections, events)) == [
        ("XA", "1", "ZZZ", at(1), "D", 3, 1, 3, -120)
    ]


def test_field_profile_counts_missing_empty_invalid_and_valid_values(answer):
    messages = make_messages([None, "XA", "XA,", "XA,1e2", ",12.7", "XA,7"])
    profile_df = answer(
        feed_health.message_field_profile, flight_messages=messages
    ).filter("position < 2")
    assert collect_sorted_rows(profile_df) == [
        ("airline", 0, 1, 1, 0, 4),
        ("flight_number", 1, 2, 1, 1, 2),
    ]


def test_file_audit_counts_match_published_messages(answer):
    first_line = csv_line(departure(at(1)))
    second_line = csv_line(departure(at(2)))
    file_contents = {
        "a.csv": f"head\n{first_line}\n\n",
        "bare.csv": f"{first_line}\r{second_line}",
        "empty.csv": "",
        "old/b.csv": "head\nx",
    }
    files = [
        {"file_path": path, "file_text": text} for path, text in file_contents.items()
    ]
    assert collect_sorted_rows(
        answer(feed_health.flight_file_audit, flight_files=files)
    ) == [
        ("a.csv", False, 2, 1, 0, at(1), at(1)),
        ("bare.csv", False, 1, 1, 1, at(2), at(2)),
        ("empty.csv", False, 0, 0, 0, None, None),
        ("old/b.csv", True, 0, 0, 0, None, None),
    ]
    assert answer(ingestion.publish_flight_files, flight_files=files).count() == 2 + 1
