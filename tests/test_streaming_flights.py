"""Test flight pairing, overdue notices and aircraft status across micro-batches and restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from punctuality.schemas import FLIGHT_KEY
from punctuality.session import overridden
from punctuality.streaming import flights
from punctuality.streaming.lanes import DEFAULT_SALT_BUCKETS, find_skewed_flights
from tests.support.inputs import arrival, at, departure, create_events_df, minutes
from tests.support.results import collect_sorted_rows
from tests.support.streams import read_join_state, run

SECOND = timedelta(seconds=1)
TWELVE_HOURS = timedelta(hours=12)


def leaves(number: str, when: datetime, **fields: object) -> dict:
    return departure(
        when, flight_number=number, scheduled_departure_time=at(1), **fields
    )


def lands(number: str, when: datetime, **fields: object) -> dict:
    return arrival(when, flight_number=number, scheduled_departure_time=at(1), **fields)


def test_events_pair_in_either_order_until_state_expires(spark, tmp_path, runner, feed):
    pairs = flights.pair_table(spark, str(tmp_path / "pairs"))
    noon = at(1, "12:00")

    def run_and_collect_pairs(*events: dict) -> list[tuple]:
        feed.add(*events)
        run(runner, flights.start_flight_pairing, feed.stream(), pairs)
        return collect_sorted_rows(
            pairs.read(),
            "departure_event_id",
            "arrival_event_id",
            "elapsed_seconds",
            "lost_seconds",
        )

    assert (
        run_and_collect_pairs(
            leaves("1", noon, scheduled_flight_time=60), lands("2", noon + TWELVE_HOURS)
        )
        == []
    )
    boundary_events = [
        lands("1", noon),
        lands("1", noon - SECOND),
        leaves("2", noon),
        leaves("2", noon - SECOND),
    ]
    expected = [(1, 3, 0, -3600), (5, 2, 43200, None)]
    assert (
        run_and_collect_pairs(*boundary_events, leaves("3", at(9)), lands("4", at(9)))
        == expected
    )
    assert run_and_collect_pairs(lands("1", noon + minutes(60))) == expected


def test_overdue_notice_is_emitted_once_after_both_streams_advance_past_36_hours(
    spark, tmp_path, runner, feed
):
    notices = flights.overdue_table(spark, str(tmp_path / "notices"))
    noon = at(1, "12:00")

    def run_and_collect_notices(*events: dict) -> list[tuple]:
        feed.add(*events)
        run(runner, flights.start_overdue_notices, feed.stream(), notices)
        return collect_sorted_rows(notices.read(), "flight_number", "deadline")

    at_deadline = lands("1", noon + TWELVE_HOURS)
    after_deadline = lands("2", noon + TWELVE_HOURS + SECOND)
    future_departure = leaves("3", at(9))
    assert (
        run_and_collect_notices(
            leaves("1", noon),
            leaves("2", noon),
            at_deadline,
            after_deadline,
            future_departure,
            lands("4", at(3)),
        )
        == []
    )
    assert run_and_collect_notices(future_departure, lands("4", at(3) + SECOND)) == [
        ("2", at(2))
    ]
    assert run_and_collect_notices(future_departure, lands("4", at(4))) == [
        ("2", at(2))
    ]


@pytest.fixture
def crowd() -> list[dict]:
    """Return events for a skewed flight spanning two days, a normal flight, and two that advance the watermark."""
    departures = [leaves("1", at(1) + minutes(50 * step)) for step in range(60)]
    arrivals = [
        lands("1", at(1, "06:00") + minutes(130 * (step // 2))) for step in range(20)
    ]
    return [
        *departures,
        *arrivals,
        leaves("2", at(1)),
        lands("2", at(1)),
        leaves("3", at(9)),
        lands("4", at(9)),
    ]


def is_matching_flight_pair(departure_event: dict, arrival_event: dict) -> bool:
    within_window = (
        departure_event["order_column"]
        <= arrival_event["order_column"]
        <= departure_event["order_column"] + TWELVE_HOURS
    )
    same_flight = departure_event["flight_number"] == arrival_event["flight_number"]
    return (
        within_window
        and same_flight
        and (departure_event["info_type"], arrival_event["info_type"]) == ("D", "A")
    )


def test_skew_audit_reports_required_salt_buckets(spark, crowd):
    skewed_df = find_skewed_flights(
        create_events_df(spark, crowd), more_than=10, events_per_lane=4
    )
    assert collect_sorted_rows(
        skewed_df, "flight_number", "departure_lanes", "arrival_lanes"
    ) == [("1", 15 // 4 + 1, 12 // 4 + 1)]


def test_key_that_becomes_skewed_in_later_batch_is_joined_across_tasks(
    spark, tmp_path, runner, feed
):
    pairs = flights.pair_table(spark, str(tmp_path / "pairs"))
    feed.add(leaves("1", at(1)), leaves("2", at(1)))
    feed.add(*[leaves("1", at(1))] * 199, *[lands("1", at(1, "01:00"))] * 200)
    with overridden(spark, {"spark.sql.shuffle.partitions": "8"}):
        run(
            runner,
            flights.start_flight_pairing,
            feed.stream(files_per_batch=1),
            pairs,
            3,
        )
    assert pairs.read().distinct().count() == pairs.read().count() == 200 * 200
    rows_per_task = [
        count
        for _, count in collect_sorted_rows(
            pairs.read().groupBy(F.input_file_name()).count()
        )
    ]
    assert len(rows_per_task) >= 4 and max(rows_per_task) < 200 * 200 / 2


@pytest.mark.parametrize("lanes", [1, 3])
def test_salting_does_not_change_pairs_or_notices(
    spark, tmp_path, runner, feed, crowd, lanes
):
    pairs = flights.pair_table(spark, str(tmp_path / "pairs"))
    notices = flights.overdue_table(spark, str(tmp_path / "notices"))
    feed.add(*crowd)
    run(runner, flights.start_flight_pairing, feed.stream(), pairs, lanes)
    run(runner, flights.start_overdue_notices, feed.stream(), notices, lanes)

    events = dict(enumerate(crowd, 1))
    expected = [
        (departure_id, arrival_id)
        for departure_id in events
        for arrival_id in events
        if is_matching_flight_pair(events[departure_id], events[arrival_id])
    ]
    assert (
        collect_sorted_rows(pairs.read(), "departure_event_id", "arrival_event_id")
        == expected
    )
    unmatched_ids = set(range(1, 61)) - {departure_id for departure_id, _ in expected}
    assert unmatched_ids
    assert collect_sorted_rows(notices.read(), "event_id") == [
        (event_id,) for event_id in sorted(unmatched_ids)
    ]


def test_join_state_uses_single_key_column_ordered_by_scheduled_departure(
    spark, tmp_path, runner, feed
):
    feed.add(
        *(
            departure(at(1) + minutes(7 * step), flight_number=str(30 - step))
            for step in range(20)
        )
    )
    run(
        runner,
        flights.start_flight_pairing,
        feed.stream(),
        flights.pair_table(spark, str(tmp_path / "pairs")),
    )
    state_df = read_join_state(runner, "flight-pairing", "left")
    assert len(state_df.select("key.*").columns) == 1
    assert state_df.select("value.*").columns == [
        "cell",
        "order_column",
        "event_id",
        "scheduled_flight_time",
    ]
    assert [row.value.event_id for row in state_df.orderBy("key").collect()] == sorted(
        [*range(1, 21)] * DEFAULT_SALT_BUCKETS
    )


@pytest.fixture
def lookalikes() -> list[dict]:
    """Return distinct synthetic flight keys designed to collide under naive concatenation."""
    prefixes = [
        ("X", "A 1", "Z"),
        ("X A", "1", "Z"),
        ("X", "A", "1 Z"),
        ("XA", "1", "Z"),
        ("X", "A1", "Z"),
    ]
    prefixes += [
        ("", "", " "),
        ("", " ", ""),
        (" ", "", ""),
        ("", "", ""),
        ("é", "1", "Z"),
        ("É", "1", "Z"),
    ]
    keys = [(*prefix, at(1)) for prefix in prefixes] + [
        (*prefixes[0], at(1) + SECOND / 1_000_000)
    ]
    return [
        dict(zip(FLIGHT_KEY, key, strict=True))
        for key in [*keys, (*prefixes[0], datetime(1969, 12, 31))]
    ]


def test_pairing_requires_equal_non_null_keys_and_preserves_duplicates(
    spark, tmp_path, runner, feed, lookalikes
):
    departure_event = leaves("1", at(1))
    arrival_event = lands("1", at(1, "01:00"))
    fields = [
        *lookalikes,
        *({column: None} for column in (*FLIGHT_KEY, "order_column")),
    ]
    events = [
        {**event, **overrides, "event_id": event_id}
        for event_id, overrides in enumerate(fields)
        for event in (departure_event, arrival_event)
    ]
    pairs = flights.pair_table(spark, str(tmp_path / "pairs"))
    feed.add(*events, events[0])
    run(runner, flights.start_flight_pairing, feed.stream(), pairs)
    expected = [(event_id, event_id) for event_id in (0, *range(len(lookalikes)))]
    assert (
        collect_sorted_rows(pairs.read(), "departure_event_id", "arrival_event_id")
        == expected
    )


def test_overdue_state_updates_do_not_scale_with_pair_count_of_skewed_flight(
    spark, tmp_path, runner, feed
):
    skewed_events = [
        make_event("1", at(1) + SECOND * step)
        for step in range(20_000)
        for make_event in (leaves, lands)
    ]
    skewed_events += [
        leaves("1", at(1, "11:00")),
        leaves("3", at(9)),
        lands("4", at(9)),
    ]
    notices = flights.overdue_table(spark, str(tmp_path / "notices"))
    feed.add(*skewed_events)
    query = run(runner, flights.start_overdue_notices, feed.stream(), notices)
    assert collect_sorted_rows(notices.read(), "deadline") == [(at(1, "23:00"),)]
    assert query.recentProgress[0]["stateOperators"][0]["numRowsUpdated"] < 20_100


def test_normal_flight_uses_few_state_rows_and_matches_arrival_at_any_hour(
    spark, tmp_path, runner, feed
):
    times = {str(step): at(1) + minutes(30 * step) for step in range(192)}
    events = [
        leaves(number, departure_time) for number, departure_time in times.items()
    ]
    events += [
        lands(number, departure_time + TWELVE_HOURS + SECOND * (number[-1] == "7"))
        for number, departure_time in times.items()
    ]
    notices = flights.overdue_table(spark, str(tmp_path / "notices"))
    feed.add(*events, leaves("a", at(9)), lands("b", at(9)))
    query = run(runner, flights.start_overdue_notices, feed.stream(), notices)
    assert collect_sorted_rows(notices.read(), "flight_number") == sorted(
        (number,) for number in times if number[-1] == "7"
    )
    assert query.recentProgress[0]["stateOperators"][0]["numRowsUpdated"] < 4 * len(
        times
    )


def test_normal_arrival_is_stored_once_per_salt_bucket_with_only_join_key_and_time(
    spark, tmp_path, runner, feed
):
    times = [at(1) + minutes(30 * step) for step in range(96)]
    notices = flights.overdue_table(spark, str(tmp_path / "notices"))
    feed.add(
        *(departure(departure_time, late=-5) for departure_time in times),
        *(arrival(departure_time + minutes(60), late=-5) for departure_time in times),
    )
    query = run(runner, flights.start_overdue_notices, feed.stream(), notices)
    assert collect_sorted_rows(notices.read()) == []
    assert query.recentProgress[0]["stateOperators"][0]["numRowsUpdated"] == (
        1 + DEFAULT_SALT_BUCKETS
    ) * len(times)
    assert read_join_state(runner, "overdue-flights", "left").select(
        "value.*"
    ).columns == ["cell", "order_column"]


def test_overdue_notices_cover_unmatched_departures_including_duplicates(
    spark, tmp_path, runner, feed, lookalikes
):
    fields = [
        *lookalikes,
        *({column: None} for column in (*FLIGHT_KEY, "order_column")),
    ]
    departures = [
        {**leaves("1", at(1), dest_airport=None), **overrides, "event_id": event_id}
        for event_id, overrides in enumerate(fields)
    ]
    arrivals = [
        {**lands("1", at(1, "01:00")), **overrides} for overrides in lookalikes[::3]
    ]
    notices = flights.overdue_table(spark, str(tmp_path / "notices"))
    feed.add(
        *departures, departures[1], *arrivals, leaves("3", at(9)), lands("4", at(9))
    )
    run(runner, flights.start_overdue_notices, feed.stream(), notices)
    expected = [
        (event_id, None) for event_id in (1, *range(len(lookalikes))) if event_id % 3
    ]
    assert collect_sorted_rows(notices.read(), "event_id", "dest_airport") == expected


def test_out_of_order_event_is_counted_but_does_not_change_aircraft_status(
    spark, tmp_path, runner, feed
):
    aircraft = flights.aircraft_table(spark, str(tmp_path / "aircraft"))
    feed.add(
        arrival(at(5)),
        arrival(at(5), tail_number="N2"),
        arrival(at(5), tail_number="N3"),
    )
    run(runner, flights.start_aircraft_status, feed.stream(), aircraft)
    feed.add(
        departure(at(1)),
        departure(at(5), tail_number="N2", dest_airport=None),
        arrival(at(6), tail_number=""),
    )
    run(runner, flights.start_aircraft_status, feed.stream(), aircraft)
    assert collect_sorted_rows(aircraft.read()) == [
        ("N1", "on_ground", "CCC", at(5), 1, 2),
        ("N2", "en_route", None, at(5), 5, 2),
        ("N3", "on_ground", "CCC", at(5), 3, 1),
    ]
