"""Tests for flight, rotation and traffic queries on small synthetic inputs, with hand-computed expected results."""

from punctuality.plans import flights, traffic
from tests.support.inputs import arrival, at, departure, minutes
from tests.support.results import collect_sorted_rows


def assign_distinct_flights(*events: dict) -> list[dict]:
    """Return copies of the events, each with a unique flight number."""
    return [
        {**event, "flight_number": str(number)} for number, event in enumerate(events)
    ]


def make_leg_arrival(
    route: str, time_of_day: str, late: float, **fields: object
) -> dict:
    origin, dest = route.split()
    return arrival(
        at(1, time_of_day), late, start_airport=origin, dest_airport=dest, **fields
    )


def test_turnaround_requires_same_airport_and_can_be_negative(answer):
    events = [
        make_leg_arrival("AAA BBB", "10:00", 5),
        make_leg_arrival("BBB CCC", "11:40", -2),
        make_leg_arrival("CCC AAA", "12:30", 0),
    ]
    events += [
        make_leg_arrival("BBB CCC", "15:00", 0),
        make_leg_arrival("CCC AAA", "17:00", 0, tail_number=""),
    ]
    assert collect_sorted_rows(answer(flights.aircraft_turnarounds, events)) == [
        ("N1", "BBB", 1, 2, 2400, 300, -120),
        ("N1", "CCC", 2, 3, -600, -120, 0),
    ]


def test_delay_chain_starts_at_fifteen_minutes_and_breaks_without_late_aircraft_delay_or_connecting_leg(
    answer,
):
    delay_cause = {"late_aircraft_delay": 1}
    events = [
        make_leg_arrival("CCC AAA", "02:00", 15 - 1 / 60),
        make_leg_arrival("AAA BBB", "04:00", 15, **delay_cause),
        make_leg_arrival("BBB CCC", "06:00", 20, **delay_cause),
        make_leg_arrival("CCC AAA", "08:00", 25, **delay_cause),
        make_leg_arrival("AAA CCC", "10:00", 30, late_aircraft_delay=0),
        make_leg_arrival("CCC BBB", "12:00", 35, **delay_cause),
        make_leg_arrival("AAA BBB", "14:00", 40, **delay_cause),
    ]
    expected = [(2, "AAA", "N1", 3, 3600), (5, "AAA", "N1", 2, 3900)]
    assert (
        collect_sorted_rows(answer(flights.knock_on_delay_chains, events)) == expected
    )


def test_scorecard_uses_last_arrival_record_and_counts_fifteen_minutes_as_late(answer):
    events = assign_distinct_flights(
        arrival(at(1), 15),
        arrival(at(1), 14, diverted=True),
        departure(at(1), info_type="C"),
    )
    events = [
        {**events[0], "arrival_time": at(2)},
        *events,
        departure(at(1), airline="XB"),
    ]
    assert collect_sorted_rows(answer(flights.airline_scorecard, events)) == [
        ("XA", 3, 1, 1, 2, 0.5, 870.0),
        ("XB", 1, 0, 0, 0, None, None),
    ]


def test_cancellation_summary_groups_by_case_sensitive_reason_and_reports_notice_time(
    answer,
):
    cancellations = [
        ("A", at(1, "08:00")),
        ("A", at(1, "10:30")),
        ("a", at(1, "10:00")),
        ("", None),
        (None, None),
    ]
    base_event = departure(at(1, "10:00"), info_type="C")
    events = assign_distinct_flights(
        *(
            {
                **base_event,
                "cancellation_reason": reason,
                "cancelation_time": cancelled_at,
            }
            for reason, cancelled_at in cancellations
        )
    )
    assert collect_sorted_rows(answer(flights.cancellation_summary, events)) == [
        ("XA", "A", 2, 2700.0, 1),
        ("XA", "other", 1, 0.0, 0),
        ("XA", "unknown", 2, None, 0),
    ]


def test_connections_use_inclusive_bounds_and_are_missed_only_under_thirty_minutes(
    answer,
):
    scheduled_arrival = at(1, "23:00")
    outbound_timings = [(29, 0), (30, 0), (30, 40), (69, 0), (180, 0), (181, 0)]
    events = [
        departure(
            scheduled_arrival + minutes(layover + delay), delay, start_airport="CCC"
        )
        for layover, delay in outbound_timings
    ]
    events += [
        arrival(scheduled_arrival + minutes(delay), delay) for delay in (40, 151)
    ] + [arrival(scheduled_arrival, airline="XB")]
    assert collect_sorted_rows(
        answer(flights.missed_connections, assign_distinct_flights(*events))
    ) == [("CCC", at(1), 2, 8, 6, 1)]


def test_peak_inbound_traffic_uses_half_open_intervals_and_reports_earliest_peak(
    answer,
):
    arrival_times = (
        at(1, "23:30"),
        at(2, "00:30"),
        at(2, "01:00"),
        at(2, "05:00"),
        at(2, "05:00"),
    )
    events = assign_distinct_flights(
        *map(arrival, arrival_times),
        arrival(at(2, "00:10"), departure_time=at(2, "00:10"))
    )
    assert collect_sorted_rows(answer(traffic.peak_inbound_traffic, events)) == [
        ("CCC", 5, 2, at(2))
    ]


def test_taxi_out_queue_uses_fifteen_minute_lookback_and_excludes_same_timestamp(
    answer,
):
    departure_timings = [
        (at(1, "23:50"), 10),
        (at(1, "23:50"), 20),
        (at(2, "00:05"), 30),
        (at(2, "00:05:01"), None),
    ]
    events = assign_distinct_flights(
        *(
            departure(event_time, taxi_out=taxi_out)
            for event_time, taxi_out in departure_timings
        )
    )
    assert collect_sorted_rows(answer(traffic.taxi_out_congestion, events)) == [
        ("ZZZ", 0, 2, 15.0),
        ("ZZZ", 1, 1, None),
        ("ZZZ", 2, 1, 30.0),
    ]
