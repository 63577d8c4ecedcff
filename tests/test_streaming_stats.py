"""Test daily statistics and counts across micro-batches and restarts."""

from punctuality.streaming import traffic
from tests.support.inputs import create_airports_df, arrival, at, departure
from tests.support.results import collect_sorted_rows
from tests.support.streams import run


def departures_per_day(stats_df) -> dict[int, int]:
    return {
        day.day: count
        for day, count in collect_sorted_rows(stats_df, "day", "departure_count")
    }


def test_traffic_counts_accumulate_across_batches(spark, tmp_path, runner, feed):
    traffic_table = traffic.minute_traffic_table(spark, str(tmp_path / "minutes"))
    feed.add(departure(at(1, "10:00:59")), departure(at(1, "10:01"), dest_airport=None))
    feed.add(
        arrival(at(1, "10:00"), start_airport="AAA"),
        arrival(at(1, "10:01"), dest_airport=None),
    )
    run(
        runner,
        traffic.start_destination_traffic,
        feed.stream(files_per_batch=1),
        create_airports_df(spark),
        traffic_table,
    )
    assert collect_sorted_rows(traffic_table.read()) == [
        (at(1, "10:00"), "CCC", 3),
        (at(1, "10:01"), None, 2),
    ]
