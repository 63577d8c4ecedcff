"""Test exactly-once ingestion across restarts and crashes. The malformed messages are synthetic."""

import pytest

from punctuality.plans.ingestion import stream_drop_replays
from punctuality.schemas import MESSAGE_SCHEMA
from punctuality.streaming import directory, ingestion
from tests.support.inputs import (
    FileStreamSource,
    arrival,
    at,
    csv_line,
    departure,
    json_payload,
)
from tests.support.results import collect_sorted_rows, run_sql
from tests.support.streams import simulate_crash_before_last_commit, run


def test_each_message_is_either_usable_or_quarantined(spark, tmp_path, runner, topic):
    outputs = ingestion.quarantine_table(spark, str(tmp_path / "outputs"))
    topic.send(
        csv_line(arrival(at(1))) + ",extra",
        None,
        "XA,1",
        csv_line(arrival(at(1), order_column="soon")),
    )
    run(runner, ingestion.start_quarantine, topic.stream(), outputs)
    simulate_crash_before_last_commit(runner)
    topic.send(
        csv_line(arrival(at(1), info_type="a")),
        csv_line(departure(at(1), departure_time=None)),
        "",
    )
    run(runner, ingestion.start_quarantine, topic.stream(), outputs)

    assert collect_sorted_rows(
        ingestion.read_output(outputs, ingestion.USABLE), "msg_offset"
    ) == [(0,)]
    reasons = [
        "empty",
        "short_line",
        "bad_event_time",
        "unknown_kind",
        "missing_times",
        "empty",
    ]
    quarantined_df = ingestion.read_output(outputs, ingestion.QUARANTINED)
    assert collect_sorted_rows(quarantined_df, "msg_offset", "reason") == list(
        enumerate(reasons, 1)
    )


def test_unified_feed_is_partitioned_by_date_and_idempotent(
    spark, tmp_path, runner, topic
):
    outputs = ingestion.unified_table(spark, str(tmp_path / "out"))
    json_topic = FileStreamSource(spark, tmp_path / "json", MESSAGE_SCHEMA)
    topic.send(
        csv_line(
            arrival(at(1), flight_number="007", diverted="True", weather_delay="5.9")
        ),
        "no time",
    )
    json_topic.send(
        json_payload(
            arrival(at(2), flight_number="007", diverted=False, weather_delay=6)
        ),
        "{}",
    )
    for _ in range(2):
        run(
            runner,
            ingestion.start_unified_feed,
            topic.stream(),
            json_topic.stream(),
            outputs,
        )

    events_df, undated_df = (
        ingestion.read_output(outputs, name)
        for name in (ingestion.EVENTS, ingestion.UNDATED)
    )
    assert collect_sorted_rows(
        events_df, "feed", "event_date", "flight_number", "diverted", "weather_delay"
    ) == [
        ("csv", at(1).date(), "7", True, 5),
        ("json", at(2).date(), "007", False, 6),
    ]
    assert collect_sorted_rows(undated_df, "feed", "payload") == [
        ("csv", "no time"),
        ("json", "{}"),
    ]
    assert (
        len(list((tmp_path / "out" / "output=events").glob("event_date=2025-03-0[12]")))
        == 2
    )


def test_replay_filter_deduplicates_payloads_across_crash_and_restart(
    spark, tmp_path, runner, topic
):
    output_table = ingestion.message_table(spark, str(tmp_path / "passed"))
    topic.send("a", "a", "", None)
    run(runner, ingestion.start_replay_filter, topic.stream(), output_table)
    simulate_crash_before_last_commit(runner)
    topic.send("a", "A", "a ", "")
    run(runner, ingestion.start_replay_filter, topic.stream(), output_table)
    valid_results = [[("", 2), ("A", 5), ("a", offset), ("a ", 6)] for offset in (0, 1)]
    assert (
        collect_sorted_rows(output_table.read(), "payload", "msg_offset")
        in valid_results
    )


def test_replay_filter_keeps_one_source_message_per_payload(spark, archive):
    messages = collect_sorted_rows(
        run_sql(archive, "SELECT payload, msg_offset, msg_time FROM flight_messages")
    )
    deduplicated = collect_sorted_rows(stream_drop_replays(spark, archive))
    assert [payload for payload, *_ in deduplicated] == sorted(
        {payload for payload, *_ in messages} - {None}
    )
    assert set(deduplicated) <= set(messages)


@pytest.mark.parametrize(("preview", "printed"), [(None, 50), (5, 5)])
def test_json_console_prints_all_events_unless_preview_limit_is_set(
    runner, topic, capsys, preview, printed
):
    topic.send(*[json_payload(arrival(at(1, "08:15"), airline="Printed Air"))] * 50)
    run(runner, ingestion.start_json_console, topic.stream(), preview)
    assert capsys.readouterr().out.count("|Printed Air|") == printed


def test_origin_lookup_enriches_new_flights_with_latest_full_airport_record(
    spark, tmp_path, runner, topic
):
    airports = directory.directory_table(spark, str(tmp_path / "directory"))
    enriched = directory.enriched_event_table(spark, str(tmp_path / "enriched"))
    airport_topic = FileStreamSource(spark, tmp_path / "airport-topic", MESSAGE_SCHEMA)

    def update_airports_and_enrich_flight(*records: tuple[int, int, dict]) -> None:
        message_rows = (
            (offset, at(day), json_payload({"iata": "AAA", **record}))
            for offset, day, record in records
        )
        airport_topic.add(
            *(dict(zip(MESSAGE_SCHEMA, values, strict=True)) for values in message_rows)
        )
        topic.send(json_payload(departure(at(9), start_airport="AAA")))
        run(runner, directory.start_directory, airport_topic.stream(), airports)
        run(runner, directory.start_origin_lookup, topic.stream(), airports, enriched)

    update_airports_and_enrich_flight(
        (1, 5, {"name": "First", "city": "Town"}),
        (2, 5, {"iata": None, "name": "Nameless"}),
    )
    simulate_crash_before_last_commit(runner)
    update_airports_and_enrich_flight(
        (4, 5, {"name": "Second"}), (3, 5, {"name": "Lower offset"})
    )
    update_airports_and_enrich_flight((5, 4, {"name": "Older"}))

    assert collect_sorted_rows(airports.read(), "iata", "name", "city") == [
        ("AAA", "Second", None)
    ]
    assert collect_sorted_rows(enriched.read(), "msg_offset", "name") == [
        (0, "First"),
        (1, "Second"),
        (2, "Second"),
    ]
