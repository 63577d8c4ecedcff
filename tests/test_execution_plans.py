"""Physical plan checks for cluster performance: pruned scans, hash joins, and no per-event Python UDFs."""

import re

import pytest

from punctuality.operators import directory, ordered
from punctuality.operators.decoding import decode_csv_events, decode_json_events
from punctuality.plans import (
    airports,
    alerts,
    flights,
    quality,
    reports,
    statistics,
    traffic,
)
from punctuality.session import overridden
from punctuality.sources.archive import Archive
from punctuality.workspace import materialize

QUERIES = [
    statistics.daily_state_stats,
    statistics.endpoint_airport_lookup,
    statistics.state_stats_rollup,
    alerts.airport_anomalies,
    alerts.alert_threshold_sweep,
    alerts.alert_contributing_arrivals,
    alerts.inbound_flight_alerts,
    alerts.alert_hit_rate,
    flights.airline_scorecard,
    flights.missed_connections,
    flights.knock_on_delay_chains,
    quality.route_distance_check,
    reports.airport_local_hour_stats,
    reports.route_delay_percentiles,
    traffic.taxi_out_congestion,
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("query", QUERIES)
def test_plan_has_no_nested_loop_join_python_udf_or_forced_broadcast(
    spark, odd_archive, plan_of, query
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(query(spark, odd_archive))
    assert not re.search("NestedLoop|Cartesian|Python|Pandas|Broadcast", plan)


@pytest.mark.parametrize(
    "query",
    [airports.airport_history, flights.knock_on_delay_chains, quality.late_wait_sweep],
)
def test_ordered_groups_scan_input_at_most_twice_per_pass(
    spark, odd_archive, plan_of, monkeypatch, query
):
    plans = []

    def materialize_spy(df, label):
        plans.append(plan_of(df))
        return materialize(df, label)

    for module in (ordered, directory):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    plans.append(plan_of(query(spark, odd_archive)))
    assert (
        max(
            len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE))
            for plan in plans
        )
        == 2
    )


def test_alerts_push_down_arrival_filter_and_prune_to_six_columns(
    spark, sample_archive, plan_of
):
    plan = plan_of(alerts.airport_anomalies(spark, sample_archive))
    assert "EqualTo(info_type,A)" in plan
    assert re.search(r"Output \[6\]: \[flight_number#", plan)


def test_airport_lookup_uses_broadcast_join_without_shuffling_events(
    spark, sample_archive, plan_of
):
    plan = plan_of(statistics.endpoint_airport_lookup(spark, sample_archive))
    assert "BroadcastHashJoin" in plan
    assert not re.search(
        r"hashpartitioning\((start|dest)_airport|hashpartitioning\(_code", plan
    )


@pytest.mark.parametrize(
    ("decode", "parser"),
    [(decode_csv_events, "split("), (decode_json_events, "from_json(Array")],
)
def test_filter_on_decoded_field_does_not_reparse_message(
    spark, odd_archive, plan_of, decode, parser
):
    events_df = decode(Archive(spark, odd_archive).table("flight_messages"))
    assert (
        plan_of(events_df.where("info_type = 'A' AND order_column IS NOT NULL")).count(
            parser
        )
        == 1
    )
