"""Test when alert windows and disruption sessions close, including across restarts."""

from punctuality.settings import AlertRule
from punctuality.streaming import alerts
from tests.support.inputs import arrival, at, create_df_from_rows
from tests.support.results import collect_sorted_rows
from tests.support.streams import run

RULE = AlertRule(band_minutes=60, threshold=2)


def test_adaptive_alerts_use_per_airport_thresholds(spark, tmp_path, runner, feed):
    thresholds = alerts.threshold_table(spark, str(tmp_path / "thresholds"))
    thresholds.upsert(
        create_df_from_rows(spark, thresholds.layout, [("HUB", 4), ("SMALL", 1)]),
        "learned",
    )
    alert_table = alerts.adaptive_alert_table(spark, str(tmp_path / "alerts"))
    counts = {"HUB": 3, "SMALL": 1, "NEW": 2, "QUIET": 1, None: 5}
    late_arrivals = [
        arrival(at(1, "12:01"), 45, dest_airport=code)
        for code, count in counts.items()
        for _ in range(count)
    ]
    feed.add(*late_arrivals, arrival(at(1, "12:10")))
    run(
        runner,
        alerts.start_adaptive_alerts,
        feed.stream(),
        thresholds,
        RULE,
        alert_table,
    )
    assert collect_sorted_rows(alert_table.read()) == [
        (at(1, "11:55"), "NEW", 2, 2),
        (at(1, "11:55"), "SMALL", 1, 1),
    ]


def test_session_spans_midnight_and_restart_and_closes_after_30_minute_gap(
    spark, tmp_path, runner, feed
):
    sessions = alerts.session_table(spark, str(tmp_path / "sessions"))

    def run_and_collect_sessions(*events: dict) -> list[tuple]:
        feed.add(*events)
        run(runner, alerts.start_disruption_sessions, feed.stream(), sessions)
        return collect_sorted_rows(sessions.read())

    assert (
        run_and_collect_sessions(
            arrival(at(1, "23:40"), late=40), arrival(at(2, "09:00"), late=30)
        )
        == []
    )
    assert (
        run_and_collect_sessions(
            arrival(at(2, "00:10"), late=50), arrival(at(2, "00:44:59"), late=60)
        )
        == []
    )
    expected_session = ("CCC", at(1, "23:40"), at(2, "00:40"), 2, 5400, 3000)
    assert run_and_collect_sessions(
        arrival(at(2, "00:45"), late=60, dest_airport="AAA")
    ) == [expected_session]
