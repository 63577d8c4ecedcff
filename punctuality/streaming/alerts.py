"""Streaming alerts over decoded events. Each window is emitted once, after the arrival watermark passes its end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctuality.functions.events import (
    LATE_THRESHOLD_SECONDS,
    arrival_delay,
    has,
    is_kind,
)
from punctuality.operators.alerts import (
    IN_BAND_COUNT,
    TOTAL_COUNT,
    adaptive_alerts,
    airport_anomalies,
    alerting_windows,
    encode_alerts,
)
from punctuality.schemas import ARRIVAL, EVENT_TIME
from punctuality.settings import AlertRule
from punctuality.sinks.tables import KeyedTable, StreamTable
from punctuality.sources.topics import Topic
from punctuality.streaming.runner import StreamRunner
from punctuality.streaming.waits import ALERT_WAIT, in_real_time, wait_for_late

SESSION_GAP = "30 minutes"

# Merge sessions within each partition first, so a hub airport shuffles a few sessions instead of all its events.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_alerts(
    runner: StreamRunner,
    events: DataFrame,
    airports: DataFrame,
    rule: AlertRule,
    topic: Topic,
    watermark_delay: int = ALERT_WAIT,
) -> StreamingQuery:
    """Publish a keyed JSON message for each alert, with at-least-once delivery."""
    anomalies = in_real_time(
        airport_anomalies(_watermark_arrivals(events, watermark_delay), airports, rule)
    )
    return runner.start("alerts", topic.writer(encode_alerts(anomalies)))


def alert_window_table(spark: SparkSession, path: str) -> StreamTable:
    """Return the table of windows that triggered an alert, with their in-band and total counts."""
    window_fields = {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "dest_airport": "string",
    }
    return StreamTable(
        spark, path, {**window_fields, IN_BAND_COUNT: "bigint", TOTAL_COUNT: "bigint"}
    )


def start_alert_log(
    runner: StreamRunner,
    events: DataFrame,
    airports: DataFrame,
    rule: AlertRule,
    table: StreamTable,
) -> StreamingQuery:
    """Write each alert to the table exactly once."""
    windows = in_real_time(
        alerting_windows(_watermark_arrivals(events, ALERT_WAIT), airports, rule)
    )
    return runner.start("alert-log", table.writer(windows))


def threshold_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-airport alert thresholds."""
    return KeyedTable(
        spark, path, {"dest_airport": "string", "threshold": "bigint"}, ["dest_airport"]
    )


def adaptive_alert_table(spark: SparkSession, path: str) -> StreamTable:
    """Return the table of windows that reached their airport's threshold."""
    schema = {
        "window_start": "timestamp",
        "dest_airport": "string",
        "in_band_count": "bigint",
        "threshold": "bigint",
    }
    return StreamTable(spark, path, schema)


def start_adaptive_alerts(
    runner: StreamRunner,
    events: DataFrame,
    thresholds: KeyedTable,
    rule: AlertRule,
    table: StreamTable,
) -> StreamingQuery:
    """Write the windows that reach their airport's threshold, using a snapshot of the thresholds taken at startup."""
    alerts = in_real_time(
        adaptive_alerts(
            _watermark_arrivals(events, ALERT_WAIT), thresholds.read(), rule
        )
    )
    return runner.start("adaptive-alerts", table.writer(alerts))


def session_table(spark: SparkSession, path: str) -> StreamTable:
    """Return the table of closed disruption sessions."""
    session_fields = {
        "dest_airport": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
    }
    metric_fields = dict.fromkeys(
        ("late_arrivals", "total_delay", "max_delay"), "bigint"
    )
    return StreamTable(spark, path, {**session_fields, **metric_fields})


def start_disruption_sessions(
    runner: StreamRunner, events: DataFrame, table: StreamTable
) -> StreamingQuery:
    """Sessionize each airport's delayed arrivals with a 30-minute gap and write the sessions as they close."""
    delayed = events.filter(
        is_kind(ARRIVAL)
        & has("dest_airport", EVENT_TIME)
        & (arrival_delay() > LATE_THRESHOLD_SECONDS)
    )
    sessions = (
        wait_for_late(
            delayed.select("dest_airport", EVENT_TIME, arrival_delay().alias("delay")),
            ALERT_WAIT,
        )
        .groupBy("dest_airport", F.session_window(EVENT_TIME, SESSION_GAP))
        .agg(
            F.count("*").alias("late_arrivals"),
            F.sum("delay").alias("total_delay"),
            F.max("delay").alias("max_delay"),
        )
        .withColumns(
            {
                "session_start": F.col("session_window.start"),
                "session_end": F.col("session_window.end"),
            }
        )
    )
    return runner.start(
        "disruption-sessions",
        table.writer(in_real_time(sessions)),
        settings=_LOCAL_SESSION_MERGE_SETTINGS,
    )


def _watermark_arrivals(events: DataFrame, watermark_delay: int) -> DataFrame:
    """Filter to arrivals before applying the watermark, so that other events do not advance it."""
    return wait_for_late(events.filter(is_kind(ARRIVAL)), watermark_delay)
