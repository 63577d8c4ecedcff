"""Alert queries over the archive: detection, threshold tuning, drill-down and alternative alerting strategies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from punctuality.jobs.publish import publish_past_alerts
from punctuality.operators import alert_history, alerts
from punctuality.operators.decoding import decode_csv_events
from punctuality.operators.traffic import detect_inbound_alerts
from punctuality.plans import shared_sql as sql
from punctuality.plans.replay import ReplayContext
from punctuality.settings import DEFAULT_ALERT_RULE, AlertRule
from punctuality.sources.archive import Archive
from punctuality.sources.topics import FolderTopic
from punctuality.streaming import alerts as live_alerts

# An arrival between two known airports is counted twice, so a meaningful drill-down needs a threshold of four.
DRILL_DOWN_RULE = AlertRule(band_minutes=60, threshold=4)

_WINDOWED_EVENTS = sql.explode_windows("flight_events")
_WINDOW_COUNTS = sql.window_counts(_WINDOWED_EVENTS)


def arrival_window_counts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Return both alert counts for each window and destination with an arrival, including those below the threshold."""
    archive = Archive(spark, data_dir)
    return alerts.arrival_window_counts(
        archive.events(), archive.airports(), rule.band_minutes
    )


ARRIVAL_WINDOW_COUNTS_SQL = f"SELECT * FROM {_WINDOW_COUNTS}"


def airport_anomalies(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Return the ten-minute windows in which off-schedule arrivals reach the threshold, with airport details."""
    archive = Archive(spark, data_dir)
    return alerts.airport_anomalies(archive.events(), archive.airports(), rule)


AIRPORT_ANOMALIES_SQL = f"""
    SELECT w.*, name, iata, city, state FROM {_WINDOW_COUNTS} w LEFT JOIN airports ON iata = dest_airport
    WHERE filtered_incoming_flights_count >= 2
"""


def backfill_alert_topic(
    spark: SparkSession,
    data_dir: str,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    topic: FolderTopic | None = None,
) -> DataFrame:
    """Publish historical alerts to a topic (a new one by default) and return the topic's messages."""
    replay = ReplayContext(spark, data_dir)
    topic = topic or FolderTopic(replay.path("alerts"))
    publish_past_alerts(replay.events(), replay.airports(), rule, topic)
    return topic.published(spark)


BACKFILL_ALERT_TOPIC_SQL = f"SELECT {sql.ALERT_MESSAGE} FROM ({AIRPORT_ANOMALIES_SQL})"


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    bands: Sequence[int] = (15, 30, 60, 120),
    thresholds: Sequence[int] = (1, 2, 4, 8, 16, 64),
) -> DataFrame:
    """Count the alerts and distinct alerted airports for each combination of delay band and threshold."""
    archive = Archive(spark, data_dir)
    return alert_history.sweep_thresholds(
        archive.events(), archive.airports(), bands, thresholds
    )


ALERT_THRESHOLD_SWEEP_SQL = f"""
    WITH bands AS (SELECT unnest([15, 30, 60, 120]) AS band_minutes),
    settings AS (SELECT band_minutes, unnest([1, 2, 4, 8, 16, 64]) AS threshold FROM bands),
    counts AS (
        SELECT band_minutes, window_start, dest_airport, count(flight_number) AS in_band
        FROM {sql.endpoint_pairs(_WINDOWED_EVENTS)} JOIN bands ON {sql.in_band("band_minutes")}
        WHERE info_type = 'A' GROUP BY ALL)
    SELECT s.band_minutes, threshold, count(window_start) AS alert_count, count(DISTINCT dest_airport) AS airport_count
    FROM settings s LEFT JOIN counts c ON c.band_minutes = s.band_minutes AND in_band >= threshold GROUP BY ALL
"""


def alert_episodes(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Merge each airport's overlapping alerts into episodes, so that each disruption is reported once."""
    archive = Archive(spark, data_dir)
    return alert_history.merge_alert_episodes(
        archive.events(), archive.airports(), rule
    )


ALERT_EPISODES_SQL = f"""
    WITH marked AS (
        SELECT *, (lag(window_end) OVER (PARTITION BY dest_airport ORDER BY window_start) >= window_start) IS NOT TRUE
                  AS starts
        FROM {_WINDOW_COUNTS} WHERE filtered_incoming_flights_count >= 2),
    numbered AS (
        SELECT *, count_if(starts) OVER (PARTITION BY dest_airport ORDER BY window_start) AS episode FROM marked)
    SELECT dest_airport, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS window_count,
           max(filtered_incoming_flights_count) AS peak_count
    FROM numbered GROUP BY dest_airport, episode
"""


def alert_contributing_arrivals(
    spark: SparkSession, data_dir: str, rule: AlertRule = DRILL_DOWN_RULE
) -> DataFrame:
    """Join each alert to the arrivals that triggered it."""
    archive = Archive(spark, data_dir)
    return alert_history.find_contributing_arrivals(
        archive.events(), archive.airports(), rule
    )


ALERT_CONTRIBUTING_ARRIVALS_SQL = f"""
    SELECT w.window_start, w.dest_airport, filtered_incoming_flights_count AS in_band_count,
           event_id, airline, flight_number, start_airport, {sql.SCHEDULED_ARRIVAL_GAP} AS off_schedule_seconds
    FROM {_WINDOW_COUNTS} w
    JOIN {_WINDOWED_EVENTS} e ON e.window_start = w.window_start AND e.dest_airport IS NOT DISTINCT FROM w.dest_airport
    WHERE filtered_incoming_flights_count >= 4 AND info_type = 'A' AND flight_number IS NOT NULL AND {sql.in_band(60)}
"""


def alert_hit_rate(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Compute each airport's alert hit rate (precision) and coverage (recall) for late departures in the next hour."""
    archive = Archive(spark, data_dir)
    return alert_history.compute_hit_rates(archive.events(), archive.airports(), rule)


ALERT_HIT_RATE_SQL = f"""
    WITH alerts AS MATERIALIZED (
        SELECT dest_airport AS airport, window_end + INTERVAL 5 MINUTE AS issued
        FROM {_WINDOW_COUNTS} WHERE filtered_incoming_flights_count >= 2),
    judged AS (
        SELECT start_airport, {sql.DEPARTURE_DELAY} > 1800 AS is_late,
               EXISTS (FROM alerts WHERE airport = start_airport
                       AND scheduled_departure_time BETWEEN issued AND issued + INTERVAL 60 MINUTE) AS is_warned
        FROM flight_events
        WHERE info_type = 'D' AND {sql.all_not_null("start_airport, scheduled_departure_time, departure_time")})
    SELECT start_airport, count(*) AS departures, count(*) FILTER (is_warned) AS warned,
           count(*) FILTER (is_late) AS late, count(*) FILTER (is_warned AND is_late) AS warned_late,
           warned_late / nullif(warned, 0) AS hit_rate, warned_late / nullif(late, 0) AS coverage
    FROM judged GROUP BY start_airport
"""


def inbound_flight_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Return look-ahead alerts, raised when the number of airborne flights due at an airport reaches the threshold."""
    return detect_inbound_alerts(Archive(spark, data_dir).events(), rule)


INBOUND_FLIGHT_ALERTS_SQL = f"""
    WITH checks AS (
        SELECT d.dest_airport, d.scheduled_arrival_time AS due, d.order_column AS took_off, a.order_column AS landed,
               time_bucket(INTERVAL 10 MINUTE, d.scheduled_arrival_time) - to_minutes(unnest(range(0, 120, 10)))
               AS check_time
        FROM {sql.latest_events("D")} d LEFT JOIN {sql.latest_events("A")} a USING ({sql.FLIGHT_KEY_FIELDS}))
    SELECT check_time, dest_airport, count(*) AS inbound_count
    FROM checks
    WHERE dest_airport IS NOT NULL AND took_off <= check_time AND (landed IS NULL OR check_time < landed)
      AND due > check_time + INTERVAL 30 MINUTE AND due <= check_time + INTERVAL 90 MINUTE
    GROUP BY ALL HAVING count(*) >= 2
"""


def stream_adaptive_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Calibrate and store per-airport thresholds from the archive, then apply them to the CSV topic stream."""
    replay = ReplayContext(spark, data_dir)
    thresholds = live_alerts.threshold_table(spark, replay.path("thresholds"))
    thresholds.upsert(
        alert_history.calibrate_thresholds(replay.events(), rule.band_minutes),
        "archive",
    )
    alert_table = live_alerts.adaptive_alert_table(spark, replay.path("alerts"))
    events = decode_csv_events(replay.stream("flight_messages"))
    replay.run(live_alerts.start_adaptive_alerts, events, thresholds, rule, alert_table)
    return alert_table.read()


def _unweighted_counts_sql(events: str) -> str:
    return f"""(
        SELECT window_start, window_end, dest_airport, count(*) AS in_band_count FROM {sql.explode_windows(events)}
        WHERE info_type = 'A' AND {sql.all_not_null("flight_number, dest_airport")} AND {sql.in_band(60)} GROUP BY ALL)"""


STREAM_ADAPTIVE_ALERTS_SQL = f"""
    WITH live_events AS MATERIALIZED {sql.csv_events()},
    learned AS (
        SELECT dest_airport, 1 + list(in_band_count ORDER BY in_band_count)[(9 * count(*) + 9) // 10] AS own
        FROM {_unweighted_counts_sql("flight_events")} GROUP BY ALL)
    SELECT window_start, dest_airport, in_band_count, coalesce(own, 2) AS threshold
    FROM {_unweighted_counts_sql("live_events")} LEFT JOIN learned USING (dest_airport)
    WHERE in_band_count >= threshold AND window_end <= {sql.alert_watermark("live_events")}
"""


def stream_disruption_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's closed session windows of late arrivals, using a 30-minute inactivity gap."""
    replay = ReplayContext(spark, data_dir)
    sessions = live_alerts.session_table(spark, replay.path("sessions"))
    replay.run(
        live_alerts.start_disruption_sessions, replay.stream("flight_events"), sessions
    )
    return sessions.read()


STREAM_DISRUPTION_SESSIONS_SQL = f"""
    WITH late AS (
        SELECT dest_airport, order_column, {sql.ARRIVAL_DELAY} AS delay,
               lag(order_column) OVER (PARTITION BY dest_airport ORDER BY order_column) AS previous
        FROM flight_events WHERE info_type = 'A' AND {sql.all_not_null("dest_airport, order_column")} AND delay > 1800),
    numbered AS (
        SELECT *, count_if((order_column <= previous + INTERVAL 30 MINUTE) IS NOT TRUE)
                  OVER (PARTITION BY dest_airport ORDER BY order_column) AS spell
        FROM late)
    SELECT dest_airport, min(order_column) AS session_start, max(order_column) + INTERVAL 30 MINUTE AS session_end,
           count(*) AS late_arrivals, sum(delay)::BIGINT AS total_delay, max(delay) AS max_delay
    FROM numbered GROUP BY dest_airport, spell
    HAVING session_end <= (SELECT max(order_column) - INTERVAL 5 MINUTE FROM late)
"""
