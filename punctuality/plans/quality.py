"""Data quality audits of the archived events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from punctuality.functions.times import DAY, HOUR, MINUTE
from punctuality.operators import quality
from punctuality.plans import shared_sql as sql
from punctuality.plans.replay import ReplayContext
from punctuality.sources.archive import Archive
from punctuality.streaming.waits import ALERT_WAIT, STATS_WAIT

_USUAL_WAITS = (
    0,
    MINUTE,
    5 * MINUTE,
    15 * MINUTE,
    HOUR,
    6 * HOUR,
    DAY,
    2 * DAY,
    4 * DAY,
)

_WITH_FRONT = f"""(
    SELECT *, {sql.seconds_diff("front_time", "order_column")} AS lag_seconds
    FROM (SELECT event_id, order_column, info_type, max(order_column) OVER earlier AS front_time,
                 max(order_column) FILTER (info_type = 'A') OVER earlier AS alert_front
          FROM flight_events
          WINDOW earlier AS (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))"""


def late_event_audit(
    spark: SparkSession,
    data_dir: str,
    alert_wait: int = ALERT_WAIT,
    stats_wait: int = STATS_WAIT,
) -> DataFrame:
    """Find events that arrived behind the alert watermark, and flag those whose daily statistics window had closed."""
    return quality.find_late_events(
        Archive(spark, data_dir).events(), alert_wait, stats_wait
    )


LATE_EVENT_AUDIT_SQL = f"""
    SELECT event_id, order_column, front_time, lag_seconds,
           {sql.EVENT_DAY} + INTERVAL 48 HOUR <= front_time AS day_closed
    FROM {_WITH_FRONT} WHERE lag_seconds > 300
"""


def late_wait_sweep(
    spark: SparkSession, data_dir: str, waits: Sequence[int] = _USUAL_WAITS
) -> DataFrame:
    """Count the late events that the alerts and daily statistics could drop at each watermark delay."""
    return quality.sweep_watermark_delays(Archive(spark, data_dir).events(), waits)


LATE_WAIT_SWEEP_SQL = f"""
    SELECT wait_seconds, count(*) FILTER (lag_seconds > wait_seconds) AS late_events,
           count(*) FILTER (info_type = 'A' AND time_bucket(INTERVAL 5 MINUTE, order_column)
                            + to_seconds(300 + wait_seconds) <= alert_front) AS lost_arrivals,
           count(*) FILTER ({sql.EVENT_DAY} + to_seconds(86400 + wait_seconds) <= front_time) AS lost_day_events
    FROM (SELECT unnest({list(_USUAL_WAITS)}) AS wait_seconds) LEFT JOIN {_WITH_FRONT} ON lag_seconds >= wait_seconds
    GROUP BY wait_seconds
"""


def airport_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport codes in events that distort the state statistics: unknown, duplicated or missing a state."""
    archive = Archive(spark, data_dir)
    return quality.audit_airport_codes(archive.events(), archive.airports())


AIRPORT_CODE_AUDIT_SQL = """
    WITH codes AS (SELECT start_airport AS code FROM flight_events UNION SELECT dest_airport FROM flight_events),
    listings AS (
        SELECT code, count(iata) AS airport_rows, count(state) AS states
        FROM codes LEFT JOIN airports ON iata = code WHERE code IS NOT NULL GROUP BY code)
    SELECT code,
           CASE WHEN airport_rows = 0 THEN 'unknown' WHEN airport_rows > 1 THEN 'duplicate'
                ELSE 'no_state' END AS problem,
           airport_rows,
           (SELECT count(*) FROM flight_events WHERE start_airport = code) AS origin_events,
           (SELECT count(*) FROM flight_events WHERE dest_airport = code) AS destination_events
    FROM listings WHERE airport_rows <> 1 OR states = 0
"""


def airport_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the live airport file against the archived snapshot, and count the events for each changed code."""
    replay = ReplayContext(spark, data_dir)
    return quality.diff_airport_snapshots(
        replay.airports(), replay.live_airports(), replay.events()
    )


def _listings_sql(airports: str) -> str:
    return f"""(
        SELECT iata, count(*) AS listings, list_sort(list(state)) AS states,
               list_sort(list([name, city, state])) AS labels
        FROM {airports} WHERE iata IS NOT NULL GROUP BY iata)"""


AIRPORT_EDITION_CHANGES_SQL = f"""
    WITH codes AS (
        SELECT iata,
               CASE WHEN o.iata IS NULL THEN 'added' WHEN n.iata IS NULL THEN 'removed'
                    WHEN o.states IS DISTINCT FROM n.states THEN 'states'
                    WHEN o.labels IS DISTINCT FROM n.labels THEN 'labels' END AS change,
               coalesce(o.listings, 0) AS old_rows, coalesce(n.listings, 0) AS new_rows
        FROM {_listings_sql("airports")} o FULL JOIN {_listings_sql(sql.LIVE_AIRPORTS)} n USING (iata))
    SELECT *, (SELECT count(*) FROM flight_events WHERE iata IN (start_airport, dest_airport)) AS event_count
    FROM codes WHERE change IS NOT NULL
"""


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and great-circle route distances to detect wrong units and incorrect airport coordinates."""
    archive = Archive(spark, data_dir)
    return quality.check_route_distances(archive.events(), archive.airports())


ROUTE_DISTANCE_CHECK_SQL = """
    WITH positions AS (
        SELECT iata, radians(latitude) AS north, radians(longitude) AS east FROM airports
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        QUALIFY row_number() OVER (PARTITION BY iata ORDER BY latitude, longitude) = 1),
    points AS (SELECT iata, [cos(north) * cos(east), cos(north) * sin(east), sin(north)] AS point FROM positions),
    measured AS (
        SELECT start_airport, dest_airport, distance,
               2 * 3958.8 * asin(least(list_distance(s.point, d.point) / 2, 1)) AS great_circle_miles
        FROM flight_events JOIN points s ON s.iata = start_airport JOIN points d ON d.iata = dest_airport
        WHERE info_type = 'D' AND distance IS NOT NULL)
    SELECT start_airport, dest_airport, great_circle_miles, count(*) AS event_count,
           count(*) FILTER (abs(distance - great_circle_miles) > 1 + 0.1 * great_circle_miles) AS mismatch_count
    FROM measured GROUP BY ALL
"""
