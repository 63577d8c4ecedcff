"""Punctuality reports by airport, route and state."""

from pyspark.sql import DataFrame, SparkSession

from punctuality.operators import reports
from punctuality.plans import shared_sql as sql
from punctuality.sources.archive import Archive

_TIMED_ARRIVALS = f"""(
    SELECT dest_airport, {sql.EVENT_DAY} AS day, {sql.ARRIVAL_DELAY} AS delay FROM flight_events
    WHERE info_type = 'A' AND {sql.all_not_null("dest_airport, day, delay")})"""


def airport_local_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure counts and positive delays by airport, local date and local hour."""
    archive = Archive(spark, data_dir)
    return reports.compute_local_hour_stats(archive.events(), archive.airports())


AIRPORT_LOCAL_HOUR_STATS_SQL = f"""
    WITH zones AS (
        SELECT iata, min(timezone_name) AS listed FROM airports
        WHERE timezone_name IN (SELECT name FROM pg_timezone_names()) GROUP BY iata),
    zoned AS (
        SELECT *, coalesce(listed, 'UTC') AS zone_name, timezone(zone_name, timezone('UTC', order_column)) AS wall_clock
        FROM flight_events LEFT JOIN zones ON iata = start_airport
        WHERE info_type = 'D' AND {sql.all_not_null("start_airport, order_column")})
    SELECT start_airport, wall_clock::DATE AS local_date, hour(wall_clock)::INTEGER AS local_hour, zone_name,
           count(*) AS departure_count, sum(greatest({sql.DEPARTURE_DELAY}, 0))::BIGINT AS late_seconds
    FROM zoned GROUP BY ALL
"""


def airport_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's mean arrival delay over a rolling seven-day window and the preceding seven days."""
    return reports.compute_rolling_weekly_delay(Archive(spark, data_dir).events())


AIRPORT_ROLLING_WEEK_SQL = f"""
    WITH timed AS {_TIMED_ARRIVALS}
    SELECT d.dest_airport, d.day, count(*) FILTER (t.day = d.day) AS arrivals,
           count(*) FILTER (t.day > d.day - INTERVAL 7 DAY) AS week_arrivals,
           avg(delay) FILTER (t.day > d.day - INTERVAL 7 DAY) AS week_mean_delay,
           avg(delay) FILTER (t.day <= d.day - INTERVAL 7 DAY) AS previous_week_mean_delay
    FROM (SELECT DISTINCT dest_airport, day FROM timed) d
    JOIN timed t ON t.dest_airport = d.dest_airport AND t.day BETWEEN d.day - INTERVAL 13 DAY AND d.day
    GROUP BY ALL
"""


def unusual_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an airport's mean arrival delay was an outlier for that airport."""
    return reports.find_outlier_airport_days(Archive(spark, data_dir).events())


UNUSUAL_AIRPORT_DAYS_SQL = f"""
    WITH days AS (
        SELECT dest_airport, day, sum(delay)::DOUBLE / count(*) AS mean_delay FROM {_TIMED_ARRIVALS} GROUP BY ALL),
    usual AS (
        SELECT dest_airport, median(mean_delay) AS median_delay, mad(mean_delay) AS spread FROM days
        GROUP BY ALL HAVING count(*) >= 7 AND spread > 0)
    SELECT dest_airport, day, mean_delay, median_delay, (mean_delay - median_delay) / (1.4826 * spread) AS score
    FROM days JOIN usual USING (dest_airport) WHERE abs(score) > 3.5
"""


def worst_airports_per_state(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the top airports by total positive arrival delay for each day and state."""
    archive = Archive(spark, data_dir)
    return reports.find_worst_airports_per_state(
        archive.events(), archive.airports(), top
    )


WORST_AIRPORTS_PER_STATE_SQL = f"""
    WITH totals AS (
        SELECT day, state, dest_airport, sum(delay)::BIGINT AS late_seconds
        FROM {_TIMED_ARRIVALS} JOIN {sql.AIRPORT_STATES} ON iata = dest_airport
        WHERE delay > 0 AND state IS NOT NULL GROUP BY ALL)
    SELECT day, state,
           (row_number() OVER (PARTITION BY day, state ORDER BY late_seconds DESC, dest_airport))::INTEGER AS rank_no,
           dest_airport, late_seconds, late_seconds / sum(late_seconds) OVER (PARTITION BY day, state) AS state_share
    FROM totals QUALIFY rank_no <= 3
"""


def state_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arrivals and delays by origin and destination state."""
    archive = Archive(spark, data_dir)
    return reports.compute_state_flows(archive.events(), archive.airports())


STATE_FLOW_MATRIX_SQL = f"""
    SELECT o.state AS origin_state, d.state AS dest_state, count(*) AS arrivals,
           count(*) FILTER ({sql.ARRIVAL_DELAY} > 1800) AS late_arrivals, avg({sql.ARRIVAL_DELAY}) AS mean_delay
    FROM flight_events
    LEFT JOIN {sql.AIRPORT_STATES} o ON o.iata = start_airport LEFT JOIN {sql.AIRPORT_STATES} d ON d.iata = dest_airport
    WHERE info_type = 'A' GROUP BY ALL
"""


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum arrival delay for each route."""
    return reports.compute_route_delay_percentiles(Archive(spark, data_dir).events())


ROUTE_DELAY_PERCENTILES_SQL = f"""
    WITH routes AS (
        SELECT start_airport, dest_airport, count(*) AS arrivals, list_sort(list({sql.ARRIVAL_DELAY})) AS sorted
        FROM flight_events
        WHERE info_type = 'A' AND {sql.all_not_null("start_airport, dest_airport, arrival_time, scheduled_arrival_time")}
        GROUP BY ALL)
    SELECT start_airport, dest_airport, arrivals, sorted[(50 * arrivals + 99) // 100] AS p50_delay,
           sorted[(90 * arrivals + 99) // 100] AS p90_delay, sorted[(99 * arrivals + 99) // 100] AS p99_delay,
           sorted[arrivals] AS max_delay
    FROM routes
"""


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each state's arrival delay by the five reported causes."""
    archive = Archive(spark, data_dir)
    return reports.summarize_delay_causes(archive.events(), archive.airports())


DELAY_CAUSE_BREAKDOWN_SQL = f"""
    WITH causes AS (
        SELECT state, unnest(['air_system', 'security', 'airline', 'late_aircraft', 'weather']) AS cause,
               unnest([{sql.CAUSE_FIELDS}]) AS lost
        FROM flight_events LEFT JOIN {sql.AIRPORT_STATES} ON iata = dest_airport WHERE info_type = 'A')
    SELECT state, cause, count(*) AS arrivals, sum(lost)::BIGINT AS delay_minutes,
           sum(lost) / sum(sum(lost)) OVER (PARTITION BY state) AS state_share
    FROM causes WHERE lost > 0 GROUP BY state, cause
"""
