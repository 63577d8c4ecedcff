"""Feed health queries: latency, completeness, corrections and format checks."""

from pyspark.sql import DataFrame, SparkSession

from punctuality.operators import feed_health
from punctuality.plans import shared_sql as sql
from punctuality.schemas import EVENT_SCHEMA
from punctuality.sources.archive import Archive


def feed_latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingestion latency percentiles to show when the feed lagged."""
    return feed_health.compute_hourly_latency(Archive(spark, data_dir).events())


FEED_LATENCY_BY_HOUR_SQL = f"""
    WITH hours AS (
        SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS events,
               list_sort(list({sql.seconds_diff("received_at", "order_column")})) AS sorted
        FROM flight_events WHERE order_column IS NOT NULL GROUP BY ALL)
    SELECT hour_start, events, sorted[(50 * events + 99) // 100] AS p50_lag,
           sorted[(90 * events + 99) // 100] AS p90_lag, sorted[(99 * events + 99) // 100] AS p99_lag,
           sorted[events] AS max_lag
    FROM hours
"""


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights with a missing departure or arrival event, per airline and day."""
    return feed_health.check_completeness(Archive(spark, data_dir).events())


FEED_COMPLETENESS_SQL = f"""
    SELECT airline, date_trunc('day', scheduled_departure_time)::TIMESTAMP AS day, count(*) AS flights,
           count(a.event_id) FILTER (d.event_id IS NULL) AS missing_departures,
           count(d.event_id) FILTER (a.event_id IS NULL AND c.event_id IS NULL) AS missing_arrivals
    FROM {sql.FLIGHTS} GROUP BY ALL
"""


def event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resent events with the timestamp shift between their first and last versions."""
    return feed_health.find_corrections(Archive(spark, data_dir).events())


EVENT_CORRECTIONS_SQL = f"""
    WITH versions AS (
        SELECT {sql.FLIGHT_KEY_FIELDS}, info_type, count(*) AS copies,
               min(event_id) AS first_event_id, max(event_id) AS last_event_id,
               list(CASE info_type WHEN 'D' THEN departure_time WHEN 'A' THEN arrival_time ELSE cancelation_time END
                    ORDER BY event_id) AS times
        FROM flight_events WHERE info_type IN ('D', 'A', 'C') AND {sql.all_not_null(sql.FLIGHT_KEY_FIELDS)} GROUP BY ALL)
    SELECT * EXCLUDE (times), {sql.seconds_diff("times[-1]", "times[1]")} AS shift_seconds FROM versions WHERE copies > 1
"""


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, empty and unparseable values per field of the CSV topic, since decoding masks them as nulls."""
    return feed_health.profile_fields(Archive(spark, data_dir).table("flight_messages"))


_IS_READ = ", ".join(
    (
        f"lower({column}) IN ('0', '1', 'false', 'true')"
        if dtype == "boolean"
        else f"{column} IS NOT NULL"
    )
    for column, dtype in EVENT_SCHEMA.items()
)
MESSAGE_FIELD_PROFILE_SQL = f"""
    WITH cells AS (
        SELECT unnest({list(EVENT_SCHEMA)}) AS field, unnest(range(25))::INTEGER AS position,
               unnest(fields[:25]) AS cell, unnest([{_IS_READ}]) AS is_read
        FROM {sql.csv_events()})
    SELECT field, position, count(*) FILTER (cell IS NULL) AS absent_count, count(*) FILTER (cell = '') AS empty_count,
           count(*) FILTER (cell <> '' AND NOT is_read) AS unreadable_count,
           count(*) FILTER (cell <> '' AND is_read) AS readable_count
    FROM cells GROUP BY ALL
"""


def flight_file_audit(
    spark: SparkSession, data_dir: str, header_length: int = 1
) -> DataFrame:
    """Summarize each pending flight file and flag headerless files, which would lose an event when published."""
    return feed_health.audit_files(
        Archive(spark, data_dir).table("flight_files"), header_length
    )


_NUMBERED_LINES = f"""(
    SELECT file_path, unnest(lines) AS payload, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_path, {sql.SPLIT_LINES_EXPR} AS lines FROM flight_files WHERE NOT contains(file_path, '/')))"""
FLIGHT_FILE_AUDIT_SQL = f"""
    SELECT file_path, contains(file_path, '/') AS skipped, count(*) FILTER (line_no > 1) AS messages,
           count(order_column) FILTER (line_no > 1) AS timed_events,
           count(order_column) FILTER (line_no = 1) AS lost_events,
           min(order_column) FILTER (line_no > 1) AS first_event_time,
           max(order_column) FILTER (line_no > 1) AS last_event_time
    FROM flight_files LEFT JOIN {sql.csv_events(_NUMBERED_LINES)} USING (file_path) GROUP BY file_path
"""
