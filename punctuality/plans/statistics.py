"""Queries for the daily statistics, their intermediate steps and their variants."""

from pyspark.sql import DataFrame, SparkSession

from punctuality.jobs.incremental import upsert_daily_stats, daily_stats_table
from punctuality.operators import daily_stats
from punctuality.operators.endpoints import join_endpoint_airports
from punctuality.operators.flights import deduplicate_events
from punctuality.plans import shared_sql as sql
from punctuality.plans.replay import ReplayContext
from punctuality.schemas import EVENT_TIME, ROUTE_KEY
from punctuality.sources.archive import Archive
from punctuality.streaming.daily_stats import event_count_table, start_event_counts


def daily_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure and arrival counts and total delays by day and state over the full archive."""
    archive = Archive(spark, data_dir)
    return daily_stats.daily_state_stats(archive.events(), archive.airports())


DAILY_STATE_STATS_SQL = (
    f"SELECT state, {sql.MEASURE_FIELDS}, day FROM {sql.daily_stats()}"
)


def event_delay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's arrival delay, departure delay and minutes from its scheduled arrival."""
    events = daily_stats.with_delays(Archive(spark, data_dir).events())
    return events.select(
        "event_id", "arrival_delay", "departure_delay", "time_to_arrive"
    )


EVENT_DELAY_FEED_SQL = f"""
    SELECT event_id,
           if(info_type = 'A', {sql.absolute_delay(sql.ARRIVAL_DELAY)}, 0) AS arrival_delay,
           if(info_type = 'D', {sql.absolute_delay(sql.DEPARTURE_DELAY)}, 0) AS departure_delay,
           if(info_type = 'A', {sql.absolute_delay(sql.SCHEDULED_ARRIVAL_GAP)} / 60, NULL) AS time_to_arrive
    FROM flight_events
"""


def endpoint_airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each event to every airport row matching its origin or destination."""
    archive = Archive(spark, data_dir)
    return join_endpoint_airports(
        archive.events().select("event_id", *ROUTE_KEY, EVENT_TIME, "info_type"),
        archive.airports(),
    )


ENDPOINT_AIRPORT_LOOKUP_SQL = f"""
    SELECT event_id, start_airport, dest_airport, order_column, info_type, a.* FROM {sql.endpoint_pairs()}
"""


def stream_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the JSON flight topic and return the final count of departure and arrival events per day."""
    replay = ReplayContext(spark, data_dir)
    counts_table = event_count_table(spark, replay.path("counts"))
    replay.run(start_event_counts, replay.stream("flight_json_messages"), counts_table)
    return counts_table.read()


STREAM_DAILY_EVENT_COUNTS_SQL = f"""
    SELECT {sql.EVENT_DAY} AS day, count(*) AS event_count
    FROM {sql.JSON_EVENTS} WHERE info_type IN ('A', 'D') AND order_column IS NOT NULL GROUP BY ALL
"""


def restate_daily_stats(
    spark: SparkSession, data_dir: str, increment_from: str = "2025-03-10 18:00"
) -> DataFrame:
    """Load statistics for events received before ``increment_from`` (UTC), upsert the rest and return the result."""
    replay = ReplayContext(spark, data_dir)
    table = daily_stats_table(spark, replay.path("stats"))
    for load_name, events in replay.loads_around(increment_from).items():
        upsert_daily_stats(table, events, replay.airports(), load_name)
    return table.read()


RESTATE_DAILY_STATS_SQL = f"""
    SELECT * FROM {sql.daily_stats()}
    JOIN (SELECT {sql.EVENT_DAY} AS day, count(DISTINCT received_at < '2025-03-10 18:00:00') = 2 AS restated
          FROM flight_events GROUP BY ALL) USING (day)
"""


def daily_state_stats_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily departures by origin state and arrivals by destination state, summing only positive delays."""
    archive = Archive(spark, data_dir)
    return daily_stats.daily_state_stats_by_role(archive.events(), archive.airports())


DAILY_STATE_STATS_BY_ROLE_SQL = f"""
    SELECT {sql.EVENT_DAY} AS day, state,
           count(*) FILTER (info_type = 'D') AS departure_count,
           sum(if(info_type = 'D', greatest({sql.DEPARTURE_DELAY}, 0), 0))::BIGINT AS total_departure_delay,
           count(*) FILTER (info_type = 'A') AS arrival_count,
           sum(if(info_type = 'A', greatest({sql.ARRIVAL_DELAY}, 0), 0))::BIGINT AS total_arrival_delay
    FROM flight_events LEFT JOIN {sql.AIRPORT_STATES} ON iata = if(info_type = 'D', start_airport, dest_airport)
    WHERE info_type IN ('A', 'D') AND order_column IS NOT NULL GROUP BY ALL
"""


def daily_state_stats_without_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics after deduplicating resent or corrected events, keeping the latest version."""
    archive = Archive(spark, data_dir)
    return daily_stats.daily_state_stats(
        deduplicate_events(archive.events()), archive.airports()
    )


DAILY_STATE_STATS_WITHOUT_REPLAYS_SQL = f"""
    WITH kept AS (
        FROM flight_events QUALIFY NOT ({sql.all_not_null(sql.FLIGHT_KEY_FIELDS)} AND info_type IS NOT NULL)
          OR event_id = max(event_id) OVER (PARTITION BY {sql.FLIGHT_KEY_FIELDS}, info_type))
    SELECT state, {sql.MEASURE_FIELDS}, day FROM {sql.daily_stats("kept")}
"""


def state_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily statistics by state and week, by state, by week and to a grand total."""
    return daily_stats.roll_up(daily_state_stats(spark, data_dir))


STATE_STATS_ROLLUP_SQL = f"""
    SELECT ['state_week', 'state', 'week', 'all'][grouping(state, week_start) + 1] AS level, state, week_start,
           sum(departure_count)::BIGINT AS departure_count, sum(total_departure_delay)::BIGINT AS total_departure_delay,
           sum(arrival_count)::BIGINT AS arrival_count, sum(total_arrival_delay)::BIGINT AS total_arrival_delay
    FROM (SELECT *, date_trunc('week', day)::DATE AS week_start FROM {sql.daily_stats()})
    GROUP BY CUBE (state, week_start)
"""
