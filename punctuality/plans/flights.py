"""Flight and aircraft queries: current records, airline comparisons, rotations and live tracking."""

from pyspark.sql import DataFrame, SparkSession

from punctuality.jobs.incremental import upsert_flights, flight_table
from punctuality.operators import connections, flights, rotations
from punctuality.plans import shared_sql as sql
from punctuality.plans.replay import ReplayContext
from punctuality.sources.archive import Archive
from punctuality.streaming import flights as live_flights
from punctuality.streaming.lanes import find_skewed_flights

_LEGS = f"""(
    SELECT *, {sql.ARRIVAL_DELAY} AS delay,
           row_number() OVER (PARTITION BY tail_number ORDER BY departure_time, event_id) AS leg_no
    FROM {sql.latest_events("A")} WHERE tail_number <> '' AND {sql.all_not_null("departure_time, arrival_time")})"""

_KEYED_EVENTS = f"(FROM flight_events WHERE {sql.all_not_null(sql.FLIGHT_KEY_FIELDS)} AND order_column IS NOT NULL)"
_BELONG_TOGETHER = """
    a.info_type = 'A' AND a.airline = d.airline AND a.flight_number = d.flight_number
    AND a.start_airport = d.start_airport AND a.scheduled_departure_time = d.scheduled_departure_time
    AND a.order_column BETWEEN d.order_column AND d.order_column + INTERVAL 12 HOUR"""


def merge_flight_records(
    spark: SparkSession, data_dir: str, increment_from: str = "2025-03-10 18:00"
) -> DataFrame:
    """Upsert events received before ``increment_from`` (UTC), then the rest; return each flight's current record."""
    replay = ReplayContext(spark, data_dir)
    table = flight_table(spark, replay.path("flights"))
    for load_id, events in replay.loads_around(increment_from).items():
        upsert_flights(table, events, load_id)
    return flights.build_flight_records(table.read())


MERGE_FLIGHT_RECORDS_SQL = f"""
    SELECT {sql.FLIGHT_KEY_FIELDS},
           CASE WHEN a.event_id IS NOT NULL THEN 'arrived' WHEN d.event_id IS NOT NULL THEN 'departed'
                ELSE 'cancelled' END AS status,
           CASE status WHEN 'arrived' THEN a.dest_airport WHEN 'departed' THEN d.dest_airport
                ELSE c.dest_airport END AS dest_airport,
           CASE status WHEN 'arrived' THEN a.tail_number WHEN 'departed' THEN d.tail_number
                ELSE c.tail_number END AS tail_number,
           d.departure_time, a.arrival_time, c.cancelation_time,
           greatest(a.event_id, d.event_id, c.event_id) AS last_event_id
    FROM {sql.FLIGHTS}
"""


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airlines by punctuality, cancellations and diversions, counting each flight once."""
    return flights.build_airline_scorecard(Archive(spark, data_dir).events())


AIRLINE_SCORECARD_SQL = f"""
    WITH flights AS (
        SELECT airline, c.event_id AS cancellation, a.diverted,
               {sql.seconds_diff("a.arrival_time", "a.scheduled_arrival_time")} AS delay
        FROM {sql.FLIGHTS})
    SELECT airline, count(*) AS flights, count(cancellation) AS cancelled_flights,
           count(*) FILTER (diverted) AS diverted_flights, count(delay) AS timed_flights,
           avg((delay < 900)::INTEGER) AS on_time_share, avg(delay) AS mean_delay
    FROM flights GROUP BY airline
"""


def chronically_late_flights(
    spark: SparkSession, data_dir: str, min_flights: int = 10
) -> DataFrame:
    """Find recurring flights that were late or cancelled more than half the time in a month, for schedule review."""
    return flights.find_chronically_late_flights(
        Archive(spark, data_dir).events(), min_flights
    )


CHRONICALLY_LATE_FLIGHTS_SQL = f"""
    SELECT airline, flight_number, start_airport, date_trunc('month', scheduled_departure_time)::DATE AS month_start,
           count(*) AS flights,
           count(*) FILTER ({sql.seconds_diff("a.arrival_time", "a.scheduled_arrival_time")} > 1800) AS late_flights,
           count(c.event_id) FILTER (a.event_id IS NULL) AS cancelled_flights
    FROM {sql.FLIGHTS} GROUP BY ALL HAVING flights >= 10 AND 2 * (late_flights + cancelled_flights) > flights
"""


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cancellation counts and notice periods per airline and reason."""
    return flights.summarize_cancellations(Archive(spark, data_dir).events())


CANCELLATION_SUMMARY_SQL = f"""
    SELECT airline,
           CASE WHEN cancellation_reason IN ('A', 'B', 'C', 'D') THEN cancellation_reason
                WHEN coalesce(cancellation_reason, '') = '' THEN 'unknown' ELSE 'other' END AS reason,
           count(*) AS cancellations, avg(notice) AS mean_notice_seconds,
           count(*) FILTER (notice < 0) AS cancelled_after_schedule
    FROM (SELECT *, {sql.seconds_diff("scheduled_departure_time", "cancelation_time")} AS notice
          FROM {sql.latest_events("C")})
    GROUP BY ALL
"""


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's ground time between consecutive flights, with the inbound and outbound delays."""
    return rotations.find_turnarounds(Archive(spark, data_dir).events())


AIRCRAFT_TURNAROUNDS_SQL = f"""
    WITH legs AS {_LEGS}
    SELECT o.tail_number, o.start_airport AS airport, i.event_id AS inbound_event_id, o.event_id AS outbound_event_id,
           {sql.seconds_diff("o.departure_time", "i.arrival_time")} AS ground_seconds, i.delay AS inbound_delay,
           {sql.seconds_diff("o.departure_time", "o.scheduled_departure_time")} AS outbound_delay
    FROM legs i JOIN legs o
      ON o.tail_number = i.tail_number AND o.leg_no = i.leg_no + 1 AND o.start_airport = i.dest_airport
"""


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delay propagation chains across each aircraft's consecutive legs, traced back to the root flight."""
    return rotations.find_delay_propagation_chains(Archive(spark, data_dir).events())


KNOCK_ON_DELAY_CHAINS_SQL = f"""
    WITH RECURSIVE late AS (FROM {_LEGS} WHERE delay >= 900),
    links AS (
        SELECT i.event_id AS earlier, o.event_id AS later, o.delay FROM late i JOIN late o
          ON o.tail_number = i.tail_number AND o.leg_no = i.leg_no + 1 AND o.start_airport = i.dest_airport
        WHERE o.late_aircraft_delay > 0),
    chains AS (
        SELECT event_id AS root_event_id, start_airport AS root_airport, tail_number, event_id, delay
        FROM late WHERE event_id NOT IN (SELECT later FROM links)
        UNION ALL
        SELECT root_event_id, root_airport, tail_number, later, links.delay
        FROM chains JOIN links ON earlier = event_id)
    SELECT root_event_id, root_airport, tail_number, count(*) AS flights, sum(delay)::BIGINT AS total_delay
    FROM chains GROUP BY ALL HAVING count(*) >= 2
"""


def crowded_flight_audit(
    spark: SparkSession, data_dir: str, more_than: int = 2
) -> DataFrame:
    """Find skewed flight keys with over ``more_than`` events (two is normal), to tune salting in streaming joins."""
    return find_skewed_flights(Archive(spark, data_dir).events(), more_than)


CROWDED_FLIGHT_AUDIT_SQL = f"""
    WITH periods AS (
        SELECT {sql.FLIGHT_KEY_FIELDS}, time_bucket(INTERVAL 12 HOUR, order_column) AS period,
               count(*) FILTER (info_type = 'D') AS departures, count(*) FILTER (info_type = 'A') AS arrivals
        FROM {_KEYED_EVENTS} GROUP BY ALL)
    SELECT {sql.FLIGHT_KEY_FIELDS}, max(departures) // 10000 + 1 AS departure_lanes, max(arrivals) // 10000 + 1 AS arrival_lanes,
           sum(departures + arrivals)::BIGINT AS events
    FROM periods GROUP BY ALL HAVING events > 2
"""


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections missed due to delays, and arrivals that missed every connection, per airport and day."""
    return connections.count_missed_connections(Archive(spark, data_dir).events())


MISSED_CONNECTIONS_SQL = f"""
    WITH arrivals AS (
        SELECT a.event_id, a.dest_airport, date_trunc('day', a.scheduled_arrival_time)::TIMESTAMP AS day,
               count(*) AS offered, count(*) FILTER (d.departure_time < a.arrival_time + INTERVAL 30 MINUTE) AS lost
        FROM {sql.latest_events("A")} a JOIN {sql.latest_events("D")} d
          ON d.airline = a.airline AND d.start_airport = a.dest_airport
         AND d.scheduled_departure_time BETWEEN a.scheduled_arrival_time + INTERVAL 30 MINUTE
                                            AND a.scheduled_arrival_time + INTERVAL 180 MINUTE
        WHERE {sql.all_not_null("a.arrival_time, d.departure_time")} GROUP BY ALL)
    SELECT dest_airport, day, count(*) AS connecting_arrivals, sum(offered)::BIGINT AS connections,
           sum(lost)::BIGINT AS missed, count(*) FILTER (lost = offered) AS stranded_arrivals
    FROM arrivals GROUP BY ALL
"""


def stream_flight_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming departures to their arrivals and compute the time gained or lost en route."""
    replay = ReplayContext(spark, data_dir)
    pairs = live_flights.pair_table(spark, replay.path("pairs"))
    replay.run(live_flights.start_flight_pairing, replay.stream("flight_events"), pairs)
    return pairs.read()


STREAM_FLIGHT_PAIRING_SQL = f"""
    SELECT d.event_id AS departure_event_id, a.event_id AS arrival_event_id, a.start_airport, a.dest_airport,
           {sql.seconds_diff("a.order_column", "d.order_column")} AS elapsed_seconds,
           elapsed_seconds - 60 * d.scheduled_flight_time::BIGINT AS lost_seconds
    FROM flight_events d JOIN flight_events a ON {_BELONG_TOGETHER} WHERE d.info_type = 'D'
"""


def stream_overdue_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notices the stream emits for departures with no matching arrival within twelve hours."""
    replay = ReplayContext(spark, data_dir)
    notices = live_flights.overdue_table(spark, replay.path("notices"))
    replay.run(
        live_flights.start_overdue_notices, replay.stream("flight_events"), notices
    )
    return notices.read()


STREAM_OVERDUE_FLIGHTS_SQL = f"""
    WITH keyed AS {_KEYED_EVENTS}
    SELECT event_id, airline, flight_number, start_airport, dest_airport, order_column + INTERVAL 12 HOUR AS deadline
    FROM keyed d
    WHERE info_type = 'D' AND NOT EXISTS (FROM keyed a WHERE {_BELONG_TOGETHER})
      AND order_column + INTERVAL 36 HOUR < (SELECT max(order_column) FROM keyed WHERE info_type = 'D')
      AND order_column + INTERVAL 36 HOUR < (SELECT max(order_column) FROM keyed WHERE info_type = 'A')
"""


def stream_aircraft_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's latest status and location after streaming the events in several micro-batches."""
    replay = ReplayContext(spark, data_dir)
    aircraft = live_flights.aircraft_table(spark, replay.path("aircraft"))
    replay.run(
        live_flights.start_aircraft_status,
        replay.stream_in_batches("flight_events"),
        aircraft,
    )
    return aircraft.read()


STREAM_AIRCRAFT_STATUS_SQL = """
    SELECT tail_number, if(info_type = 'D', 'en_route', 'on_ground') AS status, dest_airport AS airport,
           order_column AS status_time, event_id AS last_event_id,
           count(*) OVER (PARTITION BY tail_number) AS event_count
    FROM flight_events WHERE info_type IN ('D', 'A') AND order_column IS NOT NULL AND tail_number <> ''
    QUALIFY row_number() OVER (PARTITION BY tail_number ORDER BY order_column DESC, event_id DESC) = 1
"""
