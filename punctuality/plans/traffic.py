"""Airport traffic and congestion queries."""

from pyspark.sql import DataFrame, SparkSession

from punctuality.operators import traffic
from punctuality.plans import shared_sql as sql
from punctuality.plans.replay import ReplayContext
from punctuality.sources.archive import Archive
from punctuality.streaming.traffic import (
    minute_traffic_table,
    start_destination_traffic,
)


def stream_destination_traffic(
    spark: SparkSession, data_dir: str, window_minutes: int = 10
) -> DataFrame:
    """Replay the event stream and return the final counts per destination in windows that slide by one minute."""
    replay = ReplayContext(spark, data_dir)
    traffic_table = minute_traffic_table(spark, replay.path("minutes"))
    replay.run(
        start_destination_traffic,
        replay.stream("flight_events"),
        replay.airports(),
        traffic_table,
    )
    return traffic.compute_sliding_traffic(traffic_table.read(), window_minutes)


STREAM_DESTINATION_TRAFFIC_SQL = f"""
    WITH pairs AS (SELECT order_column, dest_airport FROM {sql.endpoint_pairs()})
    SELECT window_start, window_end, dest_airport, count(*) AS event_count
    FROM {sql.explode_windows("pairs", step_minutes=1)} GROUP BY ALL
"""


def peak_inbound_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's peak number of concurrent inbound flights and when it was first reached."""
    return traffic.find_peak_inbound_traffic(Archive(spark, data_dir).events())


PEAK_INBOUND_TRAFFIC_SQL = f"""
    WITH flown AS (FROM {sql.latest_events("A")} WHERE arrival_time > departure_time),
    take_offs AS (
        SELECT f.event_id, f.dest_airport, f.departure_time, count(*) AS under_way
        FROM flown f JOIN flown o ON o.dest_airport = f.dest_airport
         AND o.departure_time <= f.departure_time AND f.departure_time < o.arrival_time
        GROUP BY ALL)
    SELECT dest_airport, count(*) AS flights, max(under_way) AS peak_flights,
           first(departure_time ORDER BY under_way DESC, departure_time) AS peak_time
    FROM take_offs GROUP BY dest_airport
"""


def taxi_out_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean taxi-out time by airport and number of departures in the preceding 15 minutes."""
    return traffic.compute_taxi_out_congestion(Archive(spark, data_dir).events())


TAXI_OUT_CONGESTION_SQL = f"""
    WITH departed AS (FROM {sql.latest_events("D")} WHERE departure_time IS NOT NULL),
    queued AS (
        SELECT f.event_id, f.start_airport, f.taxi_out, count(o.event_id) AS departures_ahead
        FROM departed f LEFT JOIN departed o
          ON o.start_airport = f.start_airport AND o.departure_time < f.departure_time
         AND o.departure_time >= f.departure_time - INTERVAL 15 MINUTE
        GROUP BY ALL)
    SELECT start_airport, departures_ahead, count(*) AS flights, avg(taxi_out) AS mean_taxi_out FROM queued GROUP BY ALL
"""
