"""Airport traffic metrics: windowed event counts, en-route flights and departure queues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import LATE_THRESHOLD_SECONDS, has
from punctuality.functions.times import MICROS_PER_SECOND, MINUTE, shift_timestamp
from punctuality.operators.endpoints import with_pair_count
from punctuality.operators.flights import get_latest_events, pivot_latest_events
from punctuality.operators.ordered import OrderedGroups
from punctuality.schemas import ARRIVAL, DEPARTURE, EVENT_TIME
from punctuality.settings import AlertRule

CHECK_INTERVAL = 10 * MINUTE
QUEUE_LOOKBACK = 15 * MINUTE


def count_traffic_per_minute(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute ``event_count`` per ``minute`` and destination from a batch or streaming DataFrame.

    An event of any type counts once per airport row matching its origin or destination, and at least once.
    """
    by_minute = with_pair_count(events, airports).groupBy(
        F.window(EVENT_TIME, "1 minute"), "dest_airport"
    )
    minute_counts = by_minute.agg(F.sum("pairs").alias("event_count"))
    return minute_counts.select(
        F.col("window.start").alias("minute"), "dest_airport", "event_count"
    )


def compute_sliding_traffic(
    minute_counts: DataFrame, window_minutes: int = 10
) -> DataFrame:
    """Sum per-minute counts over windows with a one-minute slide. Only the counts fan out, not the raw events."""
    by_window = minute_counts.groupBy(
        F.window("minute", f"{window_minutes} minutes", "1 minute"), "dest_airport"
    )
    window_counts = by_window.agg(F.sum("event_count"))
    return window_counts.select("window.*", *window_counts.columns[1:]).toDF(
        "window_start", "window_end", "dest_airport", "event_count"
    )


def detect_inbound_alerts(events: DataFrame, rule: AlertRule) -> DataFrame:
    """At each ten-minute boundary, flag airports whose en-route flights due in the lookahead band reach the threshold.

    A flight is en route from its departure event until its arrival event, if any. Each flight is exploded into the
    few check times at which it counts, which avoids a range join between checks and flights.
    """
    flights = pivot_latest_events(
        events,
        {
            DEPARTURE: (EVENT_TIME, "dest_airport", "scheduled_arrival_time"),
            ARRIVAL: (EVENT_TIME,),
        },
    ).select(
        F.col("departed_dest_airport").alias("dest_airport"),
        F.col("departed_scheduled_arrival_time").alias("due"),
        F.col(f"departed_{EVENT_TIME}").alias("left"),
        F.col(f"arrived_{EVENT_TIME}").alias("landed"),
    )
    start_micros = _next_check_micros(
        F.greatest(
            shift_timestamp(
                "due", -LATE_THRESHOLD_SECONDS - rule.band_minutes * MINUTE
            ),
            "left",
        )
    )
    end_micros = (
        F.unix_micros(
            F.least(shift_timestamp("due", -LATE_THRESHOLD_SECONDS), "landed")
        )
        - 1
    )
    check_times = F.when(
        start_micros <= end_micros,
        F.sequence(start_micros, end_micros, F.lit(CHECK_INTERVAL * MICROS_PER_SECOND)),
    )
    return (
        flights.filter(has("dest_airport", "due", "left"))
        .select("dest_airport", F.explode(check_times).alias("check"))
        .groupBy(F.timestamp_micros("check").alias("check_time"), "dest_airport")
        .agg(F.count("*").alias("inbound_count"))
        .filter(F.col("inbound_count") >= rule.threshold)
    )


def find_peak_inbound_traffic(events: DataFrame) -> DataFrame:
    """Return the peak number of concurrent inbound flights per destination and the time it was first reached."""
    flights = get_latest_events(
        events, ARRIVAL, ["dest_airport", "departure_time", "arrival_time"]
    )
    valid_flights = flights.filter(
        has("dest_airport") & (F.col("arrival_time") > F.col("departure_time"))
    )
    interval_counts = _sweep_intervals(
        valid_flights, "dest_airport", F.col("departure_time"), F.col("arrival_time")
    )
    peak_sort_key = F.struct((-F.col("open")).alias("negated"), "instant")
    peaks = interval_counts.groupBy("dest_airport").agg(
        F.sum("opened").alias("flights"), F.min(peak_sort_key).alias("peak")
    )
    return peaks.select(
        "dest_airport",
        "flights",
        (-F.col("peak.negated")).alias("peak_flights"),
        F.col("peak.instant").alias("peak_time"),
    )


def compute_taxi_out_congestion(events: DataFrame) -> DataFrame:
    """Compute mean taxi-out minutes by airport and number of departures in the 15 minutes strictly before a flight."""
    flights = get_latest_events(
        events, DEPARTURE, ["departure_time", "taxi_out"]
    ).filter(has("departure_time"))
    lookback_expiry = shift_timestamp("departure_time", QUEUE_LOOKBACK, micros=1)
    interval_counts = _sweep_intervals(
        flights,
        "start_airport",
        F.col("departure_time"),
        lookback_expiry,
        taxi_minutes=F.col("taxi_out"),
        timed=has("taxi_out").cast("int"),
    )
    departures_ahead = (F.col("open") - F.col("opened")).alias("departures_ahead")
    mean_taxi_out = F.try_divide(F.sum("taxi_minutes"), F.sum("timed")).alias(
        "mean_taxi_out"
    )
    by_queue_length = interval_counts.filter(F.col("opened") > 0).groupBy(
        "start_airport", departures_ahead
    )
    return by_queue_length.agg(F.sum("opened").alias("flights"), mean_taxi_out)


def _sweep_intervals(
    intervals: DataFrame, key: str, start: Column, end: Column, **sum_cols: Column
) -> DataFrame:
    """Count the half-open intervals starting (``opened``) and active (``open``) per key and boundary ``instant``.

    ``sum_cols`` are summed over the intervals that start at that instant.
    """
    boundaries = F.array(
        F.struct(start.alias("instant"), F.lit(1).alias("change")),
        F.struct(end.alias("instant"), F.lit(-1).alias("change")),
    )
    is_start = F.col("change") == 1
    deltas = (
        intervals.select("*", F.inline(boundaries))
        .groupBy(key, "instant")
        .agg(
            F.sum("change").alias("net_change"),
            F.count_if(is_start).alias("opened"),
            *(
                F.sum(F.when(is_start, value)).alias(name)
                for name, value in sum_cols.items()
            ),
        )
    )
    return (
        OrderedGroups.of(deltas, [key], ["instant"])
        .with_running_total("open", F.col("net_change"))
        .rows
    )


def _next_check_micros(timestamp: Column) -> Column:
    """Return the first check time at or after ``timestamp``, in epoch microseconds."""
    micros = F.unix_micros(timestamp)
    return micros + F.pmod(-micros, F.lit(CHECK_INTERVAL * MICROS_PER_SECOND))
