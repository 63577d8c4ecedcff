"""Punctuality reports by airport, route and state.

Each report first aggregates the events with map-side combining. Lookups and windows then run at a coarser grain, such
as one row per airport and day, so they scale with the date range and network size rather than event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctuality.functions.events import (
    LATE_THRESHOLD_SECONDS,
    arrival_delay,
    departure_delay,
    event_day,
    has,
    is_kind,
    non_negative_delay,
)
from punctuality.functions.geography import is_valid_timezone
from punctuality.functions.times import DAY
from punctuality.operators.endpoints import with_lookup_column, with_state
from punctuality.operators.percentiles import compute_exact_percentiles
from punctuality.schemas import ARRIVAL, DELAY_CAUSES, DEPARTURE, EVENT_TIME, ROUTE_KEY

# For the robust z-score: scales a median absolute deviation to a normal distribution's standard deviation.
MAD_TO_SIGMA = 1.4826
OUTLIER_SCORE_THRESHOLD = 3.5
MIN_BASELINE_DAYS = 7


def compute_local_hour_stats(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate departures and delay by airport, local date and hour. Airports without a valid time zone use UTC."""
    timezones = (
        airports.filter(is_valid_timezone(F.col("timezone_name")))
        .groupBy("iata")
        .agg(F.min("timezone_name"))
    )
    departures = events.filter(is_kind(DEPARTURE) & has("start_airport", EVENT_TIME))
    departures_with_tz = with_lookup_column(
        departures, F.col("start_airport"), timezones, "zone_name"
    ).fillna({"zone_name": "UTC"})
    local_time = F.from_utc_timestamp(EVENT_TIME, F.col("zone_name"))
    by_hour = departures_with_tz.groupBy(
        "start_airport",
        F.to_date(local_time).alias("local_date"),
        F.hour(local_time).alias("local_hour"),
        "zone_name",
    )
    return by_hour.agg(
        F.count("*").alias("departure_count"),
        F.sum(non_negative_delay(departure_delay())).alias("late_seconds"),
    )


def compute_rolling_weekly_delay(events: DataFrame) -> DataFrame:
    """Compute the mean arrival delay per airport and day over the trailing seven days and the seven before those."""
    day_window = Window.partitionBy("dest_airport").orderBy(F.unix_seconds("day"))

    def sum_over_week(column: str, weeks_back: int) -> Column:
        end_offset_days = -7 * weeks_back
        return F.sum(column).over(
            day_window.rangeBetween((end_offset_days - 6) * DAY, end_offset_days * DAY)
        )

    return _aggregate_by_airport_day(events).select(
        "dest_airport",
        "day",
        "arrivals",
        sum_over_week("arrivals", 0).alias("week_arrivals"),
        (sum_over_week("total_delay", 0) / sum_over_week("arrivals", 0)).alias(
            "week_mean_delay"
        ),
        (sum_over_week("total_delay", 1) / sum_over_week("arrivals", 1)).alias(
            "previous_week_mean_delay"
        ),
    )


def find_outlier_airport_days(events: DataFrame) -> DataFrame:
    """Return the days whose mean arrival delay is an outlier for the airport, based on a robust z-score."""
    airport_window = Window.partitionBy("dest_airport")
    deviation = F.col("mean_delay") - F.col("median_delay")
    daily_scores = (
        _aggregate_by_airport_day(events)
        .withColumn("mean_delay", F.col("total_delay") / F.col("arrivals"))
        .withColumns(
            {
                "median_delay": F.median("mean_delay").over(airport_window),
                "days": F.count("*").over(airport_window),
            }
        )
        .withColumn(
            "score",
            F.try_divide(
                deviation,
                MAD_TO_SIGMA * F.median(F.abs(deviation)).over(airport_window),
            ),
        )
    )
    outliers = daily_scores.filter(
        (F.col("days") >= MIN_BASELINE_DAYS)
        & (F.abs("score") > OUTLIER_SCORE_THRESHOLD)
    )
    return outliers.select("dest_airport", "day", "mean_delay", "median_delay", "score")


def find_worst_airports_per_state(
    events: DataFrame, airports: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top airports by total positive arrival delay per day and state, with their share of the total."""
    late_arrivals = events.filter(
        is_kind(ARRIVAL) & has(EVENT_TIME) & (arrival_delay() > 0)
    )
    daily_totals = late_arrivals.groupBy(event_day().alias("day"), "dest_airport").agg(
        F.sum(arrival_delay()).alias("late_seconds")
    )
    state_day_window = Window.partitionBy("day", "state")
    ranked_airports = (
        with_state(daily_totals, airports, "dest_airport")
        .filter(has("state"))
        .select(
            "day",
            "state",
            F.row_number()
            .over(state_day_window.orderBy(F.desc("late_seconds"), "dest_airport"))
            .alias("rank_no"),
            "dest_airport",
            "late_seconds",
            (
                F.col("late_seconds") / F.sum("late_seconds").over(state_day_window)
            ).alias("state_share"),
        )
    )
    return ranked_airports.filter(F.col("rank_no") <= top_n)


def compute_state_flows(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the arrival count, late arrival count and mean delay per origin and destination state."""
    delay = arrival_delay()
    route_stats = (
        events.filter(is_kind(ARRIVAL))
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("arrivals"),
            F.count_if(delay > LATE_THRESHOLD_SECONDS).alias("late_arrivals"),
            F.count(delay).alias("timed"),
            F.sum(delay).alias("total_delay"),
        )
    )
    route_stats = with_state(route_stats, airports, "start_airport", "origin_state")
    route_stats = with_state(route_stats, airports, "dest_airport", "dest_state")
    return route_stats.groupBy("origin_state", "dest_state").agg(
        F.sum("arrivals").alias("arrivals"),
        F.sum("late_arrivals").alias("late_arrivals"),
        F.try_divide(F.sum("total_delay"), F.sum("timed")).alias("mean_delay"),
    )


def compute_route_delay_percentiles(events: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum arrival delay per route."""
    delays = events.filter(is_kind(ARRIVAL) & has(*ROUTE_KEY)).select(
        *ROUTE_KEY, arrival_delay().alias("delay")
    )
    percentiles = {"p50_delay": 50, "p90_delay": 90, "p99_delay": 99, "max_delay": 100}
    return compute_exact_percentiles(
        delays, ROUTE_KEY, "delay", percentiles
    ).withColumnRenamed("size", "arrivals")


def summarize_delay_causes(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate affected arrivals, delay minutes and share of the state's delay by destination state and cause."""
    cause_cols = [F.col(f"{cause}_delay").alias(cause) for cause in DELAY_CAUSES]
    delayed_arrivals = (
        events.filter(is_kind(ARRIVAL))
        .select("dest_airport", *cause_cols)
        .filter(F.greatest(*DELAY_CAUSES) > 0)
    )
    per_airport = (
        delayed_arrivals.unpivot("dest_airport", list(DELAY_CAUSES), "cause", "minutes")
        .filter(F.col("minutes") > 0)
        .groupBy("dest_airport", "cause")
        .agg(F.count("*").alias("arrivals"), F.sum("minutes").alias("delay_minutes"))
    )
    per_state = (
        with_state(per_airport, airports, "dest_airport")
        .groupBy("state", "cause")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("delay_minutes").alias("delay_minutes"),
        )
    )
    state_total = F.sum("delay_minutes").over(Window.partitionBy("state"))
    return per_state.withColumn("state_share", F.col("delay_minutes") / state_total)


def _aggregate_by_airport_day(events: DataFrame) -> DataFrame:
    valid_arrivals = events.filter(
        is_kind(ARRIVAL)
        & has("dest_airport", EVENT_TIME, "arrival_time", "scheduled_arrival_time")
    )
    by_airport_day = valid_arrivals.groupBy("dest_airport", event_day().alias("day"))
    return by_airport_day.agg(
        F.count("*").alias("arrivals"), F.sum(arrival_delay()).alias("total_delay")
    )
