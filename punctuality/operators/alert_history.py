"""Historical alert analysis: threshold tuning, merging alerts into episodes and finding contributing arrivals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import (
    LATE_THRESHOLD_SECONDS,
    departure_delay,
    has,
    is_in_delay_band,
    is_kind,
    seconds_after_scheduled_arrival,
)
from punctuality.functions.times import HOUR, floor_timestamp, shift_timestamp
from punctuality.operators.alerts import (
    ALERT_STEP,
    ALERT_WINDOW,
    IN_BAND_COUNT,
    alert_window,
    alerting_windows,
    unweighted_band_counts,
)
from punctuality.operators.endpoints import with_pair_count
from punctuality.operators.percentiles import compute_exact_percentiles
from punctuality.schemas import ARRIVAL, DEPARTURE
from punctuality.settings import AlertRule

# An alert is issued one step after its window ends and covers departures scheduled up to this long after issue.
WARNING_HORIZON = HOUR


def sweep_thresholds(
    events: DataFrame,
    airports: DataFrame,
    bands: Sequence[int],
    thresholds: Sequence[int],
) -> DataFrame:
    """Count alerts and distinct alerting airports for every (band, threshold) combination in a single pass."""
    if not bands or not thresholds or min(thresholds) < 1:
        raise ValueError(
            "a sweep needs at least one band and one threshold, and thresholds start at 1"
        )
    bands, thresholds = sorted(set(bands)), sorted(set(thresholds))
    threshold_col = F.explode(F.lit(thresholds)).alias("threshold")

    arrivals = with_pair_count(_filter_in_band_arrivals(events, bands[-1]), airports)
    band_counts = F.array(
        *(F.sum(F.when(is_in_delay_band(band), F.col("pairs"))) for band in bands)
    )
    counts_by_band = F.map_from_arrays(F.lit(bands), band_counts).alias("counts")
    windows = arrivals.groupBy(alert_window(), "dest_airport").agg(counts_by_band)
    alert_counts = (
        windows.select(
            "dest_airport", F.explode("counts").alias("band_minutes", "in_band_count")
        )
        .select("*", threshold_col)
        .filter(F.col("in_band_count") >= F.col("threshold"))
        .groupBy("band_minutes", "threshold")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_distinct("dest_airport").alias("airport_count"),
        )
    )
    param_grid = events.sparkSession.range(1).select(
        F.explode(F.lit(bands)).alias("band_minutes"), threshold_col
    )
    return param_grid.join(alert_counts, param_grid.columns, "left").fillna(0)


def merge_alert_episodes(
    events: DataFrame, airports: DataFrame, rule: AlertRule
) -> DataFrame:
    """Merge each airport's overlapping or adjacent alert windows into one row per episode.

    An airport has at most one alert every five minutes regardless of traffic, so merging per airport is cheap.
    """
    relevant_events = (
        _filter_in_band_arrivals(events, rule.band_minutes)
        if rule.threshold > 0
        else events
    )
    alerts = alerting_windows(relevant_events, airports, rule)
    episodes = alerts.groupBy(
        "dest_airport", F.session_window("window_start", f"{ALERT_WINDOW} seconds")
    ).agg(F.count("*").alias("window_count"), F.max(IN_BAND_COUNT).alias("peak_count"))
    return episodes.select(
        "dest_airport",
        F.col("session_window.start").alias("episode_start"),
        F.col("session_window.end").alias("episode_end"),
        "window_count",
        "peak_count",
    )


def find_contributing_arrivals(
    events: DataFrame, airports: DataFrame, rule: AlertRule
) -> DataFrame:
    """Return one row for each in-band arrival in each alert window.

    Counts are aggregated separately and joined back so that adaptive query execution can split skewed windows.
    """
    detail_cols = ("event_id", "airline", "flight_number", "start_airport")
    windowed = with_pair_count(
        _filter_in_band_arrivals(events, rule.band_minutes), airports
    ).select(
        alert_window()["start"].alias("window_start"),
        "dest_airport",
        "pairs",
        *detail_cols,
        seconds_after_scheduled_arrival().alias("off_schedule_seconds"),
    )
    counts = (
        windowed.groupBy("window_start", "dest_airport")
        .sum("pairs")
        .toDF("start", "airport", "in_band_count")
    )
    alerts = counts.filter(F.col("in_band_count") >= rule.threshold)
    join_condition = (F.col("window_start") == F.col("start")) & F.col(
        "dest_airport"
    ).eqNullSafe(F.col("airport"))
    return windowed.join(alerts, join_condition).select(
        "window_start",
        "dest_airport",
        "in_band_count",
        *detail_cols,
        "off_schedule_seconds",
    )


def calibrate_thresholds(
    events: DataFrame, band_minutes: int, percentile: int = 90
) -> DataFrame:
    """Return the lowest ``threshold`` above the given percentile of each destination's non-zero window counts."""
    counts = unweighted_band_counts(
        _filter_in_band_arrivals(events, band_minutes), band_minutes
    )
    baselines = compute_exact_percentiles(
        counts, ["dest_airport"], "in_band_count", {"usual": percentile}
    )
    return baselines.select("dest_airport", (F.col("usual") + 1).alias("threshold"))


def _filter_in_band_arrivals(events: DataFrame, band_minutes: int) -> DataFrame:
    return events.filter(
        is_kind(ARRIVAL) & has("flight_number") & is_in_delay_band(band_minutes)
    )


def compute_hit_rates(
    events: DataFrame, airports: DataFrame, rule: AlertRule
) -> DataFrame:
    """Compute each airport's alert precision (``hit_rate``) and recall (``coverage``) for late departures.

    Departures are aggregated into buckets by scheduled time, and each alert is exploded into the few buckets it
    covers. This avoids a range join between departures and alerts.
    """
    issue_bucket = _time_bucket(shift_timestamp("window_end", ALERT_STEP))
    bucket = F.explode(
        F.sequence(issue_bucket, issue_bucket + 2 * WARNING_HORIZON // ALERT_STEP)
    ).alias("tick")
    warnings = alerting_windows(events, airports, rule).select(
        F.col("dest_airport").alias("start_airport"), bucket
    )
    bucket_counts = (
        events.filter(
            is_kind(DEPARTURE)
            & has("start_airport", "scheduled_departure_time", "departure_time")
        )
        .groupBy(
            "start_airport",
            _time_bucket(F.col("scheduled_departure_time")).alias("tick"),
        )
        .agg(
            F.count("*").alias("flights"),
            F.count_if(departure_delay() > LATE_THRESHOLD_SECONDS).alias(
                "late_flights"
            ),
        )
        .join(
            warnings.distinct().withColumn("is_warned", F.lit(1)),
            ["start_airport", "tick"],
            "left",
        )
    )
    totals = bucket_counts.groupBy("start_airport").agg(
        F.sum("flights").alias("departures"),
        F.sum(F.col("flights") * F.zeroifnull("is_warned")).alias("warned"),
        F.sum("late_flights").alias("late"),
        F.sum(F.col("late_flights") * F.zeroifnull("is_warned")).alias("warned_late"),
    )
    rates = {
        "hit_rate": F.try_divide("warned_late", "warned"),
        "coverage": F.try_divide("warned_late", "late"),
    }
    return totals.withColumns(rates)


def _time_bucket(timestamp: Column) -> Column:
    """Return an even bucket index for the exact start of a step, and the next odd index for the rest of that step."""
    step_start = floor_timestamp(timestamp, ALERT_STEP)
    return (2 * F.unix_seconds(step_start) / ALERT_STEP).cast("bigint") + (
        timestamp > step_start
    ).cast("int")
