"""Forecast daily departures per airport.

Each forecast scales the airport's mean by the network-wide weekly seasonality and blends it with the airport's own
weekday mean, which gains weight as its history grows. Recent days are weighted more heavily. Days with no departures
anywhere in the archive are treated as missing data rather than zero traffic.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import event_day, has, is_kind
from punctuality.functions.times import DAY, diff_seconds, utc_timestamp_literal
from punctuality.schemas import DEPARTURE, EVENT_TIME
from punctuality.workspace import materialize

# Age at which a day's weight decays to one half.
_HALF_LIFE_DAYS = 56

# Weight of the network-wide seasonality prior, in equivalent weeks of recent airport history.
_NETWORK_WEEKS = 8


def count_daily_departures(events: DataFrame) -> DataFrame:
    """Count ``departures`` per ``start_airport`` and ``day``, materialized because forecasting reads them repeatedly."""
    departures = events.filter(is_kind(DEPARTURE) & has("start_airport", EVENT_TIME))
    daily_counts = departures.groupBy("start_airport", event_day().alias("day")).agg(
        F.count("*").alias("departures")
    )
    return materialize(daily_counts, "daily-departures")


def forecast_departures(
    daily_counts: DataFrame, first_day: date, horizon_days: int = 7
) -> DataFrame:
    """Return a daily ``forecast`` from ``first_day`` for each airport with earlier history. Later counts are ignored."""
    start = utc_timestamp_literal(first_day.isoformat())
    weight = 1 / (1 + F.pow(diff_seconds(start, "day") / (_HALF_LIFE_DAYS * DAY), 2))
    history = daily_counts.filter(F.col("day") < start).withColumns(
        {"weekday": F.weekday("day"), "weight": weight}
    )
    weighted_departures = F.col("weight") * F.col("departures")

    network_daily = history.groupBy("day", "weekday", "weight").agg(
        F.sum("departures").alias("departures")
    )
    seasonality = network_daily.groupBy("weekday").agg(
        F.sum("weight").alias("days"), F.sum(weighted_departures).alias("departures")
    )
    stats_by_weekday = {row.weekday: row for row in seasonality.collect()}
    total_weight = sum(row.days for row in stats_by_weekday.values())
    total_departures = sum(row.departures for row in stats_by_weekday.values())

    forecasts = []
    for day in (first_day + timedelta(offset) for offset in range(horizon_days)):
        expected = F.try_divide(F.sum(weighted_departures), F.lit(total_weight))
        if weekday_stats := stats_by_weekday.get(day.weekday()):
            seasonal_prior = (
                F.sum(weighted_departures)
                / total_departures
                * weekday_stats.departures
                / weekday_stats.days
            )
            airport_weekday_total = F.sum(
                F.when(
                    F.col("weekday") == day.weekday(), weighted_departures
                ).otherwise(0)
            )
            expected = (airport_weekday_total + _NETWORK_WEEKS * seasonal_prior) / (
                weekday_stats.days + _NETWORK_WEEKS
            )
        forecasts.append(
            F.struct(
                utc_timestamp_literal(day.isoformat()).alias("day"),
                expected.alias("forecast"),
            )
        )
    airport_forecasts = history.groupBy("start_airport").agg(
        F.array(*forecasts).alias("forecasts")
    )
    return airport_forecasts.select("start_airport", F.inline("forecasts"))


def with_actuals(forecasts: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Add each day's observed count as ``actual``, or 0 if there were no departures."""
    actuals = daily_counts.withColumnRenamed("departures", "actual")
    return forecasts.join(actuals, ["start_airport", "day"], "left").fillna(
        {"actual": 0}
    )
