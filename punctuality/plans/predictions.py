"""Models trained on the archive up to a cutoff and scored on the later holdout data, alongside the actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punctuality.functions.events import arrival_delay
from punctuality.models.airport_profiles import build_punctuality_profiles, with_cluster
from punctuality.models.arrival_delay import ArrivalDelayModel
from punctuality.models.departure_forecast import (
    count_daily_departures,
    forecast_departures,
    with_actuals,
)
from punctuality.models.holdout import split_arrivals
from punctuality.models.late_risk import LateRiskModel, was_late
from punctuality.sources.archive import Archive

CUTOFF = "2025-03-10"


def predict_arrival_delay(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return each holdout flight's arrival delay as predicted at take-off, with the actual delay."""
    train, holdout = split_arrivals(Archive(spark, data_dir).events(), cutoff)
    predicted = ArrivalDelayModel.fit(train).predicted_delay()
    return holdout.select(
        "event_id",
        predicted.alias("predicted_delay"),
        arrival_delay().alias("actual_delay"),
    )


def predict_late_arrival_risk(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return each holdout flight's schedule-based risk of arriving over 30 minutes late, with the actual label."""
    train, holdout = split_arrivals(Archive(spark, data_dir).events(), cutoff)
    return (
        LateRiskModel.fit(train)
        .with_risk(holdout)
        .select("event_id", "risk", was_late().alias("was_late"))
    )


def forecast_airport_departures(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, days: int = 7
) -> DataFrame:
    """Return each airport's forecast and actual daily departures, starting at the cutoff."""
    daily_counts = count_daily_departures(Archive(spark, data_dir).events())
    return with_actuals(
        forecast_departures(daily_counts, date.fromisoformat(cutoff), days),
        daily_counts,
    )


def cluster_airport_profiles(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Return each airport's punctuality profile and cluster assignment."""
    return with_cluster(
        build_punctuality_profiles(Archive(spark, data_dir).events()), groups
    )
