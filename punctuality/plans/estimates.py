"""Approximate queries that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from punctuality.jobs.incremental import (
    upsert_aircraft_summaries,
    aircraft_summary_table,
)
from punctuality.operators import sketches
from punctuality.plans.replay import ReplayContext
from punctuality.sources.archive import Archive


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of arrival schedule deviation per airport, to help choose the alert delay band."""
    return sketches.estimate_gap_quantiles(Archive(spark, data_dir).events())


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft landing in each state, daily and overall, from stored daily sketches."""
    replay = ReplayContext(spark, data_dir)
    summaries = aircraft_summary_table(spark, replay.path("summaries"))
    upsert_aircraft_summaries(summaries, replay.events(), replay.airports(), "archive")
    return sketches.estimate_distinct_aircraft(summaries.read())


def approx_heavy_late_routes(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the heavy-hitter routes that each account for at least ``share`` of all late arrivals."""
    return sketches.find_frequent_late_routes(Archive(spark, data_dir).events(), share)
