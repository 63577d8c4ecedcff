"""Approximate aggregations using bounded-size sketches that are built per task and merged losslessly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import (
    LATE_THRESHOLD_SECONDS,
    arrival_delay,
    event_day,
    has,
    is_kind,
    has_tail_number,
    seconds_after_scheduled_arrival,
)
from punctuality.operators.endpoints import with_state
from punctuality.schemas import ARRIVAL, EVENT_TIME, ROUTE_KEY, Schema

AIRCRAFT_SKETCH_SCHEMA: Schema = {
    "state": "string",
    "day": "timestamp",
    "arrivals": "bigint",
    "sketch": "binary",
}

_GAP_QUANTILES = {"p50_gap": 0.5, "p90_gap": 0.9, "p99_gap": 0.99}

# 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13

# Shard routes across this many frequent-item sketches so that no single task merges all partial results.
_ROUTE_SHARDS = 64


def estimate_gap_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate per-destination quantiles of the gap in seconds between an arrival event and its scheduled time."""
    valid_arrivals = events.filter(
        is_kind(ARRIVAL) & has("dest_airport", EVENT_TIME, "scheduled_arrival_time")
    )
    quantiles = F.percentile_approx(
        F.abs(seconds_after_scheduled_arrival()),
        list(_GAP_QUANTILES.values()),
        math.ceil(1 / rank_error),
    )
    per_airport = valid_arrivals.groupBy("dest_airport").agg(
        F.count("*").alias("arrivals"), quantiles.alias("gaps")
    )
    quantile_cols = (
        F.get("gaps", index).alias(name) for index, name in enumerate(_GAP_QUANTILES)
    )
    return per_airport.select("dest_airport", "arrivals", *quantile_cols)


def build_aircraft_sketches(events: DataFrame, airports: DataFrame) -> DataFrame:
    """Count arrivals and build a HyperLogLog ``sketch`` of their tail numbers per destination state and day."""
    valid_arrivals = events.filter(
        is_kind(ARRIVAL) & has(EVENT_TIME) & has_tail_number()
    )
    by_state_day = with_state(valid_arrivals, airports, "dest_airport").groupBy(
        "state", event_day().alias("day")
    )
    return by_state_day.agg(
        F.count("*").alias("arrivals"),
        F.hll_sketch_agg("tail_number", _HLL_LG_CONFIG_K).alias("sketch"),
    )


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches by ``keys``. Each result is equivalent to a sketch built from all the underlying events."""
    return sketches.groupBy(*keys).agg(
        F.sum("arrivals").alias("arrivals"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``aircraft`` per state and day, plus a rollup per state with a null ``day``."""
    sketches_with_rollup = sketches.unionByName(
        merge_sketches(sketches, "state"), allowMissingColumns=True
    )
    return sketches_with_rollup.select(
        "state", "day", "arrivals", F.hll_sketch_estimate("sketch").alias("aircraft")
    )


def find_frequent_late_routes(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every route with at least ``min_share`` of all late arrivals, and none with less than half of that.

    A frequent-item sketch tracking m items has a count error of at most 3.5 / m of its input. It is sized to keep the
    error within a quarter of ``min_share``, and the reporting threshold is three quarters of ``min_share``.
    """
    late_arrivals = events.filter(
        is_kind(ARRIVAL) & has(*ROUTE_KEY) & (arrival_delay() > LATE_THRESHOLD_SECONDS)
    )
    routes = late_arrivals.select(F.to_json(F.struct(*ROUTE_KEY)).alias("route"))
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(3.5 * 4 / min_share)
    shards = routes.groupBy(F.pmod(F.xxhash64("route"), F.lit(_ROUTE_SHARDS))).agg(
        F.count("*").alias("late"),
        F.expr(f"approx_top_k(route, {top_k}, {max_items_tracked})").alias("leaders"),
    )
    merged_shards = shards.agg(
        F.sum("late").alias("late"),
        F.flatten(F.collect_list("leaders")).alias("leaders"),
    )
    heavy_hitters = merged_shards.select("late", F.inline("leaders")).filter(
        F.col("count") >= 0.75 * min_share * F.col("late")
    )
    return heavy_hitters.select(
        F.json_tuple("item", *ROUTE_KEY).alias(*ROUTE_KEY),
        F.col("count").alias("late_arrivals"),
    )
