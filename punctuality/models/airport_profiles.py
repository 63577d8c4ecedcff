"""Cluster airports by punctuality so that similar airports can share alert settings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import (
    LATE_THRESHOLD_SECONDS,
    arrival_delay,
    has,
    is_kind,
)
from punctuality.functions.times import MINUTE
from punctuality.schemas import ARRIVAL
from punctuality.workspace import materialize

SHARE_COLUMNS = ("early_share", "on_time_share", "late_share", "very_late_share")
VERY_LATE_THRESHOLD = 90 * MINUTE

# k-means converges to a local optimum, so keep the best of several runs. Runs with an empty cluster are discarded.
_KMEANS_RUNS = 3
_MAX_KMEANS_RUNS = 30


def build_punctuality_profiles(events: DataFrame, min_arrivals: int = 10) -> DataFrame:
    """Compute the shares of early, on-time, late and very late arrivals per destination airport.

    Only includes airports with at least ``min_arrivals`` arrivals that have both scheduled and actual times.
    """
    delay = arrival_delay()
    conditions = (
        delay < 0,
        delay.between(0, LATE_THRESHOLD_SECONDS),
        (delay > LATE_THRESHOLD_SECONDS) & (delay <= VERY_LATE_THRESHOLD),
        delay > VERY_LATE_THRESHOLD,
    )
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions, strict=True)
    )
    arrivals = events.filter(
        is_kind(ARRIVAL) & has("dest_airport", "arrival_time", "scheduled_arrival_time")
    )
    profiles = arrivals.groupBy("dest_airport").agg(
        F.count("*").alias("arrivals"), *shares
    )
    return profiles.filter(F.col("arrivals") >= min_arrivals)


def with_cluster(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a zero-based ``cluster_id`` by running k-means on the share columns.

    Produces fewer than ``num_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles, "profiles")
    distinct_shares = profiles.select(*SHARE_COLUMNS).distinct().take(num_clusters + 1)
    if len(distinct_shares) <= num_clusters:
        rank_terms = (
            (F.lit(list(shares)) < F.array(*SHARE_COLUMNS)).cast("int")
            for shares in distinct_shares
        )
        return profiles.withColumn("cluster_id", sum(rank_terms, F.lit(0)))

    training_data = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(profiles)
    models = []
    for seed in range(_MAX_KMEANS_RUNS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=200, tol=0.0, predictionCol="cluster_id"
        ).fit(training_data)
        if (
            len(model.summary.clusterSizes) == num_clusters
            and min(model.summary.clusterSizes) > 0
        ):
            models.append(model)
        if len(models) == _KMEANS_RUNS:
            break
    if not models:
        raise RuntimeError(
            f"k-means found no {num_clusters} non-empty groups in {_MAX_KMEANS_RUNS} starts"
        )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_data)
        .drop("features")
    )
