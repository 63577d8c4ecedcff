"""Graph queries over the archive's airport network."""

from pyspark.sql import DataFrame, SparkSession

from punctuality.operators import network
from punctuality.sources.archive import Archive


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by PageRank in the route network, to show where a disruption has the most impact."""
    return network.rank_airports(Archive(spark, data_dir).events())


def earliest_arrival_from_hub(
    spark: SparkSession,
    data_dir: str,
    hub: str = "QXH",
    start: str = "2025-02-18 00:00",
) -> DataFrame:
    """Find the earliest possible arrival at each airport from the hub, using actual flight times."""
    return network.find_earliest_arrivals(Archive(spark, data_dir).events(), hub, start)


def disruption_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disruption clusters: connected components of (airport, hour) nodes linked by late flights."""
    return network.find_disruption_clusters(Archive(spark, data_dir).events())
