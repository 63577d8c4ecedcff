"""Graph analysis of the flight network: airport ranking, earliest arrival times and disruption clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import (
    LATE_THRESHOLD_SECONDS,
    arrival_delay,
    has,
    is_kind,
)
from punctuality.functions.times import (
    HOUR,
    MINUTE,
    shift_timestamp,
    utc_timestamp_literal,
)
from punctuality.operators.components import connected_components
from punctuality.operators.pagerank import pagerank
from punctuality.schemas import ARRIVAL, DEPARTURE, ROUTE_KEY
from punctuality.workspace import materialize

MIN_CONNECTION_TIME = 30 * MINUTE

# Adding this offset makes the epoch hour of any valid timestamp a positive, fixed-width number.
_HOUR_OFFSET = 5 * 10**9
_HOUR_DIGITS = 10


def rank_airports(events: DataFrame) -> DataFrame:
    """Compute the PageRank ``score`` of each ``airport``, weighting routes by their number of departure events."""
    departures = events.filter(
        is_kind(DEPARTURE) & (F.col("start_airport") != F.col("dest_airport"))
    )
    routes = materialize(
        departures.groupBy(*ROUTE_KEY).count().toDF("source", "target", "weight"),
        "routes",
    )
    return pagerank(routes).withColumnRenamed("node", "airport")


def find_earliest_arrivals(
    events: DataFrame,
    origin: str,
    start_time: str,
    min_connection_seconds: int = MIN_CONNECTION_TIME,
) -> DataFrame:
    """Find the earliest arrival at each other reachable ``airport``, leaving ``origin`` at or after ``start_time`` (UTC).

    Journeys use actual flight times, with at least ``min_connection_seconds`` between legs. Each iteration adds one
    leg to the journeys improved by the previous iteration, until convergence.
    """
    is_valid_leg = (
        is_kind(ARRIVAL)
        & has(*ROUTE_KEY)
        & (F.col("arrival_time") > F.col("departure_time"))
    )
    eligible = events.filter(
        is_valid_leg
        & (F.col("departure_time") >= utc_timestamp_literal(start_time))
        & (F.col("dest_airport") != origin)
    )
    legs = materialize(
        eligible.groupBy(*ROUTE_KEY, "departure_time").agg(
            F.min("arrival_time").alias("offer")
        ),
        "legs",
    )

    candidates = legs.filter(F.col("start_airport") == origin).withColumn(
        "known", F.lit(None).cast("timestamp")
    )
    while True:
        reached = candidates.groupBy("dest_airport").agg(
            F.min("known").alias("known"), F.min("offer").alias("offer")
        )
        reached = materialize(reached, "reached")
        earliest_arrivals = reached.select(
            "dest_airport", F.least("known", "offer").alias("known")
        )
        improved = reached.filter(~has("known") | (F.col("offer") < F.col("known")))
        if improved.isEmpty():
            return earliest_arrivals.toDF("airport", "earliest_arrival")
        frontier = improved.select(
            "dest_airport", shift_timestamp("offer", min_connection_seconds)
        ).toDF("start_airport", "ready")
        next_legs = legs.join(frontier, "start_airport").filter(
            F.col("departure_time") >= F.col("ready")
        )
        candidates = next_legs.select("dest_airport", "offer").unionByName(
            earliest_arrivals, allowMissingColumns=True
        )


def find_disruption_clusters(events: DataFrame) -> DataFrame:
    """Cluster (airport, hour) nodes linked by late flights, returning each with its cluster's earliest node and size."""
    late_arrivals = events.filter(
        is_kind(ARRIVAL)
        & has(*ROUTE_KEY, "departure_time")
        & (arrival_delay() > LATE_THRESHOLD_SECONDS)
    )
    edges = late_arrivals.select(
        _encode_node("departure_time", "start_airport"),
        _encode_node("arrival_time", "dest_airport"),
    )
    nodes = connected_components(edges.toDF("a", "b"))
    clusters = nodes.groupBy("component").agg(
        F.min("node").alias("root"), F.count("*").alias("cluster_size")
    )
    # One cluster may contain most nodes. Spark can split the skewed join only if the aggregate is materialized first.
    return nodes.join(materialize(clusters, "clusters"), "component").select(
        _decode_node_airport("node").alias("airport"),
        _decode_node_hour("node").alias("hour_start"),
        _decode_node_airport("root").alias("root_airport"),
        _decode_node_hour("root").alias("root_hour"),
        "cluster_size",
    )


def _encode_node(time_col: str, airport_col: str) -> Column:
    """Encode an hour and an airport as a string node ID that sorts by hour, then by airport code."""
    return F.concat(
        (F.floor(F.unix_seconds(time_col) / HOUR) + _HOUR_OFFSET).cast("string"),
        airport_col,
    )


def _decode_node_hour(node_col: str) -> Column:
    return F.timestamp_seconds(
        (F.substring(node_col, 1, _HOUR_DIGITS).cast("bigint") - _HOUR_OFFSET) * HOUR
    )


def _decode_node_airport(node_col: str) -> Column:
    return F.substr(node_col, F.lit(_HOUR_DIGITS + 1))
