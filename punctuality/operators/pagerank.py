"""Weighted PageRank by power iteration, with one join and one aggregation per iteration regardless of graph size."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.workspace import materialize

_ITERATIONS_PER_PASS = 5


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``(node, score)`` for edges ``(source, target, weight)`` with string node IDs and positive weights.

    Scores sum to 1, with an L1 error of about ``tolerance``. Every few iterations, ranks are materialized in the
    shared directory to truncate their lineage, and the teleport mass is recomputed.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and the tolerance above 0"
        )
    transitions = materialize(_build_transition_edges(edges, damping), "links")

    # ``spread`` is the fraction of a node's rank that is redistributed uniformly: all of it for a dangling node.
    endpoints = (
        transitions.select("source", F.lit(1 - damping))
        .union(transitions.select("node", F.lit(1.0)))
        .toDF("node", "spread")
    )
    initial_values = {"rank": F.lit(1.0), "before": F.lit(0.0)}
    ranks = materialize(
        endpoints.groupBy("node")
        .agg(F.min("spread").alias("spread"))
        .withColumns(initial_values),
        "ranks",
    )
    contraction_factor = damping**_ITERATIONS_PER_PASS
    for pass_index in itertools.count():
        delta_expr = F.sum(F.abs(F.col("rank") - F.col("before")))
        teleport_expr = F.avg(F.col("rank") * F.col("spread"))
        total_rank, delta, teleport = ranks.agg(
            F.sum("rank"), delta_expr, teleport_expr
        ).first()
        if (
            total_rank is None
            or pass_index
            and delta / total_rank * contraction_factor
            <= tolerance * (1 - contraction_factor)
        ):
            return ranks.select("node", (F.col("rank") / total_rank).alias("score"))
        next_ranks = ranks
        for _ in range(_ITERATIONS_PER_PASS):
            next_ranks = _propagate_ranks(
                next_ranks, transitions, ranks.select("node", F.lit(teleport))
            )
        previous_ranks = ranks.select("node", "spread", F.col("rank").alias("before"))
        ranks = materialize(next_ranks.join(previous_ranks, "node"), "ranks")


def _build_transition_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge from ``source`` to ``node`` with its damped transition probability as ``share``."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    share = damping * F.col("weight") / F.col("outflow")
    return edges.join(out_weights, "source").select(
        "source", F.col("target").alias("node"), share.alias("share")
    )


def _propagate_ranks(
    ranks: DataFrame, transitions: DataFrame, teleport_contribs: DataFrame
) -> DataFrame:
    edges_with_rank = transitions.join(
        ranks.select(F.col("node").alias("source"), "rank"), "source"
    )
    contribs = edges_with_rank.select(
        "node", (F.col("share") * F.col("rank")).alias("flow")
    ).union(teleport_contribs)
    return contribs.groupBy("node").agg(F.sum("flow").alias("rank"))
