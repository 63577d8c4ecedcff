"""Connected components by iterative graph contraction.

Each iteration splits the sorted edges into batches of bounded size and merges the nodes connected within each batch.
Only edges between the merged groups carry over to the next iteration. When neighbours sort close together, as with
time-prefixed node IDs, one iteration leaves little more than the edges at batch boundaries. On any other graph, every
node still merges with a neighbour of lower hash, which shrinks the graph by a constant factor on average (Bögeholz,
Brand and Todor, 2020). The iteration count therefore scales with the logarithm of a component's size, not its diameter.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.session import overridden, get_max_slice_rows
from punctuality.workspace import materialize

_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for the undirected edges ``(a, b)``.

    Nodes must be non-null and either all numeric or all strings. Each component is labelled with an arbitrary member.
    """
    spark = edges.sparkSession
    mappings = []
    edges = _materialize_edges(edges)
    for seed in itertools.count():
        with overridden(spark, {_BATCH_ROWS_SETTING: str(get_max_slice_rows(spark))}):
            mappings.append(materialize(_find_local_components(edges, seed), "merges"))
        edges = _materialize_edges(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "merged_into"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``component``: the lowest-hash node it is connected to within any single batch."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]])
            hash_order = np.concatenate([batch["hash_a"], batch["hash_b"]]).argsort()
            encoded = endpoints.take(hash_order).dictionary_encode()
            a, b = np.split(encoded.indices.to_numpy()[hash_order.argsort()], 2)
            root = np.arange(len(encoded.dictionary))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": encoded.dictionary, "root": encoded.dictionary.take(root)}
            )

    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.withColumns(
        {
            f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    roots = hashed.mapInArrow(label_components, f"node {node_type}, root {node_type}")
    return roots.groupBy("node").agg(
        F.min_by("root", F.xxhash64(F.lit(seed), "root")).alias("component")
    )


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    relabelled = edges.join(components.toDF("a", "new_a"), "a").join(
        components.toDF("b", "new_b"), "b"
    )
    return (
        relabelled.filter(F.col("new_a") != F.col("new_b"))
        .select("new_a", "new_b")
        .toDF("a", "b")
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate, sort and materialize the undirected edges."""
    distinct_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    return materialize(distinct_edges.orderBy("a", "b"), "edges")
