"""Cluster similar texts with banded locality-sensitive hashing (LSH), without writing out document pairs.

1. Deduplicate identical texts into one node, so any number of exact duplicates costs the same as one text.
2. Put nodes with an identical sketch band in the same bucket. Nodes that share no bucket need no comparison.
3. Partition the rest into size-bounded blocks, co-locating nodes that share a bucket. A hot bucket spans many blocks.
4. Form a tile from each pair of blocks that share a bucket, so each candidate pair belongs to exactly one tile, however
   many of its bands match. Tiles are distributed across executors; no bucket is capped.
5. Make a first pass over the tiles using only sketches, to find the nodes that belong to a candidate pair.
6. Make a second pass with those nodes' texts to verify the pairs, emitting each node's link count and one edge of a
   spanning forest. The connected components of these edges are the clusters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.arrays import to_binary_array, from_binary_array
from punctuality.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    document_text,
    join_texts,
)
from punctuality.llm.storage import store
from punctuality.operators.components import connected_components

BLOCK_BYTES = 4 << 20

# Fixed overhead added to each node's text size, which limits the number of pairs in a tile of short texts.
_NODE_BYTES = 4 << 10
_PAIR_BATCH_SIZE = 1 << 14
_TILE_KEY = ["low", "high"]


@dataclass(frozen=True)
class SimilarityMatcher:
    """The criteria for deciding whether two texts are similar.

    Each sketch is split into ``bands`` equal parts. ``plausible`` prefilters on a byte matrix of sketches, and
    ``verify`` checks an array of texts. Both also take the left and right row indices of the pairs, and return a
    boolean mask of those that pass.
    """

    bands: int
    plausible: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    verify: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def text_identity_columns() -> list[Column]:
    """Return the key, digest and size columns that ``cluster_similar_texts`` requires alongside the sketch."""
    return [
        *key_columns(),
        F.unhex(F.md5(document_text())).alias("digest"),
        F.octet_length(document_text()).alias("size"),
    ]


def cluster_similar_texts(
    documents: DataFrame,
    sketches: DataFrame,
    matcher: SimilarityMatcher,
    block_bytes: int,
) -> DataFrame:
    """Cluster similar documents and return one row per document key.

    ``class_id`` is the smallest id in the cluster, ``leads`` flags the cluster's representative, and ``n_links`` counts
    the other rows directly linked to the document.

    ``sketches`` must be a materialised table with the ``text_identity_columns`` and binary ``sketch`` of each row in
    ``documents``.
    """
    by_text = sketches.groupBy("digest", "size", "sketch")
    distinct_texts = by_text.agg(
        F.min("id").alias("id"), F.min("tag").alias("tag"), F.count("*").alias("copies")
    )
    nodes = store(
        distinct_texts.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    block_assignments = store(
        _assign_blocks(nodes, matcher.bands, block_bytes), "blocks"
    )
    candidates = store(_find_candidate_nodes(block_assignments, matcher), "shortlist")
    candidate_nodes = block_assignments.drop("buckets").join(candidates, "node", "semi")
    texts = store(
        join_texts(candidate_nodes, documents), "shortlisted-texts"
    ).dropDuplicates(["node"])
    members = F.collect_list(F.struct("node", "block", "sketch", "copies", "text"))
    tiles = (
        candidates.join(texts, "node")
        .repartition(*_TILE_KEY)
        .groupBy(_TILE_KEY)
        .agg(members.alias("members"))
    )
    links = store(
        tiles.mapInArrow(
            partial(_verify_tiles, matcher), "node long, root long, links long"
        ),
        "links",
    )
    clustered = (
        sketches.select(*DOCUMENT_KEY, "digest")
        .distinct()
        .join(_assign_clusters(nodes, links), "digest")
    )
    is_leader = F.struct(*DOCUMENT_KEY) == F.col("leader")
    return clustered.select(
        *DOCUMENT_KEY,
        F.col("leader.id").alias("class_id"),
        is_leader.alias("leads"),
        "n_links",
    )


def _assign_blocks(nodes: DataFrame, num_bands: int, block_bytes: int) -> DataFrame:
    """Assign a ``block`` to each node that shares an LSH bucket, and list its shared ``buckets``."""
    band_width = (F.octet_length("sketch") / num_bands).cast("int")
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("sketch", band_width * band + 1, band_width)
        )
        for band in range(num_bands)
    ]
    memberships = nodes.select("node", F.explode(F.array(*bucket_keys)).alias("bucket"))
    bucket_stats = memberships.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    anchored_nodes = (
        memberships.join(bucket_stats.filter(F.col("members") > 1), "bucket")
        .groupBy("node")
        .agg(F.min("leader").alias("anchor"), F.collect_list("bucket").alias("buckets"))
    )
    anchored_nodes = store(anchored_nodes.join(nodes.drop("digest"), "node"), "anchors")
    num_blocks = F.ceil(F.sum(F.col("size").cast("long") + _NODE_BYTES) / block_bytes)
    return anchored_nodes.join(
        anchored_nodes.groupBy("anchor").agg(num_blocks.alias("blocks")), "anchor"
    ).select(
        *DOCUMENT_KEY,
        "node",
        "copies",
        "sketch",
        "buckets",
        F.xxhash64("anchor", F.pmod(F.xxhash64("node"), F.col("blocks"))).alias(
            "block"
        ),
    )


def _find_candidate_nodes(
    block_assignments: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Return the nodes in each tile that belong to at least one candidate pair."""
    bucket_blocks = block_assignments.select(
        F.explode("buckets").alias("bucket"), "block"
    ).distinct()
    block_pairs = bucket_blocks.toDF("bucket", "low").join(
        bucket_blocks.toDF("bucket", "high"), "bucket"
    )
    tiles = (
        block_pairs.filter(F.col("low") <= F.col("high")).select(_TILE_KEY).distinct()
    )
    blocks = block_assignments.groupBy("block").agg(
        F.collect_list(F.struct("node", "block", "sketch")).alias("members")
    )
    return (
        tiles.withColumn("block", F.explode(F.array_distinct(F.array(*_TILE_KEY))))
        .join(blocks, "block")
        .repartition(*_TILE_KEY)
        .groupBy(_TILE_KEY)
        .agg(F.flatten(F.collect_list("members")).alias("members"))
        .mapInArrow(
            partial(_find_tile_candidates, matcher),
            "low long, high long, nodes array<long>",
        )
        .select(*_TILE_KEY, F.explode("nodes").alias("node"))
    )


def _assign_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Map each ``digest`` to the key of its cluster representative (``leader``) and its count of other linked rows."""
    components = connected_components(
        links.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = store(
        components.join(degrees, "node").join(
            nodes.select("node", *DOCUMENT_KEY), "node"
        ),
        "linked",
    )
    with_leaders = linked_nodes.join(
        linked_nodes.groupBy("component").agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("leader")
        ),
        "component",
    )
    return nodes.join(with_leaders.drop(*DOCUMENT_KEY), "node", "left").select(
        "digest",
        F.coalesce("leader", F.struct(*DOCUMENT_KEY)).alias("leader"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def _find_tile_candidates(
    matcher: SimilarityMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidate_nodes = []
        for members in (tile.values for tile in batch["members"]):
            pair_counts = np.bincount(
                _find_candidate_pairs(members, matcher).ravel(), minlength=len(members)
            )
            candidate_nodes.append(members.field("node").to_numpy()[pair_counts > 0])
        yield batch.select(_TILE_KEY).append_column(
            "nodes", pa.array(candidate_nodes, pa.list_(pa.int64()))
        )


def _verify_tiles(
    matcher: SimilarityMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [np.zeros((3, 0), np.int64)]
        for members in (tile.values for tile in batch["members"]):
            nodes = members.field("node").to_numpy()
            copies = members.field("copies").to_numpy()
            pairs = _find_candidate_pairs(members, matcher)
            left, right = pairs[:, matcher.verify(members.field("text"), *pairs)]
            link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
                right, copies[left], len(nodes)
            )
            roots = nodes[_find_component_roots(len(nodes), left, right)]
            results.append(
                np.stack([nodes, roots, link_counts.astype(np.int64)])[
                    :, link_counts > 0
                ]
            )
        yield pa.record_batch(list(np.hstack(results)), ["node", "root", "links"])


def _find_candidate_pairs(
    members: pa.StructArray, matcher: SimilarityMatcher
) -> np.ndarray:
    """Return the pairs in a tile that share a band and pass the sketch prefilter.

    Pairs are formed across the tile's two blocks, or within the block if there is only one.
    """
    sketches = from_binary_array(members.field("sketch"))[0].reshape(len(members), -1)
    bands = to_binary_array(
        sketches, np.arange(0, sketches.size + 1, sketches.shape[1] // matcher.bands)
    )
    buckets = bands.dictionary_encode().indices.to_numpy().reshape(len(members), -1).T
    blocks = members.field("block").to_numpy()
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())

    shares_bucket = np.zeros((len(left), len(right)), bool)
    for left_buckets, right_buckets in zip(
        buckets.take(left, axis=1), buckets.take(right, axis=1)
    ):
        shares_bucket |= left_buckets[:, None] == right_buckets
    rows, columns = np.nonzero(
        np.triu(shares_bucket, 1) if len(left) == len(members) else shares_bucket
    )
    pairs = np.stack([left[rows], right[columns]])
    pair_batches = np.array_split(pairs, len(rows) // _PAIR_BATCH_SIZE + 1, axis=1)
    return pairs[
        :,
        np.concatenate([matcher.plausible(sketches, *batch) for batch in pair_batches]),
    ]


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given the edges ``(left, right)``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
