"""Self-join a corpus on the Jaccard similarity of word shingles.

Candidate pairs share a MinHash band. Their signatures are compared in batches, and a pair is pruned as soon as the
posterior probability that it meets the threshold falls below a tolerance (BayesLSH-Lite; Satuluri and
Parthasarathy, 2012). The remaining pairs are verified against their full shingle sets.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    mix64,
    get_segment_ids,
    concat_ranges,
    run_start_mask,
)
from punctuality.llm.documents import (
    join_results,
    apply_chunked_udf,
    key_columns,
    document_text,
)
from punctuality.llm.linking import (
    BLOCK_BYTES,
    SimilarityMatcher,
    cluster_similar_texts,
    text_identity_columns,
)
from punctuality.llm.storage import store
from punctuality.llm.words import Words, span_hashes

_VALUES_PER_BAND = 5
_VALUES_PER_LOOK = 32
_BITSET_BATCH_WORDS = 1 << 17
# Small enough for a chunk's shingles to stay in the CPU cache while each hash function is applied.
_MINHASH_CHUNK_BYTES = 1 << 19


def jaccard_join(
    documents: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose sets of ``shingle``-word shingles have a Jaccard similarity of at least ``threshold``.

    Adds ``n_links`` (the number of other rows linked to the row), ``class_id`` (the smallest id in its connected
    component) and ``leads`` (whether the row is that document, the cluster representative). There are no false
    positives. Banding and pruning each miss a pair exactly at the threshold with a probability of about ``tolerance``,
    and more similar pairs far less often. ``block_bytes`` limits the amount of text compared at once and does not
    affect the result.

    Words are lowercased and split on ASCII whitespace. A text shorter than a shingle is treated as a single shingle, so
    null, empty and blank texts form one cluster. Duplicate rows are linked to each other. See
    ``punctuality.llm.documents`` for the handling of missing ids, duplicate ids and other columns.
    """
    if shingle < 1 or not 0 < threshold < 1 or not 0 < tolerance < 1:
        raise ValueError(
            "a shingle has at least one word, and threshold and tolerance lie between 0 and 1"
        )
    num_bands = math.ceil(
        math.log(tolerance) / math.log1p(-(threshold**_VALUES_PER_BAND))
    )
    num_hashes = num_bands * _VALUES_PER_BAND
    prefix_lengths = [
        *range(_VALUES_PER_LOOK, num_hashes, _VALUES_PER_LOOK),
        num_hashes,
    ]
    schedule = {
        length: min_required_matches(length, threshold, tolerance)
        for length in prefix_lengths
    }
    matcher = SimilarityMatcher(
        num_bands,
        partial(_passes_pruning, schedule),
        partial(_verify_jaccard, shingle, threshold),
    )

    signature = apply_chunked_udf(
        partial(_compute_minhash_signatures, shingle, num_hashes),
        "binary",
        document_text(),
        chunk_bytes=_MINHASH_CHUNK_BYTES,
    )
    sketches = store(
        documents.select(*text_identity_columns(), signature.alias("sketch")),
        "signatures",
    )
    return join_results(
        documents, cluster_similar_texts(documents, sketches, matcher, block_bytes)
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged row for the representative of each ``jaccard_join`` cluster."""
    joined = jaccard_join(
        documents.select("doc_id", "text", F.struct("*").alias("row")),
        shingle,
        threshold,
    )
    singletons = joined.filter(F.col("n_links") == 0).select("row")
    representatives = joined.filter(F.col("leads") & (F.col("n_links") > 0)).groupBy(
        *key_columns()
    )
    return singletons.union(
        representatives.agg(F.min_by("row", F.to_json("row")).alias("row")).select(
            "row"
        )
    ).select("row.*")


def min_required_matches(num_compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum matches among ``num_compared`` hashes for P(similarity >= threshold) to reach ``tolerance``.

    Under a uniform prior, the similarity after ``m`` matches follows Beta(m + 1, num_compared - m + 1), whose mass
    above the threshold equals the probability of at most ``m`` successes in ``num_compared + 1`` trials.
    """
    posterior = 0.0
    for matches in range(num_compared):
        log_comb = math.log(math.comb(num_compared + 1, matches))
        posterior += math.exp(
            log_comb
            + matches * math.log(threshold)
            + (num_compared + 1 - matches) * math.log1p(-threshold)
        )
        if posterior >= tolerance:
            return matches
    return num_compared


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes and the offsets of each text."""
    words = Words.of(pc.utf8_lower(texts))
    counts = np.maximum(np.diff(words.bounds) - width + 1, 1)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + width, np.repeat(words.bounds[1:], counts))
    return span_hashes(words.hashes(), starts, ends), sizes_to_offsets(counts)


def _compute_minhash_signatures(width: int, values: int, texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature over ``values`` permutations, keeping the low 16 bits of each minimum."""
    shingles, offsets = _hash_shingles(texts, width)
    shingles = mix64(shingles).astype(np.uint32)
    permuted = np.empty_like(shingles)
    min_hashes = np.empty((values, len(texts)), np.uint32)
    for multiplier, row in zip(
        mix64(np.arange(1, values + 1)).astype(np.uint32) | 1, min_hashes
    ):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), offsets[:-1], out=row
        )
    return to_binary_array(
        min_hashes.T.astype(np.uint16), np.arange(len(texts) + 1) * values
    )


def _passes_pruning(
    schedule: dict[int, int], sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that have the required number of matches at every step of ``schedule``."""
    signatures = sketches.view(np.uint16)
    matches = np.zeros(len(left), np.int64)
    is_candidate = np.ones(len(left), bool)
    for start, (end, min_matches) in zip([0, *schedule], schedule.items()):
        hashes = signatures[:, start:end]
        matches[is_candidate] += np.count_nonzero(
            hashes[left[is_candidate]] == hashes[right[is_candidate]], axis=1
        )
        is_candidate &= matches >= min_matches
    return is_candidate


def _verify_jaccard(
    width: int, threshold: float, texts: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose exact Jaccard similarity is at least ``threshold``.

    Intersections use one bitset per text, with a bit for each shingle that occurs in at least two texts.
    """
    shingles, offsets = _hash_shingles(texts, width)
    postings = np.sort(
        np.unique(shingles, return_inverse=True)[1] * len(texts)
        + get_segment_ids(offsets)
    )
    shingle_ids, text_ids = np.divmod(postings[run_start_mask(postings)], len(texts))
    set_sizes = np.bincount(text_ids)

    is_shared = np.bincount(shingle_ids) > 1
    bit_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(texts), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    flat_indices = (
        text_ids[is_shared[shingle_ids]] * bitsets.shape[1] + bit_indices // 64
    )
    np.add.at(
        bitsets.reshape(-1), flat_indices, 1 << (bit_indices % 64).astype(np.uint64)
    )

    batches = np.array_split(
        np.stack([left, right]),
        len(left) * bitsets.shape[1] // _BITSET_BATCH_WORDS + 1,
        axis=1,
    )
    intersection_sizes = np.concatenate(
        [
            np.bitwise_count(bitsets[a] & bitsets[b]).sum(axis=1, dtype=np.int64)
            for a, b in batches
        ]
    )
    return (
        intersection_sizes / (set_sizes[left] + set_sizes[right] - intersection_sizes)
        >= threshold
    )
