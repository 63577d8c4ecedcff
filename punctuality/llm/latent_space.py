"""Latent semantic analysis (LSA) of passages, using a single-pass randomised SVD of their TF-IDF matrix.

Texts are arrays of word hashes, split into tiles of ``TILE_WORDS`` words. Each row of the matrix A is the L2-normalised
TF-IDF vector of one tile over a fixed number of hashed terms. Each task computes A^T A Omega on its own rows for a
shared Gaussian matrix Omega. Spark sums the partial products into a fixed-size sketch, which is collected to compute
the top right singular vectors (Nystrom approximation; Tropp, Yurtsever, Udell and Cevher, 2017).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    get_segment_ids,
    concat_ranges,
)
from punctuality.llm.documents import iter_chunks

TILE_WORDS = 16
NUM_TERMS = 1 << 15

_OVERSAMPLING = 8
_SKETCH_PARTS = 256
# Each task emits a full-size sketch, so it should process enough tiles to amortise that cost.
_TILES_PER_TASK = 1 << 20
_CACHE_BLOCK_ROWS = 512


@dataclass(frozen=True)
class Tiles:
    """The distinct terms of each tile, padded with ``NUM_TERMS``, and the tile offsets of each text."""

    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tiles":
        """Build tiles from texts encoded as binary arrays of 32-bit word hashes."""
        word_hashes, word_offsets = from_binary_array(texts, np.uint32)
        terms, tile_offsets = _pad_into_tiles(
            word_hashes % NUM_TERMS, word_offsets, NUM_TERMS
        )
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NUM_TERMS
        return cls(terms, tile_offsets)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: the ``idf`` of each term, the right singular vectors as columns, and the singular values."""

    idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    def term_vectors(self) -> np.ndarray:
        """Return the IDF-weighted embedding of each term, with a trailing zero row for padding."""
        return np.pad(self.basis * self.idf[:, None], [(0, 1), (0, 0)])


def embed_passages(
    texts: pa.Array, term_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised embedding, text index and starting word position of each passage.

    A passage is any two adjacent tiles, or the whole text if it has only one tile.
    """
    tiles = Tiles.of(texts)
    tile_vectors = _sum_rows(term_vectors, tiles.terms)
    tile_counts = np.diff(tiles.bounds)
    passage_counts = tile_counts - (tile_counts > 1)
    text_ids = get_segment_ids(sizes_to_offsets(passage_counts))
    first_tiles = concat_ranges(tiles.bounds[:-1], passage_counts)
    vectors = tile_vectors[first_tiles]
    vectors += tile_vectors[first_tiles + (tile_counts > 1)[text_ids]]
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
    return vectors, text_ids, concat_ranges(0, passage_counts) * TILE_WORDS


def fit_latent_space(
    corpus: DataFrame, queries: DataFrame, rank: int, seed: int = 0
) -> LatentSpace:
    """Fit an LSA model on all tiles in the ``words`` column of both DataFrames.

    ``queries`` must contain at least one word. Its rows are upweighted so that their total weight matches that of the
    corpus. Otherwise the most frequent words of a large corpus would dominate every dimension, leaving none for the
    rare words that distinguish the queries.
    """
    texts = corpus.select("words", F.lit(False).alias("is_query")).union(
        queries.select("words", F.lit(True))
    )
    partial_counts = texts.mapInArrow(
        _count_terms, "is_query boolean, term long, tiles long"
    )
    totals = (
        partial_counts.groupBy("is_query", "term")
        .agg(F.sum("tiles").alias("tiles"))
        .toArrow()
    )
    counts = np.zeros((2, NUM_TERMS + 1))
    counts[totals["is_query"].to_numpy().astype(int), totals["term"].to_numpy()] = (
        totals["tiles"].to_numpy()
    )
    tile_counts = counts[:, NUM_TERMS]
    idf = np.log(
        (tile_counts.sum() + 2) / (counts[:, :NUM_TERMS].sum(axis=0) + 1)
    ).astype(np.float32)

    width = rank + _OVERSAMPLING
    num_partitions = max(
        corpus.sparkSession.sparkContext.defaultParallelism,
        math.ceil(tile_counts.sum() / _TILES_PER_TASK),
    )
    sketch_fn = partial(
        _compute_partial_sketch,
        idf,
        max(tile_counts[0] / tile_counts[1], 1.0),
        width,
        seed,
    )
    partial_sketches = texts.coalesce(num_partitions).mapInArrow(
        sketch_fn, "part long, values binary"
    )
    sketch = np.empty((_SKETCH_PARTS, NUM_TERMS // _SKETCH_PARTS, width), np.float32)
    for part, values in (
        partial_sketches.groupBy("part")
        .applyInArrow(_sum_sketch_parts, partial_sketches.schema)
        .collect()
    ):
        sketch[part].flat = np.frombuffer(values, np.float32)
    coefficients, singular_values = _compute_sketch_svd(
        sketch, _random_projection_matrix(width, seed)[:NUM_TERMS].reshape(sketch.shape)
    )
    basis = sketch @ coefficients[:, :rank].astype(np.float32)
    return LatentSpace(idf, basis.reshape(NUM_TERMS, -1), singular_values[:rank])


def _compute_sketch_svd(
    sketch: np.ndarray, projection: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients that map the sketch's columns to A's right singular vectors, and the singular values.

    For the sketch Y, A^T A is approximately Y (Omega^T Y)^+ Y^T. Both results therefore follow from the SVD of
    Y (Omega^T Y)^(-1/2), which is computed from two small matrix products.
    """

    def multiply_by_sketch(matrix: np.ndarray) -> np.ndarray:
        return sum(
            rows.T @ part.astype(np.float64) for rows, part in zip(matrix, sketch)
        )

    eigenvalues, eigenvectors = np.linalg.eigh(multiply_by_sketch(projection))
    above_tolerance = eigenvalues > eigenvalues.max() * 1e-6
    inverse_sqrt = eigenvectors[:, above_tolerance] / np.sqrt(
        eigenvalues[above_tolerance]
    )
    squared_singular_values, rotation = np.linalg.eigh(
        inverse_sqrt.T @ multiply_by_sketch(sketch) @ inverse_sqrt
    )
    singular_values = np.sqrt(squared_singular_values[::-1])
    return inverse_sqrt @ (rotation[:, ::-1] / singular_values), singular_values


def _random_projection_matrix(width: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(
        (NUM_TERMS + 1, width), np.float32
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the tiles containing each term. The sentinel term ``NUM_TERMS`` holds the total tile count."""
    counts = np.zeros((2, NUM_TERMS + 1), np.int64)
    for chunk in iter_chunks(batches):
        is_query = chunk["is_query"].to_numpy(zero_copy_only=False)
        for source, source_counts in enumerate(counts):
            terms = Tiles.of(chunk["words"].filter(is_query == source)).terms
            source_counts[:NUM_TERMS] += np.bincount(
                terms.ravel(), minlength=NUM_TERMS
            )[:NUM_TERMS]
            source_counts[NUM_TERMS] += len(terms)
    source, term = np.nonzero(counts)
    yield pa.record_batch(
        {"is_query": source > 0, "term": term, "tiles": counts[source, term]}
    )


def _compute_partial_sketch(
    idf: np.ndarray,
    query_weight: float,
    width: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's contribution to A^T A Omega, split into ``_SKETCH_PARTS`` parts."""
    idf = np.pad(idf, (0, 1))
    projection = _random_projection_matrix(width, seed)
    projection *= idf[:, None]
    sketch = np.zeros((NUM_TERMS, width), np.float32)
    for chunk in iter_chunks(batches):
        tiles = Tiles.of(chunk["words"])
        weights = np.where(chunk["is_query"], query_weight, 1.0)[
            get_segment_ids(tiles.bounds)
        ]
        projected = _sum_rows(
            projection, np.pad(tiles.terms, [(0, 1), (0, 0)], constant_values=NUM_TERMS)
        )
        projected[:-1] *= (weights / np.square(idf)[tiles.terms].sum(axis=1)).astype(
            np.float32
        )[:, None]

        flat_terms = tiles.terms.ravel().astype(np.uint16)
        term_offsets = sizes_to_offsets(
            np.bincount(flat_terms, minlength=NUM_TERMS)[:NUM_TERMS]
        )
        tiles_by_term = (
            np.argsort(flat_terms, kind="stable")[: term_offsets[-1]] // TILE_WORDS
        )
        sketch += _sum_segments(projected, tiles_by_term, term_offsets)
    sketch *= idf[:NUM_TERMS, None]
    parts = np.arange(_SKETCH_PARTS + 1)
    yield pa.record_batch(
        {
            "part": parts[:-1],
            "values": to_binary_array(sketch, parts * sketch.size // _SKETCH_PARTS),
        }
    )


def _sum_sketch_parts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matrices = (
        from_binary_array(batch["values"], np.float32)[0].reshape(len(batch), -1)
        for batch in batches
    )
    total = sum(matrix.sum(axis=0, dtype=np.float64) for matrix in matrices)
    yield pa.record_batch(
        {"part": [key[0]], "values": [total.astype(np.float32).tobytes()]}
    )


def _pad_into_tiles(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each segment into padded rows of ``TILE_WORDS`` values. Return the rows and per-segment row offsets."""
    row_offsets = sizes_to_offsets(-(-np.diff(offsets) // TILE_WORDS))
    rows = np.full((row_offsets[-1], TILE_WORDS), fill_value, np.int32)
    rows.reshape(-1)[
        concat_ranges(row_offsets[:-1] * TILE_WORDS, np.diff(offsets))
    ] = values
    return rows, row_offsets


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``."""
    sums = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _CACHE_BLOCK_ROWS):
        block_sums = sums[start : start + _CACHE_BLOCK_ROWS]
        for column in indices[start : start + _CACHE_BLOCK_ROWS].T:
            block_sums += matrix.take(column, axis=0)
    return sums


def _sum_segments(
    matrix: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Like ``_sum_rows``, but for variable-length segments of ``indices``. The last row of ``matrix`` must be zero."""
    rows, row_offsets = _pad_into_tiles(indices, offsets, len(matrix) - 1)
    partial_sums = _sum_rows(
        matrix, np.pad(rows, [(0, 1), (0, 0)], constant_values=len(matrix) - 1)
    )
    counts = np.diff(row_offsets)
    sums = partial_sums[np.where(counts > 0, row_offsets[:-1], -1)]
    long_segments = np.flatnonzero(counts > 1)
    if len(long_segments):
        sums[long_segments] = _sum_segments(
            partial_sums,
            concat_ranges(row_offsets[long_segments], counts[long_segments]),
            sizes_to_offsets(counts[long_segments]),
        )
    return sums
