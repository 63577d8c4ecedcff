"""Encode texts as sampled SentencePiece segmentations and decode them losslessly.

The possible segmentations of a text form a lattice. A forward pass sums the path weights up to each position, and a
backward pass samples one path in proportion to its weight (Kudo, 2018). The lattice splits into independent segments
wherever no piece spans two adjacent bytes, such as between words, so the forward pass runs once per distinct segment
in a chunk.
"""

import os
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    interleave_segments,
    mix64,
    get_segment_ids,
)
from punctuality.llm.documents import apply_chunked_udf, document_text

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Low enough that a byte-fallback piece is only sampled when no other piece can encode the character.
_BYTE_LOG_WEIGHT = -1000.0
# Probabilities are stored as fixed-point integers, so their sums are exact regardless of what else is in the chunk.
_PROBABILITY_SCALE = 1 << 30
# Small enough for a chunk's lattice to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class PieceVocabulary:
    """The bytes and log-probability of each piece ID, plus a trie of the pieces.

    Node 0 is the root; the edge into node ``n + 1`` is ``branches[n]``, encoded as ``parent * 256 + byte``.
    ``joined[a, b]`` is true if any piece contains byte ``a`` immediately followed by byte ``b``.
    """

    spellings: pa.BinaryArray
    log_probabilities: np.ndarray
    is_byte: np.ndarray
    branches: pd.Index
    piece_at: np.ndarray
    joined: np.ndarray


def load_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Load a SentencePiece model with byte fallback, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Executors do not need access to the file. Unigram model scores are log-probabilities. BPE model scores are only
    integer ranks, so BPE piece probabilities are derived from the piece IDs using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    piece_ids = list(range(len(model)))
    is_byte = np.array(model.is_byte(piece_ids))
    if is_byte.sum() != 256:
        raise ValueError("a model without byte fallback cannot encode every text")
    piece_bytes = [_piece_to_bytes(model, piece_id) for piece_id in piece_ids]
    scores = np.array(model.get_score(piece_ids))
    if (scores == scores.round()).all():
        zipf_weights = 1 / np.cumsum(~is_byte).clip(1)
        scores = np.log(zipf_weights / zipf_weights[~is_byte].sum())

    nodes, node_to_piece = {}, [-1]
    byte_pair_mask = np.zeros((256, 256), bool)
    # Insert byte-fallback pieces first so that a regular piece for the same single byte overwrites them.
    for piece_id in sorted(
        filter(piece_bytes.__getitem__, piece_ids),
        key=lambda piece_id: not is_byte[piece_id],
    ):
        node = 0
        for byte in piece_bytes[piece_id]:
            node = nodes.setdefault(node * 256 + byte, len(nodes) + 1)
        node_to_piece += [-1] * (len(nodes) + 1 - len(node_to_piece))
        node_to_piece[node] = piece_id
        byte_pair_mask[
            list(piece_bytes[piece_id][:-1]), list(piece_bytes[piece_id][1:])
        ] = True
    return PieceVocabulary(
        pa.array(piece_bytes),
        scores,
        is_byte,
        pd.Index(list(nodes)),
        np.array(node_to_piece),
        byte_pair_mask,
    )


def sample_pieces(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    alpha: float = 0.2,
    seed: int = 0,
    key_col: str = "doc_id",
) -> DataFrame:
    """Add ``piece_ids``: a segmentation sampled in proportion to its probability raised to the power ``alpha``.

    Sampling depends only on the text, the ``key_col`` value and ``seed``, so it is deterministic across duplicate rows,
    repartitioning and task retries; pass a different seed for each epoch. Null keys are treated like any other key.
    As in SentencePiece, a space is prepended to the text; no normalisation is applied. Empty text gives no pieces and
    null text gives null.
    See ``punctuality.llm.documents`` for the handling of long texts, empty tables and other columns.
    """
    row_seed = F.xxhash64(F.lit(seed), F.col(key_col))
    encode = partial(_encode, vocabulary, alpha)
    is_null = F.col("text").isNull()
    piece_ids = apply_chunked_udf(
        encode,
        "array<int>",
        document_text(),
        row_seed,
        is_null,
        chunk_bytes=_CHUNK_BYTES,
    )
    return documents.withColumn("piece_ids", piece_ids)


def decode_pieces(piece_ids: Column, vocabulary: PieceVocabulary) -> Column:
    """Decode piece IDs to text, preserving nulls. Control pieces are dropped and invalid UTF-8 becomes U+FFFD."""
    decoded_bytes = apply_chunked_udf(
        partial(_decode, vocabulary.spellings), "binary", piece_ids
    )
    return F.make_valid_utf8(decoded_bytes.cast("string"))


def _piece_to_bytes(
    model: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return b""
    piece = model.id_to_piece(piece_id)
    return (
        bytes([int(piece[1:-1], 16)])
        if model.is_byte(piece_id)
        else piece.replace(_SPACE_MARK, " ").encode()
    )


@dataclass(frozen=True)
class _Lattice:
    """A segmentation lattice holding each node's incoming edges and their probabilities from the forward pass.

    The edges into node ``n`` are ``range(bounds[n], bounds[n + 1])``. Edge ``e`` has piece ID ``pieces[e]``, source
    node ``origins[e]`` (-1 at the start of a segment) and fixed-point probability ``chances[e + 1] - chances[e]``.
    """

    last_nodes: np.ndarray
    bounds: np.ndarray
    pieces: np.ndarray
    origins: np.ndarray
    chances: np.ndarray

    @classmethod
    def of(
        cls, segments: pa.Array, vocabulary: PieceVocabulary, alpha: float
    ) -> "_Lattice":
        data, segment_offsets = from_binary_array(segments)
        first_pos, last_pos, piece_ids = _find_piece_matches(
            data, segment_offsets, vocabulary
        )
        order, step_offsets = interleave_segments(segment_offsets)
        node_after = np.empty_like(order)
        node_after[order] = np.arange(len(order))
        node_before = np.roll(node_after, 1)
        node_before[segment_offsets[:-1]] = -1

        targets = node_after[last_pos]
        edge_order = np.sort(targets << 32 | np.arange(len(targets))) & 0xFFFFFFFF
        piece_ids = piece_ids[edge_order]
        sources = node_before[first_pos[edge_order]]
        targets = targets[edge_order]
        edge_offsets = sizes_to_offsets(np.bincount(targets))

        log_weights = np.where(
            vocabulary.is_byte, _BYTE_LOG_WEIGHT, alpha * vocabulary.log_probabilities
        )[piece_ids]
        forward = np.zeros(len(data) + 1)
        for start, end in zip(step_offsets.tolist(), step_offsets[1:].tolist()):
            edges = slice(edge_offsets[start], edge_offsets[end])
            log_weights[edges] += forward[sources[edges]]
            forward[start:end] = np.logaddexp.reduceat(
                log_weights[edges], edge_offsets[start:end] - edges.start
            )
        cum_probs = sizes_to_offsets(
            np.rint(np.exp(log_weights - forward[targets]) * _PROBABILITY_SCALE).astype(
                np.int64
            )
        )
        return cls(
            node_after[segment_offsets[1:] - 1],
            edge_offsets,
            piece_ids,
            sources,
            cum_probs,
        )

    def draw(self, nodes: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        """Sample one incoming edge per node, using a 32-bit random integer for each."""
        edges = self.bounds[nodes]
        lower_bounds = self.chances[edges]
        thresholds = lower_bounds + (
            (self.chances[self.bounds[nodes + 1]] - lower_bounds) * random_bits >> 32
        )
        upper_bounds = self.chances[1:]
        active = np.flatnonzero(upper_bounds[edges] <= thresholds)
        while len(active):
            edges[active] += 1
            active = active[upper_bounds[edges[active]] <= thresholds[active]]
        return edges


def _find_piece_matches(
    data: np.ndarray, offsets: np.ndarray, vocabulary: PieceVocabulary
) -> np.ndarray:
    """Return the first and last byte positions and piece ID of every trie match within a segment, shortest first."""
    has_next = np.ones(len(data), bool)
    has_next[offsets[1:] - 1] = False
    matches = [np.zeros((3, 0), np.int64)]
    last_pos = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    while len(last_pos):
        nodes = vocabulary.branches.get_indexer(nodes * 256 + data[last_pos]) + 1
        piece_ids = vocabulary.piece_at[nodes]
        match_idx = np.flatnonzero(piece_ids >= 0)
        matches.append(
            np.stack(
                [
                    last_pos[match_idx] - (len(matches) - 1),
                    last_pos[match_idx],
                    piece_ids[match_idx],
                ]
            )
        )
        active = np.flatnonzero((nodes > 0) & has_next[last_pos])
        last_pos = last_pos[active] + 1
        nodes = nodes[active]
    return np.hstack(matches)


def _encode(
    vocabulary: PieceVocabulary,
    alpha: float,
    texts: pa.Array,
    seeds: pa.Array,
    is_null: pa.Array,
) -> pa.Array:
    texts = texts.cast(pa.string())
    prefixed_texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    data, text_offsets = from_binary_array(prefixed_texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, segment_offsets).dictionary_encode()
    lattice = _Lattice.of(segments.dictionary, vocabulary, alpha)

    piece_sizes = pc.binary_length(vocabulary.spellings).to_numpy()
    piece_by_end = np.full(len(data) + 1, -1, np.int32)
    nodes = lattice.last_nodes[segments.indices.to_numpy()]
    ends = segment_offsets[1:]
    # Counter-based RNG: each sample's counter is the row seed plus its byte offset in the text.
    counters = (seeds.to_numpy() - text_offsets[:-1])[
        get_segment_ids(np.searchsorted(segment_offsets, text_offsets))
    ]
    while len(nodes):
        edges = lattice.draw(nodes, (mix64(counters + ends) >> 32).view(np.int64))
        piece_by_end[ends] = piece_ids = lattice.pieces[edges]
        nodes = lattice.origins[edges]
        active = np.flatnonzero(nodes >= 0)
        nodes = nodes[active]
        ends = (ends - piece_sizes[piece_ids])[active]
        counters = counters[active]
    ends = np.flatnonzero(piece_by_end >= 0)
    return pc.if_else(
        is_null,
        None,
        to_list_array(piece_by_end[ends], np.searchsorted(ends, text_offsets, "right")),
    )


def _decode(spellings: pa.Array, piece_ids: pa.ListArray) -> pa.Array:
    data, piece_offsets = from_binary_array(
        spellings.take(piece_ids.flatten()).fill_null(b"")
    )
    texts = to_binary_array(
        data,
        piece_offsets[
            sizes_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
        ],
    )
    unprefixed_texts = pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )
    return pc.if_else(piece_ids.is_null(), None, unprefixed_texts)
