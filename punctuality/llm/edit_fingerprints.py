"""Locality-sensitive fingerprints for character edit distance, based on the CGK embedding.

A random walk scans a text from the start. At each step it emits the current character, and a random bit that depends
only on the step and that character decides whether it advances. All texts share the random bits, so two walks offset
by an edit soon resynchronize. This maps edit distance to the Hamming distance between their outputs (Chakraborty,
Goldenberg and Koucký, 2016). A fingerprint takes four bits at each sampled step of several walks. The steps are
chosen by reservoir sampling, also with shared randomness, so they cover the whole text regardless of its length.

Many edits can keep two walks out of sync for most of a long text, so linking also uses the bands from ``landmarks``.
"""

from collections.abc import Mapping
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.alignment import pairs_within_edit_distance
from punctuality.llm.arrays import (
    to_binary_array,
    to_struct_array,
    sizes_to_offsets,
    interleave_segments,
    mix64,
    get_segment_ids,
)
from punctuality.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    iter_chunks,
    apply_chunked_udf,
    document_text,
    expand_struct,
)
from punctuality.llm.landmarks import BAND_BYTES, NUM_BANDS, landmark_bands
from punctuality.llm.linking import (
    BLOCK_BYTES,
    SimilarityMatcher,
    cluster_similar_texts,
    text_identity_columns,
)
from punctuality.llm.storage import store
from punctuality.llm.words import to_code_points

_NUM_WALKS = 4
_DIGITS_PER_WALK = 60
_DIGITS_PER_BAND = 2 * BAND_BYTES
FINGERPRINT_DIGITS = _NUM_WALKS * _DIGITS_PER_WALK

# Padding symbol, which consumes no steps. Characters are mapped to the symbols below this value.
_PADDING = 255
# The random bits repeat after this many steps, which keeps the transition table in the CPU cache.
_PERIOD = 512
# Walks are checkpointed after each stride of this many characters, then replayed from there to a sampled step.
_STRIDE_LENGTH = 16
# Walks are vectorized across texts, so larger chunks amortize the cost of each step.
_WALK_CHUNK_BYTES = 32 << 20
_SAMPLE_CHUNK_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 12


def add_fingerprint_columns(
    documents: DataFrame, names: Mapping[str, str]
) -> DataFrame:
    """Add fingerprints of ``FINGERPRINT_DIGITS`` hex digits. ``names`` maps each text column to its output column.

    A fingerprint depends only on its text. Null is treated as the empty string.
    """
    output_names = list(names.values())
    schema = ", ".join(f"`{name}` string" for name in output_names)
    texts = [document_text(column) for column in names]
    return expand_struct(
        documents,
        apply_chunked_udf(
            partial(_compute_fingerprints, output_names),
            schema,
            *texts,
            chunk_bytes=_WALK_CHUNK_BYTES,
        ),
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching fingerprint digits: 1 for identical texts and about 0.1 for unrelated ones."""
    mismatches = F.lit(0)
    for start in range(1, FINGERPRINT_DIGITS, _DIGITS_PER_BAND):
        a, b = (
            F.conv(F.substring(fingerprint, start, _DIGITS_PER_BAND), 16, 10).cast(
                "long"
            )
            for fingerprint in (first, second)
        )
        mismatches += F.length(F.replace(F.hex(a.bitwiseXOR(b)), F.lit("0")))
    return 1 - mismatches / FINGERPRINT_DIGITS


def link_edited_copies(
    documents: DataFrame,
    max_edits: int = 8,
    block_bytes: int = BLOCK_BYTES,
    edit_share: float = 0.05,
) -> DataFrame:
    """Link near-duplicate documents that share an LSH band and are within the character edit distance threshold.

    The threshold is ``edit_share`` times the length of the longer text, or ``max_edits``, whichever is greater.

    Adds ``fingerprint``, ``n_links`` (the number of other rows linked to the row), ``class_id`` (the smallest id in its
    connected component) and ``leads`` (whether it is the cluster representative). Identical texts are always linked and
    there are no false positives. Recall drops as the number of separate edit locations per character grows.

    Null and empty texts are treated as equal, and duplicate rows are linked to each other. See
    ``punctuality.llm.documents`` for how missing ids, duplicate ids and other columns are handled.
    """
    fingerprinted = add_fingerprint_columns(
        documents, {"text": "fingerprint"}
    ).withColumn("landmarks", landmark_bands(document_text()))
    fingerprints = store(
        fingerprinted.select(*text_identity_columns(), "fingerprint", "landmarks"),
        "fingerprints",
    )
    clusters = cluster_by_edit_distance(
        documents, fingerprints, max_edits, block_bytes, edit_share
    )
    return join_results(
        documents,
        fingerprints.select(*DOCUMENT_KEY, "fingerprint")
        .distinct()
        .join(clusters, DOCUMENT_KEY),
    )


def cluster_by_edit_distance(
    documents: DataFrame,
    fingerprints: DataFrame,
    max_edits: int = 8,
    block_bytes: int = BLOCK_BYTES,
    edit_share: float = 0.05,
) -> DataFrame:
    """Cluster documents by finding candidate pairs with LSH banding and verifying their edit distance.

    ``fingerprints`` is a stored table with each document's ``text_identity_columns``, ``fingerprint`` and
    ``landmarks``. Returns ``class_id``, ``leads`` and ``n_links`` per document key.
    """
    matcher = SimilarityMatcher(
        FINGERPRINT_DIGITS // _DIGITS_PER_BAND + NUM_BANDS,
        _accept_all_pairs,
        partial(_verify_edit_distance, max_edits, edit_share),
    )
    sketches = fingerprints.withColumn(
        "sketch", F.concat(F.unhex("fingerprint"), "landmarks")
    )
    return cluster_similar_texts(documents, sketches, matcher, block_bytes)


def _compute_fingerprints(names: list[str], *columns: pa.Array) -> pa.StructArray:
    chunks = [
        _split_into_strides(texts)
        for texts in iter_chunks(columns, _SAMPLE_CHUNK_BYTES)
    ]
    transitions = _build_transition_table()
    reservoirs = np.split(_reservoir_steps(), _NUM_WALKS)
    phases = _compute_end_phases(*map(np.concatenate, zip(*chunks)), transitions)
    samples = [
        np.hstack(
            [
                _sample_walk_symbols(
                    strides,
                    counts,
                    transitions,
                    walk,
                    chunk_phases[walk],
                    reservoirs[walk],
                )
                for walk in range(_NUM_WALKS)
            ]
        )
        for (strides, counts), chunk_phases in zip(
            chunks,
            np.hsplit(phases, np.cumsum([len(strides) for strides, _ in chunks])),
        )
    ]
    digit_lookup = np.frombuffer(b"0123456789abcdef", np.uint8)[
        mix64(np.arange(256, (FINGERPRINT_DIGITS + 1) << 8)) & 15
    ]
    digits = np.vstack(
        [
            digit_lookup.take(symbols + (np.arange(FINGERPRINT_DIGITS) << 8))
            for symbols in samples
        ]
    )
    fingerprints = to_binary_array(
        digits, np.arange(len(digits) + 1) * FINGERPRINT_DIGITS
    ).view(pa.string())
    num_rows = len(columns[0])
    return to_struct_array(
        **{
            name: fingerprints.slice(index * num_rows, num_rows)
            for index, name in enumerate(names)
        }
    )


def _split_into_strides(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded symbols of all texts, one stride per row, and each text's stride count (at least one)."""
    code_points, offsets = to_code_points(texts)
    counts, remainders = np.divmod(np.diff(offsets), _STRIDE_LENGTH)
    symbols = np.insert(
        (code_points % _PADDING).astype(np.uint8),
        np.repeat(offsets[1:], _STRIDE_LENGTH - remainders),
        _PADDING,
    )
    return symbols.reshape(-1, _STRIDE_LENGTH), counts + 1


def _build_transition_table() -> np.ndarray:
    """Build the lookup table mapping ``state + symbol`` to the state after the walk advances past that symbol.

    A state is ``(walk * _PERIOD + phase) * 256``, where the phase is the step count modulo the period.
    """
    random_bits = (
        mix64(np.arange(1, _NUM_WALKS * _PERIOD * 256 + 1)).reshape(
            _NUM_WALKS, _PERIOD, 256
        )
        & 1
    )
    steps = np.arange(2 * _PERIOD)[:, None]
    advance_steps = np.where(np.tile(random_bits, (2, 1)), steps, 2 * _PERIOD)
    phases = (
        np.minimum.accumulate(advance_steps[:, ::-1], axis=1)[:, ::-1][:, :_PERIOD] + 1
    ) % _PERIOD
    phases[..., _PADDING] = np.arange(_PERIOD)
    return ((np.arange(_NUM_WALKS)[:, None, None] * _PERIOD + phases) << 8).ravel()


def _compute_end_phases(
    strides: np.ndarray, counts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the phase of each walk at the end of each stride, vectorized across texts."""
    order, step_offsets = interleave_segments(sizes_to_offsets(counts))
    phases = np.empty((_NUM_WALKS, len(strides)), np.int16)
    states = np.repeat(
        (np.arange(_NUM_WALKS)[:, None] * _PERIOD) << 8, step_offsets[1], axis=1
    )
    for start, end in pairwise(step_offsets.tolist()):
        rows = order[start:end]
        states = states[:, : end - start]
        for symbols in strides.take(rows, axis=0).T.astype(np.intp, order="C"):
            states = transitions.take(states + symbols)
        phases[:, rows] = _get_phase(states)
    return phases


def _reservoir_steps() -> np.ndarray:
    """Return the steps each digit's reservoir selects, for any text length. Step ``n`` has probability 1 / (n + 1)."""
    draws = (
        mix64(np.arange(FINGERPRINT_DIGITS * 100) + (1 << 62)).reshape(
            -1, FINGERPRINT_DIGITS
        )
        + 1.0
    ) / 2.0**64
    return np.array(
        list(
            accumulate(
                draws,
                lambda step, draw: (step + 1) // draw,
                initial=np.zeros(FINGERPRINT_DIGITS),
            )
        )
    ).T


def _sample_walk_symbols(
    strides: np.ndarray,
    counts: np.ndarray,
    transitions: np.ndarray,
    walk: int,
    end_phases: np.ndarray,
    reservoirs: np.ndarray,
) -> np.ndarray:
    """For each text and reservoir, return the symbol the walk emits at the reservoir's last selected step."""
    offsets = sizes_to_offsets(counts)
    start_phases = np.roll(end_phases, 1).astype(np.intp)
    start_phases[offsets[:-1]] = 0
    cumulative_steps = sizes_to_offsets((end_phases - start_phases) & (_PERIOD - 1))
    walk_lengths = np.diff(cumulative_steps[offsets]).clip(1)
    sampled_steps = np.column_stack(
        [steps[np.searchsorted(steps, walk_lengths) - 1] for steps in reservoirs]
    )
    targets = cumulative_steps[offsets[:-1], None] + sampled_steps.astype(np.int64)
    rows = (
        np.minimum(
            np.searchsorted(cumulative_steps, targets, "right"), offsets[1:, None]
        )
        - 1
    ).ravel()

    initial_states = states = (start_phases[rows] + walk * _PERIOD) << 8
    remaining_steps = targets.ravel() - cumulative_steps[rows]
    positions = np.zeros(len(rows), np.uint8)
    for symbols in strides.take(rows, axis=0).T[:-1]:
        states = transitions.take(states + symbols)
        positions += _get_phase(states - initial_states) <= remaining_steps
    return strides[rows, positions].reshape(targets.shape)


def _get_phase(states: np.ndarray) -> np.ndarray:
    return (states >> 8) & (_PERIOD - 1)


def _accept_all_pairs(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Accept every candidate. One shared band is enough, as the other walks of similar texts may never resynchronize."""
    return np.ones(len(left), bool)


def _verify_edit_distance(
    max_edits: int,
    edit_share: float,
    texts: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return a mask of pairs within the edit threshold, prefiltering by character counts before the exact check."""
    code_points, offsets = to_code_points(texts)
    histograms = (
        np.bincount(
            get_segment_ids(offsets) * 64 + code_points % 64, minlength=len(texts) * 64
        )
        .reshape(-1, 64)
        .astype(np.int32)
    )
    batches = np.array_split(
        np.stack([left, right]), len(left) // _PAIR_BATCH_SIZE + 1, axis=1
    )
    l1_distances = np.concatenate(
        [np.abs(histograms[a] - histograms[b]).sum(axis=1) for a, b in batches]
    )
    lengths = np.diff(offsets)
    limits = np.maximum(
        np.maximum(lengths[left], lengths[right]) * edit_share, max_edits
    ).astype(np.int64)
    is_match = l1_distances + np.abs(lengths[left] - lengths[right]) <= 2 * limits
    if is_match.any():
        is_match[is_match] = pairs_within_edit_distance(
            code_points, offsets, left[is_match], right[is_match], limits[is_match]
        )
    return is_match
