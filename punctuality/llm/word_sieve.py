"""Find candidate word spans that may share a long subsequence with any of many patterns, by counting rare words.

A span missing at most m words of a pattern contains at least k of any m + k of them. Counting the rarest words keeps
false positives low, and there are no false negatives.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from punctuality.llm.arrays import (
    from_binary_array,
    get_segment_ids,
    concat_ranges,
    get_run_offsets,
)

_MIN_VOTES = 5
_MAX_HITS_PER_BATCH = 1 << 20
_LOW_32_BITS_MASK = (1 << 32) - 1


def build_positional_index(word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 32-bit word hashes and their original positions."""
    packed = np.sort(
        word_hashes.astype(np.uint64) << 32
        | np.arange(len(word_hashes), dtype=np.uint64)
    )
    return (packed >> 32).astype(np.uint32), (packed & _LOW_32_BITS_MASK).view(np.int64)


class WordOverlapFilter:
    """Prefilter for spans of a given length that share ``min_overlap`` words with a pattern (packed word hashes).

    ``rarity`` is indexed by hash modulo its length and affects only the false positive rate.
    """

    def __init__(
        self,
        patterns: pa.Array,
        min_overlap: np.ndarray,
        span_lengths: np.ndarray,
        rarity: np.ndarray,
    ) -> None:
        word_hashes, offsets = from_binary_array(patterns, np.uint32)
        lengths = np.diff(offsets)
        pattern_ids = get_segment_ids(offsets)
        self._votes = np.minimum(min_overlap, np.maximum(min_overlap // 3, _MIN_VOTES))
        self._stretches = span_lengths
        rarity_order = np.lexsort((-rarity[word_hashes % len(rarity)], pattern_ids))
        rare_indices = rarity_order[
            concat_ranges(offsets[:-1], (lengths - min_overlap + self._votes).clip(0))
        ]
        entries = np.unique(pattern_ids[rare_indices] << 32 | word_hashes[rare_indices])
        self._patterns = entries >> 32
        self._words = (entries & _LOW_32_BITS_MASK).astype(np.uint32)

    def clusters(
        self,
        word_hashes: np.ndarray,
        positions: np.ndarray,
        pattern_mask: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (pattern id, first position, last position) for spans with enough rare-word hits.

        ``word_hashes`` and ``positions`` come from ``build_positional_index``.
        """
        starts = np.searchsorted(word_hashes, self._words)
        hit_counts = np.searchsorted(word_hashes, self._words, "right") - starts
        if pattern_mask is not None:
            hit_counts *= pattern_mask[self._patterns]
        batch_ids = (
            np.cumsum(np.bincount(self._patterns, hit_counts)) // _MAX_HITS_PER_BATCH
        )
        for batch_start, batch_end in pairwise(
            get_run_offsets(batch_ids[self._patterns])
        ):
            batch = slice(batch_start, batch_end)
            hits = np.sort(
                np.repeat(self._patterns[batch], hit_counts[batch]) << 32
                | positions[concat_ranges(starts[batch], hit_counts[batch])]
            )
            pattern_ids = hits >> 32
            last_indices = np.arange(len(hits)) + self._votes[pattern_ids] - 1
            last_hits = hits.take(last_indices, mode="clip")
            is_candidate = (last_indices < len(hits)) & (
                last_hits - hits < self._stretches[pattern_ids]
            )
            yield pattern_ids[is_candidate], hits[
                is_candidate
            ] & _LOW_32_BITS_MASK, last_hits[is_candidate] & _LOW_32_BITS_MASK
