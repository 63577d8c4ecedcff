"""Exact sequence comparisons (LCS and edit distance) used to verify candidate matches."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from punctuality.llm.edit_distance import (
    bounded_edit_distance,
    short_edit_distance,
    batch_edit_distances,
)
from punctuality.llm.words import to_code_points

_PAIRS_AT_ONCE = 1 << 13
_DIAGONALS_AT_ONCE = 1 << 22
# A pivot costs one alignment per text in its group, so it only pays off above this many unresolved pairs per text.
_PAIRS_PER_TEXT = 16
# Number of consecutive matching characters required to resynchronize two texts.
_ANCHOR = 12
_SHORT = 256


class LcsPattern:
    """A sequence preprocessed for repeated longest common subsequence (LCS) queries."""

    def __init__(self, items: Sequence[Hashable]) -> None:
        self.length = len(items)
        self._places: dict[Hashable, int] = {}
        for position, item in enumerate(items):
            self._places[item] = self._places.get(item, 0) | 1 << position

    def common_length(self, other: Iterable[Hashable]) -> int:
        """Return the LCS length, storing one row of the DP table as a bit vector (Hyyrö, 2004)."""
        row = full_mask = (1 << self.length) - 1
        for match_mask in filter(None, map(self._places.get, other)):
            matched = row & match_mask
            row = ((row + matched) | (row - matched)) & full_mask
        return self.length - row.bit_count()


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``max_edits``."""
    return bool(
        pairs_within_edit_distance(
            *to_code_points(pa.array([first, second])),
            *np.array([[0], [1], [max_edits]]),
        )[0]
    )


def pairs_within_edit_distance(
    code_points: np.ndarray,
    bounds: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Vectorized ``is_within_edit_distance`` over the output of ``to_code_points``, with ``max_edits`` per pair.

    Within a group of near-duplicates, the distances to one pivot text give lower and upper bounds for every pair by the
    triangle inequality. Only the pairs that no pivot resolves are aligned.
    """
    is_present = np.bincount(code_points, minlength=1) > 0
    symbols = (
        (np.cumsum(is_present) - 1)
        .astype(np.min_scalar_type(is_present.sum()))
        .take(code_points)
    )
    lengths = np.diff(bounds)
    lower = np.abs(lengths[left] - lengths[right])
    upper = np.maximum(lengths[left], lengths[right])

    def compute_pivot_distances(
        pivot: int, text_ids: np.ndarray, limit: int
    ) -> np.ndarray:
        raw_distances = _distances(
            symbols,
            bounds,
            np.full_like(text_ids, pivot),
            text_ids,
            np.full_like(text_ids, limit),
            True,
        )
        return np.minimum(raw_distances, limit + 1)

    for pivot, pairs in _find_dense_groups(
        left, right, np.flatnonzero(lower <= max_edits)
    ):
        while True:
            a, b, limit = left[pairs], right[pairs], 2 * max_edits[pairs].max(initial=0)
            group = np.flatnonzero(np.bincount(np.append(a, b)))
            if len(pairs) <= _PAIRS_PER_TEXT * len(group):
                break
            distances = np.zeros(len(lengths), np.int64)
            distances[group] = compute_pivot_distances(pivot, group, limit)
            lower[pairs], upper[pairs] = (
                np.abs(distances[a] - distances[b]),
                distances[a] + distances[b],
            )
            pairs = pairs[
                (lower[pairs] <= max_edits[pairs]) & (max_edits[pairs] < upper[pairs])
            ]
            # A copy's nearest neighbor is usually the original, which gives the tightest bounds. Test it on a sample.
            others = group[group != pivot]
            pivot, sample = others[distances[others].argmin()], others[:_PAIRS_PER_TEXT]
            if (
                compute_pivot_distances(pivot, sample, limit).sum()
                >= distances[sample].sum()
            ):
                break
    pairs = np.flatnonzero((lower <= max_edits) & (max_edits < upper))
    upper[pairs] = _distances(
        symbols, bounds, left[pairs], right[pairs], max_edits[pairs], False
    )
    return upper <= max_edits


def _find_dense_groups(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Repeatedly yield the highest-degree text and all pairs involving its neighbors, until the degree is too low."""
    while len(pairs):
        a, b = left[pairs], right[pairs]
        pivot = np.bincount(np.append(a, b)).argmax()
        neighbors = np.append(a[b == pivot], b[a == pivot])
        if len(neighbors) <= 2 * _PAIRS_PER_TEXT:
            return
        in_group = np.isin(a, neighbors) | np.isin(b, neighbors)
        yield pivot, pairs[in_group]
        pairs = pairs[~in_group]


def _distances(
    symbols: np.ndarray,
    bounds: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
    exact: bool,
) -> np.ndarray:
    """Return a value per pair that is within its limit iff the edit distance is, and then equals it if ``exact``."""
    distances = np.empty(len(left), np.int64)
    buckets = np.log2(limits + 32).astype(int)
    for bucket in np.unique(buckets):
        pairs = np.flatnonzero(buckets == bucket)
        band_width = int(limits[pairs].max()) + 64
        # A vectorized step costs the same for one pair as for dozens, and wider bands take more steps.
        if len(pairs) > band_width:
            batch_size = min(_PAIRS_AT_ONCE, max(_DIAGONALS_AT_ONCE // band_width, 256))
            for batch in np.array_split(pairs, len(pairs) // batch_size + 1):
                distances[batch] = batch_edit_distances(
                    symbols, bounds, left[batch], right[batch], limits[batch]
                )
            continue
        for pair, limit in zip(pairs, limits[pairs].tolist()):
            first, second = _strip_common_affixes(
                *(
                    symbols[bounds[row] : bounds[row + 1]]
                    for row in (left[pair], right[pair])
                )
            )
            estimate = _greedy_edit_distance(
                _decode_code_points(first), _decode_code_points(second), limit
            )
            distances[pair] = (
                bounded_edit_distance(first, second, min(estimate, limit))
                if exact or estimate > limit
                else estimate
            )
    return distances


def _strip_common_affixes(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remove the common prefix and suffix, which does not change the edit distance."""
    for _ in range(2):
        prefix_length = np.append(
            first[: len(second)] != second[: len(first)], True
        ).argmax()
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second


def _decode_code_points(symbols: np.ndarray) -> str:
    return symbols.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _greedy_edit_distance(first: str, second: str, limit: int) -> int:
    """Return an upper bound on the edit distance from a greedy alignment, or any value above ``limit``."""
    i = j = cost = 0
    while cost <= limit:
        for step in (256, 32, 4, 1):
            while (chunk := first[i : i + step]) and second.startswith(chunk, j):
                i, j = i + len(chunk), j + len(chunk)
        remaining_edits = limit - cost
        for anchor in range(
            i, min(len(first) - _ANCHOR, i + remaining_edits + _SHORT), 3
        ):
            match_start = second.find(
                first[anchor : anchor + _ANCHOR], j, j + 4 * (anchor - i) + 3 * _ANCHOR
            )
            if match_start >= 0:
                break
        else:
            return cost + _gap_edit_cost(first[i:], second[j:])
        cost += _gap_edit_cost(first[i:anchor], second[j:match_start])
        i, j = anchor + _ANCHOR, match_start + _ANCHOR
    return cost


def _gap_edit_cost(first: str, second: str) -> int:
    max_length = max(len(first), len(second))
    return short_edit_distance(first, second) if max_length <= _SHORT else max_length
