"""Bounded Levenshtein distance using banded, bit-parallel dynamic programming (Myers, 1999).

A path of at most ``limit`` edits stays within ``limit + 1`` diagonals (Ukkonen, 1985). Each bounded function therefore
returns the exact distance if it is within the limit, and otherwise an arbitrary value above the limit.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WORD_BITS = 64
_COLUMN_BATCH_SIZE = 256


def bounded_edit_distance(first: np.ndarray, second: np.ndarray, limit: int) -> int:
    """Compute the distance of two character arrays with one integer per DP column, exiting early above ``limit``."""
    length_diff = len(first) - len(second)
    if abs(length_diff) > limit or not len(first) or not len(second):
        return abs(length_diff)
    band_above = (limit - length_diff) // 2
    band_below = (limit + length_diff) // 2
    # Track rows ``top`` to ``bottom``: the score above them and their +1 (``vp``) and -1 (``vn``) vertical deltas.
    top = bottom = score = vp = vn = 0
    for start in range(0, len(second), _COLUMN_BATCH_SIZE):
        columns = second[start : start + _COLUMN_BATCH_SIZE].tolist()
        end = start + len(columns)
        dropped_rows = max(start - band_above, 0) - top
        added_rows = min(end + band_below, len(first)) - bottom
        score += _sum_deltas(vp, vn, dropped_rows) + len(columns)
        vp = (vp | ((1 << added_rows) - 1) << (bottom - top)) >> dropped_rows
        vn = vn >> dropped_rows
        top = top + dropped_rows
        bottom = bottom + added_rows

        symbols = list(set(columns))
        packed_matches = np.packbits(
            first[top:bottom] == np.array(symbols, first.dtype)[:, None],
            axis=1,
            bitorder="little",
        )
        match_masks = {
            symbol: int.from_bytes(bits, "little")
            for symbol, bits in zip(symbols, packed_matches)
        }
        vp, vn = _advance_columns(
            vp, vn, bottom - top, [match_masks[symbol] for symbol in columns]
        )
        # Scores never decrease along a diagonal, and this one ends at the final distance, so it gives a lower bound.
        row = end + length_diff
        lower_bound = score + _sum_deltas(vp, vn, row - top) if row >= 0 else 0
        if lower_bound > limit:
            break
    return lower_bound


def short_edit_distance(first: str, second: str) -> int:
    """Compute the exact edit distance between two short texts over the full DP table, without a limit."""
    match_masks: dict[str, int] = {}
    for position, character in enumerate(first):
        match_masks[character] = match_masks.get(character, 0) | 1 << position
    vp, vn = _advance_columns(
        (1 << len(first)) - 1,
        0,
        len(first),
        [match_masks.get(character, 0) for character in second],
    )
    return len(second) + vp.bit_count() - vn.bit_count()


def batch_edit_distances(
    symbols: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Compute distances for similar-sized pairs, vectorized in 64-row stripes. Symbols must be small integers."""
    lengths = np.diff(offsets)
    alphabet_size = int(symbols.max(initial=0)) + 1
    length_diffs = lengths[right] - lengths[left]
    distances = np.abs(length_diffs)
    pairs = np.flatnonzero((distances <= limits) & (lengths[left] > 0))
    band_left, band_right = (
        int((limits + sign * length_diffs)[pairs].max(initial=0)) // 2
        for sign in (-1, 1)
    )
    width = band_left + _WORD_BITS + band_right
    windows = sliding_window_view(np.pad(symbols, (0, width)), width)

    # Track the row above the stripe: its score at column ``start`` and its +1 (``hp``) and -1 (``hn``) horizontal deltas.
    top, start, scores = 0, 0, np.zeros(len(pairs), np.int64)
    hp = hn = np.zeros((0, len(pairs)), np.uint8)
    while len(pairs):
        dropped_columns = max(top - band_left, 0) - start
        scores += _sum_deltas_batch(hp, hn, np.full(len(pairs), dropped_columns))
        start += dropped_columns
        num_columns = top + _WORD_BITS + band_right - start
        pad_width = ((0, num_columns + dropped_columns - len(hp)), (0, 0))
        hp, hn = np.pad(hp[dropped_columns:], pad_width, constant_values=1), np.pad(
            hn[dropped_columns:], pad_width
        )

        text_ids, pair_to_text = np.unique(left[pairs], return_inverse=True)
        match_masks = np.zeros(len(text_ids) * alphabet_size, np.uint64)
        mask_indices = (
            windows[offsets[text_ids] + top, :_WORD_BITS]
            + np.arange(len(text_ids))[:, None] * alphabet_size
        )
        np.add.at(
            match_masks,
            mask_indices.ravel(),
            np.tile(1 << np.arange(_WORD_BITS, dtype=np.uint64), len(text_ids)),
        )
        columns = np.ascontiguousarray(
            windows[offsets[right[pairs]] + start, :num_columns].T
        )
        heights = np.minimum(lengths[left[pairs]] - top, _WORD_BITS)
        _process_stripe(
            match_masks, pair_to_text * alphabet_size, columns, heights, hp, hn
        )

        scores += heights
        column = top + heights + length_diffs[pairs]
        distances[pairs] = (scores + _sum_deltas_batch(hp, hn, column - start)) * (
            column >= 0
        )
        top += _WORD_BITS
        is_active = (distances[pairs] <= limits[pairs]) & (lengths[left[pairs]] > top)
        if not is_active.all():
            pairs, scores, hp, hn = (
                array.compress(is_active, -1) for array in (pairs, scores, hp, hn)
            )
    return distances


def _advance_columns(
    vp: int, vn: int, height: int, match_masks: list[int]
) -> tuple[int, int]:
    """Advance the vertical deltas by one column per match mask, which marks the rows matching that column's character."""
    row_mask = (1 << height) - 1
    for matches in match_masks:
        matches |= vn
        diagonal_zero = (((matches & vp) + vp) ^ vp) | matches
        shifted_hp = (vn | ((vp | diagonal_zero) ^ row_mask)) << 1 | 1
        vn = shifted_hp & diagonal_zero
        vp = (
            (vp & diagonal_zero) << 1 | ((shifted_hp | diagonal_zero) ^ row_mask)
        ) & row_mask
    return vp, vn & row_mask


def _process_stripe(
    match_masks: np.ndarray,
    mask_offsets: np.ndarray,
    columns: np.ndarray,
    heights: np.ndarray,
    boundary_hp: np.ndarray,
    boundary_hn: np.ndarray,
) -> None:
    """Advance the horizontal deltas in place from the row above the stripe to its last row."""
    last_row = (heights - 1).astype(np.uint64)
    vn = np.zeros(len(mask_offsets), np.uint64)
    vp = ~vn
    for symbols, column_hp, column_hn in zip(columns, boundary_hp, boundary_hn):
        hn_carry = column_hn.astype(np.uint64)
        matches = match_masks.take(mask_offsets + symbols) | vn | hn_carry
        diagonal_zero = (((matches & vp) + vp) ^ vp) | matches
        hp = vn | ~(vp | diagonal_zero)
        hn = vp & diagonal_zero
        shifted_hp = (hp + hp) | column_hp
        column_hp[:], column_hn[:] = hp >> last_row, hn >> last_row
        vp = (hn + hn) | hn_carry | ~(shifted_hp | diagonal_zero)
        vn = shifted_hp & diagonal_zero
    boundary_hp &= 1
    boundary_hn &= 1


def _sum_deltas(positive: int, negative: int, prefix_length: int) -> int:
    prefix_mask = (1 << prefix_length) - 1
    return (positive & prefix_mask).bit_count() - (negative & prefix_mask).bit_count()


def _sum_deltas_batch(
    positive: np.ndarray, negative: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    max_length = max(int(prefix_lengths.max()), 0)
    prefix_mask = np.arange(max_length, dtype=np.int32)[
        :, None
    ] < prefix_lengths.astype(np.int32)
    return (
        (positive[:max_length] - negative[:max_length]).view(np.int8) * prefix_mask
    ).sum(axis=0, dtype=np.int32)
