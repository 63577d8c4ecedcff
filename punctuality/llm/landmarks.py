"""Compute LSH bands that similar texts share even when many edits have shifted their alignment.

Each byte shingle is hashed into one of many bins, and the minimum hash in a bin is a landmark of the text
(one-permutation hashing; Li, Owen and Zhang, 2012). An edit affects only the shingles that overlap it, so the
probability of preserving a landmark depends on the fraction of the text that was edited, not on its length.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from punctuality.llm.arrays import (
    to_binary_array,
    from_binary_array,
    mask_low_bytes,
    mix64,
    sliding_uint64_view,
)
from punctuality.llm.documents import apply_chunked_udf

NUM_BANDS = 32
BAND_BYTES = 6

_LANDMARKS_PER_BAND = 4
_NUM_BINS = NUM_BANDS * _LANDMARKS_PER_BAND
_SHINGLE_BYTES = 12
_SHINGLE_BATCH_SIZE = 1 << 14
_CHUNK_BYTES = 1 << 18
_EMPTY_BIN = np.uint64((1 << 64) - 1)


def landmark_bands(text: Column) -> Column:
    """Return a binary column of ``NUM_BANDS`` hashes of ``BAND_BYTES`` bytes each. ``text`` must not be null."""
    return apply_chunked_udf(
        _compute_band_hashes, "binary", text, chunk_bytes=_CHUNK_BYTES
    )


def _compute_band_hashes(texts: pa.Array) -> pa.Array:
    data, offsets = from_binary_array(texts)
    windows = sliding_uint64_view(np.pad(data, (0, 16)))
    shingle_text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(offsets)
    )
    min_hashes = np.full((len(texts), _NUM_BINS), _EMPTY_BIN)
    for start in range(0, len(data), _SHINGLE_BATCH_SIZE):
        end = min(start + _SHINGLE_BATCH_SIZE, len(data))
        text_ids = shingle_text_ids[start:end].astype(np.int64)
        sizes = np.minimum(
            offsets[1:].take(text_ids) - np.arange(start, end), _SHINGLE_BYTES
        )
        hashes = mix64(
            mix64(mask_low_bytes(windows[start:end], sizes))
            + mask_low_bytes(windows[start + 8 : end + 8], sizes - 8)
        )
        np.minimum.at(
            min_hashes.reshape(-1),
            text_ids * _NUM_BINS + (hashes & (_NUM_BINS - 1)).view(np.int64),
            hashes,
        )

    # Densification fills each empty bin from the next non-empty one, so each band uses bins that are far apart.
    tiled_hashes = np.tile(min_hashes, 2)
    nonempty_bins = np.where(
        tiled_hashes == _EMPTY_BIN, 2 * _NUM_BINS - 1, np.arange(2 * _NUM_BINS)
    )
    source_bins = np.minimum.accumulate(nonempty_bins[:, ::-1], axis=1)[:, ::-1][
        :, :_NUM_BINS
    ]
    landmarks = np.hsplit(
        np.take_along_axis(tiled_hashes, source_bins, axis=1), _LANDMARKS_PER_BAND
    )
    band_hashes = np.ascontiguousarray(
        reduce(lambda acc, x: mix64(acc + x), landmarks, 1)
    )
    truncated_hashes = band_hashes.view(np.uint8).reshape(-1, 8)[:, :BAND_BYTES]
    return to_binary_array(
        truncated_hashes, np.arange(len(texts) + 1) * NUM_BANDS * BAND_BYTES
    )
