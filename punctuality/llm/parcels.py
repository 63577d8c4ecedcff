"""Pack many small records into each row to reduce shuffle size.

Shuffling one row per word costs several times the size of the corpus. Instead, each task sorts its records by target
shard and emits one row per shard, in which each binary column holds one field of all the records.
"""

from functools import partial

import numpy as np
import pyarrow as pa

from punctuality.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    apply_in_slices,
    mask_low_bytes,
    sliding_uint64_view,
    get_run_offsets,
)

VARINT_BITS = 56

# (mask, shift) pairs. Shifting the masked bits left at each step spreads 56 bits over the low seven bits of eight bytes.
_BIT_SPREAD_STEPS = (
    (0x00FFFFFFF0000000, 4),
    (0x0FFFC0000FFFC000, 2),
    (0x3F803F803F803F80, 1),
)
_LOW_SEVEN_BITS = 0x7F7F7F7F7F7F7F7F
_CONTINUATION_BITS = np.array(
    [int.from_bytes(b"\x80" * (size - 1)) for size in range(9)], np.uint64
)


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard ID. The mapping is monotonic, so sorted hashes give sorted shard IDs."""
    return apply_in_slices(
        lambda chunk: (((chunk >> 32) * num_shards) >> 32).astype(np.int32), hashes
    )


def get_shard_offsets(
    sorted_hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the non-empty shards and their offsets into ``sorted_hashes``."""
    shard_ids = hash_to_shard(sorted_hashes, num_shards)
    offsets = get_run_offsets(shard_ids)
    return shard_ids[offsets[:-1]], offsets


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of integers in ``[0, 2**VARINT_BITS)`` as LEB128, so small values take fewer bytes."""
    values = values.astype(np.int64, copy=False).view(np.uint64)
    if values.max(initial=0) < 0x80:
        return to_binary_array(values.astype(np.uint8), offsets)
    sizes = apply_in_slices(_varint_sizes, values)
    segment_sizes = np.add.reduceat(np.pad(sizes, (0, 1)), offsets, dtype=np.int64)[
        :-1
    ] * (np.diff(offsets) > 0)
    return to_binary_array(
        apply_in_slices(_encode_varints, values, sizes), sizes_to_offsets(segment_sizes)
    )


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by ``pack_varints`` into a flat array of integers."""
    data, _ = from_binary_array(column)
    if data.max(initial=0) < 0x80:
        return data.astype(np.int64)
    padded = np.pad(data, (1, 8))
    offsets = np.flatnonzero(padded[:-8] < 0x80)
    return apply_in_slices(
        partial(_decode_varints, sliding_uint64_view(padded[1:])),
        offsets[:-1],
        offsets[1:],
    ).view(np.int64)


def _varint_sizes(values: np.ndarray) -> np.ndarray:
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max()).bit_length(), 7):
        sizes += (values >= 1 << bits).view(np.uint8)
    return sizes


def _encode_varints(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    for mask, shift in _BIT_SPREAD_STEPS:
        values = values + (values & mask) * ((1 << shift) - 1)
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1] + 8, np.uint8)
    # Each value is written as eight bytes; the next value overwrites the unused trailing bytes.
    sliding_uint64_view(data)[offsets[:-1]] = values | _CONTINUATION_BITS.take(sizes)
    return data[:-8]


def _decode_varints(
    integers: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    values = mask_low_bytes(integers[starts], ends - starts) & _LOW_SEVEN_BITS
    for mask, shift in reversed(_BIT_SPREAD_STEPS):
        values -= ((values >> shift) & mask) * ((1 << shift) - 1)
    return values
