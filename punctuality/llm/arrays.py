"""NumPy helpers for ragged arrays, stored as one flat array split into segments by ``offsets`` starting at 0."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_SLICE_SIZE = 1 << 14
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def get_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.flatnonzero(np.append(run_start_mask(values), True))


def interleave_segments(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return element indices grouped by position within their segment, longest segments first, and the group offsets.

    This order lets a recurrence be vectorized across all segments using contiguous slices.
    """
    sizes = np.diff(offsets)
    segment_starts = offsets[:-1][np.argsort(-sizes, kind="stable")]
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    step_offsets = sizes_to_offsets(active_counts)
    return (
        segment_starts[concat_ranges(0, active_counts)] + get_segment_ids(step_offsets),
        step_offsets,
    )


def apply_in_slices(func: Callable[..., np.ndarray], *arrays: np.ndarray) -> np.ndarray:
    """Apply a function to small slices and concatenate the results, keeping its temporaries in the CPU cache."""
    if len(arrays[0]) <= _SLICE_SIZE:
        return func(*arrays)
    slices = (
        slice(start, start + _SLICE_SIZE)
        for start in range(0, len(arrays[0]), _SLICE_SIZE)
    )
    return np.concatenate(
        [func(*(array[row_slice] for array in arrays)) for row_slice in slices]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes and their original indices.

    Sorting with the index packed into the low bits is several times faster than ``argsort``. Only hashes that differ
    solely in those bits can end up out of order, and a second sort corrects them.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    indices = packed.view(np.int64)
    sorted_hashes = hashes.take(indices)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        corrected_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes.take(corrected_order), indices.take(corrected_order)
    return sorted_hashes, indices


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mask_low_bytes(integers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Keep the lowest ``sizes`` bytes of each integer. Sizes above eight keep all bytes."""
    return integers & _BYTE_MASKS.take(sizes, mode="clip")


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one value holding the bytes of each segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string array, which must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
