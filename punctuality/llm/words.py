"""Vectorized word tokenization and hashing for batches of texts."""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punctuality.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    apply_in_slices,
    mask_low_bytes,
    mix64,
    sliding_uint64_view,
    concat_ranges,
)

# Arbitrary odd 64-bit multipliers.
_ROLLING_BASE = 0x9E3779B97F4A7C15
_POSITION_MULTIPLIER = 0xC2B2AE3D27D4EB4F


def _build_byte_mask(byte_class: bytes) -> bytes:
    return bytes(
        re.fullmatch(byte_class, bytes([byte])) is not None for byte in range(256)
    )


# Lookup tables of the bytes allowed in a word. Non-ASCII characters always count as word characters.
NOT_SPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")
LETTERS = _build_byte_mask(rb"[A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of ``data``, a buffer of space-terminated texts with offsets ``text_starts``.

    The words of text ``i`` have indices ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes = NOT_SPACE) -> "Words":
        """Tokenize non-null texts into maximal runs of bytes in ``alphabet``."""
        data, text_starts = from_binary_array(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        is_word_byte = np.frombuffer(data.tobytes().translate(alphabet), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        pieces = sliding_uint64_view(np.pad(self.data, (0, 8)))
        return apply_in_slices(partial(_hash_bytes, pieces), self.starts, self.ends)

    def distinct(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        words_and_separators = to_binary_array(
            self.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        encoded = words_and_separators.take(
            np.arange(1, len(words_and_separators), 2)
        ).dictionary_encode()
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()


def _hash_bytes(pieces: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each 8-byte block with its distance from the end of the word, then sum the block hashes per word."""

    def hash_blocks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            mask_low_bytes(pieces[offsets], bytes_left)
            + bytes_left.view(np.uint64) * _POSITION_MULTIPLIER
        )

    sizes = ends - starts
    hashes = hash_blocks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    tail_block_counts = (sizes[long_words] - 1) >> 3
    offsets = np.repeat(starts[long_words], tail_block_counts) + 8 * concat_ranges(
        1, tail_block_counts
    )
    tail_hashes = hash_blocks(
        offsets, np.repeat(ends[long_words], tail_block_counts) - offsets
    )
    hashes[long_words] = mix64(
        hashes[long_words]
        + np.add.reduceat(tail_hashes, sizes_to_offsets(tail_block_counts)[:-1])
    )
    return hashes


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the Rabin-Karp hash of each span of ``hashes`` in constant time per span, using prefix sums."""
    powers = np.cumprod(np.full(len(hashes), _ROLLING_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(_ROLLING_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every sliding window of ``width`` words, and the offsets of each text's windows."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], window_counts)
    return span_hashes(hashes, starts, starts + width), sizes_to_offsets(window_counts)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of non-null texts, and the offsets of each text."""
    data, _ = from_binary_array(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())
