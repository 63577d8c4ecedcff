"""Test the array, hashing and alignment helpers against pure Python reference implementations."""

import re
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from punctuality.llm.alignment import LcsPattern, is_within_edit_distance
from punctuality.llm.documents import iter_chunks
from punctuality.llm.parcels import (
    VARINT_BITS,
    pack_varints,
    hash_to_shard,
    unpack_varints,
)
from punctuality.llm.spans import replace_spans
from punctuality.llm.words import Words, window_hashes

TEXTS = st.lists(st.text("ab \n\x00é 𝄞", max_size=40), max_size=6)
SHORT_TEXT = st.text("abc", max_size=12)
NUMBERS = st.integers(0, VARINT_BITS).flatmap(
    lambda bits: st.integers(0, (1 << bits) - 1)
)
NO_DEADLINE = settings(deadline=None)


def split(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@NO_DEADLINE
@given(TEXTS)
def test_tokenizes_words_and_hashes_match_iff_words_are_equal(texts):
    tokenized = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    vocabulary, indices = tokenized.distinct()
    assert vocabulary.take(indices).to_pylist() == expected
    assert np.diff(tokenized.bounds).tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected, tokenized.hashes())))
        == len(set(expected))
        == len(set(tokenized.hashes()))
    )


@NO_DEADLINE
@given(TEXTS, st.integers(1, 3))
def test_window_hashes_match_iff_windows_are_equal(texts, width):
    tokenized = Words.of(pa.array(texts, pa.string()))
    hashes, _ = window_hashes(tokenized.hashes(), tokenized.bounds, width)
    expected = [
        tuple(words[i : i + width])
        for words in map(split, texts)
        for i in range(len(words) - width + 1)
    ]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@NO_DEADLINE
@given(st.lists(st.lists(NUMBERS, max_size=8), max_size=5))
def test_varints_round_trip_per_segment(segments):
    values = np.array([value for segment in segments for value in segment], np.int64)
    packed = pack_varints(values, np.cumsum([0, *map(len, segments)]))
    assert [
        unpack_varints(packed[i : i + 1]).tolist() for i in range(len(segments))
    ] == segments


def test_varints_round_trip_in_bulk_and_encode_small_values_compactly():
    values = (
        np.random.default_rng(0).integers(0, 1 << VARINT_BITS, 100_000)
        >> np.arange(100_000) % VARINT_BITS
    )
    assert (
        unpack_varints(pack_varints(values, np.array([0, len(values)]))) == values
    ).all()
    assert pack_varints(np.array([1, 300]), np.array([0, 2])).to_pylist() == [
        b"\x01\xac\x02"
    ]


def test_shard_assignment_preserves_hash_order():
    assert hash_to_shard(
        np.array([0, 1 << 63, (1 << 64) - 1], np.uint64), 7
    ).tolist() == [0, 3, 6]


def test_chunk_size_is_bounded_and_oversized_row_gets_its_own_chunk():
    texts = pa.array(["x" * 100] * 50 + ["y" * 10_000] + ["x" * 100] * 50)
    chunks = list(iter_chunks([texts], chunk_bytes=1000))
    assert pa.concat_arrays(chunks) == texts
    assert all(chunk.nbytes <= 1500 or len(chunk) == 1 for chunk in chunks)


@cache
def levenshtein(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        levenshtein(a[1:], b) + 1,
        levenshtein(a, b[1:]) + 1,
        levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
    )


@cache
def common_subsequence(a: str, b: str) -> int:
    if not a or not b:
        return 0
    length_on_mismatch = max(common_subsequence(a[1:], b), common_subsequence(a, b[1:]))
    return common_subsequence(a[1:], b[1:]) + 1 if a[0] == b[0] else length_on_mismatch


@settings(deadline=None, max_examples=500)
@given(SHORT_TEXT, SHORT_TEXT, st.integers(0, 8))
def test_edit_distance_and_lcs_match_recursive_definitions(a, b, max_edits):
    assert is_within_edit_distance(a, b, max_edits) == (levenshtein(a, b) <= max_edits)
    assert LcsPattern(a).common_length(b) == common_subsequence(a, b)


def test_overlapping_spans_are_replaced_once():
    assert (
        replace_spans("0123456789", [(6, 7, "C"), (1, 4, "A"), (2, 6, "B")]) == "0AC789"
    )
