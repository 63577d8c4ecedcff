"""Tests for substring deduplication, including comparison with a brute-force reference."""

import random

import pyarrow as pa
import pytest

from punctuality.llm import substring_dedup
from punctuality.llm.substring_dedup import remove_repeats
from tests.llm.corpus import collect_by_doc_id, make_documents_df, random_text


def brute_force_substring_dedup(texts: list[str], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(str.split, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


@pytest.mark.parametrize(("window", "partitions"), [(1, 2), (4, 1), (6, 5)])
def test_matches_brute_force_on_random_texts(spark, window, partitions):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(60)]
    result = remove_repeats(make_documents_df(spark, texts, partitions), window)
    assert [
        text.split() for text in collect_by_doc_id(result, "kept_text")
    ] == brute_force_substring_dedup(texts, window)


def test_removes_maximal_intervals_and_preserves_remaining_whitespace(spark):
    texts = ["a b c | d e f", "x\ta b\nc d e  f y\n\nz a b c ", "A b c", "q q q q q"]
    result = remove_repeats(make_documents_df(spark, texts), window=3)
    intervals = [
        [tuple(interval.values()) for interval in removed]
        for removed in collect_by_doc_id(result, "removed")
    ]
    assert intervals == [[], [(1, 7), (9, 12)], [], [(1, 5)]]
    assert collect_by_doc_id(result, "kept_text") == [
        "a b c | d e f",
        "x\ty\n\nz ",
        "A b c",
        "q ",
    ]
    assert collect_by_doc_id(result, "n_removed") == [0, 9, 0, 4]


def test_keeps_frequent_passage_only_in_lowest_doc_id(spark):
    rng = random.Random(1)
    passage = random_text(rng, 55)
    texts = [
        f"{i}a {passage} {i}b" if i % 3 == 0 else random_text(rng, 30)
        for i in range(300)
    ]
    rows = [{"doc_id": -i, "text": text} for i, text in enumerate(texts)]
    removed_counts = collect_by_doc_id(
        remove_repeats(make_documents_df(spark, rows, 7)), "n_removed"
    )[::-1]
    assert removed_counts == [55 * (i % 3 == 0 and i != 297) for i in range(300)]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [{"doc_id": 5, "text": "a b c"}] * 2 + [
        {"doc_id": 5, "text": "d e f"},
        {"doc_id": None, "text": "a b c g"},
    ]
    result = remove_repeats(make_documents_df(spark, rows), window=3)
    assert collect_by_doc_id(result, "kept_text") == ["a b c", "a b c", "d e f", "g"]


def test_shuffle_size_per_window_is_close_to_hash_size():
    rng = random.Random(2)
    texts = [random_text(rng, 419) for _ in range(100)]
    batch = pa.record_batch(
        {"id": range(100), "tag": pa.array(range(100), pa.int32()), "text": texts}
    )
    assert sum(
        shard_batch.nbytes
        for shard_batch in substring_dedup._shard_windows(20, 50, [batch])
    ) < 12 * 400 * len(texts)


def test_preserves_doc_id_order_across_int64_range(spark):
    ids = [-(1 << 63), -5, 0, 1 << 56, (1 << 63) - 1]
    rows = [
        {"doc_id": doc_id, "text": f"{i} {i + 1} {i + 2}"}
        for i, doc_id in enumerate(ids)
    ]
    result = remove_repeats(make_documents_df(spark, rows, 2), window=2)
    assert collect_by_doc_id(result, "kept_text") == ["0 1 2", "3", "4", "5", "6"]


def test_does_not_broadcast_intervals_even_for_small_input(spark, capsys):
    remove_repeats(make_documents_df(spark, ["a b c", "a b c"]), window=3).explain()
    assert "Broadcast" not in capsys.readouterr().out
