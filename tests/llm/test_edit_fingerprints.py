"""Test edit fingerprints and the near-duplicate links found by banding them."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from punctuality.llm import alignment, edit_fingerprints
from punctuality.llm.alignment import (
    pairs_within_edit_distance,
    is_within_edit_distance,
)
from punctuality.llm.arrays import mix64
from punctuality.llm.documents import DOCUMENT_KEY, select_key_and_text, join_texts
from punctuality.llm.edit_distance import bounded_edit_distance, batch_edit_distances
from punctuality.llm.edit_fingerprints import (
    FINGERPRINT_DIGITS,
    add_fingerprint_columns,
    fingerprint_similarity,
    link_edited_copies,
)
from punctuality.llm.words import to_code_points
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    random_text,
    replace_random_words,
)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("#", 0), ("", 1), ("#", 1)])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def compare_fingerprints(spark, pairs: list[tuple[str | None, str]]) -> list[dict]:
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "doc_id long, a string, b string"
    )
    scored_df = add_fingerprint_columns(
        pairs_df, {"a": "first", "b": "second"}
    ).withColumn("near", fingerprint_similarity("first", "second"))
    return collect_by_doc_id(
        scored_df.select("doc_id", F.struct("first", "second", "near").alias("pair")),
        "pair",
    )


def test_fingerprint_matches_reference_random_walk_sampling():
    rng = random.Random(0)
    texts = [
        "",
        "a",
        "x" * 16,
        "",
        random_text(rng, 300, "fr"),
        random_text(rng, 9, "ru"),
        "",
    ]
    random_bits = (
        (mix64(np.arange(1, 4 * 512 * 256 + 1)) & 1).reshape(4, 512, 256).tolist()
    )
    expected = []
    for text in texts:
        walks = [[] for _ in random_bits]
        for emitted, walk_bits in zip(walks, random_bits):
            position = 0
            while position < len(text):
                emitted.append(ord(text[position]) % 255)
                position += walk_bits[(len(emitted) - 1) % 512][emitted[-1]]
        samples = []
        for digit, steps in enumerate(edit_fingerprints._reservoir_steps()):
            emitted = walks[digit * len(walks) // FINGERPRINT_DIGITS] or [255]
            samples.append(
                (digit + 1) * 256 + emitted[int(steps[steps < len(emitted)].max())]
            )
        expected.append("".join(f"{bits & 15:x}" for bits in mix64(np.array(samples))))
    assert (
        edit_fingerprints._compute_fingerprints(["own"], pa.array(texts))
        .field("own")
        .to_pylist()
        == expected
    )


def test_fingerprint_depends_only_on_its_text(spark):
    rng = random.Random(1)
    text = random_text(rng, 200, "ru")
    identical, empty, unrelated = compare_fingerprints(
        spark, [(text, text), (None, ""), (text, random_text(rng, 3000))]
    )
    assert (identical["near"], empty["near"]) == (1, 1)
    assert identical["first"] == unrelated["first"]
    matching_digits = sum(
        a == b for a, b in zip(unrelated["first"], unrelated["second"], strict=True)
    )
    assert round(unrelated["near"] * FINGERPRINT_DIGITS) == matching_digits


def test_similarity_decreases_with_edit_distance_and_tolerates_shifts(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 400) for _ in range(20)]
    groups = [
        [apply_random_edits(rng, text, num_edits) for text in texts]
        for num_edits in (2, 200)
    ] + [texts[::-1]]
    scores = [
        pair["near"]
        for pair in compare_fingerprints(
            spark, [pair for group in groups for pair in zip(texts, group)]
        )
    ]
    few_edits, many_edits, unrelated = (
        sum(scores[start : start + 20]) / 20 for start in (0, 20, 40)
    )
    assert few_edits > 0.9 > many_edits > unrelated
    assert unrelated < 0.2
    assert (
        sum(
            pair["near"]
            for pair in compare_fingerprints(
                spark, [(text, f"#{text}") for text in texts]
            )
        )
        / 20
        > 0.9
    )


def test_similarity_weights_start_and_end_of_long_text_equally(spark):
    rng = random.Random(3)
    prefix = random_text(rng, 5000)
    (pair,) = compare_fingerprints(
        spark,
        [(f"{prefix} {random_text(rng, 5000)}", f"{prefix} {random_text(rng, 5000)}")],
    )
    assert 0.4 < pair["near"] < 0.7


def test_links_near_duplicates_but_not_distant_copies(spark):
    rng = random.Random(4)
    texts = [random_text(rng, 300) for _ in range(50)]
    within_limit = [
        apply_random_edits(rng, text, 1 + i % 8) for i, text in enumerate(texts)
    ]
    over_limit = [text + "%" * (len(text) // 19 + 10) for text in texts]
    class_ids = collect_by_doc_id(
        link_edited_copies(
            make_documents_df(spark, texts + within_limit + over_limit + texts)
        ),
        "class_id",
    )
    assert class_ids[:50] == class_ids[150:] == list(range(50))
    assert class_ids[100:150] == list(range(100, 150))
    assert sum(class_id == i for i, class_id in enumerate(class_ids[50:100])) >= 45


def test_edit_limit_scales_with_text_length_and_allows_word_replacements(spark):
    # The texts and their edited copies are synthetic.
    rng = random.Random(5)
    texts = [random_text(rng, size) for size in (300, 1000, 5000) for _ in range(20)]
    copies = [
        replace_random_words(rng, text, len(text.split()) * 3 // 100) for text in texts
    ]
    first, second = (random_text(rng, 500)[:1900] for _ in range(2))
    boundary_cases = [first, first + "#" * 100, second, second + "#" * 101]
    class_ids = collect_by_doc_id(
        link_edited_copies(make_documents_df(spark, texts + copies + boundary_cases)),
        "class_id",
    )
    assert class_ids[:60] == list(range(60))
    for start in (0, 20, 40):
        assert sum(class_ids[60 + i] == i for i in range(start, start + 20)) >= 18
    assert class_ids[120:] == [120, 120, 122, 123]


def test_batch_verification_uses_exact_distance_for_each_pair():
    def levenshtein(first: str, second: str) -> int:
        row = list(range(len(second) + 1))
        for first_char in first:
            prev_row, row = row, [row[0] + 1]
            for j, second_char in enumerate(second):
                row.append(
                    min(
                        prev_row[j] + (first_char != second_char),
                        prev_row[j + 1] + 1,
                        row[-1] + 1,
                    )
                )
        return row[-1]

    rng = random.Random(6)
    texts = [
        "",
        *("".join(rng.choices("aaab𝄞", k=rng.randint(1, 30))) for _ in range(30)),
    ]
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    distances = np.array([levenshtein(texts[a], texts[b]) for a, b in zip(left, right)])
    assert pairs_within_edit_distance(
        *to_code_points(pa.array(texts)), left, right, distances
    ).all()
    assert not pairs_within_edit_distance(
        *to_code_points(pa.array(texts)), left, right, distances - 1
    ).any()


def reference_edit_distance(first: str, second: str) -> int:
    second_points = np.array([ord(character) for character in second], int)
    row = offsets = np.arange(len(second) + 1)
    for first_char in first:
        row = np.append(
            row[0] + 1,
            np.minimum(row[:-1] + (second_points != ord(first_char)), row[1:] + 1),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


@pytest.mark.parametrize("size", [1, 64, 129, 600])
def test_banded_edit_distance_matches_full_matrix(size):
    # The texts and their edited copies are synthetic.
    rng = random.Random(size)
    text = "".join(rng.choices("abc", k=size))
    texts = [
        "",
        text,
        text[size // 2 :],
        text[9:] + text[:9],
        *(apply_random_edits(rng, text, size // n) for n in (3, 9, 40)),
    ]
    code_points, bounds = to_code_points(pa.array(texts))
    sequences = np.split(code_points, bounds[1:-1])
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    distances = np.array(
        [reference_edit_distance(texts[a], texts[b]) for a, b in zip(left, right)]
    )
    for limits in (distances, (distances - 1).clip(0), distances // 2, distances + 70):
        unbatched = [
            bounded_edit_distance(sequences[a], sequences[b], limit)
            for a, b, limit in zip(left, right, limits.tolist())
        ]
        for actual in (
            unbatched,
            batch_edit_distances(code_points, bounds, left, right, limits),
        ):
            assert (
                np.minimum(actual, limits + 1) == np.minimum(distances, limits + 1)
            ).all()
        assert (
            pairs_within_edit_distance(code_points, bounds, left, right, limits)
            == (distances <= limits)
        ).all()


@pytest.mark.parametrize("across_two_blocks", [False, True])
def test_skips_alignment_for_most_pairs_in_near_duplicate_group(
    monkeypatch, across_two_blocks
):
    # The text and its edited copies are synthetic.
    rng = random.Random(7)
    text = random_text(rng, 15)
    texts = [apply_random_edits(rng, text, i % 9) for i in range(78)] + [
        random_text(rng, 15),
        "",
    ]
    left, right = (
        np.mgrid[:40, 40:80].reshape(2, -1)
        if across_two_blocks
        else np.triu_indices(80, 1)
    )
    aligned_counts = []
    original_distances = alignment._distances
    monkeypatch.setattr(
        alignment,
        "_distances",
        lambda *args: aligned_counts.append(len(args[2])) or original_distances(*args),
    )
    within_limit = pairs_within_edit_distance(
        *to_code_points(pa.array(texts)), left, right, np.full(len(left), 10)
    )
    assert within_limit.tolist() == [
        reference_edit_distance(texts[a], texts[b]) <= 10 for a, b in zip(left, right)
    ]
    assert sum(aligned_counts) < len(left) / 2


def test_runtime_for_long_text_is_not_quadratic_in_edit_count():
    # The text and its edited copy are synthetic.
    text = random_text(random.Random(8), 100_000)
    edited_text = "".join(
        f"{text[start : start + 100]}#####" for start in range(0, len(text), 100)
    )
    start_time = time.process_time()
    assert is_within_edit_distance(text, edited_text, len(edited_text) // 20)
    assert time.process_time() - start_time < 3


def test_join_texts_returns_only_requested_documents(spark):
    documents_df = make_documents_df(
        spark, [*map(str, range(500)), None, {"doc_id": None, "text": "7"}]
    )
    keys_df = (
        select_key_and_text(documents_df)
        .filter(F.col("text").isin("", "7", "499"))
        .select(DOCUMENT_KEY)
    )
    assert sorted(row.text for row in join_texts(keys_df, documents_df).collect()) == [
        "",
        "499",
        "7",
        "7",
    ]
