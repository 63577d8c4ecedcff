"""Test the shingle-based Jaccard join against a brute-force pairwise comparison."""

import itertools
import math
import random

import pytest

from punctuality.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    min_required_matches,
)
from punctuality.llm.linking import BLOCK_BYTES
from punctuality.llm.queries import near_duplicate_classes, read_table
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    random_text,
    replace_random_words,
)
from tests.support.results import collect_sorted_rows


def brute_force_jaccard_join(texts: list[str]) -> list[tuple[int, int, int]]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if not shingles[a].isdisjoint(shingles[b]) and 5 * len(
            shingles[a] & shingles[b]
        ) >= 4 * len(shingles[a] | shingles[b]):
            link_counts[a] += 1
            link_counts[b] += 1
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, link_counts))


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 40_000], ids=["one_block", "many_blocks"]
)
def test_links_and_classes_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    chain = [random_text(rng, 100)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 1))
    variants = [
        replace_random_words(rng, base_text, rng.randint(0, 3)) for _ in range(90)
    ]
    texts = [
        *variants,
        *chain,
        base_text.upper(),
        "",
        " ",
        "two words",
        "two  words",
        *(random_text(rng, 50) for _ in range(40)),
    ]
    rng.shuffle(texts)
    joined_df = jaccard_join(make_documents_df(spark, texts), block_bytes=block_bytes)
    assert collect_sorted_rows(
        joined_df, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_join(texts)


def test_sample_corpus_links_match_brute_force(spark, sample_archive):
    texts = collect_by_doc_id(read_table(spark, sample_archive), "text")
    assert collect_sorted_rows(
        near_duplicate_classes(spark, sample_archive)
    ) == brute_force_jaccard_join(texts)


def test_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    assert collect_by_doc_id(
        jaccard_join(make_documents_df(spark, texts)), "class_id"
    ) == [0, 0, 2, 3]


@pytest.mark.parametrize("compared", [32, 160])
def test_prunes_pair_iff_posterior_is_below_tolerance(compared):
    def posterior(matches: int) -> float:
        grid = [0.8 + 0.2 * (step + 0.5) / 10_000 for step in range(10_000)]
        integral = (
            sum(
                jaccard**matches * (1 - jaccard) ** (compared - matches)
                for jaccard in grid
            )
            * 0.2
            / 10_000
        )
        return integral * (compared + 1) * math.comb(compared, matches)

    min_matches = min_required_matches(compared, threshold=0.8, tolerance=1e-6)
    assert posterior(min_matches - 1) < 1e-6 <= posterior(min_matches)


def test_keeps_one_row_per_class_with_duplicate_rows_and_null_ids(spark):
    duplicate_row = {"doc_id": 7, "text": "said twice"}
    null_id_row = {"doc_id": None, "text": "no id"}
    rows = [
        duplicate_row,
        duplicate_row,
        null_id_row,
        null_id_row,
        {"doc_id": 7, "text": "other"},
        {"doc_id": None, "text": "other"},
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "no id"),
        (7, "other"),
        (7, "said twice"),
    ]
