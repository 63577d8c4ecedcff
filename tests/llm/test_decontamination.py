"""Test benchmark leak detection on injected copies and paraphrases, and the latent space against an exact SVD."""

import random

import numpy as np
import pyarrow as pa
import pytest

from punctuality.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from punctuality.llm.latent_space import TILE_WORDS, fit_latent_space
from punctuality.llm.queries import benchmark_leaks, read_table
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    random_text,
    replace_random_words,
)


def make_benchmark_df(spark, texts: list[str | None]):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def collect_leaked_item_ids(df) -> list[list]:
    return [
        [leak["item_id"] for leak in leaks] for leaks in collect_by_doc_id(df, "leaks")
    ]


@pytest.mark.parametrize(
    "block_words", [250_000, 800], ids=["one_block", "three_blocks"]
)
def test_flags_copies_and_paraphrases_but_not_clean_texts(spark, block_words):
    rng = random.Random(1)
    items = [random_text(rng, rng.randint(15, 60)) for _ in range(40)]
    paraphrases = [
        replace_random_words(rng, item, len(item.split()) // 5) for item in items
    ]
    shuffled = [" ".join(rng.sample(item.split(), len(item.split()))) for item in items]
    injected = [*(item.upper() for item in items), *paraphrases, *shuffled, *[""] * 100]
    texts = [
        f"{random_text(rng, rng.randint(0, 300))} {item}. {random_text(rng, 40)}"
        for item in injected
    ]
    documents_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    leaked_ids = collect_leaked_item_ids(
        find_leaks(documents_df, benchmark_df, block_words=block_words)
    )
    assert leaked_ids[:40] == [[item_id] for item_id in range(40)]
    assert sum(ids == [item_id] for item_id, ids in enumerate(leaked_ids[40:80])) >= 38
    assert not any(leaked_ids[80:])


def test_finds_all_short_and_paraphrased_items_in_large_benchmark(spark):
    # The items and their paraphrases are synthetic.
    rng = random.Random(4)
    sizes = [rng.choice([6, 8, 12, 16, 40]) for _ in range(3000)]
    items = [random_text(rng, size) for size in sizes]
    injected = [
        replace_random_words(rng, item, size // 4 if size > 8 else 0)
        for item, size in zip(items[:400], sizes)
    ]
    texts = [
        f"{random_text(rng, rng.randint(0, 100))} {item} {random_text(rng, 60)}"
        for item in injected
    ]
    leaked_ids = collect_leaked_item_ids(
        find_leaks(make_documents_df(spark, texts), make_benchmark_df(spark, items))
    )
    assert leaked_ids == [[item_id] for item_id in range(400)]


def test_leaks_match_exhaustive_search(spark):
    rng = random.Random(5)
    items, texts = (
        [
            " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, max_words)))
            for _ in range(40)
        ]
        for max_words in (40, 300)
    )
    rows = [
        (item_id, item, rng.choice([None, "a", "b c", "d e f"]))
        for item_id, item in enumerate(items)
    ]
    benchmark_df = spark.createDataFrame(
        rows, "item_id long, text string, answer string"
    )
    documents_df = make_documents_df(spark, [None, *texts, ""])
    count_based, exhaustive = (
        [
            [{**leak, "cosine": round(leak["cosine"], 2)} for leak in leaks]
            for leaks in collect_by_doc_id(df, "leaks")
        ]
        for df in (
            find_leaks(documents_df, benchmark_df, LeakRule(cosine=cosine))
            for cosine in (2, -2)
        )
    )
    assert any(exhaustive)
    assert count_based == exhaustive


def test_flags_every_sample_document_containing_a_benchmark_item(spark, sample_archive):
    texts = collect_by_doc_id(read_table(spark, sample_archive), "text")
    items = read_table(spark, sample_archive, "benchmark").collect()
    expected = [
        sorted(item.item_id for item in items if item.text in text) for text in texts
    ]
    assert any(expected)
    assert collect_leaked_item_ids(benchmark_leaks(spark, sample_archive)) == expected


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    rng = random.Random(2)
    question = [f"clue{i}" for i in range(30)]
    items = [
        ("q", " ".join(question), "Forty-Two"),
        *((f"other{n}", random_text(rng, 30), None) for n in range(20)),
    ]
    paraphrase = " ".join(
        word if position % 5 < 3 else "else" for position, word in enumerate(question)
    )
    texts = [
        f"{paraphrase}? It is forty two.",
        f"{paraphrase}? Nobody knows.",
        "forty two",
    ]
    documents_df = make_documents_df(
        spark, [*texts, *(random_text(rng, 100) for _ in range(50))]
    )
    benchmark_df = spark.createDataFrame(
        items, "item_id string, text string, answer string"
    )
    (leak,), *other_leaks = collect_by_doc_id(
        find_leaks(documents_df, benchmark_df), "leaks"
    )
    assert (leak["item_id"], leak["overlap"], leak["answered"]) == ("q", 0.6, True)
    assert not any(other_leaks)


@pytest.mark.parametrize("items", [[], [None, "", "?!"]], ids=["no_items", "no_words"])
def test_benchmark_without_words_drops_no_documents(spark, items):
    assert (
        drop_contaminated(
            make_documents_df(spark, ["?!", None, "text"]),
            make_benchmark_df(spark, items),
        ).count()
        == 3
    )


def test_sketch_matches_exact_svd_for_low_rank_matrix(spark):
    rng = np.random.default_rng(3)
    tiles = [
        rng.choice(24, TILE_WORDS, replace=False).astype(np.uint32) for _ in range(200)
    ]
    corpus_df, queries_df = (
        spark.createDataFrame(
            pa.table({"words": [tile.tobytes() for tile in subset]})
        ).repartition(3)
        for subset in (tiles[:100], tiles[100:])
    )
    latent_space = fit_latent_space(corpus_df, queries_df, rank=20)

    term_presence = np.array([np.isin(np.arange(24), tile) for tile in tiles])
    tfidf = term_presence * np.log(202 / (term_presence.sum(axis=0) + 1))
    _, singular_values, right_vectors = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    )
    assert latent_space.singular_values == pytest.approx(singular_values[:20], rel=1e-3)
    assert np.abs(
        np.diag(right_vectors[:5] @ latent_space.basis[:24, :5])
    ) == pytest.approx(1, abs=1e-3)
