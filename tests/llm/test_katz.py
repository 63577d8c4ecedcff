"""Test the distributed Katz model against an in-memory reference whose distributions are checked to sum to one."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from punctuality.llm import katz, ngram_tables
from punctuality.llm.katz import good_turing_discounts, score_texts, train_katz
from punctuality.llm.parcels import pack_varints
from punctuality.llm.queries import language_model_scores, read_table
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    random_text,
    write_corpus,
)
from tests.support.results import collect_records

END_TOKEN = ""


def tokens(text: str | None) -> list[str]:
    return [
        *(word.decode() for word in (text or "").encode().lower().split()),
        END_TOKEN,
    ]


def extract_ngrams(text: str | None, order: int) -> list[tuple[str, ...]]:
    """Return the n-gram ending at each token, with up to ``order - 1`` tokens of context."""
    sequence = [END_TOKEN, *tokens(text)]
    return [
        tuple(sequence[max(end - order, 0) : end])
        for end in range(2, len(sequence) + 1)
    ]


def build_reference_model(texts: list[str | None], order: int, keep_singletons: bool):
    counts = Counter(
        ngram[i:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for i in range(len(ngram))
    )
    unigram_counts = {
        ngram[0]: count for ngram, count in counts.items() if len(ngram) == 1
    }
    successors = {}
    for length in range(2, order + 1):
        ngram_counts = {
            ngram: count for ngram, count in counts.items() if len(ngram) == length
        }
        discounts = good_turing_discounts(Counter(ngram_counts.values()))
        for ngram, count in ngram_counts.items():
            if count > 1 or length < 3 or keep_singletons:
                successors.setdefault(ngram[:-1], {})[ngram[-1]] = (
                    count * discounts[min(count, len(discounts) - 1)]
                )

    @cache
    def get_total_and_backoff(context: tuple[str, ...]) -> tuple[int, float]:
        discounted_total = sum(successors[context].values())
        total = counts[context] + (discounted_total >= counts[context])
        return total, (1 - discounted_total / total) / (
            1 - sum(probability((*context[1:], word)) for word in successors[context])
        )

    @cache
    def probability(ngram: tuple[str, ...]) -> float:
        context, word = ngram[:-1], ngram[-1]
        if not context:
            return (unigram_counts.get(word, 0) + 1) / (
                sum(unigram_counts.values()) + len(unigram_counts) + 1
            )
        if context not in successors:
            return probability(ngram[1:])
        total, backoff = get_total_and_backoff(context)
        return (
            successors[context][word] / total
            if word in successors[context]
            else backoff * probability(ngram[1:])
        )

    return probability, [*unigram_counts, "an unknown word"]


@pytest.mark.parametrize(
    ("order", "keep_singletons"), [(1, False), (3, False), (4, True)]
)
def test_scores_match_normalized_reference_model(
    spark, monkeypatch, order, keep_singletons
):
    monkeypatch.setattr(katz, "_NUMBERED_WORDS", 50)
    rng = random.Random(order)
    train_texts = [
        *(random_text(rng, rng.randint(0, 90)) for _ in range(150)),
        *["Fixed PHRASE here"] * 9,
        None,
        "É é",
    ]
    train_texts += train_texts[:10]
    probability, vocabulary = build_reference_model(train_texts, order, keep_singletons)
    texts = [
        *train_texts[::9],
        *(random_text(rng, 40) for _ in range(20)),
        "fixed phrase elsewhere",
        "never seen",
        "",
    ]
    for ngram in [
        *extract_ngrams(texts[-3], order),
        *extract_ngrams(texts[-4], order)[:10],
        *extract_ngrams(texts[0], order)[:10],
    ]:
        assert sum(
            probability((*ngram[:-1], word)) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)

    model = train_katz(make_documents_df(spark, train_texts), order, keep_singletons)
    expected = [
        sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text, order))
        for text in texts
    ]
    assert collect_by_doc_id(
        score_texts(make_documents_df(spark, texts), model), "score"
    ) == pytest.approx(expected, rel=1e-6)


def test_discounts_match_good_turing_estimate_and_reserve_singleton_mass():
    count_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40, 50: 3}
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.24) / 0.76)
    assert discounts[6:].tolist() == [1]
    assert sum(
        count * count_of_counts[count] * (1 - discounts[count]) for count in range(1, 6)
    ) == pytest.approx(1000)
    assert (
        set(good_turing_discounts({}))
        == set(good_turing_discounts({1: 1, 6: 9}))
        == {1}
    )


def test_sample_unigram_baseline_is_correct_and_model_beats_it_on_held_out_texts(
    spark, sample_archive
):
    texts = collect_by_doc_id(read_table(spark, sample_archive), "text")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for token in tokens(text)
    )
    total = counts.total()
    rows = collect_records(language_model_scores(spark, sample_archive))
    assert len(rows) == len(texts)
    for row in rows:
        doc_tokens = tokens(texts[row["doc_id"]])
        expected_stats = (
            held_out[row["doc_id"]],
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        assert (
            row["held_out"],
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
        ) == expected_stats
        expected_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert row["base_score"] == pytest.approx(expected_score, rel=1e-12)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_scoring_query_keeps_singleton_trigrams(spark, tmp_path):
    rng = random.Random(5)
    texts = [random_text(rng, 40) for _ in range(60)]
    scores_df = language_model_scores(spark, write_corpus(tmp_path, texts))
    train_texts = [
        text
        for text, is_held_out in zip(texts, collect_by_doc_id(scores_df, "held_out"))
        if not is_held_out
    ]
    probability, _ = build_reference_model(train_texts, 3, keep_singletons=True)
    expected = [
        sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text, 3))
        for text in texts
    ]
    assert collect_by_doc_id(scores_df, "score") == pytest.approx(expected, rel=1e-6)


def test_scoring_does_not_reshuffle_ngrams_of_already_counted_texts(
    spark, tmp_path, monkeypatch
):
    input_files = []
    original_store = ngram_tables.store
    monkeypatch.setattr(
        ngram_tables,
        "store",
        lambda df, name: input_files.extend(df.inputFiles())
        or original_store(df, name),
    )
    scores_df = language_model_scores(
        spark, write_corpus(tmp_path, ["a b c", "a b d", None])
    )
    assert collect_by_doc_id(scores_df, "n_tokens") == [4, 4, 1]
    assert input_files
    assert not [file for file in input_files if "/tokens-" in file]


def test_masses_of_single_ngram_context_are_encoded_compactly():
    ngrams = np.column_stack([*np.divmod(np.arange(1000), 100), np.full(1000, 7)])
    ones = np.ones(1000, np.int64)
    estimates = katz.KatzEstimates(
        1000, 100, dict.fromkeys((2, 3), np.array([1, 0.3, 1]))
    )
    shard = pa.table({"counts": pack_varints(ones, np.array([0, 1000]))})
    suffixes = ngram_tables.NgramEntries(ones, ones[:0], ones[:0], np.arange(1000))
    assert katz._partition_context_masses(
        estimates, 4, shard, ngrams, suffixes
    ).nbytes < 5 * len(ngrams)
