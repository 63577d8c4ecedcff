"""Tests for language identification: held-out accuracy, scripts, language switches and Viterbi decoding."""

import itertools
import random
import zlib

import numpy as np
import pytest

from punctuality.llm import language_id
from punctuality.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    fit_language_profiles,
)
from punctuality.llm.queries import predicted_languages, read_table
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    write_corpus,
)
from tests.support.results import collect_records


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [
        {"text": random_text(rng, 200, lang), "lang": lang}
        for lang in SYLLABLES
        for _ in range(10)
    ]
    return fit_language_profiles(
        make_documents_df(
            spark, [*rows, {"text": "123", "lang": "xx"}, {"text": "a", "lang": None}]
        )
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_archive):
    rows = collect_records(
        predicted_languages(spark, sample_archive).join(
            read_table(spark, sample_archive), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.99
    )


def test_excludes_held_out_documents_from_training(spark, tmp_path):
    rng = random.Random(2)
    langs = [
        "de" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "en"
        for doc_id in range(20)
    ]
    corpus_dir = write_corpus(
        tmp_path, [{"text": random_text(rng, 30, lang), "lang": lang} for lang in langs]
    )
    assert set(
        collect_by_doc_id(predicted_languages(spark, corpus_dir), "lang_pred")
    ) == {"en"}


def test_splits_mixed_text_at_language_boundaries(spark, profiles):
    parts = {
        "de": "schüber einung geßtz pflich verkeit " * 4,
        "ru": "стно ",
        "fr": "eaument çelle queaux éier rétre",
    }
    text = "".join(parts.values())
    (result,) = collect_records(
        identify_languages(make_documents_df(spark, [text]), profiles)
    )
    spans = {
        span["lang"]: text[span["start"] : span["end"]] for span in result["lang_spans"]
    }
    assert spans == {lang: part.strip() for lang, part in parts.items()}
    assert (result["lang_pred"], round(result["score"], 2)) == ("de", 0.8)


def test_switch_penalty_prevents_split_on_single_foreign_word(spark, profiles):
    documents = make_documents_df(spark, ["thering whedly oi shouble standing"])
    assert (
        len(collect_by_doc_id(identify_languages(documents, profiles), "lang_spans")[0])
        == 1
    )
    assert (
        len(
            collect_by_doc_id(
                identify_languages(documents, profiles, switch_penalty=0.1),
                "lang_spans",
            )[0]
        )
        == 3
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, profiles):
    documents = make_documents_df(
        spark, [None, "", "12 + 3 — ½ …", "ελληνικά κείμενα", "thering whedly"]
    )
    assert profiles.languages == ["de", "en", "fr", "ru"]
    assert collect_by_doc_id(identify_languages(documents, profiles), "lang_pred") == [
        "und",
        "und",
        "und",
        "de",
        "en",
    ]
    assert collect_by_doc_id(
        identify_languages(documents, profiles), "score"
    ) == pytest.approx([0, 0, 0, 0, 1])
    assert collect_by_doc_id(
        filter_by_language_score(documents, profiles), "doc_id"
    ) == [4]


def test_viterbi_path_score_matches_brute_force():
    rng = np.random.default_rng(3)
    bounds = np.cumsum([0, *rng.integers(0, 7, 40)])
    scores = rng.normal(0, 2, (3, bounds[-1])).astype(np.float32)
    span_starts, labels = language_id._decode_viterbi_spans(
        scores, np.arange(bounds[-1]), bounds, penalty=1.5
    )
    decoded_path = np.repeat(labels, np.diff(span_starts, append=bounds[-1]))

    def score_path(path: tuple[int, ...], start: int) -> float:
        switches = sum(a != b for a, b in itertools.pairwise(path))
        return (
            sum(scores[label, position] for position, label in enumerate(path, start))
            - 1.5 * switches
        )

    for start, end in itertools.pairwise(bounds):
        best_score = max(
            score_path(path, start)
            for path in itertools.product(range(3), repeat=end - start)
        )
        assert score_path(tuple(decoded_path[start:end]), start) == pytest.approx(
            best_score, abs=1e-4
        )
