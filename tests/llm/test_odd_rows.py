"""Edge-case tests for all operators: nulls, long texts, duplicate rows, empty tables and column name collisions."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.decontamination import find_leaks
from punctuality.llm.edit_fingerprints import link_edited_copies
from punctuality.llm.jaccard_join import jaccard_join
from punctuality.llm.katz import score_texts, train_katz
from punctuality.llm.language_id import identify_languages, fit_language_profiles
from punctuality.llm.licenses import scan_licenses
from punctuality.llm.personal_data import find_personal_data, fit_personal_data_model
from punctuality.llm.piece_sampling import load_vocabulary, sample_pieces
from punctuality.llm.secret_examples import generate_synthetic_findings
from punctuality.llm.secret_scan import (
    build_corpus_dictionary,
    train_secret_classifier,
    scan_secrets,
)
from punctuality.llm.substring_dedup import remove_repeats
from tests.llm.corpus import make_documents_df, random_text
from tests.support.results import sort_rows

BENCHMARK_ITEM = random_text(random.Random(0), 30)

# Column names that the operators use internally, plus two that need quoting.
PASSTHROUGH_COLUMNS = "id tag row start end shard block node words digest size sketch label features a.b `".split()


def create_edge_case_documents(spark) -> DataFrame:
    """Create synthetic edge-case documents. The text of doc_id 9 contains invalid UTF-8."""
    duplicate_row = {"doc_id": 1, "text": f"{BENCHMARK_ITEM} All rights reserved"}
    rows = [
        dict.fromkeys(["doc_id", "text", "lang", "source"]),
        duplicate_row,
        duplicate_row,
        {"doc_id": 1, "text": "same id, other text", "lang": None},
        {"doc_id": None, "text": "no id", "source": None},
        {"doc_id": -(1 << 63), "text": ""},
        {"doc_id": (1 << 63) - 1, "text": " \n\t"},
        random_text(random.Random(1), 30_000),
        "a" * 20_000 + " b@c.d " + "1" * 20_000 + " 1.2.3.4",
        "broken ",
        "\x00 𝄞 \U0010ffff İ",
    ]
    invalid_utf8 = F.when(
        F.col("doc_id") == 9, F.concat("text", F.unhex(F.lit("FFC3")).cast("string"))
    )
    documents = make_documents_df(spark, rows, partitions=8).withColumn(
        "text", F.coalesce(invalid_utf8, "text")
    )
    return documents.withColumns(
        {name: F.lit(f"my {name}") for name in PASSTHROUGH_COLUMNS}
    )


def leaks(documents: DataFrame) -> DataFrame:
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, None),
    ]
    return find_leaks(
        documents,
        documents.sparkSession.createDataFrame(items, "item_id long, text string"),
    )


def secrets(documents: DataFrame) -> DataFrame:
    model = train_secret_classifier(
        generate_synthetic_findings(documents, passages=50),
        build_corpus_dictionary(documents),
        trees=3,
    )
    return scan_secrets(documents, model)


# Each operator and its expected output for an all-null row.
OPERATORS = {
    "repeats": (
        remove_repeats,
        {"removed": [], "n_words": 0, "n_removed": 0, "kept_text": ""},
    ),
    "fingerprints": (link_edited_copies, {"class_id": -(1 << 63), "n_links": 1}),
    "languages": (
        lambda documents: identify_languages(
            documents, fit_language_profiles(documents)
        ),
        {"lang_pred": "und", "score": 0.0, "lang_spans": []},
    ),
    "pieces": (
        lambda documents: sample_pieces(documents, load_vocabulary()),
        {"piece_ids": None},
    ),
    "licenses": (scan_licenses, {"licenses": []}),
    "leaks": (leaks, {"leaks": []}),
    "secrets": (secrets, {"secrets": [], "n_candidates": 0, "redacted_text": None}),
    "personal_data": (
        lambda documents: find_personal_data(
            documents, fit_personal_data_model(documents)
        ),
        {"personal_data": [], "redacted_text": None},
    ),
    "jaccard": (jaccard_join, {"class_id": -(1 << 63), "n_links": 2}),
    "katz": (
        lambda documents: score_texts(documents, train_katz(documents)),
        {"n_tokens": 1, "n_known": 1},
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows(spark, name):
    operator, expected_for_nulls = OPERATORS[name]
    documents = create_edge_case_documents(spark).withColumns(
        {column: F.lit("stale") for column in expected_for_nulls}
    )
    result = operator(documents)
    assert len(set(result.columns)) == len(result.columns)
    rows = [row.asDict() for row in result.collect()]

    assert sort_rows((row["doc_id"], row["text"]) for row in rows) == sort_rows(
        row[:2] for row in documents.collect()
    )
    assert all(
        row[column] == f"my {column}" for row in rows for column in PASSTHROUGH_COLUMNS
    )
    assert [
        {key: row[key] for key in expected_for_nulls}
        for row in rows
        if row["text"] is None
    ] == [expected_for_nulls]
    first, second = (
        row for row in rows if (row["text"] or "").startswith(BENCHMARK_ITEM)
    )
    assert first == second


@pytest.mark.parametrize("texts", [[], [None]], ids=["no_rows", "no_words"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_for_empty_or_null_corpus(spark, name, texts):
    assert len(
        OPERATORS[name][0](make_documents_df(spark, texts, partitions=1)).collect()
    ) == len(texts)
