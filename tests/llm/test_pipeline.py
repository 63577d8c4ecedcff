"""Per-stage and end-to-end tests for the corpus pipeline. The secret token is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from punctuality.llm.piece_sampling import decode_pieces, load_vocabulary
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    replace_random_words,
    write_corpus,
)
from tests.llm.test_odd_rows import BENCHMARK_ITEM, create_edge_case_documents
from tests.support.results import collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = [
        {"text": random_text(rng, 150, lang), "lang": lang}
        for lang in ("en", "de", "fr")
        for _ in range(10)
    ]
    token = "".join(rng.choices("0123456789abcdef", k=40))
    prefix = random_text(rng, 40)
    rejected_docs = [
        None,
        "1234 5678",
        clean_docs[0],
        replace_random_words(rng, clean_docs[1]["text"], 1),
        f"{random_text(rng, 80)} {BENCHMARK_ITEM}",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        [*clean_docs, f'{prefix} token = "{token}"', *rejected_docs],
        [BENCHMARK_ITEM],
    )

    decoded = decode_pieces(F.col("piece_ids"), load_vocabulary())
    expected = [*(row["text"] for row in clean_docs), f'{prefix} token = "[SECRET]"']
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", decoded)
    ) == list(enumerate(expected))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", 8),
        ("near_duplicates", 8),
        ("decontamination", 9),
        ("secret_scan", 11),
        ("sentencepiece", 11),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, kept):
    corpus_dir = write_corpus(tmp_path, [], [BENCHMARK_ITEM, None])
    documents = create_edge_case_documents(spark)
    documents = documents.withColumns(
        {column: F.lit("mine") for column in ("score", "class_id", "leaks", "secrets")}
    )
    result = STAGES[name](spark, documents, corpus_dir)
    rows = result.collect()
    assert len(rows) == kept
    if name != "sentencepiece":
        assert result.dtypes == documents.dtypes
        assert set(rows) <= set(documents.collect())
    assert STAGES[name](spark, make_documents_df(spark, []), corpus_dir).collect() == []
