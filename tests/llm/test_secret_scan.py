"""Tests for secret scanning. All credentials are random test values and are not valid anywhere."""

import random
import string

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from punctuality.llm.forest import export_forest
from punctuality.llm.queries import read_table, secret_findings
from punctuality.llm.secret_examples import FINDING_SCHEMA, generate_synthetic_findings
from punctuality.llm.secret_features import extract_features, dictionary_coverage
from punctuality.llm.secret_scan import (
    build_corpus_dictionary,
    train_secret_classifier,
    scan_secrets,
)
from tests.llm.corpus import collect_by_doc_id, make_documents_df, random_text

ALPHANUMERIC = string.ascii_letters + string.digits


def random_string(alphabet: str, length: int, seed: int = 0) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    return make_documents_df(spark, [random_text(rng, 150) for _ in range(100)])


@pytest.fixture(scope="module")
def model(corpus):
    return train_secret_classifier(
        generate_synthetic_findings(corpus), build_corpus_dictionary(corpus)
    )


def test_redacts_secrets_without_false_positives(spark, model):
    digest = random_string("0123456789abcdef", 40)
    secrets = {
        'é token = "{}" and on': digest,
        "pushed with {} today": "ghp_" + random_string(ALPHANUMERIC, 36),
        "DB_PASSWORD={}": "r7$Kq!x2Vm",
        "mysql://root:{}@db.example.com/shop": random_string(ALPHANUMERIC, 14),
        "-----BEGIN PRIVATE KEY-----\n{}\n-----END": "\n".join(
            random_string(ALPHANUMERIC, 64, line) for line in range(5)
        ),
    }
    non_secrets = [
        f"fixed in commit {digest}",
        'api_key = "your_api_key_here"',
        "password: xxxxxxxxxxxx",
        "new AbstractConnectionFactoryBuilder()",
        "theringwhedlyshoublestanding",
    ]
    texts = [
        template.format(secret) for template, secret in secrets.items()
    ] + non_secrets
    scanned_df = scan_secrets(make_documents_df(spark, texts), model)
    assert (
        collect_by_doc_id(scanned_df, "redacted_text")
        == [template.format("[SECRET]") for template in secrets] + non_secrets
    )
    assert min(collect_by_doc_id(scanned_df, "n_candidates")) == 1
    (finding,) = collect_by_doc_id(scanned_df, "secrets")[0]
    assert (finding["start"], finding["end"], finding["kind"]) == (11, 51, "assignment")


def test_classifier_accuracy_on_unseen_findings(corpus, model):
    findings = generate_synthetic_findings(corpus, passages=500, seed=1).collect()
    features = np.array(
        [extract_features(*finding[:4], model.dictionary) for finding in findings],
        float,
    )
    assert (
        np.mean(
            (model.forest.probabilities(features) >= 0.5)
            == [row.is_secret for row in findings]
        )
        > 0.97
    )


def test_classifier_learns_to_ignore_path_from_custom_labels(spark):
    labels_by_path = {"deploy/prod.env": True, "tests/fixtures.env": False}
    rows = [
        (random_string(ALPHANUMERIC, 32, seed), "key=", None, *labeled_path)
        for seed in range(50)
        for labeled_path in labels_by_path.items()
    ]
    findings = spark.createDataFrame(
        [*rows, (None, "", "", "", True), ("x", "", "", "", None)], FINDING_SCHEMA
    )
    text = f"key={random_string(ALPHANUMERIC, 32, 99)}"
    documents = make_documents_df(
        spark, [{"text": text, "source": path} for path in labels_by_path]
    )
    scanned_df = scan_secrets(documents, train_secret_classifier(findings, frozenset()))
    assert list(map(len, collect_by_doc_id(scanned_df, "secrets"))) == [1, 0]
    with pytest.raises(ValueError, match="true and false"):
        train_secret_classifier(findings.filter("is_secret"), frozenset())


def test_sample_corpus_secret_counts_match_token_assignments(spark, sample_archive):
    expected = [
        text.lower().count('token = "')
        for text in collect_by_doc_id(read_table(spark, sample_archive), "text")
    ]
    assert (
        collect_by_doc_id(secret_findings(spark, sample_archive), "n_secrets")
        == expected
    )


def test_exported_forest_matches_spark_predictions(spark):
    points = np.random.default_rng(2).random((200, 3))
    rows = [
        (Vectors.dense(point), float(point[0] * point[1] > 0.3))
        for point in points[:150]
    ]
    spark_model = RandomForestClassifier(numTrees=5, seed=1).fit(
        spark.createDataFrame(rows, ["features", "label"])
    )
    expected = [
        spark_model.predictProbability(Vectors.dense(point))[1]
        for point in points[150:]
    ]
    assert export_forest(spark, spark_model).probabilities(
        points[150:]
    ) == pytest.approx(expected)


def test_coverage_counts_each_character_once():
    assert (
        dictionary_coverage("PassWordy-42", frozenset({"pass", "sword", "word", "42"}))
        == 8 / 12
    )
