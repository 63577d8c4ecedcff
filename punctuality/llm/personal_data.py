"""Detect personal data (PII) using weak supervision, without hand-labelled spans.

Labelers vote on every candidate span in the corpus. Spark counts the distinct vote patterns (a few hundred at most),
and expectation-maximisation uses these counts to estimate each labeler's accuracy and each pattern's posterior
probability. The posteriors serve as soft labels for a logistic regression trained on all candidates. Its features also
include word shapes and context words, so it can classify candidates on which the labelers abstain or disagree.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.arrays import to_struct_array
from punctuality.llm.documents import (
    iter_chunks,
    apply_chunked_udf,
    map_batches,
    document_text,
    expand_struct,
)
from punctuality.llm.label_model import LabelModel, fit_label_model
from punctuality.llm.personal_labelers import (
    KINDS,
    LABELERS,
    Candidate,
    find_candidates,
    is_certain,
)
from punctuality.llm.spans import replace_spans
from punctuality.llm.storage import store

# One feature per (kind, labeler, YES/NO vote) combination; all other features are hashed into the indices after these.
_NUM_VOTE_FEATURES = len(KINDS) * len(LABELERS) * 2
_NUM_HASHED_FEATURES = 1 << 11
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "score": pa.float64(),
    "certain": pa.bool_(),
}


@dataclass(frozen=True)
class PersonalDataModel:
    """The fitted label model and the weights of the span classifier."""

    labelers: LabelModel
    weights: np.ndarray


def fit_personal_data_model(documents: DataFrame) -> PersonalDataModel:
    """Fit the label model and the span classifier on all candidates in the corpus.

    Vote features that never occur in the corpus fall back to the label model's weights, so a model fitted on an empty
    or very clean corpus still follows the labelers.
    """
    schema = "kind long, votes array<long>, features array<long>, candidates long"
    features_df = map_batches(
        documents.select(document_text().alias("text")),
        _aggregate_candidate_features,
        schema,
    )
    counts_df = features_df.groupBy("kind", "votes", "features").agg(
        F.sum("candidates").alias("candidates")
    )
    examples_df = store(counts_df, "candidates")

    vote_patterns = sorted(
        examples_df.groupBy("kind", "votes").agg(F.sum("candidates")).collect()
    )
    kinds, votes, counts = (
        np.array([row[i] for row in vote_patterns], np.int64) for i in range(3)
    )
    votes = votes.reshape(-1, len(LABELERS))
    label_model = fit_label_model(kinds, votes, counts, len(KINDS))

    log_odds = np.log(label_model.accuracies / (1 - label_model.accuracies))
    weights = np.pad(
        np.stack([-log_odds, log_odds], axis=-1).ravel(), (0, _NUM_HASHED_FEATURES)
    )
    if vote_patterns:
        soft_labels = pa.table(
            {
                "kind": kinds,
                "votes": votes.tolist(),
                "truth": label_model.posteriors(kinds, votes),
            }
        )
        labelled_df = examples_df.join(
            F.broadcast(documents.sparkSession.createDataFrame(soft_labels)),
            ["kind", "votes"],
        )
        coefficients = _fit_classifier(labelled_df, int(counts.sum()))
        weights = np.where(coefficients != 0, coefficients, weights)
    return PersonalDataModel(label_model, weights)


def find_personal_data(
    documents: DataFrame, model: PersonalDataModel, min_score: float = 0.6
) -> DataFrame:
    """Add ``personal_data`` (``kind``, ``start``, ``end``, ``score``, ``certain``) and ``redacted_text`` columns.

    Spans use end-exclusive code point offsets and are sorted by kind (in ``KINDS`` order), then by start. Valid email
    addresses, IPv4 addresses, card numbers and international phone numbers are marked ``certain`` and kept regardless
    of score; all other spans must score at least ``min_score``. Redaction replaces each span with its kind in brackets,
    using a single placeholder for overlapping spans.

    Null or empty text has no spans and is left unchanged. Rows are scored on their text alone, so duplicates get the
    same result. See ``punctuality.llm.documents`` for the handling of long texts, empty tables and other columns.
    """
    spans_type = "array<struct<kind: string, start: long, end: long, score: double, certain: boolean>>"
    schema = f"personal_data {spans_type}, redacted_text string"
    result_col = apply_chunked_udf(
        partial(_detect_and_redact, model.weights, min_score), schema, document_text()
    )
    return expand_struct(documents, result_col).withColumn(
        "redacted_text", F.coalesce("redacted_text", "text")
    )


def _fit_classifier(labelled_df: DataFrame, num_candidates: int) -> np.ndarray:
    """Fit a logistic regression on soft labels, using each candidate once per class, weighted by class probability."""
    class_probs = F.posexplode(F.array(1 - F.col("truth"), "truth")).alias(
        "label", "share"
    )
    examples_df = labelled_df.select(
        F.col("features").cast("array<string>").alias("names"),
        "candidates",
        class_probs,
    )
    feature_names = [
        str(feature) for feature in range(_NUM_VOTE_FEATURES + _NUM_HASHED_FEATURES)
    ]
    train_df = CountVectorizerModel.from_vocabulary(
        feature_names, "names", "features"
    ).transform(examples_df)
    classifier = LogisticRegression(
        weightCol="weight",
        regParam=1 / num_candidates,
        standardization=False,
        fitIntercept=False,
        maxIter=40,
    )
    return classifier.fit(
        train_df.withColumn("weight", F.col("candidates") * F.col("share"))
    ).coefficients.toArray()


def _extract_features(
    candidate: Candidate,
) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """Return a candidate's kind ID, labeler votes and feature indices."""
    kind_id = KINDS.index(candidate.kind)
    votes = tuple(labeler(candidate) for labeler in LABELERS)
    vote_features = [
        (kind_id * len(LABELERS) + i) * 2 + (vote > 0)
        for i, vote in enumerate(votes)
        if vote
    ]
    shape = re.sub("[0-9]", "9", re.sub("[A-Za-z]+", "a", candidate.text))
    terms = [
        f"={shape}",
        *(f"<{word}" for word in candidate.before),
        *(f">{word}" for word in candidate.after),
    ]
    hashed_features = [
        _NUM_VOTE_FEATURES
        + zlib.crc32(f"{kind_id}{term}".encode()) % _NUM_HASHED_FEATURES
        for term in terms
    ]
    return kind_id, votes, tuple(sorted({*vote_features, *hashed_features}))


def _aggregate_candidate_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each chunk's candidates by (kind, votes, features), skipping those on which all labelers abstain."""
    for chunk in iter_chunks(batches):
        examples = (
            _extract_features(candidate)
            for _, candidates in find_candidates(chunk["text"])
            for candidate in candidates
        )
        if counts := Counter(example for example in examples if any(example[1])):
            columns = [*map(list, zip(*counts)), list(counts.values())]
            yield pa.record_batch(columns, ["kind", "votes", "features", "candidates"])


def _detect_and_redact(
    weights: np.ndarray, min_score: float, texts: pa.Array
) -> pa.StructArray:
    spans = [[] for _ in range(len(texts))]
    redacted_texts = [None] * len(texts)
    for row_idx, candidates in find_candidates(texts):
        for candidate in sorted(
            candidates, key=lambda c: (KINDS.index(c.kind), c.start, c.end)
        ):
            score = 1 / (
                1 + np.exp(-weights.take(_extract_features(candidate)[2]).sum())
            )
            certain = is_certain(candidate)
            if certain or score >= min_score:
                spans[row_idx].append(
                    (candidate.kind, candidate.start, candidate.end, score, certain)
                )
        if spans[row_idx]:
            replacements = [
                (start, end, f"[{kind.upper()}]")
                for kind, start, end, _, _ in spans[row_idx]
            ]
            redacted_texts[row_idx] = replace_spans(
                texts[row_idx].as_py(), replacements
            )
    spans_array = pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))
    return to_struct_array(
        personal_data=spans_array, redacted_text=pa.array(redacted_texts, pa.string())
    )
