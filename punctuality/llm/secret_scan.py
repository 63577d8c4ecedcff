"""Detect and redact credentials.

High-recall regexes generate candidates. A random forest trained on labelled findings then filters out false positives
such as digests, identifiers, placeholders and long words. Document text is never shuffled.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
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
from punctuality.llm.forest import Forest, export_forest
from punctuality.llm.secret_examples import CODE_WORDS
from punctuality.llm.secret_features import MAX_WORD, MIN_WORD, extract_features
from punctuality.llm.spans import replace_spans
from punctuality.llm.storage import store
from punctuality.llm.words import LETTERS_AND_DIGITS, Words

REDACTED = "[SECRET]"

# Each pattern captures the candidate in group 1. If several match the same span, the first determines its kind.
CANDIDATE_PATTERNS = {
    "private_key": r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/=\s]{38,}[A-Za-z0-9+/=])",
    "url_password": r"://[^\s/:@]+:([^\s/@]{6,})@",
    "assignment": r"""(?i)(?:password|passwd|pwd|secret|token|key)["']?[ \t]*[:=][ \t]*["']?([^\s"',;\[]{8,})""",
    "token": r"([A-Za-z0-9+/_-]{20,}={0,2})",
}

_CONTEXT_CHARS = 60
_WORD_COUNT_CHUNK_BYTES = 16 << 20
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "score": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class SecretClassifier:
    """A trained random forest and the dictionary used to extract its features."""

    forest: Forest
    dictionary: frozenset[str]


def build_corpus_dictionary(documents: DataFrame, size: int = 20_000) -> frozenset[str]:
    """Return the ``size`` most frequent short ASCII words in the corpus, lowercased, plus ``CODE_WORDS``."""
    word_counts = map_batches(
        documents.select(document_text().alias("text")),
        _count_words,
        "word string, uses long",
    )
    top_words = (
        word_counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(F.desc("uses"), "word")
        .limit(size)
    )
    return frozenset(top_words.toArrow()["word"].to_pylist()).union(CODE_WORDS)


def train_secret_classifier(
    findings: DataFrame,
    dictionary: frozenset[str],
    max_findings: int = 100_000,
    trees: int = 40,
    seed: int = 0,
) -> SecretClassifier:
    """Train a classifier on ``candidate``, its ``before`` and ``after`` context, ``path`` and the ``is_secret`` label.

    Findings with no candidate or label are dropped, and at most ``max_findings`` of the rest are sampled by hash.
    The sample must contain both classes.
    """
    normalized = findings.select(
        document_text("candidate").alias("candidate"),
        F.right(document_text("before"), F.lit(_CONTEXT_CHARS)).alias("before"),
        F.left(document_text("after"), F.lit(_CONTEXT_CHARS)).alias("after"),
        document_text("path").alias("path"),
        F.col("is_secret").cast("double").alias("label"),
    )
    valid_findings = normalized.filter(
        (F.col("candidate") != "") & F.col("label").isNotNull()
    )
    sample = valid_findings.orderBy(
        F.xxhash64(F.lit(seed), *valid_findings.columns)
    ).limit(max_findings)
    features = apply_chunked_udf(
        partial(_extract_batch_features, dictionary),
        "array<double>",
        *map(F.col, valid_findings.columns[:-1]),
    )
    training_data = store(
        sample.select(array_to_vector(features).alias("features"), "label"), "findings"
    )
    if training_data.select(F.max("label") - F.min("label")).first()[0] != 1:
        raise ValueError("the findings must include true and false ones")
    model = RandomForestClassifier(numTrees=trees, maxDepth=12, seed=seed).fit(
        training_data
    )
    return SecretClassifier(export_forest(findings.sparkSession, model), dictionary)


def scan_secrets(
    documents: DataFrame,
    model: SecretClassifier,
    path: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``secrets`` (``start`` and ``end`` in code points, ``kind``, ``score``), ``n_candidates``, ``redacted_text``.

    Secrets are candidates scoring at least ``min_score``, sorted by position. Overlapping secrets are redacted as one
    span. ``path`` names the column holding the document's source path; a null path is treated as empty. Null or empty
    text has no candidates and is left unchanged. Rows are scored independently, so duplicates get identical results.
    See ``punctuality.llm.documents`` for how long texts, empty tables and other columns are handled.
    """
    findings_type = "array<struct<start: long, end: long, kind: string, score: double>>"
    schema = f"secrets {findings_type}, n_candidates long, redacted_text string"
    scanned = expand_struct(
        documents,
        apply_chunked_udf(
            partial(_scan, model, min_score),
            schema,
            document_text(),
            document_text(path),
        ),
    )
    return scanned.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _WORD_COUNT_CHUNK_BYTES):
        words, word_indices = Words.of(
            pc.ascii_lower(chunk["text"]), LETTERS_AND_DIGITS
        ).distinct()
        counts = pa.record_batch({"word": words, "uses": np.bincount(word_indices)})
        yield counts.filter(
            pc.match_substring_regex(words, f"^[a-z]{{{MIN_WORD},{MAX_WORD}}}$")
        )


def _extract_batch_features(dictionary: frozenset[str], *columns: pa.Array) -> pa.Array:
    rows = zip(*(column.to_pylist() for column in columns))
    return pa.array(
        list(np.array([extract_features(*row, dictionary) for row in rows], np.float64))
    )


def _scan(
    model: SecretClassifier, min_score: float, texts: pa.Array, paths: pa.Array
) -> pa.StructArray:
    """Return each text's secrets, candidate count and redacted text (null if nothing was redacted)."""
    kind_by_span = {}
    for kind, pattern in CANDIDATE_PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                kind_by_span.setdefault((row, *match.span(1)), kind)
    candidates = sorted(kind_by_span)
    text_by_row = {row: texts[row].as_py() for row in {row for row, _, _ in candidates}}
    features = []
    for row, start, end in candidates:
        text = text_by_row[row]
        before = text[max(start - _CONTEXT_CHARS, 0) : start]
        after = text[end : end + _CONTEXT_CHARS]
        features.append(
            extract_features(
                text[start:end], before, after, paths[row].as_py(), model.dictionary
            )
        )

    secrets = [[] for _ in range(len(texts))]
    for (row, start, end), score in zip(
        candidates, model.forest.probabilities(np.array(features, np.float64))
    ):
        if score >= min_score:
            secrets[row].append((start, end, kind_by_span[row, start, end], score))
    redacted = [
        (
            replace_spans(
                text_by_row[row],
                [(start, end, REDACTED) for start, end, _, _ in findings],
            )
            if findings
            else None
        )
        for row, findings in enumerate(secrets)
    ]
    return to_struct_array(
        secrets=pa.array(secrets, _FINDINGS_TYPE),
        n_candidates=np.bincount(
            np.array([row for row, _, _ in candidates], np.int64), minlength=len(texts)
        ),
        redacted_text=pa.array(redacted, pa.string()),
    )
