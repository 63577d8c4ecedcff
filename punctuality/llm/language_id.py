"""Label the spans of mixed-language text and identify each document's primary language.

Each word is scored by a naive Bayes model of its character n-grams, only for the languages that use its script.
Viterbi decoding penalises each language switch, so an isolated ambiguous word gets the label of its neighbours.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    interleave_segments,
    get_segment_ids,
)
from punctuality.llm.documents import (
    iter_chunks,
    apply_chunked_udf,
    map_batches,
    document_text,
    expand_struct,
)
from punctuality.llm.words import LETTERS, Words, to_code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode ranges by script. A mixed-script word is assigned to whichever of its scripts is listed last.
# Letters outside all ranges are treated as one additional script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_NO_LETTER, _OTHER_SCRIPT = 0, 1
# A language is considered to use a script if at least this fraction of its words are written in it.
_MIN_SCRIPT_FRACTION = 0.02
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_UNSEEN_PROBABILITY_MASS = 0.01
_IMPOSSIBLE_LOG_PROB = -1e4
# Trellis size is proportional to the chunk size in bytes times the number of languages.
_TRELLIS_BUDGET = 32 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log-probabilities of hashed n-grams, and a mask of the scripts each language uses."""

    languages: list[str]
    log_probabilities: np.ndarray
    writes: np.ndarray


def fit_language_profiles(labelled_df: DataFrame) -> LanguageProfiles:
    """Fit profiles from the n-gram and script counts of every ``text`` with a ``lang`` and at least one letter.

    Data collected to the driver is bounded: a fixed number of counts for each of at most ``MAX_LANGUAGES`` languages.
    """
    examples = labelled_df.select(
        F.col("lang").cast("string"), document_text().alias("text")
    ).dropna()
    if examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    partial_counts = map_batches(
        examples, _count_features, "lang string, feature long, count double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), _NUM_FEATURES + _NUM_SCRIPTS))
    counts[language_indices, totals["feature"].to_numpy()] = totals["count"].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts, [_NUM_FEATURES], axis=1)
    )
    smoothed = (
        1 - _UNSEEN_PROBABILITY_MASS
    ) * ngram_freqs + _UNSEEN_PROBABILITY_MASS / _NUM_FEATURES
    return LanguageProfiles(
        languages,
        np.log(smoothed).astype(np.float32),
        script_freqs >= _MIN_SCRIPT_FRACTION,
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_spans`` (``start``, ``end`` in code points, and ``lang``), ``lang_pred`` and its ``score``.

    ``lang_pred`` is the language whose spans contain the most letters, with ties broken alphabetically. ``score`` is
    its fraction of all letters, with each span weighted by the probability of its label. Letters in a script that no
    language uses are not attributed to any language. ``switch_penalty`` is in nats.

    The result is ``und`` with score 0 and no spans if the text is null or has no letters, or if ``profiles`` has no
    languages. Each row is classified from its own text only, so duplicate rows get the same result.
    See ``punctuality.llm.documents`` for the handling of long texts, empty tables and other columns.
    """
    schema = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"
    chunk_bytes = _TRELLIS_BUDGET // (len(profiles.languages) + 4)
    identify_fn = partial(_identify_batch, profiles, switch_penalty)
    return expand_struct(
        documents,
        apply_chunked_udf(
            identify_fn, schema, document_text(), chunk_bytes=chunk_bytes
        ),
    )


def filter_by_language_score(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = 0.3
) -> DataFrame:
    """Return the documents, unchanged, whose primary language is identified with a score of at least ``min_score``."""
    predictions = identify_languages(
        documents.select("text", F.struct("*").alias("row")), profiles
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


@dataclass(frozen=True)
class _Spellings:
    """Word features: the hashed n-grams ending at each character, by length, and each word's script and letter count."""

    features: np.ndarray
    bounds: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "_Spellings":
        code_points, offsets = to_code_points(
            pc.binary_join_element_wise(pc.utf8_lower(words), "", " ")
        )
        scripts = _build_script_table(int(code_points.max(initial=0)) + 1)[code_points]
        is_letter = scripts != _NO_LETTER
        follows_letter = np.roll(is_letter, 1)
        symbols = code_points * is_letter + 1
        features = np.empty((_MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
        hashes = np.zeros_like(symbols)
        for length, row in enumerate(features):
            hashes = (
                np.roll(hashes, 1) * follows_letter + symbols + (length << 21)
            ) * np.uint32(0x9E3779B1)
            row[:] = hashes >> (32 - _FEATURE_BITS)
        letter_counts = np.diff(sizes_to_offsets(is_letter)[offsets])
        return cls(
            features, offsets, np.maximum.reduceat(scripts, offsets[:-1]), letter_counts
        )


def _build_script_table(size: int) -> np.ndarray:
    """Build a lookup table mapping the first ``size`` code points to script ids."""
    table = np.full(size, _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return table * np.char.isalpha(np.arange(size, dtype=np.uint32).view("U1"))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams and words per script, by language, in one partition. Script feature ids follow the n-gram ids."""
    totals = defaultdict(lambda: np.zeros(_NUM_FEATURES + _NUM_SCRIPTS))
    for chunk in iter_chunks(batches):
        for language in pc.unique(chunk["lang"]):
            distinct_words, word_ids = Words.of(
                chunk["text"].filter(pc.equal(chunk["lang"], language)), LETTERS
            ).distinct()
            spellings = _Spellings.of(distinct_words)
            word_counts = np.bincount(word_ids) * (spellings.letters > 0).astype(
                np.float64
            )
            counts = totals[language.as_py()]
            weights = np.repeat(word_counts, np.diff(spellings.bounds))
            counts[:_NUM_FEATURES] += sum(
                np.bincount(row, weights, _NUM_FEATURES) for row in spellings.features
            )
            counts[_NUM_FEATURES:] += np.bincount(
                spellings.scripts, word_counts, _NUM_SCRIPTS
            )
    for language, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen)),
                "feature": seen,
                "count": counts[seen],
            }
        )


def _identify_batch(
    profiles: LanguageProfiles, penalty: float, texts: pa.Array
) -> pa.StructArray:
    words = Words.of(texts, LETTERS)
    distinct_words, word_ids = words.distinct()
    spellings = _Spellings.of(distinct_words)
    scored_indices = np.flatnonzero(
        (spellings.letters[word_ids] > 0) & bool(profiles.languages)
    )
    word_ids = word_ids[scored_indices]
    offsets = np.searchsorted(scored_indices, words.bounds)
    scores = _score_words(profiles, spellings)

    span_starts, labels = _decode_viterbi_spans(scores, word_ids, offsets, penalty)
    span_offsets = np.searchsorted(span_starts, offsets)
    text_ids = get_segment_ids(span_offsets)
    span_scores = np.add.reduceat(
        scores.take(word_ids, axis=1), span_starts, axis=1, dtype=np.float64
    )
    confidence = np.exp(
        span_scores[labels, np.arange(len(labels))]
        - np.logaddexp.reduce(span_scores, axis=0)
    )
    known_script_letters = np.add.reduceat(
        (spellings.letters * profiles.writes.any(axis=0)[spellings.scripts])[word_ids],
        span_starts,
    )

    languages = pa.array([*profiles.languages, UNDETERMINED])
    flat_indices = text_ids * len(languages) + labels
    size = len(texts) * len(languages)
    primary_labels = (
        np.bincount(flat_indices, known_script_letters, size)
        .reshape(len(texts), -1)
        .argmax(axis=1)
    )
    primary_labels[np.diff(offsets) == 0] = len(profiles.languages)
    weighted_letters = np.bincount(
        text_ids,
        known_script_letters * confidence * (labels == primary_labels[text_ids]),
        len(texts),
    )
    total_letters = np.diff(sizes_to_offsets(spellings.letters[word_ids])[offsets])

    last_indices = np.append(span_starts, len(scored_indices))[1:] - 1
    byte_offsets = np.stack(
        [
            words.text_starts[text_ids],
            words.starts[scored_indices[span_starts]],
            words.ends[scored_indices[last_indices]],
        ]
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        np.flatnonzero(words.data & 0xC0 == 0x80), byte_offsets
    )
    spans = to_struct_array(
        start=start - text_start, end=end - text_start, lang=languages.take(labels)
    )
    return to_struct_array(
        lang_pred=languages.take(primary_labels),
        score=weighted_letters / np.maximum(total_letters, 1),
        lang_spans=to_list_array(spans, span_offsets),
    )


def _score_words(profiles: LanguageProfiles, spellings: _Spellings) -> np.ndarray:
    """Return log-likelihoods by language and word. A word in a script that no language uses scores 0 for all."""
    features = spellings.features.astype(np.intp)
    scores = np.empty((len(profiles.languages), len(spellings.letters)), np.float32)
    for log_probs, row in zip(profiles.log_probabilities, scores):
        np.add.reduceat(
            log_probs.take(features).mean(axis=0), spellings.bounds[:-1], out=row
        )
    uses_script = profiles.writes[:, spellings.scripts]
    return np.where(
        uses_script, scores, np.float32(_IMPOSSIBLE_LOG_PROB)
    ) * uses_script.any(axis=0)


def _decode_viterbi_spans(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi decoding on all texts and return the first word index and language of each span, in order."""
    if not len(word_ids):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order, step_offsets = interleave_segments(offsets)
    forward = scores.take(word_ids[order], axis=1)
    previous = np.zeros_like(forward[:, : step_offsets[1]])
    for start, end in zip(step_offsets.tolist(), step_offsets[1:].tolist()):
        current = forward[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    trellis = np.empty_like(forward)
    for row, values in zip(trellis, forward):
        row[order] = values

    # Backtrack: a path switches at the last word where its language scored more than the penalty below the best one.
    is_span_start = np.roll(trellis < -penalty, 1, axis=1)
    is_span_start[:, offsets[:-1][np.diff(offsets) > 0]] = True
    latest_span_start = np.maximum.accumulate(
        is_span_start * np.arange(len(word_ids), dtype=np.int32), axis=1
    )
    label_by_start = np.full(len(word_ids), -1)
    text_starts, ends = offsets[:-1], offsets[1:]
    while (unfinished := ends > text_starts).any():
        text_starts = text_starts[unfinished]
        last_indices = ends[unfinished] - 1
        labels = trellis[:, last_indices].argmax(axis=0)
        ends = latest_span_start[labels, last_indices]
        label_by_start[ends] = labels
    span_starts = np.flatnonzero(label_by_start >= 0)
    return span_starts, label_by_start[span_starts]
