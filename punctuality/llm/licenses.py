"""Detect licence notices in documents using n-gram matching and diagonal voting.

Every word n-gram in the corpus is hashed and joined to an inverted index of the templates. All hits from an exact copy
of a template fall on one diagonal (document position minus template offset), and each inserted or deleted word shifts
later hits to an adjacent diagonal. Nearby diagonals are merged into bands, and each band with enough votes is verified
by aligning its words with the template. Only hits are shuffled, never full texts.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.llm.alignment import LcsPattern
from punctuality.llm.arrays import (
    to_list_array,
    to_struct_array,
    get_segment_ids,
    concat_ranges,
)
from punctuality.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    apply_chunked_udf,
    select_key_and_text,
    expand_struct,
)
from punctuality.llm.license_templates import TEMPLATES, LicenseTemplate
from punctuality.llm.words import LETTERS_AND_DIGITS, Words, span_hashes

# Caps the size of the template index, which is broadcast. All commonly used licences combined fit within this limit.
MAX_TEMPLATE_WORDS = 1_000_000

_NGRAM_SIZE = 3
# Number of words stored with each hit to reconstruct the span. Words not covered by any hit count as unmatched.
_WORDS_PER_HIT = 16
_NO_NGRAM = 0


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column with the ``start``, ``end``, ``label`` and ``score`` of each match.

    Positions are zero-based word indices, and ``end`` is exclusive. Words are runs of letters and digits, with ASCII
    letters lowercased. The score is the length of the longest common subsequence of span and template, divided by the
    length of the longer one. It must be at least ``min_score``, or 1 for an exact template. Matches may overlap and
    are sorted by the fields above, in that order.

    Null and empty texts have no matches, and duplicate rows get identical matches. See ``punctuality.llm.documents``
    for how missing ids, duplicate ids and other columns are handled.
    """
    spans = license_spans(documents, templates, min_score)
    matches = F.sort_array(F.collect_set(F.struct("start", "end", "label", "score")))
    annotated = join_results(
        documents, spans.groupBy(DOCUMENT_KEY).agg(matches.alias("licenses"))
    )
    return annotated.withColumn("licenses", F.coalesce("licenses", F.array()))


def license_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Return one row per licence match, with its document key. See ``scan_licenses`` for the matching rules."""
    words = _words(pa.array([template.text for template in templates], pa.string()))
    lengths = np.diff(words.bounds)
    if not templates or not lengths.all() or lengths.sum() > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need a word each, and at most {MAX_TEMPLATE_WORDS} words together"
        )
    least_scores = np.array(
        [1.0 if template.exact else min_score for template in templates]
    )
    template_index = _build_template_index(documents.sparkSession, words, least_scores)

    widths = np.unique(np.minimum(lengths, _NGRAM_SIZE))
    hashed = apply_chunked_udf(
        partial(_hash_ngrams, widths),
        "words array<int>, grams array<long>",
        F.col("text"),
    )
    grams = expand_struct(select_key_and_text(documents), hashed).select(
        *DOCUMENT_KEY, "words", F.posexplode("grams").alias("slot", "gram")
    )
    position = (F.col("slot") / len(widths)).cast("int")
    hit = F.struct(
        position.alias("position"),
        "offset",
        F.slice("words", position + 1, _WORDS_PER_HIT).alias("words"),
    )
    group_cols = [*DOCUMENT_KEY, "template", "drift", "least_votes", "least_score"]
    diagonals = (
        grams.join(F.broadcast(template_index), "gram")
        .groupBy(*group_cols, (position - F.col("offset")).alias("diagonal"))
        .agg(F.collect_set(hit).alias("hits"))
    )

    diagonal_window = Window.partitionBy(group_cols).orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "drift"
    )
    candidates = (
        diagonals.withColumn("band", F.count_if(is_new_band).over(diagonal_window))
        .groupBy(*group_cols, "band")
        .agg(F.flatten(F.collect_list("hits")).alias("hits"))
        .filter(F.size(F.array_distinct("hits.offset")) >= F.col("least_votes"))
    )

    template_words = [
        part.tolist()
        for part in np.split(words.hashes().astype(np.int32), words.bounds[1:-1])
    ]
    align_fn = partial(
        _align_templates,
        [template.label for template in templates],
        template_words,
        least_scores,
    )
    schema = "array<struct<start: long, end: long, label: string, score: double>>"
    aligned = candidates.withColumn(
        "spans", apply_chunked_udf(align_fn, schema, F.col("hits"), F.col("template"))
    )
    return aligned.select(*DOCUMENT_KEY, F.inline("spans"))


def word_count(text: Column) -> Column:
    """Count the words in a non-null text, using the same tokenisation as match positions."""
    return apply_chunked_udf(
        lambda texts: pa.array(np.diff(_words(texts).bounds)), "long", text
    )


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), LETTERS_AND_DIGITS)


def _build_template_index(
    spark: SparkSession, words: Words, least_scores: np.ndarray
) -> DataFrame:
    """Build an inverted index of template n-grams, with each template's maximum diagonal gap and minimum vote count."""
    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, _NGRAM_SIZE)
    ngram_counts = lengths - widths + 1
    max_edits = np.ceil(lengths * (1 - least_scores)).astype(np.int64)
    max_insertions = np.ceil(lengths * (1 / least_scores.clip(1e-9) - 1)).astype(
        np.int64
    )
    starts = concat_ranges(words.bounds[:-1], ngram_counts)
    template_ids = np.repeat(np.arange(len(lengths)), ngram_counts)
    columns = {
        "gram": span_hashes(words.hashes(), starts, starts + widths[template_ids]).view(
            np.int64
        ),
        "template": template_ids,
        "offset": concat_ranges(0, ngram_counts),
        "drift": max_insertions[template_ids],
        "least_votes": np.maximum(ngram_counts - (2 * widths - 1) * max_edits, 1)[
            template_ids
        ],
        "least_score": least_scores[template_ids],
    }
    return spark.createDataFrame(pa.table(columns))


def _hash_ngrams(widths: np.ndarray, texts: pa.Array) -> pa.StructArray:
    """Return each text's 32-bit word hashes and its n-gram hashes, one per start position and width."""
    words = _words(texts)
    hashes = words.hashes()
    text_ends = words.bounds[1:][get_segment_ids(words.bounds)]
    grams = np.full((len(hashes), len(widths)), _NO_NGRAM, np.int64)
    for column, width in zip(grams.T, widths):
        starts = np.flatnonzero(np.arange(width, len(hashes) + width) <= text_ends)
        column[starts] = span_hashes(hashes, starts, starts + width).view(np.int64)
    return to_struct_array(
        words=to_list_array(hashes.astype(np.int32), words.bounds),
        grams=to_list_array(grams.ravel(), words.bounds * len(widths)),
    )


def _align_templates(
    labels: list[str],
    template_words: list[list[int]],
    least_scores: np.ndarray,
    bands: pa.Array,
    templates: pa.Array,
) -> pa.Array:
    matches = []
    for hits, template_id in zip(bands.to_pylist(), templates.to_pylist()):
        spans = _find_best_spans(
            LcsPattern(template_words[template_id]), hits, least_scores[template_id]
        )
        matches.append(
            [(start, end, labels[template_id], score) for score, start, end in spans]
        )
    match_type = pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "label": pa.string(),
            "score": pa.float64(),
        }
    )
    return pa.array(matches, pa.list_(match_type))


def _find_best_spans(
    pattern: LcsPattern, band_hits: list[dict], min_score: float
) -> list[tuple[float, int, int]]:
    """Return ``(score, start, end)`` for each match in a band.

    A band may contain spurious hits or a second copy of the template, so it is also split at its largest diagonal gaps
    and each part is scored. A span is dropped if a better match covers at least half of it (non-maximum suppression).
    """
    candidates = []
    stack = [sorted(band_hits, key=_diagonal)]
    while stack:
        hits = stack.pop()
        words_by_position = {
            position: word
            for hit in hits
            for position, word in enumerate(hit["words"], hit["position"])
        }
        start = min(words_by_position)
        end = max(hit["position"] for hit in hits) + min(pattern.length, _NGRAM_SIZE)
        lcs_length = pattern.common_length(
            map(words_by_position.get, range(start, end))
        )
        score = lcs_length / max(pattern.length, end - start)
        if score >= min_score:
            candidates.append((score, start, end))
        gaps = np.diff([_diagonal(hit) for hit in hits])
        if (
            end - start > pattern.length
            and lcs_length / pattern.length >= min_score
            and gaps.any()
        ):
            split_points = [0, *(np.flatnonzero(gaps == gaps.max()) + 1), len(hits)]
            stack += [hits[lo:hi] for lo, hi in pairwise(split_points)]
    best_spans = []
    for score, start, end in sorted(candidates, reverse=True):
        if all(
            2 * (min(end, best_end) - max(start, best_start)) < end - start
            for _, best_start, best_end in best_spans
        ):
            best_spans.append((score, start, end))
    return best_spans


def _diagonal(hit: dict) -> int:
    return hit["position"] - hit["offset"]
