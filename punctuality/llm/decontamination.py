"""Detect benchmark contamination: documents that contain verbatim or paraphrased benchmark items.

Corpus and benchmark passages are embedded in a shared latent semantic space and compared pairwise by cosine
similarity, one bounded block of the benchmark at a time. A similar passage is only a candidate: its context must share
a long common subsequence with the item, or share a shorter one and contain the item's answer.
Surrounding words lower the similarity of a short or paraphrased item, so a passage is also a candidate if its context
contains enough of the item's words. This word overlap filter has no false negatives at any item or benchmark size.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.alignment import LcsPattern
from punctuality.llm.arrays import to_binary_array, from_binary_array, concat_ranges
from punctuality.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    join_results,
    iter_chunks,
    apply_chunked_udf,
    key_columns,
    document_text,
)
from punctuality.llm.latent_space import (
    TILE_WORDS,
    LatentSpace,
    embed_passages,
    fit_latent_space,
)
from punctuality.llm.storage import store
from punctuality.llm.word_sieve import WordOverlapFilter, build_positional_index
from punctuality.llm.words import LETTERS_AND_DIGITS, Words

_TRAILING_WORDS = 5
_SEARCH_CHUNK_BYTES = 1 << 20
_COSINE_BATCH_SIZE = 1 << 19
_LEAK_METRICS_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answered": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for selecting candidate passages and confirming them as leaks.

    Overlap is the length of the longest common subsequence of the item and a document window 1.5 times as long, as a
    fraction of the item's word count. A leak must reach ``overlap``, or ``answered_overlap`` if the answer is nearby.
    It must also match at least ``least_words`` words (all words of a shorter item), to exclude chance matches on common
    words. Reaching the ``cosine`` threshold makes a passage a candidate but is not required to detect a leak.
    """

    rank: int = 128
    cosine: float = 0.6
    overlap: float = 0.7
    answered_overlap: float = 0.5
    least_words: int = 8


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_words: int = 250_000,
) -> DataFrame:
    """Add a ``leaks`` array with ``item_id``, ``start``, ``cosine``, ``overlap`` and ``answered`` per matched item.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``, which defaults to the item's last five words.
    Words are lowercased runs of letters and digits, and ``start`` is a word offset. Each task holds about
    ``block_words`` benchmark words at a time, which does not affect the result. If an item matches more than once, the
    best match is kept, with ties broken by the earliest position.

    Items without words and null or empty texts never match. Duplicate rows get the same leaks.
    See ``punctuality.llm.documents`` for how missing ids, duplicate ids and other columns are handled.
    """
    answer = document_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        "item_id",
        _word_hashes(document_text()).alias("words"),
        _word_hashes(answer).alias("answer"),
    )
    items = store(items.filter(F.octet_length("words") > 0).distinct(), "benchmark")
    schema = f"{DOCUMENT_KEY_SCHEMA}, item_id {dict(items.dtypes)['item_id']}, start long, cosine double, overlap double, "
    schema += "answered boolean"

    leak_dfs = [documents.sparkSession.createDataFrame([], schema)]
    total_words = items.select(F.sum(F.octet_length("words") / 4 + TILE_WORDS)).first()[
        0
    ]
    if total_words:
        corpus = store(
            documents.select(
                *key_columns(), _word_hashes(document_text()).alias("words")
            ),
            "word-hashes",
        )
        space = fit_latent_space(corpus, items, rule.rank)
        num_blocks = math.ceil(total_words / block_words)
        for block in range(num_blocks):
            queries = items.filter(
                F.pmod(F.xxhash64("item_id", "words"), num_blocks) == block
            ).toArrow()
            leak_dfs.append(
                store(
                    corpus.mapInArrow(
                        functools.partial(_search_leaks, space, queries, rule), schema
                    ),
                    "leaks",
                )
            )

    leak = F.struct("item_id", *_LEAK_METRICS_SCHEMA.names)
    best_leak = F.max_by(
        leak, F.struct("overlap", "answered", "cosine", -F.col("start"))
    )
    item_leaks = (
        functools.reduce(DataFrame.union, leak_dfs)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(best_leak.alias("leak"))
    )
    annotated = join_results(
        documents,
        item_leaks.groupBy(DOCUMENT_KEY).agg(
            F.sort_array(F.collect_list("leak")).alias("leaks")
        ),
    )
    return annotated.withColumn("leaks", F.coalesce("leaks", F.array()))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the rest unchanged."""
    annotated = find_leaks(
        documents.select("doc_id", "text", F.struct("*").alias("row")), benchmark, rule
    )
    return annotated.filter(F.size("leaks") == 0).select("row.*")


class _BenchmarkItem:
    """A benchmark item preprocessed for matching against the context of candidate passages."""

    def __init__(self, words: bytes, answer: bytes, rule: LeakRule) -> None:
        self._pattern = LcsPattern(np.frombuffer(words, np.uint32).tolist())
        self.answer = answer or words[-4 * _TRAILING_WORDS :]
        length = self._pattern.length
        self.stretch = length + length // 2
        # A passage's context spans from ``stretch`` words before its start to ``reach`` words after its start.
        self.reach = 2 * TILE_WORDS + self.stretch + len(self.answer) // 4
        min_words = max(min(rule.least_words, length), 1)
        thresholds = {False: rule.overlap, True: rule.answered_overlap}
        self.needed = {
            has_answer: max(math.ceil(threshold * length), min_words)
            for has_answer, threshold in thresholds.items()
        }

    def leak_near(self, text: np.ndarray, passage_start: int) -> dict | None:
        """Return ``start``, ``overlap`` and ``answered`` for a leak near word offset ``passage_start``, or None."""
        context_start = max(passage_start - self.stretch, 0)
        context = text[context_start : passage_start + self.reach]
        has_answer = self.answer in context.tobytes()
        words = context.tolist()
        lcs_lengths = {}
        for target_length in range(
            self._pattern.common_length(words), self.needed[has_answer] - 1, -1
        ):
            start = len(words) - target_length
            while start >= 0:
                if start not in lcs_lengths:
                    lcs_lengths[start] = self._pattern.common_length(
                        words[start : start + self.stretch]
                    )
                if lcs_lengths[start] >= target_length:
                    return {
                        "start": context_start + start,
                        "overlap": target_length / self._pattern.length,
                        "answered": has_answer,
                    }
                # Shifting the window by one word increases the LCS length by at most one.
                start -= target_length - lcs_lengths[start]
        return None


class _OverlapPrefilter:
    """Selects passages whose context shares enough words with an item to potentially pass ``leak_near``."""

    def __init__(
        self, words: pa.Array, items: list[_BenchmarkItem], idf: np.ndarray
    ) -> None:
        sizes = [
            (item.stretch, item.reach, item.needed[False], item.needed[True])
            for item in items
        ]
        self._stretches, self._reaches, min_matches, min_matches_with_answer = np.array(
            sizes
        ).T
        answer_lengths = np.array([len(item.answer) // 4 for item in items])
        self._answers = WordOverlapFilter(
            pa.array([item.answer for item in items]),
            answer_lengths,
            answer_lengths,
            idf,
        )
        self._strict = WordOverlapFilter(words, min_matches, self._stretches, idf)
        self._loose = WordOverlapFilter(
            words, min_matches_with_answer, self._stretches, idf
        )

    def pairs(
        self, words: np.ndarray, text_offsets: np.ndarray, passage_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return candidate ``(passage, item)`` index pairs, given the text and passage offsets into ``words``."""
        index = build_positional_index(words)
        find_enclosing = functools.partial(
            self._surrounding, text_offsets, passage_starts
        )
        has_answer = np.zeros(len(self._stretches), bool)
        for item_indices, _, _ in self._answers.clusters(*index):
            has_answer[item_indices] = True
        candidates = [
            find_enclosing(*clusters) for clusters in self._strict.clusters(*index)
        ]
        for clusters in self._loose.clusters(*index, has_answer):
            loose_pairs = find_enclosing(*clusters)
            item_mask = np.bincount(clusters[0], minlength=len(has_answer)) > 0
            candidates += [
                np.intersect1d(loose_pairs, find_enclosing(*answer_clusters))
                for answer_clusters in self._answers.clusters(*index, item_mask)
            ]
        return (
            divmod(pair, len(has_answer))
            for pair in np.concatenate(candidates).tolist()
        )

    def _surrounding(
        self,
        text_offsets: np.ndarray,
        passage_starts: np.ndarray,
        item_indices: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> np.ndarray:
        """Return pairs encoded as ``passage * num_items + item`` for passages whose context contains a cluster."""
        text_indices = np.searchsorted(text_offsets, first, "right") - 1
        low = np.searchsorted(
            passage_starts,
            np.maximum(
                last - self._reaches[item_indices] + 1, text_offsets[text_indices]
            ),
        )
        high = np.searchsorted(
            passage_starts,
            np.minimum(
                first + self._stretches[item_indices] + 1,
                text_offsets[text_indices + 1],
            ),
        )
        counts = (high - low).clip(0) * (last < text_offsets[text_indices + 1])
        return np.unique(
            concat_ranges(low, counts) * len(self._stretches)
            + np.repeat(item_indices, counts)
        )


def _word_hashes(texts: Column) -> Column:
    return apply_chunked_udf(_hash_words, "binary", texts)


def _hash_words(texts: pa.Array) -> pa.Array:
    words = Words.of(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    return to_binary_array(words.hashes().astype(np.uint32), words.bounds)


def _search_leaks(
    space: LatentSpace,
    queries: pa.Table,
    rule: LeakRule,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not len(queries):
        return
    term_vectors = space.term_vectors()
    query_vectors, query_to_item, _ = embed_passages(queries["words"], term_vectors)
    items = [
        _BenchmarkItem(row["words"], row["answer"], rule) for row in queries.to_pylist()
    ]
    item_vectors = np.split(query_vectors, np.flatnonzero(np.diff(query_to_item)) + 1)
    prefilter = _OverlapPrefilter(queries["words"], items, space.idf)
    for chunk in iter_chunks(batches, _SEARCH_CHUNK_BYTES):
        words, offsets = from_binary_array(chunk["words"], np.uint32)
        vectors, passage_to_text, starts = embed_passages(chunk["words"], term_vectors)
        similar_pairs = {
            (passage, int(query_to_item[query]))
            for passage, query in _find_similar_pairs(
                vectors, query_vectors, rule.cosine
            )
        }
        rows, leaked_items, metrics = [], [], []
        for passage, item in similar_pairs.union(
            prefilter.pairs(words, offsets, offsets[passage_to_text] + starts)
        ):
            row = passage_to_text[passage]
            if leak := items[item].leak_near(
                words[offsets[row] : offsets[row + 1]], int(starts[passage])
            ):
                rows.append(row)
                leaked_items.append(item)
                metrics.append(
                    {
                        **leak,
                        "cosine": float((item_vectors[item] @ vectors[passage]).max()),
                    }
                )
        if rows:
            item_ids = queries["item_id"].take(leaked_items).combine_chunks()
            columns = [
                *chunk.select(DOCUMENT_KEY).take(rows),
                item_ids,
                *pa.RecordBatch.from_pylist(metrics, _LEAK_METRICS_SCHEMA),
            ]
            yield pa.record_batch(
                columns, [*DOCUMENT_KEY, "item_id", *_LEAK_METRICS_SCHEMA.names]
            )


def _find_similar_pairs(
    passages: np.ndarray, queries: np.ndarray, min_cosine: float
) -> Iterator[tuple[int, int]]:
    """Yield the ``(passage, query)`` index pairs with a cosine similarity of at least ``min_cosine``."""
    batch_size = _COSINE_BATCH_SIZE // (len(queries) + 1) + 1
    for start in range(0, len(passages), batch_size):
        cosines = (passages[start : start + batch_size] @ queries.T).ravel()
        for flat_index in np.flatnonzero(cosines >= min_cosine).tolist():
            yield start + flat_index // len(queries), flat_index % len(queries)
