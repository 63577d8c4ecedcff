"""Train a Katz backoff language model on a corpus, and score texts with it.

    P(w | h) = d(c(hw)) * c(hw) / c(h)    if the n-gram hw is in the tables,
               alpha(h) * P(w | h')       otherwise, where h' is h without its first token.

The discounts d come from the Good-Turing estimate, and each backoff weight alpha(h) makes P(w | h) sum to exactly one
over w (Katz, 1987). The base case is an add-one smoothed unigram distribution over the vocabulary plus one unknown
word. Counts and weights stay in partitioned tables; only counts of counts and a bounded list of frequent words are
collected to the driver.

Texts are tokenised on ASCII whitespace, with A to Z lowercased. Each text is followed by an end token, which also
serves as the context of a text's first word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    from_binary_array,
    apply_in_slices,
    get_run_offsets,
    sort_hashes,
)
from punctuality.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    join_results,
    iter_chunks,
    key_columns,
    map_batches,
    estimate_shard_count,
    document_text,
)
from punctuality.llm.ngram_tables import (
    COUNT_PARCEL,
    NOTES,
    WAVES,
    NgramEntries,
    NgramLookup,
    lookup_ngrams,
    count_ngrams,
    partition_by_shard,
    group_ngrams,
    compute_ngram_keys,
    read_grams,
    spectrum,
)
from punctuality.llm.parcels import VARINT_BITS, pack_varints, unpack_varints
from punctuality.llm.storage import store, write_bucketed
from punctuality.llm.words import Words

# Counts above this value are not discounted.
_LARGEST_DISCOUNTED = 5
_END = 0
# The most frequent words are dictionary-encoded, only to save space. Other words use their hash with _HASHED set.
_NUMBERED_WORDS = 1 << 20
_HASHED = 1 << (VARINT_BITS - 1)


@dataclass(frozen=True)
class KatzEstimates:
    """Training statistics: total ``tokens``, distinct ``words``, and discount factors by n-gram order and count."""

    tokens: int
    words: int
    discounts: dict[int, np.ndarray]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return adjusted counts: add-one smoothed for unigrams, discounted for higher orders."""
        return (
            counts + 1.0
            if order == 1
            else counts * self.discounts[order].take(counts, mode="clip")
        )

    def direct(
        self, order: int, counts: np.ndarray, totals: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the probabilities of n-grams that need no backoff from their counts and context totals."""
        return self.share(self.discounted(order, counts), totals)

    def share(self, masses: np.ndarray, totals: np.ndarray | None = None) -> np.ndarray:
        """Normalise adjusted counts to probabilities. Omit ``totals`` for unigrams, which have no context."""
        return masses / (self.tokens + self.words + 1 if totals is None else totals)


@dataclass(frozen=True)
class KatzModel:
    """One n-gram table per order from 1, each in ``shards`` partitions, plus the hashes of dictionary-encoded words."""

    tables: list[DataFrame]
    shards: int
    numbered: np.ndarray
    estimates: KatzEstimates


def train_katz(
    documents: DataFrame, order: int = 3, keep_singletons: bool = True
) -> KatzModel:
    """Count all n-grams up to ``order`` and compute discounts and backoff weights.

    By default, every n-gram is stored and used. If ``keep_singletons`` is false, n-grams of three or more tokens that
    occur once are pruned: they still count towards the discounts and context totals, but their probability mass goes
    to backoff. A context with no discounted n-grams gets one pseudocount to reserve mass for unseen n-grams.
    A null text is treated as empty and adds one end token. Duplicate rows are counted each time.
    """
    return _train(
        documents.select(F.lit(0).alias("doc_id"), "text"),
        F.lit(True),
        order,
        keep_singletons,
    )[0]


def score_texts(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (in-vocabulary tokens), and the log10 likelihoods ``unigram_score`` and ``score``.

    Null and empty texts consist of one end token. A model trained on no data scores every text 0. Duplicate rows get
    the same scores. See ``punctuality.llm.documents`` for the handling of missing ids, duplicate ids and other columns.
    """
    blocks = _encode_documents(
        documents, F.lit(False), model.numbered, estimate_shard_count(documents)
    )
    return _score(documents, blocks, model, counted=False)


def train_and_score(
    documents: DataFrame, learn: Column, order: int = 3, keep_singletons: bool = True
) -> tuple[KatzModel, DataFrame]:
    """Train on the documents where ``learn`` is true and score all documents, encoding them only once.

    See ``train_katz`` and ``score_texts`` for details.
    """
    model, blocks = _train(documents, learn.eqNullSafe(True), order, keep_singletons)
    return model, _score(documents, blocks, model, counted=True)


def good_turing_discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Return discount factors indexed by count. The last factor also applies to all larger counts.

    A count is not discounted if the counts of counts are too irregular to give a factor between 0 and 1.
    """
    n = [counts_of_counts.get(count, 0) for count in range(_LARGEST_DISCOUNTED + 2)]
    factors = np.ones(len(n))
    cutoff_ratio = (_LARGEST_DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1
    for count in range(1, _LARGEST_DISCOUNTED + 1):
        if n[count] and cutoff_ratio < 1:
            factor = (
                (count + 1) * n[count + 1] / (count * n[count]) - cutoff_ratio
            ) / (1 - cutoff_ratio)
            factors[count] = factor if 0 < factor < 1 else 1
    return factors


def _train(
    documents: DataFrame, learn: Column, order: int, keep_singletons: bool
) -> tuple[KatzModel, DataFrame]:
    """Train a model and return it with the encoded token blocks of all documents."""
    if order < 1:
        raise ValueError("the order is at least 1")
    shards = estimate_shard_count(documents)

    def build_count_table(
        length: int, df: DataFrame, partition_fn: partial
    ) -> DataFrame:
        min_count = 1 if keep_singletons or length < 3 else 2
        return count_ngrams(
            df.mapInArrow(partition_fn, COUNT_PARCEL),
            length,
            shards,
            min_count,
            length < order,
        )

    hashed_words = build_count_table(
        1,
        documents.where(learn).select(document_text().alias("text")),
        partial(_partition_words, shards),
    )
    word_spectrum = spectrum(hashed_words)
    frequent_words = _get_most_frequent_words(hashed_words, word_spectrum)
    blocks = _encode_documents(documents, learn, frequent_words, shards)
    # The highest order has the largest shuffle, so count it first, while disk usage is still low.
    counts = [
        build_count_table(length, blocks, partial(_partition_ngrams, length, shards))
        for length in range(order, 0, -1)
    ][::-1]

    discounts = {
        length: good_turing_discounts(spectrum(counts[length - 1]))
        for length in range(2, order + 1)
    }
    estimates = KatzEstimates(
        sum(count * num_words for count, num_words in word_spectrum.items()),
        sum(word_spectrum.values()),
        discounts,
    )
    counts = [table.drop("spectrum") for table in counts]
    tables = [
        table.withColumns({"spares": F.lit(b""), "backoffs": F.lit(b"")})
        for table in counts
    ]
    for length in range(1, order):
        weights = _compute_backoff_weights(counts, tables, length, shards, estimates)
        tables[length - 1] = counts[length - 1].join(weights.hint("merge"), "shard")
    return KatzModel(tables, shards, frequent_words, estimates), blocks


def _get_most_frequent_words(
    hashed_words: DataFrame, counts_of_counts: dict[int, int]
) -> np.ndarray:
    """Return the hashes of at most ``_NUMBERED_WORDS`` words, most frequent first."""
    counts = sorted(counts_of_counts, reverse=True)
    cutoff_index = np.searchsorted(
        np.cumsum([counts_of_counts[count] for count in counts]),
        _NUMBERED_WORDS,
        "right",
    )
    filter_fn = partial(_filter_frequent_words, max([1, *counts[cutoff_index:]]))
    words = (
        hashed_words.select("grams", "counts")
        .mapInArrow(filter_fn, "word long, count long")
        .toArrow()
    )
    return words.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()


def _filter_frequent_words(
    too_rare: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in iter_chunks(batches):
        words = unpack_varints(shard["grams"])
        counts = unpack_varints(shard["counts"])
        yield pa.record_batch({"word": words, "count": counts}).filter(
            (counts > too_rare) & (words != _END)
        )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes, before dictionary encoding, and the token count of each text."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = apply_in_slices(
        lambda chunk: (chunk >> (64 - VARINT_BITS)).view(np.int64) | _HASHED,
        words.hashes(),
    )
    return np.insert(hashes, words.bounds[1:], _END), np.diff(words.bounds) + 1


def _assign_token_codes(hashes: np.ndarray, frequent_words: pd.Index) -> np.ndarray:
    codes = frequent_words.get_indexer(hashes) + 1
    unmatched_indices = np.flatnonzero(codes == 0)
    codes[unmatched_indices] = hashes[unmatched_indices]
    return codes


def _encode_documents(
    documents: DataFrame, learn: Column, frequent_words: np.ndarray, shards: int
) -> DataFrame:
    """Encode documents into a bucketed table of blocks, each with ``texts`` metadata and packed token ``codes``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_index = pd.Index(frequent_words)
        for chunk in iter_chunks(batches):
            hashes, token_counts = _hash_tokens(chunk["text"])
            texts = to_struct_array(
                id=chunk["id"],
                tag=chunk["tag"],
                learn=chunk["learn"],
                tokens=token_counts,
            )
            codes = pack_varints(
                _assign_token_codes(hashes, word_index), np.array([0, len(hashes)])
            )
            yield pa.record_batch(
                {
                    "texts": to_list_array(texts, np.array([0, len(texts)])),
                    "codes": codes,
                }
            )

    schema = "texts array<struct<id: long, tag: int, learn: boolean, tokens: long>>, codes binary"
    flagged = documents.select(
        *key_columns(), learn.alias("learn"), document_text().alias("text")
    )
    blocks = map_batches(flagged, encode, schema).select(
        F.monotonically_increasing_id().alias("block"), "*"
    )
    return write_bucketed([blocks], "tokens", "block", shards)


def _get_block_ngrams(order: int, block: pa.Table) -> np.ndarray:
    """Return the n-gram ending at each token of the block."""
    return sliding_window_view(
        np.pad(unpack_varints(block["codes"]), (order - 1, 0), constant_values=_END),
        order,
    )


def _partition_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words, counts = np.unique(_hash_tokens(chunk["text"])[0], return_counts=True)
        yield partition_by_shard(words[:, None], shards, counts=counts)


def _partition_ngrams(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition all n-grams by shard, counting only occurrences in training texts.

    An n-gram with an interior end token spans two texts and is not counted.
    """
    for block in iter_chunks(batches, chunk_bytes=1):
        texts = block["texts"][0].values
        grams = _get_block_ngrams(order, block)
        count_mask = np.repeat(
            texts.field("learn").to_numpy(zero_copy_only=False), texts.field("tokens")
        )
        for codes in grams.T[1:-1]:
            count_mask &= codes != _END
        yield partition_by_shard(grams, shards, count_mask, block["block"][0].as_py())


def _compute_backoff_weights(
    counts: list[DataFrame],
    tables: list[DataFrame],
    length: int,
    shards: int,
    estimates: KatzEstimates,
) -> DataFrame:
    """Compute pseudocounts (``spares``) and weights (``backoffs``) for contexts of this length, in table order."""
    contexts, grams = (table.drop(*NOTES) for table in counts[length - 1 : length + 1])
    map_ngrams = lookup_ngrams(
        grams,
        partial(read_grams, length + 1),
        [NgramLookup(tables[length - 1], slice(1, None))],
        shards,
    )
    suffix_lookups = [
        NgramLookup(table.withColumn("backoffs", F.lit(b"")), slice(1, None))
        for table in tables[: length - 1]
    ]

    def compute_wave_weights(wave: int | None) -> DataFrame:
        schema = "asker int, grams binary, counts binary, suffixes binary, kept binary, lower binary"
        masses = map_ngrams(
            partial(_partition_context_masses, estimates, shards, wave=wave), schema
        )
        map_contexts = lookup_ngrams(
            contexts, partial(read_grams, length), suffix_lookups[-1:], shards, wave
        )
        return map_contexts(
            partial(_normalise_contexts, estimates),
            "shard int, spares binary, backoffs binary",
            masses,
        )

    # Only the highest order produces enough intermediate data to justify rereading its n-grams for each wave.
    waves = WAVES if length == len(counts) - 1 else [None]
    return write_bucketed(
        map(compute_wave_weights, waves), f"backoffs-{length}", "shard", shards
    )


def _partition_context_masses(
    estimates: KatzEstimates,
    shards: int,
    shard: pa.Table,
    grams: np.ndarray,
    suffixes: NgramEntries,
    wave: int | None = None,
) -> pa.Table:
    """Sum the discounted counts of n-grams and of their lower-order suffixes by context.

    Most contexts have a single n-gram in a shard. For those, emit the two raw counts, which take far fewer bytes than
    two floating-point sums.
    """
    context_columns, offsets, row_indices, group_offsets = group_ngrams(
        grams[:, :-1], shards, wave
    )
    has_single_ngram = np.diff(group_offsets) == 1
    multi_ngram_groups = np.flatnonzero(~has_single_ngram)
    raw_counts, sums = [], []
    for backoff_depth, counts in enumerate(
        [unpack_varints(shard["counts"]), suffixes.counts.take(suffixes.places)]
    ):
        counts = counts.take(row_indices)
        masses = np.add.reduceat(
            estimates.discounted(grams.shape[1] - backoff_depth, counts),
            group_offsets[:-1],
        )
        raw_counts.append(
            pack_varints(counts.take(group_offsets[:-1]) * has_single_ngram, offsets)
        )
        sums.append(
            to_binary_array(
                masses.take(multi_ngram_groups),
                np.searchsorted(multi_ngram_groups, offsets),
            )
        )
    return pa.table(
        [*context_columns.values(), *raw_counts, *sums],
        ["asker", "grams", "counts", "suffixes", "kept", "lower"],
    )


def _unpack_context_masses(
    estimates: KatzEstimates,
    order: int,
    raw_counts: pa.ChunkedArray,
    sums: pa.ChunkedArray,
) -> np.ndarray:
    counts = unpack_varints(raw_counts)
    masses = estimates.discounted(order, counts)
    masses[counts == 0] = from_binary_array(sums, float)[0]
    return masses


def _normalise_contexts(
    estimates: KatzEstimates,
    contexts: pa.Table,
    grams: np.ndarray,
    *received: NgramEntries | pa.Table,
) -> pa.Table:
    (*suffix_entries, masses), length = received, grams.shape[1]
    totals = unpack_varints(contexts["counts"])
    keys, sort_order = sort_hashes(compute_ngram_keys(read_grams(length, masses)))
    run_starts = get_run_offsets(keys)[:-1]
    indices = np.searchsorted(compute_ngram_keys(grams), keys[run_starts])
    seen_mass = np.add.reduceat(
        _unpack_context_masses(estimates, length + 1, masses["counts"], masses["kept"])[
            sort_order
        ],
        run_starts,
    )
    lower_order_mass = np.add.reduceat(
        _unpack_context_masses(estimates, length, masses["suffixes"], masses["lower"])[
            sort_order
        ],
        run_starts,
    )
    lower_order_mass = estimates.share(
        lower_order_mass,
        *(
            (entries.counts + entries.spares).take(entries.places.take(indices))
            for entries in suffix_entries
        ),
    )

    pseudocounts = np.zeros(len(totals), np.uint8)
    backoffs = np.zeros(len(totals), np.float32)
    pseudocounts[indices] = seen_mass >= totals[indices]
    backoffs[indices] = np.log10(
        (1 - seen_mass / (totals[indices] + pseudocounts[indices]))
        / (1 - lower_order_mass)
    )
    offsets = np.array([0, len(totals)])
    return pa.table(
        {
            "shard": contexts["shard"],
            "spares": to_binary_array(pseudocounts, offsets),
            "backoffs": to_binary_array(backoffs, offsets),
        }
    )


def _score(
    documents: DataFrame, blocks: DataFrame, model: KatzModel, counted: bool
) -> DataFrame:
    order = len(model.tables)
    lookups = [
        NgramLookup(table, slice(start, None), counted)
        for start, table in enumerate(model.tables[::-1])
    ]
    schema = f"{DOCUMENT_KEY_SCHEMA}, n_tokens long, n_known long, unigram_score double, score double"
    score_fn = partial(_score_block, model.estimates)
    wave_mappers = (
        lookup_ngrams(
            blocks, partial(_get_block_ngrams, order), lookups, model.shards, wave
        )
        for wave in WAVES
    )
    scores = reduce(
        DataFrame.union,
        (store(map_blocks(score_fn, schema), "scores") for map_blocks in wave_mappers),
    )
    return join_results(documents, scores.dropDuplicates(DOCUMENT_KEY))


def _log_probabilities(
    estimates: KatzEstimates, entries: Sequence[NgramEntries]
) -> np.ndarray:
    """Return each token's log10 probability, given the entries of the n-grams ending at it, highest order first.

    A token's context is the (n-1)-gram ending at the previous token. The first token wraps around to the last token
    of the block, which is also an end token.
    """
    grams, *lower_orders = entries
    if not lower_orders:
        return np.log10(estimates.direct(1, grams.counts)).take(grams.places)
    contexts = lower_orders[0]
    previous_indices = np.roll(lower_orders[0].places, 1)
    totals = contexts.counts + contexts.spares

    def apply_backoff(
        ngram_indices: np.ndarray, context_indices: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        scores += contexts.backoffs.take(context_indices)
        counts = grams.counts.take(ngram_indices)
        seen = np.flatnonzero(counts > 0)
        probabilities = estimates.direct(
            len(entries), counts.take(seen), totals.take(context_indices.take(seen))
        )
        scores[seen] = np.log10(probabilities)
        return scores

    return apply_in_slices(
        apply_backoff,
        grams.places,
        previous_indices,
        _log_probabilities(estimates, lower_orders),
    )


def _score_block(
    estimates: KatzEstimates, block: pa.Table, grams: np.ndarray, *entries: NgramEntries
) -> pa.Table:
    texts = block["texts"][0].values
    unigrams = entries[-1]
    text_starts = sizes_to_offsets(texts.field("tokens").to_numpy())[:-1]
    return pa.table(
        {
            **{name: texts.field(name) for name in DOCUMENT_KEY},
            "n_tokens": texts.field("tokens"),
            "n_known": np.add.reduceat(
                (unigrams.counts > 0).take(unigrams.places), text_starts, dtype=np.int64
            ),
            "unigram_score": np.add.reduceat(
                _log_probabilities(estimates, [unigrams]), text_starts
            ),
            "score": np.add.reduceat(
                _log_probabilities(estimates, entries), text_starts
            ),
        }
    )
