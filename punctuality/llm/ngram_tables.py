"""Count, store and look up n-grams in hash-partitioned tables.

An n-gram is a row of token ids, keyed by a 64-bit hash of that row. A table has one row per shard, holding the shard's
n-grams sorted by key. It is bucketed by shard, so a lookup shuffles the requests and not the table. N-grams are
deduplicated within each block for both counting and lookup, so very frequent ones do not cause skew. Each shard also
records which n-grams each block contributed, so those blocks can get their entries without sending lookup requests.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    from_binary_array,
    apply_in_slices,
    mix64,
    get_run_offsets,
    run_start_mask,
    sort_hashes,
)
from punctuality.llm.parcels import (
    pack_varints,
    get_shard_offsets,
    hash_to_shard,
    unpack_varints,
)
from punctuality.llm.storage import bucket_count, store, write_bucketed

COUNT_PARCEL = "shard int, grams binary, counts binary, asker long"
NOTES = ["askers", "sizes", "found"]
# The largest shuffles run in two waves, each covering half of the destinations, to halve peak shuffle disk usage.
WAVES = (0, 1)

_REPLY = "asker long, shard int, counts binary, spares binary, backoffs binary"


class NgramEntries(NamedTuple):
    """Lookup results for the distinct n-grams of a block. All values are zero for n-grams missing from the table.

    When used as the context of a longer n-gram, each has a total count of ``counts + spares`` and a log10 backoff
    weight. ``places[i]`` is the entry index of the block's n-gram ``i``.
    """

    counts: np.ndarray
    spares: np.ndarray
    backoffs: np.ndarray
    places: np.ndarray


class NgramLookup(NamedTuple):
    """A table and the n-gram ``columns`` to look up in it. ``counted`` means it was built from those same n-grams."""

    table: DataFrame
    columns: slice
    counted: bool = False


def compute_ngram_keys(grams: np.ndarray) -> np.ndarray:
    """Hash each row of token ids to a 64-bit key."""

    def hash_rows(chunk: np.ndarray) -> np.ndarray:
        return functools.reduce(
            lambda keys, token_ids: mix64(keys + token_ids), chunk.view(np.uint64).T, 1
        )

    return apply_in_slices(hash_rows, grams)


def read_grams(order: int, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode the n-grams in packed shuffle records or in a shard."""
    return unpack_varints(rows["grams"]).reshape(-1, order)


def group_ngrams(
    grams: np.ndarray, shards: int, wave: int | None = None
) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate n-grams and pack them into one record per shard.

    Return the records, the shard offsets, and the sort order and offsets that group identical n-grams.
    """
    keys = compute_ngram_keys(grams)
    if wave is None:
        keys, sort_order = sort_hashes(keys)
    else:
        wave_rows = np.flatnonzero(
            _in_wave(np.arange(shards), wave).take(hash_to_shard(keys, shards))
        )
        keys, sort_order = sort_hashes(keys.take(wave_rows))
        sort_order = wave_rows.take(sort_order)
    group_offsets = get_run_offsets(keys)
    shard_ids, shard_offsets = get_shard_offsets(keys.take(group_offsets[:-1]), shards)
    return (
        {
            "shard": shard_ids,
            "grams": _pack_ngrams(
                grams, sort_order.take(group_offsets[:-1]), shard_offsets
            ),
        },
        shard_offsets,
        sort_order,
        group_offsets,
    )


def partition_by_shard(
    grams: np.ndarray, shards: int, counts: np.ndarray, asker: int = 0
) -> pa.RecordBatch:
    """Return one record per shard with its distinct n-grams and their summed counts, which may be zero."""
    records, shard_offsets, sort_order, group_offsets = group_ngrams(grams, shards)
    packed_counts = pack_varints(
        _sum_groups(counts.take(sort_order), group_offsets), shard_offsets
    )
    return pa.record_batch(
        {
            **records,
            "counts": packed_counts,
            "asker": np.full(len(packed_counts), asker),
        }
    )


def count_ngrams(
    partial_counts: DataFrame,
    order: int,
    shards: int,
    min_count: int,
    as_contexts: bool,
) -> DataFrame:
    """Merge partial counts and store the n-grams that occur at least ``min_count`` times.

    ``spectrum`` holds the counts of counts before pruning. The ``NOTES`` columns hold the total count of each input
    n-gram, or its table index if ``as_contexts`` is set, meaning the table will be given backoff weights.
    """
    schema = (
        "shard int, grams binary, counts binary, spectrum array<struct<count: long, grams: long>>, "
        "askers binary, sizes binary, found binary"
    )
    by_shard = partial_counts.repartition(bucket_count(shards), "shard").groupBy(
        "shard"
    )
    merged_counts = by_shard.applyInArrow(
        lambda rows: _merge_counts(order, min_count, as_contexts, rows), schema
    )
    return write_bucketed([merged_counts], f"counts-{order}", "shard", shards)


def spectrum(counts: DataFrame) -> dict[int, int]:
    """Return the number of distinct n-grams with each count. N tokens give fewer than sqrt(2N) distinct counts."""
    return dict(
        counts.select(F.inline("spectrum"))
        .groupBy("count")
        .agg(F.sum("grams"))
        .collect()
    )


def lookup_ngrams(
    blocks: DataFrame,
    grams_of: Callable[[pa.Table], np.ndarray],
    lookups: Sequence[NgramLookup],
    shards: int,
    wave: int | None = None,
) -> Callable[..., DataFrame]:
    """Run n-gram lookups for all rows of ``blocks``, or for one ``wave`` of them.

    ``blocks`` is a bucketed table whose first column is the block id. Lookups run sequentially, so only one lookup's
    keys are on disk at a time.

    The returned function takes ``process_fn`` and its output schema, and calls ``process_fn(row, grams, entries, ...)``
    for each row, with one ``NgramEntries`` per lookup. If it is also given ``side_inputs``, their rows whose ``asker``
    matches the block id are passed as the last argument.
    """
    id_col, id_type = blocks.dtypes[0]
    if wave is not None:
        blocks = blocks.filter(F.bit_count(id_col) % len(WAVES) == wave)
    lookup_results = []
    for table, columns, counted in lookups:
        if counted:
            lookup_results.append(
                table.drop("grams").mapInArrow(
                    functools.partial(_lookup_counted_ngrams, wave), _REPLY
                )
            )
            continue
        build_requests = functools.partial(
            _build_lookup_requests, grams_of, columns, shards
        )
        requests = blocks.mapInArrow(
            build_requests, "asker long, shard int, keys binary"
        )
        cogrouped = (
            table.drop(*NOTES).groupBy("shard").cogroup(requests.groupBy("shard"))
        )
        lookup_results.append(
            store(cogrouped.applyInArrow(_lookup_keys, _REPLY), "answers")
        )
    column_slices = [lookup.columns for lookup in lookups]

    def apply(
        process_fn: Callable[..., pa.Table], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        input_ids = range(len(lookup_results) + len(side_inputs))

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            grams = grams_of(block)
            input_tables = (
                responses.filter(pc.equal(responses["question"], input_id))
                for input_id in input_ids
            )
            entries = [
                _unpack_entries(grams[:, column_slice], next(input_tables))
                for column_slice in column_slices
            ]
            return process_fn(block, grams, *entries, *input_tables)

        tagged_inputs = [
            df.withColumn("question", F.lit(input_id))
            for input_id, df in enumerate([*lookup_results, *side_inputs])
        ]
        responses = functools.reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_inputs
        )
        responses = responses.withColumn("asker", F.col("asker").cast(id_type))
        return (
            blocks.groupBy(id_col)
            .cogroup(responses.groupBy("asker"))
            .applyInArrow(process_block, schema)
        )

    return apply


def _in_wave(ids: np.ndarray, wave: int | None) -> np.ndarray:
    return (np.bitwise_count(ids) % len(WAVES) == wave) | (wave is None)


def _sum_groups(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values).take(offsets))


def _pack_ngrams(grams: np.ndarray, rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    selected = apply_in_slices(
        lambda indices: np.column_stack([token_ids[indices] for token_ids in grams.T]),
        rows,
    )
    return pack_varints(selected.ravel(), offsets * grams.shape[1])


def _merge_counts(
    order: int, min_count: int, as_contexts: bool, partial_counts: pa.Table
) -> pa.Table:
    grams = read_grams(order, partial_counts)
    keys, sort_order = sort_hashes(compute_ngram_keys(grams))
    group_offsets = get_run_offsets(keys)
    counts = _sum_groups(
        unpack_varints(partial_counts["counts"]).take(sort_order), group_offsets
    )
    frequent_indices = np.flatnonzero(counts >= min_count)
    shard_offsets = np.array([0, len(frequent_indices)])
    distinct_counts, frequencies = np.unique(counts[counts > 0], return_counts=True)

    count_bytes, byte_offsets = from_binary_array(partial_counts["counts"])
    sizes = _sum_groups(count_bytes < 0x80, byte_offsets)
    lookup_values = np.empty(len(sort_order), np.int64)
    is_frequent = counts >= min_count
    lookup_values[sort_order] = np.repeat(
        (np.cumsum(is_frequent) if as_contexts else counts) * is_frequent,
        np.diff(group_offsets),
    )
    if as_contexts:
        # Delta-encode the table indices. Each input record is sorted by key, like the table, so the deltas are small.
        matched_indices = np.flatnonzero(lookup_values)
        deltas = np.diff(lookup_values.take(matched_indices), prepend=0)
        deltas[deltas <= 0] += len(frequent_indices)
        lookup_values[matched_indices] = deltas
    return pa.table(
        {
            "shard": partial_counts["shard"][:1],
            "grams": _pack_ngrams(
                grams,
                sort_order.take(group_offsets.take(frequent_indices)),
                shard_offsets,
            ),
            "counts": pack_varints(counts.take(frequent_indices), shard_offsets),
            "spectrum": to_list_array(
                to_struct_array(count=distinct_counts, grams=frequencies),
                np.array([0, len(distinct_counts)]),
            ),
            "askers": to_binary_array(
                partial_counts["asker"].to_numpy(), np.array([0, len(sizes)])
            ),
            "sizes": pack_varints(sizes, np.array([0, len(sizes)])),
            "found": pack_varints(lookup_values, np.array([0, len(lookup_values)])),
        }
    )


def _build_lookup_requests(
    grams_of: Callable, columns: slice, shards: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        for row in range(len(batch)):
            keys = compute_ngram_keys(grams_of(batch.slice(row, 1))[:, columns])
            keys.sort()
            keys = keys.take(get_run_offsets(keys)[:-1])
            shard_ids, shard_offsets = get_shard_offsets(keys, shards)
            block_ids = np.full(len(shard_ids), batch[0][row].as_py())
            yield pa.record_batch(
                {
                    "asker": block_ids,
                    "shard": shard_ids,
                    "keys": to_binary_array(keys, shard_offsets),
                }
            )


def _lookup_keys(shard: pa.Table, asked: pa.Table) -> pa.Table:
    """Return the shard's entry for each requested key."""
    counts = unpack_varints(shard["counts"])
    token_ids = unpack_varints(shard["grams"])
    shard_keys = compute_ngram_keys(
        token_ids.reshape(len(counts), -1 if len(counts) else 1)
    )
    keys, offsets = from_binary_array(asked["keys"], np.uint64)
    entries = _pack_entries(shard, counts, _find_key_indices(shard_keys, keys), offsets)
    return pa.table({"asker": asked["asker"], "shard": asked["shard"], **entries})


def _lookup_counted_ngrams(
    wave: int | None, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the entries for the n-grams that each block contributed during counting."""
    for shard in (batch.slice(row, 1) for batch in shards for row in range(len(batch))):
        block_ids, _ = from_binary_array(shard["askers"], np.int64)
        lookup_values = unpack_varints(shard["found"])
        sizes = unpack_varints(shard["sizes"])
        block_mask = _in_wave(block_ids, wave)
        ngram_mask = np.repeat(block_mask, sizes)
        block_ids = block_ids[block_mask]
        wave_values = lookup_values[ngram_mask]
        offsets = sizes_to_offsets(sizes[block_mask])
        if num_contexts := len(from_binary_array(shard["spares"])[0]):
            indices = np.where(
                wave_values,
                (np.cumsum(lookup_values)[ngram_mask] - 1) % num_contexts,
                num_contexts,
            )
            entries = _pack_entries(
                shard, unpack_varints(shard["counts"]), indices, offsets
            )
        else:
            empty_column = pa.repeat(b"", len(block_ids))
            entries = {
                "counts": pack_varints(wave_values, offsets),
                "spares": empty_column,
                "backoffs": empty_column,
            }
        yield pa.record_batch(
            {
                "asker": block_ids,
                "shard": pa.repeat(shard["shard"][0], len(block_ids)),
                **entries,
            }
        )


def _pack_entries(
    shard: pa.Table, counts: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Serialise the entries at ``indices``. Only context tables populate ``spares`` and ``backoffs``."""
    response = {"counts": pack_varints(np.pad(counts, (0, 1)).take(indices), offsets)}
    for name, dtype in (("spares", np.uint8), ("backoffs", np.float32)):
        values, _ = from_binary_array(shard[name], dtype)
        selected = np.pad(values, (0, 1)).take(indices) if len(values) else values
        response[name] = to_binary_array(selected, offsets.clip(max=len(selected)))
    return response


def _find_key_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing.

    Keys are uniformly distributed, so an offset table on their leading bits leaves only one or two linear probes.
    """
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64)
    min_key = sorted_keys[0]
    key_range = sorted_keys[-1] - sorted_keys[0]
    shift = max(int(key_range).bit_length() - len(sorted_keys).bit_length(), 0)
    prefix_offsets = sizes_to_offsets(
        np.bincount(((sorted_keys - min_key) >> shift).view(np.int64))
    )

    def probe_keys(chunk: np.ndarray) -> np.ndarray:
        clipped = chunk.clip(min_key, sorted_keys[-1])
        indices = prefix_offsets.take(((clipped - min_key) >> shift).view(np.int64))
        pending = np.flatnonzero(sorted_keys.take(indices) < clipped)
        while len(pending):
            indices[pending] += 1
            pending = pending.compress(
                sorted_keys.take(indices.take(pending)) < clipped.take(pending)
            )
        return np.maximum(
            indices, (sorted_keys.take(indices) != chunk) * len(sorted_keys)
        )

    return apply_in_slices(probe_keys, keys)


def _unpack_entries(grams: np.ndarray, responses: pa.Table) -> NgramEntries:
    """Decode a block's lookup responses. Sorting them by shard aligns them with the block's sorted keys."""
    keys, sort_order = sort_hashes(compute_ngram_keys(grams))
    entry_indices = np.empty(len(sort_order), np.int32)
    entry_indices[sort_order] = np.cumsum(run_start_mask(keys), dtype=np.int32) - 1
    responses = responses.sort_by("shard")
    spares = from_binary_array(responses["spares"])[0]
    backoffs = from_binary_array(responses["backoffs"], np.float32)[0]
    return NgramEntries(
        unpack_varints(responses["counts"]), spares, backoffs, entry_indices
    )
