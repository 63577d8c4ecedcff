"""Deduplicate substrings across the corpus, keeping the first occurrence of each.

Each sliding window of words gets a 64-bit Rabin-Karp hash. Windows are sharded by hash, and every occurrence after the
first is flagged as a duplicate. A window function then merges each document's duplicates into maximal intervals.
Each chunk of documents is deduplicated map-side before the shuffle to limit skew: even a window shared by a third of
the corpus is sent to its shard only once per chunk.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.llm.arrays import (
    to_binary_array,
    to_struct_array,
    sizes_to_offsets,
    from_binary_array,
    mix64,
    get_segment_ids,
    concat_ranges,
    get_run_offsets,
    run_start_mask,
    sort_hashes,
)
from punctuality.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    join_results,
    iter_chunks,
    apply_chunked_udf,
    select_key_and_text,
    map_batches,
    estimate_shard_count,
    document_text,
    expand_struct,
)
from punctuality.llm.parcels import (
    VARINT_BITS,
    pack_varints,
    hash_to_shard,
    unpack_varints,
)
from punctuality.llm.storage import store
from punctuality.llm.words import Words, window_hashes

_DOCUMENT_KEY_DTYPE = np.dtype([("id", np.int64), ("tag", np.int32)])
_PACKED_WINDOWS_SCHEMA = "shard int, hashes binary, steps binary, ids binary, high_ids binary, tags binary, settled binary"


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the text. Words are split on ASCII whitespace and
    compared exactly, and duplicates are detected on the original input. Adds ``removed`` (the intervals from
    ``find_removal_intervals``), ``n_words``, ``n_removed`` and ``kept_text``, which preserves the whitespace after each
    retained word.

    Null, empty and short texts have no windows, so nothing is removed. Duplicate rows count as one document and are not
    deduplicated against each other. See ``punctuality.llm.documents`` for missing ids, shared ids and other columns.
    """
    intervals = find_removal_intervals(documents, window)
    intervals_by_doc = intervals.groupBy(DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )
    # Avoid a broadcast join: the intervals grow with the corpus and are many times larger in memory than on disk.
    joined = join_results(documents, intervals_by_doc.hint("merge")).withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    removal_result = apply_chunked_udf(
        _remove_intervals,
        "n_words long, n_removed long, kept_text string",
        document_text(),
        F.col("removed"),
    )
    return expand_struct(joined, removal_result)


def find_removal_intervals(documents: DataFrame, window: int = 20) -> DataFrame:
    """Return the maximal word intervals to remove: document key, ``start`` (zero-based) and ``end`` (exclusive)."""
    if window < 1:
        raise ValueError("a window has at least one word")
    # Sort for determinism, so that a retried task builds the same chunks and sends each shard the same packed rows.
    sorted_docs = select_key_and_text(documents).sortWithinPartitions(DOCUMENT_KEY)
    packed_windows = map_batches(
        sorted_docs,
        partial(_shard_windows, window, estimate_shard_count(documents)),
        _PACKED_WINDOWS_SCHEMA,
    )
    duplicates = packed_windows.groupBy("shard").applyInArrow(
        _find_duplicate_windows, f"{DOCUMENT_KEY_SCHEMA}, start long, windows long"
    )

    window_spec = Window.partitionBy(DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        duplicates.withColumn("end", F.col("start") + F.col("windows") + (window - 1))
        .withColumn(
            "opening",
            F.when(
                F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
            ),
        )
        .withColumn(
            "opening",
            F.max("opening").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*DOCUMENT_KEY, F.col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
    )
    return store(merged, "removals")


def _shard_windows(
    window: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk's first-occurrence windows by shard, with its duplicates run-length encoded in ``settled``."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        hashes, window_offsets = window_hashes(words.hashes(), words.bounds, window)
        keys = np.rec.fromarrays([chunk["id"], chunk["tag"]], _DOCUMENT_KEY_DTYPE).view(
            np.ndarray
        )
        documents = np.repeat(keys, np.diff(window_offsets))
        row_indices = get_segment_ids(window_offsets)
        starts = concat_ranges(0, np.diff(window_offsets))

        is_duplicate = _duplicate_mask(hashes, documents, starts)
        continues_run = is_duplicate & np.roll(is_duplicate, 1) & (starts > 0)
        output_indices = np.flatnonzero(~continues_run)
        run_lengths = (
            np.diff(output_indices, append=len(hashes)) * is_duplicate[output_indices]
        )
        run_starts = output_indices[run_lengths > 0]
        hashes[run_starts] = mix64(
            mix64(documents["id"][run_starts]) + starts[run_starts].view(np.uint64)
        )

        shard_ids = hash_to_shard(hashes[output_indices], shards)
        order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
        shard_offsets = get_run_offsets(shard_ids[order])
        output_indices = output_indices[order]
        yield pa.record_batch(
            {
                "shard": shard_ids[order[shard_offsets[:-1]]],
                "hashes": to_binary_array(hashes[output_indices], shard_offsets),
                **_encode_positions(
                    keys,
                    row_indices.take(output_indices),
                    starts[output_indices],
                    shard_offsets,
                ),
                "settled": pack_varints(run_lengths[order], shard_offsets),
            }
        )


def _encode_positions(
    keys: np.ndarray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    shard_offsets: np.ndarray,
) -> dict[str, pa.Array]:
    """Delta-encode document ids and window starts, storing each document key once per packed row.

    The lowest bit of a start delta flags the beginning of a new document.
    """
    is_doc_start = run_start_mask(row_indices)
    is_doc_start[shard_offsets[:-1]] = True
    doc_starts = np.flatnonzero(is_doc_start)
    start_deltas = 2 * np.diff(starts, prepend=0)
    start_deltas[doc_starts] = 2 * starts[doc_starts] + 1
    doc_keys = keys.take(row_indices[doc_starts])
    key_offsets = np.searchsorted(doc_starts, shard_offsets)
    id_deltas = np.diff(doc_keys["id"], prepend=0)
    id_deltas[key_offsets[:-1]] = doc_keys["id"][key_offsets[:-1]]
    return {
        "steps": pack_varints(start_deltas, shard_offsets),
        "ids": pack_varints(id_deltas & ((1 << VARINT_BITS) - 1), key_offsets),
        "high_ids": to_binary_array(
            (id_deltas >> VARINT_BITS).astype(np.int8), key_offsets
        ),
        "tags": to_binary_array(doc_keys["tag"], key_offsets),
    }


def _decode_positions(packed_windows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the document key and start position of each window."""
    tags, key_offsets = from_binary_array(packed_windows["tags"], np.int32)
    high_bits = (
        from_binary_array(packed_windows["high_ids"], np.int8)[0].astype(np.int64)
        << VARINT_BITS
    )
    ids = _segmented_cumsum(
        unpack_varints(packed_windows["ids"]) | high_bits, key_offsets
    )
    start_deltas = unpack_varints(packed_windows["steps"])
    doc_offsets = np.flatnonzero(np.append(start_deltas & 1, 1))
    keys = np.rec.fromarrays([ids, tags], _DOCUMENT_KEY_DTYPE).view(np.ndarray)
    return np.repeat(keys, np.diff(doc_offsets)), _segmented_cumsum(
        start_deltas >> 1, doc_offsets
    )


def _segmented_cumsum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a cumulative sum that resets at each segment boundary."""
    prefix_sums = sizes_to_offsets(values)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def _find_duplicate_windows(shard: pa.Table) -> pa.Table:
    hashes, _ = from_binary_array(shard["hashes"], np.uint64)
    (documents, starts), run_lengths = _decode_positions(shard), unpack_varints(
        shard["settled"]
    )
    unresolved = np.flatnonzero(run_lengths == 0)
    run_lengths[unresolved] = _duplicate_mask(
        hashes[unresolved], documents.take(unresolved), starts[unresolved]
    )
    duplicate_indices = np.flatnonzero(run_lengths)
    keys = {name: documents[name][duplicate_indices] for name in DOCUMENT_KEY}
    return pa.table(
        {
            **keys,
            "start": starts[duplicate_indices],
            "windows": run_lengths[duplicate_indices],
        }
    )


def _duplicate_mask(
    hashes: np.ndarray, documents: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Flag windows whose hash also occurs earlier. The same window in a duplicate row does not count as earlier."""
    sorted_hashes, order = sort_hashes(hashes)
    is_first = run_start_mask(sorted_hashes)
    candidates = order[~(is_first & np.roll(is_first, -1))]
    position_columns = (starts, documents["tag"], documents["id"])
    candidates = candidates[
        np.lexsort([column[candidates] for column in (*position_columns, hashes)])
    ]
    group_offsets = get_run_offsets(hashes[candidates])
    first_indices = np.repeat(candidates[group_offsets[:-1]], np.diff(group_offsets))
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[candidates] = np.any(
        [column[candidates] != column[first_indices] for column in position_columns],
        axis=0,
    )
    return is_duplicate


def _remove_intervals(texts: pa.Array, removed: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    data, text_offsets = from_binary_array(texts)
    row_indices = get_segment_ids(sizes_to_offsets(removed.value_lengths().to_numpy()))
    start_word, end_word = (
        words.bounds[row_indices] + field.to_numpy()
        for field in removed.flatten().flatten()
    )

    # Word offsets include one separator space per preceding text, which ``data`` does not contain.
    removal_starts = words.starts[start_word] - row_indices
    removal_sizes = (
        np.minimum(
            np.append(words.starts, len(words.data))[end_word] - row_indices,
            text_offsets[row_indices + 1],
        )
        - removal_starts
    )
    output_sizes = np.diff(text_offsets) - np.bincount(
        row_indices, removal_sizes, len(texts)
    ).astype(np.int64)
    output_texts = to_binary_array(
        np.delete(data, concat_ranges(removal_starts, removal_sizes)),
        sizes_to_offsets(output_sizes),
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        n_removed=np.bincount(row_indices, end_word - start_word, len(texts)).astype(
            np.int64
        ),
        kept_text=output_texts.view(pa.string()),
    )
