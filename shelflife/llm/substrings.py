"""Substring deduplication: remove passages that occur in an earlier document, using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains a complete block.

1. Anchor: index the blocks, then probe the index with every word n-gram of the same length.
2. Extend: expand both sides of each hit to every full window that contains it. A window is a duplicate if it
   also occurs in a document with a smaller id, and overlapping duplicates merge into maximal spans. Only the
   minimum id per window is needed, which avoids pairwise comparison of a passage's copies.

Both steps shuffle packed lists of hashes, bucketed by hash. Duplicates within a text slice are resolved map-side
and their key is sent to its bucket only once, so even a passage shared by most documents causes no skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelflife.llm.arrays import (
    sizes_to_offsets,
    distinct_per_row,
    from_list_array,
    sizes_to_row_indices,
    run_offsets,
    run_start_mask,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from shelflife.llm.documents import select_docs_with_id, estimate_num_partitions
from shelflife.llm.tasks import iter_text_slices
from shelflife.llm.words import Words, mix64, rolling_hashes
from shelflife.sources.scratch import materialize

WINDOW_WORDS = 13

# Bytes of input text per hash bucket.
BUCKET_BYTES = 8 << 20

_SLICE_BYTES = 2 << 20
_INDEXED, _PROBE, _SETTLED = range(3)
_N_ROLES = 3
_POSITIONS_SCHEMA = "bucket LONG, role LONG, doc_ids ARRAY<LONG>, positions ARRAY<INT>"
_RESULT_SCHEMA = "doc_id LONG, n_words LONG, n_removed LONG, removed ARRAY<STRUCT<start: LONG, end: LONG>>, text STRING"


def _pack_entries(
    roles: np.ndarray,
    partition_hashes: np.ndarray | int,
    n_buckets: int,
    **columns: np.ndarray,
) -> pa.RecordBatch:
    """Pack entries into one row of lists per bucket and role. Settled entries only pass through, so bucket them by doc id."""
    partition_hashes = np.where(
        roles == _SETTLED, mix64(columns["doc_ids"].view(np.uint64)), partition_hashes
    )
    group_ids = ((partition_hashes >> 32) * np.uint64(n_buckets) >> 32).view(
        np.int64
    ) * _N_ROLES + roles
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(n_buckets * _N_ROLES)), kind="stable"
    )
    offsets = run_offsets(group_ids[order])
    bucket, role = np.divmod(group_ids[order[offsets[:-1]]], _N_ROLES)
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket, "role": role, **list_columns})


def _group_positions_by_document(bucket: pa.Table) -> pa.Table:
    doc_ids = from_list_array(bucket["doc_ids"])[0]
    positions = from_list_array(bucket["positions"])[0]
    order = np.argsort(doc_ids)
    offsets = run_offsets(doc_ids[order])
    distinct_positions, _, distinct_offsets = distinct_per_row(
        positions[order], offsets
    )
    return pa.table(
        {
            "doc_id": doc_ids[order[offsets[:-1]]],
            "positions": to_list_array(distinct_positions, distinct_offsets),
        }
    )


def _select_positions(
    entries: DataFrame, predicate: Callable[..., np.ndarray], n_buckets: int
) -> DataFrame:
    """Return per-document `positions` of the entries that are settled or satisfy `predicate` within their bucket."""

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        keys, sizes = from_list_array(bucket["keys"])
        roles = np.repeat(np.asarray(bucket["role"], np.int8), sizes)
        doc_ids = from_list_array(bucket["doc_ids"])[0]
        is_selected = roles == _SETTLED
        is_unresolved = ~is_selected
        is_selected[is_unresolved] = predicate(
            keys[is_unresolved], roles[is_unresolved], doc_ids[is_unresolved]
        )
        doc_ids = doc_ids[is_selected]
        positions = from_list_array(bucket["positions"])[0][is_selected]
        return pa.table(
            _pack_entries(
                np.full(len(doc_ids), _SETTLED),
                0,
                n_buckets,
                doc_ids=doc_ids,
                positions=positions,
            )
        )

    selected_entries = entries.groupBy("bucket").applyInArrow(
        filter_bucket, _POSITIONS_SCHEMA
    )
    return materialize(
        selected_entries.groupBy("bucket").applyInArrow(
            _group_positions_by_document, "doc_id LONG, positions ARRAY<INT>"
        ),
        "found",
    )


def _is_hit(keys: np.ndarray, roles: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Return a mask of probes that match an indexed block and indexed blocks that match another entry."""
    codes = pd.factorize(keys)[0]
    return ((np.bincount(codes) > 1) & (np.bincount(codes, roles == _INDEXED) > 0))[
        codes
    ]


def _has_earlier_duplicate(
    keys: np.ndarray, _: np.ndarray | None, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of entries whose key also occurs in a document with a smaller id."""
    codes, distinct_keys = pd.factorize(keys)
    min_doc_ids = np.full(len(distinct_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _proximity_mask(
    batch: pa.RecordBatch, words: Words, before: int, after: int
) -> np.ndarray:
    """Return a mask of the words within `[position - before, position + after]` for any of the batch's `positions`."""
    positions, sizes = from_list_array(batch["positions"])
    word_indices = positions + np.repeat(words.bounds[:-1], sizes)
    n_words = len(words.starts)
    start_counts = np.bincount(
        np.maximum(word_indices - before, 0), minlength=n_words + 1
    )
    return (
        np.cumsum(
            start_counts - np.bincount(word_indices + after + 1, minlength=n_words + 1)
        )[:-1]
        > 0
    )


def _find_anchor_hits(docs: DataFrame, block_size: int, n_buckets: int) -> DataFrame:
    """Return the positions of matching indexed blocks and probes in each document.

    Keys keep 32 hash bits in addition to those used for bucketing. A false positive only costs a failed extension.
    """

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            words = Words.split(batch["text"])
            starts, doc_indices = words.windows(block_size)
            hashes = rolling_hashes(words.hashes(), block_size)[starts]
            positions = (starts - words.bounds[doc_indices]).astype(np.int32)
            codes = pd.factorize(hashes)[0]
            first_occurrences = np.flatnonzero(
                run_start_mask(np.maximum.accumulate(codes))
            )
            duplicates = np.flatnonzero(np.bincount(codes)[codes] > 1)
            roles = np.where(
                np.bincount(codes, positions % block_size == 0) > 0, _INDEXED, _PROBE
            )
            output_indices = np.append(first_occurrences, duplicates)
            yield _pack_entries(
                np.append(roles, np.full(len(duplicates), _SETTLED)),
                hashes[output_indices],
                n_buckets,
                doc_ids=np.asarray(batch["doc_id"])[doc_indices[output_indices]],
                positions=positions[output_indices],
                keys=hashes[output_indices].astype(np.int32),
            )

    return _select_positions(
        docs.mapInArrow(generate_probes, f"{_POSITIONS_SCHEMA}, keys ARRAY<INT>"),
        _is_hit,
        n_buckets,
    )


def _find_repeated_windows(
    docs_with_hits: DataFrame, block_size: int, window_size: int, n_buckets: int
) -> DataFrame:
    """Return the start positions of windows that contain an anchor hit and also occur in a document with a smaller id."""

    def extend_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            words = Words.split(batch["text"])
            starts, doc_indices = words.windows(window_size)
            covers_hit = _proximity_mask(batch, words, window_size - block_size, 0)[
                starts
            ]
            starts = starts[covers_hit]
            doc_indices = doc_indices[covers_hit]
            word_hashes = words.hashes()
            keys = rolling_hashes(word_hashes, window_size)[starts].view(np.int64)
            doc_ids = np.asarray(batch["doc_id"])[doc_indices]
            # Bucket by a second hash so the key collision probability does not grow with the corpus.
            yield _pack_entries(
                np.where(_has_earlier_duplicate(keys, None, doc_ids), _SETTLED, _PROBE),
                rolling_hashes(mix64(word_hashes), window_size)[starts],
                n_buckets,
                doc_ids=doc_ids,
                positions=(starts - words.bounds[doc_indices]).astype(np.int32),
                keys=keys,
            )

    return _select_positions(
        docs_with_hits.mapInArrow(
            extend_hits, f"{_POSITIONS_SCHEMA}, keys ARRAY<LONG>"
        ),
        _has_earlier_duplicate,
        n_buckets,
    )


def _remove_windows(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Remove the windows starting at `positions` from each document."""
    words = Words.split(batch["text"])
    is_removed = _proximity_mask(batch, words, 0, window_size - 1)
    doc_indices = sizes_to_row_indices(words.counts)
    runs = run_offsets(2 * doc_indices + is_removed)
    starts = runs[:-1][is_removed[runs[:-1]]]
    ends = runs[1:][is_removed[runs[:-1]]]
    doc_starts = words.bounds[doc_indices[starts]]

    # Include the trailing space in each retained word's byte range.
    byte_offsets = np.column_stack([words.starts, words.ends + 1])[~is_removed].ravel()
    segment_lengths = np.diff(byte_offsets, prepend=0, append=len(words.data))
    data = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 1, segment_lengths)
    ]
    retained_offsets = sizes_to_offsets(~is_removed)[words.bounds]
    retained_text = to_binary_array(
        data, sizes_to_offsets(segment_lengths[1::2])[retained_offsets]
    ).cast(pa.string())
    spans = to_struct_array(start=starts - doc_starts, end=ends - doc_starts)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(retained_offsets),
            "removed": to_list_array(spans, np.searchsorted(starts, words.bounds)),
            "text": pc.ascii_rtrim(retained_text, " "),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of `window_size` words that also occurs in a document with a smaller id.

    Returns one row per `doc_id` with `n_words`, `n_removed`, the maximal `removed` spans as end-exclusive word
    offsets, and the `text` of the remaining words joined by single spaces. Words are split on ASCII whitespace
    and compared by hash, without normalisation. All windows are evaluated against the original input, and passages
    repeated only within one document are kept. A null or blank text has no words and yields an empty string; texts
    are never truncated. Rows with a null id are dropped; duplicate ids are resolved by keeping the maximum
    text. Other columns are ignored, and an empty input yields an empty result.
    """
    docs = select_docs_with_id(docs)
    block_size = (window_size + 1) // 2
    n_buckets = estimate_num_partitions(docs, bucket_bytes)
    docs_with_hits = docs.join(_find_anchor_hits(docs, block_size, n_buckets), "doc_id")
    repeated_windows = _find_repeated_windows(
        docs_with_hits, block_size, window_size, n_buckets
    )
    return docs.join(repeated_windows, "doc_id", "left").mapInArrow(
        lambda batches: (
            _remove_windows(batch, window_size) for batch in iter_text_slices(batches)
        ),
        _RESULT_SCHEMA,
    )
