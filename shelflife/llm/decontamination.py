"""Detect and remove documents that contain an exact or near-duplicate copy of a benchmark item.

A window with the same word count as an item slides over each document. Its SimHash fingerprint is looked up in
a multi-index of item fingerprints to find all candidates within a Hamming radius. Candidates are verified by
the weighted Jaccard similarity of the two shingle multisets. Words and shingles are weighted by byte length to
downweight runs of short function words. The benchmark is broadcast, so the corpus is scanned without a shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelflife.llm.arrays import (
    sizes_to_offsets,
    find_matching_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from shelflife.llm.documents import broadcast_if_small, estimate_num_partitions, text
from shelflife.llm.tasks import broadcast_model, iter_text_slices
from shelflife.llm.words import Words, rolling_hashes
from shelflife.sources.scratch import materialize

# Bytes of benchmark text to index and broadcast at a time. Each extra partition requires another corpus scan.
PARTITION_BYTES = 4 << 20

_FINGERPRINT_BLOCKS = 8
_WINDOW_BATCH_SIZE = 256
_MATCH_SCHEMA = "text_hash LONG, similarity DOUBLE, start LONG, end LONG"


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching a document window to a benchmark item.

    A window matches if its 64-bit fingerprint differs from the item's in at most `radius` bits and the similarity
    of their `shingle_words`-word shingles is at least `min_similarity`. `skip_hopeless` prunes windows with too
    few benchmark shingles to reach that threshold before fingerprinting; this saves time and never changes the result.

    At similarity 0.5 a window shares about two thirds of its words with the item, giving a mean Hamming distance
    of 17 bits with a standard deviation of 3.5. The default radius is four standard deviations above the mean.
    """

    shingle_words: int = 3
    min_similarity: float = 0.5
    radius: int = 31
    skip_hopeless: bool = True


class _ShingledTexts:
    """Hashes and weights for the words and shingles of a batch of texts. A window is a range of word indices."""

    def __init__(self, texts: pa.Array, width: int):
        self.words = Words.normalised(texts)
        self.width = width
        self.hashes, self.weights = (
            self.words.hashes(),
            self.words.ends - self.words.starts,
        )
        self.shingles = rolling_hashes(self.hashes, width)
        cum_weights = sizes_to_offsets(
            np.append(self.weights, np.zeros(width, np.int64))
        )
        self.shingle_weights = cum_weights[width:] - cum_weights[:-width]

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the 8-byte SimHash of each window's words. Both `starts` and `ends` must be ascending."""
        steps = np.minimum(np.append(starts[1:], ends[-1:]), ends) - starts
        word_indices = concat_ranges(starts, steps)
        offsets = sizes_to_offsets(steps)[:-1]
        bits = (
            np.unpackbits(self.hashes[word_indices].view(np.uint8))
            .view(np.int8)
            .reshape(-1, 64)
        )
        bit_sums = np.zeros((len(word_indices) + 1, 64), np.int32)
        np.cumsum(
            (2 * bits - 1) * self.weights[word_indices, None].astype(np.int32),
            axis=0,
            out=bit_sums[1:],
        )
        return np.packbits(
            bit_sums[offsets + ends - starts] > bit_sums[offsets], axis=1
        )

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        span = slice(start, end - self.width + 1)
        bag = Counter()
        for shingle, weight in zip(
            self.shingles[span].tolist(), self.shingle_weights[span].tolist()
        ):
            bag[shingle] += weight
        return bag


def _block_keys(fingerprints: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Pack the window size, byte index and byte value into a multi-index key for each fingerprint byte."""
    return (
        sizes * _FINGERPRINT_BLOCKS + np.arange(_FINGERPRINT_BLOCKS)
    ) << 8 | fingerprints


class _ItemIndex:
    """One benchmark partition, indexed by fingerprint block and by shingle."""

    def __init__(self, texts: pa.Array, config: ContaminationConfig):
        self.leak = config
        self.items = _ShingledTexts(texts, config.shingle_words)
        offsets = self.items.words.bounds
        sizes = self.items.words.counts
        self.sizes = np.unique(sizes[sizes >= config.shingle_words])
        self.fingerprints = np.vstack(
            [
                self.items.fingerprints(offsets[:-1][batch], offsets[1:][batch])
                for batch in _batch_slices(len(sizes))
            ]
        )
        # By the pigeonhole principle, fingerprints within the radius differ by at most radius // 8 bits in some block.
        self.flips = np.flatnonzero(
            np.bitwise_count(np.arange(256)) <= config.radius // _FINGERPRINT_BLOCKS
        )
        keys = _block_keys(self.fingerprints, sizes[:, None]).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.item_of_key = order // _FINGERPRINT_BLOCKS

        starts, item_indices = self.items.words.windows(config.shingle_words)
        postings = np.unique(
            np.column_stack(
                [self.items.shingles[starts].view(np.int64), sizes[item_indices]]
            ),
            axis=0,
        )
        self.uses = run_offsets(postings[:, 0])
        self.size_of_use = postings[:, 1]
        self.known = pd.Index(postings[self.uses[:-1], 0])

    def _windows(
        self, docs: _ShingledTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield window batches as (item size, document indices, starts, ends). A shorter text forms one window."""
        shingle_ids = self.known.get_indexer(docs.shingles.view(np.int64))
        positions = np.flatnonzero(shingle_ids >= 0)
        n_postings = np.diff(self.uses)[shingle_ids[positions]]
        positions, sizes = (
            np.repeat(positions, n_postings),
            self.size_of_use[
                concat_ranges(self.uses[shingle_ids[positions]], n_postings)
            ],
        )
        offsets = docs.words.bounds
        cum_weights = sizes_to_offsets(docs.shingle_weights)
        for size in self.sizes.tolist():
            hits = positions[sizes == size]
            n_starts = np.minimum(np.diff(hits, prepend=-1), size)
            starts = (
                concat_ranges(hits - n_starts + 1, n_starts)
                if self.leak.skip_hopeless
                else np.arange(offsets[-1])
            )
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            ends = np.minimum(starts + size, offsets[doc_indices + 1])
            shingle_ends = np.maximum(ends - docs.width + 1, starts)
            is_candidate = (shingle_ends > starts) & (
                (ends - starts == size) | (starts == offsets[doc_indices])
            )
            if self.leak.skip_hopeless:
                cum_hit_weights = sizes_to_offsets(docs.shingle_weights[hits])
                hit_weights = (
                    cum_hit_weights[np.searchsorted(hits, shingle_ends)]
                    - cum_hit_weights[np.searchsorted(hits, starts)]
                )
                is_candidate &= hit_weights + 1 > self.leak.min_similarity * (
                    cum_weights[shingle_ends] - cum_weights[starts]
                )
            candidates = np.flatnonzero(is_candidate)
            for batch in _batch_slices(len(candidates)):
                yield size, doc_indices[candidates[batch]], starts[
                    candidates[batch]
                ], ends[candidates[batch]]

    def _within_radius(self, fingerprints: np.ndarray, size: int) -> list[list[int]]:
        """Return [distance, window index, item index] for items of this size within the radius, nearest first."""
        keys, key_indices = np.unique(
            _block_keys(fingerprints, size).ravel(), return_inverse=True
        )
        probes, entries = find_matching_indices(
            (keys[:, None] ^ self.flips).ravel(), self.keys
        )
        blocks, hits = find_matching_indices(key_indices, probes // len(self.flips))
        pairs = np.sort(
            blocks // _FINGERPRINT_BLOCKS * len(self.fingerprints)
            + self.item_of_key[entries[hits]]
        )
        windows, items = np.divmod(pairs[run_start_mask(pairs)], len(self.fingerprints))
        distances = np.bitwise_count(
            fingerprints[windows] ^ self.fingerprints[items]
        ).sum(axis=1, dtype=np.int64)
        candidates = np.column_stack([distances, windows, items])[
            distances <= self.leak.radius
        ]
        return candidates[np.argsort(candidates[:, 0], kind="stable")].tolist()

    def matches(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Map each matching (document index, item index) pair to its best window's (similarity, start, end)."""
        docs = _ShingledTexts(texts, self.leak.shingle_words)
        best_matches = {}
        item_offsets = self.items.words.bounds
        get_item_bag = cache(
            lambda item_idx: self.items.bag(*item_offsets[item_idx : item_idx + 2])
        )
        for size, doc_indices, starts, ends in self._windows(docs):
            bags = list(map(docs.bag, starts, ends))
            for _, window_idx, item_idx in self._within_radius(
                docs.fingerprints(starts, ends), size
            ):
                window_bag = bags[window_idx]
                item_bag = get_item_bag(item_idx)
                if self.leak.min_similarity > 0 and window_bag.keys().isdisjoint(
                    item_bag
                ):
                    continue
                pair, start, end = (
                    (doc_indices[window_idx], item_idx),
                    starts[window_idx],
                    ends[window_idx],
                )
                current_best = best_matches.get(
                    pair, (self.leak.min_similarity, -np.inf)
                )
                if current_best[0] < 1 or pair not in best_matches:
                    overlap = (window_bag & item_bag).total()
                    doc_offset = docs.words.bounds[doc_indices[window_idx]]
                    candidate = (
                        overlap / (window_bag.total() + item_bag.total() - overlap),
                        doc_offset - start,
                        end - doc_offset,
                    )
                    if candidate > current_best:
                        best_matches[pair] = candidate
        return {
            pair: (similarity, -negated_start, end)
            for pair, (similarity, negated_start, end) in best_matches.items()
        }


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _WINDOW_BATCH_SIZE)
        for start in range(0, count, _WINDOW_BATCH_SIZE)
    )


def _scan_benchmark_partition(
    docs: DataFrame, items_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Match all documents against one benchmark partition and materialize the result."""
    spark = docs.sparkSession
    items_table = items_df.toArrow()
    schema = StructType(
        [
            docs.schema["doc_id"],
            items_df.schema["item_id"],
            *StructType.fromDDL(_MATCH_SCHEMA),
        ]
    )
    if not len(items_table):
        return spark.createDataFrame([], schema).limit(0)
    broadcast_index = broadcast_model(
        spark,
        (
            items_table["item_id"].combine_chunks(),
            _ItemIndex(items_table["text"].combine_chunks(), config),
        ),
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, index = broadcast_index.value
        for batch in iter_text_slices(batches, 2 << 20):
            if matches := index.matches(batch["text"]):
                doc_indices, item_indices = map(list, zip(*matches))
                keys = [
                    batch["doc_id"].take(doc_indices),
                    item_ids.take(item_indices),
                    batch["text_hash"].take(doc_indices),
                ]
                yield pa.record_batch(
                    [*keys, *map(pa.array, zip(*matches.values()))], schema.names
                )

    matches_df = materialize(docs.mapInArrow(scan_batches, schema), "leaks")
    broadcast_index.unpersist()
    return matches_df


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Return one row per matching document and benchmark item. `benchmark` needs `item_id` and `text` columns.

    The output has `doc_id`, `item_id`, `text_hash`, and the `similarity`, `start` and exclusive `end` (word
    indices) of the most similar window. Ties go to the earliest window. Case and punctuation are ignored.
    Documents and items whose text is null or shorter than one shingle never match, and long texts are not
    truncated. Rows are evaluated independently, even with duplicate or null ids. Other columns are ignored,
    and either input may be empty.
    """
    docs = docs.select(
        "doc_id", text().alias("text"), xxhash64("text").alias("text_hash")
    )
    items_df = benchmark.select("item_id", text().alias("text")).distinct()
    n_partitions = estimate_num_partitions(items_df, partition_bytes)
    partition_id = pmod(xxhash64("item_id", "text"), lit(n_partitions))
    return reduce(
        DataFrame.union,
        (
            _scan_benchmark_partition(docs, items_df.where(partition_id == i), config)
            for i in range(n_partitions)
        ),
    )


def _doc_join_condition(docs: DataFrame, matches_df: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(matches_df["doc_id"]) & (
        xxhash64(docs["text"]) == matches_df["text_hash"]
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, sorted `item_ids` and highest `similarity` (0 if no match)."""
    matches_df = find_contamination(docs, benchmark, config)
    summary_df = matches_df.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    docs = docs.select("doc_id", "text")
    summary_df = broadcast_if_small(summary_df, matches_df.count())
    return docs.join(summary_df, _doc_join_condition(docs, summary_df), "left").select(
        docs["doc_id"],
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    matches_df = find_contamination(docs, benchmark, config).select(
        "doc_id", "text_hash"
    )
    matches_df = broadcast_if_small(matches_df, matches_df.count())
    return docs.join(matches_df, _doc_join_condition(docs, matches_df), "left_anti")
