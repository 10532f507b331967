"""Exact BM25 top-k search on a sharded inverted index, pruned by block-max WAND.

Documents are partitioned into shards of bounded size, and queries into blocks. Each query block runs against each
shard using the global document count, mean length and document frequencies, so scores are comparable across
shards and per-shard top-k results merge exactly. Shards are searched in waves of increasing size: a query's k-th
best score so far is its initial pruning threshold in the next wave.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    lit,
    log,
    map_from_entries,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from shelflife.llm.arrays import (
    sizes_to_offsets,
    distinct_per_row,
    find_matching_indices,
    sizes_to_row_indices,
    concat_ranges,
    run_offsets,
    to_binary_array,
)
from shelflife.llm.documents import select_docs_with_id, estimate_num_partitions
from shelflife.llm.tasks import iter_text_slices
from shelflife.llm.words import Words
from shelflife.sources.scratch import materialize

SHARD_BYTES = 32 << 20

# Shard arrays are stored as raw bytes. Documents with similar terms get adjacent slots, which keeps block-max
# bounds tight. `slots` and `counts` hold the posting lists concatenated in term order, each array using the
# smallest unsigned dtype that fits.
_ARRAY_DTYPES = {
    "doc_ids": "<i8",
    "lengths": "<i4",
    "terms": "<i8",
    "list_sizes": "<i4",
}
_POSTING_ARRAYS = ("slots", "counts")
_SHARD_SCHEMA = "shard LONG, n_docs LONG, n_words LONG, " + ", ".join(
    f"{name} BINARY" for name in (*_ARRAY_DTYPES, *_POSTING_ARRAYS)
)
_HIT_SCHEMA = "block LONG, query_id LONG, doc_id LONG, score DOUBLE"

# Deliberately not an `np.dtype`: a dtype unpickled on the executors would put `np.add.at` on a much slower path.
_POSTING_DTYPE = [("slot", "<i8"), ("score", "<f8")]

_BLOCK_SLOTS = 256
_LONG_LIST_FRACTION = 1 / 12
_LONG_LIST_CELLS = 10 << 20
_QUERY_BATCH_SIZE = 256
_MAX_SCORE_ACCUMULATORS = 3 << 20
_POSTING_BATCH_SIZE = 1 << 16
_ROUND_GROWTH_FACTOR = 8

# Gathering the queries that cannot skip a block is only faster when they make up less than this fraction of a batch.
_GATHER_FRACTION = 3 / 4

# Slots are assigned by similarity over this many of a shard's most frequent terms, reduced with PCA.
_SIMILARITY_TERMS = 512
_SIMILARITY_COMPONENTS = 16
_SIMILARITY_MAX_CELLS = 6 << 20

# Term scores are quantised to this unit, so sums are exact in any order and identical documents tie exactly.
_SCORE_UNIT = 2.0**-30


@dataclass(frozen=True)
class Bm25Config:
    """BM25 parameters: `k1` controls term frequency saturation and `b` controls length normalisation."""

    k1: float = 1.2
    b: float = 0.75


def _pca_project(points: np.ndarray, n_components: int) -> np.ndarray:
    """Centre the points in place and return their projection onto the top principal components."""
    points -= points.mean(axis=0)
    return points @ np.linalg.eigh((points.T @ points).astype(float))[1][
        :, -n_components:
    ].astype(points.dtype)


def _order_by_bisection(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order `indices` by recursive bisection so that each block contains nearby points."""
    n_blocks = -(-len(indices) // _BLOCK_SLOTS)
    if n_blocks < 2:
        return indices
    projection = _pca_project(points[indices], 1).ravel()
    order = np.argsort(projection)
    splits = _BLOCK_SLOTS * np.arange(max(1, n_blocks // 10), n_blocks - n_blocks // 10)
    separation = projection[order].cumsum()[splits - 1] ** 2 / (
        splits * (len(indices) - splits)
    )
    return np.concatenate(
        [
            _order_by_bisection(points, part)
            for part in np.split(indices[order], [splits[separation.argmax()]])
        ]
    )


def _order_by_similarity(
    n_docs: int, doc_indices: np.ndarray, list_offsets: np.ndarray
) -> np.ndarray:
    """Order documents by similarity of their frequent terms. `list_offsets` delimits each term's `doc_indices`."""
    term_doc_matrix = np.zeros(
        (np.clip(_SIMILARITY_MAX_CELLS // n_docs, 1, _SIMILARITY_TERMS), n_docs),
        np.float32,
    )
    for row, term in zip(term_doc_matrix, np.argsort(-np.diff(list_offsets))):
        row[doc_indices[list_offsets[term] : list_offsets[term + 1]]] = 1
    return _order_by_bisection(
        _pca_project(term_doc_matrix.T, _SIMILARITY_COMPONENTS), np.arange(n_docs)
    )


def _iter_term_counts(shard: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in iter_text_slices(shard.to_batches()):
        words = Words.normalised(batch["text"])
        terms, counts, offsets = distinct_per_row(
            words.hashes().view(np.int64), words.bounds
        )
        yield terms, _downcast(counts), np.diff(offsets), words.counts


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _build_shard_index(shard: pa.Table) -> pa.Table:
    terms, counts, n_terms, lengths = map(
        np.concatenate, zip(*_iter_term_counts(shard))
    )
    term_order = np.argsort(terms)
    terms = terms[term_order]
    doc_indices = np.repeat(_downcast(np.arange(len(lengths))), n_terms)[term_order]
    list_offsets = run_offsets(terms)
    slot_order = _order_by_similarity(len(lengths), doc_indices, list_offsets)
    arrays = {
        "doc_ids": np.asarray(shard["doc_id"])[slot_order],
        "lengths": lengths[slot_order],
        "terms": terms[list_offsets[:-1]],
        "list_sizes": np.diff(list_offsets),
        "slots": _downcast(np.argsort(slot_order))[doc_indices],
        "counts": counts[term_order],
    }
    packed = {
        name: [array.astype(_ARRAY_DTYPES.get(name, f"<u{array.itemsize}")).tobytes()]
        for name, array in arrays.items()
    }
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "n_docs": [len(lengths)],
            "n_words": [lengths.sum()],
            **packed,
        }
    )


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build an inverted index with one row per shard of about `shard_bytes` of text.

    Terms are lowercased alphanumeric tokens, stored as 64-bit hashes. Shards contain no global statistics, so
    indexes built from separate deliveries can be unioned and searched together. A null or blank text counts as a
    document with no terms, and texts are never truncated. Rows with a null id are dropped; duplicate ids are
    resolved by keeping the maximum text. Other columns are ignored.
    """
    docs = select_docs_with_id(docs)
    sharded_docs = docs.withColumn(
        "shard",
        pmod(xxhash64("doc_id"), lit(estimate_num_partitions(docs, shard_bytes))),
    )
    shards = sharded_docs.groupBy("shard").applyInArrow(
        _build_shard_index, _SHARD_SCHEMA
    )
    wave = ceil(log(float(_ROUND_GROWTH_FACTOR), col("shard") + 1))
    return materialize(
        shards.withColumn("wave", wave), "index", ["wave"], maxRecordsPerFile=1
    )


def _unpack_shard(row: pa.StructScalar) -> dict[str, np.ndarray]:
    arrays = {
        name: np.frombuffer(row[name].as_buffer(), dtype)
        for name, dtype in _ARRAY_DTYPES.items()
        if name in row
    }
    n_postings = arrays["list_sizes"].sum()
    for name, data in (
        (name, row[name].as_buffer()) for name in _POSTING_ARRAYS if name in row
    ):
        arrays[name] = np.frombuffer(
            data, f"<u{data.size // n_postings if n_postings else 1}"
        )
    return arrays


def _extract_shard_vocabulary(index: DataFrame) -> DataFrame:
    """Return one row per shard and `term`, with the term's document frequency within that shard."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            terms, list_sizes = _unpack_shard(row).values()
            yield pa.record_batch(
                {
                    "shard": pa.repeat(row["shard"], len(terms)),
                    "term": terms,
                    "n": list_sizes,
                }
            )

    return index.select("shard", "terms", "list_sizes").mapInArrow(
        explode_terms, "shard LONG, term LONG, n INT"
    )


def _compute_document_frequencies(
    index: DataFrame, query_blocks: DataFrame
) -> DataFrame:
    """Compute the global document frequencies of each query block's terms, packed in term order."""

    def pack_frequencies(block: pa.Table) -> pa.Table:
        frequencies = np.asarray(block["frequency"].fill_null(0))[
            np.argsort(block["term"])
        ]
        return pa.table(
            {
                "shard": block["shard"][:1],
                "frequencies": [frequencies.astype("<i8").tobytes()],
            }
        )

    global_frequencies = (
        _extract_shard_vocabulary(index)
        .groupBy("term")
        .agg(F.sum("n").alias("frequency"))
    )
    query_terms = (
        _extract_shard_vocabulary(query_blocks)
        .drop("n")
        .join(global_frequencies, "term", "left")
    )
    return materialize(
        query_terms.groupBy("shard").applyInArrow(
            pack_frequencies, "shard LONG, frequencies BINARY"
        ),
        "frequencies",
    )


def _compute_bm25_scores(
    weights: np.ndarray, counts: np.ndarray, length_norms: np.ndarray
) -> np.ndarray:
    """Compute quantised BM25 scores from term weights, term frequencies and document length norms."""
    units = weights / _SCORE_UNIT * counts
    units /= length_norms + np.maximum(counts, 1)
    return np.multiply(np.ceil(units, out=units), _SCORE_UNIT, out=units)


def _renumber_lists(selected: np.ndarray, n_lists: int) -> np.ndarray:
    """Map each posting list to its index in `selected`, or to the sentinel `len(selected)` if it is absent."""
    new_ids = np.full(n_lists, len(selected), np.int32)
    new_ids[selected] = np.arange(len(selected))
    return new_ids


class _DenseBlock:
    """The long posting lists of one block of slots, as a dense matrix with a row per list and a column per slot."""

    def __init__(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        counts: np.ndarray,
        length_norms: np.ndarray,
    ):
        self.lists = list_ids
        self._weights = weights[:, None]
        self._counts = counts
        self._damping = length_norms
        # Upper bounds are summed in float32, so inflate them by more than the worst-case rounding error.
        inflated_weights = (
            self._weights * (1 + (len(list_ids) + 8) * 2.0**-23)
        ).astype(np.float32)
        counts = counts.astype(np.float32)
        self.bounds = (
            inflated_weights
            * counts
            / (length_norms.astype(np.float32) + np.maximum(counts, 1))
            + 2 * _SCORE_UNIT
        )

    def scores(self, columns: np.ndarray) -> np.ndarray:
        """Compute exact scores for the given columns."""
        return _compute_bm25_scores(
            self._weights, self._counts.take(columns, axis=1), self._damping[columns]
        )


class _ScoredPostingLists:
    """A shard's posting lists with their BM25 scores, plus block-max bounds for the long lists.

    A list is long within a block if it covers enough of the block's documents, subject to a memory limit. Its
    postings in the remaining blocks form a short list. Short lists are stored as bytes, which are fastest to concatenate.
    Lists with zero weight are not used by any query and are skipped.
    """

    def __init__(
        self,
        shard: dict[str, np.ndarray],
        weights: np.ndarray,
        length_norms: np.ndarray,
    ):
        self.doc_ids = shard["doc_ids"]
        self.n_slots = len(length_norms) + -len(length_norms) % _BLOCK_SLOTS
        is_short = self._fill_blocks(
            shard,
            weights,
            np.resize(length_norms, self.n_slots).reshape(-1, _BLOCK_SLOTS),
        )
        offsets = sizes_to_offsets(shard["list_sizes"])
        self.packed = np.empty(len(weights), object)
        for start, end in pairwise(run_offsets(offsets[:-1] // _POSTING_BATCH_SIZE)):
            posting_weights = np.repeat(
                weights[start:end], shard["list_sizes"][start:end]
            )
            short_indices = np.flatnonzero(
                is_short[offsets[start] : offsets[end]] & (posting_weights > 0)
            )
            slots, counts = (
                shard[name][offsets[start] :].take(short_indices)
                for name in _POSTING_ARRAYS
            )
            postings = np.empty(len(short_indices), _POSTING_DTYPE)
            postings["slot"], postings["score"] = slots, _compute_bm25_scores(
                posting_weights.take(short_indices), counts, length_norms.take(slots)
            )
            short_offsets = np.searchsorted(
                short_indices, offsets[start : end + 1] - offsets[start]
            )
            self.packed[start:end] = to_binary_array(
                postings, postings.itemsize * short_offsets
            ).to_numpy(zero_copy_only=False)

    def _fill_blocks(
        self,
        shard: dict[str, np.ndarray],
        weights: np.ndarray,
        length_norms: np.ndarray,
    ) -> np.ndarray:
        """Build dense blocks from the long lists and return a mask of the postings that remain in short lists.

        `self.number` assigns a unique id to each list that is long in at least one block.
        """
        sizes = shard["list_sizes"]
        n_blocks = len(length_norms)
        frequent_terms = np.flatnonzero(
            (sizes > _LONG_LIST_FRACTION * _BLOCK_SLOTS) & (weights > 0)
        )
        frequent_terms = frequent_terms[
            np.argsort(-sizes[frequent_terms])[
                : _MAX_SCORE_ACCUMULATORS // max(n_blocks, _QUERY_BATCH_SIZE)
            ]
        ]
        cells = np.repeat(_renumber_lists(frequent_terms, len(sizes)) * n_blocks, sizes)
        cells += shard["slots"].astype(np.int32) // _BLOCK_SLOTS
        posting_counts = (
            np.bincount(cells, minlength=(len(frequent_terms) + 1) * n_blocks)
            .reshape(-1, n_blocks)
            .T
        )
        # Long documents contain many rarely queried terms, so require a higher density in their blocks.
        block_totals = posting_counts.sum(axis=1, keepdims=True) + 1
        densities = posting_counts[:, :-1] / (
            _BLOCK_SLOTS * np.sqrt(block_totals / block_totals.mean())
        )
        block_ids, list_ids = np.nonzero(densities > _LONG_LIST_FRACTION)
        selected = np.sort(
            np.argsort(-densities[block_ids, list_ids])[
                : _LONG_LIST_CELLS // _BLOCK_SLOTS
            ]
        )
        block_ids, list_ids = block_ids[selected], list_ids[selected]

        # All short-list postings are written to a dummy last row.
        starts = np.full(posting_counts.T.shape, len(selected) * _BLOCK_SLOTS, np.int32)
        starts[list_ids, block_ids] = np.arange(len(selected)) * _BLOCK_SLOTS
        starts -= np.arange(n_blocks, dtype=np.int32) * _BLOCK_SLOTS
        cells = starts.ravel()[cells] + shard["slots"]
        counts = np.zeros((len(selected) + 1, _BLOCK_SLOTS), shard["counts"].dtype)
        counts.ravel()[cells] = shard["counts"]

        long_lists, long_ids = np.unique(frequent_terms[list_ids], return_inverse=True)
        row_slices = (
            slice(*bounds)
            for bounds in pairwise(np.searchsorted(block_ids, np.arange(n_blocks + 1)))
        )
        self.number, weights = (
            _renumber_lists(long_lists, len(sizes)),
            weights[long_lists[long_ids]],
        )
        self.blocks = [
            _DenseBlock(long_ids[rows], weights[rows], counts[rows], norms)
            for rows, norms in zip(row_slices, length_norms)
        ]
        self.block_max = np.zeros((n_blocks, len(long_lists) + 1), np.float32)
        for maxima, block in zip(self.block_max, self.blocks):
            maxima[block.lists] = block.bounds.max(axis=1)
        return cells >= len(selected) * _BLOCK_SLOTS

    def _short_sums(
        self, list_ids: np.ndarray, query_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return short-list score sums indexed by (query, block, slot in block), and their per-block maxima."""
        sums = np.empty((len(query_sizes), self.n_slots))
        maxima = np.empty((len(query_sizes), len(self.blocks)))
        block_starts = np.arange(0, self.n_slots, _BLOCK_SLOTS)
        for row, row_maxima, (start, end) in zip(
            sums, maxima, pairwise(sizes_to_offsets(query_sizes).tolist())
        ):
            postings = np.frombuffer(
                b"".join(self.packed.take(list_ids[start:end]).tolist()), _POSTING_DTYPE
            )
            row.fill(0)
            np.add.at(row, postings["slot"], postings["score"])
            np.maximum.reduceat(row, block_starts, out=row_maxima)
        return sums.reshape(len(query_sizes), -1, _BLOCK_SLOTS), maxima

    def search(
        self,
        list_ids: np.ndarray,
        query_sizes: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> tuple:
        """Return each query's top k documents that meet its threshold, as query indices, document ids and scores.

        Query i uses the next `query_sizes[i]` entries of `list_ids`. Instead of advancing cursors, all queries scan the
        shard together block by block, in descending order of total upper bound. A query skips a block if the sum of its
        lists' block maxima is below its threshold. Otherwise, a slot is a pivot if its own upper bound meets the
        threshold. Only pivots are scored exactly, and their scores raise the thresholds for the next block.
        """
        short_scores, short_maxima = self._short_sums(list_ids, query_sizes)
        term_query_matrix = np.zeros(
            (self.block_max.shape[1], len(query_sizes)), np.float32
        )
        term_query_matrix[self.number[list_ids], sizes_to_row_indices(query_sizes)] = 1
        block_bounds = short_maxima + (self.block_max @ term_query_matrix).T

        # Running top-k scores per query. Column 0 holds the lowest, which is the query's current threshold.
        top_scores = np.repeat(thresholds[:, None], k, axis=1)
        hits = [(query_sizes[:0], self.doc_ids[:0], thresholds[:0])]
        for block_id in np.argsort(-block_bounds.sum(axis=0)).tolist():
            block = self.blocks[block_id]
            active_queries = np.flatnonzero(
                block_bounds[:, block_id] >= top_scores[:, 0]
            )
            if not len(active_queries):
                continue
            term_mask = term_query_matrix.take(block.lists, axis=0)
            if len(active_queries) < _GATHER_FRACTION * len(query_sizes):
                slot_bounds = term_mask.take(active_queries, axis=1).T @ block.bounds
            else:
                slot_bounds = (term_mask.T @ block.bounds)[active_queries]
            unpruned = np.flatnonzero(
                slot_bounds.max(axis=1) + short_maxima[active_queries, block_id]
                >= top_scores[active_queries, 0]
            )
            active_queries = active_queries[unpruned]
            is_pivot = (
                short_scores[active_queries, block_id] + slot_bounds[unpruned]
                >= top_scores[active_queries, :1]
            )
            if not is_pivot.any():
                continue
            pivot_queries = active_queries[is_pivot.any(axis=1)]
            pivots = np.flatnonzero(is_pivot.any(axis=0))
            exact_scores = short_scores[
                pivot_queries[:, None], block_id, pivots
            ] + term_mask.take(pivot_queries, axis=1).T @ block.scores(pivots)
            top_scores[pivot_queries] = np.partition(
                np.hstack([top_scores[pivot_queries], exact_scores]), -k
            )[:, -k:]
            query_indices, pivot_indices = np.nonzero(
                exact_scores >= top_scores[pivot_queries, :1]
            )
            hits.append(
                (
                    pivot_queries[query_indices],
                    self.doc_ids[block_id * _BLOCK_SLOTS + pivots[pivot_indices]],
                    exact_scores[query_indices, pivot_indices],
                )
            )

        query_indices, doc_ids, scores = map(np.concatenate, zip(*hits))
        top_k = np.lexsort((doc_ids, -scores, query_indices))[
            concat_ranges(0, np.bincount(query_indices)) < k
        ]
        return query_indices[top_k], doc_ids[top_k], scores[top_k]


def _group_lists_by_query(
    queries: dict[str, np.ndarray], term_indices: np.ndarray, list_ids: np.ndarray
) -> tuple:
    """Return posting list ids grouped by query, with offsets. Query `term_indices` map to the shard's `list_ids`."""
    is_matched = np.bincount(term_indices, minlength=len(queries["terms"])) > 0
    query_indices = queries["slots"][np.repeat(is_matched, queries["list_sizes"])]
    pairs = np.left_shift(query_indices, 32, dtype=np.int64)
    pairs |= np.repeat(list_ids.astype(np.int32), queries["list_sizes"][term_indices])
    pairs.sort()
    return pairs.astype(np.int32), np.searchsorted(
        pairs, np.arange(len(queries["doc_ids"]) + 1) << 32
    )


def _get_score_thresholds(block: pa.StructScalar, query_ids: np.ndarray) -> np.ndarray:
    """Return each query's k-th best score from earlier waves, defaulting to the minimum possible score."""
    if not block["thresholds"].is_valid:
        return np.full(len(query_ids), _SCORE_UNIT)
    ids, scores = block["thresholds"].values.flatten()
    return np.asarray(scores.take(pc.index_in(query_ids, ids)).fill_null(_SCORE_UNIT))


@dataclass(frozen=True)
class _Searcher:
    """Runs query blocks against shards using global corpus statistics."""

    k: int
    bm25: Bm25Config
    n_docs: int
    mean_length: float

    def _scored(
        self,
        shard: dict[str, np.ndarray],
        list_ids: np.ndarray,
        frequencies: np.ndarray,
    ) -> _ScoredPostingLists:
        """Score the given posting lists of a shard with BM25."""
        k1 = self.bm25.k1
        b = self.bm25.b
        weights = np.zeros(len(shard["terms"]))
        weights[list_ids] = np.log1p(
            (self.n_docs - frequencies + 0.5) / (frequencies + 0.5)
        ) * (k1 + 1)
        return _ScoredPostingLists(
            shard, weights, k1 * (1 - b + b * shard["lengths"] / self.mean_length)
        )

    def _search(self, pair: pa.StructScalar) -> pa.RecordBatch:
        shard = _unpack_shard(pair["documents"])
        block = pair["queries"]
        queries = _unpack_shard(block)
        term_indices, list_ids = find_matching_indices(queries["terms"], shard["terms"])
        query_lists, offsets = _group_lists_by_query(queries, term_indices, list_ids)
        query_ids = queries["doc_ids"]
        thresholds = _get_score_thresholds(block, queries["doc_ids"])

        scored_lists = self._scored(
            shard,
            list_ids,
            np.frombuffer(block["frequencies"].as_buffer(), "<i8")[term_indices],
        )
        hits = []
        batch_size = np.clip(
            _MAX_SCORE_ACCUMULATORS // scored_lists.n_slots, 1, _QUERY_BATCH_SIZE
        )
        for start in range(0, len(query_ids), batch_size):
            batch = slice(start, start + batch_size)
            batch_offsets = offsets[start : start + batch_size + 1]
            query_indices, doc_ids, scores = scored_lists.search(
                query_lists[batch_offsets[0] : batch_offsets[-1]],
                np.diff(batch_offsets),
                thresholds[batch],
                self.k,
            )
            hits.append((query_ids[batch][query_indices], doc_ids, scores))
        hit_query_ids, doc_ids, scores = map(np.concatenate, zip(*hits))
        return pa.record_batch(
            {
                "block": pa.repeat(block["shard"], len(doc_ids)),
                "query_id": hit_query_ids,
                "doc_id": doc_ids,
                "score": scores,
            }
        )

    def search_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top-k hits per query for each (shard, query block) pair."""
        return (
            self._search(pair) for batch in batches for pair in batch.to_struct_array()
        )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25Config = Bm25Config(),
    block_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the top k documents for each (`query_id`, `text`) query as `query_id`, `rank`, `doc_id` and `score`.

    A query uses all distinct terms in its text, without truncation. Only documents matching at least one term are
    returned, so a null or blank query, or an empty index, yields no rows. Ties are broken by ascending `doc_id`.
    Queries with a null id are dropped; duplicate ids are resolved by keeping the maximum text.
    """
    query_blocks = build_index(
        queries.select(col("query_id").alias("doc_id"), "text"), block_bytes
    )
    n_docs, n_words, last_wave = index.agg(
        F.sum("n_docs"), F.sum("n_words"), F.max("wave")
    ).first()
    searcher = _Searcher(k, bm25, n_docs or 0, n_words / n_docs if n_words else 1.0)
    n_blocks = query_blocks.count()
    query_blocks = query_blocks.drop("lengths", "counts").join(
        _compute_document_frequencies(index, query_blocks), "shard"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")

    top_hits = index.sparkSession.createDataFrame([], f"{_HIT_SCHEMA}, rank INT").limit(
        0
    )
    for wave in range(last_wave + 1 if n_words and n_blocks else 0):
        thresholds = (
            top_hits.filter(col("rank") == k)
            .groupBy(col("block").alias("shard"))
            .agg(
                map_from_entries(collect_list(struct("query_id", "score"))).alias(
                    "thresholds"
                )
            )
        )
        wave_queries = query_blocks.join(thresholds, "shard", "left").select(
            struct("*").alias("queries")
        )
        wave_queries = materialize(
            wave_queries, "queries", maxRecordsPerFile=1
        ).coalesce(n_blocks)
        shards = index.filter(col("wave") == wave).select(
            struct("*").alias("documents")
        )
        # Each task reads its shard and query block directly from storage, so neither side is broadcast or shuffled.
        pairs = shards.join(wave_queries.hint("shuffle_replicate_nl"))
        hits = pairs.mapInArrow(searcher.search_pairs, _HIT_SCHEMA).union(
            top_hits.drop("rank")
        )
        top_hits = materialize(
            hits.withColumn("rank", row_number().over(rank_window)).filter(
                col("rank") <= k
            ),
            "best",
        )
    return top_hits.select("query_id", "rank", "doc_id", "score")
