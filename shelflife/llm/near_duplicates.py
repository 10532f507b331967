"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Hash all shingles with a single hash function. A document's sketch is its k smallest hashes.
2. Deduplicate documents with identical shingle sets.
3. Build posting lists from the sketches with prefix filtering: index each document under just enough of its
   rarest hashes that two similar sketches must share a posting list. This keeps boilerplate out of the index.
4. Compare candidates in blocks of bounded size: estimate similarity from the bottom-k sketch of their union,
   then verify it on the full shingle sets. Each block emits component labels rather than all matching pairs.

Comparison runs in two passes. The first groups documents by anchor, the most representative document in their
posting lists, which resolves a cluster of close copies of any size in linear time. The second compares blocks
that share a posting list but are not yet connected, so the choice of anchors never causes a missed match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelflife.llm.arrays import (
    sizes_to_offsets,
    distinct_per_row,
    sizes_to_row_indices,
    concat_ranges,
    to_list_array,
)
from shelflife.llm.components import connected_components
from shelflife.llm.documents import (
    broadcast_if_small,
    select_docs_with_id,
    deduplicate_by_id,
)
from shelflife.llm.tasks import iter_text_slices
from shelflife.llm.words import Words, rolling_hashes
from shelflife.operators.joins import lookup_join
from shelflife.sources.scratch import materialize


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least
    `min_percent`. `miss_rate` bounds the sketches' false negative rate for a pair exactly at the threshold.
    A block holds about `block_documents` short documents, or `block_shingles` shingles of long ones.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-8
    block_documents: int = 500
    block_shingles: int = 1_000_000

    @property
    def max_unshared(self) -> int:
        """Maximum number of hashes in a pair's union sketch that may belong to only one of the documents."""
        k = self.sketch_size
        similarity = self.min_percent / 100
        cdf = accumulate(
            math.comb(k, n) * similarity**n * (1 - similarity) ** (k - n)
            for n in range(k)
        )
        return k - max(1, sum(probability <= self.miss_rate for probability in cdf))


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as flat values and row offsets."""
    words = Words.split(pc.ascii_lower(texts))
    word_counts = words.counts
    # Zero-pad texts shorter than a shingle so that they produce exactly one.
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    word_offsets = sizes_to_offsets(padded_counts)
    hashes = np.zeros(word_offsets[-1], np.uint64)
    hashes[concat_ranges(word_offsets[:-1], word_counts)] = words.hashes()
    sizes = np.maximum(padded_counts - shingle_size + 1, 0)
    shingles = rolling_hashes(hashes, shingle_size)[
        concat_ranges(word_offsets[:-1], sizes)
    ]
    values, _, offsets = distinct_per_row(
        shingles.view(np.int64), sizes_to_offsets(sizes)
    )
    return values, offsets


def _compute_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            values, offsets = _build_shingle_sets(batch["text"], config.shingle_words)
            sketch_sizes = np.minimum(np.diff(offsets), config.sketch_size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles)
                        for shingles in np.split(values, offsets[1:-1])
                    ],
                    "sketch": to_list_array(
                        values[concat_ranges(offsets[:-1], sketch_sizes)],
                        sizes_to_offsets(sketch_sizes),
                    ),
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        "doc_id LONG, n_shingles LONG, digest BINARY, sketch ARRAY<LONG>",
    )


def _assign_posting_lists(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each document's posting list keys (`lists`) and the mean frequency of its sketch hashes (`typical`)."""
    postings = sketches.selectExpr("doc_id", "n_shingles", "EXPLODE(sketch) AS value")
    shared_hashes = (
        postings.groupBy("value")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    per_document = (
        lookup_join(postings, shared_hashes, ["value"], "inner")
        .groupBy("doc_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("frequency", "value"))).alias("by_rarity"),
            F.sum("frequency"),
        )
    )
    sketch_size = least("n_shingles", lit(config.sketch_size))
    max_set_difference = expr(
        f"n_shingles * {100 - config.min_percent} DIV {config.min_percent}"
    )
    # A match can lack only a bounded number of sketch hashes. Hashes unique to this sketch fill the prefix first.
    prefix_length = (
        least(max_set_difference, lit(config.max_unshared))
        + 1
        - (sketch_size - size("by_rarity"))
    )
    return per_document.filter(prefix_length > 0).select(
        "doc_id",
        "n_shingles",
        (col("sum(frequency)") / sketch_size).alias("typical"),
        F.slice("by_rarity.value", 1, prefix_length.cast("int")).alias("lists"),
    )


def _with_anchors(indexed_docs: DataFrame) -> DataFrame:
    """Keep documents that share a posting list, adding the most representative one in their lists as `anchor`."""
    postings = indexed_docs.selectExpr("doc_id", "typical", "EXPLODE(lists) AS value")
    leaders = postings.groupBy("value").agg(
        F.max(struct("typical", "doc_id")).alias("lead"), count("*").alias("n")
    )
    candidates = lookup_join(postings, leaders.filter("n > 1"), ["value"], "inner")
    return indexed_docs.drop("typical").join(
        candidates.groupBy("doc_id").agg(F.max("lead")["doc_id"].alias("anchor")),
        "doc_id",
    )


def _assign_blocks(members: DataFrame, config: MinHashConfig) -> DataFrame:
    """Hash-partition each `group` into `pieces` blocks according to its size. The block key is (`group`, `piece`)."""
    load = F.sum(1 / config.block_documents + col("n_shingles") / config.block_shingles)
    with_block_counts = lookup_join(
        members,
        members.groupBy("group").agg(ceil(load).alias("pieces")),
        ["group"],
        "inner",
    )
    return materialize(
        with_block_counts.withColumn("piece", pmod(xxhash64("doc_id"), "pieces")),
        "blocks",
    )


def _cluster_texts(
    texts: pa.Array, sides: np.ndarray, config: MinHashConfig, max_unshared: int
) -> np.ndarray:
    """Label each text with the lowest index in its component. With two sides, compare only cross-side pairs."""
    hashes, offsets = _build_shingle_sets(texts, config.shingle_words)
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    sizes = np.diff(offsets)
    k = config.sketch_size
    pad_id = len(unique_hashes)
    sketch_sizes = np.minimum(sizes, k)
    sketches = np.full((len(sizes), k), pad_id, np.int32)
    sketches[sizes_to_row_indices(sketch_sizes), concat_ranges(0, sketch_sizes)] = (
        shingle_ids[concat_ranges(offsets[:-1], sketch_sizes)]
    )
    labels = np.arange(len(sizes))
    in_set = np.zeros(pad_id, bool)
    for row in np.flatnonzero(sides == sides[0]):
        candidates = np.flatnonzero(
            (labels != labels[row])
            & (sides == sides[-1])
            & (np.arange(len(sizes)) > row)
        )
        if not len(candidates):
            continue
        merged = np.sort(
            np.hstack(
                [
                    sketches[candidates],
                    np.broadcast_to(sketches[row], (len(candidates), k)),
                ]
            )
        )
        in_both = np.diff(merged, prepend=-1) == 0
        in_union_sketch = (np.cumsum(~in_both, axis=1) <= k) & (merged != pad_id)
        candidates = candidates[
            in_union_sketch.sum(1) - 2 * (in_both & in_union_sketch).sum(1)
            <= max_unshared
        ]

        row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        in_set[row_shingles] = True
        is_shared = in_set[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_set[row_shingles] = False
        overlap = np.add.reduceat(is_shared, sizes_to_offsets(sizes[candidates])[:-1])
        matches = candidates[
            100 * overlap
            >= config.min_percent * (sizes[row] + sizes[candidates] - overlap)
        ]
        labels_to_merge = labels[np.append(matches, row)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _compare_within_tiles(
    assignments: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Cluster the documents in each `tile`, setting `label` to the id of a document in the same component.

    A tile has one or two `side` values. Its `guest` document supplies its component's label but has no output row.
    """
    max_unshared = config.max_unshared

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("guest", "descending"), ("side", "ascending"), ("doc_id", "ascending")]
        )
        doc_ids = np.asarray(tile["doc_id"])
        output_mask = ~np.asarray(tile["guest"])
        labels = _cluster_texts(
            tile["text"].combine_chunks(),
            np.asarray(tile["side"]),
            config,
            max_unshared,
        )
        return pa.table(
            {"doc_id": doc_ids[output_mask], "label": doc_ids[labels][output_mask]}
        )

    tiled_docs = lookup_join(assignments, texts, ["doc_id"], "inner")
    return tiled_docs.groupBy("tile").applyInArrow(
        cluster_tile, "doc_id LONG, label LONG"
    )


def _assign_anchor_tiles(blocks: DataFrame) -> DataFrame:
    """Create one tile per block, replicating the block's anchor into it as the `guest` row."""
    anchors = blocks.selectExpr(
        "group", "piece", "anchor AS doc_id", "TRUE AS guest"
    ).distinct()
    assignments = anchors.union(blocks.selectExpr("group", "piece", "doc_id", "FALSE"))
    return assignments.selectExpr(
        "STRUCT(group, piece) AS tile", "piece", "doc_id", "guest", "TRUE AS side"
    )


def _find_unresolved_docs(labelled: DataFrame) -> DataFrame:
    """Return the documents in posting lists that span both multiple blocks and multiple component labels.

    Each anchor's documents are split into two groups: those already connected to it (`core`) and the rest.
    """
    postings = labelled.withColumn("value", explode("lists")).drop("lists")
    unresolved_sql = "MIN(label) != MAX(label) AND (MIN(anchor) != MAX(anchor) OR MIN(piece) != MAX(piece))"
    unresolved_lists = (
        postings.groupBy("value")
        .agg(expr(unresolved_sql).alias("is_open"))
        .filter("is_open")
    )
    return (
        lookup_join(postings, unresolved_lists, ["value"], "inner")
        .groupBy(
            "doc_id",
            "n_shingles",
            expr("STRUCT(anchor, label = anchor AS core)").alias("group"),
        )
        .agg(collect_list("value").alias("lists"))
    )


def _assign_cross_block_tiles(blocks: DataFrame) -> DataFrame:
    """Create one tile per pair of blocks whose groups share a posting list, except within the same `core` group."""
    group_postings = blocks.selectExpr(
        "group", "pieces", "EXPLODE(lists) AS value"
    ).distinct()
    neighbours = (
        lookup_join(
            group_postings,
            group_postings.toDF("other", "other_pieces", "value"),
            ["value"],
            "inner",
        )
        .filter("group != other OR NOT group.core")
        .drop("value")
        .distinct()
        .selectExpr(
            "group",
            "EXPLODE(SEQUENCE(0, pieces - 1)) AS piece",
            "other",
            "other_pieces",
        )
    )
    assignments = blocks.select("doc_id", "group", "piece").join(
        neighbours, ["group", "piece"]
    )
    block_key = "STRUCT(group, piece)"
    other_key = "STRUCT(other AS group, other_piece AS piece)"
    return assignments.withColumn(
        "other_piece", expr("EXPLODE(SEQUENCE(0, other_pieces - 1))")
    ).selectExpr(
        f"STRUCT(LEAST({block_key}, {other_key}) AS low, GREATEST({block_key}, {other_key}) AS high) AS tile",
        "other_piece AS piece",
        "doc_id",
        "FALSE AS guest",
        f"{block_key} <= {other_key} AS side",
    )


def _find_duplicate_edges(
    docs: DataFrame, sketches: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges between distinct shingle sets that yield the same components as all matching pairs would."""
    anchored = materialize(
        _with_anchors(materialize(_assign_posting_lists(sketches, config), "listed")),
        "anchored",
    )
    candidate_ids = broadcast_if_small(anchored.select("doc_id"), anchored.count())
    texts = materialize(docs.join(candidate_ids, "doc_id", "left_semi"), "texts")

    blocks = _assign_blocks(anchored.withColumn("group", col("anchor")), config)
    labelled = materialize(
        blocks.join(
            _compare_within_tiles(_assign_anchor_tiles(blocks), texts, config), "doc_id"
        ),
        "labelled",
    )
    edges = labelled.select("doc_id", "label")
    unresolved = materialize(_find_unresolved_docs(labelled), "unsettled")
    if unresolved.isEmpty():
        return edges
    assignments = materialize(
        _assign_cross_block_tiles(_assign_blocks(unresolved, config)), "seats"
    )
    return edges.union(_compare_within_tiles(assignments, texts, config))


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its group) and `kept`.

    Text is split on ASCII whitespace and only A to Z are lowercased. Shingles are compared by 64-bit hash.
    A text shorter than a shingle produces a single shingle; a null or blank text produces none and matches
    nothing. Texts are never truncated, and the similarity threshold is inclusive.
    Rows with a null id are dropped. For duplicate ids, the text that sorts last is used. Other columns are
    ignored, and empty input returns an empty result.
    """
    docs = select_docs_with_id(docs)
    sketches = materialize(_compute_sketches(docs, config), "sketches")
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), any_value("sketch").alias("sketch")),
        "sets",
    )
    components = connected_components(
        _find_duplicate_edges(docs, distinct_sets, config)
    ).withColumnRenamed("node", "doc_id")
    component_by_digest = distinct_sets.join(components, "doc_id", "left").selectExpr(
        "digest", "COALESCE(component, doc_id) AS component"
    )
    return lookup_join(
        sketches.drop("sketch"), component_by_digest, ["digest"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "COALESCE(component, doc_id) AS component_id",
        "doc_id = component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows are first deduplicated by id. Rows with a null id are kept.
    """
    docs = deduplicate_by_id(docs)
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs, config).filter("NOT kept").select("doc_id"),
        "copies",
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
