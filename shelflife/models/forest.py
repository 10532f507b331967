"""A random forest that is trained, stored and scored as Spark tables, for forests too large for one machine's memory.

MLlib holds every node of a forest on the driver, and shuffles a histogram per node and task. Here only the *trunk*
of a tree, the few top nodes with more rows than one task should hold, is split using histograms aggregated over all
row blocks. The rows are then grouped by tree and by the node at which they leave the trunk, and each group trains
its subtree (`branches`) down to the leaves. Scoring cogroups row blocks with groups of subtrees (keyed by `grove`).
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
)

from shelflife.functions.draws import random_int_below
from shelflife.models.curves import FeatureBins
from shelflife.models.learners import Forest
from shelflife.session import rows_per_task, shuffle_partitions
from shelflife.sources.inputs import literal_table
from shelflife.sources.scratch import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A trunk's root is node 1, and the children of node n are 2n and 2n + 1. A node with no impurity decrease is a leaf.
_TRUNKS_SCHEMA = "tree LONG, node LONG, feature LONG, cut LONG, decrease DOUBLE, vote LONG, n_left LONG, n_right LONG"
_SUBTREES_SCHEMA = "tree LONG, node LONG, nodes BINARY, decreases ARRAY<DOUBLE>"
_NODE_ARRAYS = ("feature", "cut", "left", "vote")
_COUNTS_SCHEMA = "tree LONG, node LONG, counts BINARY"
_THRESHOLDS_SCHEMA = "pos INT, thresholds ARRAY<DOUBLE>"
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 4,
}

# In training, a row's tag is its label plus twice its bootstrap count. In scoring, it is the row's offset in its block.
_BLOCKS_SCHEMA = "block LONG, steps BINARY, tags BINARY"
_NODE_BLOCKS_SCHEMA = f"tree LONG, node LONG, {_BLOCKS_SCHEMA}"
_TAG_DTYPE = "<u2"
_BLOCK_ROWS = 1 << 16
_MIN_BLOCKS = 24
_BLOCKS_PER_LANE = 32
_TREE_GROUPS_PER_SUM = 64
_GROVE_BYTES = 64 << 20

# Trees are processed in batches to limit the number of rows held in shuffle files at any time.
_ROWS_PER_WAVE = 64_000_000

# A leaf's vote is its exit rate in fixed point, so sums are exact in any order and identical rows get identical scores.
_VOTE_SCALE = 1 << 30


def _decode_tags(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows["tags"].to_pylist()), _TAG_DTYPE)


@dataclass(frozen=True)
class _SplitFinder:
    """Finds the splits with the largest Gini impurity decrease, for several nodes at a time."""

    steps: FeatureBins
    depth: int
    min_leaf_rows: int
    seed: int

    def _choices(
        self, tree: int, root: int, level: int, n_nodes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample candidate features per node. Returns them and their histogram offsets, including the end offset."""
        n_bins = np.array([len(thresholds) + 1 for thresholds in self.steps.thresholds])
        sort_keys = np.random.default_rng(
            [self.seed % 2**64, tree, root, level]
        ).random((n_nodes, len(n_bins)))
        features = sort_keys.argsort(axis=1)[:, : math.isqrt(len(n_bins))]
        return features, np.append(0, n_bins[features].cumsum())

    @staticmethod
    def _counts(
        steps: np.ndarray,
        rows: np.ndarray,
        tags: np.ndarray,
        nodes: np.ndarray,
        candidates: tuple,
    ) -> np.ndarray:
        """Build bootstrap-weighted histograms of active and exited rows per node, candidate feature and bin."""
        features, bounds = candidates
        counts = np.zeros(2 * bounds[-1])
        row_offsets = rows * steps.shape[1]
        weights = (tags >> 1).astype(float)
        class_offsets = (tags & 1) * bounds[-1]
        for feature, starts in zip(
            features.T, bounds[:-1].reshape(features.shape).T, strict=True
        ):
            indices = (
                class_offsets
                + starts.take(nodes)
                + steps.take(row_offsets + feature.take(nodes))
            )
            counts += np.bincount(indices, weights, len(counts))
        return counts.reshape(2, -1)

    def _best(
        self, counts: np.ndarray, candidates: tuple, depth: int
    ) -> dict[str, np.ndarray]:
        """Return each node's best split. Rows with a bin index of at most `cut` go left."""
        (features, bounds), bin_totals = candidates, counts[0] + counts[1]
        nonempty_bins = np.flatnonzero(bin_totals)
        starts = np.searchsorted(nonempty_bins, bounds)
        cumulative = np.zeros((2, len(nonempty_bins) + 1))
        np.cumsum(
            [bin_totals[nonempty_bins], counts[1][nonempty_bins]],
            axis=1,
            out=cumulative[:, 1:],
        )
        n_left, exits_left = cumulative[:, 1:] - np.repeat(
            cumulative[:, starts[:-1]], np.diff(starts), axis=1
        )
        n, exits = np.repeat(np.diff(cumulative[:, starts]), np.diff(starts), axis=1)
        is_valid = (np.minimum(n_left, n - n_left) >= self.min_leaf_rows) & (
            depth < self.depth
        )
        decrease = (
            is_valid
            * 2
            * (exits_left * n - exits * n_left) ** 2
            / np.maximum(n * n_left * (n - n_left), 1)
        )

        node_starts = starts[:: features.shape[1]]
        maxima = np.flatnonzero(
            decrease
            == np.repeat(
                np.maximum.reduceat(decrease, node_starts[:-1]), np.diff(node_starts)
            )
        )
        best = maxima[np.searchsorted(maxima, node_starts[:-1])]
        best_candidate = np.searchsorted(starts, best, "right") - 1
        return {
            "feature": features.ravel()[best_candidate],
            "cut": nonempty_bins[best] - bounds[best_candidate],
            "decrease": decrease[best],
            "vote": np.rint(exits[best] / n[best] * _VOTE_SCALE).astype(int),
            "n_left": n_left[best].astype(int),
            "n_right": (n[best] - n_left[best]).astype(int),
        }

    def count(self, piece: pa.RecordBatch) -> pa.RecordBatch:
        """Compute the partial histogram of one block's rows at a trunk node."""
        tags = _decode_tags(piece)
        candidates = self._choices(
            piece["tree"][0].as_py(), piece["node"][0].as_py(), 0, 1
        )
        rows = np.arange(len(tags))
        counts = self._counts(
            self.steps.unpacked(piece["steps"]),
            rows,
            tags,
            np.zeros_like(rows),
            candidates,
        )
        return piece.select(["tree", "node"]).append_column(
            "counts", pa.array([counts.tobytes()])
        )

    def split(self, partials: pa.Table) -> pa.Table:
        """Merge the partial histograms of all blocks and return the trunk node's best split."""
        tree = partials["tree"][0].as_py()
        node = partials["node"][0].as_py()
        counts = sum(
            np.frombuffer(partial.as_buffer()) for partial in partials["counts"]
        ).reshape(2, -1)
        best = self._best(
            counts, self._choices(tree, node, 0, 1), node.bit_length() - 1
        )
        return pa.table({"tree": [tree], "node": [node], **best})

    def grow(self, node_blocks: pa.Table) -> pa.Table:
        """Grow a subtree level by level. A right child is stored at `left + 1`, and a leaf's `left` is -1."""
        tree = node_blocks["tree"][0].as_py()
        root = node_blocks["node"][0].as_py()
        binned = self.steps.unpacked(node_blocks["steps"])
        tags = _decode_tags(node_blocks)
        rows = np.arange(len(tags))
        nodes = np.zeros(len(tags), int)
        decreases = np.zeros(binned.shape[1])
        levels, n_nodes = [], 1
        while n_nodes:
            candidates = self._choices(tree, root, len(levels), n_nodes)
            counts = self._counts(binned, rows, tags, nodes, candidates)
            best = self._best(counts, candidates, root.bit_length() - 1 + len(levels))
            is_split = best["decrease"] > 0
            children = 2 * (is_split.cumsum() - 1)
            best["left"] = np.where(
                is_split, sum(map(len, levels)) + n_nodes + children, -1
            )
            levels.append(np.column_stack([best[name] for name in _NODE_ARRAYS]))
            decreases += np.bincount(best["feature"], best["decrease"], len(decreases))
            pending = np.flatnonzero(is_split.take(nodes))
            rows = rows.take(pending)
            tags = tags.take(pending)
            nodes = nodes.take(pending)
            n_nodes = 2 * is_split.sum()
            row_bins = binned.take(rows * binned.shape[1] + best["feature"].take(nodes))
            nodes = children.take(nodes) + (row_bins > best["cut"].take(nodes))
        packed = np.concatenate(levels).T.astype("<i4").tobytes()
        return pa.table(
            {
                "tree": [tree],
                "node": [root],
                "nodes": [packed],
                "decreases": [decreases],
            }
        )


def _predict_leaf_votes(subtree: pa.Buffer, steps: np.ndarray) -> np.ndarray:
    feature, cut, left, vote = (
        np.frombuffer(subtree, "<i4").reshape(len(_NODE_ARRAYS), -1).astype(int)
    )
    rows = np.arange(len(steps))
    nodes = np.zeros(len(steps), int)
    leaf_ids = np.zeros(len(steps), int)
    while len(pending := np.flatnonzero(left.take(nodes) >= 0)):
        rows = rows.take(pending)
        nodes = nodes.take(pending)
        row_bins = steps.take(rows * steps.shape[1] + feature.take(nodes))
        leaf_ids[rows] = nodes = left.take(nodes) + (row_bins > cut.take(nodes))
    return vote.take(leaf_ids)


def _fit_bins(rows: DataFrame, n_rows: int, settings: Forest) -> FeatureBins:
    """Compute bin thresholds between each feature's distinct values, or at its quantiles if there are too many.

    As in MLlib, thresholds come from a sample of about `bins` squared rows. The trees are trained on all rows.
    """
    max_bins = settings.bins

    def compute_thresholds(feature: pa.Table) -> pa.Table:
        values, counts = np.unique(feature["col"], return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > max_bins:
            quantile_indices = np.searchsorted(
                counts.cumsum(), np.arange(1, max_bins) * len(feature) / max_bins
            )
            midpoints = np.unique(midpoints.take(quantile_indices, mode="clip"))
        return pa.table({"pos": feature["pos"][:1], "thresholds": [midpoints]})

    sample = rows.filter(
        random_int_below(lit(n_rows), "bins", settings.seed, "place")
        < max(max_bins**2, 10_000)
    )
    per_feature = sample.select(posexplode("inputs")).groupBy("pos")
    per_feature = per_feature.applyInArrow(
        compute_thresholds, _THRESHOLDS_SCHEMA
    ).collect()
    return FeatureBins([np.array(row.thresholds) for row in sorted(per_feature)])


def _pack_blocks(rows: DataFrame, steps: FeatureBins) -> DataFrame:
    """Pack the rows' binned `inputs` and `tag` into one record per `block`, ordered by `place`."""

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("place", "ascending"), ("tag", "ascending")])
        binned = steps.of(block["inputs"].combine_chunks())
        tags = np.asarray(block["tag"]).astype(_TAG_DTYPE)
        return pa.table(
            {
                "block": block["block"][:1],
                "steps": [binned.tobytes()],
                "tags": [tags.tobytes()],
            }
        )

    return materialize(
        rows.groupBy("block").applyInArrow(pack_block, _BLOCKS_SCHEMA),
        "blocks",
        maxRecordsPerFile=1,
    )


@dataclass(frozen=True)
class _BlockRouter:
    """Routes row blocks through the trunks. If `seed` is set, each tree gets a bootstrap sample."""

    steps: FeatureBins
    trunks: dict[tuple[int, int], dict]
    targets: dict[int, set[int]]
    seed: int | None = None

    def descend(
        self, tree: int, columns: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each target node of the tree that receives rows, with the indices of those rows."""
        ancestors = {
            node >> shift
            for node in self.targets[tree]
            for shift in range(1, node.bit_length())
        }
        stack = [(1, rows)]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node in self.targets[tree]:
                yield node, rows
            elif len(rows) and node in ancestors:
                split = self.trunks[tree, node]
                is_right = columns[split["feature"]].take(rows) > split["cut"]
                stack += [
                    (2 * node, rows.compress(~is_right)),
                    (2 * node + 1, rows.compress(is_right)),
                ]

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the routed rows as one record batch per block, tree and target node."""
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            binned = self.steps.unpacked(block["steps"])
            block_tags = _decode_tags(block)
            block_id = block["block"][0].as_py()
            columns = binned.T.copy()
            rows = np.arange(len(binned))
            tags = block_tags
            for tree in self.targets:
                if self.seed is not None:
                    rng = np.random.default_rng([self.seed % 2**64, tree, 0, block_id])
                    weights = np.bincount(
                        rng.integers(len(binned), size=len(binned)),
                        minlength=len(binned),
                    )
                    rows = np.flatnonzero(weights > 0)
                    tags = (block_tags + 2 * weights).astype(_TAG_DTYPE)
                for node, indices in self.descend(tree, columns, rows):
                    packed = {
                        "steps": [binned.take(indices, axis=0).tobytes()],
                        "tags": [tags.take(indices).tobytes()],
                    }
                    yield pa.record_batch(
                        {"tree": [tree], "node": [node], "block": [block_id], **packed}
                    )


def _batch_trees(n_trees: int, n_rows: int) -> list[range]:
    batch_size = max(1, _ROWS_PER_WAVE // max(n_rows, 1))
    return [
        range(start, min(start + batch_size, n_trees))
        for start in range(0, n_trees, batch_size)
    ]


def _find_trunk_leaves(
    trunks: dict[tuple[int, int], dict], trees: range, row_threshold: int = 0
) -> dict[int, set[int]]:
    """Return, per tree, the nodes directly below the trunk that have more than `row_threshold` rows."""
    frontier = {}
    for (tree, node), split in trunks.items():
        for child, size in (2 * node, split["n_left"]), (
            2 * node + 1,
            split["n_right"],
        ):
            if (
                tree in trees
                and split["decrease"] > 0
                and (tree, child) not in trunks
                and size > row_threshold
            ):
                frontier.setdefault(tree, set()).add(child)
    return frontier


def _by(rows: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count. Spark would size partitions by bytes, ignoring the compute cost per group."""
    return rows.repartition(
        max(shuffle_partitions(rows.sparkSession), _MIN_BLOCKS), *keys
    ).groupBy(*keys)


@dataclass(frozen=True)
class PartitionedForest:
    """A fitted forest: trunk nodes keyed by tree and node, and a DataFrame of subtrees."""

    steps: FeatureBins
    trunks: dict[tuple[int, int], dict]
    branches: DataFrame

    @classmethod
    def fit(cls, settings: Forest, rows: DataFrame, n_rows: int) -> "PartitionedForest":
        """Train the forest on rows with a `label`, an `inputs` array, and a hash of the row's key in `place`."""
        bins = _fit_bins(rows, n_rows, settings)
        trees = range(settings.trees)
        n_blocks = max(
            math.ceil(n_rows / _BLOCK_ROWS), min(_MIN_BLOCKS, math.ceil(n_rows / 1_000))
        )
        blocks = _pack_blocks(
            rows.withColumns(
                {"block": pmod("place", lit(n_blocks)), "tag": col("label")}
            ),
            bins,
        )
        splitter = _SplitFinder(
            bins, settings.depth, settings.min_leaf_rows, settings.seed
        )

        def split_nodes(router: _BlockRouter) -> dict[tuple[int, int], dict]:
            counts = blocks.mapInArrow(
                lambda batches: map(splitter.count, router.pieces(batches)),
                _COUNTS_SCHEMA,
            )
            nodes = counts.groupBy("tree", "node").applyInArrow(
                lambda group: splitter.split(group), _TRUNKS_SCHEMA
            )
            return {(node.tree, node.node): node.asDict() for node in nodes.collect()}

        def grow_subtrees(batch: range) -> DataFrame:
            node_blocks = blocks.mapInArrow(
                _BlockRouter(
                    bins, trunks, _find_trunk_leaves(trunks, batch), settings.seed
                ).pieces,
                _NODE_BLOCKS_SCHEMA,
            )
            subtrees = _by(node_blocks, "tree", "node").applyInArrow(
                lambda group: splitter.grow(group), _SUBTREES_SCHEMA
            )
            return materialize(subtrees, "branches", **_SMALL_ROW_GROUP_OPTIONS)

        trunks, large_nodes = {}, {tree: {1} for tree in trees}
        while large_nodes:
            trunks |= split_nodes(
                _BlockRouter(bins, trunks, large_nodes, settings.seed)
            )
            large_nodes = _find_trunk_leaves(
                trunks, trees, rows_per_task(rows.sparkSession)
            )
        return cls(
            bins,
            trunks,
            reduce(
                DataFrame.union,
                map(grow_subtrees, _batch_trees(settings.trees, n_rows)),
            ),
        )

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return sum(node == 1 for _, node in self.trunks)

    def decreases(self) -> dict[int, float]:
        """Return the total Gini impurity decrease per feature index, with each split weighted by its row count."""
        exploded = self.branches.select(posexplode("decreases"))
        totals = dict(exploded.groupBy("pos").agg(F.sum("col")).collect())
        for node in self.trunks.values():
            totals[node["feature"]] = (
                totals.get(node["feature"], 0.0) + node["decrease"]
            )
        return totals

    def _groves(self) -> tuple[DataFrame, int]:
        """Return the subtrees assigned to size-bounded groups, and the group count. Trunk leaves count as subtrees."""
        leaves = [
            (*key, np.array([0, 0, -1, node["vote"]], "<i4").tobytes())
            for key, node in self.trunks.items()
            if not node["decrease"]
        ]
        subtrees = self.branches.select("tree", "node", "nodes")
        subtrees = subtrees.union(
            literal_table(subtrees.sparkSession, leaves, subtrees.schema.toDDL())
        )
        avg_tree_bytes = subtrees.agg(F.sum(length("nodes"))).first()[0] / self.n_trees
        trees_per_group = max(
            1,
            min(
                int(_GROVE_BYTES / avg_tree_bytes),
                math.ceil(self.n_trees / _MIN_BLOCKS),
            ),
        )
        groups_per_tree = math.ceil(avg_tree_bytes / _GROVE_BYTES)
        group_id = expr(
            f"tree DIV {trees_per_group} * {groups_per_tree} + PMOD(HASH(node), {groups_per_tree})"
        )
        return (
            subtrees.withColumn("grove", group_id),
            math.ceil(self.n_trees / trees_per_group) * groups_per_tree,
        )

    def _votes(self, blocks: DataFrame, subtrees: DataFrame, batch: range) -> DataFrame:
        """Sum `_votes` by `_place` for a batch of tree groups. Each row is shuffled once per group, not per tree."""
        bins, trunks = self.steps, self.trunks

        def score_bucket(bucket: pa.Table, tree_group: pa.Table) -> pa.Table:
            binned = bins.unpacked(bucket["steps"])
            targets = {}
            nodes = dict(
                zip(
                    zip(tree_group["tree"].to_pylist(), tree_group["node"].to_pylist()),
                    tree_group["nodes"],
                )
            )
            for tree, node in nodes:
                targets.setdefault(tree, set()).add(node)
            router = _BlockRouter(bins, trunks, targets)
            columns = binned.T.copy()
            votes = np.zeros(len(binned), "<i8")
            for tree in targets:
                for node, rows in router.descend(tree, columns, np.arange(len(binned))):
                    votes[rows] += _predict_leaf_votes(
                        nodes[tree, node].as_buffer(), binned.take(rows, axis=0)
                    )
            block_sizes = [
                tags.as_buffer().size // np.dtype(_TAG_DTYPE).itemsize
                for tags in bucket["tags"]
            ]
            packed = [
                block_votes.tobytes()
                for block_votes in np.split(votes, np.cumsum(block_sizes))[:-1]
            ]
            return bucket.select(["grove", "block", "tags"]).append_column(
                "votes", pa.array(packed, pa.binary())
            )

        def sum_votes(partials: pa.Table) -> pa.Table:
            sums = sum(
                np.frombuffer(partial.as_buffer(), "<i8")
                for partial in partials["votes"]
            )
            row_ids = partials["block"][0].as_py() * _BLOCK_ROWS + _decode_tags(
                partials[:1]
            ).astype(int)
            return pa.table({"_place": row_ids, "_votes": sums})

        # Hash the blocks into small buckets (`lane`) and replicate each tree group to every bucket.
        n_buckets = max(1, math.ceil(blocks.count() / _BLOCKS_PER_LANE))
        group_ids_expr = f"EXPLODE(SEQUENCE({batch[0]}L, {batch[-1]}L)) AS grove"
        bucketed_blocks = blocks.selectExpr(
            "*", f"PMOD(HASH(block), {n_buckets}) AS lane", group_ids_expr
        )
        subtrees = subtrees.filter(col("grove").between(batch[0], batch[-1]))
        subtrees = subtrees.selectExpr(
            "*", f"EXPLODE(SEQUENCE(0, {n_buckets - 1})) AS lane"
        )
        cogrouped = _by(bucketed_blocks, "grove", "lane").cogroup(
            _by(subtrees, "grove", "lane")
        )
        votes = cogrouped.applyInArrow(
            score_bucket, "grove LONG, block LONG, tags BINARY, votes BINARY"
        )
        grouped_votes = _by(
            votes.withColumn("grove", expr(f"grove DIV {_TREE_GROUPS_PER_SUM}")),
            "block",
            "grove",
        )
        return materialize(
            grouped_votes.applyInArrow(sum_votes, "_place LONG, _votes LONG"), "votes"
        )

    def with_probability(
        self, rows: DataFrame, inputs: Column, should_score: Column
    ) -> DataFrame:
        """Add the mean leaf exit rate across trees as `probability`, valid only where `should_score` is true."""
        indexed = materialize(
            rows.withColumn("_place", monotonically_increasing_id()), "placed"
        )
        to_score = indexed.filter(should_score).select(
            inputs.alias("inputs"), col("_place").alias("place")
        )
        tagged = to_score.selectExpr(
            "*", f"place DIV {_BLOCK_ROWS} AS block", f"place % {_BLOCK_ROWS} AS tag"
        )
        blocks, (subtrees, n_groups) = _pack_blocks(tagged, self.steps), self._groves()
        batches = _batch_trees(n_groups, to_score.count())
        votes = reduce(
            DataFrame.union, (self._votes(blocks, subtrees, batch) for batch in batches)
        )
        means = votes.groupBy("_place").agg(
            (F.sum("_votes") / (self.n_trees * _VOTE_SCALE)).alias("probability")
        )
        return indexed.join(means, "_place", "left").drop("_place")

    def save(self, folder: str) -> None:
        """Write the forest as three Parquet tables in a new folder."""
        spark = self.branches.sparkSession
        thresholds = enumerate(values.tolist() for values in self.steps.thresholds)
        literal_table(spark, thresholds, _THRESHOLDS_SCHEMA).write.parquet(
            f"{folder}/thresholds"
        )
        literal_table(
            spark, map(dict.values, self.trunks.values()), _TRUNKS_SCHEMA
        ).write.parquet(f"{folder}/trunks")
        self.branches.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            f"{folder}/branches"
        )

    @classmethod
    def load(cls, folder: str) -> "PartitionedForest":
        """Load a forest written by `save`. Its subtrees are not collected to the driver."""
        spark = SparkSession.active()
        bins = FeatureBins(
            [
                np.array(values)
                for _, values in sorted(
                    spark.read.parquet(f"{folder}/thresholds").collect()
                )
            ]
        )
        trunks = {
            (node.tree, node.node): node.asDict()
            for node in spark.read.parquet(f"{folder}/trunks").collect()
        }
        return cls(
            bins,
            trunks,
            spark.read.schema(_SUBTREES_SCHEMA).parquet(f"{folder}/branches"),
        )
