"""Histogram-based gradient boosting of shallow trees on large datasets, using cached blocks of binned features.

MLlib builds, caches and checkpoints several objects per row and iteration. Here a row takes one byte per feature,
and each tree level is one Spark job in which every task aggregates the gradients of its blocks by node, feature and
bin. Histogram size is independent of the row count. The root's job also builds child histograms for its most likely
splits, so the next level rarely needs its own job. The model matches MLlib's, up to rounding and ties between splits.
"""

import math
import pickle
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelflife.models.boosting_draws import RandomDraws
from shelflife.models.curves import FeatureBins
from shelflife.models.learners import Boosted
from shelflife.sources.inputs import literal_table

# Pickle this module by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every split is evaluated on every row, and the histograms double with each level, so deeper trees use MLlib.
MAX_BLOCK_DEPTH = 5

# Nodes are stored in MLlib's tree schema, which the explanation code reads.
_NODES_SCHEMA = """treeID INT, nodeData STRUCT<
    id: INT, prediction: DOUBLE, impurityStats: ARRAY<DOUBLE>, rawCount: LONG, gain: DOUBLE, leftChild: INT,
    rightChild: INT, split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>>>"""
_WEIGHTS_SCHEMA = "treeID INT, weight DOUBLE"

_BATCHES_PER_BLOCK = 5
_MAX_TASK_ROWS = 1_000_000

# Cached margins are recomputed after this many trees, always from the base blocks, so the lineage never grows.
# Must be a multiple of 8 so that the trees' sample bits fill whole bytes.
_TREES_PER_CACHE_REFRESH = 16

# The maximum number of root splits to aggregate speculatively, in total and per feature.
_GUESSES = 6
_SPECULATIVE_SPLITS_PER_FEATURE = 2

# The maximum number of combinations when bundling features into one histogram, or trees into one lookup table.
_MAX_JOINT_BINS = 256
_MAX_JOINT_NODES = 4096

# Gains within this relative tolerance of the best count as ties, so summation order cannot affect the chosen split.
_TIE_TOLERANCE = 1e-11

# Maps each internal node to its feature and the highest value that goes left. Node n has children 2n + 1 and 2n + 2.
_Splits = dict[int, tuple[int, float]]

# A tree's splits, and each node's contribution to the margin.
_Tree = tuple[_Splits, list[float]]


def _route_to_leaves(splits: _Splits, columns: np.ndarray, node: int = 0) -> np.ndarray:
    """Return the ID of the leaf that each row reaches."""
    if node not in splits:
        return np.uint8(node)
    feature, threshold = splits[node]
    left = _route_to_leaves(splits, columns, 2 * node + 1)
    right = _route_to_leaves(splits, columns, 2 * node + 2)
    return left ^ ((columns[feature] > threshold).view(np.uint8) * (left ^ right))


def _bundle_by_size(sizes: dict[int, int], limit: int) -> list[dict[int, int]]:
    """Group entries into bundles whose sizes multiply to at most `limit`. An oversized entry gets its own bundle."""
    bundles = []
    for index, size in sorted(sizes.items(), key=lambda entry: (entry[1], entry[0])):
        if not bundles or math.prod(bundles[-1].values()) * size > limit:
            bundles.append({})
        bundles[-1][index] = size
    return bundles


def _compute_margins(
    trees: Sequence[_Tree], columns: np.ndarray, start: np.ndarray | float = 0.0
) -> np.ndarray:
    margins = np.full(columns.shape[1], start)
    for bundle in _bundle_by_size(
        {index: len(values) for index, (_, values) in enumerate(trees)},
        _MAX_JOINT_NODES,
    ):
        keys = np.zeros(len(margins), np.uint16)
        totals = np.zeros(1)
        for splits, values in (trees[index] for index in bundle):
            keys = keys * len(values) + _route_to_leaves(splits, columns)
            totals = np.add.outer(totals, values).ravel()
        margins += totals.take(keys)
    return margins


def _build_blocks(
    rows: DataFrame, n_rows: int, steps: FeatureBins, draws: RandomDraws
) -> RDD:
    """Pack rows into blocks of binned feature columns, labels, and a per-row bitmask of the trees that sample it."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_hashes, labels, inputs, bitmasks in (
            batch.columns for batch in batches
        ):
            in_bag = (
                np.asarray(bitmasks.flatten())
                .reshape(len(bitmasks), -1)
                .astype(np.uint8)
            )
            payload = pickle.dumps(
                (steps.of(inputs).T.copy(), np.asarray(labels) == 1, in_bag.T.copy())
            )
            yield pa.record_batch(
                {"place": [row_hashes[0].as_py()], "piece": [payload]}
            )

    def merge_batches(partition: Iterable[tuple]) -> Iterator[tuple]:
        # Sort in Python: a Spark sort would embed the full input query plan in every task of every later pass.
        batches = (pickle.loads(payload) for _, payload in sorted(partition))
        while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
            yield tuple(map(np.hstack, zip(*block_batches)))

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        rows.rdd.getNumPartitions(),
        n_cores * math.ceil(n_rows / n_cores / _MAX_TASK_ROWS),
    )
    df = rows.selectExpr("place", "label", "inputs", f"{draws.rows()} AS drawn")
    return (
        df.mapInArrow(pack_batches, "place LONG, piece BINARY")
        .repartition(n_tasks)
        .rdd.mapPartitions(merge_batches)
    )


def _with_margins(trees: Sequence[_Tree], block: tuple) -> tuple:
    """Add the margins from `trees` to a block, keeping only the sample bits needed until the next cache refresh."""
    columns, labels, in_bag = block
    return (
        columns,
        labels,
        in_bag[len(trees) // 8 :][: _TREES_PER_CACHE_REFRESH // 8],
        _compute_margins(trees, columns),
    )


@contextmanager
def _cached(blocks: RDD) -> Iterator[RDD]:
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def _variance(stats: np.ndarray) -> np.ndarray:
    _, weight, total, sum_squares = stats
    return (sum_squares - total * total / weight) / weight


def _compute_split_gains(
    hist: np.ndarray, weight: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the variance reduction and the left and right statistics for a split after each bin of a feature."""
    left = hist.cumsum(axis=1)
    right = left[:, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[1]
            * right[1]
            * ((left[2] / left[1] - right[2] / right[1]) / weight) ** 2
        )
    return np.where((left[1] > 0) & (right[1] > 0), gains, 0.0), left, right


def _encode_split_sides(
    cuts: Sequence[tuple[int, int]], columns: np.ndarray
) -> np.ndarray:
    """Return a bitmask per row, with one bit per split that is set if the row goes right."""
    return sum(
        (columns[feature] > bin_id).view(np.uint8) * (1 << bit)
        for bit, (feature, bin_id) in enumerate(cuts)
    )


def _build_histograms(
    blocks: Sequence[tuple], masks: np.ndarray, bundle: dict[int, int]
) -> Iterator[np.ndarray]:
    """For each feature in a bundle, yield the row count, exit count and two gradient moments per group mask and bin.

    A row's bucket is `2 * group + label + 1`. Bucket 0 holds the out-of-bag rows.
    """
    shape = (1 + 2 * masks.shape[1], *bundle.values())
    counts, moments = np.zeros(math.prod(shape)), np.zeros(math.prod(shape), complex)
    for columns, buckets, terms in blocks:
        keys = buckets.astype(np.min_scalar_type(len(counts)))
        for feature, n_bins in bundle.items():
            keys = keys * n_bins + columns[feature]
        keys = keys.astype(np.intp)
        np.add.at(counts, keys, 1.0)
        np.add.at(moments, keys, terms)
    counts, moments = (
        table.view(float).reshape(shape[0], -1)[1:] for table in (counts, moments)
    )
    bucket_masks = masks.repeat(2, axis=1)
    moments = (bucket_masks @ moments).view(complex)
    joint = np.stack(
        [bucket_masks @ counts, masks @ counts[1::2], moments.real, moments.imag]
    )
    for n_bins in bundle.values():
        joint = joint.reshape(4, len(masks), n_bins, -1)
        yield joint.sum(axis=3)
        joint = joint.sum(axis=2)


@dataclass(frozen=True)
class _TreeBuilder:
    """Fits regression trees to the gradients, summarising each set of rows with four statistics.

    These are the row count, the total weight, and the weighted sums of the gradients and of their squares.
    """

    settings: Boosted
    steps: FeatureBins
    draws: RandomDraws
    _last_root: dict[int, np.ndarray] = field(default_factory=dict)

    def _sums(
        self,
        blocks: RDD,
        tree_id: int,
        recent: list[_Tree],
        group_fn: Callable,
        masks: list,
        subsets: Iterable[list[int]],
    ) -> list[dict[int, np.ndarray]]:
        """Compute a histogram for each mask and each feature in `subsets`.

        `group_fn` assigns each row to one group, and each mask selects the groups to aggregate. `recent` holds
        the trees that are not yet included in the cached margins.
        """
        n_bins = {
            feature: len(self.steps.thresholds[feature]) + 1
            for feature in chain(*subsets)
        }
        bundles, masks, exit_weight = (
            _bundle_by_size(n_bins, _MAX_JOINT_BINS),
            np.array(masks, float),
            self.settings.exit_weight,
        )

        def with_gradients(
            columns: np.ndarray,
            labels: np.ndarray,
            in_bag: np.ndarray,
            margins: np.ndarray,
        ) -> tuple:
            sign = 2.0 * labels - 1
            is_sampled = in_bag[len(recent) // 8] & (1 << len(recent) % 8) > 0
            # The first tree is fitted directly to the labels.
            gradient = (
                4
                * sign
                / (1 + np.exp(2 * sign * _compute_margins(recent, columns, margins)))
                if tree_id
                else sign
            )
            # Pack both moments into a complex number so that one addition accumulates both.
            terms = np.empty(len(labels), complex)
            terms.real = np.where(labels, exit_weight, 1.0) * gradient
            terms.imag = terms.real * gradient
            return (
                columns,
                (2 * group_fn(columns) + labels.view(np.uint8) + 1) * is_sampled,
                terms,
            )

        def aggregate(
            partition: Iterable[tuple],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            prepared = [with_gradients(*block) for block in partition]
            hists = np.concatenate(
                [
                    h
                    for bundle in bundles
                    for h in _build_histograms(prepared, masks, bundle)
                ],
                axis=2,
            )
            yield hists[:2].astype(np.uint32), hists[2:]

        counts, moments = (
            np.sum(parts, axis=0, dtype=float)
            for parts in zip(*blocks.mapPartitions(aggregate).collect())
        )
        stats = np.stack(
            [counts[0], counts[0] - counts[1] + exit_weight * counts[1], *moments],
            axis=1,
        )
        offsets = np.cumsum([n_bins[feature] for feature in chain(*bundles)])[:-1]
        return [
            dict(
                zip(chain(*bundles), np.split(mask_stats, offsets, axis=1), strict=True)
            )
            for mask_stats in stats
        ]

    def _best(self, hists: dict[int, np.ndarray], totals: np.ndarray) -> tuple | None:
        """Return the best split's (feature, bin), gain, and left and right statistics, or None if none qualifies."""
        gains, left, right = map(
            np.hstack,
            zip(*(_compute_split_gains(hist, totals[1]) for hist in hists.values())),
        )
        if not gains.any() or gains.max() < self.settings.min_split_gain:
            return None
        best = np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))
        candidates = [
            (feature, bin_id)
            for feature, hist in hists.items()
            for bin_id in range(hist.shape[1])
        ]
        return candidates[best], gains[best], left[:, best], right[:, best]

    def _guesses(self, features: list[int]) -> dict[tuple[int, int], bool]:
        """Map the highest-gain splits on `features` at previous roots to whether their right child is smaller."""
        ranked = []
        for feature in self._last_root.keys() & features:
            gains, left, right = _compute_split_gains(self._last_root[feature], 1.0)
            for bin_id in np.argsort(-gains, kind="stable")[
                :_SPECULATIVE_SPLITS_PER_FEATURE
            ].tolist():
                ranked.append(
                    (
                        -gains[bin_id],
                        (feature, bin_id),
                        right[0, bin_id] < left[0, bin_id],
                    )
                )
        return {split: is_right for _, split, is_right in sorted(ranked)[:_GUESSES]}

    def _root(self, aggregate: Callable, subsets: list[list[int]]) -> tuple[dict, dict]:
        """Return the root's histograms and, for each speculative split, the smaller child's ID and histograms.

        Speculation never affects which split is chosen.
        """
        splits = self._guesses(subsets[0]) if self.settings.depth > 1 else {}
        groups = np.arange(2 ** len(splits))
        masks = [
            groups >= 0,
            *(
                (groups >> bit & 1) == is_right
                for bit, is_right in enumerate(splits.values())
            ),
        ]
        root, *children = aggregate(
            partial(_encode_split_sides, list(splits)), masks, subsets
        )
        self._last_root.update(root)
        return root, {
            split: (2 if is_right else 1, hists)
            for (split, is_right), hists in zip(splits.items(), children)
        }

    def grow(self, blocks: RDD, tree_id: int, recent: list[_Tree]) -> list[dict]:
        """Grow the next tree level by level and return its nodes."""
        aggregate = partial(self._sums, blocks, tree_id, recent)
        subsets = self.draws.features(tree_id)
        top_subsets = list(islice(subsets, 3 if self.settings.depth > 1 else 1))
        root, precomputed = self._root(aggregate, top_subsets)
        subsets, hists, splits, gains, stats, level = (
            chain(top_subsets, subsets),
            {0: root},
            {},
            {},
            {},
            [0],
        )
        for depth in range(self.settings.depth):
            if depth == 1 and splits.get(0) in precomputed:
                child, smaller = precomputed[splits[0]]
                hists = {
                    child: smaller,
                    3
                    - child: {
                        feature: root[feature] - smaller[feature] for feature in root
                    },
                }
            node_features, level = dict(zip(reversed(level), subsets)), []
            if node_features.keys() - hists.keys():
                masks = [
                    np.arange(2 ** (depth + 1) - 1) == node for node in node_features
                ]
                hists = dict(
                    zip(
                        node_features,
                        aggregate(
                            partial(_route_to_leaves, splits),
                            masks,
                            node_features.values(),
                        ),
                    )
                )
            for node, features in node_features.items():
                totals = stats.setdefault(node, hists[node][features[0]].sum(axis=1))
                if best := self._best(
                    {feature: hists[node][feature] for feature in features}, totals
                ):
                    (
                        splits[node],
                        gains[node],
                        stats[2 * node + 1],
                        stats[2 * node + 2],
                    ) = best
                    level += [
                        n
                        for n in (2 * node + 1, 2 * node + 2)
                        if abs(_variance(stats[n])) >= math.ulp(1)
                    ]
        return [
            self._node(node, node_stats, splits.get(node), gains.get(node))
            for node, node_stats in stats.items()
        ]

    def _node(
        self,
        node: int,
        stats: np.ndarray,
        cut: tuple[int, int] | None,
        gain: float | None,
    ) -> dict:
        n_rows, weight, total, sum_squares = stats.tolist()
        return {
            "id": node,
            "prediction": total / weight if weight else 0.0,
            "impurityStats": [weight, total, sum_squares],
            "rawCount": int(n_rows),
            "gain": gain,
            "leftChild": 2 * node + 1 if cut else -1,
            "rightChild": 2 * node + 2 if cut else -1,
            "split": cut
            and {
                "featureIndex": cut[0],
                "leftCategoriesOrThreshold": [self._threshold(*cut)],
            },
        }

    def _threshold(self, feature: int, step: int) -> float:
        return float(self.steps.thresholds[feature][step])

    def binned(self, tree: _Tree) -> _Tree:
        """Return the tree with its thresholds replaced by bin indices."""
        (splits, values), edges = tree, self.steps.thresholds
        return {
            node: (col, int(edges[col].searchsorted(threshold)))
            for node, (col, threshold) in splits.items()
        }, values


def _parse_tree(nodes: Sequence[dict], weight: float) -> _Tree:
    splits = {}
    values = [0.0] * (max(node["id"] for node in nodes) + 1)
    for node in nodes:
        values[node["id"]] = weight * node["prediction"]
        if split := node["split"]:
            splits[node["id"]] = (
                split["featureIndex"],
                split["leftCategoriesOrThreshold"][0],
            )
    return splits, values


@dataclass(frozen=True)
class BlockBoostedTrees:
    """A boosted ensemble holding each tree's nodes and weight. Attribute names follow MLlib's GBT models."""

    trees: list[list[dict]]
    treeWeights: list[float]

    @classmethod
    def fit(
        cls, settings: Boosted, rows: DataFrame, n_rows: int, n_features: int
    ) -> "BlockBoostedTrees":
        """Train on rows with a `label`, a `weight`, an array of `inputs`, and a hash of the row key in `place`."""
        # Copying the estimator triggers MLlib's parameter validation, which rejects out-of-range settings.
        settings.estimator(n_features).copy()
        draws = RandomDraws(rows.sparkSession, settings, n_features)
        builder = _TreeBuilder(settings, draws.steps(rows), draws)
        weights = [1.0] + [settings.learning_rate] * (settings.trees - 1)
        trees = []
        binned = []
        with _cached(_build_blocks(rows, n_rows, builder.steps, draws)) as blocks:
            for start in range(0, settings.trees, _TREES_PER_CACHE_REFRESH):
                with _cached(
                    blocks.map(partial(_with_margins, binned[:start]))
                ) as scored_blocks:
                    for weight in weights[start : start + _TREES_PER_CACHE_REFRESH]:
                        trees.append(
                            builder.grow(scored_blocks, len(trees), binned[start:])
                        )
                        binned.append(builder.binned(_parse_tree(trees[-1], weight)))
        return cls(trees, weights)

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return len(self.trees)

    @property
    def totalNumNodes(self) -> int:
        """The total number of nodes across all trees."""
        return sum(map(len, self.trees))

    def log_odds(self, inputs: Column) -> Column:
        """Return the log-odds of exit for a feature array, which must not contain nulls."""
        trees = [*map(_parse_tree, self.trees, self.treeWeights)]

        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                2
                * _compute_margins(
                    trees, np.asarray(batch.flatten()).reshape(len(batch), -1).T.copy()
                )
            )

        return arrow_udf(predict_batch, "double")(inputs)

    def save(self, folder: str) -> None:
        """Write the nodes and tree weights as two Parquet tables in a new folder."""
        spark = SparkSession.active()
        nodes = ((i, node) for i, tree in enumerate(self.trees) for node in tree)
        literal_table(spark, nodes, _NODES_SCHEMA).write.parquet(f"{folder}/data")
        literal_table(
            spark, enumerate(self.treeWeights), _WEIGHTS_SCHEMA
        ).write.parquet(f"{folder}/weights")

    @classmethod
    def load(cls, folder: str) -> "BlockBoostedTrees":
        """Load a model written by `save`."""
        spark = SparkSession.active()
        trees = defaultdict(list)
        for tree_id, node in (
            spark.read.schema(_NODES_SCHEMA).parquet(f"{folder}/data").collect()
        ):
            trees[tree_id].append(node.asDict(recursive=True))
        weights = sorted(
            spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{folder}/weights").collect()
        )
        return cls(
            [trees[tree_id] for tree_id, _ in weights],
            [weight for _, weight in weights],
        )
