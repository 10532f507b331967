"""Compute how a row's log-odds under shallow boosted trees change when a single feature value is replaced.

Only the leaves below a split on that feature matter. Leaves with identical conditions on the other features are
summed into one step function, and a row's curve is the sum of the step functions whose conditions it satisfies.
The curve can then be evaluated at any number of replacement values without traversing a tree.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUES_PER_CHUNK = 2_000_000


@dataclass(frozen=True)
class FeatureBins:
    """Split thresholds for each feature. A value's bin index is the number of thresholds below it."""

    thresholds: list[np.ndarray]

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(max(map(len, self.thresholds)))

    def of(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert feature vectors to a matrix of bin indices."""
        values = np.asarray(vectors.flatten()).reshape(-1, len(self.thresholds))
        return np.column_stack(
            [*map(np.searchsorted, self.thresholds, values.T)]
        ).astype(self.dtype)

    def packed(self, vectors: Column) -> Column:
        """Pack each row's bin indices into bytes, which are much cheaper to sort and shuffle than raw features."""

        def pack(batch: pa.Array) -> pa.Array:
            return pa.array([row.tobytes() for row in self.of(batch)], pa.binary())

        return arrow_udf(pack, "binary")(vectors)

    def unpacked(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Unpack byte strings into a matrix of bin indices."""
        buffer = b"".join(packed.to_numpy(zero_copy_only=False))
        return np.frombuffer(buffer, self.dtype).reshape(-1, len(self.thresholds))


def _iter_leaf_bounds(
    nodes: Sequence[Row], bins: FeatureBins
) -> Iterator[tuple[Row, dict[int, tuple[int, int]]]]:
    """Yield each leaf with the inclusive bin bounds of every feature on its decision path."""
    nodes_by_id = {(node.treeID, node.id): node for node in nodes}
    stack = [(nodes_by_id[key], {}) for key in sorted(nodes_by_id) if key[1] == 0]
    while stack:
        node, conditions = stack.pop()
        if node.leftChild < 0:
            yield node, conditions
            continue
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high = conditions.get(feature, (0, len(bins.thresholds[feature])))
        cut = int(np.searchsorted(bins.thresholds[feature], threshold))
        for child_id, bounds in (node.leftChild, (low, min(high, cut))), (
            node.rightChild,
            (max(low, cut + 1), high),
        ):
            stack.append(
                (nodes_by_id[node.treeID, child_id], {**conditions, feature: bounds})
            )


class StepFunctions:
    """Step functions for each feature a boosted model splits on, built from its saved tree nodes."""

    def __init__(
        self, nodes: Sequence[Row], tree_weights: Sequence[float], n_features: int
    ):
        thresholds = [[] for _ in range(n_features)]
        for split in (node.split for node in nodes if node.leftChild >= 0):
            thresholds[split.featureIndex] += split.leftCategoriesOrThreshold
        self.steps = FeatureBins([*map(np.unique, thresholds)])

        n_bins = [len(edges) + 1 for edges in self.steps.thresholds]
        functions = defaultdict(dict)
        for leaf, conditions in _iter_leaf_bounds(nodes, self.steps):
            for feature, (low, high) in conditions.items():
                others = tuple(
                    sorted(
                        (other, *bounds)
                        for other, bounds in conditions.items()
                        if other != feature
                    )
                )
                contributions = functions[feature].setdefault(
                    others, np.zeros(n_bins[feature])
                )
                contributions[low : high + 1] += (
                    2 * tree_weights[leaf.treeID] * leaf.prediction
                )

        self._functions = {}
        padding = (0, 0, n_bins[0] - 1)
        for feature, funcs in functions.items():
            width = max(1, *map(len, funcs))
            others, *limits = np.array(
                [[*key, *[padding] * (width - len(key))] for key in funcs]
            ).T
            self._functions[feature] = (
                others,
                np.array(limits, self.steps.dtype)[..., None],
                np.array([*funcs.values()]),
            )

    def _along(self, feature: int, binned_rows: np.ndarray) -> np.ndarray:
        """Return the part of the log-odds that depends on the feature, for each row and each bin of the feature."""
        other_features, (low, high), contributions = self._functions[feature]
        curves = []
        for chunk in np.array_split(
            binned_rows, 1 + len(binned_rows) * other_features.size // _VALUES_PER_CHUNK
        ):
            other_bins = chunk.T.copy()[other_features]
            curves.append(
                ((other_bins >= low) & (other_bins <= high)).all(axis=0).T.astype(float)
                @ contributions
            )
        return np.concatenate(curves)

    def _changes(self, pairs: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each pair's change in absolute error from using the donor's value, per feature and then the label."""
        original_bins = self.steps.unpacked(pairs["features"])
        donor_bins = self.steps.unpacked(pairs["donated"])
        _, first_indices, row_indices = np.unique(
            pairs["position"], return_index=True, return_inverse=True
        )
        log_odds = np.asarray(pairs["log_odds"])
        sign = 0.5 - np.asarray(pairs["y"])
        unique_rows = original_bins[first_indices]
        original_scores = np.tanh(log_odds / 2)
        for feature in self._functions:
            curves = self._along(feature, unique_rows)
            delta = (
                curves[row_indices, donor_bins[:, feature]]
                - curves[row_indices, original_bins[:, feature]]
            )
            yield feature, sign * (np.tanh((log_odds + delta) / 2) - original_scores)
        yield original_bins.shape[1], (
            np.asarray(pairs["y"]) - np.asarray(pairs["donated_y"])
        ) * original_scores

    def loss_changes(self, pairs_df: DataFrame, repeats: int) -> DataFrame:
        """Return partial sums of the `change` in absolute error from permutation, per `feature_no` and `repeat_no`.

        Each pair holds a row's `position`, label `y`, `log_odds` and packed `features`, plus its donor row's packed
        features in `donated`. The donor's label, `donated_y`, is treated as an extra feature after the last one.
        """
        broadcast_curves = pairs_df.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(self)
        )

        def sum_loss_changes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            curves = cloudpickle.loads(broadcast_curves.value)
            sums = np.zeros((len(curves.steps.thresholds) + 1, repeats + 1))
            for batch in batches:
                for feature, changes in curves._changes(batch):
                    sums[feature] += np.bincount(
                        batch["repeat_no"], changes, repeats + 1
                    )
            nonzero_indices = np.nonzero(sums)
            yield pa.record_batch(
                [*nonzero_indices, sums[nonzero_indices]],
                ["feature_no", "repeat_no", "change"],
            )

        input_df = pairs_df.select(
            "position", "repeat_no", "y", "log_odds", "features", "donated", "donated_y"
        )
        return input_df.mapInArrow(
            sum_loss_changes, "feature_no LONG, repeat_no LONG, change DOUBLE"
        )
