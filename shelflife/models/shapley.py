"""Exact Shapley values of a boosted model's log-odds, as defined by TreeSHAP (Lundberg et al., 2020).

An absent feature is marginalised by following both branches of its splits, weighted by the tree's
training row counts. A leaf's expected value is then a product with one factor per feature on its path:
an indicator that the row satisfies that feature's splits if it is present, or the fraction of training
rows that do (the cover) if it is absent. The Shapley values of such a product are polynomial integrals,
which Gauss-Legendre quadrature computes exactly with a few points. Each task evaluates them for its own
rows using the broadcast leaf paths.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pandas_udf

from shelflife.models.explain import tree_nodes
from shelflife.models.fitting import ExitModel
from shelflife.session import shuffle_partitions

MAX_NODES = 2_000_000

_VALUES_PER_CHUNK = 200_000

# A condition is (low, high, cover): low < value <= high, and the fraction of training rows that satisfy it.
_ALWAYS_TRUE_CONDITION = (-np.inf, np.inf, 1.0)


def _load_leaf_paths(
    spark: SparkSession, model: ExitModel, max_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's log-odds contribution and its per-feature path conditions, padded to equal length."""
    nodes, tree_weights = {}, []
    if model.fitted:
        if model.fitted.totalNumNodes > max_nodes:
            raise ValueError(
                f"The model has more than {max_nodes} nodes, too many to send to every task"
            )
        nodes = {
            (row.treeID, row.id): row for row in tree_nodes(spark, model).collect()
        }
        tree_weights = model.fitted.treeWeights

    def iter_leaves(
        tree_id: int, node_id: int, conditions: dict
    ) -> Iterator[tuple[float, dict]]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            yield 2 * tree_weights[tree_id] * node.prediction, conditions
            return
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, cover = conditions.get(feature, _ALWAYS_TRUE_CONDITION)
        branches = {
            node.leftChild: (low, min(high, threshold)),
            node.rightChild: (max(low, threshold), high),
        }
        for child_id, interval in branches.items():
            child_cover = cover * nodes[tree_id, child_id].rawCount / node.rawCount
            yield from iter_leaves(
                tree_id, child_id, {**conditions, feature: (*interval, child_cover)}
            )

    leaves = [
        leaf
        for tree_id in range(len(tree_weights))
        for leaf in iter_leaves(tree_id, 0, {})
    ] or [(0.0, {})]
    max_conditions = max(1, *(len(conditions) for _, conditions in leaves))
    padded = [
        [(feature, *condition) for feature, condition in conditions.items()]
        + [(0, *_ALWAYS_TRUE_CONDITION)] * (max_conditions - len(conditions))
        for _, conditions in leaves
    ]
    return np.array([value for value, _ in leaves]), np.array(padded).transpose(2, 1, 0)


def compute_shap_values(
    model: ExitModel, df: DataFrame, max_nodes: int = MAX_NODES
) -> DataFrame:
    """Return one SHAP value per SKU and feature. A SKU's contributions and `base_value` sum to its `log_odds`."""
    spark = df.sparkSession
    encoding = model.recipe.encoding
    values, conditions = _load_leaf_paths(spark, model, max_nodes)
    base_value = float(values @ conditions[-1].prod(axis=0))
    broadcast_leaves = spark.sparkContext.broadcast((values, conditions))
    chunk_size = max(1, _VALUES_PER_CHUNK // conditions[0].size)

    @pandas_udf("array<double>")
    def shap_udf(vectors: pd.Series) -> pd.Series:
        leaf_values, (feature_idx, low, high, cover) = broadcast_leaves.value
        feature_idx = feature_idx.astype(int)
        feature_matrix = np.stack(vectors.to_numpy())
        sort_idx = np.argsort(feature_idx, axis=None, kind="stable")
        used_features, offsets = np.unique(
            feature_idx.ravel()[sort_idx], return_index=True
        )
        points, point_weights = np.polynomial.legendre.leggauss(
            (len(feature_idx) + 1) // 2
        )
        result = np.zeros(feature_matrix.shape)
        for start in range(0, len(feature_matrix), chunk_size):
            chunk_values = feature_matrix[start : start + chunk_size, feature_idx]
            delta = ((chunk_values > low) & (chunk_values <= high)) - cover
            integral = 0.0
            for point, weight in zip((points + 1) / 2, point_weights / 2, strict=True):
                factors = cover + point * delta
                integral = (
                    integral + weight * factors.prod(axis=1, keepdims=True) / factors
                )
            terms = (leaf_values * delta * integral).reshape(len(chunk_values), -1)
            result[start : start + chunk_size, used_features] = np.add.reduceat(
                terms[:, sort_idx], offsets, axis=1
            )
        return pd.Series(list(result))

    repartitioned = df.select("sku_id", "features").repartition(
        shuffle_partitions(spark), "sku_id"
    )
    explained = model.with_log_odds(repartitioned).withColumn(
        "shapley", shap_udf(model.recipe.model_input())
    )
    return explained.select(
        "sku_id",
        encoding.per_feature(feature_value="features", contribution="shapley"),
        lit(base_value).alias("base_value"),
        "log_odds",
    )
