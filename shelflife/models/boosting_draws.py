"""Reproduce MLlib's seeded binning, row sampling and feature sampling, so both boosting implementations fit one model.

Rows must be partitioned and sorted as they would be for MLlib, whose sampling depends on row position.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, posexplode

from shelflife.models.curves import FeatureBins
from shelflife.models.learners import Boosted


class RandomDraws:
    """Seeded row samples, feature subsets and bin thresholds for a single boosting fit."""

    def __init__(self, spark: SparkSession, settings: Boosted, n_features: int):
        self._settings = settings
        self._n_features = n_features
        self._java_random = getattr(spark._jvm, "java.util.Random")
        self._spark_random = getattr(
            spark._jvm, "org.apache.spark.util.random.XORShiftRandom"
        )

    def rows(self) -> str:
        """Return SQL for a byte-array bitmask with one bit per tree, lowest first, set if the tree samples the row."""
        seed = self._settings.seed
        fraction = float(self._settings.row_share)
        trees = range(self._settings.trees)
        bits = [
            f"SHIFTLEFT(INT(RAND({seed + tree + 1}) < {fraction!r}D), {tree % 8})"
            for tree in trees
        ]
        packed = ", ".join(" | ".join(bits[start : start + 8]) for start in trees[::8])
        # The FILTER lambda adds no elements. It disables whole-stage codegen, whose method would be too big to compile.
        return f"CONCAT(ARRAY({packed}), FILTER(ARRAY(0), zero -> zero > 0))"

    def features(self, tree_index: int) -> Iterator[list[int]]:
        """Yield the candidate features for each successive node of a tree, using reservoir sampling."""
        seed_rng = self._java_random(self._settings.seed + tree_index)
        subset_size = self._settings.features_per_split
        while True:
            rng = self._spark_random(seed_rng.nextLong())
            reservoir = list(range(min(subset_size, self._n_features)))
            for feature in range(subset_size, self._n_features):
                if (slot := int(rng.nextDouble() * (feature + 1))) < subset_size:
                    reservoir[slot] = feature
            yield reservoir

    def steps(self, df: DataFrame) -> FeatureBins:
        """Compute bin thresholds for `inputs`: midpoints between distinct values, or weighted quantiles if too many.

        Thresholds are computed on a sample of about `bins` squared rows. The trees are trained on all rows.
        """
        spark, (n_rows, total_weight) = (
            df.sparkSession,
            df.agg(count("*"), F.sum("weight")).first(),
        )
        n_bins = min(self._settings.bins, n_rows)
        fraction = min(1.0, max(n_bins**2, 10_000) / n_rows)
        expected_weight = fraction * total_weight

        def find_thresholds(group: pa.Table) -> pa.Table:
            values, inverse_indices = np.unique(
                np.append(group["col"], 0.0), return_inverse=True
            )
            zero_weight = expected_weight - np.asarray(group["weight"]).sum()
            weights = np.bincount(
                inverse_indices, np.append(group["weight"], zero_weight)
            )
            if zero_weight <= 100 * len(group) * np.finfo(float).eps:
                values, weights = values[values != 0], weights[values != 0]
            midpoints = (values[:-1] + values[1:]) / 2
            cum_weights = weights.cumsum()
            thresholds = []
            for midpoint, cum_weight, next_cum_weight in zip(
                midpoints, cum_weights, cum_weights[1:]
            ):
                target = (len(thresholds) + 1) * expected_weight / n_bins
                if len(values) <= n_bins or abs(cum_weight - target) < abs(
                    next_cum_weight - target
                ):
                    thresholds.append(midpoint)
            return pa.table(
                {"pos": group["pos"][:1], "thresholds": [np.array(thresholds)]}
            )

        sample = df._jdf.javaRDD().sample(
            False, fraction, self._spark_random(self._settings.seed).nextInt()
        )
        sample = DataFrame(
            spark._jsparkSession.createDataFrame(sample, df._jdf.schema()), spark
        )
        grouped = (
            sample.select("weight", posexplode("inputs"))
            .filter("col != 0")
            .groupBy("pos")
        )
        feature_thresholds = dict(
            grouped.applyInArrow(
                find_thresholds, "pos INT, thresholds ARRAY<DOUBLE>"
            ).collect()
        )
        return FeatureBins(
            [
                np.array(feature_thresholds.get(feature, []))
                for feature in range(self._n_features)
            ]
        )
