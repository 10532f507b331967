"""Hyperparameters for the four classifier types. Each class builds the matching MLlib estimator."""

import math
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from shelflife.functions.draws import SEED

DEFAULT_NUM_TREES = 500

# MLlib's maximum tree depth, and the maximum number of bins used to discretise a feature.
MAX_DEPTH = 30
DEFAULT_MAX_BINS = 256

_COLUMN_PARAMS = {"featuresCol": "vector", "labelCol": "label"}


@dataclass(frozen=True)
class Logistic:
    """Maximum-likelihood logistic regression with an intercept."""

    kind: ClassVar[str] = "logistic"
    tolerance: float = 1e-6
    max_iterations: int = 1_000

    def estimator(self, n_features: int) -> LogisticRegression:
        """Build the MLlib estimator. Standardisation is off because the recipe already scales the features."""
        return LogisticRegression(
            **_COLUMN_PARAMS,
            family="binomial",
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )


@dataclass(frozen=True)
class ElasticNet(Logistic):
    """Regularised logistic regression. `mixture` is the L1 (lasso) fraction of the penalty; the rest is L2 (ridge)."""

    kind: ClassVar[str] = "elastic_net"
    tolerance: float = 1e-9
    penalty: float = 0.01
    mixture: float = 0.5

    def estimator(self, n_features: int) -> LogisticRegression:
        """Build the MLlib estimator."""
        return (
            super()
            .estimator(n_features)
            .setRegParam(self.penalty)
            .setElasticNetParam(self.mixture)
        )


@dataclass(frozen=True)
class Forest:
    """A random forest that considers `floor(sqrt(n_features))` features at each split."""

    kind: ClassVar[str] = "forest"
    trees: int = DEFAULT_NUM_TREES
    depth: int = MAX_DEPTH
    min_leaf_rows: int = 10
    bins: int = DEFAULT_MAX_BINS
    seed: int = SEED

    def estimator(self, n_features: int) -> RandomForestClassifier:
        """Build the MLlib estimator."""
        return RandomForestClassifier(
            **_COLUMN_PARAMS,
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(math.isqrt(n_features)),
            seed=self.seed,
        )


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees with log loss. `exit_weight` is the class weight of exited SKUs relative to active ones.

    `min_split_gain` is the minimum reduction in gradient variance, per unit of weight, required to split a node.
    """

    kind: ClassVar[str] = "boosted"
    trees: int = DEFAULT_NUM_TREES
    learning_rate: float = 0.02
    depth: int = 2
    min_split_gain: float = 0.0
    row_share: float = 0.8
    features_per_split: int = 20
    exit_weight: float = 10.0
    bins: int = DEFAULT_MAX_BINS
    seed: int = SEED

    def estimator(self, n_features: int) -> GBTClassifier:
        """Build the MLlib estimator."""
        return GBTClassifier(
            **_COLUMN_PARAMS,
            weightCol="weight",
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.depth,
            maxBins=self.bins,
            minInfoGain=self.min_split_gain,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(min(self.features_per_split, n_features)),
            seed=self.seed,
        )


Learner = Logistic | ElasticNet | Forest | Boosted
LEARNERS = {
    learner.kind: learner for learner in (Logistic, ElasticNet, Forest, Boosted)
}
