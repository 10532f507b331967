"""Fit, save and score an exit model, which combines a preprocessing recipe with a fitted classifier."""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, expr, lit, when, xxhash64

from shelflife.evaluation.metrics import PREDICTED_CLASS
from shelflife.features.labels import EXITED
from shelflife.functions.draws import SEED
from shelflife.models.boosting import MAX_BLOCK_DEPTH, BlockBoostedTrees
from shelflife.models.encoding import Encoding
from shelflife.models.forest import PartitionedForest
from shelflife.models.learners import LEARNERS, Boosted, Forest, Learner, Logistic
from shelflife.models.recipes import Recipe, fit_recipe
from shelflife.session import rows_per_task
from shelflife.sources.scratch import shared_folder
from shelflife.sources.store import Versions

log = logging.getLogger(__name__)

NO_ROWS_WARNING = "There were no training rows, so every probability is 0.5"
SINGLE_CLASS_WARNING = "The training rows hold only one class"
NOT_CONVERGED_WARNING = "The fit reached its iteration limit before it converged"

_MIN_ROW_VISITS_PER_TASK = 5_000
_MLLIB_MODELS = (
    LogisticRegressionModel,
    RandomForestClassificationModel,
    GBTClassificationModel,
)
_MODEL_TYPES = {
    model.__name__: model
    for model in (*_MLLIB_MODELS, PartitionedForest, BlockBoostedTrees)
}

# MLlib holds the entire forest in memory, so use it only if all tree samples combined fit in at most this many tasks.
_SMALL_FOREST_TASKS = 8

# MLlib boosting is expensive per row and iteration, so shallow trees use it only up to this fraction of a task's rows.
_SMALL_BOOSTING_SHARE = 0.5


def label() -> Column:
    """Return the binary label: 1 for an exited SKU and 0 for an active one."""
    return (col("exited") == EXITED).cast("double")


@dataclass(frozen=True)
class TrainingSet:
    """A recipe and its preprocessed training rows, cached for repeated passes by one or more fits."""

    recipe: Recipe
    rows: DataFrame
    n_rows: int
    n_exited: int


def _partition_deterministically(
    rows: DataFrame, n_rows: int, visits_per_pass: int = 1
) -> DataFrame:
    """Repartition and sort training rows by `place`, a hash of their key columns.

    MLlib samples rows by position, so this makes a fit reproducible regardless of input order, even if
    a lost partition is recomputed. Every training pass incurs overhead per task, so the partition count
    scales only with the square root of the workload, until partitions reach a million rows each.
    """
    tasks = max(
        1,
        round(math.sqrt(n_rows * visits_per_pass / _MIN_ROW_VISITS_PER_TASK)),
        math.ceil(n_rows / 1_000_000),
    )
    return rows.repartition(tasks, "place").sortWithinPartitions("place", "label")


@contextmanager
def training_set(recipe: Recipe, rows: DataFrame) -> Iterator[TrainingSet]:
    """Preprocess and cache the rows, unpersisting them on exit. Boosting writes checkpoints to the shared folder."""
    shared_folder(rows.sparkSession)
    n_rows, n_exited = rows.agg(count("*"), count_if(col("exited") == EXITED)).first()
    key_cols = [name for name in ("sku_id", "draw_no") if name in rows.columns]
    labelled_df = rows.select(
        label().alias("label"), "features", xxhash64(*key_cols).alias("place")
    )
    vector = array_to_vector(recipe.model_input()).alias("vector")
    prepared_df = (
        _partition_deterministically(labelled_df, n_rows)
        .select("place", "label", vector)
        .persist()
    )
    try:
        yield TrainingSet(recipe, prepared_df, n_rows, n_exited)
    finally:
        prepared_df.unpersist()


@dataclass(frozen=True)
class ExitModel:
    """A preprocessing recipe, learner hyperparameters and the resulting fitted model.

    If the training data is insufficient to fit a model, `fitted` is None and every SKU gets the `fallback` probability.
    """

    recipe: Recipe
    learner: Learner
    fitted: Model | PartitionedForest | BlockBoostedTrees | None
    fallback: float = 0.5
    warnings: list[str] = field(default_factory=list)
    path: str | None = None

    @classmethod
    def fit(cls, learner: Learner, training: TrainingSet) -> "ExitModel":
        """Fit the learner on the cluster. Degenerate or unconverged fits record `warnings` instead of raising."""
        recipe, rows = training.recipe, training.rows
        if not training.n_rows:
            return cls(recipe, learner, None, warnings=[NO_ROWS_WARNING])
        warnings = (
            [SINGLE_CLASS_WARNING] if training.n_exited in (0, training.n_rows) else []
        )
        if isinstance(learner, Boosted):
            rows = rows.withColumn(
                "weight", when(col("label") == 1, learner.exit_weight).otherwise(1.0)
            )
            is_large = training.n_rows > _SMALL_BOOSTING_SHARE * rows_per_task(
                rows.sparkSession
            )
            if is_large and learner.trees and 0 < learner.depth <= MAX_BLOCK_DEPTH:
                rows = rows.select(
                    "place",
                    "label",
                    "weight",
                    vector_to_array("vector").alias("inputs"),
                )
                fitted = BlockBoostedTrees.fit(
                    learner, rows, training.n_rows, len(recipe.centres)
                )
                return cls(recipe, learner, fitted, warnings=warnings)
        elif warnings:
            return cls(
                recipe, learner, None, training.n_exited / training.n_rows, warnings
            )
        elif isinstance(learner, Forest):
            if training.n_rows * learner.trees > _SMALL_FOREST_TASKS * rows_per_task(
                rows.sparkSession
            ):
                rows = rows.select(
                    "place", "label", vector_to_array("vector").alias("inputs")
                )
                return cls(
                    recipe,
                    learner,
                    PartitionedForest.fit(learner, rows, training.n_rows),
                )
            # All trees are trained in the same pass, but every task also shuffles statistics for all of their nodes.
            rows = _partition_deterministically(
                rows, training.n_rows, math.isqrt(learner.trees)
            )
        fitted = learner.estimator(len(recipe.centres)).fit(rows)
        if (
            isinstance(learner, Logistic)
            and fitted.summary.totalIterations >= learner.max_iterations
        ):
            warnings.append(NOT_CONVERGED_WARNING)
        return cls(recipe, learner, fitted, warnings=warnings)

    @classmethod
    def train(
        cls,
        recipe_name: str,
        learner: Learner,
        rows: DataFrame,
        encoding: Encoding,
        seed: int = SEED,
    ) -> "ExitModel":
        """Fit the named recipe and then the learner on encoded rows."""
        with training_set(*fit_recipe(recipe_name, rows, encoding, seed)) as training:
            model = cls.fit(learner, training)
        for warning in model.warnings:
            log.warning("%s model: %s", learner.kind, warning)
        return model

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `p_exited` and `predicted` to encoded rows; both are null where the recipe cannot score."""
        scored_df = rows
        probability = lit(self.fallback)
        if isinstance(self.fitted, PartitionedForest):
            scored_df = self.fitted.with_probability(
                rows, self.recipe.model_input(), self.recipe.can_score()
            )
            probability = col("probability")
        elif isinstance(self.fitted, BlockBoostedTrees):
            probability = 1 / (
                1 + exp(-self.fitted.log_odds(self.recipe.model_input()))
            )
        elif self.fitted:
            scored_df = self._transform(rows)
            probability = vector_to_array("probability")[1]
        scored_df = scored_df.select(
            *rows.columns, when(self.recipe.can_score(), probability).alias("p_exited")
        )
        return scored_df.withColumn("predicted", expr(PREDICTED_CLASS))

    def with_log_odds(self, rows: DataFrame) -> DataFrame:
        """Add a boosted model's `log_odds` of exit, which is twice MLlib's margin."""
        if not self.fitted:
            return rows.withColumn("log_odds", lit(0.0))
        if isinstance(self.fitted, BlockBoostedTrees):
            return rows.withColumn(
                "log_odds", self.fitted.log_odds(self.recipe.model_input())
            )
        return self._transform(rows).select(
            *rows.columns, (2 * vector_to_array("rawPrediction")[1]).alias("log_odds")
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self.fitted.transform(
            rows.withColumn("vector", array_to_vector(self.recipe.model_input()))
        )

    def save(self, store: Versions, **extra_metadata) -> None:
        """Save the model with its recipe and hyperparameters, replacing the previous version."""
        metadata = {
            "recipe": asdict(self.recipe),
            "kind": self.learner.kind,
            "settings": asdict(self.learner),
            "model_type": type(self.fitted).__name__ if self.fitted else None,
            "fallback": self.fallback,
            "warnings": self.warnings,
        }
        store.commit(
            self.fitted.save if self.fitted else lambda path: None,
            {**extra_metadata, **metadata},
        )

    @classmethod
    def load(cls, store: Versions) -> "ExitModel":
        """Load the most recently saved model."""
        metadata = store.note()
        path = f"{store.path}/{store.version()}"
        fitted = (
            _MODEL_TYPES[metadata["model_type"]].load(path)
            if metadata["model_type"]
            else None
        )
        learner = LEARNERS[metadata["kind"]](**metadata["settings"])
        return cls(
            Recipe(**metadata["recipe"]),
            learner,
            fitted,
            metadata["fallback"],
            metadata["warnings"],
            path,
        )
