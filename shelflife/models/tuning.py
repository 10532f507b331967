"""Cross-validation of candidates, with recipes fitted within each fold and every fit persisted so runs can resume.

MLlib's CrossValidator reports one metric and discards the predictions, but the study compares them on six metrics.
"""

import hashlib
import json
import logging
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, lit

from shelflife.evaluation.metrics import DECISION_THRESHOLD
from shelflife.models.encoding import Encoding
from shelflife.models.fitting import ExitModel, TrainingSet, training_set
from shelflife.models.recipes import fit_recipe_per_set
from shelflife.models.search import Budget, Candidate
from shelflife.models.split import FOLDS, training_rows
from shelflife.sources.inputs import literal_table
from shelflife.sources.store import Table

log = logging.getLogger(__name__)

WARNING = "warning"
FAILURE = "failure"

EXTREME_PROBABILITY_WARNING = "Some probabilities are numerically 0 or 1"
IS_EXTREME_PROBABILITY = "p_exited < 1e-12 OR p_exited > 1 - 1e-12"

# Matches the random suffix of an MLlib estimator UID, which would prevent deduplicating error messages.
_ESTIMATOR_ID_PATTERN = re.compile(r"_[0-9a-f]{12}")
_PREDICTIONS_SCHEMA = "workflow STRING, config STRING, fold INT, sku_id STRING, truth STRING, p_exited DOUBLE"
_NOTES_SCHEMA = (
    "workflow STRING, config STRING, fold INT, severity STRING, message STRING"
)

# Maps each warning to the aggregate expression that detects it in a fit's hold-out predictions.
_PREDICTION_CHECKS = {
    "Hold-out rows with missing predictors could not be scored": "BOOL_OR(p_exited IS NULL)",
    "No exit was predicted, so precision and F1 are undefined": f"MAX(p_exited) <= {DECISION_THRESHOLD}",
    "The scored hold-out rows hold only one class, so ROC AUC is undefined": "MIN(scored_truth) = MAX(scored_truth)",
    "All hold-out rows got the same probability": "COUNT(p_exited) > 1 AND MIN(p_exited) = MAX(p_exited)",
    EXTREME_PROBABILITY_WARNING: f"BOOL_OR({IS_EXTREME_PROBABILITY})",
}


@dataclass(frozen=True)
class _Fit:
    candidate: Candidate
    fold: int
    table: Table
    inputs: str


@dataclass(frozen=True)
class OutOfFoldPredictions:
    """Predictions from a set of persisted fits, with a version hash that changes whenever any of the fits does."""

    predictions: DataFrame
    version: str


class CrossValidation:
    """Compute out-of-fold predictions for candidates and persist them per fit under `folder`.

    `rows` are encoded SKUs with their split and fold, and `version` identifies that data: a persisted fit is
    reused only for the same version and settings. Each fit is distributed, and several run concurrently.
    """

    def __init__(
        self,
        rows: DataFrame,
        encoding: Encoding,
        folder: str,
        version: str,
        budget: Budget,
    ):
        self.encoding = encoding
        self.budget = budget
        self.spark = rows.sparkSession
        self._rows = training_rows(rows)
        self._folder = folder
        self._version = version

    def _fits(self, candidates: Sequence[Candidate]) -> list[_Fit]:
        return [
            _Fit(
                candidate,
                fold,
                Table(
                    self.spark,
                    f"{self._folder}/{candidate.workflow.name}/{candidate.config}/fold_{fold}",
                ),
                f"{self._version} {self.budget.seed} {candidate.learner}",
            )
            for candidate in candidates
            for fold in range(1, FOLDS + 1)
        ]

    def run(self, candidates: Sequence[Candidate]) -> OutOfFoldPredictions:
        """Run any missing, stale or previously failed fits, and return out-of-fold predictions for all candidates."""
        fits = self._fits(candidates)
        pending = [fit for fit in fits if fit.table.note().get("inputs") != fit.inputs]
        log.info("Cross-validation: %d of %d fits to run", len(pending), len(fits))
        with ExitStack() as cache_stack:
            self._run_side_by_side(pending, cache_stack)
        paths = [fit.table.current()[-1] for fit in fits]
        version = hashlib.sha256(" ".join(paths).encode()).hexdigest()
        return OutOfFoldPredictions(
            self.spark.read.schema(_PREDICTIONS_SCHEMA).parquet(*paths), version
        )

    def _run_side_by_side(self, fits: Sequence[_Fit], cache_stack: ExitStack) -> None:
        """Run fits concurrently, submitting each as soon as its recipe is fitted.

        If a fit is interrupted or cancelled, the queued fits are cancelled too.
        """
        pool = ThreadPoolExecutor(self.budget.parallel_fits)
        futures = []
        try:
            for recipe in sorted({fit.candidate.workflow.recipe for fit in fits}):
                training_sets = self._training_sets(recipe, cache_stack)
                for fit in (
                    fit for fit in fits if fit.candidate.workflow.recipe == recipe
                ):
                    # Wrap the target once per fit so that threads never share Spark local properties.
                    target = inheritable_thread_target(self.spark)(self._fit_and_score)
                    futures.append(pool.submit(target, fit, training_sets[fit.fold]))
            for future in futures:
                future.result()
        finally:
            pool.shutdown(cancel_futures=True)

    def _training_sets(
        self, recipe: str, cache_stack: ExitStack
    ) -> dict[int, TrainingSet]:
        """Build each fold's training set: the rows of the other folds and the recipe fitted on them."""
        folds = list(range(1, FOLDS + 1))
        exploded = self._rows.withColumn("set_no", explode(lit(folds))).filter(
            "set_no != fold"
        )
        recipes, df = fit_recipe_per_set(
            recipe, exploded, self.encoding, folds, self.budget.seed
        )
        return {
            fold: cache_stack.enter_context(
                training_set(recipes[fold], df.filter(f"set_no = {fold}"))
            )
            for fold in folds
        }

    def _fit_and_score(self, fit: _Fit, training: TrainingSet) -> None:
        candidate = fit.candidate
        try:
            model = ExitModel.fit(candidate.learner, training)
        except (PySparkException, Py4JJavaError) as error:
            reason = _ESTIMATOR_ID_PATTERN.sub(
                "", str(getattr(error, "java_exception", error)).splitlines()[0]
            )
            if "cancelled" in reason:
                raise
            log.warning(
                "%s %s failed in fold %d: %s",
                candidate.workflow.name,
                candidate.config,
                fit.fold,
                reason,
            )
            fit.table.replace(
                literal_table(self.spark, [], _PREDICTIONS_SCHEMA),
                notes=[(FAILURE, reason)],
            )
            return
        scored = model.score(self._rows.filter(f"fold = {fit.fold}")).selectExpr(
            f"'{candidate.workflow.name}' AS workflow",
            f"'{candidate.config}' AS config",
            "fold",
            "sku_id",
            "exited AS truth",
            "p_exited",
        )
        fit.table.replace(
            scored,
            inputs=fit.inputs,
            notes=[(WARNING, warning) for warning in model.warnings],
        )

    def notes(
        self, candidates: Sequence[Candidate], predictions: DataFrame
    ) -> DataFrame:
        """Return the distinct warnings and failures per workflow, with the candidates and folds that raised them."""
        fit_notes = [
            (fit.candidate.workflow.name, fit.candidate.config, fit.fold, *note)
            for fit in self._fits(candidates)
            for note in fit.table.note().get("notes", [])
        ]
        checks_sql = ", ".join(
            f"IF({check}, '{message}', NULL)"
            for message, check in _PREDICTION_CHECKS.items()
        )
        prediction_notes = (
            predictions.withColumn(
                "scored_truth", expr("IF(p_exited IS NULL, NULL, truth)")
            )
            .groupBy("workflow", "config", "fold")
            .agg(expr(f"ARRAY_COMPACT(ARRAY({checks_sql})) AS messages"))
            .selectExpr(
                "workflow",
                "config",
                "fold",
                f"'{WARNING}' AS severity",
                "EXPLODE(messages) AS message",
            )
        )
        notes = literal_table(self.spark, fit_notes, _NOTES_SCHEMA).union(
            prediction_notes
        )
        return notes.groupBy("severity", "message", "workflow").agg(
            count("*").alias("n_fits"),
            expr("ARRAY_JOIN(SORT_ARRAY(COLLECT_SET(config)), ',') AS configs"),
            expr("ARRAY_JOIN(SORT_ARRAY(COLLECT_SET(STRING(fold))), ',') AS folds"),
        )

    def settings(self, candidates: Sequence[Candidate]) -> DataFrame:
        """Return one row per candidate with its workflow and its hyperparameters as JSON."""
        rows = [
            (
                c.workflow.name,
                c.workflow.recipe,
                c.workflow.model,
                c.config,
                json.dumps(asdict(c.learner)),
            )
            for c in candidates
        ]
        schema = "workflow STRING, recipe STRING, model STRING, config STRING, settings STRING"
        return literal_table(self.spark, rows, schema)
