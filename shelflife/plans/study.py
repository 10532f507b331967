"""The exit study pipeline: from the feature table through tuning and the final model to the report tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shelflife.analysis.demand import panel_summary
from shelflife.evaluation import metrics, selection
from shelflife.features.table import compute_class_balance, dictionary
from shelflife.models import explain
from shelflife.models.encoding import Encoding
from shelflife.models.fitting import ExitModel
from shelflife.models.learners import Boosted, Learner
from shelflife.models.search import (
    FINAL_WORKFLOW,
    WORKFLOWS,
    Budget,
    Candidate,
    Workflow,
    grid,
)
from shelflife.models.split import held_out_rows, training_rows, with_split
from shelflife.models.tuning import CrossValidation
from shelflife.panel.stored import StoredPanel
from shelflife.plans.feature_build import build_features
from shelflife.plans.panel_build import PANEL_STAGE, resolve_data_dir
from shelflife.sources.inputs import literal_table
from shelflife.sources.store import Table, Versions

FINAL_MODEL = "final"
TEST_METRICS = [
    "tp",
    "fp",
    "fn",
    "tn",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
]


@dataclass(frozen=True)
class TuningResults:
    """Stored cross-validation results for a set of workflows."""

    candidates: list[Candidate]
    means: DataFrame
    notes: DataFrame
    version: str


def _model_store(spark: SparkSession, folder: str, name: str) -> Versions:
    return Versions(spark, f"{folder}/models/{name}")


def load_stored_model(spark: SparkSession, folder: str) -> ExitModel | None:
    """Load a study's final model, falling back to its boosted model, without checking the data version."""
    stores = (_model_store(spark, folder, name) for name in (FINAL_MODEL, Boosted.kind))
    return next((ExitModel.load(store) for store in stores if store.note()), None)


class Study:
    """The models and results for one feature table, stored in a directory.

    Every result records the feature version and settings it was built from, and is reused until they change.
    An interrupted study therefore resumes, and a new panel is never combined with stale models.
    """

    def __init__(self, feature_table: Table, folder: str, budget: Budget | None = None):
        self.spark = feature_table.spark
        self.features = feature_table.read()
        self.folder = folder
        self.budget = budget or Budget()
        self._data_version = f"{feature_table.version()} seed {self.budget.seed}"

    def table(self, name: str) -> Table:
        """Return a study table by name, such as `tuning/predictions` or `report/gain_importance`."""
        return Table(self.spark, f"{self.folder}/{name}")

    def model_store(self, name: str) -> Versions:
        """Return the versioned store for the named model."""
        return _model_store(self.spark, self.folder, name)

    @cached_property
    def encoding(self) -> Encoding:
        """The dummy encoding of the feature table."""
        return Encoding.fit(self.features)

    @cached_property
    def rows(self) -> DataFrame:
        """Every SKU with its label, encoded features, split and fold."""
        return self.table("split").ensure(
            self._data_version,
            lambda: with_split(self.encoding.encode(self.features), self.budget.seed),
        )

    @cached_property
    def cross_validation(self) -> CrossValidation:
        """The cross-validator for the training SKUs."""
        return CrossValidation(
            self.rows,
            self.encoding,
            f"{self.folder}/fits",
            self._data_version,
            self.budget,
        )

    def tune(
        self, workflows: Sequence[Workflow] = tuple(WORKFLOWS), name: str = "tuning"
    ) -> TuningResults:
        """Cross-validate the workflows' candidates, and store their hyperparameters, predictions, metrics and notes."""
        cv = self.cross_validation
        candidates = [
            candidate
            for workflow in workflows
            for candidate in grid(workflow, len(self.encoding.names), self.budget)
        ]
        cv_results = cv.run(candidates)

        def ensure_table(table_name: str, build: Callable[[], DataFrame]) -> DataFrame:
            return self.table(f"{name}/{table_name}").ensure(cv_results.version, build)

        ensure_table("candidates", lambda: cv.settings(candidates))
        predictions = ensure_table("predictions", lambda: cv_results.predictions)
        fold_metrics = ensure_table(
            "fold_metrics", lambda: selection.compute_fold_metrics(predictions)
        )
        mean_metrics = ensure_table(
            "mean_metrics", lambda: selection.average_fold_metrics(fold_metrics)
        )
        notes = ensure_table("notes", lambda: cv.notes(candidates, predictions))
        return TuningResults(candidates, mean_metrics, notes, cv_results.version)

    def compare_workflows(self, tuning: TuningResults) -> DataFrame:
        """Return the best mean score and its candidate for each of the nine workflows and six metrics."""
        combinations = [
            (wf.name, wf.recipe, wf.model, metric)
            for wf in WORKFLOWS
            for metric in metrics.METRICS
        ]
        combinations_df = literal_table(
            self.spark,
            combinations,
            "workflow STRING, recipe STRING, model STRING, metric STRING",
        )
        best_scores = (
            tuning.means.filter("mean_score IS NOT NULL")
            .groupBy("workflow", "metric")
            .agg(
                F.min(struct(selection.shortfall(), "config", "mean_score")).alias(
                    "best"
                )
            )
        )
        return combinations_df.join(
            best_scores, ["workflow", "metric"], "left"
        ).selectExpr(
            "recipe",
            "model",
            "metric",
            "best.mean_score AS best_mean",
            "best.config AS best_config",
        )

    def has_model(self, name: str) -> bool:
        """Return whether the named model is stored for the current data version."""
        return self.model_store(name).note().get("data") == self._data_version

    def model(self, name: str, recipe: str, learner: Learner, **metadata) -> ExitModel:
        """Load the named model, first fitting it on all training SKUs if it is missing, stale or has other settings."""
        store = self.model_store(name)
        model_spec = f"{recipe} {learner}"
        if not self.has_model(name) or store.note()["inputs"] != model_spec:
            model = ExitModel.train(
                recipe,
                learner,
                training_rows(self.rows),
                self.encoding,
                self.budget.seed,
            )
            model.save(store, data=self._data_version, inputs=model_spec, **metadata)
        return ExitModel.load(store)

    def scores(self, model: ExitModel) -> DataFrame:
        """Score every SKU, returning its label, split, exit probability and predicted class."""
        return model.score(self.rows).select(
            "sku_id", "exited", "split_name", "p_exited", "predicted"
        )

    @cached_property
    def final_candidate(self) -> Candidate:
        """The final workflow's candidate with the highest mean F1. Undefined scores rank last; ties break by name."""
        tuning = self.tune([FINAL_WORKFLOW], "final_tuning")
        best = selection.select_best_by_f1(tuning.means).first()
        return next(
            candidate
            for candidate in tuning.candidates
            if best is None or candidate.config == best.config
        )

    @cached_property
    def final_model(self) -> ExitModel:
        """The selected candidate, refitted on all training SKUs."""
        candidate = self.final_candidate
        return self.model(
            FINAL_MODEL,
            FINAL_WORKFLOW.recipe,
            candidate.learner,
            config=candidate.config,
        )

    def boosted_model(self, learner: Boosted | None = None) -> ExitModel:
        """Load or fit the boosted model with the given learner's hyperparameters, or the defaults."""
        return self.model(Boosted.kind, FINAL_WORKFLOW.recipe, learner or Boosted())

    def model_in_use(self) -> ExitModel:
        """Load the final model, falling back to the boosted model, which is fitted if neither is stored."""
        model_name = next(filter(self.has_model, (FINAL_MODEL, Boosted.kind)), None)
        return (
            ExitModel.load(self.model_store(model_name))
            if model_name
            else self.boosted_model()
        )

    def final_scores(self) -> DataFrame:
        """Return the final model's scores for every SKU, with its candidate's config name."""
        return self.scores(self.final_model).withColumn(
            "config", lit(self.final_candidate.config)
        )

    def test_predictions(self) -> DataFrame:
        """Return the stored `final_scores` for the test SKUs, computing them if needed."""
        return self.table("test_predictions").ensure(
            self.final_model.path, lambda: held_out_rows(self.final_scores())
        )

    def write_report(self, panel: StoredPanel) -> DataFrame:
        """Write the report tables under `report/`, and return the final model's nine test metrics."""
        tuning = self.tune()
        model = self.final_model
        train_df = training_rows(self.rows)
        test_scores = self.test_predictions().withColumnRenamed("exited", "truth")
        train_scores = training_rows(self.final_scores()).withColumnRenamed(
            "exited", "truth"
        )
        metric_columns = [col(name).cast("double") for name in TEST_METRICS]
        builders = {
            "panel_summary": lambda: panel_summary(panel.history()),
            "class_counts": lambda: compute_class_balance(self.features),
            "predictor_dictionary": lambda: dictionary(self.features),
            "workflow_comparison": lambda: self.compare_workflows(tuning),
            "tuning_notes": lambda: tuning.notes,
            "confusion_matrix": lambda: metrics.compute_confusion_matrix(
                test_scores, ["config"]
            ),
            "metrics": lambda: metrics.compute_per_class_metrics(
                test_scores, ["config"]
            ),
            "training_residuals": lambda: metrics.summarize_residuals(
                train_scores, ["config"]
            ),
            "gain_importance": lambda: explain.gain_ranking(self.spark, model),
            "permutation_importance": lambda: explain.permutation_losses(
                model, train_df, seed=self.budget.seed
            ),
            "permutation_summary": lambda: explain.summarise_losses(
                self.table("report/permutation_importance").read()
            ),
            "partial_dependence": lambda: explain.partial_dependence_profiles(
                model, train_df, seed=self.budget.seed
            ),
            "test_results": lambda: metrics.compute_metrics(test_scores, []).unpivot(
                [], metric_columns, "measure", "score"
            ),
        }
        for name, build in builders.items():
            self.table(f"report/{name}").ensure(f"{tuning.version} {model.path}", build)
        return self.table("report/test_results").read()


def run_study(
    spark: SparkSession, data_dir: str | None = None, budget: Budget | None = None
) -> DataFrame:
    """Run the full study on the panel stored in a data directory, and return the final model's test metrics.

    Features, fits, models and report tables are written to the same directory and reused on restart.
    """
    base_dir = resolve_data_dir(data_dir)
    study = Study(build_features(spark, base_dir), base_dir, budget)
    return study.write_report(StoredPanel(spark, f"{base_dir}/{PANEL_STAGE}"))
