"""Named queries that prepare, fit, tune and explain exit models from the raw tables in a data folder.

The tree-model queries persist their fits, models and tables in one study, so a model is fitted once and reused for
explanation or scoring, even across applications. The study is stored in `output`, or else in the Spark warehouse
under the input's fingerprint. The tuning queries run the full search unless they are given a smaller `Budget`.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelflife.features.queries import exit_labels, features_from_raw
from shelflife.features.table import build_exit_features
from shelflife.ingest.loading import CsvMarket
from shelflife.models import explain, scoring, shapley
from shelflife.models.encoding import Encoding, is_complete
from shelflife.models.fitting import ExitModel
from shelflife.models.learners import Boosted, ElasticNet, Forest, Logistic
from shelflife.models.recipes import (
    DUMMIES_ONLY,
    SCALED_ONLY,
    SMOTE,
    UPSAMPLE,
    as_single_set,
    fit_recipe,
)
from shelflife.models.resampling import Resampler
from shelflife.models.split import fold_sizes, training_rows, with_split
from shelflife.models.tuning import EXTREME_PROBABILITY_WARNING, IS_EXTREME_PROBABILITY
from shelflife.panel.catalogue import third_party
from shelflife.panel.market import Market
from shelflife.panel.stored import StoredPanel
from shelflife.plans.panel_build import PANEL_STAGE, RAW_TABLES
from shelflife.plans.study import Study, run_study, load_stored_model
from shelflife.sources.inputs import fingerprint, input_path
from shelflife.sources.scratch import materialize, scratch_path
from shelflife.sources.store import Table, Versions

log = logging.getLogger(__name__)

# Maximum relative distance error of approximate neighbours compared with the exact ones.
NEIGHBOUR_SLACK = 1.0


def _load_encoded_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Encoding]:
    features = materialize(features_from_raw(spark, data_dir), "features")
    encoding = Encoding.fit(features)
    return encoding.encode(features), encoding


def _load_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_single_set(
        _load_encoded_features(spark, data_dir)[0].filter(is_complete())
    )


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    return fingerprint(spark, *(input_path(data_dir, table) for table in RAW_TABLES))


def _default_folder(spark: SparkSession, input_fingerprint: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shelflife/study-{input_fingerprint}"


def _prepare_study_folder(
    spark: SparkSession, data_dir: str, output: str | None
) -> str:
    """Return the study folder, after ensuring its panel is up to date with the raw tables."""
    market = Market(spark, data_dir)
    input_fingerprint = _fingerprint_inputs(spark, data_dir)
    folder = output or _default_folder(spark, input_fingerprint)
    StoredPanel(spark, f"{folder}/{PANEL_STAGE}").ensure(
        input_fingerprint, lambda: market.history(market.master)
    )
    return folder


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split, with the training SKUs assigned to five stratified folds."""
    return with_split(exit_labels(spark, data_dir).select("sku_id", "exited"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the third-party SKUs 80/20 into training and test sets with the same exit rate."""
    return stratified_folds(spark, data_dir).drop("fold")


def fold_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the held-out and training SKUs and exits per fold, to check that every fold has enough exits."""
    return fold_sizes(stratified_folds(spark, data_dir))


def dummy_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per SKU and model feature: the numeric predictors, and dummies for the two categorical ones."""
    rows, encoding = _load_encoded_features(spark, data_dir)
    return rows.select("sku_id", encoding.per_feature(feature_value="features"))


def normalize_predictors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the standardised features of the complete SKUs, and save the means and standard deviations."""
    recipe, complete_rows = fit_recipe(
        SCALED_ONLY, *_load_encoded_features(spark, data_dir)
    )
    recipe.save(Table(spark, output or scratch_path(spark, SCALED_ONLY)))
    return complete_rows.select(
        "sku_id", recipe.encoding.per_feature(scaled_value=recipe.prepared())
    )


def upsample_minority(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Balance the complete SKUs by sampling with replacement, save the result, and return each SKU's row count."""
    complete_rows = _load_complete_rows(spark, data_dir)
    balanced = Table(spark, output or scratch_path(spark, UPSAMPLE)).replace(
        Resampler(complete_rows).upsampled()
    )
    copies = balanced.selectExpr("sku_id", "exited", "1 AS n").union(
        complete_rows.selectExpr("sku_id", "exited", "0")
    )
    return copies.groupBy("sku_id", "exited").agg(F.sum("n").alias("n_copies"))


def smote_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five exact nearest neighbours of each complete minority-class SKU within that class."""
    return Resampler(_load_complete_rows(spark, data_dir)).neighbours().drop("set_no")


def approx_smote_neighbours(
    spark: SparkSession, data_dir: str, slack: float = NEIGHBOUR_SLACK
) -> DataFrame:
    """Return five approximate nearest neighbours per minority-class SKU, scanning fewer cells than exact search."""
    return (
        Resampler(_load_complete_rows(spark, data_dir)).neighbours(slack).drop("set_no")
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Balance the complete SKUs with SMOTE, save the result, and return the synthetic rows."""
    balanced = Resampler(_load_complete_rows(spark, data_dir)).with_synthetic()
    stored = Table(spark, output or scratch_path(spark, SMOTE)).replace(balanced)
    return stored.filter("draw_no IS NOT NULL").selectExpr(
        "draw_no AS synthetic_no",
        "exited",
        "base_id",
        "neighbour_id",
        "gap",
        "features",
    )


def recipe_fit_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the three recipes on the training SKUs, save them, and return every SKU's transformed features per recipe."""
    encoded, encoding = _load_encoded_features(spark, data_dir)
    rows = materialize(with_split(encoded), "split")
    folder = output or scratch_path(spark, "recipes")

    def fit_and_apply(name: str) -> DataFrame:
        recipe, _ = fit_recipe(name, training_rows(rows), encoding)
        recipe.save(Table(spark, f"{folder}/{name}"))
        values = encoding.per_feature(
            feature_value="features",
            centre=lit(recipe.centres),
            spread=lit(recipe.spreads),
            prepared_value=recipe.prepared(),
        )
        return rows.select(lit(name).alias("recipe"), "sku_id", "split_name", values)

    return reduce(
        DataFrame.union, map(fit_and_apply, (UPSAMPLE, SMOTE, DUMMIES_ONLY))
    ).select(
        "recipe",
        "sku_id",
        "feature",
        "feature_value",
        "split_name",
        "centre",
        "spread",
        "prepared_value",
    )


def _fit_and_score_linear_model(
    spark: SparkSession, data_dir: str, learner: Logistic, output: str | None
) -> DataFrame:
    rows, encoding = _load_encoded_features(spark, data_dir)
    model = ExitModel.train(SCALED_ONLY, learner, rows, encoding)
    scores = model.score(rows.filter(is_complete())).select(
        "sku_id", "exited", "p_exited"
    )
    scores = materialize(scores, "scores")
    if not scores.filter(IS_EXTREME_PROBABILITY).isEmpty():
        log.warning("%s model: %s", learner.kind, EXTREME_PROBABILITY_WARNING)
        model.warnings.append(EXTREME_PROBABILITY_WARNING)
    folder = output or scratch_path(spark, learner.kind)
    model.save(Versions(spark, f"{folder}/model"))
    Table(spark, f"{folder}/coefficients").replace(explain.coefficients(spark, model))
    return scores


def logistic_exit_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an unregularised logistic regression on the complete SKUs, and return its fitted probabilities."""
    return _fit_and_score_linear_model(spark, data_dir, Logistic(), output)


def elastic_net_exit_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    penalty: float = 0.01,
    mixture: float = 0.5,
) -> DataFrame:
    """Fit and save an elastic net logistic regression on the complete SKUs, and return its fitted probabilities."""
    return _fit_and_score_linear_model(
        spark, data_dir, ElasticNet(penalty=penalty, mixture=mixture), output
    )


def linear_model_coefficients(
    spark: SparkSession, data_dir: str, penalty: float = 0.01, mixture: float = 0.5
) -> DataFrame:
    """Return the elastic net's intercept and coefficient per scaled feature. Logs a warning if it does not converge."""
    learner = ElasticNet(penalty=penalty, mixture=mixture)
    return explain.coefficients(
        spark,
        ExitModel.train(SCALED_ONLY, learner, *_load_encoded_features(spark, data_dir)),
    )


def _get_forest_with_importance(
    study: Study, settings: Forest
) -> tuple[ExitModel, DataFrame]:
    model = study.model(Forest.kind, UPSAMPLE, settings)
    importance = study.table("forest_importance")
    return model, importance.ensure(
        model.path, lambda: explain.gain_ranking(study.spark, model, top=None)
    )


def _load_delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    market = CsvMarket(spark, data_dir)
    return build_exit_features(market.history(third_party(market.master)))


def predictor_drift_report(
    spark: SparkSession, data_dir: str, delivery_dir: str | None = None
) -> DataFrame:
    """Measure each predictor's drift between a CSV delivery and the raw tables that the study was built on."""
    delivery_features = _load_delivery_features(spark, delivery_dir or data_dir)
    return scoring.predictor_drift(
        features_from_raw(spark, data_dir), delivery_features
    )
