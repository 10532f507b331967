"""Model explainability: coefficients, split gain, permutation importance and partial dependence."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from shelflife.functions.draws import SEED, seeded_hash, random_uniform, random_order
from shelflife.models.curves import StepFunctions
from shelflife.models.fitting import ExitModel, label
from shelflife.models.forest import PartitionedForest
from shelflife.models.learners import Boosted
from shelflife.operators.quantiles import quantile_grid
from shelflife.operators.ranking import with_position
from shelflife.session import shuffle_partitions
from shelflife.sources.inputs import literal_table
from shelflife.sources.scratch import materialize

FULL_MODEL = "_full_model_"
BASELINE = "_baseline_"
INTERCEPT = "_intercept_"

PROFILED_PREDICTORS = (
    "max_idle_streak",
    "brand_t2_skus",
    "space_skus",
    "brand_t2_activated",
    "space_t2_skus",
    "click_decile_overall",
)

_CURVE_NODES = 100_000
_CURVE_NODES_PER_TREE = 128


def coefficients(spark: SparkSession, model: ExitModel) -> DataFrame:
    """Return a linear model's intercept and standardised coefficients, or null and zeros if it is unfitted."""
    names = model.recipe.encoding.names
    intercept = model.fitted and model.fitted.intercept
    weights = (
        model.fitted.coefficients.toArray().tolist()
        if model.fitted
        else [0.0] * len(names)
    )
    terms = [(INTERCEPT, intercept), *zip(names, weights, strict=True)]
    return literal_table(spark, terms, "feature STRING, coefficient DOUBLE")


def tree_nodes(spark: SparkSession, model: ExitModel) -> DataFrame:
    """Read a saved tree model's nodes from MLlib's Parquet data, one row per node."""
    return spark.read.parquet(f"{model.path}/data").select("treeID", "nodeData.*")


def split_gains(spark: SparkSession, model: ExitModel) -> dict[str, float]:
    """Return the total weighted impurity reduction per feature for a saved tree model."""
    names, gains = model.recipe.encoding.names, {}
    if isinstance(model.fitted, PartitionedForest):
        gains = model.fitted.decreases()
    elif model.fitted:
        # impurityStats holds one weight per class for forests, and the node weight plus two moments for boosted trees.
        weight_sql = "impurityStats[0]" + (
            " + impurityStats[1]" if model.learner.kind == "forest" else ""
        )
        splits_df = tree_nodes(spark, model).filter("leftChild >= 0")
        gains = dict(
            splits_df.groupBy("split.featureIndex")
            .agg(expr(f"SUM(gain * ({weight_sql}))"))
            .collect()
        )
    return {name: gains.get(index, 0.0) for index, name in enumerate(names)}


def gain_ranking(
    spark: SparkSession, model: ExitModel, top: int | None = 20
) -> DataFrame:
    """Return the top features by share of total split gain, breaking ties by name."""
    gains = split_gains(spark, model)
    total = sum(gains.values()) or 1.0
    shares = sorted(
        ((name, gain / total) for name, gain in gains.items()),
        key=lambda entry: (-entry[1], entry[0]),
    )
    rows = [(rank_no, *entry) for rank_no, entry in enumerate(shares[:top], start=1)]
    return literal_table(spark, rows, "rank_no INT, feature STRING, gain_share DOUBLE")


def _replace_feature_value() -> Column:
    """Return the `features` array with the element at `feature_no` replaced by `value`."""
    return expr(
        "TRANSFORM(features, (own, index) -> IF(index = feature_no, value, own))"
    )


def _load_step_functions(spark: SparkSession, model: ExitModel) -> StepFunctions | None:
    """Load a boosted model's step functions, unless it has so many leaves that tree traversal is faster."""
    if not (model.fitted and isinstance(model.learner, Boosted)):
        return None
    if model.fitted.totalNumNodes > min(
        _CURVE_NODES, _CURVE_NODES_PER_TREE * model.fitted.getNumTrees
    ):
        return None
    return StepFunctions(
        tree_nodes(spark, model).collect(),
        model.fitted.treeWeights,
        len(model.recipe.centres),
    )


def _scored(
    model: ExitModel, rows: DataFrame, curves: StepFunctions | None
) -> DataFrame:
    """Return each row's label `y` and probability. If `curves` is given, also add log-odds and pack the features."""
    if not curves:
        return model.score(rows).select(
            "position", "features", label().alias("y"), "p_exited"
        )
    packed_features = curves.steps.packed(model.recipe.model_input()).alias("features")
    scored_df = model.with_log_odds(rows).select(
        "position", packed_features, label().alias("y"), "log_odds"
    )
    return scored_df.withColumn("p_exited", expr("1 / (1 + EXP(-log_odds))"))


def _rescore_changed_rows(model: ExitModel, pairs_df: DataFrame) -> DataFrame:
    """Compute loss changes, rescoring only rows where a feature used in splits changed. The label is indexed last."""
    gains = split_gains(pairs_df.sparkSession, model)
    used_features = [index for index, gain in enumerate(gains.values()) if gain > 0]
    pairs_df = pairs_df.withColumn("loss", expr("ABS(y - p_exited)"))
    changed_df = (
        pairs_df.select(
            "repeat_no",
            "features",
            "y",
            "loss",
            posexplode("donated").alias("feature_no", "value"),
        )
        .filter(
            col("feature_no").isin(used_features)
            & expr("NOT value <=> features[feature_no]")
        )
        .withColumn("features", _replace_feature_value())
    )
    rescored_df = model.score(changed_df).selectExpr(
        "feature_no", "repeat_no", "ABS(y - p_exited) - loss AS change"
    )
    return rescored_df.union(
        pairs_df.selectExpr(
            str(len(gains)), "repeat_no", "ABS(donated_y - p_exited) - loss"
        )
    )


def permutation_losses(
    model: ExitModel, rows: DataFrame, repeats: int = 10, seed: int = SEED
) -> DataFrame:
    """Compute the mean absolute error of the probabilities after permuting each feature, and the label, over all rows.

    Each repeat ranks the rows in an independent random order, and a single join pairs every row with the donor
    row whose rank matches its position. Shallow boosted trees look up the new scores in each row's curves;
    other models rescore the changed rows.
    """
    spark = rows.sparkSession
    names = model.recipe.encoding.names
    ranked_df = with_position(
        rows.select("sku_id", "exited", "features"),
        [],
        random_order("permute", seed, "sku_id"),
    )
    curves = _load_step_functions(spark, model)
    scored_df = materialize(_scored(model, ranked_df, curves), "scored")
    n_rows, full_loss = scored_df.selectExpr(
        "COUNT(*)", "AVG(ABS(y - p_exited))"
    ).first()

    denominator = max(n_rows, 1)
    repeat_sql = f"EXPLODE(SEQUENCE(1, {repeats})) AS repeat_no"
    repeated_df = scored_df.selectExpr(
        "position AS donor", "features AS donated", "y AS donated_y", repeat_sql
    )
    donors_df = with_position(
        repeated_df,
        ["repeat_no"],
        [seeded_hash("donate", seed, "repeat_no", "donor"), "donor"],
    )
    donors_df = donors_df.drop("donor", "group_size")
    if not curves:
        donors_df = materialize(donors_df, "donors")
    pairs_df = scored_df.hint("merge").join(
        donors_df.repartition(shuffle_partitions(spark), "position"), "position"
    )

    changes_df = (
        curves.loss_changes(pairs_df, repeats)
        if curves
        else _rescore_changed_rows(model, pairs_df)
    )
    changes_df = changes_df.select(
        lit([*names, BASELINE])[col("feature_no")].alias("variable_name"),
        col("repeat_no").cast("int"),
        "change",
    )
    zeros = [
        (name, repeat_no, 0.0)
        for name in (FULL_MODEL, *names, BASELINE)
        for repeat_no in range(1, repeats + 1)
    ]
    changes_df = changes_df.union(
        literal_table(spark, zeros, "name STRING, repeat_no INT, change DOUBLE")
    )
    loss_increase = F.sum("change") / denominator
    return changes_df.groupBy("variable_name", "repeat_no").agg(
        (loss_increase + lit(full_loss)).alias("dropout_loss"),
        loss_increase.alias("loss_increase"),
    )


def summarise_losses(losses_df: DataFrame) -> DataFrame:
    """Aggregate `permutation_losses` into each feature's mean and range over the repeats, with the full model loss."""
    summary_df = (
        losses_df.filter(~col("variable_name").isin(FULL_MODEL, BASELINE))
        .groupBy("variable_name")
        .agg(
            avg("dropout_loss").alias("mean_loss"),
            F.min("dropout_loss").alias("min_loss"),
            F.max("dropout_loss").alias("max_loss"),
            expr("AVG(dropout_loss - loss_increase) AS full_model_loss"),
            avg("loss_increase").alias("mean_increase"),
        )
    )
    return summary_df.orderBy(desc("mean_loss"), "variable_name")


def partial_dependence_profiles(
    model: ExitModel,
    rows: DataFrame,
    predictors: Sequence[str] = PROFILED_PREDICTORS,
    sample_size: int = 5_000,
    steps: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Compute the mean probability over a single row sample, setting each predictor to each of its quantiles in turn.

    Quantiles are exact and computed over all rows. Duplicate quantile values are scored only once.
    """
    spark = rows.sparkSession
    names = model.recipe.encoding.names
    values = rows.selectExpr(
        *(f"features[{names.index(name)}] AS {name}" for name in predictors)
    )
    quantiles = {
        (name, grid_no): value
        for name, grid_no, value in quantile_grid(values, predictors, steps).collect()
    }
    points = [
        (*key, quantiles.get(key), names.index(key[0]))
        for key in product(predictors, range(steps + 1))
    ]
    grid_df = literal_table(
        spark, points, "predictor STRING, grid_no INT, value DOUBLE, feature_no INT"
    )

    # Sample the rows with the lowest random values. Pre-filter to about twice the sample size to keep the sort small.
    rand = random_uniform("profile", seed, "sku_id")
    sample_df = (
        rows.filter(rand * rows.count() < 2 * sample_size + 100)
        .orderBy(rand, "sku_id")
        .limit(sample_size)
    )
    distinct_points = grid_df.agg(collect_set(struct("feature_no", "value"))).scalar()
    expanded_df = (
        materialize(sample_df.select("sku_id", "features"), "sample")
        .repartition(shuffle_partitions(spark), "sku_id")
        .withColumn("settings", distinct_points)
        .select("features", inline("settings"))
        .withColumn("features", _replace_feature_value())
    )
    means_df = (
        model.score(expanded_df)
        .groupBy("feature_no", "value")
        .agg(avg("p_exited").alias("mean_p_exited"))
    )
    return grid_df.join(means_df, ["feature_no", "value"], "left").selectExpr(
        "predictor", "grid_no", "value AS grid_value", "mean_p_exited"
    )
