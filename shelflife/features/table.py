"""The feature table for the exit models, and its summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, inline

from shelflife.features import deciles
from shelflife.features.labels import CLASSES, EXITED, with_labels
from shelflife.features.predictors import IS_COMPLETE, PREDICTOR_NAMES, PREDICTORS
from shelflife.features.streaks import idle_day_mask, interaction_day_mask
from shelflife.functions.days import longest_run_length
from shelflife.operators.joins import null_safe_join
from shelflife.panel.catalogue import third_party
from shelflife.sources.inputs import literal_table
from shelflife.sources.scratch import materialize

STATIC_FEATURES = [
    "sku_id",
    "exited",
    "attribute1",
    "attribute2",
    "brand_id",
    "product_space",
    "space_entered",
    "space_skus",
    "space_t1_skus",
    "space_t2_skus",
    "space_t2_activated",
    "brand_entered",
    "brand_skus",
    "brand_t1_skus",
    "brand_t2_skus",
    "brand_t1_activated",
    "brand_t2_activated",
    "max_idle_streak",
]


def build_exit_features(history: DataFrame) -> DataFrame:
    """Build one row per third-party SKU with its label, competition metrics, longest idle streak and nine deciles.

    The history is materialized as one narrow row per SKU, so the underlying logs are scanned only once.
    """
    skus = with_labels(third_party(history)).withColumn(
        "max_idle_streak", longest_run_length(idle_day_mask(interaction_day_mask()))
    )
    skus = deciles.with_sku_demand(skus).select(
        *STATIC_FEATURES, "price_by_day", "own_units", "own_clicks"
    )
    skus = materialize(skus, "skus")
    decile_inputs = skus.select(
        "sku_id", "product_space", "brand_id", "price_by_day", "own_units", "own_clicks"
    )
    measures = {"price": deciles.price_runs(), **deciles.space_demand_runs()}
    sku_deciles = deciles.compute_deciles(
        deciles.with_space_totals(decile_inputs), measures
    )
    return null_safe_join(skus.select(*STATIC_FEATURES), sku_deciles, ["sku_id"])


def compute_class_balance(features: DataFrame) -> DataFrame:
    """Compute the count and share of all SKUs and of complete rows per class, including empty classes."""
    class_structs = ", ".join(
        f"""NAMED_STRUCT(
            'exited', '{label}',
            'n_skus', COUNT_IF(exited = '{label}'),
            'n_complete', COUNT_IF(exited = '{label}' AND complete),
            'class_share', TRY_DIVIDE(COUNT_IF(exited = '{label}'), COUNT(*)),
            'complete_share', TRY_DIVIDE(COUNT_IF(exited = '{label}' AND complete), COUNT_IF(complete)))"""
        for label in CLASSES
    )
    flagged = features.selectExpr("exited", f"{IS_COMPLETE} AS complete")
    return flagged.selectExpr(f"ARRAY({class_structs}) AS cells").select(
        inline("cells")
    )


def compute_exit_rates(features: DataFrame) -> DataFrame:
    """Compute the SKU count, exit count and exit rate per predictor value, including null."""
    stack_args = ", ".join(f"'{name}', STRING({name})" for name in PREDICTOR_NAMES)
    stacked = features.selectExpr(
        "exited",
        f"STACK({len(PREDICTOR_NAMES)}, {stack_args}) AS (predictor, predictor_value)",
    )
    counts = stacked.groupBy("predictor", "predictor_value").agg(
        count("*").alias("n_skus"), count_if(col("exited") == EXITED).alias("n_exited")
    )
    return counts.selectExpr("*", "n_exited / n_skus AS exit_rate")


def dictionary(features: DataFrame) -> DataFrame:
    """Build a data dictionary with each predictor's category, description, null count and distinct count."""
    entries = literal_table(
        features.sparkSession,
        PREDICTORS,
        "predictor STRING, category STRING, description STRING",
    )
    column_stats = (
        compute_exit_rates(features)
        .groupBy("predictor")
        .agg(
            expr("SUM(IF(predictor_value IS NULL, n_skus, 0)) AS n_null"),
            count("predictor_value").alias("n_distinct"),
        )
    )
    return entries.join(column_stats, "predictor", "left").fillna(0)
