"""Named queries that derive the exit label and its predictors from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelflife.features import deciles, table
from shelflife.features.labels import with_labels
from shelflife.features.streaks import compute_daily_streaks
from shelflife.panel.catalogue import third_party
from shelflife.panel.market import Market
from shelflife.panel.stored import StoredPanel
from shelflife.plans.panel_build import PANEL_STAGE
from shelflife.sources.scratch import scratch_path


def _load_third_party_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    market = Market(spark, data_dir)
    return market.sales_history(third_party(market.skus))


def _load_third_party_history(spark: SparkSession, data_dir: str) -> DataFrame:
    market = Market(spark, data_dir)
    return market.history(third_party(market.skus))


def features_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same rows as `exit_feature_job` directly from the raw tables, without persisting the panel."""
    market = Market(spark, data_dir)
    return table.build_exit_features(market.history(market.master))


def exit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each third-party SKU's label (active or exited) and categorical attributes."""
    labelled = with_labels(third_party(Market(spark, data_dir).skus))
    return labelled.select(
        "sku_id", "exited", "attribute1", "attribute2", "activate_day", "deactivate_day"
    )


def idle_streak_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of consecutive days without a sale or click, per third-party SKU and day."""
    return compute_daily_streaks(_load_third_party_history(spark, data_dir))


def price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced third-party SKU's exact price decile within its product space, brand and market."""
    return deciles.compute_deciles(
        _load_third_party_sales(spark, data_dir), {"price": deciles.price_runs()}
    )


def approx_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate brand and market price deciles to within a rank error of 0.001, without sorting."""
    return deciles.estimate_price_deciles(_load_third_party_sales(spark, data_dir))


def space_demand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third-party SKU count, units sold and clicks per product space."""
    return deciles.compute_space_totals(
        deciles.with_sku_demand(_load_third_party_history(spark, data_dir))
    )


def demand_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models' demand deciles, which rank each third-party SKU by its product space totals."""
    return deciles.compute_space_demand_deciles(
        _load_third_party_history(spark, data_dir)
    )


def own_demand_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand deciles that rank each third-party SKU by its own units and clicks."""
    return deciles.compute_sku_demand_deciles(
        _load_third_party_history(spark, data_dir)
    )


def predictor_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, description, null count and distinct count of the twenty predictors."""
    return table.dictionary(features_from_raw(spark, data_dir))


def exit_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit label's class distribution before and after dropping incomplete rows."""
    return table.compute_class_balance(features_from_raw(spark, data_dir))


def exit_rate_by_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed exit rate per predictor value, as a baseline for checking model explanations."""
    return table.compute_exit_rates(features_from_raw(spark, data_dir))
