"""Named queries that describe the raw tables in a data directory and the panel built from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelflife.analysis import activity, audits, demand, effects, entry
from shelflife.panel.history import PANEL_COLUMNS, explode_history
from shelflife.panel.logs import union_actions
from shelflife.panel.market import Market
from shelflife.panel.merge import flag_orders
from shelflife.plans.panel_build import RAW_TABLES
from shelflife.sources.inputs import read_input
from shelflife.sources.scratch import materialize

DEFAULT_MONTH = "2023-03"
PREVIEW_ROWS = 6


def _load_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    market = Market(spark, data_dir)
    return union_actions(market.orders, market.clicks)


def placeholder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, placeholder, unparseable and valid values in every raw column."""
    counts = (
        audits.count_placeholders(read_input(spark, data_dir, table), table)
        for table in RAW_TABLES
    )
    return reduce(DataFrame.union, counts)


def unmatched_activity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders and clicks included in the panel, and the rest by exclusion reason."""
    return audits.count_match_outcomes(
        _load_actions(spark, data_dir), Market(spark, data_dir).listings
    )


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving orders and clicks, and the SKU-days they affect, per load date."""
    return audits.summarize_late_arrivals(_load_actions(spark, data_dir))


def user_action_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's clicks and orders, numbered in chronological order."""
    return activity.build_user_timelines(_load_actions(spark, data_dir))


def activity_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and orders by weekday and hour, with distinct user and SKU counts."""
    return activity.summarize_weekly_activity(_load_actions(spark, data_dir))


def seller_type_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKUs, orders, clicks and exits by seller type and overall."""
    market = Market(spark, data_dir)
    return demand.summarize_by_seller_type(market.skus, market.orders, market.clicks)


def demand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and clicks per SKU percentile, ranked by units sold descending."""
    market = Market(spark, data_dir)
    return demand.compute_demand_concentration(market.history(market.skus))


def panel_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a panel preview and summarize every numeric panel column with exact quartiles."""
    market = Market(spark, data_dir)
    history = materialize(market.history(market.master), "history")
    explode_history(history).select(*PANEL_COLUMNS).show(PREVIEW_ROWS)
    return demand.panel_summary(history)


def approx_panel_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quartiles of units, price, clicks and clickers in a single pass."""
    market = Market(spark, data_dir)
    return demand.estimate_daily_quartiles(explode_history(market.history(market.skus)))


def first_party_entry_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product spaces with first-party entry, with counts of third-party incumbents and their exits."""
    return entry.find_entered_spaces(Market(spark, data_dir).skus)


def exit_rate_by_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare third-party exit rates with and without first-party entry into the space or brand."""
    return entry.compute_exit_rates_by_entry(Market(spark, data_dir).master)


def entry_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare third-party sales, clicks and prices before and after entry in each entered space."""
    return entry.compare_pre_post_entry(Market(spark, data_dir).space_panel)


def entry_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute third-party demand and exits by days since entry, with spaces without entry as same-day controls."""
    return entry.compute_event_study(Market(spark, data_dir).space_panel)


def entry_effect_estimate(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Estimate the effect of first-party entry on third-party units and clicks, with SKU and day fixed effects."""
    market = Market(spark, data_dir)
    return effects.estimate_entry_effects(
        explode_history(market.history(market.platform_master)), month
    )


def exit_survival_curve(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Compute the daily delisting hazard and survival probability, with and without first-party entry."""
    return effects.compute_survival_curves(
        Market(spark, data_dir).platform_master, month
    )


def cross_seller_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users in each shared space who viewed one seller type's SKUs and then bought from the other."""
    market = Market(spark, data_dir)
    return entry.compute_spillover(market.skus, market.clicks, market.orders)


def first_party_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily first-party share of units and clicks in spaces shared with third-party sellers."""
    return entry.compute_first_party_shares(Market(spark, data_dir).space_panel)


def brand_entry_order_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each entered brand's orders, buyers and revenue by seller type, before and after entry."""
    market = Market(spark, data_dir)
    return entry.compute_brand_order_shift(flag_orders(market.orders, market.master))
