"""Demand reports: sales and click volumes, seller type breakdowns and demand concentration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, inline

from shelflife.features.deciles import with_sku_demand
from shelflife.functions.days import PANEL_DAYS
from shelflife.operators.joins import null_safe_join
from shelflife.operators.quantiles import (
    QUARTILES,
    numeric_columns,
    summarise_counts,
    value_counts,
)
from shelflife.operators.ranking import nulls_last, tile, with_running_totals
from shelflife.panel.catalogue import FIRST_PARTY, MASTER_COLUMNS, THIRD_PARTY
from shelflife.panel.history import PANEL_COLUMNS, explode_history
from shelflife.panel.merge import LISTING_KEY

DAILY_MEASURES = ["units_sold", "unit_price", "n_clicks", "n_clickers"]

_SELLER_GROUP_SQL = f"""
    CASE seller_type WHEN {FIRST_PARTY} THEN 'first_party' WHEN {THIRD_PARTY} THEN 'third_party' ELSE 'other' END"""


def summarize_by_seller_type(
    skus: DataFrame, orders: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Count SKUs, exits, order lines and clicks per seller type, with a grand total row."""
    order_counts = orders.groupBy(*LISTING_KEY).agg(count("*").alias("orders"))
    click_counts = clicks.groupBy("sku_id").agg(count("*").alias("clicks"))
    joined = null_safe_join(
        null_safe_join(skus, order_counts, LISTING_KEY, "left"),
        click_counts,
        ["sku_id"],
        "left",
    )
    agg_exprs = [
        "COUNT(*) AS n_skus",
        "COUNT(orders) AS n_skus_ordered",
        "COUNT(deactivate_epoch) AS n_exited",
        "COALESCE(SUM(orders), 0) AS n_orders",
        "COALESCE(SUM(clicks), 0) AS n_clicks",
    ]
    totals = (
        joined.withColumn("seller_group", expr(_SELLER_GROUP_SQL))
        .rollup("seller_group")
        .agg(*map(expr, agg_exprs))
    )
    return totals.fillna({"seller_group": "all"}).selectExpr(
        "*", "n_orders / n_skus AS mean_orders", "n_exited / n_skus AS exit_rate"
    )


def compute_demand_concentration(history: DataFrame, n_tiles: int = 100) -> DataFrame:
    """Rank SKUs by units sold descending, split them into equal-sized tiles and sum the demand per tile."""
    skus = with_sku_demand(history).selectExpr(
        "sku_id", "seller_type", "own_units", "own_clicks", "1 AS skus"
    )
    sort_keys = [-col("own_units"), -col("own_clicks"), *nulls_last("sku_id")]
    ranked = with_running_totals(skus, [], sort_keys, ["skus", "own_units"])
    agg_exprs = [
        "COUNT(*) AS n_skus",
        f"COUNT_IF(seller_type = {FIRST_PARTY}) AS n_first_party",
        "SUM(own_units) AS total_units",
        "SUM(own_clicks) AS total_clicks",
        "MAX_BY(TRY_DIVIDE(own_units_before + own_units, own_units_total), skus_before) AS cumulative_unit_share",
    ]
    return ranked.groupBy(
        tile("skus_before", "skus_total", n_tiles).alias("tile_no")
    ).agg(*map(expr, agg_exprs))


def panel_summary(history: DataFrame) -> DataFrame:
    """Compute the range, exact quartiles, mean and null count of every numeric panel column.

    Static columns are counted once per SKU and weighted by its 31 daily rows. Scans `history` twice.
    """
    static_cols = numeric_columns(history.select(*MASTER_COLUMNS))
    daily_cols = [name for name in PANEL_COLUMNS if name not in MASTER_COLUMNS]
    return summarise_counts(
        value_counts(history, static_cols, PANEL_DAYS).union(
            value_counts(explode_history(history), daily_cols)
        )
    )


def estimate_daily_quartiles(panel: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute the exact count and range per day and measure, plus quartiles within a rank error of 1 / accuracy."""
    probabilities = ", ".join(map(str, QUARTILES.values()))
    summary_structs = ", ".join(f"""NAMED_STRUCT(
            'column_name', '{name}',
            'n_values', COUNT({name}),
            'min_value', DOUBLE(MIN({name})),
            'quartiles', APPROX_PERCENTILE(DOUBLE({name}), ARRAY({probabilities}), {accuracy}),
            'max_value', DOUBLE(MAX({name})))""" for name in DAILY_MEASURES)
    daily_stats = panel.groupBy("day_of_month").agg(
        expr(f"ARRAY({summary_structs}) AS summaries")
    )
    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return daily_stats.select("day_of_month", inline("summaries")).selectExpr(
        "day_of_month",
        "column_name",
        "n_values",
        "min_value",
        *quartile_exprs,
        "max_value",
    )
