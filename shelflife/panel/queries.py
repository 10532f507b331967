"""Named queries that clean the raw tables in a data directory and build the panel.

Queries ending in `_job` write their stage table and return the stored result. The table is written to
scratch space, or to the `output` directory, where a rerun overwrites it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelflife.panel import catalogue, history, logs
from shelflife.panel.market import Market
from shelflife.panel.merge import merge_orders
from shelflife.panel.stored import StoredPanel
from shelflife.plans import panel_build
from shelflife.sources.csv_files import export_path, publish_csv, read_csv, write_csv
from shelflife.sources.inputs import read_input
from shelflife.sources.scratch import scratch_path
from shelflife.sources.store import Table

MERGED_COLUMNS = [
    "sku_id",
    "seller_type",
    "brand_id",
    "product_space",
    "space_entry_epoch",
    "brand_entry_epoch",
    "order_id",
    "user_id",
    "request_epoch",
    "day_of_month",
    "quantity",
    "final_unit_price",
    "units_sold",
    "log_units_sold",
    "day_price",
    "after_entry",
    "after_brand_entry",
]


def _write_stage(df: DataFrame, stage: str, output: str | None) -> DataFrame:
    spark = df.sparkSession
    return Table(spark, f"{output or scratch_path(spark, 'stages')}/{stage}").replace(
        df
    )


def sku_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalogue row with typed values, its product-space key and two attribute flags."""
    return Market(spark, data_dir).listings


def product_space_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller mix, platform entry status and timing, and SKU counts per product space."""
    return catalogue.space_profile(Market(spark, data_dir).listings)


def brand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's platform entry status and timing, and its SKU counts by type and status."""
    return catalogue.brand_profile(Market(spark, data_dir).listings)


def sku_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs excluded from the panel because their catalogue rows conflict."""
    return catalogue.find_conflicts(Market(spark, data_dir).listings)


def sku_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one static record per non-conflicting SKU, with its product-space and brand metrics."""
    return Market(spark, data_dir).master.select(*catalogue.MASTER_COLUMNS)


def click_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every click with placeholders replaced by null and calendar fields added."""
    return Market(spark, data_dir).clicks


def click_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and distinct clickers per SKU and day over the full log, including unknown SKUs."""
    return logs.daily_clicks(Market(spark, data_dir).clicks)


def approx_daily_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and monthly distinct clickers per SKU using bounded-size sketches."""
    return logs.estimate_clickers(Market(spark, data_dir).clicks)


def order_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order line count, buyers, units and mean price per SKU and day over the full log."""
    return logs.daily_orders(Market(spark, data_dir).orders)


def daily_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's gap-filled daily price and the day it was taken from."""
    market = Market(spark, data_dir)
    price_source = """
        CASE WHEN source_day = day_of_month THEN 'observed'
             WHEN source_day < day_of_month THEN 'earlier'
             WHEN source_day > day_of_month THEN 'later'
             ELSE 'none' END"""
    panel = history.explode_history(market.sales_history(market.skus))
    return panel.select(
        *logs.SKU_DAY_KEY,
        "unit_price",
        expr(price_source).alias("price_source"),
        "source_day",
    )


def sku_cleaning_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every catalogue row with the competition and entry metrics of its product space and brand."""
    cleaned = panel_build.build_catalogue_stage(read_input(spark, data_dir, "sku_raw"))
    return _write_stage(cleaned, panel_build.CATALOGUE_STAGE, output)


def platform_entry_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the first listing dates, by the platform and by any seller, for each SKU's product space and brand."""
    market = Market(spark, data_dir)
    skus = market.skus.select("sku_id", "seller_type", "brand_id", "product_space")
    for key, prefix in (("product_space", "space"), ("brand_id", "brand")):
        skus = catalogue.with_platform_entry(skus, market.listings, key, prefix)
    return _write_stage(skus, "platform_entry_job", output)


def order_cleaning_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every cleaned order line with calendar fields and the counts for its SKU and day."""
    cleaned = panel_build.build_order_stage(read_input(spark, data_dir, "order_raw"))
    return _write_stage(cleaned, panel_build.ORDER_STAGE, output)


def sku_order_merge_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the catalogue and order stage tables, write the result, and return its `MERGED_COLUMNS`."""
    merged = merge_orders(
        sku_cleaning_job(spark, data_dir, output),
        order_cleaning_job(spark, data_dir, output),
    )
    return _write_stage(merged, panel_build.MERGE_STAGE, output).select(*MERGED_COLUMNS)


def balanced_panel_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write 31 rows per SKU with its static metrics, units sold and gap-filled prices."""
    market = Market(spark, data_dir)
    output_dir = output or scratch_path(spark, "stages")
    sales = panel_build.sales_history(market.master, market.orders)
    return StoredPanel(spark, f"{output_dir}/{panel_build.SALES_PANEL_STAGE}").replace(
        sales
    )


def click_panel_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add daily clicks and clickers to the stored balanced panel, and write the result."""
    output_dir = output or scratch_path(spark, "stages")
    balanced_panel_job(spark, data_dir, output_dir)
    sales = StoredPanel(
        spark, f"{output_dir}/{panel_build.SALES_PANEL_STAGE}"
    ).history()
    sales_with_clicks = panel_build.history_with_clicks(
        sales, read_input(spark, data_dir, "click_raw")
    )
    return StoredPanel(spark, f"{output_dir}/{panel_build.PANEL_STAGE}").replace(
        sales_with_clicks
    )


def panel_build_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables as CSV, build all five stages from those files, and return their totals."""
    export_dir = scratch_path(spark, "exports")
    for table in panel_build.RAW_TABLES:
        write_csv(read_input(spark, data_dir, table), export_path(export_dir, table))
    return panel_build.build_panel(spark, export_dir)


def stage_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the cleaned orders as CSV files and read them back."""
    orders = panel_build.build_order_stage(read_input(spark, data_dir, "order_raw"))
    return read_csv(
        spark,
        publish_csv(orders, output or scratch_path(spark, "orders_csv")),
        orders.schema,
    )
