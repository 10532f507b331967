"""Named streaming queries that process all available logs in a data directory and return the output table."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from shelflife.panel.logs import clean_clicks, clean_orders
from shelflife.panel.market import Market
from shelflife.sources.inputs import input_path, stream_input
from shelflife.sources.scratch import scratch_path
from shelflife.sources.store import Table
from shelflife.streaming import jobs
from shelflife.streaming.backlog import sized_for


def _sized_for_backlog(
    spark: SparkSession, data_dir: str, *tables: str
) -> AbstractContextManager[None]:
    return sized_for(spark, *(input_path(data_dir, table) for table in tables))


def order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a streaming DataFrame of cleaned order lines."""
    return clean_orders(stream_input(spark, data_dir, "order_raw"))


def click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a streaming DataFrame of cleaned clicks."""
    return clean_clicks(stream_input(spark, data_dir, "click_raw"))


def stream_click_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count clicks and exact distinct users per SKU and day. Reuse `output` to resume from its checkpoint."""
    table = Table(spark, output or scratch_path(spark, "click_daily"))
    with _sized_for_backlog(spark, data_dir, "click_raw"):
        jobs.start_daily_clicks(click_stream(spark, data_dir), table).awaitTermination()
    return table.read()


def stream_sku_day_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate orders and clicks into daily activity per SKU. Reuse `output` to resume from its checkpoint."""
    table = Table(spark, output or scratch_path(spark, "sku_day_activity"))
    orders = order_stream(spark, data_dir)
    clicks = click_stream(spark, data_dir)
    with _sized_for_backlog(spark, data_dir, "order_raw", "click_raw"):
        jobs.start_daily_activity(orders, clicks, table).awaitTermination()
    return table.read()


def stream_order_entry_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag orders placed after first-party entry. Reuse `output` to resume from its checkpoint."""
    table = Table(spark, output or scratch_path(spark, "order_entry_flags"))
    with jobs.entry_lookup(Market(spark, data_dir).master) as master:
        jobs.start_entry_flags(
            order_stream(spark, data_dir), master, table
        ).awaitTermination()
    return table.read()


def stream_idle_streaks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute engagement and longest idle streak per third-party SKU. Reuse `output` to resume from its checkpoint."""
    table = Table(spark, output or scratch_path(spark, "idle_streaks"))
    orders = order_stream(spark, data_dir)
    clicks = click_stream(spark, data_dir)
    skus = Market(spark, data_dir).skus
    with _sized_for_backlog(
        spark, data_dir, "order_raw", "click_raw"
    ), jobs.third_party_sku_lookup(skus) as sku_lookup:
        jobs.start_idle_streaks(orders, clicks, sku_lookup, table).awaitTermination()
    return table.read()
