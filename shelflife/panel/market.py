"""One month's tables, derived lazily from the raw tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelflife.panel import catalogue, history, logs
from shelflife.sources.inputs import read_input


class Market:
    """DataFrames derived from a directory of raw Parquet tables. Each table is read only when needed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, table_name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return read_input(self.spark, self.data_dir, table_name)

    @cached_property
    def listings(self) -> DataFrame:
        """The typed catalogue rows, including duplicates and conflicts."""
        return catalogue.parse_catalogue(self.raw("sku_raw"))

    @cached_property
    def skus(self) -> DataFrame:
        """One record per SKU, excluding SKUs with conflicting catalogue rows."""
        return catalogue.deduplicate_skus(self.listings)

    @cached_property
    def master(self) -> DataFrame:
        """`skus` with product-space and brand competition metrics."""
        return catalogue.with_competition_metrics(self.skus, self.listings)

    @cached_property
    def orders(self) -> DataFrame:
        """The cleaned order lines."""
        return logs.clean_orders(self.raw("order_raw"))

    @cached_property
    def clicks(self) -> DataFrame:
        """The cleaned clicks."""
        return logs.clean_clicks(self.raw("click_raw"))

    def sales_history(self, skus: DataFrame) -> DataFrame:
        """Add daily units and prices to the given SKU records."""
        return history.with_sales(skus, self.orders)

    def history(self, skus: DataFrame) -> DataFrame:
        """Add daily units, prices, clicks and clickers to the given SKU records."""
        return history.with_clicks(self.sales_history(skus), self.clicks)

    @cached_property
    def space_master(self) -> DataFrame:
        """`master` without the brand metrics, which avoids their aggregation and join."""
        return catalogue.with_space_metrics(self.skus, self.listings)

    @cached_property
    def space_panel(self) -> DataFrame:
        """The daily panel built from `space_master`."""
        return history.explode_history(self.history(self.space_master))

    @cached_property
    def platform_master(self) -> DataFrame:
        """`space_master` with the date of the platform's own first listing in each product space."""
        return catalogue.with_platform_entry(
            self.space_master, self.listings, "product_space", "space"
        )
