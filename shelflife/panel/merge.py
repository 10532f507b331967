"""Joins between the catalogue and order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    log1p,
    map_from_entries,
    struct,
    try_element_at,
)

from shelflife.operators.joins import lookup_join, many_to_many_join, null_safe_join
from shelflife.panel.catalogue import DEFINING_COLUMNS, deduplicate_skus
from shelflife.panel.logs import total_units
from shelflife.sources.scratch import materialize

LISTING_KEY = ["sku_id", "seller_type"]
FLAGGED_ORDER_FIELDS = [
    "order_id",
    "user_id",
    *LISTING_KEY,
    "request_epoch",
    "quantity",
    "final_unit_price",
]
ENTRY_EPOCHS = ["space_entry_epoch", "brand_entry_epoch"]
ENTRY_LOOKUP_COLUMNS = [
    *LISTING_KEY,
    "product_space",
    "brand_id",
    *ENTRY_EPOCHS,
    "n_listings",
]

_NO_DAY = 0


def _is_after(entry_epoch: str) -> Column:
    return expr(f"IF({entry_epoch} IS NULL, 0, INT(request_epoch >= {entry_epoch}))")


def with_entry_flags(orders: DataFrame) -> DataFrame:
    """Flag orders placed at or after first-party entry into their product space and into their brand.

    A flag is 0 if there was no entry, and null if there was an entry but the order has no timestamp.
    """
    return orders.withColumns(
        {
            "after_entry": _is_after("space_entry_epoch"),
            "after_brand_entry": _is_after("brand_entry_epoch"),
        }
    )


def valid_skus(catalogue: DataFrame) -> DataFrame:
    """Return the id, seller type and catalogue row count of each non-conflicting SKU."""
    return deduplicate_skus(catalogue.select("sku_id", *DEFINING_COLUMNS)).select(
        *LISTING_KEY, "n_listings"
    )


def merge_orders(catalogue: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join the cleaned catalogue to the order lines on SKU and seller type.

    Conflicting SKUs are dropped, and a row without orders appears once. A SKU listed k times duplicates
    each order k times, and its daily `units_sold` includes the duplicates. Daily metrics are aggregated
    from the orders alone and attached to the catalogue side of the join, so the wide order lines are
    shuffled once and no window function runs over a hot SKU.
    """
    day = coalesce("day_of_month", lit(_NO_DAY))
    daily_sales = orders.groupBy(*LISTING_KEY, day.alias("day")).agg(
        count("*").alias("n_orders"),
        struct(
            total_units().alias("units"), avg("final_unit_price").alias("price")
        ).alias("figures"),
    )
    listing_sales = daily_sales.groupBy(*LISTING_KEY).agg(
        F.sum("n_orders").alias("n_orders"),
        map_from_entries(collect_list(struct("day", "figures"))).alias("sales"),
    )
    skus = null_safe_join(valid_skus(catalogue), listing_sales, LISTING_KEY, "left")
    listings = materialize(
        lookup_join(catalogue, skus, LISTING_KEY, "inner"), "listings"
    )

    matched = many_to_many_join(
        listings.filter("sales IS NOT NULL"), orders, LISTING_KEY, partners="n_orders"
    )
    joined = matched.unionByName(
        listings.filter("sales IS NULL"), allowMissingColumns=True
    )
    day_metrics = try_element_at("sales", day)
    units = coalesce(day_metrics["units"] * col("n_listings"), lit(0))
    merged = joined.withColumns(
        {
            "units_sold": units,
            "log_units_sold": log1p(units),
            "day_price": day_metrics["price"],
        }
    )
    return with_entry_flags(merged).drop("sales", "n_listings", "n_orders")


def flag_orders(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Return one row per order line matching a master SKU, with its product space, brand and after-entry flags."""
    order_lines = orders.select(*FLAGGED_ORDER_FIELDS)
    return with_entry_flags(
        lookup_join(
            order_lines, master.select(*ENTRY_LOOKUP_COLUMNS), LISTING_KEY, "inner"
        )
    )
