"""Two equivalent representations of the panel.

A *history* has one row per SKU: its static columns, plus a sparse day-to-value map for each daily metric
that contains only the days with activity. A *panel* has 31 rows per SKU. All joins and per-SKU
aggregations run on histories, which are exploded into the panel last. This avoids shuffling the static
columns 31 times and avoids shuffling the many empty days at all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    map_keys,
    sort_array,
    try_element_at,
)

from shelflife.functions.days import all_days, to_day_mask, day_mask_through
from shelflife.functions.text import null_safe_key
from shelflife.panel.catalogue import MASTER_COLUMNS
from shelflife.panel.logs import daily_clicks, total_units
from shelflife.panel.merge import LISTING_KEY
from shelflife.session import shuffle_partitions

SALES_PANEL_COLUMNS = [
    "sku_id",
    "day_of_month",
    *MASTER_COLUMNS[1:],
    "after_entry",
    "units_sold",
    "unit_price",
]
PANEL_COLUMNS = [*SALES_PANEL_COLUMNS, "n_clicks", "n_clickers"]

# Panel count column -> corresponding map column in the history.
_COUNT_MAPS = {
    "units_sold": "units_by_day",
    "n_clicks": "clicks_by_day",
    "n_clickers": "clickers_by_day",
}


def _collect_day_map(value_expr: str) -> Column:
    """Aggregate a SKU's daily rows (at most 31) into a day-to-value map, skipping nulls."""
    entry = f"IF(day_of_month IS NOT NULL AND {value_expr} IS NOT NULL, STRUCT(day_of_month, {value_expr}), NULL)"
    return expr(f"MAP_FROM_ENTRIES(COLLECT_LIST({entry}))")


def spread(df: DataFrame) -> DataFrame:
    """Repartition by SKU into a fixed number of partitions.

    Spark would otherwise size the partitions by bytes, without accounting for the later explode.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), null_safe_key("sku_id"))


def _with_day_maps(
    skus: DataFrame,
    daily_df: DataFrame,
    map_exprs: dict[str, str],
    alike: Sequence[str] = (),
) -> DataFrame:
    """Aggregate daily rows into maps and left join them to the SKUs, null-safely, on id and the `alike` columns.

    The join is partitioned by id only, so the SKUs are shuffled once regardless of how many maps are added. Call
    `spread` first on daily rows not yet partitioned by SKU: partial aggregation would cost a sort and save few rows.
    """
    aliases = {name: f"_other_{name}" for name in alike}
    sku_maps = (
        daily_df.withColumnsRenamed(aliases)
        .groupBy(null_safe_key("sku_id").alias("sku_key"), *aliases.values())
        .agg(
            *(
                _collect_day_map(value_expr).alias(name)
                for name, value_expr in map_exprs.items()
            )
        )
    )
    # Avoid `<=>`: Spark would treat it as a join key and reshuffle both sides.
    conditions = [
        expr(f"COALESCE({left} = {right}, {left} IS NULL AND {right} IS NULL)")
        for left, right in aliases.items()
    ]
    joined = spread(skus).join(
        sku_maps, [null_safe_key("sku_id") == col("sku_key"), *conditions], "left"
    )
    return joined.drop("sku_key", *aliases.values())


def with_sales(skus: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `units_by_day` and `price_by_day` from the orders, joined on SKU id and seller type.

    Units are multiplied by the SKU's `n_listings`, consistent with the merged order table.
    """
    daily_sales = orders.groupBy(*LISTING_KEY, "day_of_month").agg(
        total_units().alias("units"), avg("final_unit_price").alias("price")
    )
    map_exprs = {"units_by_day": "units", "price_by_day": "price"}
    return _with_day_maps(
        skus, spread(daily_sales), map_exprs, alike=["seller_type"]
    ).withColumn(
        "units_by_day",
        expr("TRANSFORM_VALUES(units_by_day, (day, units) -> units * n_listings)"),
    )


def with_clicks(skus: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add `clicks_by_day` and `clickers_by_day` from the cleaned click log."""
    map_exprs = {"clicks_by_day": "n_clicks", "clickers_by_day": "n_clickers"}
    return _with_day_maps(skus, spread(daily_clicks(clicks)), map_exprs)


def month_total(map_column: str) -> Column:
    """Sum the daily counts in a history map column."""
    return expr(
        f"COALESCE(AGGREGATE(MAP_VALUES({map_column}), 0L, (total, n) -> total + n), 0)"
    )


def positive_days(map_column: str) -> Column:
    """Return a bitmask of the days with a positive count in a history map column."""
    return to_day_mask(expr(f"MAP_KEYS(MAP_FILTER({map_column}, (day, n) -> n > 0))"))


def explode_history(history: DataFrame) -> DataFrame:
    """Explode a history to one row per SKU and day, filling missing counts with 0 and imputing prices.

    Prices are forward-filled, and days before the SKU's first price are backfilled from it;
    `source_day` records the day each price came from. Metrics missing from the history are omitted.
    """
    input_columns = history.columns
    day = col("day_of_month")
    daily_columns = {
        name: coalesce(try_element_at(map_column, day), lit(0))
        for name, map_column in _COUNT_MAPS.items()
        if map_column in input_columns
    }
    if "space_entry_day" in input_columns:
        daily_columns["after_entry"] = expr(
            "COALESCE(INT(day_of_month >= space_entry_day), 0)"
        )
    if "price_by_day" in input_columns:
        priced_days = map_keys("price_by_day")
        history = history.withColumns(
            {
                "_priced": sort_array(priced_days),
                "_priced_set": to_day_mask(priced_days),
            }
        )
        running_price_count = bit_count(
            col("_priced_set").bitwiseAND(day_mask_through(day))
        )
        daily_columns["source_day"] = try_element_at(
            "_priced", greatest(running_price_count, lit(1))
        )
        daily_columns["unit_price"] = try_element_at(
            "price_by_day", daily_columns["source_day"]
        )
    exploded = history.withColumn("day_of_month", explode(all_days()))
    return exploded.withColumns(daily_columns).drop(
        "_priced", "_priced_set", "price_by_day", *_COUNT_MAPS.values()
    )


def fold(panel: DataFrame) -> DataFrame:
    """Aggregate a stored panel back into a history.

    Static columns come from day 1, and prices are kept only for the days on which they change.
    """
    count_columns = [name for name in _COUNT_MAPS if name in panel.columns]
    static_df = panel.filter("day_of_month = 1").drop(
        "day_of_month", "after_entry", "unit_price", *count_columns
    )
    non_empty_df = panel.filter(
        " OR ".join(
            ["unit_price IS NOT NULL", *(f"{name} != 0" for name in count_columns)]
        )
    )
    map_exprs = {
        "price_by_day": "unit_price",
        **{_COUNT_MAPS[name]: f"NULLIF({name}, 0)" for name in count_columns},
    }
    price_changes = "MAP_FILTER(price_by_day, (day, price) -> NOT price <=> TRY_ELEMENT_AT(price_by_day, day - 1))"
    return _with_day_maps(static_df, non_empty_df, map_exprs).withColumn(
        "price_by_day", expr(price_changes)
    )
