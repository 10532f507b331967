"""Cleaning, calendar fields and daily per-SKU aggregates for the order and click logs.

The study covers one month, so days are keyed by day of month; the few rows from adjacent months are
assigned to their own day of month. The cleaning functions are row-wise and also accept streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dayofmonth,
    dayofweek,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_seconds,
    when,
    xxhash64,
)

from shelflife.functions.text import clean_log_field, count_distinct_ids
from shelflife.functions.times import (
    SECONDS_PER_HOUR,
    midnight_epoch,
    parse_seconds_of_day,
    parse_date_of_time,
)
from shelflife.operators.joins import hot_keys_from_counts, lookup_join
from shelflife.sources.scratch import materialize

SKU_DAY_KEY = ["sku_id", "day_of_month"]


def _clean_log(raw_df: DataFrame, time_column: str, action_kind: str) -> DataFrame:
    date = col("_date")
    seconds_of_day = when(col("_date").isNotNull(), col("_clock"))
    epoch = midnight_epoch(date) + seconds_of_day
    parsed = raw_df.select(
        *(
            clean_log_field(field).alias(field.name)
            for field in raw_df.schema
            if field.name != time_column
        ),
        parse_date_of_time(col(time_column)).alias("_date"),
        parse_seconds_of_day(col(time_column)).alias("_clock"),
    )
    return parsed.withColumns(
        {
            "request_time": timestamp_seconds(epoch),
            "request_epoch": epoch,
            "day_of_week": dayofweek(date),
            "day_of_month": dayofmonth(date),
            "hour_of_day": (seconds_of_day / SECONDS_PER_HOUR).cast("int"),
            "action_kind": lit(action_kind),
        }
    ).drop("_date", "_clock")


def clean_orders(raw_df: DataFrame) -> DataFrame:
    """Replace placeholders with null and parse `order_time` into calendar fields, keeping every order line."""
    return _clean_log(raw_df, "order_time", "order")


def clean_clicks(raw_df: DataFrame) -> DataFrame:
    """Replace placeholders with null and parse `request_time` into calendar fields, keeping every click."""
    return _clean_log(raw_df, "request_time", "click")


def union_actions(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """Union the two cleaned logs by column name, filling missing columns with null."""
    return clicks.unionByName(orders, allowMissingColumns=True)


def total_units() -> Column:
    """Sum the units ordered in a group, returning 0 if every quantity is null."""
    return coalesce(F.sum("quantity"), lit(0))


def daily_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks (including page refreshes) and distinct clickers per SKU and day.

    Spark's partial aggregation also groups by user, which combines refreshes before the shuffle and
    distributes a hot SKU across all tasks.
    """
    return clicks.groupBy(*SKU_DAY_KEY).agg(
        count("*").alias("n_clicks"), count_distinct_ids("user_id").alias("n_clickers")
    )


def daily_orders(orders: DataFrame) -> DataFrame:
    """Compute the order line count, distinct buyers, units and unweighted mean price per SKU and day."""
    return orders.groupBy(*SKU_DAY_KEY).agg(
        count("*").alias("n_order_rows"),
        count_distinct_ids("user_id").alias("n_buyers"),
        total_units().alias("units"),
        avg("final_unit_price").alias("mean_price"),
    )


def with_day_counts(orders: DataFrame) -> DataFrame:
    """Add the line and buyer counts per SKU and day to each order line.

    The materialized counts also identify the hot keys to salt, which avoids rescanning the log to sample it.
    """
    counts = daily_orders(orders).selectExpr(
        *SKU_DAY_KEY, "n_order_rows AS day_order_rows", "n_buyers AS day_buyers"
    )
    counts = materialize(counts, "day_counts")
    return lookup_join(
        orders,
        counts,
        SKU_DAY_KEY,
        hot=hot_keys_from_counts(counts, SKU_DAY_KEY, "day_order_rows"),
    )


def estimate_clickers(clicks: DataFrame, lg_nom_entries: int = 13) -> DataFrame:
    """Compute exact click counts per SKU and day, with approximate daily and monthly distinct clickers.

    A theta sketch keeps the 2^lg_nom_entries smallest user hashes. It is exact below that size, has about 1%
    error above it at the default setting, and is independent of row order. The monthly sketch is the union
    of the daily sketches.
    """
    daily_df = clicks.groupBy(*SKU_DAY_KEY).agg(
        count("*").alias("n_clicks"),
        theta_sketch_agg(xxhash64("user_id"), lg_nom_entries).alias("users"),
    )
    day_struct = struct(
        "day_of_month", "n_clicks", theta_sketch_estimate("users").alias("day_clickers")
    )
    monthly_df = daily_df.groupBy("sku_id").agg(
        collect_list(day_struct).alias("days"),
        theta_sketch_estimate(theta_union_agg("users", lg_nom_entries)).alias(
            "month_clickers"
        ),
    )
    return monthly_df.select("sku_id", inline("days"), "month_clickers")
