"""Idle streaks: consecutive days on which a listed SKU had no sales or clicks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, bitwise_not, coalesce, col, explode, lit

from shelflife.functions.days import (
    PANEL_DAYS,
    all_days,
    day_mask_through,
    longest_run_length,
    run_length_ending_on,
)
from shelflife.functions.times import utc_day_of_month
from shelflife.panel.history import positive_days


def interaction_day_mask() -> Column:
    """Return a bitmask of the days in a SKU's history with a sale or a click."""
    # A day has at least one clicking user iff it has a click, so no distinct count is needed.
    return positive_days("units_by_day").bitwiseOR(positive_days("clicks_by_day"))


def idle_day_mask(interaction_mask: Column) -> Column:
    """Return a bitmask of the days without interaction, through the SKU's delisting day if it has one."""
    last_listed_day = coalesce(
        utc_day_of_month(col("deactivate_epoch")), lit(PANEL_DAYS)
    )
    return bitwise_not(interaction_mask).bitwiseAND(day_mask_through(last_listed_day))


def compute_daily_streaks(history: DataFrame) -> DataFrame:
    """Compute the interaction flag and current idle streak per SKU and day, plus the SKU's longest streak."""
    interaction_mask = col("interacting")
    idle_mask = col("idle")
    day = col("day_of_month")
    per_sku = (
        history.withColumn("interacting", interaction_day_mask())
        .withColumn("idle", idle_day_mask(interaction_mask))
        .withColumn("max_idle_streak", longest_run_length(idle_mask))
    )
    return per_sku.withColumn("day_of_month", explode(all_days())).select(
        "sku_id",
        day,
        (bit_get(interaction_mask, day - 1) == 1).alias("is_interacting"),
        run_length_ending_on(idle_mask, day).alias("idle_streak"),
        "max_idle_streak",
    )
