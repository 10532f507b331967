"""Streaming jobs that each consume cleaned log streams and write to one table.

No watermark is set, because late data must never be dropped. State is keyed by SKU or SKU-day and only
covers one month, so use a separate table for each month. Each batch writes only the keys that it changes.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    grouping,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelflife.features.streaks import idle_day_mask
from shelflife.functions.days import (
    PANEL_DAYS,
    last_day_in_mask,
    longest_run_length,
    single_day_mask,
)
from shelflife.operators.joins import null_safe_join
from shelflife.panel.catalogue import third_party
from shelflife.panel.logs import SKU_DAY_KEY, union_actions, total_units
from shelflife.panel.merge import (
    ENTRY_EPOCHS,
    ENTRY_LOOKUP_COLUMNS,
    LISTING_KEY,
    flag_orders,
)
from shelflife.sources.store import Table
from shelflife.streaming.lookups import Lookup, resident_lookup
from shelflife.streaming.sinks import Sink, start_stream


def _start_single_sink(
    stream: DataFrame, sink: Sink, interval: str | None, cached: bool = False
) -> StreamingQuery:
    return start_stream(
        stream, [sink], f"{sink.table.path}/checkpoint", interval, cached
    )


def _merge_stored_clickers(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the stored clicker count to the new count for each updated SKU-day, reading only the affected days."""
    day = col("day_of_month")
    days = [
        row.day_of_month for row in updates.select(day).distinct().dropna().collect()
    ]
    previous_counts = stored.filter(day.isin(days) | day.isNull()).selectExpr(
        *SKU_DAY_KEY, "n_clickers AS earlier"
    )
    joined = null_safe_join(updates, previous_counts, SKU_DAY_KEY, "left")
    return joined.selectExpr(
        *SKU_DAY_KEY, "n_clicks", "n_clickers + COALESCE(earlier, 0) AS n_clickers"
    )


def start_daily_clicks(
    clicks: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts click counts and exact distinct user counts per SKU and day.

    A single aggregation scans the log once and combines repeat clicks before the shuffle. It keeps one state row
    per SKU-day and one per SKU-day and user, so a hot key never builds up one large set. Each batch emits the rows
    that it updated. A user is new if their row has been updated by only one batch, identified by its start time.
    """
    visits = clicks.select(
        *SKU_DAY_KEY, "user_id", current_timestamp().alias("batch_time")
    )
    click_counts = visits.groupingSets(
        [[*SKU_DAY_KEY, "user_id"], SKU_DAY_KEY], *SKU_DAY_KEY, "user_id"
    ).agg(
        (grouping("user_id") == 1).alias("is_total"),
        count("*").alias("n_clicks"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )

    def compute_totals(batch: DataFrame) -> DataFrame:
        updates = batch.groupBy(*SKU_DAY_KEY).agg(
            expr("MAX(n_clicks) FILTER (WHERE is_total) AS n_clicks"),
            expr("COUNT_IF(is_new AND NOT is_total) AS n_clickers"),
        )
        if "batch_id" in table.note():
            updates = _merge_stored_clickers(updates, table.read())
        return updates.sortWithinPartitions("day_of_month")

    return _start_single_sink(
        click_counts, Sink(table, compute_totals, SKU_DAY_KEY), interval, cached=True
    )


def start_daily_activity(
    orders: DataFrame, clicks: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts clicks, order lines, units, mean price and last activity time per SKU and day."""
    totals = (
        union_actions(orders, clicks)
        .groupBy(*SKU_DAY_KEY)
        .agg(
            expr("COUNT_IF(action_kind = 'click') AS n_clicks"),
            expr("COUNT_IF(action_kind = 'order') AS n_order_rows"),
            total_units().alias("units"),
            avg("final_unit_price").alias("mean_price"),
            F.max("request_time").alias("last_activity"),
        )
    )
    # Drop null SKUs and days after aggregating; filtering the logs first would parse every timestamp twice.
    return _start_single_sink(
        totals,
        Sink(table, lambda batch: batch.dropna(subset=SKU_DAY_KEY), SKU_DAY_KEY),
        interval,
    )


def entry_lookup(master: DataFrame) -> AbstractContextManager[Lookup]:
    """Return a context manager that caches the SKU master's entry dates for `start_entry_flags`."""
    return resident_lookup(master.select(*ENTRY_LOOKUP_COLUMNS), LISTING_KEY)


def start_entry_flags(
    orders: DataFrame, master: Lookup, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends orders matching a master SKU, flagging those placed after first-party entry."""

    def flag_batch(batch: DataFrame) -> DataFrame:
        return flag_orders(batch, master.wanted_by(batch)).drop(
            *ENTRY_EPOCHS, "n_listings"
        )

    return _start_single_sink(orders, Sink(table, flag_batch), interval, cached=True)


def _compute_streaks(skus: DataFrame) -> DataFrame:
    interaction_mask = col("interacting")
    return skus.select(
        "sku_id",
        bit_count(interaction_mask).alias("n_interacting_days"),
        last_day_in_mask(interaction_mask).alias("last_interacting_day"),
        longest_run_length(idle_day_mask(interaction_mask)).alias("max_idle_streak"),
    )


def third_party_sku_lookup(skus: DataFrame) -> AbstractContextManager[Lookup]:
    """Return a context manager that caches the third-party SKUs for `start_idle_streaks`."""
    return resident_lookup(
        third_party(skus).select("sku_id", "deactivate_epoch"), ["sku_id"]
    )


def start_idle_streaks(
    orders: DataFrame,
    clicks: DataFrame,
    sku_lookup: Lookup,
    table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the interaction days and longest idle streak of each third-party SKU.

    State holds a bitmask of days with clicks and the net units per day, since a return can cancel a sale.
    Streaks are recomputed from that state, so a late event splits the streak that it falls into.
    """
    if not table.current():
        table.replace(
            _compute_streaks(sku_lookup.rows.selectExpr("*", "0L AS interacting"))
        )

    click_day_bit = when(
        col("action_kind") == "click", single_day_mask(col("day_of_month"))
    )
    click_mask = coalesce(bit_or(click_day_bit), lit(0))
    sales_mask_sql = " | ".join(
        f"IF(SUM(quantity) FILTER (WHERE day_of_month = {day}) > 0, {1 << (day - 1)}L, 0L)"
        for day in range(1, PANEL_DAYS + 1)
    )
    actions = union_actions(third_party(orders), clicks)
    interaction_masks = actions.groupBy("sku_id").agg(
        click_mask.bitwiseOR(expr(sales_mask_sql)).alias("interacting")
    )

    def compute_batch_streaks(batch: DataFrame) -> DataFrame:
        return _compute_streaks(
            null_safe_join(batch, sku_lookup.wanted_by(batch), ["sku_id"])
        )

    # Cache the batch: a join may skip one side if the other is empty, but the state store needs every row consumed.
    return _start_single_sink(
        interaction_masks,
        Sink(table, compute_batch_streaks, ["sku_id"]),
        interval,
        cached=True,
    )
