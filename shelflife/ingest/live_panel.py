"""A persisted panel, updated incrementally from batches of orders and clicks, including late-arriving rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, inline, struct

from shelflife.operators.joins import null_safe_join
from shelflife.panel import history
from shelflife.panel.logs import SKU_DAY_KEY, total_units
from shelflife.panel.merge import LISTING_KEY
from shelflife.sources.scratch import materialize
from shelflife.sources.store import Table

MAX_DATES_PER_DELIVERY = 7
LIVE_PANEL_COLUMNS = [
    *SKU_DAY_KEY,
    "units_sold",
    "unit_price",
    "n_clicks",
    "n_clickers",
]

# Measures stored per SKU and day. All are additive across batches; the gap-filled price is derived from them.
_SUM_COLUMNS = ["units_sold", "price_sum", "n_prices", "n_clicks", "n_clickers"]
_VISITOR_KEY = [*SKU_DAY_KEY, "user_id"]


def _load_date_filter(load_dates: Sequence[str]) -> Column:
    return col("load_date").isin(*map(date.fromisoformat, load_dates))


class LivePanel:
    """The panel for a fixed catalogue, persisted in a directory along with its merged load dates.

    A merge rewrites only the SKUs affected by the batch, and commits them atomically with the list of
    merged load dates. A second table tracks visitors per SKU and day to deduplicate users across
    batches; its rows become visible only once their load date has been merged.
    """

    def __init__(self, folder: str, skus: DataFrame):
        spark = skus.sparkSession
        self._skus = materialize(skus.select(*LISTING_KEY, "n_listings"), "skus")
        self._panel = Table(spark, f"{folder}/panel")
        self._clickers = Table(spark, f"{folder}/clickers")

    def merged_dates(self) -> list[str]:
        """Return the load dates already merged into the panel, formatted as yyyy-MM-dd."""
        return self._panel.note().get("load_dates", [])

    def read(self) -> DataFrame:
        """Return 31 rows per SKU with units sold, gap-filled price, clicks and unique visitors."""
        map_columns = {
            "units_by_day": "units_sold",
            "clicks_by_day": "n_clicks",
            "clickers_by_day": "n_clickers",
        }
        priced_days = "FILTER(days, day -> day.n_prices > 0)"
        mean_price_entry = "(day.day_of_month, day.price_sum / day.n_prices)"
        skus = self._panel.read().selectExpr(
            "sku_id",
            *(
                f"MAP_FROM_ARRAYS(days.day_of_month, days.{field}) AS {name}"
                for name, field in map_columns.items()
            ),
            f"MAP_FROM_ENTRIES(TRANSFORM({priced_days}, day -> {mean_price_entry})) AS price_by_day",
        )
        return history.explode_history(skus).select(*LIVE_PANEL_COLUMNS)

    def visitors(self, days: Sequence[int]) -> DataFrame:
        """Return visitors per SKU and day from merged batches, scanning only `days`. May contain duplicates."""
        predicate = col("day_of_month").isin(*days) & _load_date_filter(
            self.merged_dates()
        )
        return self._clickers.read().filter(predicate).select(*_VISITOR_KEY)

    def merge(
        self, orders: DataFrame, clicks: DataFrame, load_dates: Sequence[str]
    ) -> None:
        """Merge the cleaned rows for `load_dates`. Each date must be complete; already merged dates are skipped."""
        merged_dates = self.merged_dates()
        is_initial_load = not self._panel.current()
        new_dates = sorted(set(load_dates) - set(merged_dates))
        if not new_dates and not is_initial_load:
            return
        date_filter = _load_date_filter(new_dates)
        changes = self._order_sums(orders.filter(date_filter)).unionByName(
            self._click_sums(clicks.filter(date_filter), merged_dates),
            allowMissingColumns=True,
        )
        if is_initial_load:
            rows = null_safe_join(
                self._skus.select("sku_id"),
                _aggregate_by_sku(changes),
                ["sku_id"],
                "left",
            )
            self._panel.replace(rows, load_dates=new_dates)
            return
        changes = materialize(changes, "changes")
        affected_skus = null_safe_join(
            self._panel.read(), changes.select("sku_id"), ["sku_id"], "left_semi"
        )
        existing = affected_skus.select("sku_id", inline("days"))
        rows = null_safe_join(
            _aggregate_by_sku(existing.unionByName(changes)),
            self._skus,
            ["sku_id"],
            "left_semi",
        )
        self._panel.upsert(
            rows, ["sku_id"], load_dates=sorted(merged_dates + new_dates)
        )

    def catch_up(self, orders: DataFrame, clicks: DataFrame, cutoff: str) -> None:
        """Backfill load dates before `cutoff` in one batch, then merge the rest in order, up to seven at a time."""
        date_rows = (
            orders.select("load_date")
            .union(clicks.select("load_date"))
            .distinct()
            .collect()
        )
        pending_dates = sorted(
            {row.load_date.isoformat() for row in date_rows} - set(self.merged_dates())
        )
        self.merge(
            orders,
            clicks,
            [load_date for load_date in pending_dates if load_date < cutoff],
        )
        incremental_dates = [
            load_date for load_date in pending_dates if load_date >= cutoff
        ]
        for start in range(0, len(incremental_dates), MAX_DATES_PER_DELIVERY):
            self.merge(
                orders,
                clicks,
                incremental_dates[start : start + MAX_DATES_PER_DELIVERY],
            )

    def _order_sums(self, orders: DataFrame) -> DataFrame:
        daily = (
            orders.filter("day_of_month IS NOT NULL")
            .groupBy(*LISTING_KEY, "day_of_month")
            .agg(
                total_units().alias("units"),
                F.sum("final_unit_price").alias("price_sum"),
                count("final_unit_price").alias("n_prices"),
            )
        )
        matched = null_safe_join(daily, self._skus, LISTING_KEY)
        return matched.selectExpr(
            *SKU_DAY_KEY, "units * n_listings AS units_sold", "price_sum", "n_prices"
        )

    def _click_sums(self, clicks: DataFrame, merged_dates: Sequence[str]) -> DataFrame:
        """Persist the batch's visits, and return its click and new visitor counts per SKU and day."""
        visits = clicks.groupBy(*_VISITOR_KEY).agg(
            count("*").alias("n_clicks"), F.min("load_date").alias("load_date")
        )
        # Sort by day so that later batches can skip other days using Parquet min/max statistics.
        visits = self._clickers.append(
            visits.sortWithinPartitions("day_of_month")
        ).filter("day_of_month IS NOT NULL")
        first_visits = visits
        if merged_dates:
            days = [
                row.day_of_month
                for row in visits.select("day_of_month").distinct().collect()
            ]
            first_visits = null_safe_join(
                visits, self.visitors(days), _VISITOR_KEY, "left_anti"
            )
        return (
            visits.selectExpr(*SKU_DAY_KEY, "n_clicks", "0 AS n_clickers")
            .union(first_visits.selectExpr(*SKU_DAY_KEY, "0", "1"))
            .groupBy(*SKU_DAY_KEY)
            .agg(
                F.sum("n_clicks").alias("n_clicks"),
                F.sum("n_clickers").alias("n_clickers"),
            )
        )


def _aggregate_by_sku(sums: DataFrame) -> DataFrame:
    """Combine partial sums per SKU and day, then collect each SKU's days (at most 31) into one row."""
    daily = sums.groupBy(*SKU_DAY_KEY).agg(
        *(expr(f"COALESCE(SUM({name}), 0) AS {name}") for name in _SUM_COLUMNS)
    )
    return daily.groupBy("sku_id").agg(
        collect_list(struct("day_of_month", *_SUM_COLUMNS)).alias("days")
    )
