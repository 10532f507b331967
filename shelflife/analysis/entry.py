"""Third-party seller outcomes in product spaces and brands with first-party entry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    size,
    try_divide,
)

from shelflife.functions.text import count_distinct_ids
from shelflife.functions.times import SECONDS_PER_DAY, utc_day_of_month
from shelflife.operators.joins import estimate_hot_keys, lookup_join
from shelflife.panel.catalogue import FIRST_PARTY, THIRD_PARTY, third_party
from shelflife.panel.logs import total_units
from shelflife.sources.scratch import materialize


def find_entered_spaces(skus: DataFrame) -> DataFrame:
    """Find product spaces with complete attributes that had only third-party sellers before first-party entry.

    Incumbents are third-party SKUs that were listed, and not yet delisted, before the platform's first listing.
    """
    complete_skus = skus.filter("attributes_complete = 1")
    entries = (
        complete_skus.filter(f"seller_type = {FIRST_PARTY}")
        .groupBy("product_space")
        .agg(
            F.min("activate_epoch").alias("entry_epoch"),
            count("*").alias("n_entrants"),
            count("activate_epoch").alias("n_dated"),
        )
        .filter("n_dated = n_entrants")
    )
    cohorts = (
        third_party(complete_skus)
        .groupBy("product_space", "activate_epoch", "deactivate_epoch")
        .count()
    )
    incumbents = cohorts.join(entries, "product_space").filter(
        "(activate_epoch < entry_epoch) IS NOT FALSE AND (deactivate_epoch >= entry_epoch) IS NOT FALSE"
    )
    n_exits = "SUM(IF(deactivate_epoch IS NULL, 0, count))"
    total_days_to_exit = (
        f"SUM(count * (deactivate_epoch - entry_epoch) / {SECONDS_PER_DAY})"
    )
    return incumbents.groupBy("product_space", "entry_epoch", "n_entrants").agg(
        F.sum("count").alias("n_incumbents"),
        expr(n_exits).alias("n_incumbent_exits"),
        expr(f"TRY_DIVIDE({total_days_to_exit}, {n_exits})").alias("mean_days_to_exit"),
    )


def compute_exit_rates_by_entry(master: DataFrame) -> DataFrame:
    """Compute third-party exit rates by space entry, brand entry and attribute completeness."""
    counts = (
        third_party(master)
        .groupBy("seller_type", "space_entered", "brand_entered", "attributes_complete")
        .agg(
            count("*").alias("n_skus"),
            count_distinct("product_space").alias("n_spaces"),
            count("deactivate_epoch").alias("n_exited"),
        )
    )
    seller_window = Window.partitionBy("seller_type")
    exit_rate = col("n_exited") / col("n_skus")
    base_rate = F.sum("n_exited").over(seller_window) / F.sum("n_skus").over(
        seller_window
    )
    return counts.withColumns(
        {"exit_rate": exit_rate, "lift": try_divide(exit_rate, base_rate)}
    ).drop("seller_type")


def compare_pre_post_entry(panel: DataFrame) -> DataFrame:
    """Compute mean third-party units, clicks and price per SKU-day before and after entry, for each entered space."""
    measures = {"units": "units_sold", "clicks": "n_clicks", "price": "unit_price"}
    mean_exprs = [
        f"AVG({column}) FILTER (WHERE after_entry = {flag}) AS {measure}_{period}"
        for measure, column in measures.items()
        for flag, period in enumerate(("before", "after"))
    ]
    treated = third_party(panel).filter("space_entry_day IS NOT NULL")
    return treated.groupBy("product_space", "space_entry_day").agg(
        expr("COUNT_IF(day_of_month = 1) AS n_skus"), *map(expr, mean_exprs)
    )


def compute_event_study(panel: DataFrame) -> DataFrame:
    """Compute third-party demand and exits by days since entry, with spaces without entry as same-day controls.

    The panel is aggregated by day and entry day in one pass; rows with a null entry day form the control group.
    """
    is_exit = col("day_of_month") == utc_day_of_month(col("deactivate_epoch"))
    cohort_days = (
        third_party(panel)
        .filter("space_entered IS NOT NULL")
        .groupBy("day_of_month", "space_entry_day")
        .agg(
            count("*").alias("skus"),
            count_if(is_exit).alias("exits"),
            F.sum("units_sold").alias("units"),
            F.sum("n_clicks").alias("clicks"),
        )
    )
    control_exprs = [
        f"MAX(IF(space_entry_day IS NULL, {measure} / skus, NULL)) OVER (PARTITION BY day_of_month) AS usual_{measure}"
        for measure in ("units", "clicks")
    ]
    agg_exprs = [
        "SUM(skus) AS n_skus",
        "SUM(exits) AS n_exits",
        "SUM(units) / SUM(skus) AS mean_units",
        "SUM(clicks) / SUM(skus) AS mean_clicks",
        "SUM(usual_units * skus) / SUM(skus) AS control_units",
        "SUM(usual_clicks * skus) / SUM(skus) AS control_clicks",
    ]
    treated = cohort_days.selectExpr("*", *control_exprs).filter(
        "space_entry_day IS NOT NULL"
    )
    return treated.groupBy(
        expr("day_of_month - space_entry_day AS days_since_entry")
    ).agg(*map(expr, agg_exprs))


def compute_brand_order_shift(flagged_orders: DataFrame) -> DataFrame:
    """Aggregate order lines, buyers, units and revenue by entered brand, seller type and pre/post-entry period.

    Each order is weighted by its SKU's catalogue row count, so the totals reconcile with the merged order table.
    """
    valid_orders = flagged_orders.filter(
        "brand_entry_epoch IS NOT NULL AND after_brand_entry IS NOT NULL"
    )
    weighted_orders = valid_orders.withColumn(
        "quantity", col("quantity") * col("n_listings")
    )
    return weighted_orders.groupBy("brand_id", "seller_type", "after_brand_entry").agg(
        F.sum("n_listings").alias("n_order_rows"),
        count_distinct_ids("user_id").alias("n_buyers"),
        total_units().alias("units"),
        expr("COALESCE(SUM(quantity * final_unit_price), 0) AS revenue"),
    )


def compute_first_party_shares(panel: DataFrame) -> DataFrame:
    """Compute units and clicks for both seller types, and the first-party share, per shared space and day."""
    agg_exprs = [
        f"SUM(IF(seller_type = {seller_type}, {column}, 0)) AS t{seller_type}_{measure}"
        for measure, column in {"units": "units_sold", "clicks": "n_clicks"}.items()
        for seller_type in (FIRST_PARTY, THIRD_PARTY)
    ]
    totals = (
        panel.filter("space_class = 'Combination'")
        .groupBy("product_space", "day_of_month")
        .agg(*map(expr, agg_exprs))
    )
    return totals.selectExpr(
        "*",
        "TRY_DIVIDE(t1_units, t1_units + t2_units) AS t1_unit_share",
        "TRY_DIVIDE(t1_clicks, t1_clicks + t2_clicks) AS t1_click_share",
    )


def compute_spillover(
    skus: DataFrame, clicks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count viewers per shared space and seller type, and how many went on to buy from each seller type.

    Both logs are pre-aggregated per user and SKU before the catalogue join, then per user and space to get the
    first view and last purchase for each seller type. This avoids joining clicks to orders.
    """
    seller_types = (FIRST_PARTY, THIRD_PARTY)
    skus = skus.filter(
        f"sku_id IS NOT NULL AND attributes_complete = 1 AND seller_type IN {seller_types}"
    )
    skus = materialize(skus.select("sku_id", "seller_type", "product_space"), "skus")

    def aggregate_and_join_skus(
        events: DataFrame, join_keys: list[str], time_expr: str
    ) -> DataFrame:
        event_times = (
            events.dropna(subset=["user_id", *join_keys])
            .groupBy("user_id", *join_keys)
            .agg(expr(time_expr))
        )
        return lookup_join(
            event_times, skus, join_keys, "inner", estimate_hot_keys(events, join_keys)
        )

    views = aggregate_and_join_skus(clicks, ["sku_id"], "MIN(request_epoch) AS viewed")
    purchases = aggregate_and_join_skus(
        orders, ["sku_id", "seller_type"], "MAX(request_epoch) AS bought"
    )
    time_exprs = [
        expr(
            f"{agg_func}(IF(seller_type = {seller_type}, {name}, NULL)) AS {name}_{seller_type}"
        )
        for agg_func, name in (("MIN", "viewed"), ("MAX", "bought"))
        for seller_type in seller_types
    ]
    stack_args = ", ".join(
        f"{same}, viewed_{same}, bought_{same} >= viewed_{same}, bought_{other} >= viewed_{same}"
        for same, other in (seller_types, seller_types[::-1])
    )
    viewers = (
        views.unionByName(purchases, allowMissingColumns=True)
        .groupBy("product_space", "user_id")
        .agg(*time_exprs)
        .selectExpr(
            "product_space",
            f"STACK(2, {stack_args}) AS (viewed_type, viewed, same, other)",
        )
    )
    counts = viewers.groupBy("product_space", "viewed_type").agg(
        count("viewed").alias("n_viewers"),
        count_if("same").alias("n_bought_same"),
        count_if("other").alias("n_bought_other"),
        expr("COUNT_IF(same AND other) AS n_bought_both"),
    )
    spaces = skus.groupBy("product_space").agg(
        collect_set("seller_type").alias("types")
    )
    shared_spaces = spaces.filter(size("types") == 2).selectExpr(
        "product_space", "EXPLODE(types) AS viewed_type"
    )
    shared_counts = shared_spaces.join(
        counts, ["product_space", "viewed_type"], "left"
    ).fillna(0)
    return shared_counts.withColumn(
        "cross_rate", try_divide("n_bought_other", "n_viewers")
    )
