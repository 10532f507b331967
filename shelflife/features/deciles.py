"""Price and demand deciles within a SKU's product space, its brand and the whole market.

Deciles are defined over panel rows ordered by value, SKU and day, and each SKU is assigned the decile
of its first day. Consecutive days with the same value can therefore be run-length encoded and ranked
as one *run* weighted by its length, which gives the same deciles from a fraction of the rows. All
measures and levels are stacked and ranked in a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, posexplode

from shelflife.functions.days import PANEL_DAYS
from shelflife.operators.joins import lookup_join, null_safe_join
from shelflife.operators.ranking import nulls_last, tile, with_running_totals
from shelflife.panel.history import month_total, explode_history
from shelflife.sources.scratch import materialize

N_DECILES = 10
PRICE_DECIMALS = 6

# Partition key expression for each level at which SKUs are ranked.
LEVEL_PARTITION_KEYS = {
    "space": "product_space",
    "brand": "brand_id",
    "overall": "STRING(NULL)",
}


def price_runs() -> Column:
    """Return a SKU's gap-filled prices as an array of runs. A SKU that was never priced has no runs."""
    sorted_prices = "SORT_ARRAY(MAP_ENTRIES(price_by_day))"
    start_day = "IF(index = 0, 1, price.key)"
    return expr(
        f"""TRANSFORM({sorted_prices}, (price, index) -> NAMED_STRUCT(
                'value', ROUND(price.value, {PRICE_DECIMALS}),
                'first_day', {start_day},
                'days', COALESCE(GET({sorted_prices}, index + 1).key, {PANEL_DAYS + 1}) - {start_day}))"""
    )


def constant_run(value_expr: str, n_days: int) -> Column:
    """Return a single-run array for a value that is constant across `n_days` rows of each SKU."""
    return expr(
        f"ARRAY(NAMED_STRUCT('value', DOUBLE({value_expr}), 'first_day', 1, 'days', {n_days}))"
    )


def get_decile_columns(measures: Sequence[str]) -> list[str]:
    """Return the decile column names that `compute_deciles` produces for the given measures."""
    return [
        f"{measure}_decile_{level}"
        for measure in measures
        for level in LEVEL_PARTITION_KEYS
    ]


def compute_deciles(skus: DataFrame, runs_by_measure: dict[str, Column]) -> DataFrame:
    """Compute `<measure>_decile_<level>` per SKU from each measure's array of runs.

    Ties are broken by SKU id. A measure's deciles are null if the SKU has no runs for it.
    """
    stacked = (
        skus.select(
            "sku_id",
            "product_space",
            "brand_id",
            posexplode(array(*runs_by_measure.values())),
        )
        .selectExpr(
            "sku_id", "product_space", "brand_id", "pos AS measure_no", "inline(col)"
        )
        .selectExpr(
            "*",
            f"posexplode(ARRAY({', '.join(LEVEL_PARTITION_KEYS.values())})) AS (level_no, peers)",
        )
        .withColumn(
            "ranking", expr(f"measure_no * {len(LEVEL_PARTITION_KEYS)} + level_no")
        )
        .select("sku_id", "ranking", "peers", "value", "first_day", "days")
    )
    ranked = with_running_totals(
        stacked,
        ["ranking", "peers"],
        ["value", *nulls_last("sku_id"), "first_day"],
        ["days"],
    )
    deciles = ranked.filter("first_day = 1").withColumn(
        "tile", tile("days_before", "days_total", N_DECILES)
    )
    decile_cols = get_decile_columns(list(runs_by_measure))
    return deciles.groupBy("sku_id").agg(
        *(
            expr(f"MAX(IF(ranking = {index}, tile, NULL)) AS {name}")
            for index, name in enumerate(decile_cols)
        )
    )


def with_sku_demand(history: DataFrame) -> DataFrame:
    """Add each SKU's monthly unit and click totals."""
    return history.withColumns(
        {
            "own_units": month_total("units_by_day"),
            "own_clicks": month_total("clicks_by_day"),
        }
    )


def compute_space_totals(skus: DataFrame) -> DataFrame:
    """Compute the SKU count, total units and total clicks per product space."""
    return skus.groupBy("product_space").agg(
        count("*").alias("n_skus"),
        F.sum("own_units").alias("total_orders"),
        F.sum("own_clicks").alias("total_clicks"),
    )


def with_space_totals(skus: DataFrame) -> DataFrame:
    """Join each SKU to the demand totals of its product space."""
    return lookup_join(
        skus, compute_space_totals(skus).drop("n_skus"), ["product_space"]
    )


def space_demand_runs() -> dict[str, Column]:
    """Return the runs for the models' demand deciles: product space totals, constant across all panel days."""
    return {
        measure: constant_run(f"total_{measure}s", PANEL_DAYS)
        for measure in ("order", "click")
    }


def _materialize_demand(history: DataFrame) -> DataFrame:
    demand = with_sku_demand(history).select(
        "sku_id", "product_space", "brand_id", "own_units", "own_clicks"
    )
    return materialize(demand, "demand")


def compute_space_demand_deciles(history: DataFrame) -> DataFrame:
    """Compute each SKU's deciles from the total units and clicks of its product space."""
    return compute_deciles(
        with_space_totals(_materialize_demand(history)), space_demand_runs()
    )


def compute_sku_demand_deciles(history: DataFrame) -> DataFrame:
    """Compute each SKU's own units and clicks and their deciles, weighting all SKUs equally."""
    demand = _materialize_demand(history)
    measures = {
        "own_order": constant_run("own_units", 1),
        "own_click": constant_run("own_clicks", 1),
    }
    return null_safe_join(
        demand.drop("product_space", "brand_id"),
        compute_deciles(demand, measures),
        ["sku_id"],
    )


def estimate_price_deciles(history: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the brand and overall deciles of each priced SKU's first price, without sorting.

    The nine decile boundaries come from mergeable quantile sketches with a rank error of 1 / accuracy.
    """
    priced = history.filter("CARDINALITY(price_by_day) > 0").select(
        "sku_id", "brand_id", "price_by_day"
    )
    priced = materialize(priced, "prices")
    quantiles = ", ".join(str(i / N_DECILES) for i in range(1, N_DECILES))
    boundaries = expr(f"APPROX_PERCENTILE(unit_price, ARRAY({quantiles}), {accuracy})")
    rounded = f"TRANSFORM_VALUES(price_by_day, (day, price) -> ROUND(price, {PRICE_DECIMALS}))"
    daily = explode_history(priced.withColumn("price_by_day", expr(rounded)))
    first_prices = priced.selectExpr(
        "sku_id",
        "brand_id",
        "price_by_day[ARRAY_MIN(MAP_KEYS(price_by_day))] AS first_price",
    )
    joined = lookup_join(
        first_prices,
        daily.groupBy("brand_id").agg(boundaries.alias("brand")),
        ["brand_id"],
    ).withColumns(
        {
            "overall": daily.agg(boundaries).scalar(),
            "price": F.round("first_price", PRICE_DECIMALS),
        }
    )
    return joined.selectExpr(
        "sku_id",
        "first_price",
        *(
            f"1 + CARDINALITY(FILTER({level}, border -> border < price)) AS price_decile_{level}"
            for level in ("brand", "overall")
        ),
    )
