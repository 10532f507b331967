"""Data quality audits: placeholder values, unmatched activity and late-arriving rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    datediff,
    expr,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StringType, StructField

from shelflife.functions.text import (
    CATALOGUE_PLACEHOLDERS,
    clean_log_field,
    clean_text,
    whole_number,
)
from shelflife.functions.times import parse_date, parse_date_of_time, utc_date
from shelflife.operators.joins import null_safe_join
from shelflife.panel.catalogue import aggregate_per_sku

# Parsers for the string columns that are converted to other types during cleaning.
_PARSERS: dict[str, Callable[[Column], Column]] = {
    "attribute1": whole_number,
    "attribute2": whole_number,
    "activate_date": parse_date,
    "deactivate_date": parse_date,
    "order_time": parse_date_of_time,
    "request_time": parse_date_of_time,
}

_MATCH_OUTCOME_SQL = """
    CASE WHEN is_conflicting IS NOT FALSE AND sku_id IS NULL THEN 'missing_sku'
         WHEN is_conflicting THEN 'conflicting_sku'
         WHEN is_conflicting IS NULL THEN 'unknown_sku'
         WHEN action_kind = 'order' AND NOT seller_type <=> listed_type THEN 'type_mismatch'
         WHEN untimed THEN 'no_time'
         ELSE 'counted' END"""


def _nullify_placeholders(field: StructField, table_name: str) -> Column:
    if table_name != "sku_raw":
        return clean_log_field(field)
    column = F.col(field.name)
    return (
        clean_text(column, CATALOGUE_PLACEHOLDERS)
        if isinstance(field.dataType, StringType)
        else column
    )


def count_placeholders(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Count null, placeholder, unparseable and valid values per column of a raw table in a single scan."""
    column_stats = []
    for field in raw_df.drop("load_date").schema:
        cleaned = _nullify_placeholders(field, table_name)
        parsed = (
            _PARSERS[field.name](F.col(field.name))
            if field.name in _PARSERS
            else cleaned
        )
        count_cols = {"stored": field.name, "stated": cleaned, "usable": parsed}
        column_stats.append(
            struct(
                lit(field.name).alias("name"),
                *(count(col).alias(name) for name, col in count_cols.items()),
            )
        )
    counts = raw_df.agg(
        count("*").alias("n_rows"), array(*column_stats).alias("columns")
    )
    return counts.select("n_rows", inline("columns")).selectExpr(
        f"'{table_name}' AS table_name",
        "name AS column_name",
        "n_rows",
        "n_rows - stored AS n_null",
        "stored - stated AS n_placeholder",
        "stated - usable AS n_unreadable",
        "usable AS n_usable",
    )


def with_row_share(report: DataFrame) -> DataFrame:
    """Add each row's share of the total `n_rows` for its action kind. Intended for small, aggregated reports."""
    return report.withColumn(
        "row_share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("action_kind")),
    )


def count_match_outcomes(actions: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the orders and clicks included in the panel, and group the rest by their first exclusion reason.

    The logs are pre-aggregated to a few rows per SKU before the catalogue join.
    """
    counts = actions.groupBy(
        "action_kind", "sku_id", "seller_type", isnull("day_of_month").alias("untimed")
    ).count()
    skus = aggregate_per_sku(listings).selectExpr(
        "sku_id", "seller_type AS listed_type", "is_conflicting"
    )
    joined = null_safe_join(counts, skus, ["sku_id"], "left")
    return with_row_share(
        joined.groupBy("action_kind", expr(_MATCH_OUTCOME_SQL).alias("outcome")).agg(
            F.sum("count").alias("n_rows"), count_distinct("sku_id").alias("n_skus")
        )
    )


def summarize_late_arrivals(actions: DataFrame) -> DataFrame:
    """Count total rows, late-arriving rows and the SKU-days they affect, per action kind and load date."""
    with_delay = actions.withColumn(
        "delay", datediff("load_date", utc_date(F.col("request_epoch")))
    )
    sku_days = with_delay.groupBy(
        "action_kind",
        "load_date",
        "delay",
        expr("IF(delay > 0, sku_id, NULL) AS late_sku"),
    )
    agg_exprs = [
        "SUM(count) AS n_rows",
        "SUM(IF(delay IS NULL, count, 0)) AS n_untimed",
        "SUM(IF(delay > 0, count, 0)) AS n_late",
        "MAX(IF(delay > 0, delay, NULL)) AS max_delay_days",
        "COUNT(late_sku) AS n_reopened",
    ]
    return (
        sku_days.count().groupBy("action_kind", "load_date").agg(*map(expr, agg_exprs))
    )
