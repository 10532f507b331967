"""Catalogue parsing, competition metrics per product space and brand, and SKU deduplication.

A SKU is one seller's listing. Seller type 1 is the platform itself (first party), type 2 an external
seller (third party). A product space is the combination of a brand and two attribute values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from shelflife.functions.text import CATALOGUE_PLACEHOLDERS, clean_text, whole_number
from shelflife.functions.times import (
    SECONDS_PER_DAY,
    midnight_epoch,
    parse_date,
    utc_day_of_month,
)
from shelflife.operators.joins import estimate_hot_keys, lookup_join
from shelflife.sources.schemas import SCHEMAS

FIRST_PARTY = 1
THIRD_PARTY = 2

DEFINING_COLUMNS = [
    "seller_type",
    "brand_id",
    "attribute1",
    "attribute2",
    "product_space",
]
TYPED_COLUMNS = [
    "sku_id",
    "seller_type",
    "brand_id",
    "attribute1",
    "attribute2",
    "activate_epoch",
    "deactivate_epoch",
    "product_space",
    "attributes_complete",
    "one_attribute_missing",
]

_STATUS_CONDITIONS = {
    "skus": "TRUE",
    "activated": "activate_epoch IS NOT NULL",
    "deactivated": "deactivate_epoch IS NOT NULL",
}
_SELLER_TYPES = {"t1": FIRST_PARTY, "t2": THIRD_PARTY}
_PROFILE_METRICS = ["entered", "entry_epoch", "entry_day", "skus"] + [
    f"{seller}_{status}" for status in _STATUS_CONDITIONS for seller in _SELLER_TYPES
]

SPACE_COLUMNS = ["space_class", *(f"space_{metric}" for metric in _PROFILE_METRICS)]
BRAND_COLUMNS = [f"brand_{metric}" for metric in _PROFILE_METRICS]
MASTER_COLUMNS = [
    name
    for name in TYPED_COLUMNS + SPACE_COLUMNS + BRAND_COLUMNS
    if name not in ("one_attribute_missing", "brand_entry_epoch")
]

_SELLER_MIX_SQL = """
    CASE WHEN BOOL_OR(other_seller) THEN NULL
         WHEN BOOL_OR(t1_skus) AND BOOL_OR(t2_skus) THEN 'Combination'
         WHEN BOOL_OR(t1_skus) THEN 'Only Type 1'
         ELSE 'Only Type 2' END"""


def parse_catalogue(raw: DataFrame) -> DataFrame:
    """Parse raw catalogue rows and add the product space key and attribute flags. Extra columns pass through."""
    parsed = raw.select(
        clean_text(col("sku_id"), CATALOGUE_PLACEHOLDERS).alias("sku_id"),
        "seller_type",
        clean_text(col("brand_id"), CATALOGUE_PLACEHOLDERS).alias("brand_id"),
        whole_number(col("attribute1")).alias("attribute1"),
        whole_number(col("attribute2")).alias("attribute2"),
        midnight_epoch(parse_date(col("activate_date"))).alias("activate_epoch"),
        midnight_epoch(parse_date(col("deactivate_date"))).alias("deactivate_epoch"),
        *(f"`{name}`" for name in raw.columns if name not in SCHEMAS["sku_raw"].names),
    )
    key_parts = ", ".join(
        f"COALESCE(STRING({name}), 'NA')"
        for name in ("brand_id", "attribute1", "attribute2")
    )
    return parsed.selectExpr(
        "*",
        f"CONCAT_WS('_', {key_parts}) AS product_space",
        "INT(brand_id IS NOT NULL AND attribute1 IS NOT NULL AND attribute2 IS NOT NULL) AS attributes_complete",
        "INT((attribute1 IS NULL) != (attribute2 IS NULL)) AS one_attribute_missing",
    )


def _build_profile(catalogue: DataFrame, key: str, prefix: str) -> DataFrame:
    """Compute entry metrics and SKU counts per group.

    Rows are pre-aggregated to one row of flags per group and SKU. That turns seven distinct counts into
    plain sums, and distributes a large group across all tasks. A row with a null seller type could belong
    to either type: it counts as a null SKU under both, and can leave first-party entry unknown (null).
    """
    flags = [
        f"BOOL_OR(seller_type <=> {seller_type} AND {condition}) AS {seller}_{status}"
        for status, condition in _STATUS_CONDITIONS.items()
        for seller, seller_type in {**_SELLER_TYPES, "untyped": "NULL"}.items()
    ]
    per_sku = catalogue.groupBy(key, "sku_id").agg(
        *map(expr, flags),
        expr(
            f"BOOL_OR(COALESCE(seller_type NOT IN ({FIRST_PARTY}, {THIRD_PARTY}), TRUE)) AS other_seller"
        ),
        F.min("activate_epoch").alias("activate_epoch"),
    )
    metrics = [
        f"{_SELLER_MIX_SQL} AS {prefix}_class",
        f"CASE WHEN BOOL_OR(t1_activated) THEN 1 WHEN NOT BOOL_OR(untyped_activated) THEN 0 END AS {prefix}_entered",
        f"IF(BOOL_OR(t1_activated), MIN(activate_epoch), NULL) AS {prefix}_entry_epoch",
        f"COUNT(*) AS {prefix}_skus",
    ] + [
        f"""COUNT_IF({seller}_{status} AND sku_id IS NOT NULL)
            + INT(BOOL_OR(untyped_{status} OR ({seller}_{status} AND sku_id IS NULL))) AS {prefix}_{seller}_{status}"""
        for status in _STATUS_CONDITIONS
        for seller in _SELLER_TYPES
    ]
    profile = per_sku.groupBy(key).agg(*map(expr, metrics))
    return profile.withColumn(
        f"{prefix}_entry_day", utc_day_of_month(col(f"{prefix}_entry_epoch"))
    )


def space_profile(catalogue: DataFrame) -> DataFrame:
    """Return metrics per product space. The entry date is the earliest activation of any of its SKUs."""
    return _build_profile(catalogue, "product_space", "space").select(
        "product_space", *SPACE_COLUMNS
    )


def brand_profile(catalogue: DataFrame) -> DataFrame:
    """Return metrics per brand. Rows with a null brand form their own group."""
    return _build_profile(catalogue, "brand_id", "brand").select(
        "brand_id", *BRAND_COLUMNS
    )


def with_space_metrics(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add product space metrics computed from the parsed catalogue."""
    return lookup_join(
        df,
        space_profile(catalogue),
        ["product_space"],
        hot=estimate_hot_keys(catalogue, ["product_space"]),
    )


def with_competition_metrics(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add product space and brand metrics computed from the parsed catalogue."""
    hot_brands = estimate_hot_keys(catalogue, ["brand_id"])
    # A product space belongs to one brand, so it cannot be a hot key unless its brand is.
    hot_spaces = estimate_hot_keys(catalogue, ["product_space"]) if hot_brands else {}
    with_space = lookup_join(
        df, space_profile(catalogue), ["product_space"], hot=hot_spaces
    )
    return lookup_join(
        with_space, brand_profile(catalogue), ["brand_id"], hot=hot_brands
    )


def with_platform_entry(
    df: DataFrame, catalogue: DataFrame, key: str, prefix: str
) -> DataFrame:
    """Add the group's earliest first-party activation, its earliest activation by any seller, and the lag in days."""
    platform_epoch = F.min(
        when(col("seller_type") == FIRST_PARTY, col("activate_epoch"))
    )
    entry_epoch = F.min("activate_epoch")
    dates = catalogue.groupBy(key).agg(
        entry_epoch.alias(f"{prefix}_entry_epoch"),
        platform_epoch.alias(f"{prefix}_platform_epoch"),
        ((platform_epoch - entry_epoch) / SECONDS_PER_DAY)
        .cast("int")
        .alias(f"{prefix}_lag_days"),
    )
    entered = dates.filter(f"{prefix}_platform_epoch IS NOT NULL")
    return lookup_join(
        df.drop(f"{prefix}_entry_epoch"),
        entered,
        [key],
        hot=estimate_hot_keys(catalogue, [key]),
    )


def _has_conflict_sql(name: str) -> str:
    return f"(COUNT({name}) NOT IN (0, COUNT(*)) OR NOT MIN({name}) <=> MAX({name}))"


def find_conflicts(catalogue: DataFrame) -> DataFrame:
    """Return the SKUs with conflicting values in any defining column, with one conflict flag per column."""
    flags = [
        expr(f"{_has_conflict_sql(name)} AS multiple_{name}")
        for name in DEFINING_COLUMNS
    ]
    per_sku = catalogue.groupBy("sku_id").agg(count("*").alias("n_rows"), *flags)
    return per_sku.filter(" OR ".join(f"multiple_{name}" for name in DEFINING_COLUMNS))


def aggregate_per_sku(df: DataFrame) -> DataFrame:
    """Aggregate to one row per SKU with the minimum of every column, plus `n_listings` and `is_conflicting`.

    Without a conflict only the dates can differ between a SKU's rows, so the earliest ones are kept.
    """
    return df.groupBy("sku_id").agg(
        *(
            expr(f"MIN(`{name}`) AS `{name}`")
            for name in df.columns
            if name != "sku_id"
        ),
        count("*").alias("n_listings"),
        expr(" OR ".join(map(_has_conflict_sql, DEFINING_COLUMNS))).alias(
            "is_conflicting"
        ),
    )


def deduplicate_skus(df: DataFrame) -> DataFrame:
    """Deduplicate to one row per SKU, dropping SKUs with conflicts. `n_listings` counts the source rows."""
    return aggregate_per_sku(df).filter("NOT is_conflicting").drop("is_conflicting")


def third_party(df: DataFrame) -> DataFrame:
    """Filter to third-party sellers, excluding rows with an unknown seller type."""
    return df.filter(f"seller_type = {THIRD_PARTY}")
