"""A persisted catalogue, maintained by upserting batches of new and corrected SKUs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, struct

from shelflife.operators.joins import lookup_join
from shelflife.panel.catalogue import (
    TYPED_COLUMNS,
    parse_catalogue,
    with_competition_metrics,
)
from shelflife.sources.scratch import materialize
from shelflife.sources.store import Table

KEPT = "kept"
REPLACED = "replaced"
ADDED = "added"

_ROW_COLUMNS = [*TYPED_COLUMNS, "row_origin", "line_id"]


def create_catalogue(table: Table, catalogue: DataFrame) -> None:
    """Write the typed catalogue rows with their competition metrics."""
    rows = catalogue.selectExpr(
        *TYPED_COLUMNS, f"'{KEPT}' AS row_origin", "BIGINT(NULL) AS line_id"
    )
    table.replace(with_competition_metrics(rows, catalogue))


def _get_rows_to_upsert(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the batch's latest row per SKU, skipping SKUs already stored with the same or a later `line_id`."""
    latest_rows = (
        parse_catalogue(batch)
        .filter("sku_id IS NOT NULL")
        .groupBy("sku_id")
        .agg(max_by(struct(*TYPED_COLUMNS, "line_id"), "line_id").alias("row"))
        .select("row.*")
    )
    existing_versions = existing.groupBy("sku_id").agg(
        F.max("line_id").alias("stored_line_id"),
        expr(f"BOOL_OR(row_origin != '{ADDED}') AS is_original"),
    )
    return (
        latest_rows.join(existing_versions, "sku_id", "left")
        .filter("stored_line_id IS NULL OR line_id > stored_line_id")
        .withColumn("row_origin", expr(f"IF(is_original, '{REPLACED}', '{ADDED}')"))
        .select(*_ROW_COLUMNS)
    )


def upsert_delivery(table: Table, batch: DataFrame) -> DataFrame:
    """Upsert a batch by SKU id, replacing all existing rows for each id, and return the updated catalogue.

    `batch` holds raw catalogue rows with their `line_id`. Each product space belongs to one brand, so
    metrics are recomputed only for brands that gain or lose a row. The result is committed atomically.
    """
    existing = table.read()
    updates = materialize(_get_rows_to_upsert(batch, existing), "winners")
    if updates.isEmpty():
        return existing
    updated_keys = updates.selectExpr("sku_id", "TRUE AS is_outdated")
    flagged = materialize(lookup_join(existing, updated_keys, ["sku_id"]), "catalogue")

    affected_brands = (
        flagged.filter("is_outdated")
        .select("brand_id")
        .union(updates.select("brand_id"))
    )
    affected_brands = affected_brands.distinct().selectExpr(
        "brand_id", "TRUE AS is_affected"
    )
    retained = lookup_join(
        flagged.filter("is_outdated IS NULL"), affected_brands, ["brand_id"]
    )
    affected = materialize(
        retained.filter("is_affected").select(*_ROW_COLUMNS).union(updates), "affected"
    )
    unaffected = retained.filter("is_affected IS NULL").select(*existing.columns)
    return table.replace(
        unaffected.unionByName(with_competition_metrics(affected, affected))
    )
