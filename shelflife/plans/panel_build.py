"""The five-stage pipeline from raw exports to the panel with clicks. Each stage is stored as a table."""

import logging
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from shelflife.panel import catalogue, history, logs
from shelflife.panel.merge import merge_orders
from shelflife.panel.stored import StoredPanel
from shelflife.sources.csv_files import export_path, read_export
from shelflife.sources.inputs import fingerprint
from shelflife.sources.scratch import materialize
from shelflife.sources.store import Table

log = logging.getLogger(__name__)

DATA_PATH_ENV_VAR = "DATA_PATH"
RAW_TABLES = ("sku_raw", "order_raw", "click_raw")

CATALOGUE_STAGE = "sku_cleaning_job"
ORDER_STAGE = "order_cleaning_job"
MERGE_STAGE = "sku_order_merge_job"
SALES_PANEL_STAGE = "balanced_panel_job"
PANEL_STAGE = "click_panel_job"

# The column summed for each stage's control total, a quick check that two runs agree.
CONTROL_COLUMNS = {
    CATALOGUE_STAGE: "attributes_complete",
    ORDER_STAGE: "quantity",
    MERGE_STAGE: "quantity",
    SALES_PANEL_STAGE: "units_sold",
    PANEL_STAGE: "n_clicks",
}


def build_catalogue_stage(raw_catalogue: DataFrame) -> DataFrame:
    """Stage 1: parse every catalogue row and add its product-space and brand metrics."""
    listings = catalogue.parse_catalogue(raw_catalogue)
    return catalogue.with_competition_metrics(listings, listings)


def build_order_stage(raw_orders: DataFrame) -> DataFrame:
    """Stage 2: clean every order line and add the line and buyer counts for its SKU and day."""
    return logs.with_day_counts(logs.clean_orders(raw_orders))


def sales_history(master: DataFrame, orders: DataFrame) -> DataFrame:
    """Stage 4: build the history of static metrics, units sold and prices, later exploded to 31 rows per SKU."""
    return history.spread(history.with_sales(master, orders))


def history_with_clicks(sales: DataFrame, raw_clicks: DataFrame) -> DataFrame:
    """Stage 5: add daily clicks and clickers to the sales history, before it is exploded."""
    return history.with_clicks(sales, logs.clean_clicks(raw_clicks))


def resolve_data_dir(data_dir: str | None) -> str:
    """Return the given directory, falling back to the DATA_PATH environment variable."""
    resolved_dir = data_dir or os.environ.get(DATA_PATH_ENV_VAR)
    if not resolved_dir:
        raise ValueError(
            f"Name the data folder, either as an argument or in {DATA_PATH_ENV_VAR}"
        )
    return resolved_dir


def _run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently to use idle cores, and return their results.

    All jobs finish before any exception is propagated.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def build_panel(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Build the five stage tables from the directory's three CSV exports, and return their control totals.

    All exports are validated before anything is written. A completed stage is reused if its input
    fingerprints are unchanged, so an interrupted run resumes and a new export rebuilds its downstream stages.
    Independent stages run concurrently.
    """
    base_dir = resolve_data_dir(data_dir)
    raw_dfs = {
        table: read_export(spark, export_path(base_dir, table), table)
        for table in RAW_TABLES
    }
    fingerprints = {
        table: fingerprint(spark, export_path(base_dir, table)) for table in RAW_TABLES
    }

    def run_stage(
        name: str,
        sources: tuple[str, ...],
        build: Callable[[], DataFrame],
        store_cls: type = Table,
    ) -> DataFrame:
        log.info("Stage %s", name)
        return store_cls(spark, f"{base_dir}/{name}").ensure(
            "-".join(fingerprints[table] for table in sources), build
        )

    def materialize_raw(table: str) -> DataFrame:
        return materialize(raw_dfs[table], table)

    def run_panel_stages() -> None:
        sales = run_stage(
            SALES_PANEL_STAGE,
            sales_sources,
            lambda: sales_history(catalogue.deduplicate_skus(skus), orders),
            StoredPanel,
        )
        run_stage(
            PANEL_STAGE,
            RAW_TABLES,
            lambda: history_with_clicks(sales, raw_dfs["click_raw"]),
            StoredPanel,
        )

    sales_sources = ("sku_raw", "order_raw")
    skus, orders = _run_concurrently(
        spark,
        partial(
            run_stage,
            CATALOGUE_STAGE,
            ("sku_raw",),
            lambda: build_catalogue_stage(materialize_raw("sku_raw")),
        ),
        partial(
            run_stage,
            ORDER_STAGE,
            ("order_raw",),
            lambda: build_order_stage(materialize_raw("order_raw")),
        ),
    )
    _run_concurrently(
        spark,
        partial(
            run_stage, MERGE_STAGE, sales_sources, lambda: merge_orders(skus, orders)
        ),
        run_panel_stages,
    )
    return stage_totals(spark, base_dir)


def stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct non-null SKU count and control total of each stored stage table."""
    totals = (
        Table(spark, f"{data_dir}/{name}")
        .read()
        .agg(
            count("*").alias("n_rows"),
            count_distinct("sku_id").alias("n_skus"),
            coalesce(F.sum(control_column), lit(0)).alias("control_total"),
        )
        .select(lit(name).alias("stage"), "*")
        for name, control_column in CONTROL_COLUMNS.items()
    )
    return reduce(DataFrame.union, totals)
