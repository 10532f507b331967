"""Named queries that ingest deliveries from a data directory into tables and return the results.

Each takes an optional `output` directory for its tables. Rerunning with the same directory loads only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from shelflife.ingest import lines, live_catalogue, loading
from shelflife.ingest.live_panel import LivePanel
from shelflife.panel.market import Market
from shelflife.sources.inputs import read_input, stream_input
from shelflife.sources.scratch import scratch_path
from shelflife.sources.store import Table

DEFAULT_CUTOFF = "2023-03-25"

CATALOGUE_COLUMNS = [
    "sku_id",
    "seller_type",
    "brand_id",
    "attribute1",
    "attribute2",
    "activate_epoch",
    "deactivate_epoch",
    "product_space",
    "row_origin",
    "space_entered",
    "space_skus",
    "brand_entered",
    "brand_skus",
]


def _load_feed(
    spark: SparkSession, data_dir: str, feed: str, output: str | None
) -> DataFrame:
    output_dir = output or scratch_path(spark, "ingest")
    return loading.load_lines(
        read_input(spark, data_dir, "csv_lines"), feed, output_dir
    ).drop(*lines.LINE_KEY)


def sku_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered catalogue lines into a raw table exactly once, and quarantine malformed ones."""
    return _load_feed(spark, data_dir, "sku", output)


def order_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered order lines into a raw table exactly once, and quarantine malformed ones."""
    return _load_feed(spark, data_dir, "order", output)


def click_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream delivered click lines into a raw table exactly once, and quarantine malformed ones."""
    output_dir = output or scratch_path(spark, "ingest")
    loading.start_streaming_load(
        stream_input(spark, data_dir, "csv_lines"), "click", output_dir
    ).awaitTermination()
    return (
        loading.get_raw_table(spark, "click", output_dir).read().drop(*lines.LINE_KEY)
    )


def csv_parse_problems(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the delivery's malformed lines and invalid numeric values to a table for the sender to fix."""
    errors_df = lines.problems(
        lines.split_lines(read_input(spark, data_dir, "csv_lines"))
    )
    return Table(spark, output or scratch_path(spark, "problems")).replace(errors_df)


def panel_delivery_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the panel as of the cutoff, upsert every later delivery, and return the final panel."""
    market = Market(spark, data_dir)
    panel = LivePanel(output or scratch_path(spark, "live_panel"), market.skus)
    panel.catch_up(market.orders, market.clicks, cutoff)
    return panel.read()


def catalogue_delivery_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the catalogue if needed, upsert the delivered SKU lines, and refresh the competition metrics."""
    table = Table(spark, output or scratch_path(spark, "live_catalogue"))
    if not table.current():
        live_catalogue.create_catalogue(table, Market(spark, data_dir).listings)
    delivery_df = lines.parse_valid_rows(
        lines.split_lines(read_input(spark, data_dir, "csv_lines")), "sku"
    )
    return live_catalogue.upsert_delivery(table, delivery_df).select(*CATALOGUE_COLUMNS)
