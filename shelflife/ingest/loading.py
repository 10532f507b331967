"""Exactly-once loading of incoming CSV lines into a raw table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelflife.ingest.lines import (
    LINE_KEY,
    parse_valid_rows,
    find_malformed_lines,
    get_rejected_lines,
    split_lines,
)
from shelflife.panel.market import Market
from shelflife.sources.scratch import materialize
from shelflife.sources.store import Table
from shelflife.streaming.sinks import Sink, start_stream


def get_raw_table(spark: SparkSession, feed: str, base_dir: str) -> Table:
    """Return the table that stores the feed's accepted rows."""
    return Table(spark, f"{base_dir}/{feed}_raw")


def get_quarantine_table(spark: SparkSession, feed: str, base_dir: str) -> Table:
    """Return the table that stores the feed's rejected lines."""
    return Table(spark, f"{base_dir}/{feed}_quarantine")


def load_lines(lines: DataFrame, feed: str, base_dir: str) -> DataFrame:
    """Append the feed's new lines to its raw and quarantine tables, and return the raw table.

    Lines are keyed by file name, line number and content hash, so reloading a file is idempotent, a file can
    arrive in parts, and new lines under a reused file name are still loaded. Lines are deduplicated against
    each table separately, so a retry recovers from a failure between the two writes.
    """
    spark = lines.sparkSession
    accepted = parse_valid_rows(split_lines(lines), feed)
    rejected = get_rejected_lines(split_lines(find_malformed_lines(lines, feed)), feed)
    raw = get_raw_table(spark, feed, base_dir)
    quarantine = get_quarantine_table(spark, feed, base_dir)
    for table, rows in ((raw, accepted), (quarantine, rejected)):
        new_rows = (
            rows.join(table.read(), LINE_KEY, "left_anti") if table.current() else rows
        )
        table.append(new_rows.select(*rows.columns))
    return raw.read()


def start_streaming_load(
    lines: DataFrame, feed: str, base_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that loads each line exactly once into the feed's raw or quarantine table."""
    sinks = [
        Sink(
            get_raw_table(lines.sparkSession, feed, base_dir),
            lambda batch: parse_valid_rows(batch, feed),
        ),
        Sink(
            get_quarantine_table(lines.sparkSession, feed, base_dir),
            lambda batch: get_rejected_lines(batch, feed),
        ),
    ]
    tokenized = split_lines(lines.filter(col("feed") == feed))
    return start_stream(
        tokenized, sinks, f"{base_dir}/{feed}_checkpoint", interval, cached=True
    )


class CsvMarket(Market):
    """A market whose raw tables are parsed from the valid CSV lines in the data directory."""

    def raw(self, table: str) -> DataFrame:
        """Return a feed's accepted rows, materialized to avoid reparsing. They have no `load_date` column."""
        rows = parse_valid_rows(
            split_lines(super().raw("csv_lines")), table.removesuffix("_raw")
        )
        return materialize(rows.drop("line_id", *LINE_KEY), table)
