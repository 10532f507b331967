"""Input conventions for document DataFrames, plus join and sampling helpers shared by the operators."""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    greatest,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from shelflife.functions.draws import SEED

# Broadcast join threshold for narrow tables (a few numeric columns). Larger tables are shuffled.
MAX_BROADCAST_ROWS = 500_000


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting existing columns with the same names."""
    temp_name = "_" * (max(map(len, docs.columns)) + 1)
    df = docs.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: df[temp_name][name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping one row whose text sorts last. All rows with a null id are kept.

    Checks for duplicate ids first to avoid shuffling the text when the ids are already unique.
    """
    with_id_df = docs.filter("doc_id IS NOT NULL")
    if with_id_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    deduplicated_df = with_id_df.groupBy("doc_id").agg(
        max_by(struct("*"), text()).alias("row")
    )
    return deduplicated_df.select("row.*").union(docs.filter("doc_id IS NULL"))


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for documents with a non-null id, deduplicated by id."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text().alias("text"))
    ).filter("doc_id IS NOT NULL")


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate the number of partitions needed for each to hold about `partition_bytes` of documents."""
    # Count 8 bytes per id so that a single partition cannot receive an unbounded number of empty texts.
    return (
        docs.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // partition_bytes + 1


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame to avoid shuffling the text, if its row count bound `n_rows` is small enough."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def stratified_sample(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows per non-null label, using a deterministic hash of all columns.

    Adds `place`, the row's sampling rank within its label, and `weight`, the number of input rows it represents.
    """
    labelled_df = df.filter(col(label_col).isNotNull())
    counts = labelled_df.groupBy(label_col).count().collect()
    label_count = (
        create_map(*map(lit, chain.from_iterable(counts)))[col(label_col)]
        if counts
        else lit(0)
    )
    row_hash = xxhash64(*df.columns, lit(SEED))
    # Pre-filter so that the window ranks only slightly more than max_rows per label, regardless of label size.
    candidates_df = labelled_df.filter(
        (row_hash / 2.0**64 + 0.5) * label_count < 1.1 * max_rows + 100
    )
    ranked_df = candidates_df.withColumn(
        "place", row_number().over(Window.partitionBy(label_col).orderBy(row_hash))
    )
    return ranked_df.filter(col("place") <= max_rows).withColumn(
        "weight", greatest(label_count / max_rows, lit(1.0))
    )
