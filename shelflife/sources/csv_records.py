"""Reassemble multiline CSV records from lines that are read in parallel.

A task cannot know whether its split starts inside a quoted field, so it tracks both quote states. A summary row per
split then resolves the actual state and the number of preceding records. Counting quotes is not enough: a quote in
the middle of a field, as in `5" screen`, does not open a quoted field.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from shelflife.sources.scratch import materialize

_OPEN_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_FIELD_PATTERN}\z'
)
_SPLIT_KEY = ["file", "split"]

# One column per starting state: 1 if a text segment that starts in that state ends inside a quoted field.
_QUOTE_STATES = ("outside", "inside")


def _chain_quote_states(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Accumulate both quote states so they are relative to the start of the window's first segment."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    with_swaps = segments.withColumn(
        "swaps", count_if(expr("outside > inside")).over(running_window)
    )
    last_known_state = last(
        expr("IF(outside = inside, outside + swaps, NULL)"), ignorenulls=True
    ).over(running_window)
    return with_swaps.withColumns(
        {
            state: (coalesce(last_known_state, lit(start)) + col("swaps")) % 2
            for start, state in enumerate(_QUOTE_STATES)
        }
    )


def _resolve_split_starts(lines: DataFrame) -> DataFrame:
    """Return each split's starting quote state (`quoted`), record `offset`, and whether its file uses CRLF (`dos`)."""
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        min_by("has_return", "line").alias("has_return"),
        *(max_by(state, "line").alias(state) for state in _QUOTE_STATES),
        *(
            count_if(expr(f"{state} = 0 AND NOT blank")).alias(f"n_{state}")
            for state in _QUOTE_STATES
        ),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    splits = _chain_quote_states(splits, file_window).withColumn(
        "quoted", lag("outside", 1, 0).over(file_window) == 1
    )
    n_records = expr("IF(quoted, n_inside, n_outside)")
    offset = F.sum(n_records).over(file_window) - n_records
    return splits.select(
        *_SPLIT_KEY,
        "quoted",
        offset.alias("offset"),
        first("has_return").over(file_window).alias("dos"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read LF or CRLF files into one row per `record`, with a zero-based `number` per file. Skip blank lines."""
    lines = spark.read.text(path, lineSep="\n").select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        col("value").isin("", "\r").alias("blank"),
        col("value").endswith("\r").alias("has_return"),
        col("value").rlike(_ENDS_IN_QUOTES_PATTERN).cast("int").alias("outside"),
        concat(lit('"'), "value")
        .rlike(_ENDS_IN_QUOTES_PATTERN)
        .cast("int")
        .alias("inside"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    lines = _chain_quote_states(lines, split_window)
    lines = lines.join(
        broadcast(materialize(_resolve_split_starts(lines), "splits")), _SPLIT_KEY
    )
    lines = lines.withColumn("ends", expr("1 - IF(quoted, inside, outside)")).filter(
        "ends = 0 OR NOT blank"
    )
    record_number = col("offset") + F.sum("ends").over(split_window) - col("ends")
    text = expr(
        "IF(has_return AND (dos OR ends = 1), LEFT(value, LENGTH(value) - 1), value)"
    )
    numbered = lines.select(
        "file",
        record_number.alias("number"),
        struct("line", text.alias("text")).alias("piece"),
    )
    record = array_join(sort_array(collect_list("piece"))["text"], "\n")
    return numbered.groupBy("file", "number").agg(record.alias("record"))
