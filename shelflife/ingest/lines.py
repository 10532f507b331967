"""Strict parsing of incoming CSV lines into the raw table schemas.

Spark's CSV reader silently repairs malformed quoting. Invalid lines must instead be rejected individually,
with a reason that the sender can act on, so lines are validated and split with regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField

from shelflife.functions.text import CSV_MISSING, clean_text
from shelflife.sources.schemas import SCHEMAS

FEED_FIELDS = {
    feed: [field for field in SCHEMAS[f"{feed}_raw"] if field.name != "load_date"]
    for feed in ("sku", "order", "click")
}
LINEAGE_COLUMNS = ["file_name", "line_no"]
LINE_KEY = [*LINEAGE_COLUMNS, "line_hash"]

BAD_QUOTE = "bad_quote"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

_HEADER_LINE = 1

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_NUMBER_PATTERNS = {
    IntegerType(): r"\A-?[0-9]{1,9}\z",
    DoubleType(): r"\A-?[0-9]{1,9}(?:\.[0-9]+)?\z",
}


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return clean_text(
        when(field.startswith('"'), unquoted).otherwise(field), CSV_MISSING
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Split the data lines of known feeds into unquoted `fields`, with any rejection reason in `problem`."""
    text = col("line_text")
    fields = when(~text.contains('"'), split(text, ",")).when(
        text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )
    field_count_cases = " ".join(
        f"WHEN '{feed}' THEN {len(columns)}" for feed, columns in FEED_FIELDS.items()
    )
    error_expr = f"""
        CASE WHEN fields IS NULL THEN '{BAD_QUOTE}'
             WHEN CARDINALITY(fields) != CASE feed {field_count_cases} END THEN '{FIELD_COUNT}' END"""
    data_lines = lines.filter(col("feed").isin(*FEED_FIELDS)).filter(
        f"line_no != {_HEADER_LINE} AND line_text != ''"
    )
    # The explode blocks predicate pushdown, which would otherwise repeat the split in every downstream filter.
    tokenized = data_lines.withColumn(
        "fields", explode(array(transform(fields, _unquote_field)))
    )
    return tokenized.withColumns(
        {"problem": expr(error_expr), "line_hash": xxhash64(text)}
    )


def find_malformed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Find the feed's malformed lines with a single regex match, to avoid splitting the many valid lines."""
    pattern = (
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FEED_FIELDS[feed]) - 1}}}\z"
    )
    return lines.filter((col("feed") == feed) & ~col("line_text").rlike(pattern))


def _parse_field(index: int, field: StructField) -> Column:
    text = get("fields", index)
    pattern = _NUMBER_PATTERNS.get(field.dataType)
    return when(text.rlike(pattern), text.try_cast(field.dataType)) if pattern else text


def parse_valid_rows(tokenized: DataFrame, feed: str) -> DataFrame:
    """Parse the feed's well-formed lines into raw rows with lineage columns. Invalid numbers become null."""
    values = (
        _parse_field(index, field).alias(field.name)
        for index, field in enumerate(FEED_FIELDS[feed])
    )
    return tokenized.filter(f"feed = '{feed}' AND problem IS NULL").select(
        "line_id", *values, *LINE_KEY
    )


def get_rejected_lines(tokenized: DataFrame, feed: str) -> DataFrame:
    """Return the feed's malformed lines with lineage columns and the rejection reason."""
    rejected = tokenized.filter(f"feed = '{feed}' AND problem IS NOT NULL")
    return rejected.selectExpr("line_id", *LINE_KEY, "problem AS reason", "line_text")


def problems(tokenized: DataFrame) -> DataFrame:
    """Return one validation error per rejected line (field 0) and per invalid numeric field in an accepted line."""

    def build_error(field_no: int, reason: Column, text: Column) -> Column:
        return struct(
            lit(field_no).alias("field_no"),
            reason.alias("problem"),
            text.alias("found_text"),
        )

    reason = col("problem")
    checks = [when(reason.isNotNull(), build_error(0, reason, col("line_text")))]
    for feed, columns in FEED_FIELDS.items():
        for index, field in enumerate(columns):
            if pattern := _NUMBER_PATTERNS.get(field.dataType):
                text = get("fields", index)
                is_invalid = expr(f"feed = '{feed}' AND problem IS NULL") & ~text.rlike(
                    pattern
                )
                checks.append(
                    when(is_invalid, build_error(index + 1, lit(BAD_NUMBER), text))
                )
    errors = tokenized.select(
        "line_id", "feed", *LINEAGE_COLUMNS, inline(array(*checks))
    ).filter("problem IS NOT NULL")
    return errors.select(
        "line_id", "field_no", "feed", *LINEAGE_COLUMNS, "problem", "found_text"
    )
