"""Null normalization and number parsing for raw export fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count_distinct,
    lit,
    nullif,
    regexp_extract,
    when,
)
from pyspark.sql.types import FractionalType, NumericType, StringType, StructField

TRIM_CHARS = " \t"

# Placeholders that represent missing values in the exports.
CSV_MISSING = ("", "NA")
CATALOGUE_PLACEHOLDERS = ("", "NA", "-")
LOG_PLACEHOLDERS = ("", "NA", "-", "U")
LOG_PLACEHOLDER_NUMBER = -1

_DECIMAL_PATTERN = r"\A[ \t]*(-?[0-9]+)(?:\.[0-9]+)?[ \t]*\z"


def trim_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs, preserving all other whitespace."""
    return btrim(text, lit(TRIM_CHARS))


def clean_text(text: Column, placeholders: Sequence[str]) -> Column:
    """Trim the text and replace placeholder values with null."""
    value = trim_blanks(text)
    return when(~value.isin(*placeholders), value)


def clean_log_field(field: StructField) -> Column:
    """Replace type-specific placeholders and non-finite numbers with null in an order or click log column."""
    value = col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return clean_text(value, LOG_PLACEHOLDERS)
    if not isinstance(field.dataType, NumericType):
        return value
    is_valid = value != LOG_PLACEHOLDER_NUMBER
    if isinstance(field.dataType, FractionalType):
        # Spark sorts NaN above infinity, so one comparison rejects both.
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def whole_number(text: Column) -> Column:
    """Parse a decimal string as a 32-bit int, truncating toward zero ('2.7' -> 2); null if invalid or out of range."""
    return nullif(regexp_extract(text, _DECIMAL_PATTERN, 1), lit("")).try_cast("int")


def null_safe_key(col_name: str) -> Column:
    """Build a join key from a cleaned id by mapping null to ''. Cleaned ids are never empty, so it cannot collide.

    Unlike null-safe joins, joins on this key can reuse the partitioning of an aggregation on it.
    """
    return coalesce(col_name, lit(""))


def count_distinct_ids(col_name: str) -> Column:
    """Count distinct cleaned ids, treating all nulls as a single id."""
    return count_distinct(null_safe_key(col_name))
