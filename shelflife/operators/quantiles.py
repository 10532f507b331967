"""Exact quantiles of many columns at once, without shuffling all of a column's values to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence
from pyspark.sql.types import NumericType

from shelflife.operators.ranking import with_running_totals

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def value_counts(df: DataFrame, columns: Sequence[str], weight: int = 1) -> DataFrame:
    """Count the occurrences (`n`) of each `value` per column, including null. Each row counts `weight` times."""
    names = ", ".join(f"'{name}'" for name in columns)
    values = ", ".join(f"CAST({name} AS DOUBLE)" for name in columns)
    counts = (
        df.selectExpr(f"posexplode(array({values})) AS (column_no, value)")
        .groupBy("column_no", "value")
        .count()
    )
    return counts.selectExpr(
        f"array({names})[column_no] AS column_name", "value", f"count * {weight} AS n"
    )


def _rank_value_counts(counts: DataFrame) -> DataFrame:
    """Add the cumulative count of non-null values below each value, and the column's total non-null count."""
    non_null_counts = counts.withColumn("known", expr("IF(value IS NULL, 0, n)"))
    return with_running_totals(non_null_counts, ["column_name"], ["value"], ["known"])


def _interpolation_sql(position: str) -> str:
    """Build an aggregate over `_rank_value_counts` rows that interpolates the value at a 0-based position."""
    lower, upper = (
        f"MAX(IF({round_func}({position}) BETWEEN known_before AND known_before + known - 1, value, NULL))"
        for round_func in ("FLOOR", "CEIL")
    )
    return f"{lower} + MAX({position} - FLOOR({position})) * ({upper} - {lower})"


def summarise_counts(counts: DataFrame) -> DataFrame:
    """Summarise `value_counts` per column: non-null and null counts, range, mean and linearly interpolated quartiles."""
    q1, q2, q3 = (
        f"{_interpolation_sql(f'{prob}D * (known_total - 1)')} AS {name}"
        for name, prob in QUARTILES.items()
    )
    agg_exprs = [
        "SUM(known) AS n_values",
        "SUM(n - known) AS n_null",
        "MIN(value) AS min_value",
        q1,
        q2,
        "TRY_DIVIDE(SUM(value * n), SUM(known)) AS mean_value",
        q3,
        "MAX(value) AS max_value",
    ]
    return _rank_value_counts(counts).groupBy("column_name").agg(*map(expr, agg_exprs))


def quantile_grid(df: DataFrame, columns: Sequence[str], steps: int) -> DataFrame:
    """Return each column's exact quantile at grid_no / steps as `grid_value`, for `grid_no` from 0 to `steps`."""
    position = f"grid_no * (known_total - 1) / {steps}"
    return (
        _rank_value_counts(value_counts(df, columns))
        .withColumn("grid_no", explode(sequence(lit(0), lit(steps))))
        .groupBy("column_name", "grid_no")
        .agg(expr(_interpolation_sql(f"({position})")).alias("grid_value"))
    )
