"""Exact running totals, ranks and tiles within groups of any size.

A plain window sorts a whole group in one task. Here rows are range-partitioned into slices at sampled
boundaries, the window runs per slice, and the totals of a group's preceding slices are added as offsets.
Only groups that span a boundary have preceding slices, so the offset table has at most two rows per
boundary and is safe to broadcast. Sampling affects only the balance of the slices, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelflife.operators.joins import null_safe_join
from shelflife.session import rows_per_task
from shelflife.sources.scratch import materialize

MAX_SLICES = 32_768

_SAMPLED_KEYS_PER_SLICE = 24


def nulls_last(name: str) -> list[Column | str]:
    """Return sort keys that order a column ascending with nulls last."""
    return [isnull(name), name]


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of each column in `sum_cols` over the group's preceding rows and over the whole group.

    The sums are named `<column>_before` and `<column>_total`. Each column in `maxima` adds
    `<column>_before`, its maximum over the preceding rows, which is null in the group's first row. The sort
    is ascending with nulls first; ties are ordered arbitrarily.
    """
    temp_cols = {
        f"_order_{index}": key
        for index, key in enumerate(order_by)
        if isinstance(key, Column)
    }
    order_by = [
        key if isinstance(key, str) else f"_order_{index}"
        for index, key in enumerate(order_by)
    ] + ["_row_id"]
    if not group_by:
        group_by, temp_cols["_everything"] = ["_everything"], lit(0)
    # The row ID lets a boundary fall between tied rows. Materializing keeps it stable across the passes below.
    keyed = materialize(
        df.withColumns({**temp_cols, "_row_id": monotonically_increasing_id()}),
        "ordered",
    )
    sliced, is_split = _slice(keyed, group_by, order_by)
    result = _add_window_totals(
        sliced,
        Window.partitionBy(*group_by, "_slice").orderBy(*order_by),
        sum_cols,
        maxima,
    )
    added_cols = result.columns[len(sliced.columns) :]
    if is_split is not None:
        result = _add_slice_offsets(
            result, sliced.filter(is_split), group_by, sum_cols, maxima
        )
    return result.select(*df.columns, *added_cols)


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, the 0-based row number within the group, and `group_size`."""
    counted = with_running_totals(
        df.withColumn("_rows", lit(1)), group_by, order_by, ["_rows"]
    )
    return counted.withColumnsRenamed(
        {"_rows_before": "position", "_rows_total": "group_size"}
    ).drop("_rows")


def tile(position: str, size: str, n_tiles: int) -> Column:
    """Return the 1-based NTILE of a 0-based position. Tile sizes differ by at most one, larger tiles first."""
    base_size = f"({size} DIV {n_tiles})"
    remainder = f"({size} % {n_tiles})"
    return F.expr(
        f"""CAST(1 + IF({position} < {remainder} * ({base_size} + 1),
                        {position} DIV ({base_size} + 1),
                        ({position} - {remainder}) DIV GREATEST({base_size}, 1)) AS INT)"""
    )


def _slice(
    keyed: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Column | None]:
    """Assign each row to a slice. Also return a predicate for groups that span a boundary, or None if none do."""
    # This reads only Parquet footers. An `Observation` on the write would save the job, but in Spark 4.1 it leaves
    # the session unserializable, which breaks scoring with any newly fitted logistic model.
    n_rows = keyed.count()
    n_slices = min(MAX_SLICES, math.ceil(n_rows / rows_per_task(keyed.sparkSession)))
    sliced = keyed.withColumn("_slice", lit(0))
    if n_slices < 2:
        return sliced, None

    sort_key = struct(*group_by, *order_by)
    sample = keyed.sample(min(1.0, n_slices * _SAMPLED_KEYS_PER_SLICE / n_rows), seed=0)
    sampled_keys = sample.agg(sort_array(collect_list(sort_key)).alias("keys"))
    boundaries = (
        sampled_keys.selectExpr(
            f"CEIL(CARDINALITY(keys) / {n_slices}) AS stride",
            "POSEXPLODE(keys) AS (place, cut)",
        )
        .filter("place > 0 AND place % stride = 0")
        .select(
            "place",
            to_json("cut").alias("json"),
            xxhash64(*(f"cut.{name}" for name in group_by)).alias("group"),
        )
        .collect()
    )
    if not boundaries:
        return sliced, None

    # Binary search, unrolled so that it compiles: each step compares against one level of the boundary tree.
    sorted_boundaries = [boundary.json for boundary in sorted(boundaries)]
    for height in reversed(range(len(sorted_boundaries).bit_length())):
        level = sorted_boundaries[2**height - 1 :: 2 ** (height + 1)]
        boundary = get(
            from_json(
                lit(f"[{','.join(level)}]"), sampled_keys.schema["keys"].dataType
            ),
            "_slice",
        )
        sliced = sliced.withColumn(
            "_slice", 2 * col("_slice") + when(boundary <= sort_key, 1).otherwise(0)
        )
    split_group_hashes = ", ".join({f"{boundary.group}L" for boundary in boundaries})
    return sliced, F.expr(f"XXHASH64({', '.join(group_by)}) IN ({split_group_hashes})")


def _add_window_totals(
    df: DataFrame, window: WindowSpec, sum_cols: Sequence[str], maxima: Sequence[str]
) -> DataFrame:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            coalesce(F.sum(name).over(preceding_frame), lit(0)).alias(f"{name}_before")
            for name in sum_cols
        ),
        *(F.sum(name).over(full_frame).alias(f"{name}_total") for name in sum_cols),
        *(F.max(name).over(preceding_frame).alias(f"{name}_before") for name in maxima),
    )


def _add_slice_offsets(
    df: DataFrame,
    split_rows: DataFrame,
    group_by: Sequence[str],
    sum_cols: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    slice_keys = [*group_by, "_slice"]
    slice_totals = split_rows.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.max(name).alias(name) for name in maxima),
    )
    offsets = _add_window_totals(
        slice_totals, Window.partitionBy(*group_by).orderBy("_slice"), sum_cols, maxima
    )
    offsets = offsets.select(
        *slice_keys,
        struct(*offsets.columns[len(slice_totals.columns) :]).alias("_offset"),
    )
    adjusted_exprs = {
        f"{name}_before": f"GREATEST({name}_before, _offset.{name}_before)"
        for name in maxima
    }
    for name in sum_cols:
        adjusted_exprs[f"{name}_before"] = (
            f"{name}_before + COALESCE(_offset.{name}_before, 0)"
        )
        adjusted_exprs[f"{name}_total"] = (
            f"COALESCE(_offset.{name}_total, {name}_total)"
        )
    joined = null_safe_join(df, broadcast(offsets), slice_keys, "left")
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in adjusted_exprs.items()}
    )
