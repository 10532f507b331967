"""k-nearest-neighbour search over integer vectors, without an all-pairs comparison.

1. Keep the first k + 1 points per distinct vector, as only they can be neighbours, and query each vector once.
2. Partition the points into cells of bounded size by repeatedly splitting on the highest-variance dimension.
3. Search each query point's own cell to get a radius that must contain all of its neighbours.
4. Traverse the tree of bounding boxes and search the other cells within that radius.

A task only ever compares a bounded batch of queries with one cell, and emits k + 1 matches per query.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from shelflife.operators.joins import estimate_hot_keys, lookup_join
from shelflife.operators.ranking import with_position
from shelflife.sources.scratch import materialize

CELL_SIZE = 1_024

_CHILDREN = 4
_SEARCHES_PER_BATCH = 4_096
_MAX_BROADCAST_VALUES = 1_000_000
_CELL_KEY = ["set_no", "cell"]


def nearest_neighbours(
    points: DataFrame, k: int, slack: float = 0.0, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the k nearest neighbours of each point (`set_no`, `id`, `vector`) within its set, excluding itself.

    Returns `set_no`, `id`, `neighbour_no`, `neighbour_id` and `squared_distance`. Ties are broken by id, nulls last.
    With `slack` above 0 the search is approximate: cells are pruned unless they could hold a point that is nearer
    by a factor of 1 + slack, so no returned distance exceeds the exact one by more than that factor.
    """
    points = materialize(points.select("set_no", "id", "vector"), "points")
    copy_no = row_number().over(
        Window.partitionBy("set_no", "vector").orderBy(asc_nulls_last("id"))
    )
    # Spark applies this limit map-side first, so a large group of duplicates is never shuffled to one task.
    candidates = materialize(
        points.withColumn("copy_no", copy_no).where(f"copy_no <= {k + 1}"), "candidates"
    )
    set_stats = (
        candidates.groupBy("set_no")
        .agg(count("*"), F.max(size("vector")), F.max("copy_no"))
        .collect()
    )
    max_set_size, n_dims, max_copies = (
        max((row[column] for row in set_stats), default=0) for column in (1, 2, 3)
    )

    cells = candidates.withColumn("cell", lit(0).cast("long"))
    depth = 0
    while max_set_size > cell_size * _CHILDREN**depth:
        cells = _split_cells(cells, n_dims, len(set_stats) * _CHILDREN**depth)
        depth += 1

    if depth:
        cells = materialize(cells, "cells")
    matches = _search(cells.where("copy_no = 1"), cells, _CELL_KEY, k + 1)
    if depth:
        matches = materialize(matches, "nearby")
        queries = _find_cells_within_radius(
            matches, cells, k, slack, depth, n_dims, len(set_stats)
        )
        matches = _merge_top_k(
            matches.union(_search_in_batches(queries, cells, k + 1)), k + 1
        )

    neighbours = F.slice(
        F.filter("matches", lambda match: ~match["id"].eqNullSafe(col("id"))), 1, k
    )
    hot = estimate_hot_keys(points, ["set_no", "vector"]) if max_copies > k else {}
    joined = lookup_join(
        points,
        matches.select("set_no", "vector", "matches"),
        ["set_no", "vector"],
        hot=hot,
    )
    return joined.select("set_no", "id", posexplode(neighbours)).selectExpr(
        "set_no",
        "id",
        "pos + 1 AS neighbour_no",
        "col.id AS neighbour_id",
        "col.distance AS squared_distance",
    )


def _broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Broadcast a per-cell table if it is small; a larger one has enough cells for a balanced shuffle join."""
    return broadcast(df) if n_values <= _MAX_BROADCAST_VALUES else df


def _split_cells(cells: DataFrame, n_dims: int, n_cells: int) -> DataFrame:
    """Split every cell into nearly equal parts along its highest-variance dimension.

    The boundaries are approximate quantiles, since they only affect balance. Only they are materialized: no vector
    is shuffled or written. Hash-based jitter lets a boundary fall between points that tie on the split axis.
    """
    variances = (
        f"ARRAY({', '.join(f'VAR_POP(vector[{axis}])' for axis in range(n_dims))})"
    )
    axes = cells.groupBy(*_CELL_KEY).agg(
        expr(f"INT(ARRAY_POSITION({variances}, ARRAY_MAX({variances}))) - 1 AS axis")
    )
    jittered_value = "vector[axis] + PMOD(XXHASH64(vector, cell), 1048576) / 1048576"
    quantiles = [i / _CHILDREN for i in range(1, _CHILDREN)]
    boundaries = (
        cells.join(_broadcast_if_small(axes, n_cells), _CELL_KEY)
        .groupBy(*_CELL_KEY)
        .agg(
            F.min("axis").alias("axis"),
            approx_percentile(expr(jittered_value), quantiles).alias("cuts"),
        )
    )
    joined = cells.join(
        _broadcast_if_small(materialize(boundaries, "cuts"), n_cells * _CHILDREN),
        _CELL_KEY,
    )
    child_cell = expr(
        f"cell * {_CHILDREN} + CARDINALITY(FILTER(cuts, cut -> cut < {jittered_value}))"
    )
    return joined.withColumn("cell", child_cell).select(*cells.columns)


def _search(
    queries: DataFrame, candidates: DataFrame, keys: list[str], n_matches: int
) -> DataFrame:
    """Find each query's `n_matches` nearest candidates with the same keys, as a `matches` array."""

    def find_nearest(query_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty:
            return pd.DataFrame()
        cell_pdf = cell_pdf.sort_values("id", na_position="last")
        origin = cell_pdf["vector"].iloc[0]
        left, right = (
            np.stack(pdf["vector"].to_numpy()) - origin for pdf in (query_pdf, cell_pdf)
        )
        distances = (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        )
        row_idx = np.arange(len(left))
        top_idx = []
        top_distances = []
        for _ in range(min(n_matches, len(right))):
            top_idx.append(distances.argmin(axis=1))
            top_distances.append(distances[row_idx, top_idx[-1]])
            distances[row_idx, top_idx[-1]] = np.iinfo(np.int64).max
        return query_pdf[["set_no", "cell", "vector"]].assign(
            id=list(cell_pdf["id"].to_numpy()[np.column_stack(top_idx)]),
            distance=list(np.column_stack(top_distances)),
        )

    left = queries.select(*keys, "vector").groupBy(*keys)
    # Both sides share the same lineage, so alias the columns to avoid ambiguous references.
    right = candidates.select(
        *(col(name).alias(name) for name in [*keys, "id", "vector"])
    ).groupBy(*keys)
    schema = "set_no INT, cell BIGINT, vector ARRAY<BIGINT>, id ARRAY<STRING>, distance ARRAY<BIGINT>"
    matches = left.cogroup(right).applyInPandas(find_nearest, schema)
    return matches.select(
        *_CELL_KEY, "vector", arrays_zip("distance", "id").alias("matches")
    )


def _find_cells_within_radius(
    matches: DataFrame,
    cells: DataFrame,
    k: int,
    slack: float,
    depth: int,
    n_dims: int,
    n_sets: int,
) -> DataFrame:
    """Pair each query with the cells, other than its own, whose bounding box intersects its search radius."""
    bounds = [
        expr(
            f"ARRAY({', '.join(f'{agg_func}({bound}[{axis}])' for axis in range(n_dims))}) AS {bound}"
        )
        for bound, agg_func in (("low", "MIN"), ("high", "MAX"))
    ]
    boxes = (
        cells.selectExpr(*_CELL_KEY, "vector AS low", "vector AS high")
        .groupBy(*_CELL_KEY)
        .agg(*bounds)
    )
    boxes = materialize(boxes, "boxes")
    axis_distances = "TRANSFORM(vector, (value, axis) -> GREATEST(low[axis] - value, value - high[axis], 0L))"
    in_radius = f"radius IS NULL OR AGGREGATE({axis_distances}, 0L, (total, gap) -> total + gap * gap) <= radius"

    radius = get("matches", k)["distance"]
    if slack:
        radius = floor(radius / (1 + slack) ** 2)
    pairs = matches.select(
        "set_no",
        "vector",
        radius.alias("radius"),
        col("cell").alias("home"),
        expr("0L AS cell"),
    )
    for level in range(1, depth + 1):
        ancestor = expr(f"cell DIV {_CHILDREN ** (depth - level)} AS cell")
        level_boxes = _broadcast_if_small(
            boxes.groupBy("set_no", ancestor).agg(*bounds),
            2 * n_dims * n_sets * _CHILDREN**level,
        )
        children = expr(
            f"EXPLODE(SEQUENCE(cell * {_CHILDREN}, cell * {_CHILDREN} + {_CHILDREN - 1}))"
        )
        pairs = (
            pairs.withColumn("cell", children)
            .join(level_boxes, _CELL_KEY)
            .where(in_radius)
            .drop("low", "high")
        )
    return pairs.where("cell != home").select(*_CELL_KEY, "vector")


def _search_in_batches(
    queries: DataFrame, cells: DataFrame, n_matches: int
) -> DataFrame:
    """Run each cell's queries in batches, replicating a heavily queried cell once per batch."""
    numbered = with_position(queries, _CELL_KEY, []).withColumn(
        "batch", expr(f"position DIV {_SEARCHES_PER_BATCH}")
    )
    batches = numbered.where(f"position % {_SEARCHES_PER_BATCH} = 0").select(
        *_CELL_KEY, "batch"
    )
    return _search(
        numbered, cells.join(batches, _CELL_KEY), [*_CELL_KEY, "batch"], n_matches
    )


def _merge_top_k(matches: DataFrame, n_matches: int) -> DataFrame:
    """Keep each query's `n_matches` nearest matches across all searched cells."""
    rank = row_number().over(
        Window.partitionBy("set_no", "vector").orderBy("distance", asc_nulls_last("id"))
    )
    top_k = (
        matches.select("set_no", "vector", inline("matches"))
        .withColumn("place", rank)
        .where(f"place <= {n_matches}")
    )
    return top_k.groupBy("set_no", "vector").agg(
        sort_array(collect_list(struct("place", "distance", "id"))).alias("matches")
    )
