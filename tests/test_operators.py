"""Skew-safe operators match their standard equivalents and distribute hot keys across partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    expr,
    lit,
    ntile,
    spark_partition_id,
    xxhash64,
)

from shelflife.operators.joins import (
    estimate_hot_keys,
    lookup_join,
    many_to_many_join,
    null_safe_join,
)
from shelflife.operators.neighbours import nearest_neighbours
from shelflife.operators.quantiles import quantile_grid
from shelflife.operators.ranking import (
    nulls_last,
    tile,
    with_position,
    with_running_totals,
)
from shelflife.sources.inputs import literal_table
from tests.support import assert_same_rows, session_settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are identical and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN STRING(id % 400) END AS key"
    return spark.range(6_000, numPartitions=16).selectExpr(
        key_expr, "IF(id % 3 = 0, 1, NULLIF(id % 97, 5)) / 4 AS value"
    )


def compute_max_task_share(spark, df):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = (
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_numpy()
        )
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_running_totals_match_window_functions(spark, skewed, as_if_large):
    df = skewed.withColumn("weight", expr("COALESCE(INT(value), 3) - 4"))
    ordered_window = Window.partitionBy("key").orderBy(asc_nulls_last("value"))
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "*",
        coalesce(F.sum("weight").over(preceding_window), lit(0)).alias("weight_before"),
        F.sum("weight").over(Window.partitionBy("key")).alias("weight_total"),
        F.max("value").over(preceding_window).alias("value_before"),
    )
    assert_same_rows(
        with_running_totals(df, ["key"], nulls_last("value"), ["weight"], ["value"]),
        expected,
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_ranking_distributes_identical_rows_across_partitions(
    spark, skewed, as_if_large, group
):
    assert compute_max_task_share(spark, with_position(skewed, group, ["value"])) < 0.25


def test_tile_matches_ntile_for_every_group_size(spark):
    df = spark.range(1, 45).selectExpr(
        "id AS size", "EXPLODE(SEQUENCE(0L, id - 1)) AS position"
    )
    expected = ntile(10).over(Window.partitionBy("size").orderBy("position"))
    assert (
        df.select((tile("position", "size", 10) == expected).alias("same"))
        .filter("NOT same")
        .isEmpty()
    )


def test_only_frequent_keys_are_detected_as_hot(spark, skewed, as_if_large):
    hashes = dict(skewed.select("key", xxhash64("key")).distinct().collect())
    assert set(estimate_hot_keys(skewed, ["key"])) == {hashes["hot"], hashes[None]}


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup = literal_table(
        spark,
        [("hot", 1), ("hot", 2), ("2", 3), ("absent", 4)],
        "key STRING, found INT",
    )
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how),
        null_safe_join(skewed, lookup, ["key"], how),
    )


def test_salted_lookup_join_distributes_hot_key(spark, skewed, as_if_large):
    lookup = skewed.groupBy("key").count()
    assert (
        compute_max_task_share(spark, null_safe_join(skewed, lookup, ["key"])) > 1 / 3
    )
    assert compute_max_task_share(spark, lookup_join(skewed, lookup, ["key"])) < 0.25


def test_many_to_many_join_distributes_high_fanout_keys_from_either_side(
    spark, as_if_large
):
    left = spark.range(150).selectExpr(
        "CASE WHEN id < 100 THEN 1 WHEN id >= 120 THEN id % 7 END AS key", "id AS a"
    )
    right = spark.range(150).selectExpr(
        "CASE WHEN id < 20 THEN 1 WHEN id >= 120 THEN id % 5 END AS key", "id AS b"
    )
    left = null_safe_join(left, right.groupBy("key").count(), ["key"])
    joined = many_to_many_join(left, right, ["key"], partners="count")
    assert_same_rows(joined, null_safe_join(left, right, ["key"]))
    assert compute_max_task_share(spark, joined) < 0.25


def test_quantile_grid_matches_numpy(spark, skewed, as_if_large):
    values = [row.value for row in skewed.collect() if row.value is not None]
    grid = quantile_grid(skewed, ["value"], 100).orderBy("grid_no").collect()
    assert [row.grid_value for row in grid] == pytest.approx(
        np.percentile(values, range(101))
    )


@pytest.fixture(scope="module")
def points():
    """Return three point sets: clusters with many duplicates and an outlier, three identical points, and one point."""
    rng = random.Random(3)
    vectors = [
        [rng.choice([0, 40, 10**9]), *(rng.randint(1, 10) for _ in range(5))]
        for _ in range(600)
    ]
    vectors += [vectors[0]] * 300 + [[500, 0, 0, 0, 0, 0]]
    ids = [f"p{rng.random():.9f}" for _ in vectors]
    ids[0], ids[700], ids[701] = None, "\U0001f600", "～"
    small_set = [(1, point_id, vectors[0]) for point_id in (None, "\U0001f600", "～")]
    return (
        [(0, point_id, vector) for point_id, vector in zip(ids, vectors)]
        + small_set
        + [(2, "alone", vectors[1])]
    )


def brute_force_neighbours(points, k):
    neighbours = {}
    for set_no, point_id, vector in points:
        others = [
            (other_id, coords)
            for other_set, other_id, coords in points
            if other_set == set_no and other_id != point_id
        ]
        ranked = sorted(
            (
                sum((a - b) ** 2 for a, b in zip(vector, coords)),
                other_id is None,
                other_id,
            )
            for other_id, coords in others
        )
        for rank, (distance, _, other_id) in enumerate(ranked[:k], start=1):
            neighbours[set_no, point_id, rank] = (other_id, distance)
    return neighbours


def collect_neighbours(spark, points, **options):
    df = literal_table(spark, points, "set_no INT, id STRING, vector ARRAY<BIGINT>")
    rows = nearest_neighbours(df, 5, **options).collect()
    neighbours = {tuple(row[:3]): tuple(row[3:]) for row in rows}
    assert len(neighbours) == len(rows)
    return neighbours


@pytest.mark.parametrize("cell_size", [1_024, 16])
def test_neighbours_match_brute_force(spark, points, as_if_large, cell_size):
    assert collect_neighbours(
        spark, points, cell_size=cell_size
    ) == brute_force_neighbours(points, 5)


@pytest.mark.parametrize("slack", [0.5, 1.0])
def test_approximate_neighbours_stay_within_tolerance(spark, points, slack):
    exact = brute_force_neighbours(points, 5)
    actual = collect_neighbours(spark, points, cell_size=64, slack=slack)
    assert actual.keys() == exact.keys()
    assert all(actual[key][1] <= exact[key][1] * (1 + slack) ** 2 for key in exact)
    radius = {key[:2]: distance for key, (_, distance) in exact.items()}
    assert (
        np.mean([distance <= radius[key[:2]] for key, (_, distance) in actual.items()])
        >= 0.9
    )
