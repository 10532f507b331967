"""Null-safe equi-joins, with salting for hot keys that are too large for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from shelflife.session import rows_per_task, shuffle_partitions

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS_PER_TASK = 100

# Salt buckets are hash-partitioned, so they must be small for the load to balance.
_SALT_BUCKETS_PER_TASK = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _collect_oversized_keys(sizes: DataFrame, fraction: float) -> list[tuple[Row, int]]:
    """Collect the hot keys and the number of tasks each needs.

    `sizes` is a rollup of `size` by `key`, computed at the given sampling fraction. A key is hot if it
    exceeds both `rows_per_task` and the mean shuffle partition size, so there are fewer hot keys than
    shuffle partitions.
    """
    spark = sizes.sparkSession
    n_partitions = shuffle_partitions(spark)
    largest = sizes.orderBy(desc("size")).limit(n_partitions + 1).collect()
    task_size = max(
        [rows_per_task(spark) * fraction, *(row.size / n_partitions for row in largest)]
    )
    return [
        (row, math.ceil(row.size / task_size))
        for row in largest
        if row.key is not None and row.size > task_size
    ]


def estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to the number of tasks it needs.

    Key sizes are estimated from a sample. They affect only a join's load balance, never its result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task(df.sparkSession))
    sampled = df.sample(fraction, seed=0).select(xxhash64(*keys).alias("key"))
    sizes = sampled.rollup("key").agg(count("*").alias("size"))
    return {
        row.key: n_tasks for row, n_tasks in _collect_oversized_keys(sizes, fraction)
    }


def hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], size_col: str
) -> dict[int, int]:
    """Find hot keys like `estimate_hot_keys`, but from the precomputed row counts in `size_col`."""
    sizes = (
        counts.select(xxhash64(*keys).alias("key"), size_col)
        .rollup("key")
        .agg(F.sum(size_col).alias("size"))
    )
    return {row.key: n_tasks for row, n_tasks in _collect_oversized_keys(sizes, 1.0)}


def _salt_bucket_count(keys: Sequence[str], hot: dict[int, int]) -> Column:
    """Return the number of salt buckets for each row's join key."""
    if not hot:
        return lit(1)
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_hashes = ", ".join(f"{hot_hash}L" for hot_hash in hot)
    bucket_counts = ", ".join(
        f"{hot_hash}L, {_SALT_BUCKETS_PER_TASK * n_tasks}"
        for hot_hash, n_tasks in hot.items()
    )
    return expr(
        f"IF({key_hash} IN ({hot_hashes}), map({bucket_counts})[{key_hash}], 1)"
    )


def _add_salt(df: DataFrame, salt_col: str, n_buckets: Column) -> DataFrame:
    # Hashing the partition ID spreads exact duplicates too, and the ID is stable across task retries.
    atomic_cols = [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return df.withColumn(
        salt_col,
        pmod(xxhash64(*atomic_cols, spark_partition_id()), n_buckets).cast("int"),
    )


def _replicate_per_salt(df: DataFrame, salt_col: str, n_buckets: Column) -> DataFrame:
    return df.withColumn(salt_col, explode(sequence(lit(0), n_buckets - 1)))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_left: dict,
    hot_right: dict,
) -> DataFrame:
    salt_cols = []
    if hot_left:
        n_buckets = _salt_bucket_count(keys, hot_left)
        left = _add_salt(left, "_left_piece", n_buckets)
        right = _replicate_per_salt(right, "_left_piece", n_buckets)
        salt_cols.append("_left_piece")
    if hot_right:
        n_buckets = _salt_bucket_count(keys, hot_right)
        left = _replicate_per_salt(left, "_other_piece", n_buckets)
        right = _add_salt(right, "_other_piece", n_buckets)
        salt_cols.append("_other_piece")
    return null_safe_join(left, right, [*keys, *salt_cols], how).drop(*salt_cols)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: dict[int, int] | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Hot keys are salted across several tasks, and their lookup rows are replicated to each salt bucket.
    Pass `hot` if the hot keys are known, or can be estimated from a table that is cheaper to sample.
    """
    return _salted_join(
        df, lookup, keys, how, estimate_hot_keys(df, keys) if hot is None else hot, {}
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], partners: str
) -> DataFrame:
    """Inner-join two DataFrames whose join keys may be skewed on either or both sides.

    `partners` is the column of `left` holding each row's number of matches in `right`. Hot keys are
    detected by their output row count; the larger side is salted and the smaller side replicated.
    """
    keyed = left.select(xxhash64(*keys).alias("key"), partners)
    sizes = keyed.rollup("key").agg(
        F.sum(partners).alias("size"), (count("*") > F.max(partners)).alias("on_left")
    )
    hot = _collect_oversized_keys(sizes, 1.0)
    hot_left = {row.key: n_tasks for row, n_tasks in hot if row.on_left}
    hot_right = {row.key: n_tasks for row, n_tasks in hot if not row.on_left}
    return _salted_join(left, right, keys, "inner", hot_left, hot_right)
