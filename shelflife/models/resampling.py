"""Class balancing by oversampling the minority class, either randomly or with SMOTE.

The input holds complete rows of `set_no`, `sku_id`, `exited` and `features`. Each set is balanced independently,
so the training sets of all folds are resampled in the same few jobs without leakage between them.
"""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, least, lit

from shelflife.features.labels import ACTIVE, EXITED
from shelflife.functions.draws import (
    SEED,
    random_int_below,
    random_uniform,
    random_order,
)
from shelflife.operators.joins import lookup_join, null_safe_join
from shelflife.operators.neighbours import nearest_neighbours
from shelflife.operators.ranking import with_position
from shelflife.sources.scratch import materialize

NEIGHBOURS = 5

_COLUMNS = ["set_no", "sku_id", "exited", "features"]


class _ClassImbalance(NamedTuple):
    set_no: int
    rare_class: str
    n_rare: int
    n_common: int


class Resampler:
    """Balances the classes within each set of rows. The input is scanned several times."""

    def __init__(self, rows: DataFrame, seed: int = SEED):
        self._rows = rows.select(*_COLUMNS)
        self._seed = seed
        class_counts = rows.groupBy("set_no").agg(
            *(count_if(col("exited") == label) for label in (ACTIVE, EXITED))
        )
        self._sets = [
            _ClassImbalance(
                set_no,
                ACTIVE if n_active < n_exited else EXITED,
                *sorted((n_active, n_exited)),
            )
            for set_no, n_active, n_exited in class_counts.collect()
        ]
        exit_is_minority = col("set_no").isin(
            [stats.set_no for stats in self._sets if stats.rare_class == EXITED]
        )
        self._is_rare = (col("exited") == EXITED) == exit_is_minority

    @cached_property
    def _rare(self) -> DataFrame:
        """The minority-class rows, each with a random `position` within its set."""
        minority = self._rows.filter(self._is_rare)
        shuffled = with_position(
            minority, ["set_no"], random_order("rare", self._seed, "sku_id")
        )
        return materialize(shuffled.drop("group_size"), "rare")

    def _draws(self, get_sample_size: Callable[[_ClassImbalance], int]) -> DataFrame:
        """Generate the requested number of rows per set, each with a 1-based `draw_no` and the set's `n_rare`."""
        sample_sizes = [
            (stats.set_no, stats.n_rare, get_sample_size(stats)) for stats in self._sets
        ] or [(0, 0, 0)]
        sets_sql = ", ".join(
            f"({set_no}, {n_minority}L, {n_draws}L)"
            for set_no, n_minority, n_draws in sample_sizes
        )
        draw_ids = self._rows.sparkSession.range(
            1, max(n_draws for _, _, n_draws in sample_sizes) + 1
        )
        draws = draw_ids.selectExpr(
            "id AS draw_no", f"INLINE(ARRAY({sets_sql})) AS (set_no, n_rare, n_draws)"
        )
        return draws.filter("draw_no <= n_draws")

    def upsampled(self) -> DataFrame:
        """Return the majority rows plus an equal number of minority rows sampled with replacement.

        Sampled rows have a `draw_no`. A set that is already balanced or has only one class is unchanged.
        """
        imbalanced_sets = [
            stats.set_no for stats in self._sets if 0 < stats.n_rare < stats.n_common
        ]
        draws = self._draws(
            lambda stats: stats.n_common if stats.set_no in imbalanced_sets else 0
        ).withColumn(
            "position",
            random_int_below(
                col("n_rare"), "upsample", self._seed, "set_no", "draw_no"
            ),
        )
        sampled = lookup_join(
            draws, self._rare, ["set_no", "position"], "inner"
        ).select(*_COLUMNS, "draw_no")
        unchanged = self._rows.filter(
            ~(self._is_rare & col("set_no").isin(imbalanced_sets))
        )
        return unchanged.unionByName(sampled, allowMissingColumns=True)

    def neighbours(self, slack: float = 0.0) -> DataFrame:
        """Find each minority row's five nearest minority neighbours by Euclidean distance on the unscaled features."""
        minority = self._rows.filter(self._is_rare)
        points = minority.selectExpr(
            "set_no", "sku_id AS id", "CAST(features AS ARRAY<BIGINT>) AS vector"
        )
        return nearest_neighbours(points, NEIGHBOURS, slack).withColumnRenamed(
            "id", "sku_id"
        )

    def synthetic(self) -> DataFrame:
        """Generate SMOTE rows by interpolating a random fraction `gap` from a minority row to one of its neighbours.

        Base rows are chosen round-robin. A set with fewer than two minority rows gets no synthetic rows.
        """
        random_key = (self._seed, "set_no", "draw_no")
        n_neighbours = least("n_rare", lit(NEIGHBOURS + 1)) - 1
        draws = self._draws(
            lambda stats: stats.n_common - stats.n_rare if stats.n_rare > 1 else 0
        ).select(
            "set_no",
            "draw_no",
            expr("(draw_no - 1) % n_rare AS position"),
            (random_int_below(n_neighbours, "neighbour", *random_key) + 1)
            .cast("int")
            .alias("neighbour_no"),
            random_uniform("gap", *random_key).alias("gap"),
        )
        targets = self._rare.selectExpr(
            "set_no", "sku_id AS neighbour_id", "features AS target"
        )
        pairs = lookup_join(
            materialize(self.neighbours(), "neighbours"),
            targets,
            ["set_no", "neighbour_id"],
        )
        pairs = null_safe_join(pairs, self._rare, ["set_no", "sku_id"])
        return lookup_join(
            draws, pairs, ["set_no", "position", "neighbour_no"], "inner"
        ).selectExpr(
            "set_no",
            "draw_no",
            "exited",
            "sku_id AS base_id",
            "neighbour_id",
            "gap",
            "ZIP_WITH(features, target, (here, there) -> here + gap * (there - here)) AS features",
        )

    def with_synthetic(self) -> DataFrame:
        """Return the original rows plus the synthetic ones, which have a `draw_no` and a null `sku_id`."""
        return self._rows.unionByName(self.synthetic(), allowMissingColumns=True)
