"""Preprocessing recipes: class balancing for training rows, and feature preparation for all rows.

Filtering and resampling happen only at fit time. Applying a recipe never adds or removes a row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode, transform

from shelflife.functions.draws import SEED
from shelflife.models.encoding import Encoding, is_complete
from shelflife.models.resampling import Resampler
from shelflife.sources.inputs import literal_table
from shelflife.sources.scratch import materialize
from shelflife.sources.store import Table

UPSAMPLE = "upsample"
SMOTE = "smote"
DUMMIES_ONLY = "dummies_only"
SCALED_ONLY = "scaled_only"

# Sentinel for null. Unscaled features are never negative, so one tree split separates it from all real values.
MISSING_VALUE = -1.0


@dataclass(frozen=True)
class Recipe:
    """A fitted recipe: the categorical levels that it encodes, and each feature's centre and scale."""

    name: str
    levels: dict[str, list[str]]
    centres: list[float]
    spreads: list[float]

    @property
    def encoding(self) -> Encoding:
        """The encoding that the recipe was fitted with."""
        return Encoding(self.levels)

    def prepared(self) -> Column:
        """Return `features` centred and scaled, preserving nulls."""
        scaling = enumerate(zip(self.centres, self.spreads, strict=True))
        return expr(
            f"ARRAY({', '.join(f'(features[{i}] - {mean!r}D) / {sd!r}D' for i, (mean, sd) in scaling)})"
        )

    def model_input(self) -> Column:
        """Return `prepared` with nulls filled, as MLlib requires. Only valid where `can_score` is true."""
        values = col("features") if self.name == DUMMIES_ONLY else self.prepared()
        return transform(values, lambda value: coalesce(value, lit(MISSING_VALUE)))

    def can_score(self) -> Column:
        """Return whether a model using this recipe can score a row. Only `dummies_only` trains on incomplete rows."""
        return lit(True) if self.name == DUMMIES_ONLY else is_complete()

    def save(self, table: Table) -> None:
        """Write each feature's centre and scale, with the recipe name and levels in the table's metadata."""
        rows = zip(self.encoding.names, self.centres, self.spreads, strict=True)
        scaling = literal_table(
            table.spark, rows, "feature STRING, centre DOUBLE, spread DOUBLE"
        )
        table.replace(scaling, recipe=self.name, levels=self.levels)

    @classmethod
    def load(cls, table: Table) -> "Recipe":
        """Load a recipe written by `save`."""
        _, centres, spreads = map(
            list, zip(*sorted(table.read().collect()), strict=True)
        )
        metadata = table.note()
        return cls(metadata["recipe"], metadata["levels"], centres, spreads)


def _prepare_training_rows(name: str, rows: DataFrame, seed: int) -> DataFrame:
    complete_rows = rows.filter(is_complete())
    if name == SCALED_ONLY:
        return complete_rows
    resample = {UPSAMPLE: Resampler.upsampled, SMOTE: Resampler.with_synthetic}[name]
    return materialize(resample(Resampler(complete_rows, seed)), name)


def _compute_scaling_stats(
    rows: DataFrame,
) -> dict[tuple[int, int], tuple[float, float]]:
    """Return the mean and sample standard deviation per set and feature, or `(value, 1)` for a constant feature."""
    has_variance = "MIN(col) < MAX(col)"
    stats = (
        rows.select("set_no", posexplode("features"))
        .groupBy("set_no", "pos")
        .agg(
            expr(f"IF({has_variance}, AVG(col), MIN(col))"),
            expr(f"IF({has_variance}, STDDEV_SAMP(col), 1)"),
        )
    )
    return {
        (set_no, position): (mean, sd) for set_no, position, mean, sd in stats.collect()
    }


def fit_recipe_per_set(
    name: str,
    rows: DataFrame,
    encoding: Encoding,
    set_numbers: Sequence[int],
    seed: int = SEED,
) -> tuple[dict[int, Recipe], DataFrame]:
    """Fit one recipe per `set_no`. Returns the recipes and the unscaled training rows.

    `upsample` and `smote` drop incomplete rows, balance the classes and compute scaling statistics on the result.
    `scaled_only` skips balancing, and `dummies_only` leaves the rows unchanged.
    """
    stats = {}
    if name != DUMMIES_ONLY:
        rows = _prepare_training_rows(name, rows, seed)
        stats = _compute_scaling_stats(rows)
    recipes = {}
    for set_no in set_numbers:
        scaling = (
            stats.get((set_no, position), (0.0, 1.0))
            for position in range(len(encoding.names))
        )
        recipes[set_no] = Recipe(
            name, encoding.levels, *map(list, zip(*scaling, strict=True))
        )
    return recipes, rows


def as_single_set(rows: DataFrame) -> DataFrame:
    """Mark all rows as belonging to the same set."""
    return rows.withColumn("set_no", lit(0))


def fit_recipe(
    name: str, rows: DataFrame, encoding: Encoding, seed: int = SEED
) -> tuple[Recipe, DataFrame]:
    """Fit a single recipe on all rows. Returns the recipe and the unscaled training rows."""
    recipes, training_rows = fit_recipe_per_set(
        name, as_single_set(rows), encoding, [0], seed
    )
    return recipes[0], training_rows
