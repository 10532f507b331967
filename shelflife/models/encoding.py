"""Encode predictors as a numeric `features` array per SKU, sorted by feature name in code point order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit

from shelflife.features.labels import MISSING_LEVEL
from shelflife.features.predictors import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS

MAX_LEVELS = 10_000


@dataclass(frozen=True)
class Encoding:
    """Dummy encoding of categorical predictors. The first level of each is the reference and gets no dummy variable."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, features_df: DataFrame, max_levels: int = MAX_LEVELS) -> "Encoding":
        """Collect the distinct levels of each predictor, sorted numerically with the missing level last."""
        levels_df = features_df.unpivot(
            [], CATEGORICAL_PREDICTORS, "predictor", "level"
        ).distinct()
        rows = levels_df.limit(max_levels + 1).collect()
        if len(rows) > max_levels:
            raise ValueError(
                f"The attributes have more than {max_levels} values, too many to treat as categories"
            )
        rows.sort(
            key=lambda row: (
                float("inf") if row.level == MISSING_LEVEL else int(row.level)
            )
        )
        return cls(
            {
                name: [row.level for row in rows if row.predictor == name]
                for name in CATEGORICAL_PREDICTORS
            }
        )

    def _definitions(self) -> dict[str, str]:
        dummies = {
            f"{name}_{level}": f"{name} = '{level}'"
            for name, levels in self.levels.items()
            for level in levels[1:]
        }
        return dict(
            sorted({**{name: name for name in NUMERIC_PREDICTORS}, **dummies}.items())
        )

    @property
    def names(self) -> list[str]:
        """The feature names, in array order."""
        return list(self._definitions())

    def encode(
        self, features_df: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return each SKU's id, label and `features`. Numeric nulls are kept; unseen levels map to the reference."""
        features_sql = ", ".join(
            f"DOUBLE({expr})" for expr in self._definitions().values()
        )
        return features_df.selectExpr(
            "sku_id", "exited", *extra_cols, f"ARRAY({features_sql}) AS features"
        )

    def per_feature(self, **arrays: Column | str) -> Column:
        """Explode the arrays into one row per feature, with its name as `feature` and its element of each array."""
        named_arrays = {"feature": lit(self.names), **arrays}
        columns = (
            col(array) if isinstance(array, str) else array
            for array in named_arrays.values()
        )
        return inline(arrays_zip(*columns)).alias(*named_arrays)


def is_complete() -> Column:
    """Return a boolean column that is true when a row has no null features."""
    return F.expr("FORALL(features, value -> value IS NOT NULL)")
