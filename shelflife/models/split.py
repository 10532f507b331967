"""Train/test split and cross-validation folds, stratified by class."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from shelflife.features.labels import EXITED
from shelflife.functions.draws import SEED, random_order
from shelflife.operators.ranking import with_position

TRAIN = "train"
TEST = "test"
TRAIN_SHARE = Fraction(4, 5)
FOLDS = 5


def with_split(
    skus: DataFrame,
    seed: int = SEED,
    train_share: Fraction = TRAIN_SHARE,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Add `split_name` and, for training SKUs, a 1-based `fold`.

    Each class is put in a seeded random order. The first `train_share` of its SKUs, rounded down, go to
    the training set and are assigned to folds round-robin.
    """
    shuffled = with_position(skus, ["exited"], random_order("split", seed, "sku_id"))
    is_training = (
        f"position < group_size * {train_share.numerator} DIV {train_share.denominator}"
    )
    return shuffled.selectExpr(
        *skus.columns,
        f"IF({is_training}, '{TRAIN}', '{TEST}') AS split_name",
        f"IF({is_training}, INT(position % {n_folds}) + 1, NULL) AS fold",
    )


def fold_sizes(df: DataFrame) -> DataFrame:
    """Count the SKUs and exits in each fold's hold-out and training sets."""
    counts = (
        training_rows(df)
        .groupBy("split_name", "fold")
        .agg(
            count("*").alias("n_held_out"),
            count_if(col("exited") == EXITED).alias("n_held_out_exited"),
        )
    )
    return counts.selectExpr(
        "fold",
        "n_held_out",
        "n_held_out_exited",
        "SUM(n_held_out) OVER (PARTITION BY split_name) - n_held_out AS n_fitted",
        "SUM(n_held_out_exited) OVER (PARTITION BY split_name) - n_held_out_exited AS n_fitted_exited",
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the training set, used for model fitting and tuning."""
    return df.filter(f"split_name = '{TRAIN}'")


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the test set, which is never used for model fitting or tuning."""
    return df.filter(f"split_name = '{TEST}'")
