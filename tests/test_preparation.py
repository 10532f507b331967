"""Tests that splits, resampling and preprocessing preserve their invariants and do not leak test data."""

import numpy as np
import pytest

from shelflife.features.queries import predictor_dictionary
from shelflife.models import queries
from shelflife.models.encoding import Encoding
from shelflife.models.resampling import Resampler
from shelflife.models.split import with_split
from shelflife.sources.inputs import literal_table
from shelflife.sources.store import Table
from tests.support import as_pandas, assert_same_rows, run_sql_definition


def test_split_and_folds_are_exactly_stratified(spark, awkward_dir, as_if_large):
    folds_df = queries.stratified_folds(spark, awkward_dir)
    assert_same_rows(
        folds_df.select("sku_id", "exited"),
        run_sql_definition(awkward_dir, "exit_labels").select([0, 1]),
    )
    for _, skus in as_pandas(folds_df).groupby("exited"):
        assert (skus.split_name == "train").sum() == 4 * len(skus) // 5
        assert (skus.fold.isna() == (skus.split_name == "test")).all()
        fold_sizes = skus.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
    assert_same_rows(
        queries.stratified_split(spark, awkward_dir), folds_df.drop("fold")
    )

    repartitioned_df = folds_df.select("sku_id", "exited").repartition(5)
    assert_same_rows(with_split(repartitioned_df), folds_df)
    assert not with_split(repartitioned_df, seed=1).exceptAll(folds_df).isEmpty()


def test_resampler_balances_each_set_independently_for_any_class_distribution(spark):
    class_sizes = {1: (9, 3), 2: (2, 6), 3: (4, 4), 4: (5, 0), 5: (5, 1)}
    rows = [
        (set_no, f"{label}{i}", label, [float(set_no), float(i)])
        for set_no, counts in class_sizes.items()
        for label, count in zip(("active", "exited"), counts)
        for i in range(count)
    ]
    df = literal_table(
        spark, rows, "set_no INT, sku_id STRING, exited STRING, features ARRAY<DOUBLE>"
    )
    for resample, single_minority_counts in (
        (Resampler.upsampled, [5, 5]),
        (Resampler.with_synthetic, [5, 1]),
    ):
        balanced = resample(Resampler(df)).toArrow()
        assert_same_rows(resample(Resampler(df.repartition(3))), balanced)
        balanced_pdf = balanced.to_pandas()
        counts = balanced_pdf.groupby(["set_no", "exited"]).size().unstack(fill_value=0)
        assert counts.to_numpy().tolist() == [
            [9, 9],
            [6, 6],
            [4, 4],
            [5, 0],
            single_minority_counts,
        ]
        assert (balanced_pdf.features.str[0] == balanced_pdf.set_no).all()


def test_encoding_sorts_levels_numerically_with_missing_last(spark):
    levels = [
        ("10", "Missing"),
        ("Missing", "Missing"),
        ("2", "Missing"),
        ("-1", "Missing"),
    ]
    encoding = Encoding.fit(
        literal_table(spark, levels, "attribute1 STRING, attribute2 STRING")
    )
    assert encoding.levels == {
        "attribute1": ["-1", "2", "10", "Missing"],
        "attribute2": ["Missing"],
    }
    assert encoding.names[:4] == [
        "attribute1_10",
        "attribute1_2",
        "attribute1_Missing",
        "brand_t1_activated",
    ]
