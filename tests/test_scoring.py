"""Tests for scoring a new batch with a saved model and measuring its feature drift."""

import pytest

from shelflife.features.predictors import PREDICTOR_NAMES
from shelflife.models import queries
from shelflife.models.scoring import predictor_drift
from shelflife.sources.inputs import literal_table


def test_drift_of_numeric_and_categorical_predictors(spark):
    def make_features(*rows):
        columns = (
            "level" if name.startswith("attribute") else "number"
            for name in PREDICTOR_NAMES
        )
        return (
            literal_table(spark, rows, "level STRING, number INT")
            .select(*columns)
            .toDF(*PREDICTOR_NAMES)
        )

    old_df = make_features(("1", 2), ("1", 4), ("Missing", None), ("2", 4))
    new_df = make_features(("1", 1), ("3", 3), ("3", 3), ("Missing", 9))
    drift = {
        row.predictor: row[1:] for row in predictor_drift(old_df, new_df).collect()
    }
    assert drift["attribute1"] == pytest.approx((4, 4, 0, 0, 0.5, 2))
    assert drift["space_skus"] == pytest.approx((3, 4, 1, 0, 3 / 4 - 1 / 3, 2))
    assert {
        row[2::3] + row[-1:]
        for row in predictor_drift(old_df, make_features()).collect()
    } == {(0, None, None)}
    assert predictor_drift(make_features(), make_features()).count() == 20
