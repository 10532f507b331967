"""Permutation losses computed from curves match those from rescoring every permuted row."""

from unittest.mock import patch

import numpy as np
import pytest

from shelflife.models import explain
from shelflife.models.fitting import ExitModel
from shelflife.models.learners import Boosted
from shelflife.models.recipes import DUMMIES_ONLY
from shelflife.sources.store import Versions
from tests.encoded_skus import ENCODING, make_encoded_skus
from tests.support import get_physical_plan


def collect_permutation_losses(model, df):
    return {
        tuple(row[:2]): row[2:]
        for row in explain.permutation_losses(model, df, repeats=3).collect()
    }


@pytest.mark.parametrize("depth", [1, 4])
def test_shallow_trees_are_scored_once_and_match_full_rescoring(
    spark, tmp_path, monkeypatch, depth
):
    df = make_encoded_skus(spark, 600, missing_share=0.1)
    store = Versions(spark, str(tmp_path))
    ExitModel.train(
        DUMMIES_ONLY, Boosted(trees=5, depth=depth, learning_rate=0.3), df, ENCODING
    ).save(store)
    model = ExitModel.load(store)
    with patch.object(
        model.fitted, "transform", wraps=model.fitted.transform
    ) as transform_spy:
        actual = collect_permutation_losses(model, df)
    assert [call.args[0].count() for call in transform_spy.call_args_list] == [600]

    monkeypatch.setattr(explain, "_CURVE_NODES", 0)
    expected = collect_permutation_losses(model, df)
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], [*expected.values()], rtol=0, atol=1e-12
    )
    unused_features = [
        name for name, gain in explain.split_gains(spark, model).items() if not gain
    ]
    assert unused_features and all(actual[name, 1][1] == 0 for name in unused_features)


def test_donor_rows_are_joined_once_for_features_and_labels(spark, tmp_path):
    df = make_encoded_skus(spark, 200)
    store = Versions(spark, str(tmp_path))
    ExitModel.train(DUMMIES_ONLY, Boosted(trees=2), df, ENCODING).save(store)
    summary = explain.summarise_losses(
        explain.permutation_losses(ExitModel.load(store), df)
    )
    assert get_physical_plan(summary).count("SortMergeJoin") == 1
