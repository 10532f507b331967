"""Test that gradient boosting on blocks of binned rows produces the same trees as MLlib."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import IllegalArgumentException
from pyspark.ml.classification import GBTClassifier

from shelflife.models import boosting, explain
from shelflife.models.boosting_draws import RandomDraws
from shelflife.models.fitting import SINGLE_CLASS_WARNING, ExitModel
from shelflife.models.learners import Boosted
from shelflife.models.recipes import DUMMIES_ONLY
from shelflife.session import ROWS_PER_TASK_KEY
from shelflife.sources.store import Versions
from tests.encoded_skus import ENCODING, make_encoded_skus
from tests.support import as_pandas, session_settings

N_SKUS = 12_000
SAMPLED_SETTINGS = Boosted(trees=18, features_per_split=7, bins=32, learning_rate=0.2)
DEEP_TREE_SETTINGS = Boosted(trees=2, depth=4, row_share=1.0, min_split_gain=0.02)


def train_on_blocks(settings, rows):
    with session_settings(rows.sparkSession, {ROWS_PER_TASK_KEY: "100"}):
        with patch.object(GBTClassifier, "fit", side_effect=AssertionError):
            return ExitModel.train(DUMMIES_ONLY, settings, rows, ENCODING)


def predict_probabilities(model, rows):
    return as_pandas(model.score(rows)).sort_values("sku_id").p_exited


def train_block_and_mllib_models(settings, rows, model_dir):
    """Train, save and reload a block-based model and an MLlib model, returned in that order."""

    def save_and_reload(model):
        store = Versions(rows.sparkSession, str(model_dir))
        model.save(store)
        return ExitModel.load(store)

    block_model = save_and_reload(train_on_blocks(settings, rows.repartition(5)))
    return block_model, save_and_reload(
        ExitModel.train(DUMMIES_ONLY, settings, rows, ENCODING)
    )


def get_splits_by_path(spark, model):
    nodes = {
        (node.treeID, node.id): node
        for node in explain.tree_nodes(spark, model).collect()
    }
    stack = [
        (str(tree_id), node)
        for (tree_id, node_id), node in nodes.items()
        if node_id == 0
    ]
    splits = {}
    while stack:
        path, node = stack.pop()
        if node.leftChild >= 0:
            splits[path] = node
            stack += [
                (f"{path} {side}", nodes[node.treeID, node[side]])
                for side in ("leftChild", "rightChild")
            ]
    return splits


@pytest.fixture(scope="module")
def rows(spark):
    return make_encoded_skus(spark, N_SKUS, missing_share=0.1).localCheckpoint()


@pytest.fixture(scope="module")
def models(rows, tmp_path_factory):
    return train_block_and_mllib_models(
        SAMPLED_SETTINGS, rows, tmp_path_factory.mktemp("boosted")
    )


def test_block_boosting_scores_match_mllib(models, rows):
    np.testing.assert_allclose(
        *(predict_probabilities(model, rows) for model in models), rtol=0, atol=1e-10
    )


def test_deep_trees_match_mllib_except_for_tied_split_gains(spark, rows, tmp_path):
    actual, expected = (
        get_splits_by_path(spark, model)
        for model in train_block_and_mllib_models(DEEP_TREE_SETTINGS, rows, tmp_path)
    )
    assert actual.keys() == expected.keys()
    for path, node in actual.items():
        node_stats = (
            [n.rawCount, n.gain, *n.impurityStats] for n in (node, expected[path])
        )
        np.testing.assert_allclose(*node_stats, rtol=1e-10)
    # Two features tie exactly at one node, and floating-point rounding breaks the tie in MLlib.
    assert (
        sum(node.split[:2] != expected[path].split[:2] for path, node in actual.items())
        <= 1
    )


def test_warns_on_single_class_and_rejects_out_of_range_setting(rows):
    active = rows.where("exited = 'active'")
    settings = Boosted(trees=2)
    model = train_on_blocks(settings, active)
    assert model.warnings == [SINGLE_CLASS_WARNING]
    expected = predict_probabilities(
        ExitModel.train(DUMMIES_ONLY, settings, active, ENCODING), rows
    )
    np.testing.assert_allclose(
        predict_probabilities(model, rows), expected, rtol=0, atol=1e-10
    )
    with pytest.raises(IllegalArgumentException, match="stepSize"):
        train_on_blocks(Boosted(learning_rate=7), rows)


def test_split_gains_match_mllib(spark, models):
    actual, expected = (explain.split_gains(spark, model) for model in models)
    assert actual == pytest.approx(expected, rel=1e-9)


def test_reloaded_model_scores_unseen_rows_and_duplicates_consistently(spark, models):
    unseen_df = make_encoded_skus(spark, 300, missing_share=0.3, seed=1)
    actual, expected = (
        predict_probabilities(
            model, unseen_df.union(unseen_df).repartition(3)
        ).to_numpy()
        for model in models
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-10)
    assert (actual[::2] == actual[1::2]).all() and models[0].score(
        unseen_df.where("sku_id IS NULL")
    ).collect() == []


def test_speculative_splits_build_most_trees_in_one_pass_without_changing_scores(rows):
    def count_passes_and_score():
        with patch.object(
            boosting._TreeBuilder,
            "_sums",
            autospec=True,
            side_effect=boosting._TreeBuilder._sums,
        ) as sums_spy:
            model = train_on_blocks(settings, rows)
        return sums_spy.call_count, predict_probabilities(model, rows)

    settings = Boosted(trees=10)
    n_passes, actual = count_passes_and_score()
    assert n_passes <= 1.3 * settings.trees
    with patch.object(boosting, "_GUESSES", 0):
        n_passes, expected = count_passes_and_score()
    assert n_passes == 2 * settings.trees
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)


@pytest.mark.parametrize("trees", [1, 8, 21])
def test_row_sample_masks_are_packed_as_one_bit_per_tree(spark, trees):
    settings = Boosted(trees=trees)
    unpacked_sql = ", ".join(
        f"RAND({settings.seed + tree + 1}) < {settings.row_share}D"
        for tree in range(trees)
    )
    masks_df = spark.range(0, 200, 1, 3).selectExpr(
        RandomDraws(spark, settings, 5).rows(), f"ARRAY({unpacked_sql})"
    )
    actual, expected = map(np.array, zip(*masks_df.collect()))
    np.testing.assert_array_equal(
        actual, np.packbits(expected, axis=1, bitorder="little")
    )
