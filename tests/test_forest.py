"""A large random forest is trained and stored in partitions, and its scores match direct tree traversal."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from shelflife.models import explain, forest
from shelflife.models.curves import FeatureBins
from shelflife.models.fitting import ExitModel
from shelflife.models.forest import PartitionedForest
from shelflife.models.learners import Forest
from shelflife.models.recipes import SCALED_ONLY
from shelflife.session import ROWS_PER_TASK_KEY
from shelflife.sources.store import Versions
from tests.encoded_skus import ENCODING, make_encoded_skus
from tests.support import as_pandas, roc_auc, session_settings

SETTINGS = Forest(trees=12, depth=9, min_leaf_rows=3, bins=32)
N_SKUS = 2_500


def train(spark, df):
    with session_settings(spark, {ROWS_PER_TASK_KEY: "1000"}):
        return ExitModel.train(SCALED_ONLY, SETTINGS, df, ENCODING)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    store = Versions(spark, str(tmp_path_factory.mktemp("forest")))
    train(spark, make_encoded_skus(spark, N_SKUS)).save(store)
    return ExitModel.load(store)


def branches(fitted):
    return {
        (row.tree, row.node): np.frombuffer(row.nodes, "<i4").reshape(4, -1).T
        for row in fitted.branches.collect()
    }


def test_only_top_nodes_are_held_in_memory_and_subtree_row_counts_are_bounded(model):
    fitted = model.fitted
    assert isinstance(fitted, PartitionedForest) and fitted.n_trees == SETTINGS.trees
    subtrees = branches(fitted)
    assert 20 * len(fitted.trunks) < sum(map(len, subtrees.values()))
    assert (
        max(
            fitted.trunks[tree, node // 2]["n_right" if node % 2 else "n_left"]
            for tree, node in subtrees
        )
        <= 1_000
    )
    assert {
        split["n_left"] + split["n_right"]
        for split in fitted.trunks.values()
        if split["node"] == 1
    } == {N_SKUS}


def test_informative_features_rank_first_and_constant_feature_has_zero_gain(
    spark, model
):
    ranked = sorted(explain.gain_ranking(spark, model, top=None).collect())
    assert {row.feature for row in ranked[:2]} == set(ENCODING.names[:2])
    assert ranked[-1][1:] == (ENCODING.names[-1], 0)


def test_forest_is_independent_of_row_order_and_batch_size(spark, model, monkeypatch):
    monkeypatch.setattr(forest, "_ROWS_PER_WAVE", 7 * N_SKUS)
    retrained = train(spark, make_encoded_skus(spark, N_SKUS).repartition(5)).fitted
    assert retrained.trunks == model.fitted.trunks
    np.testing.assert_equal(branches(retrained), branches(model.fitted))


def test_each_split_maximises_gini_decrease_over_candidate_features():
    rng = np.random.default_rng(0)
    bins = rng.integers(6, size=(200, 9), dtype=np.uint8)
    labels = rng.integers(2, size=200)
    weights = rng.integers(1, 4, size=200)
    nodes = np.arange(200) % 7
    splitter = forest._SplitFinder(
        FeatureBins([np.arange(5.0)] * 9), depth=5, min_leaf_rows=12, seed=1
    )
    candidates = splitter._choices(0, 1, 0, 7)
    best = splitter._best(
        splitter._counts(bins, np.arange(200), labels + 2 * weights, nodes, candidates),
        candidates,
        0,
    )

    def impurity(mask):
        positive_rate = np.average(labels[mask], weights=weights[mask])
        return weights[mask].sum() * 2 * positive_rate * (1 - positive_rate)

    for node, features in enumerate(candidates[0]):
        node_mask, decreases = nodes == node, {}
        for feature, threshold in (
            (feature, threshold) for feature in features for threshold in range(5)
        ):
            child_masks = node_mask & (bins[:, feature] <= threshold), node_mask & (
                bins[:, feature] > threshold
            )
            if min(weights[mask].sum() for mask in child_masks) >= 12:
                decreases[feature, threshold] = impurity(node_mask) - sum(
                    map(impurity, child_masks)
                )
        assert best["decrease"][node] == pytest.approx(max(decreases.values()))
        assert best["decrease"][node] == pytest.approx(
            decreases[best["feature"][node], best["cut"][node]]
        )


def test_scores_match_direct_tree_traversal(spark, model, monkeypatch):
    fitted = model.fitted
    subtrees = branches(model.fitted)

    def predict_tree(tree, bins):
        node = 1
        while split := fitted.trunks.get((tree, node)):
            if not split["decrease"]:
                return split["vote"]
            node = 2 * node + int(bins[split["feature"]] > split["cut"])
        (feature, threshold, left, vote), depth = (
            subtrees[tree, node][0],
            node.bit_length() - 1,
        )
        while left >= 0:
            (feature, threshold, left, vote), depth = (
                subtrees[tree, node][left + (bins[feature] > threshold)],
                depth + 1,
            )
        assert depth <= SETTINGS.depth
        return vote

    monkeypatch.setattr(forest, "_ROWS_PER_WAVE", 3_000)
    monkeypatch.setattr(forest, "_BLOCKS_PER_LANE", 2)
    df = make_encoded_skus(spark, 300, missing_share=0.02, seed=1)
    scores = as_pandas(
        model.score(df.union(df)).withColumn("inputs", model.recipe.prepared())
    )
    assert (
        set(Counter(scores.sku_id).values()) == {2}
        and scores.groupby("sku_id").p_exited.nunique().max() == 1
    )
    assert (
        scores.p_exited.isna() == np.isnan(np.stack(scores.inputs)).any(axis=1)
    ).all()
    for row in scores.dropna(subset="p_exited").itertuples():
        bins = [*map(np.searchsorted, fitted.steps.thresholds, row.inputs)]
        assert row.p_exited == pytest.approx(
            np.mean([predict_tree(tree, bins) for tree in range(SETTINGS.trees)])
            / 2**30
        )
    assert roc_auc(scores) > 0.9


def test_handles_trees_without_splits_and_empty_input(spark):
    df = make_encoded_skus(spark, N_SKUS).selectExpr(
        "sku_id", "exited", "TRANSFORM(features, value -> 1D) AS features"
    )
    model = train(spark, df)
    (probability,) = {row.p_exited for row in model.score(df).collect()}
    assert probability == pytest.approx(
        df.where("exited = 'exited'").count() / N_SKUS, abs=0.02
    )
    assert model.score(df.limit(0)).collect() == [] and not any(
        explain.split_gains(spark, model).values()
    )


@pytest.mark.parametrize(
    "grove_bytes", [1 << 20, 2_000], ids=["whole_trees", "parts_of_trees"]
)
def test_rows_shuffle_once_per_forest_shard_and_scores_are_unchanged(
    spark, model, monkeypatch, grove_bytes
):
    df = make_encoded_skus(spark, 100, seed=2)
    expected = sorted(model.score(df).collect())
    monkeypatch.setattr(forest, "_MIN_BLOCKS", 3)
    monkeypatch.setattr(forest, "_GROVE_BYTES", grove_bytes)
    with patch.object(forest, "_by", wraps=forest._by) as shuffle_spy:
        assert sorted(model.score(df).collect()) == expected
    (shuffled_bytes,) = (
        shuffle_spy.call_args_list[0].args[0].selectExpr("SUM(LENGTH(steps))").first()
    )
    _, n_shards = model.fitted._groves()
    assert shuffled_bytes == n_shards * 100 * len(ENCODING.names)
    assert n_shards > SETTINGS.trees if grove_bytes == 2_000 else n_shards == 3
