"""Fitted models converge to their optimum or generalise to held-out SKUs."""

import numpy as np
import pytest

from shelflife.evaluation.metrics import compute_per_class_metrics
from shelflife.models import explain, queries
from shelflife.sources.store import Table
from tests.support import as_pandas, build_feature_matrix, roc_auc


def fit_weights_and_gradient(spark, query, data_dir, output_dir):
    """Fit a model and return its saved weights and the mean log-likelihood gradient at them, both intercept first."""
    scores = as_pandas(query(spark, data_dir, str(output_dir)).fillna("")).set_index(
        "sku_id"
    )
    scaled_features = build_feature_matrix(data_dir, "normalize_predictors")
    assert sorted(scores.index) == sorted(scaled_features.index)
    coefficients = dict(Table(spark, f"{output_dir}/coefficients").read().collect())
    weights = np.array(
        [coefficients[name] for name in [explain.INTERCEPT, *scaled_features.columns]]
    )
    design_matrix = np.column_stack(
        [np.ones(len(scores)), scaled_features.loc[scores.index]]
    )
    assert np.allclose(scores.p_exited, (1 + np.tanh(design_matrix @ weights / 2)) / 2)
    return weights, (
        (scores.exited == "exited") - scores.p_exited
    ).to_numpy() @ design_matrix / len(scores)


def test_linear_model_coefficients_match_elastic_net(spark, awkward_dir, tmp_path):
    queries.elastic_net_exit_model(spark, awkward_dir, str(tmp_path))
    stored = dict(Table(spark, f"{tmp_path}/coefficients").read().collect())
    assert dict(
        queries.linear_model_coefficients(spark, awkward_dir).collect()
    ) == pytest.approx(stored, abs=1e-4)


def test_per_class_metrics_match_known_confusion_matrix(spark):
    confusion_counts = [
        ("exited", 0.9, 28),
        ("exited", 0.1, 201),
        ("active", 0.9, 1),
        ("active", 0.1, 5_911),
    ]
    scores = spark.createDataFrame(
        confusion_counts, "truth STRING, p_exited DOUBLE, n INT"
    )
    scores = scores.selectExpr("*", "EXPLODE(ARRAY_REPEAT('final', n)) AS config")
    actual = {
        row.event_class: row[2:6]
        for row in compute_per_class_metrics(scores, ["config"]).collect()
    }
    assert actual["active"] == pytest.approx((0.967, 0.967, 1.0, 0.983), abs=5e-4)
    assert actual["exited"] == pytest.approx((0.967, 0.966, 0.122, 0.217), abs=5e-4)
