"""Approximate queries match the exact results within their documented error bounds."""

import numpy as np
import pytest

from shelflife.analysis.queries import approx_panel_quartiles
from shelflife.evaluation.metrics import estimate_roc_auc, compute_metrics
from shelflife.evaluation.queries import approx_roc_auc
from shelflife.features.queries import approx_price_deciles
from shelflife.panel.logs import estimate_clickers
from shelflife.panel.queries import approx_daily_clickers
from tests.support import as_pandas, assert_same_rows, run_sql_definition, roc_auc


def test_small_clicker_counts_are_exact(spark, data_dir):
    actual = approx_daily_clickers(spark, data_dir)
    daily = actual.selectExpr(
        "sku_id", "day_of_month", "n_clicks", "day_clickers AS n_clickers"
    )
    assert_same_rows(daily, run_sql_definition(data_dir, "click_daily"))
    clicks = as_pandas(run_sql_definition(data_dir, "click_cleaning"))[
        ["sku_id", "user_id"]
    ].fillna("")
    monthly = actual.select("sku_id", "month_clickers").fillna("").distinct().collect()
    assert sorted(monthly) == sorted(clicks.groupby("sku_id").user_id.nunique().items())


def test_large_clicker_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    clicks = spark.range(120_000).selectExpr(
        "'hot' AS sku_id", "INT(id % 2) + 1 AS day_of_month", "STRING(id) AS user_id"
    )
    estimates = estimate_clickers(clicks.coalesce(1)).drop("n_clicks")
    for row in estimates.collect():
        assert (row.day_clickers, row.month_clickers) == pytest.approx(
            (60_000, 120_000), rel=0.05
        )
    assert_same_rows(
        estimate_clickers(clicks.union(clicks).repartition(7)).drop("n_clicks"),
        estimates,
    )


def test_price_deciles(spark, data_dir):
    panel = as_pandas(run_sql_definition(data_dir, "balanced_panel_job"))
    panel = panel.query("seller_type == 2").dropna(subset="unit_price")
    panel = panel.fillna({"sku_id": "", "brand_id": ""}).assign(
        price=panel.unit_price.round(6), market=0
    )
    actual = as_pandas(approx_price_deciles(spark, data_dir).fillna(""))
    assert sorted(actual.sku_id) == sorted(set(panel.sku_id))
    for decile_col, group_col in (
        ("price_decile_brand", "brand_id"),
        ("price_decile_overall", "market"),
    ):
        prices = panel.groupby(group_col).price
        group_size = prices.transform("size")
        ranked = panel.assign(
            below=(prices.rank("min") - 1) / group_size,
            up_to=prices.rank("max") / group_size,
        )
        first_day = ranked.query("day_of_month == 1").merge(actual, on="sku_id")
        assert np.allclose(first_day.first_price, first_day.unit_price)
        assert (first_day[decile_col] / 10 >= first_day.below - 0.01).all()
        assert ((first_day[decile_col] - 1) / 10 <= first_day.up_to + 0.01).all()
        assert (
            first_day.groupby([group_col, "price"])[decile_col].nunique() == 1
        ).all()


def test_panel_quartiles(spark, data_dir):
    panel = as_pandas(run_sql_definition(data_dir, "click_panel_job"))
    actual = approx_panel_quartiles(spark, data_dir).collect()
    assert len(actual) == 31 * 4
    for row in actual:
        values = (
            panel[row.column_name][panel.day_of_month == row.day_of_month]
            .dropna()
            .round(6)
        )
        assert (row.n_values, row.min_value, row.max_value) == pytest.approx(
            (len(values), values.min(), values.max())
        )
        for prob, quartile in zip(
            (0.25, 0.5, 0.75), np.round([row.q1, row.q2, row.q3], 6)
        ):
            assert (values == quartile).any()
            assert (values < quartile).mean() <= prob + 0.005 and (
                values <= quartile
            ).mean() >= prob - 0.005


def test_roc_auc(spark, data_dir):
    scores = as_pandas(run_sql_definition(data_dir, "usable_scores")).rename(
        columns={"truth": "exited"}
    )
    actual = {
        (row.workflow, row.config): row
        for row in approx_roc_auc(spark, data_dir).collect()
    }
    candidates = scores.groupby(["workflow", "config"])
    assert actual.keys() == candidates.groups.keys()
    for candidate, group in candidates:
        row = actual[candidate]
        assert (row.n_exited, row.n_active) == (
            group.y.sum(),
            len(group) - group.y.sum(),
        )
        if group.y.nunique() == 1:
            assert row.roc_auc is None
        else:
            assert row.roc_auc == (
                0.5
                if group.p_exited.nunique() == 1
                else pytest.approx(roc_auc(group), abs=0.002)
            )


def test_roc_auc_with_many_scores_concentrated_near_zero(spark):
    scores = spark.range(300_000).selectExpr(
        "1 AS model",
        "IF(id % 12 = 0, 'exited', 'active') AS truth",
        "POW(RAND(1), IF(id % 12 = 0, 20, 60)) AS p_exited",
    )
    exact = compute_metrics(scores, ["model"]).first().roc_auc
    assert exact == pytest.approx(0.75, abs=0.01)
    assert estimate_roc_auc(scores, ["model"]).first().roc_auc == pytest.approx(
        exact, abs=0.002
    )
