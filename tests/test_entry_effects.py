"""Test platform entry, entry effects and survival curves on small datasets with hand-computed results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from shelflife.analysis.queries import (
    cross_seller_spillover,
    entry_effect_estimate,
    exit_survival_curve,
)
from shelflife.panel.queries import platform_entry_job
from tests.support import as_pandas, run_sql_definition, write_input

LOAD_DATE = date(2023, 3, 31)

# A third-party seller lists in brand m before the platform. The platform enters brand f in February and never enters n.
SKUS = [
    ("platform_m", 1, "m", "1", "1", "2023-03-15", None),
    ("early", 2, "m", "1", "1", "2023-03-05", "2023-03-20"),
    ("april", 2, "m", "1", "1", None, "2023-04-02"),
    ("platform_f", 1, "f", "1", "1", "2023-02-25", None),
    ("february", 2, "f", "1", "1", None, None),
    ("gone", 2, "n", "1", "1", None, "2023-03-10"),
    ("late", 2, "n", "1", "1", "2023-03-12", None),
]


def write_month(input_dir, clicks=(), orders=()):
    write_input(input_dir, "sku_raw", SKUS)
    write_input(
        input_dir, "click_raw", [(*click, "app", None, LOAD_DATE) for click in clicks]
    )
    rows = [
        ("o", user, sku, time, seller_type, 1, 1.0, None, LOAD_DATE)
        for sku, user, time, seller_type in orders
    ]
    write_input(input_dir, "order_raw", rows)
    return str(input_dir)


def make_noon_timestamp(day):
    return f"2023-03-{day:02d} 12:00:00"


def test_platform_entry_can_lag_first_seller_entry(spark, tmp_path):
    lags = {
        row.sku_id: row.space_lag_days
        for row in platform_entry_job(spark, write_month(tmp_path)).collect()
    }
    assert (lags["early"], lags["february"], lags["late"]) == (10, 0, None)


def test_recovers_known_effect_from_synthetic_data(spark, tmp_path):
    sku_params = {
        "early": (5, 5, 15),
        "april": (9, 1, 15),
        "february": (4, 1, 1),
        "late": (7, 12, 99),
    }
    clicks = [
        (sku, "u", make_noon_timestamp(day))
        for sku, (baseline, first_day, entry_day) in {
            **sku_params,
            "gone": (3, 1, 99),
        }.items()
        for day in range(first_day, 32)
        for _ in range(baseline + day % 7 - 3 * (day >= entry_day))
    ]
    actual = (
        entry_effect_estimate(spark, write_month(tmp_path, clicks))
        .where("outcome = 'n_clicks'")
        .first()
    )
    assert actual[1:] == pytest.approx((5, 3, 2, -3, 0), abs=1e-6)


def test_effect_matches_two_way_fixed_effects_regression(spark, awkward_dir):
    days = as_pandas(run_sql_definition(awkward_dir, "listed_days")).fillna(
        {"sku_id": ""}
    )
    variables = pd.concat(
        [
            days[["units_sold", "n_clicks", "after_entry"]],
            pd.get_dummies(days.day_of_month),
        ],
        axis=1,
    )
    demeaned = (
        variables.astype(float) - variables.groupby(days.sku_id).transform("mean")
    ).to_numpy()
    *outcomes, treatment = (
        demeaned[:, :3]
        - demeaned[:, 4:] @ np.linalg.lstsq(demeaned[:, 4:], demeaned[:, :3])[0]
    ).T
    actual = {
        row.outcome: (row.effect, row.std_err)
        for row in entry_effect_estimate(spark, awkward_dir).collect()
    }
    for name, outcome in zip(("units_sold", "n_clicks"), outcomes):
        effect = treatment @ outcome / (treatment @ treatment)
        scores = (
            pd.Series(treatment * (outcome - effect * treatment))
            .groupby(days.product_space)
            .sum()
        )
        std_err = np.sqrt(scores @ scores * len(scores) / (len(scores) - 1)) / (
            treatment @ treatment
        )
        assert actual[name] == pytest.approx((effect, std_err))


def test_skus_are_at_risk_only_while_listed(spark, tmp_path):
    curves = {
        tuple(row[:2]): row[2:]
        for row in exit_survival_curve(spark, write_month(tmp_path)).collect()
    }
    assert [curves[0, day][0] for day in (4, 5, 10, 11, 12, 15)] == [2, 3, 3, 2, 3, 1]
    assert [curves[1, day][0] for day in (1, 14, 15, 20, 21)] == [1, 1, 3, 3, 2]
    assert {key for key, stats in curves.items() if stats[1]} == {(0, 10), (1, 20)}
    assert (curves[0, 31][3], curves[1, 31][3]) == pytest.approx((2 / 3, 2 / 3))


def test_spillover_counts_only_purchases_at_or_after_first_view(spark, tmp_path):
    clicks = [
        ("early", user, make_noon_timestamp(10))
        for user in ("at_once", "before", "both", "both", None)
    ]
    orders = [
        ("platform_m", user, make_noon_timestamp(day), 1)
        for user, day in (("at_once", 10), ("before", 9), ("both", 11))
    ]
    orders += [
        ("april", "both", make_noon_timestamp(12), 2),
        ("april", "before", make_noon_timestamp(12), 1),
    ]
    spillover_df = cross_seller_spillover(spark, write_month(tmp_path, clicks, orders))
    actual = {tuple(row[:2]): row[2:] for row in spillover_df.collect()}
    assert actual.pop(("m_1_1", 2)) == (3, 1, 2, 1, 2 / 3)
    assert actual == dict.fromkeys(
        [("m_1_1", 1), ("f_1_1", 1), ("f_1_1", 2)], (0, 0, 0, 0, None)
    )
