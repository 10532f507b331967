"""SKU histories build their per-day maps with few shuffles, using null-safe joins on SKU ID and seller type."""

import re

import pytest

from shelflife.panel import history
from shelflife.sources.inputs import literal_table
from tests.support import get_physical_plan


@pytest.fixture
def with_days(spark, as_if_large):
    skus = [("a", 2, 2), ("b", None, 1), (None, 1, 1), ("idle", 2, 1), ("idle", 2, 1)]
    orders = [
        ("a", 2, 3, 1, 10.0),
        ("a", 2, 3, 2, 20.0),
        ("a", 2, None, 7, 70.0),
        ("a", 1, 4, 5, 50.0),
        ("a", None, 5, 5, 50.0),
        ("b", None, 6, None, 8.0),
        ("b", 2, 7, 5, 50.0),
        (None, 1, 8, 4, None),
    ]
    clicks = [
        ("a", "u", 3),
        ("a", "u", 3),
        ("a", None, 3),
        ("a", "u", None),
        (None, "u", 9),
        ("unlisted", "u", 1),
    ]
    sales = history.with_sales(
        literal_table(spark, skus, "sku_id STRING, seller_type INT, n_listings LONG"),
        literal_table(
            spark,
            orders,
            "sku_id STRING, seller_type INT, day_of_month INT, quantity INT, final_unit_price DOUBLE",
        ),
    )
    return history.with_clicks(
        sales,
        literal_table(spark, clicks, "sku_id STRING, user_id STRING, day_of_month INT"),
    )


def test_orders_join_on_sku_and_seller_type_and_clicks_on_sku(with_days):
    assert with_days.orderBy("sku_id").collect() == [
        (None, 1, 1, {8: 4}, {}, {9: 1}, {9: 1}),
        ("a", 2, 2, {3: 6}, {3: 15.0}, {3: 3}, {3: 2}),
        ("b", None, 1, {6: 0}, {6: 8.0}, None, None),
        ("idle", 2, 1, None, None, None, None),
        ("idle", 2, 1, None, None, None, None),
    ]


def test_skus_are_shuffled_once_and_day_lists_are_not_shuffled(with_days):
    plan = get_physical_plan(with_days)
    sku_shuffles = 1
    order_shuffles = 2
    click_shuffles = 3
    assert plan.count("Exchange") == sku_shuffles + order_shuffles + click_shuffles
    assert not re.search(r"Exchange.*\n.*partial_collect_list", plan)
