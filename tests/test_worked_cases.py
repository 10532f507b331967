"""Tests on small synthetic one-month datasets with hand-computed results, independent of the SQL definitions."""

import math
from datetime import date

import pytest

from shelflife.features import queries as features
from shelflife.panel import queries as panel
from tests.support import write_input

LOAD_DATE = date(2023, 3, 31)


def make_listing(
    sku_id, seller_type=2, brand="b", size="1", listed=None, delisted=None
):
    return sku_id, seller_type, brand, "1", size, listed, delisted


def order(sku_id, day, price=1.0, quantity=1, seller_type=2, clock="12:00:00"):
    order_time = f"2023-03-{day:02d} {clock}" if day else None
    return "o", "u", sku_id, order_time, seller_type, quantity, price, None, LOAD_DATE


def click(sku_id, day, user_id="u"):
    return sku_id, user_id, f"2023-03-{day:02d} 12:00:00", "app", None, LOAD_DATE


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes one month of input rows, runs a query and collects the result."""

    def run_query(query, listings=(), orders=(), clicks=()):
        for table, rows in (
            ("sku_raw", listings),
            ("order_raw", orders),
            ("click_raw", clicks),
        ):
            write_input(tmp_path, table, rows)
        return query(spark, str(tmp_path)).collect()

    return run_query


def test_null_seller_type_gives_null_entry_and_counts_under_both_types(run):
    listings = [
        make_listing("a", 2, "open"),
        make_listing("b", None, "open", listed="2023-03-04"),
        make_listing("c", None, "open"),
        make_listing("d", 2, "entered", listed="2023-03-02"),
        make_listing("e", 1, "entered", listed="2023-03-09"),
        make_listing("f", 1, "undated"),
    ]
    columns = [
        "space_class",
        "space_entered",
        "space_entry_day",
        "space_skus",
        "space_t1_skus",
        "space_t2_skus",
    ]
    spaces = run(panel.product_space_profile, listings)
    assert {row.product_space: [row[name] for name in columns] for row in spaces} == {
        "open_1_1": [None, None, None, 3, 1, 2],
        "entered_1_1": ["Combination", 1, 2, 2, 1, 1],
        "undated_1_1": ["Only Type 1", 0, None, 1, 1, 0],
    }


def test_duplicate_listing_fans_out_orders_and_conflicting_listing_is_dropped(run):
    listings = [
        make_listing("twice"),
        make_listing("twice"),
        make_listing("unsold"),
        make_listing("torn"),
        make_listing("torn", brand="c"),
    ]
    orders = [order("twice", 5, 10.0, 1), order("twice", 5, 20.0, 3), order("torn", 5)]
    merged = run(
        panel.sku_order_merge_job,
        listings,
        [*orders, order("unsold", 5, seller_type=1)],
    )
    assert sorted(
        (row.sku_id, row.quantity, row.units_sold, row.day_price) for row in merged
    ) == [
        ("twice", 1, 8, 15.0),
        ("twice", 1, 8, 15.0),
        ("twice", 3, 8, 15.0),
        ("twice", 3, 8, 15.0),
        ("unsold", None, 0, None),
    ]
    assert {row.sku_id: row.log_units_sold for row in merged} == pytest.approx(
        {"twice": math.log(9), "unsold": 0}
    )


def test_after_entry_flag_starts_at_midnight_and_is_null_without_order_time(run):
    listings = [
        make_listing("rival"),
        make_listing("own", 1, listed="2023-03-10"),
        make_listing("alone", brand="c"),
    ]
    orders = [
        order("rival", 9, clock="23:59:59"),
        order("rival", 10, clock="00:00:00"),
        order("rival", None),
        order("alone", None),
    ]
    merged = run(panel.sku_order_merge_job, listings, orders)
    assert {
        (row.sku_id, row.day_of_month): row.after_entry
        for row in merged
        if row.order_id
    } == {
        ("rival", 9): 0,
        ("rival", 10): 1,
        ("rival", None): None,
        ("alone", None): 0,
    }


def test_prices_forward_fill_before_backfill_and_zero_is_valid(run):
    orders = [
        order("a", 3, 8.0),
        order("a", 12, None),
        order("a", 20, 0.0),
        order("b", None, 5.0),
    ]
    daily_prices = run(
        panel.daily_price_fill, [make_listing("a"), make_listing("b")], orders
    )
    assert [tuple(row[2:]) for row in sorted(daily_prices)] == [
        *[(8.0, "later", 3)] * 2,
        (8.0, "observed", 3),
        *[(8.0, "earlier", 3)] * 16,
        (0.0, "observed", 20),
        *[(0.0, "earlier", 20)] * 11,
        *[(None, "none", None)] * 31,
    ]


def test_price_deciles_break_ties_by_sku_id_with_nulls_last(run):
    listings = [
        make_listing("B"),
        make_listing("a"),
        make_listing(None),
        make_listing("c", size="2"),
        make_listing("own", 1),
        make_listing("unsold"),
    ]
    orders = [
        order("B", 1, 5.0000001),
        order("a", 1, 5.0),
        order(None, 1, 5.0),
        order("own", 1, 0.5, seller_type=1),
    ]
    orders += [order("c", 1, 9.0), order("c", 19, 1.0)]
    # The larger product space has 93 rows in buckets of 10, 10, 10, 9, ...; day-1 rows are at offsets 0, 31 and 62.
    # The product space of SKU c has 31 rows in buckets of 4, 3, 3, ...; its day-1 row is at offset 13.
    # The brand has 124 rows in buckets of 13, 13, 13, 13, 12, ...; c's 13 low-price days sort first,
    # so day-1 rows are at offsets 13, 44, 75 and 106.
    assert {
        row.sku_id: tuple(row[1:])
        for row in run(features.price_deciles, listings, orders)
    } == {
        "B": (1, 2, 2),
        "a": (4, 4, 4),
        None: (7, 6, 6),
        "c": (5, 9, 9),
    }


def test_idle_streak_resets_on_click_or_delisting_but_not_on_returned_sale(run):
    listings = [make_listing("a", delisted="2023-03-10")]
    orders = [order("a", 5, quantity=2), order("a", 5, quantity=-2), order("a", 8)]
    daily_streaks = sorted(
        run(features.idle_streak_daily, listings, orders, [click("a", 3)])
    )
    assert [row.idle_streak for row in daily_streaks] == [
        1,
        2,
        0,
        1,
        2,
        3,
        4,
        0,
        1,
        2,
        *[0] * 21,
    ]
    assert {row.max_idle_streak for row in daily_streaks} == {4}


def test_page_refreshes_count_as_clicks_and_unknown_users_as_one_distinct_user(run):
    clicks = [
        click("a", 1, user_id) for user_id in ("u1", " u1\t", "U1", None, "U", "-")
    ] + [click("A", 1)]
    assert sorted(map(tuple, run(panel.click_daily, clicks=clicks))) == [
        ("A", 1, 1, 1),
        ("a", 1, 6, 3),
    ]
