"""Loads, merges and streams count every row once, whatever the batches and wherever they stop."""

import random
import time
from datetime import date
from unittest.mock import patch

import pytest

from shelflife.ingest import queries as ingest
from shelflife.ingest.lines import (
    FEED_FIELDS,
    find_malformed_lines,
    get_rejected_lines,
    split_lines,
)
from shelflife.ingest.live_panel import LivePanel
from shelflife.ingest.loading import load_lines, get_quarantine_table
from shelflife.panel.logs import clean_orders
from shelflife.panel.market import Market
from shelflife.sources.files import Location
from shelflife.sources.inputs import literal_table, read_input, stream_input
from shelflife.sources.scratch import run_folder
from shelflife.sources.store import Table
from shelflife.streaming import queries as streaming
from shelflife.streaming.jobs import (
    entry_lookup,
    start_entry_flags,
    start_idle_streaks,
    third_party_sku_lookup,
)
from shelflife.streaming.lookups import resident_lookup
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_input_rows,
    get_physical_plan,
    session_settings,
    stopping_at_commit,
    write_input,
)


def test_a_file_that_arrives_in_parts_and_then_again_is_loaded_once(
    spark, awkward_dir, tmp_path
):
    lines = read_input(spark, awkward_dir, "csv_lines")
    folder = str(tmp_path)
    load_lines(lines.filter("line_no < 50"), "order", folder)
    with stopping_at_commit("order_quarantine"):
        load_lines(lines, "order", folder)
    load_lines(lines, "order", folder)
    loaded = load_lines(
        lines.withColumn("line_id", lines.line_id + 10_000), "order", folder
    )

    columns = ["line_id", *(field.name for field in FEED_FIELDS["order"])]
    assert_same_rows(
        loaded.select(*columns), run_sql_definition(awkward_dir, "order_csv_ingest")
    )
    rejected = get_quarantine_table(spark, "order", folder).read().collect()
    assert {row.reason for row in rejected} == {"bad_quote", "field_count"}
    assert (
        loaded.count() + len(rejected)
        == lines.filter("feed = 'order' AND line_no > 1 AND line_text != ''").count()
    )


@pytest.mark.parametrize("feed", FEED_FIELDS)
def test_one_match_finds_all_lines_that_splitting_rejects(
    spark, medium_dir, awkward_dir, feed
):
    lines = read_input(spark, medium_dir, "csv_lines").union(
        read_input(spark, awkward_dir, "csv_lines")
    )
    expected = get_rejected_lines(split_lines(lines), feed).toArrow()
    assert expected.num_rows > 0
    assert_same_rows(
        get_rejected_lines(split_lines(find_malformed_lines(lines, feed)), feed),
        expected,
    )


def test_new_lines_under_an_old_file_name_are_loaded(spark, tmp_path):
    columns = (
        "line_id LONG, feed STRING, file_name STRING, line_no INT, line_text STRING"
    )
    for line_id, sku in enumerate("aba"):
        lines = [
            (2 * line_id, "sku", "sku.csv", 2, f"{sku},2,b,1,1,,"),
            (2 * line_id + 1, "sku", "sku.csv", 3, sku),
        ]
        loaded = load_lines(literal_table(spark, lines, columns), "sku", str(tmp_path))
    assert sorted(row.sku_id for row in loaded.collect()) == ["a", "b"]
    assert get_quarantine_table(spark, "sku", str(tmp_path)).read().count() == 2


@pytest.mark.parametrize(
    "query, last_written",
    [
        (streaming.stream_click_daily, "output"),
        (streaming.stream_sku_day_activity, "output"),
        (streaming.stream_order_entry_flags, "output"),
        (streaming.stream_idle_streaks, "output"),
        (ingest.click_csv_ingest, "click_quarantine"),
    ],
)
def test_streams_survive_any_arrival_order_and_a_stop(
    spark, awkward_dir, tmp_path, query, last_written
):
    source = str(tmp_path / "source")
    output = str(tmp_path / "output")
    write_input(source, "sku_raw", read_input_rows(awkward_dir, "sku_raw"))

    def deliver(part):
        for table in ("order_raw", "click_raw", "csv_lines"):
            rows = read_input_rows(awkward_dir, table)
            random.Random(5).shuffle(rows)
            write_input(source, table, rows[part::3], f"part-{part}")

    deliver(0)
    query(spark, source, output)
    deliver(1)
    with stopping_at_commit(last_written):
        query(spark, source, output)
    deliver(2)
    assert_same_rows(
        query(spark, source, output), run_sql_definition(awkward_dir, query.__name__)
    )


def test_a_batch_that_was_stored_just_before_a_stop_is_not_counted_again(
    spark, awkward_dir, tmp_path
):
    source = str(tmp_path / "source")
    output = str(tmp_path / "output")
    clicks = read_input_rows(awkward_dir, "click_raw")
    write_input(source, "click_raw", clicks[::2], "first")
    with stopping_at_commit("output", publish_first=True):
        streaming.stream_click_daily(spark, source, output)
    write_input(source, "click_raw", clicks[1::2], "second")
    assert_same_rows(
        streaming.stream_click_daily(spark, source, output),
        run_sql_definition(awkward_dir, "click_daily"),
    )


def test_a_running_stream_splits_a_streak_when_a_late_click_arrives(spark, tmp_path):
    source = str(tmp_path / "source")
    table = Table(spark, str(tmp_path / "streaks"))
    write_input(source, "sku_raw", [("s1", 2, "b", "1", "1", None, None)])
    write_input(source, "order_raw", [])
    write_input(source, "click_raw", [])
    logs = streaming.order_stream(spark, source), streaming.click_stream(spark, source)
    with third_party_sku_lookup(Market(spark, source).skus) as watched:
        running = start_idle_streaks(*logs, watched, table, interval="1 second")
        scratch = Location(spark, run_folder(spark))
        scratch_tables = scratch.names(r"[\w-]+")
        try:
            assert table.read().collect() == [("s1", 0, None, 31)]
            for day, expected in ((25, ("s1", 1, 25, 24)), (10, ("s1", 2, 25, 14))):
                click = (
                    "s1",
                    "u1",
                    f"2023-03-{day} 08:00:00",
                    "app",
                    None,
                    date(2023, 3, 26),
                )
                write_input(source, "click_raw", [click], f"day-{day}")
                deadline = time.monotonic() + 300
                while table.read().collect() != [expected]:
                    assert time.monotonic() < deadline
                    running.processAllAvailable()
            assert scratch.names(r"[\w-]+") == scratch_tables
        finally:
            running.stop()


def test_a_lookup_shuffles_only_the_keys_of_a_batch_and_is_released(spark, as_if_large):
    keyed = spark.range(1_000).selectExpr("NULLIF(id, 0) AS key", "id AS value")
    batch = spark.range(300).selectExpr("NULLIF(id % 3, 0) AS key")
    with resident_lookup(keyed, ["key"]) as lookup:
        wanted = lookup.wanted_by(batch)
        above_the_cache, found, _ = get_physical_plan(wanted).partition(
            "InMemoryTableScan"
        )
        assert (
            found
            and "Exchange" not in above_the_cache
            and "Sort" not in above_the_cache
        )
        assert dict(wanted.collect()) == {None: 0, 1: 1, 2: 2}
    assert not lookup.partitioned.storageLevel.useMemory


def test_forty_micro_batches_leave_few_live_folders_and_no_scratch_tables(
    spark, tmp_path
):
    source = str(tmp_path / "source")
    table = Table(spark, str(tmp_path / "flags"))
    write_input(source, "sku_raw", [("s1", 2, "b", "1", "1", None, None)])
    for number in range(40):
        order = (
            f"o{number}",
            "u1",
            "s1",
            "2023-03-05 08:00:00",
            2,
            number,
            1.0,
            None,
            date(2023, 3, 5),
        )
        write_input(source, "order_raw", [order], f"part-{number}")
    orders = clean_orders(stream_input(spark, source, "order_raw", files_per_batch=1))
    with entry_lookup(Market(spark, source).master) as master:
        scratch = Location(spark, run_folder(spark))
        scratch_tables = scratch.names(r"[\w-]+")
        start_entry_flags(orders, master, table).awaitTermination()
    assert table.note()["batch_id"] == 39 and scratch.names(r"[\w-]+") == scratch_tables
    # The empty start, two compactions of sixteen batches each, and the eight batches since.
    assert len(table.current()) == 11
    assert sorted(row.quantity for row in table.read().collect()) == list(range(40))


def test_a_stopped_merge_leaves_a_whole_panel_and_resumes(spark, awkward_dir, tmp_path):
    market = Market(spark, awkward_dir)
    folder = str(tmp_path)
    with stopping_at_commit("panel", skip=1):
        ingest.panel_delivery_upsert(spark, awkward_dir, folder, cutoff="2023-03-26")
    panel = LivePanel(folder, market.skus)
    assert max(panel.merged_dates()) == "2023-03-25"

    panel.merge(market.orders, market.clicks, ["2023-03-29", "2023-03-02"])
    panel.catch_up(market.orders, market.clicks, cutoff="2023-03-01")
    panel.merge(market.orders, market.clicks, ["2023-03-26"])
    assert_same_rows(
        panel.read(), run_sql_definition(awkward_dir, "panel_delivery_upsert")
    )


def test_a_merge_scans_only_the_visitors_of_the_days_that_it_touches(spark, tmp_path):
    source = str(tmp_path / "source")
    write_input(source, "sku_raw", [("s1", 2, "b", "1", "1", None, None)])
    write_input(source, "order_raw", [])
    visits = [("u1", 11, 11), ("u1", 12, 12), ("u1", 12, 20), ("u2", 12, 20)]
    clicks = [
        ("s1", user, f"2023-03-{day} 08:00:00", "app", None, date(2023, 3, load))
        for user, day, load in visits
    ]
    write_input(source, "click_raw", clicks)
    market = Market(spark, source)
    panel = LivePanel(str(tmp_path / "live"), market.skus)
    panel.merge(market.orders, market.clicks, ["2023-03-11", "2023-03-12"])
    with patch.object(panel, "visitors", wraps=panel.visitors) as visitors:
        panel.merge(market.orders, market.clicks, ["2023-03-20"])
    visitors.assert_called_once_with([12])
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "EqualTo(day_of_month,12)"
            in get_physical_plan(panel.visitors([12])).partition("PushedFilters")[2]
        )
    assert panel.read().filter("day_of_month = 12").select(
        "n_clicks", "n_clickers"
    ).collect() == [(3, 2)]


def test_a_catalogue_delivery_applies_whole_and_once(spark, awkward_dir, tmp_path):
    folder = str(tmp_path / "stored")
    with stopping_at_commit("stored", skip=1):
        ingest.catalogue_delivery_upsert(spark, awkward_dir, folder)
    before = Table(spark, folder).read().drop("row_origin", "line_id")
    assert_same_rows(before, run_sql_definition(awkward_dir, "sku_cleaning_job"))
    for _ in range(2):
        after = ingest.catalogue_delivery_upsert(spark, awkward_dir, folder)
        assert_same_rows(
            after, run_sql_definition(awkward_dir, "catalogue_delivery_upsert")
        )
