"""Empty or nearly empty months produce empty or trivial results instead of errors."""

from datetime import date

import pytest

from shelflife.ingest.queries import click_csv_ingest, panel_delivery_upsert
from shelflife.panel.queries import panel_build_from_folder
from shelflife.sources.schemas import SCHEMAS
from shelflife.streaming.queries import stream_idle_streaks
from tests.support import assert_same_rows, run_sql_definition, write_input


def write_month(input_dir, **rows_by_table):
    for table in SCHEMAS:
        write_input(input_dir, table, rows_by_table.get(table, []))
    return str(input_dir)


@pytest.mark.parametrize(
    "query", [panel_build_from_folder, panel_delivery_upsert, click_csv_ingest]
)
def test_write_jobs_handle_empty_input_tables(spark, tmp_path, query):
    input_dir = write_month(tmp_path)
    assert_same_rows(
        query(spark, input_dir), run_sql_definition(input_dir, query.__name__)
    )


def test_idle_streak_stream_is_empty_without_tracked_skus(spark, tmp_path):
    input_dir = write_month(
        tmp_path,
        click_raw=[("a", "u", "2023-03-02 10:00:00", "app", None, date(2023, 3, 2))],
    )
    assert stream_idle_streaks(spark, input_dir).isEmpty()
