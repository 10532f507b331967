"""Tests for the CSV-to-stage-table job: input validation, resuming, and rebuilding on new input."""

from threading import Barrier
from unittest.mock import patch

import pytest

from shelflife.__main__ import main
from shelflife.panel.history import explode_history
from shelflife.panel.queries import (
    click_panel_job,
    panel_build_from_folder,
    sku_cleaning_job,
)
from shelflife.panel.stored import StoredPanel
from shelflife.plans.panel_build import (
    CATALOGUE_STAGE,
    CONTROL_COLUMNS,
    MERGE_STAGE,
    ORDER_STAGE,
    PANEL_STAGE,
    RAW_TABLES,
    SALES_PANEL_STAGE,
    build_panel,
)
from shelflife.sources.csv_files import export_path, read_csv, write_csv
from shelflife.sources.inputs import read_input
from shelflife.sources.store import Table
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    stopping_at_commit,
)


def test_error_names_missing_folder_file_or_column(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("DATA_PATH", raising=False)
    with pytest.raises(ValueError, match="DATA_PATH"):
        build_panel(spark)
    with pytest.raises(FileNotFoundError, match="sku_raw"):
        build_panel(spark, str(tmp_path))
    (tmp_path / "sku_raw.csv").write_text(
        "sku_id,seller_type,attribute1,attribute2,activate_date,deactivate_date\n"
    )
    with pytest.raises(ValueError, match="brand_id"):
        build_panel(spark, str(tmp_path))


def test_interrupted_build_resumes_and_only_new_exports_trigger_rebuild(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setenv("DATA_PATH", str(tmp_path))
    for table in RAW_TABLES:
        write_csv(read_input(spark, awkward_dir, table), export_path(tmp_path, table))
    tables = {stage: Table(spark, f"{tmp_path}/{stage}") for stage in CONTROL_COLUMNS}

    def get_versions():
        return {stage: table.version() for stage, table in tables.items()}

    with stopping_at_commit(MERGE_STAGE):
        build_panel(spark)
    catalogue_version = tables[CATALOGUE_STAGE].version()
    build_panel(spark)
    built_versions = get_versions()
    assert built_versions[CATALOGUE_STAGE] == catalogue_version
    for stage, table in tables.items():
        expected = run_sql_definition(awkward_dir, stage)
        assert_same_rows(table.read().select(*expected.column_names), expected)
    assert {"buyer_note", "day_buyers", "brand_t2_skus"} <= set(
        tables[MERGE_STAGE].read().columns
    )

    main(["panel"])
    assert get_versions() == built_versions

    # Add one synthetic, late-arriving click.
    header = "sku_id,user_id,request_time,channel,referrer,load_date"
    (tmp_path / "click_raw.csv" / "late.csv").write_text(
        f"{header}\ns000,u1,2023-03-02 10:00:00,app,NA,2023-04-01\n"
    )
    totals = {row.stage: row.control_total for row in build_panel(spark).collect()}
    assert [
        stage
        for stage, version in get_versions().items()
        if version != built_versions[stage]
    ] == [PANEL_STAGE]
    assert (
        totals[PANEL_STAGE]
        == sum(run_sql_definition(awkward_dir, PANEL_STAGE)["n_clicks"].to_pylist()) + 1
    )


def test_stored_history_avoids_shuffle_and_stays_consistent_with_panel(
    spark, awkward_dir, tmp_path
):
    click_panel_job(spark, awkward_dir, str(tmp_path))
    panel = StoredPanel(spark, f"{tmp_path}/{PANEL_STAGE}")
    expected = run_sql_definition(awkward_dir, PANEL_STAGE)
    assert "Exchange" not in get_physical_plan(panel.history())
    with stopping_at_commit("history", publish_first=True):
        panel.replace(panel.history().limit(1))
    assert_same_rows(panel.days.read(), expected)
    assert_same_rows(
        explode_history(panel.history()).select(*expected.column_names), expected
    )


def test_rerun_overwrites_stage_and_cli_exports_it(
    spark, small_dir, awkward_dir, tmp_path, capsys
):
    sku_cleaning_job(spark, small_dir, str(tmp_path))
    schema = sku_cleaning_job(spark, awkward_dir, str(tmp_path)).schema
    main(["export", f"{tmp_path}/{CATALOGUE_STAGE}", f"{tmp_path}/handover"])
    exported_df = read_csv(spark, capsys.readouterr().out.strip(), schema)
    assert_same_rows(exported_df, run_sql_definition(awkward_dir, CATALOGUE_STAGE))


def test_independent_stages_run_concurrently(spark, awkward_dir):
    barrier = Barrier(2, timeout=60)
    ensure_table = Table.ensure
    ensure_panel = StoredPanel.ensure

    def wait_and_ensure_table(table, *args):
        if table.path.endswith((CATALOGUE_STAGE, ORDER_STAGE, MERGE_STAGE)):
            barrier.wait()
        return ensure_table(table, *args)

    def wait_and_ensure_panel(panel, *args):
        if panel.days.path.endswith(SALES_PANEL_STAGE):
            barrier.wait()
        return ensure_panel(panel, *args)

    with patch.object(Table, "ensure", wait_and_ensure_table), patch.object(
        StoredPanel, "ensure", wait_and_ensure_panel
    ):
        totals_df = panel_build_from_folder(spark, awkward_dir)
    assert_same_rows(
        totals_df, run_sql_definition(awkward_dir, "panel_build_from_folder")
    )
