"""Test that streaming parallelism scales with backlog size."""

import math
from pathlib import Path

from shelflife.streaming import backlog, queries
from tests.support import assert_same_rows, run_sql_definition


def test_large_backlog_increases_state_partitions_without_changing_totals(
    spark, awkward_dir, tmp_path, monkeypatch
):
    clicks_path = Path(awkward_dir, "click_raw.parquet")
    backlog_bytes = sum(
        file.stat().st_size
        for file in (
            clicks_path.glob("*.parquet") if clicks_path.is_dir() else [clicks_path]
        )
    )
    monkeypatch.setattr(backlog, "BYTES_PER_TASK", math.ceil(backlog_bytes / 19))
    original_settings = spark.conf.getAll
    actual = queries.stream_click_daily(spark, awkward_dir, str(tmp_path))
    assert_same_rows(actual, run_sql_definition(awkward_dir, "click_daily"))
    assert (
        sum(path.name.isdigit() for path in (tmp_path / "checkpoint/state/0").iterdir())
        == 19
    )
    assert spark.conf.getAll == original_settings
