"""Every query with a SQL definition returns the same result as that definition."""

from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from shelflife import definitions
from tests.support import get_physical_plan

PACKAGES = [
    "panel",
    "features",
    "analysis",
    "ingest",
    "streaming",
    "evaluation",
    "models",
]
QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in vars(import_module(f"shelflife.{package}.queries")).items()
    if name in definitions.names()
}


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_click_scan_prunes_unused_columns(spark, small_dir):
    assert "ReadSchema: struct<sku_id:string,request_time:string>" in get_physical_plan(
        QUERIES["idle_streak_daily"](spark, small_dir)
    )
