"""Shared test helpers."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelflife import definitions
from shelflife.sources.files import Location
from shelflife.sources.schemas import SCHEMAS


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_input(data_dir, table, rows, part="part-0"):
    """Atomically add a Parquet file to an input table so that a running stream never reads a partial file."""
    schema = to_arrow_schema(SCHEMAS[table])
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    temp_path = path / f".{part}"
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path / f"{part}.parquet")


def read_input_rows(data_dir, table):
    """Return the rows of an input table as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
    ]


@cache
def _load_database(data_dir):
    database = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return database


def run_sql_definition(data_dir, name):
    """Run the named SQL definition on a data directory with DuckDB and return an Arrow table."""
    database = _load_database(str(data_dir))
    for step, sql in definitions.steps(name).items():
        database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
    return pa.table(database.sql(f"SELECT * FROM {name}"))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _to_sorted_rows(table):
    def sort_key(row):
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_values, [
            "" if value is None else f"{value:.7g}"
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        ),
        key=sort_key,
    )


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    schemas = [
        [(field.name, str(field.type).split("[")[0]) for field in table.schema]
        for table in tables
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        tables[0].num_rows == tables[1].num_rows
    ), f"{tables[0].num_rows} rows instead of {tables[1].num_rows}"
    for left, right in zip(*map(_to_sorted_rows, tables)):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def as_pandas(data):
    """Convert a Spark DataFrame or Arrow table to a pandas DataFrame."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at_commit(table, skip=0, publish_first=False):
    """Simulate a job failure after data is written to the named table, just before or after the commit."""
    original_publish = Location.publish_text
    commit_attempts = []

    def publish_or_fail(location, text):
        if f"/{table}/" in location.path:
            commit_attempts.append(location.path)
            if len(commit_attempts) > skip:
                if publish_first:
                    original_publish(location, text)
                raise SimulatedJobFailure(table)
        original_publish(location, text)

    with patch.object(Location, "publish_text", publish_or_fail), pytest.raises(
        (SimulatedJobFailure, StreamingQueryException)
    ):
        yield
    assert len(commit_attempts) > skip


def roc_auc(scores):
    """Compute ROC AUC from a pandas DataFrame as the fraction of correctly ranked exited-active pairs."""
    exited, active = (
        scores.p_exited[scores.exited == label].dropna().to_numpy()
        for label in ("exited", "active")
    )
    return (np.sign(exited[:, None] - active).mean() + 1) / 2


def build_feature_matrix(data_dir, definition="dummy_encoding"):
    """Pivot the SQL definition's output to one row per SKU ('' for a null ID) and one column per feature."""
    features = as_pandas(run_sql_definition(data_dir, definition)).fillna(
        {"sku_id": ""}
    )
    return features.pivot(
        index="sku_id", columns="feature", values=features.columns[-1]
    )
