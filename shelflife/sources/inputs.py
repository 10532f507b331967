"""Readers for the input tables in a data directory, each a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflife.sources.schemas import SCHEMAS


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read an input table as a file stream, with at most `files_per_batch` files per micro-batch."""
    # The file source requires a plain path to be a directory; a glob pattern also matches a single file.
    pattern = f"{data_dir}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the paths, sizes and modification times of all files under `paths` without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from in-memory values, such as settings or coefficients."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
