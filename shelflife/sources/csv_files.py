"""Read and write CSV in an interoperable format: UTF-8, a header row, doubled quotes and NA for null."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    lit,
    lower,
    octet_length,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelflife.session import shuffle_partitions
from shelflife.sources.csv_records import read_records
from shelflife.sources.files import Location
from shelflife.sources.schemas import SCHEMAS

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "NA",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Exports may name the seller type column `type`, and only have a load date if one was added at ingestion.
_HEADER_ALIASES = {"type": "seller_type"}
_OPTIONAL_COLUMNS = {"load_date"}

_PART_FILE_PATTERN = r"part-[0-9a-f-]+\.csv"

# `from_csv` treats U+FFFF as a record terminator, so escape it before parsing and restore it afterwards.
_NONCHARACTER_ESCAPES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`, failing on any header or value that does not match the schema."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def publish_csv(df: DataFrame, path: str) -> str:
    """Replace the CSV files in `path` with the contents of the DataFrame, and return the path.

    New files are staged and moved into place only once all are written; rerun to recover from an interrupted
    move. Files from the previous export are archived in `_superseded`, with a suffix that CSV readers ignore.
    """
    spark = df.sparkSession
    staging_dir = f"{path}/_draft-{uuid.uuid4().hex[:12]}"
    write_csv(df, staging_dir)
    Location(spark, f"{path}/_superseded").create_folder()
    for name in Location(spark, path).names(_PART_FILE_PATTERN):
        Location(spark, f"{path}/{name}").move_to(f"{path}/_superseded/{name}.old")
    for name in Location(spark, staging_dir).names(_PART_FILE_PATTERN):
        Location(spark, f"{staging_dir}/{name}").move_to(f"{path}/{name}")
    return path


def export_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table's CSV export, which may be a file or a directory."""
    return f"{data_dir}/{table}.csv"


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Detect multiline records by looking for a line with an odd number of quotes. Large files are read in splits."""
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).filter(n_quotes % 2 == 1).isEmpty()


def _needs_splitting(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds the maximum partition size and no file uses CR-only line endings."""
    files = [
        Location(spark, unquote(uri)) for uri in spark.read.text(path).inputFiles()
    ]
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if all(file.size() <= max_partition_bytes for file in files):
        return False
    return not any(re.match(rb"[^\r\n]*\r[^\n]", file.head(1 << 16)) for file in files)


def _read_in_splits(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Parse records into string columns using multiple tasks per file. Fail if a file's header does not match."""
    record = col("record")
    for char, escaped in _NONCHARACTER_ESCAPES.items():
        record = replace(record, lit(char), lit(escaped))
    schema = ", ".join(f"_{index} STRING" for index in range(len(header) + 1))
    records = read_records(spark, path).withColumn(
        "fields", from_csv(record, schema, _CSV_OPTIONS)
    )

    def unescape_field(index: int) -> Column:
        value = col(f"fields._{index}")
        for char, escaped in reversed(_NONCHARACTER_ESCAPES.items()):
            value = replace(value, lit(escaped), lit(char))
        return value

    *fields, extra_field = map(unescape_field, range(len(header) + 1))
    header_matches = (
        array(*map(lower, fields)) == array(*(lower(lit(name)) for name in header))
    ) & extra_field.isNull()
    header_error = raise_error(
        concat(lit("CSV header does not conform to that of the other files: "), "file")
    )
    return records.filter(
        when(col("number") > 0, True)
        .when(header_matches, False)
        .otherwise(header_error)
    ).select(*fields)


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw table's CSV export and cast it to the declared schema.

    Columns are matched by header name, ignoring order and case; extra columns pass through as
    strings. Invalid numeric values become null. Large files are read in parallel, even with
    multiline fields, as long as multiline exports use LF or CRLF line endings.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"The {table} export is missing: {path}")
    multiline = _has_multiline_records(spark, path)
    options = {**_CSV_OPTIONS, "multiLine": multiline, "enforceSchema": False}
    header = spark.read.options(**options).csv(path).columns
    names = [
        _HEADER_ALIASES.get(name, name)
        for name in (column.strip().lower() for column in header)
    ]
    schema = SCHEMAS[table]
    missing = [
        name
        for name in schema.names
        if name not in names and name not in _OPTIONAL_COLUMNS
    ]
    if missing:
        raise ValueError(
            f"The {table} export {path} lacks the column(s) {', '.join(missing)}"
        )

    if multiline and _needs_splitting(spark, path):
        df = _read_in_splits(spark, path, header).toDF(*names)
    else:
        string_schema = StructType(
            [StructField(column, StringType()) for column in header]
        )
        df = spark.read.schema(string_schema).options(**options).csv(path).toDF(*names)
        if multiline:
            df = df.repartition(shuffle_partitions(spark))
    typed_columns = [
        (col(field.name) if field.name in names else lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    return df.select(
        *typed_columns, *(f"`{name}`" for name in names if name not in schema.names)
    )
