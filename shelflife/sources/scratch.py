"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelflife.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not context.getCheckpointDir():
        if not checkpoint_dir and not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        context.setCheckpointDir(
            checkpoint_dir
            or Location(spark, tempfile.gettempdir()).new_temporary_folder("shelflife")
        )
    return checkpoint_dir or context.getCheckpointDir()


def run_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory. It is deleted on exit."""
    with _lock:
        parent = shared_folder(spark)
        key = (spark.sparkContext.applicationId, parent)
        if key not in _run_folders:
            _run_folders[key] = Location(spark, parent).new_temporary_folder(
                "shelflife"
            )
        return _run_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, False)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = (), **write_options
) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage, so upstream shuffle files are freed immediately, and downstream steps get column
    pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    with _eager_shuffle_cleanup(spark):
        rows.write.partitionBy(*partition_by).options(**write_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
