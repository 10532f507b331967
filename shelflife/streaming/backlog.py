"""Spark settings that limit task size while a stream processes a large backlog."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelflife.session import SESSION_DEFAULTS, shuffle_partitions

# Compressed logs expand roughly 20x in an aggregation's hash table.
BYTES_PER_TASK = 8 << 20

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


def _settings(spark: SparkSession, paths: tuple[str, ...]) -> dict[str, str]:
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    n_tasks = math.ceil((files.agg(F.sum("length")).first()[0] or 0) / BYTES_PER_TASK)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    settings = {
        "spark.sql.shuffle.partitions": str(max(n_tasks, shuffle_partitions(spark))),
        "spark.sql.files.maxPartitionBytes": str(
            min(BYTES_PER_TASK, max_partition_bytes)
        ),
    }
    if n_tasks > spark.sparkContext.defaultParallelism:
        # Keep state on disk when there is more than one task per core. With changelog checkpointing, every
        # partition would retain its write buffer after its task finishes.
        provider_key = f"{_STATE_STORE_CONF_PREFIX}.providerClass"
        settings[provider_key] = spark.conf.get(
            provider_key, SESSION_DEFAULTS[provider_key]
        )
        settings[
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled"
        ] = "false"
        settings[f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows"] = "false"
    return settings


@contextmanager
def sized_for(spark: SparkSession, *paths: str) -> Iterator[None]:
    """Temporarily scale streaming parallelism to the total size of the files under `paths`.

    Spark does not adapt the partition count of a stateful stream; it is fixed when the query first starts.
    """
    settings = _settings(spark, paths)
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
