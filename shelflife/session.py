"""SparkSession defaults and the library's only custom Spark config setting."""

from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.shelflife.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Base broadcast decisions on a table's estimated in-memory size, not its compressed file size.
    "spark.sql.sources.fileCompressionFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the defaults above. The defaults do not affect results."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("shelflife").config(
        map={**SESSION_DEFAULTS, **(config_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum group size for a single task; larger groups are split or salted."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
