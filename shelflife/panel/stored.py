"""Storage for both panel representations: 31 rows per SKU for consumers, and one per SKU for downstream stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelflife.panel.history import PANEL_COLUMNS, fold, explode_history
from shelflife.sources.store import Table


class StoredPanel:
    """A daily panel table (`days`), with its source history stored in the `history` subdirectory.

    The history is written first, but takes effect only when the daily table is committed with that history
    version in its metadata.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.days = Table(spark, path)
        self._history = Table(spark, f"{path}/history")

    def replace(self, history: DataFrame, **metadata) -> DataFrame:
        """Overwrite the panel from the given history and return the stored daily rows."""
        panel = explode_history(self._history.replace(history))
        panel = panel.select(*(name for name in PANEL_COLUMNS if name in panel.columns))
        return self.days.replace(panel, history=self._history.version(), **metadata)

    def ensure(self, input_version: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored history, building and writing it first unless it matches `input_version`."""
        if self.days.note().get("inputs") != input_version:
            self.replace(build(), inputs=input_version)
        return self.history()

    def history(self) -> DataFrame:
        """Return one row per SKU, aggregating the daily table if the stored history is missing or out of sync."""
        if (
            self._history.current()
            and self.days.note().get("history") == self._history.version()
        ):
            return self._history.read()
        return fold(self.days.read())
