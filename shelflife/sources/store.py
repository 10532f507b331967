"""Versioned result storage with atomic commits.

Each write goes to a new subdirectory and is committed only once a marker file exists next to it:

    click_panel_job/00000001-replace-3fa4c1d2/part-*.parquet
    click_panel_job/00000001-replace-3fa4c1d2.json

An interrupted job therefore leaves the previous version intact. The marker holds metadata in
which a job records what it has processed, so data and progress are committed together. Each store
supports one writer at a time. Nothing is deleted here; `superseded` lists what can be cleaned up.
"""

import json
import math
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from shelflife.operators.joins import null_safe_join
from shelflife.sources.files import Location

MAX_PENDING_UPSERTS = 16
FOLDERS_PER_COMPACTION = 16

_MARKER_SUFFIX = ".json"
_REPLACE = "replace"
_APPEND = "append"
_UPSERT = "upsert"

# A compacted folder such as `00000018-since2-3fa4c1d2` contains and supersedes all appends from commit 2 onwards.
_SINCE = "since"


def _parse_change_type(folder: str) -> str:
    return folder.rsplit("-", 2)[1].rstrip("0123456789")


def _parse_commit_number(folder: str) -> int:
    return int(folder.rsplit("/", 1)[1].split("-")[0])


def _first_covered_commit(folder: str) -> int:
    """Return the number of the earliest commit that the folder covers."""
    if _parse_change_type(folder) == _SINCE:
        return int(folder.rsplit("-", 2)[1].removeprefix(_SINCE))
    return 0 if _parse_change_type(folder) == _REPLACE else _parse_commit_number(folder)


def _compaction_level(folder: str) -> int:
    """Return how many times the folder's rows have been compacted (0 for a single append)."""
    return int(
        math.log(
            _parse_commit_number(folder) - _first_covered_commit(folder) + 1,
            FOLDERS_PER_COMPACTION,
        )
    )


class Versions:
    """A format-agnostic store with one folder per commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _folders(self) -> list[str]:
        markers = Location(self.spark, self.path).names(
            r"\d+-[a-z]+\d*-[0-9a-f]+\.json"
        )
        return [
            f"{self.path}/{marker.removesuffix(_MARKER_SUFFIX)}" for marker in markers
        ]

    def current(self) -> list[str]:
        """Return the folders in the current snapshot: the latest replace commit and all changes since."""
        active_folders = []
        for folder in self._folders():
            while active_folders and _parse_commit_number(
                active_folders[-1]
            ) >= _first_covered_commit(folder):
                active_folders.pop()
            active_folders.append(folder)
        return active_folders

    def superseded(self) -> list[str]:
        """Return the committed folders outside the current snapshot, which a retention policy can delete."""
        folders = self._folders()
        current = set(self.current())
        return [folder for folder in folders if folder not in current]

    def version(self) -> str:
        """Return the latest commit's identifier, which downstream results can use to detect changes."""
        folders = self._folders()
        if not folders:
            raise FileNotFoundError(f"Nothing finished in {self.path}")
        return folders[-1].rsplit("/", 1)[1]

    def note(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        folders = self._folders()
        return self._note_of(folders[-1]) if folders else {}

    def _note_of(self, folder: str) -> dict:
        return json.loads(Location(self.spark, folder + _MARKER_SUFFIX).read_text())

    def commit(
        self,
        write_fn: Callable[[str], None],
        metadata: dict,
        change_type: str = _REPLACE,
    ) -> str:
        """Call `write_fn` to populate a new folder, then commit the folder and return its path."""
        folders = self._folders()
        commit_number = _parse_commit_number(folders[-1]) + 1 if folders else 1
        folder = f"{self.path}/{commit_number:08d}-{change_type}-{uuid.uuid4().hex[:8]}"
        write_fn(folder)
        Location(self.spark, folder + _MARKER_SUFFIX).publish_text(json.dumps(metadata))
        return folder


class Table(Versions):
    """A versioned Parquet table that supports full overwrites and either appends or upserts."""

    def _write(self, rows: DataFrame, metadata: dict, change_type: str) -> DataFrame:
        conflicting_types = {_APPEND: {_UPSERT}, _UPSERT: {_APPEND, _SINCE}}.get(
            change_type
        )
        if conflicting_types and conflicting_types.intersection(
            map(_parse_change_type, self.current())
        ):
            raise ValueError(f"Appends and upserts cannot be mixed in {self.path}")
        folder = self.commit(
            rows.write.parquet, {**metadata, "schema": rows.schema.toDDL()}, change_type
        )
        return self.spark.read.schema(rows.schema).parquet(folder)

    def declare(self, schema: StructType) -> None:
        """Commit an empty table with the given schema, replacing any existing contents."""
        self.commit(
            lambda folder: Location(self.spark, folder).create_folder(),
            {"schema": schema.toDDL()},
        )

    def replace(self, rows: DataFrame, **metadata) -> DataFrame:
        """Overwrite the table with `rows` and return them, read back from storage."""
        return self._write(rows, metadata, _REPLACE)

    def append(self, rows: DataFrame, **metadata) -> DataFrame:
        """Append `rows` to the table and return them, read back from storage."""
        appended = self._write(rows, metadata, _APPEND)
        self._compact(rows.schema, metadata)
        return appended

    def _compact(self, schema: StructType, metadata: dict) -> None:
        """Compact the latest folders once enough have accumulated at the same compaction level.

        Both the active folder count and the write amplification grow logarithmically with the number of appends.
        """
        folders = [
            folder
            for folder in self.current()
            if _parse_change_type(folder) != _REPLACE
        ]
        candidates = list(
            takewhile(
                lambda folder: _compaction_level(folder)
                <= _compaction_level(folders[-1]),
                reversed(folders),
            )
        )
        if len(candidates) >= FOLDERS_PER_COMPACTION:
            self._write(
                self.spark.read.schema(schema).parquet(*candidates),
                metadata,
                f"{_SINCE}{_first_covered_commit(candidates[-1])}",
            )
            self._compact(schema, metadata)

    def upsert(self, rows: DataFrame, keys: Sequence[str], **metadata) -> None:
        """Upsert `rows` by key, writing only the delta. Compact the table once too many upserts are pending."""
        self._write(rows, {**metadata, "keys": list(keys)}, _UPSERT)
        if len(self.current()) > MAX_PENDING_UPSERTS:
            self.replace(self.read(), **metadata)

    def ensure(self, inputs: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table if it was built from `inputs`; otherwise rebuild and store it first."""
        return (
            self.read()
            if self.note().get("inputs") == inputs
            else self.replace(build_fn(), inputs=inputs)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        folders = self.current()
        if not folders:
            raise FileNotFoundError(f"No finished table in {self.path}")
        metadata = self._note_of(folders[-1])
        reader = self.spark.read.schema(metadata["schema"])
        if "keys" not in metadata or len(folders) == 1:
            return reader.parquet(*folders)
        base, *upserts = map(reader.parquet, folders)
        changes = reduce(
            DataFrame.union,
            (df.withColumn("_order", lit(i)) for i, df in enumerate(upserts)),
        )
        latest = changes.groupBy(*metadata["keys"]).agg(
            max_by(struct(*base.columns), "_order").alias("row")
        )
        unchanged = null_safe_join(
            base, changes.select(*metadata["keys"]), metadata["keys"], "left_anti"
        )
        return unchanged.unionByName(latest.select("row.*"))
