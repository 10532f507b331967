"""Cached static lookup tables for joining against streaming micro-batches."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shelflife.session import shuffle_partitions
from shelflife.sources.scratch import materialize

_HASH_COLUMN = "_lookup_hash"


@dataclass(frozen=True)
class Lookup:
    """A lookup table cached on the executors and partitioned by the hash of its join keys."""

    partitioned: DataFrame
    keys: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The full lookup table, without the internal hash column."""
        return self.partitioned.drop(_HASH_COLUMN)

    def wanted_by(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose key hash occurs in the batch, including null keys. Follow this with an exact join.

        Only the batch's distinct hashes are shuffled, which avoids reshuffling the table and skew from hot keys.
        """
        key_hashes = batch.select(xxhash64(*self.keys).alias(_HASH_COLUMN)).distinct()
        return self.partitioned.join(
            key_hashes.hint("shuffle_hash"), _HASH_COLUMN, "left_semi"
        ).drop(_HASH_COLUMN)


@contextmanager
def resident_lookup(rows: DataFrame, keys: Sequence[str]) -> Iterator[Lookup]:
    """Cache `rows` by key hash until the context exits. Lost partitions are reloaded from scratch storage."""
    materialized = materialize(rows.withColumn(_HASH_COLUMN, xxhash64(*keys)), "lookup")
    partitioned = materialized.repartition(
        shuffle_partitions(rows.sparkSession), _HASH_COLUMN
    ).persist()
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        partitioned.count()
        yield Lookup(partitioned, keys)
    finally:
        partitioned.unpersist()
