"""Sinks that write micro-batches to versioned tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelflife.sources.inputs import literal_table
from shelflife.sources.store import Table


@dataclass(frozen=True)
class Sink:
    """A streaming sink that upserts into a table if `keys` are given, and appends otherwise.

    `shape` transforms each micro-batch into the rows to write.
    """

    table: Table
    shape: Callable[[DataFrame], DataFrame] = lambda batch: batch
    keys: Sequence[str] = ()

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the batch atomically with its ID, skipping committed batches that Spark replays after a restart."""
        if batch_id <= self.table.note().get("batch_id", -1):
            # The state stores commit a batch only if all of its rows are consumed.
            batch.write.format("noop").mode("append").save()
        elif self.keys:
            self.table.upsert(self.shape(batch), self.keys, batch_id=batch_id)
        else:
            self.table.append(self.shape(batch), batch_id=batch_id)


def start_stream(
    stream: DataFrame,
    sinks: Sequence[Sink],
    checkpoint_dir: str,
    interval: str | None,
    cached: bool = False,
) -> StreamingQuery:
    """Start or resume a query that writes to the sinks. Their tables must not be used with another checkpoint.

    With a trigger `interval` such as '1 minute', the query runs until stopped; otherwise it processes all available
    data and terminates. The tables are readable before the first batch. With `cached`, each batch is fully
    materialized in the cache before the sinks read it, and unpersisted afterwards.
    """
    for sink in sinks:
        if not sink.table.current():
            sink.table.declare(
                sink.shape(
                    literal_table(stream.sparkSession, [], stream.schema.toDDL())
                ).schema
            )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            if cached:
                batch.persist().count()
            for sink in sinks:
                sink.deliver(batch, batch_id)
        finally:
            batch.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()
