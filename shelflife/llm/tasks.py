"""Helpers for shipping vectorised code to executors and limiting the size of its input batches."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelflife.llm.arrays import sizes_to_offsets, run_offsets

# Intermediate arrays take tens of bytes per byte of text, so this bounds the memory use of a Python worker.
SLICE_BYTES = 1 << 20

# Pickle this package by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


class _PickleByValue:
    """Wrapper that serialises a value with cloudpickle and unpickles as that value.

    Broadcasts use standard pickle, which would store the value's class by reference only.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def _slice_by_size(
    batch: pa.Array | pa.RecordBatch, values: pa.Array, limit: int
) -> Iterator:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = run_offsets(sizes_to_offsets(sizes.fill_null(0))[:-1] // limit)
    return (
        batch.slice(start, end - start) for start, end in zip(offsets[:-1], offsets[1:])
    )


def _release_memory() -> None:
    """Release unused memory to the OS, since workers stay alive after a task alongside those of other operators."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose `text` column exceeds `limit` bytes by at most one document."""
    for batch in batches:
        yield from _slice_by_size(batch, batch["text"], limit)
        del batch
    _release_memory()


def apply_vectorised(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a string or array column as an Arrow UDF, in slices of about `limit` bytes or elements."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _slice_by_size(batch, batch, limit))
            del batch
        _release_memory()

    # Marked nondeterministic only to stop Catalyst from inlining it into a filter on its result and running it twice.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(column)
