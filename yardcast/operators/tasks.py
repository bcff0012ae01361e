"""Helpers for running Python code in Spark tasks on size-limited Arrow batches."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from yardcast.schema import Schema, to_ddl

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each task buffers several copies of a full batch off-heap.
_ARROW_MAX_BATCH_BYTES = "4m"
# A worker's frozen object count is near zero at first, and far above this once imports are frozen.
_GC_FREEZE_THRESHOLD = 10_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the user has already configured it."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_MAX_BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: Schema,
) -> DataFrame:
    """Apply a function to the Arrow batches of each partition using ``mapInArrow``."""
    limit_arrow_batch_size(df.sparkSession)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _retain_freed_memory()
        _freeze_imports()
        yield from func(batches)
        # The worker is reused and would otherwise hold this task's peak memory in later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_task, to_ddl(schema))


def broadcast_by_value(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object together with its class, which executors may be unable to import."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


class _PickledPayload(bytes):
    """Pickled bytes that deserialize to the original object when the wrapper is unpickled."""

    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def _retain_freed_memory() -> None:
    """Make the allocator reuse memory from temporary arrays, which can halve task run time.

    glibc returns freed memory to the OS once it exceeds twice the largest block freed so far, so
    reusing it causes page faults. Freeing one large block raises that trim threshold.
    """
    np.empty(30 * 2**20, dtype=np.uint8)


def _freeze_imports() -> None:
    """Exclude imported libraries from garbage collection, once per worker process.

    Workers run a full collection after every task. Traversing the NumPy, pandas and Arrow objects
    takes longer than a short task itself.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()
