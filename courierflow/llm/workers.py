"""Session settings that the text operators' Python workers need."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from courierflow.session import checkpoint_root, ship_package

#: Rows sent to a worker at once.  Texts are long, so Spark's default of 10,000 would hold tens of megabytes.
BATCH_ROWS = 1_000
#: Bytes of a Parquet row group.  A task holds a whole one in memory while it writes or reads long texts.
ROW_GROUP_BYTES = 32 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Make the package known to the workers, keep batches and row groups small and name the checkpoint folder."""
    ship_package(spark)
    checkpoint_root(spark)
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    if spark.conf.get("parquet.block.size", None) is None:
        spark.conf.set("parquet.block.size", ROW_GROUP_BYTES)


def give_back_memory() -> None:
    """Return freed memory to the system, which Arrow and the C library otherwise keep for later."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in glibc
    if trim:
        trim(0)


def thrifty(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, a function for ``mapInArrow``, which gives back memory at the end of a task.

    Workers live on between tasks.  Idle ones would hold the most that they ever
    needed, next to those that are at work in the same executor.
    """
    def lean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back_memory()
    return lean
