"""What the operators share: tables stored in the shared folder, so that a lost executor costs a re-read, and Python set-up."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeinsight.session import run_folder, ship_package

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` in a folder of its own and return a reader of it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_ready(spark: SparkSession, batch_bytes: int = 8 << 20) -> None:
    """Make the package importable in Python workers, and let them get texts in batches of bounded size.

    Spark bounds batches by their rows alone unless told otherwise; 10,000 long texts may not fit a worker.
    A bound that the session has already stays.
    """
    ship_package(spark)
    spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, str(batch_bytes)))


def free_memory() -> None:
    """Give the memory that a Python worker has freed back to the system; for the beginning and end of tasks with large arrays.

    Spark keeps workers for later stages, and the C library keeps what they free, so that a worker would hold the most that
    any stage needed beside what the next one allocates. Arrays of over 4 MB are set to be given back at once.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):  # the GNU C library
        library.mallopt(-3, 4 << 20)  # M_MMAP_THRESHOLD
        library.malloc_trim(0)
