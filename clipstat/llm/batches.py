"""Size of the batches in which texts reach Python."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def short_batches(spark: SparkSession, rows: int = 500, size: int = 8 << 20) -> Iterator[None]:
    """Actions inside hand at most ``rows`` rows and about ``size`` bytes at a time to Python, as texts
    may be long: a task holds a batch both in the executor and in its Python worker."""
    before = {name: spark.conf.get(name) for name in (_ROWS, _BYTES)}
    spark.conf.set(_ROWS, str(rows))
    spark.conf.set(_BYTES, str(size))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
