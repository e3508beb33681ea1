"""Storing tables whose Python steps read long texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabprep.sources.sinks import materialize

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
READ_ROWS = "spark.sql.parquet.columnarReaderBatchSize"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs started inside read at most ``rows`` rows of a file at once, and hand as many to a Python worker."""
    before = {name: spark.conf.get(name) for name in (BATCH_ROWS, READ_ROWS)}
    for name, value in before.items():
        spark.conf.set(name, str(min(rows, int(value)) if int(value) > 0 else rows))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def materialize_texts(df: DataFrame, name: str, rows: int = 1000, partition_by: Sequence[str] = ()) -> DataFrame:
    """``materialize`` with at most ``rows`` texts at once in a Python worker's memory."""
    with small_batches(df.sparkSession, rows):
        return materialize(df, name, partition_by=partition_by)
