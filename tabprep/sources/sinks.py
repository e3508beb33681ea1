"""Storing results: a written Parquet table is the only data sink.

Stored tables cut the lineage of long plans and let several reports read one
result without recomputing it. They live under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.session import new_location

_lock = threading.Lock()
_stored: dict[tuple, str] = {}


def materialize(df: DataFrame, name: str, path: str | None = None,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet (overwriting ``path``) and return the table read back.

    Executors write their partitions in parallel; nothing passes the driver.
    """
    spark = df.sparkSession
    target = path or new_location(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    # A partitioned table without rows has no file to read the columns from.
    return (spark.read.schema(df.schema) if partition_by else spark.read).parquet(target)


def source_state(spark: SparkSession, source: str) -> tuple:
    """A summary of the names, sizes and change times of all files below ``source``; no file is opened."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    return tuple(files.agg(F.count("*"), F.bit_xor("file")).first())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def stored_table(spark: SparkSession, name: str, source: str | None,
                 build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` built from ``source``, stored until the files of ``source`` change.

    The first call builds and writes it; later calls in the same session read
    the stored copy, as reports read a materialized view. Without a source
    folder changes can't be seen, so the table is built anew each time.
    """
    if source is None:
        return materialize(build(), name)
    key = (id(spark), name, source if "://" in source else os.path.abspath(source), source_state(spark, source))
    with _lock:
        path = _stored.get(key)
    if path is not None:
        return spark.read.parquet(path)
    df = build()
    path = new_location(spark, name)
    df.write.mode("overwrite").parquet(path)
    with _lock:
        _stored[key] = path
    return spark.read.parquet(path)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Fail when two rows share ``keys`` (nulls compare equal)."""
    dup = (df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect())
    if dup:
        raise ValueError(f"{what}: key {list(keys)} is not unique, e.g. {dup[0].asDict()}")


def assert_row_count(df: DataFrame, expected: int, what: str = "table") -> int:
    n = df.count()
    if n != expected:
        raise ValueError(f"{what}: expected {expected} rows, found {n}")
    return n
