"""Named Parquet tables under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str | None, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``, or from the
    session catalog when ``base_dir`` is None.

    Parquet keeps filters and column pruning at the scan, so callers select
    and filter freely and only the needed columns and row groups are read.
    """
    if base_dir is None:
        return spark.table(name)
    return spark.read.parquet(table_path(base_dir, name))


def inline_table(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """A table from literal rows with a declared schema (nullable integers included)."""
    return spark.createDataFrame(rows, schema)
