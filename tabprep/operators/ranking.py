"""Ranks over a whole table, computed in as many tasks as the table needs.

``RANK() OVER (ORDER BY ...)`` without a partition sends every row to one task.
Here equal keys are counted first, so ties cost nothing further; the counted
keys are range-partitioned and stored, and a key's rank is one more than the
rows of all lower partitions plus those of lower keys in its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabprep.sources.sinks import materialize


def _sort_keys(order: Sequence[str]) -> dict[str, Column]:
    """Column names with their sort order; a leading minus sorts downwards. Nulls come last."""
    return {name.removeprefix("-"): (F.col(name[1:]).desc_nulls_last() if name.startswith("-")
                                     else F.col(name).asc_nulls_last()) for name in order}


def ranked_keys(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Each distinct key of ``order`` with its rank: one more than the number of rows that sort before it."""
    keys = _sort_keys(order)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    counts = materialize(counts.repartitionByRange(*keys.values()).withColumn("__part", F.spark_partition_id()),
                         "ranked_keys")
    before = F.coalesce(F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per partition, whatever the size of the table.
    parts = counts.groupBy("__part").agg(F.sum("__rows").alias("__rows")).select("__part", before.alias("__before"))
    within = Window.partitionBy("__part").orderBy(*keys.values()).rowsBetween(Window.unboundedPreceding, -1)
    rank = 1 + F.col("__before") + F.coalesce(F.sum("__rows").over(within), F.lit(0))
    return counts.join(F.broadcast(parts), "__part").select(*keys, rank.cast("long").alias(name))


def rank_over_table(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """``df`` with the rank of every row as a long column; equal keys share a rank and leave a gap after it.

    ``order`` lists column names, most important first, ``-`` before a name for descending. Nulls sort last
    and are equal to each other. A key that very many rows share is split by adaptive skew-join handling.
    """
    keys = list(_sort_keys(order))
    ranks = ranked_keys(df, order, name).select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)], name)
    same = [F.col(k).eqNullSafe(F.col(f"__key_{i}")) for i, k in enumerate(keys)]
    return df.join(ranks, same, "inner").drop(*[f"__key_{i}" for i in range(len(keys))])
