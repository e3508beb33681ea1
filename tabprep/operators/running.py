"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabprep.sources.sinks import materialize


def totals_before(df: DataFrame, by: str, at: str, amounts: Sequence[str], last: str = "last") -> DataFrame:
    """For each ``by`` and ``at`` that occur, the sums of ``amounts`` over the group's rows with a lower ``at``.

    ``last`` is the highest of those lower ``at``. Everything is null where there are none, and a sum of nulls is null.
    Rows are added up per ``by`` and ``at``, range-partitioned and stored; totals per partition carry over to the
    next, so that a group which holds much of the table is spread over as many tasks as it needs.
    """
    sums = [F.sum(c).alias(c) for c in amounts]
    rows = df.where(F.col(by).isNotNull() & F.col(at).isNotNull()).groupBy(by, at).agg(*sums)
    rows = materialize(rows.repartitionByRange(by, at).withColumn("__part", F.spark_partition_id()), "running_rows")
    parts = rows.groupBy(by, "__part").agg(*sums, F.max(at).alias(last))

    def earlier(keys: list[str], order: str) -> list[Column]:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        top = last if order == "__part" else at
        return [*[F.sum(c).over(before).alias(f"__{order}_{c}") for c in amounts], F.max(top).over(before).alias(f"__{order}_last")]

    carried = parts.select(by, "__part", *earlier([by], "__part"))
    inside = rows.select(by, at, "__part", *earlier([by, "__part"], at))

    def both(c: str) -> Column:
        a, b = F.col(f"__{at}_{c}"), F.col(f"__{'__part'}_{c}")
        return F.when(a.isNotNull() & b.isNotNull(), a + b).otherwise(F.coalesce(a, b)).alias(c)

    return inside.join(carried, [by, "__part"]).select(
        by, at, *[both(c) for c in amounts], F.coalesce(f"__{at}_last", "____part_last").alias(last))
