"""Marketplace rows that contradict each other: set aside with their reason, the rest kept.

Each table is written once, in two parts that together are the source: ``reason`` is null
for kept rows and names the fault of rejected ones.

* ``no_parent``: an order whose buyer is unknown or missing, or an item, payment
  or review of an unknown order. Rejected orders still count as parents.
* ``repeated``: all but one of several payments that are equal in every column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.aggregates import union_all
from tabprep.plans.marketplace import load_tables
from tabprep.sources.sinks import materialize

NO_PARENT, REPEATED = "no_parent", "repeated"
#: Child tables with the column that names their parent, and the parent's table.
PARENTS = {"ecom_orders": ("buyer_id", "ecom_users"), "order_items": ("order_id", "ecom_orders"),
           "order_payments": ("order_id", "ecom_orders"), "order_reviews": ("order_id", "ecom_orders")}
#: Copies that one row of counts is turned into at a time.
_COPIES = 10_000


def parent_keys(parents: DataFrame, key: str) -> DataFrame:
    """The distinct keys, stored: a join with them can then split the rows of a key that very many children share."""
    return materialize(parents.select(F.col(key).alias("__key")).where("__key is not null").distinct(), "parent_keys")


def mark_orphans(df: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """``df`` with a ``reason`` for rows whose ``key`` is null or not among the ``known`` ones."""
    return df.join(known, F.col(key) == F.col("__key"), "left").withColumn(
        "reason", F.when(F.col("__key").isNull(), NO_PARENT)).drop("__key")


def mark_repeats(df: DataFrame) -> DataFrame:
    """One of several equal rows without a ``reason`` stays, the others get one.

    Equal rows are counted, which works map-side whatever their number, and written out again from the count.
    """
    cols = [c for c in df.columns if c != "reason"]
    n, part = F.col("__n"), F.col("__part")
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__all"))
    first = F.struct(F.lit(1).cast("long").alias("__n"), F.col("reason").alias("__why"))
    rest = F.struct((F.col("__all") - 1).alias("__n"), F.coalesce("reason", F.lit(REPEATED)).alias("__why"))
    both = counts.select(*cols, F.inline(F.array(first, rest))).where(n > 0)
    parts = both.withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / _COPIES))))
    size = F.least(F.lit(_COPIES).cast("long"), n - part * _COPIES).cast("int")
    return parts.withColumn("__part", F.explode(F.array_repeat(F.lit(0), size))).select(*cols, F.col("__why").alias("reason"))


def quarantine(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each child table stored with the column ``reason``: null for kept rows, else why a row is rejected.

    The stored tables are partitioned by ``reason``, so reading the kept or the rejected rows reads no others.
    """
    known = {parent: parent_keys(tables[parent], key) for key, parent in set(PARENTS.values())}
    out = {}
    for name, (key, parent) in PARENTS.items():
        marked = mark_orphans(tables[name], key, known[parent])
        out[name] = materialize(mark_repeats(marked) if name == "order_payments" else marked, f"checked_{name}",
                                partition_by=["reason"])
    return out


def rejected_rows(checked: Mapping[str, DataFrame]) -> DataFrame:
    """How many rows of each table and order are rejected for each reason."""
    return union_all([df.where("reason is not null").groupBy("order_id", "reason").agg(
        F.count(F.lit(1)).alias("rejected_rows")).select(F.lit(name).alias("source_table"), "order_id", "reason", "rejected_rows")
        for name, df in checked.items()])


def marketplace_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split every marketplace table into kept and rejected rows, and count the rejected ones per order and reason."""
    return rejected_rows(quarantine(load_tables(spark, base_dir)))
