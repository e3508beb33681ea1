"""Row filters, distinct values, ranking and top-k with explicit tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def filter_null_pattern(df: DataFrame, missing: Sequence[str] = (), present: Sequence[str] = ()) -> DataFrame:
    """Rows where every ``missing`` column is null and every ``present`` column is not."""
    cond = F.lit(True)
    for c in missing:
        cond = cond & F.col(c).isNull()
    for c in present:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_range(df: DataFrame, col: str, lo=None, hi=None, closed: bool = True) -> DataFrame:
    """``lo <= col <= hi`` (closed) or ``lo <= col < hi`` (half-open); a missing bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & ((F.col(col) <= hi) if closed else (F.col(col) < hi))
    return df.where(cond)


def distinct_values(df: DataFrame, col: str, nulls_last: bool = True) -> DataFrame:
    """Sorted distinct values of ``col`` (a partial aggregate, then a range sort)."""
    order = F.col(col).asc_nulls_last() if nulls_last else F.col(col).asc_nulls_first()
    return df.select(col).distinct().orderBy(order)


def top_k(df: DataFrame, order: Sequence[Column], k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows in ``order``; ``tiebreak`` columns make the cut repeatable.

    Spark runs this as a per-partition top-k followed by a merge of k rows
    per partition, never a full sort.
    """
    return df.orderBy(*order, *[F.col(c) for c in tiebreak]).limit(k)


def rank_rows(df: DataFrame, order: Sequence[Column], col: str = "rank") -> DataFrame:
    """``RANK()`` with gaps over a small result (for example after :func:`top_k`).

    The window has no partition, so it runs in one task: apply it to a cut
    result, not to a whole table.
    """
    return df.withColumn(col, F.rank().over(Window.orderBy(*order)).cast("int"))


def partition_count(df: DataFrame, keys: Sequence[str], col: str = "count") -> DataFrame:
    """Rows per key on every row, as ``count(*) OVER (PARTITION BY keys)``.

    Counted with a partial aggregate and joined back, so a key holding most
    rows is never gathered into one window task.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(col))
    from tabprep.operators.cleaning import null_safe_join
    return null_safe_join(df, counts, keys)


def sort_rows(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool] | bool = True,
              nulls_last: Sequence[bool] | bool = True) -> DataFrame:
    """Multi-key sort with the direction and null placement of each key stated.

    Spark's defaults put nulls first ascending and last descending; here
    every key says where its nulls go, so results read the same in any
    engine. The sort is a range-partitioned distributed sort.
    """
    n = len(keys)
    asc = [ascending] * n if isinstance(ascending, bool) else list(ascending)
    last = [nulls_last] * n if isinstance(nulls_last, bool) else list(nulls_last)
    order = []
    for k, a, nl in zip(keys, asc, last):
        c = F.col(k)
        if a:
            order.append(c.asc_nulls_last() if nl else c.asc_nulls_first())
        else:
            order.append(c.desc_nulls_last() if nl else c.desc_nulls_first())
    return df.orderBy(*order)
