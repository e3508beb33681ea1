"""Grouped aggregates and reshaping.

All of these are hash aggregates with a map-side partial step, so a hot key
costs one partial row per map task. Totals that every group needs (shares,
overall rates) are computed as a one-row aggregate and cross-joined, which is
a broadcast of a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row frame (a global aggregate) on every row of ``df``.

    The right side is cut to one row and broadcast, so this is a map-side
    lookup of a single row: it forms no row pairs and needs no shuffle.
    """
    return df.crossJoin(F.broadcast(one_row.limit(1)))


def value_counts(df: DataFrame, col: str, dropna: bool = True, normalize: bool = True,
                 count_col: str = "count", share_col: str = "share") -> DataFrame:
    """Rows per value of ``col`` and the value's share of all counted rows."""
    src = df.where(F.col(col).isNotNull()) if dropna else df
    counts = src.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    if not normalize:
        return counts
    total = src.agg(F.count(F.lit(1)).alias("__total"))
    return (attach_row(counts, total)
            .withColumn(share_col, F.col(count_col) / F.col("__total")).drop("__total"))


def share_within_group(df: DataFrame, group: Sequence[str], sub: Sequence[str],
                       count_col: str = "count", share_col: str = "share") -> DataFrame:
    """Each subgroup's row count and its share of the parent group's rows."""
    counts = df.groupBy(*group, *sub).agg(F.count(F.lit(1)).alias(count_col))
    w = Window.partitionBy(*group)
    return counts.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(w))


def band_counts(df: DataFrame, by: Sequence[str], bands: dict[str, Column],
                pct_scale: int | None = 2) -> DataFrame:
    """Per group: total rows, rows matching each band predicate, and percents.

    Bands are independent predicates, so they may overlap or test for null.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in bands.items()]
    out = df.groupBy(*by).agg(*aggs)
    if pct_scale is None:
        return out
    return out.withColumns({
        f"{name}_pct": F.bround(100.0 * F.col(name) / F.col("total_rows"), pct_scale)
        for name in bands})


def crosstab(df: DataFrame, row: str, col: str, values: Sequence, names: Sequence[str] | None = None,
             normalize: bool = False) -> DataFrame:
    """Zero-filled counts of ``row`` by ``col``; with ``normalize``, shares of all the row's
    non-null values, listed or not.

    The column values are passed explicitly, so the pivot needs no extra pass
    to discover them.
    """
    names = list(names or [str(v) for v in values])
    aggs = [F.count_if(F.col(col) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    if normalize:
        aggs = [F.try_divide(F.count_if(F.col(col) == F.lit(v)), F.count(col)).alias(n) for v, n in zip(values, names)]
    return df.where(F.col(row).isNotNull()).groupBy(row).agg(*aggs)


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str],
         variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and value column."""
    return df.unpivot(list(ids), list(values), variable, value)


def metric_vs_overall(df: DataFrame, by: str, value: str, agg: str = "mean",
                      count_col: str = "clients", metric_col: str = "rate",
                      overall_col: str = "overall_rate") -> DataFrame:
    """Per value of ``by``: rows and the metric, beside the metric over all rows."""
    fn = {"mean": F.avg, "sum": F.sum, "median": F.median}[agg]
    overall = df.agg(fn(value).alias(overall_col))
    per = (df.where(F.col(by).isNotNull()).groupBy(by)
           .agg(F.count(F.lit(1)).alias(count_col), fn(value).alias(metric_col)))
    return attach_row(per, overall)


def category_means(df: DataFrame, by: str, value: str, label_col: str,
                   unknown: str = "не указано") -> DataFrame:
    """Mean of ``value`` and row count per category; null forms the ``unknown`` group."""
    return (df.withColumn(label_col, F.coalesce(F.col(by), F.lit(unknown)))
            .groupBy(label_col)
            .agg(F.count(F.lit(1)).alias("venues"), F.avg(value).alias("mean_rating")))


def frequency_report(df: DataFrame, col: str) -> DataFrame:
    """Mean, median, mode, max and min of the per-value row counts (null is a value)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(
        F.avg("__n").alias("mean_count"),
        F.median("__n").cast("double").alias("median_count"),
        F.mode("__n", True).alias("mode_count"),
        F.max("__n").alias("max_count"),
        F.min("__n").alias("min_count"))


def group_mode(col: str | Column, default=None) -> Column:
    """Most frequent non-null value, the smallest on ties (an aggregate expression)."""
    m = F.mode(col, True)
    return F.coalesce(m, F.lit(default)) if default is not None else m


def weighted_mean(total: str | Column, weight: str | Column) -> Column:
    """Ratio of sums, null when the weights sum to zero (an aggregate expression)."""
    return F.try_divide(F.sum(total).cast("double"), F.sum(weight).cast("double"))


def top_k_groups(df: DataFrame, key: str, k: int, count_col: str = "count",
                 dropna: bool = True) -> DataFrame:
    """The ``k`` most frequent keys; ties broken by key ascending."""
    src = df.where(F.col(key).isNotNull()) if dropna else df
    counts = src.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last()).limit(k)


def sum_product(df: DataFrame, keys: Sequence[str], col: str, sum_col: str = "sum",
                product_col: str = "product") -> DataFrame:
    """Sum and product of ``col`` per group, (0, 0) for groups with no values."""
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(col), F.lit(0)).alias(sum_col),
        F.when(F.count(col) > 0, F.product(F.col(col).cast("double")))
        .otherwise(F.lit(0.0)).alias(product_col))


def best_average(df: DataFrame, key: str, value: str, additions: DataFrame | None = None,
                 all_keys: DataFrame | None = None) -> DataFrame:
    """Append rows, average ``value`` per key (0 for keys without values), return the best.

    ``all_keys`` lists keys that count even without values; ties are broken
    by key ascending.
    """
    rows = df.unionByName(additions) if additions is not None else df
    means = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias("__avg"))
    if all_keys is not None:
        means = all_keys.select(key).where(F.col(key).isNotNull()).distinct().join(means, key, "left")
    means = means.withColumn("__avg", F.coalesce(F.col("__avg"), F.lit(0.0)))
    return means.orderBy(F.col("__avg").desc(), F.col(key).asc()).limit(1)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for the same seed.

    Rows are ranked by a hash of the seed and their unique ``key``, so the
    choice does not depend on partitioning; the top ``n`` by that hash is a
    per-partition top-n followed by a merge of at most ``n`` rows per partition.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("__h", h).orderBy("__h", key).limit(n).drop("__h")


def per_group_sample(df: DataFrame, group: str, n: int, key: str, seed: int = 0) -> DataFrame:
    """Up to ``n`` rows per group, chosen by a seeded hash of the unique ``key``."""
    w = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def compare_subset_stats(df: DataFrame, keys: Sequence[str], aggs: dict, subset: Column,
                         suffix: str = "_subset") -> DataFrame:
    """Group statistics over all rows beside the same statistics over a subset.

    ``aggs`` maps output names to (column, aggregate function) pairs, such as
    ``{"seats_med": ("seats", F.median)}``; ``subset`` is a predicate, and the
    subset statistics come from the same single aggregate pass.
    """
    out = []
    for name, (col, fn) in aggs.items():
        out.append(fn(F.col(col)).alias(name))
        out.append(fn(F.when(subset, F.col(col))).alias(f"{name}{suffix}"))
    return df.groupBy(*keys).agg(*out)
