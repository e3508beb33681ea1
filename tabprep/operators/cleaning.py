"""Cleaning: imputation, duplicate detection and removal, row-loss accounting.

Group statistics are computed with a (partially pre-aggregated) ``groupBy``
and joined back on the group key, rather than with a window: a hot group then
costs one small row per map task instead of one task holding the whole group,
and adaptive execution broadcasts the statistics when they turn out small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.operators.aggregates import attach_row


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` with nulls matching nulls (``<=>``), keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Fill nulls with literals, per column."""
    return df.na.fill(values)


def group_statistic(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """One row per non-null key combination with the named aggregates."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).groupBy(*keys).agg(*[a.alias(n) for n, a in aggs.items()])


def group_transform(df: DataFrame, keys: Sequence[str], col: str, agg: str = "mean",
                    name: str | None = None) -> DataFrame:
    """Put the group mean or median of ``col`` on every row (null keys get null)."""
    fn = {"mean": F.avg, "median": F.median, "sum": F.sum, "min": F.min,
          "max": F.max, "count": F.count}[agg]
    name = name or f"{col}_{agg}"
    stats = group_statistic(df, keys, {name: fn(col)})
    return df.join(stats, list(keys), "left")


def impute_group_mean(df: DataFrame, cols: Sequence[str], keys: Sequence[str],
                      fallback: float = 0.0) -> DataFrame:
    """Fill nulls with the column's mean over rows sharing ``keys``.

    Rows with a null key, or a group with no value, get ``fallback``.
    """
    stats = group_statistic(df, keys, {f"__mean_{c}": F.avg(c) for c in cols})
    out = df.join(stats, list(keys), "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"__mean_{c}"), F.lit(fallback))
                           for c in cols})
    return out.select(*df.columns)


def impute_group_median(df: DataFrame, col: str, keys: Sequence[str], fallback=None,
                        out_col: str | None = None, round_whole: bool = True) -> DataFrame:
    """Fill nulls with the median over rows sharing ``keys``, rounded half to even.

    Rows with a null key, or a group with no value, get ``fallback`` (null if None).
    """
    out_col = out_col or col
    stats = group_statistic(df, keys, {"__median": F.median(col)})
    med = F.bround(F.col("__median"), 0) if round_whole else F.col("__median")
    fill = F.coalesce(med, F.lit(fallback)) if fallback is not None else med
    out = df.join(stats, list(keys), "left").withColumn(out_col, F.coalesce(F.col(col), fill))
    return out.drop("__median")


def impute_nearest_class(df: DataFrame, label: str, value: str, signed: bool = False,
                         out_col: str | None = None) -> DataFrame:
    """Fill a missing ``label`` with the class whose median ``value`` is nearest.

    Class medians are one row per class, so they are collected into an array
    column on a one-row table and cross-joined (a broadcast of one row). With
    ``signed=True`` the distance is ``median - value`` without ``abs``, which
    always picks the class with the lowest median.
    """
    out_col = out_col or label
    medians = (df.where(F.col(label).isNotNull() & F.col(value).isNotNull())
               .groupBy(label).agg(F.median(value).alias("m"))
               .agg(F.collect_list(F.struct(F.col("m"), F.col(label).alias("l"))).alias("__classes")))
    joined = attach_row(df, medians)
    v = F.col(value)
    dist = (lambda s: s["m"] - v) if signed else (lambda s: F.abs(v - s["m"]))
    scored = F.transform(F.col("__classes"), lambda s: F.struct(dist(s).alias("d"), s["l"].alias("l")))
    nearest = F.array_min(scored)["l"]
    fill = F.when(v.isNotNull() & (F.size(F.col("__classes")) > 0), nearest)
    return joined.withColumn(out_col, F.coalesce(F.col(label), fill)).drop("__classes")


def duplicate_count(df: DataFrame, subset: Sequence[str] | None = None) -> int:
    """Rows beyond the first of each group of equal ``subset`` values (nulls equal)."""
    subset = list(subset or df.columns)
    row = (df.groupBy(*subset).count()
           .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("d")).first())
    return int(row["d"])


def duplicate_rows(df: DataFrame, keys: Sequence[str], count_col: str = "group_rows") -> DataFrame:
    """Every member of a group of rows that share ``keys`` (nulls equal), with the group size."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
    return null_safe_join(df, groups, keys)


def ordering_struct(order: Sequence[tuple[str, bool]], tiebreak: Sequence[str]) -> Column:
    """A struct whose maximum is the best row: (col, descending?) pairs, nulls last.

    Descending columns are compared as is (null is the smallest struct field);
    ascending ones are negated through a null-last flag. ``tiebreak`` columns
    make the choice deterministic.
    """
    fields = []
    for i, (c, descending) in enumerate(order):
        col = F.col(c)
        if descending:
            fields += [col.isNotNull().alias(f"__p{i}"), col.alias(f"__o{i}")]
        else:
            fields += [col.isNotNull().alias(f"__p{i}"), (-col).alias(f"__o{i}")]
    fields += [F.col(c).alias(f"__t{i}") for i, c in enumerate(tiebreak)]
    return F.struct(*fields)


def dedup_best(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
               tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Keep the best row per ``keys`` (nulls equal): highest first for descending
    columns, lowest first for ascending ones, nulls last.

    Implemented as a ``max`` over a struct of the ordering and the row, which
    aggregates partially on the map side: a key held by a third of the rows
    still reduces to one row per map task before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    tiebreak = list(tiebreak) if tiebreak is not None else others
    best = F.max(F.struct(ordering_struct(order, tiebreak).alias("__ord"),
                          F.struct(*others).alias("__row"))).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, "__best.__row.*").select(*df.columns)


def best_row_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                 id_col: str, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Per ``keys``: group size and the ``id_col`` of the row :func:`dedup_best` keeps."""
    tiebreak = list(tiebreak) if tiebreak is not None else [id_col]
    best = F.max(F.struct(ordering_struct(order, tiebreak).alias("__ord"),
                          F.col(id_col).alias("__id")))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"),
                                 best["__id"].alias("__kept_id"))


def dedup_audit(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                id_col: str, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Members of duplicate groups with ``kept``: true for the row :func:`dedup_best` keeps."""
    best = best_row_key(df, keys, order, id_col, tiebreak).where(F.col("__rows") > 1)
    out = null_safe_join(df, best, keys)
    return out.withColumn("kept", F.col(id_col) == F.col("__kept_id")).drop("__rows", "__kept_id")


def dedup_positional(df: DataFrame, keys: Sequence[str], position: Sequence[str],
                     keep: str = "first") -> DataFrame:
    """Keep the first or last row per ``keys`` by ``position`` (a source ordinal)."""
    if keep not in ("first", "last"):
        raise ValueError("keep is 'first' or 'last'")
    others = [c for c in df.columns if c not in keys and c not in position]
    pos = F.struct(*[F.col(c) for c in position])
    row = F.struct(*others)
    pick = F.min_by(row, pos) if keep == "first" else F.max_by(row, pos)
    return df.groupBy(*keys).agg(pick.alias("__row")).select(*keys, "__row.*")


def row_loss(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before, after, removed, and the percent lost (half to even, 2 dp)."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    out = attach_row(b, a)
    removed = F.col("rows_before") - F.col("rows_after")
    return out.select(
        "rows_before", "rows_after", removed.alias("rows_removed"),
        F.bround(F.try_divide(100.0 * removed, F.col("rows_before")), 2).alias("percent_lost"))


def size_class(df: DataFrame, col: str, by: str, low: float = 5,
               out_col: str = "size_class") -> DataFrame:
    """null for null; 0 below ``low``; 2 above the group's upper quartile; else 1."""
    q3 = group_statistic(df.where(F.col(col).isNotNull()), [by],
                         {"__q3": F.percentile(F.col(col), F.lit(0.75))})
    out = df.join(q3, [by], "left")
    c = F.col(col)
    cls = (F.when(c.isNull(), F.lit(None)).when(c < low, F.lit(0))
           .when(c > F.col("__q3"), F.lit(2)).otherwise(F.lit(1))).cast("tinyint")
    return out.withColumn(out_col, cls).drop("__q3")
