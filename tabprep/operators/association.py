"""phi_k association between columns of mixed type.

phi_k (Baak, Koopman, Snoek, Klous, 2020, arXiv:1811.11440) extends the
correlation coefficient to categorical, ordinal and interval columns: the
Pearson chi-square of each pair's contingency table is mapped to the
correlation ``rho`` of a bivariate normal whose discretised table on the same
number of rows and columns has the same (noise-corrected) chi-square.

All data-sized work runs on Spark: interval columns are cut into equal-width
bins, every row is exploded into one (pair, a, b) cell per column pair and
counted with a partial aggregate, so the shuffle carries at most one row per
occupied cell per map task. Per pair this leaves a small contingency table,
reduced on Spark to (N, rows, columns, chi2). Only the final one-row-per-pair
inversion runs in a vectorised pandas UDF.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType
from pyspark import cloudpickle
from pyspark.sql.window import Window

from tabprep.operators.aggregates import attach_row
from tabprep.sources.sinks import materialize

# The inversion runs in Python workers; shipping this module's functions by
# value lets workers run it without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRID_EDGE = 5.0
# Angles and weights of a Gauss-Legendre rule on panels that narrow towards a right angle.
_PANELS = np.pi / 2 * np.append(1 - 0.5 ** np.arange(14), 1.0)


def _norm_cdf(z: np.ndarray) -> np.ndarray:
    return np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in z])


def normal_table(rho: float, rows: int, cols: int) -> np.ndarray:
    """Probabilities of the ``rows`` x ``cols`` cells that equal intervals cut from [-5, 5]^2, under the standard
    bivariate normal distribution with correlation ``rho``.

    The distribution function at the corners is the independent one plus an integral over the
    correlation's angle (Drezner and Wesolowsky, 1990).
    """
    x, y = np.linspace(-GRID_EDGE, GRID_EDGE, rows + 1), np.linspace(-GRID_EDGE, GRID_EDGE, cols + 1)
    h, k = x[:, None, None], y[None, :, None]
    at, weight = np.polynomial.legendre.leggauss(16)
    edges = np.minimum(_PANELS, math.asin(min(rho, 1.0)))
    edges = edges[:np.argmax(edges) + 1]
    half = np.diff(edges)[:, None] / 2
    angle, weight = (edges[:-1, None] + half * (at + 1)).ravel(), (half * weight).ravel()
    spread = np.exp(-(h * h + k * k - 2 * h * k * np.sin(angle)) / (2 * np.cos(angle) ** 2)) @ weight / (2 * np.pi)
    return np.diff(np.diff(np.outer(_norm_cdf(x), _norm_cdf(y)) + spread, axis=0), axis=1)


def normal_chi2(rho: float, rows: int, cols: int) -> float:
    """Chi-square per observation of the normal table with correlation ``rho`` against the one without."""
    free = np.outer(np.diff(_norm_cdf(np.linspace(-GRID_EDGE, GRID_EDGE, rows + 1))),
                    np.diff(_norm_cdf(np.linspace(-GRID_EDGE, GRID_EDGE, cols + 1))))
    return float(((normal_table(rho, rows, cols) - free) ** 2 / free).sum())


_LARGEST: dict[tuple[int, int], float] = {}


def _largest_chi2(rows: int, cols: int) -> float:
    if (rows, cols) not in _LARGEST:
        _LARGEST[rows, cols] = normal_chi2(1.0, rows, cols)
    return _LARGEST[rows, cols]


def phik_from_chi2(chi2: float, n: float, rows: int, cols: int) -> float | None:
    """Invert a contingency table's chi-square to phi_k.

    The noise pedestal is the degrees of freedom ``(r-1)(k-1)``; the maximum
    is ``N (min(r, k) - 1)``. A chi-square at or below the pedestal gives 0;
    otherwise ``rho`` solves ``B(rho) / B(1) = (chi2 - p) / (m - p)`` by
    bisection, with ``B`` the chi-square of the discretised bivariate normal.
    """
    if rows < 2 or cols < 2 or n is None or n < 2 or chi2 is None or np.isnan(chi2):
        return None
    pedestal = (rows - 1) * (cols - 1)
    chi2_max = n * (min(rows, cols) - 1)
    if chi2 <= pedestal or chi2_max <= pedestal:
        return 0.0
    wanted = min((chi2 - pedestal) / (chi2_max - pedestal), 1.0) * _largest_chi2(rows, cols)
    lo, hi = 0.0, 1.0
    for _ in range(40):
        mid = 0.5 * (lo + hi)
        if normal_chi2(mid, rows, cols) < wanted:
            lo = mid
        else:
            hi = mid
    return hi


@pandas_udf(DoubleType())
def phik_udf(chi2: pd.Series, n: pd.Series, rows: pd.Series, cols: pd.Series) -> pd.Series:
    out = [phik_from_chi2(float(c), float(m), int(r), int(k))
           for c, m, r, k in zip(chi2, n, rows, cols)]
    return pd.Series([np.nan if v is None else v for v in out], dtype="float64")


def categorise(df: DataFrame, cols: Sequence[str], interval_cols: Sequence[str],
               bins: int = 10) -> DataFrame:
    """Every column as a category label: interval columns cut into ``bins``
    equal-width bins over their range, others as text. Nulls stay null."""
    interval_cols = list(interval_cols)
    out = df.select(*cols)
    if not interval_cols:
        return out.select(*[F.col(c).cast("string").alias(c) for c in cols])
    rng = out.agg(*[F.min(F.col(c).cast("double")).alias(f"__lo_{i}") for i, c in enumerate(interval_cols)],
                  *[F.max(F.col(c).cast("double")).alias(f"__hi_{i}") for i, c in enumerate(interval_cols)])
    out = attach_row(out, rng)
    exprs = []
    for c in cols:
        if c in interval_cols:
            i = interval_cols.index(c)
            lo, hi = F.col(f"__lo_{i}"), F.col(f"__hi_{i}")
            width = (hi - lo) / bins
            b = F.when(width == 0, F.lit(0)).otherwise(
                F.least(F.floor((F.col(c).cast("double") - lo) / width), F.lit(bins - 1)))
            exprs.append(F.when(F.col(c).isNotNull(), b.cast("string")).alias(c))
        else:
            exprs.append(F.col(c).cast("string").alias(c))
    return out.select(*exprs)


def pair_statistics(df: DataFrame, cols: Sequence[str], interval_cols: Sequence[str] = (),
                    bins: int = 10, pairs: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Per unordered column pair: rows with both present (n), occupied categories
    on each side (rows, cols) and the Pearson chi-square of their table.

    ``pairs`` lists the (i, j) column positions to compute, all pairs by default.
    """
    cats = categorise(df, cols, interval_cols, bins)
    pairs = list(pairs) if pairs is not None else list(itertools.combinations(range(len(cols)), 2))
    cells = F.array(*[F.struct(F.lit(i).alias("x"), F.lit(j).alias("y"),
                               F.col(cols[i]).alias("a"), F.col(cols[j]).alias("b"))
                      for i, j in pairs])
    long = cats.select(F.explode(cells).alias("c")).select("c.*").where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    table = long.groupBy("x", "y", "a", "b").agg(F.count(F.lit(1)).alias("n_ab"))
    a_marg = table.groupBy("x", "y", "a").agg(F.sum("n_ab").alias("n_a"))
    b_marg = table.groupBy("x", "y", "b").agg(F.sum("n_ab").alias("n_b"))
    t = table.join(a_marg, ["x", "y", "a"]).join(b_marg, ["x", "y", "b"])
    per_pair = t.groupBy("x", "y").agg(
        F.sum("n_ab").alias("n"),
        F.sum(F.col("n_ab") * F.col("n_ab") / (F.col("n_a") * F.col("n_b"))).alias("__s"),
        F.count_distinct("a").alias("rows"), F.count_distinct("b").alias("cols"))
    names = F.array(*[F.lit(c) for c in cols])
    return per_pair.select(
        F.element_at(names, F.col("x") + 1).alias("var_x"),
        F.element_at(names, F.col("y") + 1).alias("var_y"),
        "n", "rows", "cols", (F.col("n") * (F.col("__s") - 1)).alias("chi2"))


def _interval_columns(df: DataFrame, cols: Sequence[str], interval_cols: Sequence[str] | None) -> list[str]:
    """With no list given, numeric columns are intervals."""
    if interval_cols is not None:
        return list(interval_cols)
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    return [c for c in cols if df.schema[c].dataType.simpleString() in numeric
            or df.schema[c].dataType.simpleString().startswith("decimal")]


def pair_phik(df: DataFrame, cols: Sequence[str], interval_cols: Sequence[str] | None = None,
              bins: int = 10, pairs: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """(var_x, var_y, n, rows, cols, chi2, phik) per unordered pair of column positions."""
    stats = pair_statistics(df, cols, _interval_columns(df, cols, interval_cols), bins, pairs)
    return stats.withColumn("phik", phik_udf(F.col("chi2"), F.col("n").cast("double"),
                                             F.col("rows"), F.col("cols")))


def phik_matrix(df: DataFrame, cols: Sequence[str], interval_cols: Sequence[str] | None = None,
                bins: int = 10) -> DataFrame:
    """phi_k for every ordered pair of ``cols`` in long form (var_x, var_y, phik).

    With ``interval_cols`` None, numeric columns are treated as intervals.
    The diagonal is 1 for columns with at least two values.
    """
    stats = pair_phik(df, cols, interval_cols, bins)
    both = stats.select("var_x", "var_y", "phik", "n").unionByName(
        stats.select(F.col("var_y").alias("var_x"), F.col("var_x").alias("var_y"), "phik", "n"))
    # A column has two or more values exactly when its minimum and maximum
    # differ: one partial aggregate, no distinct counting.
    varied = df.agg(*[(F.min(c) != F.max(c)).alias(c) for c in cols])
    diag = varied.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("var_x"), F.lit(c).alias("var_y"),
                 F.when(F.col(c), F.lit(1.0)).alias("phik"), F.lit(None).cast("bigint").alias("n"))
        for c in cols])).alias("d")).select("d.*")
    return both.unionByName(diag)


def target_association(df: DataFrame, target: str, cols: Sequence[str],
                       interval_cols: Sequence[str] | None = None, bins: int = 10) -> DataFrame:
    """Features ranked by phi_k with ``target`` (highest first, rank 1).

    Only the target's pairs are computed.
    """
    all_cols = [target] + [c for c in cols if c != target]
    stats = pair_phik(df, all_cols, interval_cols, bins, pairs=[(0, j) for j in range(1, len(all_cols))])
    ranked = stats.select(F.col("var_y").alias("feature"), "phik", "n")
    w = Window.orderBy(F.col("phik").desc_nulls_last(), F.col("feature"))
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def association_by_group(df: DataFrame, group: str, target: str, features: Sequence[str],
                         interval_cols: Sequence[str], bins: int = 10) -> DataFrame:
    """phi_k of ``target`` with each feature inside each group: ``group``, ``feature``, ``phi_k``.

    Intervals are cut over their range in the group. All groups and features are counted in one pass over the
    table, which leaves at most one row per group, feature, target value and bin or category.
    """
    def text(c: str) -> Column:
        return F.col(c).cast("double").cast("string") if c in interval_cols else F.col(c).cast("string")

    long = df.select(group, target, *[text(c).alias(c) for c in features]).unpivot([group, target], list(features), "feature", "value")
    counts = long.groupBy(group, target, "feature", "value").agg(F.count(F.lit(1)).alias("n_ab"))
    is_interval = F.col("feature").isin(list(interval_cols))
    x = F.when(is_interval, F.col("value")).cast("double")
    given = F.col("value").isNotNull() & F.col(target).isNotNull()
    # Stored, so that Spark knows how few rows these are and leaves the counts where they lie.
    spans = materialize(counts.groupBy(group, "feature").agg(
        F.min(F.when(given, x)).alias("lo"), F.max(F.when(given, x)).alias("hi")), "feature_spans")
    width = F.nullif(F.col("hi") - F.col("lo"), F.lit(0.0))
    place = F.coalesce(F.least(F.floor((x - F.col("lo")) * bins / width), F.lit(bins - 1)), F.lit(0))
    cells = counts.where(given).join(spans, [group, "feature"]).withColumn(
        "b", F.when(is_interval, place.cast("string")).otherwise(F.col("value"))).groupBy(
        group, "feature", target, "b").agg(F.sum("n_ab").alias("n_ab"))
    cells = cells.withColumns({"n_a": F.sum("n_ab").over(Window.partitionBy(group, "feature", target)),
                               "n_b": F.sum("n_ab").over(Window.partitionBy(group, "feature", "b"))})
    n = F.sum("n_ab")
    tables = cells.groupBy(group, "feature").agg(
        n.cast("double").alias("n"), F.count_distinct(target).alias("rows"), F.count_distinct("b").alias("cols"),
        (n * (F.sum(F.col("n_ab") / F.col("n_a") * F.col("n_ab") / F.col("n_b")) - 1)).alias("chi2"))
    phi = tables.select(group, "feature", F.nanvl(phik_udf("chi2", "n", "rows", "cols"), F.lit(None)).alias("phi_k"))
    return spans.select(group, "feature").join(phi, [group, "feature"], "left")
