"""Distribution statistics: quantiles, summaries, box plots, histograms,
kernel densities, moments and correlation.

Exact quantiles count each group's distinct values, range-partition the counts
and look up the wanted ranks, so that no task has to hold a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from tabprep.operators.aggregates import attach_row
from tabprep.sources.sinks import materialize


def _keep_nonnull(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        x = F.col(c).isNotNull()
        cond = x if cond is None else cond & x
    return df.where(cond)


def approx_quantiles(df: DataFrame, col: str, ps: Sequence[float], accuracy: int = 10000,
                     p_col: str = "p", value_col: str = "value") -> DataFrame:
    """Quantiles from a mergeable sketch: rank error within 1/accuracy of n.

    The sketch is built per partition and merged, so memory stays small
    whatever the row count.
    """
    arr = F.percentile_approx(F.col(col).cast("double"),
                              F.array(*[F.lit(float(p)) for p in ps]), accuracy)
    agg = _keep_nonnull(df, col).agg(arr.alias("__q"))
    ps_arr = F.array(*[F.lit(float(p)) for p in ps])
    return agg.select(F.posexplode("__q").alias("__i", value_col)).select(
        F.element_at(ps_arr, F.col("__i") + 1).alias(p_col), value_col)


def describe_aggs(col: str) -> list[Column]:
    """count, mean, sample std, min and max over non-null values."""
    x = F.col(col).cast("double")
    return [F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max")]


def _describe(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """describe statistics of ``col`` per group of ``keys`` (rows with a null key dropped)."""
    src = _keep_nonnull(df, col, *keys)
    moments = src.groupBy(*keys).agg(*describe_aggs(col))
    q = quartiles(src, col, keys)
    out = attach_row(moments, q) if not keys else moments.join(q, list(keys), "left")
    return out.select(*keys, "count", "mean", "std", "min", "q1", "median", "q3", "max",
                      (F.col("q3") - F.col("q1")).alias("iqr"))


def describe_numeric(df: DataFrame, cols: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """count, mean, sample std, min, q1, median, q3, max, iqr per column.

    A column without values has count 0 and nulls. All columns are summarised
    in one pass, their quartiles in another.
    """
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    moments = numbers.agg(F.array(*[F.struct(F.lit(c).alias(name_col), *describe_aggs(c)) for c in cols]).alias("__m"))
    q = quartiles(numbers.unpivot([], list(cols), name_col, "__v"), "__v", [name_col])
    return moments.select(F.inline("__m")).join(q, name_col, "left").select(
        name_col, "count", "mean", "std", "min", "q1", "median", "q3", "max", (F.col("q3") - F.col("q1")).alias("iqr"))


def describe_by(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """The describe statistics of one column per group of ``by`` (null groups dropped)."""
    return _describe(df, col, list(by))


def describe_text(df: DataFrame, cols: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """count, unique, top and freq per text column, over non-null values.

    A column without values has count and unique 0, and no top or freq.
    """
    texts = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = texts.unpivot([], list(cols), name_col, "__v").where(F.col("__v").isNotNull())
    per_value = long.groupBy(name_col, "__v").agg(F.count(F.lit(1)).alias("__n"))
    found = per_value.groupBy(name_col).agg(
        F.count(F.lit(1)).alias("unique"),
        F.max_by(F.col("__v"), F.struct(F.col("__n"), F.col("__v"))).alias("top"),
        F.max("__n").alias("freq"))
    counts = texts.agg(F.array(*[F.struct(F.lit(c).alias(name_col), F.count(c).alias("count")) for c in cols]).alias("__c"))
    return counts.select(F.inline("__c")).join(found, name_col, "left").select(
        name_col, "count", F.coalesce("unique", F.lit(0)).alias("unique"), "top", "freq")


def iqr_fences(df: DataFrame, col: str, by: Sequence[str] = (), coeff: float = 1.5,
               clamp: bool = False) -> DataFrame:
    """q1, q3, iqr and the fences ``q1 - k*iqr``, ``q3 + k*iqr`` per group.

    With ``clamp`` the fences are limited to the observed min and max.
    """
    x = F.col(col).cast("double")
    src = _keep_nonnull(df, col, *by)
    rng = src.groupBy(*by).agg(F.min(x).alias("__min"), F.max(x).alias("__max"))
    q = quartiles(src, col, by)
    agg = attach_row(rng, q) if not by else rng.join(q, list(by), "inner")
    q1, q3 = F.col("q1"), F.col("q3")
    lo, hi = q1 - coeff * (q3 - q1), q3 + coeff * (q3 - q1)
    if clamp:
        lo, hi = F.greatest(lo, F.col("__min")), F.least(hi, F.col("__max"))
    return agg.select(*by, q1.alias("q1"), q3.alias("q3"), (q3 - q1).alias("iqr"),
                      lo.alias("lower_fence"), hi.alias("upper_fence"))


def outlier_rows(df: DataFrame, col: str, by: Sequence[str] = (), coeff: float = 1.5) -> DataFrame:
    """Rows whose ``col`` lies outside their group's fences."""
    fences = iqr_fences(df, col, by, coeff)
    x = F.col(col)
    src = attach_row(df, fences) if not by else df.join(fences, list(by), "inner")
    return (src.where((x < F.col("lower_fence")) | (x > F.col("upper_fence")))
            .drop("q1", "q3", "iqr", "lower_fence", "upper_fence"))


def box_stats(df: DataFrame, col: str, by: Sequence[str] = (), coeff: float = 1.5) -> DataFrame:
    """Quartiles, median, iqr and observed whiskers per group.

    Whiskers are the most extreme values inside the fences: one pass for the
    quartiles, a join of the (small) per-group fences onto the distinct values
    and one conditional min/max aggregate.
    """
    x = F.col(col).cast("double")
    src = _keep_nonnull(df, col, *by).select(*by, x.alias("__x"))
    q = quartiles(src, "__x", by).withColumn("iqr", F.col("q3") - F.col("q1"))
    values = src.distinct()
    joined = attach_row(values, q) if not by else values.join(q, list(by), "inner")
    lo = F.col("q1") - coeff * F.col("iqr")
    hi = F.col("q3") + coeff * F.col("iqr")
    wh = joined.groupBy(*by, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("__x") >= lo, F.col("__x"))).alias("lower_whisker"),
        F.max(F.when(F.col("__x") <= hi, F.col("__x"))).alias("upper_whisker"))
    return wh


def histogram(df: DataFrame, col: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width counts over each group's [min, max]; the last bin is closed.

    Empty bins are listed; when min = max one bin holds every value. Rows are
    reduced to one count per group and distinct value before they meet the
    ranges, so a large group isn't moved whole.
    """
    x = F.col(col).cast("double")
    src = _keep_nonnull(df, col, *by).groupBy(*by, x.alias("__x")).agg(F.count(F.lit(1)).alias("__c"))
    rng = src.groupBy(*by).agg(F.min("__x").alias("__lo"), F.max("__x").alias("__hi"))
    rng = rng.withColumn("__w", (F.col("__hi") - F.col("__lo")) / bins)
    joined = attach_row(src, rng) if not by else src.join(rng, list(by), "inner")
    idx = F.when(F.col("__w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("__x") - F.col("__lo")) / F.col("__w")), F.lit(bins - 1))).cast("int")
    counts = joined.groupBy(*by, idx.alias("bin_index")).agg(F.sum("__c").alias("rows"))
    nbins = F.when(F.col("__w") == 0, F.lit(1)).otherwise(F.lit(bins))
    grid = rng.select(*by, "__lo", "__w", F.explode(F.sequence(F.lit(0), nbins - 1)).alias("bin_index"))
    out = grid.join(counts, [*by, "bin_index"], "left")
    return out.select(*by, "bin_index",
                      (F.col("__lo") + F.col("bin_index") * F.col("__w")).alias("bin_lo"),
                      F.when(F.col("__w") == 0, F.col("__lo"))
                      .otherwise(F.col("__lo") + (F.col("bin_index") + 1) * F.col("__w")).alias("bin_hi"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def density_histogram(df: DataFrame, col: str, width: float, by: str) -> DataFrame:
    """Per-group densities on shared fixed-width edges.

    Edges run from the column's minimum (truncated to an integer) in steps of
    ``width`` while not above the maximum (rounded half to even) plus one;
    the tail past the last edge is dropped. Bins are left-closed, the last one
    closed. density = rows / (group's in-range values * width).
    """
    x = F.col(col).cast("double")
    src = df.where(x.isNotNull()).select(F.col(by), x.alias("__x"))
    rng = src.agg(F.min("__x").alias("__min"), F.max("__x").alias("__max"))
    lo = F.col("__min").cast("long").cast("double")
    hi1 = F.bround(F.col("__max"), 0) + 1
    n_edges = F.floor((hi1 - lo) / F.lit(width)).cast("int") + 1
    rng = rng.select(lo.alias("__lo"), n_edges.alias("__ne"))
    rng = rng.withColumn("__nb", F.col("__ne") - 1).where(F.col("__nb") >= 1)
    joined = attach_row(src, rng)
    raw = F.floor((F.col("__x") - F.col("__lo")) / F.lit(width)).cast("int")
    last_edge = F.col("__lo") + F.col("__nb") * F.lit(width)
    idx = (F.when((F.col("__x") < F.col("__lo")) | (F.col("__x") > last_edge), F.lit(None))
           .when(F.col("__x") == last_edge, F.col("__nb") - 1)
           .otherwise(raw))
    counts = (joined.withColumn("bin_index", idx).where(F.col("bin_index").isNotNull())
              .groupBy(by, "bin_index").agg(F.count(F.lit(1)).alias("rows")))
    groups = src.select(by).where(F.col(by).isNotNull()).distinct()
    grid = attach_row(groups, rng).select(
        by, "__lo", F.explode(F.sequence(F.lit(0), F.col("__nb") - 1)).alias("bin_index"))
    out = grid.join(counts, [by, "bin_index"], "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"))
    total = out.groupBy(by).agg(F.sum("rows").alias("__in"))
    out = out.join(total, by, "inner")
    return out.select(
        by, "bin_index",
        (F.col("__lo") + F.col("bin_index") * F.lit(width)).alias("bin_lo"),
        (F.col("__lo") + (F.col("bin_index") + 1) * F.lit(width)).alias("bin_hi"),
        "rows",
        F.try_divide(F.col("rows").cast("double"), F.col("__in") * F.lit(float(width))).alias("density"))


def kde(df: DataFrame, col: str, by: str, points: int = 1000, bin_width: float | None = None) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced points.

    Bandwidth ``s * n^(-1/5)`` (Scott's rule); the grid spans half a range
    beyond each end. Values are first reduced to (value, count) per group, so
    the kernel sum costs distinct values times grid points; the grid and the
    distinct values are joined on the group and summed in parallel.

    For a continuous column with very many distinct values, ``bin_width``
    snaps values to the nearest multiple of it before counting (the moments
    and range still come from the exact values), which bounds the distinct
    values by range / bin_width at a kernel error below bin_width / 2.
    """
    x = F.col(col).cast("double")
    src = df.where(x.isNotNull() & F.col(by).isNotNull()).select(F.col(by), x.alias("__x"))
    stats = (src.groupBy(by).agg(F.count("__x").alias("__n"), F.stddev_samp("__x").alias("__s"),
                                 F.min("__x").alias("__min"), F.max("__x").alias("__max"))
             .where((F.col("__n") >= 2) & (F.col("__s") > 0)))
    stats = stats.withColumn("__h", F.col("__s") * F.pow(F.col("__n"), F.lit(-0.2)))
    stats = stats.withColumn("__r", F.col("__max") - F.col("__min"))
    start = F.col("__min") - F.col("__r") / 2
    step = (2 * F.col("__r")) / (points - 1)
    grid = stats.select(by, "__n", "__h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"),
                        start.alias("__start"), step.alias("__step"))
    grid = grid.withColumn("x", F.col("__start") + F.col("point_index") * F.col("__step"))
    snapped = src if bin_width is None else src.withColumn(
        "__x", F.round(F.col("__x") / F.lit(float(bin_width))) * F.lit(float(bin_width)))
    values = snapped.groupBy(by, "__x").agg(F.count(F.lit(1)).alias("__c"))
    pair = grid.join(values, by, "inner")
    z = (F.col("x") - F.col("__x")) / F.col("__h")
    phi = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = pair.groupBy(by, "point_index", "x", "__n", "__h").agg(F.sum(F.col("__c") * phi).alias("__k"))
    return dens.select(by, F.col("point_index").cast("int"), "x",
                       (F.col("__k") / (F.col("__n") * F.col("__h"))).alias("density"))


def smooth_density(df: DataFrame, col: str, by: Sequence[str], points: int = 1000, steps: int = 32,
                   reach: int = 5) -> DataFrame:
    """Gaussian kernel density per group for values that hardly ever repeat, within 0.1% of the curve's peak.

    Same bandwidth and grid as :func:`kde`. Values are shared out between the two nearest of evenly spaced
    nodes, ``steps`` to a bandwidth, so their number no longer matters. Each grid point then adds up the nodes
    within ``reach`` bandwidths: nodes and points are joined on stretches of that length.
    Groups with fewer than two values, or equal ones only, have no rows.
    """
    by = list(by)
    values = _keep_nonnull(df, col, *by).groupBy(*by, F.col(col).cast("double").alias("__x")).agg(F.count(F.lit(1)).alias("__c"))
    rows = _keep_nonnull(df, col, *by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp(F.col(col).cast("double")).alias("__s"),
        F.min(F.col(col).cast("double")).alias("__lo"), F.max(F.col(col).cast("double")).alias("__hi"))
    # Stored, so that Spark knows how few rows these are and leaves the values where they lie.
    curves = materialize(rows.where((F.col("__n") >= 2) & (F.col("__hi") > F.col("__lo"))).withColumn(
        "__h", F.col("__s") * F.pow("__n", F.lit(-0.2))).drop("__s"), "density_curves")
    at = (F.col("__x") - F.col("__lo")) / F.col("__h") * steps
    near = values.join(curves, by).withColumns({"__node": F.floor(at), "__up": at - F.floor(at)})
    near = near.groupBy(*by, "__node").agg(F.sum(F.col("__c") * (1 - F.col("__up"))).alias("__low"),
                                           F.sum(F.col("__c") * F.col("__up")).alias("__high"))
    nodes = near.select(*by, F.inline(F.array(
        F.struct(F.col("__node"), F.col("__low").alias("__w")),
        F.struct((F.col("__node") + 1).alias("__node"), F.col("__high").alias("__w"))))).groupBy(*by, "__node").agg(
        F.sum("__w").alias("__w")).withColumn("__stretch", F.floor(F.col("__node") / (steps * reach)))
    span = F.col("__hi") - F.col("__lo")
    grid = curves.select(*by, "__n", "__h", "__lo", span.alias("__r"), F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
    grid = grid.withColumn("x", F.col("__lo") + F.col("__r") * (2 * F.col("point_index") / F.lit(points - 1) - 0.5))
    place = (F.col("x") - F.col("__lo")) / F.col("__h")
    own = F.floor(place / reach)
    asked = grid.select(*by, "point_index", place.alias("__at"), F.explode(F.sequence(own - 1, own + 1)).alias("__stretch"))
    z = F.col("__at") - F.col("__node") / steps
    sums = asked.join(nodes, [*by, "__stretch"]).groupBy(*by, "point_index").agg(
        F.sum(F.col("__w") * F.exp(-0.5 * z * z)).alias("__k"))
    return grid.join(sums, [*by, "point_index"], "left").select(
        *by, F.col("point_index").cast("int"), "x",
        (F.coalesce("__k", F.lit(0.0)) / (F.col("__n") * F.col("__h") * math.sqrt(2 * math.pi))).alias("density"))


def shape_moments(df: DataFrame, col: str) -> DataFrame:
    """n, bias-corrected sample skewness and excess kurtosis (as pandas computes them)."""
    x = F.col(col).cast("double")
    agg = df.where(x.isNotNull()).agg(F.count(x).alias("n"), F.avg(x).alias("__m"))
    centred = attach_row(df.where(x.isNotNull()), agg).select(
        "n", (x - F.col("__m")).alias("__d"))
    mom = centred.groupBy("n").agg(F.avg(F.pow("__d", 2)).alias("m2"),
                                   F.avg(F.pow("__d", 3)).alias("m3"),
                                   F.avg(F.pow("__d", 4)).alias("m4"))
    mom = agg.select("n").join(mom, "n", "left")
    n = F.col("n").cast("double")
    g1 = F.col("m3") / F.pow(F.col("m2"), 1.5)
    g2 = F.col("m4") / F.pow(F.col("m2"), 2) - 3
    ok = F.col("m2") > 0
    skew = F.when(ok & (n > 2), g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(ok & (n > 3), ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return mom.select("n", skew.alias("skewness"), kurt.alias("kurtosis"))


def pearson_with(df: DataFrame, target: str, features: Sequence[str],
                 name_col: str = "feature") -> DataFrame:
    """Pairwise-complete Pearson r of ``target`` with each feature, and n.

    One aggregate over the unpivoted features; r is null when n < 2 or a side
    is constant.
    """
    y = F.col(target).cast("double")
    long = df.select(y.alias("__y"), *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        ["__y"], list(features), name_col, "__x")
    long = long.where(F.col("__x").isNotNull() & F.col("__y").isNotNull())
    agg = long.groupBy(name_col).agg(
        F.count(F.lit(1)).alias("n"), F.corr("__x", "__y").alias("__r"),
        F.stddev_pop("__x").alias("__sx"), F.stddev_pop("__y").alias("__sy"))
    r = F.when((F.col("n") >= 2) & (F.col("__sx") > 0) & (F.col("__sy") > 0), F.col("__r"))
    names = df.sparkSession.createDataFrame([(f,) for f in features], f"{name_col} string")
    return names.join(agg, name_col, "left").select(
        name_col, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), r.alias("pearson_r"))


def _pearson(x: Column, y: Column) -> Column:
    """Pearson r as an aggregate; null, not an error, if a side is constant."""
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))))


def correlation_matrix(df: DataFrame, cols: Sequence[str], names: tuple[str, str] = ("feature_a", "feature_b")) -> DataFrame:
    """Pearson r of every ordered pair of columns, each over the rows that have both, and their number n.

    One aggregate holds the moments of all pairs. r is null when n < 2 or a side is constant in these rows.
    """
    x = {c: F.col(c).cast("double") for c in cols}

    def pair(a: str, b: str) -> Column:
        left, right = F.when(x[b].isNotNull(), x[a]), F.when(x[a].isNotNull(), x[b])
        varied = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
        r = F.lit(1.0) if a == b else _pearson(left, right)
        return F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.count(left).alias("n"), F.when(varied, r).alias("pearson_r"))

    pairs = df.agg(F.array(*[pair(a, b) for i, a in enumerate(cols) for b in cols[i:]]).alias("__p")).select(F.inline("__p"))
    both = pairs.unionByName(pairs.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "pearson_r"))
    return both.select(F.col("a").alias(names[0]), F.col("b").alias(names[1]), "n", "pearson_r")


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, least-squares slope and intercept of y on x, and Pearson r."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    src = df.where(xs.isNotNull() & ys.isNotNull())
    agg = src.agg(F.count(F.lit(1)).alias("n"), F.regr_slope(ys, xs).alias("__b"),
                  F.regr_intercept(ys, xs).alias("__a"), F.corr(xs, ys).alias("__r"),
                  F.stddev_pop(xs).alias("__sx"), F.stddev_pop(ys).alias("__sy"))
    ok = (F.col("n") >= 2) & (F.col("__sx") > 0)
    return agg.select("n", F.when(ok, F.col("__b")).alias("slope"),
                      F.when(ok, F.col("__a")).alias("intercept"),
                      F.when(ok & (F.col("__sy") > 0), F.col("__r")).alias("r"))


def quantiles(df: DataFrame, col: str, ps: Sequence[float], by: Sequence[str] = (),
              p_col: str = "p", value_col: str = "value") -> DataFrame:
    """Exact, linearly interpolated quantiles in long form: one row per group and p.

    Rows are reduced to one count per group and distinct value, so ties cost
    nothing further. The counts are stored range-partitioned by group and
    value; from the totals per partition follows which partitions hold the
    wanted ranks, and only those are counted through. A group of any size is
    thus spread over as many partitions as it needs. Groups without values,
    or with a null key, have no rows.
    """
    by = list(by)
    counts = (_keep_nonnull(df, col, *by).groupBy(*by, F.col(col).cast("double").alias("__x"))
              .agg(F.count(F.lit(1)).alias("__c")))
    counts = materialize(counts.repartitionByRange(*by, "__x").withColumn("__part", F.spark_partition_id()),
                         "value_counts")

    def running(within: WindowSpec, amount: str) -> Column:
        return F.coalesce(F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def wanted(first: Column, count: Column, ranks: str | Column) -> Column:
        """The entries of ``ranks`` that need a value among the ``count`` ones from rank ``first`` on."""
        return F.filter(ranks, lambda r: (F.floor(r["at"]) < first + count) & (F.ceil(r["at"]) >= first))

    parts = counts.groupBy(*by, "__part").agg(F.sum("__c").alias("__in"))
    parts = parts.withColumns({"__before": running(Window.partitionBy(*by).orderBy("__part"), "__in"),
                               "__n": F.sum("__in").over(Window.partitionBy(*by))})
    ranks = F.array(*[F.struct(F.lit(float(p)).alias("p"), (F.lit(float(p)) * (F.col("__n") - 1)).alias("at"))
                      for p in ps])
    parts = parts.select(*by, "__part", "__before", wanted(F.col("__before"), F.col("__in"), ranks).alias("__ranks"))

    rows = counts.join(parts.where(F.size("__ranks") > 0), [*by, "__part"])
    rows = rows.withColumn("__first", F.col("__before") + running(Window.partitionBy(*by, "__part").orderBy("__x"), "__c"))
    hits = rows.select(*by, "__x", F.explode(wanted(F.col("__first"), F.col("__c"), "__ranks")).alias("__r"))
    low, high = F.min("__x"), F.max("__x")
    share = F.first(F.col("__r.at") - F.floor("__r.at"))
    return hits.groupBy(*by, F.col("__r.p").alias(p_col)).agg(
        F.when(low == high, low).otherwise(low + share * (high - low)).alias(value_col))


def quartiles(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """q1, median and q3 per group as columns."""
    long = quantiles(df, col, [0.25, 0.5, 0.75], by, p_col="__qp", value_col="__qv")
    return long.groupBy(*by).agg(
        F.max(F.when(F.col("__qp") == 0.25, F.col("__qv"))).alias("q1"),
        F.max(F.when(F.col("__qp") == 0.5, F.col("__qv"))).alias("median"),
        F.max(F.when(F.col("__qp") == 0.75, F.col("__qv"))).alias("q3"))
