"""Table profiles: shape, types, missing values, per-column value profiles.

Each profile is one aggregate pass over the table (one partial aggregate per
column, all in one job), unpivoted into one row per column afterwards.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.operators.aggregates import attach_row, value_counts


def table_info(df: DataFrame) -> DataFrame:
    """Per column: name, Spark SQL type name, non-null count, and the table's row count."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(f"__nn{i}")
                                                   for i, c in enumerate(cols)]
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString().lower()).alias("data_type"),
                        F.col(f"__nn{i}").alias("non_null"))
               for i, c in enumerate(cols)]
    return counts.select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "e.data_type", "e.non_null", "rows")


def missing_report(df: DataFrame, name_col: str = "column_name") -> DataFrame:
    """Null count and percent (half to even, 2 dp) of each column that has nulls, most first."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(cols)]
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias(name_col), F.col(f"__m{i}").alias("missing"))
               for i, c in enumerate(cols)]
    long = counts.select("__rows", F.explode(F.array(*entries)).alias("e")).select("__rows", "e.*")
    return (long.where(F.col("missing") > 0)
            .select(name_col, "missing",
                    F.bround(100.0 * F.col("missing") / F.col("__rows"), 2).alias("missing_percent"))
            .orderBy(F.col("missing").desc(), F.col(name_col)))


def missingness_contrast(df: DataFrame, col: str, aggs: dict, flag_col: str = "is_present") -> DataFrame:
    """Statistics of other columns, split by whether ``col`` is present (1) or null (0)."""
    return (df.withColumn(flag_col, F.col(col).isNotNull().cast("int"))
            .groupBy(flag_col).agg(*[a.alias(n) for n, a in aggs.items()]))


def column_profile(df: DataFrame, col: str) -> DataFrame:
    """Every value in sort order with its count and percent, null included and last."""
    counts = value_counts(df, col, dropna=False, count_col="rows", share_col="share")
    return (counts.withColumn("percent", F.bround(100.0 * F.col("share"), 2)).drop("share")
            .orderBy(F.col(col).asc_nulls_last()))


def scatter_points(df: DataFrame, x: str, y: str, by: str, n: int, key: str, seed: int = 0) -> DataFrame:
    """Up to ``n`` complete (x, y) points per group, chosen by a seeded hash of ``key``.

    The per-group cut is a row_number filter, which Spark applies as a
    per-partition group limit before the shuffle, so a large group is never
    moved whole.
    """
    from tabprep.operators.aggregates import per_group_sample

    complete = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(by).isNotNull())
    return per_group_sample(complete, by, n, key, seed)


def numeric_text_profile(df: DataFrame, col: str, coeff: float = 1.5) -> DataFrame:
    """Numeric profile of a text column: the values that parse as numbers give
    min, mean (half to even, 2 dp), max, median and the fences
    ``max(min, q1 - k*iqr)`` and ``min(max, q3 + k*iqr)``; the sorted distinct
    non-blank texts that do not parse are listed. Leading blanks are skipped.

    The unparsable texts are kept as a set, so their number is that of
    distinct bad tokens, not of rows.
    """
    from tabprep.operators.schema import parse_number
    from tabprep.operators.stats import quartiles

    text = F.ltrim(F.col(col))
    src = df.select(text.alias("__t"), parse_number(text, "double").alias("__v"))
    ok = F.col("__v").isNotNull() & ~F.isnan("__v")
    nums = src.where(ok)
    agg = nums.agg(F.min("__v").alias("min_value"), F.bround(F.avg("__v"), 2).alias("mean_value"),
                   F.max("__v").alias("max_value"))
    bad = src.where(F.col("__v").isNull() & (F.col("__t") != "")).agg(
        F.array_sort(F.collect_set("__t")).alias("unparsable_values"))
    q = quartiles(nums, "__v")
    out = attach_row(attach_row(agg, q), bad)
    iqr = F.col("q3") - F.col("q1")
    return out.select(
        "min_value", "mean_value", "max_value", F.col("median").alias("median_value"),
        F.greatest(F.col("min_value"), F.col("q1") - coeff * iqr).alias("left_fence"),
        F.least(F.col("max_value"), F.col("q3") + coeff * iqr).alias("right_fence"),
        "unparsable_values")
