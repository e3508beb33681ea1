"""Operators against literal rows made up for the tests, with pandas or closed forms as the check."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabprep.operators.aggregates import (best_average, crosstab, frequency_report, sample_rows,
                                          sum_product, top_k_groups, value_counts)
from tabprep.operators.association import phik_from_chi2, phik_matrix
from tabprep.operators.cleaning import (dedup_audit, dedup_best, dedup_positional, duplicate_count,
                                        duplicate_rows, impute_group_mean, impute_nearest_class, row_loss)
from tabprep.operators.profiling import missing_report, table_info
from tabprep.operators.schema import (coerce_numeric, downcast_integers, parse_typed_text,
                                      smallest_integral_type, snake_case_columns, to_snake_case)
from tabprep.operators.stats import (box_stats, describe_numeric, histogram, kde, linear_fit, pearson_with,
                                     quantiles, shape_moments)


def test_snake_case_and_downcast(spark):
    assert [to_snake_case(c) for c in ["CreditCard", "estimated_salary", "Year of Release", "userid", "Objects"]] == [
        "credit_card", "estimated_salary", "year_of_release", "userid", "objects"]
    df = spark.createDataFrame([(1, 300, 70000), (-5, 2, 1)], "a bigint, b bigint, c bigint")
    out = downcast_integers(snake_case_columns(df), ["a", "b", "c"])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["tinyint", "smallint", "int"]
    assert smallest_integral_type(None, None) == "tinyint"


def test_typed_parse_of_text(spark):
    rows = [(" 2006.0", "tbd", " 7.5"), ("unknown", " ", "x"), ("NaN", "none", None)]
    df = spark.createDataFrame(rows, "y string, s string, u string")
    out = parse_typed_text(df, {"y": "bigint", "s": "string", "u": "double"}, ["tbd", "none", "unknown", "", "NaN"])
    assert [tuple(r) for r in out.collect()] == [(2006, None, 7.5), (None, None, None), (None, None, None)]
    assert coerce_numeric(spark.createDataFrame([("1.5",), ("x",)], "v string"), ["v"]).collect()[1][0] is None


def test_impute_group_mean_drops_null_keys(spark):
    rows = [("a", 1, 1.0), ("a", 1, None), ("a", None, None), ("b", 2, None)]
    df = spark.createDataFrame(rows, "p string, y int, v double")
    out = {(r.p, r.y): r.v for r in impute_group_mean(df, ["v"], ["p", "y"]).where(F.col("v").isNotNull()).collect()}
    got = sorted(r.v for r in impute_group_mean(df, ["v"], ["p", "y"]).collect())
    assert got == [0.0, 0.0, 1.0, 1.0] and out[("a", 1)] == 1.0


def test_dedup_best_nulls_last_and_idempotent(spark):
    rows = [("x", None, 5.0, 1), ("x", 80, None, 2), ("x", 80, 7.0, 3), (None, 10, 1.0, 4), (None, None, None, 5)]
    df = spark.createDataFrame(rows, "k string, c int, u double, i int")
    out = dedup_best(df, ["k"], [("c", True), ("u", True)])
    got = {r.k: r.i for r in out.collect()}
    assert got == {"x": 3, None: 4}
    again = dedup_best(out, ["k"], [("c", True), ("u", True)])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)
    audit = {r.i: r.kept for r in dedup_audit(df, ["k"], [("c", True)], "i").collect()}
    assert audit[3] is True and audit[2] is False and sum(audit.values()) == 2


def test_duplicates_treat_null_keys_as_equal(spark):
    rows = [("a", None), ("a", None), ("a", 1), ("b", 2)]
    df = spark.createDataFrame(rows, "k string, v int")
    assert duplicate_rows(df, ["k", "v"]).count() == 2
    assert duplicate_count(df) == 1
    pos = spark.createDataFrame([("a", 3, "late"), ("a", 1, "early"), (None, 2, "n")], "k string, p int, v string")
    assert {r.k: r.v for r in dedup_positional(pos, ["k"], ["p"], "first").collect()} == {"a": "early", None: "n"}
    assert {r.k: r.v for r in dedup_positional(pos, ["k"], ["p"], "last").collect()}["a"] == "late"


def test_row_loss_and_missing_report(spark):
    a = spark.createDataFrame([(1, None), (2, "x"), (3, None)], "i int, s string")
    loss = row_loss(a, a.limit(2)).first()
    assert (loss.rows_before, loss.rows_after, loss.rows_removed, loss.percent_lost) == (3, 2, 1, 33.33)
    rep = missing_report(a).collect()
    assert [(r.column_name, r.missing, r.missing_percent) for r in rep] == [("s", 2, 66.67)]
    info = {r.column_name: (r.data_type, r.non_null, r.rows) for r in table_info(a).collect()}
    assert info == {"i": ("int", 3, 3), "s": ("string", 1, 3)}


def test_sum_product_and_best_average(spark):
    df = spark.createDataFrame([("g", 2), ("g", 4), ("g", 5), ("g", 1), ("e", None)], "k string, v int")
    got = {r.k: (r.sum, r.product) for r in sum_product(df, ["k"], "v").collect()}
    assert got == {"g": (12, 40.0), "e": (0, 0.0)}
    # A made-up gradebook: names and grades are invented for the test.
    grades = spark.createDataFrame([("Мария", 5), ("Иван", 4), ("Иван", 3), ("Олег", None)], "name string, grade int")
    extra = spark.createDataFrame([("Мария", 5)], "name string, grade int")
    best = best_average(grades, "name", "grade", extra, all_keys=grades).first()
    assert (best["name"], best["__avg"]) == ("Мария", 5.0)


def test_value_counts_crosstab_frequency(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1), ("b", 0), (None, 1)], "c string, f int")
    vc = {r.c: (r["count"], r.share) for r in value_counts(df, "c", dropna=False).collect()}
    assert vc["a"] == (2, 0.5) and vc[None] == (1, 0.25)
    ct = {r.c: (r.stay, r.left) for r in crosstab(df, "c", "f", [0, 1], ["stay", "left"]).collect()}
    assert ct == {"a": (1, 1), "b": (1, 0)}
    fr = frequency_report(df, "c").first()
    assert (fr.mean_count, fr.median_count, fr.mode_count, fr.max_count, fr.min_count) == (4 / 3, 1.0, 1, 2, 1)
    top = top_k_groups(df, "c", 1).collect()
    assert top[0]["c"] == "a"


def test_sample_rows_is_repeatable_across_partitionings(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = sorted(r.k for r in sample_rows(df.repartition(7), 25, "k", seed=3).collect())
    b = sorted(r.k for r in sample_rows(df.repartition(2), 25, "k", seed=3).collect())
    assert a == b and len(set(a)) == 25
    assert sample_rows(df.limit(5), 25, "k").count() == 5


def test_statistics_match_pandas(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500), "x": rng.gamma(2.0, 3.0, 500), "y": rng.normal(0, 1, 500)})
    pdf.loc[::17, "x"] = np.nan
    df = spark.createDataFrame(pdf)
    d = describe_numeric(df, ["x", "y"]).toPandas().set_index("column_name")
    ref = pdf[["x", "y"]].describe()
    for c in ["x", "y"]:
        assert math.isclose(d.loc[c, "std"], ref.loc["std", c], rel_tol=1e-9)
        assert math.isclose(d.loc[c, "q1"], ref.loc["25%", c], rel_tol=1e-9)
        assert math.isclose(d.loc[c, "q3"], ref.loc["75%", c], rel_tol=1e-9)
    m = shape_moments(df, "x").first()
    assert math.isclose(m.skewness, pdf["x"].skew(), rel_tol=1e-9)
    assert math.isclose(m.kurtosis, pdf["x"].kurt(), rel_tol=1e-9)
    q = {r.p: r.value for r in quantiles(df, "x", [0.25, 0.99]).collect()}
    assert math.isclose(q[0.99], pdf["x"].quantile(0.99), rel_tol=1e-12)
    fit = linear_fit(df, "x", "y").first()
    ok = pdf.dropna()
    slope, intercept = np.polyfit(ok["x"], ok["y"], 1)
    assert math.isclose(fit.slope, slope, rel_tol=1e-8) and math.isclose(fit.intercept, intercept, rel_tol=1e-8)
    r = {row.feature: row.pearson_r for row in pearson_with(df, "y", ["x"]).collect()}
    assert math.isclose(r["x"], ok["x"].corr(ok["y"]), rel_tol=1e-9)


def test_box_stats_whiskers_are_observed_values(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]
    b = box_stats(spark.createDataFrame([(v,) for v in vals], "x double"), "x").first()
    s = pd.Series(vals)
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    assert b.upper_whisker == max(v for v in vals if v <= q3 + 1.5 * (q3 - q1)) == 5.0
    assert b.lower_whisker == 1.0


def test_histogram_last_bin_closed_and_constant_column(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    h = histogram(df, "x", 2).orderBy("bin_index").collect()
    assert [r.rows for r in h] == [1, 2]
    one = histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 25).collect()
    assert len(one) == 1 and one[0].rows == 2


def test_kde_integrates_to_one(spark):
    rng = np.random.default_rng(1)
    df = spark.createDataFrame(pd.DataFrame({"g": [0] * 300 + [1] * 300, "a": rng.normal(40, 9, 600).round()}))
    curve = kde(df, "a", "g", 1000).toPandas()
    for _, grp in curve.groupby("g"):
        grp = grp.sort_values("x")
        assert abs(np.trapezoid(grp["density"], grp["x"]) - 1.0) < 0.01
    const = spark.createDataFrame([(0, 5.0), (0, 5.0)], "g int, a double")
    assert kde(const, "a", "g").count() == 0
    cont = spark.createDataFrame(pd.DataFrame({"g": 0, "a": rng.normal(0, 1, 2000)}))
    exact = kde(cont, "a", "g", 200).toPandas().sort_values("point_index")
    snapped = kde(cont, "a", "g", 200, bin_width=0.01).toPandas().sort_values("point_index")
    assert np.abs(exact["density"].to_numpy() - snapped["density"].to_numpy()).max() < 0.01


def test_phik_limits_and_symmetry(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 4, 2000)
    pdf = pd.DataFrame({"a": x, "b": x, "c": rng.integers(0, 4, 2000), "k": 1})
    m = phik_matrix(spark.createDataFrame(pdf), ["a", "b", "c", "k"], interval_cols=[]).toPandas()
    val = {(r.var_x, r.var_y): r.phik for r in m.itertuples()}
    assert val[("a", "b")] > 0.99 and val[("a", "b")] == val[("b", "a")]
    assert val[("a", "c")] < 0.1
    assert pd.isna(val[("a", "k")]) and pd.isna(val[("k", "k")])
    assert phik_from_chi2(0.5, 100, 2, 2) == 0.0
    assert phik_from_chi2(10.0, 100, 1, 3) is None


def test_nearest_class_uses_absolute_distance(spark):
    rows = [("low", 100.0), ("low", 120.0), ("high", 1000.0), (None, 900.0), (None, None)]
    df = spark.createDataFrame(rows, "p string, v double")
    got = [r.p for r in impute_nearest_class(df, "p", "v").orderBy(F.col("v").asc_nulls_last()).collect()]
    assert got == ["low", "low", "high", "high", None]
    signed = [r.p for r in impute_nearest_class(df, "p", "v", signed=True).where(F.col("v") == 900).collect()]
    assert signed == ["low"]


@pytest.mark.parametrize("partitions", [1, 5])
def test_mart_does_not_depend_on_partitioning(spark, sf0001, partitions):
    from tabprep.plans.marketplace import build_user_features, load_tables
    t = load_tables(spark, sf0001)
    t = {k: v.repartition(partitions) for k, v in t.items()}
    mart = build_user_features(t["ecom_users"], t["ecom_orders"], t["order_items"], t["order_payments"],
                               t["order_reviews"])
    assert mart.groupBy("user_id", "region").count().where("count > 1").count() == 0
    assert mart.count() == build_user_features(*load_tables(spark, sf0001).values()).count()


def test_filters_ranking_and_subset_stats(spark):
    from tabprep.operators.aggregates import compare_subset_stats
    from tabprep.operators.filters import (distinct_values, filter_null_pattern, filter_range, partition_count,
                                           rank_rows, top_k)
    df = spark.createDataFrame([("a", 1.0, None), ("a", None, 2), ("b", 3.0, 3), (None, 3.0, 4)],
                               "k string, x double, y int")
    assert filter_null_pattern(df, missing=["y"], present=["x"]).count() == 1
    assert filter_range(df, "x", 1.0, 3.0, closed=False).count() == 1
    assert [r.k for r in distinct_values(df, "k").collect()] == ["a", "b", None]
    top = top_k(df, [F.col("x").desc_nulls_last()], 2, tiebreak=["y"]).collect()
    assert [r.y for r in top] == [3, 4]
    ranked = rank_rows(df.where(F.col("x").isNotNull()), [F.col("x").desc()]).orderBy("rank", "y").collect()
    assert [r["rank"] for r in ranked] == [1, 1, 3]
    counts = {r.y: r["count"] for r in partition_count(df, ["k"]).collect()}
    assert counts == {None: 2, 2: 2, 3: 1, 4: 1}
    sub = compare_subset_stats(df, ["k"], {"x_max": ("x", F.max)}, F.col("y") > 2).where("k = 'b'").first()
    assert (sub.x_max, sub.x_max_subset) == (3.0, 3.0)


def test_quantiles_of_tied_and_continuous_values(spark):
    rng = np.random.default_rng(5)
    n = 30000
    # a third of the values tie at zero, the rest are continuous
    pdf = pd.DataFrame({"g": rng.integers(0, 2, n), "x": np.where(rng.random(n) < 0.33, 0.0, rng.gamma(2, 50, n))})
    ps = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = quantiles(spark.createDataFrame(pdf), "x", ps, ["g"]).toPandas()
    for (g, p), v in got.set_index(["g", "p"])["value"].items():
        assert math.isclose(v, pdf.loc[pdf.g == g, "x"].quantile(p), rel_tol=1e-12, abs_tol=1e-12)
    glob = quantiles(spark.createDataFrame(pdf), "x", ps).toPandas()
    for p, v in zip(glob["p"], glob["value"]):
        assert math.isclose(v, pdf["x"].quantile(p), rel_tol=1e-12, abs_tol=1e-12)


def test_sort_rows_states_null_placement(spark):
    from tabprep.operators.filters import sort_rows
    df = spark.createDataFrame([(1, None), (2, 5.0), (3, 1.0)], "i int, x double")
    assert [r.i for r in sort_rows(df, ["x"], ascending=False, nulls_last=False).collect()] == [1, 2, 3]
    assert [r.i for r in sort_rows(df, ["x"], ascending=True, nulls_last=True).collect()] == [3, 2, 1]


def test_nan_becomes_null(spark):
    from tabprep.operators.schema import nan_to_null
    df = spark.createDataFrame([(float("nan"), "a"), (1.0, "b")], "x double, s string")
    assert [r.x for r in nan_to_null(df).collect()] == [None, 1.0]


def test_quantiles_mix_small_and_large_groups(spark):
    rng = np.random.default_rng(9)
    small = pd.DataFrame({"g": "small", "x": rng.integers(0, 5, 50).astype(float)})
    large = pd.DataFrame({"g": "large", "x": np.round(rng.normal(10, 3, 5000), 1)})
    pdf = pd.concat([small, large], ignore_index=True)
    ps = [0.1, 0.5, 0.9]
    got = quantiles(spark.createDataFrame(pdf), "x", ps, ["g"]).toPandas()
    assert len(got) == 6
    for (g, p), v in got.set_index(["g", "p"])["value"].items():
        assert math.isclose(v, pdf.loc[pdf.g == g, "x"].quantile(p), rel_tol=1e-12, abs_tol=1e-12)
