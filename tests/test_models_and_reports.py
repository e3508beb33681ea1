"""Jobs with a model, a tolerance or stored tables behind them."""

import math
import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabprep.operators.association import normal_table, phik_from_chi2
from tabprep.operators.logistic import fit_logistic
from tabprep.operators.stats import correlation_matrix, smooth_density
from tabprep.plans import churn_models, result_sql
from tabprep.plans.marketplace import load_tables
from tabprep.plans.quarantine import PARENTS, mark_repeats, quarantine
from tabprep.plans.reporting import store_reports
from tests.frames import duckdb_result
from tests.jobs import job

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_kept_and_rejected_rows_are_the_source(spark, data_root, scale):
    tables = load_tables(spark, os.path.join(data_root, scale))
    checked = quarantine(tables)
    assert set(checked) == set(PARENTS)
    for name, df in checked.items():
        back = df.select(*tables[name].columns)
        assert back.exceptAll(tables[name]).count() == 0 and tables[name].exceptAll(back).count() == 0
        assert df.where("reason is null").count() > 0


def test_many_copies_leave_one(spark):
    df = spark.createDataFrame([("a", 1, None)] * 3 + [("b", None, None), ("x", 1, "no_parent"), ("x", 1, "no_parent")],
                               "id string, n int, reason string").unionByName(
        spark.range(25_001).select(F.lit("c").alias("id"), F.lit(2).alias("n"), F.lit(None).cast("string").alias("reason")))
    got = {(r.id, r.reason): r["count"] for r in mark_repeats(df).groupBy("id", "reason").count().collect()}
    assert got == {("a", None): 1, ("a", "repeated"): 2, ("b", None): 1, ("x", "no_parent"): 2, ("c", None): 1, ("c", "repeated"): 25_000}


def test_churn_scores_rank_unseen_clients(spark, sf001):
    clients = job("churn_prepare")(spark, sf001)
    scored, model, quality = churn_models.churn_risk(clients)
    got = scored.toPandas()
    assert got["userid"].is_unique and len(got) == clients.count() and got["churn_probability"].between(0, 1).all()
    left, stayed = (got.loc[got["churn"] == c, "churn_probability"].to_numpy()[:, None] for c in (1, 0))
    auc = ((left > stayed.T) + 0.5 * (left == stayed.T)).mean()
    row = quality.first()
    assert auc >= 0.68 and math.isclose(row["auc"], auc, abs_tol=1e-9)
    assert abs(got["churn_probability"].mean() - got["churn"].mean()) <= 0.03
    # A client's own outcome doesn't touch its own score, but others'.
    one = got["userid"].iloc[0]
    turned = clients.withColumn("churn", F.when(F.col("userid") == int(one), 1 - F.col("churn")).otherwise(F.col("churn")))
    again = churn_models.churn_risk(turned)[0].toPandas().merge(got, on="userid")
    change = (again["churn_probability_x"] - again["churn_probability_y"]).abs()
    assert change[again["userid"] == one].max() < 1e-9 < change.max()
    new = churn_models.score_clients(clients.limit(20), model, clients).toPandas()
    assert len(new) == 20 and new["churn_probability"].between(0, 1).all()


def test_churn_scores_with_one_outcome(spark, sf0001):
    clients = job("churn_prepare")(spark, sf0001)
    for df in (clients.withColumn("churn", F.lit(0)), clients.limit(1), clients.limit(0)):
        got = churn_models.churn_risk(df)[0].toPandas()
        assert len(got) == df.count() and got["churn_probability"].between(0, 1).all()
    assert churn_models.factor_effects(clients.withColumn("churn", F.lit(1))).count() == 0


def test_logistic_weights_are_the_maximum(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 2))
    y = (rng.random(300) < 1 / (1 + np.exp(-(0.5 + x @ [2.0, -1.0])))).astype(int)
    rows = spark.createDataFrame([(int(b), -1, a.tolist()) for a, b in zip(x, y)], "y int, fold int, x array<double>")
    w = fit_logistic(rows.repartition(4), 2).weights[0]

    def value(v):
        z = v[0] + x @ v[1:]
        return (y * z - np.logaddexp(0, z)).sum() - (v[1:] ** 2).sum() / 2
    assert all(value(w) > value(w + d) for d in 1e-3 * np.vstack([np.eye(3), -np.eye(3), rng.normal(size=(20, 3))]))


def test_cell_probabilities_match_numeric_integration():
    t = np.linspace(-5, 5, 4001)
    mid, step = (t[1:] + t[:-1]) / 2, t[1] - t[0]
    for rho in (0.0, 0.3, 0.9):
        dens = np.exp(-(mid[:, None] ** 2 - 2 * rho * mid[:, None] * mid + mid ** 2) / (2 * (1 - rho ** 2))) / (2 * np.pi * math.sqrt(1 - rho ** 2))
        want = dens.reshape(2, 2000, 5, 800).sum(axis=(1, 3)) * step * step
        assert np.abs(normal_table(rho, 2, 5) - want).max() < 1e-6
    phi = [0.5 * math.erfc(-e / math.sqrt(2)) for e in (-5, 0, 5)]
    assert np.allclose(normal_table(1.0, 2, 2), np.diag(np.diff(phi)), atol=1e-9)
    # Two equal halves: B(rho) = (2 asin(rho) / pi)^2, so half of the largest chi-square is sin(pi / sqrt(8)).
    assert math.isclose(phik_from_chi2(1 + 999 / 2, 1000, 2, 2), math.sin(math.pi / math.sqrt(8)), abs_tol=1e-4)


@pytest.mark.parametrize("scale", SCALES)
def test_churn_association_inside_cities(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    got = job("churn_segment_phik")(spark, base).toPandas().set_index(["city", "feature"])["phi_k"]
    df = job("churn_prepare")(spark, base).toPandas()
    features = ["objects", "products", "balance", "estimated_salary", "score", "credit_card", "loyalty", "is_balance", "age", "gender"]
    assert len(got) == df["city"].nunique() * len(features)
    for city, rows in df.groupby("city"):
        for f in features:
            part = rows.dropna(subset=[f])
            v = part[f]
            if f != "gender":
                v = v.astype(float)
                v = np.minimum(np.floor((v - v.min()) * 10 / (v.max() - v.min())), 9) if v.max() > v.min() else v * 0
            table = pd.crosstab(part["churn"], v).to_numpy().astype(float)
            free = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()
            want = phik_from_chi2(((table - free) ** 2 / free).sum(), table.sum(), *table.shape)
            assert (want is None and pd.isna(got[city, f])) or math.isclose(got[city, f], want, abs_tol=1e-6), (city, f)


@pytest.mark.parametrize("scale", SCALES)
def test_densities_stay_within_their_error(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    keys = ["feature", "churn", "point_index"]
    got = job("churn_value_densities")(spark, base).toPandas()
    both = got.merge(duckdb_result(result_sql("churn_value_densities"), base), on=keys)
    assert len(both) == len(got) == 6000 and np.allclose(both["x_x"], both["x_y"]) and (got["density"] >= 0).all()
    error = (both["density_x"] - both["density_y"]).abs() / both.groupby(keys[:2])["density_y"].transform("max")
    assert error.max() <= 1e-3
    assert smooth_density(spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 2.0)], "k string, v double"), "v", ["k"]).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_correlations_match_pandas(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    got = job("venue_correlation_matrix")(spark, base).toPandas().set_index(["feature_a", "feature_b"])
    v = job("venues_clean")(spark, base).toPandas()
    cols = list(dict.fromkeys(a for a, _ in got.index))
    numbers = v[cols].apply(pd.to_numeric)
    want = numbers.corr(min_periods=2)
    assert len(got) == 49
    for a in cols:
        for b in cols:
            r = got.loc[(a, b)]
            assert r["n"] == (numbers[a].notna() & numbers[b].notna()).sum() and np.isclose(r["pearson_r"], want.loc[a, b], equal_nan=True)
    odd = spark.createDataFrame([(1.0, 2.0, None), (1.0, 3.0, 1.0), (None, 4.0, 2.0)], "a double, b double, c double")
    r = {(x.feature_a, x.feature_b): (x.n, x.pearson_r) for x in correlation_matrix(odd, ["a", "b", "c"]).collect()}
    assert r["a", "a"] == (2, None) and r["a", "b"] == (2, None) and r["a", "c"] == (1, None)
    assert r["b", "c"][0] == 2 and math.isclose(r["c", "b"][1], 1.0)


@pytest.mark.parametrize("scale", SCALES)
def test_market_sales_match_pandas(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    got = job("games_market_sales")(spark, base).toPandas()
    g = job("games_clean")(spark, base).toPandas().dropna(subset=["year_of_release", "platform"])
    g["all_sales"] = g[["na_sales", "eu_sales", "jp_sales", "other_sales"]].fillna(0).sum(axis=1)
    for market, part in got.groupby("market"):
        want = g.groupby(["year_of_release", "platform"])[f"{market}_sales"].agg(["size", "sum"])
        part = part.set_index(["year_of_release", "platform"]).sort_index()
        assert list(part.index) == list(want.index) and (part["games"] == want["size"]).all() and np.allclose(part["sales"], want["sum"])
        for (year, platform), row in part.iterrows():
            before = want["sum"].get((year - 1, platform))
            assert (before is None and pd.isna(row["previous_sales"])) or np.isclose(row["previous_sales"], before)
        shares = part.groupby("year_of_release")["market_share"].sum(min_count=1).dropna()
        assert np.allclose(shares, 1)


def test_reports_are_reused_until_a_source_changes(spark, sf0001, tmp_path):
    for name in ("ecom_users", "ecom_orders", "order_items", "order_payments", "order_reviews"):
        # Without the file's mode: the source may be read-only.
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    later = spark.newSession()
    listed = {r.table_name: r.rows for r in job("marketplace_reports")(spark, str(tmp_path)).collect()}
    first = store_reports(later, str(tmp_path))
    assert first == store_reports(spark, str(tmp_path))
    for name, rows in listed.items():
        want = job(name)(spark, str(tmp_path))
        assert later.table(name).count() == rows == want.count() and want.exceptAll(spark.table(name)).count() == 0
    orders = pd.read_parquet(tmp_path / "ecom_orders.parquet")
    spark.createDataFrame(spark.read.parquet(str(tmp_path / "ecom_orders.parquet")).limit(len(orders) // 2).toArrow()).toPandas().to_parquet(
        tmp_path / "ecom_orders.parquet", coerce_timestamps="us")
    again = {r.table_name: r.rows for r in job("marketplace_reports")(later, str(tmp_path)).collect()}
    assert store_reports(spark, str(tmp_path)) != first and again["user_features_mart"] < listed["user_features_mart"]
    assert later.table("user_features_mart").count() == again["user_features_mart"]
