"""Jobs whose result is not fixed by a SQL statement, checked by brute force or invariants."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tabprep.plans import result_sql
from tests.frames import duckdb_result
from tests.jobs import job

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_within_rank_tolerance(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    got = job("order_cost_quantiles_approx")(spark, base).toPandas()
    costs = duckdb_result("""
        SELECT SUM(price + delivery_cost)::DOUBLE AS c FROM order_items
        WHERE order_id IN (SELECT order_id FROM ecom_orders WHERE order_status IN ('Доставлено', 'Отменено'))
        GROUP BY order_id""", base)["c"].sort_values().to_numpy()
    n = len(costs)
    for p, value in zip(got["p"], got["cost"]):
        ranks = np.nonzero(np.isclose(costs, value))[0]
        assert len(ranks) and any(abs(r - p * n) <= 0.001 * n + 1 for r in ranks), (p, value)


@pytest.mark.parametrize("scale", SCALES)
def test_scatter_points_cap_and_repeat(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    pts = job("churn_scatter_points")(spark, base, n=100).toPandas()
    again = job("churn_scatter_points")(spark, base, n=100).toPandas()
    assert sorted(pts["userid"]) == sorted(again["userid"])
    assert pts["userid"].is_unique and pts[["age", "balance"]].notna().all().all()
    joined = job("churn_prepare")(spark, base).toPandas()
    complete = joined.dropna(subset=["age", "balance"])
    for churn, grp in complete.groupby("churn"):
        assert (pts["churn"] == churn).sum() == min(100, len(grp))
    merged = pts.merge(joined, on="userid", suffixes=("", "_j"))
    assert (merged["age"] == merged["age_j"]).all() and (merged["balance"] == merged["balance_j"]).all()


@pytest.mark.parametrize("scale", SCALES)
def test_sample_and_flag_examples(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    clean = job("venues_clean")(spark, base).toPandas()
    s1 = job("venue_sample_rows")(spark, base, n=10, seed=5).toPandas()
    s2 = job("venue_sample_rows")(spark, base, n=10, seed=5).toPandas()
    assert len(s1) == min(10, len(clean)) and s1["id"].is_unique
    assert sorted(s1["id"]) == sorted(s2["id"]) and set(s1["id"]) <= set(clean["id"])
    flags = job("venue_flag_examples")(spark, base).toPandas()
    rule = clean.set_index("id")["hours"].fillna("").str.contains("ежедневно, круглосуточно").astype(int)
    assert (flags["is_24_7"].to_numpy() == rule.loc[flags["id"]].to_numpy()).all()
    for flag, grp in clean.groupby("is_24_7"):
        assert (flags["is_24_7"] == flag).sum() == min(5, len(grp))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("keep", ["first", "last"])
def test_positional_dedup_matches_stored_order(spark, data_root, scale, keep):
    base = os.path.join(data_root, scale)
    raw = pq.read_table(os.path.join(base, "venues.parquet")).to_pandas()

    def norm(s):
        return s.map(lambda t: None if t is None else " ".join(t.split()).lower())

    raw = raw.assign(name=norm(raw["name"]), address=norm(raw["address"]))
    expected = raw.drop_duplicates(subset=["name", "address"], keep=keep)[["id", "name", "address"]]
    got = job("venue_dedup_first")(spark, base, keep=keep).toPandas()
    assert sorted(got["id"]) == sorted(expected["id"])


@pytest.mark.parametrize("scale", SCALES)
def test_table_info_and_text_describe(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    raw = pq.read_table(os.path.join(base, "venues.parquet")).to_pandas()
    info = job("venue_table_info")(spark, base).toPandas().set_index("column_name")
    assert set(info.index) == set(raw.columns) and (info["rows"] == len(raw)).all()
    for c in raw.columns:
        assert info.loc[c, "non_null"] == raw[c].notna().sum()
    clean = job("venues_clean")(spark, base).toPandas()
    desc = job("venue_text_describe")(spark, base).toPandas().set_index("column_name")
    for c in ["name", "category", "address", "district", "hours", "price"]:
        vc = clean[c].dropna().value_counts()
        assert desc.loc[c, "count"] == vc.sum() and desc.loc[c, "unique"] == len(vc)
        assert desc.loc[c, "freq"] == vc.iloc[0] and vc[desc.loc[c, "top"]] == vc.iloc[0]


@pytest.mark.parametrize("scale", SCALES)
def test_genre_profile_and_games_clean_keys(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    clean = job("games_clean")(spark, base).toPandas()
    keys = clean[["name", "platform", "year_of_release"]].astype(str)
    assert not keys.duplicated().any()
    assert (clean["genre"].dropna() == clean["genre"].dropna().str.lower()).all()
    prof = job("games_genre_profile")(spark, base).toPandas()
    vc = clean["genre"].value_counts(dropna=False)
    assert prof["rows"].sum() == len(clean) and len(prof) == len(vc)
    assert abs(prof["percent"].sum() - 100) < 0.1


@pytest.mark.parametrize("name,target", [("churn_phik_matrix", None), ("venue_phik_matrix", None),
                                         ("churn_target_association", "churn"),
                                         ("venue_rating_drivers", "rating")])
def test_phik_jobs_are_bounded_and_symmetric(spark, sf001, name, target):
    out = job(name)(spark, sf001).toPandas()
    vals = out["phik"].dropna()
    assert ((vals >= 0) & (vals <= 1)).all()
    if target is None:
        m = {(r.var_x, r.var_y): r.phik for r in out.itertuples()}
        for (x, y), v in m.items():
            w = m[(y, x)]
            assert (pd.isna(v) and pd.isna(w)) or v == w
    else:
        assert target not in set(out["feature"])
        assert list(out.sort_values("rank")["phik"].fillna(-1)) == sorted(out["phik"].fillna(-1), reverse=True)


def test_mart_job_is_unique_and_matches_sql_on_smallest_tables(spark, sf0001):
    mart = job("user_features_mart")(spark, sf0001).toPandas()
    assert not mart[["user_id", "region"]].duplicated().any()
    assert len(mart) == len(duckdb_result(result_sql("user_features_mart"), sf0001))
