"""Return scores against their promises, and opening hours against a minute-by-minute reading."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabprep.functions.opening_hours import open_hours
from tabprep.plans import retention
from tabprep.plans.marketplace import load_tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_return_scores_rank_users_and_ignore_the_future(spark, data_root, scale):
    tables = load_tables(spark, os.path.join(data_root, scale))
    scored, model, quality = retention.return_scores(tables)
    got = scored.toPandas()
    orders = tables["ecom_orders"].join(tables["ecom_users"].where("user_id is not null"), "buyer_id").where(
        "order_status in ('Доставлено', 'Отменено')").select("user_id", "order_purchase_ts").toPandas()
    cutoff = pd.Timestamp("2024-10-01")
    at = orders["order_purchase_ts"]
    later = set(orders["user_id"][(at >= cutoff) & (at < cutoff + pd.Timedelta(days=90))])
    assert got["user_id"].is_unique and set(got["user_id"]) == set(orders["user_id"][at < cutoff])
    assert (got["returned"] == got["user_id"].isin(later)).all() and got["return_probability"].between(0, 1).all()
    row = quality.first()
    assert row["auc"] >= 0.76 and abs(row["mean_score"] - row["outcome_share"]) <= 0.02
    cut = {**tables, "ecom_orders": tables["ecom_orders"].where("order_purchase_ts < timestamp_ntz'2024-10-01'")}
    past, same, _ = retention.return_scores(cut)
    both = got.merge(past.toPandas(), on="user_id")
    assert len(both) == len(got) and (both["return_probability_x"] - both["return_probability_y"]).abs().max() < 1e-9
    again = retention.score_users(retention.user_snapshots(retention.order_facts(tables), "2024-12-01 00:00:00", 0), model)
    assert again.where("return_probability between 0 and 1").count() == again.count() > len(got)


def test_return_scores_without_a_past(spark, sf0001):
    tables = load_tables(spark, sf0001)
    assert retention.return_scores(tables, "2021-01-01 00:00:00")[0].count() == 0
    assert retention.return_scores(tables, "2022-02-01 00:00:00")[0].where("not return_probability between 0 and 1").count() == 0


def test_opening_hours(spark):
    def hours(*spans):
        return sorted({h % 168 for day, first, last in spans for h in range(24 * day + first, 24 * day + last)})

    cases = {
        "ежедневно, круглосуточно": hours(*[(d, 0, 24) for d in range(7)]),
        "пн 09:30–12:00": hours((0, 10, 12)), "вс,20:00–02:30": hours((6, 20, 27)), "вт, 10:00–10:00": hours((1, 10, 34)),
        "сб-пн 10:00–12:00": hours((5, 10, 12), (6, 10, 12), (0, 10, 12)),
        "пн, ср-чт круглосуточно; пн 08:00–09:00": hours((0, 0, 24), (2, 0, 24), (3, 0, 24)),
        "пт 10:00–18:00, перерыв 13:00–14:00": hours((4, 10, 13), (4, 14, 18)),
        "пт 20:00–06:00, перерыв 23:30–01:30": hours((4, 20, 24), (4, 26, 30)),
        "пт 20:00–06:00, перерыв 01:00–02:00": hours((4, 20, 25), (4, 26, 30)),
        "пн 10:30–10:45": [], "по записи": None, "": None, "пн 25:00–26:00": None, "пн 10:00–12:00; позже": None, None: None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", F.sort_array(open_hours(F.col("t"))).alias("h")).collect()
    assert {r.t: r.h for r in rows} == cases
