import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tabprep.operators.profiling import column_profile
from tabprep.operators.schema import parse_number
from tabprep.operators.stats import describe_numeric, describe_text, quantiles
from tabprep.plans.churn import density_profiles
from tabprep.plans.marketplace import build_order_cost_audit, build_order_count_segments, build_user_features
from tabprep.plans.venues import price_distance_crosstab
from tabprep.sources.sinks import stored_table


def test_only_decimal_notation_is_a_number(spark):
    texts = ["nan", "inf", "7d", "8f", "0x1p3", "", "x", "2006.0", "1e3", " 7", "-.5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_number(F.col("t"), "double").alias("v")).collect()
    assert [r.v for r in got] == [None] * 7 + [2006.0, 1000.0, 7.0, -0.5, None]


def test_profile_lists_every_value_and_null(spark):
    df = spark.createDataFrame([(f"v{i:03}",) for i in range(200)] + [(None,)], "code string")
    rows = column_profile(df, "code").collect()
    assert len(rows) == 201 and rows[-1]["code"] is None


def test_stored_table_follows_its_source(spark, tmp_path):
    source = str(tmp_path / "in")
    for n in (5, 3):
        spark.range(n).write.mode("overwrite").parquet(f"{source}/t.parquet")
        assert stored_table(spark, "counted", source, lambda: spark.read.parquet(f"{source}/t.parquet")).count() == n


def test_order_count_segments_at_their_bounds(spark):
    mart = spark.createDataFrame([("a", 1, 10.0), ("b", 2, 20.0), ("c", 5, 85.0), ("d", 6, 60.0), ("e", 10, 20.0), ("f", 11, 11.0)],
                                 "user_id string, total_orders long, total_order_costs double")
    got = {(r.users_in_segment, float(r.avg_orders), float(r.avg_order_cost)) for r in build_order_count_segments(mart).collect()}
    assert got == {(1, 1.0, 10.0), (2, 3.5, 15.0), (2, 8.0, 5.0), (1, 11.0, 1.0)}


def test_columns_without_values_are_described(spark):
    df = spark.createDataFrame([(1.0, None, "a", None), (3.0, None, "a", None)], "x double, y double, s string, t string")
    for frame, n in ((df, 2), (df.limit(0), 0)):
        got = {r.column_name: r for r in describe_numeric(frame, ["x", "y"]).collect()}
        assert (got["x"]["count"], got["y"]["count"], got["y"]["median"]) == (n, 0, None)
        texts = {r.column_name: tuple(r)[1:] for r in describe_text(frame, ["s", "t"]).collect()}
        assert texts == {"s": (2, 1, "a", 2) if n else (0, 0, None, None), "t": (0, 0, None, None)}


def test_quantiles_of_nothing_have_no_rows(spark):
    df = spark.createDataFrame([("a", None), (None, 1.0)], "g string, x double")
    assert quantiles(df, "x", [0.5], ["g"]).count() == 0


def test_density_keeps_bins_of_a_group_without_values(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 4.0), (1, None)], "churn int, age double")
    got = sorted((r.churn, r.bin_index, r.rows) for r in density_profiles(df, {"age": 2}).collect())
    assert got == [(0, 0, 1), (0, 1, 1), (1, 0, 0), (1, 1, 0)]


def test_cost_audit_without_closed_orders_is_one_row(spark):
    orders = spark.createDataFrame([("o", "Доставлено")], "order_id string, order_status string")
    items = spark.createDataFrame([], "order_id string, price decimal(10,2), delivery_cost decimal(10,2)")
    row, = build_order_cost_audit(orders, items).collect()
    assert (row.orders, row.median_cost) == (0, None)


def test_price_shares_count_further_labels(spark):
    v = spark.createDataFrame([(1, "низкие"), (1, "дорого"), (2, "дорого"), (2, None)], "distance int, price string")
    got = {r.distance: (r.low, r.high, r.other) for r in price_distance_crosstab(v).collect()}
    assert got == {1: (0.5, 0.0, 0.5), 2: (0.0, 0.0, 1.0)}


def test_mart_row_of_one_user(spark):
    users = spark.createDataFrame([("b1", "u", "Москва"), ("b2", "u", "Москва")], "buyer_id string, user_id string, region string")
    day = dt.datetime(2023, 1, 1, 23)
    orders = spark.createDataFrame(
        [("o1", "b1", "Доставлено", day), ("o2", "b2", "Отменено", day + dt.timedelta(hours=2)), ("o3", "b1", "В пути", day)],
        "order_id string, buyer_id string, order_status string, order_purchase_ts timestamp_ntz")
    items = spark.createDataFrame([("o1", Decimal(10), Decimal(1)), ("o1", Decimal(5), Decimal(0)), ("o2", Decimal(99), Decimal(0))],
                                  "order_id string, price decimal(10,2), delivery_cost decimal(10,2)")
    payments = spark.createDataFrame([("o1", 1, "карта", 3), ("o1", 3, "денежный перевод", 1), ("o2", 1, "промокод", 1)],
                                     "order_id string, payment_sequential int, payment_type string, payment_installments int")
    reviews = spark.createDataFrame([("o1", 50), ("o1", 4)], "order_id string, review_score int")
    row, = build_user_features(users, orders, items, payments, reviews).collect()
    assert (row.lifetime, row.total_orders, row.num_canceled_orders, row.canceled_orders_ratio) == (1, 2, 1, 0.5)
    assert (row.avg_order_rating, row.num_orders_with_rating) == (4.5, 1)
    assert (row.total_order_costs, row.avg_order_cost) == (Decimal(16), 16.0)
    assert (row.num_installment_orders, row.num_orders_with_promo) == (1, 1)
    assert (row.used_money_transfer, row.used_installments, row.used_cancel) == (0, 1, 1)
