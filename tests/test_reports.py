"""Reports on small hand-made tables, the column types of dated reports, and streams from tables stored as folders."""

import os
import tempfile

from tabprep.plans import games, marketplace
from tabprep.streaming.mart_refresh import TABLES, user_features_refresh
from tests.frames import assert_same_rows


def test_value_report_counts_repeated_numbers(spark):
    # Made-up catalogue rows.
    columns = ["platform", "year_of_release", "genre", "na_sales", "eu_sales", "jp_sales", "other_sales",
               "critic_score", "user_score", "rating"]
    scores = ["1", "1", "1", " 2", "9", "tbd", "nan", None, "NaN"]
    rows = [("PC", "2006", "x", "0", "0", "0", "0", "50", s, None) for s in scores]
    values = games.raw_values(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)))
    got = {r.value: (r.rows, r.is_number) for r in values.where("column_name = 'user_score'").collect()}
    assert got == {"1": (3, True), "2": (1, True), "9": (1, True), "tbd": (1, False), "nan": (1, False), None: (2, None)}
    report = {r.column_name: r for r in games.value_report(values).collect()}
    r = report["user_score"]
    assert (r.distinct_values, r.missing, r.min_value, r.median_value, r.max_value) == (5, 2, 1, 1, 9)
    assert (r.mean_value, r.left_fence, r.right_fence) == (14 / 5, 1, 3.5)
    assert report["rating"].missing == 9 and report["rating"].mean_value is None


def test_retention_joins_the_accounts_of_a_user(spark):
    users = spark.createDataFrame([("a", "u"), ("b", "u"), ("c", "v"), ("d", None)], "buyer_id string, user_id string")
    orders = spark.sql("""
        select buyer_id, status as order_status, cast(ts as timestamp_ntz) as order_purchase_ts from values
        ('a', 'Доставлено', '2022-12-31 23:59:59'), ('b', 'Отменено', '2023-02-01'), ('b', 'Доставлено', '2023-02-28'),
        ('c', 'Доставлено', '2022-12-01'), ('c', 'Создано', '2023-02-01'), ('d', 'Доставлено', '2022-11-01'),
        (null, 'Доставлено', '2022-10-01') as t(buyer_id, status, ts)""")
    got = sorted((str(r.cohort_month), *r[1:]) for r in marketplace.build_retention(users, orders).collect())
    assert got == [("2022-12-01", 0, 2, 2, 1.0), ("2022-12-01", 2, 2, 1, 0.5)]


def test_month_columns_are_dates(spark, sf0001):
    assert dict(marketplace.user_retention(spark, sf0001).dtypes) == {
        "cohort_month": "date", "months_since": "int", "cohort_users": "bigint", "active_users": "bigint", "retention": "double"}
    assert dict(marketplace.order_delivery_month_profile(spark, sf0001).dtypes) == {
        "month": "date", "closed_orders": "bigint", "cancelled_share": "double", "total_order_costs": "decimal(38,2)",
        "avg_order_cost": "double"}


def test_refresh_reads_tables_stored_as_folders(spark, sf0001):
    base = tempfile.mkdtemp(prefix="folder-tables-")
    for table in TABLES:
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).repartition(3).write.parquet(
            os.path.join(base, f"{table}.parquet"))
    assert_same_rows(user_features_refresh(spark, base).toPandas(), marketplace.user_features_mart(spark, sf0001).toPandas())
