"""Marketplace customers and sellers compared with each other, and what is known of a customer at each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.aggregates import attach_row
from tabprep.operators.ranking import rank_over_table
from tabprep.operators.running import totals_before
from tabprep.plans.marketplace import (CANCELLED, DELIVERED, closed_orders, closed_orders_with_users, load_tables, order_costs,
                                       order_scores, stored_user_features)
from tabprep.sources.sinks import materialize


def rfm_scores(mart: DataFrame, grades: int = 5) -> DataFrame:
    """Recency, order count and spend of every mart row, each graded 1 to ``grades`` by the share of rows that are worse."""
    latest = mart.agg(F.max(F.to_date("last_order_ts")).alias("__latest"), F.count(F.lit(1)).alias("__n"))
    rows = attach_row(mart, latest).select(
        "user_id", "region", F.date_diff("__latest", F.to_date("last_order_ts")).alias("recency_days"), "total_orders",
        F.coalesce("total_order_costs", F.lit(0)).cast("decimal(38,2)").alias("spend"), "__n")
    rows = materialize(rows, "rfm_values")
    for order, name in (("-recency_days", "recency_score"), ("total_orders", "order_score"), ("spend", "spend_score")):
        worse = F.col(name) - 1
        rows = rank_over_table(rows, [order], name).withColumn(
            name, (1 + F.floor(grades * worse / F.col("__n"))).cast("int"))
    return rank_over_table(rows, ["-spend"], "spend_rank").select(
        "user_id", "region", "recency_days", "total_orders", "spend", "recency_score", "order_score", "spend_score", "spend_rank")


def seller_scores(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, cancellations, revenue and rating of each seller with a line in a closed order.

    Lines are first added up per seller and order, so an order counts once for each of its sellers.
    """
    lines = items.groupBy("order_id", "seller_id").agg(F.sum("price").alias("price"))
    rows = lines.join(closed_orders(orders).select("order_id", "order_status"), "order_id").join(
        order_scores(reviews), "order_id", "left")
    sellers = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.avg((F.col("order_status") == CANCELLED).cast("int")).alias("cancelled_share"),
        F.coalesce(F.sum(F.when(F.col("order_status") == DELIVERED, F.col("price"))), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.avg("order_score").alias("avg_rating"))
    sellers = materialize(sellers, "sellers")
    total = sellers.agg(F.sum("revenue").cast("double").alias("__all"))
    share = F.try_divide(F.col("revenue").cast("double"), F.col("__all"))
    return attach_row(sellers, total).select("seller_id", "orders", "cancelled_share", "revenue", share.alias("revenue_share"), "avg_rating")


def customer_history(users: DataFrame, orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """What each closed order's user had done before it; orders at the same instant don't know of each other."""
    base = closed_orders_with_users(users, orders).where(F.col("user_id").isNotNull()).select(
        "order_id", "user_id", "order_status", "order_purchase_ts")
    facts = base.join(order_scores(reviews), "order_id", "left").join(order_costs(items), "order_id", "left")
    cancelled = (F.col("order_status") == CANCELLED).cast("int")
    rows = materialize(facts.select(
        "order_id", "user_id", "order_purchase_ts", cancelled.alias("cancelled"), F.lit(1).alias("previous_orders"),
        cancelled.alias("previous_cancelled"), F.when(F.col("order_status") == DELIVERED, F.col("cost")).alias("previous_costs"),
        F.col("order_score").alias("scores"), F.col("order_score").isNotNull().cast("int").alias("rated")), "order_facts")
    sums = ["previous_orders", "previous_cancelled", "previous_costs", "scores", "rated"]
    before = totals_before(rows, "user_id", "order_purchase_ts", sums)
    return rows.select("order_id", "user_id", "order_purchase_ts", "cancelled").join(before, ["user_id", "order_purchase_ts"]).select(
        "order_id", "user_id", "cancelled",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in sums[:2]],
        F.date_diff(F.to_date("order_purchase_ts"), F.to_date("last")).alias("days_since_previous"),
        F.col("previous_costs").cast("decimal(38,2)").alias("previous_costs"),
        F.try_divide("scores", "rated").alias("avg_previous_rating"))


def user_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of every customer of the mart against all others."""
    return rfm_scores(stored_user_features(spark, base_dir))


def seller_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every seller's orders, cancellations, revenue with its share of the whole, and customer rating."""
    t = load_tables(spark, base_dir)
    return seller_scores(t["ecom_orders"], t["order_items"], t["order_reviews"])


def order_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer's history at each closed order, as training data that never looks ahead."""
    t = load_tables(spark, base_dir)
    return customer_history(t["ecom_users"], t["ecom_orders"], t["order_items"], t["order_reviews"])
