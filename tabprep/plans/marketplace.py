"""Marketplace: the customer feature mart, the reports built on it, and data audits.

Inputs are five tables: ``ecom_users`` (buyer accounts), ``ecom_orders``,
``order_items``, ``order_payments`` and ``order_reviews``. "Closed" orders are
delivered or cancelled ones.

Plan shape of the mart (the flagship job):

* closed orders join users on ``buyer_id``. One guest account holds a large
  share of orders, so the join relies on adaptive skew-join splitting of the
  hot partition; users are unique per ``buyer_id``, so it never fans out.
* the three busiest regions come from a partial aggregate over that join and
  are broadcast (a proven three rows) as a semi-join filter.
* items, payments and reviews are each reduced to one row per order before
  they meet the orders (aggregate-before-join; joining raw child rows would
  multiply them), then joined on ``order_id``.
* one partially aggregated ``groupBy(user_id, region)`` builds the mart.
  ``order_id`` is unique in ``ecom_orders`` and every order-grain input has
  one row per order, so distinct order counts are plain conditional counts
  and need no distinct-expansion shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabprep.functions.dates import date_span, duration_label, month_label, seconds_between
from tabprep.functions.numeric import case_segment, percent_label, rescale_score, round_half_up, int_div
from tabprep.operators.aggregates import attach_row, weighted_mean
from tabprep.operators.stats import approx_quantiles, quantiles
from tabprep.sources.sinks import assert_unique, stored_table
from tabprep.sources.tables import read_table

# Order statuses and payment labels as the source system writes them.
DELIVERED = "Доставлено"
CANCELLED = "Отменено"
CLOSED_STATUSES = (DELIVERED, CANCELLED)
PROMO_CODE = "промокод"
MONEY_TRANSFER = "денежный перевод"

# Segments of users by number of orders: (lowest count, label), in order.
ORDER_COUNT_SEGMENTS = (
    (1, "1 заказ"),
    (2, "2-5 заказов"),
    (6, "6-10 заказов"),
    (11, "11 и более заказов"),
)

# Cost bands of the order-cost audit.
COST_BANDS = {
    "extra_high_orders": lambda c: c > 100000,
    "very_high_orders": lambda c: c > 15000,
    "high_orders": lambda c: (c > 5522) & (c <= 15000),
    "normal_orders": lambda c: (c > 1500) & (c <= 5522),
    "low_orders": lambda c: (c >= 700) & (c <= 1500),
    "very_low_orders": lambda c: c < 700,
}

# Column types of the five input tables, as streams must declare them.
INPUT_SCHEMAS = {
    "ecom_users": "buyer_id STRING, user_id STRING, region STRING",
    "ecom_orders": "order_id STRING, buyer_id STRING, order_status STRING, order_purchase_ts TIMESTAMP_NTZ",
    "order_items": ("order_id STRING, order_item_id INT, seller_id STRING, price DECIMAL(18,2), "
                    "delivery_cost DECIMAL(18,2)"),
    "order_payments": ("order_id STRING, payment_sequential INT, payment_type STRING, "
                       "payment_installments INT"),
    "order_reviews": "order_id STRING, review_score INT",
}

MART_COLUMNS = [
    "user_id", "region", "first_order_ts", "last_order_ts", "lifetime", "total_orders",
    "avg_order_rating", "num_orders_with_rating", "num_canceled_orders", "canceled_orders_ratio",
    "total_order_costs", "avg_order_cost", "num_installment_orders", "num_orders_with_promo",
    "used_money_transfer", "used_installments", "used_cancel",
]


# ---------------------------------------------------------------- inputs


def load_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    names = ["ecom_users", "ecom_orders", "order_items", "order_payments", "order_reviews"]
    return {n: read_table(spark, base_dir, n) for n in names}


def closed_orders(orders: DataFrame) -> DataFrame:
    """Delivered or cancelled orders (exact label match; the filter reaches the scan)."""
    return orders.where(F.col("order_status").isin(*CLOSED_STATUSES))


# ---------------------------------------------------------------- order grain


def order_scores(reviews: DataFrame) -> DataFrame:
    """Mean rescaled review score per order (every review row counts)."""
    return reviews.groupBy("order_id").agg(
        F.avg(rescale_score(F.col("review_score")).cast("double")).alias("order_score"))


def order_costs(items: DataFrame) -> DataFrame:
    """sum(price + delivery_cost) per order that has items."""
    return items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("delivery_cost")).cast("decimal(38,2)").alias("cost"))


def order_payment_flags(payments: DataFrame) -> DataFrame:
    """Per order with payments: instalments above 1, any promo code, any early transfer."""
    early_transfer = ((F.col("payment_type") == MONEY_TRANSFER)
                      & F.col("payment_sequential").isin(1, 2))
    return payments.groupBy("order_id").agg(
        (F.max("payment_installments") > 1).alias("is_installment"),
        F.bool_or(F.col("payment_type") == PROMO_CODE).alias("is_promo"),
        F.bool_or(early_transfer).alias("has_money_transfer"))


def attach_order_features(orders: DataFrame, items: DataFrame, payments: DataFrame,
                          reviews: DataFrame) -> DataFrame:
    """Orders with score, cost and payment flags (null where the order has no such rows).

    Each child table is aggregated to order grain first, so the three joins on
    ``order_id`` are one-to-one and share the ``order_id`` partitioning.
    """
    out = orders.join(order_scores(reviews), "order_id", "left")
    out = out.join(order_costs(items), "order_id", "left")
    return out.join(order_payment_flags(payments), "order_id", "left")


def build_order_features(orders: DataFrame, items: DataFrame, payments: DataFrame,
                         reviews: DataFrame) -> DataFrame:
    """One row per closed order with its order-grain features."""
    base = closed_orders(orders).select("order_id", "order_status")
    return attach_order_features(base, items, payments, reviews).select(
        "order_id", "order_status", "order_score", "cost",
        "is_installment", "is_promo", "has_money_transfer")


# ---------------------------------------------------------------- regions and mart


def closed_orders_with_users(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Closed orders joined to their buyer account (orders without a known buyer drop out)."""
    o = closed_orders(orders).select("order_id", "buyer_id", "order_status", "order_purchase_ts")
    u = users.select("buyer_id", "user_id", "region")
    return o.join(u, "buyer_id", "inner")


def rank_regions(closed_with_users: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` regions with most closed orders (null region is a group), ranked.

    Counting is a partial aggregate; the top-k cut keeps at most k rows per
    partition before the final merge. Ties: region ascending, null last.
    """
    counts = closed_with_users.groupBy("region").agg(F.count(F.lit(1)).alias("closed_orders"))
    top = counts.orderBy(F.col("closed_orders").desc(), F.col("region").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("closed_orders").desc(), F.col("region").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "region", "closed_orders")


def build_top_regions(users: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    return rank_regions(closed_orders_with_users(users, orders), k)


def mart_aggregates() -> list[Column]:
    """The mart's user-grain aggregates over one row per closed order."""
    delivered = F.col("order_status") == DELIVERED
    cancelled = F.col("order_status") == CANCELLED
    total = F.count(F.lit(1))
    n_cancel = F.count_if(cancelled)
    return [
        F.min("order_purchase_ts").alias("first_order_ts"),
        F.max("order_purchase_ts").alias("last_order_ts"),
        total.alias("total_orders"),
        F.avg("order_score").alias("avg_order_rating"),
        F.count("order_score").alias("num_orders_with_rating"),
        n_cancel.alias("num_canceled_orders"),
        (n_cancel / total).alias("canceled_orders_ratio"),
        F.sum(F.when(delivered, F.col("cost"))).cast("decimal(38,2)").alias("total_order_costs"),
        F.avg(F.when(delivered, F.col("cost")).cast("double")).alias("avg_order_cost"),
        F.count_if(F.coalesce(F.col("is_installment"), F.lit(False))).alias("num_installment_orders"),
        F.count_if(F.coalesce(F.col("is_promo"), F.lit(False))).alias("num_orders_with_promo"),
        F.bool_or("has_money_transfer").cast("int").alias("used_money_transfer"),
        F.bool_or("is_installment").cast("int").alias("used_installments"),
        F.bool_or(cancelled).cast("int").alias("used_cancel"),
    ]


def build_user_features(users: DataFrame, orders: DataFrame, items: DataFrame,
                        payments: DataFrame, reviews: DataFrame, k_regions: int = 3,
                        regions: DataFrame | None = None) -> DataFrame:
    """The customer feature mart: one row per (user_id, region) over closed orders
    in the ``k_regions`` busiest regions.

    ``regions`` (one ``region`` column, a handful of rows) overrides the
    choice of regions; incremental refreshes pass the regions chosen over the
    complete tables while they rebuild only some users' rows.
    """
    base = closed_orders_with_users(users, orders)
    if regions is None:
        regions = rank_regions(base, k_regions).select("region")
    top = regions.select("region").where(F.col("region").isNotNull())
    scoped = (base.where(F.col("user_id").isNotNull())
              .join(F.broadcast(top), "region", "left_semi"))
    rows = attach_order_features(scoped, items, payments, reviews)
    mart = rows.groupBy("user_id", "region").agg(*mart_aggregates())
    mart = mart.withColumn("lifetime", date_span(F.col("first_order_ts"), F.col("last_order_ts")))
    return mart.select(*MART_COLUMNS)


def stored_user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart written as a table under the checkpoint folder and read back.

    Built once per session; the reports read the stored copy.
    """
    def build() -> DataFrame:
        t = load_tables(spark, base_dir)
        return build_user_features(t["ecom_users"], t["ecom_orders"], t["order_items"],
                                   t["order_payments"], t["order_reviews"])

    mart = stored_table(spark, "user_features_mart", base_dir, build)
    return mart


# ---------------------------------------------------------------- reports on the mart


def segment_of(total_orders: Column) -> Column:
    rules = []
    bounds = [lo for lo, _ in ORDER_COUNT_SEGMENTS]
    for (lo, label), nxt in zip(ORDER_COUNT_SEGMENTS, bounds[1:] + [None]):
        cond = total_orders >= lo if nxt is None else (total_orders >= lo) & (total_orders < nxt)
        rules.append((cond, label))
    return case_segment(total_orders, rules)


def build_order_count_segments(mart: DataFrame) -> DataFrame:
    seg = mart.withColumn("segment", segment_of(F.col("total_orders")))
    return seg.groupBy("segment").agg(
        F.count_distinct("user_id").alias("users_in_segment"),
        round_half_up(F.avg("total_orders"), 1).alias("avg_orders"),
        round_half_up(weighted_mean("total_order_costs", "total_orders"), 2).alias("avg_order_cost"),
    ).where(F.col("segment").isNotNull())


def build_top_spenders(mart: DataFrame, min_orders: int = 3, k: int = 15,
                       nulls_first: bool = True) -> DataFrame:
    """Top ``k`` mart rows by mean order cost among users with ``min_orders`` or more.

    The cut is a top-k (per-partition top-k, then a merge of k rows each); only
    those k rows are ranked, in one small window.
    """
    cost = F.col("avg_order_cost")
    order = cost.desc_nulls_first() if nulls_first else cost.desc_nulls_last()
    top = (mart.where(F.col("total_orders") >= min_orders)
           .orderBy(order, F.col("user_id"), F.col("region")).limit(k))
    ranked = top.withColumn("rank", F.rank().over(Window.orderBy(order)).cast("int"))
    return ranked.select("region", "user_id", "rank", "total_orders",
                         round_half_up(cost, 2).alias("avg_order_cost"))


def build_region_stats(mart: DataFrame) -> DataFrame:
    orders = F.sum("total_orders")
    return mart.groupBy("region").agg(
        F.count(F.lit(1)).alias("users_count"),
        orders.alias("orders_count"),
        round_half_up(F.avg("avg_order_cost"), 2).alias("avg_order_cost"),
        percent_label(100.0 * F.sum("num_installment_orders") / orders, 2).alias("installment_orders_percent"),
        percent_label(100.0 * F.sum("num_orders_with_promo") / orders, 2).alias("promo_orders_percent"),
        percent_label(100.0 * F.avg("used_cancel"), 2).alias("cancelled_users_percent"),
    )


def build_first_order_cohorts(mart: DataFrame, year: int = 2023) -> DataFrame:
    """Monthly cohorts of mart rows by month of first order within ``year``."""
    lo = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    rows = mart.where((F.col("first_order_ts") >= lo) & (F.col("first_order_ts") < hi))
    rows = rows.withColumns({
        "month_num": F.month("first_order_ts").cast("int"),
        "month_name": month_label(F.col("first_order_ts")),
        "__life": seconds_between(F.col("first_order_ts"), F.col("last_order_ts")),
    })
    users = F.count_distinct("user_id")
    return rows.groupBy("month_num", "month_name").agg(
        users.alias("users_count"),
        F.sum("total_orders").alias("orders_count"),
        round_half_up(F.avg("avg_order_cost"), 2).alias("avg_order_cost"),
        round_half_up(F.avg("avg_order_rating"), 2).alias("avg_order_rating"),
        percent_label(100.0 * F.sum("used_money_transfer") / users, 1).alias("used_money_transfer_percent"),
        duration_label(F.avg("__life")).alias("avg_lifetime"),
    )


# ---------------------------------------------------------------- audits


def build_score_scale_audit(reviews: DataFrame, threshold: int = 10, divisor: int = 10) -> DataFrame:
    s = F.col("review_score")
    rescaled = F.when(s >= threshold, int_div(s, divisor)).otherwise(s).cast("int")
    return reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews")).select(
        "review_score", rescaled.alias("rescaled_score"), "reviews")


def build_empty_orders_audit(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Closed orders with no items, and how many such orders share their status.

    The per-status totals are a grouped count joined back (one row for each of
    the two closed statuses, broadcast), not a window: a window partitioned by status would
    put each status, possibly most of the data, in one task.
    """
    empty = (closed_orders(orders).select("order_id", "order_status")
             .join(items.select("order_id"), "order_id", "left_anti"))
    per_status = empty.groupBy("order_status").agg(F.count(F.lit(1)).alias("empty_in_status"))
    return empty.join(F.broadcast(per_status), "order_status", "inner").select(
        "order_id", "order_status", "empty_in_status")


def build_multi_review_audit(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    per_order = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.min("review_score").alias("min_score"), F.max("review_score").alias("max_score"))
    return (per_order.where(F.col("review_rows") > 1)
            .join(closed_orders(orders).select("order_id"), "order_id", "left_semi"))


def build_unreviewed_audit(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    return (orders.select("order_id", "order_status")
            .join(reviews.select("order_id"), "order_id", "left_anti"))


def closed_order_costs(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Cost of every closed order that has items."""
    return order_costs(items).join(closed_orders(orders).select("order_id"), "order_id", "left_semi")


def build_order_cost_audit(orders: DataFrame, items: DataFrame) -> DataFrame:
    costs = closed_order_costs(orders, items)
    c = F.col("cost")
    aggs = [F.count(F.lit(1)).alias("orders"), F.avg(c.cast("double")).alias("avg_cost"),
            F.min(c).alias("min_cost"), F.max(c).alias("max_cost")]
    aggs += [F.count_if(rule(c)).alias(name) for name, rule in COST_BANDS.items()]
    median = quantiles(costs, "cost", [0.5]).agg(F.max("value").alias("median_cost"))
    out = attach_row(costs.agg(*aggs), median)
    return out.select("orders", "avg_cost", "median_cost", "min_cost", "max_cost", *COST_BANDS)


def payment_sequence_stats(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.min("payment_sequential").cast("int").alias("min_sequential"),
        F.max("payment_sequential").cast("int").alias("max_sequential"))


def build_payment_sequence_audit(orders: DataFrame, payments: DataFrame, min_rows: int = 5) -> DataFrame:
    return (payment_sequence_stats(payments).where(F.col("payment_rows") > min_rows)
            .join(closed_orders(orders).select("order_id"), "order_id", "left_semi"))


def build_late_first_payment_audit(orders: DataFrame, payments: DataFrame) -> DataFrame:
    return (payment_sequence_stats(payments).where(F.col("min_sequential") > 1)
            .join(closed_orders(orders).select("order_id"), "order_id", "left_semi"))


def build_unpaid_delivered_audit(orders: DataFrame, payments: DataFrame) -> DataFrame:
    paid = payments.where(F.col("payment_sequential").isNotNull()).select("order_id")
    return (orders.where(F.col("order_status") == DELIVERED).select("order_id")
            .join(paid, "order_id", "left_anti"))


def build_installment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: sum and product of instalment counts over its payments (0, 0 if none)."""
    inst = payments.where(F.col("payment_installments").isNotNull()).groupBy("order_id").agg(
        F.sum("payment_installments").cast("bigint").alias("installments_sum"),
        F.product(F.col("payment_installments").cast("double")).alias("installments_product"))
    out = orders.select("order_id").join(inst, "order_id", "left")
    return out.select("order_id",
                      F.coalesce(F.col("installments_sum"), F.lit(0).cast("bigint")).alias("installments_sum"),
                      F.coalesce(F.col("installments_product"), F.lit(0.0)).alias("installments_product"))


# ---------------------------------------------------------------- jobs: (spark, base_dir) -> DataFrame


def user_features_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the mart, store it, read it back and check its key is unique."""
    mart = stored_user_features(spark, base_dir)
    assert_unique(mart, ["user_id", "region"], "user_features_mart")
    return mart


def top_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three regions with most closed orders, ranked; they scope the feature mart."""
    t = load_tables(spark, base_dir)
    return build_top_regions(t["ecom_users"], t["ecom_orders"])


def order_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-grain features of every closed order: rescaled review score, cost and payment flags."""
    t = load_tables(spark, base_dir)
    return build_order_features(t["ecom_orders"], t["order_items"], t["order_payments"],
                                t["order_reviews"])


def order_count_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mart users by order-count segment: distinct users, mean orders and weighted mean order cost."""
    return build_order_count_segments(stored_user_features(spark, base_dir))


def top_spenders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 mart rows with the highest mean order cost among users with three or more orders, ranked."""
    return build_top_spenders(stored_user_features(spark, base_dir))


def region_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mart region: users, orders, mean order cost, instalment and promo shares, share of users who cancelled."""
    return build_region_stats(stored_user_features(spark, base_dir))


def first_order_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cohorts of 2023 first orders: size, orders, cost, rating, transfer use and mean lifetime."""
    return build_first_order_cohorts(stored_user_features(spark, base_dir))


def order_cost_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated quartiles and 99th percentile of non-empty closed order costs."""
    t = load_tables(spark, base_dir)
    costs = closed_order_costs(t["ecom_orders"], t["order_items"])
    return quantiles(costs, "cost", [0.25, 0.5, 0.75, 0.99], value_col="cost")


def order_cost_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based quartiles and 99th percentile of closed order costs, for very large tables."""
    t = load_tables(spark, base_dir)
    costs = closed_order_costs(t["ecom_orders"], t["order_items"])
    return approx_quantiles(costs, "cost", [0.25, 0.5, 0.75, 0.99], value_col="cost")


def payment_installment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and product of instalment counts over each order's payments; 0 and 0 without values."""
    t = load_tables(spark, base_dir)
    return build_installment_totals(t["ecom_orders"], t["order_payments"])


def audit_score_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw review score beside its value on the 1-5 scale, with its review count."""
    return build_score_scale_audit(read_table(spark, base_dir, "order_reviews"))


def audit_empty_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed orders without items, with how many such orders share their status."""
    t = load_tables(spark, base_dir)
    return build_empty_orders_audit(t["ecom_orders"], t["order_items"])


def audit_multi_review_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed orders with more than one review row and the spread of their raw scores."""
    t = load_tables(spark, base_dir)
    return build_multi_review_audit(t["ecom_orders"], t["order_reviews"])


def audit_unreviewed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of any status without a review row."""
    t = load_tables(spark, base_dir)
    return build_unreviewed_audit(t["ecom_orders"], t["order_reviews"])


def audit_order_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost distribution of non-empty closed orders: mean, median, extremes and counts per cost band."""
    t = load_tables(spark, base_dir)
    return build_order_cost_audit(t["ecom_orders"], t["order_items"])


def audit_payment_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed orders paid in more than five payment rows, with their sequence range."""
    t = load_tables(spark, base_dir)
    return build_payment_sequence_audit(t["ecom_orders"], t["order_payments"])


def audit_late_first_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed orders whose payment sequence does not start at 1."""
    t = load_tables(spark, base_dir)
    return build_late_first_payment_audit(t["ecom_orders"], t["order_payments"])


def audit_unpaid_delivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders without a payment row."""
    t = load_tables(spark, base_dir)
    return build_unpaid_delivered_audit(t["ecom_orders"], t["order_payments"])


def build_month_profile(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Closed orders, share of cancellations and cost of delivered orders per purchase month."""
    closed = closed_orders(orders).select(
        "order_id", "order_status", F.trunc("order_purchase_ts", "month").alias("month"))
    cost = F.when(F.col("order_status") == DELIVERED, F.col("cost"))
    return closed.join(order_costs(items), "order_id", "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("closed_orders"),
        F.avg((F.col("order_status") == CANCELLED).cast("int")).alias("cancelled_share"),
        F.sum(cost).cast("decimal(38,2)").alias("total_order_costs"), F.avg(cost.cast("double")).alias("avg_order_cost"))


def build_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users of each first-order month who order again so many months later.

    Orders are reduced to the months of each buyer account before accounts are
    joined to their users, so an account with very many orders is one row there.
    """
    months = closed_orders(orders).groupBy("buyer_id").agg(
        F.collect_set(F.trunc("order_purchase_ts", "month")).alias("months"))
    known = users.where(F.col("user_id").isNotNull()).select("buyer_id", "user_id")
    active = known.join(months, "buyer_id").groupBy("user_id").agg(
        F.array_distinct(F.flatten(F.collect_set("months"))).alias("months")).select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_users"))
    # Every user is active in the cohort's own month.
    size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_users"), "active_users",
                         (F.col("active_users") / size).alias("retention"))


def order_delivery_month_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed orders, their cost and cancellations per purchase month: the seasons behind the cohort report."""
    t = load_tables(spark, base_dir)
    return build_month_profile(t["ecom_orders"], t["order_items"])


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users of each monthly cohort order again in later months."""
    t = load_tables(spark, base_dir)
    return build_retention(t["ecom_users"], t["ecom_orders"])
