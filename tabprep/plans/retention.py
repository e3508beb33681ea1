"""Which marketplace customers are likely to order again soon, learned from how earlier customers went on."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.logistic import fit_logistic, probability
from tabprep.plans.churn_models import ranking_quality, store_model
from tabprep.plans.marketplace import (CANCELLED, closed_orders_with_users, load_tables, order_payment_flags, order_scores)
from tabprep.sources.sinks import materialize

log = logging.getLogger(__name__)

CUTOFF = "2024-10-01 00:00:00"
DAYS = 90
#: Earlier cutoffs to learn from, ``DAYS`` apart: one of each season.
SNAPSHOTS = 4
#: Order counts with a chance of their own; the last one stands for all above it too.
COUNTS = (2, 3, 4, 5, 6, 7)


def order_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """Closed orders of known users with what the model looks at."""
    orders = closed_orders_with_users(tables["ecom_users"], tables["ecom_orders"]).where("user_id is not null").select(
        "order_id", "user_id", "order_status", "order_purchase_ts")
    return (orders.join(order_scores(tables["order_reviews"]), "order_id", "left")
            .join(order_payment_flags(tables["order_payments"]), "order_id", "left")
            .select("user_id", "order_purchase_ts", "order_score", (F.col("order_status") == CANCELLED).cast("int").alias("cancelled"),
                    F.coalesce("is_installment", F.lit(False)).cast("int").alias("installments")))


def user_snapshots(facts: DataFrame, cutoff: str, earlier: int = SNAPSHOTS) -> DataFrame:
    """Each user's history before a cutoff, and ``returned``: whether an order follows in the ``DAYS`` from it on.

    ``ago`` is 0 for ``cutoff`` itself and k for the one k times ``DAYS`` before. Users without an order before a
    cutoff have no row for it. Orders are added up per user before the shuffle, so a very busy account is no burden.
    """
    ago = F.explode(F.sequence(F.lit(0), F.lit(earlier)))
    day = F.make_dt_interval(F.lit(1))
    rows = facts.withColumn("ago", ago).withColumn("at", F.lit(cutoff).cast("timestamp_ntz") - day * DAYS * F.col("ago")).where(
        F.col("order_purchase_ts") < F.col("at") + day * DAYS)
    before = F.col("order_purchase_ts") < F.col("at")

    def past(c: str) -> Column:
        return F.when(before, F.col(c))

    return rows.groupBy("user_id", "ago", "at").agg(
        F.count_if(before).alias("orders"), F.max((~before).cast("int")).alias("returned"),
        F.min("order_purchase_ts").alias("first"), F.max(past("order_purchase_ts")).alias("last"),
        F.avg(past("cancelled")).alias("cancelled"), F.avg(past("order_score")).alias("score"),
        F.max(past("installments")).alias("installments")).where("orders > 0")


def return_terms() -> dict[str, Column]:
    """Terms of the model by name. They depend on the user alone, so a stored model suits any later cutoff."""
    n = F.col("orders").cast("double")
    months = {c: F.log1p(F.date_diff(F.to_date("at"), F.to_date(c)) / 30) for c in ("first", "last")}
    out = {"orders": F.log(n), "since_first": months["first"], "since_last": months["last"], "repeated_since_last": F.log(n) * months["last"],
           "cancelled": F.col("cancelled"), "score": F.coalesce(F.col("score") - 4, F.lit(0.0)), "installments": F.col("installments").cast("double")}
    return out | {f"orders={k}": (n == k if k < COUNTS[-1] else n >= k).cast("double") for k in COUNTS}


def score_users(snapshots: DataFrame, model: DataFrame) -> DataFrame:
    """``return_probability`` for rows of :func:`user_snapshots` under a stored ``model``."""
    weights = {r["term"]: r["weight"] for r in model.collect()}
    terms = return_terms()
    row = np.array([[weights["intercept"], *[weights[t] for t in terms]]])
    return snapshots.select("user_id", "returned", probability(F.array(*terms.values()), F.lit(0), row).alias("return_probability"))


def return_scores(tables: dict[str, DataFrame], cutoff: str = CUTOFF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every user's chance to order within ``DAYS`` from ``cutoff`` on, the stored model, and its quality on these days.

    The model learns from earlier cutoffs, whose ``DAYS`` all end by ``cutoff``. Without any earlier order it knows
    nothing and gives one half. The quality is as :func:`ranking_quality` gives it.
    """
    snapshots = materialize(user_snapshots(order_facts(tables), cutoff), "user_snapshots")
    terms = return_terms()
    past = materialize(snapshots.where("ago > 0").select(
        F.col("returned").alias("y"), F.lit(-1).alias("fold"), F.array(*terms.values()).alias("x")), "return_terms")
    model = store_model(snapshots.sparkSession, fit_logistic(past, len(terms)), list(terms), "return_model")
    scored = materialize(score_users(snapshots.where("ago = 0"), model), "return_scores")
    return scored, model, materialize(ranking_quality(scored, "returned", "return_probability"), "return_model_quality")


def user_return_scores(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Each customer's chance to order again within 90 days, to decide whom to win back; the model's quality is logged."""
    scored, _, quality = return_scores(load_tables(spark, base_dir), cutoff)
    log.info("return model on the days after the cutoff: %s", quality.first())
    return scored
