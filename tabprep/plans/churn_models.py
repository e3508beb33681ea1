"""Models of churn: what drives it with all else equal, and how likely each client is to leave."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.logistic import LogisticFit, fit_logistic, probability
from tabprep.operators.ranking import ranked_keys
from tabprep.plans.churn import stored_churn
from tabprep.sources.sinks import materialize

log = logging.getLogger(__name__)

NUMBERS = ["age", "score", "objects", "balance", "estimated_salary"]
CLASSES = ["city", "gender", "products", "credit_card", "loyalty", "is_balance"]
FOLDS = 5
#: Where the effect of a number may bend, in standard deviations from its mean.
BENDS = (-1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0)


def standardised(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    """Each column less its mean, by its sample standard deviation; 0 for nulls and for constant columns."""
    row = df.agg(*[f(F.col(c).cast("double")).alias(f"{n}_{c}") for c in cols for n, f in (("m", F.avg), ("s", F.stddev_samp))]).first()
    return {c: F.coalesce((F.col(c).cast("double") - row[f"m_{c}"]) / row[f"s_{c}"], F.lit(0.0)) if row[f"s_{c}"] else F.lit(0.0)
            for c in cols}


def indicators(df: DataFrame, cols: Sequence[str]) -> dict[tuple[str, str], Column]:
    """1 or 0 for each value of each column but the smallest, keyed by column and value as text."""
    found = df.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c) for c in cols]).first()
    return {(c, v): F.coalesce((F.col(c).cast("string") == v).cast("double"), F.lit(0.0)) for c in cols for v in (found[c] or [])[1:]}


def factor_effects(df: DataFrame) -> DataFrame:
    """``feature``, ``level``, ``effect`` and ``std_error`` of every factor in the log-odds of churn.

    Effects are shrunk by half their sum of squares, which keeps them finite where a class never churns.
    """
    spark = df.sparkSession
    schema = "feature string, level string, effect double, std_error double"
    outcome = df.agg(F.min("churn"), F.max("churn")).first()
    if outcome[0] == outcome[1]:
        return spark.createDataFrame([], schema)
    factors = {(c, None): x for c, x in standardised(df, NUMBERS).items()} | indicators(df, CLASSES)
    rows = materialize(df.where("churn is not null").select(
        F.col("churn").cast("int").alias("y"), F.lit(-1).alias("fold"), F.array(*factors.values()).alias("x")), "factors")
    fit = fit_logistic(rows, len(factors))
    errors = np.sqrt(np.diag(np.linalg.inv(fit.curvature[-1])))
    return spark.createDataFrame([(c, v, float(w), float(e)) for (c, v), w, e in zip(factors, fit.weights[-1, 1:], errors[1:])], schema)


def risk_terms(df: DataFrame) -> dict[str, Column]:
    """Terms of the risk model by name: classes as indicators, numbers as lines that may bend."""
    out = {f"{c}={v}": x for (c, v), x in indicators(df, [*CLASSES, "objects"]).items()}
    for c, x in standardised(df, [c for c in NUMBERS if c != "objects"]).items():
        out |= {c: x} | {f"{c}>{b}": F.greatest(x - b, F.lit(0.0)) for b in BENDS}
    return out


def ranking_quality(scored: DataFrame, outcome: str, score: str) -> DataFrame:
    """One row: ``auc``, the share of pairs of unlike outcome that ``score`` puts in order (ties count half),
    ``mean_score`` and ``outcome_share``. ``auc`` is null if there is one outcome only."""
    rows = scored.groupBy(score).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(outcome).cast("long")).alias("ones"))
    placed = rows.join(ranked_keys(scored, [score], "rank"), score)
    ones, n = F.sum("ones"), F.sum("n")
    wins = F.sum(F.col("ones") * (F.col("rank") + (F.col("n") - 1) / 2)) - ones * (ones + 1) / 2
    return placed.agg(F.try_divide(wins.cast("double"), (ones * (n - ones)).cast("double")).alias("auc"),
                      (F.sum(F.col(score) * F.col("n")) / n).alias("mean_score"), (ones / n).alias("outcome_share"))


def store_model(spark: SparkSession, fit: LogisticFit, terms: Sequence[str], name: str) -> DataFrame:
    """The weights of the model that learned from all rows, as a stored table of ``term`` and ``weight``."""
    return materialize(spark.createDataFrame(list(zip(["intercept", *terms], map(float, fit.weights[-1]))),
                                             "term string, weight double"), name)


def score_clients(clients: DataFrame, model: DataFrame, basis: DataFrame) -> DataFrame:
    """``userid`` and ``churn_probability`` of new clients under a stored ``model``.

    ``basis`` is the client table that the model was fitted on; its means and classes define the terms.
    """
    weights = {r["term"]: r["weight"] for r in model.collect()}
    terms = risk_terms(basis)
    row = np.array([[weights["intercept"], *[weights[t] for t in terms]]])
    return clients.select("userid", probability(F.array(*terms.values()), F.lit(0), row).alias("churn_probability"))


def churn_risk(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every client's churn probability under a model that hasn't seen the client; the stored model for
    new clients; and the quality on unseen clients, as :func:`ranking_quality` gives it.

    Clients are dealt into ``FOLDS`` parts by id, and each part is scored by the model of all others.
    """
    terms = risk_terms(df)
    rows = materialize(df.select(
        "userid", F.col("churn").cast("int").alias("y"), F.pmod(F.xxhash64("userid"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.array(*terms.values()).alias("x")), "risk_terms")
    fit = fit_logistic(rows.where("y is not null"), len(terms), FOLDS)
    scored = materialize(rows.select("userid", F.col("y").alias("churn"), probability(
        F.col("x"), F.col("fold"), fit.weights).alias("churn_probability")), "churn_risk")
    quality = materialize(ranking_quality(scored, "churn", "churn_probability"), "churn_model_quality")
    return scored, store_model(df.sparkSession, fit, list(terms), "churn_model"), quality


def churn_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's risk of leaving, to target retention offers; the model is stored and its quality logged."""
    scored, _, quality = churn_risk(stored_churn(spark, base_dir))
    log.info("churn model on unseen clients: %s", quality.first())
    return scored


def churn_factor_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each client feature drives churn with all others equal, and how sure that is."""
    return factor_effects(stored_churn(spark, base_dir))
