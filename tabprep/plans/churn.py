"""Bank churn: prepare the joined client table, then profile churn by segment.

``bank_accounts`` and ``bank_clients`` are exported with mixed CamelCase
names; both are renamed to snake case, integer columns are narrowed to the
smallest type their values need, a balance-present flag is added and the two
are inner-joined on ``userid``. The joined table is stored once and every
report reads it.

The reports are small aggregates over the joined table: one-pass grouped
statistics, equal-width and fixed-width histograms on shared edges, a
Gaussian kernel density, and phi_k associations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.operators.aggregates import attach_row, crosstab, per_group_sample
from tabprep.operators.association import association_by_group, phik_matrix, target_association
from tabprep.operators.schema import downcast_integers, integral_bounds, nan_to_null, snake_case_columns
from tabprep.operators.stats import describe_numeric, histogram, kde, outlier_rows, smooth_density
from tabprep.sources.sinks import assert_unique, stored_table
from tabprep.sources.tables import read_table

ACCOUNT_INTEGERS = ["score", "objects", "products", "credit_card", "loyalty", "churn"]
CLIENT_INTEGERS = ["age"]
JOINED_COLUMNS = ["userid", "score", "objects", "balance", "products", "credit_card", "loyalty",
                  "estimated_salary", "churn", "is_balance", "last_name", "first_name", "city",
                  "gender", "age"]
SEGMENT_FEATURES = ["city", "objects", "gender", "credit_card", "loyalty", "products", "is_balance"]
DESCRIBE_COLUMNS = ["score", "age", "balance", "estimated_salary", "objects", "products"]
# Bin widths of the density profiles.
DENSITY_WIDTHS = {"age": 2, "balance": 5000, "estimated_salary": 5000, "score": 10}
PHIK_FEATURES = ["objects", "products", "balance", "estimated_salary", "score", "credit_card",
                 "loyalty", "is_balance", "age", "gender", "city", "churn"]


def prepare_accounts(accounts: DataFrame) -> DataFrame:
    acc = nan_to_null(snake_case_columns(accounts))
    acc = downcast_integers(acc, ACCOUNT_INTEGERS, integral_bounds(acc, ACCOUNT_INTEGERS))
    return acc.withColumn("is_balance", F.col("balance").isNotNull().cast("int"))


def prepare_clients(clients: DataFrame) -> DataFrame:
    cl = snake_case_columns(clients)
    return downcast_integers(cl, CLIENT_INTEGERS, integral_bounds(cl, CLIENT_INTEGERS))


def prepare_churn(accounts: DataFrame, clients: DataFrame, check: bool = True) -> DataFrame:
    """Renamed, narrowed accounts inner-joined to clients on ``userid``.

    With ``check``, both inputs must have unique ``userid`` and the join must
    give one row per shared id.
    """
    acc, cl = prepare_accounts(accounts), prepare_clients(clients)
    joined = acc.join(cl, "userid", "inner").select(*JOINED_COLUMNS)
    if check:
        assert_unique(acc, ["userid"], "bank_accounts")
        assert_unique(cl, ["userid"], "bank_clients")
    return joined


def stored_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined table, written once per session and read back."""
    def build() -> DataFrame:
        acc = read_table(spark, base_dir, "bank_accounts")
        cl = read_table(spark, base_dir, "bank_clients")
        return prepare_churn(acc, cl)
    return stored_table(spark, "churn_prepare", base_dir, build)


def balance_missingness(accounts: DataFrame) -> DataFrame:
    acc = snake_case_columns(accounts).withColumn("is_balance", F.col("balance").isNotNull().cast("int"))
    return acc.groupBy("is_balance").agg(
        F.avg("score").alias("score_mean"),
        F.median("objects").cast("double").alias("objects_median"),
        F.median("products").cast("double").alias("products_median"),
        F.avg("credit_card").alias("credit_card_mean"), F.avg("loyalty").alias("loyalty_mean"),
        F.avg("churn").alias("churn_mean"), F.avg("estimated_salary").alias("estimated_salary_mean"))


def churn_by_feature(df: DataFrame, features=SEGMENT_FEATURES) -> DataFrame:
    """Churn rate per value of each feature beside the overall rate, in one aggregate."""
    long = df.select(F.col("churn").cast("double").alias("__c"),
                     *[F.col(f).cast("string").alias(f) for f in features]).unpivot(
        ["__c"], list(features), "feature", "value").where(F.col("value").isNotNull())
    per = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("clients"),
                                               F.avg("__c").alias("churn_rate"))
    overall = df.agg(F.avg(F.col("churn").cast("double")).alias("overall_rate"))
    return attach_row(per, overall)


def density_profiles(df: DataFrame, widths=DENSITY_WIDTHS, by: str = "churn") -> DataFrame:
    """Per-churn-group densities on fixed-width edges shared by both groups.

    The features are unpivoted so all of them are binned with one pass for
    the ranges and one for the counts.
    """
    feats = list(widths)
    wmap = F.create_map(*[x for f in feats for x in (F.lit(f), F.lit(float(widths[f])))])
    long = (df.select(F.col(by).cast("int").alias(by), *[F.col(f).cast("double").alias(f) for f in feats])
            .unpivot([by], feats, "feature", "__x"))
    groups = long.select("feature", by).where(F.col(by).isNotNull()).distinct()
    long = long.where(F.col("__x").isNotNull())
    rng = long.groupBy("feature").agg(F.min("__x").alias("__min"), F.max("__x").alias("__max"))
    rng = rng.withColumn("__w", F.element_at(wmap, F.col("feature")))
    rng = rng.withColumn("__lo", F.col("__min").cast("long").cast("double"))
    rng = rng.withColumn("__nb", F.floor((F.bround(F.col("__max"), 0) + 1 - F.col("__lo")) / F.col("__w")).cast("int"))
    rng = rng.where(F.col("__nb") >= 1).select("feature", "__w", "__lo", "__nb")
    joined = long.join(F.broadcast(rng), "feature", "inner")  # one row per feature
    last_edge = F.col("__lo") + F.col("__nb") * F.col("__w")
    x = F.col("__x")
    idx = (F.when((x < F.col("__lo")) | (x > last_edge), F.lit(None))
           .when(x == last_edge, F.col("__nb") - 1)
           .otherwise(F.floor((x - F.col("__lo")) / F.col("__w")).cast("int")))
    counts = (joined.withColumn("bin_index", idx).where(F.col("bin_index").isNotNull())
              .groupBy("feature", by, "bin_index").agg(F.count(F.lit(1)).alias("rows")))
    grid = rng.join(groups, "feature", "inner").select(
        "feature", by, "__w", "__lo",
        F.explode(F.sequence(F.lit(0), F.col("__nb") - 1)).alias("bin_index"))
    out = grid.join(counts, ["feature", by, "bin_index"], "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"))
    totals = counts.groupBy("feature", by).agg(F.sum("rows").alias("__in"))
    out = out.join(totals, ["feature", by], "left")
    return out.select(
        "feature", by, F.col("bin_index").cast("int"),
        (F.col("__lo") + F.col("bin_index") * F.col("__w")).alias("bin_lo"),
        (F.col("__lo") + (F.col("bin_index") + 1) * F.col("__w")).alias("bin_hi"),
        "rows", F.try_divide(F.col("rows").cast("double"), F.col("__in") * F.col("__w")).alias("density"))


# ---------------------------------------------------------------- jobs: (spark, base_dir) -> DataFrame


def churn_prepare(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined table, stored; the join must keep exactly the shared ids."""
    joined = stored_churn(spark, base_dir)
    acc = read_table(spark, base_dir, "bank_accounts").select("userid")
    cl = read_table(spark, base_dir, "bank_clients").select("userid")
    expected = acc.join(cl, "userid", "left_semi").count()
    found = joined.count()
    if found != expected:
        raise ValueError(f"churn_prepare: join gave {found} rows, expected {expected}")
    return joined


def churn_balance_missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account statistics split by whether the balance is recorded."""
    return balance_missingness(read_table(spark, base_dir, "bank_accounts"))


def churn_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate per value of each client feature beside the overall rate."""
    return churn_by_feature(stored_churn(spark, base_dir))


def churn_city_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients who stayed and who left per city, zero-filled."""
    return crosstab(stored_churn(spark, base_dir), "city", "churn", [0, 1], ["stayed", "churned"])


def churn_density_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-churn densities of age, balance, salary and score on shared fixed-width bins."""
    return density_profiles(stored_churn(spark, base_dir))


def churn_age_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients, mean and median age per churn group."""
    df = stored_churn(spark, base_dir)
    return df.groupBy(F.col("churn").cast("int").alias("churn")).agg(
        F.count(F.lit(1)).alias("clients"), F.avg("age").alias("mean_age"),
        F.median("age").cast("double").alias("median_age"))


def churn_age_kde(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of age per churn group on 1000 points."""
    df = stored_churn(spark, base_dir).withColumn("churn", F.col("churn").cast("int"))
    return kde(df, "age", "churn", 1000)


def churn_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, quartiles, range and IQR of the numeric client columns."""
    return describe_numeric(stored_churn(spark, base_dir), DESCRIBE_COLUMNS)


def churn_balance_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histogram of balances in 25 bins, empty bins included."""
    return histogram(stored_churn(spark, base_dir), "balance", 25)


def churn_balance_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients whose balance lies outside the box-plot fences."""
    df = stored_churn(spark, base_dir).select("userid", "balance", F.col("churn").cast("int").alias("churn"))
    return outlier_rows(df, "balance")


def churn_scatter_points(spark: SparkSession, base_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """Up to n complete (age, balance) points per churn group, the same on every run."""
    df = stored_churn(spark, base_dir).where(F.col("age").isNotNull() & F.col("balance").isNotNull())
    pts = per_group_sample(df, "churn", n, "userid", seed)
    return pts.select("userid", F.col("churn").cast("int").alias("churn"),
                      F.col("age").cast("int").alias("age"), "balance")


def churn_phik_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """phi_k between every pair of client features, numeric ones binned as intervals."""
    return phik_matrix(stored_churn(spark, base_dir), PHIK_FEATURES)


def churn_target_association(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client features ranked by phi_k with churn."""
    return target_association(stored_churn(spark, base_dir), "churn", PHIK_FEATURES)


def churn_score_histograms(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of credit scores per churn group, each over the group's own range."""
    df = stored_churn(spark, base_dir).withColumn("churn", F.col("churn").cast("int"))
    return histogram(df, "score", bins, ["churn"])


def churn_rate_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate at each age in whole years, beside the overall rate."""
    df = stored_churn(spark, base_dir)
    per = df.groupBy(F.col("age").cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias("clients"), F.avg("churn").alias("churn_rate"))
    return attach_row(per, df.agg(F.avg("churn").alias("overall_rate")))


def churn_age_histograms(spark: SparkSession, base_dir: str, bins: int = 37) -> DataFrame:
    """Client ages per churn group in equal-width bins over the group's own range, as counts and densities."""
    df = stored_churn(spark, base_dir).withColumn("churn", F.col("churn").cast("int"))
    group = Window.partitionBy("churn")  # one row per bin
    width = (F.max("bin_hi").over(group) - F.min("bin_lo").over(group)) / bins
    return histogram(df, "age", bins, ["churn"]).withColumn(
        "density", F.try_divide(F.col("rows").cast("double"), F.sum("rows").over(group) * width))


def combined_segments(df: DataFrame) -> DataFrame:
    """Clients and churn rate for each combination of values of any of the segment features.

    A feature that a segment leaves open is null. Clients are counted once per
    full combination; only those counts are added up over the open features.
    """
    features = ["city", "gender", "age_from", "products", "loyalty", "is_balance"]
    full = df.withColumn("age_from", F.floor(F.col("age") / 10) * 10).select(
        "churn", "city", "gender", *[F.col(c).cast("int").alias(c) for c in features[2:]]).groupBy(*features).agg(
        F.count(F.lit(1)).alias("n"), F.sum("churn").alias("left"))
    return full.cube(*features).agg(F.sum("n").alias("clients"), F.sum("left").alias("churned")).withColumn(
        "churn_rate", F.col("churned") / F.col("clients"))


def churn_combined_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate of every combined client segment, to find groups worth a retention offer."""
    return combined_segments(stored_churn(spark, base_dir))


def churn_segment_phik(spark: SparkSession, base_dir: str) -> DataFrame:
    """phi_k of churn with each client feature inside each city, to see whether an effect holds everywhere."""
    features = [c for c in PHIK_FEATURES if c not in ("city", "churn")]
    return association_by_group(stored_churn(spark, base_dir), "city", "churn", features, [c for c in features if c != "gender"])


def churn_value_densities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density curves of balance, salary and credit score for churned and staying clients."""
    features = ["balance", "estimated_salary", "score"]
    long = stored_churn(spark, base_dir).select(F.col("churn").cast("int").alias("churn"), *[
        F.col(c).cast("double").alias(c) for c in features]).unpivot(["churn"], features, "feature", "value")
    return smooth_density(long, "value", ["feature", "churn"])
