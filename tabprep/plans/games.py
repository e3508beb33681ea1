"""Games catalogue: typed parsing of a text export, cleaning, and release statistics.

The export arrives as text (``games_raw``, every column a string). Cleaning
runs, in this order: typed parse with null tokens, drop rows without name or
genre, impute EU and JP sales with the (platform, year) mean, lower-case name
and genre, keep the best-scored row per release. Imputing comes before
deduplicating, so the means see every listed row.

Shuffles: one partial aggregate for the sales means (joined back; AQE
broadcasts the means when small, and splits a hot platform-year on the join
otherwise), and one partial ``max(struct)`` aggregate for the deduplication,
which never holds a whole release group in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabprep.functions.numeric import cut
from tabprep.operators.aggregates import attach_row, frequency_report
from tabprep.operators.cleaning import dedup_best, duplicate_rows, impute_group_mean, row_loss
from tabprep.operators.profiling import missing_report, numeric_text_profile
from tabprep.operators.schema import DECIMAL_TEXT, parse_typed_text, snake_case_columns
from tabprep.sources.csv import csv_text
from tabprep.sources.sinks import materialize, stored_table
from tabprep.sources.tables import read_table

log = logging.getLogger(__name__)

# Declared types of the catalogue columns.
GAME_TYPES = {
    "name": "string", "platform": "string", "year_of_release": "bigint", "genre": "string",
    "na_sales": "double", "eu_sales": "double", "jp_sales": "double", "other_sales": "double",
    "critic_score": "bigint", "user_score": "double", "rating": "string",
}
# Text the export uses for a missing value (after leading blanks are skipped),
# and the usual missing markers.
GAME_NULL_TOKENS = ("", "tbd", "none", "unknown")
USUAL_NULL_MARKERS = ("NA", "N/A", "NaN", "null", "None")
RELEASE_KEY = ["name", "platform", "year_of_release"]

# Score bands: user scores on 0-10, critic scores on 0-100; labels low, middle, high.
BAND_LABELS = ("Низкая", "Средняя", "Высокая")
USER_SCORE_EDGES = (0, 3, 8, 11)
CRITIC_SCORE_EDGES = (0, 30, 80, 101)
PERIOD = (2000, 2013)


def parse_games(raw: DataFrame) -> DataFrame:
    """Typed catalogue: leading blanks skipped, null tokens to null, bad numbers to null."""
    return parse_typed_text(raw, GAME_TYPES, GAME_NULL_TOKENS + USUAL_NULL_MARKERS).select(*GAME_TYPES)


def drop_broken(games: DataFrame) -> DataFrame:
    return games.na.drop(subset=["name", "genre"])


def impute_sales(games: DataFrame) -> DataFrame:
    """EU and JP sales: null becomes the (platform, year) mean, else 0."""
    return impute_group_mean(games, ["eu_sales", "jp_sales"], ["platform", "year_of_release"], 0.0)


def lower_text(games: DataFrame) -> DataFrame:
    return games.withColumns({"name": F.lower("name"), "genre": F.lower("genre")})


def before_dedup(raw: DataFrame) -> DataFrame:
    """Every cleaning step up to and including lower-casing."""
    return lower_text(impute_sales(drop_broken(parse_games(raw))))


def clean_games(raw: DataFrame) -> DataFrame:
    """The cleaned catalogue: one row per release, the best-scored listing kept."""
    return dedup_best(before_dedup(raw), RELEASE_KEY,
                      [("critic_score", True), ("user_score", True)])


def in_period(games: DataFrame, period=PERIOD) -> DataFrame:
    return games.where(F.col("year_of_release").between(*period))


def score_bands(games: DataFrame) -> DataFrame:
    """Games per user-score and critic-score band in the period, with shares."""
    period = in_period(games)
    user = cut(F.col("user_score"), USER_SCORE_EDGES, BAND_LABELS)
    critic = cut(F.col("critic_score"), CRITIC_SCORE_EDGES, BAND_LABELS)
    long = period.select(F.explode(F.array(
        F.struct(F.lit("user").alias("score_kind"), user.alias("band")),
        F.struct(F.lit("critic").alias("score_kind"), critic.alias("band")))).alias("s")).select("s.*")
    counts = long.groupBy("score_kind", "band").agg(F.count(F.lit(1)).alias("games"))
    total = period.agg(F.count(F.lit(1)).alias("__n"))
    return attach_row(counts, total).select("score_kind", "band", "games",
                                          (F.col("games") / F.col("__n")).alias("share"))


def top_platforms(games: DataFrame, k: int = 7) -> DataFrame:
    counts = (in_period(games).where(F.col("platform").isNotNull())
              .groupBy("platform").agg(F.count(F.lit(1)).alias("games")))
    return counts.orderBy(F.col("games").desc(), F.col("platform")).limit(k)


def genre_profile(games: DataFrame) -> DataFrame:
    counts = games.groupBy("genre").agg(F.count(F.lit(1)).alias("rows"))
    total = games.agg(F.count(F.lit(1)).alias("__n"))
    return attach_row(counts, total).select(
        "genre", "rows", F.bround(100.0 * F.col("rows") / F.col("__n"), 2).alias("percent"))


def best_platform(games: DataFrame) -> DataFrame:
    """Platform with the best mean critic score (no scores count as 0)."""
    means = (games.where(F.col("platform").isNotNull()).groupBy("platform")
             .agg(F.coalesce(F.avg("critic_score"), F.lit(0.0)).alias("avg_critic_score")))
    return means.orderBy(F.col("avg_critic_score").desc(), F.col("platform")).limit(1)


def user_score_profile(raw: DataFrame) -> DataFrame:
    """Numeric profile of the raw user-score text and its unparsable values."""
    return numeric_text_profile(raw, "user_score")


# ---------------------------------------------------------------- jobs: (spark, base_dir) -> DataFrame


def load_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "games_raw")


def load_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue export as a header CSV, every column read as text.

    Column names are snake-cased (``Year of Release`` -> ``year_of_release``),
    so the cleaning steps apply unchanged.
    """
    return snake_case_columns(csv_text(spark, path))


def import_games(spark: SparkSession, path: str) -> DataFrame:
    """The typed catalogue from its CSV export: a row per record, texts unchanged but for leading blanks and null tokens."""
    return parse_games(load_raw_csv(spark, path))


def clean_games_csv(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned catalogue straight from a CSV export (not stored)."""
    return clean_games(load_raw_csv(spark, path))


def stored_clean_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned catalogue, written once per session and read back."""
    return stored_table(spark, "games_clean", base_dir, lambda: clean_games(load_raw(spark, base_dir)))


def games_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, store and read back the catalogue; log rows before, after and removed."""
    clean = stored_clean_games(spark, base_dir)
    loss = row_loss(load_raw(spark, base_dir), clean).first()
    log.info("games_clean: %d rows before, %d after, %d removed (%.2f%%)",
             loss["rows_before"], loss["rows_after"], loss["rows_removed"], loss["percent_lost"] or 0.0)
    return clean


def games_row_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows before and after cleaning, rows removed and percent lost."""
    return row_loss(load_raw(spark, base_dir), stored_clean_games(spark, base_dir))


def games_score_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games of 2000-2013 per user-score and critic-score band, with shares."""
    return score_bands(stored_clean_games(spark, base_dir))


def games_top_platforms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven platforms with most releases in 2000-2013."""
    return top_platforms(stored_clean_games(spark, base_dir))


def games_missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and percent per column of the parsed raw catalogue, for columns with nulls."""
    return missing_report(parse_games(load_raw(spark, base_dir)))


def games_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing that shares name, platform and year with another, before deduplication."""
    rows = before_dedup(load_raw(spark, base_dir))
    return duplicate_rows(rows, RELEASE_KEY).select(
        *RELEASE_KEY, "critic_score", "user_score", "group_rows")


def games_missing_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings with missing EU or JP sales before imputation, to review what it fills."""
    rows = drop_broken(parse_games(load_raw(spark, base_dir)))
    return rows.where(F.col("eu_sales").isNull() | F.col("jp_sales").isNull()).select(
        "name", "platform", "year_of_release", "eu_sales", "jp_sales")


def games_genre_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and percent per genre of the cleaned catalogue, to spot implicit duplicates."""
    return genre_profile(stored_clean_games(spark, base_dir))


def games_user_score_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric profile of the raw user-score text and the values that are not numbers."""
    return user_score_profile(load_raw(spark, base_dir))


def games_platform_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median, mode, maximum and minimum of the per-platform row counts."""
    return frequency_report(stored_clean_games(spark, base_dir), "platform")


def games_best_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """The platform with the best mean critic score, platforms without scores counting 0."""
    return best_platform(stored_clean_games(spark, base_dir))


def value_profile(games: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` in sort order (null last) with rows and percent of all rows."""
    from tabprep.operators.profiling import column_profile

    return column_profile(games, col).withColumnRenamed(col, "value").select(
        F.col("value").cast("string").alias("value"), "rows", "percent")


def games_rating_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating code of the parsed raw catalogue with its rows and percent, null included."""
    return value_profile(parse_games(load_raw(spark, base_dir)), "rating")


def platform_lifetime(games: DataFrame) -> DataFrame:
    """First and last release year and number of years with a release, per platform."""
    return games.where(F.col("platform").isNotNull()).groupBy("platform").agg(
        F.min("year_of_release").cast("bigint").alias("first_year"),
        F.max("year_of_release").cast("bigint").alias("last_year"),
        F.count_distinct("year_of_release").alias("active_years"))


def best_platform_pooled(games: DataFrame) -> DataFrame:
    """Platform with the best mean over critic scores and tenfold user scores together (no scores count as 0)."""
    zero = F.lit(0)
    scores = F.count("critic_score") + F.count("user_score")
    total = F.coalesce(F.sum("critic_score"), zero) + 10 * F.coalesce(F.sum("user_score"), zero)
    means = games.where(F.col("platform").isNotNull()).groupBy("platform").agg(
        F.coalesce(F.try_divide(total.cast("double"), scores), F.lit(0.0)).alias("avg_score"), scores.alias("scores"))
    return means.orderBy(F.desc("avg_score"), "platform").limit(1)


def raw_values(raw: DataFrame) -> DataFrame:
    """Every text of the catalogue columns with its rows and percent, and whether it is a number."""
    columns = ["platform", "year_of_release", "genre", "na_sales", "eu_sales", "jp_sales", "other_sales",
               "critic_score", "user_score", "rating"]
    value = F.ltrim("value")
    long = raw.select(*columns).unpivot([], columns, "column_name", "value").withColumn(
        "value", F.when(~value.isin("", *USUAL_NULL_MARKERS), value))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return attach_row(counts, raw.agg(F.count(F.lit(1)).alias("__n"))).select(
        "column_name", "value", "rows", F.bround(100.0 * F.col("rows") / F.col("__n"), 2).alias("percent"),
        F.when(~F.col("column_name").isin("platform", "genre", "rating"),
               F.regexp_like("value", F.lit(DECIMAL_TEXT))).alias("is_number"))


def value_report(values: DataFrame, coeff: float = 1.5) -> DataFrame:
    """Per column of ``raw_values``: distinct and missing values; range, mean, median and fences of its numbers."""
    number = F.when(F.col("is_number"), F.col("value").try_cast("double"))
    q = F.percentile(number, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("rows"))
    report = values.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("missing"),
        F.min(number).alias("min_value"), F.max(number).alias("max_value"),
        F.try_divide(F.sum(number * F.col("rows")), F.sum(F.when(number.isNotNull(), F.col("rows")))).alias("mean_value"),
        q.alias("q"))
    margin = coeff * (F.col("q")[2] - F.col("q")[0])
    return report.select("*", F.col("q")[1].alias("median_value"),
                         F.greatest("min_value", F.col("q")[0] - margin).alias("left_fence"),
                         F.least("max_value", F.col("q")[2] + margin).alias("right_fence")).drop("q")


def games_platform_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last release year and active years per platform, to pick the current ones for a forecast."""
    return platform_lifetime(stored_clean_games(spark, base_dir))


def games_best_platform_pooled(spark: SparkSession, base_dir: str) -> DataFrame:
    """The platform with the best mean over critic and user scores together."""
    return best_platform_pooled(stored_clean_games(spark, base_dir))


def games_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw value per catalogue column, to spot code variants and hidden missing values; logs a line per column."""
    values = materialize(raw_values(load_raw(spark, base_dir)), "games_value_profile")
    for line in value_report(values).collect():  # ten columns
        log.info("games_value_profile: %s", line.asDict())
    return values


def market_sales(games: DataFrame) -> DataFrame:
    """Sales per market, year and platform, their share of the market's year, and the platform's year before."""
    markets = ["na", "eu", "jp", "other"]
    sold = {m: F.coalesce(f"{m}_sales", F.lit(0.0)) for m in markets}
    rows = games.where(F.col("year_of_release").isNotNull() & F.col("platform").isNotNull()).groupBy(
        "year_of_release", "platform").agg(F.count(F.lit(1)).alias("games"), *[F.sum(x).alias(m) for m, x in sold.items()])
    rows = rows.withColumn("all", sum((F.col(m) for m in markets), F.lit(0.0))).unpivot(
        ["year_of_release", "platform", "games"], [*markets, "all"], "market", "sales")
    total = F.sum("sales").over(Window.partitionBy("market", "year_of_release"))
    before = Window.partitionBy("market", "platform").orderBy("year_of_release").rangeBetween(-1, -1)
    return rows.select("market", "year_of_release", "platform", "games", "sales", F.try_divide("sales", total).alias("market_share"),
                       F.max("sales").over(before).alias("previous_sales"))


def games_market_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies sold per market, release year and platform, to see which platforms grow and which fade."""
    return market_sales(stored_clean_games(spark, base_dir))
