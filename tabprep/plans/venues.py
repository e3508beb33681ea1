"""City venue guide: clean the catalogue, then study the market.

``venues`` (one row per listed place) is left-joined to ``venue_prices`` on
``id``; text is normalised (Unicode white-space runs to one space, trimmed,
lower-cased), types are narrowed, duplicate places (same name and address)
are reduced to the listing with the most descriptive category and hours, and
two features are derived: round-the-clock opening and distance from the
centre. The cleaned table is stored once and every report reads it.

The price join is a left join of a table of about half the venues' size; it
is not broadcast by hint, adaptive execution does it when the measured side
is small. Deduplication is a partial ``max(struct)`` aggregate, so large
chains sharing one name and address never land whole in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabprep.functions.numeric import cut
from tabprep.functions.opening_hours import WEEK_HOURS, open_hours
from tabprep.functions.text import contains_flag, keyword_class, normalize_text, range_midpoint, text_length_score, text_prefix
from tabprep.operators.aggregates import (attach_row, band_counts, compare_subset_stats, frequency_report, group_mode,
                                          per_group_sample,
                                          sample_rows, share_within_group, union_all)
from tabprep.operators.association import phik_matrix, target_association
from tabprep.operators.cleaning import (dedup_audit, dedup_best, dedup_positional,
                                        impute_group_median, impute_nearest_class, row_loss, size_class)
from tabprep.operators.profiling import missing_report, table_info
from tabprep.operators.schema import nan_to_null
from tabprep.operators.stats import (correlation_matrix, box_stats, describe_by, describe_text, histogram, kde, linear_fit,
                                     outlier_rows, pearson_with, shape_moments)
from tabprep.sources.sinks import assert_row_count, assert_unique, stored_table
from tabprep.sources.tables import read_table

log = logging.getLogger(__name__)

TEXT_COLUMNS = ["name", "category", "address", "district", "hours", "price", "avg_bill"]
CLEAN_TYPES = {"rating": "double", "chain": "tinyint", "seats": "smallint",
               "middle_avg_bill": "int", "middle_coffee_cup": "int"}
CLEAN_COLUMNS = ["id", "name", "category", "address", "district", "hours", "rating", "chain", "seats",
                 "price", "avg_bill", "middle_avg_bill", "middle_coffee_cup", "is_24_7", "distance"]
PLACE_KEY = ["name", "address"]
# Longest category-plus-hours text first; the id makes the choice repeatable.
DEDUP_ORDER = [("__len", True)]

# Opening-hours text of a place open round the clock every day.
ROUND_THE_CLOCK = "ежедневно, круглосуточно"
# Distance from the centre by district name: central 0, far (north-east, north-west,
# south-east, south-west okrugs) 2, others 1.
CENTRAL_DISTRICT = "центральный"
FAR_DISTRICT_MARKERS = ("северо-", "юго-")
UNKNOWN_LABEL = "не указано"
NO_DATA_LABEL = "нет данных"
# Price classes from low to high.
PRICE_ORDER = ("низкие", "средние", "выше среднего", "высокие")
# Rating bands: low, middle, high, very high.
RATING_EDGES = (0, 3, 4, 4.5, 5.1)
RATING_LABELS = ("Низкая", "Средняя", "Высокая", "Очень высокая")
SEAT_FEATURES = ["chain", "seats", "middle_avg_bill", "middle_coffee_cup", "is_24_7", "distance"]
PHIK_COLUMNS = ["rating", "category", "district", "chain", "seats", "price", "is_24_7"]


# ---------------------------------------------------------------- cleaning


def join_prices(venues: DataFrame, prices: DataFrame) -> DataFrame:
    """Venues with their price row (null price columns without one)."""
    return venues.join(prices, "id", "left")


def normalise(joined: DataFrame) -> DataFrame:
    cols = {c: normalize_text(F.col(c)) for c in TEXT_COLUMNS if c in joined.columns}
    return joined.withColumns(cols)


def normalised_join(venues: DataFrame, prices: DataFrame) -> DataFrame:
    out = nan_to_null(normalise(join_prices(venues, prices)))
    return out.withColumns({c: F.col(c).cast(t) for c, t in CLEAN_TYPES.items()})


def with_features(df: DataFrame) -> DataFrame:
    distance = keyword_class(F.col("district"), [((CENTRAL_DISTRICT,), 0), (FAR_DISTRICT_MARKERS, 2)], 1)
    return df.withColumns({
        "is_24_7": contains_flag(F.col("hours"), ROUND_THE_CLOCK),
        "distance": distance.cast("tinyint"),
    })


def _with_len(df: DataFrame) -> DataFrame:
    return df.withColumn("__len", text_length_score(F.col("category"), F.col("hours")))


def clean_venues(venues: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per (name, address): the listing with the longest category + hours."""
    rows = _with_len(normalised_join(venues, prices))
    kept = dedup_best(rows, PLACE_KEY, DEDUP_ORDER, tiebreak=["id"]).drop("__len")
    return with_features(kept).select(*CLEAN_COLUMNS)


def dedup_audit_rows(venues: DataFrame, prices: DataFrame) -> DataFrame:
    """Members of duplicate (name, address) groups, marked kept or removed."""
    rows = _with_len(normalised_join(venues, prices))
    audit = dedup_audit(rows, PLACE_KEY, DEDUP_ORDER, "id", tiebreak=["id"])
    return audit.select("id", "name", "address", F.col("__len").alias("total_len"), "kept")


def positional_dedup(venues: DataFrame, keep: str = "first") -> DataFrame:
    """First or last listing per normalised (name, address) in stored row order.

    The stored position is the file and row index Parquet reports for each
    row, so the result does not depend on how the scan is split.
    """
    src = venues.select("id", "name", "address", F.col("_metadata.file_path").alias("__file"),
                        F.col("_metadata.row_index").alias("__row"))
    src = src.withColumns({"name": normalize_text(F.col("name")), "address": normalize_text(F.col("address"))})
    return dedup_positional(src, PLACE_KEY, ["__file", "__row"], keep).select("id", "name", "address")


# ---------------------------------------------------------------- reports


def mix(v: DataFrame) -> DataFrame:
    def dim(df: DataFrame, name: str, col: str) -> DataFrame:
        src = df.where(F.col(col).isNotNull())
        counts = src.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("venues"))
        total = src.agg(F.count(F.lit(1)).alias("__n"))
        return attach_row(counts, total).select(F.lit(name).alias("dimension"), "value", "venues",
                                              (F.col("venues") / F.col("__n")).alias("share"))
    return union_all([dim(v, "category", "category"), dim(v, "district", "district"),
                      dim(v.where(F.col("distance") == 0), "central_category", "category")])


def chain_share(v: DataFrame) -> DataFrame:
    overall = share_within_group(v.withColumn("__all", F.lit(1)), ["__all"], ["chain"], "venues", "share")
    overall = overall.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("category"),
                             "chain", "venues", "share")
    per_cat = share_within_group(v.where(F.col("category").isNotNull()), ["category"], ["chain"],
                                 "venues", "share")
    per_cat = per_cat.select(F.lit("category").alias("scope"), "category", "chain", "venues", "share")
    return overall.unionByName(per_cat)


def seat_bands(v: DataFrame) -> DataFrame:
    s = F.col("seats")
    bands = {"seats_na": s.isNull(), "seats_0": s == 0, "seats_lt_5": s < 5,
             "seats_5_1000": (s >= 5) & (s < 1000), "seats_ge_1000": s >= 1000}
    return band_counts(v.where(F.col("category").isNotNull()), ["category"], bands)


def seat_stats(v: DataFrame) -> DataFrame:
    cats = v.where(F.col("category").isNotNull()).select("category").distinct()
    seats = v.where(F.col("category").isNotNull() & F.col("seats").isNotNull())
    mm = seats.groupBy("category").agg(F.median("seats").alias("seats_median"),
                                       group_mode(F.col("seats").cast("double")).alias("seats_mode"))
    box = box_stats(seats, "seats", ["category"]).drop("median")
    return (cats.join(mm, "category", "left").join(box, "category", "left")
            .select("category", "seats_median", "seats_mode", "q1", "q3", "iqr",
                    "lower_whisker", "upper_whisker"))


def size_classes(v: DataFrame) -> DataFrame:
    return size_class(v, "seats", "category").select(
        "id", "category", F.col("seats").cast("int").alias("seats"), "size_class")


def seat_class_compare(v: DataFrame) -> DataFrame:
    classed = (size_class(v, "seats", "category").where(F.col("category").isNotNull())
               .withColumn("seats", F.col("seats").cast("double")))
    stats = compare_subset_stats(classed, ["category"],
                                 {"seats_med": ("seats", F.median),
                                  "seats_mode": ("seats", lambda c: F.mode(c, True))},
                                 F.col("size_class") == 1, suffix="_type1")
    return stats.select("category", F.col("seats_med").alias("seats_med_all"),
                        F.col("seats_mode").alias("seats_mode_all"), "seats_med_type1", "seats_mode_type1")


def seat_impute(v: DataFrame) -> DataFrame:
    out = impute_group_median(v, "seats", ["category", "district"], fallback=0, out_col="seats_filled")
    return out.select("id", F.col("seats_filled").cast("int").alias("seats_filled"),
                      F.col("seats").isNull().alias("imputed"))


def rating_by_price(v: DataFrame) -> DataFrame:
    label = F.coalesce(F.col("price"), F.lit(UNKNOWN_LABEL))
    ordinal = F.lit(6)
    for i, p in reversed(list(enumerate(PRICE_ORDER, 1))):
        ordinal = F.when(F.col("price_label") == p, F.lit(i)).otherwise(ordinal)
    ordinal = F.when(F.col("price_label") == UNKNOWN_LABEL, F.lit(5)).otherwise(ordinal)
    return (v.groupBy(label.alias("price_label"))
            .agg(F.count(F.lit(1)).alias("venues"), F.avg("rating").alias("mean_rating"))
            .select("price_label", ordinal.cast("int").alias("ordinal"), "venues", "mean_rating"))


def rating_by_district(v: DataFrame) -> DataFrame:
    label = F.coalesce(F.col("district"), F.lit(UNKNOWN_LABEL))
    per = v.groupBy(label.alias("district_label")).agg(
        F.count(F.lit(1)).alias("venues"), F.avg("rating").alias("mean_rating"))
    unknown_last = (F.col("district_label") == UNKNOWN_LABEL).cast("int")
    w = Window.orderBy(unknown_last, F.col("mean_rating").desc_nulls_last(), F.col("district_label"))
    return per.withColumn("ordinal", F.row_number().over(w).cast("int"))


def rating_bands(v: DataFrame) -> DataFrame:
    banded = v.withColumn("band", cut(F.col("rating"), RATING_EDGES, RATING_LABELS)).where(
        F.col("band").isNotNull())
    counts = banded.where(F.col("category").isNotNull()).groupBy("category", "band").agg(
        F.count(F.lit(1)).alias("__n"))
    # The bands that occur are a subset of the fixed labels, so at most four values reach the driver.
    present = [r["band"] for r in banded.select("band").distinct().collect()]
    labels = [b for b in RATING_LABELS if b in present]
    cats = v.where(F.col("category").isNotNull()).select("category").distinct()
    grid = cats.withColumn("band", F.explode(F.array(*[F.lit(b) for b in labels])) if labels
                           else F.lit(None).cast("string"))
    if not labels:
        grid = grid.where(F.lit(False))
    grid = grid.join(counts, ["category", "band"], "left").withColumn(
        "__n", F.coalesce(F.col("__n"), F.lit(0)))
    tot = Window.partitionBy("category")
    return grid.select("category", "band", F.coalesce(
        F.try_divide(F.col("__n").cast("double"), F.sum("__n").over(tot).cast("double")), F.lit(0.0)).alias("share"))


def top_chains(v: DataFrame, k: int = 15) -> DataFrame:
    chains = v.where((F.col("chain") == 1) & F.col("name").isNotNull() & F.col("category").isNotNull())
    per = chains.groupBy("name", "category").agg(
        F.count(F.lit(1)).alias("outlets"), F.avg("rating").alias("avg_rating"),
        F.median("rating").alias("median_rating"),
        group_mode("price", NO_DATA_LABEL).alias("modal_price"),
        F.avg("middle_avg_bill").alias("avg_bill_mean"))
    return per.orderBy(F.col("outlets").desc(), "name", "category").limit(k)


def bills_long(v: DataFrame) -> DataFrame:
    bills = v.where(F.col("middle_avg_bill").isNotNull())
    long = bills.select(F.col("middle_avg_bill").cast("double").alias("__b"), F.explode(F.array(
        F.struct(F.lit("district").alias("dimension"), F.col("district").alias("value")),
        F.struct(F.lit("distance").alias("dimension"), F.col("distance").cast("string").alias("value")),
    )).alias("d")).select("d.*", "__b").where(F.col("value").isNotNull())
    stats = long.groupBy("dimension", "value").agg(F.avg("__b").alias("mean"), F.median("__b").alias("median"))
    return stats.unpivot(["dimension", "value"], ["mean", "median"], "stat", "bill")


def bill_box_stats(v: DataFrame) -> DataFrame:
    bills = v.where(F.col("middle_avg_bill").isNotNull())
    by_dist = box_stats(bills.where(F.col("distance").isNotNull())
                        .withColumn("value", F.col("distance").cast("string")), "middle_avg_bill", ["value"])
    by_cat = box_stats(bills.where((F.col("distance") == 0) & F.col("category").isNotNull())
                       .withColumn("value", F.col("category")), "middle_avg_bill", ["value"])
    cols = ["value", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker"]
    return (by_dist.select(F.lit("distance").alias("scope"), *cols)
            .unionByName(by_cat.select(F.lit("central_category").alias("scope"), *cols)))


def price_repair(v: DataFrame) -> DataFrame:
    parsed = v.withColumn("parsed_bill", F.bround(range_midpoint(F.col("avg_bill")), 0).cast("int"))
    filled = impute_group_median(parsed, "parsed_bill", ["price"], out_col="filled_bill")
    filled = filled.withColumn("filled_bill", F.col("filled_bill").cast("int"))
    repaired = impute_nearest_class(filled, "price", "filled_bill", out_col="filled_price")
    return repaired.select("id", "parsed_bill", "filled_bill", "filled_price")


def rating_fit(v: DataFrame) -> DataFrame:
    return union_all([linear_fit(v, x, "rating").select(F.lit(x).alias("x_column"), "*")
                      for x in ("seats", "middle_avg_bill")])


def bill_kinds(v: DataFrame) -> DataFrame:
    return v.groupBy(text_prefix(F.col("avg_bill"), ":").alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def hourly_openings(v: DataFrame) -> DataFrame:
    """Venues open at each full hour of the week per district, beside those whose hours can be read.

    Venues are first counted per district and text, so each text is read once per district.
    """
    texts = v.where(F.col("district").isNotNull()).groupBy("district", "hours").agg(F.count(F.lit(1)).alias("n"))
    slots = texts.withColumn("open", open_hours(F.col("hours"))).withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
    n = F.col("n")
    return slots.groupBy("district", "slot").agg(
        F.sum(F.when(F.array_contains("open", F.col("slot")), n).otherwise(0)).alias("open_venues"),
        F.sum(F.when(F.col("open").isNotNull(), n).otherwise(0)).alias("known_venues")).select(
        "district", (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"), (F.col("slot") % 24).alias("hour"),
        "open_venues", "known_venues")


# ---------------------------------------------------------------- jobs: (spark, base_dir) -> DataFrame


def load(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "venues"), read_table(spark, base_dir, "venue_prices")


def stored_venues(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned venue table, written once per session and read back."""
    return stored_table(spark, "venues_clean", base_dir, lambda: clean_venues(*load(spark, base_dir)))


def venues_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the join keeps one row per venue, store the cleaned table and log the losses."""
    venues, prices = load(spark, base_dir)
    assert_unique(venues, ["id"], "venues")
    assert_unique(prices, ["id"], "venue_prices")
    n = venues.count()
    assert_row_count(join_prices(venues, prices), n, "venues joined to prices")
    clean = stored_venues(spark, base_dir)
    kept = clean.count()
    audit = dedup_audit_rows(venues, prices).groupBy("kept").count().collect()
    by_flag = {r["kept"]: r["count"] for r in audit}
    log.info("venues_clean: %d duplicate rows kept, %d removed; %d rows before, %d after",
             by_flag.get(True, 0), by_flag.get(False, 0), n, kept)
    return clean


def venue_table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, and per column the type and non-null count, of the raw venue table."""
    return table_info(read_table(spark, base_dir, "venues"))


def venue_missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and percent per column of venues joined to prices, most missing first."""
    return missing_report(join_prices(*load(spark, base_dir)))


def venue_text_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its count per text column of the cleaned venues."""
    return describe_text(stored_venues(spark, base_dir),
                         ["name", "category", "address", "district", "hours", "price"])


def venue_name_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median, mode, maximum and minimum of the per-name row counts."""
    return frequency_report(stored_venues(spark, base_dir), "name")


def venue_bill_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bill text kinds by the label before the first colon, with counts."""
    return bill_kinds(stored_venues(spark, base_dir))


def venue_sample_rows(spark: SparkSession, base_dir: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) venues, the same for the same seed whatever the partitioning."""
    v = stored_venues(spark, base_dir).select("id", "name", "category", "address")
    return sample_rows(v, n, "id", seed)


def venue_flag_examples(spark: SparkSession, base_dir: str, n: int = 5, seed: int = 0) -> DataFrame:
    """Up to five venues per round-the-clock flag value, to spot-check the flag."""
    v = stored_venues(spark, base_dir).select("id", "hours", "is_24_7")
    return per_group_sample(v, "is_24_7", n, "id", seed)


def venue_dedup_first(spark: SparkSession, base_dir: str, keep: str = "first") -> DataFrame:
    """The first or last listing per normalised name and address in stored row order."""
    return positional_dedup(read_table(spark, base_dir, "venues"), keep)


def venue_dedup_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of duplicate (name, address) groups, marked kept or removed."""
    return dedup_audit_rows(*load(spark, base_dir))


def venue_row_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venue rows before and after cleaning, rows removed and percent lost."""
    return row_loss(join_prices(*load(spark, base_dir)), stored_venues(spark, base_dir))


def venue_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venue counts and shares by category, by district, and by category in the centre."""
    return mix(stored_venues(spark, base_dir))


def venue_chain_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chain and independent shares overall and per category."""
    return chain_share(stored_venues(spark, base_dir))


def venue_seat_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: unknown, zero, under-five, ordinary and banquet-size seat counts and percents."""
    return seat_bands(stored_venues(spark, base_dir))


def venue_seat_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: seat median, mode, quartiles and observed whiskers."""
    return seat_stats(stored_venues(spark, base_dir))


def venue_size_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each venue as take-away, ordinary or large by seats against its category's upper quartile."""
    return size_classes(stored_venues(spark, base_dir))


def venue_seat_class_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: seat median and mode over all venues and over ordinary-size venues."""
    return seat_class_compare(stored_venues(spark, base_dir))


def venue_seat_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing seats filled with the rounded (category, district) median, else 0."""
    return seat_impute(stored_venues(spark, base_dir))


def venue_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: rating count, mean, deviation, quartiles, range and IQR."""
    v = stored_venues(spark, base_dir)
    return describe_by(v.where(F.col("rating").isNotNull()), "rating", ["category"])


def venue_rating_by_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating and venues per price class in price order, unknown price last."""
    return rating_by_price(stored_venues(spark, base_dir))


def venue_rating_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating and venues per district, best first, unknown district last."""
    return rating_by_district(stored_venues(spark, base_dir))


def venue_rating_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within each category, the share of venues in each rating band."""
    return rating_bands(stored_venues(spark, base_dir))


def venue_top_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 largest chains by outlets with rating, modal price class and mean bill."""
    return top_chains(stored_venues(spark, base_dir))


def venue_bills_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median bill by district and by distance from the centre, long form."""
    return bills_long(stored_venues(spark, base_dir))


def venue_bill_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of the mean bill by distance, and by category in the centre."""
    return bill_box_stats(stored_venues(spark, base_dir))


def venue_price_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills parsed from text and filled from the price class; missing classes filled from bills."""
    return price_repair(stored_venues(spark, base_dir))


def venue_rating_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of rating with each numeric venue feature."""
    return pearson_with(stored_venues(spark, base_dir), "rating", SEAT_FEATURES)


def venue_rating_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of rating on seats and on mean bill, with r."""
    return rating_fit(stored_venues(spark, base_dir))


def venue_rating_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of ratings."""
    return shape_moments(stored_venues(spark, base_dir), "rating")


def venue_seat_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venues whose seats lie outside their category's box-plot fences."""
    v = stored_venues(spark, base_dir).where(F.col("category").isNotNull())
    return outlier_rows(v.select("id", "category", F.col("seats").cast("int").alias("seats")),
                        "seats", ["category"]).select("id", "category", "seats")


def venue_phik_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """phi_k between venue features, seats the only interval column."""
    return phik_matrix(stored_venues(spark, base_dir), PHIK_COLUMNS, interval_cols=["seats"])


def venue_rating_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venue features ranked by phi_k with rating."""
    return target_association(stored_venues(spark, base_dir), "rating", PHIK_COLUMNS,
                              interval_cols=["seats"])


def price_distance_crosstab(v: DataFrame) -> DataFrame:
    """Share of each price class among the priced venues of each distance class; ``other`` is any further label."""
    from tabprep.operators.aggregates import crosstab

    priced = v.where(F.col("price").isNotNull()).withColumn(
        "price", F.when(F.col("price").isin(*PRICE_ORDER), F.col("price")).otherwise("other"))
    names = ["low", "medium", "above_medium", "high", "other"]
    return crosstab(priced, "distance", "price", [*PRICE_ORDER, "other"], names, normalize=True)


def venue_price_distance_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each price class among priced venues per distance class."""
    return price_distance_crosstab(stored_venues(spark, base_dir))


def venue_rating_histogram(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of all venue ratings in 40 bins, the bars under the rating density curve."""
    return histogram(stored_venues(spark, base_dir), "rating", bins)


def venue_rating_kde(spark: SparkSession, base_dir: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of all venue ratings (Scott bandwidth) on evenly spaced points."""
    v = stored_venues(spark, base_dir).withColumn("__all", F.lit(1))
    return kde(v, "rating", "__all", points).drop("__all")


def venue_seat_histograms(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Per category, an equal-width histogram of seats in 20 bins over the category's own range."""
    v = stored_venues(spark, base_dir).where(F.col("category").isNotNull())
    return histogram(v, "seats", bins, ["category"])


def typical_seats(v: DataFrame) -> DataFrame:
    """Rounded mean of seats per category over venues that aren't unusually large."""
    return (size_class(v, "seats", "category").where(F.col("category").isNotNull() & (F.col("size_class") < 2))
            .groupBy("category").agg(F.bround(F.avg("seats"), 0).cast("int").alias("typical_seats")))


def venue_typical_seats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical number of seats per venue category."""
    return typical_seats(stored_venues(spark, base_dir))


def venue_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric venue features, each over the venues that have both."""
    return correlation_matrix(stored_venues(spark, base_dir), ["rating", *SEAT_FEATURES])


def venue_open_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many venues are open at every hour of the week in each district, to find times with little competition."""
    return hourly_openings(stored_venues(spark, base_dir))
