"""Mix sources to target weights by hash thresholds.

Every document has a fixed pseudo-random number. A source whose target is 1.3
times its size takes each document once, and once more where the number lies
below a threshold that meets the remaining 0.3. The threshold is found from
histograms: words are summed by source and leading digits of the number, and
only the one bucket in which the target is crossed is split further. Documents
are never sorted, and raising a target only ever adds documents.

Sources are ordered by code point, a null source last, and weigh 1, 2, 3,
repeating. The targets share all words by weight; none exceeds ``most`` times
its source's size, and what is cut there goes to the others by weight. Null or
blank texts have size 0 and are taken at no cost. Repeated rows count as rows and
are taken equally often. The number comes from the id, or from the text without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.columns import count_words
from tabprep.sources.sinks import materialize
from tabprep.sources.tables import read_table

#: A document's number has this many digits of so many bits; one digit is settled in each round.
DIGITS = 3
DIGIT_BITS = 12
MOST = 3


def source_targets(sizes: DataFrame, most: int = MOST) -> DataFrame:
    """``source``, ``source_size`` and ``target``: one row per source.

    Sources that reach their limit first are those with the smallest size for
    their weight. In that order, a source is at its limit if its share of what
    the earlier ones leave would exceed it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weighted = totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    limit = F.lit(float(most)) * F.col("source_size")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    levels = (weighted.withColumn("level", level).withColumn("full", level * F.col("weight") >= limit)
              .withColumn("open_level", F.min(F.when(~F.col("full"), F.struct(
                  F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"), F.col("level"))))
                  .over(every)["level"]))
    return levels.select("source", "source_size", F.least(
        limit, F.coalesce(F.col("open_level") * F.col("weight"), limit)).alias("target"))


def thresholds(numbered: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source`` and ``below``: documents with smaller numbers sum to about the source's budget.

    ``numbered`` has source, size and number; ``budgets`` has source and rest.
    The sum misses the budget by at most half of what the documents at the
    threshold itself hold. Each round after the first reads the documents of one
    bucket per source.
    """
    found = budgets.select("source", "rest", F.lit(0).cast("long").alias("prefix"))
    for i in range(1, DIGITS + 1):
        bucket = F.shiftright("number", DIGIT_BITS * (DIGITS - i))
        at = found.withColumnRenamed("source", "of")
        words = (numbered.join(at, F.col("source").eqNullSafe(F.col("of")))
                 .where(F.shiftright(bucket, DIGIT_BITS) == F.col("prefix"))
                 .groupBy("source", "rest", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        # The budget is crossed in the last bucket that starts below it.
        last = (words.withColumn("before", before).where((F.col("before") < F.col("rest")) | (F.col("before") == 0))
                .groupBy("source").agg(F.max(F.struct("bucket", "before", "words", "rest")).alias("b")))
        found = materialize(last.select("source", (F.col("b.rest") - F.col("b.before")).alias("rest"),
                                        F.col("b.bucket").alias("prefix"), F.col("b.words").alias("words")),
                            "mix_threshold")
    with_it = (F.col("words") < 2 * F.col("rest")).cast("long")
    return found.select("source", (F.col("prefix") + with_it).alias("below"))


def _number(key: str, text: str) -> Column:
    """The document's pseudo-random number."""
    name = F.coalesce(F.col(key).cast("string"), F.col(text))
    return F.shiftrightunsigned(F.xxhash64(name), 64 - DIGIT_BITS * DIGITS)


def _copies(most: int) -> Column:
    """How often the mix takes a document with this ``number``, under its source's plan."""
    return F.least(F.lit(most), F.col("whole") + (F.col("number") < F.col("below")).cast("long")).cast("long")


def _plan(numbered: DataFrame, most: int) -> DataFrame:
    """One row per source ``of``: size, target, and the ``whole`` copies of each document with one more ``below`` a number."""
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = materialize(source_targets(numbered, most).withColumn("whole", F.floor(share).cast("long")), "mix_targets")
    below = thresholds(numbered, targets.select(
        "source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest")))
    return targets.join(below.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop(
        "of").withColumnRenamed("source", "of")


def _numbered(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    return materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"),
                                   _number(key, text).alias("number")), "mix_sizes")


def mix_sources(docs: DataFrame, most: int = MOST, key: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """Each document's ``size``, its source's size and target, and ``copies``: how often the mix takes it."""
    numbered = _numbered(docs, key, text, source)
    return numbered.join(_plan(numbered, most), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), "source", "size", "source_size", "target", _copies(most).alias("copies"))


def mixed_documents(docs: DataFrame, most: int = MOST) -> DataFrame:
    """The rows of the mix with the columns of ``docs``: each document as often as the mix takes it.

    Documents meet only their source's plan, so their texts aren't shuffled.
    """
    plan = _plan(_numbered(docs, "doc_id", "text", "source"), most)
    rows = docs.select(F.struct("*").alias("row"), _number("doc_id", "text").alias("number"), F.col("source").alias("source"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", F.explode(F.array_repeat(F.lit(0), _copies(most).cast("int")))).select("row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, beside the source's size and target."""
    mix = mix_sources(read_table(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                      "source", "copies")
