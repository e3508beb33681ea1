"""Text columns: token splitting and word-set comparison of neighbouring documents.

Both jobs are projections over ``documents`` with built-in regex and array
functions, with no Python. Pairing each document with the next larger id is a
``lead`` within range partitions of the ids, so no single task sees all
documents; the word sets are computed once and stored for both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabprep.functions.text import split_tokens, word_set, word_set_ops
from tabprep.session import checkpoint_root
from tabprep.sources.sinks import materialize
from tabprep.sources.tables import read_table


def document_token_split(docs: DataFrame) -> DataFrame:
    digits, words = split_tokens(F.col("text"))
    return docs.select("doc_id", digits.alias("digits"), words.alias("words"))


def next_id_pairs(docs: DataFrame) -> DataFrame:
    """(doc_id_a, doc_id_b): each id with the next larger id.

    The ids alone are range-partitioned and written as a checkpoint (the
    partition number is read twice below, so both reads must see the same
    rows). Within a partition ``lead`` pairs neighbours; the last id of a
    partition is paired with the first id of the next partition through a
    one-row-per-partition summary.
    """
    checkpoint_root(docs.sparkSession)
    ids = (docs.select("doc_id").where(F.col("doc_id").isNotNull())
           .repartitionByRange("doc_id").withColumn("__p", F.spark_partition_id()).checkpoint())
    w = Window.partitionBy("__p").orderBy("doc_id")
    local = ids.withColumn("__next", F.lead("doc_id").over(w))
    firsts = ids.groupBy("__p").agg(F.min("doc_id").alias("__first"))
    nxt = firsts.select("__p", F.lead("__first").over(Window.orderBy("__p")).alias("__next_first"))
    pairs = local.join(F.broadcast(nxt), "__p", "left")
    return pairs.select(F.col("doc_id").alias("doc_id_a"),
                        F.coalesce(F.col("__next"), F.col("__next_first")).alias("doc_id_b")).where(
        F.col("doc_id_b").isNotNull())


def neighbour_word_sets(docs: DataFrame) -> DataFrame:
    """Each document's word set beside the word set of the next larger id.

    Word sets are computed once and stored as a table, which both sides of
    the pairing read.
    """
    sets = materialize(docs.where(F.col("doc_id").isNotNull())
                       .select("doc_id", word_set(F.col("text")).alias("__w")), "document_word_sets")
    pairs = next_id_pairs(docs)
    a = sets.select(F.col("doc_id").alias("doc_id_a"), F.col("__w").alias("__a"))
    b = sets.select(F.col("doc_id").alias("doc_id_b"), F.col("__w").alias("__b"))
    joined = pairs.join(a, "doc_id_a").join(b, "doc_id_b")
    common, all_words, only_a = word_set_ops(F.col("__a"), F.col("__b"))
    return joined.select("doc_id_a", "doc_id_b", common.alias("common"), all_words.alias("all_words"),
                         only_a.alias("only_a"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's all-digit tokens and other tokens, in text order."""
    return document_token_split(read_table(spark, base_dir, "documents"))


def document_word_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common, all and only-first words of each document and the next one by id."""
    return neighbour_word_sets(read_table(spark, base_dir, "documents"))
