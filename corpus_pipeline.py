"""From raw documents to a training mix, in stages that each store their result.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` below ``folder``:

1. drop texts that fail the quality rules,
2. keep one document of each group of near duplicates,
3. drop documents that contain a benchmark passage,
4. replace secrets by a mark,
5. take documents, some of them repeatedly, so that sources meet their target weights.

All stages return the columns of ``documents``. ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.decontamination import keep_uncontaminated
from tabprep.llm.mixing import mixed_documents
from tabprep.llm.near_duplicates import keep_one_of_each
from tabprep.llm.quality import keep_good_text
from tabprep.llm.secrets import redact_secrets
from tabprep.sources.sinks import materialize
from tabprep.sources.tables import read_table


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_text(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_uncontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if (
        "n_chars" in docs.columns) else clean


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


STAGES = [
    ("quality rules", good_text),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
