"""Ranks over a whole table equal those of a window that holds all rows."""

import random

import pytest
from pyspark.sql import functions as F

from tabprep.operators.ranking import rank_over_table


@pytest.mark.parametrize("order", [["v"], ["-v"], ["-v", "w"], ["w", "-v"]])
def test_ranks_with_heavy_ties_and_nulls(spark, order):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, 1, 1, 1, 1, rng.randrange(300)]), rng.choice([None, "a", "b", "ё"])) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, v int, w string").repartition(6)
    df.createOrReplaceTempView("ranked_rows")
    keys = ", ".join(f"{k.removeprefix('-')} {'DESC' if k[0] == '-' else 'ASC'} NULLS LAST" for k in order)
    want = {r.id: r["rank"] for r in spark.sql(f"SELECT id, RANK() OVER (ORDER BY {keys}) AS rank FROM ranked_rows").collect()}
    assert {r.id: r["rank"] for r in rank_over_table(df, order).collect()} == want


def test_no_task_gets_the_whole_table(spark):
    df = spark.range(1000).select("id", (F.col("id") % 7).alias("v"))
    plan = rank_over_table(df, ["v"])._jdf.queryExecution().executedPlan().toString()
    # The one exchange to a single task holds a row per partition.
    assert plan.count("SinglePartition") <= 1
    assert rank_over_table(df.limit(0), ["v"]).count() == 0
