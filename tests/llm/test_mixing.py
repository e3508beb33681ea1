import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabprep.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string"


def expected_targets(sizes, most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(5)
    rows = []
    for source, n in (("a", 900), ("b", 500), ("c", 30), ("d", 10), ("é", 200), (None, 40), ("empty", 3)):
        rows += [(len(rows) + i, None if source == "empty" else "w " * rng.randint(1, 60), source, "x") for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).groupBy("source").agg(
        F.max("target").alias("target"), F.sum("size").alias("n"), F.max("source_size").alias("size"),
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"),
        F.max("size").alias("largest")).collect()
    sizes = {r.source: r.n for r in got}
    want = expected_targets(sizes)
    assert len(got) == 7
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.size == sizes[r.source]
        assert abs(r.taken - r.target) <= 60 and r.most <= 3
    first = mixed_documents(docs).orderBy("doc_id").collect()
    assert first == mixed_documents(docs.repartition(5)).orderBy("doc_id").collect()
    assert sum(len((r.text or "").split()) for r in first) == sum(r.taken for r in got)


def test_empty_and_blank_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, None, None, None), (2, " ", "a", None)], SCHEMA)
    assert [(r.size, r.target) for r in mix_sources(blank).collect()] == [(0, 0.0), (0, 0.0)]
    one = spark.createDataFrame([(1, "a b", "s", None), (1, "a b", "s", None)], SCHEMA)
    assert [(r.size, r.target, r.copies) for r in mix_sources(one).collect()] == [(2, 4.0, 1)] * 2


def test_rows_without_an_id_and_clashing_columns(spark):
    rows = [(None if i % 3 else i, f"text {i}", "ab"[i % 2], i) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, number long")
    taken = Counter(r.number for r in mixed_documents(docs).collect())
    by_source = [sum(2 * n for i, n in taken.items() if i % 2 == k) for k in (0, 1)]
    assert abs(by_source[0] - 400) <= 2 and abs(by_source[1] - 800) <= 2
    assert any(i % 3 for i in taken)
