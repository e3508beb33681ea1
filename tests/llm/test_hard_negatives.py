import math
import random

import numpy as np
from pyspark.sql import functions as F

from tabprep.llm import hard_negatives as module
from tabprep.llm.hard_negatives import exact_type, hard_negatives, multiply


def test_products_equal_plain_ones():
    rng = np.random.default_rng(0)
    for m, k, n in ((1, 1, 1), (33, 64, 70), (65, 67, 129), (3, 200, 5), (128, 96, 64)):
        a, b = rng.integers(-10**6, 10**6, (m, k)), rng.integers(-10**6, 10**6, (k, n))
        assert (multiply(a, b) == a @ b).all()


def test_float_products_do_not_round():
    rng = np.random.default_rng(1)
    kinds = set()
    for largest, width in ((3, 64), (250, 64), (250, 700), (10**6, 300), (10**9, 40)):
        a, b = rng.integers(-largest, largest, (70, width)), rng.integers(-largest, largest, (90, width))
        kinds.add(kind := exact_type(a, b, len(a)))
        assert (multiply(a.astype(kind), b.T.astype(kind)).astype(np.int64) == a @ b.T).all()
    assert kinds == {np.float32, np.float64, np.int64}


def plain(rows, every, positives=5, negatives=3):
    rows = {i: (label, [math.floor(256 * float(x)) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in rows.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in rows.items() if i != a)
        for score, p, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [(i, -s) for s, i, other in scores if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            out |= {(a, p, rank + 1, i, -score, s) for rank, (i, s) in enumerate(fit[:negatives])}
    return out


def test_matches_comparing_every_pair(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(4), [round(rng.gauss(0.1, 0.3), 1) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, 1, [0.5] * 6) for i in range(30)] + [(2000 + i, 2, [0.4] * 6) for i in range(30)]
    rows += [(7001, None, [1.0] * 6), (None, 1, [1.0] * 6), (7003, 1, None), (7004, 1, [None] * 6), (7005, 1, [float("nan")] * 6),
             (7006, 1, [float("-inf")] * 6), (7010, 2, []), (7020, 2, [3.0]), (7030, 3, [0.2] * 9)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "x") for r in [*rows, rows[0]]], "vec_id long, label int, embedding array<double>, rank string")
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 10)


def test_blocks_are_compared_without_a_broadcast(spark, monkeypatch, capsys):
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [rng.gauss(0.2, 0.3) for _ in range(5)]) for i in range(300)]
    for name, size in (("TILE", 16), ("ANCHORS", 20), ("VECTORS", 90), ("_ROWS", 7), ("_KEPT", 1)):
        monkeypatch.setattr(module, name, size)
    plans, store = [], module.materialize_texts

    def stored(df, *args):
        df.explain()
        plans.append(capsys.readouterr().out)
        return store(df, *args)

    monkeypatch.setattr(module, "materialize_texts", stored)
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert {tuple(r) for r in hard_negatives(df, F.col("vec_id") % 5 == 0).collect()} == plain(rows, 5)
    assert len(plans) == 2 and all("SortMergeJoin" in p and "Broadcast" not in p for p in plans)


def test_nothing_to_compare(spark):
    df = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    assert hard_negatives(df, F.col("vec_id") == 1).count() == 0
    assert hard_negatives(df, F.col("vec_id") == 2).count() == 0
    assert hard_negatives(df.limit(0), F.col("vec_id") == 1).count() == 0
