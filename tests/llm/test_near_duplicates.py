import random
import re

from tabprep.llm.components import components
from tabprep.llm.near_duplicates import keep_one_of_each, near_duplicates


def groups(edges, nodes):
    up = {n: n for n in nodes}

    def root(x):
        while up[x] != x:
            x = up[x]
        return x
    for a, b in edges:
        a, b = root(a), root(b)
        up[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 300)] + [(400, 401), (401, 402), (402, 400), (5, 5)]
    edges += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)]
    rng.shuffle(edges)
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    want = groups(edges, {x for e in edges for x in e})
    assert {n: got.get(n, n) for n in want} == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, k):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set())


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "One", "one", "two words", "Two words", "b " * 50]
    for size in (12, 40, 150, 400):
        for _ in range(6):
            base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(99)) for _ in range(size)]
            for _ in range(9):
                copy = list(base)
                for _ in range(rng.randrange(0, size // 12 + 1)):
                    copy[rng.randrange(size)] = f"new{rng.randrange(9999)}"
                texts.append((rng.choice([" ", "\n"])).join(copy))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    for k in (2, 5):
        sets = {i: shingles(t, k) for i, t, _ in rows}
        links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
                 and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        want = groups(links, sets)
        got = near_duplicates(docs, words=k).collect()
        assert {r.doc_id: r.component_id for r in got} == want
        assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (want[r.doc_id] == r.doc_id) for r in got)


def test_odd_rows(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text), (1, text), (None, text), (None, "alone here"), (None, "alone here"), (2, None), (2, None), (3, text), (3, "other words")]
    docs = spark.createDataFrame([(*r, "n") for r in rows], "doc_id long, text string, name string")
    kept = [(r.doc_id, r.text) for r in keep_one_of_each(docs).collect()]
    assert [t for _, t in kept].count(text) == 1 and len(kept) == 4
    assert {(None, "alone here"), (2, None), (3, "other words")} < set(kept)
    assert keep_one_of_each(docs.limit(0)).count() == 0
