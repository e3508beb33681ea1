import random
from collections import Counter

from tabprep.llm.repeated_passages import remove_repeated_passages


def expected(texts, span):
    docs = [(t or "").replace("\xa0", "_").split() for t in texts]
    seen = Counter(tuple(d[i:i + span]) for d in docs for i in range(len(d) - span + 1))
    out = []
    for d in docs:
        gone = {j for i in range(len(d) - span + 1) if seen[tuple(d[i:i + span])] > 1 for j in range(i, i + span)}
        out.append((len(d), len(gone), " ".join(w for j, w in enumerate(d) if j not in gone)))
    return out


def test_matches_counting_every_window(spark):
    rng = random.Random(6)
    passages = [[f"p{rng.randrange(500)}" for _ in range(n)] for n in (34, 35, 36, 50, 80, 300)] + [["la"] * 60, list("abc") * 20]
    texts = [None, "", "x", " ".join(passages[1]), " ".join(["one"] * 36)]
    for _ in range(150):
        doc = []
        for _ in range(rng.randrange(1, 5)):
            doc += [f"f{rng.randrange(10**6)}" for _ in range(rng.randrange(0, 40))]
            p = list(rng.choice(passages))
            if rng.random() < 0.4:
                p[rng.randrange(len(p))] = "changed"
            a = rng.randrange(0, 20)
            doc += p[a if rng.random() < 0.5 else 0:]
        texts.append(rng.choice([" ", "\n", " \t"]).join(doc))
    texts += texts[10:14]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, key int").repartition(5)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, want in enumerate(expected(texts, 35)):
        assert (got[i].n_words, got[i].n_removed, got[i].text) == want
        assert sum(s.end - s.start for s in got[i].removed) == want[1]


def test_odd_rows(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (1, "other"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(docs).collect()) == [0, 0, 40, 40, 40]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
