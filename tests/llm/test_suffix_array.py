import random
from collections import Counter

from tabprep.llm.suffix_array import repeated_passages


def covered(docs, span):
    seen = Counter(tuple(d[i:i + span]) for d in docs for i in range(len(d) - span + 1))
    return {(n, j) for n, d in enumerate(docs) for i in range(len(d) - span + 1)
            if seen[tuple(d[i:i + span])] > 1 for j in range(i, i + span)}


def test_finds_all_repeated_passages(spark):
    rng = random.Random(7)
    passages = [[f"p{i}w{j}" for j in range(n)] for i, n in enumerate((49, 50, 51, 64, 90, 400, 55, 70))]
    docs = [[], ["x"]]
    for i in range(120):
        doc = []
        for _ in range(rng.randrange(1, 4)):
            doc += [f"f{rng.randrange(10**7)}" for _ in range(rng.randrange(1, 60))] + (passages[rng.randrange(8)] if i else [])
        docs.append(doc)
    docs += [passages[5][100:180], docs[9]]
    table = spark.createDataFrame([(i, " ".join(d) or None, 1) for i, d in enumerate(docs)], "doc_id long, text string, at int")
    rows = repeated_passages(table.repartition(6)).collect()
    got = {(r.doc_id, j) for r in rows for j in range(r.start_word, r.end_word)}
    assert got == covered(docs, 50)
    assert all(r.end_word - r.start_word >= 50 and r.other_doc_id is not None for r in rows)


def test_finds_matches_split_around_a_shared_core(spark):
    """Texts share 44 words; some of them also share a few words before and a few after, in all proportions."""
    rng = random.Random(3)
    docs = []
    for i in range(400):
        ahead, behind = ([f"{side}{x}" for x in range(7)] for side in (f"a{rng.randrange(12)}x", f"b{rng.randrange(12)}x"))
        own = [f"o{i}x{j}" for j in range(20)]
        docs.append(own[:10] + ahead[rng.randrange(8):] + [f"c{j}" for j in range(44)] + behind[:rng.randrange(8)] + own[10:])
    table = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    rows = repeated_passages(table.repartition(5)).collect()
    assert {(r.doc_id, j) for r in rows for j in range(r.start_word, r.end_word)} == covered(docs, 50)


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
