import random

from tabprep.llm import jaccard_join
from tabprep.llm.jaccard_join import similar_texts
from tests.llm.test_near_duplicates import groups, shingles


def exact_groups(rows, k):
    sets = {i: shingles(t, k) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return sets, groups(links, sets)


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(11)
    texts = [None, "", " \n", "One", "one", "two words", "Two words", "b " * 50, "five words are one shingle"]
    license_text = [f"clause{i}" for i in range(30)]
    for size in (7, 12, 40, 150, 400):
        for _ in range(6):
            base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(99)) for _ in range(size)]
            for _ in range(9):
                copy = list(base)
                for _ in range(rng.randrange(0, size // 25 + 2)):
                    copy[rng.randrange(size)] = f"new{rng.randrange(9999)}"
                texts.append((rng.choice([" ", "\n"])).join(copy + license_text * rng.randrange(2)))
    # Texts that share most of a template, but not enough of it to link.
    template = [f"t{i}" for i in range(200)]
    for i in range(40):
        texts.append(" ".join(template[:90] + [f"own{i}_{j}" for j in range(rng.randrange(8, 40))] + template[90:]))
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, component_id string, n_shingles int")
    for k in (2, 5):
        sets, want = exact_groups(rows, k)
        got = similar_texts(docs, words=k).collect()
        assert {r.doc_id: r.component_id for r in got} == want
        assert all(r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_odd_rows(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "alone here"), (2, None), (3, text)],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in similar_texts(docs).collect()), key=str)
    assert got == sorted([(1, 36, 1), (1, 36, 1), (None, 36, 1), (None, 1, None), (2, 0, 2), (3, 36, 1)], key=str)
    assert similar_texts(docs.limit(0)).count() == 0


def test_near_copies_that_link_with_few_are_not_all_compared(spark, monkeypatch):
    """Texts made up for the test: copies of one text with three new words each, some of them in the same places."""
    rng, compared = random.Random(5), []
    base = [f"w{i}" for i in range(150)]

    def edited(places, name):
        return " ".join(f"{name}_{i}" if i in places else w for i, w in enumerate(base))

    texts = [edited(rng.sample(range(5, 145), 3), i) for i in range(150)]
    for i in range(60):
        place = rng.randrange(10, 130)
        texts.append(edited([place, place + rng.randrange(1, 9), rng.randrange(5, 145)], rng.choice([f"x{i}", "same"])))
    rows = list(enumerate(texts))
    verify = jaccard_join.verified
    monkeypatch.setattr(jaccard_join, "verified", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = exact_groups(rows, 5)[1]
    assert {r.doc_id: r.component_id for r in got} == want and 20 < len(set(want.values())) < len(rows) - 20
    assert sum(compared) < 10 * len(rows)


def test_near_copies_that_share_many_shingles_are_compared_once(spark, monkeypatch):
    """Texts made up for the test: copies of one text with three new words each."""
    rng, seen = random.Random(6), []
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(200):
        places = rng.sample(range(5, 145), 3)
        rows.append((i, " ".join(f"{i}_{j}" if j in places else w for j, w in enumerate(base))))
    alike = jaccard_join.alike
    monkeypatch.setattr(jaccard_join, "alike", lambda members, *rest: seen.extend(members.collect()) or alike(members, *rest))
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == exact_groups(rows, 5)[1]
    assert 100 < len(seen) == len({r.node for r in seen})
