import random
import re
from collections import Counter

from tabprep.llm.decontamination import BLOCK_ITEMS, benchmark_matches, keep_uncontaminated


def shingles(words):
    k = min(5, len(words))
    return Counter(tuple(words[i:i + k]) for i in range(len(words) - k + 1))


def overlap(window, item):
    k = min(5, len(item))
    a, b = Counter(tuple(window[i:i + k]) for i in range(len(window) - k + 1)), shingles(item)
    common = sum((a & b).values())
    return 100 * common / (sum(a.values()) + sum(b.values()) - common) if common else 0


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_finds_what_comparing_every_window_finds(spark):
    rng = random.Random(9)
    filler = [f"w{i}" for i in range(300)]
    items = [[rng.choice(filler[:60]) for _ in range(n)] for n in (1, 3, 5, 6, 16, 20, 20, 33, 59)] + [["la"] * 12]
    docs = [None, "", "w1", " ".join(items[5]), " ".join(items[8][2:])]
    for _ in range(80):
        item = list(rng.choice(items))
        for _ in range(rng.randrange(0, 3)):
            item[rng.randrange(len(item))] = rng.choice(filler)
        doc = [rng.choice(filler[60:]) for _ in range(rng.randrange(0, 60))]
        at = rng.randrange(len(doc) + 1)
        docs.append("\n".join(doc[:at]) + " " + " ".join(item).upper() + "\t" + " ".join(doc[at:]))
    want = set()
    for d, text in enumerate(docs):
        w = words(text)
        for i, item in enumerate(items):
            n = len(item)
            if any(overlap(w[max(0, s):s + n], item) >= 80 for s in range(-n, len(w))):
                want.add((d, i))
    table = spark.createDataFrame([(d, t, "x") for d, t in enumerate(docs)], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, " ")], "item_id long, text string")
    got = benchmark_matches(table, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    for r in got:
        found = words(docs[r.doc_id])[r.start_word:r.start_word + r.n_words]
        assert abs(overlap(found, items[r.item_id]) - r.overlap) < 1e-9
    kept = keep_uncontaminated(table, bench)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(docs))) - {d for d, _ in want}


def test_blocks_of_items_and_empty_tables(spark):
    bench = spark.createDataFrame([(i, " ".join(f"q{i}x{j}" for j in range(9))) for i in range(BLOCK_ITEMS + 200)],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(i, "so " + " ".join(f"q{i}x{j}" for j in range(9))) for i in range(0, 700, 50)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()} == {(i, i) for i in range(0, 700, 50)}
    assert benchmark_matches(docs.limit(0), bench).count() == 0
    assert benchmark_matches(docs, bench.limit(0)).count() == 0
    assert keep_uncontaminated(docs, bench.limit(0)).count() == 14
