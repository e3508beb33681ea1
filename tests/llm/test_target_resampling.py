import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tabprep.llm.target_resampling import kth_key, resample


def plain(docs, target, percent, least, longest, buckets, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]
    found = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    out = {}
    for i, n, f in found:
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out[i] = [n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    able = sorted((-v[3], i) for i, v in out.items() if v[0] >= least)
    ranks = {i: r + 1 for r, (_, i) in enumerate(able[:len(able) * percent // 100])}
    return {(i, *v[1:], ranks.get(i)) for i, v in out.items()}


def test_matches_a_plain_computation(spark):
    rng = random.Random(5)
    words = [*"abcdefgh", "Straße", "naïve", "ÄÖ", "x1", "9", "long" * 40, "LONG" * 40 + "er", "日本"]
    docs = [(i, rng.choice([" ", "-", "\n", "_"]).join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(700)]
    docs += [(900, None), (901, ""), (902, "...!"), (-3, "a " * 5000)]
    target = ["a b c " * 9, "Straße x1", None, ""]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, weight int").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, buckets, percent in ((1, 10_000, 10), (3, 50, 35), (2, 100, 100)):
        got = [tuple(r) for r in resample(df, goal, percent, 20, longest, buckets, seed=7).collect()]
        assert len(got) == len(docs) and set(got) == plain(docs, target, percent, 20, longest, buckets, 7)


def test_any_rank_is_found_among_ties(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(5), i) for i in range(500)] + [(3, 7000)] * 200
    df = spark.createDataFrame(rows, "score long, doc_id long")
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    for k in (1, 2, 137, 300, 699, 700):
        assert kth_key(df, k, pivots=4) == want[k - 1]


def test_odd_rows(spark):
    text = " ".join(["word"] * 30)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "short")], "doc_id long, text string")
    got = resample(docs, docs, percent=50, longest=1)
    assert sorted(((r.doc_id, r.n_features, r.rank) for r in got.collect()), key=str) == sorted(
        [(1, 30, 1), (1, 30, 1), (None, 30, None), (2, 1, None)], key=str)
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0), percent=10).where("rank is not null").count() == 0
