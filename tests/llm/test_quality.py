import random
import re
from collections import Counter

from tabprep.llm.quality import keep_good_text, quality_ledger, rule_ablation


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a a a a", "a b c a b c", "é# ß\n\nx\nx\n x", "a b c\x0bd"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "dé ", "$", "\t"]) for _ in range(n)) for n in (5, 20, 80, 400, 3000)]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    got = quality_ledger(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: expected(t) for i, t, _ in rows}


def test_policy_and_ablation(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, clean), (2, "short"), (3, clean + " ########"), (4, None), (None, clean)],
                                 "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in keep_good_text(docs).collect()) == ["1", "None"]
    cost = {r.rule: (r.failed, r.failed_alone) for r in rule_ablation(quality_ledger(docs)).collect()}
    assert cost["few_words"] == (2, 2) and cost["symbols"] == (1, 1) and cost["repeated_runs"] == (0, 0)
    assert quality_ledger(docs.limit(0)).count() == 0
