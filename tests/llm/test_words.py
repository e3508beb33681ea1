import re

import numpy as np
import pyarrow as pa

from tabprep.llm.words import WORD, chunks, run_hashes, words_of

TEXTS = ["one two  two", None, "", " \t\n", "two", "é x ONE\x0bone", "one", "x" * 2_500_000 + " y", "end two"]


def test_words_match_the_pattern_and_hash_by_content():
    w = words_of(pa.array(TEXTS))
    by_word = {}
    for i, text in enumerate(TEXTS):
        found = [bytes(w.data[s:e]).decode() for s, e in
                 zip(w.start[w.first[i]:w.first[i + 1]], w.end[w.first[i]:w.first[i + 1]])]
        assert found == re.findall(WORD, text or "")
        for word, h in zip(found, w.hash[w.first[i]:w.first[i + 1]]):
            assert by_word.setdefault(word, h) == h
    assert len(set(by_word.values())) == len(by_word)


def test_lower_joins_only_ascii_case():
    w = words_of(pa.array(["ONE one É é"]), lower=True)
    assert w.hash[0] == w.hash[1] and w.hash[2] != w.hash[3]


def test_slices_and_chunks_see_the_same_words():
    batch = pa.record_batch({"text": TEXTS})
    whole = words_of(batch.column("text")).hash
    parts = [words_of(c.column("text")).hash for c in chunks(iter([batch.slice(0, 4), batch.slice(4)]), limit=10)]
    assert np.array_equal(np.concatenate(parts), whole)


def test_run_hashes_are_equal_exactly_for_equal_runs():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 3, 400).astype(np.uint64)
    for k in (1, 2, 3, 5, 7, 8, 18, 35):
        runs = run_hashes(values, k)
        assert len(runs) == 400 - k + 1
        seen = {}
        for i, h in enumerate(runs):
            assert seen.setdefault(tuple(values[i:i + k]), h) == h
        assert len(set(seen.values())) == len(seen)
    assert len(run_hashes(values[:2], 3)) == 0
