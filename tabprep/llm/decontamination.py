"""Find passages of benchmark items in texts.

A text is read in windows as long as an item, clipped at the text's ends. Each
window has a SimHash fingerprint of its five-word shingles, weighted by how often
they occur. Fingerprints are cut into four blocks of 16 bits; within ``RADIUS``
differing bits, at least one block differs in four bits at most, so an index of
each block's neighbours finds every item in the radius. Those are confirmed by
the exact weighted overlap of shingles, which has to reach ``percent``.

Only windows in which that share of the shingles occurs in some item are
fingerprinted: no other window can reach the overlap. Benchmarks are searched in
blocks of about ``BLOCK_ITEMS`` items, each sent to all tasks.

Case of A-Z doesn't count. Items of fewer than five words are one shingle. Null
or blank items and texts match nothing; repeated rows are searched alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.words import Words, chunks, run_hashes, words_of
from tabprep.sources.tables import read_table

SHINGLE = 5
RADIUS = 19
BLOCK_ITEMS = 500
_NEAR = np.array([sum(1 << b for b in bits) for n in range(RADIUS // 4 + 1) for bits in combinations(range(16), n)],
                 dtype=np.uint16)
_MAYBE_BITS = 20


def fingerprints(runs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """SimHash of the shingles ``runs[start:end]`` of each window."""
    votes = np.zeros((len(runs) + 1, 64), dtype=np.int32)
    np.cumsum(np.unpackbits(np.ascontiguousarray(runs).view(np.uint8)).reshape(-1, 64) * 2 - np.int32(1), axis=0,
              out=votes[1:], dtype=np.int32)
    return np.packbits(votes[end] > votes[start], axis=1).view(np.uint64).ravel()


class ItemIndex:
    """A block of benchmark items, searched by window length, shingle and fingerprint."""

    def __init__(self, ids: list, texts: list, percent: int):
        self.percent, self.ids, self.size, self.shingles = percent, [], [], []
        w = words_of(pa.array(texts, pa.string()), lower=True)
        for i, a, b in zip(ids, w.first[:-1], w.first[1:]):
            if b > a:
                self.ids.append(i)
                self.size.append(int(b - a))
                self.shingles.append(run_hashes(w.hash[a:b], min(SHINGLE, int(b - a))))
        self.counts = [Counter(s.tolist()) for s in self.shingles]
        self.known, self.maybe = {}, {}
        for k in {min(SHINGLE, n) for n in self.size}:
            known = np.unique(np.concatenate([s for s, n in zip(self.shingles, self.size) if min(SHINGLE, n) == k]))
            self.known[k] = known
            self.maybe[k] = np.zeros(1 << _MAYBE_BITS, dtype=bool)
            self.maybe[k][known & np.uint64((1 << _MAYBE_BITS) - 1)] = True
        self.prints = np.array([fingerprints(s, np.array([0]), np.array([len(s)]))[0] for s in self.shingles], np.uint64)
        self.blocks = []
        for block in self.prints.view(np.uint16).reshape(-1, 4).T if self.ids else []:
            near = (block[:, None] ^ _NEAR[None, :]).ravel()
            order = np.argsort(near, kind="stable")
            self.blocks.append((np.searchsorted(near[order], np.arange((1 << 16) + 1)), (order // len(_NEAR)).astype(np.int32)))

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``prints``, item) within the radius."""
        found = []
        for value, (first, items) in zip(prints.view(np.uint16).reshape(-1, 4).T, self.blocks):
            n = first[value.astype(np.int64) + 1] - first[value]
            at = np.repeat(np.arange(len(prints)), n)
            within = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
            found.append(at * len(self.ids) + items[np.repeat(first[value], n) + within])
        at, item = np.divmod(np.unique(np.concatenate(found)), len(self.ids))
        close = np.bitwise_count(prints[at] ^ self.prints[item]) <= RADIUS
        return at[close], item[close]

    def search(self, w: Words) -> dict[tuple[int, int], tuple]:
        """Best match of each (text, item): overlap in percent, first word and number of words."""
        best: dict[tuple[int, int], tuple] = {}
        for k, known in self.known.items():
            runs = run_hashes(w.hash, k)
            hit = np.flatnonzero(self.maybe[k][runs & np.uint64((1 << _MAYBE_BITS) - 1)])
            hit = hit[np.isin(runs[hit], known)]
            text = np.searchsorted(w.first, hit, side="right") - 1
            inside = hit + k <= w.first[text + 1]
            hit, text = hit[inside], text[inside]
            for size in {n for n in self.size if min(SHINGLE, n) == k}:
                self._search_size(w, runs, hit, text, k, size, best)
        return best

    def _search_size(self, w, runs, hit, text, k, size, best):
        width = size - k + 1
        need = -(-self.percent * width // 100)
        if len(hit) < need:
            return
        last = hit[need - 1:]
        first = hit[:len(last)]
        i = np.flatnonzero((last - first < width) & (text[need - 1:] == text[:len(last)]))
        for t in np.unique(text[i]):
            low, high = w.first[t], w.first[t + 1]
            j = i[text[i] == t]
            begin = np.unique(np.concatenate([np.arange(b - width + 1, a + 1) for a, b in zip(first[j], last[j])]))
            base = max(low, begin[0])
            a, b = np.maximum(begin, low), np.minimum(begin + width, high - k + 1)
            prints = fingerprints(runs[base:b[-1]], a - base, b - base)
            for at, item in zip(*self.near(prints)):
                if self.size[item] != size:
                    continue
                common = sum((Counter(runs[a[at]:b[at]].tolist()) & self.counts[item]).values())
                overlap = 100 * common / (b[at] - a[at] + width - common)
                if overlap >= self.percent and overlap > best.get((t, item), (0,))[0]:
                    best[t, item] = (overlap, int(a[at] - low), int(b[at] - a[at] + k - 1))


def _indexes(benchmark: DataFrame, percent: int) -> Iterator[ItemIndex]:
    """The benchmark's items in blocks of a bounded expected size, one after another."""
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("text is not null")
    blocks = -(-items.count() // BLOCK_ITEMS)
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).collect()
        index = ItemIndex([r["id"] for r in rows], [r["text"] for r in rows], percent)
        if index.ids:
            yield index


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """One row per text and benchmark item found in it, at the best matching window.

    ``start_word`` counts from 0; ``overlap`` is the shared weight of shingles in percent.
    """
    schema = "doc_id long, item_id long, start_word long, n_words long, overlap double"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, percent):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for chunk in chunks(batches):
                ids = chunk.column("doc_id").to_pylist()
                found = index.search(words_of(chunk.column("text"), lower=True))
                rows = [(ids[t], index.ids[i], start, n, overlap) for (t, i), (overlap, start, n) in found.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in rows], kind) for c, kind in enumerate([pa.int64()] * 4 + [pa.float64()])],
                    names=["doc_id", "item_id", "start_word", "n_words", "overlap"])

        out = out.unionByName(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, schema))
    return out


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """The rows without a benchmark passage, with their columns unchanged; no shuffle."""
    for index in _indexes(benchmark, percent):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                found = {t for t, _ in shared.value.search(words_of(chunk.column("text"), lower=True))}
                yield chunk.filter(pa.array([i not in found for i in range(chunk.num_rows)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return benchmark_matches(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
