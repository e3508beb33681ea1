"""Draw documents that resemble a target collection, by importance weights of hashed word runs.

Every run of up to ``longest`` words is hashed into one of ``buckets``. A bucket's gain
says how much more often the target uses it than the corpus; a document's weight
is the sum of its gains. Gumbel noise, fixed for each id and ``seed``, is added to the
weight, so the highest scores are a random draw without replacement in which
target-like documents are more likely.

The gains are one array of fixed size. It goes to all tasks, which score whole
texts on their bytes. The cut between drawn and undrawn documents is found by
distributed quickselect: random keys split the documents that are still in
question, exact counts tell which part holds the last drawn one, and only the
drawn documents are sorted.

A null or blank text has no words and weight 0. A document without an id
counts towards the corpus and has a weight, but no score, and is never drawn. Rows that
repeat an id and a score are drawn together and share a rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.stored import materialize_texts
from tabprep.llm.words import Words, chunks, words_of
from tabprep.operators.ranking import rank_over_table
from tabprep.sources.tables import read_table

#: Words are made of digits, letters (A-Z as a-z) and everything beyond ASCII; other bytes separate them.
_AS_WORDS = np.full(256, 32, dtype=np.uint8)
_AS_WORDS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
_AS_WORDS[65:91] = np.arange(97, 123)
_CRC_STEPS = np.array([(~zlib.crc32(bytes([i]), 0xFFFFFFFF)) & 0xFFFFFFFF for i in range(256)], dtype=np.uint32)
#: Bytes of a word that are hashed for all words at once; the rest of longer words is hashed word by word.
_TOGETHER = 48
PIVOTS = 64


def text_words(texts: pa.Array) -> Words:
    """The words of an Arrow string array, with A-Z lowered in ``data``."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    clean = _AS_WORDS[np.frombuffer(data, dtype=np.uint8)] if data is not None else np.zeros(0, np.uint8)
    return words_of(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(clean)],
                                          offset=texts.offset))


def _crc_on(state: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Raw CRC-32 states after reading on through the given stretches of bytes."""
    length = end - start
    order = np.argsort(-length, kind="stable")
    at, state, length = start[order], state[order], length[order]
    reach = np.searchsorted(-length, -np.arange(1, _TOGETHER + 1), side="right")
    for i, n in enumerate(reach):
        if not n:
            break
        now = state[:n]
        state[:n] = _CRC_STEPS[(now ^ data[at[:n] + i]) & np.uint32(255)] ^ (now >> np.uint32(8))
    for i in range(int(np.searchsorted(-length, -_TOGETHER, side="left"))):
        rest = data[at[i] + _TOGETHER:at[i] + length[i]].tobytes()
        state[i] = zlib.crc32(rest, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    out = np.empty_like(state)
    out[order] = state
    return out


def features(w: Words, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every run of 1 to ``longest`` words, words joined by one space."""
    of = np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))
    start, state = np.arange(len(of)), np.full(len(of), 0xFFFFFFFF, dtype=np.uint32)
    texts, found = [], []
    for more in range(longest):
        if more:
            on = start + more < len(of)
            on[on] = of[start[on] + more] == of[start[on]]
            start, state = start[on], state[on]
            state = _CRC_STEPS[(state ^ np.uint32(32)) & np.uint32(255)] ^ (state >> np.uint32(8))
        state = _crc_on(state, w.data, w.start[start + more], w.end[start + more])
        texts.append(of[start])
        found.append((~state % np.uint32(buckets)).astype(np.int64))
    return np.concatenate(texts), np.concatenate(found)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of a whole table fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for chunk in chunks(batches):
            total += np.bincount(features(text_words(chunk.column("text")), longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, dtype=np.int64)
    for row in rows:
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, target over corpus, rounded down."""
    m, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + m) / ((s + 1) * (t_all + m))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            w = text_words(chunk.column("text"))
            text, bucket = features(w, longest, len(gains))
            weight = np.zeros(chunk.num_rows, dtype=np.int64)
            np.add.at(weight, text, gains[bucket])
            yield pa.RecordBatch.from_arrays([
                chunk.column("doc_id"), pa.array(np.diff(w.first).astype(np.int64)),
                pa.array(np.bincount(text, minlength=chunk.num_rows).astype(np.int64)), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def kth_key(scored: DataFrame, k: int, pivots: int = PIVOTS) -> tuple[int, int]:
    """Score and id of the ``k``-th row by falling score, then rising id; there must be ``k`` rows.

    Each round takes ``pivots`` random keys of the rows in question and counts all of these rows exactly, as
    equal to a pivot or between two of them, until a pivot is the key itself.
    """
    key = F.struct((-F.col("score")).alias("s"), F.col("doc_id").alias("d"))

    def value(pivot: tuple[int, int]):
        return F.struct(F.lit(pivot[0]).cast("long").alias("s"), F.lit(pivot[1]).cast("long").alias("d"))

    rest, turn = scored, 0
    while True:
        turn += 1
        drawn = rest.orderBy(F.xxhash64("doc_id", "score", F.lit(turn))).limit(pivots).select((-F.col("score")).alias("s"), "doc_id")
        at = sorted({tuple(r) for r in drawn.collect()})
        ladder = F.array(*[value(p) for p in at])
        place = rest.select(F.size(F.filter(ladder, lambda p: p < key)).alias("below"),
                            F.array_contains(ladder, key).alias("equal"))
        counts = {(r["below"], r["equal"]): r["count"] for r in place.groupBy("below", "equal").count().collect()}
        for i in range(len(at) + 1):
            if k <= counts.get((i, False), 0):
                break
            k -= counts.get((i, False), 0)
            if k <= counts.get((i, True), 0):
                return -at[i][0], at[i][1]
            k -= counts.get((i, True), 0)
        else:
            raise ValueError("fewer rows than the wanted rank")
        if i:
            rest = rest.where(key > value(at[i - 1]))
        if i < len(at):
            rest = rest.where(key < value(at[i]))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 0) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document, all long.

    Of the documents with at least ``least_words`` words ``percent`` in a hundred are drawn, rounded down; they
    are ranked from 1, all others have no rank. Other columns of both tables are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
             .cast("double") + 0.5) / float(1 << 32)
    scored = materialize_texts(weighted(docs, gains, longest).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))), "scored", rows=10_000)
    able = scored.where((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    k = able.count() * percent // 100
    out = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not k:
        return scored.select(*out, unranked)
    score, last = kth_key(able, k)
    drawn = (F.col("n_words") >= least_words) & F.col("score").isNotNull() & (
        (F.col("score") > score) | (F.col("score") == score) & (F.col("doc_id") <= last))
    return rank_over_table(scored.where(drawn), ["-score", "doc_id"]).select(*out, "rank").unionByName(
        scored.where(~F.coalesce(drawn, F.lit(False))).select(*out, unranked))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of all documents, drawn for their likeness to the benchmark texts by single words."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), longest=1, seed=2024)
