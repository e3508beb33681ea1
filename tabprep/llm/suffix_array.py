"""Find passages that repeat, with a sparse suffix array over all texts.

A suffix is kept where its first ``PREFIX`` words are the anchor (see
``anchors``) of a window of ``least`` words, so equal passages of that length
keep the same suffix. The kept suffixes are sorted by their words: the hash of
the prefix, then the words after it. Neighbours in that order share the longest
continuations; the match is extended to the right and to the left word by word,
and stands if it has ``least`` words.

The best partner is a neighbour unless a match lies partly before and partly
after the prefix. Where three or more different surroundings share a prefix, each
window of ``least`` words around it is therefore looked up as well.

The sort is a range partitioning in which equal suffixes may fall in different
partitions, so that a passage found in most texts is spread over tasks. The
border rows of the partitions, two each, are compared afterwards.

Words are compared by 32-bit hashes outside the prefix. Texts that are null or
shorter than ``least`` words have no passages. Rows that repeat a text repeat
its passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.anchors import may_repeat, repeated_anchors, segments
from tabprep.llm.repeated_passages import keyed
from tabprep.llm.words import chunks, signed, words_of
from tabprep.sources.sinks import materialize
from tabprep.sources.tables import read_table

LEAST = 50
PREFIX = 35
_SUFFIX = "doc_id long, key long, at long, prefix long, after binary, before binary"
_MATCH = "doc_id long, key long, start long, end long, other long, part int, suffix struct<" + ", ".join(
    c.replace(" ", ":") for c in _SUFFIX.split(", ")) + ">"


def _context(words: np.ndarray, index: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.Array:
    """Big-endian word hashes at ``index``, one binary value per row; zero outside the text."""
    inside = (index >= low[:, None]) & (index < high[:, None])
    values = np.where(inside, words[np.clip(index, 0, max(len(words) - 1, 0))] | 1, 0).astype(">u4")
    width = 4 * index.shape[1]
    offsets = pa.array(np.arange(len(index) + 1, dtype=np.int32) * width)
    return pa.BinaryArray.from_buffers(pa.binary(), len(index), [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())])


def suffixes(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """The kept suffixes whose prefix may occur more than once."""
    texts = keyed(docs)
    table = docs.sparkSession.sparkContext.broadcast(repeated_anchors(texts, least, PREFIX))
    reach = np.arange(least - PREFIX + 1)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            w = words_of(chunk.column("text"))
            found = segments(w, least, PREFIX)
            # A later segment of a text may return to an anchor, but each suffix is kept once.
            at, one = np.unique(found.at, return_index=True)
            chosen = may_repeat(table.value, found.anchor[one])
            at, text, prefix = at[chosen], found.text[one][chosen], found.anchor[one][chosen]
            low, high, words = w.first[text], w.first[text + 1], (w.hash >> np.uint64(32)).astype(np.uint32)
            row = pa.array(text)
            yield pa.RecordBatch.from_arrays([
                chunk.column("doc_id").take(row), chunk.column("key").take(row), pa.array(at - low, pa.int64()),
                pa.array(signed(prefix)), _context(words, at[:, None] + PREFIX + reach, low, high),
                _context(words, at[:, None] - 1 - reach, low, high)],
                names=["doc_id", "key", "at", "prefix", "after", "before"])

    return texts.mapInArrow(keep, _SUFFIX)


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of leading words that two contexts share."""
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def _matches(rows: pa.RecordBatch, least: int) -> dict[str, np.ndarray]:
    """Spans of neighbouring suffixes that match in ``least`` words, for both of them."""
    def words(name: str) -> np.ndarray:
        return np.array([np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in rows.column(name)]).reshape(rows.num_rows, -1)

    prefix, at = rows.column("prefix").to_numpy(), rows.column("at").to_numpy()
    i = np.flatnonzero(prefix[:-1] == prefix[1:])
    after, before = words("after"), words("before")
    right, left = _shared(after[i], after[i + 1]), _shared(before[i], before[i + 1])
    long = left + right + PREFIX >= least
    i, right, left = i[long], right[long], left[long]
    this, other = np.concatenate([i, i + 1]), np.concatenate([i + 1, i])
    left, right = np.tile(left, 2), np.tile(right, 2)
    return {"this": this, "other": other, "start": at[this] - left, "end": at[this] + PREFIX + right}


def _crowded(rows: pa.RecordBatch) -> np.ndarray:
    """One suffix for each of the surroundings of a prefix that has three or more, or that other batches may have too."""
    prefix = rows.column("prefix").to_numpy()
    new_prefix = np.append(True, prefix[1:] != prefix[:-1])
    new = new_prefix.copy()
    for name in ("after", "before"):
        words = rows.column(name)
        new[1:] |= pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    group = np.cumsum(new_prefix) - 1
    crowded = np.bincount(group[new]) > 2
    crowded[[0, -1]] = True
    return np.flatnonzero(new & crowded[group])


def _as_batch(rows: pa.RecordBatch, found: dict, part: int, border: list[int]) -> pa.RecordBatch:
    """Matches, then the suffixes at a partition's border, then those of crowded prefixes, which have no ``part``."""
    this, crowd = pa.array(found["this"]), _crowded(rows)
    n = len(border) + len(crowd)
    nothing = pa.nulls(n, pa.int64())

    def column(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([values, nothing])

    whole = pa.StructArray.from_arrays(rows.columns, names=rows.schema.names)
    return pa.RecordBatch.from_arrays([
        column(rows.column("doc_id").take(this)), column(rows.column("key").take(this)),
        column(pa.array(found["start"], pa.int64())), column(pa.array(found["end"], pa.int64())),
        column(rows.column("doc_id").take(pa.array(found["other"]))),
        pa.concat_arrays([pa.array([part] * (len(this) + len(border)), pa.int32()), pa.nulls(len(crowd), pa.int32())]),
        pa.concat_arrays([pa.nulls(len(this), whole.type), whole.take(pa.array(np.append(border, crowd).astype(np.int64)))])],
        names=["doc_id", "key", "start", "end", "other", "part", "suffix"])


def _around_prefix(suffixes: DataFrame, least: int) -> DataFrame:
    """Matches of suffixes in any window of ``least`` words that holds the prefix: ``doc_id, key, start, end, other``."""
    ahead, behind = F.col("ahead"), F.lit(least - PREFIX) - F.col("ahead")

    def inside(side: str, n: Column) -> Column:
        return (n == 0) | (F.substring(side, 4 * n - 3, F.lit(4)) != F.lit(bytes(4)))

    place = F.struct("doc_id", "key", "at")
    windows = suffixes.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(least - PREFIX)))).where(
        inside("before", ahead) & inside("after", behind)).select(
        "prefix", F.xxhash64("ahead", F.substring("before", F.lit(1), 4 * ahead), F.substring("after", F.lit(1), 4 * behind)).alias(
            "window"), "ahead", place.alias("place"))
    shared = windows.groupBy("prefix", "window").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low <> high")
    return windows.join(shared, ["prefix", "window"]).groupBy("place").agg(
        F.max("ahead").alias("most"), F.min("ahead").alias("fewest"),
        F.min(F.when(F.col("place") == F.col("low"), F.col("high.doc_id")).otherwise(F.col("low.doc_id"))).alias("other")).select(
        "place.doc_id", "place.key", (F.col("place.at") - F.col("most")).alias("start"),
        (F.col("place.at") - F.col("fewest") + least).alias("end"), "other")


def repeated_passages(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id``, ``start_word``, ``end_word`` (exclusive) and ``other_doc_id`` of each passage that repeats.

    Overlapping matches of a text are one passage; ``other_doc_id`` is the smallest id that a match in it was found with.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            first = last is None
            rows = batch if first else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            last, seen = batch.slice(batch.num_rows - 1), seen + batch.num_rows
            yield _as_batch(rows, _matches(rows, least), part, [0] if first else [])
        if seen > 1:
            yield _as_batch(last, _matches(last, least), part, [0])

    ordered = suffixes(docs, least).repartitionByRange("prefix", "after", "before", "key", "at").sortWithinPartitions(
        "prefix", "after", "before", "key", "at")
    found = materialize(ordered.mapInArrow(compare, _MATCH), "suffix_matches")
    borders = found.where("suffix is not null and part is not null").select("part", "suffix.*").orderBy(
        "part", "prefix", "after", "before", "key", "at").drop("part").toArrow().combine_chunks()
    across = []
    for rows in borders.to_batches():
        m = _matches(rows, least)
        ids, keys = rows.column("doc_id").to_pylist(), rows.column("key").to_pylist()
        across += [(ids[a], keys[a], int(s), int(e), ids[b]) for a, b, s, e in zip(m["this"], m["other"], m["start"], m["end"])]
    columns = "doc_id long, key long, start long, end long, other long"
    spans = found.where("suffix is null").select("doc_id", "key", "start", "end", "other").unionByName(
        docs.sparkSession.createDataFrame(across, columns)).unionByName(
        _around_prefix(found.where("suffix is not null and part is null").select("suffix.*"), least))
    spans = spans.groupBy("doc_id", "key", "start", "end").agg(F.min("other").alias("other"))

    text = Window.partitionBy("doc_id", "key").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (spans.withColumn("passage", apart.cast("long")).withColumn("passage", F.sum("passage").over(text))
            .groupBy("doc_id", "key", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"),
                                                     F.min("other").alias("other_doc_id")).drop("key", "passage"))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of 50 or more words that the documents repeat."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
