"""Remove passages that repeat anywhere in a corpus, by a compacted De Bruijn graph.

Edges of the graph are the runs of ``span`` words that texts contain; a passage
that repeats is a path of edges with several sources.

1. Edges that follow each other and share an anchor (see ``anchors``) form a
   path without branches, which is named by its first and last edge.
2. Joins on the name find the paths that occur more than once: their edges all
   repeat, so the path stays compacted.
3. Only paths that occur once, because copies begin, end or differ inside them,
   are opened. Their edges are looked up among all edges at the same anchor.
4. Repeated paths and edges are brought back to the places they came from, where
   adjoining ones merge to spans of words.

Edges count as equal if their hash and their anchor's hash, 128 bits, are equal.
A null text has no words. Rows with equal text are copies, whatever their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.anchors import may_repeat, repeated_anchors, segments
from tabprep.llm.words import chunks, mix, run_hashes, signed, words_of
from tabprep.sources.sinks import materialize
from tabprep.sources.tables import read_table

SPAN = 35


def keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key that rows share only if id and text are equal."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text"))


def repeated_spans(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``key`` and ``start``, ``edges``: runs of ``edges`` windows of ``span`` words, all of which repeat.

    Spans of one text may adjoin or overlap.
    """
    texts = keyed(docs)
    table = docs.sparkSession.sparkContext.broadcast(repeated_anchors(texts, span))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            w = words_of(chunk.column("text"))
            found = segments(w, span)
            edge = run_hashes(w.hash, span)
            keep = may_repeat(table.value, found.anchor)
            first, last, text = found.first[keep], found.last[keep], found.text[keep]
            n = last - first + 1
            offsets = np.concatenate([[0], np.cumsum(n)])
            at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first, n)
            yield pa.RecordBatch.from_arrays([
                chunk.column("key").take(pa.array(text)), pa.array(first - w.first[text], pa.int64()),
                pa.array(signed(found.anchor[keep])), pa.array(signed(mix(edge[first]) + edge[last] + n.astype(np.uint64))),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed(edge[at])))],
                names=["key", "start", "anchor", "path", "edges"])

    placed = materialize(texts.select("key", "text").mapInArrow(
        paths, "key long, start long, anchor long, path long, edges array<long>"), "passage_paths")
    # The first place of a path stands for all of them.
    names = materialize(placed.groupBy("anchor", "path").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start")).alias("one")), "passage_names")
    open_anchors = names.groupBy("anchor").agg(F.min("n").alias("least"), F.count("*").alias("paths")).where(
        "least = 1 and paths > 1").select("anchor")
    repeated = placed.select("key", "start", "anchor", "path", F.size("edges").cast("long").alias("edges")).join(
        names.where("n > 1").select("anchor", "path"), ["anchor", "path"]).select("key", "start", "edges")

    chosen = names.join(open_anchors, "anchor").select("anchor", "path", "n", "one.key", "one.start")
    opened = placed.join(chosen, ["anchor", "path", "key", "start"]).select(
        "key", "start", "anchor", "n", F.posexplode("edges").alias("i", "edge"))
    opened = materialize(opened.select("key", (F.col("start") + F.col("i")).alias("start"), "anchor", "edge", "n"), "passage_edges")
    shared = opened.groupBy("anchor", "edge").agg(F.sum("n").alias("times")).where("times > 1").select("anchor", "edge")
    single = opened.where("n = 1").join(shared, ["anchor", "edge"]).select("key", "start", F.lit(1).cast("long").alias("edges"))
    return repeated.unionByName(single)


def remove_repeated_passages(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_words``, ``n_removed`` and ``removed`` per row.

    The remaining words are joined by single spaces. ``removed`` lists the spans that went, as word positions with
    exclusive ends.
    """
    spans = repeated_spans(docs, span).distinct().groupBy("key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("edges").alias("edges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts, sizes, gone, removed = [], [], [], []
            for text, starts, edges in zip(*(chunk.column(c) for c in ("text", "starts", "edges"))):
                words = text.as_buffer().to_pybytes().split()
                spans = []
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    begin = starts.values.to_numpy()
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + edges.values.to_numpy() + span - 1, -1)
                    covered = np.cumsum(change[:-1]) > 0
                    edge = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                    spans = edge.reshape(-1, 2).tolist()
                sizes.append(len(words))
                gone.append(sum(b - a for a, b in spans))
                removed.append([{"start": a, "end": b} for a, b in spans])
                for a, b in reversed(spans):
                    del words[a:b]
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([
                chunk.column("doc_id"), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "text", "n_words", "n_removed", "removed"])

    return keyed(docs).join(spans, "key", "left").select("doc_id", "text", "starts", "edges").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere, and a digest of the rest."""
    out = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")
