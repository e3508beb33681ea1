"""Groups of near-duplicate texts, by MinHash bands and odd sketches.

A text is the set of its distinct shingles, runs of ``words`` lower-cased words
(a shorter text is one shingle). Two texts are linked where their sets overlap
by ``percent`` of the union; a group is all that links reach.

1. Texts with equal sets become one class, so exact copies cost nothing further.
2. Each class has ``BANDS * ROWS`` MinHash values. Classes that agree on a whole
   band are candidates; at 80% overlap a pair misses all bands once in 100,000.
3. The ``SAMPLE`` smallest shingle hashes, a MinHash sample, are folded into an odd
   sketch: a bitmap in which each of them flips one bit. The number of bits in
   which two sketches differ tells high similarities apart precisely, so few
   unlike candidates go on.
4. The remaining pairs are confirmed on the full shingle sets of their texts.

Large bands are not paired up. First every class meets the class of each band
that most others share bands with, which joins nearly all copies of a text; only
classes that are then still in different groups, yet share a band and have close
sketches, meet each other.

A null or blank text has an empty set and is linked with nothing. Rows that
repeat an id count as one document with several texts. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.components import components
from tabprep.llm.stored import materialize_texts
from tabprep.llm.words import chunks, mix, run_hashes, signed, words_of
from tabprep.sources.sinks import materialize
from tabprep.sources.tables import read_table

BANDS, ROWS = 30, 5
SAMPLE = 1024
SKETCH_BITS = 2048
_SALTS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_SALTS = mix(np.arange(1000, 1000 + BANDS, dtype=np.uint64))
_SKETCH = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                     ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    w = words_of(texts, lower=True)
    runs = run_hashes(w.hash, words)
    for a, b in zip(w.first[:-1], w.first[1:]):
        if b - a >= words:
            yield np.unique(runs[a:b - words + 1])
        else:
            yield run_hashes(w.hash[a:b], int(b - a)) if b > a else runs[:0]


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = np.full(BANDS * ROWS, ~np.uint64(0))
    for i in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[i:i + 2048, None] * _SALTS).min(axis=0), out=low)
    return low


def _odd_sketch(shingles: np.ndarray) -> np.ndarray:
    bits = mix(shingles[:SAMPLE]) % np.uint64(SKETCH_BITS)
    return np.packbits((np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(bool)).view(np.int64)


def plausible(x: str, y: str, percent: int) -> Column:
    """Whether set sizes ``n`` and odd sketches of two classes allow the overlap; wrong once in ten million links.

    With this overlap the sets share at least a certain number of shingles, so their samples differ in at most
    ``flips`` of them, up to chance; that gives the mean and variance of the bits that differ.
    """
    n_x, n_y = F.col(f"{x}.n").cast("double"), F.col(f"{y}.n").cast("double")
    most = F.greatest(n_x, n_y)
    share = F.least(F.lit(1.0), SAMPLE / most)
    common = (n_x + n_y) * (percent / (100 + percent)) * share
    flips = F.greatest(F.lit(0.0), F.least(n_x, F.lit(SAMPLE)) + F.least(n_y, F.lit(SAMPLE)) - 2 * common)
    kept = F.exp(-2 * flips / SKETCH_BITS)
    by_chance = SKETCH_BITS / 4 * (1 - kept * kept) - flips * kept * kept
    by_sample = F.when(share < 1, 4 * common * (1 - common / SAMPLE) + 16).otherwise(F.lit(0.0))
    limit = SKETCH_BITS / 2 * (1 - kept) + 5.2 * F.sqrt(F.greatest(F.lit(0.0), by_chance) + by_sample) + 2
    return (100 * F.least(n_x, n_y) >= percent * most) & (differing_bits(x, y) <= limit)


def differing_bits(x: str, y: str) -> Column:
    return F.aggregate(F.zip_with(f"{x}.sketch", f"{y}.sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0),
                       lambda total, n: total + n)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per row: size and hashes of its shingle set, band keys and odd sketch (none for an empty set)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = list(shingle_sets(chunk.column("text"), words))
            n = len(sets)
            low = np.stack([_minima(s) for s in sets])
            bands = mix(low.reshape(n, BANDS, ROWS) * _SALTS[:ROWS]).sum(axis=2, dtype=np.uint64)
            ids = [(signed(np.array([mix(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(~s))], dtype=np.uint64)))
                   if len(s) else (0, 0) for s in sets]
            yield pa.RecordBatch.from_arrays([
                chunk.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([i[0] for i in ids], pa.int64()), pa.array([i[1] for i in ids], pa.int64()),
                pa.array([signed(mix(b + _BAND_SALTS)) if len(s) else None for b, s in zip(bands, sets)], pa.list_(pa.int64())),
                pa.array([_odd_sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64()))], schema=_SKETCH)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap enough."""
    pairs = materialize(pairs.select("a", "b"), "candidate_pairs")
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate_ids")
    texts = materialize(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id"), "candidate_texts")

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for half in chunks(batches, "text_a"):
            for chunk in chunks(iter([half]), "text_b"):
                keep = []
                for x, y in zip(shingle_sets(chunk.column("text_a"), words), shingle_sets(chunk.column("text_b"), words)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
                yield chunk.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return materialize_texts(both.select("a", "b", "text_a", "text_b").mapInArrow(overlap, "a long, b long"), "links")


def _links(classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed pairs (a, b) of classes that connect every group."""
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(banded.join(shared, "band"), "band_members")
    central = members.groupBy("node").agg(F.sum("size").alias("met"))
    members = materialize(members.join(central, "node").select("band", "node", "met"), "band_members")
    hubs = members.groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))

    pairs = members.join(hubs, "band").where("node <> hub").select("hub", "node").distinct()
    x, y = classes.select("node", "n", "sketch").alias("x"), classes.select("node", "n", "sketch").alias("y")
    near = (pairs.alias("p").join(x, F.col("p.hub") == F.col("x.node")).join(y, F.col("p.node") == F.col("y.node"))
            .where(plausible("x", "y", percent)).select("hub", "p.node", differing_bits("x", "y").alias("differ")))
    best = near.groupBy("node").agg(F.min(F.struct("differ", "hub"))["hub"].alias("a")).withColumnRenamed("node", "b")
    links = confirmed(best, docs, words, percent)

    group = components(links).withColumnRenamed("node", "of")
    placed = members.join(group, F.col("node") == F.col("of"), "left").select(
        "band", "node", F.coalesce("component", "node").alias("component"))
    # Where the members of a band lie in several groups, those outside its first group look for partners.
    open_bands = placed.groupBy("band").agg(F.min("component").alias("main"), F.max("component").alias("last")).where(
        "main < last").drop("last")
    placed = materialize(placed.join(open_bands, "band").join(classes.select("node", "n", "sketch", "bands"), "node"),
                         "open_bands")
    first_shared = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")
    met = placed.where("component <> main").alias("x").join(placed.alias("y"), (
        F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component")) & plausible("x", "y", percent)
        & first_shared)
    more = met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    return links.unionByName(confirmed(more, docs, words, percent))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    ``component_id`` is the smallest id of the group; the document that has it is kept.
    """
    rows = materialize_texts(sketches(docs, words), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    classes = materialize(rows.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")).where(
        F.col("node").isNotNull()).withColumnRenamed("n_shingles", "n"), "classes")
    links = _links(classes, docs, words, percent)
    final = components(links)

    group = classes.select("set_a", "set_b", F.col("n").alias("n_shingles"), "node").join(final, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component_id"))
    return (rows.select("doc_id", *same).join(group, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with its columns unchanged.

    Ids may be missing or repeated: a row is told apart by a hash of its id and text, of which the group's smallest
    stays. Of rows that repeat both, one stays. Rows without words stay, once for each id.
    """
    name = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(name.alias("doc_id"), "text"), words, percent)
    found = materialize(found.groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")).where(
        "not kept or n > 1").withColumnRenamed("doc_id", "name"), "not_kept_once")
    rows = docs.select(F.struct("*").alias("row"), name.alias("name"))
    repeated = rows.join(found.where("kept"), "name", "left_semi").groupBy("name").agg(F.first("row").alias("row"))
    return rows.join(found, "name", "left_anti").select("row.*").unionByName(repeated.select("row.*"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of two words."""
    return near_duplicates(read_table(spark, base_dir, "documents"), words=2)
