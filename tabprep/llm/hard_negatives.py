"""Hard negatives for contrastive training: near vectors of another label, found exactly.

Vectors are rounded down to whole numbers at a given scale, so every inner product is
an exact integer. For each anchor its best positives (same label) are found
first; a vector of another label is a hard negative of an anchor and one of
its positives if its score lies in a window below that positive's.

Anchors meet all vectors in blocks: anchors and vectors are packed into tiles, each pair
of tiles is one row of a join, and the product of two tiles is computed by
Strassen's recursion, in the shortest floating-point numbers that hold all its sums exactly. Of each
product only the entries that are among an anchor's best few so far count, and only those
leave the task; such short lists merge in Spark. The join is never a broadcast: its
sides repeat each tile once for every block, so they are far larger than the stored tiles.

Rows with a null id, label, vector or component, or one that isn't finite, take no
part. Rows that repeat an id count as one: the smallest label, then the smallest vector.
Shorter vectors are padded with zeros. Scores are exact while they fit into 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabprep.llm.stored import materialize_texts
from tabprep.sources.sinks import materialize

LEAF = 32
#: Vectors in a tile, anchors that share one copy of all vectors, and vectors that one task compares with them.
TILE, ANCHORS, VECTORS = 2048, 32768, 32768
#: Anchors whose scores are looked through at once, pairs of tiles handed to a task at once, and tiles whose lists it keeps.
_ROWS, _PAIRS, _KEPT = 256, 4, 32
_TILE_NUMBERS = 1 << 18
_NONE, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_TILES = "part int, tile int, ids array<long>, labels array<long>, low array<long>, high array<long>, item int, data binary"


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product by seven products of halves; odd sides are padded with zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return np.einsum("ij,jk->ik", a, b) if a.dtype.kind == "i" else a @ b
    if m % 2 or k % 2 or n % 2:
        return multiply(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.empty((2 * m, 2 * n), a.dtype)
    c11, c12, c21, c22 = out[:m, :n], out[:m, n:], out[m:, :n], out[m:, n:]
    c11[:] = c22[:] = multiply(a11 + a22, b11 + b22)
    c21[:] = p = multiply(a21 + a22, b11)
    c22 -= p
    c12[:] = p = multiply(a11, b12 - b22)
    c22 += p
    p = multiply(a22, b21 - b11)
    c11 += p
    c21 += p
    p = multiply(a11 + a12, b22)
    c11 -= p
    c12 += p
    c22 += multiply(a21 - a11, b11 + b12)
    c11 += multiply(a12 - a22, b21 + b22)
    return out


def exact_type(a: np.ndarray, b: np.ndarray, rows: int) -> type:
    """The shortest type in which ``multiply`` takes ``rows`` of ``a`` times the rows of ``b`` without rounding."""
    longest = [np.sqrt((x.astype(float) ** 2).sum(axis=1).max()) for x in (a, b)]
    halvings = max(0, math.ceil(math.log2(min(rows, a.shape[1], len(b)) / LEAF)))
    # Each halving adds two rows and two columns before it multiplies them, and then up to four such products.
    largest = 3 * 4.0 ** halvings * (longest[0] + 1) * (longest[1] + 1)
    return np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64


def whole_vectors(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the rounded vector ``q`` of the rows that take part, one per id."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    rows = df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("q"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "q")).alias("row")).select("vec_id", "row.*")


def tiles(rows: DataFrame) -> DataFrame:
    """Vectors packed into tiles: ids in rising order, and one zero-padded integer matrix."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            width = max([1, *np.diff(batch.column("q").offsets.to_numpy())])
            step = max(1, min(TILE, (TILE << 10) // int(width)))
            for i in range(0, batch.num_rows, step):
                piece = pa.table(batch.slice(i, step)).sort_by("vec_id").combine_chunks()
                q = piece.column("q").chunk(0)
                sizes, numbers = q.value_lengths().to_numpy(), q.flatten().to_numpy()
                most = np.abs(numbers.astype(float)).max(initial=0)
                data = np.zeros((len(q), max(1, sizes.max())), next(t for t in (np.int16, np.int32, np.int64)
                                                                    if most < np.iinfo(t).max or t is np.int64))
                data[np.arange(data.shape[1]) < sizes[:, None]] = numbers
                limits = [[x for row in piece.column(c).to_pylist() for x in row] for c in ("low", "high")]
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "tile": number, "ids": piece.column("vec_id").to_pylist(),
                    "labels": piece.column("label").to_pylist(), "low": limits[0], "high": limits[1],
                    "item": data.itemsize, "data": data.tobytes()}], schema=pa.schema([
                        ("part", pa.int32()), ("tile", pa.int32()), *[(c, pa.list_(pa.int64())) for c in (
                            "ids", "labels", "low", "high")], ("item", pa.int32()), ("data", pa.binary())]))
                number += 1

    return rows.select("vec_id", "label", "q", "low", "high").mapInArrow(pack, _TILES)


class _Best:
    """The ``keep`` best entries of each of a tile's anchors, for each of its windows of scores."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, keep: int):
        self.ids, self.labels, self.low, self.high = ids, labels, low, high
        self.scores = np.full((*low.shape, keep), _NONE)
        self.found = np.full((*low.shape, keep), _MOST)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, same: bool) -> None:
        """Take in the scores of the anchors from ``first`` on with vectors whose label is the same, or another."""
        rows = slice(first, first + len(scores))
        least = np.maximum(self.low[rows], self.scores[rows, :, -1]).min(axis=1).astype(scores.dtype)
        fits = scores >= least[:, None]
        fits &= scores <= self.high[rows].max(axis=1).astype(scores.dtype)[:, None]
        row, column = np.divmod(np.flatnonzero(fits), len(ids))
        counted = (self.labels[row + first] == labels[column]) == same
        row, column = row[counted], column[counted]
        score, found, row = scores[row, column].astype(np.int64), ids[column], row + first
        for slot in range(self.low.shape[1]):
            last, last_id = self.scores[row, slot, -1], self.found[row, slot, -1]
            better = (score > last) | ((score == last) & (found < last_id))
            better &= (score >= self.low[row, slot]) & (score <= self.high[row, slot]) & (found != self.ids[row])
            if better.any():
                self._merge(slot, row[better], score[better], found[better])

    def _merge(self, slot: int, row: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        """Higher scores come first, then smaller ids."""
        changed, keep = np.unique(row), self.scores.shape[-1]
        row = np.concatenate([np.repeat(changed, keep), row])
        score = np.concatenate([self.scores[changed, slot].ravel(), score])
        found = np.concatenate([self.found[changed, slot].ravel(), found])
        order = np.lexsort((found, ~score, row))
        first = np.searchsorted(row[order], changed)
        best = order[first[:, None] + np.arange(keep)]
        self.scores[changed, slot], self.found[changed, slot] = score[best], found[best]

    def rows(self) -> pa.RecordBatch:
        at, slot, place = np.nonzero(self.scores > _NONE)
        return pa.RecordBatch.from_arrays([
            pa.array(self.ids[at]), pa.array(slot.astype(np.int32)), pa.array(self.scores[at, slot, place]),
            pa.array(self.found[at, slot, place])], names=["anchor_id", "slot", "score", "id"])


def _compared(anchors: DataFrame, vectors: DataFrame, blocks: tuple[int, int], keep: int, same: bool) -> DataFrame:
    """``anchor_id``, ``slot``, ``score`` and ``id``: per anchor and window the ``keep`` best entries of each task.

    Only vectors of the ``same`` label count, or only those of another.
    """
    rows, columns = blocks
    number = F.col("part") + F.col("tile")
    a = anchors.select(F.pmod(number, F.lit(rows)).alias("row"), F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"),
                       (F.col("part").cast("long") * _TILE_NUMBERS + F.col("tile")).alias("a_tile"), "low", "high",
                       *[F.col(c).alias(f"a_{c}") for c in ("ids", "labels", "item", "data")])
    v = vectors.select(F.pmod(number, F.lit(columns)).alias("column"), F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row"),
                       "ids", "labels", "item", "data")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, _Best] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                tile = batch.column("a_tile")[i].as_py()
                ids, labels, a_ids, a_labels, low, high = (batch.column(c)[i].values.to_numpy() for c in (
                    "ids", "labels", "a_ids", "a_labels", "low", "high"))
                b, a = (np.frombuffer(batch.column(f"{c}data")[i].as_py(), f"i{batch.column(f'{c}item')[i]}").reshape(len(n), -1)
                        for c, n in (("", ids), ("a_", a_ids)))
                width = min(a.shape[1], b.shape[1])
                a, b = a[:, :width], b[:, :width]
                kind = exact_type(a, b, _ROWS)
                a, b = a.astype(kind), np.ascontiguousarray(b.T, dtype=kind)
                if tile not in best:
                    if len(best) >= _KEPT:
                        yield from (x.rows() for x in best.values())
                        best.clear()
                    best[tile] = _Best(a_ids, a_labels, low.reshape(len(a), -1), high.reshape(len(a), -1), keep)
                for j in range(0, len(a), _ROWS):
                    best[tile].add(j, multiply(a[j:j + _ROWS], b), ids, labels, same)
        yield from (x.rows() for x in best.values())

    # As many tasks as blocks: the work is in the products, which the size of the rows doesn't tell.
    pairs = v.repartition(rows * columns, "row", "column").join(a.hint("merge"), ["row", "column"]).drop("row", "column")
    return materialize_texts(pairs.mapInArrow(compare, "anchor_id long, slot int, score long, id long"), "best_scores", _PAIRS)


def _percent(x: Column, percent: int) -> Column:
    """So many percent of a whole number, rounded down."""
    return ((x * percent - F.pmod(x * percent, F.lit(100))) / 100).cast("long")


def _top(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return df.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def hard_negatives(df: DataFrame, anchor: Column, vector: str = "embedding", scale: int = 256, positives: int = 5,
                   negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in the window below.

    ``df`` has ``vec_id``, ``label`` and ``vector``; ``anchor`` says which ids are anchors. A negative's score is
    ``low`` to ``high`` percent of the positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; pairs without a negative have no rows.
    """
    any_score = {"low": F.array(F.lit(_NONE)), "high": F.array(F.lit(_MOST))}
    rows = materialize(whole_vectors(df, vector, scale).withColumns(any_score), "whole_vectors")
    anchors = rows.where(anchor)
    n, of = anchors.count(), rows.count()
    blocks = -(-n // ANCHORS) or 1, -(-of // VECTORS) or 1
    vectors = materialize(tiles(rows), "vector_tiles")

    def packed(some: DataFrame, name: str) -> DataFrame:
        return materialize(tiles(some.repartition(blocks[0])), name)

    found = _compared(packed(anchors, "anchor_tiles"), vectors, blocks, positives, same=True)
    best = materialize(_top(found, ["anchor_id"], positives).select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")

    # The window of each positive in whole numbers; a slot without a positive has an empty one.
    def limits(name: str, bound: Column, missing: int) -> Column:
        given = F.map_from_entries(F.collect_list(F.struct("slot", bound)))
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)),
                           lambda i: F.coalesce(F.try_element_at(given, i), F.lit(missing).cast("long"))).alias(name)

    score = F.col("positive_score")
    windows = best.groupBy("anchor_id").agg(
        limits("low", -_percent(-score, low), 0), limits("high", _percent(score, high), -1))
    asked = anchors.drop("low", "high").join(windows, F.col("vec_id") == F.col("anchor_id"))
    found = _compared(packed(asked, "anchor_windows"), vectors, blocks, negatives, same=False)
    return _top(found, ["anchor_id", "slot"], negatives).join(best, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
