"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.sources.sinks import materialize


def _local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges of one partition as links from each node to the smallest node it reaches there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    links = [(x, root(x)) for x in list(parent)]
    yield pa.RecordBatch.from_arrays([pa.array([x for x, r in links if x != r], pa.int64()),
                                      pa.array([r for x, r in links if x != r], pa.int64())], names=["a", "b"])


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
    return both.join(low, F.col("a") == F.col("of")).where("b > a").select(
        F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links point downwards already."""
    low = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
    moved = links.join(low, F.col("a") == F.col("of")).where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select(F.col("of").alias("a"), F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that isn't itself the smallest.

    ``edges`` has long columns a and b; loops and repeated edges do no harm.
    Partitions first reduce their own edges to a forest, then stars are merged
    across partitions until no link changes. Each state is a stored table.
    """
    def state(links: DataFrame) -> tuple[DataFrame, tuple]:
        stored = materialize(links, "components")
        return stored, tuple(stored.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, mark = state(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").mapInArrow(
        _local_forest, "a long, b long"))
    while True:
        merged, after = state(_small_star(_large_star(links)))
        if after == mark:
            return merged.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links, mark = merged, after
