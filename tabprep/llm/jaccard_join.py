"""Exact similarity join of texts on word shingles, by prefixes under several token orders.

A text is the set of its distinct shingles (runs of ``words`` lower-cased words; a shorter
text is one shingle). Two texts link where their sets overlap by ``percent`` of
the union. Put the shingles of all texts in any one order: the first few of each
set, its prefix, then have a shingle in common for every pair that links. The
join uses this under ``ORDERS`` different orders at once.

1. Texts with equal sets become one class. A first order begins with a sample of the
   shingles, one in ``SAMPLED`` by hash, those of a single class foremost. Such a
   shingle links nothing, so most texts, being mostly their own, have no shared
   shingle in their prefix and drop out, although only the sample is shuffled.
2. The whole sets of the remaining classes are ordered by how many of these classes have a shingle.
   ``ORDERS`` orders break ties between equally rare shingles differently. Pairs must meet in the
   prefixes under the first of them. Then, under every order, what they share in the
   prefixes and could at most share behind them must suffice for a link.
3. Pairs that pass are verified on the full sets.

Groups are not paired up. First each class meets the one that shares most of its prefix among
the best connected; classes that are then still in different groups, yet pass the
filters, meet each other. Where many share a shingle, as near copies of one text do, they
meet by their differences from one of them instead, of which most have few in common. No
filter loses a link.

A null or blank text has an empty set and links with nothing. Rows that repeat an id are separate
documents, each with its own text; rows without an id can link others, and take the smallest id of
their group if it has one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.components import components
from tabprep.llm.near_duplicates import shingle_sets
from tabprep.llm.stored import materialize_texts
from tabprep.llm.words import chunks, mix, signed
from tabprep.sources.sinks import materialize
from tabprep.sources.tables import read_table

ORDERS = 3
SAMPLED = 3
#: So many classes with a common shingle are compared pair by pair; more of them by their differences.
PAIRED = 32
#: The first order compares shorter hashes, which take less room. Equal ones of unlike shingles only let more texts pass.
_KEPT_BITS = ~np.uint64((1 << 16) - 1)


def prefix_size(n: int | Column, percent: int) -> int | Column:
    """How many first shingles of a set of ``n`` must hold one of every set that links with it."""
    least = (n * percent + 99) / 100 if isinstance(n, Column) else (n * percent + 99) // 100
    return n - (F.floor(least) if isinstance(n, Column) else least) + 1


def _lists(values: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()),
                                    pa.array(signed(np.concatenate(values))))


def _node(s: np.ndarray) -> int:
    """A hash of a whole set, which names its class."""
    return int(signed(mix(mix(s).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s))))[0])


def sampled_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row its set's size and class, and the shingles that can be in its prefix under the first order.

    These are the sampled ones, ``own`` in number if they fill the prefix. In a small set they may not; the
    smallest other hashes then complete it, and ``own`` is null.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = list(shingle_sets(chunk.column("text"), words))
            own, tokens = [], []
            for s in sets:
                sampled = s % np.uint64(SAMPLED) == 0
                first, short = s[sampled], prefix_size(len(s), percent) - int(sampled.sum())
                own.append(None if short > 0 else len(first))
                tokens.append((np.concatenate([first, s[~sampled][:short]]) if short > 0 else first) & _KEPT_BITS)
            yield pa.RecordBatch.from_arrays([
                chunk.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_node, sets), pa.int64()),
                pa.array(own, pa.int64()), _lists(tokens)], names=["doc_id", "n", "node", "own", "tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, n long, node long, own long, tokens array<long>")


def whole_sets(docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """``node``, ``n`` and all shingles of each of the ``classes``, read from the document that stands for it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = list(shingle_sets(chunk.column("text"), words))
            yield pa.RecordBatch.from_arrays([pa.array(map(_node, sets), pa.int64()), _lists(sets)], names=["node", "tokens"])

    # Stored by themselves: where they are few, Spark then sends them to the texts instead of moving all texts.
    ids = materialize(classes.select(F.col("doc_id").alias("id")).distinct(), "linkable_ids")
    sets = docs.join(ids, F.col("doc_id").cast("long").eqNullSafe(F.col("id")), "left_semi").select("text").mapInArrow(
        cut, "node long, tokens array<long>")
    # Ids that repeat, or are null, bring other texts along.
    return sets.join(classes.select("node"), "node", "left_semi").groupBy("node").agg(
        F.first("tokens").alias("tokens")).select("node", F.size("tokens").cast("long").alias("n"), "tokens")


def shared_tokens(sets: DataFrame) -> DataFrame:
    """``node``, ``token`` and ``classes``, the number of classes that have it, of all shingles of more than one."""
    tokens = sets.select("node", F.explode("tokens").alias("token")).repartition("token")
    return tokens.join(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1"), "token")


def linkable(classes: DataFrame, percent: int) -> DataFrame:
    """The classes with a shared shingle in their prefix under the first order."""
    shared = shared_tokens(classes).groupBy("node").agg(F.count(F.lit(1)).alias("shared"))
    return classes.drop("tokens").join(shared, "node").where(
        F.col("own").isNull() | (prefix_size(F.col("n"), percent) > F.col("own") - F.col("shared")))


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``n``, the number ``most`` of its shared shingles, and those in its prefix under each order.

    For links with sets that are no smaller, the first ``core`` of them will do.
    """
    lists = shared_tokens(sets).groupBy("node").agg(F.collect_list(F.struct("classes", "token")).alias("shared"))
    most = F.size("shared").cast("long")
    left = prefix_size(F.col("n"), percent) - (F.col("n") - most)
    core = most + 1 - F.ceil(F.col("n") * 2 * percent / F.lit(100 + percent))

    def under(order: int) -> Column:
        ranked = F.array_sort(F.transform("shared", lambda s: F.struct(
            s["classes"], F.xxhash64(s["token"], F.lit(order)), s["token"].alias("token"))))
        return F.transform(F.slice(ranked, 1, left.cast("int")), lambda s: s["token"]).alias(f"prefix_{order}")

    return sets.select("node", "n").join(lists, "node").where(left > 0).select(
        "node", "n", most.alias("most"), core.alias("core"), *[under(i) for i in range(ORDERS)])


def enough(x: str, y: str, percent: int) -> Column:
    """Whether two classes would link if each shared with the other all that it shares with any."""
    return (100 + percent) * F.least(f"{x}.most", f"{y}.most") >= percent * (F.col(f"{x}.n") + F.col(f"{y}.n"))


def verified(pairs: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose prefixes overlap enough under all orders and whose full sets do."""
    orders = [f"prefix_{i}" for i in range(ORDERS)]
    x, y = (found.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("n", *orders)]) for side in "ab")
    met = pairs.select("a", "b").join(x, "a").join(y, "b")
    # Behind the prefix that ends first, at most the rest of its own set can be shared.
    n = F.greatest("a_n", "b_n")
    behind = n - prefix_size(n, percent)
    for c in orders:
        common = F.size(F.array_intersect(f"a_{c}", f"b_{c}"))
        met = met.where((100 + percent) * (common + behind) >= percent * (F.col("a_n") + F.col("b_n")))
    met = materialize(met.select("a", "b"), "candidate_pairs")
    x, y = (sets.select(F.col("node").alias(side), F.col("tokens").alias(f"{side}_tokens")) for side in "ab")
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return materialize(met.join(x, "a").join(y, "b").where(
        (100 + percent) * common >= percent * (F.size("a_tokens") + F.size("b_tokens"))).select("a", "b"), "links")


def alike(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all ``members`` (``main``, ``node``, ``n``, ``component``) of a ``main`` that link.

    The smallest member is the measure of the others. Two sets differ in what only one of them has apart from it. So
    two that link share many of these differences, or have so few that they also link with the member ``near`` it.
    """
    whole = 100 + percent
    measure = members.groupBy("main").agg(F.min(F.struct("n", "node"))["node"].alias("measure"))
    own, other = sets.select("node", "tokens"), sets.select(F.col("node").alias("measure"), F.col("tokens").alias("measured"))
    apart = members.join(measure, "main").join(own, "node").join(other, "measure").select(
        "main", "node", "component", "n", F.concat(F.array_except("tokens", "measured"), F.array_except("measured", "tokens")).alias("apart"))
    # Two link if ``far`` of both is at most 2 * whole for each difference that they share.
    apart = materialize(apart.withColumn("far", whole * F.size("apart") - (100 - percent) * F.col("n")).drop("n"), "differences")
    near = apart.groupBy("main").agg(F.min(F.struct("far", "node", "component")).alias("near"))
    inside = F.col("component") == F.col("near.component")
    outer = apart.join(near, "main").where(~inside).groupBy("main").agg(F.min("far").alias("outer"))
    apart = apart.join(near.join(outer, "main"), "main")
    certain = apart.where(~inside & (F.col("far") + F.col("near.far") <= 0)).select(
        F.least("node", "near.node").alias("a"), F.greatest("node", "near.node").alias("b"))

    least = F.greatest(F.lit(1), F.ceil((F.col("far") + F.when(inside, F.col("outer")).otherwise(F.col("near.far"))) / (2 * whole)))
    rows = apart.select("main", "node", "component", "far", least.alias("least"), F.explode("apart").alias("token")).withColumn(
        "classes", F.count(F.lit(1)).over(Window.partitionBy("main", "token"))).where("classes > 1")
    lists = rows.groupBy("main", "node", "component", "far", "least").agg(
        F.array_sort(F.collect_list(F.struct("classes", "token"))).alias("shared")).where(F.size("shared") >= F.col("least"))
    first = F.slice("shared", F.lit(1), (F.size("shared") - F.col("least") + 1).cast("int"))
    rows = materialize(lists.select("main", "node", "component", "far", F.size("shared").alias("size"), F.posexplode(first).alias("at", "s")).select(
        "main", "node", "component", "far", (F.col("size") - F.col("at")).alias("left"), F.col("s.token").alias("token")), "shared_differences")
    # Of two, the one less ``far`` meets the other by the first of its differences alone.
    closer = rows.where(whole * F.col("left") >= F.col("far"))
    met = rows.alias("x").join(closer.alias("y"), (F.col("x.main") == F.col("y.main")) & (F.col("x.token") == F.col("y.token")) & (
        F.col("x.component") != F.col("y.component")) & (F.struct("x.far", "x.node") > F.struct("y.far", "y.node")) & (2 * whole * F.least("x.left", "y.left") >= F.col("x.far") + F.col("y.far")))
    return certain.unionByName(met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")))


def crowds(members: DataFrame) -> DataFrame:
    """The ``members`` (``main``, ``node``, ``n``, ``component``), with one ``main`` where several have mostly the same classes."""
    first = members.groupBy("node").agg(F.min("main").alias("first"))
    shares = members.join(first, "node").groupBy("main", "first").agg(F.count(F.lit(1)).alias("classes"))
    into = shares.groupBy("main").agg(F.max(F.struct("classes", "first")).alias("most"), F.sum("classes").alias("size")).select(
        "main", F.when(F.col("most.classes") * 2 > F.col("size"), F.col("most.first")).otherwise(F.col("main")).alias("crowd"))
    return members.join(into, "main").select(F.col("crowd").alias("main"), "node", "n", "component").distinct()


def _links(found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified pairs (a, b) of classes that connect every group."""
    rows = found.select("node", "n", "most", "core", F.posexplode("prefix_0").alias("at", "token")).withColumn(
        "core", F.col("at") < F.col("core")).drop("at")
    sizes = rows.groupBy("token").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rows = materialize(rows.join(sizes, "token"), "prefix_tokens")
    met = rows.groupBy("node").agg(F.sum("size").alias("met"))
    rows = materialize(rows.join(met, "node").select("token", "node", "n", "most", "core", "met"), "prefix_tokens")
    hubs = rows.groupBy("token").agg(F.max(F.struct("met", "node", "n", "most")).alias("y"))
    pairs = rows.alias("x").join(hubs, "token").where((F.col("x.node") != F.col("y.node")) & enough("x", "y", percent)).groupBy(
        F.col("x.node").alias("b"), F.col("y.node").alias("a")).agg(F.count(F.lit(1)).alias("common"))
    links = verified(pairs.groupBy("b").agg(F.max(F.struct("common", "a"))["a"].alias("a")), found, sets, percent)

    group = components(links).withColumnRenamed("node", "of")
    placed = rows.join(group, F.col("node") == F.col("of"), "left").select(
        "token", "node", "n", "most", "core", F.coalesce("component", "node").alias("component"))
    # Where the classes that share a shingle lie in several groups, those outside the first look for partners.
    split = placed.groupBy("token").agg(F.min("component").alias("main"), F.max("component").alias("last"),
                                          F.count(F.lit(1)).alias("classes")).where("main < last").drop("last")
    every = materialize(placed.join(split, "token"), "open_tokens")
    placed = every.where(F.col("classes") <= PAIRED)
    more = placed.where("component <> main").alias("x").join(placed.alias("y"), (F.col("x.token") == F.col("y.token")) & (
        F.col("x.component") != F.col("y.component")) & enough("x", "y", percent) & F.when(
            F.col("x.n") <= F.col("y.n"), F.col("x.core")).otherwise(F.col("y.core")))
    more = more.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    crowded = every.where(F.col("classes") > PAIRED).select("main", "node", "n", "component").distinct()
    more = more.unionByName(alike(crowds(crowded), sets, percent)).distinct()
    return links.unionByName(verified(more, found, sets, percent))


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, of every row."""
    rows = materialize_texts(sampled_sets(docs, words, percent), "shingles")
    classes = rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *[
        F.first(c).alias(c) for c in ("n", "own", "tokens")])
    left = materialize(linkable(classes, percent), "linkable")
    sets = materialize_texts(whole_sets(docs, left, words), "whole_sets")
    group = components(_links(materialize(prefixes(sets, percent), "prefixes"), sets, percent))
    ids = rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    named = ids.join(group, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = materialize(named.join(least, "component").select("node", "component_id"), "named_classes")
    return rows.select("doc_id", "n", "node").join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every document under links between texts that share most of their five-word shingles."""
    return similar_texts(read_table(spark, base_dir, "documents"))
