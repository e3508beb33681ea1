"""Rule-based text quality as a ledger: measure once, decide by policy later.

Each text is measured once. Every rule leaves one bit, set where the text fails
it, beside the measurements. A policy is a set of rules; changing it, or asking
what a single rule costs, reads the ledger and not the texts.

Everything is built-in column functions on one row at a time: no shuffle, no
Python. A null or blank text has no words, so it fails ``few_words``. Repeated
rows are judged alike, an empty table gives an empty ledger, and other columns
of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.columns import let, split_words
from tabprep.sources.tables import read_table

#: A rule's bit in the ledger is its place in this list; add new rules at the end.
RULES = ("few_words", "repeated_runs", "symbols", "duplicate_lines", "word_length")
#: Policies by version. A text is kept if it fails none of the policy's rules.
POLICIES = {
    "base": ("few_words", "repeated_runs"),
    "v1": ("few_words", "repeated_runs", "symbols", "duplicate_lines", "word_length"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_POSITION_BITS = 28


def repeated_run_words(words: Column) -> Column:
    """How many words lie in three-word runs that occur at least twice in the array.

    Run hashes are sorted with their positions, so the time grows as n log n for
    any text. The first sort packs a shortened hash and the position into one
    long; only runs whose shortened hashes meet are compared by the whole hash.
    """
    low = (1 << _POSITION_BITS) - 1

    def same(items: Column, i: Column, value: Callable) -> Column:
        here = value(F.get(items, i))
        return (F.coalesce(here == value(F.get(items, i - 1)), F.lit(False))
                | F.coalesce(here == value(F.get(items, i + 1)), F.lit(False)))

    def count(hashes: Column) -> Column:
        def run(i: Column) -> Column:
            return F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2))

        packed = F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(hashes) - 3),
            lambda i: F.shiftleft(F.shiftright(run(i), _POSITION_BITS), _POSITION_BITS).bitwiseOR(i.cast("long"))))
        near = let(packed, lambda p: F.filter(
            p, lambda x, i: same(p, i, lambda v: F.shiftright(v, _POSITION_BITS))))
        whole = F.sort_array(F.transform(
            near, lambda x: let(x.bitwiseAND(F.lit(low)).cast("int"), lambda i: F.struct(run(i).alias("h"), i.alias("i")))))
        at = let(whole, lambda w: F.sort_array(F.transform(
            F.filter(w, lambda x, i: same(w, i, lambda v: v["h"])), lambda x: x["i"])))
        return let(at, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, x: total + x))

    return let(F.transform(words, lambda w: F.xxhash64(w)),
               lambda h: F.when(F.size(h) < 4, F.lit(0)).otherwise(count(h))).cast("long")


def measures(text: Column) -> Column:
    """The measurements of one text as a struct of longs."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))

    def of(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": symbols,
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_run_words(words),
        }
        return F.struct(*[values[m].cast("long").alias(m) for m in MEASURES])

    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    return let(split_words(text), lambda w: let(lines, lambda li: of(w, li)))


def failure_bits(m: Column) -> Column:
    """One bit for each of ``RULES`` that the measurements fail."""
    n = m["n_words"]
    failed = {
        "few_words": n < 50,
        "repeated_runs": 100 * m["n_repeat_words"] > 50 * n,
        "symbols": 10 * m["n_symbols"] > n,
        "duplicate_lines": 100 * m["n_dup_lines"] > 60 * m["n_lines"],
        "word_length": (m["word_chars"] < 2 * n) | (m["word_chars"] > 12 * n),
    }
    bits = F.lit(0)
    for i, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(failed[rule], F.lit(1 << i)).otherwise(F.lit(0)))
    return bits


def policy_mask(rules: Sequence[str]) -> int:
    return sum(1 << RULES.index(rule) for rule in set(rules))


def passes(bits: Column, policy: str) -> Column:
    return bits.bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def quality_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the measurements and ``failure_bits`` of every row."""
    measured = docs.select(F.col(key), measures(F.col(text)).alias("m"))
    return (measured.select(key, "m", failure_bits(F.col("m")).alias("failure_bits"))
            .select(key, *[F.col(f"m.{m}").alias(m) for m in MEASURES], "failure_bits"))


def keep_good_text(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The rows whose text passes the policy, with their columns unchanged."""
    return docs.where(passes(failure_bits(measures(F.col(text))), policy))


def rule_ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that only this rule rejects.

    The ledger is first counted per set of failure bits, of which there are at
    most two to the number of rules.
    """
    mask = policy_mask(POLICIES[policy])
    sets = ledger.groupBy(F.col("failure_bits").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask([r])).alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    n = F.col("count")
    return (sets.select("bits", "count", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, n)), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), n)), F.lit(0)).alias("failed_alone")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of every document."""
    ledger = quality_ledger(read_table(spark, base_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failure_bits"), "base")).alias("base_failed"),
        passes(F.col("failure_bits"), "v1").alias("kept"), "n_lines", "failure_bits")
