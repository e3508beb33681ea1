"""Find secrets in texts: known formats by pattern, others by how random they look.

A run of key-like characters, or what patterns leave of it, is scored by two Markov
models of its characters: one of random strings, one of ordinary identifiers.
Each gives the probability of a character after the one before it; a run is a
secret where the random model explains it better by ``MIN_SCORE`` nats.

Both models are counted from labelled samples of the same texts: values that a
pattern has found are random, long words made of letters are ordinary. Every
step is built-in column functions, without Python. Spans are in code points,
their end exclusive. A null text is empty; repeated rows are scanned alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.columns import let, split_words
from tabprep.sources.sinks import materialize
from tabprep.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed: pattern, the group that must be long, its length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
MIN_SCORE = 12.0
#: About so many texts give the ordinary identifiers that the model is fitted on.
SAMPLE_TEXTS = 20_000
_N = len(ALPHABET) + 1
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def matches(text: Column, pattern: str, group: int, least: int, kind: str) -> Column:
    """Spans of the leftmost non-overlapping matches whose group has ``least`` characters.

    Spark gives the texts between matches and the matches themselves; their
    lengths add up to the positions.
    """
    sizes = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    span = "struct<start:int,kind:int,end:int,value:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        end = begin + F.coalesce(x["hit"], F.lit(0))
        found = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                         x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.concat(
            acc["spans"], F.array(found).cast(f"array<{span}>"))).otherwise(acc["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(sizes, start, step, lambda acc: acc["spans"])
                  ).otherwise(F.array().cast(f"array<{span}>"))


def _rest(run: Column, known: Column) -> Column:
    """The parts of a run outside all ``known`` spans, which are sorted; single characters are left out."""
    def part(start: Column, end: Column) -> Column:
        return F.when(end - start > 1, F.array(F.struct(
            start.alias("start"), run["kind"].alias("kind"), end.alias("end"),
            F.substring(run["value"], start - run["start"] + 1, end - start).alias("value")))).otherwise(F.array()).cast(_SPANS)

    begin = F.struct(run["start"].alias("at"), F.array().cast(_SPANS).alias("parts"))
    touching = F.filter(known, lambda x: (x["start"] < run["end"]) & (run["start"] < x["end"]))
    return F.when(F.size(touching) == 0, F.array(run)).otherwise(F.aggregate(touching, begin, lambda acc, x: F.struct(
        F.greatest(acc["at"], x["end"]).alias("at"), F.concat(acc["parts"], part(acc["at"], x["start"])).alias("parts")),
        lambda acc: F.concat(acc["parts"], part(acc["at"], run["end"]))))


def _spans(text: Column) -> Column:
    """``known`` spans found by pattern, sorted, and ``open`` spans apart from them for the models to judge."""
    content = F.coalesce(text, F.lit(""))
    known = F.concat(*[matches(content, *PATTERNS[kind], kind) for kind in PATTERNS])
    free = matches(content, CANDIDATE, 0, 16, RANDOM)
    return let(F.sort_array(known), lambda k: F.struct(
        k.alias("known"), F.flatten(F.transform(free, lambda run: _rest(run, k))).alias("open")))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``known`` and ``open`` spans of every row."""
    return docs.select(key, _spans(F.col(text)).alias("s")).select(key, "s.known", "s.open")


def _secrets(known: Column, free: Column, ratios: list[float]) -> Column:
    return F.sort_array(F.concat(known, F.filter(free, lambda s: score(s["value"], ratios) >= MIN_SCORE)))


def _index(pair: Column) -> Column:
    """Number of a pair of characters; all characters outside the alphabet are one."""
    return F.instr(F.lit(ALPHABET), F.substring(pair, 1, 1)) * _N + F.instr(F.lit(ALPHABET), F.substring(pair, 2, 1))


def fit(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters, from labelled strings (``value``, ``random``).

    Counts are added up in Spark; at most twice the squared alphabet size of them reach the driver. Without
    samples of a kind its model is uniform.
    """
    pairs = samples.where(F.length("value") > 1).select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2)))).alias("pair"))
    counts = {(r["random"], r["i"]): r["n"] for r in
              pairs.groupBy("random", _index(F.col("pair")).alias("i")).agg(F.count("*").alias("n")).collect()}

    def log_p(label: bool, uniform: float, prior: float) -> list[float]:
        """log P(b after a); the prior is the label's own characters, mixed with a uniform share."""
        n = [[counts.get((label, a * _N + b), 0) for b in range(_N)] for a in range(_N)]
        total = sum(map(sum, n))
        single = [(1 - uniform) * sum(row[b] for row in n) / total + uniform / _N if total else 1 / _N for b in range(_N)]
        return [math.log((row[b] + prior * single[b]) / (sum(row) + prior)) for row in n for b in range(_N)]

    # Patterns find keys of few shapes, so the random model keeps much of the uniform distribution.
    return [r - o for r, o in zip(log_p(True, 0.9, 1e6), log_p(False, 0.1, 20.0))]


def score(value: Column, ratios: list[float]) -> Column:
    """How many nats better the random model explains a string than the ordinary one."""
    table = F.lit(ratios)
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda total, i: total + F.get(
        table, _index(F.substring(value, i, F.lit(2)))))


def labelled_samples(docs: DataFrame, found: DataFrame, text: str = "text", texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Strings for ``fit``: values of known secrets, and words of eight or more letters from about ``texts`` rows."""
    keys = found.select(F.explode("known.value").alias("value"), F.lit(True).alias("random"))
    total = found.count()
    share = int(min(1.0, texts / max(total, 1)) * (1 << 30))
    some = docs.where(F.shiftrightunsigned(F.xxhash64(F.substring(F.col(text), 1, 200)), 34) <= share)
    words = some.select(F.explode(split_words(F.col(text))).alias("value")).where(F.regexp_like("value", F.lit("^[A-Za-z_/-]{8,}$")))
    # Identifiers are written in either case.
    either = words.select(F.explode(F.array("value", F.upper("value"))).alias("value"), F.lit(False).alias("random"))
    return keys.unionByName(either)


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (start, kind, end, value) of every row, sorted by start and kind."""
    found = materialize(scan(docs, key, text), "secret_scan")
    ratios = fit(labelled_samples(docs, found, text))
    return found.select(key, _secrets(F.col("known"), F.col("open"), ratios).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one mark."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        between = F.substring(text, acc["at"] + 1, F.greatest(F.lit(0), s["start"] - acc["at"]))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(
            s["start"] >= acc["at"], F.concat(acc["parts"], F.array(between, F.lit(mark)))).otherwise(acc["parts"]).alias("parts"))

    return F.aggregate(spans, begin, step, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by a mark; texts without one, and all other columns, stay as they are."""
    found = materialize(docs.select(text, _spans(F.col(text)).alias("s")).select("s.known"), "secret_scan")
    ratios = fit(labelled_samples(docs, found, text))
    clean = let(_spans(F.col(text)), lambda s: let(_secrets(s["known"], s["open"], ratios), lambda spans: F.when(
        F.size(spans) > 0, redact(F.col(text), spans)).otherwise(F.col(text))))
    return docs.withColumn(text, clean)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds secrets, by kind."""
    found = secret_spans(read_table(spark, base_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))

    def n(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(n, PATTERNS), F.sha2(span_list(known), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"), n(RANDOM))
