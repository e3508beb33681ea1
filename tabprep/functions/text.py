"""Text expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s covers ASCII white space only; (?U) widens it to Unicode white
# space, non-breaking spaces included, as Python's str.split() sees it.
UNICODE_SPACE_RUN = r"(?U)\s+"


def normalize_text(col: Column, to_lower: bool = True) -> Column:
    """Collapse each run of Unicode white space to one space, trim, lower-case."""
    out = F.trim(F.regexp_replace(col, UNICODE_SPACE_RUN, " "))
    return F.lower(out) if to_lower else out


def contains_flag(col: Column, pattern: str, literal: bool = True) -> Column:
    """1 when the text contains ``pattern``, else 0 (null text gives 0)."""
    hit = col.contains(pattern) if literal else col.rlike(pattern)
    return F.coalesce(hit, F.lit(False)).cast("tinyint")


def text_prefix(col: Column, sep: str = ":") -> Column:
    """Text before the first ``sep`` (the whole text when there is none)."""
    return F.substring_index(col, sep, 1)


def text_length_score(*cols: Column) -> Column:
    """Summed character lengths of the columns, null counting 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.length(c), F.lit(0))
    return total.cast("int")


def digit_runs(col: Column) -> Column:
    """All runs of ASCII digits in the text, in order."""
    return F.regexp_extract_all(col, F.lit(r"([0-9]+)"), 1)


def range_midpoint(col: Column) -> Column:
    """Mean of the first two digit runs, else the first run, else null.

    ``1000–1500`` gives 1250.0, ``от 500`` gives 500.0.
    """
    runs = digit_runs(col)
    first = F.try_element_at(runs, F.lit(1)).cast("double")
    second = F.try_element_at(runs, F.lit(2)).cast("double")
    return F.when(second.isNotNull(), (first + second) / 2).otherwise(first)


def keyword_class(col: Column, rules: Sequence[tuple[Sequence[str], object]],
                  default) -> Column:
    """First rule whose keywords occur in the text gives its value; null stays null."""
    expr = None
    for keywords, value in rules:
        cond = None
        for kw in keywords:
            c = col.contains(kw)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return F.when(col.isNotNull(), expr)


def tokens(col: Column) -> Column:
    """Non-empty pieces of the text between runs of Unicode white space.

    Null text gives an empty list. One regex scan extracts the runs of
    non-space characters, which is the same list as splitting on white-space
    runs and dropping empty pieces.
    """
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(r"(?U)\S+"), 0)


def split_tokens(col: Column) -> tuple[Column, Column]:
    """(all-digit tokens, other tokens), each in text order with repeats.

    Two regex scans over the text: tokens made only of ASCII digits, and all
    other tokens; no per-token function calls.
    """
    text = F.coalesce(col, F.lit(""))
    digits = F.regexp_extract_all(text, F.lit(r"(?U)(?<!\S)[0-9]+(?!\S)"), 0)
    words = F.regexp_extract_all(text, F.lit(r"(?U)(?<!\S)(?![0-9]+(?!\S))\S+"), 0)
    return digits, words


def word_set(col: Column) -> Column:
    """Distinct lower-cased tokens of the text, sorted."""
    return F.array_sort(F.array_distinct(tokens(F.lower(col))))


def word_set_ops(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """(common, all, only in a) of two sorted word sets, each sorted by code point."""
    return (F.array_sort(F.array_intersect(a, b)), F.array_sort(F.array_union(a, b)),
            F.array_sort(F.array_except(a, b)))
