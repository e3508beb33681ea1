"""Numeric expressions: rescaling, safe division, bins, rounding and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(col: Column, divisor: int) -> Column:
    """Integer division truncating toward zero, as SQL ``div`` on integers."""
    return ((col - col % F.lit(divisor)) / F.lit(divisor)).cast("int")


def rescale_score(col: Column, threshold: int = 5, divisor: int = 10) -> Column:
    """Scores above ``threshold`` are integer-divided by ``divisor``; others kept."""
    return F.when(col > threshold, int_div(col, divisor)).otherwise(col)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_up(col: Column, scale: int = 0) -> Column:
    """SQL rounding: halves away from zero (on the decimal value, not the binary float)."""
    return F.round(col.cast("decimal(38,10)"), scale).cast("double")


def round_half_even(col: Column, scale: int = 0) -> Column:
    """Banker's rounding, as NumPy and pandas round."""
    return F.bround(col, scale)


def percent_label(col: Column, scale: int = 2, suffix: str = "%") -> Column:
    """Rounded half away from zero and written with exactly ``scale`` decimals."""
    fixed = F.round(col.cast("decimal(38,10)"), scale).cast(f"decimal(38,{scale})")
    return F.concat(fixed.cast("string"), F.lit(suffix))


def cut(col: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed bins ``[e_i, e_i+1)``; values outside every bin, and null, give null."""
    if len(labels) != len(edges) - 1:
        raise ValueError("cut needs one label per bin")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col >= lo) & (col < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def case_segment(col: Column, rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First matching (condition, label) rule gives the label."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def map_labels(col: Column, mapping: Mapping) -> Column:
    """Code to label through a literal map; unmapped codes give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)


def presence_flag(col: Column) -> Column:
    """1 when the value is present, 0 when it is null."""
    return col.isNotNull().cast("int")


def bool_to_int(col: Column) -> Column:
    """true 1, false 0, null stays null."""
    return col.cast("int")
