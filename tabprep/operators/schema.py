"""Column names and types: renaming, casting, narrowing and typed parsing of text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
INTEGRAL_RANGES = {
    "tinyint": (-2**7, 2**7 - 1),
    "smallint": (-2**15, 2**15 - 1),
    "int": (-2**31, 2**31 - 1),
    "bigint": (-2**63, 2**63 - 1),
}
_TYPE_ALIASES = {"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint"}


def to_snake_case(name: str) -> str:
    """``CreditCard`` -> ``credit_card``, ``Year of Release`` -> ``year_of_release``."""
    name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name.strip())
    name = re.sub(r"\s+", "_", name)
    return name.lower()


def snake_case_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename by ``mapping`` where given, else by :func:`to_snake_case`."""
    mapping = mapping or {}
    return df.toDF(*[mapping.get(c, to_snake_case(c)) for c in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to Spark SQL types in one projection."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def smallest_integral_type(lo, hi) -> str:
    """Smallest signed integer type holding ``lo`` and ``hi`` (tinyint when both are null)."""
    for t in INTEGRAL_TYPES:
        tlo, thi = INTEGRAL_RANGES[t]
        if (lo is None or lo >= tlo) and (hi is None or hi <= thi):
            return t
    raise ValueError(f"{lo}..{hi} does not fit a 64-bit integer")


def integral_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Min and max of each column in one aggregate pass (two values per column)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def downcast_integers(df: DataFrame, cols: Sequence[str],
                      bounds: Mapping[str, tuple] | None = None) -> DataFrame:
    """Cast each integer column to the smallest signed type holding its values."""
    bounds = bounds or integral_bounds(df, cols)
    return cast_columns(df, {c: smallest_integral_type(*bounds[c]) for c in cols})


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Floating NaN becomes SQL null, so counts, means and casts treat it as missing."""
    float_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("double", "float")]
    cols = [c for c in (cols if cols is not None else float_cols) if c in float_cols]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in cols}) if cols else df


def nullify_tokens(df: DataFrame, cols: Iterable[str], tokens: Sequence[str]) -> DataFrame:
    """Values equal to one of ``tokens`` become null."""
    return df.withColumns({c: F.when(~F.col(c).isin(list(tokens)), F.col(c)) for c in cols})


DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_number(col: Column, spark_type: str) -> Column:
    """Text to a number; null when it does not parse.

    Integers are parsed through double, so ``2006.0`` reads as 2006; a value
    with a fraction is not an integer and gives null. Only decimal notation
    counts: ``nan``, ``inf``, ``7d`` and ``0x1p3`` are texts.
    """
    t = _TYPE_ALIASES.get(spark_type.lower(), spark_type.lower())
    col = F.when(F.regexp_like(col.cast("string"), F.lit(DECIMAL_TEXT)), col)
    as_double = col.try_cast("double")
    if t in INTEGRAL_TYPES:
        lo, hi = INTEGRAL_RANGES[t]
        whole = (as_double == F.floor(as_double)) & (as_double >= lo) & (as_double <= hi)
        return F.when(whole, as_double.cast(t))
    return col.try_cast(t)


def coerce_numeric(df: DataFrame, cols: Iterable[str], spark_type: str = "double") -> DataFrame:
    """Cast text columns to a number type, null on failure (never an error)."""
    return df.withColumns({c: parse_number(F.col(c), spark_type) for c in cols})


def parse_typed_text(df: DataFrame, types: Mapping[str, str], null_tokens: Sequence[str],
                     skip_initial_space: bool = True) -> DataFrame:
    """Type text columns as a CSV reader with declared types would.

    Leading blanks are skipped, ``null_tokens`` become null, numbers that do
    not parse become null. Columns not in ``types`` stay as they are.
    """
    tokens = list(null_tokens)
    out = {}
    for c, t in types.items():
        col = F.ltrim(F.col(c)) if skip_initial_space else F.col(c)
        col = F.when(~col.isin(tokens), col)
        t_norm = _TYPE_ALIASES.get(t.lower(), t.lower())
        out[c] = col if t_norm == "string" else parse_number(col, t_norm)
    return df.withColumns(out)
