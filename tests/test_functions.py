"""Column expressions against literal rows made up for the tests."""

import math

from pyspark.sql import functions as F

from tabprep.functions.dates import date_span, duration_label, month_label
from tabprep.functions.numeric import (cut, int_div, map_labels, percent_label, presence_flag,
                                       rescale_score, round_half_up, safe_ratio)
from tabprep.functions.text import (contains_flag, keyword_class, normalize_text, range_midpoint,
                                    split_tokens, text_length_score, text_prefix, word_set)


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_normalize_text_collapses_unicode_space(spark):
    rows = [("  Кафе   «Ромашка»\t ",), (None,), ("A B",)]
    got = one(spark, rows, "t string", normalize_text(F.col("t")))
    assert got == ["кафе «ромашка»", None, "a b"]


def test_rescale_score_integer_division(spark):
    got = one(spark, [(1,), (5,), (6,), (10,), (47,), (50,), (None,)], "s int", rescale_score(F.col("s")))
    assert got == [1, 5, 0, 1, 4, 5, None]
    assert one(spark, [(-7,)], "s int", int_div(F.col("s"), 2)) == [-3]


def test_percent_label_keeps_trailing_zeros_and_rounds_half_up(spark):
    got = one(spark, [(7.5,), (0.0,), (2.675,), (12.345,)], "x double", percent_label(F.col("x"), 2))
    assert got == ["7.50%", "0.00%", "2.68%", "12.35%"]
    assert one(spark, [(2.5,), (-2.5,)], "x double", round_half_up(F.col("x"), 0)) == [3.0, -3.0]
    assert one(spark, [(2.5,), (3.5,)], "x double", F.bround(F.col("x"), 0)) == [2.0, 4.0]


def test_cut_is_left_closed_and_null_outside(spark):
    expr = cut(F.col("x"), [0, 3, 8, 11], ["low", "mid", "high"])
    got = one(spark, [(0.0,), (2.99,), (3.0,), (8.0,), (10.9,), (11.0,), (-1.0,), (None,)], "x double", expr)
    assert got == ["low", "low", "mid", "high", "high", None, None, None]


def test_range_midpoint(spark):
    rows = [("Средний счёт: 1000–1500 ₽",), ("от 500 ₽",), ("Цена: 130–220",), ("нет",), (None,)]
    got = one(spark, rows, "t string", range_midpoint(F.col("t")))
    assert got == [1250.0, 500.0, 175.0, None, None]


def test_keyword_class_and_flags(spark):
    rules = [(("центральный",), 0), (("северо-", "юго-"), 2)]
    rows = [("центральный округ",), ("северо-западный",), ("южный",), (None,)]
    assert one(spark, rows, "d string", keyword_class(F.col("d"), rules, 1)) == [0, 2, 1, None]
    rows = [("ежедневно, круглосуточно",), ("пн-пт круглосуточно",), (None,)]
    assert one(spark, rows, "h string", contains_flag(F.col("h"), "ежедневно, круглосуточно")) == [1, 0, 0]
    assert one(spark, [("a: b: c",), ("abc",), (None,)], "t string", text_prefix(F.col("t"))) == ["a", "abc", None]
    assert one(spark, [("ab", None), (None, None)], "a string, b string",
               text_length_score(F.col("a"), F.col("b"))) == [2, 0]


def test_split_tokens_and_word_sets(spark):
    rows = [("12 apples and 7 pears 3x 007",), (None,), ("",)]
    df = spark.createDataFrame(rows, "t string")
    digits, words = split_tokens(F.col("t"))
    got = df.select(digits.alias("d"), words.alias("w")).collect()
    assert got[0]["d"] == ["12", "7", "007"] and got[0]["w"] == ["apples", "and", "pears", "3x"]
    assert got[1]["d"] == [] and got[1]["w"] == [] and got[2]["d"] == []
    ws = one(spark, [("B a b C",)], "t string", word_set(F.col("t")))
    assert ws == [["a", "b", "c"]]


def test_ratios_labels_and_flags(spark):
    assert one(spark, [(1, 0), (1, 4), (None, 2)], "a int, b int", safe_ratio(F.col("a"), F.col("b"))) == [None, 0.25, None]
    assert one(spark, [(1,), (3,)], "c int", map_labels(F.col("c"), {1: "one"})) == ["one", None]
    assert one(spark, [(None,), (0.0,)], "x double", presence_flag(F.col("x"))) == [0, 1]


def test_dates(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2023-01-31 23:00:00' AS a, TIMESTAMP_NTZ'2023-02-01 01:00:00' AS b")
    row = df.select(date_span(F.col("a"), F.col("b")).alias("d"), month_label(F.col("a")).alias("m")).first()
    assert row["d"] == 1 and row["m"] == "Jan 2023"
    secs = 3 * 86400 + 5 * 3600 + 59 * 60
    assert one(spark, [(float(secs),)], "s double", duration_label(F.col("s"))) == ["3 days 5 hours"]
    assert math.isclose(secs, 280740)
