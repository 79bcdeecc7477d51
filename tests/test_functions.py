"""Column functions: white space, cleaning, tokens, hashing, IEEE arithmetic."""

import math

import pytest
from pyspark.sql import functions as F

from trove.functions import numeric, text
from tests.murmur import murmur3_32
from trove.functions.hashing import md5_u32
from trove.operators import features


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


def test_strip_matches_python_for_every_white_space_char(spark):
    chars = [chr(c) for c in range(0x3100) if chr(c).isspace()] + ["᠎", "​", "﻿", "x"]
    rows = [(f"{c}a{c}b{c}",) for c in chars]
    got = spark.createDataFrame(rows, "s string").select(text.strip_ws(F.col("s")).alias("r")).collect()
    assert [r["r"] for r in got] == [s.strip() for (s,) in rows]


def test_normalize_text(spark):
    s = "﻿  a\x00b\r\nc　　d\t "
    assert one(spark, text.normalize_text(F.col("s")), s) == "a b c d"
    assert one(spark, text.normalize_text(F.col("s")), None) == ""


def test_clean_text_examples(spark):
    assert one(spark, text.clean_text(F.col("s")), "café") == "caf"
    assert one(spark, text.clean_text(F.col("s")), "a_b") == "a b"
    assert one(spark, text.clean_text(F.col("s")), "x\U0001F600y") == "x y"
    assert one(spark, text.clean_text(F.col("s")), "  中文，OK！  ") == "中文，OK！"


def test_tokens(spark):
    assert one(spark, features.tokens_word(F.col("s")), "Café a b2 x_y 中文") == ["café", "b2", "x_y", "中文"]
    assert one(spark, features.tokens_word(F.col("s")), "cafe\u0301 bar") == ["cafe", "bar"]
    assert one(spark, features.tokens_ascii(F.col("s")), "Café a 中文") == ["caf", "a"]


def test_prefix_match_examples(spark):
    def run(pattern, s):
        m, p = text.regex_prefix_match(F.col("s"), pattern)
        r = spark.createDataFrame([(s,)], "s string").select(m.alias("m"), p.alias("p")).collect()[0]
        return r["m"], r["p"]

    assert run("[A-Z][a-z]*", "MnnM") == (True, "Mnn")
    assert run("[1-9]?\\d", "09") == (True, "0")
    assert run("[A-Za-z_]+\\w*", "2_name") == (False, None)


def test_md5_u32_known_value(spark):
    assert one(spark, md5_u32(F.col("s")), "42:7") == 1409445407


def test_murmur3_matches_spark_hashing_tf(spark):
    from pyspark.ml.feature import HashingTF

    words = ["a", "ab", "abc", "abcd", "abcde", "café", "中文词", "spam"]
    df = spark.createDataFrame([([w],) for w in words], "t array<string>")
    tf = HashingTF(inputCol="t", outputCol="v", numFeatures=20000).transform(df).collect()
    for w, r in zip(words, tf):
        assert r["v"].indices[0] == murmur3_32(w.encode("utf-8")) % 20000


def test_ieee_divide_and_format(spark):
    df = spark.createDataFrame([(5, 4), (3, 0), (0, 0), (None, 1)], "a int, b int")
    out = df.select(numeric.ieee_divide("a", "b").alias("r")).collect()
    vals = [r["r"] for r in out]
    assert vals[0] == 1.25 and vals[1] == math.inf and math.isnan(vals[2]) and vals[3] is None
    txt = df.select(numeric.format_fixed(numeric.ieee_divide("a", "b"), 2, " w/l").alias("t")).collect()
    assert [r["t"] for r in txt] == ["1.25 w/l", "inf w/l", "nan w/l", None]


@pytest.mark.parametrize("x,expected", [(1 / 8, 0.12), (3 / 8, 0.38), (2.5 / 8, 0.31), (7.0, 7.0)])
def test_round_half_even_on_exact_value(spark, x, expected):
    assert one(spark, numeric.round_half_even(F.col("x"), 2), x, "x double") == expected


def test_ln_and_clip(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (float("nan"),), (float("inf"),), (100.0,)], "x double")
    r = df.select(numeric.ieee_ln("x").alias("l"), numeric.clip("x", 40, 90).alias("c")).collect()
    assert r[0]["l"] == -math.inf and math.isnan(r[1]["l"]) and math.isnan(r[2]["l"]) and r[3]["l"] == math.inf
    assert r[4]["c"] == 90.0 and math.isnan(r[2]["c"]) and r[0]["c"] == 40.0
