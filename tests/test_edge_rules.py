"""Rules at the edges: far queries, halves, split limits, damaged bytes and JSON lines."""

import math
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from trove.functions.numeric import round_half_even
from trove.operators import corpus, features, knn, sampling
from trove.sources.archives import decode_utf8_dropping_invalid
from trove.sources.jsonl import parse_strict_object


@pytest.mark.parametrize("candidates", [
    [(i, [i / 10, (i * 7 % 30) / 10, 1.0, 0.5]) for i in range(60)],
    [(i, [i / 1000, 0.0, 0.0, 0.0]) for i in range(40)] + [(99, [1e6, 1e6, 0.0, 0.0])],
])
def test_far_queries_keep_their_neighbours(spark, candidates):
    queries = [(1000, [500.0, -3.0, 1.0, 0.5]), (1001, [-1e5, 2e5, 1e5, 0.0]), (1002, [0.31, 0.2, 1.0, 0.5]), (1003, [1e7, 0.0, 0.0, 9.0])]
    q = spark.createDataFrame(queries, "qid long, vec array<double>")
    c = spark.createDataFrame(candidates, "cid long, vec array<double>")
    got = {}
    for r in knn.knn_join(q, c, 5).collect():
        got.setdefault(r.qid, {})[r["rank"]] = r.cid
    for qid, v in queries:
        best = sorted((round(math.dist(v, w), 9), cid) for cid, w in candidates)[:5]
        assert got[qid] == {i + 1: cid for i, (_, cid) in enumerate(best)}


def test_halves_are_decided_on_the_exact_value(spark):
    values = [0.125, 0.375, 0.2 / 8, 0.975, 1.005, 2.675, -0.125, -2.675, 0.0, 1e20, -3e300, 1 / 3, 4503599627370497.0]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", round_half_even("x", 2).alias("y")).collect()
    for r in rows:
        assert r.y == float(Decimal(r.x).quantize(Decimal("0.01"), ROUND_HALF_EVEN) if abs(r.x) < 1e20 else r.x), r.x
    odd = spark.createDataFrame([(math.nan,), (math.inf,), (None,)], "x double").select(round_half_even("x", 2).alias("y")).collect()
    assert math.isnan(odd[0].y) and odd[1].y == math.inf and odd[2].y is None


def test_split_share_is_not_rounded(spark, monkeypatch):
    monkeypatch.setattr(sampling, "seeded_md5_u32", lambda seed, c: F.col(c))
    df = spark.createDataFrame([(858993459,), (858993460,)], "id long")
    assert [r.split for r in sampling.random_split(df, "id").collect()] == ["test", "train"]


def test_real_replacement_characters_stay(spark):
    # damaged bytes made up for the test
    raw = [b"a\xffb\xef\xbf\xbdc", b"\xef\xbf\xbd ok", b"caf\xc3\xa9 \xc3", b"plain"]
    got = spark.createDataFrame([(bytearray(r),) for r in raw], "raw binary").select(decode_utf8_dropping_invalid("raw").alias("t")).collect()
    assert [r.t for r in got] == [r.decode("utf-8", "ignore") for r in raw]


def test_only_whole_json_objects_count(spark):
    good = ['{"a": "x"}', '{"a": "x", "b": [1, {"c": 2}]}']
    bad = ['{"a": "x"}] junk', '{"a": "x"} junk', '{"a": NaN}', '{"a": "x"},"end":1} junk', '{"a": "x"}, {"a": "y"}', '[1]', '{"a": "x"']
    df = spark.createDataFrame([(t,) for t in good + bad], "line string")
    got = df.select(parse_strict_object(F.col("line"), ["a"]).alias("o")).collect()
    assert [r.o is not None for r in got] == [True] * len(good) + [False] * len(bad)


def test_long_stop_lists_work_like_short_ones(spark):
    words = [f"w{i}" for i in range(10_001)]
    df = spark.createDataFrame([(["w3", "keep", "w10000", "keep"],)], "t array<string>")
    assert df.select(features.stopword_filter(F.col("t"), words).alias("t")).collect()[0].t == ["keep", "keep"]


def test_copies_are_merged_without_sorting_whole_inputs(spark, tmp_path):
    rows = [(i % 7, f"text {i % 7}") for i in range(20)] + [(None, "no id"), (None, "no id")]
    spark.createDataFrame(rows, "id long, text string").write.parquet(str(tmp_path / "rows"))
    found = corpus.distinct_by_key(spark.read.parquet(str(tmp_path / "rows")), "id")
    shuffled, read = found._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Sort" in shuffled and "Sort" not in read
    assert set(map(tuple, found.collect())) == set(rows) and found.count() == 8
