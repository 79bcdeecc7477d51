"""Matrix, histogram, ordering and sampling operators on small built tables."""

import math

import pytest
from pyspark.sql import functions as F

from trove.operators import ordering, sampling
from trove.operators.matrix import histogram


def test_running_totals_golden(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [4.0, 5.0, 6.0])], "id long, v array<double>")
    out = ordering.running_totals(df, [F.col("id")], "v", "c").orderBy("id").collect()
    assert [r["c"] for r in out] == [[1.0, 2.0, 3.0], [5.0, 7.0, 9.0]]


def test_global_position_is_total_order_across_partitions(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(7)
    out = ordering.global_position(df, [F.col("k")], out="p", n_parts=5).collect()
    assert sorted((r["p"], r["k"]) for r in out) == [(i, i) for i in range(5000)]


def test_sort_goldens(spark):
    students = spark.createDataFrame([(1, "john", "A", 15), (2, "jane", "B", 12), (3, "dave", "B", 10)],
                                     "id long, name string, grade string, age int")
    s = ordering.sorted_positions(students, [F.col("grade").asc(), F.col("age").desc(), F.col("id")])
    assert [r["name"] for r in s.orderBy("position").collect()] == ["john", "jane", "dave"]
    games = spark.createDataFrame([(1, "Bob", 1500.0), (2, "Carol", 1800.0), (3, "David", 1900.0), (4, "Patty", 1800.0)],
                                  "id long, name string, rating double")
    g = ordering.sorted_positions(games, [F.col("rating").desc(), F.col("id")])
    assert [r["name"] for r in g.orderBy("position").collect()] == ["David", "Carol", "Patty", "Bob"]


def test_sort_entries_nulls_last_ties_by_key(spark):
    df = spark.createDataFrame([([("b", "x", 2), ("a", "y", 2), ("c", "z", None), ("d", "w", 1)],)],
                               "r array<struct<key:string,code:string,n:int>>")
    out = df.select(ordering.sort_entries(F.col("r"), "n", "key").alias("s")).collect()[0]["s"]
    assert [e["key"] for e in out] == ["d", "a", "b", "c"]


def test_histogram_golden(spark):
    vals = [78 + (i * 37) % 79 for i in range(249)] + [156]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    h = histogram(df, "v", 2.0).collect()
    assert len(h) == 39 and sum(r["n"] for r in h) == 250
    top = max(h, key=lambda r: r["bin"])
    assert top["hi"] == pytest.approx(156.0)


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    h = histogram(df, "v", 2.0).collect()
    assert len(h) == 1 and h[0]["n"] == 2


def test_stratified_split_quotas(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(1, 101)]
    df = spark.createDataFrame(rows, "id long, label string")
    s = sampling.stratified_split(df, "id", "label", 0.2, 42).collect()
    test = [r for r in s if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * 100)
    by = {lab: sum(1 for r in test if r["label"] == lab) for lab in ("a", "b")}
    # 20 * 67 / 100 = 13.4 and 20 * 33 / 100 = 6.6: the larger remainder gets the extra row
    assert by == {"a": 13, "b": 7}


def test_kfold_sizes(spark):
    df = spark.createDataFrame([(i * 13, "a" if i % 4 else "b") for i in range(103)], "id long, label string")
    f = sampling.kfold_assign(df, "id", 5, 42, label_col="label").collect()
    for lab in ("a", "b"):
        sizes = [sum(1 for r in f if r["label"] == lab and r["fold"] == k) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1
