"""Segmentation dynamic programme and the network gradient."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trove.operators import neural


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    p = neural.init_params(1, n_in=6, n_hidden=5, n_out=3)
    p.b1 = rng.normal(size=5) * 0.1
    x = rng.random((7, 6))
    y = rng.integers(0, 3, 7)

    def loss(pp):
        _, _, prob = neural.forward(x, pp)
        return -np.log(prob[np.arange(7), y]).mean()

    a, h, prob = neural.forward(x, p)
    dz = prob.copy()
    dz[np.arange(7), y] -= 1
    dz /= 7
    gW1 = x.T @ ((dz @ p.W2.T) * (a > 0))
    eps = 1e-6
    for i, j in [(0, 0), (2, 3), (5, 4)]:
        q = neural.Params(p.W1.copy(), p.b1, p.W2, p.b2)
        q.W1[i, j] += eps
        r = neural.Params(p.W1.copy(), p.b1, p.W2, p.b2)
        r.W1[i, j] -= eps
        assert gW1[i, j] == pytest.approx((loss(q) - loss(r)) / (2 * eps), abs=1e-7)


def test_spark_gradient_equals_local(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(0, 10)), [int(v) for v in rng.integers(0, 256, 784)]) for _ in range(40)]
    df = spark.createDataFrame(rows, "label int, pixels array<smallint>").repartition(3)
    p = neural.fixed_params()
    grads, loss, acc, n = neural.batch_gradient(df, p)
    x = np.array([r[1] for r in rows]) / 255.0
    y = np.array([r[0] for r in rows])
    a, h, prob = neural.forward(x, p)
    dz = prob.copy()
    dz[np.arange(40), y] -= 1
    dz /= 40
    assert n == 40
    assert np.allclose(grads[2], h.T @ dz, atol=1e-12)
    assert np.allclose(grads[0], x.T @ ((dz @ p.W2.T) * (a > 0)), atol=1e-12)
    table = {(r["block"], r["i"], r["j"]): r["grad"] for r in neural.gradient_table(df, p).collect()}
    assert table[("b2", 3, 0)] == pytest.approx(dz.sum(0)[3], abs=1e-12)
    assert len(table) == 784 * 128 + 128 + 128 * 10 + 10


def test_batches_in_order_take_one_job_per_partition(spark):
    rng = np.random.default_rng(5)
    rows = [(e, b, int(rng.integers(0, 10)), [int(v) for v in rng.integers(0, 256, 784)]) for e in range(2) for b in range(9) for _ in range(4)]
    df = spark.createDataFrame(rows, "epoch int, batch int, label int, pixels array<smallint>")
    df = df.repartitionByRange(4, "epoch", "batch").sortWithinPartitions("epoch", "batch").cache()
    places = sorted(tuple(r) for r in df.select("epoch", F.spark_partition_id()).distinct().collect())
    states = {name: (neural.fixed_params(), neural.Optimizer(name)) for name in ("sgd", "adam")}
    expected = {name: (neural.fixed_params(), neural.Optimizer(name)) for name in states}
    for epoch in range(2):
        partitions = [p for e, p in places if e == epoch]
        spark.sparkContext.setJobGroup(f"in-order-{epoch}", "training")
        states, figures = neural.train_in_order(df, partitions, states, epoch)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"in-order-{epoch}")) == len(partitions) < 9
        for name, (params, optimizer) in expected.items():
            for b in range(9):
                part = [r for r in rows if r[:2] == (epoch, b)]
                x, y = np.array([r[3] for r in part]) / 255.0, np.array([r[2] for r in part])
                a, h, prob = neural.forward(x, params)
                assert figures[name][b][0] == pytest.approx(-np.log(prob[np.arange(4), y] + neural.EPS).mean())
                dz = (prob - np.eye(10)[y]) / 4
                da = (dz @ params.W2.T) * (a > 0)
                params = optimizer.step(params, [x.T @ da, da.sum(0), h.T @ dz, dz.sum(0)], epoch + 1)
            expected[name] = params, optimizer
            assert all(np.allclose(v, w, atol=1e-9) for v, w in zip(states[name][0].arrays(), params.arrays()))
    df.unpersist()


def test_one_sum_per_network_reaches_the_driver(spark, monkeypatch):
    images = spark.createDataFrame([("train", i % 10, [i] * 784) for i in range(20)], "split string, label int, pixels array<smallint>").repartition(10)
    rows, collect = [], type(images).collect
    monkeypatch.setattr(type(images), "collect", lambda df: rows.append(collect(df)) or rows[-1])
    sums = neural.full_batch_pass(images, [neural.fixed_params()] * 2)
    assert [len(r) for r in rows] == [2] and [s[0] for s in sums] == [20, 20]


def test_frames_are_cut_short():
    frames = [pd.DataFrame({"label": [1] * n}) for n in (2500, 0, 3)]
    assert [len(f) for f in neural._slices(frames)] == [1000, 1000, 500, 3]
