"""Parallel mini-batch training against the same rule written out in NumPy."""

import numpy as np
import pandas as pd

from trove.operators import neural
from trove.plans import digits


def gradient(w, x, y):
    """Mean gradient, loss and accuracy of a batch, one image at a time."""
    w1, b1, w2, b2 = w
    grads, loss, hits = [np.zeros_like(a) for a in w], 0.0, 0
    for image, label in zip(x, y):
        a = image @ w1 + b1
        h = np.maximum(a, 0)
        z = np.exp(h @ w2 + b2 - (h @ w2 + b2).max())
        p = z / z.sum()
        loss, hits = loss - np.log(p[label] + 1e-12), hits + (p.argmax() == label)
        d = p - np.eye(len(p))[label]
        back = (w2 @ d) * (a > 0)
        for g, v in zip(grads, (np.outer(image, back), back, np.outer(h, d), d)):
            g += v / len(x)
    return grads, loss / len(x), hits / len(x)


def plain(x, y, batches, start, kind, epochs, group, lr=0.001):
    w = [a.copy() for a in start.arrays()]
    m, v = ([np.zeros_like(a) for a in w] for _ in range(2))
    curves = []
    for e in range(epochs):
        ends, figures = [], []
        for g in range(0, max(batches[e]) + 1, group):
            own, om, ov, seen = [a.copy() for a in w], [a.copy() for a in m], [a.copy() for a in v], 0
            for b in range(g, g + group):
                at = [i for i, k in enumerate(batches[e]) if k == b]
                if not at:
                    continue
                grads, loss, hits = gradient(own, x[at], y[at])
                figures.append((loss, hits))
                seen += len(at)
                if kind == "sgd":
                    own = [a - lr * d for a, d in zip(own, grads)]
                else:
                    om = [0.9 * a + 0.1 * d for a, d in zip(om, grads)]
                    ov = [0.999 * a + 0.001 * d * d for a, d in zip(ov, grads)]
                    t = e + 1
                    own = [a - lr * (p / (1 - 0.9**t)) / (np.sqrt(q / (1 - 0.999**t)) + 1e-8) for a, p, q in zip(own, om, ov)]
            ends.append((seen, own, om, ov))
        w, m, v = ([sum(n * state[k][i] for n, *state in ends) / len(x) for i in range(4)] for k in range(3))
        curves.append(np.mean(figures, axis=0))
    return np.array(curves), w


def test_groups_train_apart_and_are_averaged(spark):
    rng = np.random.default_rng(3)
    x, y = rng.integers(0, 256, (46, 784)), rng.integers(0, 10, 46)
    images = pd.DataFrame({"shard": "s", "position": range(46), "split": ["train"] * 40 + ["test"] * 6, "label": y, "pixels": x.tolist()})
    images = spark.createDataFrame(images, "shard string, position int, split string, label int, pixels array<int>")
    batches = [(rng.permutation(40) // 6).tolist() for _ in range(3)]
    dealt = spark.createDataFrame([(e, "s", i, b) for e, part in enumerate(batches) for i, b in enumerate(part)], "epoch int, shard string, position int, batch int")
    results = [neural.train_parallel(images.repartition(n), dealt, neural.fixed_params(), ["sgd", "adam"], 3, group_batches=3) for n in (1, 4)]
    for a, b in zip(results[0][0], results[1][0]):
        # test images are added up in parts, so their mean may differ in its last digit
        assert a[:4] == b[:4]
        np.testing.assert_allclose(a[4:], b[4:], rtol=1e-12)
    rows, params = results[0]
    for kind in ("sgd", "adam"):
        curves, w = plain(x[:40] / 255.0, y[:40], batches, neural.fixed_params(), kind, 3, 3)
        np.testing.assert_allclose([r[2:4] for r in rows if r[0] == kind], curves, rtol=1e-9)
        for a, b in zip(params[kind].arrays(), w):
            np.testing.assert_allclose(a, b, rtol=1e-6, atol=1e-9)
    assert neural.train_parallel(images.where("split = 'test'"), dealt, neural.fixed_params(), ["sgd"], 2)[0] == []


def test_more_epochs_change_no_row_and_outputs_are_written(spark, sf0001, tmp_path):
    long = sorted(digits.train_parallel(spark, sf0001, epochs=4, out_dir=str(tmp_path)).collect())
    short = sorted(digits.train_parallel(spark, sf0001, epochs=2).collect())
    assert len(long) == 8 and len(short) == 4
    np.testing.assert_allclose([r[2:] for r in long if r.epoch < 2], [r[2:] for r in short], rtol=1e-12)
    adam = [r.mean_loss for r in long if r.optimizer == "adam"]
    assert adam[-1] < adam[0]
    assert spark.read.parquet(f"{tmp_path}/weights").count() == 2 * (784 * 128 + 128 + 128 * 10 + 10)
