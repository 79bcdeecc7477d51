"""Full-batch training against plain NumPy gradient descent on all images."""

import numpy as np
import pandas as pd

from trove.operators import neural
from trove.plans import digits


def descend(x, y, start, epochs, lr):
    """Loss before each update; the gradient is written out for one image at a time."""
    w1, b1, w2, b2 = (a.copy() for a in start.arrays())
    losses = []
    for _ in range(epochs):
        grads, loss = [np.zeros_like(a) for a in (w1, b1, w2, b2)], 0.0
        for image, label in zip(x, y):
            a = image @ w1 + b1
            h = np.maximum(a, 0)
            z = np.exp(h @ w2 + b2)
            p = z / z.sum()
            loss -= np.log(p[label] + 1e-12)
            d = p - np.eye(len(p))[label]
            back = (w2 @ d) * (a > 0)
            for g, v in zip(grads, (np.outer(image, back), back, np.outer(h, d), d)):
                g += v / len(x)
        losses.append(loss / len(x))
        w1, b1, w2, b2 = (w - lr * g for w, g in zip((w1, b1, w2, b2), grads))
    return losses


def test_curves_match_plain_descent(spark):
    rng = np.random.default_rng(3)
    pixels, labels = rng.integers(0, 256, (40, 784)), rng.integers(0, 10, 40)
    splits = ["train"] * 30 + ["test"] * 10
    images = spark.createDataFrame(pd.DataFrame({"split": splits, "label": labels, "pixels": pixels.tolist()}), "split string, label int, pixels array<int>")
    rows, _ = neural.train_full_batch(images.repartition(5), neural.fixed_params(), ["sgd", "adam"], 4)
    got = [r[2] for r in rows if r[0] == "sgd"]
    np.testing.assert_allclose(got, descend(pixels[:30] / 255.0, labels[:30], neural.fixed_params(), 4, 0.001), rtol=1e-9)
    assert neural.train_full_batch(images.where("split = 'test'"), neural.fixed_params(), ["sgd"], 2)[0] == []


def test_loss_falls_and_outputs_are_written(spark, sf0001, tmp_path):
    rows = digits.train_full_batch(spark, sf0001, out_dir=str(tmp_path)).collect()
    for name in ("sgd", "adam"):
        losses = [r.loss for r in sorted(rows, key=lambda r: r.epoch) if r.optimizer == name]
        assert len(losses) == 20 and all(b < a for a, b in zip(losses, losses[1:]))
    assert spark.read.parquet(f"{tmp_path}/weights").count() == 2 * (784 * 128 + 128 + 128 * 10 + 10)
    assert spark.read.option("header", "true").csv(f"{tmp_path}/curves").count() == 40
