"""One-hidden-layer classifier (ReLU, softmax) trained data-parallel.

Forward passes and gradients run in Arrow batches on the executors
(``mapInPandas`` with NumPy); parameters are broadcast.  Mini-batches are
trained on one after the other where they lie, in groups side by side, or all
images at once.  Only parameter-sized data reaches the driver.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPS = 1e-12


@dataclass
class Params:
    W1: np.ndarray
    b1: np.ndarray
    W2: np.ndarray
    b2: np.ndarray

    def arrays(self):
        return [self.W1, self.b1, self.W2, self.b2]


def fixed_params(n_in: int = 784, n_hidden: int = 128, n_out: int = 10) -> Params:
    """Deterministic integer-formula weights (for checks that need known values):
    W1[i][j] = ((7i + 13j) mod 17 - 8) / 100, b1[j] = (j mod 5 - 2) / 100,
    W2[j][k] = ((5j + 11k) mod 19 - 9) / 50, b2[k] = (k - 5) / 100."""
    i = np.arange(n_in)[:, None]
    j = np.arange(n_hidden)[None, :]
    W1 = (((7 * i + 13 * j) % 17) - 8) / 100.0
    b1 = ((np.arange(n_hidden) % 5) - 2) / 100.0
    jj = np.arange(n_hidden)[:, None]
    k = np.arange(n_out)[None, :]
    W2 = (((5 * jj + 11 * k) % 19) - 9) / 50.0
    b2 = (np.arange(n_out) - 5) / 100.0
    return Params(W1, b1, W2, b2)


def init_params(seed: int = 42, n_in: int = 784, n_hidden: int = 128, n_out: int = 10) -> Params:
    """Normal weights scaled by sqrt(2 / (fan_in + fan_out)), zero biases."""
    rng = np.random.default_rng(seed)
    W1 = rng.standard_normal((n_in, n_hidden)) * np.sqrt(2.0 / (n_in + n_hidden))
    W2 = rng.standard_normal((n_hidden, n_out)) * np.sqrt(2.0 / (n_hidden + n_out))
    return Params(W1, np.zeros(n_hidden), W2, np.zeros(n_out))


def forward(x: np.ndarray, p: Params):
    a = x @ p.W1 + p.b1
    h = np.maximum(a, 0.0)
    z = h @ p.W2 + p.b2
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    prob = e / e.sum(axis=1, keepdims=True)
    return a, h, prob


def _batch_arrays(pdf: pd.DataFrame):
    x = np.stack(pdf["pixels"].to_numpy()).astype(np.float64) / 255.0
    y = pdf["label"].to_numpy().astype(np.int64)
    return x, y


def _slices(frames, rows: int = 1000):
    """Frames cut into short ones: as numbers, pixels take many times the room they arrive in."""
    for pdf in frames:
        for at in range(0, len(pdf), rows):
            yield pdf.iloc[at:at + rows]


def evaluate(images: DataFrame, params: Params, keys=("shard", "position")) -> DataFrame:
    """``(*keys, label, pred, p_true, loss)`` for every image."""
    spark = images.sparkSession
    bc = spark.sparkContext.broadcast(tuple(params.arrays()))
    keys = list(keys)
    schema = T.StructType(
        [images.schema[k] for k in keys]
        + [T.StructField("label", T.IntegerType()), T.StructField("pred", T.IntegerType()),
           T.StructField("p_true", T.DoubleType()), T.StructField("loss", T.DoubleType())]
    )

    def run(batches):
        p = Params(*bc.value)
        for pdf in _slices(batches):
            x, y = _batch_arrays(pdf)
            _, _, prob = forward(x, p)
            pt = prob[np.arange(len(y)), y]
            out = pdf[keys].copy()
            out["label"] = y.astype(np.int32)
            out["pred"] = prob.argmax(axis=1).astype(np.int32)
            out["p_true"] = pt
            out["loss"] = -np.log(pt + EPS)
            yield out

    return images.select(*keys, "label", "pixels").mapInPandas(run, schema)


_GRAD_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("loss_sum", T.DoubleType()),
    T.StructField("correct", T.LongType()),
    T.StructField("gW1", T.BinaryType()), T.StructField("gb1", T.BinaryType()),
    T.StructField("gW2", T.BinaryType()), T.StructField("gb2", T.BinaryType()),
])


def _partial_grads(bc):
    """Per-partition sums of the unscaled gradient ((p - y) not yet divided by B)."""

    def run(batches):
        p = Params(*bc.value)
        acc = None
        n = 0
        loss = 0.0
        correct = 0
        for pdf in _slices(batches):
            x, y = _batch_arrays(pdf)
            a, h, prob = forward(x, p)
            pt = prob[np.arange(len(y)), y]
            loss += float(-np.log(pt + EPS).sum())
            correct += int((prob.argmax(axis=1) == y).sum())
            dz = prob.copy()
            dz[np.arange(len(y)), y] -= 1.0
            gW2 = h.T @ dz
            gb2 = dz.sum(axis=0)
            da = (dz @ p.W2.T) * (a > 0)
            gW1 = x.T @ da
            gb1 = da.sum(axis=0)
            g = [gW1, gb1, gW2, gb2]
            acc = g if acc is None else [s + t for s, t in zip(acc, g)]
            n += len(y)
        if n:
            yield pd.DataFrame({
                "n": [n], "loss_sum": [loss], "correct": [correct],
                **{k: [v.astype(np.float64).tobytes()] for k, v in zip(("gW1", "gb1", "gW2", "gb2"), acc)},
            })

    return run


def batch_gradient(batch: DataFrame, params: Params):
    """Mean cross-entropy gradient over ``batch`` (``label, pixels``), its mean
    loss and accuracy before any update: ``(grads, loss, accuracy, n)``."""
    spark = batch.sparkSession
    bc = spark.sparkContext.broadcast(tuple(params.arrays()))
    rows = batch.select("label", "pixels").mapInPandas(_partial_grads(bc), _GRAD_SCHEMA).collect()
    bc.unpersist()
    n = sum(r["n"] for r in rows)
    if n == 0:
        return None, float("nan"), float("nan"), 0
    shapes = [a.shape for a in params.arrays()]
    sums = [np.zeros(s) for s in shapes]
    for r in rows:
        for i, k in enumerate(("gW1", "gb1", "gW2", "gb2")):
            sums[i] += np.frombuffer(r[k], dtype=np.float64).reshape(shapes[i])
    grads = [s / n for s in sums]
    return grads, sum(r["loss_sum"] for r in rows) / n, sum(r["correct"] for r in rows) / n, n


def gradient_table(images: DataFrame, params: Params) -> DataFrame:
    """``(block, i, j, grad)``: the mean gradient over ``images`` as rows,
    summed across partitions by a grouped aggregate."""
    spark = images.sparkSession
    bc = spark.sparkContext.broadcast(tuple(params.arrays()))
    schema = "block string, i int, j int, g double, n long"

    def run(batches):
        for out in _partial_grads(bc)(batches):
            r = out.iloc[0]
            n = int(r["n"])
            shapes = [a.shape for a in bc.value]
            for name, key, shp in zip(("W1", "b1", "W2", "b2"), ("gW1", "gb1", "gW2", "gb2"), shapes):
                v = np.frombuffer(r[key], dtype=np.float64).reshape(shp)
                if v.ndim == 1:
                    ii, jj = np.arange(v.shape[0]), np.zeros(v.shape[0], dtype=np.int64)
                    vals = v
                else:
                    ii, jj = np.divmod(np.arange(v.size), v.shape[1])
                    vals = v.ravel()
                yield pd.DataFrame({"block": name, "i": ii.astype(np.int32), "j": jj.astype(np.int32),
                                    "g": vals, "n": n})

    parts = images.select("label", "pixels").mapInPandas(run, schema)
    total = images.agg(F.count("*").alias("B"))
    summed = parts.groupBy("block", "i", "j").agg(F.sum("g").alias("g"))
    # B is a single-row aggregate
    return summed.crossJoin(F.broadcast(total)).select("block", "i", "j", (F.col("g") / F.col("B")).alias("grad"))


def _totals(x: np.ndarray, y: np.ndarray, train: np.ndarray, p: Params) -> np.ndarray:
    """Count, loss and hits of the training images, the same of the others, then
    the training images' gradient sums, as one vector."""
    a, h, prob = forward(x, p)
    loss = -np.log(prob[np.arange(len(y)), y] + EPS)
    hit = prob.argmax(axis=1) == y
    figures = [v for part in (train, ~train) for v in (part.sum(), loss[part].sum(), hit[part].sum())]
    dz = prob
    dz[np.arange(len(y)), y] -= 1.0
    dz[~train] = 0.0
    da = (dz @ p.W2.T) * (a > 0)
    return np.concatenate([figures, (x.T @ da).ravel(), da.sum(axis=0), (h.T @ dz).ravel(), dz.sum(axis=0)])


def full_batch_pass(images: DataFrame, models: list[Params]) -> list[np.ndarray]:
    """One pass over all images (``split, label, pixels``) for several networks:
    the vector of :func:`_totals` for each.

    Every partition sums its own images.  Partitions k * k up to the next square
    add their sums in group k, and the groups' sums are added per network, so that no
    task receives one vector per partition and the driver receives one per network.
    """
    bc = images.sparkSession.sparkContext.broadcast([tuple(m.arrays()) for m in models])

    def run(batches):
        lane = math.isqrt(TaskContext.get().partitionId())
        sums = {}
        for pdf in _slices(batches):
            x, y = _batch_arrays(pdf)
            train = (pdf["split"] == "train").to_numpy()
            for k, arrays in enumerate(bc.value):
                sums[k] = sums.get(k, 0.0) + _totals(x, y, train, Params(*arrays))
        if sums:
            yield pd.DataFrame({"model": list(sums), "lane": lane, "sums": [v.tobytes() for v in sums.values()]})

    def add(pdf):
        total = sum(np.frombuffer(b) for b in pdf["sums"])
        return pd.DataFrame({"model": pdf["model"][:1], "lane": pdf["lane"][:1], "sums": [total.tobytes()]})

    schema = "model int, lane int, sums binary"
    lanes = images.select("split", "label", "pixels").mapInPandas(run, schema).groupBy("model", "lane").applyInPandas(add, schema)
    rows = lanes.groupBy("model").applyInPandas(add, schema).collect()
    bc.unpersist()
    size = 6 + sum(a.size for a in models[0].arrays())
    return [sum((np.frombuffer(r["sums"]) for r in rows if r["model"] == k), np.zeros(size)) for k in range(len(models))]


def train_full_batch(images: DataFrame, start: Params, optimizers: list[str], epochs: int, lr: float = 0.001):
    """Train a network per optimizer from the same start, one update an epoch over all 'train' images.

    Returns the curves, rows of (optimizer, epoch, loss, accuracy, test_loss,
    test_accuracy), and the final weights by optimizer.  Training figures are
    those before the epoch's update, test figures those after it, so one pass
    over the images closes an epoch and opens the next.  Test figures are None
    without test images; without training images there is nothing to return.
    """
    params = {name: start for name in optimizers}
    steps = {name: Optimizer(name, lr) for name in optimizers}
    rows, opened = [], {}
    for epoch in range(epochs + 1):
        totals = full_batch_pass(images, list(params.values()))
        if totals[0][0] == 0:
            return [], params
        for name, sums in zip(optimizers, totals):
            n, loss, hits, n_test, test_loss, test_hits = map(float, sums[:6])
            if epoch:
                tested = (test_loss / n_test, test_hits / n_test) if n_test else (None, None)
                rows.append((name, epoch - 1, *opened[name], *tested))
            opened[name] = (loss / n, hits / n)
            if epoch < epochs:
                arrays = params[name].arrays()
                cuts = np.cumsum([a.size for a in arrays])[:-1]
                grads = [g.reshape(a.shape) for g, a in zip(np.split(sums[6:] / n, cuts), arrays)]
                params[name] = steps[name].step(params[name], grads, epoch + 1)
    return rows, params


class Optimizer:
    def __init__(self, kind: str, lr: float = 0.001, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8):
        self.kind, self.lr, self.b1, self.b2, self.eps = kind, lr, beta1, beta2, eps
        self.m = self.v = None

    def step(self, params: Params, grads, t: int) -> Params:
        arrs = params.arrays()
        if self.kind == "sgd":
            new = [w - self.lr * g for w, g in zip(arrs, grads)]
        elif self.kind == "adam":
            if self.m is None:
                self.m = [np.zeros_like(w) for w in arrs]
                self.v = [np.zeros_like(w) for w in arrs]
            new = []
            for i, (w, g) in enumerate(zip(arrs, grads)):
                self.m[i] = self.b1 * self.m[i] + (1 - self.b1) * g
                self.v[i] = self.b2 * self.v[i] + (1 - self.b2) * g * g
                mh = self.m[i] / (1 - self.b1 ** t)
                vh = self.v[i] / (1 - self.b2 ** t)
                new.append(w - self.lr * mh / (np.sqrt(vh) + self.eps))
        else:
            raise ValueError(f"unknown optimizer {self.kind!r}")
        return Params(*new)


def train_in_order(batches: DataFrame, partitions: list[int], states: dict[str, tuple[Params, Optimizer]], epoch: int):
    """One epoch of mini-batch descent for several optimizers, batch after batch.

    ``batches`` (``epoch, batch, label, pixels``) is cached and sorted by epoch and
    batch, each batch whole in one partition; ``partitions`` are those of the epoch, in
    order.  A step needs the weights of the step before, so partitions take turns: a
    task goes through its own batches, and the next one starts from its weights.
    Returns the new states, and by optimizer the loss and accuracy of each batch before its update.
    """
    sc = batches.sparkSession.sparkContext
    figures = {name: [] for name in states}
    for partition in partitions:
        bc = sc.broadcast(states)

        def run(frames, bc=bc):
            now, seen = dict(bc.value), {name: [] for name in bc.value}

            def step(pdf):
                x, y = _batch_arrays(pdf)
                for name, (params, optimizer) in now.items():
                    sums = _totals(x, y, np.ones(len(y), dtype=bool), params)
                    seen[name].append((sums[1] / len(y), sums[2] / len(y)))
                    arrays = params.arrays()
                    grads = np.split(sums[6:] / len(y), np.cumsum([a.size for a in arrays])[:-1])
                    now[name] = optimizer.step(params, [g.reshape(a.shape) for g, a in zip(grads, arrays)], epoch + 1), optimizer

            open_batch = None
            for pdf in frames:
                for _, part in pdf[pdf["epoch"] == epoch].groupby("batch"):
                    # a batch may go on in the next frame
                    if open_batch is not None and open_batch["batch"].iloc[0] == part["batch"].iloc[0]:
                        part = pd.concat([open_batch, part])
                    elif open_batch is not None:
                        step(open_batch)
                    open_batch = part
            if open_batch is not None:
                step(open_batch)
            yield pd.DataFrame({"result": [pickle.dumps((now, seen))]})

        trained = batches.select("epoch", "batch", "label", "pixels").mapInPandas(run, "result binary").rdd
        states, seen = pickle.loads(sc.runJob(trained, list, [partition])[0]["result"])
        bc.unpersist()
        for name, found in seen.items():
            figures[name] += found
    return states, figures


def _train_group(shapes: list[tuple], optimizer: str, lr: float, epoch: int, state: list[np.ndarray], x: np.ndarray, y: np.ndarray, batch: np.ndarray):
    """Train a copy of the shared state on the batches of one group, in order.

    Returns the new state and the sums over batches of their mean loss and accuracy before the update.
    """
    params, step = Params(*(w.copy() for w in state[:4])), Optimizer(optimizer, lr)
    if optimizer == "adam":
        step.m, step.v = [m.copy() for m in state[4:8]], [v.copy() for v in state[8:]]
    loss = accuracy = 0.0
    for b in np.unique(batch):
        part = batch == b
        sums = _totals(x[part], y[part], np.ones(part.sum(), dtype=bool), params)
        n = sums[0]
        loss, accuracy = loss + sums[1] / n, accuracy + sums[2] / n
        grads = [g.reshape(s) for g, s in zip(np.split(sums[6:] / n, np.cumsum([math.prod(s) for s in shapes])[:-1]), shapes)]
        params = step.step(params, grads, epoch + 1)
    return [*params.arrays(), *(step.m or []), *(step.v or [])], loss, accuracy


def train_groups(groups: DataFrame, states: dict[str, list[np.ndarray]], epoch: int, lr: float) -> dict[str, tuple]:
    """One epoch of several optimizers: every group of batches trains on its own, side by side.

    ``groups``: ``grp, batch, label, pixels``.  Returns per optimizer the average
    of the groups' states, weighted by images, and the mean loss and accuracy of
    the batches.  Groups are added up in lanes and these per optimizer, so that no task
    receives one state per group and the driver receives one per optimizer.
    """
    bc = groups.sparkSession.sparkContext.broadcast(states)

    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        # rows arrive in any order; sums must not depend on it
        pdf = pdf.sort_values(["batch", "place"])
        (x, y), batch = _batch_arrays(pdf), pdf["batch"].to_numpy()
        out = []
        for name, state in bc.value.items():
            new, loss, accuracy = _train_group([w.shape for w in state[:4]], name, lr, epoch, state, x, y, batch)
            sums = np.concatenate([[len(y), len(np.unique(batch)), loss, accuracy], *(len(y) * w.ravel() for w in new)])
            out.append((name, int(math.isqrt(int(pdf["grp"].iloc[0]))), sums.tobytes()))
        return pd.DataFrame(out, columns=["optimizer", "lane", "sums"])

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(b) for b in sorted(pdf["sums"]))
        return pd.DataFrame({"optimizer": pdf["optimizer"][:1], "lane": pdf["lane"][:1], "sums": [total.tobytes()]})

    schema = "optimizer string, lane int, sums binary"
    lanes = groups.groupBy("grp").applyInPandas(train, schema).groupBy("optimizer", "lane").applyInPandas(add, schema)
    rows = lanes.groupBy("optimizer").applyInPandas(add, schema).collect()
    bc.unpersist()
    out = {}
    for name, state in states.items():
        total = sum(np.frombuffer(r["sums"]) for r in sorted(rows) if r["optimizer"] == name)
        images, batches, loss, accuracy = total[:4]
        parts = np.split(total[4:] / images, np.cumsum([w.size for w in state])[:-1])
        out[name] = [p.reshape(w.shape) for p, w in zip(parts, state)], loss / batches, accuracy / batches
    return out


def train_parallel(images: DataFrame, batches: DataFrame, start: Params, optimizers: list[str], epochs: int,
                   lr: float = 0.001, group_batches: int = 8):
    """Train on mini-batches in parallel: groups of batches start each epoch from shared weights, which are averaged after it.

    ``images``: ``shard, position, split, label, pixels``; ``batches``: ``epoch,
    shard, position, batch`` of the 'train' images.  Returns the curves,
    rows of (optimizer, epoch, mean_loss, mean_accuracy, test_loss, test_accuracy),
    and the final weights by optimizer.  One job trains all groups of an epoch, and
    the number of machines changes nothing.  Without training images there are no rows.
    """
    train = images.where("split = 'train'").drop("split")
    test = images.where("split = 'test'").select("split", "label", "pixels")
    states = {name: start.arrays() + ([np.zeros_like(w) for w in start.arrays() * 2] if name == "adam" else []) for name in optimizers}
    rows = []
    if train.isEmpty():
        return rows, {name: start for name in optimizers}
    for epoch in range(epochs):
        dealt = (batches.where(F.col("epoch") == epoch).join(train, ["shard", "position"])
                 .select(F.floor(F.col("batch") / group_batches).cast("int").alias("grp"), "batch", F.struct("shard", "position").cast("string").alias("place"), "label", "pixels"))
        found = train_groups(dealt, states, epoch, lr)
        states = {name: f[0] for name, f in found.items()}
        for (name, (state, loss, accuracy)), sums in zip(found.items(), full_batch_pass(test, [Params(*s[:4]) for s in states.values()])):
            n, test_loss, hits = map(float, sums[3:6])
            rows.append((name, epoch, float(loss), float(accuracy), *((test_loss / n, hits / n) if n else (None, None))))
    return rows, {name: Params(*state[:4]) for name, state in states.items()}
