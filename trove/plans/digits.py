"""Jobs over IDX digit files: decoding, epoch batches, a fixed network's
evaluation and gradient, and SGD/Adam training curves."""

from __future__ import annotations

import math

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.operators import neural, sampling
from trove.session import cut_lineage, fresh_path, read_table
from trove.sources.csv_io import write_table_csv
from trove.sources.idx import decode_idx, inconsistent_shards

#: Batches that one task trains on before it hands the weights on.
PARTITION_BATCHES = 1000


def digit_images(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled 784-pixel vector per image complete in both files."""
    return decode_idx(read_table(spark, folder, "digit_files"))


def decode_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Decoded images; shards whose counts or lengths disagree are reported."""
    files = read_table(spark, folder, "digit_files")
    write_table_csv(inconsistent_shards(files).drop("content"), f"{out_dir or fresh_path(spark, 'idx')}/inconsistent",
                    single_file=True)
    return decode_idx(files)


def epoch_batch_table(spark: SparkSession, folder: str, epochs: int = 3, batch_size: int = 128,
                      seed: int = 42) -> DataFrame:
    train = digit_images(spark, folder).filter(F.col("split") == "train").select("shard", "position")
    return sampling.epoch_batches(train, ["shard", "position"], epochs, batch_size, seed).select(
        "epoch", "shard", "position", "batch")


def fixed_network_eval(spark: SparkSession, folder: str) -> DataFrame:
    imgs = digit_images(spark, folder)
    return neural.evaluate(imgs, neural.fixed_params()).select("shard", "position", "label", "pred", "p_true", "loss")


def fixed_network_gradient(spark: SparkSession, folder: str) -> DataFrame:
    train = digit_images(spark, folder).filter(F.col("split") == "train")
    return neural.gradient_table(train, neural.fixed_params())


def train_compare(spark: SparkSession, folder: str, epochs: int = 3, batch_size: int = 128, lr: float = 0.001,
                  seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Per (optimizer, epoch): mean batch loss and accuracy (measured before
    each update), last batch loss and test accuracy after the epoch."""
    imgs = cut_lineage(digit_images(spark, folder))
    train = imgs.filter(F.col("split") == "train")
    test = imgs.filter(F.col("split") == "test").persist(StorageLevel.MEMORY_AND_DISK)
    batches = sampling.epoch_batches(train.select("shard", "position"), ["shard", "position"], epochs, batch_size, seed)
    batches = cut_lineage(batches)
    n_batches = batches.select("epoch", "batch").distinct().count()
    data = (batches.join(train, ["shard", "position"])
            .repartitionByRange(max(1, math.ceil(n_batches / PARTITION_BATCHES)), "epoch", "batch")
            .sortWithinPartitions("epoch", "batch", "shard", "position")
            .select("epoch", "batch", "label", "pixels").persist(StorageLevel.MEMORY_AND_DISK))
    places = sorted(tuple(r) for r in data.select("epoch", F.spark_partition_id()).distinct().collect())
    rows = []
    states = {name: (neural.init_params(seed), neural.Optimizer(name, lr)) for name in ("sgd", "adam")}
    for e in range(epochs):
        # bias correction counts epochs (t = epoch + 1), not steps
        states, figures = neural.train_in_order(data, [p for epoch, p in places if epoch == e], states, e)
        for name, found in figures.items():
            ev = neural.evaluate(test, states[name][0]).agg(F.avg((F.col("pred") == F.col("label")).cast("double"))).collect()[0][0]
            losses, accs = [float(f[0]) for f in found], [float(f[1]) for f in found]
            rows.append((name, e, sum(losses) / len(losses) if losses else None, sum(accs) / len(accs) if accs else None,
                         losses[-1] if losses else None, ev))
    data.unpersist()
    test.unpersist()
    out = spark.createDataFrame(rows, "optimizer string, epoch int, mean_loss double, mean_accuracy double, "
                                      "last_loss double, test_accuracy double")
    write_table_csv(out, f"{out_dir or fresh_path(spark, 'mlp-curves')}/curves", single_file=True)
    return out


def train_full_batch(spark: SparkSession, folder: str, epochs: int = 20, lr: float = 0.001, out_dir: str | None = None) -> DataFrame:
    """Loss and accuracy per epoch of the fixed start network, trained on all
    images at once with SGD and with Adam.

    Writes the ``curves`` and the final ``weights`` (``optimizer, block, i, value``,
    ``i`` counting row by row) below ``out_dir``.
    """
    images = digit_images(spark, folder).select("split", "label", "pixels").persist(StorageLevel.MEMORY_AND_DISK)
    rows, params = neural.train_full_batch(images, neural.fixed_params(), ["sgd", "adam"], epochs, lr)
    images.unpersist()
    names = "loss double, accuracy double, test_loss double, test_accuracy double"
    return _written(spark, rows, names, params, out_dir or fresh_path(spark, "mlp-full-batch"))


def train_parallel(spark: SparkSession, folder: str, epochs: int = 10, batch_size: int = 128, lr: float = 0.001,
                   seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Curves of the fixed start network, trained on mini-batches in groups of eight that run side by side.

    Weights are shared again after every epoch.  Writes the ``curves`` and the
    final ``weights`` like :func:`train_full_batch`.
    """
    images = digit_images(spark, folder).select("shard", "position", "split", "label", "pixels").persist(StorageLevel.MEMORY_AND_DISK)
    batches = cut_lineage(sampling.epoch_batches(images.where("split = 'train'").select("shard", "position"), ["shard", "position"], epochs, batch_size, seed))
    rows, params = neural.train_parallel(images, batches, neural.fixed_params(), ["sgd", "adam"], epochs, lr)
    images.unpersist()
    names = "mean_loss double, mean_accuracy double, test_loss double, test_accuracy double"
    return _written(spark, rows, names, params, out_dir or fresh_path(spark, "mlp-parallel"))


def _written(spark: SparkSession, rows: list, names: str, params: dict[str, neural.Params], out: str) -> DataFrame:
    """Write the curves and final weights of a training run, and return the curves."""
    curves = spark.createDataFrame(rows, f"optimizer string, epoch int, {names}")
    write_table_csv(curves, f"{out}/curves", single_file=True)
    weights = pd.concat([pd.DataFrame({"optimizer": name, "block": block, "i": range(a.size), "value": a.ravel()})
                         for name, p in params.items() for block, a in zip(("W1", "b1", "W2", "b2"), p.arrays())])
    spark.createDataFrame(weights, "optimizer string, block string, i int, value double").write.parquet(f"{out}/weights")
    return curves
