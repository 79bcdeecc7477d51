"""Status of training runs while their batch log arrives.

The stream counts each log row once and keeps one small total per batch of a run,
however late its rows come.  Every micro-batch appends the totals that changed;
since totals only grow, a micro-batch repeated after a failure does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = ("run_id", "optimizer", "epoch", "batch")


def batch_totals(log: DataFrame) -> DataFrame:
    """Rows, losses and their sum per batch of a run; the state of a run is spread over its batches."""
    rows = log.select("log_id", "run_id", F.lower("optimizer").alias("optimizer"), "epoch", "batch", "loss").dropDuplicates(["log_id"])
    # NaN minus itself is NaN, and so is an infinity minus itself
    bad = F.isnan(F.col("loss") - F.col("loss"))
    return rows.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("n"), F.count("loss").alias("losses"), F.sum("loss").alias("loss"), F.count_if(bad).alias("bad"))


def watch_runs(log: DataFrame, table_path: str, checkpoint: str):
    """Start (or resume) following a streamed log; returns the StreamingQuery."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(table_path)

    return (batch_totals(log).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
            .trigger(availableNow=True).start())


def run_status(totals: DataFrame) -> DataFrame:
    """One row per run and optimizer from the appended totals: progress, best epoch, first divergence.

    An epoch with a NaN or infinite loss cannot be the best.  Equal mean losses, to
    12 decimals, go to the earlier epoch.
    """
    newest = totals.groupBy(*BATCH).agg(F.max_by(F.struct("losses", "loss", "bad"), "n").alias("t")).select(*BATCH, "t.*")
    epochs = newest.groupBy("run_id", "optimizer", "epoch").agg(
        F.max("batch").alias("last_batch"), F.count(F.when(F.col("epoch").isNotNull(), F.col("batch"))).alias("n_batches"),
        F.min(F.when(F.col("bad") > 0, F.col("batch"))).alias("bad_batch"), F.sum("bad").alias("bad"),
        (F.sum("loss") / F.nullif(F.sum("losses"), F.lit(0))).alias("mean"))
    competes = (F.col("bad") == 0) & F.col("mean").isNotNull() & F.col("epoch").isNotNull()
    best = F.min(F.when(competes, F.struct(F.round("mean", 12).alias("r"), "epoch", "mean")))
    diverged = F.min(F.when(F.col("bad") > 0, F.struct("epoch", F.col("bad_batch").alias("batch"))))
    last = F.max(F.when(F.col("epoch").isNotNull(), F.struct("epoch", "last_batch")))
    runs = epochs.groupBy("run_id", "optimizer").agg(last.alias("last"), F.sum("n_batches").alias("n_batches"), best.alias("best"), diverged.alias("diverged"))
    return runs.select("run_id", "optimizer", F.col("last.epoch").alias("last_epoch"), "last.last_batch", "n_batches", F.col("best.epoch").alias("best_epoch"),
                       F.col("best.mean").alias("best_loss"), F.col("diverged.epoch").alias("diverged_epoch"), F.col("diverged.batch").alias("diverged_batch"))
