"""Training curves from a per-batch training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.operators.corpus import distinct_by_key
from trove.session import read_table


def training_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Per (run, epoch): batches present, mean loss (IEEE: NaN wins, then
    infinities), mean accuracy and the loss of the highest batch present.
    Re-delivered rows (same log_id) count once; arrival order does not matter."""
    log = distinct_by_key(read_table(spark, folder, "batch_log"), "log_id")
    return log.groupBy("run_id", "epoch").agg(
        F.min(F.lower("optimizer")).alias("optimizer"),
        F.countDistinct("batch").alias("n_batches"),
        F.avg("loss").alias("mean_loss"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.max_by("loss", "batch").alias("last_loss"),
    ).select("run_id", F.col("epoch").cast("int"), "optimizer", F.col("n_batches").cast("bigint"),
             "mean_loss", "mean_accuracy", "last_loss")


# the same result stated in SQL (DuckDB)
TRAINING_CURVES_SQL = """
WITH l AS (SELECT DISTINCT * FROM batch_log)
SELECT run_id, epoch, min(lower(optimizer)) AS optimizer, count(DISTINCT batch) AS n_batches,
       avg(loss) AS mean_loss, avg(accuracy) AS mean_accuracy, arg_max(loss, batch) AS last_loss
FROM l GROUP BY run_id, epoch
"""
