"""Batch-facing wrappers of the streaming jobs: run the stream over the
exports until it has caught up, then read its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.plans.messages import LABEL_SQL
from trove.plans.text_pipeline import stop_list
from trove.session import fresh_path, read_table, table_path
from trove.streaming import messages as stream
from trove.streaming import spam_filter, training_runs


def ingest_messages(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    base = run_dir or fresh_path(spark, "message-stream")
    q = stream.ingest_corpus(spark, table_path(folder, "messages"), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return stream.read_corpus_table(spark, f"{base}/table")


def daily_message_counts(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    base = run_dir or fresh_path(spark, "message-daily")
    q = stream.daily_counts(spark, table_path(folder, "messages"), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return stream.read_daily_counts(spark, f"{base}/table")


def late_message_counts(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Messages per event day and label that arrived within a week after the day."""
    base = run_dir or fresh_path(spark, "message-late")
    stream.late_counts(spark, table_path(folder, "messages"), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return stream.read_late_counts(spark, f"{base}/table")


# the same result stated in SQL (DuckDB)
LATE_MESSAGE_COUNTS_SQL = f"""
SELECT CAST(sent_at AS DATE) AS day, {LABEL_SQL} AS label, count(DISTINCT msg_id) AS n
FROM messages WHERE {LABEL_SQL} <> '' AND ingested_at < CAST(sent_at AS DATE) + INTERVAL 8 DAY
GROUP BY ALL
"""


def filter_new_messages(spark: SparkSession, folder: str, since: str = "2025-07-01", run_dir: str | None = None) -> DataFrame:
    """Fit the spam model on the messages before ``since``, save it, and label all later ones as a stream."""
    base = run_dir or fresh_path(spark, "spam-filter")
    stops = stop_list(spark, folder)
    start = F.to_timestamp_ntz(F.lit(f"{since} 00:00:00"))
    spam_filter.save_model(read_table(spark, folder, "messages").where(F.col("ingested_at") < start), stops, f"{base}/model")
    new = stream.message_stream(spark, table_path(folder, "messages")).where(F.col("ingested_at") >= start)
    spam_filter.filter_stream(spark, new, stops, f"{base}/model", f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")


def watch_training_runs(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Status of every training run, from the batch log read as a stream."""
    base = run_dir or fresh_path(spark, "training-runs")
    log = stream.message_stream(spark, table_path(folder, "batch_log"))
    training_runs.watch_runs(log, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return training_runs.run_status(spark.read.parquet(f"{base}/table"))


# the same result stated in SQL (DuckDB)
TRAINING_RUN_STATUS_SQL = """
WITH l AS (SELECT DISTINCT ON (log_id) run_id, lower(optimizer) AS optimizer, epoch, batch, loss FROM batch_log),
e AS (SELECT run_id, optimizer, epoch, avg(loss) AS mean FROM l GROUP BY ALL HAVING bool_and(isfinite(loss))),
b AS (SELECT run_id, optimizer, arg_min(epoch, (round(mean, 12), epoch)) AS best_epoch,
             arg_min(mean, (round(mean, 12), epoch)) AS best_loss FROM e GROUP BY ALL),
d AS (SELECT run_id, optimizer, min((epoch, batch)) AS bad FROM l WHERE NOT isfinite(loss) GROUP BY ALL),
r AS (SELECT run_id, optimizer, max((epoch, batch)) AS last, count(DISTINCT (epoch, batch)) AS n_batches FROM l GROUP BY ALL)
SELECT r.run_id, r.optimizer, last[1] AS last_epoch, last[2] AS last_batch, n_batches, best_epoch, best_loss,
       bad[1] AS diverged_epoch, bad[2] AS diverged_batch
FROM r LEFT JOIN b ON b.run_id IS NOT DISTINCT FROM r.run_id AND b.optimizer IS NOT DISTINCT FROM r.optimizer
       LEFT JOIN d ON d.run_id IS NOT DISTINCT FROM r.run_id AND d.optimizer IS NOT DISTINCT FROM r.optimizer
"""
