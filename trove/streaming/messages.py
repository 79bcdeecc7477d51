"""Streaming ingestion of message exports.

The jobs read a folder (or file pattern) of parquet exports as a stream in
file order, keep their progress and state in a checkpoint folder, and can be
stopped and restarted at any point without losing or doubling rows:

* :func:`ingest_corpus` keeps one normalised row per ``msg_id``.  Duplicates
  are removed by streaming deduplication state keyed by ``msg_id`` (no
  watermark, since re-deliveries may arrive at any delay), and the parquet
  file sink commits each micro-batch exactly once through its metadata log.
* :func:`daily_counts` counts distinct messages per event day and label,
  updating earlier days when late rows arrive.  Each micro-batch writes the
  full (small) result as a new version folder; readers take the newest.
* :func:`late_counts` counts the same with bounded lateness, so that the state
  of old days is dropped.

For very large key sets, set ``spark.sql.streaming.stateStore.providerClass``
to the RocksDB provider so deduplication state lives off-heap.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.functions.text import normalize_label, normalize_text

MESSAGE_COLUMNS = ("msg_id", "source", "label", "text", "lang", "sent_at", "ingested_at")


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The exports at a path or pattern as a stream."""
    schema = spark.read.parquet(source).schema
    r = spark.readStream.schema(schema)
    if not re.search(r"[*?{\[]", source):
        # the file source takes a folder or a glob, but not a single file; a
        # one-name alternation is a glob that matches exactly this file or folder
        head, name = source.rstrip("/").rsplit("/", 1)
        source = f"{head}/{{{name}}}"
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(source)


def corpus_rows(stream: DataFrame) -> DataFrame:
    """Accepted, normalised corpus rows (works on streams and tables alike)."""
    lab = normalize_label("label")
    return stream.select(
        "msg_id", "source", lab.alias("label"), normalize_text(F.col("text")).alias("text_n"), "text",
        "lang", "sent_at", "ingested_at",
    ).filter(F.col("label").isin("ham", "spam") & F.col("text").isNotNull()).select(
        "msg_id", "source", "label", F.col("text_n").alias("text"), "lang", "sent_at", "ingested_at"
    )


def ingest_corpus(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the ingestion stream; returns the StreamingQuery."""
    rows = corpus_rows(message_stream(spark, source, max_files_per_trigger)).dropDuplicates(["msg_id"])
    w = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(table_path)


def read_corpus_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table (the file sink's log lists only committed files)."""
    return spark.read.parquet(table_path).select(*MESSAGE_COLUMNS)


def count_rows(stream: DataFrame) -> DataFrame:
    """Distinct messages per (event day, label); rows without sent_at or label are left out."""
    lab = normalize_label("label")
    ok = stream.select("msg_id", F.to_date("sent_at").alias("day"), lab.alias("label")).filter(
        F.col("day").isNotNull() & F.col("label").isNotNull() & (F.col("label") != "")
    )
    return ok.dropDuplicates(["msg_id"]).groupBy("day", "label").agg(F.count("*").alias("n"))


def daily_counts(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the counting stream; returns the StreamingQuery."""
    agg = count_rows(message_stream(spark, source, max_files_per_trigger))

    def write_version(batch: DataFrame, batch_id: int) -> None:
        # replaying a batch id after a restart rewrites the same version
        batch.write.mode("overwrite").parquet(f"{table_path}/v={batch_id:012d}")

    w = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_version)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Newest complete version of the daily counts."""
    t = spark.read.parquet(table_path)
    latest = t.agg(F.max("v").alias("v"))
    return t.join(F.broadcast(latest), "v").select("day", "label", F.col("n").cast("bigint"))


def late_count_rows(stream: DataFrame, late_days: int = 7, disorder: str = "7 days") -> DataFrame:
    """Distinct messages per (arrival day, event day, label) that arrived in time.

    An event day closes ``late_days`` days after it ends.  Each row's own arrival
    time decides whether it counts, so the cut into micro-batches has no influence.
    State is kept per arrival time: once the stream is ``disorder`` past it, the
    ids and counts of that time are dropped, and with the last of them a closed
    day.  Re-deliveries carry their first arrival time and meet it in the state.
    """
    rows = stream.select("msg_id", F.to_date("sent_at").alias("day"), normalize_label("label").alias("label"),
                         F.col("ingested_at").cast("timestamp").alias("at"), F.to_date("ingested_at").alias("arrived"))
    in_time = rows.where("label <> ''").where(F.col("arrived") <= F.date_add("day", late_days))
    counted = (in_time.withWatermark("at", disorder).dropDuplicates(["msg_id", "at"])
               .groupBy(F.window("at", "1 day"), "day", "label").agg(F.count(F.lit(1)).alias("n")))
    return counted.select(F.col("window.start").alias("arrived"), "day", "label", "n")


def late_counts(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                max_files_per_trigger: int | None = None, late_days: int = 7):
    """Start (or resume) counting with bounded lateness; returns the StreamingQuery.

    Micro-batches append the counts that changed.  Counts only grow, so a batch
    that is repeated after a failure does no harm.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        # a few rows for each day that changed
        batch.repartition(1).write.mode("append").parquet(table_path)

    rows = late_count_rows(message_stream(spark, source, max_files_per_trigger), late_days)
    return (rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
            .trigger(availableNow=True).start())


def read_late_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Newest count of every (event day, label)."""
    newest = spark.read.parquet(table_path).groupBy("arrived", "day", "label").agg(F.max("n").alias("n"))
    return newest.groupBy("day", "label").agg(F.sum("n").alias("n"))
