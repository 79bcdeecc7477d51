"""Corpus-level operators: document selection, label handling, deduplication, counts."""

from __future__ import annotations

from pyspark.sql import Window, DataFrame
from pyspark.sql import functions as F

from trove.functions.text import normalize_label


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key where repeated keys are exact copies (re-deliveries).

    Hash-partitions by ``key``; later per-document aggregates keyed by it reuse
    that partitioning without another shuffle.  Rows are dealt out before they are
    merged: else each task would first sort all that it reads, whole texts included.
    """
    return df.repartition(key).dropDuplicates([key])


def labelled_documents(messages: DataFrame, classes=("ham", "spam"), id_col: str = "msg_id",
                       keep=("text",)) -> DataFrame:
    """Distinct documents with non-null text whose normalised label is in ``classes``."""
    lab = normalize_label("label")
    df = messages.select(id_col, lab.alias("label"), *keep).filter(
        F.col("text").isNotNull() & F.col("label").isin(*classes)
    )
    return distinct_by_key(df, id_col)


def accepted_messages(messages: DataFrame, extra=()) -> DataFrame:
    """Distinct messages with non-null text and a label that is not empty after stripping;
    the label is stripped and lower-cased."""
    df = messages.select(
        "msg_id", normalize_label("label").alias("label"), "text", *extra
    ).filter(F.col("text").isNotNull() & F.col("label").isNotNull() & (F.col("label") != ""))
    return distinct_by_key(df, "msg_id")


def drop_incomplete(corpus: DataFrame, cols=("label", "text")) -> DataFrame:
    """Rows with every column of ``cols`` present, cast to string."""
    out = corpus.na.drop(subset=list(cols))
    for c in cols:
        out = out.withColumn(c, F.col(c).cast("string"))
    return out


def resolve_missing_labels(corpus: DataFrame, allow_empty: bool = False, fill: str = "unknown") -> DataFrame:
    """A null or empty label drops the row, or becomes ``fill`` when allowed."""
    lab = F.nullif(F.col("label"), F.lit(""))
    if allow_empty:
        return corpus.withColumn("label", F.coalesce(lab, F.lit(fill)))
    return corpus.withColumn("label", lab).filter(F.col("label").isNotNull())


def filter_classes(corpus: DataFrame, classes) -> DataFrame:
    """Label allow-list; an empty list keeps everything."""
    return corpus.filter(F.col("label").isin(*list(classes))) if classes else corpus


def bound_text_length(corpus: DataFrame, min_chars: int = 2, max_chars: int | None = None) -> DataFrame:
    """Truncate to ``max_chars`` code points (0/None: none), then drop shorter than ``min_chars``."""
    out = corpus
    if max_chars:
        out = out.withColumn("text", F.substring("text", 1, int(max_chars)))
    return out.filter(F.char_length("text") >= int(min_chars))


def class_counts(corpus: DataFrame, by=()) -> DataFrame:
    """Rows per label within each ``by`` group, with group totals and a grand
    total (label / group NULL), via ``rollup``."""
    return corpus.rollup(*by, "label").agg(F.count("*").alias("n"))


def dedup_keep_first(df: DataFrame, keys=("label", "text"), order=("ingested_at", "msg_id"),
                     count_col: str | None = "copies") -> DataFrame:
    """First occurrence per ``keys`` by ``order``; optionally the number of rows sharing the keys.

    ``min(struct(order..., row))`` is a mergeable aggregate, so a key held by a
    third of all rows is combined map-side instead of being sorted in one task.
    """
    keys = list(keys)
    other = [c for c in df.columns if c not in keys]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__v_{c}") for c in other]))
    aggs = [first.alias("__first")]
    if count_col:
        aggs.append(F.count("*").alias(count_col))
    g = df.groupBy(*keys).agg(*aggs)
    sel = [F.col(k) for k in keys] + [F.col(f"__first.__v_{c}").alias(c) for c in other]
    if count_col:
        sel.append(F.col(count_col))
    return g.select(*sel)


def label_codes(rows: DataFrame) -> DataFrame:
    """``label, n, code``: codes by descending frequency, ties by label."""
    n = rows.groupBy("label").agg(F.count("*").alias("n"))
    # one row per distinct label: a small ordered window
    w = Window.orderBy(F.col("n").desc(), F.col("label").asc())
    return n.select("label", "n", (F.row_number().over(w) - 1).cast("int").alias("code"))
