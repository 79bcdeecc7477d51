"""Corpus CSV sink and source.

Writes UTF-8 CSV with a header, every field quoted and quotes escaped by
doubling, white space untouched; reads it back with a declared schema in
multi-line mode, so LF/CRLF, commas, doubled quotes, BOM, NUL, empty strings
and texts such as ``NA`` survive the round trip exactly.  Output is written in
parallel, one file per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE_OPTS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Empty fields must read back as '' rather than NULL, so the reader's null
# marker is a string that cannot occur in text fields.
_NULL_MARKER = "\u0001\u0002null\u0002\u0001"

_READ_OPTS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": _NULL_MARKER,
    "mode": "FAILFAST",
}


def write_corpus_csv(df: DataFrame, path: str, by: str | None = None, mode: str = "overwrite") -> str:
    """Write a corpus folder of CSV files; ``by`` gives one sub-folder per value (e.g. split)."""
    w = df.write.mode(mode).options(**_WRITE_OPTS)
    if by:
        w = w.partitionBy(by)
    w.csv(path)
    return path


def read_corpus_csv(spark: SparkSession, path: str, schema: str = "label string, text string") -> DataFrame:
    """Read a header CSV corpus with quoted, multi-line text and a declared schema."""
    return spark.read.schema(schema).options(**_READ_OPTS).csv(path)


def write_table_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Run outputs (predictions, reports, metrics).  ``single_file`` is only for
    tables whose size is bounded by the number of classes."""
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").options(**_WRITE_OPTS).csv(path)
    return path


def scan_feature_csv(spark: SparkSession, path: str, label_col: str | None = None) -> DataFrame:
    """Header CSV whose first column is a row name, last the label, the rest
    numeric features: ``row_name, features array<double>, label``.
    Column names may contain dots, so columns are addressed by position."""
    raw = spark.read.option("header", "true").csv(path)
    cols = raw.columns
    renamed = raw.toDF(*[f"c{i}" for i in range(len(cols))])
    feats = [F.col(f"c{i}").cast("double") for i in range(1, len(cols) - 1)]
    return renamed.select(
        F.col("c0").alias("row_name"), F.array(*feats).alias("features"),
        F.col(f"c{len(cols) - 1}").alias(label_col or "label"),
    )
