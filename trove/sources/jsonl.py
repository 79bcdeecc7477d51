"""JSON-lines split files to a labelled corpus.

Input: one row per line (``file, line_no, line``), e.g. from ``spark.read.text``
with the file path attached.  Only lines that are exactly one strict JSON
object are used: double quotes only, nothing after the closing brace, and no
other JSON value (array, string, number, null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trove.functions.text import strip_ws

SPLIT_ORDER = ("train", "dev", "test")


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``file, line``.  (Line numbers need a per-file order,
    which ``read.text`` does not keep across splits; sources that need them
    should record them when the files are staged.)"""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def parse_strict_object(line: Column, fields) -> Column:
    """Struct of ``fields`` (all strings; numbers and literals keep their JSON
    text) when ``line`` is one strict JSON object, else NULL.

    Spark's JSON reader accepts trailing text after the first value, so the
    line must parse both as the only element of ``[line]`` and as the first of
    two fields of an object: text after the closing brace, a second value or a
    non-object fails one of the two.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))
    arr = F.from_json(F.concat(F.lit("["), line, F.lit("]")), schema, options)
    closed = F.from_json(F.concat(F.lit('{"line":'), line, F.lit(',"end":1}')), "line string, end int", options).getField("end")
    starts_obj = line.startswith("{")
    return F.when(starts_obj & (closed == 1) & (F.size(arr) == 1) & arr.getItem(0).isNotNull(), arr.getItem(0))


def split_of(file_col: Column) -> Column:
    """``train`` / ``dev`` / ``test`` from a file name such as ``.../train.json``."""
    return F.regexp_replace(F.substring_index(file_col, "/", -1), r"\.json$", "")


def topic_lines_to_records(lines: DataFrame, label_field: str = "label_desc", text_field: str = "sentence",
                           test_label: str = "unknown", extra=()) -> DataFrame:
    """Parsed records ``split, file, line_no, label, text`` and the ``extra``
    columns of ``lines``, before deduplication.

    Blank and malformed lines are skipped.  A null, missing or empty label
    drops the row in train and dev, and becomes ``test_label`` in test.  A
    missing or null text becomes ''.
    """
    from trove.functions.text import normalize_text

    s = strip_ws(F.col("line"))
    obj = parse_strict_object(s, [label_field, text_field])
    recs = lines.select(
        split_of(F.col("file")).alias("split"),
        "file",
        F.col("line_no").cast("int").alias("line_no"),
        obj.alias("obj"),
        *extra,
    ).filter(F.col("obj").isNotNull())
    label = F.col("obj").getField(label_field)
    empty_label = label.isNull() | (label == "")
    text = normalize_text(F.coalesce(F.col("obj").getField(text_field), F.lit("")), strip_newlines=False)
    out = recs.select(
        "split",
        "file",
        "line_no",
        F.when(empty_label & (F.col("split") == "test"), F.lit(test_label)).otherwise(label).alias("label"),
        text.alias("text"),
        *extra,
    )
    return out.filter(F.col("label").isNotNull() & (F.col("label") != ""))
