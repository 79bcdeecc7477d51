"""Word-list files (stop words, dictionaries)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trove.functions.text import strip_ws


def clean_word_list(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct non-blank lines, stripped of white space, case kept: ``word``."""
    return (
        lines.select(strip_ws(F.col(line_col)).alias("word"))
        .filter(F.col("word").isNotNull() & (F.col("word") != ""))
        .distinct()
    )
