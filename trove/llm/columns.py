"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(rows: DataFrame, name: str) -> DataFrame:
    """Keep the planner from copying a costly column into every expression that uses it."""
    return rows.select(*[c for c in rows.columns if c != name], F.explode(F.array(name)).alias(name))


def one_row_each(docs: DataFrame) -> DataFrame:
    """Keep one row for each ``doc_id``, the one whose text has the smallest hash; rows without ``doc_id`` stay.

    Only rows that repeat a ``doc_id`` are moved and merged, in parts before the shuffle.
    """
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and doc_id is not null").select("doc_id")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    merged = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(row, F.xxhash64("text")).alias("kept"))
    return docs.join(repeated, "doc_id", "left_anti").select(row.alias("kept")).unionByName(merged.select("kept")).select("kept.*")
