"""Jobs over files in class folders (``news_files``): manifest, corpus, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.operators import corpus
from trove.session import cut_lineage, fresh_path, read_table
from trove.sources import files
from trove.sources.csv_io import write_corpus_csv, write_table_csv

NEWS_ROOT = "/corpora/newsroot"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news_files").select("path", "modified_at", "content")


def news_manifest(spark: SparkSession, folder: str, root: str = NEWS_ROOT) -> DataFrame:
    """Every file under the root with depth, byte size and modification time."""
    return files.file_manifest(_files(spark, folder), root)


def news_corpus(spark: SparkSession, folder: str, root: str = NEWS_ROOT, exts=(".txt",), classes=(),
                min_chars: int = 2, max_chars: int | None = None, limit_per_class: int | None = None,
                encoding: str = "utf-8") -> DataFrame:
    """Labelled corpus ``path, label, text`` from the class folders."""
    return files.folders_to_corpus(_files(spark, folder), root, exts, classes, min_chars, max_chars,
                                   limit_per_class, encoding)


def news_corpus_job(spark: SparkSession, folder: str, out_dir: str | None = None, **params) -> DataFrame:
    """Builds the corpus once, writes it as CSV (label, text) and the kept rows
    per label and in total, and returns the corpus."""
    out = out_dir or fresh_path(spark, "news-corpus")
    kept = cut_lineage(news_corpus(spark, folder, **params))
    write_corpus_csv(kept.select("label", "text"), f"{out}/corpus")
    write_table_csv(corpus.class_counts(kept), f"{out}/class_counts", single_file=True)
    return kept


def news_shares(spark: SparkSession, folder: str, root: str = NEWS_ROOT) -> DataFrame:
    """Bytes per class folder and their share of all class-folder bytes."""
    return files.class_folder_shares(_files(spark, folder), root)


def class_folder_of(path_col, root: str = NEWS_ROOT):
    return files.class_of(F.col(path_col), root)


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)

NEWS_MANIFEST_SQL = f"""
SELECT path, CAST(len(string_split(substr(path, {len(NEWS_ROOT) + 2}), '/')) AS INTEGER) AS depth,
       CAST(octet_length(content) AS BIGINT) AS size, modified_at
FROM news_files WHERE starts_with(path, '{NEWS_ROOT}/')
"""

NEWS_SHARES_SQL = f"""
WITH f AS (SELECT split_part(substr(path, {len(NEWS_ROOT) + 2}), '/', 1) AS label, octet_length(content) AS b
           FROM news_files WHERE starts_with(path, '{NEWS_ROOT}/') AND contains(substr(path, {len(NEWS_ROOT) + 2}), '/')),
g AS (SELECT label, count(*) AS files, sum(b) AS bytes FROM f GROUP BY label)
SELECT label, files, CAST(bytes AS BIGINT) AS bytes,
       CASE WHEN sum(bytes) OVER () > 0 THEN round_even(100.0 * bytes / sum(bytes) OVER (), 1) END AS pct
FROM g
"""
