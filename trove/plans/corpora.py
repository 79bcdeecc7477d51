"""Corpus preparation jobs: zipped message lines, JSON-lines splits, word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.operators import corpus
from trove.session import cut_lineage, fresh_path, read_table
from trove.sources.archives import sms_lines_to_corpus
from trove.sources.csv_io import write_corpus_csv
from trove.sources.jsonl import SPLIT_ORDER, topic_lines_to_records
from trove.sources.wordlists import clean_word_list


def sms_corpus(spark: SparkSession, folder: str, member_suffix: str = "textmsgcorpus",
               out_dir: str | None = None) -> DataFrame:
    """Accepted lines of the corpus member of every archive, written as CSV (label, text)."""
    lines = read_table(spark, folder, "sms_raw")
    out = cut_lineage(sms_lines_to_corpus(lines, member_suffix))
    write_corpus_csv(out.select("label", "text"), out_dir or fresh_path(spark, "sms-corpus"))
    return out


def _split_rank() -> "F.Column":
    order = F.create_map(*[x for i, s in enumerate(SPLIT_ORDER) for x in (F.lit(s), F.lit(i))])
    return F.coalesce(order[F.col("split")], F.lit(len(SPLIT_ORDER)))


def topic_corpus(spark: SparkSession, folder: str, include_test: bool = False, merged: bool = True,
                 out_dir: str | None = None) -> DataFrame:
    """Labelled corpus from JSON-lines splits, deduplicated on (label, text).

    ``merged``: one corpus of all used splits, first occurrence by split
    (train, dev, test), file, line.  Otherwise each split is deduplicated on
    its own and written to its own folder.
    """
    recs = topic_lines_to_records(read_table(spark, folder, "topic_lines"))
    allowed = [s for s in SPLIT_ORDER if include_test or s != "test"]
    recs = recs.filter(F.col("split").isin(*allowed)).withColumn("__sr", _split_rank())
    keys = ("label", "text") if merged else ("split", "label", "text")
    kept = corpus.dedup_keep_first(recs.select("label", "text", "split", "file", "line_no", "__sr"),
                                   keys=keys, order=("__sr", "file", "line_no"), count_col=None)
    cols = ["label", "text", "split", "file", "line_no"] if merged else ["split", "label", "text", "file", "line_no"]
    out = cut_lineage(kept.select(*cols))
    path = out_dir or fresh_path(spark, "topic-corpus")
    if merged:
        write_corpus_csv(out.select("label", "text"), path)
    else:
        write_corpus_csv(out.select("split", "label", "text"), path, by="split")
    return out


def topic_splits_merged(spark: SparkSession, folder: str) -> DataFrame:
    return topic_corpus(spark, folder, include_test=False, merged=True)


def topic_splits_separate(spark: SparkSession, folder: str) -> DataFrame:
    return topic_corpus(spark, folder, include_test=True, merged=False)


def stopword_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stripped, non-blank stop-word lines (case kept)."""
    return clean_word_list(read_table(spark, folder, "stopwords"))


# the same result stated in SQL (DuckDB); the trimmed characters are Python's white space
STOPWORD_WORDS_SQL = """
SELECT DISTINCT trim(line, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)
                         ||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)
                         ||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)
                         ||chr(8239)||chr(8287)||chr(12288)) AS word
FROM stopwords
EXCEPT SELECT ''
"""
