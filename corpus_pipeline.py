"""From raw documents to token files: the corpus operators in sequence.

``STAGES`` names the steps; each takes ``(spark, docs, folder)`` and returns the
documents it keeps, the last one an index of the written token files.
``run(spark, folder)`` applies them to ``<folder>/documents.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trove.llm import decontamination, language_id, mixing, near_dedup, token_files
from trove.llm.columns import one_row_each
from trove.llm.encoding import read_tokenizer
from trove.session import cut_lineage, fresh_path, read_table

#: Documents so much alike count as copies in a training corpus.
NEAR_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach.

    Documents without a letter go, and those that every language codes far worse than nearly all labelled ones.
    """
    model = language_id.fit(docs.select("text", "lang"))
    return language_id.predict(docs, model).where("lang_pred <> 'und' and not strange").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, which are at least ``NEAR_PERCENT`` % alike.

    Of rows that repeat a ``doc_id`` one stays.
    """
    copies = cut_lineage(near_dedup.near_duplicates(docs, NEAR_PERCENT).where("not kept").select("doc_id"))
    return one_row_each(docs.join(copies, "doc_id", "left_anti").select(*docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold passages of ``<folder>/benchmark.parquet``."""
    found = decontamination.benchmark_overlaps(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep, cut or leave out documents so that sources reach their target weights.

    Of rows that repeat a ``doc_id`` one is mixed; rows without one are left out.
    """
    docs = one_row_each(docs.where("doc_id is not null"))
    return mixing.mixed_documents(docs, mixing.mix_sources(docs, [3, 1, 2], seed=4))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and list the documents in them."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(docs, path, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    return token_files.token_index(spark, path)


STAGES = [
    ("language_id", known_language),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmark),
    ("source_mix", mixed),
    ("token_files", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"stage-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
