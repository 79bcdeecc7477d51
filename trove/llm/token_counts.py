"""Token counts of the sections of documents, from one encoding of the whole text."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.llm.encoding import OffsetEncoder, encoder, read_tokenizer
from trove.session import read_table


def section_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count the tokens of each section of each text.

    ``docs``: ``doc_id``, ``text`` and ``section_chars``, the length of each
    section in characters; sections follow each other from the text's start, and
    what they leave over belongs to the last.
    Returns ``doc_id``, ``section`` (from 0), ``n_tokens`` and ``crossing``: how
    many of these tokens reach into a later section.  A token belongs to the
    section of its first character, so the counts of a document add up to the
    tokens of its whole text.  A null or empty text, or one without sections,
    gives no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_of = encoder(OffsetEncoder, tokenizer).spans
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = part.column(2)
                cuts, chars = lists.offsets.to_numpy(), lists.values.to_numpy()
                owner, section, tokens, crossing = [], [], [], []
                for i, spans in enumerate(spans_of(part.column(1).to_pylist())):
                    width = chars[cuts[i]:cuts[i + 1]]
                    own = np.cumsum(width) - width
                    first = np.searchsorted(own, spans[:, 0], side="right") - 1
                    last = np.maximum(np.searchsorted(own, spans[:, 1] - 1, side="right") - 1, first)
                    owner.append(np.full(len(own), i))
                    section.append(np.arange(len(own)))
                    tokens.append(np.bincount(first, minlength=len(own)))
                    crossing.append(np.bincount(first[last > first], minlength=len(own)))
                if owner:
                    columns = [pa.array(np.concatenate(x).astype(np.int32)) for x in (section, tokens, crossing)]
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(np.concatenate(owner))), *columns],
                                                     names=["doc_id", "section", "n_tokens", "crossing"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    filled = docs.select("doc_id", F.col("text").cast("string"), F.col("section_chars").cast("array<long>")).where(
        "text <> '' and size(section_chars) > 0")
    return filled.mapInArrow(run, f"doc_id {kind}, section int, n_tokens int, crossing int")


def with_lines(docs: DataFrame) -> DataFrame:
    """Make each line of the text, with its line break, a section."""
    return docs.select("doc_id", "text", F.transform(F.split("text", "\n", -1), lambda t: F.char_length(t) + 1).alias("section_chars"))


def count_line_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document of the whole table."""
    tokenizer = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return section_tokens(with_lines(read_table(spark, folder, "documents")), tokenizer)
