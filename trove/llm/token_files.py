"""Token ids of a corpus as Parquet files that can be read in part."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trove.llm.encoding import Encoder, encoder, read_tokenizer
from trove.session import fresh_path, read_table

END_ID = 2
#: Ids take two bytes each as references into a dictionary; small row groups and
#: pages, with the page index that the writer adds, let a reader skip to some documents.
LAYOUT = {"compression": "zstd", "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20),
          "parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10), "parquet.page.row.count.limit": "1000"}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode whole texts and write ``doc_id``, ``n_tokens`` and ``token_ids`` below ``path``.

    Rows lie in ascending ``doc_id`` order (null first) over all files; equal ids
    stay next to each other.  Each document's ids end with ``end_id``; a null or
    empty text has only that.  ``tokenizer``: definition of a ``tokenizers`` file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(Encoder, tokenizer).encode
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [x + end for x in encode([t or "" for t in part.column(1).to_pylist()])]
                n = np.array([len(x) // 4 for x in ids], dtype=np.int32)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n)]).astype(np.int32), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n), lists], names=["doc_id", "n_tokens", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, f"doc_id {kind}, n_tokens int, token_ids array<int>").write.options(**LAYOUT).parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What token files hold: ``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids = lists.values.to_numpy().astype("<u4", copy=False)
            cuts = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_tokens", "file", "row")), pa.array(sums, pa.int64())],
                                             names=["doc_id", "n_tokens", "file", "row", "ids_crc32"])

    number = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")
    stored = spark.read.parquet(path)
    kind = stored.schema["doc_id"].dataType.simpleString()
    rows = (stored.select("doc_id", "n_tokens", "token_ids", number.alias("file"), F.col("_metadata.row_index").alias("row"))
            .mapInArrow(run, f"doc_id {kind}, n_tokens int, file int, row long, ids_crc32 long"))
    # one row for each file
    files = (stored.select(number.alias("file"), "n_tokens").groupBy("file").agg(F.sum("n_tokens").alias("n"))
             .select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before")))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return (rows.withColumn("inside", inside).join(F.broadcast(files), "file")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), F.col("n_tokens").cast("long"), "ids_crc32"))


def tokenize_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and list what they hold.

    The files lie in a new folder below the session's work folder;
    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer)
    return token_index(spark, path)
