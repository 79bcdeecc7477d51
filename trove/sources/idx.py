"""IDX digit files (big-endian headers, uint8 payload) to labelled pixel vectors.

Input: one row per file (``shard, kind, content``) as read with
``binaryFile``.  Headers are checked and decoded with column expressions; each
images file is cut into fixed-size records by a generator over positions, so a
shard is spread over rows without Python; only the final byte-to-number
conversion of each 784-byte record runs in an Arrow-batched UDF (NumPy).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGES_MAGIC = 2051
LABELS_MAGIC = 2049


def be_u32(content: Column, offset: int) -> Column:
    """Big-endian unsigned 32-bit integer at a 0-based byte offset."""
    return F.conv(F.hex(F.substring(content, offset + 1, 4)), 16, 10).cast("bigint")


def idx_headers(files: DataFrame) -> DataFrame:
    """Header fields and consistency of each shard:
    ``shard, img_magic, n_images, rows, cols, img_bytes, lbl_magic, n_labels, lbl_bytes,
    complete_images, complete_labels, n_usable, ok_magic, consistent``."""
    c = F.col("content")
    imgs = files.filter(F.col("kind") == "images").select(
        "shard",
        be_u32(c, 0).alias("img_magic"),
        be_u32(c, 4).alias("n_images"),
        be_u32(c, 8).alias("rows"),
        be_u32(c, 12).alias("cols"),
        F.octet_length(c).cast("bigint").alias("img_bytes"),
    )
    lbls = files.filter(F.col("kind") == "labels").select(
        "shard",
        be_u32(c, 0).alias("lbl_magic"),
        be_u32(c, 4).alias("n_labels"),
        F.octet_length(c).cast("bigint").alias("lbl_bytes"),
    )
    h = imgs.join(lbls, "shard", "full_outer")
    rec = F.col("rows") * F.col("cols")
    complete_images = F.least(F.col("n_images"), F.floor((F.col("img_bytes") - 16) / F.greatest(rec, F.lit(1))))
    complete_labels = F.least(F.col("n_labels"), F.col("lbl_bytes") - 8)
    return h.select(
        "*",
        F.greatest(complete_images, F.lit(0)).cast("bigint").alias("complete_images"),
        F.greatest(complete_labels, F.lit(0)).cast("bigint").alias("complete_labels"),
    ).select(
        "*",
        F.least("complete_images", "complete_labels").alias("n_usable"),
        ((F.col("img_magic") == IMAGES_MAGIC) & (F.col("lbl_magic") == LABELS_MAGIC)
         & (F.col("img_bytes") >= 16) & (F.col("lbl_bytes") >= 8)).alias("ok_magic"),
        ((F.col("n_images") == F.col("n_labels"))
         & (F.col("complete_images") == F.col("n_images"))
         & (F.col("complete_labels") == F.col("n_labels"))).alias("consistent"),
    )


@F.pandas_udf(T.ArrayType(T.ShortType()))
def bytes_to_u8_array(col: pd.Series) -> pd.Series:
    """Binary record to an array of its bytes as unsigned values (0-255)."""
    return pd.Series([None if b is None else np.frombuffer(b, dtype=np.uint8).astype(np.int16) for b in col])


def decode_idx(files: DataFrame, strict: bool = True) -> DataFrame:
    """One row per image complete in both files: ``shard, position, split, label, pixels``.

    With ``strict``, a wrong magic number raises an error when evaluated.
    """
    hdr = idx_headers(files)
    if strict:
        hdr = hdr.withColumn(
            "n_usable",
            F.when(~F.col("ok_magic"), F.raise_error(F.concat(F.lit("bad IDX header in shard "), F.col("shard"))))
            .otherwise(F.col("n_usable")),
        )
    hdr = hdr.select("shard", "n_usable", "rows", "cols")
    imgs = files.filter(F.col("kind") == "images").select("shard", F.col("content").alias("img"))
    lbls = files.filter(F.col("kind") == "labels").select("shard", F.col("content").alias("lbl"))
    joined = hdr.filter(F.col("n_usable") > 0).join(imgs, "shard").join(lbls, "shard")
    # records are cut inside one generator so the file bytes are not copied per row
    records = joined.select(
        "shard",
        F.posexplode(
            F.expr(
                "transform(sequence(0, cast(n_usable as int) - 1), i -> named_struct("
                "'pixels', substring(img, 17 + i * rows * cols, rows * cols), "
                "'label', cast(conv(hex(substring(lbl, 9 + i, 1)), 16, 10) as int)))"
            )
        ).alias("position", "r"),
    )
    return records.select(
        "shard",
        F.col("position").cast("int").alias("position"),
        F.substring_index("shard", "-", 1).alias("split"),
        F.col("r.label").alias("label"),
        bytes_to_u8_array(F.col("r.pixels")).alias("pixels"),
    )


def inconsistent_shards(files: DataFrame) -> DataFrame:
    """Shards whose header counts, file lengths or magic numbers disagree."""
    return idx_headers(files).filter(~F.col("consistent") | ~F.col("ok_magic") | F.col("consistent").isNull())
