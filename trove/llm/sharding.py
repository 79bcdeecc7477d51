"""Reproducible shuffle of a table into shards by a keyed permutation of its row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trove.session import read_table

ROUNDS = 6
ROWS_PER_BUCKET = 100_000


def shuffled_position(row: Column, rows: int, seed: int = 0) -> Column:
    """Place of row number ``row`` (0 to ``rows - 1``) in the shuffled order of ``rows`` rows.

    A Feistel network permutes the numbers below ``a * b``, the smallest such
    product of near-equal factors that holds all rows.  A number that lands
    outside the table is permuted again until it lands inside (cycle walking).
    The numbers outside are fewer than ``a``, so hardly any walk takes a second
    step; one that took more than 40 would raise an error.
    """
    a = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    b = max(1, -(-rows // a))
    walk = min(a * b - rows + 1, 40)

    def one_round(half: Column, r: Column) -> Column:
        left, right = half["l"], half["r"]
        moved = F.struct(F.pmod(left + F.pmod(F.xxhash64(right, r, F.lit(seed)), F.lit(a)), F.lit(a)).alias("l"), right.alias("r"))
        other = F.struct(left.alias("l"), F.pmod(right + F.pmod(F.xxhash64(left, r, F.lit(seed)), F.lit(b)), F.lit(b)).alias("r"))
        return F.when(r % 2 == 0, moved).otherwise(other)

    def permuted(x: Column) -> Column:
        halves = F.struct(F.floor(x / b).cast("long").alias("l"), F.pmod(x, F.lit(b)).cast("long").alias("r"))
        return F.reduce(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, one_round, lambda h: h["l"] * b + h["r"])

    def step(x: Column, k: Column) -> Column:
        return F.when((k > 0) & (x < rows), x).otherwise(permuted(x))

    def inside(x: Column) -> Column:
        return F.when(x < rows, x).otherwise(F.raise_error(F.lit("a row number left the table")).cast("long"))

    return F.reduce(F.sequence(F.lit(0), F.lit(walk - 1)), row.cast("long"), step, inside)


def numbered(rows: DataFrame, key: list[str], name: str, total: int) -> DataFrame:
    """Add global row numbers from 0 in the order of (hash of ``key``, ``key``).

    The hash deals the rows into buckets of bounded size; a bucket's rows are
    numbered on their own and shifted by the number of rows before it.  The table
    of shifts has one row per bucket, under one for 50,000 rows, so it is broadcast.
    """
    bits = max(0, math.ceil(math.log2(max(total, 1) / ROWS_PER_BUCKET)))
    h = F.xxhash64(*key)
    kept = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), h.alias("h"),
                       (F.shiftrightunsigned(h, 64 - bits) if bits else F.lit(0).cast("long")).alias("bucket"), *[F.col(k).alias(f"key{i}") for i, k in enumerate(key)])
    before = (kept.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before")))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("h", *[f"key{i}" for i in range(len(key))])) - 1
    fields = [F.col("row")[c].alias(c) for c in rows.columns if c != name]
    return kept.withColumn("place", place).join(F.broadcast(before), "bucket").select(*fields, (F.col("before") + F.col("place")).alias(name))


def shard_rows(rows: DataFrame, key: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (a place within the shard, from 0 without gaps).

    Shard sizes differ by one row at most, and another seed gives another
    shuffle.  ``key`` must tell the rows apart; rows with equal keys (nulls count
    as equal) share their places among themselves in any order.  Existing columns
    named ``shard``, ``slot`` or ``row_number`` are replaced, all others stay.
    An empty table stays empty.
    """
    total = rows.count()
    position = shuffled_position(F.col("row_number"), total, seed)
    placed = numbered(rows, key, "row_number", total).withColumn("slot", position)
    return placed.withColumn("shard", F.pmod("slot", F.lit(shards)).cast("int")).withColumn("slot", F.floor(F.col("slot") / shards).cast("long"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shuffled shards of equal row counts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, ["doc_id"], 16, seed=20).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
