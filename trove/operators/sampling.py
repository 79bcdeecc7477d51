"""Repeatable sampling: random and stratified splits, k folds, epoch batches.

Every draw is ``h = md5_u32(seed ':' id)``, so results do not depend on
partitioning, row order or engine.  Ranks within a group use
:func:`rank_by_hash`: rows are bucketed by the top bits of ``h`` (uniform), a
small (group x bucket) count table gives each bucket's offset, and only rows
inside one bucket are sorted together.  No window spans a whole class.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trove.functions.hashing import U32, seeded_md5_u32


def in_test_share(id_col: str, test_size: float = 0.2, seed: int = 42) -> Column:
    """Whether a row's hash lies in the test share: ``h(seed:id) < test_size * 2^32``, not rounded."""
    return seeded_md5_u32(seed, id_col) < F.lit(float(test_size * U32))


def random_split(df: DataFrame, id_col: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: ``test`` when ``h(seed:id) < test_size * 2^32``; approximate sizes."""
    return df.withColumn("split", F.when(in_test_share(id_col, test_size, seed), "test").otherwise("train"))


def rank_by_hash(df: DataFrame, group_cols, hash_col: str, tie_cols, bits: int = 16, copies: str | None = None) -> DataFrame:
    """Adds ``__rank``: 0-based rank within ``group_cols`` by ``(hash_col, *tie_cols)``.

    ``hash_col`` must be a uniform unsigned 32-bit value.  Buckets are its top
    ``bits`` bits, so each sort covers about ``rows / 2^bits`` rows of a group
    (65,536 buckets by default: ~1.5 million rows per bucket at 10^11 rows).
    Where ``copies`` names a column, a row takes that many ranks and gets its first one.
    """
    group_cols = list(group_cols)
    bucket = F.shiftright(F.col(hash_col), 32 - bits) if bits > 0 else F.lit(0).cast("bigint")
    staged = df.withColumn("__bucket", bucket)
    size = F.col(copies) if copies else F.lit(1)
    counts = staged.groupBy(*group_cols, "__bucket").agg(F.sum(size).alias("__n"))
    w_off = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    # (groups x 2^bits) rows at most: a small table, broadcast back
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w_off), F.lit(0))).drop("__n")
    w_in = Window.partitionBy(*group_cols, "__bucket").orderBy(F.col(hash_col), *[F.col(c) for c in tie_cols])
    before = F.sum(size).over(w_in.rowsBetween(Window.unboundedPreceding, -1)) if copies else F.row_number().over(w_in) - 1
    ranked = staged.withColumn("__local", F.coalesce(before, F.lit(0)))
    return (
        ranked.join(F.broadcast(offsets), [*group_cols, "__bucket"])
        .withColumn("__rank", F.col("__off") + F.col("__local"))
        .drop("__bucket", "__off", "__local")
    )


def bucket_bits(rows: int, rows_per_bucket: int = 16384) -> int:
    """Hash-prefix bits so that a bucket holds about ``rows_per_bucket`` rows."""
    return max(0, min(20, math.ceil(math.log2(max(rows, 1) / rows_per_bucket))))


def class_quotas(sizes: dict, test_size: float) -> dict:
    """Test rows per class: ``T = ceil(test_size * N)`` shared by largest
    remainder (ties by label), in exact integer arithmetic."""
    n = sum(sizes.values())
    t = math.ceil(Decimal(str(test_size)) * n)
    q = {c: t * nc // n for c, nc in sizes.items()}
    extra = t - sum(q.values())
    for c in sorted(sizes, key=lambda c: (-(t * sizes[c] % n), c))[:extra]:
        q[c] += 1
    return q


def stratified_split(df: DataFrame, id_col: str, label_col: str = "label", test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Adds ``split`` with ``ceil(test_size * N)`` test rows shared among classes
    by largest remainder (ties by label); within a class the first ``q_c`` rows
    by ``(h(seed:id), id)`` are test.

    The class sizes are one row per class and are collected to compute the
    quotas exactly; the ranking itself stays distributed.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(label_col).count().collect() if r[0] is not None}
    quotas = class_quotas(sizes, test_size)
    qmap = F.create_map(*[x for c, v in quotas.items() for x in (F.lit(c), F.lit(v))])
    bits = bucket_bits(max(sizes.values(), default=0))
    ranked = rank_by_hash(df.withColumn("__h", seeded_md5_u32(seed, id_col)), [label_col], "__h", [id_col], bits)
    return ranked.withColumn(
        "split", F.when(F.col("__rank") < qmap[F.col(label_col)], "test").otherwise("train")
    ).drop("__rank", "__h")


def stratified_copies(df: DataFrame, id_col: str, label_col: str, copies: str, test_size: float = 0.2,
                      seed: int = 42) -> DataFrame:
    """Adds ``n_test``: how many of a row's ``copies`` :func:`stratified_split` puts into the test split.

    Equal rows are counted first, so a text that makes up much of a corpus is one row here.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(label_col).agg(F.sum(copies)).collect()}
    quotas = class_quotas(sizes, test_size)
    quota = F.create_map(*[x for c, v in quotas.items() for x in (F.lit(c), F.lit(v))])[F.col(label_col)]
    ranked = rank_by_hash(df.withColumn("__h", seeded_md5_u32(seed, id_col)), [label_col], "__h", [id_col],
                          bucket_bits(max(sizes.values(), default=0)), copies)
    return ranked.withColumn("n_test", F.least(F.greatest(quota - F.col("__rank"), F.lit(0)), F.col(copies))).drop("__rank", "__h")


def kfold_assign(df: DataFrame, id_col: str, n: int = 5, seed: int = 42, label_col: str | None = None,
                 out_col: str = "fold") -> DataFrame:
    """Adds ``out_col`` = rank by ``(h(seed:id), id)`` modulo ``n``, over all rows
    or within ``label_col`` (stratified)."""
    groups = [label_col] if label_col else []
    bits = bucket_bits(df.count())
    ranked = rank_by_hash(df.withColumn("__h", seeded_md5_u32(seed, id_col)), groups, "__h", [id_col], bits)
    return ranked.withColumn(out_col, F.pmod(F.col("__rank"), F.lit(n)).cast("int")).drop("__rank", "__h")


def epoch_batches(df: DataFrame, key_cols, epochs: int, batch_size: int = 128, seed: int = 42) -> DataFrame:
    """One row per (epoch, item): a fresh order per epoch by ``(h(seed:epoch:key...), key...)``,
    cut into consecutive batches: ``batch = rank div batch_size``."""
    ep = df.select(*key_cols).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    ep = ep.withColumn("__h", seeded_md5_u32(seed, "epoch", *key_cols))
    ranked = rank_by_hash(ep, ["epoch"], "__h", list(key_cols), bucket_bits(df.count()))
    return ranked.select(
        F.col("epoch").cast("int"), *key_cols, F.floor(F.col("__rank") / batch_size).cast("int").alias("batch")
    )
