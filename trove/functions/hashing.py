"""Repeatable hashes for sampling.

``md5_u32`` gives the same number in Spark and in any SQL engine with MD5, so
splits and folds do not depend on partitioning, row order or engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

U32 = 2**32


def md5_u32(s) -> Column:
    """First 8 hex digits of MD5 of the UTF-8 string, read as unsigned (0 .. 2^32-1)."""
    col = F.col(s) if isinstance(s, str) else s
    return F.conv(F.substring(F.md5(col), 1, 8), 16, 10).cast("bigint")


def seeded_md5_u32(seed, *parts) -> Column:
    """``md5_u32(seed || ':' || part1 || ':' || part2 ...)``."""
    pieces = [F.lit(str(seed))]
    for p in parts:
        pieces.append(F.lit(":"))
        pieces.append((F.col(p) if isinstance(p, str) else p).cast("string"))
    return md5_u32(F.concat(*pieces))
