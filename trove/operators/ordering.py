"""Total orders over whole tables without a single-partition window.

:func:`global_position` range-partitions by the order keys, sorts within
partitions, numbers rows locally and adds the row counts of the earlier
partitions (a table with one row per partition).  The numbered copy is
checkpointed so partition layout and numbering are fixed before the offsets
are applied.  :func:`running_totals` uses the same layout for cumulative sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trove.session import cut_lineage

_LOCAL_BITS = 33


def _numbered(df: DataFrame, order_cols, n_parts: int | None) -> DataFrame:
    spark = df.sparkSession
    n = n_parts or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    mid = F.monotonically_increasing_id()
    numbered = ranged.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__local", mid - F.shiftleft(F.spark_partition_id().cast("bigint"), _LOCAL_BITS)
    )
    return cut_lineage(numbered)


def global_position(df: DataFrame, order_cols, out: str = "position", base: int = 0,
                    n_parts: int | None = None) -> DataFrame:
    """Adds ``out``: the row's place in the total order ``order_cols``
    (which must be a total order: end with a unique key), starting at ``base``."""
    staged = _numbered(df, order_cols, n_parts)
    counts = staged.groupBy("__pid").agg(F.count("*").alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    return (
        staged.join(F.broadcast(offsets), "__pid")
        .withColumn(out, (F.col("__off") + F.col("__local") + F.lit(base)).cast("bigint"))
        .drop("__pid", "__local", "__off")
    )


def running_totals(df: DataFrame, order_cols, array_col: str, out: str) -> DataFrame:
    """Element-wise cumulative sum of a fixed-width array column down the rows
    in ``order_cols`` order (inclusive of the current row)."""
    staged = _numbered(df, order_cols, None)
    width = staged.select(F.max(F.size(array_col))).collect()[0][0] or 0
    cols = [F.col(array_col)[i] for i in range(width)]
    part = staged.groupBy("__pid").agg(*[F.sum(c).alias(f"__s{i}") for i, c in enumerate(cols)])
    wprev = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: totals of all earlier partitions
    offs = part.select("__pid", *[F.coalesce(F.sum(f"__s{i}").over(wprev), F.lit(0.0)).alias(f"__o{i}") for i in range(width)])
    wrun = Window.partitionBy("__pid").orderBy("__local").rowsBetween(Window.unboundedPreceding, 0)
    runs = staged.join(F.broadcast(offs), "__pid")
    runs = runs.withColumn(out, F.array(*[F.col(f"__o{i}") + F.sum(cols[i]).over(wrun) for i in range(width)]))
    return runs.drop("__pid", "__local", *[f"__o{i}" for i in range(width)])


def sort_key_ci(col) -> Column:
    """Case-insensitive key: Unicode lower case, compared by code point."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def sorted_positions(df: DataFrame, keys, out: str = "position") -> DataFrame:
    """1-based positions of a multi-key sort; each key a Column with its direction."""
    return global_position(df, keys, out=out, base=1)


def sort_entries(arr: Column, value_field: str, key_field: str) -> Column:
    """Array of structs ordered by ``value_field`` ascending (NULL last), ties by ``key_field``."""
    def cmp(a, b):
        av, bv = a[value_field], b[value_field]
        return (
            F.when(av.isNull() & bv.isNull(), F.lit(0))
            .when(av.isNull(), F.lit(1))
            .when(bv.isNull(), F.lit(-1))
            .when(av < bv, F.lit(-1))
            .when(av > bv, F.lit(1))
            .when(a[key_field] < b[key_field], F.lit(-1))
            .when(a[key_field] > b[key_field], F.lit(1))
            .otherwise(F.lit(0))
        )
    return F.array_sort(arr, cmp)


def top_n_per_group(df: DataFrame, group_cols, order_cols, n: int, salt_buckets: int = 64) -> DataFrame:
    """Rows ranking ``<= n`` within each group by ``order_cols`` (a total order).

    Two phases keep a hot group from landing whole in one task: first the top
    ``n`` per (group, salt), then the top ``n`` of those survivors per group.
    For small ``n`` Spark also plans a partial group limit before each shuffle.
    """
    group_cols = list(group_cols)
    # deterministic salt from the row's own values
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns if c not in group_cols]), F.lit(salt_buckets))
    w1 = Window.partitionBy(*group_cols, "__salt").orderBy(*order_cols)
    stage = (
        df.withColumn("__salt", salt)
        .withColumn("__rn", F.row_number().over(w1))
        .filter(F.col("__rn") <= n)
        .drop("__rn", "__salt")
    )
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return stage.withColumn("__rn", F.row_number().over(w2)).filter(F.col("__rn") <= n).drop("__rn")
