"""Matrix operators on ``(id, features array<double>)`` tables and their
cell form ``(row_pos, col, value)``.

Rows are many and widths bounded, so per-row work is array expressions
(no shuffle) and per-column work is a ``posexplode`` followed by a grouped
aggregate with map-side partial aggregation.  Row positions come from
:func:`trove.operators.ordering.global_position`, which numbers rows in a
total order without a single-partition window.  NaN and NULL are handled
explicitly: Spark treats NaN as equal to NaN and larger than +inf, and
``least``/``array_min`` skip it, none of which is IEEE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trove.functions.numeric import nan_lit


def histogram(values: DataFrame, col: str, width: float = 2.0) -> DataFrame:
    """``(bin, lo, hi, n)``: ``bins = max(floor((max - min) / width), 1)`` equal bins
    over ``[min, max]``, the last closed; empty bins included."""
    stats = values.agg(F.min(col).alias("mn"), F.max(col).alias("mx")).withColumn(
        "bins", F.greatest(F.floor((F.col("mx") - F.col("mn")) / F.lit(width)), F.lit(1)).cast("int")
    ).withColumn("w", (F.col("mx") - F.col("mn")) / F.col("bins"))
    b = F.broadcast(stats)
    v = values.select(F.col(col).alias("v")).filter(F.col("v").isNotNull()).crossJoin(b)
    guess = F.when(F.col("w") > 0, F.floor((F.col("v") - F.col("mn")) / F.col("w"))).otherwise(F.lit(0))
    guess = F.least(F.greatest(guess, F.lit(0)), F.col("bins") - 1).cast("int")
    def lo_of(i):
        return F.col("mn") + i * F.col("w")

    fixed = (
        F.when(F.col("v") < lo_of(F.col("g")), F.col("g") - 1)
        .when((F.col("v") >= lo_of(F.col("g") + 1)) & (F.col("g") < F.col("bins") - 1), F.col("g") + 1)
        .otherwise(F.col("g"))
    )
    counts = v.withColumn("g", guess).select(fixed.alias("bin")).groupBy("bin").agg(F.count("*").alias("n"))
    grid = stats.select("mn", "w", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        (F.col("mn") + F.col("bin") * F.col("w")).alias("lo"),
        (F.col("mn") + (F.col("bin") + 1) * F.col("w")).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def nan_cells(arr: Column) -> Column:
    """NULL elements read as NaN."""
    return F.transform(arr, lambda x: F.coalesce(x, nan_lit()))
