"""Jobs over the score matrix (``exam_scores``): one row per student, six
scores per row.  The matrix is the rows whose array is non-null with exactly
the expected width; NULL elements read as NaN; ``row_pos`` is the 0-based
position in student_id order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.functions.numeric import nan_lit, clip, ieee_ln, nan_to_num, round_half_even
from trove.operators.matrix import nan_cells
from trove.operators.ordering import global_position, running_totals
from trove.session import read_table

WIDTH = 6


def score_matrix(spark: SparkSession, folder: str, with_pos: bool = True, extra=()) -> DataFrame:
    """``student_id, cells[, row_pos]`` of the score matrix."""
    t = read_table(spark, folder, "exam_scores")
    m = t.filter(F.col("scores").isNotNull() & (F.size("scores") == WIDTH)).select(
        "student_id", nan_cells(F.col("scores")).alias("cells"), *extra
    )
    return global_position(m, [F.col("student_id")], out="row_pos") if with_pos else m


def _not_nan(x):
    return ~F.isnan(x)


# ---------------------------------------------------------------- aggregates

def column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per column and overall: NaN count, sum, extremes, range, mean, population
    std and the positions of the extremes (flat indexes in the overall row)."""
    m = score_matrix(spark, folder)
    cells = m.select("row_pos", F.posexplode("cells").alias("col", "value"))
    cells = cells.withColumn("flat", F.col("row_pos") * WIDTH + F.col("col"))

    def stats(df, pos_expr, idx_col):
        # one aggregate: NaN cells are counted and left out of the others
        ok = ~F.isnan("value")
        v = F.when(ok, F.col("value"))
        return df.groupBy(pos_expr).agg(
            F.count_if(~ok).alias("n_nan"),
            F.sum(v).alias("sum"), F.min(v).alias("min"), F.max(v).alias("max"),
            F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"),
            F.min(F.when(ok, F.struct("value", idx_col))).getField(idx_col).alias("argmin_row"),
            F.min(F.when(ok, F.struct((-F.col("value")).alias("nv"), idx_col))).getField(idx_col).alias("argmax_row"),
        )

    per_col = stats(cells, F.col("col").alias("position"), "row_pos")
    overall = stats(cells.withColumn("__all", F.lit(None).cast("int")), F.col("__all").alias("position"), "flat")
    out = per_col.unionByName(overall)
    return out.select(
        F.col("position").cast("int"), F.col("n_nan").cast("bigint"), "sum", "min", "max",
        (F.col("max") - F.col("min")).alias("ptp"), "mean", "std",
        F.col("argmin_row").cast("bigint"), F.col("argmax_row").cast("bigint"),
    )


def row_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: NaN count and sum, extremes, range, mean, population std,
    first positions of the extremes over the non-NaN cells."""
    m = score_matrix(spark, folder, with_pos=False)
    ok = F.filter("cells", lambda x: ~F.isnan(x))
    staged = m.select("student_id", "cells", ok.alias("ok"))
    n = F.size("ok")
    s = F.aggregate("ok", F.lit(0.0), lambda a, x: a + x)
    staged = staged.select("*", n.alias("n"), s.alias("s"), F.array_min("ok").alias("mn"), F.array_max("ok").alias("mx"))
    mean = F.col("s") / F.col("n")
    staged = staged.withColumn("mean", F.when(F.col("n") > 0, mean))
    var = F.aggregate("ok", F.lit(0.0), lambda a, x: a + (x - F.col("mean")) * (x - F.col("mean"))) / F.col("n")
    has = F.col("n") > 0
    return staged.select(
        "student_id",
        (F.lit(WIDTH) - F.col("n")).cast("int").alias("n_nan"),
        F.when(has, F.col("s")).alias("sum"),
        F.when(has, F.col("mn")).alias("min"),
        F.when(has, F.col("mx")).alias("max"),
        F.when(has, F.col("mx") - F.col("mn")).alias("ptp"),
        "mean",
        F.when(has, F.sqrt(var)).alias("std"),
        F.when(has, F.array_position("cells", F.col("mn")) - 1).cast("int").alias("argmin"),
        F.when(has, F.array_position("cells", F.col("mx")) - 1).cast("int").alias("argmax"),
    )


def matrix_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, null and empty arrays, widths, cell count, raggedness, dimensions, element type."""
    t = read_table(spark, folder, "exam_scores")
    sz = F.size("scores")
    prof = t.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("scores").isNull()).alias("n_null"),
        F.count_if(F.col("scores").isNotNull() & (sz == 0)).alias("n_empty"),
        F.min(F.when(F.col("scores").isNotNull(), sz)).cast("int").alias("min_width"),
        F.max(F.when(F.col("scores").isNotNull(), sz)).cast("int").alias("max_width"),
        F.sum(F.when(F.col("scores").isNotNull(), sz).otherwise(0)).cast("bigint").alias("n_cells"),
    )
    return prof.select(
        F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"), F.col("n_empty").cast("bigint"),
        "min_width", "max_width", "n_cells", (F.col("min_width") != F.col("max_width")).alias("ragged"),
        F.lit(2).alias("ndim"), F.lit("double").alias("element_type"),
    )


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cell values in ascending order (NaN last) with counts.

    Spark groups all NaN together and orders NaN after +inf, which is the
    order wanted here."""
    t = read_table(spark, folder, "exam_scores").filter(F.col("scores").isNotNull())
    vals = t.select(F.explode("scores").alias("value")).filter(F.col("value").isNotNull())
    counts = vals.groupBy("value").agg(F.count("*").alias("n"))
    return global_position(counts, [F.col("value")], out="position").select(
        F.col("position").cast("int"), "value", "n")


def _column_means(m: DataFrame) -> DataFrame:
    """One row ``means``: per column average of non-NaN cells (NaN when none)."""
    cells = m.select(F.posexplode("cells").alias("col", "value")).filter(_not_nan(F.col("value")))
    per = cells.groupBy("col").agg(F.avg("value").alias("mean"))
    grid = m.sparkSession.range(WIDTH).select(F.col("id").cast("int").alias("col"))
    full = grid.join(per, "col", "left").select("col", F.coalesce("mean", nan_lit()).alias("mean"))
    return full.agg(F.sort_array(F.collect_list(F.struct("col", "mean"))).alias("__m")).select(
        F.col("__m.mean").alias("means"))


# ---------------------------------------------------------------- element-wise

def fill_nan(spark: SparkSession, folder: str, value: float = 0.0) -> DataFrame:
    m = score_matrix(spark, folder, with_pos=False)
    return m.select("student_id", F.transform("cells", lambda x: nan_to_num(x, value)).alias("scores"))


def impute_column_mean(spark: SparkSession, folder: str) -> DataFrame:
    m = score_matrix(spark, folder, with_pos=False)
    means = F.broadcast(_column_means(m))
    # the means table is a single row
    j = m.crossJoin(means)
    filled = F.transform("cells", lambda x, i: F.when(F.isnan(x), F.col("means")[i]).otherwise(x))
    return j.select("student_id", filled.alias("scores"))


def centered(spark: SparkSession, folder: str) -> DataFrame:
    m = score_matrix(spark, folder, with_pos=False)
    j = m.crossJoin(F.broadcast(_column_means(m)))
    return j.select("student_id", F.transform("cells", lambda x, i: x - F.col("means")[i]).alias("centered"))


def mask_clip_round(spark: SparkSession, folder: str) -> DataFrame:
    m = score_matrix(spark, folder, with_pos=False)
    return m.select(
        "student_id",
        F.transform("cells", lambda x: ~F.isnan(x) & (x >= 60)).alias("passed"),
        F.transform("cells", lambda x: clip(x, 40, 90)).alias("clipped"),
        F.transform("cells", lambda x: round_half_even(x / 8, 2)).alias("eighths"),
        F.transform("cells", lambda x: ieee_ln(x)).alias("ln_x"),
    )


def cumsums(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals across each row and down each column (NaN adds 0)."""
    m = score_matrix(spark, folder)
    m = m.withColumn("__z", F.transform("cells", lambda x: F.when(F.isnan(x), F.lit(0.0)).otherwise(x)))
    row_cum = F.transform("__z", lambda x, i: F.aggregate(F.slice(F.col("__z"), 1, i + 1), F.lit(0.0), lambda a, v: a + v))
    m = m.withColumn("row_cumsum", row_cum)
    out = running_totals(m, [F.col("row_pos")], "__z", "col_cumsum")
    return out.select("student_id", F.col("row_pos").cast("bigint"), "row_cumsum", "col_cumsum")


# ---------------------------------------------------------------- selection and layout

def select_slices(spark: SparkSession, folder: str, start: int = 7, step: int = 100, picks=(4, 0, 2)) -> DataFrame:
    m = score_matrix(spark, folder)
    rows = m.filter((F.col("row_pos") >= start) & (F.pmod(F.col("row_pos") - start, F.lit(step)) == 0))
    return rows.select(
        "student_id", "row_pos",
        F.array(*[F.col("cells")[p] for p in picks]).alias("picked"),
        F.expr(f"get(cells, cast(pmod(row_pos, {WIDTH}) as int))").alias("cell"),
    )


def reshape_transpose(spark: SparkSession, folder: str, cols: int = 3) -> DataFrame:
    m = score_matrix(spark, folder)
    c = m.select("row_pos", F.posexplode("cells").alias("col", "value"))
    flat = F.col("row_pos") * WIDTH + F.col("col")
    return c.select(
        "row_pos", F.col("col").cast("int"), "value",
        F.col("col").cast("int").alias("t_row"), F.col("row_pos").alias("t_col"),
        F.floor(flat / cols).cast("bigint").alias("r_row"), F.pmod(flat, F.lit(cols)).cast("int").alias("r_col"),
    )


def insert_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Insert 0 before column 2, drop original column 4, drop rows whose
    row_pos is a multiple of 10 and renumber."""
    m = score_matrix(spark, folder)
    inserted = F.array_insert("cells", 3, F.lit(0.0))  # 1-based: before position 2
    # original position 4 is now at 0-based 5
    deleted = F.filter(inserted, lambda x, i: i != 5)
    kept = m.filter(F.pmod("row_pos", F.lit(10)) != 0)
    new_pos = F.col("row_pos") - (F.floor(F.col("row_pos") / 10) + 1)
    return kept.select("student_id", new_pos.cast("bigint").alias("new_pos"), deleted.alias("scores"))


def insert_vectors(spark: SparkSession, folder: str, row=(11, 22, 33, 44, 55, 66, 77), every: int = 100, at: int = 1) -> DataFrame:
    """Insert each row's position before column 1, then ``row`` before every row
    whose position modulo ``every`` is ``at``, and renumber.  Inserted rows have no student."""
    m = score_matrix(spark, folder)
    inserted_before = F.floor((F.col("row_pos") + every - 1 - at) / every)
    here = F.pmod("row_pos", F.lit(every)) == at
    new = F.struct((F.col("row_pos") + inserted_before).alias("new_pos"), F.lit(None).cast("bigint").alias("student_id"),
                   F.array(*[F.lit(float(v)) for v in row]).alias("scores"))
    own = F.struct((F.col("row_pos") + inserted_before + here.cast("int")).alias("new_pos"), F.col("student_id").cast("bigint").alias("student_id"),
                   F.array_insert("cells", 2, F.col("row_pos").cast("double")).alias("scores"))
    return m.select(F.explode(F.when(here, F.array(new, own)).otherwise(F.array(own))).alias("r")).select("r.*")


def pick_rows(matrix: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of a score matrix that ``requests`` (``request, row_pos``) asks for;
    a position may be asked for any number of times, and one that does not exist gives nothing."""
    return requests.join(matrix, "row_pos").select("request", "row_pos", "student_id", F.col("cells").alias("scores"))


def split_and_stack(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    if WIDTH % parts:
        raise ValueError("width not divisible by the number of parts")
    m = score_matrix(spark, folder)
    w = WIDTH // parts
    blocks = F.array(*[F.struct(F.lit(p).alias("part"), F.slice("cells", p * w + 1, w).alias("values")) for p in range(parts)])
    return m.select("row_pos", "student_id", F.explode(blocks).alias("b")).select(
        F.col("b.part").cast("int").alias("part"), "row_pos", "student_id", F.col("b.values").alias("values"))


def concat_rows(spark: SparkSession, folder: str, first: str = "c2024a", second: str = "c2025a") -> DataFrame:
    m = score_matrix(spark, folder, with_pos=False, extra=("cohort",)).filter(F.col("cohort").isin(first, second))
    m = m.withColumn("__o", F.when(F.col("cohort") == first, 0).otherwise(1))
    out = global_position(m, [F.col("__o"), F.col("student_id")], out="new_pos")
    return out.select("new_pos", "student_id", "cohort", F.col("cells").alias("scores"))


def concat_columns(spark: SparkSession, folder: str) -> DataFrame:
    left = score_matrix(spark, folder, with_pos=False)
    right = left.select("student_id", F.transform("cells", lambda x: nan_to_num(x, 0.0)).alias("filled"))
    j = left.join(right, "student_id")
    return j.select("student_id", F.concat("cells", "filled").alias("wide"))


def cell_updates(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """Overwrite cell 1 with 100 and cells 3-4 with 0 in every ``every``-th row."""
    m = score_matrix(spark, folder)
    patch_rows = m.filter(F.pmod("row_pos", F.lit(every)) == 0).select("student_id")
    cells = [(1, 100.0)] + [(j, 0.0) for j in range(3, 5)]
    patches = patch_rows.select(
        "student_id",
        F.map_from_entries(F.array(*[F.struct(F.lit(j).alias("k"), F.lit(v).alias("v")) for j, v in cells])).alias("patch"),
    )
    j = m.join(patches, "student_id", "left")
    upd = F.transform("cells", lambda x, i: F.coalesce(F.col("patch")[i], x))
    return j.select("student_id", F.when(F.col("patch").isNull(), F.col("cells")).otherwise(upd).alias("scores"))


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)

_MATRIX_SQL = f"""
SELECT student_id, cohort, list_transform(scores, lambda x: coalesce(x, 'NaN'::DOUBLE)) AS cells,
       row_number() OVER (ORDER BY student_id) - 1 AS row_pos
FROM exam_scores WHERE scores IS NOT NULL AND len(scores) = {WIDTH}
"""

INSERT_VECTORS_SQL = f"""
WITH m AS ({_MATRIX_SQL}),
r AS (SELECT row_pos, 1 AS own, student_id, [cells[1], CAST(row_pos AS DOUBLE)] || cells[2:] AS scores FROM m
      UNION ALL
      SELECT row_pos, 0, NULL, [11.0, 22.0, 33.0, 44.0, 55.0, 66.0, 77.0]::DOUBLE[] FROM m WHERE row_pos % 100 = 1)
SELECT row_number() OVER (ORDER BY row_pos, own) - 1 AS new_pos, student_id, scores FROM r
"""

MATRIX_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE scores IS NULL) AS n_null,
       count(*) FILTER (WHERE scores IS NOT NULL AND len(scores) = 0) AS n_empty,
       CAST(min(len(scores)) AS INTEGER) AS min_width, CAST(max(len(scores)) AS INTEGER) AS max_width,
       CAST(coalesce(sum(len(scores)), 0) AS BIGINT) AS n_cells, min(len(scores)) <> max(len(scores)) AS ragged,
       2 AS ndim, 'double' AS element_type
FROM exam_scores
"""

VALUE_COUNTS_SQL = """
WITH c AS (SELECT unnest(scores) AS value FROM exam_scores WHERE scores IS NOT NULL),
g AS (SELECT value, count(*) AS n FROM c WHERE value IS NOT NULL GROUP BY value)
SELECT CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS position, value, n FROM g
"""

SELECT_SLICES_SQL = f"""
WITH m AS ({_MATRIX_SQL})
SELECT student_id, row_pos, [cells[5], cells[1], cells[3]] AS picked, cells[row_pos % {WIDTH} + 1] AS cell
FROM m WHERE row_pos >= 7 AND (row_pos - 7) % 100 = 0
"""

RESHAPE_TRANSPOSE_SQL = f"""
WITH m AS ({_MATRIX_SQL}),
c AS (SELECT row_pos, CAST(generate_subscripts(cells, 1) - 1 AS INTEGER) AS col, unnest(cells) AS value FROM m)
SELECT row_pos, col, value, col AS t_row, row_pos AS t_col,
       (row_pos * {WIDTH} + col) // 3 AS r_row, CAST((row_pos * {WIDTH} + col) % 3 AS INTEGER) AS r_col
FROM c
"""

INSERT_DELETE_SQL = f"""
WITH m AS ({_MATRIX_SQL})
SELECT student_id, row_pos - (row_pos // 10 + 1) AS new_pos,
       [cells[1], cells[2], 0.0, cells[3], cells[4], cells[6]] AS scores
FROM m WHERE row_pos % 10 <> 0
"""

CONCAT_ROWS_SQL = f"""
WITH m AS ({_MATRIX_SQL})
SELECT row_number() OVER (ORDER BY CASE WHEN cohort = 'c2024a' THEN 0 ELSE 1 END, student_id) - 1 AS new_pos,
       student_id, cohort, cells AS scores
FROM m WHERE cohort IN ('c2024a', 'c2025a')
"""

FILL_NAN_SQL = f"""
WITH m AS ({_MATRIX_SQL})
SELECT student_id, list_transform(cells, lambda x: CASE WHEN isnan(x) THEN 0.0 ELSE x END) AS scores FROM m
"""

CONCAT_COLUMNS_SQL = f"""
WITH m AS ({_MATRIX_SQL})
SELECT student_id, list_concat(cells, list_transform(cells, lambda x: CASE WHEN isnan(x) THEN 0.0 ELSE x END)) AS wide
FROM m
"""

SPLIT_AND_STACK_SQL = f"""
WITH m AS ({_MATRIX_SQL}), p AS (SELECT unnest([0, 1, 2]) AS part)
SELECT CAST(part AS INTEGER) AS part, row_pos, student_id, cells[2 * part + 1 : 2 * part + 2] AS values
FROM m CROSS JOIN p
"""

CELL_UPDATES_SQL = f"""
WITH m AS ({_MATRIX_SQL})
SELECT student_id, CASE WHEN row_pos % 50 = 0
    THEN [cells[1], 100.0, cells[3], 0.0, 0.0, cells[6]] ELSE cells END AS scores
FROM m
"""

_MEANS_SQL = f"""
WITH m AS ({_MATRIX_SQL}),
c AS (SELECT CAST(generate_subscripts(cells, 1) AS INTEGER) AS col, unnest(cells) AS value FROM m),
g AS (SELECT unnest(range(1, {WIDTH} + 1)) AS col),
a AS (SELECT col, avg(value) FILTER (WHERE NOT isnan(value)) AS mean FROM c GROUP BY col),
r AS (SELECT list(coalesce(a.mean, 'NaN'::DOUBLE) ORDER BY g.col) AS means FROM g LEFT JOIN a ON a.col = g.col)
"""

IMPUTE_COLUMN_MEAN_SQL = _MEANS_SQL + f"""
, mm AS ({_MATRIX_SQL})
SELECT student_id, list_transform(list_zip(cells, means), lambda p: CASE WHEN isnan(p[1]) THEN p[2] ELSE p[1] END) AS scores
FROM mm CROSS JOIN r
"""

CENTERED_SQL = _MEANS_SQL + f"""
, mm AS ({_MATRIX_SQL})
SELECT student_id, list_transform(list_zip(cells, means), lambda p: p[1] - p[2]) AS centered
FROM mm CROSS JOIN r
"""

ROW_STATS_SQL = f"""
WITH m AS ({_MATRIX_SQL}),
f AS (SELECT student_id, cells, list_filter(cells, lambda x: NOT isnan(x)) AS ok FROM m)
SELECT student_id, CAST({WIDTH} - len(ok) AS INTEGER) AS n_nan,
  CASE WHEN len(ok) > 0 THEN list_sum(ok) END AS sum, list_min(ok) AS min, list_max(ok) AS max,
  list_max(ok) - list_min(ok) AS ptp, list_avg(ok) AS mean,
  CASE WHEN len(ok) > 0 THEN sqrt(list_sum(list_transform(ok, lambda x: (x - list_avg(ok)) * (x - list_avg(ok)))) / len(ok)) END AS std,
  CAST(list_position(cells, list_min(ok)) - 1 AS INTEGER) AS argmin,
  CAST(list_position(cells, list_max(ok)) - 1 AS INTEGER) AS argmax
FROM f
"""
