"""Dense vector transforms on ``(id, features array<double>)`` tables:
standardisation, PCA projection, element-wise combination.

Statistics are per-position aggregates (``posexplode`` + grouped aggregate,
combined map-side); only parameter-sized results (means, deviations, a d x d
covariance) reach the driver, where the eigen decomposition of the small
covariance matrix runs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_moments(df: DataFrame, col: str = "features") -> list[tuple[float, float]]:
    """``[(mean, population std), ...]`` per position."""
    st = (
        df.select(F.posexplode(col).alias("pos", "x"))
        .groupBy("pos")
        .agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
        .orderBy("pos")
        .collect()
    )
    return [(r["m"], r["s"]) for r in st]


def standardize_with(df: DataFrame, moments, col: str = "features", out: str = "z") -> DataFrame:
    """``(x - mean) / std`` per position, a zero std replaced by 1."""
    means = F.array(*[F.lit(float(m)) for m, _ in moments])
    stds = F.array(*[F.lit(float(s) if s else 1.0) for _, s in moments])
    z = F.zip_with(F.zip_with(F.col(col), means, lambda x, m: x - m), stds, lambda d, s: d / s)
    return df.withColumn(out, z)


def standardize(train: DataFrame, df: DataFrame | None = None, col: str = "features", out: str = "z") -> DataFrame:
    """Standardise ``df`` (default ``train``) with the moments of ``train``."""
    mom = column_moments(train, col)
    return standardize_with(train if df is None else df, mom, col, out)


def covariance(df: DataFrame, col: str, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Population mean vector and covariance matrix of an array column."""
    x = [F.col(col)[i] for i in range(dim)]
    aggs = [F.avg(x[i]).alias(f"m{i}") for i in range(dim)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(dim) for j in range(i, dim)]
    r = df.agg(*aggs).collect()[0]
    mean = np.array([r[f"m{i}"] for i in range(dim)], dtype=float)
    cov = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
    return mean, cov


def principal_components(df: DataFrame, col: str, dim: int, k: int):
    """Top-k unit eigenvectors of the population covariance (decreasing
    eigenvalue), each signed so its largest-magnitude loading is positive."""
    mean, cov = covariance(df, col, dim)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for idx in order:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    return mean, np.array(comps), vals[order]


def project(df: DataFrame, col: str, mean, comps, out: str = "pc") -> DataFrame:
    """``pc[i] = dot(x - mean, component i)``."""
    centred = F.zip_with(F.col(col), F.array(*[F.lit(float(m)) for m in mean]), lambda x, m: x - m)
    dots = []
    for comp in comps:
        w = F.array(*[F.lit(float(c)) for c in comp])
        dots.append(F.aggregate(F.zip_with(centred, w, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v))
    return df.withColumn(out, F.array(*dots))


def combine_elementwise(a: DataFrame, b: DataFrame, id_col: str, a_col: str, b_col: str, ops=("sum", "diff", "prod", "max")) -> DataFrame:
    """Equi-join on the id and combine equal-length arrays element by element;
    a length mismatch raises an error (``zip_with`` would pad with NULL)."""
    j = a.select(id_col, F.col(a_col).alias("__a")).join(b.select(id_col, F.col(b_col).alias("__b")), id_col)
    checked = F.when(F.size("__a") != F.size("__b"), F.raise_error(F.lit("shape mismatch"))).otherwise(F.col("__a"))
    fns = {
        "sum": lambda x, y: x + y,
        "diff": lambda x, y: x - y,
        "prod": lambda x, y: x * y,
        "max": lambda x, y: F.when(F.isnan(x) | F.isnan(y), F.lit(float("nan"))).when(x >= y, x).otherwise(y),
    }
    j = j.withColumn("__a", checked)
    return j.select(id_col, *[F.zip_with("__a", "__b", fns[o]).alias(o) for o in ops])


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance of two equal-length arrays."""
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v))
