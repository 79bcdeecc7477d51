"""Whiten vectors along their principal axes, found by the Jacobi-Davidson method.

The covariance matrix is never formed.  Spark multiplies it with a few vectors at
a time, in one pass over the centred rows; the driver holds only a small search
space in as many dimensions as the vectors have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.session import read_table

COMPONENTS = 8
#: Products with the covariance in each inner solution, and the largest search space.
INNER_STEPS, MOST_DIRECTIONS = 6, 96
#: Residuals below this share of the largest variance may be all that rounding allows.
FLOOR = 1e-12
#: Entries stay exact in double precision up to here.
LARGEST = 1 << 52


@dataclass
class Whitening:
    """Exact sums of the vectors fitted, unit axes (columns) by falling variance, and the variance of all dimensions."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole-number rows minus the mean; the whole part goes first, so that no digit is lost."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n * x - sum)^2 of each row; None beyond 64 bits."""
        whole, part = (np.array([f(s, self.n) for s in self.sums], dtype=np.int64) for f in (int.__floordiv__, int.__mod__))
        moved = x - whole
        if x.size and float(np.abs(moved).max() + 1) ** 2 * self.n ** 2 * x.shape[1] >= 2.0 ** 62:
            exact = [sum((self.n * a - b) ** 2 for a, b in zip(row, part.tolist())) for row in moved.tolist()]
            return [d if d < 1 << 63 else None for d in exact]
        return ((self.n * moved - part) ** 2).sum(axis=1).tolist()


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one Arrow column as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: _Blocks, kernel: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum an array that ``kernel`` computes from rows over all rows.

    Each task adds up its own part, and Spark adds the parts cell by cell.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0).to_pylist():
                total = total + kernel(np.frombuffer(block, np.int64).reshape(-1, width))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "value"])

    width = vectors.width
    shape = kernel(np.zeros((1, width), np.int64))
    kind = "long" if shape.dtype == np.int64 else "double"
    cells = vectors.blocks.mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(shape.size, shape.dtype)
    out[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    return out.reshape(shape.shape)


@dataclass
class _Blocks:
    """Vectors of one width, kept in memory as blocks of rows while a model is fitted."""

    blocks: DataFrame
    width: int


def _orthonormal(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """Unit columns that span ``new`` outside the orthonormal ``old``; directions already in it are left out."""
    for _ in range(2):
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 0] / size[size > 0]
        new = new - old @ (old.T @ new)
        left, weight, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, weight > 1e-8]
    return new


def _corrections(multiply: Callable[[np.ndarray], np.ndarray], near: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Solve Jacobi-Davidson's correction equations for several axes side by side by MINRES.

    For each column: (I - QQ')(A - value I)(I - QQ') t = -residual, with Q the
    axes found so far.  After each product t has the least residual of all
    vectors in the Krylov space.
    """
    project = lambda x: x - near @ (near.T @ x)
    wanted = project(-residuals)
    basis, images = [], []
    step = wanted
    for _ in range(INNER_STEPS):
        for _ in range(2):
            for b in basis:
                step = step - b * (b * step).sum(axis=0)
        size = np.linalg.norm(step, axis=0)
        step = np.where(size > 0, step / np.where(size > 0, size, 1), 0)
        basis.append(step)
        images.append(project(multiply(step) - step * values))
        step = images[-1]
    space, image = np.stack(basis, axis=2), np.stack(images, axis=2)
    return np.stack([space[:, k] @ np.linalg.lstsq(image[:, k], wanted[:, k], rcond=None)[0] for k in range(len(values))], axis=1)


def leading_axes(multiply: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and unit eigenvectors of a symmetric matrix that is only ever multiplied.

    Axes whose residual is down to rounding errors are locked; the others get a
    correction each, all found in the same passes.
    """
    count = min(count, width)
    space = _orthonormal(np.random.default_rng(7).standard_normal((width, min(width, count + 2))), np.zeros((width, 0)))
    image, before = multiply(space), np.inf
    while True:
        small = space.T @ image
        values, turn = (x[..., ::-1] for x in np.linalg.eigh((small + small.T) / 2))
        ritz, values = space @ turn, values[:count]
        axes = ritz[:, :count]
        residuals = image @ turn[:, :count] - axes * values
        size = np.linalg.norm(residuals, axis=0) / max(abs(values[0]), np.finfo(float).tiny)
        locked = size <= 4 * np.finfo(float).eps
        complete = space.shape[1] == width
        # rounding sets a floor, where residuals stop falling
        if locked.all() or size.max() > before / 2 and (complete or size.max() < FLOOR):
            return values, axes
        before = min(before, size.max())
        if complete or space.shape[1] + count > max(MOST_DIRECTIONS, 4 * count):
            # start again from the best directions, or sharpen a complete space by a fresh product
            space = np.linalg.qr(ritz if complete else ritz[:, :2 * count])[0]
            image = multiply(space)
        if not complete:
            new = _orthonormal(_corrections(multiply, axes, values[~locked], residuals[:, ~locked]), space)
            space, image = np.concatenate([space, new], axis=1), np.concatenate([image, multiply(new)], axis=1)


def common_width(vectors: DataFrame) -> tuple[int, int]:
    """The most frequent length of the vectors (the smaller of equal ones) and how many have it."""
    sizes = vectors.groupBy(F.size("vector").alias("width")).count().where("width > 0").orderBy(F.desc("count"), "width").head(1)
    return tuple(sizes[0]) if sizes else (0, 0)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Find the axes along which ``vectors`` (column ``vector``: whole numbers) vary most.

    Vectors of another length than most are left out, null ones too.  Axes
    without variance are left out, so there may be fewer than ``components``;
    without vectors there is no model.
    """
    width, n = common_width(vectors)
    if not n:
        return None

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0)).tobytes()], pa.binary())], names=["rows"])

    blocks = vectors.where(F.size("vector") == width).select(F.col("vector").cast("array<long>")).mapInArrow(to_blocks, "rows binary")
    rows = _Blocks(blocks.persist(StorageLevel.MEMORY_AND_DISK), width)
    try:
        # 20 bits at a time, so that no sum passes 64 bits
        parts = _summed(rows, lambda x: np.stack([((x >> s) if s == 40 else (x >> s) & 0xFFFFF).sum(axis=0) for s in (0, 20, 40)]))
        sums = [sum(int(v) << (20 * k) for k, v in enumerate(column)) for column in parts.T]
        model = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
        centred = model.centred
        model.total_variance = float(_summed(rows, lambda x: (centred(x) ** 2).sum(axis=0)).sum() / n)

        def multiply(directions: np.ndarray) -> np.ndarray:
            def product(x: np.ndarray) -> np.ndarray:
                c = centred(x)
                return c.T @ (c @ directions)

            return _summed(rows, product) / n

        if model.total_variance > 0:
            variances, axes = leading_axes(multiply, width, components)
            real = variances > model.total_variance * 1e-12
            model.variances, model.axes = variances[real], axes[:, real]
        return model
    finally:
        rows.blocks.unpersist()


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Project vectors on the model's axes and scale each to unit variance.

    Returns ``vec_id``, ``whitened`` (one value per axis) and ``deviation``, the
    sum over dimensions of (n * x - sum)^2, null beyond 64 bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(model.project(x)), pa.list_(pa.float64())), pa.array(model.deviations(x), pa.int64())],
                                                 names=["vec_id", "whitened", "deviation"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    same = vectors.where(F.size("vector") == len(model.sums)).select("vec_id", F.col("vector").cast("array<long>"))
    return same.mapInArrow(run, f"vec_id {kind}, whitened array<double>, deviation long")


def identity_error(whitened: DataFrame, count: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` (``count`` values a row) minus the identity."""
    cell = lambda i, j: F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)
    return whitened.agg(F.greatest(*[F.abs(cell(i, j)) for i in range(count) for j in range(i + 1)], F.lit(0.0), F.lit(0.0))).head()[0]


def whole_vectors(embeddings: DataFrame, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """Turn ``embedding`` entries c into ``floor(scale * c) + shift`` as ``vector``.

    Rows without a vector, or with a null or non-finite entry, are left out.
    Entries beyond 2^52 count as that, the limit of exact arithmetic.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    entry = lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("long") + shift
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", F.transform("embedding", entry).alias("vector"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened values of every usable row of the ``embeddings`` table on its eight main axes."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    model = fit_whitening(vectors)
    columns = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    if model is None:
        nothing = [F.lit(None).cast(k).alias(c) for c, k in zip(columns[1:], ("int", "long", "long", "double", "double", "double"))]
        return vectors.limit(0).select("vec_id", *nothing)
    found = whiten(vectors, model)
    error = identity_error(found, len(model.variances))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (found.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation")
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
