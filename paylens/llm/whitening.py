"""Whitening of embeddings: their strongest directions, uncorrelated and of equal spread.

The directions are eigenvectors of the embeddings' covariance, found by the Jacobi-Davidson method. The covariance
itself is never built: executors multiply their centred vectors with a few directions and back, and only sums of the
size of those directions reach the driver. Each round takes the best directions within a subspace (Rayleigh-Ritz),
locks those that are exact to double precision, and widens the subspace by an approximate solution of every other
direction's correction equation, which a few steps of MINRES give. All directions take their steps together, so a
step is one pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import read_corpus, stored

#: Directions returned at most, MINRES steps per round, and the subspace's size as a multiple of the directions.
COMPONENTS, INNER_STEPS, SUBSPACE = 16, 3, 6
#: Entries are compared and counted as whole steps of this size, shifted to be positive.
STEPS, SHIFT = 64, 1_000_000
#: Vectors packed together, and bytes of them per task and pass.
PACKED, TASK_BYTES = 1_024, 32_000_000

Multiply = Callable[[np.ndarray], np.ndarray]


def lattice_points(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Adds ``x``, the vector in whole steps. Vectors that are NULL or hold NULL or non-finite entries are dropped.

    A vector shorter than the longest one counts as holding NULL entries.
    """
    entry = lambda c: c.cast("double")
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(entry(c)) < float("inf")))
    whole = vectors.where(finite & (F.size(vector_col) > 0))
    longest = whole.agg(F.max(F.size(vector_col))).first()[0] or 0
    x = F.transform(vector_col, lambda c: F.floor(entry(c) * STEPS) + F.lit(SHIFT).cast("long"))
    return whole.where(F.size(vector_col) == longest).withColumn("x", x)


def summed(rows: DataFrame, width: int, part: Callable[[pd.DataFrame], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of the matrix with ``width`` columns of a kind that ``part`` makes of each batch."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(part(batch) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pd.DataFrame({"place": np.arange(len(total)), "part": list(total)})

    parts = rows.mapInPandas(partial, f"place int, part array<{kind}>")
    sums = parts.groupBy("place").agg(F.array(*(F.sum(F.get("part", F.lit(k))) for k in range(width))).alias("sums"))
    return np.array([row.sums for row in sorted(sums.collect())])


class CentredVectors:
    """Distinct vectors less their mean, packed for many passes by the executors."""

    def __init__(self, points: DataFrame) -> None:
        distinct = stored(points.select("x").distinct())

        def whole_sums(batch: pd.DataFrame) -> np.ndarray:
            x = np.stack(batch["x"].to_numpy())
            return np.column_stack([x.sum(axis=0), np.full(x.shape[1], len(x))])

        found = summed(distinct, 2, whole_sums, "long")
        self.size = int(found[0, 1]) if len(found) else 0
        self.sums = found[:, 0] if self.size else np.zeros(0, np.int64)
        self.dimensions = len(self.sums)
        size, sums = self.size, self.sums

        def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), PACKED):
                    x = np.stack(batch["x"].iloc[start : start + PACKED].to_numpy())
                    yield pd.DataFrame({"vectors": [((size * x - sums) / size).tobytes()]})

        tasks = 1 + self.size * self.dimensions * 8 // TASK_BYTES
        self.rows = stored(distinct.mapInPandas(packed, "vectors binary").repartition(tasks))

    def mean_of(self, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of what ``part`` makes of blocks of centred vectors, divided by their number."""
        dimensions = self.dimensions

        def of_batch(batch: pd.DataFrame) -> np.ndarray:
            return sum(part(np.frombuffer(data).reshape(-1, dimensions)) for data in batch["vectors"])

        return summed(self.rows, width, of_batch) / self.size

    def covariance_times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``directions``, in one pass over the vectors."""
        return self.mean_of(directions.shape[1], lambda centred: centred.T @ (centred @ directions))


def orthonormal_beside(directions: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``directions`` add to an orthonormal ``basis``."""
    for _ in range(2):  # the second time removes what rounding left
        directions = directions - basis @ (basis.T @ directions)
        left, sizes, _ = np.linalg.svd(directions / np.maximum(np.linalg.norm(directions, axis=0), 1e-300), full_matrices=False)
        directions = left[:, sizes > 1e-10]
    return directions


def corrections(multiply: Multiply, known: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of (V - value) t = -residual, all orthogonal to ``known``, by steps of MINRES.

    Each column has its own equation. MINRES takes the vector of the Krylov space that leaves the smallest
    residual; with so few steps the space is kept, and that vector found by least squares.
    """
    beside = lambda vectors: vectors - known @ (known.T @ vectors)
    right = beside(-residuals)
    sizes = np.linalg.norm(right, axis=0)
    space = [right / np.maximum(sizes, 1e-300)]
    steps_in_space = np.zeros((right.shape[1], steps + 1, steps))
    for step in range(steps):
        ahead = beside(multiply(space[-1]) - values * space[-1])
        for _ in range(2):
            for k, held in enumerate(space):
                share = (held * ahead).sum(axis=0)
                steps_in_space[:, k, step] += share
                ahead = ahead - share * held
        length = np.linalg.norm(ahead, axis=0)
        steps_in_space[:, step + 1, step] = length
        space.append(ahead / np.maximum(length, 1e-300))
    result = np.zeros_like(right)
    for column, size in enumerate(sizes):
        weights = np.linalg.lstsq(steps_in_space[column], size * np.eye(steps + 1)[0], rcond=1e-13)[0]
        result[:, column] = sum(weight * held[:, column] for weight, held in zip(weights, space))
    return result


def leading_eigenvectors(multiply: Multiply, dimensions: int, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix without negative ones, falling, and their unit eigenvectors."""
    wanted = min(wanted, dimensions)
    locked, values = np.zeros((dimensions, 0)), np.zeros(0)
    basis = images = np.zeros((dimensions, 0))
    new = np.random.default_rng(seed).standard_normal((dimensions, wanted))
    before = np.inf
    while True:
        new = orthonormal_beside(new, np.hstack([locked, basis]))
        if new.shape[1]:
            basis, images = np.hstack([basis, new]), np.hstack([images, multiply(new)])
        inner = basis.T @ images
        ritz, turned = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turned = ritz[::-1], turned[:, ::-1]
        basis, images = basis @ turned, images @ turned
        missing = wanted - len(values)
        residuals = images[:, :missing] - ritz[:missing] * basis[:, :missing]
        sizes = np.linalg.norm(residuals, axis=0)
        scale = max(ritz[0], *values[:1], 0.0)
        # Double precision is reached at the rounding error of a product, or where a round no longer helps.
        exact = sizes <= dimensions * np.finfo(float).eps * scale
        if not new.shape[1] or sizes[0] < 1e-11 * scale and sizes[0] > before / 2:
            exact[0] = True
        before = sizes[0]
        ready = missing if exact.all() else int(np.argmin(exact))
        if ready:
            locked, values, before = np.hstack([locked, basis[:, :ready]]), np.append(values, ritz[:ready]), np.inf
            basis, images = basis[:, ready:], images[:, ready:]
        if len(values) == wanted:
            return values, locked
        if basis.shape[1] > (SUBSPACE - 1) * wanted:  # start anew from the best directions
            basis, images = basis[:, : 2 * wanted], images[:, : 2 * wanted]
        known = np.hstack([locked, basis[:, : missing - ready]])
        new = corrections(multiply, known, ritz[ready:missing], residuals[:, ready:], INNER_STEPS)


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Adds each vector's whitened coordinates to its row, and how good they are.

    The fit takes every distinct vector once. New columns: ``n``, their number; ``deviation``, the exact squared
    distance from their mean times n²; ``coordinates``, one per component, of mean 0 and variance 1 over the fit;
    ``explained``, each component's share of the whole variance; ``identity_error``, the largest difference
    between the coordinates' covariance and the identity matrix. Components without variance are left out. Rows
    whose vector is NULL or holds NULL or non-finite entries are dropped. Columns of these names are replaced.
    """
    added = ("x", "n", "deviation", "coordinates", "explained", "identity_error")
    points = lattice_points(vectors.drop(*(name for name in vectors.columns if name.lower() in added and name != vector_col)), vector_col)
    fit = CentredVectors(points)
    size, sums = fit.size, fit.sums
    spread = fit.mean_of(1, lambda centred: (centred**2).sum(axis=0)[:, None]).sum() if size else 0.0
    if spread > 0:
        values, directions = leading_eigenvectors(fit.covariance_times, fit.dimensions, components)
        kept = values > fit.dimensions * np.finfo(float).eps * values[0]
        values, directions = values[kept], directions[:, kept]
        scaled = directions / np.sqrt(values)
        scaled *= np.sign(scaled[np.abs(scaled).argmax(axis=0), np.arange(len(values))])
        moments = fit.mean_of(len(values) + 1, lambda centred: np.column_stack([(z := centred @ scaled).T @ z, z.sum(axis=0)]))
        error = float(np.abs(moments[:, :-1] - np.outer(moments[:, -1], moments[:, -1]) - np.eye(len(values))).max())
    else:
        values, scaled, error = np.zeros(0), np.zeros((fit.dimensions, 0)), 0.0

    @F.pandas_udf("array<double>")
    def coordinates(x: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series([], dtype=object)
        return pd.Series(list((size * np.stack(x.to_numpy()) - sums) / size @ scaled))

    mean_times_n = F.from_json(F.lit(str(sums.tolist())), "array<long>")
    squares = F.zip_with("x", mean_times_n, lambda x, s: (x * F.lit(size) - s).cast("decimal(19,0)") * (x * F.lit(size) - s).cast("decimal(19,0)"))
    return points.select(
        *(F.col(f"`{name}`") for name in points.columns if name != "x"),
        F.lit(size).cast("long").alias("n"),
        F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda total, square: (total + square).cast("decimal(38,0)")).alias("deviation"),
        coordinates("x").alias("coordinates"),
        F.from_json(F.lit(str((values / spread).tolist() if spread else [])), "array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened coordinates of every embedding, one row per component."""
    found = whiten(read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    rows = found.select("*", F.posexplode("coordinates").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get("explained", "place").alias("explained"),
        "identity_error",
    )
