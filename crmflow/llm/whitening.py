"""Whitening of embeddings: their leading principal components, scaled to variance one.

Vectors are put on a grid of 1/256, so repeats are recognised and sums are exact.
The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred
distinct vectors X. Products Xv and X'u run on Spark over blocks of rows. A left
vector u has an entry for each row, so it never leaves the tasks: it is kept as
the short vector w with u = Xw. Both sides are orthogonalised against all
earlier vectors. The driver holds only vectors and matrices of the dimension.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.session import stored

GRID = 256
BLOCK_ROWS = 4096
STEPS = 64       # at least, or the dimension; repeated eigenvalues show up late
PRECISION = 1e-15


@dataclass(frozen=True)
class Whitening:
    """What a row needs to be whitened; every array has the dimension of the vectors as its last axis."""

    n: int                  # distinct vectors
    sums: np.ndarray        # their sums, on the grid
    components: np.ndarray  # one row each, by falling variance
    variances: np.ndarray
    explained: np.ndarray   # shares of the whole variance
    identity_error: float


def on_grid(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows with a vector of finite entries and the usual length, which column ``x`` holds in grid steps."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    good = vectors.where(finite & (F.size(vector) > 0))
    usual = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long"))
    return good.where(F.size(vector) == (usual["size"] if usual else 0)).withColumn("x", steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pack_rows(batches):
    """A task that packs vectors into matrices of at most ``BLOCK_ROWS`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = _matrix(batch.column("x").slice(at, BLOCK_ROWS))
            yield pa.RecordBatch.from_arrays([pa.array([len(rows)]), pa.array([rows.tobytes()], pa.binary())], ["rows", "packed"])


def total(blocks: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of the vector that ``of`` makes from a block's matrix."""
    def add_up(batches):
        parts = [of(np.frombuffer(packed.as_py(), np.int64).reshape(rows.as_py(), -1))
                 for batch in batches for rows, packed in zip(batch.column("rows"), batch.column("packed"))]
        if parts:
            added = np.sum(parts, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(added)), pa.int32()), pa.array(added)], ["at", "value"])

    summed = blocks.mapInArrow(add_up, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(summed.collect(), key=lambda r: r["at"])])


def _orthogonal(v: np.ndarray, earlier: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if earlier else 0):
        v = v - np.array(earlier).T @ (np.array(earlier) @ v)
    return v


def leading_components(blocks: DataFrame, mean: np.ndarray, k: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` leading right singular vectors of the centred rows, as rows, and their singular values."""
    size, draw = len(mean), np.random.default_rng(seed)
    fresh = lambda: _orthogonal(draw.normal(size=size), right)
    right, left, back, alphas, betas = [], [], [], [], []   # v, w with u = Xw, X'u, and the bidiagonal matrix
    v, beta = fresh(), 0.0
    v /= np.linalg.norm(v)
    while True:
        w = v - beta * left[-1] if left else v
        earlier = np.array([*left, w])

        def products(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            u = centred @ earlier.T
            return np.concatenate([centred.T @ u[:, -1], u.T @ u[:, -1]])

        found = total(blocks, products)
        xu, overlaps, square = found[:size], found[size:-1], found[-1]
        for c, w_i, xu_i in zip(overlaps, left, back):
            w, xu = w - c * w_i, xu - c * xu_i
        alpha = float(np.sqrt(max(0.0, square - overlaps @ overlaps)))
        if alpha <= 1e-10 * max([*alphas, *betas, alpha]) or alpha == 0.0:
            alpha, w, xu = 0.0, np.zeros(size), np.zeros(size)   # the rows hold nothing in this direction
        else:
            w, xu = w / alpha, xu / alpha
        right.append(v), left.append(w), back.append(xu), alphas.append(alpha)
        following = _orthogonal(xu - alpha * v, right)
        beta = float(np.linalg.norm(following))
        outer, values, inner = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        settled = np.all(beta * np.abs(outer[-1, :k]) <= PRECISION * values[0])
        if len(right) == size or (len(right) >= max(STEPS, k) and settled):
            return inner[:k] @ np.array(right), values[:k]
        if beta <= 1e-10 * max(*alphas, *betas, 0.0) or beta == 0.0:
            beta, following = 0.0, fresh()
        v = following / np.linalg.norm(following)
        betas.append(beta)


def fit_whitening(gridded: DataFrame, k: int = 4) -> Whitening | None:
    """Components of the distinct vectors in column ``x``; None without vectors.

    At most ``k``, and none without variance, which can't be scaled to one.
    """
    blocks = stored(gridded.select("x").distinct().mapInArrow(pack_rows, "rows long, packed binary"), "vector-blocks")
    counted = total(blocks, lambda rows: np.append(rows.sum(axis=0), len(rows)), "long")
    if not len(counted):
        return None
    n, sums = int(counted[-1]), counted[:-1]
    mean = sums / n
    whole = total(blocks, lambda rows: ((rows - mean) ** 2).sum(axis=0)).sum() / n
    components, values = leading_components(blocks, mean, min(k, len(mean)))
    variances = values ** 2 / n
    varied = variances > 1e-18 * max(whole, 1.0)
    components, variances = components[varied], variances[varied]
    if not len(variances):
        return Whitening(n, sums, components, variances, variances, 0.0)
    scaled = components / np.sqrt(variances)[:, None]

    def moments(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ scaled.T
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])

    found, size = total(blocks, moments) / n, len(variances)
    covariance = found[:-size].reshape(size, size) - np.outer(found[-size:], found[-size:])
    return Whitening(n, sums, components, variances, variances / whole, float(np.abs(covariance - np.eye(size)).max()))


def squared_length(rows: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row of integers; NULL where it doesn't fit a long."""
    if not rows.size or float(np.abs(rows).max()) ** 2 * rows.shape[1] < 2.0 ** 62:
        return pa.array((rows * rows).sum(axis=1), pa.int64())
    sums = [sum(int(c) ** 2 for c in row) for row in rows]
    return pa.array([s if s < 2 ** 63 else None for s in sums], pa.int64())


def whiten(vectors: DataFrame, k: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector on up to ``k`` whitened components, one row for each.

    Columns: the key, component (from 1, by falling variance), n (distinct
    vectors), deviation (squared distance of n times the vector from the sums, on
    the grid), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of whitened is from the identity).

    NULL or empty vectors, those with a NULL or non-finite entry, and those of an
    unusual length have no rows. Repeated vectors count once in the fit and all
    have rows. Components without variance are left out, so equal vectors give none.
    """
    gridded = on_grid(vectors.select(key, vector), vector).select(F.col(key).alias("key"), "x")
    fit = fit_whitening(gridded, k)
    schema = "key long, component int, n long, deviation long, whitened double"

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = _matrix(batch.column("x")) * fit.n - fit.sums
            white = apart / fit.n @ fit.components.T / np.sqrt(fit.variances)
            deviation = squared_length(apart)
            for c in range(len(fit.variances)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").cast(pa.int64()), pa.array([c + 1] * len(apart), pa.int32()),
                     pa.array([fit.n] * len(apart), pa.int64()), deviation, pa.array(white[:, c])],
                    ["key", "component", "n", "deviation", "whitened"])

    rows = gridded.mapInArrow(project, schema) if fit else gridded.sparkSession.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(s)) for s in fit.explained]) if fit else F.array().cast("array<double>")
    return rows.select(F.col("key").alias(key), "component", "n", "deviation", "whitened",
                       F.get(shares, F.col("component") - 1).alias("explained"),
                       F.lit(fit.identity_error if fit else 0.0).alias("identity_error"))
