"""Whiten embeddings: project them on their principal components, each scaled to variance one.

Means and covariances are summed over all distinct vectors by the tasks; only a matrix of the vectors'
dimension reaches Spark's driver. Its leading eigenvectors come from spectral divide and conquer: the
orthogonal polar factor of a shifted symmetric matrix has eigenvalue 1 where the matrix lies above the
shift and -1 below, so it gives the projector on either side. Both sides are bases of smaller problems of
the same kind, down to single components. The polar factor comes from the dynamically weighted Halley
iteration (QDWH; Nakatsukasa and Higham, "Stable and efficient spectral divide and conquer algorithms").
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import stored
from sluice.sources.tables import read_table

_EPS = float(np.finfo(float).eps)
_ROWS = "row int, sums array<double>"


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix that isn't singular."""
    n = len(a)
    x, low = a / np.linalg.norm(a), _EPS  # all singular values of x lie between low and 1
    for _ in range(20):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        weight = np.sqrt(1 + d)
        alpha = weight + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * weight))) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, np.eye(n)]))
        before, x = x, beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * (q[:n] @ q[n:].T)
        x = (x + x.T) / 2
        low = min(1.0, low * (alpha + beta * square) / (1 + gamma * square))
        if 1 - low < 10 * _EPS and np.linalg.norm(x - before) < np.cbrt(_EPS):
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces of ``a`` above and below a shift near the mean of its
    eigenvalues, or None if the eigenvalues are all alike."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if n == 1 or spread <= 4 * n * _EPS * np.linalg.norm(a):
        return None
    start = np.random.default_rng(n).standard_normal((n, n))
    # The mean always divides the eigenvalues. If it is one of them, a shift beside it does.
    for step in (0.0, 1e-9, -1e-9, 1e-7, -1e-7, 1e-5, -1e-5, 1e-3, -1e-3):
        sign = polar_factor(a - (mean + step * spread / n) * np.eye(n))
        k = round((n + np.trace(sign)) / 2)
        if 0 < k < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-10 * n:
            above, below = (np.eye(n) + sign) / 2, (np.eye(n) - sign) / 2
            bases = []
            for projector, size in ((above, k), (below, n - k)):
                basis, _ = np.linalg.qr(projector @ start[:, :size])
                bases.append(np.linalg.qr(projector @ basis)[0])
            return bases[0], bases[1]
    return None


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as
    columns. Parts of the space that can't hold one of them are not divided further. Directions without
    variance are left out."""
    n = len(covariance)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    waiting = [np.eye(n)] if n else []
    while waiting and len(values) < count:
        basis = waiting.pop()  # the subspace with the largest eigenvalues left
        part = basis.T @ covariance @ basis
        part = (part + part.T) / 2
        if halves := _halves(part):
            waiting += [basis @ halves[1], basis @ halves[0]]
        else:
            values += np.diag(part).tolist()
            vectors += list(basis.T)
    order = np.argsort(-np.array(values), kind="stable")[:count]
    order = [i for i in order if values[i] > n * _EPS * np.trace(covariance)]
    return np.array(values)[order], np.array(vectors).reshape(-1, n)[order].T


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with the exact ``sums`` of each dimension; ``variances`` (falling) of the
    ``components`` (columns), each one's share of all variance, and how far the covariance of the whitened
    vectors is from the identity."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components / np.sqrt(self.variances)


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``x``, the vector ``embedding`` with each component c as floor(scale * c). Rows whose
    vector is null or holds a null or non-finite component are left out. Shorter vectors are filled up with
    zeros to the length of the longest."""
    c = F.col("embedding").cast("array<double>")
    whole = vectors.where(F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    width = whole.agg(F.max(F.size("embedding"))).first()[0] or 0
    x = F.transform(c, lambda v: F.floor(v * scale))
    return whole.select(F.col("vec_id").cast("long"), F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(x))).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(len(batch), -1)


def _summed_outer(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of y yT over all vectors, where y is ``change(x)`` with ``width`` entries. Each task sums its
    own; the rows of those matrices are then added up apart from each other."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            y = change(_matrix(batch))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], ["row", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.stack(parts["sums"].to_numpy()).sum(axis=0)
        return pa.table({"row": parts["row"][:1], "sums": pa.array([total], pa.list_(pa.float64()))})

    rows = vectors.select("x").mapInArrow(run, _ROWS).groupBy("row").applyInArrow(add, _ROWS).collect()
    total = np.zeros((width, width))
    for row in rows:  # one for each dimension
        total[row.row] = row.sums
    return total


def fit(x: DataFrame, components: int = 4) -> Whitening | None:
    """Learn the whitening from each distinct vector of ``x`` once; None if there is none."""
    distinct = stored(x.select("x").distinct(), "distinct-vectors")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _matrix(batch).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([sums], pa.list_(pa.int64()))], ["n", "sums"])

    parts = distinct.mapInArrow(run, "n long, sums array<long>")
    rows = parts.select("n", F.posexplode("sums").alias("i", "part")).groupBy("i").agg(F.sum("part"), F.sum("n")).orderBy("i").collect()
    if not rows:
        return None
    n, sums = rows[0][2], np.array([r[1] for r in rows], np.int64)
    mean = sums / n
    covariance = _summed_outer(distinct, lambda v: v - mean, len(mean)) / n
    variances, vectors = principal_components(covariance, components)
    found = Whitening(n, sums, variances, vectors, variances / max(np.trace(covariance), _EPS), 0.0)
    if not len(variances):
        return found
    # With a column of ones, the sums of the whitened vectors come along.
    moments = _summed_outer(distinct, lambda v: np.c_[np.ones(len(v)), found.apply(v)], len(variances) + 1) / n
    error = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(len(variances))
    return Whitening(n, sums, variances, vectors, found.explained, float(np.abs(error).max()))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Whiten ``vectors`` (columns ``vec_id`` and ``embedding``; others are ignored).

    Returns a row for each vector and component: ``vec_id``, ``component`` (from 1, by falling variance),
    ``n`` (distinct vectors learned from), ``deviation`` (the squared distance of n times the vector from
    the sum of all, exact; null beyond 64 bits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (see ``Whitening``).

    Vectors that are null or hold null or non-finite components are left out; repeated rows stay, but
    don't count twice in learning. There are fewer components if the vectors span fewer dimensions, and
    none if all are alike. An empty table gives no rows.
    """
    x = quantised(vectors, scale)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(x, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.variances)
        for batch in batches:
            rows = _matrix(batch)
            # 64-bit numbers wrap around, so a result that fits them is right whatever happened on the way.
            apart = rows * np.int64(model.n) - model.sums
            exact = (apart * apart).sum(axis=1)
            fits = ((rows * float(model.n) - model.sums) ** 2).sum(axis=1) < 9.2e18
            columns = [
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(rows)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(rows) * k, model.n)),
                pa.array(np.repeat(exact, k), mask=~np.repeat(fits, k)),
                pa.array(model.apply(rows).ravel()),
                pa.array(np.tile(model.explained, len(rows))),
                pa.array(np.full(len(rows) * k, model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return x.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` on their first four components."""
    return whiten(read_table(spark, folder, "embeddings"))
