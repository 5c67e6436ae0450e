"""Embeddings turned into uncorrelated components of variance one.

Counts, sums and the covariance are added up in Spark over the distinct
vectors; what reaches the driver is as large as the square of the dimension,
however many vectors there are. There the covariance is split again and again
in two: the polar factor of the shifted matrix gives the projector onto the
directions with more variance than the shift.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by the dynamically weighted Halley iteration."""
    x = a / np.linalg.norm(a)
    eye, low = np.eye(len(a)), EPS  # ``low`` bounds the singular values of x from below
    for _ in range(20):
        root = np.cbrt(4 * (1 - low**2) / low**4)
        weight = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + root))) / 2
        second = (weight - 1) ** 2 / 4
        third = weight + second - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(third) * x, eye]))
        above, below = q[: len(a)], q[len(a) :]
        new = second / third * x + (weight - second / third) / np.sqrt(third) * above @ below.T
        new = (new + new.T) / 2
        low = min(1.0, low * (weight + second * low**2) / (1 + third * low**2))
        change, x = np.linalg.norm(new - x), new
        if change < np.cbrt(EPS) and 1 - low < 10 * EPS:
            break
    return x


def _span(projector: np.ndarray, size: int) -> np.ndarray:
    """Orthonormal columns that span what the projector keeps."""
    start = np.random.default_rng(size).standard_normal((len(projector), size))
    basis, _ = np.linalg.qr(projector @ start)
    basis, _ = np.linalg.qr(projector @ basis)
    return basis


def spectral_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(a)
    values, vectors = [], []
    open_parts = [np.eye(len(a))]
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        size, mean = len(part), np.trace(part) / len(part)
        spread = np.linalg.norm(part - mean * np.eye(size))
        halves = None
        if size > 1 and spread > 4 * EPS * scale:
            # The median splits evenly, the mean always splits; a shift that hits an eigenvalue gives no projector.
            for shift in (np.median(np.diag(part)), mean, mean + spread / (7 * size), mean - spread / (7 * size)):
                projector = (polar_factor(part - shift * np.eye(size)) + np.eye(size)) / 2
                upper = round(np.trace(projector))
                if 0 < upper < size and np.linalg.norm(projector @ projector - projector) < 1e-10:
                    halves = _span(projector, upper), _span(np.eye(size) - projector, size - upper)
                    break
        if halves is None:  # one direction, or several of equal variance
            values += np.diag(part).tolist()
            vectors.append(basis)
        else:
            open_parts += [np.linalg.qr(basis @ half)[0] for half in halves]
    vectors = np.hstack(vectors)
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learned."""

    count: int  # distinct vectors
    origin: np.ndarray  # one of them; sums are of differences to it, which keeps them small
    sums: np.ndarray
    variances: np.ndarray  # of the components, falling, above zero
    components: np.ndarray  # unit vectors as columns
    total_variance: float

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        centred = (self.count * (vectors - self.origin) - self.sums) / self.count
        return centred @ self.components / np.sqrt(self.variances)


def complete_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has only finite numbers, as doubles, and the most frequent length (of equals, the longest)."""
    finite = vectors.withColumn(column, F.col(column).cast("array<double>")).where(
        F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & (F.size(column) > 0)
    )
    length = finite.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size(column) == (length["length"] if length else 0))


def _matrix(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(len(batch), -1)


def _added_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all batches of vectors; only one number per entry leaves Spark."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(batch, 0)) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["sums"])

    entries = vectors.mapInArrow(sums, "sums array<double>").select(F.posexplode("sums").alias("place", "value"))
    return np.array([r["total"] for r in entries.groupBy("place").agg(F.sum("value").alias("total")).orderBy("place").collect()])


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> tuple[Whitening | None, DataFrame]:
    """Learn the whitening of the distinct vectors among ``vectors``, and return it with them.

    ``vectors`` comes from :func:`complete_vectors`. Sums of whole numbers are
    exact. Components without variance are left out; with no vector there is
    no whitening.
    """
    distinct = stored(vectors.select(column).distinct(), "distinct-vectors")
    first = distinct.agg(F.min(column)).first()[0]
    if first is None:
        return None, distinct
    origin = np.array(first)
    count, *sums = _added_up(distinct, lambda x: np.append(len(x), (x - origin).sum(axis=0)))
    count, sums = int(count), np.array(sums)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - origin) - sums / count
        return (centred.T @ centred).ravel()

    covariance = _added_up(distinct, products).reshape(len(origin), -1) / count
    values, vectors_ = spectral_components((covariance + covariance.T) / 2)
    varied = values > len(origin) * EPS * max(values[0], 0)
    return Whitening(count, origin, sums, values[varied], vectors_[:, varied], float(np.trace(covariance))), distinct


def whitened_vectors(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """``(vec_id, embedding, whitened)``: each vector with its components, those of most variance first.

    Repeated rows give repeated rows; other columns are left out.
    """

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = model.whiten(_matrix(batch, 1))
            offsets = pa.array(np.arange(len(batch) + 1) * rows.shape[1], pa.int32())
            whitened = pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), whitened], names=["vec_id", "embedding", "whitened"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).alias("embedding"))
    return rows.mapInArrow(whiten, "vec_id long, embedding array<double>, whitened array<double>")


def identity_error(distinct: DataFrame, model: Whitening, components: int) -> float:
    """How far the covariance of the first ``components`` of the whitened vectors is from the identity, entry by entry."""

    def products(x: np.ndarray) -> np.ndarray:
        rows = model.whiten(x)[:, :components]
        return (rows.T @ rows).ravel()

    size = min(components, len(model.variances))
    covariance = _added_up(distinct, products).reshape(size, size) / model.count
    return float(np.abs(covariance - np.eye(size)).max())
