"""Whiten embeddings: uncorrelated components of unit variance, the strongest first.

Vectors are rounded down to 1/256 and every distinct one is counted once, so that
copies do not bend the statistics. Tasks add up sums and centred products; the
covariance, whose size depends only on the number of dimensions, is taken apart on
the driver and its components are broadcast to whiten all rows.

The components come from spectral divide and conquer. The orthogonal polar factor
of the covariance less a shift has eigenvalues 1 above the shift and -1 below it
and so gives projectors on both invariant subspaces, which are split again until
each holds one component. The polar factor is found by the dynamically weighted
Halley iteration (QDWH).

Rows whose vector is null or empty, or holds null or non-finite components, are
left out, and so are vectors of another length than most. Repeated rows get equal
answers, and an empty table gives no rows. A component without variance cannot be
scaled: its whitened values are null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.scratch import saved
from contrail.sources.tables import read_table

STEPS = 256
COMPONENTS = 4

# Partial sums are added up by so many tasks before they reach the driver.
ADDERS = 32

EPSILON = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by QR-based QDWH iterations."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = EPSILON / size
    eye = np.eye(size)
    while True:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))
        following = b / c * x + (weight - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        following = (following + following.T) / 2
        low = min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        moved = np.linalg.norm(following - x)
        x = following
        # The iteration converges cubically, so after a step this short the next one changes nothing.
        if 1 - low < 1e-12 and moved < 1e-5:
            return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the invariant subspaces with the larger and the smaller eigenvalues."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    # The mean lies between the eigenvalues. One that is equal to it has no side, so the shift then moves a little.
    for nudge in range(16):
        sign = polar_factor(a - (mean + spread * nudge / (20 * np.sqrt(size))) * np.eye(size))
        rank = round((size + np.trace(sign)) / 2)
        if 0 < rank < size and np.linalg.norm(sign @ sign - np.eye(size)) < 1e-10 * size:
            break
    projector = (np.eye(size) + sign) / 2
    basis = np.random.default_rng(size).normal(size=(size, rank))
    for _ in range(2):
        basis, _ = np.linalg.qr(projector @ basis)
    whole, _ = np.linalg.qr(basis, mode="complete")
    return whole[:, :rank], whole[:, rank:]


def spectral_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    negligible = EPSILON * np.linalg.norm(covariance)
    values, vectors = [], []
    # Subspaces still to be split; the one with the largest eigenvalues is on top.
    parts = [np.eye(len(covariance))]
    while parts and len(values) < count:
        basis = parts.pop()
        inner = basis.T @ covariance @ basis
        inner = (inner + inner.T) / 2
        if np.linalg.norm(inner - np.diag(np.diag(inner))) <= negligible * len(inner):
            order = np.argsort(-np.diag(inner), kind="stable")
            values.extend(np.diag(inner)[order])
            vectors.extend(basis[:, order].T)
            continue
        upper, lower = _split(inner)
        parts += [basis @ lower, basis @ upper]
    return np.array(values[:count]), np.array(vectors[:count]).reshape(-1, len(covariance)).T


@dataclass
class Whitening:
    """What whitening takes: the number of distinct vectors, their sums, and the components of their covariance."""

    fitted: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.fitted for s in self.sums])

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of ``x``, NaN where a component has no variance."""
        usable = self.values > EPSILON * len(self.sums) * max(self.total, 0.0)
        scale = np.where(usable, np.sqrt(np.where(usable, self.values, 1.0)), np.nan)
        return self.centred(x) @ self.vectors / scale

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact squared distances from the mean, times the square of ``fitted``; null where a long cannot hold them."""
        rough = ((self.fitted * self.centred(x)) ** 2).sum(axis=1)
        # Integers wrap around, which leaves a result that fits right.
        sums = np.array([(s + 2**63) % 2**64 - 2**63 for s in self.sums], np.int64)
        exact = ((x * np.int64(self.fitted) - sums) ** 2).sum(axis=1)
        return pa.array(exact, mask=rough > 9.2e18)


def _steps(vector: str) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add_up(df: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """Flat sum of ``part`` over all batches of the vectors ``x``; no task holds more than two parts, the driver a few."""

    def emit(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_rows(batch.column(0)))
                total = own if total is None else total + own
        yield from emit(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                own = np.frombuffer(value.as_py(), kind)
                total = own if total is None else total + own
        yield from emit(total)

    parts = df.select("x").mapInArrow(work, "part binary").repartition(ADDERS).mapInArrow(add, "part binary")
    return sum(np.frombuffer(bytes(row["part"]), kind) for row in parts.collect())


def usable_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, x) of all rows with a whole vector of the usual length, ``x`` in steps of 1/256."""
    vectors = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    finite = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    vectors = vectors.where(F.coalesce(finite & (F.size("vector") > 0), F.lit(False)))
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.size("vector") == (usual["size"] if usual else 0)).select("id", _steps("vector").alias("x"))


def fit_whitening(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Learn the components of the distinct vectors ``x``; None if there are none."""
    fit = saved(vectors.select("x").distinct())
    fitted = fit.count()
    if not fitted:
        return None
    # Upper and lower halves of the numbers are summed apart, so that no sum is too large for a long.
    halves = _add_up(fit, lambda x: np.stack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]), np.int64)
    upper, lower = halves.reshape(2, -1)
    model = Whitening(fitted, [int(a) * 2**32 + int(b) for a, b in zip(upper, lower)], np.zeros(0), np.zeros((0, 0)), 0.0)
    size = len(model.sums)

    def products(x: np.ndarray) -> np.ndarray:
        centred = model.centred(x)
        return centred.T @ centred

    covariance = _add_up(fit, products, float).reshape(size, size) / fitted
    model.total = float(np.trace(covariance))
    model.values, model.vectors = spectral_components(covariance, min(count, size))

    def whitened(x: np.ndarray) -> np.ndarray:
        y = model.project(x)
        return np.vstack([y.sum(axis=0), y.T @ y])

    moments = _add_up(fit, whitened, float).reshape(-1, len(model.values)) / fitted
    errors = moments[1:] - np.outer(moments[0], moments[0]) - np.eye(len(model.values))
    known = np.abs(errors)[~np.isnan(errors)]
    model.identity_error = float(known.max()) if len(known) else 0.0
    return model


COLUMNS = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector (id, x) and component."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        count = len(model.values)
        explained = model.values / model.total if model.total > 0 else np.full(count, np.nan)
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            x = _rows(batch.column("x"))
            each = pa.array(np.repeat(np.arange(rows), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, model.fitted)),
                    model.deviations(x).take(each),
                    pa.array(model.project(x).ravel(), from_pandas=True),
                    pa.array(np.tile(explained, rows), from_pandas=True),
                    pa.array(np.full(rows * count, model.identity_error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(work, f"id {vectors.schema['id'].dataType.simpleString()}, {COLUMNS}")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest whitened components of every embedding."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], f"vec_id long, {COLUMNS}")
    return whiten(vectors, model).withColumnRenamed("id", "vec_id")
