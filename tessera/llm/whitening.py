"""Whitening of vectors by an eigendecomposition that is built up one vector at a time.

Each task keeps the spectrum of the vectors it has read and updates it by the next one, centred, as a rank-one change: the
new eigenvalues are the roots of a secular equation. The tasks' spectra are combined in the same way, component by
component. Rayleigh-Ritz over all vectors then removes what rounding has left in the resulting basis.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import stored

#: Components returned for each vector.
COMPONENTS = 16
#: Steps and offset of the whole numbers that stand for a vector's entries.
STEPS, OFFSET = 64, 1_000_000
#: Spectra that one task combines.
FAN_IN = 32
SPECTRUM = "n long, mean array<double>, values array<double>, vectors array<double>"


def concentrated(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, near: float) -> tuple[np.ndarray, np.ndarray]:
    """Turn the basis within each run of (nearly) equal eigenvalues so that only its last direction has a part in ``z``."""
    runs = np.flatnonzero(np.diff(values) > near) + 1
    for start, end in zip([0, *runs], [*runs, len(values)], strict=True):
        part = z[start:end]
        size = np.linalg.norm(part)
        if end - start > 1 and size:
            mirror = part.copy()  # Householder reflection that moves the part to the last direction
            sign = -1.0 if mirror[-1] > 0 else 1.0
            mirror[-1] -= sign * size
            mirror /= np.linalg.norm(mirror)
            vectors[:, start:end] -= 2 * np.outer(vectors[:, start:end] @ mirror, mirror)
            z[start:end] = 0
            z[end - 1] = sign * size
    return vectors, z


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(d) + z z'`` and the table ``d[i] - eigenvalue[j]``, exact also where it is tiny.

    There is one root behind each of the distinct, ascending ``d``. It is searched by halving, as a distance from the nearer
    of the two ``d`` around it.
    """
    square = z * z
    gap = np.append(np.diff(d), square.sum())
    table = d[:, None] - d[None, :]
    left = 1 + square @ (1 / (table - gap / 2)) >= 0
    left[-1] = True
    nearest = np.where(left, np.arange(len(d)), np.minimum(np.arange(len(d)) + 1, len(d) - 1))
    table = d[:, None] - d[nearest][None, :]
    low, high = np.where(left, 0.0, -gap / 2), np.where(left, gap / 2, 0.0)
    high[-1] = gap[-1]
    for _ in range(56):
        middle = (low + high) / 2
        below = 1 + square @ (1 / (table - middle)) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    shift = (low + high) / 2
    return d[nearest] + shift, table - shift


def updated(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after ``x x'`` is added.

    Directions that ``x`` has no part in, and all but one of equal eigenvalues, stay as they are (deflation).
    """
    z = vectors.T @ x
    scale = values[-1] + z @ z
    if not scale:
        return values, vectors
    if np.diff(values).min(initial=np.inf) <= 1e-14 * scale:
        vectors, z = concentrated(values, vectors.copy(), z, 1e-14 * scale)
    live = np.flatnonzero(z * z > 1e-30 * scale)
    if not len(live):
        return values, vectors
    roots, table = secular_roots(values[live], z[live])
    ratio = values[live][None, :] - values[live][:, None]
    np.fill_diagonal(ratio, 1)
    exact = np.sqrt(np.abs(np.prod(table / ratio, axis=1)))  # the z whose roots these are exactly: keeps the basis orthogonal
    turn = np.copysign(exact, z[live])[:, None] / table
    turn /= np.linalg.norm(turn, axis=0)
    values, vectors = values.copy(), vectors.copy()
    values[live], vectors[:, live] = roots, vectors[:, live] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Mean and scatter (sum of squares about the mean, as eigenvalues and eigenvectors) of ``n`` vectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, x: np.ndarray) -> None:
        """Take in one more vector."""
        self.n += 1
        away = x - self.mean
        self.values, self.vectors = updated(self.values, self.vectors, away * np.sqrt((self.n - 1) / self.n))
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors behind another spectrum: its components and the distance of the means, one at a time."""
        away, n = other.mean - self.mean, self.n + other.n
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.values, self.vectors = updated(self.values, self.vectors, np.sqrt(value) * vector)
        self.values, self.vectors = updated(self.values, self.vectors, away * np.sqrt(self.n * other.n / n))
        self.n, self.mean = n, self.mean + away * (other.n / n)

    def row(self) -> dict:
        return {"n": self.n, "mean": self.mean.tolist(), "values": self.values.tolist(), "vectors": self.vectors.ravel().tolist()}

    @classmethod
    def read(cls, row) -> Spectrum:
        return cls(int(row.n), np.array(row.mean), np.array(row.values), np.array(row.vectors).reshape(len(row.mean), -1))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, size)


def spectrum_of(points: DataFrame, size: int) -> Spectrum:
    """The spectrum of the column ``x`` of ``points``: one per task, then combined ``FAN_IN`` at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(size)
        for batch in batches:
            for x in matrix(batch.column("x"), size).astype(float):
                own.add(x)
        if own.n:
            yield pa.RecordBatch.from_pylist([own.row()])

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        whole = Spectrum.empty(size)
        for row in rows.itertuples():
            whole.merge(Spectrum.read(row))
        return pd.DataFrame([whole.row()])

    spectra = stored(points.select("x").mapInArrow(run, SPECTRUM))
    while (count := spectra.count()) > 1:
        group = F.pmod(F.xxhash64("n", "mean"), F.lit(-(-count // FAN_IN)))
        spectra = stored(spectra.groupBy(group).applyInPandas(combine, SPECTRUM))
    return Spectrum.read(spectra.first())


def gram(points: DataFrame, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Mean of ``y y'`` over all ``points``, where ``y`` are the coordinates of ``x - centre`` in ``basis``."""
    size, wide = basis.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((wide, wide)), 0
        for batch in batches:
            y = (matrix(batch.column("x"), size) - centre) @ basis
            total, n = total + y.T @ y, n + len(y)
        rows = pa.array(np.arange(wide + 1))
        yield pa.RecordBatch.from_arrays([rows, pa.array([*total.tolist(), [float(n)] * wide])], ["row", "sums"])

    parts = points.select("x").mapInArrow(run, "row long, sums array<double>").select("row", F.posexplode("sums").alias("column", "part"))
    sums = np.zeros((wide + 1, wide))
    for r in parts.groupBy("row", "column").agg(F.sum("part").alias("total")).collect():
        sums[r.row, r.column] = r.total
    return sums[:wide] / sums[wide, 0]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of each vector of ``vectors`` (``vec_id``, ``embedding``) along the principal components, with variance one.

    Entries become whole numbers ``x = floor(64 * entry) + 1000000``. Means and components are those of the distinct ``x``,
    so copies don't count twice. Returns, for each vector and component from 1 on: ``vec_id``, ``component``, ``n`` (distinct
    vectors), ``deviation`` (squared distance of ``n * x`` from the sum of all, null beyond a long), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the covariance of the result is from the identity).

    Vectors that are null or empty or hold null or non-finite entries are left out, as are those whose length is not the
    table's most frequent one. Repeated rows and null ids are kept, other columns are not. Where a component has no
    variance, ``whitened`` is null; ``explained`` is null if no component has any.
    """
    entries = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + OFFSET)
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    sound = vectors.where(F.col("embedding").isNotNull() & ~bad & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), "embedding")
    lengths = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = lengths["size"]
    numbers = sound.where(F.size("embedding") == size).select("vec_id", entries.alias("x"))
    points = stored(numbers.select("x").distinct())
    totals = points.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("total"), F.count("*").alias("n")).collect()
    n, sums = totals[0].n, np.zeros(size, np.int64)
    for r in totals:
        sums[r.i] = r.total
    centre = sums / n

    basis, _ = np.linalg.qr(spectrum_of(points, size).vectors[:, ::-1])
    variance, turn = np.linalg.eigh(gram(points, centre, basis))
    trace = float(variance.sum())
    wide = min(components, size)
    variance, axes = variance[::-1][:wide], (basis @ turn[:, ::-1])[:, :wide]
    live = variance > 1e-12 * trace
    scaled = axes[:, live] / np.sqrt(variance[live])
    error = float(np.abs(gram(points, centre, scaled) - np.eye(live.sum())).max()) if live.any() else None
    explained = [float(v / trace) if trace else None for v in variance]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), size)
            away = n * x - sums
            fits = (np.square(away.astype(float)).sum(axis=1) < 2.0**63) & (np.abs(x - centre).max(axis=1, initial=0) * n < 2.0**62)
            white = np.zeros((len(x), wide))
            white[:, live] = (x - centre) @ scaled
            rows = np.repeat(np.arange(len(x)), wide)
            constant = lambda value, kind: pa.array([value] * len(rows), kind)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, wide + 1, dtype=np.int32), len(x))),
                    constant(n, pa.int64()),
                    pa.array(np.square(away).sum(axis=1)[rows], mask=~fits[rows]),
                    pa.array(white.ravel(), mask=np.tile(~live, len(x))),
                    pa.array(explained * len(x), pa.float64()),
                    constant(error, pa.float64()),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return numbers.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whiten all vectors of the ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
