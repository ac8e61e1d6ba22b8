"""Whitening of embeddings: uncorrelated leading components with variance one.

Entries are taken in steps of 1/256, as whole numbers, so equal vectors stay equal and sums
are exact. The covariance is that of the distinct vectors: tasks add up centred products,
and only one matrix of dimension x dimension reaches the driver, which finds its leading
eigenvectors. They are broadcast to project all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .eigen import leading_components
from .storage import saved

STEPS = 256
COMPONENTS = 4
# Rows handled at once; this bounds the arrays in a task.
ROWS = 4096
_EXACT = "decimal(38,0)"


@dataclass
class Whitening:
    """What the distinct vectors say: their number, sums, leading components and the measured error."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    @property
    def varied(self) -> np.ndarray:
        """Which components have a variance above rounding errors."""
        return self.values > len(self.sums) * np.finfo(float).eps * self.trace

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of whole-number vectors; NaN where a component has no variance."""
        scale = np.sqrt(np.where(self.varied, self.values, np.nan))
        return (x.astype(float) - self.sums.astype(float) / self.n) @ self.vectors.T / scale

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact sum over dimensions of (n * entry - sum) ** 2 for each vector."""
        squares, products = _exact((x * x).sum(axis=1)), _exact(x) @ self.sums
        own = int((self.sums * self.sums).sum())
        return [self.n * (self.n * int(a) - 2 * int(b)) + own for a, b in zip(squares, products)]


def _exact(x: np.ndarray) -> np.ndarray:
    """``x`` as Python's unbounded integers."""
    return x.astype(object)


def _narrow(x: np.ndarray) -> np.ndarray:
    """64-bit integers where products of entries can't overflow, else unbounded ones."""
    return x if not x.size or np.abs(x.astype(float)).max() < 2 ** 24 else _exact(x)


def whole_numbers(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number vectors, for each vector length; unusable vectors are left out."""
    rows = np.flatnonzero(column.is_valid())
    column = column.drop_null()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    ends = np.cumsum(np.diff(column.offsets.to_numpy()))
    lengths = np.diff(ends, prepend=0)
    for length in np.unique(lengths[lengths > 0]):
        same = np.flatnonzero(lengths == length)
        for part in np.split(same, range(ROWS, len(same), ROWS)):
            entries = values[(ends[part] - length)[:, None] + np.arange(length)]
            good = np.isfinite(entries).all(axis=1)
            with np.errstate(over="ignore"):
                steps = np.floor(entries[good] * STEPS)
            inside = np.clip(steps, -2.0 ** 63, 2.0 ** 63 - 1024).astype(np.int64)
            yield rows[part[good]], np.where(steps >= 2.0 ** 63, np.iinfo(np.int64).max, inside)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each usable vector as bytes, with two, four or eight for an entry as its largest one needs."""
    for batch in batches:
        for _, x in whole_numbers(batch.column(0)):
            size = np.full(len(x), 8)
            size[((x >= -2 ** 31) & (x < 2 ** 31)).all(axis=1)] = 4
            size[((x >= -2 ** 15) & (x < 2 ** 15)).all(axis=1)] = 2
            for width in (2, 4, 8):
                part = x[size == width].astype(f"<i{width}")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), x.shape[1]), pa.int32()), pa.array([v.tobytes() for v in part], pa.binary())],
                    ["dimensions", "vector"])


def _unpacked(frames: Iterator[pd.DataFrame], dimensions: int) -> Iterator[np.ndarray]:
    for frame in frames:
        widths = frame["vector"].str.len() // dimensions
        for width, vectors in frame["vector"].groupby(widths):
            for at in range(0, len(vectors), ROWS):
                part = b"".join(vectors.iloc[at:at + ROWS])
                yield np.frombuffer(part, f"<i{width}").reshape(-1, dimensions).astype(np.int64)


def _added(partial: DataFrame) -> pd.DataFrame:
    """The sums over all tasks of (line, values) rows, in order of lines."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(v, float) for v in rows["values"]], axis=0)
        return pd.DataFrame({"line": rows["line"].iloc[:1], "values": [total.tobytes()]})

    return partial.groupBy("line").applyInPandas(add, partial.schema).toPandas().sort_values("line")


def _covariance(vectors: DataFrame, mean: np.ndarray, n: int, project=lambda x: x) -> np.ndarray:
    """Covariance of the projected vectors, centred before multiplying."""
    dimensions = len(mean)

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for x in _unpacked(frames, dimensions):
            centred = project(x - mean)
            total = total + centred.T @ centred
        if np.ndim(total):
            yield pd.DataFrame({"line": range(len(total)), "values": [row.tobytes() for row in total]})

    added = _added(vectors.mapInPandas(products, "line int, values binary"))
    return np.array([np.frombuffer(v, float) for v in added["values"]]) / n


def fit_whitening(embeddings: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from the distinct vectors of all rows; None if no row is usable."""
    distinct = saved(embeddings.select("embedding").mapInArrow(_pack, "dimensions int, vector binary").distinct(), "vectors")
    usual = distinct.groupBy("dimensions").count().orderBy(F.desc("count"), F.desc("dimensions")).first()
    if usual is None:
        return None
    dimensions, n = usual
    vectors = distinct.where(F.col("dimensions") == dimensions).select("vector")

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in _unpacked(frames, dimensions):
            yield pd.DataFrame({"line": range(dimensions), "total": [str(s) for s in _narrow(x).sum(axis=0)]})

    totals = (vectors.mapInPandas(sums, "line int, total string")
              .groupBy("line").agg(F.sum(F.col("total").cast(_EXACT)).alias("total")).orderBy("line").collect())
    exact = np.array([int(r.total) for r in totals], object)
    mean = exact.astype(float) / n
    covariance = _covariance(vectors, mean, n)
    values, axes = leading_components(covariance, components)
    found = Whitening(n, exact, values, axes, float(np.trace(covariance)))
    if found.varied.any():
        basis = (axes[found.varied] / np.sqrt(values[found.varied])[:, None]).T
        whitened = _covariance(vectors, mean, n, lambda x: x @ basis)
        found.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return found


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project the rows of ``embeddings`` (vec_id, embedding) on their leading components.

    Returns one row for each usable row and component: vec_id, component (from 1, by falling
    variance), n (distinct vectors), deviation (decimal: the exact sum over dimensions of
    (n * entry - sum) ** 2, null from 10 ** 38 on), whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity).

    Rows without a vector, with an empty one or with an entry that is null or not finite are
    left out, as are rows whose vectors are not of the length that most distinct vectors have.
    A component without variance has null in ``whitened`` and 0 in ``explained``. Vectors of
    fewer dimensions than ``components`` have as many components as dimensions. Repeated rows
    and rows without vec_id keep their own result rows. Entries beyond a 64-bit number of
    steps count as its bounds. Other columns are ignored.
    """
    fitted = fit_whitening(embeddings, components)
    schema = f"vec_id long, deviation {_EXACT}, whitened array<double>"
    if fitted is None:
        projected, fitted = embeddings.sparkSession.createDataFrame([], schema), Whitening(
            0, np.empty(0, object), np.empty(0), np.empty(0), 0.0)
    else:
        shared = embeddings.sparkSession.sparkContext.broadcast(fitted)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            whitening = shared.value
            for batch in batches:
                for rows, x in whole_numbers(batch.column("embedding")):
                    if x.shape[1] != len(whitening.sums):
                        continue
                    deviations = [str(d) if d < 10 ** 38 else None for d in whitening.deviations(_narrow(x))]
                    flat = pa.array(whitening.project(x).ravel(), from_pandas=True)
                    ends = np.arange(len(x) + 1, dtype=np.int32) * len(whitening.values)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("vec_id").take(pa.array(rows)), pa.array(deviations).cast(pa.decimal128(38, 0)),
                         pa.ListArray.from_arrays(pa.array(ends), flat)], ["vec_id", "deviation", "whitened"])

        projected = embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(project, schema)
    shares = [float(v) for v in np.where(fitted.varied, fitted.values, 0) / (fitted.trace or 1.0)]
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"))
