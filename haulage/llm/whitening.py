"""Whitened vectors: centred, turned onto their principal directions and scaled to unit variance.

Coordinates are whole numbers, so sums and deviations are exact and equal on
any number of machines.  The centred rows are never gathered: every task brings
its own to a small triangular matrix by QR decomposition, and those matrices are
joined in rounds until one is left.  Its singular values and vectors
(``bidiagonal``) are those of all rows.

Defined results for odd input: a vector that is missing, holds a missing
coordinate or is shorter than the longest one is left out; repeated rows count
each time; directions without variance are not reported, so equal vectors have
no components; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.bidiagonal import right_singular
from haulage.llm.tables import map_arrow, record_batch, saved

COMPONENTS = 32
#: Rows that are centred and reduced at once, and triangular matrices that one task joins.
BLOCK_ROWS = 4096
FAN_IN = 32
LONG_MAX = float(1 << 63)

SUMS = pa.schema([("place", pa.int32()), ("sum", pa.int64()), ("rows", pa.int64())])
TRIANGLE = pa.schema([("r", pa.binary())])
MOMENTS = pa.schema([("place", pa.int32()), ("sum", pa.float64())])
RESULT = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("deviation", pa.int64()), ("whitened", pa.float64())])


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield part, _matrix(part["vector"])


def _column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = 0, 0
    for _, x in _blocks(batches):
        total, rows = total + x.sum(0), rows + len(x)
    if rows:
        yield record_batch(SUMS, np.arange(len(total)), total, np.full(len(total), rows))


class Centre:
    """The number of rows and the exact sum of each coordinate."""

    def __init__(self, rows: int, sums: np.ndarray):
        self.rows, self.sums = rows, sums

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """``rows`` times the distance from the mean, exact."""
        if len(x) and float(np.abs(x).max()) * self.rows * 2 >= LONG_MAX:
            raise OverflowError("coordinates times rows exceed 64 bits; use coarser coordinates")
        return x * self.rows - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) / self.rows

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Exact sums of squares of ``scaled``."""
        far = self.scaled(x)
        if len(far) and float((far.astype(float) ** 2).sum(1).max()) >= LONG_MAX * 0.999:
            raise OverflowError("a deviation exceeds 64 bits; use coarser coordinates")
        return (far * far).sum(1)


def _joined(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One triangular matrix with the same products of columns as all rows of the given ones."""
    r = None
    for m in matrices:
        r = np.linalg.qr(m if r is None else np.vstack([r, m]), mode="r")
    if r is not None:
        yield record_batch(TRIANGLE, [r.tobytes()])


def triangle(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """The triangular matrix of all centred rows."""
    width = len(centre.sums)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _joined(centre.centred(x) for _, x in _blocks(batches))

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _joined(np.frombuffer(r.as_py()).reshape(-1, width) for batch in batches for r in batch["r"])

    found = saved(map_arrow(vectors.select("vector"), first, TRIANGLE), "triangles")
    while (n := found.count()) > FAN_IN:
        found = saved(map_arrow(found.repartition(-(-n // FAN_IN)), further, TRIANGLE), "triangles")
    rows = [np.frombuffer(r["r"]).reshape(-1, width) for r in found.collect()]
    r = np.linalg.qr(np.vstack(rows), mode="r")
    return np.vstack([r, np.zeros((width - len(r), width))])


def _identity_error(stored: DataFrame, project, k: int, rows: int) -> float:
    """The largest entry of the whitened rows' covariance less the identity."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for _, x in _blocks(batches):
            w = project(x)
            total += np.vstack([w.T @ w, w.sum(0)])
        yield record_batch(MOMENTS, np.arange(total.size), total.ravel())

    found = map_arrow(stored.select("vector"), moments, MOMENTS).groupBy("place").agg(F.sum("sum").alias("sum")).toArrow()
    total = np.zeros((k + 1) * k)
    total[found["place"].to_numpy()] = found["sum"].to_numpy()
    total = total.reshape(k + 1, k) / rows
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers.
    Components are numbered from 1 by falling variance.  ``deviation`` is the
    squared distance from the mean, times the squared number of rows ``n``;
    ``explained`` is the component's share of all variance.
    """
    usable = vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")).where(
        F.col("vector").isNotNull() & ~F.exists("vector", lambda c: c.isNull()) & (F.size("vector") > 0))
    usable = saved(usable, "vectors")
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    stored = usable.where(F.size("vector") == longest)
    found = map_arrow(stored.select("vector"), _column_sums, SUMS).groupBy("place").agg(F.sum("sum").alias("sum"), F.sum("rows").alias("rows"))
    sums = found.orderBy("place").toArrow()
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not sums.num_rows:
        return vectors.sparkSession.createDataFrame([], schema)
    centre = Centre(sums["rows"][0].as_py(), sums["sum"].to_numpy())
    r = triangle(stored, centre)
    squares, directions = right_singular(r, most)
    k = len(squares)
    if not k:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(squares / centre.rows)

    def project(x: np.ndarray) -> np.ndarray:
        return centre.centred(x) @ scaled

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _blocks(batches):
            own = np.repeat(np.arange(len(x)), k)
            yield record_batch(
                RESULT, batch["vec_id"].take(pa.array(own)), np.tile(np.arange(1, k + 1), len(x)), centre.deviations(x)[own], project(x).ravel())

    error = _identity_error(stored, project, k, centre.rows)
    shares = F.array(*(F.lit(float(s)) for s in squares / (r * r).sum()))
    return map_arrow(stored, run, RESULT).select(
        "vec_id", "component", F.lit(centre.rows).cast("bigint").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))
