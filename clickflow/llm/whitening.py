"""Whitened principal components of embeddings, by shifted CholeskyQR.

Vectors become integers first, and each distinct one counts once for the fit. A pass over
the centred rows sums their Gram matrix, task by task. Its Cholesky factor, from a matrix
shifted by a little so that it always exists, brings the rows close to orthogonal by a
triangular solve; two more passes repeat that on the result. The product of the factors is
the R of the rows' QR decomposition, and its singular values and vectors are those of the
rows. Only matrices as wide as a vector reach the driver.

Defined cases: vectors that are null, empty or hold null or non-finite components take no
part; vectors of different lengths are fitted apart; repeated rows are returned one by one;
directions without variance aren't components, so equal vectors give no rows; a deviation
that doesn't fit 64 bits is null; an empty table gives an empty table; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import stored
from clickflow.llm.topk import quantised

#: Share of all variance below which a direction counts as having none; the shifts leave less.
NO_VARIANCE = 1e-12
_SCHEMA = (
    "id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


class Centre:
    """Count and sums of the fitted vectors, which centre others."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, sums

    def _differences(self, cells: np.ndarray) -> np.ndarray:
        """``n * cells - sums``, exactly: in 64 bits where they suffice, else in Python's integers."""
        largest = self.n * int(np.abs(cells.astype(np.float64)).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if largest < 2**62 else object
        return self.n * cells.astype(kind) - np.array(self.sums, kind)

    def centred(self, cells: np.ndarray) -> np.ndarray:
        return (self._differences(cells) / self.n).astype(np.float64)

    def deviations(self, cells: np.ndarray) -> list[int | None]:
        """Sums of the squared differences of each row; null where 64 bits can't hold them."""
        differences = self._differences(cells)
        rough = (differences.astype(np.float64) ** 2).sum(axis=1)
        if rough.max(initial=0) < 2**62:
            return (differences**2).sum(axis=1).tolist()
        exact = [sum(int(d) ** 2 for d in row) if about < 2**64 else 2**64 for row, about in zip(differences, rough, strict=True)]
        return [total if total < 2**63 else None for total in exact]


def _matrices(batches: Iterator[pa.RecordBatch], column: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        yield batch, batch.column(column).flatten().to_numpy().reshape(-1, width)


def centre_of(vectors: DataFrame) -> Centre:
    """The centre of ``vectors`` (cells), summed in two halves that can't overflow."""
    cells = vectors.select(F.posexplode("cells").alias("at", "cell")).groupBy("at")
    high, low = F.shiftright("cell", 32), F.col("cell").bitwiseAND(F.lit(2**32 - 1))
    totals = cells.agg(F.count("cell").alias("n"), F.sum(high).alias("high"), F.sum(low).alias("low")).collect()
    ordered = sorted(totals, key=lambda row: row["at"])
    return Centre(ordered[0]["n"], [(row["high"] << 32) + row["low"] for row in ordered])


def gram(vectors: DataFrame, width: int, centre: Centre, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of ``project(rows)``, for the centred rows of ``vectors`` (cells)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, cells in _matrices(batches, 0, width):
            rows = project(centre.centred(cells))
            total = total + rows.T @ rows
        if not np.isscalar(total):
            yield pa.record_batch([pa.array([total.ravel()])], names=["products"])

    sums = vectors.select("cells").mapInArrow(partial, "products array<double>")
    sums = sums.select(F.posexplode("products").alias("at", "product")).groupBy("at").agg(F.sum("product").alias("sum"))
    values = np.array([row["sum"] for row in sorted(sums.collect(), key=lambda row: row["at"])])
    return values.reshape(round(len(values) ** 0.5), -1)


def r_factor(vectors: DataFrame, width: int, centre: Centre) -> np.ndarray:
    """R of the QR decomposition of the centred rows, by three shifted Cholesky factors."""
    r = np.eye(width)
    for _ in range(3):
        products = gram(vectors, width, centre, lambda rows, r=r: np.linalg.solve(r.T, rows.T).T)
        r = _shifted_cholesky(products) @ r
    return r


def _shifted_cholesky(products: np.ndarray) -> np.ndarray:
    """The upper factor of ``products`` with the least shift, of a few rounding errors, that has one."""
    shift = len(products) * np.finfo(float).eps * np.trace(products)
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            shift *= 8


def _whiten(rows: DataFrame, width: int, components: int) -> DataFrame:
    vectors = stored(rows.select("cells").distinct(), "distinct-vectors")
    centre = centre_of(vectors)
    if centre.n == 1:  # without variance there are no components
        return rows.sparkSession.createDataFrame([], _SCHEMA)
    _, values, directions = np.linalg.svd(r_factor(vectors, width, centre))
    variances = values**2 / centre.n
    explained = variances / variances.sum()
    count = int((explained[:components] > NO_VARIANCE).sum())
    to_components = directions[:count].T / np.sqrt(variances[:count])

    def with_one(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows @ to_components, np.ones(len(rows))])

    products = gram(vectors, width, centre, with_one) / centre.n
    covariance = products[:count, :count] - np.outer(products[:count, count], products[:count, count])
    error = float(np.abs(covariance - np.eye(count)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cells in _matrices(batches, 1, width):
            size = len(cells) * count
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(cells)), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(cells))),
                pa.array(np.full(size, centre.n)),
                pa.array(centre.deviations(cells), pa.int64()).take(pa.array(np.repeat(np.arange(len(cells)), count))),
                pa.array((centre.centred(cells) @ to_components).ravel()),
                pa.array(np.tile(explained[:count], len(cells))),
                pa.array(np.full(size, error)),
            ]
            yield pa.record_batch(columns, names=[part.split()[0] for part in _SCHEMA.split(", ")])

    return rows.select("id", "cells").mapInArrow(project, _SCHEMA)


def whitened_components(rows: DataFrame, vector: str, id_col: str, components: int = 4, scale: int = 256) -> DataFrame:
    """Each row's coordinates along the first ``components`` principal components, with variance 1.

    Vectors are fitted as floor(scale * x). Returns (id, component, n, deviation, whitened,
    explained, identity_error): the number of fitted vectors, the sum over dimensions of
    ``(n * x - sum)**2``, the component's share of all variance, and how far the covariance
    of the whitened fitted vectors is from the identity.
    """
    cells = rows.select(F.col(id_col).cast("long").alias("id"), quantised(vector, scale).alias("cells"))
    cells = cells.where(F.size("cells") > 0)
    widths = [row["width"] for row in cells.select(F.size("cells").alias("width")).distinct().collect()]
    parts = [_whiten(cells.where(F.size("cells") == width), width, components) for width in sorted(widths)]
    return reduce(DataFrame.unionByName, parts) if parts else rows.sparkSession.createDataFrame([], _SCHEMA)
