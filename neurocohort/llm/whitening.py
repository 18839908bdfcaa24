"""Whitening of embeddings by repeated Cholesky factorisation.

Whitened coordinates have no correlation and unit variance. Forming the
covariance and taking its eigenvectors would square the rounding error, so the
centred rows A are factored instead: A = Q R, with orthonormal columns in Q and
a small triangle R, whose singular vectors are the wanted components.

Each pass over the rows sums one small matrix, the Gram matrix of what the
passes before have left of A. Its Cholesky factor makes the columns more nearly
orthonormal, by a triangular solve of each row; the first factor is of a
slightly shifted matrix, which exists even if columns depend on each other. Two
or three passes do. Rows stay where they are, and only matrices whose size
depends on the length of the vectors reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurocohort.session import materialize

LARGEST = 2.0**31  # scaled entries are kept within this, so that squares of them fit 64 bits
PASSES = 8  # far more than any input has needed
SAME = 1e-10  # how near to 0 or 1 the eigenvalues of a finished Gram matrix are
LEAST = 1e-10  # singular values below this share of the largest are rounding errors
COLUMNS = 32  # solved together

OUTPUT = "id {id}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_numbers(vector: Column, steps: int, offset: int) -> Column:
    """``floor(steps * entry) + offset`` of each entry; null for a vector that is null or holds a null or non-finite entry."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    scaled = lambda c: F.greatest(F.least(c.cast("double") * steps, F.lit(LARGEST)), F.lit(-LARGEST))
    return F.when(usable, F.transform(vector, lambda c: F.floor(scaled(c)) + offset))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _solve(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """The rows Q with Q @ triangle = rows, for an upper triangle."""
    found = np.empty_like(rows)
    for start in range(0, rows.shape[1], COLUMNS):
        stop = min(start + COLUMNS, rows.shape[1])
        part = rows[:, start:stop] - found[:, :start] @ triangle[:start, start:stop]
        for at in range(start, stop):
            left = part[:, at - start] - found[:, start:at] @ triangle[start:at, at]
            found[:, at] = left / triangle[at, at]
    return found


@dataclass(frozen=True)
class Centre:
    """The exact mean of ``n`` whole-number vectors: ``whole + rest / n``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    @staticmethod
    def of(n: int, sums: list[int]) -> Centre:
        return Centre(n, np.array([s // n for s in sums], np.int64), np.array([s % n for s in sums], np.int64))

    def subtracted(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest / self.n

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """For each vector, the exact sum of squares of n times its distance from the mean."""
        apart = vectors - self.whole
        if apart.size and int(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2**63:
            apart = apart.astype(object)
        rest = self.rest.astype(object)
        squares, mixed = (apart * apart).sum(axis=1), apart.astype(object) @ rest
        return [self.n**2 * int(s) - 2 * self.n * int(m) + int((rest * rest).sum()) for s, m in zip(squares, mixed)]


def _gram(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``prepare(row)`` times itself: one matrix per task, added up by lines in parallel."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = prepare(_matrix(batch.column(0)))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            lines = pa.array(total.tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), lines], ["line", "cells"])

    def add(lines: pa.Table) -> pa.Table:
        total = _matrix(lines["cells"].combine_chunks()).sum(axis=0)
        return pa.table({"line": lines["line"][:1], "cells": pa.array([total.tolist()], pa.list_(pa.float64()))})

    schema = "line int, cells array<double>"
    found = vectors.mapInArrow(partial, schema).groupBy("line").applyInArrow(add, schema).toArrow().sort_by("line")
    return _matrix(found["cells"].combine_chunks())


def components_of(vectors: DataFrame, centre: Centre, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Up to ``most`` unit components as columns, their variances, and the variance of all together.

    Directions in which the vectors do not vary are no components.
    """
    triangles: list[np.ndarray] = []
    left_over = lambda rows: reduce(_solve, triangles, centre.subtracted(rows))
    for _ in range(PASSES):
        gram = _gram(vectors, left_over)
        sizes, axes = np.linalg.eigh(gram)
        if not triangles and sizes[-1] <= 0:
            return np.zeros((len(gram), 0)), np.zeros(0), 0.0
        if triangles and ((np.abs(sizes - 1) < SAME) | (np.abs(sizes) < SAME)).all():
            break
        shift = 0.0 if triangles and sizes[0] > SAME else 11 * gram.size * np.finfo(float).eps * sizes[-1]
        triangles.append(np.linalg.cholesky(gram + shift * np.eye(len(gram))).T)
    whole = np.sqrt(np.maximum(sizes, 0))[:, None] * axes.T @ reduce(lambda r, t: t @ r, triangles, np.eye(len(gram)))
    _, singular, components = np.linalg.svd(whole)
    kept = int((singular[:most] > LEAST * singular[0]).sum())
    return components[:kept].T, singular[:kept] ** 2 / centre.n, float((singular**2).sum() / centre.n)


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 16) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) of every row and component.

    ``vector_col`` holds arrays of whole numbers; see :func:`whole_numbers`.
    The fit counts each distinct vector once: ``n`` of them. ``component``
    counts from 1 by falling variance, ``explained`` is its share of all
    variance and ``whitened`` the row's coordinate along it, in standard
    deviations. ``deviation`` is the exact sum of squares of n times the row's
    distance from the mean. ``identity_error`` is how far the covariance of the
    whitened fit is from the identity, at most.

    Rows with a null or empty vector give no result, nor does an empty table.
    Repeated rows and ids each get their own. Directions without variance are
    no components, so equal vectors alone give no rows. Vectors of different
    lengths are fitted apart.
    """
    id_type = rows.schema[id_col].dataType.simpleString()
    given = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("size(vector) > 0")
    fit = materialize(given.select("vector").distinct(), "whitening")
    sums = fit.select(F.size("vector").alias("width"), F.posexplode("vector"))
    sums = sums.groupBy("width", "pos").agg(F.count("*").alias("n"), F.sum("col").alias("total")).orderBy("width", "pos").collect()
    found = [given.sparkSession.createDataFrame([], OUTPUT.format(id=id_type))]
    for width in sorted({row["width"] for row in sums}):
        own = [row for row in sums if row["width"] == width]
        of_width = F.size("vector") == width
        found.append(_whitened(given.where(of_width), fit.where(of_width), Centre.of(own[0]["n"], [r["total"] for r in own]), components, id_type))
    return reduce(DataFrame.unionByName, found[1:] or found)


def _whitened(rows: DataFrame, fit: DataFrame, centre: Centre, most: int, id_type: str) -> DataFrame:
    axes, variances, total = components_of(fit, centre, most)
    coordinates = lambda vectors: centre.subtracted(vectors) @ axes / np.sqrt(variances)
    kept = len(variances)
    error = float(np.abs(_gram(fit, coordinates) / centre.n - np.eye(kept)).max()) if kept else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if kept else ():
            vectors = _matrix(batch.column(1))
            each = pa.array(np.repeat(np.arange(len(vectors)), kept))
            repeated = lambda value: pa.array(np.full(len(each), value))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(vectors))),
                    repeated(centre.n),
                    pa.array(centre.deviations(vectors), pa.decimal128(38, 0)).take(each),
                    pa.array(coordinates(vectors).ravel()),
                    pa.array(np.tile(variances / total, len(vectors))),
                    repeated(error),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(run, OUTPUT.format(id=id_type))
