"""Whitened embeddings against a direct eigendecomposition, with odd rows and dependent dimensions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from neurocohort.llm import queries, whitening

VECTORS = "vec_id long, embedding array<float>, label int, component int, n long"  # the last two clash with names in results


def plain(rows: list[tuple], steps: int, offset: int):
    """Each usable row's whole numbers, the distinct ones, their mean, and covariance's eigenvalues and vectors."""
    usable = {i: v for i, v, *_ in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    whole = {i: tuple(math.floor(np.float64(np.float32(c)) * steps) + offset for c in v) for i, v in usable.items()}
    fit = np.array(sorted(set(whole.values())), object)
    apart = (fit * len(fit) - fit.sum(axis=0)).astype(float) / len(fit)
    sizes, axes = np.linalg.eigh(apart.T @ apart / len(fit))
    return whole, fit, sizes[::-1], axes[:, ::-1]


def test_query_matches_a_direct_eigendecomposition(spark, scratch):
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(400, 20)) @ np.diag(np.geomspace(3, 0.02, 20)) @ rng.normal(size=(20, 20))
    rows = [(i, [float(c) for c in v], 1, 0, 0) for i, v in enumerate(mixed)]
    rows += [(400 + i, rows[0][1], None, 0, 0) for i in range(30)]
    rows += [(500, None, 1, 0, 0), (501, [1.0, None] + [0.0] * 18, 1, 0, 0), (502, [math.nan] * 20, 1, 0, 0), (503, [math.inf] * 20, 1, 0, 0)]
    spark.createDataFrame(rows, VECTORS).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, scratch).toPandas()
    whole, fit, sizes, axes = plain(rows, 64, 1_000_000)
    assert set(found.vec_id) == set(whole) and len(found) == 16 * len(whole) and set(found.n) == {len(fit)}
    assert found.identity_error.max() < 1e-9 and found.identity_error.nunique() == 1
    sums = [int(s) for s in fit.sum(axis=0)]
    for k, part in found.groupby("component"):
        part = part.set_index("vec_id")
        assert part.explained.iloc[0] == pytest.approx(sizes[k - 1] / sizes.sum(), rel=1e-9)
        expected = {i: sum((len(fit) * c - s) / len(fit) * a for c, s, a in zip(x, sums, axes[:, k - 1])) / sizes[k - 1] ** 0.5 for i, x in whole.items()}
        sign = np.sign(expected[0] * part.whitened[0])
        assert max(abs(sign * part.whitened[i] - expected[i]) for i in whole) < 1e-6
        assert all(part.deviation[i] == sum((len(fit) * c - s) ** 2 for c, s in zip(x, sums)) for i, x in whole.items())


def test_nearly_dependent_dimensions_stay_exact(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**20), 2**20, size=(300, 3))
    near = np.column_stack([base, base.sum(axis=1) + rng.integers(0, 2, 300)])  # variances 10^13 apart
    rows = [(i, [int(c) for c in v]) for i, v in enumerate(near)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>"), components=4)
    assert found.agg(F.max("component"), F.max("identity_error")).first()[0] == 4
    assert found.agg(F.max("identity_error")).first()[0] < 1e-4


def test_directions_without_variance_are_no_components(spark):
    rows = [(i, [i % 7, 2 * (i % 7), 5, i % 3]) for i in range(60)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).toPandas()
    assert sorted(set(found.component)) == [1, 2] and found.identity_error.max() < 1e-9
    assert found.groupby("component").explained.first().sum() == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [3, 4]), (2, [3, 4]), (None, [3, 4])]])
def test_without_variance_there_are_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect() == []


def test_lengths_are_fitted_apart_and_large_entries_kept(spark):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [0.0]), (4, [3e38]), (4, [3e38]), (None, [0.0])]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", whitening.whole_numbers(F.col("embedding"), 64, 0).alias("vector"))
    found = whitening.whiten(given).toPandas()
    assert len(found) == 6 and set(found.n) == {2}
    assert found.whitened.abs().round(6).eq(1).all()
