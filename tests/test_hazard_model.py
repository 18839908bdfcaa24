"""The proportional-hazards model against the partial likelihood written out."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from neurocohort import jobs
from neurocohort.plans.model import proportional_hazards

SCHEMA = "g string, day int, died int, a double, b double"


def plain_likelihood(rows: list[tuple], beta: np.ndarray) -> float:
    def score(row: tuple) -> float:
        return beta[0] * row[3] + beta[1] * row[4]

    return sum(
        score(row) - math.log(sum(math.exp(score(other)) for other in rows if other[0] == row[0] and other[1] >= row[1])) for row in rows if row[2]
    )


def test_reaches_the_maximum_with_ties_and_groups(spark):
    rng = random.Random(1)  # made-up patients; days are coarse, so many deaths are tied
    rows = []
    for _ in range(150):
        a, b = rng.gauss(60, 10), float(rng.random() < 0.4)
        rows.append((rng.choice("xyz"), int(rng.expovariate(0.05 * math.exp(0.04 * (a - 60) - 0.8 * b))), int(rng.random() < 0.7), a, b))
    found = proportional_hazards(spark.createDataFrame([*rows, ("x", 3, 1, None, 1.0)], SCHEMA), "day", "died", "g", ["a", "b"]).collect()
    beta, steps = np.array([r["coefficient"] for r in found]), np.array([1e-3, 1e-2])
    e = np.diag(steps)
    value = plain_likelihood(rows, beta)
    slope = [(plain_likelihood(rows, beta + e[i]) - plain_likelihood(rows, beta - e[i])) / 2 for i in range(2)]
    assert all(value > plain_likelihood(rows, beta + sign * e[i]) for i in range(2) for sign in (1, -1))
    assert np.abs(slope).max() < 1e-2
    curve = np.array([[(plain_likelihood(rows, beta + e[i] + e[j]) - plain_likelihood(rows, beta + e[i] - e[j]) - plain_likelihood(rows, beta - e[i] + e[j])
                        + plain_likelihood(rows, beta - e[i] - e[j])) / (4 * steps[i] * steps[j]) for j in range(2)] for i in range(2)])
    assert [r["standard_error"] for r in found] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(-curve))), rel=1e-3)
    assert {(r["patients"], r["deaths"]) for r in found} == {(150, sum(r[2] for r in rows))}


@pytest.mark.parametrize("rows", [[], [("x", 1, 1, 1.0, 2.0), ("x", 2, 1, 0.0, 1.0)], [("x", 5, 0, 1.0, 2.0)]])
def test_no_single_maximum_gives_no_estimates(spark, rows):
    found = proportional_hazards(spark.createDataFrame(rows, SCHEMA), "day", "died", "g", ["a", "b"]).collect()
    assert [(r["term"], r["coefficient"], r["patients"]) for r in found] == [("a", None, len(rows)), ("b", None, len(rows))]


def test_cohort_factors(spark, medium):
    found = {r["term"]: r for r in jobs.prognostic_factors(spark, medium).collect()}
    assert list(found) == ["age", "sex_female", "SAPS_total_score", "any_AMV"]
    assert all(r["standard_error"] > 0 and r["hazard_ratio"] == pytest.approx(math.exp(r["coefficient"])) for r in found.values())
