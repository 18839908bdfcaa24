"""The logistic model matches a direct Newton fit; approximate reports stay within their bounds."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from neurocohort import jobs
from neurocohort.plans.model import logistic_model
from neurocohort.plans.study import CohortBuild
from neurocohort.sources.registry import read_registry


def newton_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    design = np.column_stack([np.ones(len(y)), x])
    beta = np.zeros(design.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ beta))
        grad = design.T @ (y - p)
        hess = design.T @ (design * (p * (1 - p))[:, None])
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_logistic_model_matches_direct_fit(spark, medium):
    cohort = CohortBuild(read_registry(spark, medium)).cohort_summary()
    used = cohort.select("d30", "SAPS_total_score", "age").dropna().collect()
    y = np.array([r.d30 for r in used], dtype=float)
    x = np.array([[r.SAPS_total_score, r.age] for r in used], dtype=float)
    want = newton_fit(x, y)
    got = {r.term: (r.coefficient, r.n_rows) for r in logistic_model(cohort, "d30", ["SAPS_total_score", "age"]).collect()}
    assert got["intercept"][1] == len(used)
    for term, value in zip(["intercept", "SAPS_total_score", "age"], want):
        assert math.isclose(got[term][0], value, rel_tol=1e-4, abs_tol=1e-6)


def test_approx_patients_within_five_percent(spark, medium):
    approx = {r.DX_GROUP: (r.approx_patients, r.exact_admissions) for r in jobs.approx_patients_per_group(spark, medium).collect()}
    classified = CohortBuild(read_registry(spark, medium)).classified
    exact = {r.DX_GROUP: (r.p, r.a) for r in classified.groupBy("DX_GROUP").agg(
        F.countDistinct("LopNr").alias("p"), F.count(F.lit(1)).alias("a")).collect()}
    assert approx.keys() == exact.keys()
    for group, (patients, admissions) in exact.items():
        assert abs(approx[group][0] - patients) <= 0.05 * patients
        assert approx[group][1] == admissions


def test_approx_quantiles_rank_within_one_percent(spark, medium):
    stays = read_registry(spark, medium).sir_basdata.where(F.col("VardTidMinuter").isNotNull())
    values = {}
    for r in stays.select("AvdNamn", "VardTidMinuter").collect():
        values.setdefault(r.AvdNamn, []).append(r.VardTidMinuter)
    for r in jobs.approx_icu_minutes_quantiles(spark, medium).collect():
        vals = sorted(values[r.AvdNamn])
        n = len(vals)
        assert r.stays == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_length_of_stay_quantiles_rank_within_one_percent(spark, medium):
    cohort = CohortBuild(read_registry(spark, medium)).cohort_summary()
    values = {}
    for r in cohort.where(F.col("sir_total_time").isNotNull()).select("DX_GROUP", "sir_total_time").collect():
        values.setdefault(r.DX_GROUP, []).append(r.sir_total_time)
    got = jobs.length_of_stay_by_group(spark, medium).collect()
    assert {r.DX_GROUP for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.DX_GROUP])
        n = len(vals)
        assert r.stays == n
        for q, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)
