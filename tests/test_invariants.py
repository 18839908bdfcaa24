"""Laws of the study tables on the shipped extracts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from neurocohort import jobs
from neurocohort.plans.study import CohortBuild, StudyConfig
from neurocohort.sources.registry import read_registry
from tests.helpers import rows


@pytest.fixture(scope="module")
def cohort(spark, medium):
    return jobs.cohort_summary(spark, medium).cache()


def test_admission_ids_are_exactly_one_to_n(spark, medium):
    adm = jobs.admission_ids(spark, medium)
    n = adm.count()
    stats = adm.agg(F.min("HADM_ID"), F.max("HADM_ID"), F.countDistinct("HADM_ID")).collect()[0]
    assert tuple(stats) == (1, n, n)


def test_classification_has_one_row_per_site_admission(spark, medium):
    classified = jobs.classify_admissions(spark, medium)
    site = jobs.site_admissions(spark, medium)
    assert classified.count() == site.count() == classified.select("HADM_ID").distinct().count()


def test_cohort_laws(cohort):
    assert cohort.count() == cohort.select("LopNr").distinct().count()
    assert len(cohort.columns) == 63
    assert cohort.where(F.col("DX_GROUP") == "OTHER").count() == 0
    assert cohort.where(F.col("DX_ORDER") != 1).count() == 0
    assert cohort.where(~((F.col("d7") <= F.col("d30")) & (F.col("d30") <= F.col("d90"))
                          & (F.col("d90") <= F.col("d365")))).count() == 0
    assert cohort.where((F.col("overall_unconcious") == 1) & (F.col("overall_obtunded") != 1)).count() == 0
    assert cohort.where((F.col("SAPS_obtunded") == 1) & (F.col("overall_obtunded") != 1)).count() == 0


def test_cohort_does_not_depend_on_partitioning(spark, medium, cohort):
    reg = read_registry(spark, medium)
    shuffled = reg.replace(par=reg.par.repartition(5, F.rand(3)), sir_basdata=reg.sir_basdata.repartition(3))
    other = CohortBuild(shuffled, StudyConfig(num_partitions=13)).cohort_summary()
    assert rows(other) == rows(cohort)


def test_stream_free_reports_are_consistent(spark, medium, cohort):
    mortality = jobs.cohort_group_mortality(spark, medium).collect()
    assert sum(r.patients for r in mortality) == cohort.count()
    for r in mortality:
        assert r.deaths_d7 <= r.deaths_d30 <= r.deaths_d90 <= r.deaths_d365 <= r.patients
    tbi = jobs.tbi_30day_mortality(spark, medium)
    assert tbi.count() == cohort.where(F.col("DX_GROUP") == "TBI").count()


def test_registry_load_counts_add_up(spark, medium):
    for r in jobs.registry_load(spark, medium).collect():
        assert r.rows_in == r.rows_kept + r.rows_quarantined


def test_explicit_hot_key_split_gives_the_same_tables(spark, medium, cohort):
    reg = read_registry(spark, medium)
    default = CohortBuild(reg)
    # At sf0.01 the placeholder patient holds a few thousand admissions: a threshold of 500 makes it heavy.
    split = CohortBuild(reg, StudyConfig(heavy_rows=500))
    assert rows(split.cohort_summary()) == rows(cohort)
    assert rows(split.admission_outcomes()) == rows(default.admission_outcomes())
    assert rows(split.classified) == rows(default.classified)


def test_cohort_does_not_depend_on_session_time_zone(spark, medium, cohort):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = rows(jobs.cohort_summary(spark, medium))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert shifted == rows(cohort)
