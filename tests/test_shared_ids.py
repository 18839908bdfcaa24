"""Admissions are sorted once for each state of the extract, and all jobs share the result."""

from __future__ import annotations

import shutil
from pathlib import Path

from pyspark.sql import functions as F

from neurocohort import jobs
from neurocohort.plans.study import StudyConfig


def sorted_tables(spark) -> set[str]:
    """The tables of sorted admissions stored so far, in the shared or in this session's folder."""
    return {str(path) for path in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).parent.glob("**/sorted-admissions/*/table-*")}


def test_jobs_sort_once_until_the_extract_changes(spark, small, scratch):
    extract = f"{scratch}/registry"
    shutil.copytree(small, extract)
    Path(extract).chmod(0o755)  # the test tables may be read-only, and a copy keeps that
    before = sorted_tables(spark)
    first = {tuple(r) for r in jobs.admission_ids(spark, extract).collect()}
    jobs.site_admissions(spark, extract).count()
    assert {tuple(r) for r in jobs.admission_ids(spark, extract).collect()} == first
    assert len(sorted_tables(spark) - before) == 1

    smaller = spark.read.parquet(f"{small}/par.parquet").where(F.col("LopNr") % 2 == 0)
    smaller.write.parquet(f"{scratch}/changed")
    Path(f"{extract}/par.parquet").unlink()
    shutil.copytree(f"{scratch}/changed", f"{extract}/par.parquet")
    changed = jobs.admission_ids(spark, extract).select("HADM_ID").orderBy("HADM_ID").collect()
    assert [r[0] for r in changed] == list(range(1, len(changed) + 1)) and 0 < len(changed) < len(first)
    assert len(sorted_tables(spark) - before) == 2


def test_other_parameters_get_their_own_ids(spark, small):
    adults, all_ages = (jobs.build(spark, small, StudyConfig(min_age=age)).admissions.count() for age in (18, 0))
    assert adults < all_ages
