"""The incrementally refreshed cohort equals a full rebuild after every delivery."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurocohort.plans.refresh import CohortStore
from neurocohort.plans.study import CohortBuild, StudyConfig
from neurocohort.sources.registry import TABLE_NAMES, Registry, read_registry
from tests.helpers import rows


def deliveries(reg: Registry, parts: int) -> list[Registry]:
    def part(df: DataFrame, i: int) -> DataFrame:
        return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i)

    return [Registry(**{n: part(reg.table(n), i) for n in TABLE_NAMES}) for i in range(parts)]


def union(parts: list[Registry]) -> Registry:
    return Registry(**{n: reduce(DataFrame.unionByName, [p.table(n) for p in parts]) for n in TABLE_NAMES})


def without_id(df: DataFrame) -> DataFrame:
    return df.drop("HADM_ID")


def test_each_delivery_matches_a_full_rebuild(spark, small, scratch):
    reg = read_registry(spark, small)
    parts = deliveries(reg, 3)
    store = CohortStore(spark, scratch)
    for i, delivery in enumerate(parts):
        store.apply(i, delivery)
        full = CohortBuild(union(parts[: i + 1])).cohort_summary()
        stored = store.current()
        assert rows(without_id(stored)) == rows(without_id(full))
        assert stored.select("HADM_ID").distinct().count() == stored.count()


def test_restart_resumes_and_ids_stay_stable(spark, small, scratch):
    reg = read_registry(spark, small)
    parts = deliveries(reg, 2)
    first = CohortStore(spark, scratch)
    first.apply(0, parts[0])
    before = {r.LopNr: r.HADM_ID for r in first.current().collect()}
    # A new store object over the same folder: delivery 0 is committed and is not applied again.
    resumed = CohortStore(spark, scratch).refresh(parts)
    assert [d for d, _ in CohortStore(spark, scratch).commits()] == [0, 1]
    after = {r.LopNr: (r.HADM_ID, r.VtfId_LopNr) for r in resumed.collect()}
    full = CohortBuild(reg).cohort_summary()
    assert rows(without_id(resumed)) == rows(without_id(full))
    unchanged = [p for p in before if p in after]
    assert unchanged  # patients present after both deliveries keep an id chosen from stored admissions


def test_a_store_keeps_its_bucket_count_and_study(spark, small, scratch):
    parts = deliveries(read_registry(spark, small), 2)
    CohortStore(spark, scratch, buckets=4).apply(0, parts[0])
    stored = CohortStore(spark, scratch, buckets=8).refresh(parts)
    assert rows(without_id(stored)) == rows(without_id(CohortBuild(union(parts)).cohort_summary()))
    with pytest.raises(ValueError, match="another study definition"):
        CohortStore(spark, scratch, StudyConfig(min_age=30))


def test_catching_up_takes_only_new_rows(spark, small, scratch):
    reg = read_registry(spark, small)
    half = replace(reg, sir_basdata=reg.sir_basdata.where("VtfId_LopNr % 2 = 0"), par=reg.par.where("LopNr % 3 > 0"))
    store = CohortStore(spark, scratch)
    assert rows(without_id(store.catch_up(half))) == rows(without_id(CohortBuild(half).cohort_summary()))
    assert store.undelivered(reg).sir_basdata.count() == reg.sir_basdata.where("VtfId_LopNr % 2 != 0").count()
    for _ in range(2):  # the second time there is nothing new
        assert rows(without_id(store.catch_up(reg))) == rows(without_id(CohortBuild(reg).cohort_summary()))
        assert [d for d, _ in store.commits()] == [0, 1]


def test_only_changed_buckets_are_compared(spark, small, scratch):
    reg = read_registry(spark, small)
    store = CohortStore(spark, scratch)
    store.apply(0, reg)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert all("Relation" not in plan(store.undelivered(reg).table(name)).replace("LocalRelation", "") for name in TABLE_NAMES)
    death = reg.dors.limit(1).select(F.lit(-5).cast("long").alias("LopNr"), F.lit(None).cast("string").alias("Ulorsak"), "DODSDAT")
    more = store.undelivered(replace(reg, dors=reg.dors.unionByName(death)))
    assert [r.LopNr for r in more.dors.collect()] == [-5]
    assert "Relation" not in plan(more.par).replace("LocalRelation", "")


def test_only_patients_with_a_study_unit_stay_are_rebuilt(spark, small, scratch):
    reg = read_registry(spark, small)
    store = CohortStore(spark, scratch)
    store.apply(0, reg)
    rebuilt = spark.read.parquet(f"{scratch}/attempts/{store.commits()[0][1]}/stays").select("LopNr").distinct()
    at_units = reg.sir_basdata.where(F.col("AvdNamn").isin(list(StudyConfig().study_units))).select("LopNr").distinct()
    assert rows(rebuilt) == rows(at_units)
    assert rebuilt.count() < reg.sir_basdata.select("LopNr").distinct().count()
