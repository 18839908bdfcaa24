"""One patient with thousands of admissions and stays does not multiply the work."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from neurocohort.operators import linkage, outcomes
from neurocohort.plans.study import CohortBuild
from neurocohort.sources.registry import read_registry
from tests.helpers import rows


def test_a_stay_meets_one_admission_per_day(spark):
    admissions = spark.range(6000).select(
        F.lit(1).cast("long").alias("LopNr"), F.col("id").alias("HADM_ID"), (F.lit(15000) + F.col("id") % 60).cast("int").alias("INDATUM"),
        F.lit(15070).alias("UTDATUM"), F.lit("x").alias("MVO"), F.lit("11001").alias("SJUKHUS"),
        F.when(F.col("id") % 7 == 0, "OTHER").when(F.col("id") % 2 == 0, "TBI").otherwise("ASAH").alias("DX_GROUP"),
    )
    stays = spark.range(500).select(
        F.col("id").alias("VtfId_LopNr"), F.lit(1).cast("long").alias("LopNr"), ((F.lit(15000) + F.col("id") % 60) * 86400).alias("InskrTidPunkt"),
        F.lit(None).cast("long").alias("UtskrTidPunkt"), F.lit("S-CIVA").alias("AvdNamn"),
    )
    every = linkage.link_stays_to_admissions(stays, admissions, carry=["DX_GROUP"])
    daily = linkage.link_stays_to_admissions(stays, linkage.best_admission_per_day(admissions, ["HADM_ID"]), carry=["DX_GROUP"])
    assert every.count() > 50 * daily.count()
    assert daily.groupBy("VtfId_LopNr").count().agg(F.max("count")).first()[0] <= 29
    for ranking in (linkage.TIME_FIRST, linkage.PRIORITY_FIRST):
        assert rows(linkage.top_link(daily, ranking)) == rows(linkage.top_link(every, ranking))


@pytest.mark.parametrize("ranking", [linkage.TIME_FIRST, linkage.PRIORITY_FIRST])
def test_builds_without_ids_choose_the_same_stays(spark, medium, ranking):
    reg = read_registry(spark, medium)
    columns = ["LopNr", "VtfId_LopNr", "INDATUM", "UTDATUM", "DX_GROUP"]
    numbered = CohortBuild(reg).first_stays(ranking).select(columns)
    assert rows(CohortBuild.without_ids(reg).first_stays(ranking).select(columns)) == rows(numbered)


def test_the_join_to_deaths_splits_a_heavy_patient(spark):
    """Adaptive execution deals one patient's many admissions to several tasks."""
    admissions = spark.range(0, 60000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).cast("long").alias("LopNr"), F.col("id").alias("HADM_ID"),
        F.lit(15000).alias("INDATUM"), F.lit(50).alias("ALDER"), F.lit("1").alias("Kon"), F.lit("7").alias("SJUKHUS"),
    )
    deaths = spark.range(0, 60000, 1, 8).select(F.col("id").alias("LopNr"), F.lit("20110301").alias("DODSDAT"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        result = outcomes.admission_outcomes(admissions, deaths, {}, (30,))
        assert len(result.collect()) == 60000
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("ranking", [linkage.TIME_FIRST, linkage.PRIORITY_FIRST])
def test_ranking_moves_no_pairs(spark, ranking):
    # Made-up patients with many stays and admissions; two stays are recorded twice, one of them for two patients.
    admissions = spark.range(600).select(
        (F.col("id") % 2).alias("LopNr"), ((F.col("id") % 2) * 1000 + F.col("id")).alias("HADM_ID"), (F.lit(15000) + F.col("id") % 37).cast("int").alias("INDATUM"),
        F.lit(15070).alias("UTDATUM"), F.lit("x").alias("MVO"), F.lit("11001").alias("SJUKHUS"), F.lit("S065").alias("Diagnos"), F.lit("").alias("Op"),
        F.when(F.col("id") % 7 == 0, "OTHER").when(F.col("id") % 3 == 0, "TBI").otherwise("ASAH").alias("DX_GROUP"),
    )
    stays = spark.range(102).select(
        (F.col("id") % 100).alias("VtfId_LopNr"), F.when(F.col("id") == 100, 1).otherwise(F.col("id") % 2).cast("long").alias("LopNr"),
        ((F.lit(15000) + F.col("id") % 50) * 86400).alias("InskrTidPunkt"), F.lit(None).cast("long").alias("UtskrTidPunkt"), F.lit("S-CIVA").alias("AvdNamn"),
    )
    found = linkage.rank_links(stays, admissions, ranking)
    links = linkage.classified_links(linkage.link_stays_to_admissions(stays, admissions, carry=["Diagnos", "Op", "DX_GROUP"]))
    priority = F.when(F.col("DX_GROUP") == "TBI", 1).otherwise(2)
    order = ["INDATUM", priority] if ranking == linkage.TIME_FIRST else [priority, "INDATUM"]
    number = F.row_number().over(Window.partitionBy("VtfId_LopNr").orderBy(*order, "HADM_ID")).cast("long")
    columns = ["VtfId_LopNr", "HADM_ID", "DX_GROUP", "DX_ORDER"]
    assert rows(found.select(columns)) == rows(links.withColumn("DX_ORDER", number).select(columns))
    # The join that forms the pairs is the last step.
    assert "Join" in found._jdf.queryExecution().executedPlan().toString().split("+- ")[2]
