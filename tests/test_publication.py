"""Published study tables agree with each other, are found later, and take in new rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from neurocohort import jobs
from neurocohort.plans.publication import latest_publication, publish_study, read_published
from neurocohort.sources.registry import TABLE_NAMES, read_table
from tests.helpers import rows


def test_publications_are_whole_and_take_in_new_rows(spark, small, scratch):
    for name in TABLE_NAMES:
        table = read_table(spark, small, name)
        part = table.where("LopNr % 2 = 0") if name == "par" else table
        part.write.parquet(f"{scratch}/raw/{name}.parquet")
    out = f"{scratch}/published"
    assert latest_publication(spark, out).count() == 0
    first = {r["table_name"]: r for r in publish_study(spark, f"{scratch}/raw", out).collect()}
    assert len(first) == 12

    read_table(spark, small, "par").where("LopNr % 2 != 0").write.mode("append").parquet(f"{scratch}/raw/par.parquet")
    second = publish_study(spark, f"{scratch}/raw", out)
    assert rows(latest_publication(spark, out)) == rows(second)
    for r in (*second.collect(), *first.values()):  # the older tables stay readable
        assert spark.read.parquet(r["location"]).count() == r["row_count"]
    assert first["par"]["row_count"] < read_published(spark, out, "par").count()

    cohort = read_published(spark, out, "cohort_summary")
    assert rows(cohort) == rows(jobs.cohort_summary(spark, small))
    assert cohort.join(read_published(spark, out, "stay_features"), "VtfId_LopNr", "left_anti").isEmpty()
    chosen = cohort.join(read_published(spark, out, "classify_admissions").withColumnRenamed("DX_GROUP", "found"), ["HADM_ID", "LopNr"])
    assert chosen.where(F.col("found") == F.col("DX_GROUP")).count() == cohort.count()
    ages = read_published(spark, out, "admission_outcomes").select("HADM_ID", "age", "days_alive")
    assert cohort.select("HADM_ID", "age", "days_alive").exceptAll(ages).isEmpty()
    with pytest.raises(LookupError):
        read_published(spark, out, "unknown")
