"""Streams over several arriving files equal the batch jobs, and resume after a stop."""

from __future__ import annotations

from pyspark.sql import functions as F

from neurocohort import jobs
from neurocohort.plans.study import CohortBuild, StudyConfig
from neurocohort.sources.registry import TABLE_NAMES, read_registry, read_table
from neurocohort.streaming import jobs as streams
from tests.helpers import rows


def split_into_files(spark, location, name, folder, files):
    """Copy one table as a folder of ``files`` files in shuffled order."""
    table = read_table(spark, location, name)
    table.repartition(files, F.rand(11)).write.parquet(f"{folder}/{name}.parquet")
    return f"{folder}/{name}.parquet"


def test_sofa_worst_stream_in_batches_with_restart(spark, medium, scratch):
    split_into_files(spark, medium, "sir_sofa", f"{scratch}/in", 4)
    state = f"{scratch}/state"
    first = streams.read_stream(spark, f"{scratch}/in", "sir_sofa", max_files=1)
    streams.run_sofa_worst(first, state)
    # A second run over the same source and state resumes: no row is counted twice.
    again = streams.read_stream(spark, f"{scratch}/in", "sir_sofa", max_files=1)
    result = streams.run_sofa_worst(again, state)
    assert rows(result) == rows(jobs.sofa_worst(spark, medium))
    assert spark.read.parquet(f"{state}/updates").select("batch_id").distinct().count() == 4


def test_sofa_worst_stream_takes_late_rows(spark, medium, scratch):
    sofa = read_table(spark, medium, "sir_sofa")
    early, late = sofa.randomSplit([0.7, 0.3], seed=5)
    early.write.parquet(f"{scratch}/in/sir_sofa.parquet")
    state = f"{scratch}/state"
    streams.run_sofa_worst(streams.read_stream(spark, f"{scratch}/in", "sir_sofa"), state)
    late.write.mode("append").parquet(f"{scratch}/in/sir_sofa.parquet")
    result = streams.run_sofa_worst(streams.read_stream(spark, f"{scratch}/in", "sir_sofa"), state)
    assert rows(result) == rows(jobs.sofa_worst(spark, medium))


def test_stay_link_stream_equals_batch_links(spark, medium, scratch):
    split_into_files(spark, medium, "sir_basdata", f"{scratch}/in", 3)
    build = CohortBuild(read_registry(spark, medium))
    stays = streams.read_stream(spark, f"{scratch}/in", "sir_basdata", max_files=1)
    out = streams.run_stay_links(stays, build.site_admissions, f"{scratch}/links", StudyConfig())
    stays = streams.read_stream(spark, f"{scratch}/in", "sir_basdata", max_files=1)
    out = streams.run_stay_links(stays, build.site_admissions, f"{scratch}/links", StudyConfig())
    assert rows(out) == rows(build.links())


def test_classify_stream_equals_batch_without_ids(spark, medium, scratch):
    split_into_files(spark, medium, "par", f"{scratch}/in", 3)
    reg = read_registry(spark, medium)
    admissions = streams.read_stream(spark, f"{scratch}/in", "par", max_files=1)
    out = streams.run_classification(admissions, reg.dors, f"{scratch}/classified", StudyConfig())
    want = CohortBuild(reg).classified.select("LopNr", "INDATUM", "Diagnos", "Op", "DX_GROUP")
    assert rows(out) == rows(want)


def test_links_keep_one_numbering_when_admissions_are_added(spark, small, scratch):
    for name in TABLE_NAMES:
        table = read_table(spark, small, name)
        table = table.where("LopNr % 2 = 0") if name == "par" else table.where("VtfId_LopNr % 2 = 0") if name == "sir_basdata" else table
        table.write.parquet(f"{scratch}/{name}.parquet")
    fixed = CohortBuild(read_registry(spark, scratch)).site_admissions
    numbered = rows(fixed.select("HADM_ID", "LopNr", "INDATUM"))
    streams.stay_link_stream(spark, scratch)
    read_table(spark, small, "par").where("LopNr % 2 != 0").write.mode("append").parquet(f"{scratch}/par.parquet")
    read_table(spark, small, "sir_basdata").where("VtfId_LopNr % 2 != 0").write.mode("append").parquet(f"{scratch}/sir_basdata.parquet")
    links = streams.stay_link_stream(spark, scratch)
    assert links.where("VtfId_LopNr % 2 != 0").count() > 0
    assert set(rows(links.select("HADM_ID", "LopNr", "INDATUM"))) <= set(numbered)
