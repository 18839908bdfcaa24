"""Physical plans stay JVM-side and never gather admission rows into one task."""

from __future__ import annotations

import re

from neurocohort import jobs


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_plan_has_no_python_or_nested_loops(spark, small):
    plan = physical_plan(jobs.cohort_summary(spark, small))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan


def test_linkage_is_an_equi_join_on_patient_and_day(spark, small):
    plan = physical_plan(jobs.link_stays_to_admissions(spark, small))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) \[LopNr#\d+L?, _nc_candidate_day", plan)


def test_admission_numbering_has_no_single_partition_window_over_rows(spark, small):
    from neurocohort.plans.study import CohortBuild
    from neurocohort.sources.registry import read_registry

    build = CohortBuild(read_registry(spark, small), pin_ids=False)
    plan = physical_plan(build.admissions)
    assert "rangepartitioning(LopNr" in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # The one global window is the running sum over the per-partition row counts.
    assert len(windows) == 1 and "_nc_rows" in windows[0]


def test_filters_reach_the_parquet_scan(spark, small):
    plan = physical_plan(jobs.unit_stays(spark, small))
    assert "PushedFilters: [In(AvdNamn" in plan
    assert "ReadSchema: struct<VtfId_LopNr:bigint,LopNr:bigint,InskrTidPunkt:bigint,UtskrTidPunkt:bigint,AvdNamn:string>" in plan


def test_cohort_reads_stay_tables_only_for_chosen_stays(spark, small):
    plan = jobs.cohort_summary(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    # sir_basdata and the five child tables are each semi-joined to the chosen stays.
    assert plan.count("LeftSemi") == 6


def test_group_mortality_reads_no_stay_child_tables(spark, small):
    plan = physical_plan(jobs.cohort_group_mortality(spark, small))
    for table in ("sir_saps3", "sir_sofa", "sir_atgarder", "sir_diagnoser", "sir_begransningar"):
        assert f"{table}.parquet" not in plan
