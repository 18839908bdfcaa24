"""Event logs, contradictions between registers, diagnosis trajectories and the anonymous release."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from neurocohort import jobs
from neurocohort.plans import patient_history, release
from neurocohort.sources.registry import Registry
from tests.helpers import assert_matches_sql, frames

QUERIES = {
    "patient_event_log": patient_history.PATIENT_EVENT_LOG_SQL,
    "register_conflicts": patient_history.REGISTER_CONFLICTS_SQL,
    "disease_trajectories": patient_history.DISEASE_TRAJECTORIES_SQL,
    "anonymous_cohort_release": release.ANONYMOUS_COHORT_RELEASE_SQL,
}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, small, name):
    assert_matches_sql(getattr(jobs, name)(spark, small), QUERIES[name], small)


def test_events_by_hand(spark):
    # Made-up patient: dotted and lower-case codes, a repeated row, an undated discharge, a death without a cause.
    admission = (1, 10, 12, None, 50, "1", None, "i60.9  G00", "")
    tables = frames(spark, {
        "par": [admission, admission], "dors": [(1, " ", "19700113")],
        "sir_basdata": [(7, 1, 10 * 86400 + 5, None, "A", None, None, None, None)],
        "sir_diagnoser": [(7, "I609"), (8, "X00")], "sir_atgarder": [(7, "gaa10 .")],
    })
    found = patient_history.patient_event_log(Registry(**tables)).orderBy("event_no").collect()
    assert [tuple(r)[1:] for r in found] == [
        (1, 10, "admission", None), (2, 10, "diagnosis", "G00"), (3, 10, "diagnosis", "I609"),
        (4, 10, "procedure", "GAA10"), (5, 10, "icu_in", "A"), (6, 12, "death", None),
    ]


def test_each_stored_file_holds_a_range_of_patients(spark, medium):
    log = jobs.patient_event_log(spark, medium)
    files = log.groupBy(F.input_file_name().alias("file")).agg(F.min("LopNr").alias("first"), F.max("LopNr").alias("last")).orderBy("first", "last").collect()
    assert all(a["last"] <= b["first"] for a, b in zip(files, files[1:]))


def test_overlaps_by_hand(spark):
    # Made-up stays: 1 and 2 overlap, 3 starts the second 2 ends, 4 is recorded twice, 5 has no discharge.
    times = [(1, 1, 0, 90_000), (2, 1, 80_000, 200_000), (3, 1, 200_000, 200_001), (4, 2, 5, 6), (4, 2, 5, 6), (5, 2, 5, None)]
    stays = [(stay, patient, start, end, None, None, None, None, None) for stay, patient, start, end in times]
    found = patient_history.register_conflicts(Registry(**frames(spark, {"sir_basdata": stays})))
    assert {tuple(r) for r in found.collect()} == {
        (1, "icu_overlap", 2), (2, "icu_overlap", 2), (1, "icu_outside_hospital", 3), (2, "icu_outside_hospital", 3),
    }


def test_release_singles_nobody_out(spark, medium):
    released, report = release.anonymous_release(jobs.build_without_ids(spark, medium))
    assert released.groupBy("level", *release.COMPARED).count().agg(F.min("count")).first()[0] >= 5
    counts = {r["level"]: r["patients"] for r in report.collect()}
    assert sum(counts.values()) == jobs.cohort_summary(spark, medium).count()
    counts.pop(None, None)
    assert counts == {r["level"]: r["count"] for r in released.groupBy("level").count().collect()}
