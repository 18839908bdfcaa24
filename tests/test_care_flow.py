"""Episodes of care, ICU occupancy and discharge destinations."""

from __future__ import annotations

import duckdb
import pytest

from neurocohort import jobs
from neurocohort.plans import care_flow


@pytest.mark.parametrize("name, sql", [("care_episodes", care_flow.CARE_EPISODES_SQL), ("unit_occupancy", care_flow.UNIT_OCCUPANCY_SQL)])
def test_matches_reference_sql(spark, medium, name, sql):
    found = getattr(jobs, name)(spark, medium)
    database = duckdb.connect()
    for table in ("par", "sir_basdata"):
        database.execute(f"CREATE VIEW {table} AS SELECT * FROM '{medium}/{table}.parquet'")
    expected = database.execute(sql).fetchall()
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_episodes_by_hand(spark):
    # Made-up admissions: a transfer the next day, a short one inside a long one, one after a free day, a missing end.
    rows = [(1, 10, 20, "11001"), (1, 12, 13, "5"), (1, 21, None, None), (1, 23, 22, "5"), (2, 5, 5, "7"), (2, 5, 5, "7")]
    par = spark.createDataFrame(rows, "LopNr long, INDATUM int, UTDATUM int, SJUKHUS string")
    assert sorted(map(tuple, care_flow.care_episodes(par).collect())) == [(1, 10, 21, 3, 2, 1), (1, 23, 23, 1, 1, 0), (2, 5, 5, 2, 1, 0)]


def test_occupancy_by_hand(spark):
    day = 86400  # made-up stays: two overlap over midnight, one follows at once, one has no discharge
    rows = [("A", 100, 3 * day), ("A", day + 5, day + 25), ("A", 3 * day, 3 * day + 7), ("A", 5, None), (None, 0, 10)]
    stays = spark.createDataFrame(rows, "AvdNamn string, InskrTidPunkt long, UtskrTidPunkt long")
    found = {tuple(r) for r in care_flow.unit_occupancy(stays).collect()}
    assert found == {("A", 1, 3 * day - 100 - 20 + 7), ("A", 2, 20), (None, 1, 10)}


def test_destinations_cover_the_cohort(spark, medium):
    found = {r["destination"]: r for r in jobs.discharge_destination_outcomes(spark, medium).collect()}
    cohort = jobs.cohort_summary(spark, medium)
    assert sum(r["patients"] for r in found.values()) == cohort.count()
    assert sum(r["deaths_d30"] for r in found.values()) == cohort.where("d30 = 1").count()
    assert {"hemmet", "avliden"} <= set(found) and all(name == name.strip().lower() != "" for name in found)
