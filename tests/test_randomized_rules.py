"""Randomized admissions and death records: the rules agree with the reference SQL.

All rows are generated for the test from code fragments, odd spacing and case.
"""

from __future__ import annotations

import random

import pytest

from neurocohort import jobs
from neurocohort.plans import reference_sql as ref
from tests.helpers import assert_matches_sql, write_location

FRAGMENTS = [
    "I609", "I671", "S065", "S020", "S122", "S131", "S141", "I619", "i619", "Q282", "I639", "I636", "G001",
    "A390", "G060", "G039", "G049", "B004", "A841", "G409", "G419", "I620", "G911", "C793", "D330", "D430",
    "C719", "O225", "O873", "G089", "I676", "J189", "S040", "S071", "I60.9", "s065", "ſ065", "",
]
PROCEDURES = ["", "AAC00", "AAL00", "aac00", "AAF00 AAC00", "ZXA00", "AAL00 ", None]
DATES = ["20100101", "20100230", "20100100", "2010013", "20101301", "2010x101", "20091231", None, "20100431 "]


def random_rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    par, dors = [], []
    for i in range(n):
        parts = rnd.sample(FRAGMENTS, rnd.randint(0, 3))
        diagnos = None if rnd.random() < 0.05 else (" " if rnd.random() < 0.05 else "") + " ".join(parts)
        day = 14600 + rnd.randint(0, 400)
        site = rnd.choice(["11001", "11003", " 11001", "11001.0", "51001", None])
        par.append((i % 97, day, day + rnd.randint(-1, 20), site, rnd.choice([17, 18, 60, None]),
                    rnd.choice(["1", "2", None]), rnd.choice(["M1", None]), diagnos, rnd.choice(PROCEDURES)))
    for patient in range(97):
        if rnd.random() < 0.5:
            dors.append((patient, rnd.choice(["I609", "i601", "I619", None, " I609"]), rnd.choice(DATES)))
    return {"par": par, "dors": dors}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("name", ["classify_admissions", "dx_rule_matrix", "death_dates", "admission_outcomes",
                                  "death_record_anomalies"])
def test_random_rows_match_reference_sql(spark, scratch, seed, name):
    location = write_location(spark, random_rows(seed), f"{scratch}/registry")
    sql = {
        "classify_admissions": ref.CLASSIFY_ADMISSIONS_SQL,
        "dx_rule_matrix": ref.DX_RULE_MATRIX_SQL,
        "death_dates": ref.DEATH_DATES_SQL,
        "admission_outcomes": ref.ADMISSION_OUTCOMES_SQL,
        "death_record_anomalies": ref.DEATH_RECORD_ANOMALIES_SQL,
    }[name]
    assert_matches_sql(getattr(jobs, name)(spark, location), sql, location)


def random_stays(seed: int, n: int = 200):
    rnd = random.Random(seed)

    def maybe(value, p=0.2):
        return None if rnd.random() < p else value

    stays, saps, sofa, atg, diag, limits = [], [], [], [], [], []
    for stay_id in range(n):
        t = 1262304000 + rnd.randint(0, 10**8)
        stays.append((stay_id, stay_id % 50, t, maybe(t + rnd.randint(-3600, 10**6), 0.1),
                      rnd.choice(["S-CIVA", "S-NIVA", "s-civa", "S-NIVA ", None, "IVA-X"]),
                      rnd.choice(["Regionsjukhus", "Länssjukhus", "Länsdelssjukhu", "Länsdelssjukhus", "Länssjukhus", None]),
                      maybe(rnd.randint(30, 20000)), maybe(rnd.choice([0.0, 1.8, 180.0])), maybe(rnd.choice([0.0, 80.0]))))
        if rnd.random() < 0.9:
            saps.append((stay_id, maybe(rnd.randint(0, 15), 0.5), maybe(rnd.randint(1, 6)), maybe(rnd.randint(1, 8), 0.5),
                         rnd.choice(["Ja", "Nej", None, "JA", "ja "]), maybe(rnd.choice([0.0, 8.0, 20.0, 30.0])),
                         maybe(rnd.choice([0.0, 21.0, 40.0, 0.5, 100.0])), maybe(rnd.randint(40, 200)),
                         maybe(rnd.randint(30, 150)), maybe(rnd.randint(10, 90)), maybe(rnd.uniform(6.8, 7.6)),
                         maybe(rnd.uniform(32, 41))))
        for _ in range(rnd.randint(0, 4)):
            sofa.append((stay_id, maybe(rnd.randint(1, 8), 0.4), maybe(rnd.randint(1, 6), 0.4), maybe(rnd.randint(1, 4), 0.4),
                         maybe(rnd.randint(1, 5), 0.4), rnd.choice(["> 0,1", "<= 0,1", "> 0.1", ">0,1", None])))
        for _ in range(rnd.randint(0, 3)):
            atg.append((stay_id, rnd.choice(["DG021", "DG023", "dg021", "GAA10", "TGA35 ", "SQ351", "TFE00", "ZZ999", None])))
        for _ in range(rnd.randint(0, 3)):
            diag.append((stay_id, rnd.choice(["J960", "j809", " J960", "I21.4", "I490", "I49.0", "R570", "N179", None])))
        if rnd.random() < 0.15:
            limits.extend([(stay_id,)] * rnd.randint(1, 3))
    # Orphan child rows for stays that do not exist.
    sofa.append((10**6, 8, 1, 1, 1, "> 0,1"))
    atg.append((10**6, "DG021"))
    diag.append((10**6, "J960"))
    limits.append((10**6,))
    return {"sir_basdata": stays, "sir_saps3": saps, "sir_sofa": sofa, "sir_atgarder": atg,
            "sir_diagnoser": diag, "sir_begransningar": limits}


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("name", ["stay_features", "attach_severity", "sofa_worst", "discharge_timing_8_16",
                                  "ards_flag_null_reading", "orphan_child_rows"])
def test_random_stays_match_reference_sql(spark, scratch, seed, name):
    location = write_location(spark, random_stays(seed), f"{scratch}/registry", files=2)
    sql = {
        "stay_features": ref.STAY_FEATURES_SQL,
        "attach_severity": ref.ATTACH_SEVERITY_SQL,
        "sofa_worst": ref.SOFA_WORST_SQL,
        "discharge_timing_8_16": ref.DISCHARGE_TIMING_8_16_SQL,
        "ards_flag_null_reading": ref.ARDS_FLAG_NULL_READING_SQL,
        "orphan_child_rows": ref.ORPHAN_CHILD_ROWS_SQL,
    }[name]
    assert_matches_sql(getattr(jobs, name)(spark, location), sql, location)
