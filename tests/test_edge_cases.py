"""Worked cases for each rule, on small made-up registry rows (all values invented)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from neurocohort.operators import features
from neurocohort.operators.linkage import PRIORITY_FIRST, TIME_FIRST
from neurocohort.plans.study import CohortBuild, StudyConfig
from neurocohort.sources.registry import registry_from_frames
from tests.helpers import frames

DAY = 14700  # an admission day well after the study start


def yyyymmdd(epoch_day: int) -> str:
    return (dt.date(1970, 1, 1) + dt.timedelta(days=epoch_day)).strftime("%Y%m%d")


def par_row(patient, day, diagnos, op, site="11001", age=50, out=None, mvo="M1", sex="1"):
    return (patient, day, out if out is not None else day + 2, site, age, sex, mvo, diagnos, op)


def build(spark, **tables):
    return CohortBuild(registry_from_frames(frames(spark, tables)))


CLASSIFICATION = [
    ("I609", None, None, "ASAH"),
    ("I671", "", None, "ASAH"),
    ("J189", "AAL00", None, "ASAH"),
    ("I619", "AAL00", None, "ASAH"),
    ("Q282", "AAL00", None, "ASAH"),
    ("I609 S065", "AAC00", None, "ASAH"),
    ("I609 S065", "", None, "OTHER"),
    ("I619", "", ("I609", 30), "ASAH"),
    ("I619", "", ("I609", 31), "ICH"),
    ("I619 Q282", "", ("I609", 5), "ICH"),
    ("I619", "", ("I609", -40), "ASAH"),
    ("i619", "", None, "ICH"),
    ("I619", None, None, "OTHER"),
    ("I619 S065", "AAC00", None, "OTHER"),
    ("S065", "AAC00", None, "TBI"),
    ("S122 S065", "", None, "TBI"),
    ("S122", "", None, "CFX"),
    ("S020", "", None, "OTHER"),
    ("I639", "", None, "AIS"),
    ("I636", "", None, "CVT"),
    ("I636 I609", "", None, "OTHER"),
    ("G001", None, None, "ABM"),
    ("B004", None, None, "ENC"),
    ("G409", None, None, "SEP"),
    ("Q282", "", None, "AVM"),
    ("G911", "", None, "HC"),
    ("C793", "", None, "TUM"),
    ("I620", "", None, "SDH"),
    ("I620 S065", "", None, "OTHER"),
    (" I609", "", None, "OTHER"),
    (None, "AAC00", None, "OTHER"),
    ("ſ065", "", None, "OTHER"),  # a non-ASCII letter that upper-cases to S must not match
]


def test_classification_cases(spark):
    par, dors = [], []
    for i, (diagnos, op, death, _) in enumerate(CLASSIFICATION):
        patient = 1000 + i
        par.append(par_row(patient, DAY, diagnos, op))
        if death:
            dors.append((patient, death[0], yyyymmdd(DAY + death[1])))
    b = build(spark, par=par, dors=dors)
    got = {r.LopNr: r.DX_GROUP for r in b.classified.collect()}
    want = {1000 + i: case[3] for i, case in enumerate(CLASSIFICATION)}
    assert got == want


def test_eligibility_bounds(spark):
    par = [
        par_row(1, 14610, "S065", "", age=17),
        par_row(2, 14610, "S065", "", age=18),
        par_row(3, 14609, "S065", "", age=40),
        par_row(4, 14610, "S065", "", age=None),
    ]
    assert sorted(r.LopNr for r in build(spark, par=par).eligible.collect()) == [2]


def test_admission_ids_put_non_tertiary_first(spark):
    par = [par_row(1, DAY, "S065", "", site="11001"), par_row(1, DAY, "S065", "", site="10011"),
           par_row(1, DAY, "S065", "", site=None), par_row(0, DAY + 5, "S065", "")]
    ids = {(r.LopNr, r.SJUKHUS): r.HADM_ID for r in build(spark, par=par).admissions.collect()}
    assert ids == {(0, "11001"): 1, (1, None): 2, (1, "10011"): 3, (1, "11001"): 4} or ids == {
        (0, "11001"): 1, (1, "10011"): 2, (1, None): 3, (1, "11001"): 4
    }
    # NULL hospital sorts with the tertiary codes; within them NULL comes first.
    assert ids[(1, "10011")] == 2 and ids[(1, None)] == 3


def stay(stay_id, patient, day, seconds=43200, unit="S-CIVA"):
    t = day * 86400 + seconds
    return (stay_id, patient, t, t + 3600, unit, "Regionsjukhus", 60, 1.8, 80.0)


def test_link_window_uses_the_icu_day(spark):
    par = [par_row(7, d, "S065", "") for d in (14685, 14686, 14714, 14715)]
    b = build(spark, par=par, sir_basdata=[stay(70, 7, 14700, seconds=86399)])
    assert sorted(r.INDATUM for r in b.links().collect()) == [14686, 14714]


def test_rankings(spark):
    par = [
        par_row(8, 14686, "J189", ""),  # OTHER
        par_row(8, 14690, "C793", ""),  # TUM
        par_row(8, 14700, "S065", ""),  # TBI
        par_row(9, DAY, "I619", ""),  # ICH
        par_row(9, DAY, "I639", "", mvo="M2"),  # AIS, same day
        par_row(10, DAY, "I636", ""),  # CVT
        par_row(10, DAY, "I620", "", mvo="M0"),  # SDH, same day, sorts first
    ]
    stays = [stay(80, 8, 14700), stay(90, 9, DAY), stay(100, 10, DAY)]
    b = build(spark, par=par, sir_basdata=stays)
    time_first = {r.VtfId_LopNr: r.DX_GROUP for r in b.top_links(TIME_FIRST).collect()}
    priority_first = {r.VtfId_LopNr: r.DX_GROUP for r in b.top_links(PRIORITY_FIRST).collect()}
    assert time_first == {80: "TUM", 90: "AIS", 100: "SDH"}
    assert priority_first == {80: "TBI", 90: "AIS", 100: "SDH"}
    ranked = {(r.VtfId_LopNr, r.DX_GROUP): r.DX_ORDER for r in b.ranked_links(TIME_FIRST).collect()}
    assert ranked == {(80, "TUM"): 1, (80, "TBI"): 2, (90, "AIS"): 1, (90, "ICH"): 2, (100, "SDH"): 1, (100, "CVT"): 2}


def test_cohort_keeps_first_surviving_stay(spark):
    par = [par_row(11, 14600 + 200, "J189", ""), par_row(11, 14900, "S065", "")]
    stays = [stay(110, 11, 14800), stay(111, 11, 14900)]
    rows = build(spark, par=par, sir_basdata=stays).cohort_summary().collect()
    assert [(r.VtfId_LopNr, r.DX_GROUP, r.DX_ORDER) for r in rows] == [(111, "TBI", 1)]
    assert len(rows[0]) == 63


CONSCIOUSNESS = [
    # GCS, RLS85, SAPS_obtunded, SAPS_unconcious, level
    (15, None, 0, 0, "I (GCS ≥13)"),
    (14, None, 1, 0, "I (GCS ≥13)"),
    (None, 3, 1, 0, "II (GCS 7-12)"),
    (8, None, 1, 1, "II (GCS 7-12)"),
    (6, None, 1, 1, "III (GCS 6)"),
    (5, None, 1, 1, "IV (GCS 5)"),
    (4, None, 1, 1, "V (GCS ≤4)"),
    (3, 1, 1, 1, "I (GCS ≥13)"),
    (2, None, 1, 1, "0"),
    (None, None, None, None, None),
]


def saps_row(stay_id, gcs=None, rls=None, vent=None, pao2=None, fio2=None):
    return (stay_id, gcs, None, rls, vent, pao2, fio2, None, None, None, None, None)


def test_consciousness_cases(spark):
    stays = [stay(i, i, DAY) for i in range(len(CONSCIOUSNESS))]
    saps = [saps_row(i, gcs, rls) for i, (gcs, rls, *_rest) in enumerate(CONSCIOUSNESS)]
    reg = registry_from_frames(frames(spark, {"sir_basdata": stays, "sir_saps3": saps}))
    out = features.stay_variables(reg, ["obtunded_flags", "unconscious_flags", "consciousness_level"])
    got = {r.VtfId_LopNr: (r.SAPS_obtunded, r.SAPS_unconcious, r.sir_consciousness_level) for r in out.collect()}
    assert got == {i: tuple(case[2:]) for i, case in enumerate(CONSCIOUSNESS)}


def test_sofa_total_needs_all_three_components(spark):
    sofa = [(1, None, 6, 4, 5, None), (1, None, 1, None, 1, None), (1, None, 6, 4, 5, None)]
    reg = registry_from_frames(frames(spark, {"sir_sofa": sofa}))
    row = features.sofa_worst(reg.sir_sofa).collect()[0]
    assert (row.MIN_GCS, row.MIN_GCS_Motorik, row.MAX_RLS85) == (15, 1, None)


OXYGENATION = [
    # PaO2, FiO2, ventilator, SAPS_PFI, ARDS, ARDS (null reading)
    (8.0, 40.0, "Ja", 20.0, 1, 1),
    (8.0, 40.0, "Nej", 20.0, None, 0),
    (20.0, 50.0, "Ja", 40.0, None, 0),
    (None, 40.0, "Ja", None, 0, None),
    (8.0, 0.0, "Ja", None, 0, None),
    (0.0, 40.0, "Nej", 0.0, 0, 0),
    (None, None, None, None, None, None),
]


@pytest.mark.parametrize("reading,index", [(features.RATIO_AS_TRUTH, 4), (features.NULL_WHEN_UNKNOWN, 5)])
def test_oxygenation_and_ards(spark, reading, index):
    stays = [stay(i, i, DAY) for i in range(len(OXYGENATION))]
    saps = [saps_row(i, vent=v, pao2=p, fio2=f) for i, (p, f, v, *_r) in enumerate(OXYGENATION)]
    reg = registry_from_frames(frames(spark, {"sir_basdata": stays, "sir_saps3": saps}))
    out = features.stay_variables(reg, ["oxygenation", "ards_flag"], ards_reading=reading)
    got = {r.VtfId_LopNr: (r.SAPS_PFI, r.ARDS) for r in out.collect()}
    assert got == {i: (case[3], case[index]) for i, case in enumerate(OXYGENATION)}


MONDAY = 14613  # 2010-01-04 was a Monday
DISCHARGES = [
    # day, seconds into the day, daytime, night, after hours
    (MONDAY, 6 * 3600 + 59 * 60, 0, 1, 1),
    (MONDAY, 22 * 3600, 0, 1, 1),
    (MONDAY, 7 * 3600, 0, 0, 1),
    (MONDAY, 8 * 3600 + 30 * 60, 0, 0, 1),
    (MONDAY, 9 * 3600 + 59 * 60, 0, 0, 1),
    (MONDAY, 17 * 3600, 0, 0, 1),
    (MONDAY, 10 * 3600, 1, 0, 0),
    (MONDAY, 16 * 3600 + 59 * 60, 1, 0, 0),
    (MONDAY + 5, 12 * 3600, 1, 0, 1),
]


def test_discharge_timing(spark):
    stays = [(i, i, d * 86400, d * 86400 + s, "S-CIVA", None, 1, None, None) for i, (d, s, *_r) in enumerate(DISCHARGES)]
    stays.append((99, 99, MONDAY * 86400, None, "S-CIVA", None, 1, None, None))
    reg = registry_from_frames(frames(spark, {"sir_basdata": stays}))
    out = features.stay_variables(reg, ["discharge_timing"])
    got = {r.VtfId_LopNr: tuple(r)[1:] for r in out.collect()}
    want = {i: tuple(case[2:]) for i, case in enumerate(DISCHARGES)}
    want[99] = (0, 0, 0)
    assert got == want
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert {r.VtfId_LopNr: tuple(r)[1:] for r in out.collect()} == want
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


MORTALITY = [
    ("20091231", -1.0, (1, 1, 1, 1)),
    ("20100108", 7.0, (1, 1, 1, 1)),
    ("20100131", 30.0, (0, 1, 1, 1)),
    ("20100230", 60.0, (0, 0, 1, 1)),
    ("20100401", 90.0, (0, 0, 1, 1)),
    ("20110101", 365.0, (0, 0, 0, 1)),
    ("20110102", 366.0, (0, 0, 0, 0)),
    ("20100100", None, (0, 0, 0, 0)),
    ("2010013", None, (0, 0, 0, 0)),
    ("2010x101", None, (0, 0, 0, 0)),
]


def test_mortality_cases(spark):
    par = [par_row(i, 14610, "S065", "") for i in range(len(MORTALITY) + 1)]
    dors = [(i, "I219", text) for i, (text, *_r) in enumerate(MORTALITY)]
    b = build(spark, par=par, dors=dors)
    out = b.admission_outcomes().join(b.admissions.select("HADM_ID", "LopNr"), "HADM_ID")
    got = {r.LopNr: (r.days_alive, (r.d7, r.d30, r.d90, r.d365)) for r in out.collect()}
    want = {i: (days, flags) for i, (_, days, flags) in enumerate(MORTALITY)}
    want[len(MORTALITY)] = (None, (0, 0, 0, 0))
    assert got == want


def test_death_date_rolls_over(spark):
    dors = [(1, None, "20100230"), (2, None, "20100431"), (3, None, "20101300"), (4, None, None)]
    b = build(spark, dors=dors)
    from neurocohort.operators.outcomes import death_dates

    got = {r.LopNr: r.death_date for r in death_dates(b.reg.dors).collect()}
    assert got == {1: dt.date(2010, 3, 2), 2: dt.date(2010, 5, 1), 3: None, 4: None}


def test_membership_flags_ignore_repeats_and_orphans(spark):
    stays = [stay(1, 1, DAY), stay(2, 2, DAY)]
    atg = [(1, "DG021"), (1, "DG021"), (1, "dg023"), (3, "DG023"), (2, "GAA10 ")]
    diag = [(2, " J960"), (2, "j960"), (3, "I21")]
    reg = registry_from_frames(frames(spark, {"sir_basdata": stays, "sir_atgarder": atg, "sir_diagnoser": diag,
                                              "sir_begransningar": [(1,), (1,), (5,)]}))
    out = features.stay_variables(reg, ["dnr_flag", "ventilation_flags", "respiratory_instability"])
    got = {r.VtfId_LopNr: tuple(r)[1:] for r in out.collect()}
    assert got == {1: (1, None, 1, 0, 1, 0), 2: (0, None, 0, 0, 0, 1)}
    assert out.count() == 2


def test_hospital_type_is_exact(spark):
    kinds = ["Länssjukhus", "Länsdelssjukhu", "Regionsjukhus", "Länsdelssjukhus", "Länssjukhus ",
             "Länssjukhus", None]
    stays = [(i, i, DAY * 86400, None, "S-CIVA", k, 1, None, None) for i, k in enumerate(kinds)]
    reg = registry_from_frames(frames(spark, {"sir_basdata": stays}))
    got = {r.VtfId_LopNr: r.sir_hospital_type for r in features.stay_variables(reg, ["hospital_type"]).collect()}
    assert got == {0: "Regional Hospital", 1: "Community Hospital", 2: "University Hospital",
                   3: None, 4: None, 5: None, 6: None}


def test_variant_daytime_parameter(spark):
    t = MONDAY * 86400 + 8 * 3600 + 30 * 60
    reg = registry_from_frames(frames(spark, {"sir_basdata": [(1, 1, t, t, "S-CIVA", None, 1, None, None)]}))
    row = features.stay_variables(reg, ["discharge_timing"], daytime=(8, 16)).collect()[0]
    assert tuple(row)[1:] == (1, 0, 0)


def test_study_parameters_change_selection(spark):
    par = [par_row(1, DAY, "S065", "", age=16), par_row(2, DAY, "S065", "", site="51001")]
    config = StudyConfig(min_age=16, study_sites=("51001", "11001"))
    b = CohortBuild(registry_from_frames(frames(spark, {"par": par})), config)
    assert sorted(r.LopNr for r in b.classified.where(F.col("DX_GROUP") == "TBI").collect()) == [1, 2]


@pytest.mark.parametrize("bad", [{"ranking": "nearest"}, {"ards_reading": "strict"}, {"days_before": -1},
                                 {"daytime": (17, 8)}, {"heavy_rows": 0}])
def test_study_config_rejects_bad_parameters(bad):
    with pytest.raises(ValueError):
        StudyConfig(**bad)
