"""Stay and admission variables on small rows written by hand (all values made up)."""

from __future__ import annotations

import pytest

from neurocohort.plans import follow_up
from neurocohort.plans.study import CohortBuild
from neurocohort.sources.registry import SCHEMAS, registry_from_frames
from tests.helpers import frames, rows

DAY = 14700  # 2010-04-01


def build(spark, **tables) -> CohortBuild:
    """A build over rows given as dictionaries; columns not named are NULL."""
    data = {name: [tuple(row.get(c) for c in SCHEMAS[name].names) for row in given] for name, given in tables.items()}
    return CohortBuild(registry_from_frames(frames(spark, data)))


def stays(*ids, **values) -> list[dict]:
    return [{"VtfId_LopNr": i, "LopNr": i, "InskrTidPunkt": DAY * 86400, **values} for i in ids]


def found(b: CohortBuild, *groups: str) -> dict[int, tuple]:
    return {r[0]: tuple(r)[1:] for r in b.stay_variables(groups).collect()}


CIRCULATORY_DIAGNOSES = ["I46", "I490", "I47", "I21", "R57", "I71", "I441", "I442", "I26", "I31", "I42", "I50"]
CIRCULATORY_PROCEDURES = ["SQ351", "SS199", "DF025", "DF027", "DF028", "FPE96", "TFE00"]


def test_hemodynamic_instability_codes(spark):
    marked = [*CIRCULATORY_DIAGNOSES, "i469", "I21.4"]
    unmarked = ["I49.0", "I440", " I46", "XI46", "", None]
    procedures = [*CIRCULATORY_PROCEDURES, "SQ3510", "df025x", " TFE00", None]
    codes = [*marked, *unmarked]
    b = build(
        spark, sir_basdata=stays(*range(len(codes) + len(procedures) + 1)),
        sir_diagnoser=[{"VtfId_LopNr": i, "ICD10": code} for i, code in enumerate(codes)],
        sir_atgarder=[{"VtfId_LopNr": len(codes) + i, "KvaKod": code} for i, code in enumerate(procedures)],
    )
    want = [1] * len(marked) + [0] * len(unmarked) + [1] * len(CIRCULATORY_PROCEDURES) + [0] * 5
    assert found(b, "hemodynamic_instability") == {i: (flag,) for i, flag in enumerate(want)}


def test_high_norepinephrine_is_exact_text(spark):
    doses = ["> 0,1", "> 0.1", ">0,1", None]
    sofa = [{"VtfId_LopNr": i, "Noradrenalin": dose} for i, dose in enumerate(doses)]
    b = build(spark, sir_basdata=stays(*range(5)), sir_sofa=[*sofa, {"VtfId_LopNr": 0}])
    assert found(b, "high_norepinephrine") == {0: (1,), 1: (0,), 2: (0,), 3: (0,), 4: (0,)}


def test_circulation_and_severity_thresholds(spark):
    scores = [
        {"SAPS3_SystBTMin": 89, "SAPS3_HjartfrekvMax": 111, "SAPS3_Score": 60, "SAPS3_pHMin": 7.24, "SAPS3_KroppstempMax": 34.9},
        {"SAPS3_SystBTMin": 90, "SAPS3_HjartfrekvMax": 110, "SAPS3_Score": 0, "SAPS3_pHMin": 7.25, "SAPS3_KroppstempMax": 35.0},
        {"SAPS3_SystBTMin": 181, "SAPS3_HjartfrekvMax": 49},
        {"SAPS3_SystBTMin": 180, "SAPS3_HjartfrekvMax": 50},
    ]
    b = build(spark, sir_basdata=stays(*range(5)), sir_saps3=[{"VtfId_LopNr": i, **s} for i, s in enumerate(scores)])
    assert found(b, "cardiovascular_flags") == {
        0: (89, 111, 1, 0, 1, 0), 1: (90, 110, 0, 0, 0, 0), 2: (181, 49, 0, 1, 0, 1), 3: (180, 50, 0, 0, 0, 0), 4: (None,) * 6,
    }
    nothing = (None,) * 5
    assert found(b, "general_severity") == {0: (60, 7.24, 34.9, 1, 1), 1: (0, 7.25, 35.0, 0, 0), 2: nothing, 3: nothing, 4: nothing}


def test_body_measures(spark):
    sizes = [(2.0, 80.0), (0.0, 80.0), (None, 80.0), (200.0, 80.0)]
    b = build(spark, sir_basdata=[row for i, (h, w) in enumerate(sizes) for row in stays(i, Lengd=h, AnkIvaVikt=w)])
    assert found(b, "body_measures") == {0: (2.0, 80.0, 20.0), 1: (0.0, 80.0, None), 2: (None, 80.0, None), 3: (200.0, 80.0, 0.002)}


def test_worst_consciousness_skips_missing_sides(spark):
    at_admission = [{"VtfId_LopNr": i, "SAPS3_GCS": 9, "SAPS3_GCS_Motorik": 4, "SAPS3_RLS85": 3} for i in (0, 1)]
    daily = [{"VtfId_LopNr": i, "RLS85": 5} for i in (0, 2)] + [{"VtfId_LopNr": 0, "RLS85": 2}]
    b = build(spark, sir_basdata=stays(0, 1, 2, 3), sir_saps3=at_admission, sir_sofa=daily)
    assert found(b, "consciousness_scores", "worst_consciousness") == {
        0: (9, 4, 3, 5, None, None, 5, 9, 4), 1: (9, 4, 3, None, None, None, 3, 9, 4),
        2: (None, None, None, 5, None, None, 5, None, None), 3: (None,) * 9,
    }


def test_tertiary_centres_and_demographics(spark):
    centres = {
        "11001": "Karolinska universitetssjukhuset, Solna", "11003": "Karolinska universitetssjukhuset, Solna",
        "51001": "Sahlgrenska universitetssjukhuset", "12001": "Akademiska sjukhuset", "21001": "Universitetssjukhuset i Linköping",
        "64001": "Norrlands universitetssjukhus", "41001": "Universitetssjukhuset i Lund", "41002": "Universitetssjukhuset i Lund",
        " 11001": " 11001", "10011": "10011", None: None,
    }
    sexes = ["1", "2", None, "", " 1", "1", "1", "1", "1", "1", "1"]
    par = [{"LopNr": i, "INDATUM": DAY, "ALDER": 20 + i, "SJUKHUS": code, "Kon": sex} for i, (code, sex) in enumerate(zip(centres, sexes))]
    result = build(spark, par=par).admission_outcomes().orderBy("HADM_ID").collect()
    assert [r["par_tertiary_center"] for r in result] == list(centres.values())
    assert [(r["age"], r["sex_female"]) for r in result] == [(20 + i, int(sex != "1")) for i, sex in enumerate(sexes)]


def admission(patient: int, day: int, last: int | None, **values) -> dict:
    return {"LopNr": patient, "INDATUM": day, "UTDATUM": last, "SJUKHUS": "11001", "ALDER": 50, "Kon": "1", "Diagnos": "S065", "Op": "", **values}


@pytest.fixture(scope="module")
def followed(spark) -> CohortBuild:
    """Four cohort patients with brain injury, two of whom die, and two similar patients who never had an ICU stay."""
    elsewhere = {"SJUKHUS": "7", "Diagnos": "J189"}
    par = [
        admission(1, DAY, DAY + 9), admission(1, DAY + 5, DAY + 14, **elsewhere), admission(1, DAY + 5, DAY + 14, **elsewhere),
        admission(1, DAY - 50, DAY, **elsewhere), admission(1, DAY + 88, DAY + 300, **elsewhere), admission(1, DAY + 20, DAY + 3, **elsewhere),
        admission(2, DAY, DAY + 30), admission(3, DAY, None), admission(4, DAY, DAY + 1, ALDER=61),
        admission(5, DAY + 1, DAY + 1), admission(5, DAY + 400, None), admission(6, DAY + 2, None),
    ]
    dors = [{"LopNr": 2, "DODSDAT": "20100411"}, {"LopNr": 3, "DODSDAT": "20100331"}, {"LopNr": 6, "DODSDAT": "20100410"}, {"LopNr": 99, "DODSDAT": "20100501"}]
    return build(spark, par=par, dors=dors, sir_basdata=stays(1, 2, 3, 4, AvdNamn="S-CIVA"), sir_saps3=[
        {"VtfId_LopNr": 1, "SAPS3_Score": 50}, {"VtfId_LopNr": 2, "SAPS3_Score": 80}, {"VtfId_LopNr": 3, "SAPS3_Score": -1},
    ])


def test_days_at_home_by_hand(followed):
    # Patient 1: days 0-14, 20, 88 and 89 in hospital. Patient 2 dies on day 10, patient 3 the day before admission.
    want = {(1, "TBI", 18, 0, 72): 1, (2, "TBI", 10, 80, 0): 1, (3, "TBI", 0, 90, 0): 1, (4, "TBI", 2, 0, 88): 1}
    assert rows(follow_up.days_at_home(followed)) == want


def test_survival_by_hand(followed):
    assert rows(follow_up.group_survival_curves(followed)) == {("TBI", 0, 4, 1, 0.75): 1, ("TBI", 10, 3, 1, 0.5): 1}


def test_matched_mortality_by_hand(followed):
    # Patient 4 is of another age decade; of the two ward patients one dies within 30 days.
    assert rows(follow_up.icu_ward_matched_mortality(followed)) == {("TBI", 4, 3, 2, round(2 / 3, 6), 0.5): 1}


def test_standardised_mortality_by_hand(followed):
    found = follow_up.unit_standardised_mortality(followed.reg).collect()
    assert [(r["AvdNamn"], r["year"], r["stays"], r["observed_deaths"]) for r in found] == [("S-CIVA", 2010, 2, 1)]
    assert found[0]["expected_deaths"] == pytest.approx(0.174 + 0.736, abs=0.001)  # the risks at scores 50 and 80
    assert found[0]["smr"] == pytest.approx(1 / found[0]["expected_deaths"])
