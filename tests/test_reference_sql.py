"""Every job with a reference SQL statement returns exactly the rows of that statement."""

from __future__ import annotations

import pytest

from neurocohort import jobs
from neurocohort.plans import reference_sql as ref
from tests.helpers import assert_matches_sql

CASES = {
    "eligible_admissions": ref.ELIGIBLE_ADMISSIONS_SQL,
    "registry_scan": ref.REGISTRY_SCAN_SQL,
    "classified_links": ref.CLASSIFIED_LINKS_SQL,
    "stay_descriptors": ref.STAY_DESCRIPTORS_SQL,
    "consciousness_scores": ref.CONSCIOUSNESS_SCORES_SQL,
    "membership_flags": ref.MEMBERSHIP_FLAGS_SQL,
    "first_stay_per_patient": ref.FIRST_STAY_PER_PATIENT_SQL,
    "admission_ids": ref.ADMISSION_IDS_SQL,
    "site_admissions": ref.SITE_ADMISSIONS_SQL,
    "attach_deaths": ref.ATTACH_DEATHS_SQL,
    "tertiary_center": ref.TERTIARY_CENTER_SQL,
    "demographics": ref.DEMOGRAPHICS_SQL,
    "death_dates": ref.DEATH_DATES_SQL,
    "days_alive": ref.DAYS_ALIVE_SQL,
    "mortality_flags": ref.MORTALITY_FLAGS_SQL,
    "admission_outcomes": ref.ADMISSION_OUTCOMES_SQL,
    "classify_admissions": ref.CLASSIFY_ADMISSIONS_SQL,
    **{f"dx_{g.lower()}": sql for g, sql in ref.DX_RULE_SQL.items()},
    "dx_rule_matrix": ref.DX_RULE_MATRIX_SQL,
    "dx_group_by_year": ref.DX_GROUP_BY_YEAR_SQL,
    "unit_stays": ref.UNIT_STAYS_SQL,
    "link_stays_to_admissions": ref.LINK_STAYS_TO_ADMISSIONS_SQL,
    "links_with_diagnosis": ref.LINKS_WITH_DIAGNOSIS_SQL,
    "rank_links_time_first": ref.RANK_LINKS_TIME_FIRST_SQL,
    "rank_links_priority_first": ref.RANK_LINKS_PRIORITY_FIRST_SQL,
    "ranking_disagreement": ref.RANKING_DISAGREEMENT_SQL,
    "link_candidate_profile": ref.LINK_CANDIDATE_PROFILE_SQL,
    "unlinked_study_stays": ref.UNLINKED_STUDY_STAYS_SQL,
    "repeat_linked_stays": ref.REPEAT_LINKED_STAYS_SQL,
    "sofa_worst": ref.SOFA_WORST_SQL,
    "attach_severity": ref.ATTACH_SEVERITY_SQL,
    "stay_features": ref.STAY_FEATURES_SQL,
    "hospital_type": ref.HOSPITAL_TYPE_SQL,
    "body_measures": ref.BODY_MEASURES_SQL,
    "dnr_flag": ref.DNR_FLAG_SQL,
    "discharge_timing": ref.DISCHARGE_TIMING_SQL,
    "discharge_timing_8_16": ref.DISCHARGE_TIMING_8_16_SQL,
    "worst_consciousness": ref.WORST_CONSCIOUSNESS_SQL,
    "obtunded_flags": ref.OBTUNDED_FLAGS_SQL,
    "unconscious_flags": ref.UNCONSCIOUS_FLAGS_SQL,
    "consciousness_level": ref.CONSCIOUSNESS_LEVEL_SQL,
    "ventilation_flags": ref.VENTILATION_FLAGS_SQL,
    "oxygenation": ref.OXYGENATION_SQL,
    "ards_flag": ref.ARDS_FLAG_SQL,
    "ards_flag_null_reading": ref.ARDS_FLAG_NULL_READING_SQL,
    "respiratory_instability": ref.RESPIRATORY_INSTABILITY_SQL,
    "cardiovascular_flags": ref.CARDIOVASCULAR_FLAGS_SQL,
    "hemodynamic_instability": ref.HEMODYNAMIC_INSTABILITY_SQL,
    "high_norepinephrine": ref.HIGH_NOREPINEPHRINE_SQL,
    "general_severity": ref.GENERAL_SEVERITY_SQL,
    "linked_stay_rows": ref.LINKED_STAY_ROWS_SQL,
    "cohort_summary": ref.COHORT_SUMMARY_SQL,
    "cohort_summary_priority_first": ref.COHORT_SUMMARY_PRIORITY_FIRST_SQL,
    "tbi_30day_mortality": ref.TBI_30DAY_MORTALITY_SQL,
    "cohort_group_mortality": ref.COHORT_GROUP_MORTALITY_SQL,
    "cohort_table_one": ref.COHORT_TABLE_ONE_SQL,
    "group_severity_profile": ref.GROUP_SEVERITY_PROFILE_SQL,
    "saps_score_band_mortality": ref.SAPS_SCORE_BAND_MORTALITY_SQL,
    "afterhours_discharge_outcomes": ref.AFTERHOURS_DISCHARGE_OUTCOMES_SQL,
    "death_record_anomalies": ref.DEATH_RECORD_ANOMALIES_SQL,
    "orphan_child_rows": ref.ORPHAN_CHILD_ROWS_SQL,
    "cohort_attrition": ref.COHORT_ATTRITION_SQL,
    "icu_readmissions": ref.ICU_READMISSIONS_SQL,
    "group_outcome_by_hospital_type": ref.GROUP_OUTCOME_BY_HOSPITAL_TYPE_SQL,
    "dx_group_mortality_by_year": ref.DX_GROUP_MORTALITY_BY_YEAR_SQL,
    "treatment_limitation_by_severity": ref.TREATMENT_LIMITATION_BY_SEVERITY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small, name):
    assert_matches_sql(getattr(jobs, name)(spark, small), CASES[name], small)


@pytest.mark.parametrize("name", ["cohort_summary", "classify_admissions", "stay_features", "rank_links_time_first"])
def test_job_matches_reference_sql_at_larger_scale(spark, medium, name):
    assert_matches_sql(getattr(jobs, name)(spark, medium), CASES[name], medium)
