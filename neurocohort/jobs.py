"""One function per job, each taking ``(spark, location)`` and returning a DataFrame.

``location`` is the folder holding the registry extracts as
``<table>.parquet``. Jobs that the study stores (admission table, stay table,
classified admissions) write their result under the session's checkpoint
folder and return the stored table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurocohort.operators import features, linkage, outcomes, phenotypes
from neurocohort.plans import care_flow, centres, follow_up, model, patient_history, publication, quality, release, reports
from neurocohort.plans.study import CohortBuild, StudyConfig
from neurocohort.session import materialize, stable_folder
from neurocohort.sources.loader import load_registry
from neurocohort.sources.registry import TABLE_NAMES, read_registry, table_path

_LOG = logging.getLogger(__name__)


def build(spark: SparkSession, location: str, config: StudyConfig | None = None) -> CohortBuild:
    """A lazy cohort build over the extracts under ``location``."""
    return CohortBuild(read_registry(spark, location), config, source=table_path(location, "par"))


def build_without_ids(spark: SparkSession, location: str) -> CohortBuild:
    """A build for reports that return no admission ids, so that none are computed."""
    return CohortBuild.without_ids(read_registry(spark, location))


# Loading ------------------------------------------------------------------
def registry_load(spark: SparkSession, location: str) -> DataFrame:
    """Type and check the eight extracts; write kept and quarantined rows; return per-table counts."""
    _, counts = load_registry(spark, location)
    return counts


def registry_scan(spark: SparkSession, location: str) -> DataFrame:
    """Rows and declared columns of each typed extract under ``location``."""
    reg = read_registry(spark, location)
    parts = [
        reg.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(reg.table(name).columns)).alias("columns")
        )
        for name in TABLE_NAMES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Admissions ---------------------------------------------------------------
def eligible_admissions(spark: SparkSession, location: str) -> DataFrame:
    """Admissions of adults from 2010-01-01 on, all hospitals, repeated rows kept."""
    return build(spark, location).eligible


def admission_ids(spark: SparkSession, location: str) -> DataFrame:
    """Eligible admissions with the dense id ``HADM_ID`` (1..N in the global admission order)."""
    return build(spark, location).admissions


def site_admissions(spark: SparkSession, location: str) -> DataFrame:
    """Numbered eligible admissions at the two study hospitals (exact hospital code text)."""
    return build(spark, location).site_admissions.select(
        "HADM_ID", "LopNr", "INDATUM", "UTDATUM", "SJUKHUS", "ALDER", "Kon", "MVO", "Diagnos", "Op"
    )


def attach_deaths(spark: SparkSession, location: str) -> DataFrame:
    """Each numbered admission with its patient's death record, NULL for survivors."""
    b = build(spark, location)
    adm = b.admissions.select("HADM_ID", "LopNr", "INDATUM")
    return outcomes.attach_deaths(adm, b.reg.dors, ["Ulorsak", "DODSDAT"]).select(
        "HADM_ID", "LopNr", "INDATUM", "Ulorsak", "DODSDAT"
    )


def tertiary_center(spark: SparkSession, location: str) -> DataFrame:
    """Tertiary centre name for each numbered admission's hospital code."""
    b = build(spark, location)
    names = b.config.tertiary_centres
    return b.admissions.select(
        "HADM_ID", outcomes.tertiary_center(F.col("SJUKHUS"), names).alias("par_tertiary_center")
    )


def demographics(spark: SparkSession, location: str) -> DataFrame:
    """Age and female-sex flag per numbered admission."""
    return build(spark, location).admissions.select(
        "HADM_ID", F.col("ALDER").alias("age"), outcomes.sex_female(F.col("Kon")).alias("sex_female")
    )


def death_dates(spark: SparkSession, location: str) -> DataFrame:
    """Calendar death date parsed from each death record's ``YYYYMMDD`` text."""
    return outcomes.death_dates(build(spark, location).reg.dors)


def days_alive(spark: SparkSession, location: str) -> DataFrame:
    """Days from hospital admission to death per numbered admission (NULL without a valid date)."""
    return build(spark, location).admission_outcomes().select("HADM_ID", "days_alive")


def mortality_flags(spark: SparkSession, location: str) -> DataFrame:
    """7-, 30-, 90- and 365-day mortality flags per numbered admission."""
    b = build(spark, location)
    return b.admission_outcomes().select("HADM_ID", *[f"d{h}" for h in b.config.horizons])


def admission_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Age, sex, tertiary centre and mortality per numbered admission, stored as a table."""
    return materialize(build(spark, location).admission_outcomes(), "admission_outcomes")


# Diagnosis groups ---------------------------------------------------------
def classify_admissions(spark: SparkSession, location: str) -> DataFrame:
    """Diagnosis group of every study-site admission (first matching rule), stored as a table."""
    classified = build(spark, location).classified.select("HADM_ID", "LopNr", "Diagnos", "DX_GROUP")
    return materialize(classified, "classified_admissions")


def _dx(spark: SparkSession, location: str, group: str) -> DataFrame:
    b = build(spark, location)
    hits = phenotypes.matching(b.site_admissions, b.reg.dors, group)
    if group == "ASAH":
        return hits.select("HADM_ID", "LopNr", F.col("ALDER").alias("Alder"))
    return hits.select("HADM_ID", "LopNr")


def dx_asah(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the aneurysmal subarachnoid haemorrhage (ASAH) rule (with the patient's age)."""
    return _dx(spark, location, "ASAH")


def dx_tbi(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the traumatic brain injury (TBI) rule."""
    return _dx(spark, location, "TBI")


def dx_cvt(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the cerebral venous thrombosis (CVT) rule."""
    return _dx(spark, location, "CVT")


def dx_ich(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the intracerebral haemorrhage (ICH) rule."""
    return _dx(spark, location, "ICH")


def dx_avm(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the arteriovenous malformation (AVM) rule."""
    return _dx(spark, location, "AVM")


def dx_ais(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the acute ischaemic stroke (AIS) rule."""
    return _dx(spark, location, "AIS")


def dx_abm(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the bacterial meningitis or brain abscess (ABM) rule."""
    return _dx(spark, location, "ABM")


def dx_enc(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the encephalitis (ENC) rule."""
    return _dx(spark, location, "ENC")


def dx_sep(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the status epilepticus or epilepsy (SEP) rule."""
    return _dx(spark, location, "SEP")


def dx_cfx(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the isolated cervical spine injury (CFX) rule."""
    return _dx(spark, location, "CFX")


def dx_sdh(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the non-traumatic subdural haemorrhage (SDH) rule."""
    return _dx(spark, location, "SDH")


def dx_hc(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the hydrocephalus (HC) rule."""
    return _dx(spark, location, "HC")


def dx_tum(spark: SparkSession, location: str) -> DataFrame:
    """Study-site eligible admissions meeting the brain tumour (TUM) rule."""
    return _dx(spark, location, "TUM")


def dx_rule_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Which diagnosis rules each study-site admission meets, with the first-match group."""
    b = build(spark, location)
    return phenotypes.rule_matrix(b.site_admissions, b.reg.dors)


def dx_group_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Classified study-site admissions and distinct patients per year and group."""
    return reports.dx_group_by_year(build_without_ids(spark, location))


def approx_patients_per_group(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct patients and exact admissions per diagnosis group."""
    return reports.approx_patients_per_group(build_without_ids(spark, location))


# Stays and links ----------------------------------------------------------
def unit_stays(spark: SparkSession, location: str) -> DataFrame:
    """ICU stays at the two study units (exact unit names)."""
    return build(spark, location).unit_stays


def link_stays_to_admissions(spark: SparkSession, location: str) -> DataFrame:
    """Every stay-admission pair of one patient within 14 days of the ICU admission day."""
    return build(spark, location).links()


def links_with_diagnosis(spark: SparkSession, location: str) -> DataFrame:
    """Candidate links with the admission's diagnosis and procedure text and group."""
    return build(spark, location).links_with_diagnosis()


def classified_links(spark: SparkSession, location: str) -> DataFrame:
    """Candidate links whose admission belongs to a diagnosis group (OTHER dropped)."""
    return linkage.classified_links(build(spark, location).links_with_diagnosis())


def rank_links_time_first(spark: SparkSession, location: str) -> DataFrame:
    """Each stay's classified candidates numbered by earliest day, then diagnosis priority."""
    return build(spark, location).ranked_links(linkage.TIME_FIRST)


def rank_links_priority_first(spark: SparkSession, location: str) -> DataFrame:
    """Each stay's classified candidates numbered by diagnosis priority, then earliest day."""
    return build(spark, location).ranked_links(linkage.PRIORITY_FIRST)


def ranking_disagreement(spark: SparkSession, location: str) -> DataFrame:
    """Stays whose chosen admission differs between the two rankings."""
    return reports.ranking_disagreement(build(spark, location))


def link_candidate_profile(spark: SparkSession, location: str) -> DataFrame:
    """Per study-unit stay: candidates, classified candidates and ties on the earliest day."""
    return reports.link_candidate_profile(build_without_ids(spark, location))


def unlinked_study_stays(spark: SparkSession, location: str) -> DataFrame:
    """Study-unit stays without a study-site admission in the window, for linkage review."""
    return reports.unlinked_study_stays(build_without_ids(spark, location))


def repeat_linked_stays(spark: SparkSession, location: str) -> DataFrame:
    """Patients with several linked stays, the stay kept and the groups involved."""
    return reports.repeat_linked_stays(build_without_ids(spark, location))


# Stay variables -----------------------------------------------------------
def sofa_worst(spark: SparkSession, location: str) -> DataFrame:
    """Worst daily consciousness values per stay over its organ-failure rows."""
    return features.sofa_worst(build(spark, location).reg.sir_sofa)


def attach_severity(spark: SparkSession, location: str) -> DataFrame:
    """Every stay with its admission severity score row and worst daily consciousness values."""
    return features.attach_severity(build(spark, location).reg)


def _stay(spark: SparkSession, location: str, *groups: str, **config) -> DataFrame:
    return build(spark, location, StudyConfig(**config)).stay_variables(list(groups))


def stay_descriptors(spark: SparkSession, location: str) -> DataFrame:
    """Unit name and ICU admission, discharge and length-of-stay values per stay."""
    return _stay(spark, location, "unit_name", "stay_times")


def consciousness_scores(spark: SparkSession, location: str) -> DataFrame:
    """Admission and worst daily consciousness scores per stay."""
    return _stay(spark, location, "consciousness_scores")


def membership_flags(spark: SparkSession, location: str) -> DataFrame:
    """Every 0/1 stay variable that comes from the presence of child rows."""
    stays = _stay(spark, location, "dnr_flag", "ventilation_flags", "respiratory_instability",
                  "hemodynamic_instability", "high_norepinephrine")
    return stays.select("VtfId_LopNr", "DNR", "KVA_IMV", "KVA_NIV", "respiratory_instability_markers",
                        "hemodynamic_instability_markers", "SOFA_high_norepi_dose")


def hospital_type(spark: SparkSession, location: str) -> DataFrame:
    """English hospital category of each stay."""
    return _stay(spark, location, "hospital_type")


def body_measures(spark: SparkSession, location: str) -> DataFrame:
    """Height, weight and body-mass index at ICU admission."""
    return _stay(spark, location, "body_measures")


def dnr_flag(spark: SparkSession, location: str) -> DataFrame:
    """Whether each stay has a limitation-of-care record."""
    return _stay(spark, location, "dnr_flag")


def discharge_timing(spark: SparkSession, location: str) -> DataFrame:
    """Daytime (10-16), night and after-hours flags of each ICU discharge, by UTC time."""
    return _stay(spark, location, "discharge_timing")


def discharge_timing_8_16(spark: SparkSession, location: str) -> DataFrame:
    """Discharge flags with daytime covering hours 8 to 16."""
    return _stay(spark, location, "discharge_timing", daytime=(8, 16))


def worst_consciousness(spark: SparkSession, location: str) -> DataFrame:
    """Admission and worst daily consciousness scores per stay, and the worse of each pair."""
    return _stay(spark, location, "consciousness_scores", "worst_consciousness")


def obtunded_flags(spark: SparkSession, location: str) -> DataFrame:
    """Whether any recorded consciousness score of a stay is below normal."""
    return _stay(spark, location, "obtunded_flags")


def unconscious_flags(spark: SparkSession, location: str) -> DataFrame:
    """Whether any recorded consciousness score of a stay is in the unconscious range."""
    return _stay(spark, location, "unconscious_flags")


def consciousness_level(spark: SparkSession, location: str) -> DataFrame:
    """Five-level consciousness category from the admission scores."""
    return _stay(spark, location, "consciousness_level")


def ventilation_flags(spark: SparkSession, location: str) -> DataFrame:
    """Assisted, invasive and non-invasive ventilation flags per stay."""
    return _stay(spark, location, "ventilation_flags")


def oxygenation(spark: SparkSession, location: str) -> DataFrame:
    """Oxygenation ratio, oxygen pressure and hypoxia flag at ICU admission."""
    return _stay(spark, location, "oxygenation")


def ards_flag(spark: SparkSession, location: str) -> DataFrame:
    """ARDS flag with the definition's reading of unmeasured cases."""
    return _stay(spark, location, "ards_flag")


def ards_flag_null_reading(spark: SparkSession, location: str) -> DataFrame:
    """ARDS flag that is NULL exactly when the ratio or ventilator status is unknown."""
    return _stay(spark, location, "ards_flag", ards_reading=features.NULL_WHEN_UNKNOWN)


def respiratory_instability(spark: SparkSession, location: str) -> DataFrame:
    """Whether a stay has a diagnosis or procedure marking respiratory failure."""
    return _stay(spark, location, "respiratory_instability")


def cardiovascular_flags(spark: SparkSession, location: str) -> DataFrame:
    """Blood pressure and heart rate at ICU admission with threshold flags."""
    return _stay(spark, location, "cardiovascular_flags")


def hemodynamic_instability(spark: SparkSession, location: str) -> DataFrame:
    """Whether a stay has a diagnosis or procedure marking circulatory instability."""
    return _stay(spark, location, "hemodynamic_instability")


def high_norepinephrine(spark: SparkSession, location: str) -> DataFrame:
    """Whether any daily row of a stay records the high norepinephrine dose band."""
    return _stay(spark, location, "high_norepinephrine")


def general_severity(spark: SparkSession, location: str) -> DataFrame:
    """Severity score, lowest pH and highest temperature with acidosis and hypothermia flags."""
    return _stay(spark, location, "general_severity")


def stay_features(spark: SparkSession, location: str) -> DataFrame:
    """All 49 stay variables for every stay at every unit, stored as a table."""
    return materialize(build(spark, location).stay_features(), "stay_features")


# Cohort -------------------------------------------------------------------
def linked_stay_rows(spark: SparkSession, location: str) -> DataFrame:
    """One 63-column row per linked stay: chosen admission, outcomes and stay variables."""
    return build(spark, location).linked_stay_rows()


def assemble_stay_rows(spark: SparkSession, location: str) -> DataFrame:
    """The same rows as :func:`linked_stay_rows`: chosen admission, outcomes and stay variables per stay."""
    return build(spark, location).linked_stay_rows()


def first_stay_per_patient(spark: SparkSession, location: str) -> DataFrame:
    """Each patient's earliest linked stay and its chosen admission, before stay variables are attached."""
    return build(spark, location).first_stays().select(
        "LopNr", "VtfId_LopNr", "HADM_ID", "InskrTidPunkt", "INDATUM", "DX_GROUP", "DX_ORDER"
    )


def cohort_summary(spark: SparkSession, location: str) -> DataFrame:
    """The study cohort: one 63-column row per patient."""
    return build(spark, location).cohort_summary()


def cohort_summary_priority_first(spark: SparkSession, location: str) -> DataFrame:
    """The cohort with each stay's admission chosen by diagnosis priority before admission day."""
    return build(spark, location, StudyConfig(ranking=linkage.PRIORITY_FIRST)).cohort_summary()


def tbi_30day_mortality(spark: SparkSession, location: str) -> DataFrame:
    """Cohort patients whose first stay links to traumatic brain injury, with 30-day death."""
    return reports.tbi_30day_mortality(build(spark, location))


def cohort_group_mortality(spark: SparkSession, location: str) -> DataFrame:
    """Cohort patients and deaths within each horizon per diagnosis group."""
    return reports.cohort_group_mortality(build_without_ids(spark, location))


def cohort_table_one(spark: SparkSession, location: str) -> DataFrame:
    """Descriptive table of the cohort per diagnosis group."""
    return reports.cohort_table_one(build_without_ids(spark, location))


def group_severity_profile(spark: SparkSession, location: str) -> DataFrame:
    """Counts of severity and treatment markers per diagnosis group."""
    return reports.group_severity_profile(build_without_ids(spark, location))


def saps_score_band_mortality(spark: SparkSession, location: str) -> DataFrame:
    """Observed 30-day mortality per ten-point band of the severity score."""
    return reports.saps_score_band_mortality(build_without_ids(spark, location))


def afterhours_discharge_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Mortality per diagnosis group and after-hours ICU discharge."""
    return reports.afterhours_discharge_outcomes(build_without_ids(spark, location))


def cohort_attrition(spark: SparkSession, location: str) -> DataFrame:
    """Rows left after each selection step of the cohort."""
    return reports.cohort_attrition(build_without_ids(spark, location))


def icu_readmissions(spark: SparkSession, location: str) -> DataFrame:
    """Study-unit stays of cohort patients within 48 hours after the cohort stay's discharge."""
    return reports.icu_readmissions(build_without_ids(spark, location))


def group_outcome_by_hospital_type(spark: SparkSession, location: str) -> DataFrame:
    """Cohort patients and deaths per diagnosis group and hospital type."""
    return reports.group_outcome_by_hospital_type(build_without_ids(spark, location))


def dx_group_mortality_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Cohort patients and 30-day deaths per admission year and group."""
    return reports.dx_group_mortality_by_year(build_without_ids(spark, location))


def length_of_stay_by_group(spark: SparkSession, location: str) -> DataFrame:
    """ICU minutes of cohort stays per diagnosis group: count, median and 90th percentile."""
    return reports.length_of_stay_by_group(build_without_ids(spark, location))


def treatment_limitation_by_severity(spark: SparkSession, location: str) -> DataFrame:
    """Limitation-of-care records per severity-score band of the cohort."""
    return reports.treatment_limitation_by_severity(build_without_ids(spark, location))


def d30_mortality_model(spark: SparkSession, location: str) -> DataFrame:
    """Logistic model of 30-day death on severity score and age in the cohort."""
    cohort = build_without_ids(spark, location).cohort(["general_severity"])
    return model.logistic_model(cohort, "d30", ["SAPS_total_score", "age"])


# Validation ---------------------------------------------------------------
def death_record_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Death records missing a date, malformed, rolled over or dated before admission."""
    return quality.death_record_anomalies(build(spark, location).reg)


def orphan_child_rows(spark: SparkSession, location: str) -> DataFrame:
    """Per ICU child table: rows, rows without a stay, and such stay ids."""
    return quality.orphan_child_rows(build(spark, location).reg)


def approx_icu_minutes_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ICU minutes per unit."""
    return reports.approx_icu_minutes_quantiles(build(spark, location))


# Care flow ----------------------------------------------------------------
def care_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Transfers and back-to-back admissions joined into episodes, so that follow-up can start at the first hospital."""
    return care_flow.care_episodes(read_registry(spark, location).par)


def unit_occupancy(spark: SparkSession, location: str) -> DataFrame:
    """How long each ICU had how many patients at once, for planning beds and staff."""
    return care_flow.unit_occupancy(read_registry(spark, location).sir_basdata)


def discharge_destination_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Mortality of cohort patients by where they went after the ICU."""
    destinations = spark.read.parquet(table_path(location, "sir_utskrivning"))
    return care_flow.discharge_destination_outcomes(build_without_ids(spark, location), destinations)


# Follow-up ----------------------------------------------------------------
def days_at_home(spark: SparkSession, location: str) -> DataFrame:
    """Days each cohort patient spent at home, in hospital and dead in the 90 days from hospital admission."""
    return follow_up.days_at_home(build_without_ids(spark, location))


def group_survival_curves(spark: SparkSession, location: str) -> DataFrame:
    """Kaplan-Meier survival curve of the cohort per diagnosis group."""
    return follow_up.group_survival_curves(build_without_ids(spark, location))


def unit_standardised_mortality(spark: SparkSession, location: str) -> DataFrame:
    """Observed against expected 30-day deaths per ICU and year, to compare units whose patients differ in severity."""
    return follow_up.unit_standardised_mortality(read_registry(spark, location))


def icu_ward_matched_mortality(spark: SparkSession, location: str) -> DataFrame:
    """30-day mortality of cohort patients beside that of similar patients who never had an ICU stay."""
    return follow_up.icu_ward_matched_mortality(build_without_ids(spark, location))


def prognostic_factors(spark: SparkSession, location: str) -> DataFrame:
    """How age, sex, severity and ventilation change the risk of death over the whole follow-up."""
    return follow_up.prognostic_factors(build_without_ids(spark, location))


# Centres and units --------------------------------------------------------
def tertiary_center_comparison(spark: SparkSession, location: str) -> DataFrame:
    """30-day mortality of neurological intensive-care patients at each tertiary centre, adjusted for diagnosis and age."""
    return centres.tertiary_center_comparison(read_registry(spark, location))


def referral_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Cohort patients transferred from another hospital beside those admitted directly."""
    return centres.referral_outcomes(build_without_ids(spark, location))


def unit_mortality_chart(spark: SparkSession, location: str) -> DataFrame:
    """Each ICU's severity-adjusted mortality stay by stay, with alarms."""
    return centres.unit_mortality_chart(read_registry(spark, location))


# Patient histories --------------------------------------------------------
def patient_event_log(spark: SparkSession, location: str) -> DataFrame:
    """One dated, ordered history per patient from all registers, stored so that one patient's can be read alone."""
    return patient_history.patient_event_log(read_registry(spark, location))


def register_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Patients whose records contradict each other, for correction before a study uses them."""
    return patient_history.register_conflicts(read_registry(spark, location))


def disease_trajectories(spark: SparkSession, location: str) -> DataFrame:
    """Which diagnoses follow which, and how much more often than by chance."""
    return patient_history.disease_trajectories(read_registry(spark, location).par)


# Publishing ---------------------------------------------------------------
def publish_study_tables(spark: SparkSession, location: str) -> DataFrame:
    """Build every lasting table of the study and publish them together, where later sessions find them.

    Returns each table's name, row count and place. They lie in
    :func:`publication_folder`, from which ``publication.read_published`` reads the newest.
    """
    return publication.publish_study(spark, location, publication_folder(spark, location))


def publication_folder(spark: SparkSession, location: str) -> str:
    """Where :func:`publish_study_tables` publishes the study of the extracts under ``location``."""
    return stable_folder(spark, "published", location)


def anonymous_cohort_release(spark: SparkSession, location: str) -> DataFrame:
    """The cohort without identities, in values that at least five patients share; patients per level are logged."""
    released, report = release.anonymous_release(build_without_ids(spark, location))
    for level, patients in report.orderBy("level").collect():
        _LOG.info("%s: %d patients", "withheld" if level is None else f"released at level {level}", patients)
    return released
