"""Descriptive reports over the cohort, the links and the classified admissions.

Every report is a grouped aggregate over one of the build's tables. Spark
plans these as partial (map-side) plus final hash aggregates, so a group that
holds most of the rows is combined inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurocohort.operators import linkage
from neurocohort.plans.study import CohortBuild


def _count() -> F.Column:
    return F.count(F.lit(1))


def _sum(col: str) -> F.Column:
    return F.sum(col).cast("long")


def tbi_30day_mortality(build: CohortBuild) -> DataFrame:
    """Cohort patients whose first surviving stay links to a traumatic brain injury admission."""
    cohort = build.cohort([], keep=["InskrTidPunkt"])
    return cohort.where(F.col("DX_GROUP") == "TBI").select(
        "LopNr", "VtfId_LopNr", "HADM_ID", "par_adm_date", F.col("InskrTidPunkt").alias("sir_adm_time"),
        "age", "sex_female", "d30", "days_alive",
    )


def cohort_group_mortality(build: CohortBuild) -> DataFrame:
    """Patients and deaths within each horizon per diagnosis group."""
    cohort = build.cohort([])
    horizons = build.config.horizons
    agg = cohort.groupBy("DX_GROUP").agg(
        _count().alias("patients"), *[_sum(f"d{h}").alias(f"deaths_d{h}") for h in horizons]
    )
    return agg.select("*", (F.col("deaths_d30") / F.col("patients")).alias("d30_rate"))


def cohort_table_one(build: CohortBuild) -> DataFrame:
    """Size, sex, age, severity, ventilation, limits of care and ICU time per diagnosis group."""
    cohort = build.cohort(["stay_times", "dnr_flag", "ventilation_flags", "general_severity"])
    return cohort.groupBy("DX_GROUP").agg(
        _count().alias("patients"),
        _sum("sex_female").alias("female"),
        F.avg("age").alias("mean_age"),
        F.avg("SAPS_total_score").alias("mean_saps_score"),
        _sum("any_AMV").alias("ventilated"),
        _sum("DNR").alias("dnr"),
        F.avg("sir_total_time").alias("mean_icu_minutes"),
    )


def group_severity_profile(build: CohortBuild) -> DataFrame:
    """Counts of severity and treatment markers per diagnosis group."""
    cohort = build.cohort([
        "unconscious_flags", "ventilation_flags", "ards_flag", "respiratory_instability",
        "hemodynamic_instability", "high_norepinephrine",
    ])
    return cohort.groupBy("DX_GROUP").agg(
        _count().alias("patients"),
        F.count(F.when(F.col("ARDS") == 1, True)).alias("ards"),
        F.count("ARDS").alias("ards_known"),
        F.count(F.when(F.col("overall_unconcious") == 1, True)).alias("unconscious"),
        _sum("any_AMV").alias("ventilated"),
        _sum("respiratory_instability_markers").alias("respiratory"),
        _sum("hemodynamic_instability_markers").alias("hemodynamic"),
        _sum("SOFA_high_norepi_dose").alias("norepi"),
    )


def saps_score_band_mortality(build: CohortBuild, width: int = 10) -> DataFrame:
    """Observed 30-day mortality by band of the admission severity score."""
    cohort = build.cohort(["general_severity"]).where(F.col("SAPS_total_score").isNotNull())
    band = (F.floor(F.col("SAPS_total_score") / width) * width).cast("int")
    agg = cohort.groupBy(band.alias("band")).agg(
        _count().alias("patients"), _sum("d30").alias("deaths_d30")
    )
    return agg.select("*", (F.col("deaths_d30") / F.col("patients")).alias("d30_rate"))


def afterhours_discharge_outcomes(build: CohortBuild) -> DataFrame:
    """Mortality by diagnosis group and whether the ICU discharge was after hours."""
    cohort = build.cohort(["discharge_timing"])
    return cohort.groupBy("DX_GROUP", "icu_discharge_afterhours").agg(
        _count().alias("patients"), _sum("d30").alias("deaths_d30"), _sum("d90").alias("deaths_d90")
    )


def repeat_linked_stays(build: CohortBuild) -> DataFrame:
    """Patients with several linked stays, the stay the cohort keeps and the groups involved."""
    per_stay = build.top_links().select("LopNr", "VtfId_LopNr", "InskrTidPunkt", "DX_GROUP")
    counts = per_stay.groupBy("LopNr").agg(
        _count().alias("linked_stays"),
        F.countDistinct("DX_GROUP").alias("groups"),
        F.min(F.struct("InskrTidPunkt", "VtfId_LopNr")).alias("_first"),
    )
    return counts.where(F.col("linked_stays") >= 2).select(
        "LopNr", "linked_stays", F.col("_first.VtfId_LopNr").alias("kept_stay"), "groups"
    )


def ranking_disagreement(build: CohortBuild) -> DataFrame:
    """Stays whose chosen admission differs between the two rankings."""
    both = linkage.top_link_of_each_ranking(build.daily_links())
    return both.where("time_first.HADM_ID != priority_first.HADM_ID").select(
        "VtfId_LopNr",
        F.col("time_first.HADM_ID").alias("time_hadm"), F.col("time_first.DX_GROUP").alias("time_group"),
        F.col("priority_first.HADM_ID").alias("priority_hadm"), F.col("priority_first.DX_GROUP").alias("priority_group"),
    )


def _admissions_per_day(build: CohortBuild) -> DataFrame:
    """Study-site admissions, and those in a diagnosis group, counted per patient and day."""
    classified = F.count_if(F.col("DX_GROUP") != linkage.OTHER)
    return build.classified.groupBy("LopNr", "INDATUM").agg(_count().alias("_n"), classified.alias("_classified"))


def link_candidate_profile(build: CohortBuild) -> DataFrame:
    """Per study-unit stay: candidate admissions, classified ones and ties on the earliest day."""
    per_stay = build.linked_days(_admissions_per_day(build)).groupBy("VtfId_LopNr").agg(
        F.sum("_n").alias("candidates"),
        F.sum("_classified").alias("classified"),
        F.min(F.when(F.col("_classified") > 0, F.struct("INDATUM", "_classified"))).alias("_earliest"),
    )
    stays = build.unit_stays.select("VtfId_LopNr")
    joined = stays.join(per_stay, "VtfId_LopNr", "left")
    return joined.select(
        "VtfId_LopNr",
        F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates"),
        F.coalesce(F.col("classified"), F.lit(0)).cast("long").alias("classified"),
        F.coalesce(F.col("_earliest._classified"), F.lit(0)).cast("long").alias("earliest_day_ties"),
    )


def unlinked_study_stays(build: CohortBuild) -> DataFrame:
    """Study-unit stays with no study-site admission in the window, and whether the patient has any."""
    stays = build.unit_stays
    linked = build.linked_days(build.site_admissions.select("LopNr", "INDATUM").distinct())
    unlinked = stays.join(linked.select("VtfId_LopNr"), "VtfId_LopNr", "left_anti")
    patients = build.reg.par.select("LopNr").distinct().withColumn("has_admission", F.lit(1))
    joined = unlinked.join(patients, "LopNr", "left")
    return joined.select(
        "VtfId_LopNr", "LopNr", "InskrTidPunkt", "AvdNamn",
        F.coalesce(F.col("has_admission"), F.lit(0)).alias("has_admission"),
    )


def dx_group_by_year(build: CohortBuild) -> DataFrame:
    """Classified study-site admissions and distinct patients per calendar year and group."""
    classified = build.classified
    year = F.year(F.date_from_unix_date(F.col("INDATUM")))
    return classified.groupBy(year.alias("year"), "DX_GROUP").agg(
        _count().alias("admissions"), F.countDistinct("LopNr").alias("patients")
    )


def approx_patients_per_group(build: CohortBuild, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients (HyperLogLog++) and exact admissions per diagnosis group."""
    return build.classified.groupBy("DX_GROUP").agg(
        F.approx_count_distinct("LopNr", rsd).alias("approx_patients"),
        _count().alias("exact_admissions"),
    )


def approx_icu_minutes_quantiles(build: CohortBuild, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of recorded ICU minutes per unit."""
    stays = build.reg.sir_basdata.where(F.col("VardTidMinuter").isNotNull())
    q = F.percentile_approx("VardTidMinuter", [0.5, 0.9, 0.99], accuracy)
    agg = stays.groupBy("AvdNamn").agg(_count().alias("stays"), q.alias("_q"))
    return agg.select(
        "AvdNamn", "stays",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def cohort_attrition(build: CohortBuild) -> DataFrame:
    """Rows left after each selection step of the cohort, in step order (a flow-chart table)."""
    steps = [
        (1, "admissions", build.reg.par),
        (2, "eligible_admissions", build.eligible),
        (3, "study_site_admissions", build.site_admissions),
        (4, "classified_site_admissions", build.classified.where(F.col("DX_GROUP") != "OTHER")),
        (5, "study_unit_stays", build.unit_stays),
    ]
    grouped = F.col("_classified") > 0
    links = build.linked_days(_admissions_per_day(build)).agg(
        F.countDistinct("VtfId_LopNr").alias("linked"), F.countDistinct(F.when(grouped, F.col("VtfId_LopNr"))).alias("classified"),
        F.countDistinct(F.when(grouped, F.col("LopNr"))).alias("patients"),
    )
    parts = [
        df.agg(_count().alias("rows")).select(F.lit(i).alias("step"), F.lit(name).alias("stage"), "rows")
        for i, name, df in steps
    ]
    parts.append(links.select(F.expr(
        "stack(3, 6, 'linked_stays', linked, 7, 'stays_with_classified_link', classified, 8, 'cohort_patients', patients) AS (step, stage, rows)"
    )))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def icu_readmissions(build: CohortBuild, hours: int = 48) -> DataFrame:
    """Study-unit stays of cohort patients starting within ``hours`` after the cohort stay's discharge.

    Written as an equi-join on (patient, admission day): the cohort stay is
    expanded to the days its window touches, so a patient with many stays is
    spread over day keys instead of one join key.
    """
    index = build.first_stays().select(
        "LopNr", F.col("VtfId_LopNr").alias("index_stay"), F.col("UtskrTidPunkt").alias("_dsc")
    ).where(F.col("_dsc").isNotNull())
    limit = hours * 3600
    first_day = F.floor(F.col("_dsc") / 86400).cast("int")
    last_day = F.floor((F.col("_dsc") + limit) / 86400).cast("int")
    expanded = index.select("*", F.explode(F.sequence(first_day, last_day)).alias("_day"))
    stays = build.unit_stays.select(
        "LopNr", F.col("VtfId_LopNr").alias("readmission_stay"), "InskrTidPunkt",
        F.floor(F.col("InskrTidPunkt") / 86400).cast("int").alias("_day"),
    )
    pairs = expanded.join(stays, ["LopNr", "_day"])
    gap = F.col("InskrTidPunkt") - F.col("_dsc")
    return pairs.where((gap >= 0) & (gap <= limit) & (F.col("readmission_stay") != F.col("index_stay"))).select(
        "LopNr", "index_stay", "readmission_stay", (gap / 3600.0).alias("hours_after")
    )


def group_outcome_by_hospital_type(build: CohortBuild) -> DataFrame:
    """Patients and 30- and 365-day deaths per diagnosis group and hospital type of the cohort stay."""
    return build.cohort(["hospital_type"]).groupBy("DX_GROUP", "sir_hospital_type").agg(
        _count().alias("patients"), _sum("d30").alias("deaths_d30"), _sum("d365").alias("deaths_d365")
    )


def dx_group_mortality_by_year(build: CohortBuild) -> DataFrame:
    """Cohort patients and 30-day deaths per admission year and diagnosis group."""
    year = F.year(F.date_from_unix_date(F.col("par_adm_date")))
    return build.cohort([]).groupBy(year.alias("year"), "DX_GROUP").agg(
        _count().alias("patients"), _sum("d30").alias("deaths_d30")
    )


def length_of_stay_by_group(build: CohortBuild, accuracy: int = 10000) -> DataFrame:
    """ICU length of stay of the cohort stays per diagnosis group: count, approximate median and 90th percentile."""
    cohort = build.cohort(["stay_times"]).where(F.col("sir_total_time").isNotNull())
    q = F.percentile_approx("sir_total_time", [0.5, 0.9], accuracy)
    agg = cohort.groupBy("DX_GROUP").agg(_count().alias("stays"), q.alias("_q"))
    return agg.select(
        "DX_GROUP", "stays", F.col("_q")[0].cast("int").alias("p50_minutes"), F.col("_q")[1].cast("int").alias("p90_minutes")
    )


def treatment_limitation_by_severity(build: CohortBuild, width: int = 10) -> DataFrame:
    """Cohort stays with a limitation-of-care record per band of the admission severity score."""
    cohort = build.cohort(["dnr_flag", "general_severity"]).where(F.col("SAPS_total_score").isNotNull())
    band = (F.floor(F.col("SAPS_total_score") / width) * width).cast("int")
    agg = cohort.groupBy(band.alias("band")).agg(_count().alias("patients"), _sum("DNR").alias("dnr"))
    return agg.select("*", (F.col("dnr") / F.col("patients")).alias("dnr_share"))
