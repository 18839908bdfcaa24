"""What became of the patients: survival, days at home, and mortality compared between units and with ward patients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurocohort.operators import outcomes
from neurocohort.plans import model
from neurocohort.plans.reference_sql import (
    ADMISSION_IDS_SQL, ADMISSION_OUTCOMES_SQL, CLASSIFY_ADMISSIONS_SQL, COHORT_SUMMARY_SQL, DEATH_DATES_SQL,
)
from neurocohort.plans.study import CohortBuild
from neurocohort.sources.registry import Registry

DAYS_AT_HOME_SQL = f"""
WITH cohort AS ({COHORT_SUMMARY_SQL}), deaths AS ({DEATH_DATES_SQL}),
days AS (SELECT c.LopNr, c.DX_GROUP, c.par_adm_date + n AS day, DATE '1970-01-01' + CAST(c.par_adm_date + n AS INTEGER) >= d.death_date AS dead
  FROM cohort c CROSS JOIN range(90) AS r(n) LEFT JOIN deaths d USING (LopNr)),
places AS (SELECT *, CASE WHEN dead THEN 'dead' WHEN EXISTS (SELECT 1 FROM par p WHERE p.LopNr = days.LopNr
  AND (p.INDATUM = days.day OR days.day BETWEEN p.INDATUM AND p.UTDATUM)) THEN 'hospital' ELSE 'home' END AS place FROM days)
SELECT LopNr, DX_GROUP, CAST(count(*) FILTER (WHERE place = 'hospital') AS INTEGER) AS hospital_days,
  CAST(count(*) FILTER (WHERE place = 'dead') AS INTEGER) AS dead_days, CAST(count(*) FILTER (WHERE place = 'home') AS INTEGER) AS home_days
FROM places GROUP BY LopNr, DX_GROUP
"""

GROUP_SURVIVAL_CURVES_SQL = f"""
WITH cohort AS ({COHORT_SUMMARY_SQL}), deaths AS ({DEATH_DATES_SQL}),
follow_up AS (SELECT DX_GROUP, days_alive IS NOT NULL AS died, CAST(greatest(0, coalesce(days_alive,
  (SELECT max(death_date) FROM deaths) - DATE '1970-01-01' - par_adm_date)) AS INTEGER) AS day FROM cohort),
steps AS (SELECT d.DX_GROUP, d.day, (SELECT count(*) FROM follow_up f WHERE f.DX_GROUP = d.DX_GROUP AND f.day >= d.day) AS at_risk,
  count(*) AS deaths FROM follow_up d WHERE died GROUP BY d.DX_GROUP, d.day)
SELECT s.DX_GROUP, s.day, s.at_risk, s.deaths, (SELECT product(1 - e.deaths / e.at_risk) FROM steps e
  WHERE e.DX_GROUP = s.DX_GROUP AND e.day <= s.day) AS survival FROM steps s
"""

UNIT_STANDARDISED_MORTALITY_SQL = f"""
WITH deaths AS ({DEATH_DATES_SQL}),
stays AS (SELECT AvdNamn, DATE '1970-01-01' + CAST(floor(InskrTidPunkt / 86400) AS INTEGER) AS day, death_date,
  1 / (1 + exp(-(-32.6659 + 7.3068 * ln(SAPS3_Score + 20.5958)))) AS risk
  FROM sir_basdata JOIN sir_saps3 USING (VtfId_LopNr) LEFT JOIN deaths USING (LopNr) WHERE SAPS3_Score >= 0)
SELECT AvdNamn, CAST(year(day) AS INTEGER) AS year, count(*) AS stays, count(*) FILTER (WHERE death_date <= day + 30) AS observed_deaths,
  sum(risk) AS expected_deaths, count(*) FILTER (WHERE death_date <= day + 30) / sum(risk) AS smr
FROM stays GROUP BY 1, 2
"""

ICU_WARD_MATCHED_MORTALITY_SQL = f"""
WITH cohort AS ({COHORT_SUMMARY_SQL}), groups AS ({CLASSIFY_ADMISSIONS_SQL}), adm AS ({ADMISSION_IDS_SQL}), results AS ({ADMISSION_OUTCOMES_SQL}),
treated AS (SELECT DX_GROUP, sex_female, age // 10 AS decade, year(DATE '1970-01-01' + par_adm_date) AS year, d30 FROM cohort),
ward AS (SELECT g.DX_GROUP, r.sex_female, r.age // 10 AS decade, year(DATE '1970-01-01' + a.INDATUM) AS year, r.d30
  FROM groups g JOIN adm a USING (HADM_ID) JOIN results r USING (HADM_ID)
  WHERE g.DX_GROUP != 'OTHER' AND a.LopNr NOT IN (SELECT LopNr FROM sir_basdata)
  QUALIFY row_number() OVER (PARTITION BY a.LopNr ORDER BY a.INDATUM, HADM_ID) = 1),
alike AS (SELECT DX_GROUP, sex_female, decade, year, count(*) AS n, avg(d30) AS rate FROM ward GROUP BY ALL),
used AS (SELECT DX_GROUP, sum(n) AS n FROM alike WHERE (DX_GROUP, sex_female, decade, year) IN (SELECT (DX_GROUP, sex_female, decade, year) FROM treated) GROUP BY 1)
SELECT t.DX_GROUP, count(*) AS treated, count(a.n) AS matched, CAST(coalesce(any_value(u.n), 0) AS BIGINT) AS comparison,
  avg(t.d30) FILTER (WHERE a.n > 0) AS treated_rate, avg(a.rate) AS comparison_rate
FROM treated t LEFT JOIN alike a USING (DX_GROUP, sex_female, decade, year) LEFT JOIN used u ON u.DX_GROUP = t.DX_GROUP GROUP BY t.DX_GROUP
"""


def days_at_home(build: CohortBuild, days: int = 90) -> DataFrame:
    """Of the first ``days`` days from hospital admission, how many each cohort patient spent in hospital, dead and at home.

    A day counts once, however many admissions cover it, and as dead from the
    day of death on. Admissions to any hospital count. They are reduced to one
    row per patient and starting day before they are put in order, so that a
    patient's rows are bounded by the calendar.
    """
    dead = F.greatest(F.lit(0), F.least(F.lit(days), days - F.coalesce("days_alive", F.lit(days)))).cast("int")
    patients = build.cohort([]).select("LopNr", "DX_GROUP", F.col("par_adm_date").alias("first"), dead.alias("dead_days"))
    last_day = F.greatest("INDATUM", "UTDATUM")  # skips a missing discharge day
    admissions = build.reg.par.groupBy("LopNr", "INDATUM").agg(F.max(last_day).alias("last_day"))
    alive_until = F.col("first") + days - 1 - F.col("dead_days")
    covered = patients.join(admissions, "LopNr").select(
        "LopNr", F.greatest("INDATUM", "first").alias("start"), F.least("last_day", alive_until).alias("end")
    ).where("start <= end")
    earlier = Window.partitionBy("LopNr").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    counted = F.greatest(F.max("end").over(earlier), F.col("start") - 1)
    added = covered.select("LopNr", F.greatest(F.lit(0), F.col("end") - counted).alias("added"))
    in_hospital = added.groupBy("LopNr").agg(F.sum("added").cast("int").alias("in_hospital"))
    hospital_days = F.coalesce("in_hospital", F.lit(0))
    return patients.join(in_hospital, "LopNr", "left").select(
        "LopNr", "DX_GROUP", hospital_days.alias("hospital_days"), "dead_days", (days - F.col("dead_days") - hospital_days).alias("home_days")
    )


def _followed_days(build: CohortBuild) -> Column:
    """Days from a cohort patient's hospital admission to death, or to the last death in the death records."""
    last_death = outcomes.death_dates(build.reg.dors).agg(F.max(F.unix_date("death_date"))).scalar()
    return F.greatest(F.lit(0), F.coalesce("days_alive", last_death - F.col("par_adm_date"))).cast("int")


def group_survival_curves(build: CohortBuild) -> DataFrame:
    """Kaplan-Meier survival per diagnosis group, in days from hospital admission.

    Survivors are followed until the last death in the death records. Patients
    are counted per group and day first, so the running sums go over days.
    """
    per_day = build.cohort([]).groupBy("DX_GROUP", _followed_days(build).alias("day")).agg(F.count("*").alias("patients"), F.count("days_alive").alias("deaths"))
    group = Window.partitionBy("DX_GROUP")
    at_risk = F.sum("patients").over(group.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    steps = per_day.withColumn("at_risk", at_risk).where("deaths > 0")
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(group.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return steps.select("DX_GROUP", "day", "at_risk", "deaths", survival.alias("survival"))


def unit_standardised_mortality(reg: Registry, horizon: int = 30) -> DataFrame:
    """Deaths within ``horizon`` days against those expected from severity at admission, per ICU and year.

    The expected risk is the general equation published with the SAPS 3 score.
    Stays without a score of 0 or more are left out.
    """
    scores = reg.sir_saps3.where("SAPS3_Score >= 0").select("VtfId_LopNr", "SAPS3_Score")
    day = F.floor(F.col("InskrTidPunkt") / 86400).cast("int")
    stays = reg.sir_basdata.select("VtfId_LopNr", "LopNr", "AvdNamn", day.alias("day")).join(scores, "VtfId_LopNr")
    known = outcomes.attach_deaths(stays, outcomes.death_dates(reg.dors), ["death_date"])
    died = outcomes.mortality_flag(outcomes.days_alive(F.col("death_date"), F.col("day")), horizon)
    logit = -32.6659 + 7.3068 * F.ln(F.col("SAPS3_Score") + 20.5958)
    found = known.groupBy("AvdNamn", F.year(F.date_from_unix_date("day")).alias("year")).agg(
        F.count("*").alias("stays"), F.sum(died).alias("observed_deaths"), F.sum(1 / (1 + F.exp(-logit))).alias("expected_deaths")
    )
    return found.withColumn("smr", F.col("observed_deaths") / F.col("expected_deaths"))


def icu_ward_matched_mortality(build: CohortBuild) -> DataFrame:
    """30-day mortality of cohort patients beside that of similar patients who never had an ICU stay.

    Patients are alike in diagnosis group, sex, age decade and admission year.
    Both sides are summed per such stratum before they meet, so no pairs of
    patients are formed, and every alike ward patient counts.
    """
    strata = ["DX_GROUP", "sex_female", "decade", "year"]

    def summed(patients: DataFrame, day: str, name: str) -> DataFrame:
        decade, year = F.floor(F.col("age") / 10).alias("decade"), F.year(F.date_from_unix_date(day)).alias("year")
        return patients.groupBy("DX_GROUP", "sex_female", decade, year).agg(F.count("*").alias(name), F.sum("d30").alias(f"{name}_deaths"))

    in_icu = build.reg.sir_basdata.select("LopNr").distinct()
    first = build.first_admissions().join(in_icu, "LopNr", "left_anti")
    known = outcomes.attach_deaths(first, outcomes.death_dates(build.reg.dors), ["death_date"])
    died = outcomes.mortality_flag(outcomes.days_alive(F.col("death_date"), F.col("INDATUM")), 30)
    ward = known.select("DX_GROUP", outcomes.sex_female(F.col("Kon")).alias("sex_female"), F.col("ALDER").alias("age"), "INDATUM", died.alias("d30"))
    both = summed(build.cohort([]), "par_adm_date", "icu").join(summed(ward, "INDATUM", "ward"), strata, "left")
    matched = F.when(F.col("ward") > 0, F.col("icu"))
    sums = both.groupBy("DX_GROUP").agg(
        F.sum("icu").alias("treated"), F.coalesce(F.sum(matched), F.lit(0)).alias("matched"), F.coalesce(F.sum("ward"), F.lit(0)).alias("comparison"),
        F.sum(F.when(F.col("ward") > 0, F.col("icu_deaths"))).alias("deaths"), F.sum(matched * F.col("ward_deaths") / F.col("ward")).alias("expected"),
    )
    share = [F.try_divide(total, F.col("matched")).alias(name) for total, name in ((F.col("deaths"), "treated_rate"), (F.col("expected"), "comparison_rate"))]
    return sums.select("DX_GROUP", "treated", "matched", "comparison", *share)


def prognostic_factors(build: CohortBuild) -> DataFrame:
    """How age, sex, severity and ventilation change the hazard of death over the whole follow-up, within diagnosis groups."""
    cohort = build.cohort(["general_severity", "ventilation_flags"]).where("SAPS_total_score IS NOT NULL")
    followed = cohort.withColumn("days", _followed_days(build)).withColumn("died", F.col("days_alive").isNotNull().cast("int"))
    return model.proportional_hazards(followed, "days", "died", "DX_GROUP", ["age", "sex_female", "SAPS_total_score", "any_AMV"])
