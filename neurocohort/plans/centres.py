"""Hospitals and ICUs compared: tertiary centres, patients referred to them, and each ICU's mortality as it develops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurocohort.operators import outcomes
from neurocohort.operators.numbering import number_within
from neurocohort.plans.care_flow import CARE_EPISODES_SQL, care_episodes
from neurocohort.plans.reference_sql import COHORT_SUMMARY_SQL
from neurocohort.plans.study import TERTIARY_CENTRES, CohortBuild, StudyConfig
from neurocohort.session import materialize
from neurocohort.sources.registry import Registry

_ALL_CENTRES_SQL = COHORT_SUMMARY_SQL.replace("s.AvdNamn IN ('S-CIVA', 'S-NIVA')", "TRUE").replace(
    "SJUKHUS IN ('11001', '11003')", f"SJUKHUS IN {tuple(TERTIARY_CENTRES)}"
)

TERTIARY_CENTER_COMPARISON_SQL = f"""
WITH c AS (SELECT *, avg(d30) OVER (PARTITION BY DX_GROUP, age // 10) AS expected FROM ({_ALL_CENTRES_SQL}))
SELECT par_tertiary_center, DX_GROUP, count(*) AS patients, CAST(sum(d30) AS BIGINT) AS deaths_d30, sum(expected) AS expected_deaths,
  CASE WHEN sum(expected) > 0 THEN sum(d30) / sum(expected) END AS ratio
FROM c GROUP BY ALL
"""

REFERRAL_OUTCOMES_SQL = f"""
WITH c AS ({COHORT_SUMMARY_SQL}), e AS ({CARE_EPISODES_SQL}),
known AS (SELECT c.*, e.episode_start, CASE WHEN EXISTS (FROM par p WHERE p.LopNr = c.LopNr AND p.INDATUM >= e.episode_start AND p.INDATUM < c.par_adm_date
  AND p.SJUKHUS NOT IN ('11001', '11003')) THEN 'transferred' ELSE 'direct' END AS arrival
  FROM c JOIN e ON c.LopNr = e.LopNr AND c.par_adm_date BETWEEN e.episode_start AND e.episode_end)
SELECT DX_GROUP, arrival, count(*) AS patients, avg(par_adm_date - episode_start) AS mean_days_before, CAST(sum(d30) AS BIGINT) AS deaths_d30,
  count(*) FILTER (WHERE days_alive + par_adm_date - episode_start <= 30) AS deaths_d30_episode
FROM known GROUP BY DX_GROUP, arrival
"""

# The mortality chart: odds ratios that its two sums look for, and the level at which a sum raises an alarm.
WORSE, BETTER, ALARM = 2.0, 0.5, 4.5


def tertiary_center_comparison(reg: Registry, config: StudyConfig | None = None) -> DataFrame:
    """30-day deaths per tertiary centre and diagnosis group, against those expected from all centres' patients of the same group and age decade.

    The cohort is built as for the study, over every ICU and all tertiary hospitals.
    """
    config = config or StudyConfig()
    everywhere = replace(config, study_units=None, study_sites=tuple(config.tertiary_centres))
    patients = CohortBuild.without_ids(reg, everywhere).cohort([])
    strata = patients.groupBy("par_tertiary_center", "DX_GROUP", F.floor(F.col("age") / 10).alias("decade")).agg(
        F.count("*").alias("patients"), F.sum("d30").alias("deaths")
    )
    alike = Window.partitionBy("DX_GROUP", "decade")
    rate = F.sum("deaths").over(alike) / F.sum("patients").over(alike)
    found = strata.withColumn("expected", F.col("patients") * rate).groupBy("par_tertiary_center", "DX_GROUP").agg(
        F.sum("patients").alias("patients"), F.sum("deaths").alias("deaths_d30"), F.sum("expected").alias("expected_deaths")
    )
    return found.withColumn("ratio", F.try_divide("deaths_d30", "expected_deaths"))


def referral_outcomes(build: CohortBuild) -> DataFrame:
    """Cohort patients who came from another hospital beside those admitted directly, with deaths counted from either hospital's admission."""
    sites = build.config.study_sites
    cohort = materialize(build.cohort([]).select("LopNr", "DX_GROUP", "par_adm_date", "d30", "days_alive"), "referral_cohort")
    admissions = build.reg.par.select("LopNr", "INDATUM", "UTDATUM", "SJUKHUS").join(cohort.select("LopNr", "par_adm_date"), "LopNr")
    episodes = care_episodes(admissions.drop("par_adm_date"), sites).select("LopNr", "episode_start", "episode_end")
    elsewhere = admissions.where((F.col("INDATUM") < F.col("par_adm_date")) & ~F.col("SJUKHUS").isin(list(sites)))
    last = elsewhere.groupBy("LopNr").agg(F.max("INDATUM").alias("last_elsewhere"))
    known = cohort.join(episodes, "LopNr").where("par_adm_date BETWEEN episode_start AND episode_end").join(last, "LopNr", "left")
    arrival = F.when(F.col("last_elsewhere") >= F.col("episode_start"), "transferred").otherwise("direct")
    before = F.col("par_adm_date") - F.col("episode_start")
    return known.groupBy("DX_GROUP", arrival.alias("arrival")).agg(
        F.count("*").alias("patients"), F.avg(before).alias("mean_days_before"), F.sum("d30").alias("deaths_d30"),
        F.count(F.when(F.col("days_alive") + before <= 30, 1)).alias("deaths_d30_episode"),
    )


def running_sums(changes: Iterable[float], start: float = 0.0, alarm: float = ALARM) -> Iterator[float]:
    """The sum after each change: never below 0, and started again from 0 after it reached ``alarm``."""
    total = start
    for change in changes:
        total = max(0.0, (0.0 if total >= alarm else total) + change)
        yield total


def last_sums(changes: Iterable[float], alarm: float = ALARM) -> list[tuple[float, bool, float]]:
    """Where :func:`running_sums` ends, for every start below ``alarm`` at once.

    Returns rising (below, moved, value): a start under ``below``, and not under
    that of the row before, ends at start + value if ``moved``, else at value.
    Starts that met 0 or the alarm at one time go on as one, so few rows remain.
    """
    low, high, shift = 0.0, alarm, 0.0
    settled: list[tuple[float, float, float]] = []  # from, below, sum so far
    for change in changes:
        settled = [(a, b, 0.0 if not 0 < value + change < alarm else value + change) for a, b, value in settled]
        shift += change
        if low < high and low + shift < 0:
            settled.append((low, min(high, -shift), 0.0))
            low = settled[-1][1]
        if low < high and high + shift > alarm:
            settled.append((max(low, alarm - shift), high, 0.0))
            high = settled[-1][0]
        merged: list[tuple[float, float, float]] = []
        for a, b, value in sorted(settled):
            if merged and merged[-1][1] == a and merged[-1][2] == value:
                a = merged.pop()[0]
            merged.append((a, b, value))
        settled = merged
    moving = [(high, True, shift)] if low < high else []
    return sorted([(b, False, value) for _, b, value in settled] + moving)


def _end_of(ends: list[tuple[float, bool, float]], start: float) -> float:
    _, moved, value = next((end for end in ends if start < end[0]), ends[-1])
    return start + value if moved else value


def unit_mortality_chart(reg: Registry, horizon: int = 30, block: int = 10_000) -> DataFrame:
    """Each ICU's severity-adjusted mortality, stay by stay, with an alarm when it departs from that of all units.

    Two running sums weigh every stay by how much likelier its outcome is at
    doubled, or halved, odds of death. A sum depends on all stays before, yet
    a unit is computed in blocks of ``block`` stays side by side: each block
    first tells where it would end from any start, then the blocks' starts
    follow from one another, then every block is computed from its own.
    """
    scores = reg.sir_saps3.where("SAPS3_Score >= 0").select("VtfId_LopNr", F.floor(F.col("SAPS3_Score") / 10).alias("band"))
    stays = reg.sir_basdata.select("VtfId_LopNr", "LopNr", "AvdNamn", "InskrTidPunkt").join(scores, "VtfId_LopNr")
    known = outcomes.attach_deaths(stays, outcomes.death_dates(reg.dors), ["death_date"])
    day = F.floor(F.col("InskrTidPunkt") / 86400).cast("int")
    died = outcomes.mortality_flag(outcomes.days_alive(F.col("death_date"), day), horizon)
    numbered = number_within(
        known.select("VtfId_LopNr", "AvdNamn", "InskrTidPunkt", "band", died.alias("died")), ["AvdNamn"], [F.col("InskrTidPunkt"), F.col("VtfId_LopNr")], "stay_no"
    )
    risk = numbered.groupBy("band").agg(F.avg("died").alias("p"))

    def change(odds: float) -> Column:
        return F.ln(F.when(F.col("died") == 1, odds).otherwise(1.0) / (1 - F.col("p") + odds * F.col("p")))

    part = F.floor((F.col("stay_no") - 1) / block).alias("part")
    weighed = numbered.join(risk, "band").select("VtfId_LopNr", "AvdNamn", "stay_no", part, change(WORSE).alias("worse"), change(BETTER).alias("better"))
    weighed = materialize(weighed, "weighed_stays")

    def block_ends(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("stay_no")
        ends = [[dict(zip(("below", "moved", "value"), end)) for end in last_sums(rows[name])] for name in ("worse", "better")]
        return pd.DataFrame({"AvdNamn": rows["AvdNamn"].iloc[:1].values, "part": rows["part"].iloc[:1].values, "worse": [ends[0]], "better": [ends[1]]})

    def block_starts(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("part")
        starts = {}
        for name in ("worse", "better"):
            starts[name] = [0.0]
            for ends in blocks[name].iloc[:-1]:
                starts[name].append(_end_of([(e["below"], e["moved"], e["value"]) for e in ends], starts[name][-1]))
        return pd.DataFrame({"AvdNamn": blocks["AvdNamn"].values, "part": blocks["part"].values, **starts})

    def block_sums(rows: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("stay_no")
        sums = {name: list(running_sums(rows[name], starts[name].iloc[0])) for name in ("worse", "better")}
        return rows[["VtfId_LopNr", "AvdNamn", "stay_no"]].assign(**sums)

    ends = "array<struct<below: double, moved: boolean, value: double>>"
    key = ["AvdNamn", "part"]
    blocks = weighed.groupBy(*key).applyInPandas(block_ends, f"AvdNamn string, part long, worse {ends}, better {ends}")
    starts = blocks.groupBy("AvdNamn").applyInPandas(block_starts, "AvdNamn string, part long, worse double, better double")
    sums = weighed.groupBy(*key).cogroup(starts.groupBy(*key)).applyInPandas(
        block_sums, "VtfId_LopNr long, AvdNamn string, stay_no long, worse double, better double"
    )
    return sums.withColumn("alarm", F.when(F.col("worse") >= ALARM, "worse").when(F.col("better") >= ALARM, "better"))
