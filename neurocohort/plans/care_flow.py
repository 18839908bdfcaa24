"""How patients move through care: episodes over several hospitals, load of the ICUs, and where patients go afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neurocohort.functions.dates import epoch_day
from neurocohort.plans.study import CohortBuild

CARE_EPISODES_SQL = """
WITH a AS (SELECT *, CASE WHEN UTDATUM >= INDATUM THEN UTDATUM ELSE INDATUM END AS last_day FROM par),
b AS (SELECT *, max(last_day) OVER (PARTITION BY LopNr ORDER BY INDATUM, last_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM a),
c AS (SELECT *, sum(CASE WHEN INDATUM <= before + 1 THEN 0 ELSE 1 END) OVER (PARTITION BY LopNr ORDER BY INDATUM, last_day ROWS UNBOUNDED PRECEDING) AS episode FROM b)
SELECT LopNr, min(INDATUM) AS episode_start, max(last_day) AS episode_end, count(*) AS admissions, count(DISTINCT SJUKHUS) AS hospitals,
  max(CASE WHEN SJUKHUS IN ('11001', '11003') THEN 1 ELSE 0 END) AS study_site
FROM c GROUP BY LopNr, episode
"""

UNIT_OCCUPANCY_SQL = """
WITH s AS (SELECT AvdNamn, InskrTidPunkt AS t, UtskrTidPunkt AS u FROM sir_basdata WHERE UtskrTidPunkt > InskrTidPunkt),
e AS (SELECT AvdNamn, t, 1 AS d FROM s UNION ALL SELECT AvdNamn, u, -1 FROM s),
n AS (SELECT AvdNamn, t, sum(d) AS d FROM e GROUP BY AvdNamn, t),
r AS (SELECT AvdNamn, sum(d) OVER w AS present, lead(t) OVER w - t AS seconds FROM n WINDOW w AS (PARTITION BY AvdNamn ORDER BY t))
SELECT AvdNamn, present::BIGINT AS stays_present, sum(seconds)::BIGINT AS seconds FROM r WHERE present > 0 GROUP BY AvdNamn, present
"""


def care_episodes(par: DataFrame, study_sites: tuple[str, ...] = ("11001", "11003")) -> DataFrame:
    """Continuous episodes of care: a patient's admissions that share a day or follow on the next.

    Admissions are first summed per patient and day, so the rows that must be
    put in order for one patient are bounded by the calendar.
    """
    last_day = F.when(F.col("UTDATUM") >= F.col("INDATUM"), F.col("UTDATUM")).otherwise(F.col("INDATUM"))
    days = par.groupBy("LopNr", "INDATUM").agg(
        F.max(last_day).alias("last_day"), F.count("*").alias("admissions"), F.collect_set("SJUKHUS").alias("hospitals")
    )
    patient = Window.partitionBy("LopNr").orderBy("INDATUM")
    before = F.max("last_day").over(patient.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("INDATUM") <= before + 1, 0).otherwise(1)
    numbered = days.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(patient))
    episodes = numbered.groupBy("LopNr", "episode").agg(
        F.min("INDATUM").alias("episode_start"), F.max("last_day").alias("episode_end"), F.sum("admissions").alias("admissions"),
        F.array_distinct(F.flatten(F.collect_list("hospitals"))).alias("hospitals"),
    )
    at_site = F.arrays_overlap("hospitals", F.array(*map(F.lit, study_sites)))
    return episodes.select(
        "LopNr", "episode_start", "episode_end", "admissions", F.size("hospitals").cast("long").alias("hospitals"), at_site.cast("int").alias("study_site")
    )


def unit_occupancy(stays: DataFrame) -> DataFrame:
    """For how many seconds each unit had exactly so many stays at once.

    Arrivals and departures are put in order within a unit's day only; the
    number present at the start of each day comes from the days' totals.
    """
    valid = stays.where(F.col("UtskrTidPunkt") > F.col("InskrTidPunkt"))
    moves = F.explode(F.array(
        F.struct(F.col("InskrTidPunkt").alias("at"), F.lit(1).alias("change")), F.struct(F.col("UtskrTidPunkt").alias("at"), F.lit(-1).alias("change"))
    ))
    changes = valid.select("AvdNamn", moves.alias("move")).groupBy("AvdNamn", "move.at").agg(F.sum("move.change").alias("change"))
    changes = changes.withColumn("day", epoch_day(F.col("at")))
    unit = Window.partitionBy("unit").orderBy("unit_day")
    days = changes.groupBy(F.col("AvdNamn").alias("unit"), F.col("day").alias("unit_day")).agg(F.sum("change").alias("net"), F.min("at").alias("first"))
    days = days.select(
        "unit", "unit_day", F.coalesce(F.sum("net").over(unit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("present"),
        F.lead("first").over(unit).alias("next_day"),
    )
    in_day = Window.partitionBy("AvdNamn", "day").orderBy("at")
    known = changes.join(days, F.col("AvdNamn").eqNullSafe(F.col("unit")) & (F.col("day") == F.col("unit_day")))
    lasting = known.select(
        "AvdNamn", (F.col("present") + F.sum("change").over(in_day)).alias("stays_present"),
        (F.coalesce(F.lead("at").over(in_day), "next_day") - F.col("at")).alias("seconds"),
    )
    return lasting.where("stays_present > 0").groupBy("AvdNamn", "stays_present").agg(F.sum("seconds").alias("seconds"))


def discharge_destination_outcomes(build: CohortBuild, destinations: DataFrame) -> DataFrame:
    """Deaths of cohort patients by where they went after the ICU; ``destinations`` has one row per stay at most."""
    place = F.lower(F.trim("UtskrTill"))
    known = destinations.select(F.col("VtfId_LopNr").alias("_stay"), F.when(place != "", place).alias("place"))
    rows = build.cohort([]).join(known, F.col("VtfId_LopNr") == F.col("_stay"), "left")
    deaths = [F.coalesce(F.sum(F.col(d).cast("long")), F.lit(0)).alias(f"deaths_{d}") for d in ("d30", "d90", "d365")]
    found = rows.groupBy(F.coalesce("place", F.lit("unknown")).alias("destination")).agg(F.count("*").alias("patients"), *deaths)
    return found.withColumn("d30_rate", F.col("deaths_d30") / F.col("patients"))
