"""What the registers together say about each patient: a dated history, contradictions, and which diagnoses follow which."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurocohort.functions.codes import ascii_upper
from neurocohort.functions.dates import SECONDS_PER_DAY, parse_yyyymmdd
from neurocohort.operators import outcomes
from neurocohort.operators.numbering import number_by_day
from neurocohort.plans.reference_sql import DEATH_DATES_SQL
from neurocohort.session import materialize
from neurocohort.sources.registry import Registry

# Kinds of events, in the order in which those of one day are listed.
EVENT_KINDS = ("admission", "diagnosis", "procedure", "icu_in", "icu_out", "death")

_PLAIN_CODE = "replace(translate({}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '.', '')"
_CODES = f"unnest(string_split({_PLAIN_CODE}, ' '))"

PATIENT_EVENT_LOG_SQL = f"""
WITH stays AS (SELECT *, CAST(floor(InskrTidPunkt / 86400) AS BIGINT) AS day_in, CAST(floor(UtskrTidPunkt / 86400) AS BIGINT) AS day_out FROM sir_basdata),
deaths AS (SELECT LopNr, death_date - DATE '1970-01-01' AS day, Ulorsak FROM ({DEATH_DATES_SQL}) JOIN dors USING (LopNr, DODSDAT)),
coded AS (SELECT LopNr, INDATUM AS day, 2 AS k, {_CODES.format('Diagnos')} AS code FROM par
  UNION ALL SELECT LopNr, day_in, 2, {_CODES.format('ICD10')} FROM sir_diagnoser JOIN stays USING (VtfId_LopNr)
  UNION ALL SELECT LopNr, INDATUM, 3, {_CODES.format('Op')} FROM par
  UNION ALL SELECT LopNr, day_in, 3, {_CODES.format('KvaKod')} FROM sir_atgarder JOIN stays USING (VtfId_LopNr)
  UNION ALL SELECT LopNr, day, 6, {_CODES.format('Ulorsak')} FROM deaths),
events AS (SELECT * FROM coded WHERE code != ''
  UNION SELECT LopNr, INDATUM, 1, SJUKHUS FROM par UNION SELECT LopNr, day_in, 4, AvdNamn FROM stays UNION SELECT LopNr, day_out, 5, AvdNamn FROM stays
  UNION SELECT LopNr, day, 6, NULL FROM deaths WHERE coalesce(replace(replace(Ulorsak, '.', ''), ' ', ''), '') = '')
SELECT LopNr, row_number() OVER (PARTITION BY LopNr ORDER BY day, k, code NULLS FIRST) AS event_no, CAST(day AS BIGINT) AS day,
  ['admission', 'diagnosis', 'procedure', 'icu_in', 'icu_out', 'death'][k] AS kind, code
FROM events WHERE day IS NOT NULL
"""

REGISTER_CONFLICTS_SQL = f"""
WITH deaths AS (SELECT LopNr, death_date - DATE '1970-01-01' AS died FROM ({DEATH_DATES_SQL})),
stays AS (SELECT row_number() OVER () AS id, LopNr, InskrTidPunkt AS t, UtskrTidPunkt AS u, floor(InskrTidPunkt / 86400) AS day FROM sir_basdata),
present AS (SELECT * FROM stays WHERE u > t),
found AS (SELECT LopNr, 'admitted_after_death' AS issue FROM par JOIN deaths USING (LopNr) WHERE INDATUM > died
  UNION ALL SELECT LopNr, 'icu_after_death' FROM stays JOIN deaths USING (LopNr) WHERE day > died
  UNION ALL SELECT LopNr, 'icu_overlap' FROM present a WHERE EXISTS (FROM present b WHERE a.LopNr = b.LopNr AND a.id != b.id AND a.t < b.u AND b.t < a.u)
  UNION ALL SELECT LopNr, 'icu_outside_hospital' FROM stays s WHERE NOT EXISTS (FROM par p WHERE p.LopNr = s.LopNr
    AND (s.day = p.INDATUM OR s.day BETWEEN p.INDATUM AND p.UTDATUM))
  UNION ALL SELECT LopNr, 'sex_differs' FROM par WHERE Kon IS NOT NULL AND LopNr IN (SELECT LopNr FROM par GROUP BY LopNr HAVING count(DISTINCT Kon) > 1))
SELECT LopNr, issue, count(*) AS records FROM found GROUP BY LopNr, issue
"""

DISEASE_TRAJECTORIES_SQL = f"""
WITH codes AS (SELECT LopNr, INDATUM, {_CODES.format('Diagnos')} AS code FROM par),
firsts AS (SELECT LopNr, code[:3] AS category, min(INDATUM) AS day FROM codes WHERE length(code) >= 3 GROUP BY 1, 2),
totals AS (SELECT category, count(*) AS patients FROM firsts GROUP BY category),
pairs AS (SELECT a.category AS earlier, b.category AS later, count(*) FILTER (WHERE a.day < b.day) AS patients_in_order,
  count(*) FILTER (WHERE a.day > b.day) AS patients_reversed, count(*) AS patients_both
  FROM firsts a JOIN firsts b ON a.LopNr = b.LopNr AND a.category != b.category GROUP BY 1, 2)
SELECT p.*, patients_both * (SELECT count(DISTINCT LopNr) FROM firsts) / (e.patients * l.patients) AS lift
FROM pairs p JOIN totals e ON e.category = earlier JOIN totals l ON l.category = later WHERE patients_in_order > 0
"""


def code_list(text: Column) -> Column:
    """The codes in a text, which spaces separate: ASCII letters in upper case, no dots; none for a missing text."""
    codes = F.filter(F.split(F.translate(ascii_upper(text), ".", ""), " "), lambda code: code != "")
    return F.coalesce(codes, F.array().cast("array<string>"))


def _utc_day(seconds: str) -> Column:
    return F.floor(F.col(seconds) / SECONDS_PER_DAY).cast("long")


def patient_event_log(reg: Registry) -> DataFrame:
    """Every dated event of the registers, once, numbered in order within its patient.

    Register rows are brought into the order of patients before their codes
    are listed, so the rows that move are as few and as short as in the
    registers. The days of a patient with very many records are numbered
    apart, so no patient's history has to fit in one task. Stored in the order
    of patients, each file and row group covers a narrow range of them: a
    filter on ``LopNr`` reads only those that hold the patient.
    """
    text = F.lit(None).cast("string")

    def records(rows: DataFrame, day: Column, kind: str | None = None, code: Column = text, diagnoses: Column = text, procedures: Column = text) -> DataFrame:
        number = F.lit(EVENT_KINDS.index(kind) if kind else None).cast("int")
        return rows.select(
            "LopNr", day.cast("long").alias("day"), number.alias("kind"), code.alias("code"), diagnoses.alias("diagnoses"), procedures.alias("procedures")
        ).where("day IS NOT NULL")

    stays = reg.sir_basdata
    starts = stays.select("VtfId_LopNr", "LopNr", "InskrTidPunkt")
    unit, started = F.col("AvdNamn"), _utc_day("InskrTidPunkt")
    deaths = reg.dors.select("LopNr", "DODSDAT", F.explode_outer(code_list(F.col("Ulorsak"))).alias("cause"))
    found = [
        records(reg.par, F.col("INDATUM"), "admission", F.col("SJUKHUS"), F.col("Diagnos"), F.col("Op")),
        records(reg.sir_diagnoser.join(starts, "VtfId_LopNr"), started, diagnoses=F.col("ICD10")),
        records(reg.sir_atgarder.join(starts, "VtfId_LopNr"), started, procedures=F.col("KvaKod")),
        records(stays, started, "icu_in", unit),
        records(stays, _utc_day("UtskrTidPunkt"), "icu_out", unit),
        records(deaths, F.unix_date(parse_yyyymmdd(F.col("DODSDAT"))), "death", F.col("cause")),
    ]

    def events(rows: DataFrame) -> DataFrame:
        def listed(kind: str, codes: str) -> Column:
            return F.transform(code_list(F.col(codes)), lambda code: F.struct(F.lit(EVENT_KINDS.index(kind)).alias("kind"), code.alias("code")))

        own = F.filter(F.array(F.struct("kind", "code")), lambda event: event["kind"].isNotNull())
        every = F.concat(own, listed("diagnosis", "diagnoses"), listed("procedure", "procedures"))
        kept = [c for c in rows.columns if c not in ("kind", "code", "diagnoses", "procedures")]
        return rows.select(*kept, F.inline(every)).distinct()

    order = [F.col("kind"), F.col("code").asc_nulls_first()]
    numbered = number_by_day(reduce(DataFrame.unionByName, found), "LopNr", "day", order, "event_no", events)
    kinds = F.array(*map(F.lit, EVENT_KINDS))
    return materialize(numbered.select("LopNr", "event_no", "day", kinds[F.col("kind")].alias("kind"), "code"), "patient_event_log")


def _overlapping_stays(stays: DataFrame) -> DataFrame:
    """Per patient, the stays during which the patient was also present in another.

    A stay meets as many stays, itself included, as began before its end less
    those that ended by its beginning. Both counts run within a patient's day
    and start from the totals of earlier days, so a patient with very many
    stays is spread over many tasks.
    """
    spans = stays.where("UtskrTidPunkt > InskrTidPunkt").groupBy("LopNr", "InskrTidPunkt", "UtskrTidPunkt").agg(F.count("*").alias("copies"))
    none = F.lit(0).cast("long")
    moves = F.inline(F.array(
        F.struct(F.col("InskrTidPunkt").alias("at"), F.col("copies").alias("began"), none.alias("ended")),
        F.struct(F.col("UtskrTidPunkt").alias("at"), none.alias("began"), F.col("copies").alias("ended")),
    ))
    times = spans.select("LopNr", moves).groupBy("LopNr", "at").agg(F.sum("began").alias("began"), F.sum("ended").alias("ended")).withColumn("day", _utc_day("at"))
    before = Window.partitionBy("LopNr").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("LopNr", "day").agg(F.sum("began").alias("b"), F.sum("ended").alias("e"))
    days = days.select("LopNr", "day", *[F.coalesce(F.sum(c).over(before), none).alias(f"{c}_before") for c in "be"])
    in_day = Window.partitionBy("LopNr", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counts = times.join(days, ["LopNr", "day"]).select(
        "LopNr", "at", (F.col("b_before") + F.sum("began").over(in_day) - F.col("began")).alias("began_before"),
        (F.col("e_before") + F.sum("ended").over(in_day)).alias("ended_by"),
    )
    known = spans.join(counts.select("LopNr", F.col("at").alias("InskrTidPunkt"), "ended_by"), ["LopNr", "InskrTidPunkt"]).join(
        counts.select("LopNr", F.col("at").alias("UtskrTidPunkt"), "began_before"), ["LopNr", "UtskrTidPunkt"]
    )
    return known.where(F.col("began_before") - F.col("ended_by") > 1).groupBy("LopNr").agg(F.sum("copies").alias("records"))


def register_conflicts(reg: Registry) -> DataFrame:
    """Patients whose records contradict each other, with the number of records concerned per issue.

    Admissions and stays are first counted per patient and day, so what must
    be put in order for one patient is bounded by the calendar.
    """
    zero = F.lit(0).cast("long")
    admitted = reg.par.groupBy("LopNr", F.col("INDATUM").cast("long").alias("day")).agg(
        F.max(F.greatest("INDATUM", "UTDATUM")).cast("long").alias("last_day"), F.count("*").alias("admissions")
    )
    stayed = reg.sir_basdata.groupBy("LopNr", _utc_day("InskrTidPunkt").alias("day")).agg(F.count("*").alias("stays"))
    days = admitted.join(stayed, ["LopNr", "day"], "full")
    so_far = Window.partitionBy("LopNr").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    outside = F.coalesce(F.max("last_day").over(so_far) < F.col("day"), F.lit(True))
    deaths = outcomes.death_dates(reg.dors).groupBy("LopNr").agg(F.min(F.unix_date("death_date")).alias("died"))
    known = days.withColumn("outside", outside).join(deaths, "LopNr", "left")
    late = F.col("day") > F.col("died")
    counted = known.groupBy("LopNr").agg(
        F.sum(F.when(late, F.col("admissions"))).alias("admitted_after_death"), F.sum(F.when(late, F.col("stays"))).alias("icu_after_death"),
        F.sum(F.when(F.col("outside"), F.col("stays"))).alias("icu_outside_hospital"),
    )
    sexes = reg.par.groupBy("LopNr").agg(F.when(F.min("Kon") != F.max("Kon"), F.count("Kon")).otherwise(zero).alias("records"))
    issues = ["admitted_after_death", "icu_after_death", "icu_outside_hospital"]
    found = counted.unpivot("LopNr", issues, "issue", "records").unionByName(
        _overlapping_stays(reg.sir_basdata).withColumn("issue", F.lit("icu_overlap"))
    ).unionByName(sexes.withColumn("issue", F.lit("sex_differs")))
    return found.where("records > 0").select("LopNr", "issue", "records")


def disease_trajectories(par: DataFrame) -> DataFrame:
    """Ordered pairs of diagnosis categories, with how many patients had them in that order and the lift over chance.

    Each patient is first reduced to one day per category, stored once. What
    is paired within a patient is therefore bounded by the number of
    categories, however many admissions the patient has.
    """
    categories = F.transform(F.filter(code_list(F.col("Diagnos")), lambda code: F.length(code) >= 3), lambda code: F.substring(code, 1, 3))
    coded = par.select("LopNr", "INDATUM", F.explode(categories).alias("category"))
    firsts = materialize(coded.groupBy("LopNr", "category").agg(F.min("INDATUM").alias("day")), "first_diagnoses")
    totals = firsts.groupBy("category").agg(F.count("*").alias("patients"))
    everyone = firsts.select("LopNr").distinct().agg(F.count("*")).scalar()
    other = firsts.select("LopNr", F.col("category").alias("second"), F.col("day").alias("second_day"))
    pairs = firsts.join(other, "LopNr").where("category < second").groupBy("category", "second").agg(
        F.count(F.when(F.col("day") < F.col("second_day"), 1)).alias("forward"),
        F.count(F.when(F.col("day") > F.col("second_day"), 1)).alias("backward"), F.count("*").alias("patients_both"),
    )

    def ordered(earlier: str, later: str, in_order: str, reverse: str) -> Column:
        return F.struct(
            F.col(earlier).alias("earlier"), F.col(later).alias("later"),
            F.col(in_order).alias("patients_in_order"), F.col(reverse).alias("patients_reversed"), "patients_both",
        )

    both = F.array(ordered("category", "second", "forward", "backward"), ordered("second", "category", "backward", "forward"))
    found = pairs.select(F.inline(both)).where("patients_in_order > 0")
    for name in ("earlier", "later"):
        found = found.join(totals.select(F.col("category").alias(name), F.col("patients").alias(f"{name}_patients")), name)
    chance = F.col("earlier_patients").cast("double") * F.col("later_patients")
    lift = F.col("patients_both").cast("double") * everyone / chance
    return found.select("earlier", "later", "patients_in_order", "patients_reversed", "patients_both", lift.alias("lift"))
