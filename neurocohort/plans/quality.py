"""Validation reports over the raw registry tables. No input row is changed or removed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurocohort.operators.outcomes import death_dates
from neurocohort.sources.registry import Registry

CHILD_TABLES = ("sir_saps3", "sir_sofa", "sir_atgarder", "sir_diagnoser", "sir_begransningar")


def death_record_anomalies(reg: Registry) -> DataFrame:
    """Death records that are missing a date, malformed, rolled over or dated before admission.

    The first admission day per patient is a grouped ``min`` over ``par``
    (partially aggregated per map task), joined only to the death records.
    """
    deaths = death_dates(reg.dors)
    first_admission = reg.par.groupBy("LopNr").agg(F.min("INDATUM").alias("_first_day"))
    joined = deaths.join(first_admission, "LopNr", "left")
    text, date = F.col("DODSDAT"), F.col("death_date")
    stated_day = F.substring(text, 7, 2).try_cast("int")
    issue = (
        F.when(text.isNull(), F.lit("missing"))
        .when(date.isNull(), F.lit("malformed"))
        .when(stated_day != F.dayofmonth(date), F.lit("rolled_over"))
        .when(F.unix_date(date) < F.col("_first_day"), F.lit("before_admission"))
    )
    return joined.select("LopNr", "DODSDAT", issue.alias("issue")).where(F.col("issue").isNotNull())


def orphan_child_rows(reg: Registry) -> DataFrame:
    """Per child table: all rows, rows whose stay is missing from ``sir_basdata``, and such stays.

    Child rows are first counted per stay id (a partial aggregate), so the
    anti-join with the stay keys works on one row per stay id, not per row.
    """
    stays = reg.sir_basdata.select("VtfId_LopNr").distinct()
    parts = []
    for name in CHILD_TABLES:
        per_key = reg.table(name).groupBy("VtfId_LopNr").agg(F.count(F.lit(1)).alias("_rows"))
        flagged = per_key.join(
            stays.withColumn("_known", F.lit(True)), "VtfId_LopNr", "left"
        )
        orphan = F.col("_known").isNull()
        parts.append(
            flagged.agg(
                F.sum("_rows").cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count(F.when(orphan, True)).cast("long").alias("orphan_stays"),
            ).select(F.lit(name).alias("table_name"), "rows", "orphan_rows", "orphan_stays")
        )
    return reduce(DataFrame.unionByName, parts)
