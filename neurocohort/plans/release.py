"""A version of the cohort that can be shared without singling anyone out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neurocohort.plans.reference_sql import COHORT_SUMMARY_SQL
from neurocohort.plans.study import CohortBuild
from neurocohort.session import materialize

# What is compared, from the most to the least telling; each pass leaves out one more.
COMPARED = ("DX_GROUP", "sex_female", "age_from", "year")

ANONYMOUS_COHORT_RELEASE_SQL = f"""
WITH c AS (SELECT DX_GROUP, sex_female, CAST(age // 10 * 10 AS INTEGER) AS age_from, CAST(year(DATE '1970-01-01' + par_adm_date) AS INTEGER) AS year,
  any_AMV, DNR, d30, d90, d365 FROM ({COHORT_SUMMARY_SQL})),
p1 AS (SELECT *, count(*) OVER (PARTITION BY DX_GROUP, sex_female, age_from, year) >= 5 AS fits FROM c),
p2 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY DX_GROUP, sex_female, age_from) >= 5 AS fits) FROM p1 WHERE NOT fits),
p3 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY DX_GROUP, sex_female) >= 5 AS fits) FROM p2 WHERE NOT fits),
p4 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY DX_GROUP) >= 5 AS fits) FROM p3 WHERE NOT fits)
SELECT 1 AS level, * EXCLUDE (fits) FROM p1 WHERE fits
UNION ALL SELECT 2, * EXCLUDE (fits) REPLACE (NULL AS year) FROM p2 WHERE fits
UNION ALL SELECT 3, * EXCLUDE (fits) REPLACE (NULL AS year, NULL AS age_from) FROM p3 WHERE fits
UNION ALL SELECT 4, * EXCLUDE (fits) REPLACE (NULL AS year, NULL AS age_from, NULL AS sex_female) FROM p4 WHERE fits
"""


def anonymous_release(build: CohortBuild, smallest: int = 5) -> tuple[DataFrame, DataFrame]:
    """The releasable rows, and how many patients each level released (level NULL: withheld). Both are stored as tables of their own.

    A patient is released with the most detailed values that at least
    ``smallest`` patients share. Levels are settled on counts per combination
    of values, a table bounded by the values there are.
    """
    age_from = (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_from")
    year = F.year(F.date_from_unix_date("par_adm_date")).alias("year")
    cohort = build.cohort(["ventilation_flags", "dnr_flag"])
    patients = materialize(cohort.select("DX_GROUP", "sex_female", age_from, year, "any_AMV", "DNR", "d30", "d90", "d365"), "release_input")
    cells = patients.groupBy(*COMPARED).agg(F.count("*").alias("n")).withColumn("level", F.lit(None).cast("int"))
    for level in range(1, len(COMPARED) + 1):
        alike = Window.partitionBy(*COMPARED[: len(COMPARED) + 1 - level])
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(alike)
        cells = cells.withColumn("level", F.coalesce("level", F.when(left >= smallest, F.lit(level))))
    cells = materialize(cells, "release_levels")
    report = materialize(cells.groupBy("level").agg(F.sum("n").alias("patients")), "release_report")
    shown = [F.when(F.col("level") <= len(COMPARED) - i, F.col(name)).alias(name) for i, name in enumerate(COMPARED)]
    placed = patients.join(cells.where("level IS NOT NULL").drop("n"), list(COMPARED))
    released = placed.select("level", *shown, "any_AMV", "DNR", "d30", "d90", "d365")
    return materialize(released, "anonymous_cohort_release"), report
