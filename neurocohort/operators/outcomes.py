"""Admission-level variables: tertiary centre, demographics, death dates and mortality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurocohort.functions.dates import days_between, parse_yyyymmdd
from neurocohort.operators.skew import left_join_lookup


def tertiary_center(hospital: Column, names: Mapping[str, str]) -> Column:
    """Name of the tertiary centre for a hospital code; other codes pass through unchanged.

    Codes compare as exact text, so ``' 11001'`` is not ``11001``.
    """
    expr = None
    for code, name in names.items():
        cond = hospital == F.lit(code)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(hospital) if expr is not None else hospital


def sex_female(sex: Column) -> Column:
    """0 when ``Kon`` is exactly ``'1'`` (male), else 1, including NULL and any other value."""
    return F.when(sex == F.lit("1"), F.lit(0)).otherwise(F.lit(1))


def death_dates(dors: DataFrame) -> DataFrame:
    """Each death record with ``death_date`` parsed from ``DODSDAT`` (NULL when malformed)."""
    return dors.select("LopNr", "DODSDAT", parse_yyyymmdd(F.col("DODSDAT")).alias("death_date"))


def attach_deaths(
    admissions: DataFrame, dors: DataFrame, columns: Sequence[str], heavy_rows: int | None = None
) -> DataFrame:
    """Left-join each admission to its patient's death record.

    A patient's admissions all match the same death row; survivors get NULLs.
    A repeated death key would repeat admissions: nothing is de-duplicated.

    With ``heavy_rows=None`` this is one shuffle join; adaptive execution
    splits the partition of a hot patient key into several tasks at run time
    (the death side of that key is copied to each). With a number, patients
    holding at least that many admissions are split off explicitly and joined
    by broadcast (see :mod:`neurocohort.operators.skew`), at the cost of
    reading the admissions again.
    """
    deaths = dors.select("LopNr", *columns)
    if heavy_rows is None:
        return admissions.join(deaths, "LopNr", "left")
    return left_join_lookup(admissions, deaths, "LopNr", heavy_rows)


def days_alive(death_date: Column, admission_day: Column) -> Column:
    """Days from the hospital admission day to death; NULL without a valid date; may be negative."""
    return days_between(death_date, admission_day)


def mortality_flag(days: Column, horizon: int) -> Column:
    """1 when death came at most ``horizon`` days after admission (no lower bound), else 0."""
    return F.when(days <= horizon, F.lit(1)).otherwise(F.lit(0))


def mortality_columns(days: Column, horizons: Sequence[int]) -> list[Column]:
    return [mortality_flag(days, h).alias(f"d{h}") for h in horizons]


def admission_outcomes(
    admissions: DataFrame,
    dors: DataFrame,
    tertiary_names: Mapping[str, str],
    horizons: Sequence[int],
    heavy_rows: int | None = None,
) -> DataFrame:
    """One row of age, sex, tertiary centre and mortality per numbered admission."""
    deaths = death_dates(dors).select("LopNr", "death_date")
    joined = attach_deaths(admissions, deaths, ["death_date"], heavy_rows)
    alive = days_alive(F.col("death_date"), F.col("INDATUM"))
    return joined.select(
        "HADM_ID",
        F.col("ALDER").alias("age"),
        tertiary_center(F.col("SJUKHUS"), tertiary_names).alias("par_tertiary_center"),
        sex_female(F.col("Kon")).alias("sex_female"),
        *mortality_columns(alive, horizons),
        alive.alias("days_alive"),
    )
