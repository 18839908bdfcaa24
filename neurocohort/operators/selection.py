"""Row selection and the dense admission id."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurocohort.operators.numbering import number_rows


def eligible_admissions(par: DataFrame, min_age: int = 18, first_day: int = 14610) -> DataFrame:
    """Admissions of adults (``ALDER >= min_age``) starting on or after ``first_day``.

    ``first_day`` counts days since 1970-01-01; 14610 is 2010-01-01. A NULL age
    or day fails. Repeated rows are kept as often as they occur.
    """
    return par.where((F.col("ALDER") >= min_age) & (F.col("INDATUM") >= first_day))


def tertiary_flag(hospital: Column, tertiary_codes: Sequence[str]) -> Column:
    """0 for a known non-tertiary hospital code, else 1 (NULL counts as tertiary)."""
    return F.when(~hospital.isin(list(tertiary_codes)), F.lit(0)).otherwise(F.lit(1))


def admission_order(tertiary_codes: Sequence[str]) -> list[Column]:
    """The global admission order: patient, dates, non-tertiary first, then every other column.

    NULLs sort first and text by code point. Rows equal in all of these
    columns are identical and therefore interchangeable.
    """
    return [
        F.col("LopNr").asc_nulls_first(),
        F.col("INDATUM").asc_nulls_first(),
        F.col("UTDATUM").asc_nulls_first(),
        tertiary_flag(F.col("SJUKHUS"), tertiary_codes).asc_nulls_first(),
        F.col("SJUKHUS").asc_nulls_first(),
        F.col("MVO").asc_nulls_first(),
        F.col("Diagnos").asc_nulls_first(),
        F.col("Op").asc_nulls_first(),
        F.col("ALDER").asc_nulls_first(),
        F.col("Kon").asc_nulls_first(),
    ]


def admission_ids(
    eligible: DataFrame,
    tertiary_codes: Sequence[str],
    num_partitions: int | None = None,
    pin: bool = True,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Number eligible admissions 1..N in the global admission order as ``HADM_ID``.

    Numbering happens before any hospital filter, so ids of study-site
    admissions have gaps. With ``pin`` the numbered rows are stored once in the
    checkpoint folder, so every consumer of the ids reads the same values;
    ``store`` may keep them longer, see :func:`number_rows`.
    """
    return number_rows(
        eligible, admission_order(tertiary_codes), "HADM_ID", num_partitions, pin_layout=pin, store=store
    )


def site_admissions(admissions: DataFrame, sites: Sequence[str]) -> DataFrame:
    """Admissions whose hospital code is exactly one of ``sites`` (text comparison)."""
    return admissions.where(F.col("SJUKHUS").isin(list(sites)))


def unit_stays(stays: DataFrame, units: Sequence[str] | None) -> DataFrame:
    """ICU stays at the study units, or at every unit if ``units`` is None; names compare exactly (case and spaces matter)."""
    chosen = stays if units is None else stays.where(F.col("AvdNamn").isin(list(units)))
    return chosen.select("VtfId_LopNr", "LopNr", "InskrTidPunkt", "UtskrTidPunkt", "AvdNamn")
