"""ICU stay variables: severity scores, consciousness, ventilation and treatment markers.

A *stay context* is ``sir_basdata`` left-joined to the per-stay summaries of
the child tables it needs: the admission severity score row (``sir_saps3``),
the worst daily organ-failure values (``sir_sofa``) and membership flags over
procedures, diagnoses and limitation-of-care records. Every child table is
reduced to at most one row per stay before the join, so orphan or repeated
child rows never change the number of stays. All joins are on
``VtfId_LopNr``, so they share one hash partitioning.

Each feature group is a function from the context to named columns; the
stay table selects all of them in a fixed order, and a single variable can be
computed with only the joins it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurocohort.functions.codes import equals_any, starts_with_any
from neurocohort.functions.dates import utc_hour, utc_weekday
from neurocohort.operators.linkage import membership_flags
from neurocohort.sources.registry import Registry

KEY = "VtfId_LopNr"

# Hospital-type categories: registry spelling -> English name. The second
# spelling is truncated in the registry and is matched exactly as stored.
HOSPITAL_TYPES = {
    "Länssjukhus": "Regional Hospital",
    "Länsdelssjukhu": "Community Hospital",
    "Regionsjukhus": "University Hospital",
}

# Procedure codes of invasive and non-invasive ventilation.
INVASIVE_VENTILATION = "DG021"
NONINVASIVE_VENTILATION = "DG023"

# Markers of respiratory failure: ICU diagnosis prefixes and procedure codes.
RESPIRATORY_DIAGNOSES = ("J96", "J80")
RESPIRATORY_PROCEDURES = ("GAA10", "TGA35", "TGA30", "UGC12")

# Markers of circulatory instability: ICU diagnosis prefixes and procedure codes.
HEMODYNAMIC_DIAGNOSES = (
    "I46", "I490", "I47", "I21", "R57", "I71", "I441", "I442", "I26", "I31", "I42", "I50",
)
HEMODYNAMIC_PROCEDURES = ("SQ351", "SS199", "DF025", "DF027", "DF028", "FPE96", "TFE00")

# The high norepinephrine dose band as recorded (with a space and a decimal comma).
HIGH_NOREPINEPHRINE = "> 0,1"

# Ventilator answer meaning "yes".
VENTILATED = "Ja"

# Consciousness levels from RLS85 and GCS ranges, mildest first:
# (label, RLS85 low, RLS85 high, GCS low, GCS high).
CONSCIOUSNESS_LEVELS = (
    ("I (GCS ≥13)", 1, 2, 13, 15),
    ("II (GCS 7-12)", 3, 4, 7, 12),
    ("III (GCS 6)", 5, 5, 6, 6),
    ("IV (GCS 5)", 6, 6, 5, 5),
    ("V (GCS ≤4)", 7, 8, 3, 4),
)
CONSCIOUSNESS_FALLBACK = "0"

ARDS_PFI_LIMIT = 26.6
# Readings of an unmeasured ARDS flag. The study's definition tests the ratio
# itself as a truth value, so any measured non-zero ratio that is not a case
# is NULL; the alternative is NULL exactly when the ratio or ventilator
# status is unknown.
RATIO_AS_TRUTH = "ratio_as_truth"
NULL_WHEN_UNKNOWN = "null_when_unknown"


def sofa_worst(sofa: DataFrame) -> DataFrame:
    """Per stay: highest RLS85, lowest GCS row total and lowest GCS motor score.

    A row missing a GCS component has no total but still counts for the
    other two values. Duplicate rows change nothing.
    """
    total = F.col("GCS_Motorik") + F.col("GCS_Ogon") + F.col("GCS_Verbal")
    return sofa.groupBy(KEY).agg(
        F.max("RLS85").alias("MAX_RLS85"),
        F.min(total).alias("MIN_GCS"),
        F.min("GCS_Motorik").alias("MIN_GCS_Motorik"),
    )


def _sofa_summary(sofa: DataFrame) -> DataFrame:
    total = F.col("GCS_Motorik") + F.col("GCS_Ogon") + F.col("GCS_Verbal")
    high = F.max(F.when(F.col("Noradrenalin") == F.lit(HIGH_NOREPINEPHRINE), 1).otherwise(0))
    return sofa.groupBy(KEY).agg(
        F.max("RLS85").alias("MAX_RLS85"),
        F.min(total).alias("MIN_GCS"),
        F.min("GCS_Motorik").alias("MIN_GCS_Motorik"),
        high.alias("_nc_norepi"),
    )


SAPS = "saps"
SOFA = "sofa"
PROCEDURES = "procedures"
DIAGNOSES = "diagnoses"
LIMITS = "limits"


def stay_context(reg: Registry, parts: Iterable[str], stays: DataFrame | None = None) -> DataFrame:
    """``stays`` (default ``sir_basdata``) with the per-stay summaries named in ``parts``."""
    parts = set(parts)
    ctx = stays if stays is not None else reg.sir_basdata
    if SAPS in parts:
        ctx = ctx.join(reg.sir_saps3, KEY, "left")
    if SOFA in parts:
        ctx = ctx.join(_sofa_summary(reg.sir_sofa), KEY, "left")
    if PROCEDURES in parts:
        code = F.col("KvaKod")
        ctx = membership_flags(ctx, reg.sir_atgarder, KEY, {
            "_nc_kva_imv": code == F.lit(INVASIVE_VENTILATION),
            "_nc_kva_niv": code == F.lit(NONINVASIVE_VENTILATION),
            "_nc_kva_resp": equals_any(code, RESPIRATORY_PROCEDURES),
            "_nc_kva_hemo": equals_any(code, HEMODYNAMIC_PROCEDURES),
        })
    if DIAGNOSES in parts:
        icd = F.col("ICD10")
        ctx = membership_flags(ctx, reg.sir_diagnoser, KEY, {
            "_nc_icd_resp": starts_with_any(icd, RESPIRATORY_DIAGNOSES),
            "_nc_icd_hemo": starts_with_any(icd, HEMODYNAMIC_DIAGNOSES),
        })
    if LIMITS in parts:
        ctx = membership_flags(ctx, reg.sir_begransningar, KEY, {"_nc_dnr": F.lit(True)})
    return ctx


def _flag(cond: Column) -> Column:
    """1/0 from a comparison, NULL when the compared value is NULL."""
    return cond.cast("int")


def _any_flag(*cols: str) -> Column:
    return F.greatest(*[F.col(c) for c in cols])


@dataclass(frozen=True)
class FeatureGroup:
    parts: frozenset[str]
    columns: Callable[..., list[Column]]


def _unit_name(**_) -> list[Column]:
    return [F.col("AvdNamn").alias("sir_icu_name")]


def _stay_times(**_) -> list[Column]:
    return [
        F.col("InskrTidPunkt").alias("sir_adm_time"),
        F.col("UtskrTidPunkt").alias("sir_dsc_time"),
        F.col("VardTidMinuter").alias("sir_total_time"),
    ]


def _hospital_type(**_) -> list[Column]:
    kind = F.col("SjukhusTyp")
    expr = None
    for stored, english in HOSPITAL_TYPES.items():
        cond = kind == F.lit(stored)
        expr = F.when(cond, F.lit(english)) if expr is None else expr.when(cond, F.lit(english))
    return [expr.alias("sir_hospital_type")]


def _body_measures(**_) -> list[Column]:
    height, weight = F.col("Lengd"), F.col("AnkIvaVikt")
    return [
        height.alias("admission_height"),
        weight.alias("admission_weight"),
        F.try_divide(weight, height * height).alias("BMI"),
    ]


def _dnr(**_) -> list[Column]:
    return [F.col("_nc_dnr").alias("DNR")]


def _discharge_timing(daytime: tuple[int, int] = (10, 16), **_) -> list[Column]:
    t = F.col("UtskrTidPunkt")
    hour, weekday = utc_hour(t), utc_weekday(t)
    day = hour.between(daytime[0], daytime[1])
    night = (hour >= 22) | (hour <= 6)
    after = ~day | weekday.isin(0, 6)

    def known(cond: Column) -> Column:
        return F.when(t.isNotNull() & cond, F.lit(1)).otherwise(F.lit(0))

    return [
        known(day).alias("icu_discharge_daytime"),
        known(night).alias("icu_discharge_nighttime"),
        known(after).alias("icu_discharge_afterhours"),
    ]


def _scores(**_) -> list[Column]:
    return [
        F.col("SAPS3_GCS").alias("SAPS_GCS"),
        F.col("SAPS3_GCS_Motorik").alias("SAPS_GCSm"),
        F.col("SAPS3_RLS85").alias("SAPS_RLS85"),
        F.col("MAX_RLS85").alias("SOFA_worst_RLS85"),
        F.col("MIN_GCS").alias("SOFA_worst_GCS"),
        F.col("MIN_GCS_Motorik").alias("SOFA_worst_GCSm"),
    ]


def _worst(**_) -> list[Column]:
    # greatest/least skip NULL arguments and are NULL only when all are.
    return [
        F.greatest("SAPS3_RLS85", "MAX_RLS85").alias("overall_worst_RLS85"),
        F.least("SAPS3_GCS", "MIN_GCS").alias("overall_worst_GCS"),
        F.least("SAPS3_GCS_Motorik", "MIN_GCS_Motorik").alias("overall_worst_GCSm"),
    ]


def _any_recorded_hit(pairs: Sequence[tuple[str, Callable[[Column], Column]]]) -> Column:
    hit = None
    recorded = None
    for name, test in pairs:
        c = F.col(name)
        h = c.isNotNull() & test(c)
        hit = h if hit is None else (hit | h)
        recorded = c.isNotNull() if recorded is None else (recorded | c.isNotNull())
    return F.when(hit, F.lit(1)).when(~recorded, F.lit(None).cast("int")).otherwise(F.lit(0))


def _gcs_below_normal(c: Column) -> Column:
    return c != 15


def _rls_above_normal(c: Column) -> Column:
    return c != 1


def _gcs_unconscious(c: Column) -> Column:
    return c < 9


def _rls_unconscious(c: Column) -> Column:
    return c > 3


def _obtunded(**_) -> list[Column]:
    gcs, rls = _gcs_below_normal, _rls_above_normal
    return [
        _any_recorded_hit([("SAPS3_GCS", gcs), ("SAPS3_RLS85", rls)]).alias("SAPS_obtunded"),
        _any_recorded_hit(
            [("MIN_GCS", gcs), ("MAX_RLS85", rls), ("SAPS3_GCS", gcs), ("SAPS3_RLS85", rls)]
        ).alias("overall_obtunded"),
    ]


def _unconscious(**_) -> list[Column]:
    gcs, rls = _gcs_unconscious, _rls_unconscious
    return [
        _any_recorded_hit([("SAPS3_GCS", gcs), ("SAPS3_RLS85", rls)]).alias("SAPS_unconcious"),
        _any_recorded_hit(
            [("MIN_GCS", gcs), ("MAX_RLS85", rls), ("SAPS3_GCS", gcs), ("SAPS3_RLS85", rls)]
        ).alias("overall_unconcious"),
    ]


def _consciousness_level(**_) -> list[Column]:
    rls, gcs = F.col("SAPS3_RLS85"), F.col("SAPS3_GCS")
    expr = F.when(rls.isNull() & gcs.isNull(), F.lit(None).cast("string"))
    for label, r_lo, r_hi, g_lo, g_hi in CONSCIOUSNESS_LEVELS:
        expr = expr.when(rls.between(r_lo, r_hi) | gcs.between(g_lo, g_hi), F.lit(label))
    return [expr.otherwise(F.lit(CONSCIOUSNESS_FALLBACK)).alias("sir_consciousness_level")]


def _ventilation(**_) -> list[Column]:
    vent = F.col("SAPS3_Ventilator")
    saps_amv = F.when(vent == F.lit(VENTILATED), 1).when(vent.isNull(), F.lit(None)).otherwise(0)
    any_amv = F.when(
        (vent == F.lit(VENTILATED)) | (F.col("_nc_kva_imv") == 1) | (F.col("_nc_kva_niv") == 1), 1
    ).otherwise(0)
    return [
        saps_amv.cast("int").alias("SAPS_AMV"),
        F.col("_nc_kva_imv").alias("KVA_IMV"),
        F.col("_nc_kva_niv").alias("KVA_NIV"),
        any_amv.alias("any_AMV"),
    ]


def _pfi() -> Column:
    return F.try_divide(F.col("SAPS3_PaO2"), F.col("SAPS3_FiO2") / 100)


def _oxygenation(**_) -> list[Column]:
    pao2 = F.col("SAPS3_PaO2")
    return [
        _pfi().alias("SAPS_PFI"),
        pao2.alias("SAPS_PAO2"),
        _flag(pao2 < 8).alias("SAPS_hypoxia"),
    ]


def _ards(ards_reading: str = RATIO_AS_TRUTH, **_) -> list[Column]:
    pfi, vent = _pfi(), F.col("SAPS3_Ventilator")
    case = (pfi < ARDS_PFI_LIMIT) & (vent == F.lit(VENTILATED))
    if ards_reading == NULL_WHEN_UNKNOWN:
        unknown = pfi.isNull() | vent.isNull()
    else:
        # A measured ratio that is not zero counts as "unknown": non-cases become NULL.
        unknown = (pfi.isNotNull() & (pfi != 0)) | vent.isNull()
    expr = F.when(case, F.lit(1)).when(unknown, F.lit(None)).otherwise(F.lit(0))
    return [expr.cast("int").alias("ARDS")]


def _respiratory(**_) -> list[Column]:
    return [_any_flag("_nc_icd_resp", "_nc_kva_resp").alias("respiratory_instability_markers")]


def _cardiovascular(**_) -> list[Column]:
    sbp, hr = F.col("SAPS3_SystBTMin"), F.col("SAPS3_HjartfrekvMax")
    return [
        sbp.alias("SAPS_min_SBP"),
        hr.alias("SAPS_max_HR"),
        _flag(hr > 110).alias("SAPS_tachycardia"),
        _flag(hr < 50).alias("SAPS_bradycardia"),
        _flag(sbp < 90).alias("SAPS_hypotension"),
        _flag(sbp > 180).alias("SAPS_hypertension"),
    ]


def _hemodynamic(**_) -> list[Column]:
    return [_any_flag("_nc_icd_hemo", "_nc_kva_hemo").alias("hemodynamic_instability_markers")]


def _norepinephrine(**_) -> list[Column]:
    return [F.coalesce(F.col("_nc_norepi"), F.lit(0)).alias("SOFA_high_norepi_dose")]


def _general(**_) -> list[Column]:
    ph, temp = F.col("SAPS3_pHMin"), F.col("SAPS3_KroppstempMax")
    return [
        F.col("SAPS3_Score").alias("SAPS_total_score"),
        ph.alias("SAPS_min_pH"),
        temp.alias("SAPS_max_temp"),
        _flag(ph < 7.25).alias("SAPS_acidosis"),
        _flag(temp < 35).alias("SAPS_hypothermia"),
    ]


def _group(parts: Iterable[str], fn: Callable[..., list[Column]]) -> FeatureGroup:
    return FeatureGroup(frozenset(parts), fn)


# Feature groups in the column order of the stay table.
FEATURE_GROUPS: dict[str, FeatureGroup] = {
    "unit_name": _group([], _unit_name),
    "hospital_type": _group([], _hospital_type),
    "stay_times": _group([], _stay_times),
    "body_measures": _group([], _body_measures),
    "dnr_flag": _group([LIMITS], _dnr),
    "discharge_timing": _group([], _discharge_timing),
    "consciousness_scores": _group([SAPS, SOFA], _scores),
    "worst_consciousness": _group([SAPS, SOFA], _worst),
    "obtunded_flags": _group([SAPS, SOFA], _obtunded),
    "unconscious_flags": _group([SAPS, SOFA], _unconscious),
    "consciousness_level": _group([SAPS], _consciousness_level),
    "ventilation_flags": _group([SAPS, PROCEDURES], _ventilation),
    "oxygenation": _group([SAPS], _oxygenation),
    "ards_flag": _group([SAPS], _ards),
    "respiratory_instability": _group([DIAGNOSES, PROCEDURES], _respiratory),
    "cardiovascular_flags": _group([SAPS], _cardiovascular),
    "hemodynamic_instability": _group([DIAGNOSES, PROCEDURES], _hemodynamic),
    "high_norepinephrine": _group([SOFA], _norepinephrine),
    "general_severity": _group([SAPS], _general),
}


def feature_columns(groups: Sequence[str], **options) -> tuple[set[str], list[Column]]:
    parts: set[str] = set()
    cols: list[Column] = []
    for name in groups:
        group = FEATURE_GROUPS[name]
        parts |= group.parts
        cols.extend(group.columns(**options))
    return parts, cols


def stay_variables(
    reg: Registry, groups: Sequence[str], stays: DataFrame | None = None, **options
) -> DataFrame:
    """``VtfId_LopNr`` plus the columns of the named feature groups, one row per stay."""
    parts, cols = feature_columns(groups, **options)
    ctx = stay_context(reg, parts, stays)
    return ctx.select(KEY, *cols)


def restrict_to_stays(reg: Registry, stay_ids: DataFrame) -> Registry:
    """The stay table and its child tables reduced to the stays in ``stay_ids``.

    Used when variables are needed for a small set of stays (the cohort): the
    semi-joins run before any per-stay aggregation, so the large child tables
    are filtered where they are read (adaptive execution broadcasts a small
    key set) instead of being aggregated in full.
    """
    keys = stay_ids.select(KEY)
    names = ("sir_basdata", "sir_saps3", "sir_sofa", "sir_atgarder", "sir_diagnoser", "sir_begransningar")
    return reg.replace(**{name: reg.table(name).join(keys, KEY, "left_semi") for name in names})


def stay_features(reg: Registry, stays: DataFrame | None = None, **options) -> DataFrame:
    """All 49 stay columns, for every stay of ``stays`` (default: every stay at every unit).

    ``options``: ``daytime=(first_hour, last_hour)`` for the discharge flags
    and ``ards_reading`` (``'ratio_as_truth'`` or ``'null_when_unknown'``).
    """
    return stay_variables(reg, list(FEATURE_GROUPS), stays, **options)


def attach_severity(reg: Registry) -> DataFrame:
    """Every stay with its admission severity score row and worst daily consciousness values."""
    saps_cols = [f for f in reg.sir_saps3.columns if f != KEY]
    ctx = reg.sir_basdata.select(KEY).join(reg.sir_saps3, KEY, "left").join(
        sofa_worst(reg.sir_sofa), KEY, "left"
    )
    return ctx.select(KEY, *saps_cols, "MAX_RLS85", "MIN_GCS", "MIN_GCS_Motorik")
