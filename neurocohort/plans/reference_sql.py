"""Reference SQL (DuckDB dialect) for the study tables, used to test the Spark jobs.

Each constant is one self-contained query over views named after the registry
tables (``par``, ``dors``, ``sir_basdata`` ...). The statements are written
directly from the study definition with plain window functions, ``IN``
subqueries and ``CASE`` chains, so they are an independent statement of what
each job returns. NULLs sort first in every ordering, as in the study's
definition of the admission order; ``greatest`` and ``least`` skip NULLs, as
the worst-value columns require.
"""

from __future__ import annotations

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _u(col: str) -> str:
    return f"translate({col}, '{_LOWER}', '{_UPPER}')"


def _starts(col: str, *codes: str) -> str:
    return "(" + " OR ".join(f"starts_with({_u(col)}, '{c}')" for c in codes) + ")"


def _has(col: str, *codes: str) -> str:
    return "(" + " OR ".join(f"contains({_u(col)}, '{c}')" for c in codes) + ")"


_D = "a.Diagnos"
_AOP = _has("a.Op", "AAC00", "AAL00")

_DEATH_DATE = """CASE WHEN length(DODSDAT) >= 8
         AND regexp_full_match(substr(DODSDAT, 1, 8), '[0-9]{8}')
         AND TRY_CAST(substr(DODSDAT, 5, 2) AS INTEGER) BETWEEN 1 AND 12
         AND TRY_CAST(substr(DODSDAT, 7, 2) AS INTEGER) BETWEEN 1 AND 31
    THEN make_date(TRY_CAST(substr(DODSDAT, 1, 4) AS INTEGER), TRY_CAST(substr(DODSDAT, 5, 2) AS INTEGER), 1)
         + (TRY_CAST(substr(DODSDAT, 7, 2) AS INTEGER) - 1) END"""

RULE_SQL = {
    "ASAH": f"""((({_starts(_D, 'I60', 'I671')} OR {_AOP}) AND NOT {_has(_D, 'S06')})
        OR ({_starts(_D, 'I60')} AND {_has(_D, 'S06')} AND {_AOP})
        OR ({_starts('d.Ulorsak', 'I60')} AND (d.death_date - DATE '1970-01-01') - a.INDATUM <= 30
            AND NOT {_has(_D, 'S06')} AND NOT {_has(_D, 'Q28')} AND NOT {_starts(_D, 'I671')}))""",
    "TBI": f"""({_starts(_D, 'S06')} OR ({_starts(_D, 'S020', 'S021', 'S028', 'S029', 'S071', 'S04', 'S12')} AND {_has(_D, 'S06')}))""",
    "CVT": f"""({_starts(_D, 'G08', 'I676', 'I636', 'O225', 'O873')} AND NOT {_AOP} AND NOT {_has(_D, 'I60')})""",
    "ICH": f"""({_starts(_D, 'I61')} AND NOT {_AOP})""",
    "AVM": f"""({_starts(_D, 'Q28')} AND NOT {_AOP})""",
    "AIS": f"""({_starts(_D, 'I63')} AND NOT {_starts(_D, 'I636')} AND NOT {_AOP})""",
    "ABM": f"""{_starts(_D, 'G00', 'A390', 'G06', 'G039')}""",
    "ENC": f"""{_starts(_D, 'G04', 'G05', 'B004', 'B020', 'A841')}""",
    "SEP": f"""({_starts(_D, 'G41')} OR {_starts(_D, 'G40')})""",
    "CFX": f"""({_starts(_D, 'S12', 'S13', 'S14')} AND NOT {_has(_D, 'S06')})""",
    "SDH": f"""({_starts(_D, 'I62')} AND NOT {_has(_D, 'S06')} AND NOT {_AOP})""",
    "HC": f"""({_starts(_D, 'G91')} AND NOT {_AOP})""",
    "TUM": f"""({_starts(_D, 'D43', 'C71', 'C793', 'D33')} AND NOT {_AOP})""",
}

_ORDER = ("ASAH", "ICH", "TBI", "AIS", "ABM", "CVT", "ENC", "SEP", "AVM", "CFX", "SDH", "HC", "TUM")
_CASE_GROUP = "CASE " + " ".join(f"WHEN {RULE_SQL[g]} THEN '{g}'" for g in _ORDER) + " ELSE 'OTHER' END"

_PRIORITY = """CASE DX_GROUP WHEN 'TBI' THEN 1 WHEN 'ASAH' THEN 2 WHEN 'AIS' THEN 3 WHEN 'ICH' THEN 4
    WHEN 'ABM' THEN 5 WHEN 'CFX' THEN 6 WHEN 'ENC' THEN 7 WHEN 'TUM' THEN 8 WHEN 'SEP' THEN 9
    WHEN 'HC' THEN 10 ELSE 11 END"""

_TERTIARY = "('11001', '11003', '51001', '12001', '21001', '64001', '41001', '41002')"

_ADMISSIONS = f"""adm AS (
    SELECT LopNr, INDATUM, UTDATUM, SJUKHUS, ALDER, Kon, MVO, Diagnos, Op,
           ROW_NUMBER() OVER (ORDER BY LopNr NULLS FIRST, INDATUM NULLS FIRST, UTDATUM NULLS FIRST,
               CASE WHEN SJUKHUS NOT IN {_TERTIARY} THEN 0 ELSE 1 END,
               SJUKHUS NULLS FIRST, MVO NULLS FIRST, Diagnos NULLS FIRST, Op NULLS FIRST,
               ALDER NULLS FIRST, Kon NULLS FIRST) AS HADM_ID
    FROM par WHERE ALDER >= 18 AND INDATUM >= 14610
),
deaths AS (
    SELECT LopNr, Ulorsak, DODSDAT, {_DEATH_DATE} AS death_date FROM dors
),
site AS (
    SELECT * FROM adm WHERE SJUKHUS IN ('11001', '11003')
),
classified AS (
    SELECT a.*, {_CASE_GROUP} AS DX_GROUP
    FROM site a LEFT JOIN deaths d ON a.LopNr = d.LopNr
),
outcomes AS (
    SELECT a.HADM_ID, a.ALDER AS age,
        CASE a.SJUKHUS
            WHEN '11001' THEN 'Karolinska universitetssjukhuset, Solna'
            WHEN '11003' THEN 'Karolinska universitetssjukhuset, Solna'
            WHEN '51001' THEN 'Sahlgrenska universitetssjukhuset'
            WHEN '12001' THEN 'Akademiska sjukhuset'
            WHEN '21001' THEN 'Universitetssjukhuset i Linköping'
            WHEN '64001' THEN 'Norrlands universitetssjukhus'
            WHEN '41001' THEN 'Universitetssjukhuset i Lund'
            WHEN '41002' THEN 'Universitetssjukhuset i Lund'
            ELSE a.SJUKHUS END AS par_tertiary_center,
        CAST(CASE WHEN a.Kon = '1' THEN 0 ELSE 1 END AS INTEGER) AS sex_female,
        CAST(CASE WHEN alive <= 7 THEN 1 ELSE 0 END AS INTEGER) AS d7,
        CAST(CASE WHEN alive <= 30 THEN 1 ELSE 0 END AS INTEGER) AS d30,
        CAST(CASE WHEN alive <= 90 THEN 1 ELSE 0 END AS INTEGER) AS d90,
        CAST(CASE WHEN alive <= 365 THEN 1 ELSE 0 END AS INTEGER) AS d365,
        alive AS days_alive
    FROM (SELECT a.*, CAST((d.death_date - DATE '1970-01-01') - a.INDATUM AS DOUBLE) AS alive
          FROM adm a LEFT JOIN deaths d ON a.LopNr = d.LopNr) a
),
links AS (
    SELECT s.VtfId_LopNr, a.HADM_ID, s.LopNr, s.InskrTidPunkt, s.UtskrTidPunkt, s.AvdNamn,
           a.INDATUM, a.UTDATUM, a.MVO, a.SJUKHUS, a.Diagnos AS DIAGNOS, a.Op AS OP, a.DX_GROUP
    FROM sir_basdata s JOIN classified a ON s.LopNr = a.LopNr
    WHERE s.AvdNamn IN ('S-CIVA', 'S-NIVA')
      AND a.INDATUM - CAST(s.InskrTidPunkt // 86400 AS BIGINT) BETWEEN -14 AND 14
),
ranked_time AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY VtfId_LopNr ORDER BY INDATUM, {_PRIORITY}, HADM_ID) AS DX_ORDER
    FROM links WHERE DX_GROUP != 'OTHER'
),
ranked_priority AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY VtfId_LopNr ORDER BY {_PRIORITY}, INDATUM, HADM_ID) AS DX_ORDER
    FROM links WHERE DX_GROUP != 'OTHER'
)"""


def _flag(expr: str) -> str:
    return f"CAST(CASE WHEN {expr} THEN 1 ELSE 0 END AS INTEGER)"


def _threshold(value: str, cond: str) -> str:
    return f"CAST(CASE WHEN {value} IS NULL THEN NULL WHEN {cond} THEN 1 ELSE 0 END AS INTEGER)"


def _hour(t: str) -> str:
    return f"((({t} % 86400) + 86400) % 86400) // 3600"


def _weekday(t: str) -> str:
    return f"(((floor({t} / 86400) + 4) % 7 + 7) % 7)"


def _discharge(first_hour: int) -> str:
    t = "s.UtskrTidPunkt"
    h = _hour(t)
    return f"""{_flag(f"{t} IS NOT NULL AND {h} BETWEEN {first_hour} AND 16")} AS icu_discharge_daytime,
        {_flag(f"{t} IS NOT NULL AND ({h} >= 22 OR {h} <= 6)")} AS icu_discharge_nighttime,
        {_flag(f"{t} IS NOT NULL AND (NOT ({h} BETWEEN {first_hour} AND 16) OR {_weekday(t)} IN (0, 6))")} AS icu_discharge_afterhours"""


def _any_hit(*pairs: tuple[str, str]) -> str:
    hit = " OR ".join(f"({c} IS NOT NULL AND {c} {test})" for c, test in pairs)
    none = " AND ".join(f"{c} IS NULL" for c, _ in pairs)
    return f"CAST(CASE WHEN {hit} THEN 1 WHEN {none} THEN NULL ELSE 0 END AS INTEGER)"


_PFI = "(p.SAPS3_PaO2 / NULLIF(p.SAPS3_FiO2 / 100, 0))"


def _ards(null_reading: bool) -> str:
    unknown = f"{_PFI} IS NULL OR p.SAPS3_Ventilator IS NULL" if null_reading else (
        f"({_PFI} IS NOT NULL AND {_PFI} != 0) OR p.SAPS3_Ventilator IS NULL"
    )
    return f"CAST(CASE WHEN {_PFI} < 26.6 AND p.SAPS3_Ventilator = 'Ja' THEN 1 WHEN {unknown} THEN NULL ELSE 0 END AS INTEGER)"


def _in_child(table: str, cond: str) -> str:
    return f"s.VtfId_LopNr IN (SELECT VtfId_LopNr FROM {table} WHERE {cond})"


_RESP = (
    f"({_in_child('sir_diagnoser', _starts('ICD10', 'J96', 'J80'))} OR "
    f"{_in_child('sir_atgarder', "KvaKod IN ('GAA10', 'TGA35', 'TGA30', 'UGC12')")})"
)
_HEMO = (
    f"({_in_child('sir_diagnoser', _starts('ICD10', 'I46', 'I490', 'I47', 'I21', 'R57', 'I71', 'I441', 'I442', 'I26', 'I31', 'I42', 'I50'))} OR "
    f"{_in_child('sir_atgarder', "KvaKod IN ('SQ351', 'SS199', 'DF025', 'DF027', 'DF028', 'FPE96', 'TFE00')")})"
)

_LEVEL = """CASE WHEN p.SAPS3_RLS85 IS NULL AND p.SAPS3_GCS IS NULL THEN NULL
        WHEN p.SAPS3_RLS85 BETWEEN 1 AND 2 OR p.SAPS3_GCS BETWEEN 13 AND 15 THEN 'I (GCS ≥13)'
        WHEN p.SAPS3_RLS85 BETWEEN 3 AND 4 OR p.SAPS3_GCS BETWEEN 7 AND 12 THEN 'II (GCS 7-12)'
        WHEN p.SAPS3_RLS85 = 5 OR p.SAPS3_GCS = 6 THEN 'III (GCS 6)'
        WHEN p.SAPS3_RLS85 = 6 OR p.SAPS3_GCS = 5 THEN 'IV (GCS 5)'
        WHEN p.SAPS3_RLS85 BETWEEN 7 AND 8 OR p.SAPS3_GCS BETWEEN 3 AND 4 THEN 'V (GCS ≤4)'
        ELSE '0' END"""


def _stay_select(first_hour: int = 10, null_reading: bool = False) -> str:
    return f"""SELECT s.VtfId_LopNr,
        s.AvdNamn AS sir_icu_name,
        CASE s.SjukhusTyp WHEN 'Länssjukhus' THEN 'Regional Hospital'
            WHEN 'Länsdelssjukhu' THEN 'Community Hospital'
            WHEN 'Regionsjukhus' THEN 'University Hospital' END AS sir_hospital_type,
        s.InskrTidPunkt AS sir_adm_time, s.UtskrTidPunkt AS sir_dsc_time, s.VardTidMinuter AS sir_total_time,
        s.Lengd AS admission_height, s.AnkIvaVikt AS admission_weight,
        s.AnkIvaVikt / NULLIF(s.Lengd * s.Lengd, 0) AS BMI,
        {_flag("s.VtfId_LopNr IN (SELECT VtfId_LopNr FROM sir_begransningar)")} AS DNR,
        {_discharge(first_hour)},
        p.SAPS3_GCS AS SAPS_GCS, p.SAPS3_GCS_Motorik AS SAPS_GCSm, p.SAPS3_RLS85 AS SAPS_RLS85,
        o.MAX_RLS85 AS SOFA_worst_RLS85, o.MIN_GCS AS SOFA_worst_GCS, o.MIN_GCS_Motorik AS SOFA_worst_GCSm,
        greatest(p.SAPS3_RLS85, o.MAX_RLS85) AS overall_worst_RLS85,
        least(p.SAPS3_GCS, o.MIN_GCS) AS overall_worst_GCS,
        least(p.SAPS3_GCS_Motorik, o.MIN_GCS_Motorik) AS overall_worst_GCSm,
        {_any_hit(("p.SAPS3_GCS", "!= 15"), ("p.SAPS3_RLS85", "!= 1"))} AS SAPS_obtunded,
        {_any_hit(("o.MIN_GCS", "!= 15"), ("o.MAX_RLS85", "!= 1"), ("p.SAPS3_GCS", "!= 15"), ("p.SAPS3_RLS85", "!= 1"))} AS overall_obtunded,
        {_any_hit(("p.SAPS3_GCS", "< 9"), ("p.SAPS3_RLS85", "> 3"))} AS SAPS_unconcious,
        {_any_hit(("o.MIN_GCS", "< 9"), ("o.MAX_RLS85", "> 3"), ("p.SAPS3_GCS", "< 9"), ("p.SAPS3_RLS85", "> 3"))} AS overall_unconcious,
        {_LEVEL} AS sir_consciousness_level,
        CAST(CASE WHEN p.SAPS3_Ventilator = 'Ja' THEN 1 WHEN p.SAPS3_Ventilator IS NULL THEN NULL ELSE 0 END AS INTEGER) AS SAPS_AMV,
        {_flag(_in_child('sir_atgarder', "KvaKod = 'DG021'"))} AS KVA_IMV,
        {_flag(_in_child('sir_atgarder', "KvaKod = 'DG023'"))} AS KVA_NIV,
        {_flag("p.SAPS3_Ventilator = 'Ja' OR " + _in_child('sir_atgarder', "KvaKod IN ('DG021', 'DG023')"))} AS any_AMV,
        {_PFI} AS SAPS_PFI,
        p.SAPS3_PaO2 AS SAPS_PAO2,
        {_threshold("p.SAPS3_PaO2", "p.SAPS3_PaO2 < 8")} AS SAPS_hypoxia,
        {_ards(null_reading)} AS ARDS,
        {_flag(_RESP)} AS respiratory_instability_markers,
        p.SAPS3_SystBTMin AS SAPS_min_SBP, p.SAPS3_HjartfrekvMax AS SAPS_max_HR,
        {_threshold("p.SAPS3_HjartfrekvMax", "p.SAPS3_HjartfrekvMax > 110")} AS SAPS_tachycardia,
        {_threshold("p.SAPS3_HjartfrekvMax", "p.SAPS3_HjartfrekvMax < 50")} AS SAPS_bradycardia,
        {_threshold("p.SAPS3_SystBTMin", "p.SAPS3_SystBTMin < 90")} AS SAPS_hypotension,
        {_threshold("p.SAPS3_SystBTMin", "p.SAPS3_SystBTMin > 180")} AS SAPS_hypertension,
        {_flag(_HEMO)} AS hemodynamic_instability_markers,
        {_flag(_in_child('sir_sofa', "Noradrenalin = '> 0,1'"))} AS SOFA_high_norepi_dose,
        p.SAPS3_Score AS SAPS_total_score, p.SAPS3_pHMin AS SAPS_min_pH, p.SAPS3_KroppstempMax AS SAPS_max_temp,
        {_threshold("p.SAPS3_pHMin", "p.SAPS3_pHMin < 7.25")} AS SAPS_acidosis,
        {_threshold("p.SAPS3_KroppstempMax", "p.SAPS3_KroppstempMax < 35")} AS SAPS_hypothermia
    FROM sir_basdata s
    LEFT JOIN sir_saps3 p ON s.VtfId_LopNr = p.VtfId_LopNr
    LEFT JOIN sofa o ON s.VtfId_LopNr = o.VtfId_LopNr"""


_SOFA = """sofa AS (
    SELECT VtfId_LopNr, MAX(RLS85) AS MAX_RLS85, MIN(GCS_Motorik + GCS_Ogon + GCS_Verbal) AS MIN_GCS,
           MIN(GCS_Motorik) AS MIN_GCS_Motorik
    FROM sir_sofa GROUP BY VtfId_LopNr
)"""

_STAY_COLUMNS = (
    "sir_icu_name, sir_hospital_type, sir_adm_time, sir_dsc_time, sir_total_time, admission_height, "
    "admission_weight, BMI, DNR, icu_discharge_daytime, icu_discharge_nighttime, icu_discharge_afterhours, "
    "SAPS_GCS, SAPS_GCSm, SAPS_RLS85, SOFA_worst_RLS85, SOFA_worst_GCS, SOFA_worst_GCSm, overall_worst_RLS85, "
    "overall_worst_GCS, overall_worst_GCSm, SAPS_obtunded, overall_obtunded, SAPS_unconcious, overall_unconcious, "
    "sir_consciousness_level, SAPS_AMV, KVA_IMV, KVA_NIV, any_AMV, SAPS_PFI, SAPS_PAO2, SAPS_hypoxia, ARDS, "
    "respiratory_instability_markers, SAPS_min_SBP, SAPS_max_HR, SAPS_tachycardia, SAPS_bradycardia, "
    "SAPS_hypotension, SAPS_hypertension, hemodynamic_instability_markers, SOFA_high_norepi_dose, "
    "SAPS_total_score, SAPS_min_pH, SAPS_max_temp, SAPS_acidosis, SAPS_hypothermia"
)


def _stay_query(columns: str, first_hour: int = 10, null_reading: bool = False) -> str:
    return f"WITH {_SOFA},\nfeatures AS ({_stay_select(first_hour, null_reading)})\nSELECT VtfId_LopNr, {columns} FROM features"


def _with(body: str, ranked: str = "ranked_time") -> str:
    ctes = _COHORT_CTES.replace("FROM ranked_time k", f"FROM {ranked} k")
    return f"WITH {_ADMISSIONS},\n{_SOFA},\nfeatures AS ({_stay_select()}),\n{ctes}\n{body}"


_COHORT_CTES = f"""stay_rows AS (
    SELECT k.LopNr, k.VtfId_LopNr, k.HADM_ID, o.par_tertiary_center, k.INDATUM AS par_adm_date,
           k.UTDATUM AS par_dsc_date, o.sex_female, o.age, k.DX_GROUP, k.DX_ORDER, {", ".join("f." + c for c in _STAY_COLUMNS.split(", "))},
           o.d7, o.d30, o.d90, o.d365, o.days_alive
    FROM ranked_time k
    LEFT JOIN outcomes o ON k.HADM_ID = o.HADM_ID
    LEFT JOIN features f ON k.VtfId_LopNr = f.VtfId_LopNr
    WHERE k.DX_ORDER = 1
),
cohort AS (
    SELECT * EXCLUDE (first_stay) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY LopNr ORDER BY sir_adm_time, VtfId_LopNr) AS first_stay
        FROM stay_rows) WHERE first_stay = 1
)"""


def _adm_query(body: str) -> str:
    return f"WITH {_ADMISSIONS}\n{body}"


ELIGIBLE_ADMISSIONS_SQL = "SELECT * FROM par WHERE ALDER >= 18 AND INDATUM >= 14610"
ADMISSION_IDS_SQL = _adm_query("SELECT * FROM adm")
SITE_ADMISSIONS_SQL = _adm_query("SELECT HADM_ID, LopNr, INDATUM, UTDATUM, SJUKHUS, ALDER, Kon, MVO, Diagnos, Op FROM site")
UNIT_STAYS_SQL = (
    "SELECT VtfId_LopNr, LopNr, InskrTidPunkt, UtskrTidPunkt, AvdNamn FROM sir_basdata "
    "WHERE AvdNamn IN ('S-CIVA', 'S-NIVA')"
)
CLASSIFY_ADMISSIONS_SQL = _adm_query("SELECT HADM_ID, LopNr, Diagnos, DX_GROUP FROM classified")
DX_RULE_SQL = {
    g: _adm_query(
        f"SELECT a.HADM_ID, a.LopNr{', a.ALDER AS Alder' if g == 'ASAH' else ''} "
        f"FROM site a LEFT JOIN deaths d ON a.LopNr = d.LopNr WHERE {RULE_SQL[g]}"
    )
    for g in _ORDER
}
_MATRIX_FLAGS = ", ".join(f"CAST(COALESCE({RULE_SQL[g]}, false) AS INTEGER) AS {g.lower()}" for g in RULE_SQL)
_MATRIX_SUM = " + ".join(g.lower() for g in RULE_SQL)
DX_RULE_MATRIX_SQL = _adm_query(f"""SELECT HADM_ID, {", ".join(g.lower() for g in RULE_SQL)}, CAST({_MATRIX_SUM} AS INTEGER) AS n_rules, DX_GROUP
FROM (SELECT a.HADM_ID, {_MATRIX_FLAGS}, {_CASE_GROUP} AS DX_GROUP FROM site a LEFT JOIN deaths d ON a.LopNr = d.LopNr)
WHERE {_MATRIX_SUM} >= 1""")
DX_GROUP_BY_YEAR_SQL = _adm_query(
    "SELECT CAST(year(DATE '1970-01-01' + INDATUM) AS INTEGER) AS year, DX_GROUP, COUNT(*) AS admissions, "
    "COUNT(DISTINCT LopNr) AS patients FROM classified GROUP BY 1, 2"
)
ATTACH_DEATHS_SQL = _adm_query(
    "SELECT a.HADM_ID, a.LopNr, a.INDATUM, d.Ulorsak, d.DODSDAT FROM adm a LEFT JOIN dors d ON a.LopNr = d.LopNr"
)
TERTIARY_CENTER_SQL = _adm_query("SELECT HADM_ID, par_tertiary_center FROM outcomes")
DEMOGRAPHICS_SQL = _adm_query("SELECT HADM_ID, age, sex_female FROM outcomes")
DEATH_DATES_SQL = f"SELECT LopNr, DODSDAT, {_DEATH_DATE} AS death_date FROM dors"
DAYS_ALIVE_SQL = _adm_query("SELECT HADM_ID, days_alive FROM outcomes")
MORTALITY_FLAGS_SQL = _adm_query("SELECT HADM_ID, d7, d30, d90, d365 FROM outcomes")
ADMISSION_OUTCOMES_SQL = _adm_query("SELECT * FROM outcomes")
LINK_STAYS_TO_ADMISSIONS_SQL = _adm_query(
    "SELECT VtfId_LopNr, HADM_ID, LopNr, InskrTidPunkt, UtskrTidPunkt, AvdNamn, INDATUM, UTDATUM, MVO, SJUKHUS FROM links"
)
LINKS_WITH_DIAGNOSIS_SQL = _adm_query("SELECT * FROM links")
RANK_LINKS_TIME_FIRST_SQL = _adm_query("SELECT * FROM ranked_time")
RANK_LINKS_PRIORITY_FIRST_SQL = _adm_query("SELECT * FROM ranked_priority")
RANKING_DISAGREEMENT_SQL = _adm_query("""SELECT t.VtfId_LopNr, t.HADM_ID AS time_hadm, t.DX_GROUP AS time_group,
       p.HADM_ID AS priority_hadm, p.DX_GROUP AS priority_group
FROM ranked_time t JOIN ranked_priority p ON t.VtfId_LopNr = p.VtfId_LopNr
WHERE t.DX_ORDER = 1 AND p.DX_ORDER = 1 AND t.HADM_ID != p.HADM_ID""")
LINK_CANDIDATE_PROFILE_SQL = _adm_query("""SELECT s.VtfId_LopNr,
    (SELECT COUNT(*) FROM links l WHERE l.VtfId_LopNr = s.VtfId_LopNr) AS candidates,
    (SELECT COUNT(*) FROM links l WHERE l.VtfId_LopNr = s.VtfId_LopNr AND l.DX_GROUP != 'OTHER') AS classified,
    (SELECT COUNT(*) FROM links l WHERE l.VtfId_LopNr = s.VtfId_LopNr AND l.DX_GROUP != 'OTHER'
        AND l.INDATUM = (SELECT MIN(INDATUM) FROM links m WHERE m.VtfId_LopNr = s.VtfId_LopNr AND m.DX_GROUP != 'OTHER')) AS earliest_day_ties
FROM sir_basdata s WHERE s.AvdNamn IN ('S-CIVA', 'S-NIVA')""")
UNLINKED_STUDY_STAYS_SQL = _adm_query("""SELECT s.VtfId_LopNr, s.LopNr, s.InskrTidPunkt, s.AvdNamn,
    CAST(CASE WHEN s.LopNr IN (SELECT LopNr FROM par) THEN 1 ELSE 0 END AS INTEGER) AS has_admission
FROM sir_basdata s WHERE s.AvdNamn IN ('S-CIVA', 'S-NIVA')
  AND s.VtfId_LopNr NOT IN (SELECT VtfId_LopNr FROM links)""")
SOFA_WORST_SQL = f"WITH {_SOFA} SELECT * FROM sofa"
ATTACH_SEVERITY_SQL = f"""WITH {_SOFA}
SELECT s.VtfId_LopNr, p.SAPS3_GCS, p.SAPS3_GCS_Motorik, p.SAPS3_RLS85, p.SAPS3_Ventilator, p.SAPS3_PaO2,
       p.SAPS3_FiO2, p.SAPS3_SystBTMin, p.SAPS3_HjartfrekvMax, p.SAPS3_Score, p.SAPS3_pHMin,
       p.SAPS3_KroppstempMax, o.MAX_RLS85, o.MIN_GCS, o.MIN_GCS_Motorik
FROM sir_basdata s LEFT JOIN sir_saps3 p ON s.VtfId_LopNr = p.VtfId_LopNr
LEFT JOIN sofa o ON s.VtfId_LopNr = o.VtfId_LopNr"""
STAY_FEATURES_SQL = _stay_query(_STAY_COLUMNS)
HOSPITAL_TYPE_SQL = _stay_query("sir_hospital_type")
BODY_MEASURES_SQL = _stay_query("admission_height, admission_weight, BMI")
DNR_FLAG_SQL = _stay_query("DNR")
DISCHARGE_TIMING_SQL = _stay_query("icu_discharge_daytime, icu_discharge_nighttime, icu_discharge_afterhours")
DISCHARGE_TIMING_8_16_SQL = _stay_query(
    "icu_discharge_daytime, icu_discharge_nighttime, icu_discharge_afterhours", first_hour=8
)
WORST_CONSCIOUSNESS_SQL = _stay_query(
    "SAPS_GCS, SAPS_GCSm, SAPS_RLS85, SOFA_worst_RLS85, SOFA_worst_GCS, SOFA_worst_GCSm, "
    "overall_worst_RLS85, overall_worst_GCS, overall_worst_GCSm"
)
OBTUNDED_FLAGS_SQL = _stay_query("SAPS_obtunded, overall_obtunded")
UNCONSCIOUS_FLAGS_SQL = _stay_query("SAPS_unconcious, overall_unconcious")
CONSCIOUSNESS_LEVEL_SQL = _stay_query("sir_consciousness_level")
VENTILATION_FLAGS_SQL = _stay_query("SAPS_AMV, KVA_IMV, KVA_NIV, any_AMV")
OXYGENATION_SQL = _stay_query("SAPS_PFI, SAPS_PAO2, SAPS_hypoxia")
ARDS_FLAG_SQL = _stay_query("ARDS")
ARDS_FLAG_NULL_READING_SQL = _stay_query("ARDS", null_reading=True)
RESPIRATORY_INSTABILITY_SQL = _stay_query("respiratory_instability_markers")
CARDIOVASCULAR_FLAGS_SQL = _stay_query(
    "SAPS_min_SBP, SAPS_max_HR, SAPS_tachycardia, SAPS_bradycardia, SAPS_hypotension, SAPS_hypertension"
)
HEMODYNAMIC_INSTABILITY_SQL = _stay_query("hemodynamic_instability_markers")
HIGH_NOREPINEPHRINE_SQL = _stay_query("SOFA_high_norepi_dose")
GENERAL_SEVERITY_SQL = _stay_query(
    "SAPS_total_score, SAPS_min_pH, SAPS_max_temp, SAPS_acidosis, SAPS_hypothermia"
)
LINKED_STAY_ROWS_SQL = _with("SELECT * FROM stay_rows")
COHORT_SUMMARY_SQL = _with("SELECT * FROM cohort")
COHORT_SUMMARY_PRIORITY_FIRST_SQL = _with("SELECT * FROM cohort", ranked="ranked_priority")
TBI_30DAY_MORTALITY_SQL = _with(
    "SELECT LopNr, VtfId_LopNr, HADM_ID, par_adm_date, sir_adm_time, age, sex_female, d30, days_alive "
    "FROM cohort WHERE DX_GROUP = 'TBI'"
)
COHORT_GROUP_MORTALITY_SQL = _with("""SELECT DX_GROUP, COUNT(*) AS patients,
    CAST(SUM(d7) AS BIGINT) AS deaths_d7, CAST(SUM(d30) AS BIGINT) AS deaths_d30,
    CAST(SUM(d90) AS BIGINT) AS deaths_d90, CAST(SUM(d365) AS BIGINT) AS deaths_d365,
    CAST(SUM(d30) AS DOUBLE) / COUNT(*) AS d30_rate
FROM cohort GROUP BY DX_GROUP""")
COHORT_TABLE_ONE_SQL = _with("""SELECT DX_GROUP, COUNT(*) AS patients, CAST(SUM(sex_female) AS BIGINT) AS female,
    AVG(age) AS mean_age, AVG(SAPS_total_score) AS mean_saps_score, CAST(SUM(any_AMV) AS BIGINT) AS ventilated,
    CAST(SUM(DNR) AS BIGINT) AS dnr, AVG(sir_total_time) AS mean_icu_minutes
FROM cohort GROUP BY DX_GROUP""")
GROUP_SEVERITY_PROFILE_SQL = _with("""SELECT DX_GROUP, COUNT(*) AS patients,
    COUNT(*) FILTER (WHERE ARDS = 1) AS ards, COUNT(ARDS) AS ards_known,
    COUNT(*) FILTER (WHERE overall_unconcious = 1) AS unconscious,
    CAST(SUM(any_AMV) AS BIGINT) AS ventilated, CAST(SUM(respiratory_instability_markers) AS BIGINT) AS respiratory,
    CAST(SUM(hemodynamic_instability_markers) AS BIGINT) AS hemodynamic,
    CAST(SUM(SOFA_high_norepi_dose) AS BIGINT) AS norepi
FROM cohort GROUP BY DX_GROUP""")
SAPS_SCORE_BAND_MORTALITY_SQL = _with("""SELECT CAST(floor(SAPS_total_score / 10) * 10 AS INTEGER) AS band,
    COUNT(*) AS patients, CAST(SUM(d30) AS BIGINT) AS deaths_d30, CAST(SUM(d30) AS DOUBLE) / COUNT(*) AS d30_rate
FROM cohort WHERE SAPS_total_score IS NOT NULL GROUP BY 1""")
AFTERHOURS_DISCHARGE_OUTCOMES_SQL = _with("""SELECT DX_GROUP, icu_discharge_afterhours, COUNT(*) AS patients,
    CAST(SUM(d30) AS BIGINT) AS deaths_d30, CAST(SUM(d90) AS BIGINT) AS deaths_d90
FROM cohort GROUP BY 1, 2""")
REPEAT_LINKED_STAYS_SQL = _adm_query("""SELECT LopNr, COUNT(*) AS linked_stays,
    arg_min(VtfId_LopNr, (InskrTidPunkt, VtfId_LopNr)) AS kept_stay, COUNT(DISTINCT DX_GROUP) AS groups
FROM ranked_time WHERE DX_ORDER = 1 GROUP BY LopNr HAVING COUNT(*) >= 2""")
DEATH_RECORD_ANOMALIES_SQL = f"""WITH d AS (SELECT LopNr, DODSDAT, {_DEATH_DATE} AS death_date FROM dors),
first_day AS (SELECT LopNr, MIN(INDATUM) AS first_day FROM par GROUP BY LopNr)
SELECT * FROM (
    SELECT d.LopNr, d.DODSDAT,
        CASE WHEN d.DODSDAT IS NULL THEN 'missing'
             WHEN d.death_date IS NULL THEN 'malformed'
             WHEN TRY_CAST(substr(d.DODSDAT, 7, 2) AS INTEGER) != day(d.death_date) THEN 'rolled_over'
             WHEN d.death_date < DATE '1970-01-01' + f.first_day THEN 'before_admission' END AS issue
    FROM d LEFT JOIN first_day f ON d.LopNr = f.LopNr
) WHERE issue IS NOT NULL"""
ORPHAN_CHILD_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE VtfId_LopNr NOT IN (SELECT VtfId_LopNr FROM sir_basdata)) AS orphan_rows,
    COUNT(DISTINCT VtfId_LopNr) FILTER (WHERE VtfId_LopNr NOT IN (SELECT VtfId_LopNr FROM sir_basdata)) AS orphan_stays
FROM {t}"""
    for t in ("sir_saps3", "sir_sofa", "sir_atgarder", "sir_diagnoser", "sir_begransningar")
)
COHORT_ATTRITION_SQL = _with("""SELECT * FROM (VALUES (1, 'admissions'), (2, 'eligible_admissions'),
        (3, 'study_site_admissions'), (4, 'classified_site_admissions'), (5, 'study_unit_stays'),
        (6, 'linked_stays'), (7, 'stays_with_classified_link'), (8, 'cohort_patients')) AS s(step, stage)
    JOIN (
        SELECT 'admissions' AS stage, COUNT(*) AS rows FROM par
        UNION ALL SELECT 'eligible_admissions', COUNT(*) FROM adm
        UNION ALL SELECT 'study_site_admissions', COUNT(*) FROM site
        UNION ALL SELECT 'classified_site_admissions', COUNT(*) FROM classified WHERE DX_GROUP != 'OTHER'
        UNION ALL SELECT 'study_unit_stays', COUNT(*) FROM sir_basdata WHERE AvdNamn IN ('S-CIVA', 'S-NIVA')
        UNION ALL SELECT 'linked_stays', COUNT(DISTINCT VtfId_LopNr) FROM links
        UNION ALL SELECT 'stays_with_classified_link', COUNT(*) FROM ranked_time WHERE DX_ORDER = 1
        UNION ALL SELECT 'cohort_patients', COUNT(*) FROM cohort
    ) c USING (stage)""").replace("SELECT * FROM (VALUES", "SELECT CAST(step AS INTEGER) AS step, stage, rows FROM (VALUES")
ICU_READMISSIONS_SQL = _with("""SELECT c.LopNr, c.VtfId_LopNr AS index_stay, s.VtfId_LopNr AS readmission_stay,
    (s.InskrTidPunkt - c.sir_dsc_time) / 3600.0 AS hours_after
FROM cohort c JOIN sir_basdata s ON s.LopNr = c.LopNr
WHERE s.AvdNamn IN ('S-CIVA', 'S-NIVA') AND c.sir_dsc_time IS NOT NULL
  AND s.InskrTidPunkt - c.sir_dsc_time BETWEEN 0 AND 48 * 3600 AND s.VtfId_LopNr != c.VtfId_LopNr""")
GROUP_OUTCOME_BY_HOSPITAL_TYPE_SQL = _with("""SELECT DX_GROUP, sir_hospital_type, COUNT(*) AS patients,
    CAST(SUM(d30) AS BIGINT) AS deaths_d30, CAST(SUM(d365) AS BIGINT) AS deaths_d365
FROM cohort GROUP BY 1, 2""")
DX_GROUP_MORTALITY_BY_YEAR_SQL = _with("""SELECT CAST(year(DATE '1970-01-01' + par_adm_date) AS INTEGER) AS year, DX_GROUP,
    COUNT(*) AS patients, CAST(SUM(d30) AS BIGINT) AS deaths_d30
FROM cohort GROUP BY 1, 2""")
REGISTRY_SCAN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows, {n} AS columns FROM {t}"
    for t, n in (("par", 9), ("dors", 3), ("sir_basdata", 9), ("sir_saps3", 12), ("sir_sofa", 6),
                 ("sir_atgarder", 2), ("sir_diagnoser", 2), ("sir_begransningar", 1))
)
CLASSIFIED_LINKS_SQL = _adm_query("SELECT * FROM links WHERE DX_GROUP != 'OTHER'")
STAY_DESCRIPTORS_SQL = _stay_query("sir_icu_name, sir_adm_time, sir_dsc_time, sir_total_time")
CONSCIOUSNESS_SCORES_SQL = _stay_query(
    "SAPS_GCS, SAPS_GCSm, SAPS_RLS85, SOFA_worst_RLS85, SOFA_worst_GCS, SOFA_worst_GCSm"
)
MEMBERSHIP_FLAGS_SQL = _stay_query(
    "DNR, KVA_IMV, KVA_NIV, respiratory_instability_markers, hemodynamic_instability_markers, SOFA_high_norepi_dose"
)
ASSEMBLE_STAY_ROWS_SQL = LINKED_STAY_ROWS_SQL
FIRST_STAY_PER_PATIENT_SQL = _adm_query("""SELECT LopNr, VtfId_LopNr, HADM_ID, InskrTidPunkt, INDATUM, DX_GROUP, DX_ORDER
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY LopNr ORDER BY InskrTidPunkt, VtfId_LopNr) AS first_stay
      FROM ranked_time WHERE DX_ORDER = 1) WHERE first_stay = 1""")
TREATMENT_LIMITATION_BY_SEVERITY_SQL = _with("""SELECT CAST(floor(SAPS_total_score / 10) * 10 AS INTEGER) AS band,
    COUNT(*) AS patients, CAST(SUM(DNR) AS BIGINT) AS dnr, CAST(SUM(DNR) AS DOUBLE) / COUNT(*) AS dnr_share
FROM cohort WHERE SAPS_total_score IS NOT NULL GROUP BY 1""")
