"""Diagnosis-group rules for hospital admissions, defined as data.

Each rule is a predicate over the admission's diagnosis text (``Diagnos``),
its procedure text (``Op``) and, for aneurysmal subarachnoid haemorrhage, the
patient's death record. Notation used below:

* ``starts(X)`` - the diagnosis text begins with X (ASCII case ignored).
* ``has(X)`` - the diagnosis text contains X anywhere.
* ``aneurysm_op`` - the procedure text contains an aneurysm-repair code.

Predicates keep SQL three-valued logic: a NULL diagnosis never matches and a
negated test on a NULL procedure text is unknown, so the rule fails.
Classification is first-match in :data:`CLASSIFICATION_ORDER` as one
``CASE`` expression, evaluated once per admission.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurocohort.functions.codes import contains_any, starts_with_any
from neurocohort.functions.dates import parse_yyyymmdd
from neurocohort.operators.skew import left_join_lookup

# Procedure codes of aneurysm repair (clipping and endovascular coiling).
ANEURYSM_PROCEDURES = ("AAC00", "AAL00")

# Underlying causes of death that count as aneurysmal subarachnoid haemorrhage.
ASAH_DEATH_CAUSES = ("I60",)

# A death from such a cause within this many days of admission counts.
ASAH_DEATH_WINDOW_DAYS = 30

# Columns that a rule may read, besides Diagnos and Op.
DEATH_CAUSE = "_dx_death_cause_hit"
DEATH_DATE = "_dx_death_date"


@dataclass(frozen=True)
class RuleInputs:
    """Columns a rule predicate is built from."""

    diagnosis: Column
    procedures: Column
    admission_day: Column
    death_date: Column | None = None

    def starts(self, *codes: str) -> Column:
        return starts_with_any(self.diagnosis, codes)

    def has(self, *codes: str) -> Column:
        return contains_any(self.diagnosis, codes)

    def aneurysm_op(self) -> Column:
        return contains_any(self.procedures, ANEURYSM_PROCEDURES)


@dataclass(frozen=True)
class DiagnosisRule:
    group: str
    description: str
    predicate: Callable[[RuleInputs], Column]
    needs_death: bool = False


def _asah(r: RuleInputs) -> Column:
    by_codes = (r.starts("I60", "I671") | r.aneurysm_op()) & ~r.has("S06")
    with_trauma_code = r.starts("I60") & r.has("S06") & r.aneurysm_op()
    days_to_death = F.unix_date(r.death_date) - r.admission_day
    by_death = (
        (days_to_death <= ASAH_DEATH_WINDOW_DAYS)
        & ~r.has("S06")
        & ~r.has("Q28")
        & ~r.starts("I671")
    )
    return by_codes | with_trauma_code | by_death


def _tbi(r: RuleInputs) -> Column:
    skull_or_neck = r.starts("S020", "S021", "S028", "S029", "S071", "S04", "S12")
    return r.starts("S06") | (skull_or_neck & r.has("S06"))


def _cvt(r: RuleInputs) -> Column:
    return r.starts("G08", "I676", "I636", "O225", "O873") & ~r.aneurysm_op() & ~r.has("I60")


def _ich(r: RuleInputs) -> Column:
    return r.starts("I61") & ~r.aneurysm_op()


def _avm(r: RuleInputs) -> Column:
    return r.starts("Q28") & ~r.aneurysm_op()


def _ais(r: RuleInputs) -> Column:
    return r.starts("I63") & ~r.starts("I636") & ~r.aneurysm_op()


def _abm(r: RuleInputs) -> Column:
    return r.starts("G00", "A390", "G06", "G039")


def _enc(r: RuleInputs) -> Column:
    return r.starts("G04", "G05", "B004", "B020", "A841")


def _sep(r: RuleInputs) -> Column:
    return r.starts("G41") | r.starts("G40")


def _cfx(r: RuleInputs) -> Column:
    return r.starts("S12", "S13", "S14") & ~r.has("S06")


def _sdh(r: RuleInputs) -> Column:
    return r.starts("I62") & ~r.has("S06") & ~r.aneurysm_op()


def _hc(r: RuleInputs) -> Column:
    return r.starts("G91") & ~r.aneurysm_op()


def _tum(r: RuleInputs) -> Column:
    return r.starts("D43", "C71", "C793", "D33") & ~r.aneurysm_op()


RULES: dict[str, DiagnosisRule] = {
    rule.group: rule
    for rule in (
        DiagnosisRule("ASAH", "aneurysmal subarachnoid haemorrhage", _asah, needs_death=True),
        DiagnosisRule("TBI", "traumatic brain injury", _tbi),
        DiagnosisRule("CVT", "cerebral venous thrombosis", _cvt),
        DiagnosisRule("ICH", "intracerebral haemorrhage", _ich),
        DiagnosisRule("AVM", "arteriovenous malformation", _avm),
        DiagnosisRule("AIS", "acute ischaemic stroke", _ais),
        DiagnosisRule("ABM", "bacterial meningitis or brain abscess", _abm),
        DiagnosisRule("ENC", "encephalitis", _enc),
        DiagnosisRule("SEP", "status epilepticus or epilepsy", _sep),
        DiagnosisRule("CFX", "isolated cervical spine injury", _cfx),
        DiagnosisRule("SDH", "non-traumatic subdural haemorrhage", _sdh),
        DiagnosisRule("HC", "hydrocephalus", _hc),
        DiagnosisRule("TUM", "brain tumour", _tum),
    )
}

# First matching group wins, tested in this order.
CLASSIFICATION_ORDER = (
    "ASAH", "ICH", "TBI", "AIS", "ABM", "CVT", "ENC", "SEP", "AVM", "CFX", "SDH", "HC", "TUM",
)

OTHER = "OTHER"

# Preference among candidate admissions of one stay; groups not listed rank last.
LINK_PRIORITY = {
    "TBI": 1, "ASAH": 2, "AIS": 3, "ICH": 4, "ABM": 5, "CFX": 6, "ENC": 7, "TUM": 8, "SEP": 9, "HC": 10,
}
LINK_PRIORITY_DEFAULT = 11


def link_priority(group: Column, priority: Mapping[str, int] = LINK_PRIORITY) -> Column:
    expr = None
    for name, rank in priority.items():
        cond = group == F.lit(name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(LINK_PRIORITY_DEFAULT))


def death_evidence(dors: DataFrame, causes: Sequence[str] = ASAH_DEATH_CAUSES) -> DataFrame:
    """Earliest valid death date per patient among deaths from one of ``causes``.

    Only such deaths can satisfy the death branch of a rule, so the table is
    filtered before any join, and aggregated to one row per patient so that a
    repeated death key can never multiply admissions.
    """
    hits = dors.where(starts_with_any(F.col("Ulorsak"), causes)).select(
        "LopNr", parse_yyyymmdd(F.col("DODSDAT")).alias("_death")
    )
    return hits.where(F.col("_death").isNotNull()).groupBy("LopNr").agg(
        F.min("_death").alias(DEATH_DATE)
    )


def with_death_evidence(admissions: DataFrame, dors: DataFrame, heavy_rows: int | None = None) -> DataFrame:
    """Admissions with the patient's qualifying death date (NULL when there is none).

    The evidence table is small (one row per patient who died of a listed
    cause), so adaptive execution normally broadcasts it; ``heavy_rows`` splits
    hot patient keys off explicitly.
    """
    evidence = death_evidence(dors)
    if heavy_rows is None:
        return admissions.join(evidence, "LopNr", "left")
    return left_join_lookup(admissions, evidence, "LopNr", heavy_rows)


def rule_inputs(df: DataFrame) -> RuleInputs:
    death = F.col(DEATH_DATE) if DEATH_DATE in df.columns else None
    return RuleInputs(F.col("Diagnos"), F.col("Op"), F.col("INDATUM"), death)


def rule_holds(df: DataFrame, group: str, rules: Mapping[str, DiagnosisRule] = RULES) -> Column:
    """The rule of ``group`` as a boolean column that is never NULL."""
    return F.coalesce(rules[group].predicate(rule_inputs(df)), F.lit(False))


def diagnosis_group(
    df: DataFrame,
    order: Sequence[str] = CLASSIFICATION_ORDER,
    rules: Mapping[str, DiagnosisRule] = RULES,
) -> Column:
    """First group in ``order`` whose rule is true, else ``'OTHER'``."""
    inputs = rule_inputs(df)
    expr = None
    for group in order:
        cond = rules[group].predicate(inputs)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(OTHER))


def needs_death(groups: Sequence[str], rules: Mapping[str, DiagnosisRule] = RULES) -> bool:
    return any(rules[g].needs_death for g in groups)


def prepare(
    admissions: DataFrame, dors: DataFrame, groups: Sequence[str], heavy_rows: int | None = None
) -> DataFrame:
    """Attach the death evidence when one of ``groups`` needs it."""
    return with_death_evidence(admissions, dors, heavy_rows) if needs_death(groups) else admissions


def classify(
    admissions: DataFrame,
    dors: DataFrame,
    order: Sequence[str] = CLASSIFICATION_ORDER,
    rules: Mapping[str, DiagnosisRule] = RULES,
    heavy_rows: int | None = None,
) -> DataFrame:
    """``admissions`` plus ``DX_GROUP`` (one row per admission)."""
    prepared = prepare(admissions, dors, order, heavy_rows)
    return prepared.select(
        *admissions.columns, diagnosis_group(prepared, order, rules).alias("DX_GROUP")
    )


def matching(
    admissions: DataFrame, dors: DataFrame, group: str, rules: Mapping[str, DiagnosisRule] = RULES
) -> DataFrame:
    """Admissions meeting the rule of one group, tested alone."""
    prepared = prepare(admissions, dors, [group])
    return prepared.where(rules[group].predicate(rule_inputs(prepared))).select(*admissions.columns)


def rule_matrix(
    admissions: DataFrame,
    dors: DataFrame,
    order: Sequence[str] = CLASSIFICATION_ORDER,
    rules: Mapping[str, DiagnosisRule] = RULES,
) -> DataFrame:
    """One 0/1 column per rule, ``n_rules`` and the first-match ``DX_GROUP``."""
    groups = list(rules)
    prepared = prepare(admissions, dors, groups)
    flags = [rule_holds(prepared, g, rules).cast("int").alias(g.lower()) for g in groups]
    wide = prepared.select(
        "HADM_ID", *flags, diagnosis_group(prepared, order, rules).alias("DX_GROUP")
    )
    n_rules = sum((F.col(g.lower()) for g in groups), F.lit(0))
    return wide.select("HADM_ID", *[g.lower() for g in groups], n_rules.cast("int").alias("n_rules"), "DX_GROUP").where(
        F.col("n_rules") >= 1
    )
