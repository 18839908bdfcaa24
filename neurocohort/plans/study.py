"""The study cohort: parameters and the composed tables.

The cohort has one row per patient. It is built as follows:

1. Eligible admissions (adults, from 2010-01-01) get a dense id ``HADM_ID``
   in a global order; the sorted table is stored once for each state of the
   extract, so every later step and job reads the same ids.
2. Admissions at the two study hospitals are put in a diagnosis group.
3. Stays at the two study units are linked to study-site admissions of the
   same patient that start within 14 days of the ICU admission day.
4. Per stay, the classified candidate with the earliest admission day (then
   the highest diagnosis priority) is kept; per patient, the earliest
   surviving stay is kept.
5. Mortality outcomes of the chosen admission and the 48 variables of the
   chosen stay are attached.

Choosing the stay before attaching variables is valid because every join
after step 4 is on a unique key. The chosen rows are stored once, and the
stay table and its child tables are reduced to the chosen stays before any
per-stay aggregation, so the variables cost as much as the cohort, not as
much as the whole intensive-care registry.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurocohort.operators import features, linkage, outcomes, phenotypes, selection
from neurocohort.operators.numbering import first_per_group
from neurocohort.session import files_state, materialize, stable_folder, stored_once
from neurocohort.sources.registry import Registry

# Tertiary referral hospitals by hospital code, with the centre's name.
TERTIARY_CENTRES: Mapping[str, str] = {
    "11001": "Karolinska universitetssjukhuset, Solna",
    "11003": "Karolinska universitetssjukhuset, Solna",
    "51001": "Sahlgrenska universitetssjukhuset",
    "12001": "Akademiska sjukhuset",
    "21001": "Universitetssjukhuset i Linköping",
    "64001": "Norrlands universitetssjukhus",
    "41001": "Universitetssjukhuset i Lund",
    "41002": "Universitetssjukhuset i Lund",
}


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of the study; the defaults define the published cohort."""

    min_age: int = 18
    first_day: int = 14610  # 2010-01-01 in days since 1970-01-01
    study_sites: tuple[str, ...] = ("11001", "11003")
    study_units: tuple[str, ...] | None = ("S-CIVA", "S-NIVA")  # None: every unit
    tertiary_centres: Mapping[str, str] = field(default_factory=lambda: dict(TERTIARY_CENTRES))
    days_before: int = 14
    days_after: int = 14
    horizons: tuple[int, ...] = (7, 30, 90, 365)
    ranking: str = linkage.TIME_FIRST
    daytime: tuple[int, int] = (10, 16)
    ards_reading: str = features.RATIO_AS_TRUTH
    num_partitions: int | None = None
    # Patients with at least this many admissions are joined to deaths by
    # broadcast instead of relying on adaptive skew-join splitting.
    heavy_rows: int | None = None

    def __post_init__(self) -> None:
        if self.ranking not in (linkage.TIME_FIRST, linkage.PRIORITY_FIRST):
            raise ValueError(f"ranking must be {linkage.TIME_FIRST!r} or {linkage.PRIORITY_FIRST!r}")
        if self.ards_reading not in (features.RATIO_AS_TRUTH, features.NULL_WHEN_UNKNOWN):
            raise ValueError(
                f"ards_reading must be {features.RATIO_AS_TRUTH!r} or {features.NULL_WHEN_UNKNOWN!r}"
            )
        if self.days_before < 0 or self.days_after < 0:
            raise ValueError("the link window cannot be negative")
        if not 0 <= self.daytime[0] <= self.daytime[1] <= 23:
            raise ValueError("daytime must be (first_hour, last_hour) within 0-23")
        if self.heavy_rows is not None and self.heavy_rows < 1:
            raise ValueError("heavy_rows must be at least 1")

    @property
    def feature_options(self) -> dict:
        return {"daytime": self.daytime, "ards_reading": self.ards_reading}


# Column order of the cohort table (63 columns).
COHORT_HEAD = (
    "LopNr", "VtfId_LopNr", "HADM_ID", "par_tertiary_center", "par_adm_date", "par_dsc_date",
    "sex_female", "age", "DX_GROUP", "DX_ORDER",
)
LINK_WITH_DIAGNOSIS = (*linkage.LINK_COLUMNS, "DIAGNOS", "OP", "DX_GROUP")

# Admission columns carried along each link so that outcomes need no join back.
_CHOSEN = ("DX_GROUP", "ALDER", "Kon")
_CARRY = ("Diagnos", "Op", *_CHOSEN)


class CohortBuild:
    """Lazy tables of one cohort build over one registry snapshot.

    Properties are computed on first use and shared, so a report that needs
    several tables reads the numbered admissions only once.
    """

    def __init__(
        self,
        reg: Registry,
        config: StudyConfig | None = None,
        pin_ids: bool = True,
        admissions: DataFrame | None = None,
        source: str | None = None,
    ):
        """``source``: where ``reg.par`` was read from, unchanged. Builds with the same source sort its admissions once.

        ``admissions``: eligible admissions that already carry a ``HADM_ID``.

        When given, ids are not recomputed and ties between candidate
        admissions are broken by the admission order itself, so the choice
        does not depend on how the ids were assigned.
        """
        self.reg = reg
        self.config = config or StudyConfig()
        self.pin_ids = pin_ids
        self._given_admissions = admissions
        self._source = source

    @classmethod
    def without_ids(cls, reg: Registry, config: StudyConfig | None = None) -> CohortBuild:
        """A build whose ``HADM_ID`` is NULL, for reports that do not return it: nothing is sorted or stored to number admissions."""
        c = config or StudyConfig()
        eligible = selection.eligible_admissions(reg.par, c.min_age, c.first_day)
        return cls(reg, c, admissions=eligible.withColumn("HADM_ID", F.lit(None).cast("long")))

    # Admissions -----------------------------------------------------------
    @cached_property
    def eligible(self) -> DataFrame:
        c = self.config
        return selection.eligible_admissions(self.reg.par, c.min_age, c.first_day)

    @cached_property
    def admissions(self) -> DataFrame:
        c = self.config
        if self._given_admissions is not None:
            return self._given_admissions
        return selection.admission_ids(
            self.eligible, list(c.tertiary_centres), c.num_partitions, self.pin_ids, self._stored_for_all if self._source else None
        )

    def _stored_for_all(self, numbered: DataFrame) -> DataFrame:
        """The sorted admissions that the first build over this state of the source stored."""
        spark, c = numbered.sparkSession, self.config
        chosen = (c.min_age, c.first_day, sorted(c.tertiary_centres), c.num_partitions)
        state = f"{self._source} {files_state(spark, self._source)} {chosen} {numbered.columns}"
        return stored_once(spark, stable_folder(spark, "sorted-admissions", state), lambda: numbered)

    @cached_property
    def site_admissions(self) -> DataFrame:
        return selection.site_admissions(self.admissions, self.config.study_sites)

    @cached_property
    def classified(self) -> DataFrame:
        """Study-site admissions with ``DX_GROUP``."""
        return phenotypes.classify(self.site_admissions, self.reg.dors, heavy_rows=self.config.heavy_rows)

    def admission_outcomes(self) -> DataFrame:
        c = self.config
        return outcomes.admission_outcomes(
            self.admissions, self.reg.dors, c.tertiary_centres, c.horizons, c.heavy_rows
        )

    # Stays and links ------------------------------------------------------
    @cached_property
    def unit_stays(self) -> DataFrame:
        return selection.unit_stays(self.reg.sir_basdata, self.config.study_units)

    @cached_property
    def candidate_links(self) -> DataFrame:
        """All link columns plus the carried admission columns."""
        c = self.config
        return linkage.link_stays_to_admissions(
            self.unit_stays, self.classified, c.days_before, c.days_after, carry=_CARRY
        )

    def links(self) -> DataFrame:
        return self.candidate_links.select(*linkage.LINK_COLUMNS)

    def links_with_diagnosis(self) -> DataFrame:
        return self.candidate_links.select(
            *linkage.LINK_COLUMNS,
            F.col("Diagnos").alias("DIAGNOS"),
            F.col("Op").alias("OP"),
            "DX_GROUP",
        )

    def ranked_links(self, ranking: str | None = None) -> DataFrame:
        c = self.config
        return linkage.rank_links(self.unit_stays, self.classified, ranking or c.ranking, c.days_before, c.days_after)

    def _classified_in_order(self) -> tuple[DataFrame, tuple[str, ...]]:
        """Classified admissions, and the columns that put those of one patient and day in the order of their ids."""
        if self._given_admissions is None:
            return self.classified, ("HADM_ID",)
        tertiary = selection.tertiary_flag(F.col("SJUKHUS"), list(self.config.tertiary_centres))
        tie = ("UTDATUM", "_nc_tertiary", "SJUKHUS", "MVO", "Diagnos", "Op", "ALDER", "Kon", "HADM_ID")
        return self.classified.withColumn("_nc_tertiary", tertiary), tie

    def first_admissions(self) -> DataFrame:
        """Each patient's earliest study-site admission that belongs to a diagnosis group."""
        admissions, tie = self._classified_in_order()
        first = first_per_group(linkage.classified_links(admissions), ["LopNr"], ["INDATUM", *tie])
        return first.select(*self.classified.columns)

    def daily_links(self) -> DataFrame:
        """Each stay with the best classified admission of each day in its window.

        A stay that keeps one admission needs no other, and no order among
        admissions of one day is left to settle. Diagnosis and procedure texts
        are carried only as far as they order admissions.
        """
        c = self.config
        admissions, tie = self._classified_in_order()
        needed = ["HADM_ID", "LopNr", "INDATUM", "UTDATUM", "MVO", "SJUKHUS", *_CHOSEN, *tie]
        daily = linkage.best_admission_per_day(admissions.select(*dict.fromkeys(needed)), tie)
        return linkage.link_stays_to_admissions(self.unit_stays, daily, c.days_before, c.days_after, carry=_CHOSEN)

    def linked_days(self, days: DataFrame) -> DataFrame:
        """Study-unit stays with the rows of ``days``, one per patient and day, in their link window."""
        return linkage.link_stays_to_days(self.unit_stays, days, self.config.days_before, self.config.days_after)

    def _best_links(self, ranking: str | None, keys: Sequence[str], lead: Sequence[str]) -> DataFrame:
        return linkage.top_link(self.daily_links(), ranking or self.config.ranking, (), keys=keys, lead=lead)

    def top_links(self, ranking: str | None = None) -> DataFrame:
        """The chosen admission of each linked stay, with its group, age and sex."""
        return self._best_links(ranking, ["VtfId_LopNr"], [])

    def first_stays(self, ranking: str | None = None) -> DataFrame:
        """Each patient's earliest linked stay (ties to the smaller stay id) with its chosen admission.

        One aggregation per patient over all classified candidates, ordered by
        stay admission time and stay id first and by the candidate order after.
        """
        return self._best_links(ranking, ["LopNr"], ["InskrTidPunkt", "VtfId_LopNr"])

    # Cohort rows ----------------------------------------------------------
    def _assemble(self, chosen: DataFrame, groups: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
        """Outcome columns and the stay variables of ``groups`` (default all) for chosen links.

        The rows never depend on ``groups``: every variable is joined on the
        unique stay id, so a report can ask only for the variables it reads.
        ``keep`` names columns of the link to return as well.
        """
        c = self.config
        groups = list(features.FEATURE_GROUPS) if groups is None else list(groups)
        # The chosen rows (one per stay or per patient) are stored once: they feed
        # both the outcome columns and the stay filter below.
        chosen = materialize(chosen, "chosen_links")
        deaths = outcomes.death_dates(self.reg.dors).select("LopNr", "death_date")
        # One chosen row per stay or per patient: no patient key is heavy here.
        with_death = outcomes.attach_deaths(chosen, deaths, ["death_date"], heavy_rows=None)
        alive = outcomes.days_alive(F.col("death_date"), F.col("INDATUM"))
        head = with_death.select(
            "LopNr", "VtfId_LopNr", "HADM_ID",
            outcomes.tertiary_center(F.col("SJUKHUS"), c.tertiary_centres).alias("par_tertiary_center"),
            F.col("INDATUM").alias("par_adm_date"),
            F.col("UTDATUM").alias("par_dsc_date"),
            outcomes.sex_female(F.col("Kon")).alias("sex_female"),
            F.col("ALDER").alias("age"),
            "DX_GROUP", "DX_ORDER",
            *outcomes.mortality_columns(alive, c.horizons),
            alive.alias("days_alive"), *keep,
        )
        tail = [f"d{h}" for h in c.horizons] + ["days_alive", *keep]
        if not groups:
            return head.select(*COHORT_HEAD, *tail)
        chosen_stays = features.restrict_to_stays(self.reg, chosen)
        stay_vars = features.stay_variables(chosen_stays, groups, **c.feature_options)
        joined = head.join(stay_vars, "VtfId_LopNr", "left")
        stay_cols = [col for col in stay_vars.columns if col != "VtfId_LopNr"]
        return joined.select(*COHORT_HEAD, *stay_cols, *tail)

    def linked_stay_rows(self) -> DataFrame:
        """One row per linked stay: its chosen admission, outcomes and stay variables."""
        return self._assemble(self.top_links())

    def cohort(self, groups: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
        """The cohort rows with the stay variables of ``groups`` only (default all 48), and the link columns ``keep``."""
        return self._assemble(self.first_stays(), groups, keep)

    def cohort_summary(self) -> DataFrame:
        """The study cohort: one row of 63 columns per patient."""
        return self.cohort()

    # Stay tables ----------------------------------------------------------
    def stay_features(self) -> DataFrame:
        return features.stay_features(self.reg, **self.config.feature_options)

    def stay_variables(self, groups: Sequence[str]) -> DataFrame:
        return features.stay_variables(self.reg, groups, **self.config.feature_options)
