"""Keeping a stored cohort current as registry deliveries arrive.

A delivery holds new rows of any of the eight tables, possibly with old
dates. After each delivery the stored cohort equals a full rebuild over all
rows delivered so far, except for the admission id: a full rebuild numbers
admissions densely in one global order, which shifts as rows arrive, so the
stored cohort gives each study-site admission a stable id once, when it is delivered
(delivery number in the high bits, dense number within the delivery in the
low bits). Ties between candidate admissions are broken by the admission
order itself, never by the id, so the choice is the same as in a full build.

A cohort row depends only on one patient's study-site admissions, death
record, stays and the child rows of those stays, and only patients with a stay
at a study unit have one. Each delivery therefore recomputes only such patients
that it touches, and merges them into the stored table: their rows are replaced
and patients that no longer qualify disappear.

Delivered rows are stored in one folder per table, partitioned by the attempt
that brought them and by a hash bucket of their patient key (study-site
admissions, deaths, stays) or stay key (child tables). Rebuilding the touched
patients reads only the buckets that hold them or their stays. Their stays are
stored first, and all other tables meet them only where the cohort is built, so
that no table is moved just to pick out the touched patients. All eligible
admissions are kept as well, to tell later which rows of an extract are new.

Progress is a commit log. Every attempt at a delivery writes into its own
partitions; only after the new cohort snapshot is written does a commit record
name that attempt. A restart reads the commit log, ignores uncommitted
attempts and resumes with the next delivery, so no delivery is lost or
applied twice. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from neurocohort.operators import selection
from neurocohort.operators.numbering import number_rows
from neurocohort.plans.study import CohortBuild, StudyConfig
from neurocohort.sources.registry import SCHEMAS, TABLE_NAMES, Registry

ID_BITS_PER_DELIVERY = 40
DEFAULT_BUCKETS = 16  # raise for large registries, so that one bucket stays a small share of the rows
_BUCKET = "_nc_bucket"
_ATTEMPT = "nc_attempt"

_COMMIT = StructType([
    StructField("delivery", LongType(), False),
    StructField("attempt", StringType(), False),
    StructField("buckets", LongType(), True),
    StructField("study", StringType(), True),
    StructField("eligible", StringType(), True),  # the folder with all eligible admissions of the attempt
])

_CHILD_TABLES = ("sir_saps3", "sir_sofa", "sir_atgarder", "sir_diagnoser", "sir_begransningar")
_PATIENT_TABLES = ("dors", "sir_basdata")
_FEW_PATIENTS = 1_000_000  # so many patient keys can be copied to every task


class CohortStore:
    """A stored cohort under ``root`` that is refreshed one delivery at a time.

    The number of buckets and the study definition are stored with the first
    delivery. A store that exists keeps its number of buckets, whatever
    ``buckets`` says, and refuses another study definition.
    """

    def __init__(
        self, spark: SparkSession, root: str, config: StudyConfig | None = None, buckets: int = DEFAULT_BUCKETS
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.config = config or StudyConfig()
        self.study = repr(replace(self.config, num_partitions=None, heavy_rows=None))
        self.buckets = buckets
        for stored in self._log()[:1]:
            self.buckets = stored.buckets or buckets
            if stored.study not in (None, self.study):
                raise ValueError(f"the cohort stored in {self.root} has another study definition: {stored.study}")

    def _bucket(self, key: str) -> F.Column:
        return F.pmod(F.xxhash64(F.col(key)), F.lit(self.buckets)).cast("int")

    def _write_bucketed(self, df: DataFrame, key: str, name: str, attempt: str) -> None:
        path = f"{self.root}/delivered/{name}/{_ATTEMPT}={attempt}"
        df.withColumn(_BUCKET, self._bucket(key)).write.partitionBy(_BUCKET).parquet(path)

    # Commit log -----------------------------------------------------------
    def _log(self) -> list[Row]:
        try:
            log = self.spark.read.schema(_COMMIT).parquet(f"{self.root}/commits")
        except AnalysisException:
            return []
        # One small row per delivery: the log itself, not data.
        return sorted(log.collect(), key=lambda r: r.delivery)

    def commits(self) -> list[tuple[int, str]]:
        """(delivery, attempt) of every committed delivery, in delivery order."""
        return [(int(r.delivery), str(r.attempt)) for r in self._log()]

    def _attempt(self, attempt: str) -> str:
        return f"{self.root}/attempts/{attempt}"

    def _rows(self, name: str, attempts: Sequence[str]) -> DataFrame:
        """Delivered rows of ``attempts``: one scan of the table's folder, limited to their partitions."""
        extra = [StructField("HADM_ID", LongType())] if name == "admissions" else []
        columns = SCHEMAS["par" if name == "admissions" else name].fields
        bucket = [] if name == "par" else [StructField(_BUCKET, IntegerType())]
        schema = StructType([*columns, *extra, StructField(_ATTEMPT, StringType()), *bucket])
        stored = self.spark.read.schema(schema).parquet(f"{self.root}/delivered/{name}")
        return stored.where(F.col(_ATTEMPT).isin(list(attempts))).drop(_ATTEMPT)

    def _eligible_rows(self) -> DataFrame:
        """All eligible admissions of the committed deliveries; older stores keep them with the study-site admissions."""
        folders: dict[str, list[str]] = {}
        for commit in self._log():
            folders.setdefault(commit.eligible or "admissions", []).append(commit.attempt)
        columns = SCHEMAS["par"].fieldNames()
        rows = [self._rows(name, attempts).select(*columns) for name, attempts in folders.items()]
        return reduce(DataFrame.unionByName, rows).withColumn(_BUCKET, self._bucket("LopNr"))

    def current(self) -> DataFrame | None:
        """The stored cohort after the last committed delivery."""
        commits = self.commits()
        if not commits:
            return None
        return self.spark.read.parquet(f"{self._attempt(commits[-1][1])}/cohort")

    # One delivery ---------------------------------------------------------
    def _store_admissions(self, delivery_no: int, par: DataFrame, attempt: str) -> None:
        """Store the eligible admissions, and once more those at study sites, which can be chosen, with their ids."""
        c = self.config
        eligible = selection.eligible_admissions(par, c.min_age, c.first_day)
        eligible.write.parquet(f"{self.root}/delivered/par/{_ATTEMPT}={attempt}")
        at_sites = selection.site_admissions(self._rows("par", [attempt]), c.study_sites)
        numbered = number_rows(at_sites, selection.admission_order(list(c.tertiary_centres)), "_nc_local", c.num_partitions)
        base = (delivery_no + 1) << ID_BITS_PER_DELIVERY
        with_id = numbered.select(*par.columns, (F.lit(base) + F.col("_nc_local")).alias("HADM_ID"))
        self._write_bucketed(with_id, "LopNr", "admissions", attempt)

    def _touched_stays(self, attempt: str, stays: DataFrame) -> DataFrame:
        """All ``stays`` of the patients whose cohort row may change with the rows of ``attempt``, stored with the attempt."""
        def new(names: Sequence[str], key: str) -> DataFrame:
            return reduce(DataFrame.unionByName, [self._rows(name, [attempt]).select(key) for name in names]).distinct()

        at_units = selection.unit_stays(stays, self.config.study_units)
        patients = reduce(DataFrame.unionByName, [
            at_units.join(new(names, key), key, "left_semi").select("LopNr")
            for names, key in ((("admissions", *_PATIENT_TABLES), "LopNr"), (_CHILD_TABLES, "VtfId_LopNr"))
        ]).distinct()
        path = f"{self._attempt(attempt)}/stays"
        stays.join(patients, "LopNr", "left_semi").write.parquet(path)
        return self.spark.read.schema(SCHEMAS["sir_basdata"]).parquet(path)

    def apply(self, delivery_no: int, delivery: Registry) -> None:
        """Merge one delivery into the stored cohort and commit it."""
        commits = self.commits()
        if any(d == delivery_no for d, _ in commits):
            return
        attempt = uuid.uuid4().hex
        self._store_admissions(delivery_no, delivery.par, attempt)
        for name in TABLE_NAMES:
            if name != "par":
                key = "LopNr" if name in _PATIENT_TABLES else "VtfId_LopNr"
                self._write_bucketed(delivery.table(name), key, name, attempt)

        everything = [*(a for _, a in commits), attempt]
        stays = self._touched_stays(attempt, self._rows("sir_basdata", everything).drop(_BUCKET))
        patients = stays.select("LopNr").distinct()
        # At most one number per bucket for each key.
        of_patients, of_stays = stays.agg(*[F.collect_set(self._bucket(key)) for key in ("LopNr", "VtfId_LopNr")]).first()

        def stored(name: str, buckets: list[int]) -> DataFrame:
            return self._rows(name, everything).where(F.col(_BUCKET).isin(buckets)).drop(_BUCKET)

        admissions = stored("admissions", of_patients)
        if patients.count() <= _FEW_PATIENTS:
            admissions = admissions.join(F.broadcast(patients), "LopNr", "left_semi")
        touched = {name: stored(name, of_stays) for name in _CHILD_TABLES}
        touched |= {"par": admissions.drop("HADM_ID"), "dors": stored("dors", of_patients), "sir_basdata": stays}
        rebuilt = CohortBuild(Registry(**touched), self.config, admissions=admissions).cohort_summary()

        previous = self.current()
        if previous is not None:
            kept = previous.join(patients, "LopNr", "left_anti")
            snapshot = kept.unionByName(rebuilt)
        else:
            snapshot = rebuilt
        snapshot.write.parquet(f"{self._attempt(attempt)}/cohort")
        commit = self.spark.createDataFrame([(delivery_no, attempt, self.buckets, self.study, "par")], _COMMIT)
        commit.coalesce(1).write.parquet(f"{self.root}/commits/delivery={delivery_no:06d}")

    def refresh(self, deliveries: Sequence[Registry]) -> DataFrame:
        """Apply every delivery not yet committed, in order; return the stored cohort."""
        for number, delivery in enumerate(deliveries):
            self.apply(number, delivery)
        return self.current()

    def _changed_buckets(self, table: DataFrame, stored: DataFrame, key: str) -> list[int]:
        """The buckets in which ``table`` and ``stored`` differ, by the sums of their rows' hashes."""
        row = F.xxhash64(*[F.col(c).isNull() for c in table.columns], *table.columns)
        # The halves of the hashes are added up apart, so that no sum leaves 64 bits.
        sums = F.sum(F.shiftright(row, 32)), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF)))
        digests = [
            {tuple(r) for r in rows.groupBy(_BUCKET).agg(F.count("*"), *sums).collect()}  # one row per bucket
            for rows in (table.withColumn(_BUCKET, self._bucket(key)), stored)
        ]
        return sorted({bucket for bucket, *_ in digests[0] ^ digests[1]})

    def undelivered(self, extracts: Registry) -> Registry:
        """The rows of ``extracts`` that no committed delivery holds, repeated rows counted.

        Rows are compared one by one only in buckets that changed, so nothing is
        shuffled if there are none.
        """
        commits, c = self.commits(), self.config
        if not commits:
            return extracts
        given = {name: extracts.table(name) for name in TABLE_NAMES}
        given["par"] = selection.eligible_admissions(extracts.par, c.min_age, c.first_day)
        for name, table in given.items():
            stored = self._eligible_rows() if name == "par" else self._rows(name, [a for _, a in commits])
            key = "LopNr" if name == "par" or name in _PATIENT_TABLES else "VtfId_LopNr"
            changed = self._changed_buckets(table, stored, key)
            if changed:
                known = stored.where(F.col(_BUCKET).isin(changed)).select(*table.columns)
                given[name] = table.where(self._bucket(key).isin(changed)).exceptAll(known)
            else:
                given[name] = table.where(F.lit(False))
        return Registry(**given)

    def catch_up(self, extracts: Registry) -> DataFrame:
        """Apply whatever ``extracts`` holds beyond the deliveries so far; return the stored cohort."""
        rest = self.undelivered(extracts)
        if any(not rest.table(name).isEmpty() for name in TABLE_NAMES):
            self.apply(max([-1, *(d for d, _ in self.commits())]) + 1, rest)
        return self.current()
