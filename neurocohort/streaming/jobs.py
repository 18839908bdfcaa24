"""Structured Streaming versions of the incremental steps.

Each job reads one registry table as a file stream (one file, or a folder
that new files arrive in), runs the same operators as the batch jobs, and
keeps its progress in a checkpoint folder that is the same for every run over
the same source. A rerun after a stop therefore resumes from the last
committed micro-batch instead of starting over.

* ``sofa_worst_stream`` keeps per-stay worst consciousness values in the
  streaming state store (update mode) and appends each micro-batch's changed
  stays to an update log. The values only ever get worse (max / min), so the
  current table is the per-stay max / min over the log, and a micro-batch
  replayed after a failure cannot change it.
* ``stay_link_stream`` and ``classify_admissions_stream`` are stream-static
  joins written with the Parquet file sink, whose metadata log makes the
  appended output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurocohort.operators import linkage, phenotypes, selection
from neurocohort.operators.features import sofa_worst
from neurocohort.plans.study import CohortBuild, StudyConfig
from neurocohort.session import stable_folder, stored_once
from neurocohort.sources.registry import SCHEMAS, read_registry, table_path, typed

_LAYOUT_VERSION = "v1"


def stream_source(path: str) -> str:
    """A glob that matches exactly ``path``, so one file or a folder of files can be streamed."""
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, location: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table ``name`` under ``location`` as a typed file stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return typed(reader.parquet(stream_source(table_path(location, name))), name)


def _folder(spark: SparkSession, job: str, location: str) -> str:
    return stable_folder(spark, f"streams/{job}", f"{_LAYOUT_VERSION}:{location}")


def _start(writer, trigger: dict | None):
    """Start a stream; by default process everything available now, then stop."""
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_sofa_worst(stream: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Maintain worst daily values per stay from a stream of organ-failure rows.

    ``trigger`` takes ``DataStreamWriter.trigger`` arguments, for example
    ``{"processingTime": "1 minute"}`` for a job that keeps running (stop it
    through ``spark.streams``; the returned table reads the update log as it
    stands once a first micro-batch is committed). By default all available
    rows are processed and the current per-stay table is returned.
    """
    spark = stream.sparkSession
    updates = f"{folder}/updates"

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(updates)

    writer = (
        sofa_worst(stream)
        .writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    query = _start(writer, trigger)
    if trigger is None:
        query.awaitTermination()
    return current_sofa_worst(spark, updates)


def current_sofa_worst(spark: SparkSession, updates: str) -> DataFrame:
    """The current per-stay table from the update log (max / min are idempotent under replay)."""
    log = spark.read.parquet(updates)
    return log.groupBy("VtfId_LopNr").agg(
        F.max("MAX_RLS85").alias("MAX_RLS85"),
        F.min("MIN_GCS").alias("MIN_GCS"),
        F.min("MIN_GCS_Motorik").alias("MIN_GCS_Motorik"),
    )


def sofa_worst_stream(spark: SparkSession, location: str) -> DataFrame:
    """Worst daily consciousness values per stay, kept current from a stream of organ-failure rows."""
    stream = read_stream(spark, location, "sir_sofa")
    return run_sofa_worst(stream, _folder(spark, "sofa_worst", location))


def _append_to_table(df: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{folder}/table")
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    query = _start(writer, trigger)
    if trigger is None:
        query.awaitTermination()
    # Reading the sink folder goes through its metadata log: only committed files are seen.
    return df.sparkSession.read.parquet(f"{folder}/table")


def run_stay_links(
    stays: DataFrame, site_admissions: DataFrame, folder: str, config: StudyConfig, trigger: dict | None = None
) -> DataFrame:
    """Link each arriving stay to the fixed numbered study-site admissions; append the links."""
    units = selection.unit_stays(stays, config.study_units)
    links = linkage.link_stays_to_admissions(units, site_admissions, config.days_before, config.days_after)
    return _append_to_table(links, folder, trigger)


def stay_link_stream(spark: SparkSession, location: str) -> DataFrame:
    """Links of arriving ICU stays to the numbered study-site admissions, appended exactly once.

    The numbered admissions are stored beside the progress of the stream, so
    that an id means the same admission in all links, also after a restart.
    """
    build = CohortBuild(read_registry(spark, location))
    folder = _folder(spark, "stay_links", location)
    admissions = stored_once(spark, f"{folder}/admissions", lambda: build.site_admissions)
    return run_stay_links(read_stream(spark, location, "sir_basdata"), admissions, folder, build.config)


def run_classification(
    admissions: DataFrame, dors: DataFrame, folder: str, config: StudyConfig, trigger: dict | None = None
) -> DataFrame:
    """Classify each arriving eligible study-site admission; append the classified rows.

    No admission id is assigned: a dense id needs the whole table, which a
    stream never has.
    """
    eligible = selection.eligible_admissions(admissions, config.min_age, config.first_day)
    site = selection.site_admissions(eligible, config.study_sites)
    classified = phenotypes.classify(site, dors)
    return _append_to_table(classified.select("LopNr", "INDATUM", "Diagnos", "Op", "DX_GROUP"), folder, trigger)


def classify_admissions_stream(spark: SparkSession, location: str) -> DataFrame:
    """Diagnosis groups of arriving eligible study-site admissions, appended exactly once."""
    reg = read_registry(spark, location)
    admissions = read_stream(spark, location, "par")
    return run_classification(admissions, reg.dors, _folder(spark, "classify", location), StudyConfig())
