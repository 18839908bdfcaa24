"""Building all lasting tables of the study from the raw extracts and publishing them together.

A publication holds the checked extracts and the four study tables computed
from them, all with the same admission ids. Its tables lie in a folder of its
own and are never changed or deleted. They are announced by one small file
that is written last, so a reader sees a publication whole or not at all,
and a run that was stopped can simply be repeated.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurocohort.plans.study import CohortBuild, StudyConfig
from neurocohort.sources.loader import load_registry, read_loaded
from neurocohort.sources.registry import TABLE_NAMES, Registry

_ANNOUNCED = "table_name string, row_count long, location string, finished double"


def publish_study(spark: SparkSession, location: str, output: str, config: StudyConfig | None = None) -> DataFrame:
    """Build the study from the extracts under ``location`` and publish it below ``output``.

    Returns (table_name, row_count, location), one row per published table.
    Rows with a missing or repeated key are set aside in the ``quarantine``
    table of the load, with the reason, and enter no study table.
    """
    output = output.rstrip("/")
    folder, _ = load_registry(spark, location, f"{output}/loads")
    build = CohortBuild(Registry(**{name: read_loaded(spark, folder, name) for name in TABLE_NAMES}), config)
    study = {
        "stay_features": build.stay_features(),
        "admission_outcomes": build.admission_outcomes(),
        "classify_admissions": build.classified.select("HADM_ID", "LopNr", "Diagnos", "DX_GROUP"),
        "cohort_summary": build.cohort_summary(),
    }
    for name, table in study.items():
        table.write.mode("errorifexists").parquet(f"{folder}/study/{name}")
    places = {**{name: f"{folder}/typed/{name}" for name in TABLE_NAMES}, **{name: f"{folder}/study/{name}" for name in study}}
    counts = {name: spark.read.parquet(place).count() for name, place in places.items()}
    finished = time.time()
    announced = spark.createDataFrame([(name, counts[name], place, finished) for name, place in places.items()], _ANNOUNCED)
    announced.coalesce(1).write.mode("append").parquet(f"{output}/published")
    return announced.drop("finished")


def latest_publication(spark: SparkSession, output: str) -> DataFrame:
    """(table_name, row_count, location) of the newest publication below ``output``; no rows if there is none."""
    try:
        announced = spark.read.schema(_ANNOUNCED).parquet(f"{output.rstrip('/')}/published")
    except AnalysisException:
        return spark.createDataFrame([], _ANNOUNCED).drop("finished")
    newest = announced.agg(F.max("finished")).scalar()
    return announced.where(F.col("finished") == newest).drop("finished")


def read_published(spark: SparkSession, output: str, name: str) -> DataFrame:
    """The table ``name`` of the newest publication below ``output``."""
    found = latest_publication(spark, output).where(F.col("table_name") == name).first()
    if found is None:
        raise LookupError(f"no published table {name!r} below {output}")
    return spark.read.parquet(found["location"])
