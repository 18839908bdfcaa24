"""Loading raw extracts into typed tables, with bad rows set aside.

A row is bad when its key is NULL, or, in the tables whose key identifies one
row (deaths, stays, admission scores), when its key occurs more than once; all
rows of a repeated key are bad, since there is no rule for choosing one.
Repeated rows in the other tables are kept as they are.

Each table's kept rows are written as a typed Parquet table and its bad rows
to a quarantine table with the table name and the reason. Every run writes
into its own new folder and never deletes anything, so a rerun after a stop
produces the same tables without repeats, and the folder of a finished run is
complete and self-contained.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurocohort.session import new_run_folder
from neurocohort.sources.registry import KEYS, TABLE_NAMES, UNIQUE_KEY_TABLES, read_table

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"


def split_bad_rows(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(kept rows, bad rows with ``reason``) of one typed table."""
    key = KEYS[name]
    reason = F.when(F.col(key).isNull(), F.lit(NULL_KEY))
    if name in UNIQUE_KEY_TABLES:
        # Key multiplicity as a grouped count joined back: a partial aggregate,
        # so a repeated hot key never has to be gathered into one window task.
        counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_nc_n"))
        repeated = counts.where(F.col("_nc_n") > 1).select(key, F.lit(True).alias("_nc_repeated"))
        df = df.join(repeated, key, "left")
        reason = reason.when(F.col("_nc_repeated"), F.lit(REPEATED_KEY))
        columns = [c for c in df.columns if c != "_nc_repeated"]
    else:
        columns = df.columns
    labelled = df.select(*columns, reason.alias("_nc_reason"))
    kept = labelled.where(F.col("_nc_reason").isNull()).select(*columns)
    bad = labelled.where(F.col("_nc_reason").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_nc_reason").alias("reason"),
        F.to_json(F.struct(*columns)).alias("row"),
    )
    return kept, bad


def load_registry(spark: SparkSession, location: str, output: str | None = None) -> tuple[str, DataFrame]:
    """Type, check and write all eight extracts; return (folder of this load, per-table counts).

    Each load writes to a new folder below ``output`` and is recorded there
    only when it is complete, so a load that was stopped can simply be run
    again; :func:`latest_load` finds the last complete one.

    The counts table has ``table_name``, ``rows_in``, ``rows_kept`` and
    ``rows_quarantined`` and is computed from the written tables.
    """
    output = output or new_run_folder(spark, "registry")
    out = f"{output.rstrip('/')}/load-{uuid.uuid4().hex}"
    quarantine_parts = []
    for name in TABLE_NAMES:
        kept, bad = split_bad_rows(read_table(spark, location, name), name)
        kept.write.mode("errorifexists").parquet(f"{out}/typed/{name}")
        quarantine_parts.append(bad)
    reduce(DataFrame.unionByName, quarantine_parts).write.mode("errorifexists").parquet(
        f"{out}/quarantine"
    )
    record = spark.createDataFrame([(out, time.time())], "folder string, finished double")
    record.coalesce(1).write.mode("append").parquet(f"{output.rstrip('/')}/finished")
    return out, load_counts(spark, location, out)


def latest_load(spark: SparkSession, output: str) -> str:
    """The folder of the last complete load that :func:`load_registry` wrote below ``output``."""
    return spark.read.parquet(f"{output.rstrip('/')}/finished").orderBy(F.desc("finished")).first()["folder"]


def load_counts(spark: SparkSession, location: str, out: str) -> DataFrame:
    """Rows read, kept and quarantined per table, counted from the source and the written tables."""
    zero = F.lit(0).cast("long")
    parts = [
        spark.read.parquet(f"{out}/quarantine").select(
            "table_name", zero.alias("rows_in"), zero.alias("rows_kept"), F.lit(1).cast("long").alias("rows_quarantined")
        )
    ]
    for name in TABLE_NAMES:
        table = F.lit(name).alias("table_name")
        # A zero row per table, so an empty table still gets its line.
        parts.append(spark.range(1).select(table, zero.alias("rows_in"), zero.alias("rows_kept"), zero.alias("rows_quarantined")))
        parts.append(read_table(spark, location, name).select(
            table, F.lit(1).cast("long").alias("rows_in"), zero.alias("rows_kept"), zero.alias("rows_quarantined")
        ))
        parts.append(spark.read.parquet(f"{out}/typed/{name}").select(
            table, zero.alias("rows_in"), F.lit(1).cast("long").alias("rows_kept"), zero.alias("rows_quarantined")
        ))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows_in", "rows_kept", "rows_quarantined")]
    )


def read_loaded(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read a typed table written by :func:`load_registry`."""
    return spark.read.parquet(f"{out}/typed/{name}")


