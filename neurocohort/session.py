"""Session-level helpers: where durable intermediate tables live."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and durable tables.

    Read from ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting. The library never invents a machine-local folder: on a cluster
    the folder must be shared storage that survives executor loss.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    setting = spark.conf.get("spark.checkpoint.dir", None)
    if setting:
        spark.sparkContext.setCheckpointDir(setting)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to shared storage "
        "before building tables that must survive executor loss."
    )


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and return a DataFrame reading it.

    Used where every consumer must see exactly the same rows (for example the
    dense admission ids), and to cut lineage so that a lost executor re-reads
    the stored table rather than recomputing from the raw extracts. A Parquet
    table (unlike an RDD checkpoint) keeps column pruning and filter pushdown
    for every reader. Each call writes a new folder; nothing is overwritten.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for the tables of one run."""
    return f"{checkpoint_root(spark)}/{purpose}/run-{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, purpose: str, identity: str) -> str:
    """A folder that is the same for every run of one job, also in later applications.

    Restartable jobs (streams, incremental refreshes) keep their progress here
    so that a rerun resumes instead of starting over. It lies directly in the
    folder that ``spark.checkpoint.dir`` names, because Spark gives each
    application a new folder of its own below that. Where only
    ``setCheckpointDir`` was called, progress lasts as long as the application.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")
    return f"{root}/{purpose}/{uuid.uuid5(uuid.NAMESPACE_URL, identity).hex}"


def files_state(spark: SparkSession, path: str) -> str:
    """A text that stays the same as long as the files under ``path`` do: their names, sizes and times. Their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count("*"), F.sum("length"), F.sum(file)).first()
    return " ".join(map(str, found))


def stored_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table kept in ``folder``: the first run makes and writes it, later ones read it as it was.

    The table is named in a small record only when it is complete, so what a
    stopped run left behind is passed over.
    """
    try:
        finished = spark.read.schema("table string").parquet(f"{folder}/finished").first()
    except AnalysisException:
        finished = None
    if finished:
        return spark.read.parquet(f"{folder}/{finished['table']}")
    name = f"table-{uuid.uuid4().hex}"
    make().write.mode("errorifexists").parquet(f"{folder}/{name}")
    spark.createDataFrame([(name,)], "table string").coalesce(1).write.mode("append").parquet(f"{folder}/finished")
    return spark.read.parquet(f"{folder}/{name}")
