"""Durable intermediate tables go to new folders under the session's checkpoint folder."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

from neurocohort.session import checkpoint_root, materialize, new_run_folder, stable_folder, stored_once


def test_run_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_stable_folders_depend_only_on_identity(spark):
    assert stable_folder(spark, "s", "a") == stable_folder(spark, "s", "a")
    assert stable_folder(spark, "s", "a") != stable_folder(spark, "s", "b")


def test_materialize_round_trips_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    stored = materialize(df, "roundtrip")
    assert sorted(stored.collect()) == sorted(df.collect())
    assert stored.schema == df.schema


ONE_APPLICATION = """
import sys
from pyspark.sql import SparkSession
from neurocohort.session import stable_folder
from neurocohort.streaming.jobs import sofa_worst_stream
spark = SparkSession.builder.master("local[2]").config("spark.checkpoint.dir", sys.argv[1]).config("spark.ui.enabled", "false").getOrCreate()
result = sofa_worst_stream(spark, sys.argv[2])
print("FOUND", stable_folder(spark, "s", "a"), result.count(), result.select(result.VtfId_LopNr).distinct().count())
"""


def test_a_later_application_resumes_in_the_same_folder(small, scratch):
    def run() -> str:
        command = [sys.executable, "-c", ONE_APPLICATION, scratch, small]
        found = subprocess.run(command, capture_output=True, text=True, check=True, timeout=300, cwd=Path(__file__).parent.parent)
        return found.stdout.partition("FOUND")[2]

    first = run()
    states = set(Path(scratch).glob("streams/*/*"))
    assert first == run() and scratch in first
    assert set(Path(scratch).glob("streams/*/*")) == states and len(states) == 1


def test_a_table_stored_once_stays_as_it_was(spark, scratch):
    spark.range(9).write.parquet(f"{scratch}/kept/table-stopped")  # what a stopped run leaves
    assert stored_once(spark, f"{scratch}/kept", lambda: spark.range(3)).count() == 3
    assert stored_once(spark, f"{scratch}/kept", lambda: spark.range(5)).count() == 3
