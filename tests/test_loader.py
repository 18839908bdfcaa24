"""The loader quarantines rows with NULL or repeated keys and keeps everything else."""

from __future__ import annotations

from pyspark.sql import functions as F

from neurocohort.sources.loader import latest_load, load_registry, read_loaded
from tests.helpers import write_location


def test_bad_rows_are_set_aside(spark, scratch):
    # Made-up rows: repeated death keys, a NULL admission key, repeated stays.
    data = {
        "par": [(1, 14700, 14702, "11001", 50, "1", "M", "S065", ""), (None, 14700, None, None, 1, None, None, None, None),
                (1, 14700, 14702, "11001", 50, "1", "M", "S065", "")],
        "dors": [(1, "I609", "20100101"), (1, "I619", "20100102"), (2, None, None)],
        "sir_basdata": [(10, 1, 1, None, "S-CIVA", None, None, None, None), (10, 1, 2, None, "S-NIVA", None, None, None, None),
                        (11, 1, 3, None, "S-CIVA", None, None, None, None)],
        "sir_sofa": [(10, 1, 1, 1, 1, None), (10, 1, 1, 1, 1, None)],
    }
    location = write_location(spark, data, f"{scratch}/raw")
    out, counts = load_registry(spark, location, f"{scratch}/loaded")
    got = {r.table_name: (r.rows_in, r.rows_kept, r.rows_quarantined) for r in counts.collect()}
    assert got["par"] == (3, 2, 1)
    assert got["dors"] == (3, 1, 2)
    assert got["sir_basdata"] == (3, 1, 2)
    assert got["sir_sofa"] == (2, 2, 0)
    assert got["sir_saps3"] == (0, 0, 0)
    reasons = {(r.table_name, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons == {("par", "null_key"), ("dors", "repeated_key"), ("sir_basdata", "repeated_key")}
    kept = read_loaded(spark, out, "par")
    assert kept.where(F.col("Op") == "").count() == 2  # empty strings stay empty strings


def test_command_line_runs_a_job(spark, small, scratch):
    from neurocohort.__main__ import available, main

    assert {"cohort_summary", "registry_load", "sofa_worst_stream"} <= set(available())
    main(["stay_features", small, f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == spark.read.parquet(f"{small}/sir_basdata.parquet").count()


def test_rerun_writes_the_same_tables_without_repeats(spark, small, scratch):
    first_out, first = load_registry(spark, small, f"{scratch}/first")
    spark.range(1).write.parquet(f"{scratch}/first/load-stopped/typed/par")  # what a stopped load leaves
    second_out, second = load_registry(spark, small, f"{scratch}/first")
    assert first_out != second_out == latest_load(spark, f"{scratch}/first")
    assert sorted(first.collect()) == sorted(second.collect())
    for name in ("par", "dors", "sir_sofa"):
        a, b = read_loaded(spark, first_out, name), read_loaded(spark, second_out, name)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0
