"""The skew-safe numbering operators agree with plain window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from neurocohort.operators.numbering import first_per_group, number_by_day, number_rows, number_within


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        hot = rnd.random() < 0.4  # one key holds a large share of the rows
        key = 1 if hot else rnd.randint(2, 300)
        a = None if rnd.random() < 0.05 else rnd.randint(0, 50)
        b = rnd.choice([None, "x", "y", "Ä", "z "])
        rows.append((key, a, b, i))
    return spark.createDataFrame(rows, "k long, a int, b string, id long")


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_number_rows_is_a_global_row_number(skewed, partitions):
    order = [F.col("k").asc_nulls_first(), F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("id")]
    got = number_rows(skewed, order, "n", num_partitions=partitions)
    want = skewed.withColumn("n", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert sorted(r.n for r in got.collect()) == list(range(1, skewed.count() + 1))


@pytest.mark.parametrize("partitions", [2, 8])
def test_number_within_is_a_row_number_per_group(skewed, partitions):
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("id")]
    got = number_within(skewed, ["k"], order, "n", num_partitions=partitions)
    want = skewed.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_first_per_group_is_the_window_top_row(skewed):
    got = first_per_group(skewed, ["k"], ["a", "b", "id"])
    ranked = skewed.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("a", "b", "id")))
    want = ranked.where("r = 1").drop("r").select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_left_join_lookup_equals_a_plain_left_join(spark, skewed):
    from neurocohort.operators.skew import left_join_lookup

    lookup = spark.createDataFrame([(1, "hot"), (2, "cold"), (999, "unused")], "k long, label string")
    want = skewed.join(lookup, "k", "left")
    for threshold in (1, 50, 10**9):  # every key heavy, only the hot key heavy, no key heavy
        got = left_join_lookup(skewed, lookup, "k", heavy_rows=threshold).select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_identical_copies_are_spread_over_partitions(spark):
    from neurocohort.operators.numbering import _positioned

    # Half of the rows are copies of one row; the rest are distinct.
    copies = [(1, "same")] * 2000 + [(i, f"r{i}") for i in range(2000)]
    df = spark.createDataFrame(copies, "k long, v string").repartition(4)
    order = [F.col("k"), F.col("v")]
    sizes = [r["count"] for r in _positioned(df, order, 8).groupBy("_nc_part").count().collect()]
    assert max(sizes) < 0.3 * len(copies)
    numbered = number_rows(df, order, "n", num_partitions=8)
    assert sorted(r.n for r in numbered.collect()) == list(range(1, len(copies) + 1))
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert numbered.exceptAll(want).count() == 0 and want.exceptAll(numbered).count() == 0


def test_rows_are_numbered_by_day_after_one_exchange_of_their_records(skewed):
    def doubled(records):
        return records.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))

    order = [F.col("b").asc_nulls_first(), F.col("id"), F.col("copy")]
    got = number_by_day(skewed, "k", "a", order, "n", doubled)
    want = doubled(skewed).withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("a", *order)).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    before_broadcast = got._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert before_broadcast.count("rangepartitioning") == 1 and "hashpartitioning" not in before_broadcast
