"""Code lists match like SQL LIKE with ASCII letters folded, and read the text once."""

from __future__ import annotations

from pyspark.sql import functions as F

from neurocohort.functions.codes import contains_any, starts_with_any


def test_code_lists_match_odd_text(spark):
    # Made-up code texts: (text, begins with I60 or S06, contains one of them).
    cases = [
        (None, None, None), ("", False, False), ("i60", True, True), (" I60", False, True), ("G04\ns06", False, True),
        ("\nI60", False, True), ("ſ06", False, False), ("ı60", False, False), ("I6", False, False), ("Å S06", False, True),
    ]
    df = spark.createDataFrame(cases, "text string, begins boolean, has boolean").coalesce(1)
    codes = ["I60", "S06"]
    found = df.select("text", starts_with_any(F.col("text"), codes), contains_any(F.col("text"), codes)).collect()
    assert [tuple(r) for r in found] == cases


def test_a_text_is_read_once_for_all_codes(spark):
    df = spark.createDataFrame([("I60",)], "text string")
    for match in (starts_with_any, contains_any):
        plan = df.select(match(F.col("text"), ["I60", "S06", "G04"]))._jdf.queryExecution().analyzed().toString()
        assert plan.splitlines()[0].split(" AS ")[0].count("text#") == 1
