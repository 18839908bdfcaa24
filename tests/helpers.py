"""Helpers for comparing Spark results with reference SQL and with hand-built expectations."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

from neurocohort.sources.registry import SCHEMAS, TABLE_NAMES

_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "double": "DOUBLE", "date": "DATE"}


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    return value


def rows(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def assert_matches_sql(df: DataFrame, sql: str, location: str) -> None:
    rel = duck(location).sql(sql)
    assert df.columns == rel.columns
    spark_types = [_DUCK_TYPES[f.dataType.simpleString()] for f in df.schema]
    assert spark_types == [str(t) for t in rel.types]
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    got = rows(df)
    assert got == want, (
        f"only in Spark: {list((got - want).items())[:3]}; only in SQL: {list((want - got).items())[:3]}"
    )


def frames(spark: SparkSession, data: dict[str, list[tuple]]) -> dict[str, DataFrame]:
    """Typed DataFrames for the registry tables; tables not given are empty."""
    return {
        name: spark.createDataFrame(data.get(name, []), SCHEMAS[name]) for name in TABLE_NAMES
    }


def write_location(spark: SparkSession, data: dict[str, list[tuple]], folder: str, files: int = 1) -> str:
    """Write made-up registry tables as ``<folder>/<table>.parquet`` folders of ``files`` files each."""
    for name, df in frames(spark, data).items():
        df.repartition(files).write.parquet(f"{folder}/{name}.parquet")
    return folder
