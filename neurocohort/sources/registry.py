"""Schemas and typed scans of the eight registry extracts.

Each table is read from ``<location>/<name>.parquet`` and every column is cast
once to its declared type. Codes stay text: hospital codes such as
``'11001'`` are compared as strings, empty strings stay distinct from NULL and
nothing is trimmed or case-folded, because several rules depend on exactly
those details.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*columns: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in columns])


STRING, INT, LONG, DOUBLE = StringType(), IntegerType(), LongType(), DoubleType()

# Declared column types of the eight extracts, in their stored column order.
SCHEMAS: dict[str, StructType] = {
    "par": _schema(
        ("LopNr", LONG), ("INDATUM", INT), ("UTDATUM", INT), ("SJUKHUS", STRING),
        ("ALDER", INT), ("Kon", STRING), ("MVO", STRING), ("Diagnos", STRING), ("Op", STRING),
    ),
    "dors": _schema(("LopNr", LONG), ("Ulorsak", STRING), ("DODSDAT", STRING)),
    "sir_basdata": _schema(
        ("VtfId_LopNr", LONG), ("LopNr", LONG), ("InskrTidPunkt", LONG), ("UtskrTidPunkt", LONG),
        ("AvdNamn", STRING), ("SjukhusTyp", STRING), ("VardTidMinuter", INT),
        ("Lengd", DOUBLE), ("AnkIvaVikt", DOUBLE),
    ),
    "sir_saps3": _schema(
        ("VtfId_LopNr", LONG), ("SAPS3_GCS", INT), ("SAPS3_GCS_Motorik", INT), ("SAPS3_RLS85", INT),
        ("SAPS3_Ventilator", STRING), ("SAPS3_PaO2", DOUBLE), ("SAPS3_FiO2", DOUBLE),
        ("SAPS3_SystBTMin", INT), ("SAPS3_HjartfrekvMax", INT), ("SAPS3_Score", INT),
        ("SAPS3_pHMin", DOUBLE), ("SAPS3_KroppstempMax", DOUBLE),
    ),
    "sir_sofa": _schema(
        ("VtfId_LopNr", LONG), ("RLS85", INT), ("GCS_Motorik", INT), ("GCS_Ogon", INT),
        ("GCS_Verbal", INT), ("Noradrenalin", STRING),
    ),
    "sir_atgarder": _schema(("VtfId_LopNr", LONG), ("KvaKod", STRING)),
    "sir_diagnoser": _schema(("VtfId_LopNr", LONG), ("ICD10", STRING)),
    "sir_begransningar": _schema(("VtfId_LopNr", LONG)),
}

# The key column of each table.
KEYS: dict[str, str] = {
    "par": "LopNr",
    "dors": "LopNr",
    "sir_basdata": "VtfId_LopNr",
    "sir_saps3": "VtfId_LopNr",
    "sir_sofa": "VtfId_LopNr",
    "sir_atgarder": "VtfId_LopNr",
    "sir_diagnoser": "VtfId_LopNr",
    "sir_begransningar": "VtfId_LopNr",
}

# Tables whose key identifies one row (one death per patient, one row per stay).
UNIQUE_KEY_TABLES: tuple[str, ...] = ("dors", "sir_basdata", "sir_saps3")

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def typed(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns of table ``name``, cast to their types."""
    return df.select(
        [F.col(field.name).cast(field.dataType).alias(field.name) for field in SCHEMAS[name]]
    )


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return typed(spark.read.parquet(table_path(location, name)), name)


@dataclass(frozen=True)
class Registry:
    """The eight registry tables, typed. Fields are lazy DataFrames."""

    par: DataFrame
    dors: DataFrame
    sir_basdata: DataFrame
    sir_saps3: DataFrame
    sir_sofa: DataFrame
    sir_atgarder: DataFrame
    sir_diagnoser: DataFrame
    sir_begransningar: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Registry":
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(tables)
        return Registry(**current)


def read_registry(spark: SparkSession, location: str) -> Registry:
    """Read all eight extracts under ``location``. Nothing is scanned until an action."""
    return Registry(**{name: read_table(spark, location, name) for name in TABLE_NAMES})


def registry_from_frames(frames: dict[str, DataFrame]) -> Registry:
    """Build a :class:`Registry` from already loaded DataFrames, casting each one."""
    return Registry(**{name: typed(frames[name], name) for name in TABLE_NAMES})
