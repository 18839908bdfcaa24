"""Joins that stay balanced when one key holds a large share of the rows.

Registries use placeholder patient numbers, and one such number can hold a
large share of all admissions. A shuffle join on the patient key would send
all of those rows to one task. :func:`left_join_lookup` splits them off:

1. Keys holding at least ``heavy_rows`` rows of the large side are found with
   a grouped count (partially aggregated in every map task). There are at most
   ``rows / heavy_rows`` such keys, so this list has a bound that follows from
   the threshold, not from the data.
2. The lookup rows of those keys (at most one per key) are broadcast, and the
   heavy rows are joined map-side, wherever they are.
3. All other rows take an ordinary shuffle join, where no key exceeds
   ``heavy_rows`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per key above which a key's rows are joined by broadcast instead of by shuffle.
HEAVY_ROWS = 1_000_000


def heavy_keys(df: DataFrame, key: str, heavy_rows: int) -> DataFrame:
    """Keys holding at least ``heavy_rows`` rows of ``df`` (at most ``rows / heavy_rows`` keys)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_nc_rows")).where(
        F.col("_nc_rows") >= heavy_rows
    ).select(key)


def left_join_lookup(
    big: DataFrame, lookup: DataFrame, key: str, heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """``big`` left-joined to ``lookup`` on ``key``, with heavy keys joined by broadcast.

    ``lookup`` should hold at most one row per key (a death record, a
    per-patient summary); if it holds more, each match is a row, as in a plain
    left join. The result equals ``big.join(lookup, key, "left")``.
    """
    heavy = F.broadcast(heavy_keys(big, key, heavy_rows))
    hot = big.join(heavy, key, "left_semi")
    cold = big.join(heavy, key, "left_anti")
    hot_lookup = lookup.join(heavy, key, "left_semi")
    joined_cold = cold.join(lookup, key, "left")
    joined_hot = hot.join(F.broadcast(hot_lookup), key, "left")
    return joined_cold.unionByName(joined_hot)
