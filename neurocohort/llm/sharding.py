"""Training shards that all have the mixture of the whole corpus.

Rows are put in a seeded random order within each source and get a fractional
rank: the middle of their place among the source's rows, between 0 and 1.
Sorting all rows by it interleaves the sources in proportion to their size, so
any run of consecutive rows holds each source's share to within a row or so.
Cutting that order into equal runs gives the shards.

Both orders come from range-partitioned sorts, so neither a source that holds
most rows nor the global order ever passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurocohort.operators.numbering import number_rows, number_within


def interleave(docs: DataFrame, id_col: str, source_col: str, seed: int = 0, carry: Sequence[str] = ()) -> DataFrame:
    """(id, source, carried, place) of every row: its place from 1 in the interleaved order.

    ``carried`` is a struct of the columns named in ``carry``.

    Rows with a null source form a stratum of their own. Rows that repeat an id
    get places of their own. An empty table gives an empty result.
    """
    carried = F.struct(*carry) if carry else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), carried.alias("carried"))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "id"))
    ranked = number_within(rows, ["source"], [F.col("draw"), F.col("id")], "rank")
    sizes = rows.groupBy("source").agg(F.count("*").alias("rows")).withColumnRenamed("source", "_source")
    ranked = ranked.join(sizes, F.col("source").eqNullSafe(F.col("_source")))
    ranked = ranked.select("id", "source", "carried", "draw", ((F.col("rank") - 0.5) / F.col("rows")).alias("fraction"))
    placed = number_rows(ranked, [F.col("fraction"), F.col("source"), F.col("draw"), F.col("id")], "place")
    return placed.select("id", "source", "carried", "place")


def cut(total: int, n_shards: int) -> tuple[Column, Column]:
    """``shard`` and ``slot``, both from 0, of the row at ``place`` (from 1) among ``total`` rows in equal runs."""
    shard = f"(bigint(place) - 1) * {n_shards} div {max(total, 1)}"
    first = f"(({shard}) * bigint({total}) + {n_shards - 1}) div {n_shards}"
    return F.expr(f"int({shard}) AS shard"), F.expr(f"bigint(place) - 1 - ({first}) AS slot")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """(id, source, carried, shard, slot) of every row; shard sizes differ by one row at most.

    ``slot`` counts from 0 without gaps within a shard and is the order in
    which a reader should take the rows.
    """
    placed = interleave(docs, id_col, source_col, seed, carry)
    total = docs.count()
    return placed.select("id", "source", "carried", *cut(total, n_shards))
