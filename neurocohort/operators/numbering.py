"""Dense row numbering without a single-partition window.

``row_number()`` over a window with no ``PARTITION BY`` moves every row into
one task. These operators number rows 1..N in a global order (or 1..n inside
each group) with a range-partitioned sort instead:

1. ``repartitionByRange`` on the full sort key samples the data to choose
   partition bounds, so even a key holding a large share of the rows is split
   across several partitions by its remaining sort columns.
2. Each partition is sorted locally; ``monotonically_increasing_id`` then
   gives every row its position inside its partition.
3. A small table of per-partition (or per partition-and-group) row counts is
   turned into running offsets. Its size is bounded by the number of
   partitions (or by partitions plus groups), never by the row count.

The per-partition counts and the positions must come from the same layout.
Two separate range exchanges would each sample their own bounds, so the
positioned rows are written once as a Parquet table under the checkpoint
folder and both read that copy. This also cuts the lineage: a lost executor re-reads the stored rows
instead of re-sampling. The partition count is explicit, so adaptive
execution does not coalesce the range exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurocohort.session import materialize

_PART = "_nc_part"
_POS = "_nc_pos"
_TIE = "_nc_tie"
_PIECE = "_nc_piece"
_RECORDS_PER_TASK = 500_000  # so that a task sorts the rows of its records in memory
_ROW_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _positioned(df: DataFrame, sort_key: Sequence[Column], num_partitions: int) -> DataFrame:
    """Range-partition and sort by ``sort_key``; add partition index and in-partition position.

    Rows that are equal in every sort column are interchangeable, so a unique
    tie-breaker (the row's input position) is appended to the range key: many
    identical copies of one row are then spread over several partitions
    instead of all landing in one task.
    """
    tie = F.col(_TIE)
    keyed = df.select("*", F.monotonically_increasing_id().alias(_TIE))
    ranged = keyed.repartitionByRange(num_partitions, *sort_key, tie).sortWithinPartitions(*sort_key, tie)
    part = F.spark_partition_id()
    return ranged.select(
        *[F.col(c) for c in df.columns],
        part.alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _ROW_INDEX_BITS)).alias(_POS),
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
    pin_layout: bool = True,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``name``: 1..N with no gaps, in ascending ``order``.

    Rows that tie on every ordering column get consecutive numbers in an
    unspecified order, so ``order`` should cover every column that can differ.
    ``pin_layout`` writes the positioned rows to the checkpoint folder (see the
    module notes); turn it off only where one exchange is known to be shared.
    ``store`` writes them elsewhere and returns the stored rows, or returns
    those that an earlier run stored, so that nothing is sorted again.
    """
    positioned = _positioned(df, order, _partition_count(df, num_partitions))
    if pin_layout:
        positioned = store(positioned) if store else materialize(positioned, "numbered")
    counts = positioned.groupBy(_PART).agg(F.count(F.lit(1)).alias("_nc_rows"))
    # One row per partition: a bounded table, so a global running sum is cheap.
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("_nc_rows").over(earlier), F.lit(0)).alias("_nc_offset")
    )
    numbered = positioned.join(F.broadcast(offsets), _PART)
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.col("_nc_offset") + F.col(_POS) + 1).cast("long").alias(name),
    )


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
    pin_layout: bool = True,
) -> DataFrame:
    """Add ``name``: 1..n inside each group of ``keys``, in ascending ``order``.

    Equivalent to ``row_number().over(Window.partitionBy(keys).orderBy(order))``,
    but a group is never forced into one task: the range exchange splits a
    large group over several partitions, and the per-(partition, group) counts
    stitch the pieces together.
    """
    sort_key = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    positioned = _positioned(df, sort_key, _partition_count(df, num_partitions))
    if pin_layout:
        positioned = materialize(positioned, "numbered")
    blocks = positioned.groupBy(_PART, *keys).agg(
        F.min(_POS).alias("_nc_first"), F.count(F.lit(1)).alias("_nc_rows")
    )
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col(_PART).alias("_nc_bpart"),
        *[F.col(k).alias(f"_nc_k{i}") for i, k in enumerate(keys)],
        "_nc_first",
        F.coalesce(F.sum("_nc_rows").over(earlier), F.lit(0)).alias("_nc_before"),
    )
    same_block = reduce(
        lambda a, b: a & b,
        [positioned[_PART] == blocks["_nc_bpart"]]
        + [positioned[k].eqNullSafe(blocks[f"_nc_k{i}"]) for i, k in enumerate(keys)],
    )
    numbered = positioned.join(blocks, same_block)
    rank = F.col(_POS) - F.col("_nc_first") + F.col("_nc_before") + 1
    return numbered.select(*[positioned[c] for c in df.columns], rank.cast("long").alias(name))


def number_by_day(
    records: DataFrame, key: str, day: str, order: Sequence[Column], name: str, expand: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Expand ``records`` and add ``name``: 1..n inside each group of ``key``, by ``day`` and then ``order``.

    ``expand`` turns records of one key and day into rows of that key and day,
    whatever the other records are, and keeps all columns it does not know.
    It runs after the only exchange of all records, which leaves them in the order of ``key``
    and ``day``. A key with more than one record in a thousand is numbered day
    by day, and each of its days starts from the rows of its earlier days;
    any other key is numbered as a whole.
    """
    frequent = [k for k in records.freqItems([key], 0.001).first()[0] or [] if k is not None]  # at most 1000
    large = F.col(key).isNull() | F.col(key).isin(frequent)
    partitions = max(_partition_count(records, None), records.count() // _RECORDS_PER_TASK + 1)
    pieces = records.withColumn(_PIECE, F.when(large, F.col(day)))
    rows = expand(pieces.repartitionByRange(partitions, key, _PIECE))
    in_piece = F.row_number().over(Window.partitionBy(key, _PIECE).orderBy(day, *order))
    days = expand(pieces.where(large)).groupBy(key, _PIECE).agg(F.count(F.lit(1)).alias("_nc_rows"))
    earlier = Window.partitionBy(key).orderBy(_PIECE).rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(F.col(key).alias("_nc_key"), F.col(_PIECE).alias("_nc_day"), F.sum("_nc_rows").over(earlier).alias("_nc_before"))
    numbered = rows.withColumn(name, in_piece.cast("long"))
    joined = numbered.join(F.broadcast(before), F.col(key).eqNullSafe(F.col("_nc_key")) & (F.col(_PIECE) == F.col("_nc_day")), "left")
    total = F.col(name) + F.coalesce("_nc_before", F.lit(0))
    return joined.select(*[c for c in rows.columns if c != _PIECE], total.alias(name))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] | None = None
) -> DataFrame:
    """Keep, per group of ``keys``, the whole row that is smallest in ``order``.

    Implemented as ``min(struct(order..., carry...))`` per group: a hash
    aggregate with map-side partial aggregation, so a group holding a large
    share of the rows is reduced to one candidate per map task before the
    shuffle. NULL ordering values sort first, as in an ascending SQL sort.
    """
    carry = [c for c in (carry if carry is not None else df.columns) if c not in keys]
    payload = list(dict.fromkeys(list(order) + carry))
    best = df.groupBy(*keys).agg(F.min(F.struct(*payload)).alias("_nc_best"))
    return best.select(*keys, *[F.col(f"_nc_best.{c}").alias(c) for c in payload])
