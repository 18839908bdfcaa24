"""Connected components of a large, sparse graph, without collecting it.

Alternates two grouping steps: every node first hands its larger neighbours to
the smallest node it knows, then its smaller ones. A component shrinks to a
star around its smallest node in a number of steps that grows with the
logarithm of its size. Each step is stored in the shared checkpoint folder, so
a lost executor never replays earlier steps.

The centre of a large star has very many edges. Beyond a number that one task
takes easily they never meet in one: what is known about such nodes is sent to
where their edges are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurocohort.session import materialize

LIGHT = 1_000_000  # rows that one task joins easily, even if all have the same key
HEAVY = 200  # a key with more than one in so many of all rows is joined by broadcast; there are fewer than that


def join_heavy(rows: DataFrame, known: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined to the one row of ``known`` for their ``key``, without gathering the rows of a frequent key.

    ``known`` has the key under the same name, and the column ``n``: how many
    of the ``total`` rows have it. Rows whose key is not known are left out.
    """
    known = known.withColumnRenamed(key, "_key")
    heavy = known.where(F.col("n") * HEAVY > total)
    same = F.col(key) == F.col("_key")
    if total <= LIGHT:
        return rows.join(known, same).drop("_key", "n")
    light = rows.join(F.broadcast(heavy.select("_key")), same, "left_anti").join(known, same)
    return light.unionByName(rows.join(F.broadcast(heavy), same)).drop("_key", "n")


def _smallest(edges: DataFrame, total: int) -> DataFrame:
    """Each edge (a, b) with ``low``, the smallest of a and all its neighbours."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    return join_heavy(edges, low, "a", total).select("a", "b", F.least("low", "a").alias("low"))


def _step(edges: DataFrame, total: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _smallest(both, 2 * total).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    small = _smallest(large, total)
    return (
        small.select("a", F.col("low").alias("b"))
        .unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
        .where("a > b")
        .distinct()
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with an edge; component is its smallest node.

    Self-links, repeated links and links with a null end are allowed and add
    nothing. An empty input gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges = materialize(edges, "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = materialize(_step(edges, state[0]), "components")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
