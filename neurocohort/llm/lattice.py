"""Near-duplicate embeddings by hashing to cells of the E8 lattice.

Each table projects a vector to eight dimensions at random and decodes the
result to E8, the densest packing there, so that one cell is as round as cells
get. E8 is two shifted copies of a checkerboard lattice; the nearest points in
both copies are the vector's own cell and its closest neighbour of the other
kind, and the vector is filed under both. Vectors that share a cell in any
table are compared by exact cosine.

Equal vectors are one row with a number of copies before any of this, so a
vector that a million rows share is compared once. A large cell is cut into blocks and every pair of blocks becomes a group of its
own, so no task holds more than two blocks. A group returns, for each vector,
how many links it has and one link towards its part of the graph, never the
pairs themselves. A pair that meets in several cells is counted in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurocohort.llm.components import connected_components, join_heavy
from neurocohort.session import materialize

BLOCK = 1024  # vectors of one cell compared with each other in one group


def _nearest_checkerboard(points: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(points)
    error = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return near


def e8_neighbours(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 points with whole and with half coordinates; the closer one is the nearest of all."""
    return _nearest_checkerboard(points), _nearest_checkerboard(points - 0.5) + 0.5


def cells(vectors: np.ndarray, tables: int, scale: float, seed: int) -> np.ndarray:
    """(n, 2 * tables) 64-bit cell numbers of unit vectors, two per table."""
    random = np.random.default_rng(seed)
    mixers = random.integers(1, 2**63, 8, dtype=np.int64) | 1
    found = []
    for _ in range(tables):
        projection = random.normal(size=(vectors.shape[1], 8)) * scale
        shifted = vectors @ projection + random.uniform(0, 2, 8)
        found += [(2 * near).astype(np.int64) @ mixers for near in e8_neighbours(shifted)]
    return np.stack(found, axis=1) if found else np.empty((len(vectors), 0), np.int64)


def _file_vectors(tables: int, scale: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, rows = [], batch.column(1).to_pylist()
            by_length: dict[int, list[int]] = {}
            for i, row in enumerate(rows):
                if row and None not in row:
                    by_length.setdefault(len(row), []).append(i)
            for at in by_length.values():
                vectors = np.array([rows[i] for i in at], np.float64)
                with np.errstate(all="ignore"):
                    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                valid = np.isfinite(vectors).all(axis=1)
                if valid.any():
                    kept.append((np.array(at)[valid], vectors[valid]))
            for at, vectors in kept:
                filed = cells(vectors, tables, scale, seed)
                width = pa.scalar(vectors.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(at)),
                        batch.column(2).take(pa.array(at)),
                        pa.array([width.as_py()] * len(at), pa.int32()),
                        pa.array(vectors.tolist(), pa.list_(pa.float64())),
                        pa.array(filed.tolist(), pa.list_(pa.int64())),
                        batch.column(3).take(pa.array(at)),
                    ],
                    ["id", "label", "width", "vector", "cells", "copies"],
                )

    return run


def _smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest position it is connected with."""
    low = np.arange(len(linked))
    while True:
        near = np.minimum(low, np.where(linked, low[None, :], len(low)).min(axis=1))
        near = near[near]
        if (near == low).all():
            return low
        low = near


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slot, same, members in zip(*(batch.column(i) for i in range(3))):
                rows = members.values
                ids, copies = (rows.field(name).to_numpy(zero_copy_only=False) for name in ("id", "copies"))
                n = len(ids)
                vectors = rows.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
                filed = rows.field("cells").flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
                block = rows.field("block").to_numpy(zero_copy_only=False)
                linked = vectors @ vectors.T >= threshold
                np.fill_diagonal(linked, False)
                if not same.as_py():
                    linked &= block[:, None] != block[None, :]
                count = np.zeros(n, np.int64)
                for i in np.flatnonzero(linked.any(axis=1)):
                    others = np.flatnonzero(linked[i])
                    count[i] = copies[others][(filed[others] == filed[i]).argmax(axis=1) == slot.as_py()].sum()
                low = _smallest_reachable(linked)
                told = (count > 0) | (low != np.arange(n))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[told]), pa.array(ids[low][told]), pa.array(count[told])], ["id", "towards", "links"]
                )

    return run


def near_duplicate_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.98,
    tables: int = 10,
    scale: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """(id, links, component) of every row; repeated rows each get their own.

    Rows are compared only if their labels are equal and not null. ``links``
    counts the others with a cosine of at least ``threshold``, in double
    precision; ``component`` is the smallest id reachable by links, the row's
    own if it has none. Vectors that are null, empty, zero or hold a null or a
    non-finite number link with nothing, nor do vectors of different lengths.
    Equal vectors link with each other. With the default tables, a pair at exactly
    0.98 meets in some cell with a probability above 0.999.
    """
    given = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda c: c != 0), F.lit(False))
    given = given.withColumn("usable", usable)
    same = F.struct(F.xxhash64("label", "vector").alias("one"), F.xxhash64(F.lit(1), "label", "vector").alias("two"))
    classes = given.where("usable").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = materialize(classes.select("id", "vector", "label", "copies", same.alias("same")), "equal-vectors")
    label_type = given.schema["label"].dataType.simpleString()
    filed = materialize(
        classes.where("id is not null").select("id", "vector", "label", "copies").mapInArrow(
            _file_vectors(tables, scale, seed),
            f"id long, label {label_type}, width int, vector array<double>, cells array<long>, copies long",
        ),
        "lattice-cells",
    )
    cell = ["label", "width", "slot", "cell"]
    places = filed.select("id", "label", "width", F.posexplode("cells").alias("slot", "cell"))
    shared = places.groupBy(*cell).agg(F.count("*").alias("n")).where("n > 1")
    shared = shared.select(*[F.col(c).alias(f"_{c}") for c in cell], F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    same_cell = [F.col(c) == F.col(f"_{c}") for c in cell]
    placed = places.join(shared, same_cell).select(
        F.col("id").alias("_id"), *[F.col(c) for c in cell[2:]], "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")
    )
    member = F.struct("id", "block", "vector", "cells", "copies")
    groups = (
        filed.join(placed, F.col("id") == F.col("_id"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("label", "width", "slot", "cell", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
        .agg(F.collect_list(member).alias("members"))
        .where(F.size("members") > 1)
        .select("slot", (F.col("one") == F.col("two")).alias("same"), "members")
    )
    found = materialize(groups.mapInArrow(_compare(threshold), "id long, towards long, links long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "_linked")
    components = connected_components(found, "id", "towards")
    judged = (
        classes.join(links, F.col("id") == F.col("_linked"), "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"), F.col("copies").alias("n"))
    )
    kept = given.where("usable").select("id", same.alias("same"))
    return (
        join_heavy(kept, judged, "same", kept.count())
        .select("id", "links", "component")
        .unionByName(given.where("not usable").select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component")))
    )
