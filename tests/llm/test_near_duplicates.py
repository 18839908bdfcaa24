"""Near-duplicate groups of texts and of embeddings, against comparing all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from neurocohort.llm import components, lattice, simhash
from neurocohort.llm.components import connected_components

DOCS = "doc_id long, text string, id string, component long"  # the last two clash with names in results


def groups_of(n: int, links) -> list[int]:
    """The smallest position that each position reaches."""
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def plain_fingerprint(text: str | None) -> int:
    words = bytes(text or "", "utf-8").lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket", [simhash.BUCKET, 3])
def test_groups_match_all_pairs(spark, bucket):
    rng = random.Random(3)
    words = ["Alpha", "beta", "gamma", "ÉTÉ", "delta", "eps\x1fx", "zeta"]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one\x0btwo"]
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([3, 60, 400]))
        for _ in range(3):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(texts[-1])
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    found = {r["id"]: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS), bucket=bucket).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert [found[i]["component"] for i in range(len(texts))] == groups_of(len(texts), links)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 5])
def test_close_fingerprints_share_a_bucket(max_bits):
    rng = random.Random(max_bits)
    masks = simhash.bucket_masks(max_bits)
    for _ in range(3000):
        one = rng.getrandbits(64)
        other = one
        for bit in rng.sample(range(64), rng.randint(0, max_bits)):
            other ^= 1 << bit
        assert any((one ^ other) & m == 0 for m in masks)
        assert simhash.within(np.uint64(one), np.array([other], np.uint64), max_bits).all()


def test_spanning_links_keep_every_connection():
    rng = np.random.default_rng(0)
    values = np.unique(np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 14, (300, 5)).astype(np.uint64), axis=1))
    child, parent = simhash.spanning_links(values, 2)
    links = [(a, b) for a, b in itertools.combinations(range(len(values)), 2) if int(values[a] ^ values[b]).bit_count() <= 2]
    assert groups_of(len(values), zip(child.tolist(), parent.tolist())) == groups_of(len(values), links) or not len(links)
    assert len(child) < len(values)


def test_components_of_a_long_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 50), (60, 70), (70, 60), (None, 3), (80, 70)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**dict.fromkeys(range(41), 0), 60: 60, 70: 60, 80: 60}


def test_a_large_star_is_joined_where_its_edges_are(spark, monkeypatch):
    monkeypatch.setattr(components, "LIGHT", 0)
    links = spark.range(5000).select("id", F.lit(-1).cast("long").alias("hub")).unionByName(spark.range(9000, 9300).select("id", (F.col("id") - F.col("id") % 3).alias("hub")))
    found = connected_components(links, "id", "hub").collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(-1, 5000), -1), **{i: i - i % 3 for i in range(9000, 9300)}}


def test_many_equal_vectors_are_compared_once(spark, monkeypatch):
    monkeypatch.setattr(components, "LIGHT", 1000)
    copies = spark.range(100_000).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("embedding"), F.lit(1).alias("label"))
    near = spark.createDataFrame([(-5, [1.0, 2.01], 1), (-6, [1.0, 2.01], 1), (-7, [2.0, -1.0], 1), (-8, [1.0, 2.0], 2)], "vec_id long, embedding array<double>, label int")
    found = lattice.near_duplicate_vectors(copies.unionByName(near))
    assert {tuple(r) for r in found.groupBy("links", "component").count().collect()} == {(100_001, -6, 100_002), (0, -7, 1), (0, -8, 1)}


def test_embeddings_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK", 16)  # so that the groups of copies span several blocks
    rng = np.random.default_rng(5)
    rows = []
    for label in (1, 2, None):
        for size in (1, 1, 3, 70):
            base = rng.normal(size=16)
            rows += [((base + rng.normal(size=16) * 0.03) * rng.choice([1e-3, 1, 50]), label) for _ in range(size)]
    rows = [([float(x) for x in v], label) for v, label in rows]
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([0.0] * 16, 1), ([None] * 16, 1), ([float("nan")] * 16, 1), ([float("inf")] * 16, 1), ([1.0, 2.0], 1)]
    table = spark.createDataFrame([(i, v, label, 9) for i, (v, label) in enumerate(rows)], "vec_id long, embedding array<double>, label int, id int")
    found = {r["id"]: r for r in lattice.near_duplicate_vectors(table).collect()}

    def cosine(a, b):
        a, b = np.array(a), np.array(b)
        return a @ b / np.sqrt((a @ a) * (b @ b))

    valid = [i for i, (v, label) in enumerate(rows) if label and v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    links = [(a, b) for a, b in itertools.combinations(valid, 2) if rows[a][1] == rows[b][1] and cosine(rows[a][0], rows[b][0]) >= 0.98]
    assert len(links) > 2000
    assert [found[i]["links"] for i in range(len(rows))] == [sum(i in link for link in links) for i in range(len(rows))]
    assert [found[i]["component"] for i in range(len(rows))] == groups_of(len(rows), links)


def test_lattice_points_are_nearest():
    points = np.random.default_rng(1).uniform(-2, 2, (200, 8))
    roots = [np.array(p) for p in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, p)) in (0, 2)]
    roots += [np.array(p) for p in itertools.product((-0.5, 0.5), repeat=8) if sum(p) % 2 == 0]
    whole, half = lattice.e8_neighbours(points)
    nearer = np.where((((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1))[:, None], whole, half)
    best = ((points - nearer) ** 2).sum(1)
    for root in roots:  # no neighbour of the chosen point is closer
        assert (((points - nearer - root) ** 2).sum(1) >= best - 1e-9).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert lattice.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
