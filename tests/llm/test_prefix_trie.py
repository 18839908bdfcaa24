"""The tree of shared openings against one built from plain dictionaries; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from neurocohort.llm import prefix_trie, queries

TURNS = "conv_id long, turn int, role string, text string, node long, part int"  # the last two clash with names inside


def plain(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, by listing the members of each distinct opening."""
    members = defaultdict(list)
    for conv_id, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv_id)
    children = defaultdict(list)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    leaves, saved = {}, {}
    for opening in sorted(members, key=len, reverse=True):
        below = children[opening]
        leaves[opening] = sum(leaves[o] for o in below) or 1
        last = len(opening[-1][1].encode()) if opening else 0
        saved[opening] = (len(members[opening]) - 1) * last + sum(saved[o] for o in below)
    ends = lambda o: hashlib.sha256(",".join(str(i) for i in members[o] if len(talks[i]) == len(o)).encode()).hexdigest()
    return {
        (members[o][0], len(o), members[o[:-1]][0] if o else None, len(members[o]), len(children[o]), leaves[o], saved[o], ends(o)) for o in members
    }


def rows_of(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(i, at, role, text, 0, 0) for i, talk in talks.items() for at, (role, text) in enumerate(talk)]


@pytest.mark.parametrize("tree_bytes", [1 << 24, 300, 1])
def test_matches_dictionaries_however_small_the_trees(spark, tree_bytes):
    rng = random.Random(tree_bytes)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "é", "yes", "no", "well then", "a" * 50]))
    talks = {i: [turn() for _ in range(rng.choice([0, 1, 2, 3, 6]))] for i in range(-20, 300)}
    talks |= {i: [("user", "hello"), ("assistant", "hello")] for i in range(1000, 1200)}
    talks |= {i: [("user", "hello"), ("assistant", "hello"), ("user", str(i % 70))] for i in range(2000, 2200)}
    talks[5000] = [("user", str(i)) for i in range(400)]
    talks[5001] = talks[5000][:300]
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    turns = spark.createDataFrame(rows_of(talks), TURNS).repartition(7)
    found = prefix_trie.prefix_trie(turns, ids, tree_bytes=tree_bytes)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain(talks)


def test_query_names_the_saved_bytes_as_tokens(spark):
    talks = {1: [("user", "hello")], 2: []}
    found = queries.shared_openings(spark.createDataFrame(rows_of(talks), TURNS), spark.createDataFrame([(1,), (2,)], "conv_id long"))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert {tuple(r) for r in found.collect()} == plain(talks)


def test_odd_rows(spark):
    rows = [(1, None, None, "b", 0, 0), (1, 0, "user", None, 0, 0), (2, 5, "", "b", 0, 0), (2, 7, "user", "", 0, 0), (None, 1, "user", "x", 0, 0)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert {tuple(r) for r in found.collect()} == plain({i: [("", "b"), ("user", "")] for i in (1, 2)})
    tied = [(i, 1, "user", text, 0, 0) for i, texts in ((1, "ab"), (2, "ba"), (3, "baa")) for text in texts]
    found = prefix_trie.prefix_trie(spark.createDataFrame(tied, TURNS))
    assert found.where("depth = 2").agg(F.max("n_convs")).first()[0] >= 2
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_nodes_grow_through_all_layouts():
    root = prefix_trie.Node(b"")
    keys = [bytes([a, b]) * 8 for a in range(256) for b in (3, 200)]
    random.Random(1).shuffle(keys)
    for at, key in enumerate(keys):
        prefix_trie.insert(root, key, (1, at, str(at), [1]))
    assert [next(root.child(a).branches()) is not None for a in range(256)] == [True] * 256
    assert sum(depth for depth, *_ in prefix_trie.turn_nodes(root, min(keys), max(keys))) == len(keys)
