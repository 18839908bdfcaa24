"""Benchmark passages in documents, against a search of every window in every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from neurocohort.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, n):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(n, len(item))
        for start in range(len(item) - size + 1) if item else []:
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == item[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(item_id)
    return len(doc), len(hit), sorted(map(str, found - {None}))


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(1)
    pick = lambda k: " ".join(rng.choices(["the", "of", "A1", "Été", "été", "x", "rare" + str(rng.randrange(30))], k=k))
    items = [(i, pick(k)) for i, k in enumerate([1, 2, 5, 9, 10, 11, 25, 40])] + [(8, None), (9, " .,; "), (None, pick(12)), (6, pick(14)), (12, "the of the of the of the of the of the of")]
    docs = [None, "", "...", "the", "the of " * 30]
    for _ in range(60):
        item = (rng.choice(items)[1] or "").split(" ")
        cut = item[rng.randrange(3) :][: rng.randint(5, 40)]
        docs.append(pick(rng.randrange(30)) + rng.choice([" ", ", ", "\n"]) + rng.choice([" ", "--"]).join(cut).upper() + " " + pick(5))
    return docs, items


def test_matches_plain_search(spark, tables):
    docs, items = tables
    given = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").selectExpr("*", "1 as pos", "'x' as term", "2 as item")
    found = decontaminate.contamination(given, spark.createDataFrame(items, "item_id long, text string"), 10)
    found = {r["doc"]: (r["n_words"], r["n_hit"], list(r["item_ids"])) for r in found.collect()}
    expected = {i: plain_search(text, items, 10) for i, text in enumerate(docs)}
    assert found == expected
    assert sum(hit > 0 for _, hit, _ in expected.values()) > 10


def test_items_near_by_their_rarest_words(spark, tables):
    docs, items = tables
    given = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").withColumn("n_near", F.lit("x"))
    found = decontaminate.contamination(given, spark.createDataFrame(items, "item_id long, text string"), 10, distance=4)
    frequency = Counter(word for text in docs for word in words(text))
    pairs = [sorted({w for w in words(item) if frequency[w]}, key=lambda w: (frequency[w], words(item).index(w)))[:2] for _, item in items]
    places = lambda text, word: [at for at, w in enumerate(words(text)) if w == word]
    near = lambda text, pair: len(pair) == 2 and any(abs(a - b) <= 4 for a in places(text, pair[0]) for b in places(text, pair[1]))
    expected = {i: sum(near(text, pair) for pair in pairs) for i, text in enumerate(docs)}
    assert {r["doc"]: r["n_near"] for r in found.collect()} == expected
    assert len(set(expected.values())) > 2


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(list(enumerate(tables[0])), "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert {r["n_hit"] for r in decontaminate.contamination(docs, no_items).collect()} == {0}
    assert decontaminate.contamination(docs.limit(0), spark.createDataFrame(tables[1], "item_id long, text string")).count() == 0


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "a x x b x x x a"), (2, "b b a"), (3, None)], "doc_id long, text string")
    index = decontaminate.build_index(docs, spark.createDataFrame([("a",), ("b",)], "word string"))
    near = decontaminate.proximity_matches(index, spark.createDataFrame([("a", "b")], "first string, second string"), 3)
    assert sorted((r["doc"], r["at_first"], r["at_second"]) for r in near.collect()) == [(1, 0, 3), (2, 2, 0), (2, 2, 1)]
