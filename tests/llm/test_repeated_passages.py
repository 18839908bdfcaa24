"""Removal of repeated passages against a table of all windows; all texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from neurocohort.llm import queries, repeated_passages

DOCS = "doc_id long, text string, id string, place long"  # the last two clash with names inside


def plain(rows: list[tuple], window: int) -> list[tuple]:
    """(id, words, removed words, kept text) of every row, from the smallest id of every window."""
    texts = [(i, (text or "").encode().split()) for i, text, *_ in rows]
    smallest: dict[tuple, int] = {}
    for i, words in texts:
        for at in range(len(words) - window + 1) if i is not None else ():
            key = tuple(words[at : at + window])
            smallest[key] = min(smallest.get(key, i), i)
    found = []
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1) if i is not None else ():
            if smallest[tuple(words[at : at + window])] < i:
                gone |= set(range(at, at + window))
        found.append((i, len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()))
    return found


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["a", "b", "of", "the", "thé", "The", "x\x00y", "!", "end.", " ", "\x1fq"]
    text = lambda n: rng.choices(words, k=n)
    shared = [text(n) for n in (12, 13, 14, 40, 90)]
    rows = [(1000, None), (1001, ""), (1002, " \n\t"), (None, " ".join(shared[3])), (None, None), (1003, " ".join(shared[3] * 5)), (7, " ".join(shared[1]))]
    for i in range(150):
        parts = [text(rng.choice([0, 3, 30])), rng.choice(shared), text(rng.choice([0, 5])), rng.choice(shared)[rng.randrange(12) :]]
        rows.append((rng.randrange(-50, 300), rng.choice([" ", "\n", "\x0b "]).join(w for part in parts for w in part)))
    rows += rng.choices(rows, k=40)
    return [(i, t, "x", 0) for i, t in rows]


@pytest.mark.parametrize("window", [1, 3, 5, 13])
def test_matches_a_table_of_all_windows(spark, window):
    rows = corpus(window)
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, DOCS).repartition(6), window=window).collect()
    order = lambda r: (r[0] is None, *map(str, r))
    assert sorted(map(tuple, found), key=order) == sorted(plain(rows, window), key=order)


def test_equal_words_alone_have_equal_hashes():
    texts = [b"", b"ab ba", b" ab\tb a\x00 a ", b"\n", b"ab\x0bba\xff" + b"x" * 5000]
    hashes, sizes = repeated_passages.word_hashes(texts)
    words = [word for text in texts for word in text.split()]
    assert sizes.tolist() == [len(text.split()) for text in texts] and len(hashes) == len(words)
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_prefixes_of_any_length_group_the_same_windows():
    """With every prefix marked as too common, up to a length that differs by hash, equal windows still choose alike."""
    rows = corpus(3)
    texts = [(t or "").encode() for _, t, *_ in rows]
    suffixes = repeated_passages.Suffixes(texts, 13, lambda length, hashes: hashes % np.uint64(length) != 0)
    words = [word for text in texts for word in text.split()]
    chosen: dict[tuple, set] = {}
    seen = set()
    for text, start, windows, ahead in zip(*suffixes.fragments()):
        for at in range(windows):
            key = tuple(words[start + at : start + at + 13])
            chosen.setdefault(key, set()).add((ahead - at, int(suffixes.prefix[start + ahead])))
            seen.add((text, start + at - suffixes.first[text]))
            assert 0 <= ahead - at <= 13 - suffixes.length[start + ahead]
    assert all(len(c) == 1 for c in chosen.values())
    assert seen == {(i, at) for i, text in enumerate(texts) for at in range(len(text.split()) - 12)}
    assert suffixes.length.max() > 9


def test_query_digests_the_kept_words(spark, scratch):
    long_text = " ".join(str(i * i % 9973) for i in range(400_000))
    rows = [(5, long_text, "x", 0), (9, "start " + long_text[: len(long_text) // 2], "x", 0), (2, None, "x", 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    found = {tuple(r) for r in queries.unrepeated_documents(spark, scratch).collect()}
    assert found == {(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain(rows, 13)}


def test_empty_table(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], DOCS)).collect() == []
