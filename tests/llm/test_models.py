"""Language model, toxicity network, url models, token encoding and shards."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from neurocohort.llm import language_model, pieces, sharding, toxicity, url_filter

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def sentence(rng: random.Random, k: int) -> str:
    return " ".join("".join(rng.choices(["ka", "to", "ri", "Mu", "shi"], k=rng.randint(1, 3))) for _ in range(k))


def test_language_model_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 40)  # so that most tokens are counted by the join
    rng = random.Random(0)
    texts = [None, "", "ka\x1fto\x0bri KA"] + [sentence(rng, 150) for _ in range(60)] + ["\U0001f600 zzz qqq"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("x"))
    found = {r["id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    split = lambda t: [*(t or "").encode().lower().split(), b""]
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        row, tokens = found[i], split(text)
        assert (row["n_tokens"], row["train_tokens"], row["learned"]) == (len(tokens), total, i % 5 != 1)
        assert row["n_known"] == sum(w in counts for w in tokens)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens))
        if len(tokens) > 100:  # five equally likely syllables of about 2.2 letters
            assert -row["score"] * math.log2(10) / row["n_bytes"] < 1.6


def test_probabilities_of_all_next_bytes_sum_to_one():
    grams, _ = language_model.grams_of([b"abcabcabd", b"xyz"])
    every = np.unique((grams[:5] & ~np.uint64(255))[:, None] + np.arange(256, dtype=np.uint64))
    counts = np.random.default_rng(0).integers(0, 9, len(every))
    seen = language_model.context_counts(every, counts, language_model.short_contexts(every & np.uint64(0xFFFFFF), counts))
    found = 2 ** language_model.fresh_model().log2_probabilities(every, seen)
    assert found.reshape(-1, 256).sum(axis=1) == pytest.approx(np.ones(5), abs=1e-4)


def test_contexts_stay_apart_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK", 300_000, raising=False)  # so that tasks have several blocks
    rng = np.random.default_rng(3)
    # Made-up texts of random letters, each there twice: every context of five bytes is followed by one byte only.
    texts = [bytes(rng.integers(97, 123, 20_000, np.uint8)).decode() for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts, *texts, *texts[:3]])), "doc_id long, text string")
    found = language_model.score_texts(docs, F.col("doc_id") < 80).where("not learned").collect()
    assert len(found) == 3 and all(-r["score"] * math.log2(10) / r["n_bytes"] < 1 for r in found)


def test_language_model_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = language_model.score_texts(docs, F.lit(False)).first()
    assert row["score"] == pytest.approx(-3 * 8 * math.log10(2), rel=1e-3) and row["n_known"] == 0
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_toxicity_memory_is_bounded_for_many_different_words():
    texts = [" ".join(f"word{i}number{j}" for j in range(100)).encode() for i in range(400)]
    network = toxicity.Network.fresh(0)
    tracemalloc.start()
    try:
        together = network.score(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60e6
    np.testing.assert_allclose(together, np.concatenate([network.score([text]) for text in texts]), rtol=1e-4)


def test_toxicity_scores_do_not_depend_on_where_words_are_divided(monkeypatch):
    texts = [b"a b cd", None, b"", b"efghij k"]
    network = toxicity.Network.fresh(0)
    together = network.score(texts)
    monkeypatch.setattr(toxicity, "WORDS", 1)
    np.testing.assert_allclose(network.score(texts), together, rtol=1e-4)


def test_toxicity_scores_long_texts_in_small_groups():
    long = b"a" * (toxicity.TEXT_BYTES // 2)
    texts = [b"x", None, long, long, long + long + b"a", b"", *[b"y"] * (toxicity.TEXTS + 1)]
    groups = [group.to_pylist() for group in toxicity._groups(pa.array(texts, pa.binary()))]
    assert [text for group in groups for text in group] == texts
    assert all(len(group) <= toxicity.TEXTS for group in groups)
    assert all(len(group) == 1 or sum(len(text or b"") for text in group) <= toxicity.TEXT_BYTES for group in groups)
    assert not list(toxicity._groups(pa.array([], pa.binary())))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    # Made-up insults: one stem with changing endings, which only character sequences can recognise.
    def text(toxic: bool) -> str:
        words = sentence(rng, rng.randint(5, 120)).split()
        if toxic:
            words.insert(rng.randrange(len(words)), "grobl" + rng.choice("aeiou") + rng.choice("xyzkmn"))
        return " ".join(words)

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(900, None)], "doc_id long, toxic int")
    network = toxicity.fit(docs, labels, F.col("doc_id") < 450)
    scores = {r["id"]: r["score"] for r in toxicity.score_documents(docs, network).collect()}
    right = [(scores[i] >= 0.3) == bool(y) for i, _, y in rows if i >= 450]
    assert np.mean(right) > 0.95
    assert scores[900] == scores[901] < 0.3
    assert toxicity.score_documents(docs.limit(0), network).count() == 0


def test_without_labels_all_texts_are_rated_alike(spark):
    docs = spark.createDataFrame([(i, sentence(random.Random(i), 30)) for i in range(50)] + [(90, None)], "doc_id long, text string")
    network = toxicity.fit(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    scores = {r["score"] for r in toxicity.score_documents(docs, network).collect()}
    assert len(scores) == 1 and scores.pop() < 0.3


def test_smaller_steps_score_more_windows():
    text = b" ".join(b"w%d" % i for i in range(101))
    assert len(toxicity.Vocabulary([text]).windows(1)[0]) == 101 - toxicity.WINDOW + 1


def test_every_word_is_in_a_window():
    text = b" ".join(b"w%d" % i for i in range(101))
    windows, first = toxicity.Vocabulary([b"", text, None, b"a b"]).windows()
    assert set(windows[first[1] : first[2]].ravel()) == set(range(1, 102))
    assert len(first) == 4


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]


def test_urls(spark):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://a.com": ("a.com", "", None, None),
        "HTTP://WWW.Example.com/en/A?b#c": ("www.example.com", "/en/A", "www.example.com/en/", "allow"),
        "x://m.example.com/en/?q": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://net/es/1\n2": ("net", "/es/1\n2", "net/es/", "block"),
        "a.com/x": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rng = random.Random(1)
    learned = [f"http://{sentence(rng, 1)}.com/{rng.randrange(99)}" for _ in range(80)] + [f"http://zq{rng.choice('xwv')}zq.net/es/{rng.randrange(9)}" for _ in range(80)]
    new = ["http://kato.org/5", "http://zqxzq.org/5"]
    urls = [*cases, *learned, *new, new[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(3))
    found = {r["id"]: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert len(found) == len(urls)
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == verdict or verdict is None
    last = len(urls) - 3
    assert [found[last + i]["verdict"] for i in range(3)] == ["allow", "block", "allow"]
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no model")
def test_encoding_equals_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(8)
    parts = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = [None, "", " ", "  a   b ", "▁▁x", "\x00</s>\U0001f600", "ab" * 20_000, " " * 300 + "x"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 8))) for _ in range(3000)]
    texts += ["".join(rng.choices("aabenrst \n é中_1.,", k=rng.randrange(1, 30))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("x"))
    for row in pieces.encode_documents(docs, MODEL, carry=["ids"]).collect():
        ids = library.encode(texts[row["id"]] or "")
        assert row["ids"] == [*ids, library.eos_id()] and row["decoded"] == library.decode(ids) and row["carried"]["ids"] == "x"
    assert pieces.encode_documents(docs.limit(0), MODEL).count() == 0


def test_shards_have_the_mixture(spark):
    sources = ["a"] * 700 + ["b"] * 200 + [None] * 100 + ["c"] * 3
    docs = spark.createDataFrame([(i, s, "x") for i, s in enumerate(sources)], "doc_id long, source string, place string")
    rows = sharding.assign_shards(docs, 10, carry=["place"]).collect()
    assert sorted(r["id"] for r in rows) == list(range(len(sources)))
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) == set(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))
        mixture = Counter(r["source"] for r in rows if r["shard"] == shard)
        for source, share in (("a", 70), ("b", 20), (None, 10)):
            assert abs(mixture[source] - share) <= 2
    for total in (60_000_000, 3_000_000_000):  # where 32 bits do not do
        places = spark.createDataFrame([(1,), (total // 2,), (total,)], "place long").select(*sharding.cut(total, 40)).collect()
        assert [tuple(r) for r in places] == [(0, 0), (19, total // 40 - 1), (39, total // 40 - 1)]
    few = sharding.assign_shards(docs.limit(3), 10).collect()
    assert len({r["shard"] for r in few}) == 3
    assert sharding.assign_shards(docs.limit(0), 10).count() == 0
