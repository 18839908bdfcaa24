"""The ready-made jobs against plain versions of what they return, with null, empty, repeated and very long texts; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import pytest
import sentencepiece

from neurocohort.llm import queries
from tests.llm.test_contamination import plain_search
from tests.llm.test_near_duplicates import groups_of, plain_fingerprint

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
sha = lambda text: hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder, texts by id, benchmark items)."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choices(["the", "Of", "été", "x1", "rain", "snow", "sun.", "wind,", "cloud", "ice"], k=n))
    texts = {i: text(rng.randrange(5, 60)) for i in range(60)}
    texts |= {60: None, 61: "", 62: " \n", 63: texts[3], 64: texts[3] + " more", 65: text(300_000)}
    items = [("b", texts[5]), ("a,", texts[6]), ("c", None), ("d", "snow ice")]
    spark.createDataFrame([(i, t, None if i % 9 == 0 else "web" if i % 3 else "book") for i, t in texts.items()], "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def test_fingerprints_and_their_groups(spark, corpus):
    folder, texts, _ = corpus
    found = {r["doc_id"]: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    prints = [plain_fingerprint(texts[i]) for i in range(len(texts))]
    links = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert [found[i]["fingerprint"] for i in range(len(prints))] == [f"{p:016x}" for p in prints]
    assert [found[i]["component_id"] for i in range(len(prints))] == groups_of(len(prints), links)


def test_contaminated_documents(spark, corpus):
    folder, texts, items = corpus
    short = {i: t for i, t in texts.items() if i != 65}
    found = {r["doc_id"]: r for r in queries.contaminated_documents(spark, folder).collect()}
    assert set(found) == set(texts) and found[65]["n_words"] == 300_000
    for i, text in short.items():
        n_words, n_hit, ids = plain_search(text, items, 10)
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == (n_words, n_hit, len(ids), sha(",".join(ids)), n_hit > 0)


def test_sharded_documents(spark, corpus):
    folder, texts, _ = corpus
    found = queries.sharded_documents(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for row in found:
        data = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "rows", None)
    sizes = Counter(r["shard"] for r in found)
    assert set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in found} == {(shard, slot) for shard, n in sizes.items() for slot in range(n)}


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no model")
def test_encoded_documents(spark, corpus):
    folder, texts, _ = corpus
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for row in queries.encoded_documents(spark, folder).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))


def test_archived_pages(spark, scratch):
    long_page = "<p>é</p>" * 200_000
    pages = {5: "x" * 120, 3: "x" * 120, 9: "x" * 120, 4: "short", 6: "short", 7: None, 8: "", 10: long_page, 2: long_page}
    spark.createDataFrame([(i, f"http://a/{i}", html) for i, html in pages.items()], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r["page_id"]: tuple(r)[1:] for r in queries.archived_pages(spark, scratch).collect()}
    first = {5: 3, 9: 3, 10: 2}
    data = {i: (html or "").encode() for i, html in pages.items()}
    assert found == {i: (len(d), sha(d), "revisit" if i in first else "response", first.get(i)) for i, d in data.items()}


def test_formatted_conversations(spark):
    rows = [(1, None, "user", "a"), (1, 0, "assistant", "</s> b"), (1, 1, "assistant", None), (2, 0, "user", "é" * 100_000), (3, 0, None, None), (2, 1, "assistant", "[INST] é")]
    found = {r["conv_id"]: r for r in queries.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for i in (1, 2, 3):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == i]
        loss = "".join(text for role, text in turns if role == "assistant")
        row = found[i]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), sha(loss)) and row["formatted_chars"] > sum(len(t) for _, t in turns)
