"""The corpus pipeline drops what it should, keeps the rest with all columns, and takes odd and empty tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from neurocohort.llm import toxicity

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
DOCS = "doc_id long, text string, source string, id long, score double, component long, dropped string, _leak string, doc long"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti") for b in ("dor", "fen", "gil", "hask", "jun", "pel", "rov", "wim")]


def made_up_text(seed: int, words: int = 200) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def write(spark, folder: str, docs: list[tuple], items: list[tuple], labels: list[tuple]) -> None:
    rows = [(*row, 7, 0.5, 1, "x", None, 3) for row in docs]  # columns with names that the operators use themselves
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no model")
def test_each_stage_takes_effect(spark, scratch):
    # Invented texts: the word "grubnik" stands for abuse.
    passage = made_up_text(500, 12)
    texts = {i: made_up_text(i) for i in range(60)}
    texts |= {i: made_up_text(i, 60) + " grubnik you grubnik " * 5 for i in range(100, 140)}
    texts |= {200: texts[3], 201: texts[3], 202: f"{made_up_text(202)} {passage} {made_up_text(203)}", 203: None, 204: ""}
    write(spark, scratch, [(i, t, None if i % 9 == 0 else "web") for i, t in texts.items()], [("q1", passage), ("q2", None), ("q3", "")],
          [(i, int(100 <= i < 140)) for i in texts if i < 200])
    docs = spark.read.parquet(f"{scratch}/documents.parquet")

    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    gone = {r["doc_id"] for r in docs.select("doc_id").exceptAll(kept.select("doc_id")).collect()}
    assert {200, 201, 204} <= gone and not gone & set(range(60))  # of the two documents without text one stays

    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in docs.select("doc_id").exceptAll(kept.select("doc_id")).collect()] == [202]

    result = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(result) == {*range(60), 203}
    assert all(r["text"] == (texts[i] or "") and r["ids"] for i, r in result.items())


def test_without_labels_no_document_is_toxic(spark, scratch):
    write(spark, scratch, [(i, made_up_text(i), "web") for i in range(100)], [], [])
    assert corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch).count() == 100


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no model")
def test_no_documents(spark, scratch):
    write(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
    assert toxicity.fit(spark.read.parquet(f"{scratch}/documents.parquet"), spark.read.parquet(f"{scratch}/labels.parquet")) is not None
