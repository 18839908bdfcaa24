"""Cleaning a text corpus for language-model training, stage by stage.

Each stage is a function of (spark, docs, folder): it gets the documents that
the stage before kept and the folder of the corpus tables, and returns the
documents that go on, with all their columns. The last stage returns tokens.
:func:`run` stores each stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurocohort.llm import decontaminate, pieces, simhash, toxicity
from neurocohort.llm.queries import PHRASE_WORDS, SHINGLE_WORDS, SIMHASH_BITS, TOXIC
from neurocohort.session import materialize


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in the column ``dropped`` of ``ids``; columns of ``docs`` may have any names."""
    return docs.join(ids, docs["doc_id"] == ids["dropped"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that a network trained on the ``labels`` table does not rate as toxic; those without text stay."""
    network = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = toxicity.score_documents(docs, network)
    rejected = scores.where(F.col("score") >= TOXIC).select(F.col("id").alias("dropped"))
    return _without(docs, rejected)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group whose fingerprints are linked."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=SHINGLE_WORDS, max_bits=SIMHASH_BITS)
    copies = groups.where(F.col("id") != F.col("component")).select(F.col("id").alias("dropped"))
    return _without(docs, copies)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that repeat no passage of an item in the ``benchmark`` table."""
    found = decontaminate.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), PHRASE_WORDS)
    leaks = found.where("n_hit > 0").select(F.col("doc").alias("dropped"))
    return _without(docs, leaks)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, source, ids, text): each document as token ids with an end id, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_documents(docs, model, carry=["source"])
    return encoded.select(F.col("id").alias("doc_id"), "carried.source", "ids", F.col("decoded").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
