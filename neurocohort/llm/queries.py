"""Ready-made jobs over the text tables; each takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neurocohort.llm import (
    chat_format,
    decontaminate,
    language_model,
    lattice,
    pieces,
    prefix_trie,
    repeated_passages,
    sharding,
    simhash,
    toxicity,
    url_filter,
    warc,
    whitening,
)

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
PHRASE_WORDS = 10
NEAR_WORDS = 10
SHINGLE_WORDS = 3
REPEAT_WORDS = 13
SIMHASH_BITS = 3
SHARDS = 40
TOXIC = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(id_col: str, n: int) -> Column:
    """Which of ``n`` folds a row is in, by the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(n))


def _unsigned_hex(number: Column) -> Column:
    return F.lpad(F.lower(F.hex(number)), 16, "0")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near-duplicates, named by the smallest id."""
    groups = simhash.near_duplicate_groups(
        _table(spark, folder, "documents"), shingle_words=SHINGLE_WORDS, max_bits=SIMHASH_BITS
    )
    return groups.select(
        F.col("id").alias("doc_id"), _unsigned_hex(F.col("fingerprint")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is accepted, by which rule or else by the language models."""
    judged = url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    records = warc.read_archives(warc.archive_pages(spark, _table(spark, folder, "pages")))
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).cast("long")
    digest = F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(F.sha2("payload", 256))
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, which items, and how many items come near."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), PHRASE_WORDS, distance=NEAR_WORDS)
    return found.select(
        F.col("doc").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents without the passages of 13 or more words that an earlier document has."""
    kept = repeated_passages.without_repeats(_table(spark, folder, "documents"), window=REPEAT_WORDS)
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links of each embedding to near-equal ones of the same label, and whether deduplication keeps it."""
    found = lattice.near_duplicate_vectors(_table(spark, folder, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, whose entries are first rounded down to 64ths.

    ``deviation`` is null where it exceeds 64 bits; ``deviation_exact`` holds it in any case.
    """
    vectors = _table(spark, folder, "embeddings").select("vec_id", whitening.whole_numbers(F.col("embedding"), 64, 1_000_000).alias("vector"))
    found = whitening.whiten(vectors, components=16)
    return found.select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained",
        "identity_error", F.col("deviation").alias("deviation_exact"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document, such that each shard has the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.assign_shards(docs, SHARDS, carry=["size", "text_crc32"])
    return placed.select(
        F.col("id").alias("doc_id"), "carried.size", "carried.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_documents(_table(spark, folder, "documents"), model)
    return encoded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model of four fifths of them, and under plain token counts."""
    held_out = _fold("doc_id", 5) == 1
    found = language_model.score_texts(_table(spark, folder, "documents"), ~held_out)
    return found.select(
        F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        (-F.col("score") * math.log2(10) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, by a network trained on three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    network = toxicity.fit(docs, _table(spark, folder, "labels"), ~held_out)
    return toxicity.score_documents(docs, network).select(
        F.col("id").alias("doc_id"), (_fold("id", 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of shared openings of conversations, with the text bytes, as tokens, that prefix sharing saves."""
    return prefix_trie.prefix_trie(turns, conversations).withColumnRenamed("saved_bytes", "saved_tokens")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, then digest the turns and loss texts parsed back from the result."""

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("n_turns", "loss_chars", "formatted_chars")), ("turns_sha256", pa.string()), ("loss_sha256", pa.string())])
        conv_id, counts, digests = None, [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
        ended = lambda: {"conv_id": conv_id, **dict(zip(schema.names[1:4], counts)), **dict(zip(schema.names[4:], (d.hexdigest() for d in digests)))}
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["conv_id"] != conv_id:
                    if conv_id is not None:
                        done.append(ended())
                    conv_id, counts, digests = row["conv_id"], [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
                for role, text in chat_format.parse(row["formatted"]):
                    counts[0] += 1
                    digests[0].update(f"{role}\n{text}\n".encode())
                for start, stop in row["loss_spans"]:
                    text = chat_format.unescape(row["formatted"][start:stop])
                    counts[1] += len(text)
                    digests[1].update(text.encode())
                counts[2] += len(row["formatted"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if conv_id is not None:
            yield pa.RecordBatch.from_pylist([ended()], schema)

    found = chat_format.format_conversations(conversations).mapInArrow(
        read_back, "conv_id long, n_turns long, loss_chars long, formatted_chars long, turns_sha256 string, loss_sha256 string"
    )
    return found.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
