"""Round trips: pages through WARC archives, conversations through the chat template."""

from __future__ import annotations

import gzip
import hashlib
import random

from pyspark.sql import functions as F

from neurocohort.llm import chat_format, warc


def test_pages_survive_archiving(spark):
    rng = random.Random(2)
    magic = "\x1f\u008b\x08" * 9  # made-up page text that looks like the start of a compressed record
    long = "".join(chr(rng.randrange(32, 1000)) for _ in range(60_000))
    htmls = [None, "", "a" * 99, "a" * 99, "b" * 100, "b" * 100, "b" * 100, magic, long, long, "x\r\n\r\ny"] + [str(rng.random()) * 50 for _ in range(60)]
    pages = spark.createDataFrame([(i * 7 % 71, f"http://h/{i}\n" if i % 5 else None, h, "z") for i, h in enumerate(htmls)], "page_id long, url string, html string, payload string")
    files = warc.archive_pages(spark, pages)
    sizes = {tuple(r) for r in files.collect()}
    assert sum(size for _, size in sizes) > 60_000
    by_id = {i * 7 % 71: (h or "").encode() for i, h in enumerate(htmls)}
    first = {}
    for page in sorted(by_id):
        if len(by_id[page]) >= 100:
            first.setdefault(by_id[page], page)
    for range_bytes in (1000, 1 << 25):
        found = warc.read_archives(files, range_bytes).collect()
        assert sorted(r["record_id"] for r in found) == sorted(f"urn:page:{i}" for i in by_id)
        for r in found:
            page = int(r["record_id"].split(":")[-1])
            body, original = by_id[page], first.get(by_id[page], page)
            assert r["payload_digest"] == hashlib.sha256(body).hexdigest() and r["payload_bytes"] == len(body)
            assert r["record_type"] == ("response" if original == page else "revisit")
            assert r["refers_to"] == (None if original == page else f"urn:page:{original}")
            assert r["payload"] == (body if original == page else None)
    path = next(p for p, size in sizes if size).removeprefix("file:")
    with gzip.open(path) as file:  # any reader of gzip files can read an archive
        assert file.read(5) == b"WARC/"


def test_no_pages(spark):
    files = warc.archive_pages(spark, spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_archives(files).count() == 0


def test_conversations_survive_formatting(spark):
    rng = random.Random(4)
    # Made-up turns that imitate the template's control strings.
    bits = ["<s>", "</s>", "[INST]", "[/INST]", "<", "\\", "s>", "/s>", "<\\s>", "[\\\\INST]", "é", "\n", "hi", "\U0001f600", "INST]", "["]
    rows = [(c, t, rng.choice(["user", "assistant", None, "<s>\n"]), rng.choice([None, "".join(rng.choices(bits, k=rng.randrange(12)))])) for c in range(80) for t in range(rng.randrange(1, 6))]
    rows += rows[:10] + [(None, 0, "user", "lost"), (99, None, "user", "first"), (99, 0, "assistant", "x" * 100_000)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    found = {r["conv_id"]: r for r in chat_format.format_conversations(table).collect()}
    expected = {}
    for conv, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, (r[3] or "").encode())):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert {c: chat_format.parse(r["formatted"]) for c, r in found.items()} == expected
    for conv, row in found.items():
        losses = [chat_format.unescape(row["formatted"][a:b]) for a, b in row["loss_spans"]]
        assert losses == [text for role, text in expected[conv] if role == "assistant"]
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_a_long_conversation_continues_over_parts(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        rows = [(1, t, "user", str(t)) for t in range(35)] + [(0, 0, "user", "a")]
        table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
        found = sorted(r for r in chat_format.format_conversations(table).collect() if r["conv_id"] == 1)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r["part"] for r in found] == list(range(len(found))) and len(found) > 2
    assert [text for r in found for _, text in chat_format.parse(r["formatted"])] == [str(t) for t in range(35)]
