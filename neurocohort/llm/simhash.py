"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits are linked, and linked
documents form groups. Candidates come from the pigeonring principle: cut the
fingerprint into ``max_bits + 1`` segments laid out as a ring. If two
fingerprints differ in at most ``max_bits`` bits, there is a segment from which
every run of consecutive segments stays within its proportional budget: no
difference in the first, at most one in the first two, at most two in the first
three, and so on. So the first segment is equal, one half of the second is
equal, and one third of the third is equal. Those bits together make a bucket
key, long enough that unrelated fingerprints rarely meet; the budgets of the
whole chain are then checked before the full distance.

Equal fingerprints are merged before any bucket is built. A large bucket is cut
into blocks, and every pair of blocks becomes a group of its own. Inside a group
the links kept are a spanning forest, not all pairs, so n fingerprints yield
fewer than n links and lose no connection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurocohort.llm.components import connected_components, join_heavy
from neurocohort.session import materialize

SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once
BUCKET = 1 << 13  # fingerprints of a bucket in one block
MANY = 1_000_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned SimHash of a text; 0 if it has no words.

    ASCII letters are lower-cased and words are split at ASCII white space, as
    ``bytes.lower`` and ``bytes.split`` do. A bit is set if it is set in more
    than half of all shingle hashes, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    counts = np.zeros(64, np.int64)
    hashed = xxhash.xxh64_intdigest
    for at in range(0, len(last), BLOCK):
        spans = zip(first[at : at + BLOCK], last[at : at + BLOCK])
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every row, the fingerprint as a signed 64-bit number; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _bits(start: int, stop: int) -> int:
    return (1 << stop) - (1 << start)


def _parts(start: int, stop: int, n: int) -> list[int]:
    cuts = [start + (stop - start) * i // n for i in range(n + 1)]
    return [_bits(a, b) for a, b in zip(cuts, cuts[1:])]


def segment_masks(max_bits: int) -> list[int]:
    """The segments of the ring, as bit masks from the lowest bits up."""
    return _parts(0, 64, max_bits + 1)


def bucket_masks(max_bits: int) -> list[int]:
    """Masks such that fingerprints within ``max_bits`` bits agree under one of them."""
    n = max_bits + 1
    cuts = [64 * i // n for i in range(n + 1)]
    masks = []
    for i in range(n):
        seconds = _parts(cuts[(i + 1) % n], cuts[(i + 1) % n + 1], 2) if n > 1 else [0]
        thirds = _parts(cuts[(i + 2) % n], cuts[(i + 2) % n + 1], 3) if n > 2 else [0]
        masks += [_bits(cuts[i], cuts[i + 1]) | s | t for s in seconds for t in thirds]
    return masks


def within(one: np.ndarray | np.uint64, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs differ in at most ``max_bits`` bits, looking at chains of segments first."""
    differing = one ^ other
    parts = [np.bitwise_count(differing & np.uint64(m)).astype(np.int8) for m in segment_masks(max_bits)]
    chained = np.zeros(differing.shape, bool)
    for start in range(len(parts)):
        total, holds = np.zeros(differing.shape, np.int8), np.ones(differing.shape, bool)
        for length in range(len(parts)):
            total = total + parts[(start + length) % len(parts)]
            holds &= total <= length * max_bits // max(max_bits, 1)
        chained |= holds
    close = np.zeros(differing.shape, bool)
    close[chained] = np.bitwise_count(differing[chained]) <= max_bits
    return close


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (child, parent) of a spanning forest of the links among distinct fingerprints.

    Each fingerprint is compared only with those that no link has reached yet.
    """
    rest, queue = np.arange(len(values)), []
    children, parents = [], []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        near = within(values[at], values[rest], max_bits)
        found, rest = rest[near], rest[~near]
        children.append(found)
        parents.append(np.full(len(found), at))
        queue.extend(found)
    empty = [np.empty(0, np.int64)]
    return np.concatenate(children or empty).astype(np.int64), np.concatenate(parents or empty).astype(np.int64)


def _bucket_links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            members = lists.flatten()
            values = members.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            ids = members.field("id").to_numpy(zero_copy_only=False)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            pairs = starts[sizes == 2]
            pairs = pairs[within(values[pairs], values[pairs + 1], max_bits)]
            left, right = [ids[pairs]], [ids[pairs + 1]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                child, parent = spanning_links(values[start : start + size], max_bits)
                left.append(ids[start + child])
                right.append(ids[start + parent])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], ["a", "b"])

    return run


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3, bucket: int = BUCKET
) -> DataFrame:
    """(id, fingerprint, component) of every row; component is the smallest id reachable by links.

    A text without words has fingerprint 0 and is linked like any other. Rows
    that repeat an id are kept and fall into one group if their texts do. An
    empty table gives an empty result; other columns of ``docs`` are not read.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    keys = F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) * (m >> 63))).alias("bits"))
        for i, m in enumerate(bucket_masks(max_bits))
    ])
    placed = classes.select(F.explode(keys).alias("key"), F.struct("fingerprint", "id").alias("member"))
    large = placed.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > bucket)
    large = materialize(large.select(F.col("key").alias("_key"), F.ceil(F.col("size") / bucket).cast("int").alias("blocks")), "large-buckets")
    if large.isEmpty():
        blocks = placed.withColumns({"one": F.lit(0), "two": F.lit(0)})
    else:
        block = F.pmod(F.xxhash64("member"), "blocks").cast("int")
        other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
        large = F.broadcast(large) if large.count() <= MANY else large  # so many large buckets are no hot keys
        blocks = placed.join(large, F.col("key") == F.col("_key"), "left").select("key", "member", F.coalesce(block, F.lit(0)).alias("block"), other.alias("other"))
        blocks = blocks.select("key", "member", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    buckets = (
        blocks.groupBy("key.mask", "key.bits", "one", "two")
        .agg(F.collect_list("member").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
    links = buckets.mapInArrow(_bucket_links(max_bits), "a long, b long")
    groups = connected_components(links, "a", "b")
    known = classes.join(groups, classes["id"] == groups["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component"), "n")
    return join_heavy(prints, known, "fingerprint", prints.count()).select("id", "fingerprint", "component")
