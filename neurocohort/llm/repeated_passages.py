"""Removing passages that an earlier document already has, by suffix trees over the whole corpus.

A suffix tree has a node for every sequence of words that occurs twice. One
tree over a corpus fits no machine, so its suffixes are split by the words that
they begin with, into groups that each give one subtree. Such a prefix has
seven words. Those that begin too many suffixes are lengthened word by word,
until each begins only a small share.

Not every suffix is needed. A window of so many consecutive words as make a
repeat is looked up through one of the suffixes that begin in it: the one whose
prefix has the smallest hash. Equal windows choose alike, so they meet in one
subtree. Their common part from there on is a deep node of it, and the words
before decide how far the repeat reaches to the left. Windows that follow each
other and choose the same suffix travel together as one fragment.

First only the places and prefixes of fragments are sent. A prefix that one
document alone has begins no repeat, which leaves a small part of the corpus
whose words are sent and sorted. A task then walks through its subtree in order
and remembers only the nodes on the path to where it is. Of equal fragments in
texts that are read together, one is sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurocohort.session import materialize

PREFIX = 7  # words that a suffix is grouped by, unless too many share them
LONG = 64  # bytes
PIECE = 1 << 22  # bytes of text that are searched at once, besides a single longer text
COMMON = 16  # a prefix is counted in a piece that has it so often
GROUP = 200_000  # suffixes that may share a prefix, or
SHARE = 5000  # one in so many, if that is more; so no more than this many prefixes of a length are lengthened

FRAGMENT = "prefix long, doc long, place long, windows int, ahead int"
_NONE = np.uint64(2**64 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks of the first n bytes of eight
_SLOT_BITS = 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])  # what bytes.split() takes as white space


def _mix(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    mixed = (one ^ (one >> np.uint64(32))) * _ODD + other
    return mixed ^ (mixed >> np.uint64(29))


def _runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive hashes."""
    if n == 1 or len(hashes) < n:
        return hashes if n == 1 else hashes[:0]
    half = _runs(hashes, n // 2)
    both = _mix(half[: len(half) - n // 2], half[n // 2 :])
    return _mix(both[: len(hashes) - n + 1], hashes[n - 1 :]) if n % 2 else both


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, one after the other, and the number of words of each text.

    Eight bytes of each word are read at a time, and longer words than
    ``LONG`` bytes are hashed one by one.
    """
    joined = b" ".join([*texts, bytes(8)])
    data = np.frombuffer(joined, np.uint8)[:-8]
    inside = np.concatenate([[False], ~_SPACE[data]])
    starts, stops = np.flatnonzero(inside[1:] > inside[:-1]), np.flatnonzero(inside[1:] < inside[:-1])
    eights = np.ndarray(len(data), "<u8", joined, strides=(1,))  # those that begin at each byte
    size = stops - starts
    hashes = _mix((eights[starts] & _FIRST[np.minimum(size, 8)]), size.astype(np.uint64))
    for done in range(8, LONG, 8):
        more = np.flatnonzero(size > done)
        if not len(more):
            break
        hashes[more] = _mix(hashes[more], eights[starts[more] + done] & _FIRST[np.minimum(size[more] - done, 8)])
    for at in np.flatnonzero(size > LONG).tolist():
        hashes[at] = xxhash.xxh64_intdigest(joined[starts[at] : stops[at]])
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """(ids, texts, checksums) of texts that are searched together, in the order of their ids."""
    for batch in batches:
        ids, checksums = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
        order, texts = np.argsort(ids, kind="stable"), batch.column(1)
        start, held, piece = 0, 0, []
        for at, row in enumerate(order.tolist()):
            text = texts[row].as_py()
            piece.append(text)
            held += len(text)
            if held > PIECE or at == len(order) - 1:
                chosen = order[start : at + 1]
                yield ids[chosen], piece, checksums[chosen]
                start, held, piece = at + 1, 0, []


class Suffixes:
    """The suffixes of some texts, whose words stand one after the other, with a hash and the length of each one's prefix."""

    def __init__(self, texts: list[bytes], window: int, common: Callable[[int, np.ndarray], np.ndarray]):
        """``common(length, hashes)`` marks the prefixes of a length that have to be longer."""
        self.hashes, sizes = word_hashes(texts)
        n = len(self.hashes)
        self.window, self.first = window, np.cumsum(sizes) - sizes
        self.left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)
        length = min(PREFIX, window)
        runs = _runs(self.hashes, length)
        self.prefix, self.length = np.full(n, _NONE), np.full(n, length, np.int8)
        self.prefix[: len(runs)] = runs
        self.prefix[self.left < length] = _NONE  # the text ends before the prefix does
        at = np.flatnonzero(self.left >= length)
        while length < window and len(at := at[common(length, self.prefix[at])]):
            known, fits = self.prefix[at], self.left[at] > length
            self.prefix[at] = _NONE
            at = at[fits]
            self.prefix[at] = _mix(known[fits], self.hashes[at + length])
            length += 1
            self.length[at] = length

    def fragments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, start, windows, ahead): windows in a row that choose the suffix ``ahead`` words after the first one's start."""
        n = max(len(self.left) - self.window + 1, 0)
        best, ahead = np.full(n, _NONE), np.zeros(n, np.int8)
        shortest = min(PREFIX, self.window)
        longer = np.flatnonzero(self.length > shortest)
        for at in range(self.window - shortest + 1):
            prefix = self.prefix[at : at + n]
            late = longer[self.length[longer] > self.window - at] - at
            if len(late):
                prefix = prefix.copy()
                prefix[late[(late >= 0) & (late < n)]] = _NONE
            np.copyto(ahead, at, where=prefix < best)
            best = np.minimum(best, prefix)
        starts = np.flatnonzero(self.left[:n] >= self.window)
        chosen = starts + ahead[starts]
        new = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        text = np.searchsorted(self.first, starts[new], side="right") - 1
        return text, starts[new], np.diff(new, append=len(starts)), chosen[new] - starts[new]


def common_prefixes(texts: DataFrame, window: int) -> dict[int, np.ndarray]:
    """By length, the hashes of prefixes that begin too many suffixes for one group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts, _ in _pieces(batches):
            found: list[tuple[int, np.ndarray, np.ndarray]] = []

            def often(length: int, hashes: np.ndarray) -> np.ndarray:
                slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
                marked = np.bincount(slots, minlength=1 << _SLOT_BITS)[slots] >= COMMON
                values, counts = np.unique(hashes[marked], return_counts=True)
                found.append((length, values, counts))
                return marked

            suffixes = Suffixes(texts, window, often)
            found.append((0, np.zeros(1, np.uint64), np.array([len(suffixes.hashes)])))
            lengths = np.repeat([length for length, *_ in found], [len(values) for _, values, _ in found])
            columns = [lengths, np.concatenate([f[1] for f in found]).view(np.int64), np.concatenate([f[2] for f in found])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["length", "prefix", "n"])

    counts = texts.mapInArrow(count, "length long, prefix long, n long").groupBy("length", "prefix").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "prefix-counts")
    total = counts.where("length = 0").agg(F.sum("n")).first()[0] or 0
    common = counts.where((F.col("length") > 0) & (F.col("n") > max(GROUP, total // SHARE))).toArrow()
    lengths, hashes = common["length"].to_numpy(), common["prefix"].to_numpy().view(np.uint64)
    return {int(length): np.sort(hashes[lengths == length]) for length in set(lengths)}


def _choose(window: int, common: dict[int, np.ndarray]):
    """The fragments of texts, without words. One that an earlier text of its piece has is a repeat, which ``ahead`` -1 tells."""
    marked = lambda length, hashes: np.isin(hashes, common[length]) if length in common else np.zeros(len(hashes), bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, checksums in _pieces(batches):
            suffixes = Suffixes(texts, window, marked)
            text, start, windows, ahead = suffixes.fragments()
            whole = _runs(suffixes.hashes, window)
            one, two = whole[start], whole[start + windows - 1]
            order = np.lexsort((two, one, windows))
            differs = np.ones(len(order), bool)
            differs[1:] = np.any([np.diff(x[order]) != 0 for x in (one, two, windows)], axis=0)
            earliest = np.empty(len(order), np.int64)
            earliest[order] = ids[text[order[np.flatnonzero(differs)]]][np.cumsum(differs) - 1]
            repeat = earliest != ids[text]
            prefix = suffixes.prefix[start + ahead]
            prefix[repeat] = one[repeat] + start[repeat].astype(np.uint64)
            place = (checksums[text] << 32) + start - suffixes.first[text]
            columns = [prefix.view(np.int64), ids[text], place, windows.astype(np.int32), np.where(repeat, -1, ahead).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["prefix", "doc", "place", "windows", "ahead"])

    return run


def _places(lists: pa.ListArray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The fields of all structs in some lists, and how many each list has."""
    rows = lists.flatten()
    fields = {field.name: rows.field(i).to_numpy(zero_copy_only=False) for i, field in enumerate(rows.type)}
    return fields, lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)


def _cut(window: int):
    """The words of chosen fragments: those from the suffix on, and those before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, counts = _places(batch.column(2))
            start = places["place"] & 0xFFFFFFFF
            middle, stop = start + places["ahead"], start + places["windows"] + window - 1
            after, before, at = [], [], 0
            for text, count in zip(batch.column(1), counts.tolist()):
                words = text.as_py().split()
                for a, b, c in zip(*(x[at : at + count].tolist() for x in (start, middle, stop))):
                    after.append(b" ".join(words[b:c]) + b" ")
                    before.append(b" ".join([*words[a:b], b""]))
                at += count
            doc = np.repeat(batch.column(0).to_numpy(), counts)
            columns = [places["prefix"], doc, places["place"], places["windows"], places["ahead"], pa.array(after, pa.binary()), pa.array(before, pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["prefix", "doc", "place", "windows", "ahead", "text", "before"])

    return run


def _shared(one: list[bytes], other: list[bytes]) -> int:
    """How many words two suffixes have in common at their start."""
    for at, (a, b) in enumerate(zip(one, other)):
        if a != b:
            return at
    return min(len(one), len(other))


def _walk(window: int):
    """Go through sorted suffixes as through their tree, and tell the windows that a smaller id has too.

    ``nodes[depth]`` is the node of that depth on the current path. It knows,
    for each text before the suffix that makes up a whole window, the smallest
    id so far and where that one has it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes: list[dict] = [{} for _ in range(window + 1)]
        found: list[tuple[int, int, int]] = []
        last, shared = None, 0

        def visit(row: tuple, before: int, after: int) -> None:
            doc, place, windows, ahead, words, text = row
            for depth in range(before + 1, window + 1):
                if nodes[depth]:
                    nodes[depth] = {}
            repeated = 0
            for at in range(min(windows, ahead - window + max(before, after) + 1)):
                node = nodes[window - ahead + at]
                known = node.get(text)
                if known and known[0] < doc:
                    repeated += 1
                else:
                    if known and known[0] == doc:
                        known[1].append(place + at)
                    else:
                        if known:
                            found.extend((known[0], p, 1) for p in known[1])
                        node[text] = (doc, [place + at])
                    if repeated:
                        found.append((doc, place + at - repeated, repeated))
                        repeated = 0
                text = text[text.find(b" ") + 1 :]
            if repeated:
                found.append((doc, place + at + 1 - repeated, repeated))

        def told() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), ()))]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["doc", "place", "windows"])

        for batch in batches:
            for doc, place, windows, ahead, text, before in zip(*(column.to_pylist() for column in batch.columns)):
                row = (doc, place, windows, ahead, text.split(), before)
                common = _shared(last[4], row[4]) if last else 0
                if last:
                    visit(last, shared, common)
                last, shared = row, common
            yield told()
        if last:
            visit(last, shared, 0)
            yield told()

    return run


def _checksum(text: str) -> Column:
    return F.crc32(text).bitwiseAND(F.lit(2**31 - 1))


def _with_texts(docs: DataFrame, places: DataFrame, *columns: str) -> DataFrame:
    """(id, text, places) of every row of ``docs``, with those rows of ``places`` that lie in its text, or null."""
    places = places.groupBy(F.col("doc").alias("_doc"), F.shiftright("place", 32).alias("_checksum")).agg(F.collect_list(F.struct(*columns)).alias("places"))
    return docs.join(places, (F.col("id") == F.col("_doc")) & (_checksum("text") == F.col("_checksum")), "left").select("id", "text", "places")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc, place, windows): runs of windows in a text that begin in a text with a smaller id too.

    ``docs`` has the columns id and text. ``place`` is the number of words
    before the first window, plus 2^32 times the text's checksum, which tells
    texts with the same id apart.
    """
    texts = docs.where("id is not null and text is not null").withColumn("checksum", _checksum("text"))
    fragments = texts.mapInArrow(_choose(window, common_prefixes(texts, window)), FRAGMENT)
    same = Window.partitionBy("prefix")
    fragments = fragments.withColumn("others", F.min("doc").over(same) < F.max("doc").over(same))
    fragments = materialize(fragments.where("others or ahead < 0").drop("others"), "repeated-prefixes")

    chosen = _with_texts(docs, fragments.where("ahead >= 0"), "prefix", "place", "windows", "ahead").where("places is not null")
    cut = chosen.mapInArrow(_cut(window), FRAGMENT + ", text binary, before binary")
    ordered = cut.repartition("prefix").sortWithinPartitions("text").drop("prefix")
    found = ordered.mapInArrow(_walk(window), "doc long, place long, windows long")
    return found.unionByName(fragments.where("ahead < 0").select("doc", "place", F.col("windows").cast("long")))


def _without(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, lengths = _places(batch.column(2))
            start = places["place"] & 0xFFFFFFFF
            stop, at = start + places["windows"] + window - 1, 0
            counts, kept = [], []
            for text, length in zip(batch.column(1), lengths.tolist()):
                words, stays, done = (text.as_py() or b"").split(), [], 0
                for a, b in sorted(zip(start[at : at + length].tolist(), stop[at : at + length].tolist())):
                    stays += words[done:a]
                    done = max(done, b)
                stays += words[done:]
                at += length
                counts.append((len(words), len(words) - len(stays)))
                kept.append(b" ".join(stays))
            total, removed = zip(*counts) if counts else ((), ())
            columns = [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])

    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """(id, n_words, n_removed, kept) of every row: its text without passages that a smaller id has.

    A passage is a run of ``window`` words or more, split at ASCII white space
    and compared exactly; ``kept`` joins the words that are left by spaces.
    Repeats are judged on the texts as given, so the smallest id keeps its
    passage even if that document has others removed. Repeats within one
    document stay, and so do those among rows with the same id. Null and empty
    texts have no words. Rows without an id keep all words, and take none from
    others. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    repeated = materialize(repeated_windows(texts, window), "repeated-windows")
    return _with_texts(texts, repeated, "place", "windows").mapInArrow(_without(window), "id long, n_words long, n_removed long, kept string")
