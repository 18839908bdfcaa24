"""Exact SentencePiece encoding and decoding with a byte-pair model, in linear time.

Byte-pair encoding repeatedly merges the best pair in a text. Its result can be
found without merging: every prefix of a text ends, in its own encoding, with
exactly one token, and a token can follow another only if merging the two alone
would leave both as they are. So one pass with an automaton over all tokens
fills a table of each prefix's last token, testing each match against the last
token of the prefix before it; the ids are then read from the end backwards.

A model never merges across the start of a word, so words are encoded on their
own and each worker remembers the ids of recent ones.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in tokens
LENGTH_BITS, LENGTH = 10, 1023  # an automaton match is a token id and, in the lowest bits, its length
DOCUMENTS = 1000  # encoded at once
REMEMBERED = 1 << 26  # bytes of words and their ids kept in each of two generations
ENTRY = 200  # bytes that a remembered word takes besides its text and ids
LONGEST = 100  # characters of a word that is remembered
PAIRS = 500_000  # pairs of tokens whose fit is remembered
PROBES = ["a  b", "  x\ty ", "ä一\U0001f600", "1\n2", " "]


class _Fits(dict):
    """Whether merging the characters of two tokens, given as matches, gives just these two.

    It does not if, at some time, parts on both sides of the border stand next
    to each other that merge before either is used up on its own side.
    """

    def __init__(self, rank: dict[str, int], right_edges: dict[int, list], left_edges: dict[int, list]):
        super().__init__()
        self._rank, self._right, self._left = rank, right_edges, left_edges

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) > PAIRS:
            self.clear()
        fit = self[pair] = not any(
            max(a_made, b_made) < min(a_used, b_used) and (rank := self._rank.get(a + b)) is not None and rank < a_used and rank <= b_used
            for a, a_made, a_used in self._right[pair[0]]
            for b, b_made, b_used in self._left[pair[1]]
        )
        return fit


class _Recent(dict):
    """Results of ``compute`` for recent words, in two generations: what the younger lacks may be in the older."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute, self._older, self._held = compute, {}, 0

    def __missing__(self, word: str) -> bytes:
        found = self._older.get(word)
        if found is None:
            found = self._compute(word)
        if len(word) > LONGEST:
            return found
        if self._held > REMEMBERED:
            self._older, self._held = dict(self), 0
            self.clear()
        self._held += ENTRY + 2 * len(word) + len(found)
        self[word] = found
        return found


class PieceModel:
    """Encodes and decodes with the vocabulary of one SentencePiece byte-pair model.

    Models must add a space before the text, keep white space as it is, fall
    back to bytes and have no token with a space after another character;
    others are refused with a ``ValueError``.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.end_id = library.eos_id()
        names = [library.id_to_piece(i) for i in ids]
        self._byte_ids = {int(names[i][3:5], 16): i for i in ids if library.is_byte(i)}
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self._ids = {names[i]: i for i in plain}
        self._scores = {names[i]: library.get_score(i) for i in plain}
        self._surface = [b""] * len(names)
        for byte, i in self._byte_ids.items():
            self._surface[i] = bytes([byte])
        for name, i in self._ids.items():
            self._surface[i] = name.replace(SPACE, " ").encode()
        if len(self._byte_ids) != 256 or any(re.search(f"[^{SPACE}]{SPACE}", name) for name in self._ids):
            raise ValueError("the model has no byte fallback, or tokens that go on after a word's end")
        self._words = self._word_pattern()
        self._prepare()
        self._recent = _Recent(self._ids_of)
        for text in PROBES:
            if self.encode(text).tolist() != library.encode(text):
                raise ValueError("the model normalises text in a way that this encoder does not")

    def _word_pattern(self) -> re.Pattern:
        """Splits a text where no token can join what stands on both sides.

        That is before every run of space marks, and between letters and other
        characters if no token of the model joins the two.
        """
        numbers = "".join(c for c in sorted(set().union(*self._ids)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
        letter, other = rf"[^\W\d_{numbers}]", rf"(?:[^\w{SPACE}]|[\d_{numbers}])"
        joined = re.compile(f"{letter}{other}|{other}{letter}")
        if any(joined.search(token) for token in self._ids):
            return re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        return re.compile(f"{SPACE}*{letter}+|{SPACE}*{other}+|{SPACE}+")

    def _prepare(self) -> None:
        """Rank the tokens and find, for each, its outer parts and when merging uses them up."""
        words = [t for t in self._ids if t.strip(SPACE)]
        order = sorted((t for t in words if len(t) > 1), key=lambda t: -self._scores[t])
        if len({self._scores[t] for t in order}) < len(order):
            raise ValueError("tokens with equal scores: their order of merging is not defined by the vocabulary")
        self._rank = {t: i for i, t in enumerate(order)}
        never = len(order)
        self._automaton = ahocorasick.Automaton()
        parts: dict[str, tuple[str, str]] = {}
        # For each token, from itself inwards: (part, rank at which it is made, rank at which it is used up).
        right_edges, left_edges = {}, {}
        for token in sorted([*words, SPACE], key=len):
            if len(token) > 1:
                merged, last = self._merge(token)
                if merged != [token]:
                    continue  # merging never arrives at this token
                parts[token] = last
            match = self._ids[token] << LENGTH_BITS | len(token)
            for side, edges in ((1, right_edges), (0, left_edges)):
                edge, part, used = [], token, never
                while True:
                    made = self._rank.get(part, -1)
                    edge.append((part, made, used))
                    if part not in parts:
                        break
                    part, used = parts[part][side], made
                edges[match] = edge
            self._automaton.add_word(token, match)
        self._automaton.make_automaton()
        self._fits = _Fits(self._rank, right_edges, left_edges)

    def _merge(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """Tokens and single characters by repeated merging, best score and then leftmost first; also the last merge."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        heap: list[tuple[float, int, int, str]] = []
        last = ("", "")

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (joined := parts[a] + parts[b]) in self._scores:
                heapq.heappush(heap, (-self._scores[joined], a, b, joined))

        for i in range(len(text) - 1):
            offer(i, i + 1)
        while heap:
            _, a, b, joined = heapq.heappop(heap)
            if parts[a] is None or parts[b] is None or parts[a] + parts[b] != joined or after[a] != b:
                continue
            last = (parts[a], parts[b])
            parts[a], parts[b], after[a] = joined, None, after[b]
            if after[b] < len(parts):
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [p for p in parts if p is not None], last

    def _word_ids(self, word: str) -> list[int]:
        """The ids of a word that starts with one space mark or none."""
        last, fits = [0] * len(word), self._fits  # 0: a character without a token
        for end, match in self._automaton.iter(word):
            if last[end]:
                continue
            start = end - (match & LENGTH)
            if start < 0 or not (left := last[start]) or fits[left, match]:
                last[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            match = last[end]
            ids += [match >> LENGTH_BITS] if match else [self._byte_ids[b] for b in reversed(word[end].encode())]
            end -= match & LENGTH or 1
        return ids[::-1]

    def _ids_of(self, word: str) -> bytes:
        if word.startswith(SPACE * 2):  # runs of spaces have tokens with equal scores: merge them directly
            tokens = self._merge(word)[0]
            ids = [i for t in tokens for i in ([self._ids[t]] if t in self._ids else [self._byte_ids[b] for b in t.encode()])]
        else:
            ids = self._word_ids(word)
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without an end id."""
        words = self._words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self._recent.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; control ids have none, and the space added before the text is taken off again."""
        data = b"".join(map(self._surface.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_model(model: bytes) -> PieceModel:
    """The model in a file's bytes; a worker prepares it once."""
    return PieceModel(model)


def encode_documents(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    add_end: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """(id, ids, decoded, carried) of every row: its token ids, and the text that they decode to.

    ``model_path`` is read on the machine that calls this and sent along with
    the tasks. A null text is encoded as an empty one, which has only the end
    id. ``carried`` is a struct of the columns named in ``carry``.
    """
    with open(model_path, "rb") as file:
        stored = docs.sparkSession.sparkContext.broadcast(file.read())
    carried = F.struct(*carry) if carry else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), carried.alias("carried"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(stored.value)
        end = np.array([model.end_id] if add_end else [], np.int32)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(at, DOCUMENTS)
                ids = [np.concatenate([model.encode(t.as_py() or ""), end]) for t in part.column(1)]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                decoded = pa.array([model.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, decoded, part.column(2)], ["id", "ids", "decoded", "carried"])

    carried_type = rows.schema["carried"].dataType.simpleString()
    return rows.mapInArrow(run, f"id long, ids array<int>, decoded string, carried {carried_type}")
