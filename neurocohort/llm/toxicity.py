"""A small recurrent network that marks toxic documents.

A text is read as overlapping windows of words, from first to last. Each word enters
the network twice: as itself and as the sum of its character sequences, so
that unseen forms of a known insult are recognised. Two gated recurrent
layers read the window forwards and backwards, attention pools their states,
and the most toxic window decides. Words and character sequences are hashed
into tables of fixed size, which bounds the model for any corpus.

The network is trained in numpy on a bounded sample of labelled documents and
sent to the executors, which score the corpus in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, STEP = 24, 12  # words in a window, and from one to the next unless said otherwise
BUCKETS, WIDTH, HIDDEN = 1 << 14, 8, 8
SEQUENCES = (3, 4, 5)  # lengths, in bytes, of the character sequences of a word
CHUNK = 1024  # windows that go through the network together
WORDS = 1 << 13  # different words whose characters are looked up together
TEXTS, TEXT_BYTES = 1000, 1 << 22  # texts that are scored together, and their bytes unless one text alone has more

_TO_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_POWERS = np.power(np.uint64(0x9E3779B97F4A7C15), np.arange(1 << 12, dtype=np.uint64))


class Vocabulary:
    """The different words of some texts, and each text as a list of their numbers; 0 is no word."""

    def __init__(self, texts: Sequence[bytes | None]):
        numbers: dict[bytes, int] = {b"": 0}
        add = numbers.setdefault
        self.texts = [
            np.array([add(word, len(numbers)) for word in (text or b"").translate(_TO_WORDS).split()], np.int32) for text in texts
        ]
        self.words = list(numbers)

    def windows(self, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
        """(n, WINDOW) word numbers of all windows, and the index of each text's first window."""
        tables, first = [], [0]
        for words in self.texts:
            if len(words) < WINDOW:
                words = np.concatenate([words, np.zeros(WINDOW - len(words), np.int32)])
            starts = np.arange(0, len(words) - WINDOW + step, step)
            starts[-1] = len(words) - WINDOW
            tables.append(words[starts[:, None] + np.arange(WINDOW)])
            first.append(first[-1] + len(starts))
        return np.concatenate(tables) if tables else np.zeros((0, WINDOW), np.int32), np.array(first[:-1], np.int64)

    def inputs(self, start: int = 0, end: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word bucket of each word numbered so; the buckets of all character sequences; where each word's begin among them."""
        words = self.words[start:end]
        data = np.frombuffer(b"".join(b"<%b>" % word for word in words), np.uint8).astype(np.uint64) + np.uint64(1)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        ends = np.cumsum(sizes)
        starts = ends - sizes
        place = np.arange(len(data)) - np.repeat(starts, sizes)
        word = np.add.reduceat(data * _POWERS[place % len(_POWERS)], starts)
        left = np.repeat(ends, sizes) - np.arange(len(data))  # bytes from here to the end of the word
        hashes, owners = [], []
        code = np.zeros(len(data), np.uint64)
        for n in range(1, max(SEQUENCES) + 1):
            code[: max(0, len(data) - n + 1)] += data[n - 1 :] * _POWERS[n]
            if n in SEQUENCES:
                at = np.flatnonzero(left >= n)
                hashes.append(code[at] * np.uint64(2 * n + 1))
                owners.append(at)
        order = np.argsort(np.concatenate(owners), kind="stable")
        owner = np.repeat(np.arange(len(words)), sizes)[np.concatenate(owners)[order]]
        return _bucket(word), _bucket(np.concatenate(hashes)[order]), np.searchsorted(owner, np.arange(len(words) + 1))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)


def _sums(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows, scaled by the root of their number; ``starts`` has one entry more than the sums."""
    counts = np.diff(starts)
    total = np.zeros((len(counts), rows.shape[1]), np.float32)
    filled = counts > 0
    if filled.any():
        total[filled] = np.add.reduceat(rows, starts[:-1][filled])
    return total / np.sqrt(np.maximum(counts, 1))[:, None].astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """Weights by name; see :meth:`fresh` for their shapes."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(seed: int) -> Network:
        random = np.random.default_rng(seed)
        draw = lambda *shape, by=1.0: (random.normal(size=shape) * by).astype(np.float32)
        return Network({
            "words": draw(BUCKETS, WIDTH, by=0.1),
            "characters": draw(BUCKETS, WIDTH, by=0.3),
            "input": draw(2 * WIDTH, 6 * HIDDEN, by=(2 * WIDTH) ** -0.5),  # both directions: update, reset, candidate
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "forward": draw(HIDDEN, 3 * HIDDEN, by=HIDDEN**-0.5),
            "backward": draw(HIDDEN, 3 * HIDDEN, by=HIDDEN**-0.5),
            "attention": draw(2 * HIDDEN, by=0.5),
            "output": draw(2 * HIDDEN, by=0.5),
            "offset": np.full(1, -1.0, np.float32),
        })

    def word_inputs(self, inputs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's features, and what they add to the gates of both directions."""
        word, sequences, starts = inputs
        features = np.concatenate([self.weights["words"][word], _sums(self.weights["characters"][sequences], starts)], axis=1)
        return features, features @ self.weights["input"] + self.weights["bias"]

    def read(self, gates: np.ndarray, windows: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits of windows, with the states and attention behind them; ``keep`` gets what training needs of each step."""
        states = np.empty((WINDOW, len(windows), 2 * HIDDEN), np.float32)
        for side, name in enumerate(("forward", "backward")):
            h, recurrent = np.zeros((len(windows), HIDDEN), np.float32), self.weights[name]
            own = np.ascontiguousarray(gates[:, 3 * HIDDEN * side : 3 * HIDDEN * (side + 1)])
            for at in range(WINDOW) if side == 0 else range(WINDOW - 1, -1, -1):
                given, past = own[windows[:, at]], h @ recurrent
                switch = _sigmoid(given[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
                update, reset = switch[:, :HIDDEN], switch[:, HIDDEN:]
                new = np.tanh(given[:, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
                if keep is not None:
                    keep.append((side, at, h, past[:, 2 * HIDDEN :], update, reset, new))
                h = h + update * (new - h)
                states[at, :, HIDDEN * side : HIDDEN * (side + 1)] = h
        weight = np.exp(states @ self.weights["attention"])
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnd->nd", weight, states)
        return pooled @ self.weights["output"] + self.weights["offset"], states, weight

    def logits(self, texts: Vocabulary, step: int = STEP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The logits of all windows of all texts, the windows, and the index of each text's first."""
        windows, first = texts.windows(step)
        gates = np.empty((len(texts.words), 6 * HIDDEN), np.float32)
        for i in range(0, len(gates), WORDS):
            gates[i : i + WORDS] = self.word_inputs(texts.inputs(i, i + WORDS))[1]
        parts = [self.read(gates, windows[i : i + CHUNK])[0] for i in range(0, len(windows), CHUNK)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32), windows, first

    def score(self, texts: Sequence[bytes | None], step: int = STEP) -> np.ndarray:
        """The probability that each text is toxic: that of its most toxic window."""
        if not len(texts):
            return np.zeros(0)
        logits, _, first = self.logits(Vocabulary(texts), step)
        return 1 / (1 + np.exp(-np.maximum.reduceat(logits, first).astype(np.float64)))

    def gradients(self, inputs: tuple, windows: np.ndarray, share: np.ndarray) -> dict[str, np.ndarray]:
        """Of the sum of the windows' logits, each times its ``share``."""
        w, steps = self.weights, []
        features, gates = self.word_inputs(inputs)
        _, states, weight = self.read(gates, windows, steps)
        pooled = np.einsum("tn,tnd->nd", weight, states)
        to_pooled = share[:, None] * w["output"]
        to_energy = weight * ((states - pooled) * to_pooled).sum(axis=2)
        to_states = weight[:, :, None] * to_pooled + to_energy[:, :, None] * w["attention"]
        found = {"output": share @ pooled, "offset": share.sum(keepdims=True), "attention": np.einsum("tn,tnd->d", to_energy, states)}
        to_gates = np.zeros_like(gates)
        to_h = np.zeros((2, len(windows), HIDDEN), np.float32)
        found |= {name: np.zeros_like(w[name]) for name in ("forward", "backward")}
        for side, at, h, past, update, reset, new in reversed(steps):
            name = ("forward", "backward")[side]
            down = to_h[side] + to_states[at, :, HIDDEN * side : HIDDEN * (side + 1)]
            to_new = down * update * (1 - new * new)
            to_update = down * (new - h) * update * (1 - update)
            to_reset = to_new * past * reset * (1 - reset)
            to_past = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            found[name] += h.T @ to_past
            to_h[side] = down * (1 - update) + to_past @ w[name].T
            np.add.at(to_gates[:, 3 * HIDDEN * side : 3 * HIDDEN * (side + 1)], windows[:, at], np.concatenate([to_update, to_reset, to_new], axis=1))
        used = np.flatnonzero(to_gates.any(axis=1))
        found["input"], found["bias"] = features[used].T @ to_gates[used], to_gates.sum(axis=0)
        to_features = to_gates[used] @ w["input"].T
        word, sequences, starts = inputs
        found |= {name: np.zeros_like(w[name]) for name in ("words", "characters")}
        np.add.at(found["words"], word[used], to_features[:, :WIDTH])
        counts = np.diff(starts)[used]
        at = np.repeat(starts[used] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        each = to_features[:, WIDTH:] / np.sqrt(np.maximum(counts, 1))[:, None]
        np.add.at(found["characters"], sequences[at], np.repeat(each, counts, axis=0))
        return found


def train(texts: Sequence[bytes | None], toxic: Sequence[bool], steps: int = 450, batch: int = 32, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit a network to labelled texts.

    Only texts are labelled, not windows, so each text's most toxic windows at
    the time stand for it. Steps follow Adam with a falling rate. Without any
    text, the network rates all alike, at the share of toxic ones it starts from.
    """
    network, random = Network.fresh(seed), np.random.default_rng(seed)
    if not len(texts):
        network.weights["output"][:] = 0
        return network
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    truth = np.asarray(toxic, np.float32)
    order = np.concatenate([random.permutation(len(texts)) for _ in range(-(-steps * batch // len(texts)))])
    for step in range(1, steps + 1):
        chosen = order[(step - 1) * batch : step * batch]
        part = Vocabulary([texts[i] for i in chosen])
        logits, windows, first = network.logits(part)
        owner = np.repeat(np.arange(len(chosen)), np.diff(np.append(first, len(windows))))
        top = np.maximum.reduceat(logits, first)
        weight = np.exp(logits - top[owner])
        weight /= np.add.reduceat(weight, first)[owner]
        error = (_sigmoid(top) - truth[chosen]) / len(chosen)
        used = np.flatnonzero(weight > 0.02)
        slopes = network.gradients(part.inputs(), windows[used], (error[owner] * weight)[used])
        speed = rate * (1 - step / (steps + 1)) * min(1, step / 20)
        for name, slope in slopes.items():
            slow, fast = moments[name]
            slow += 0.1 * (slope - slow)
            fast += 0.01 * (slope * slope - fast)
            network.weights[name] -= speed * (slow / (1 - 0.9**step)) / (np.sqrt(fast / (1 - 0.99**step)) + 1e-6)
    return network


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str, text_col: str, label_col: str, seed: int, most: tuple[int, int]) -> tuple[list, list]:
    """Texts and labels of at most ``most`` toxic and clean documents, drawn by a seeded hash of the id."""
    known = labels.where(learn).select(F.col(id_col).cast("long").alias("_id"), (F.col(label_col) == 1).alias("_toxic"))
    order = (F.xxhash64(F.lit(seed), "_id"), F.col("_id"))
    chosen = known.where("_toxic").orderBy(*order).limit(most[0]).unionByName(known.where("not _toxic").orderBy(*order).limit(most[1]))
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
    found = rows.select("_id", F.col(text_col).cast("binary").alias("_text"), "_toxic").toArrow().sort_by("_id")
    return found["_text"].to_pylist(), found["_toxic"].to_pylist()


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in groups that are scored together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, min(at + TEXTS, int(np.searchsorted(ends, before + TEXT_BYTES, "right"))))
        yield texts[at:end]
        at = end


def score_documents(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text", step: int = STEP) -> DataFrame:
    """(id, score) of every row: the probability of being toxic.

    Windows begin every ``step`` words, and one ends each text; with 1, every
    sequence of so many words is scored, at several times the cost. A null text
    is scored as an empty one, repeated rows alike. An empty table gives an
    empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(texts.to_pylist(), step) for texts in _groups(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, score double")


def fit(docs: DataFrame, labels: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", seed: int = 0, most: tuple[int, int] = (1200, 2400)) -> Network:
    """Train on at most so many toxic and clean documents in ``labels`` for which ``learn`` (a condition on ``labels``) holds.

    Rows with a null label count as not labelled. Without any labelled row the
    network rates every text alike, at 0.27.
    """
    labels = labels.where(F.col(label_col).isNotNull())
    texts, toxic = labelled_sample(docs, labels, F.lit(True) if learn is None else learn, id_col, text_col, label_col, seed, most)
    return train(texts, toxic, seed=seed)
