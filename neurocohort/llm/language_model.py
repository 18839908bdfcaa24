"""Bits per byte of texts under a language model that mixes context statistics.

The model predicts each byte bit by bit. For contexts of zero to five bytes, it
counts how often either bit followed in the training texts. Their predictions
meet in a logistic mixer whose weights are chosen by how well the longer
contexts are known, and a last table corrects the mixed probability by how it
turned out before. Both learn online, in one pass.

A prediction depends only on a byte and the five before it. So everything runs
on the different six-byte strings (grams) of the corpus, which are far fewer
than its bytes. They are a table of Spark, which grows with the corpus. Grams
whose contexts end in the same three bytes meet in one task, which so has the
exact counts of all their longer contexts; those of the shorter ones, of which
UTF-8 allows few, are sent to every task. The texts are stored in blocks. Each
gets the probabilities of its own grams by a join, and its texts sum them up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurocohort.session import materialize

ORDERS = range(6)  # bytes of context
SHORT = 3  # orders below this are counted for all tasks together
END = b"\xff"  # closes every text; UTF-8 never holds this byte
PAD = b"\0" * (len(ORDERS) - 1)  # stands before the start
FLUSH = 1 << 19  # different tokens a counting task holds before it passes them on
BLOCK = 1 << 25  # bytes of text after which a block ends
TOGETHER = 1 << 17  # grams that are predicted together, or more if their contexts end alike
FREQUENT = 300_000  # tokens whose counts are broadcast at most; the others are joined
PRIOR = 0.3  # added to the count of either bit
KNOWN = (0.5, 3.5, 30.5)  # how much an order has seen says whether it is unknown or how well it is known
GATES, STEPS, REACH = len(KNOWN) + 1, 25, 8.0  # steps of the correcting table, between logits of -REACH and REACH

_MIX = np.uint64(0x9E3779B97F4A7C15)


def grams_of(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts (and their ends) with the five before it, as numbers; and where each text starts."""
    data = np.frombuffer(PAD + (END + PAD).join(texts) + END, np.uint8).astype(np.uint64)
    grams = np.zeros(len(data) - len(PAD), np.uint64)
    for i in range(len(PAD) + 1):
        grams = grams << np.uint64(8) | data[i : i + len(grams)]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.cumsum(sizes) - sizes
    return grams[np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)) * len(PAD), sizes)], starts


def _ending(grams: np.ndarray, order: int) -> np.ndarray:
    """The last byte of each gram with the context of an order."""
    return grams & np.uint64((1 << 8 * (order + 1)) - 1)


def _bit(grams: np.ndarray, bit: int) -> np.ndarray:
    return (grams >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64)


def _groups(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers starts."""
    return np.flatnonzero(np.diff(ordered, prepend=ordered[:1] ^ np.uint64(1)))


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different grams in order, and the sum of each one's counts."""
    order = np.argsort(grams, kind="stable")
    starts = _groups(grams[order])
    return grams[order][starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def followed_by(endings: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """(9, n): how often each one's context was followed by a byte that shares the first 0 to 8 bits of its last."""
    order = np.argsort(endings, kind="stable")
    found = np.zeros((9, len(endings)), np.float32)
    for bits in range(9) if len(endings) else ():
        starts = _groups(endings[order] >> np.uint64(8 - bits))
        found[bits, order] = np.repeat(np.add.reduceat(counts[order], starts), np.diff(starts, append=len(order)))
    return found


def short_contexts(endings: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order below ``SHORT`` its different endings and what :func:`followed_by` finds for them."""
    tables = [_summed(_ending(endings, order), counts) for order in range(SHORT)]
    return [(different, followed_by(different, n)) for different, n in tables]


def context_counts(grams: np.ndarray, counts: np.ndarray, short: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """(order, 9, n): :func:`followed_by` for every order; ``grams`` has all that share the last ``SHORT`` bytes of context."""
    few = [found[:, np.searchsorted(different, _ending(grams, order))] for order, (different, found) in enumerate(short)]
    return np.stack([*few, *(followed_by(_ending(grams, order), counts) for order in ORDERS[SHORT:])])


def _logit(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + PRIOR) / (zeros + PRIOR)).astype(np.float32)


def _inputs(seen: np.ndarray, truth: np.ndarray, bit: int, own: int) -> tuple[np.ndarray, np.ndarray]:
    """Each order's logit that the bit is 1, and the gate that the three longest contexts choose.

    ``seen`` are context counts, from which ``own`` occurrences of the gram are taken back.
    """
    same, other = np.maximum(seen[:, bit + 1] - own, 0), seen[:, bit] - seen[:, bit + 1]
    gate = np.zeros(len(truth), np.int64)
    for total in (same + other)[-3:]:
        gate = gate * GATES + np.digitize(total, KNOWN)
    return _logit(other, same) * (2 * truth - 1).astype(np.float32), gate


@dataclass
class ContextModel:
    """``weights`` (gate, order); ``corrections`` (gate, step): logits."""

    weights: np.ndarray
    corrections: np.ndarray

    def log2_probabilities(self, grams: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Of each gram's last byte after the others, whose context counts are ``seen``."""
        total = np.zeros(len(grams))
        for bit in range(8):
            truth = _bit(grams, bit)
            logits, gate = _inputs(seen, truth, bit, own=0)
            mixed = np.einsum("on,no->n", logits, self.weights[gate])
            mixed = (mixed + self.corrections[gate, _step(mixed)]) / 2
            total -= np.logaddexp(0, np.where(truth == 1, -mixed, mixed)) / np.log(2)
        return total


def _step(logit: np.ndarray) -> np.ndarray:
    return np.clip((logit + REACH) * (STEPS / (2 * REACH)), 0, STEPS - 1).astype(np.int64)


def fresh_model() -> ContextModel:
    """Weights and corrections before training: every order counts the same, and nothing is corrected."""
    steps = np.tile((np.arange(STEPS) + 0.5) * (2 * REACH / STEPS) - REACH, (GATES**3, 1))
    return ContextModel(np.full((GATES**3, len(ORDERS)), 0.3, np.float32), steps.astype(np.float32))


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: packed rows (id, learned, text), and each gram with its number in training texts, which may be 0.

    Also the tokens of training texts with their numbers; the end of a text counts as a token, the empty one.
    """
    types = {"block": pa.int64(), "packed": pa.binary(), "gram": pa.int64(), "token": pa.binary(), "n": pa.int64()}
    tokens: Counter[bytes] = Counter()
    held: list[tuple[np.ndarray, np.ndarray]] = []
    block, size = TaskContext.get().partitionId() << 32, 0

    def rows(length: int, **given: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([given.get(name, pa.nulls(length, kind)) for name, kind in types.items()], list(types))

    def counted(last: bool) -> Iterator[pa.RecordBatch]:
        if tokens and (last or len(tokens) > FLUSH):
            yield rows(len(tokens), token=pa.array(list(tokens), pa.binary()), n=pa.array(list(tokens.values()), pa.int64()))
            tokens.clear()
        if held and (last or size > BLOCK or sum(len(x[0]) for x in held[1:]) > max(4 * FLUSH, len(held[0][0]))):
            held[:] = [_summed(*(np.concatenate(x) for x in zip(*held)))]
        if held and (last or size > BLOCK):
            grams, n = held.pop()
            yield rows(len(n), block=pa.array(np.full(len(n), block)), gram=pa.array(grams.view(np.int64)), n=pa.array(n))

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(part)
            yield rows(1, block=pa.array([block]), packed=pa.array([sink.getvalue().to_pybytes()], pa.binary()))
            texts: tuple[list[bytes], list[bytes]] = ([], [])
            for learned, text in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                texts[learned].append(text or b"")
            for text in texts[True]:
                tokens.update(text.lower().split())
            if texts[True]:
                tokens[b""] += len(texts[True])
            for learned in (False, True):
                if texts[learned]:
                    grams, n = np.unique(grams_of(texts[learned])[0], return_counts=True)
                    held.append((grams, n * learned))
                    size += sum(map(len, texts[learned]))
            yield from counted(last=False)
            if size > BLOCK:
                block, size = block + 1, 0
    yield from counted(last=True)


def _by_context(grams: DataFrame) -> DataFrame:
    """The rows of ``grams`` (gram, n) such that those whose contexts end in the same ``SHORT`` bytes follow each other in one task."""
    context = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    mixed = (context * F.lit(0x9E3779B1)).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))  # different for each, in no order of the alphabet
    return grams.select("gram", "n", mixed.alias("place")).repartition("place").sortWithinPartitions("place", "gram")


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams and counts of :func:`_by_context`, cut only where the ends of the contexts change."""
    held: list[tuple[np.ndarray, ...]] = []
    size, enough = 0, TOGETHER
    for batch in batches:
        held.append(tuple(c.to_numpy() for c in batch.columns))
        size += batch.num_rows
        if size > enough:
            grams, counts, places = (np.concatenate(x) for x in zip(*held))
            cut = np.flatnonzero(np.append(True, places != places[-1]))[-1]
            if cut:
                yield grams[:cut].view(np.uint64), counts[:cut]
            held, size = [(grams[cut:], counts[cut:], places[cut:])], size - cut
            enough = max(TOGETHER, 2 * size)
    if size:
        grams, counts, _ = (np.concatenate(x) for x in zip(*held))
        yield grams.view(np.uint64), counts


class _Learner:
    """One online pass of the mixer over grams, each as often as it occurs.

    Every occurrence is predicted as if it had not been counted itself.
    ``seen`` is how much each gate has seen, and ``followed`` for each gate and
    step the number of zeros and ones that followed.
    """

    def __init__(self) -> None:
        self.weights = fresh_model().weights.astype(np.float64)
        self.seen, self.followed = np.zeros(len(self.weights)), np.zeros((len(self.weights), STEPS, 2))
        self.number, self.random = 0, np.random.default_rng(0)

    def learn(self, grams: np.ndarray, counts: np.ndarray, seen: np.ndarray, batch: int = 8192) -> None:
        order = self.random.permutation(np.flatnonzero(counts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            mass, known = counts[chosen].astype(np.float64), seen[:, :, chosen]
            for bit in range(8):
                truth = _bit(grams[chosen], bit)
                logits, gate = _inputs(known, truth, bit, own=1)
                mixed = np.einsum("on,no->n", logits, self.weights[gate])
                np.add.at(self.followed, (gate, _step(mixed), truth), mass)
                error = mass * (truth - 1 / (1 + np.exp(-np.clip(mixed, -30, 30))))
                total = np.bincount(gate, mass, len(self.weights))
                slope = np.stack([np.bincount(gate, error * x, len(self.weights)) for x in logits], axis=1)
                self.weights += 0.3 / (1 + 0.05 * self.number) * slope / (total.sum() / len(self.weights) + total)[:, None]
                self.seen += total
            self.number += 1


def gram_probabilities(grams: DataFrame) -> DataFrame:
    """(gram, value): the log10 probability of each gram's last byte, by a model of the training texts.

    ``grams`` (gram, n) says how often each occurs in them; those to be predicted only have 0.
    """
    spark = grams.sparkSession
    ending = F.col("gram").bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    endings = grams.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n")).toArrow()
    short = spark.sparkContext.broadcast(short_contexts(endings["ending"].to_numpy().view(np.uint64), endings["n"].to_numpy()))

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = _Learner()
        for some, counts in _whole_contexts(batches):
            learner.learn(some, counts, context_counts(some, counts, short.value))
        if learner.number:
            values = np.concatenate([(learner.weights * learner.seen[:, None]).ravel(), learner.seen, learner.followed.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    model = fresh_model()
    learned = _by_context(grams).mapInArrow(mix, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    if learned.num_rows:
        values = np.zeros(learned.num_rows)
        values[learned["at"].to_numpy()] = learned["value"].to_numpy()
        n = len(model.weights)
        weights, seen, followed = np.split(values, [n * len(ORDERS), n * (len(ORDERS) + 1)])
        used = seen > 0
        model.weights[used] = (weights.reshape(n, -1)[used] / seen[used, None]).astype(np.float32)
        followed = followed.reshape(n, STEPS, 2)
        enough = followed.sum(axis=2) > 100
        model.corrections[enough] = _logit(followed[..., 0], followed[..., 1])[enough]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, counts in _whole_contexts(batches):
            values = model.log2_probabilities(some, context_counts(some, counts, short.value)) * np.log10(2)
            yield pa.RecordBatch.from_arrays([pa.array(some.view(np.int64)), pa.array(values.astype(np.float32))], ["gram", "value"])

    return _by_context(grams).mapInArrow(predict, "gram long, value float")


class _Scorer:
    """Sums of log-probabilities of texts, from those of all their grams."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.values = grams[order], values[order]
        self.shift = np.uint64(63 - len(grams).bit_length())
        self.places = np.zeros(1 << 64 - int(self.shift), np.int32)  # where a gram probably is; two may share a place
        self.places[self.grams * _MIX >> self.shift] = np.arange(len(grams))

    def log10(self, texts: list[bytes]) -> np.ndarray:
        grams, starts = grams_of(texts)
        at = self.places[grams * _MIX >> self.shift]
        other = np.flatnonzero(self.grams[at] != grams)
        at[other] = np.searchsorted(self.grams, grams[other])
        return np.add.reduceat(self.values[at].astype(np.float64), starts)


class _Frequent(dict):
    """Logarithms of the counts of frequent tokens; others count as 0 and are noted in ``rare``."""

    rare: list[bytes]

    def __missing__(self, token: bytes) -> float:
        self.rare.append(token)
        return 0.0


def _frequent_tokens(tokens: DataFrame) -> tuple[float, dict[bytes, float]]:
    """The least count of frequent tokens, and log10(count + 0.5) of each; there are at most ``FREQUENT``."""
    size = F.floor(F.log2("n") * 8)
    sizes = sorted(tokens.groupBy(size.alias("size")).agg(F.count("*").alias("tokens")).collect(), reverse=True)
    total, least = 0, float("inf")
    for row in sizes:
        total += row["tokens"]
        if total > FREQUENT:
            break
        least = row["size"]
    found = tokens.where(size >= F.lit(least)).select("token", F.log10(F.col("n") + 0.5).alias("value")).toArrow()
    return least, dict(zip(found["token"].to_pylist(), found["value"].to_pylist()))


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by the model and by the token counts of the training texts.

    ``learn`` says which rows of ``docs`` are training texts. Returns for each
    row ``id``, ``learned``, ``n_bytes``, ``n_tokens``, ``n_known`` (tokens that
    the training texts have), ``train_tokens`` (their tokens in all),
    ``base_score`` (log10 probability by smoothed token counts) and ``score``
    (by the context model). Tokens are ASCII-lower-cased words between ASCII
    white space, and one end per text. A null text is an empty one, of which
    only the end is scored. Without training texts every bit has probability
    one half. Repeated rows are scored alike.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(text_col).cast("binary").alias("text"))
    stored = materialize(rows.mapInArrow(_store, "block long, packed binary, gram long, token binary, n long"), "text-blocks")
    placed = stored.where("gram is not null")
    grams = materialize(placed.groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    tokens = materialize(stored.where("token is not null").groupBy("token").agg(F.sum("n").alias("n")), "token-counts")
    total, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sent = spark.sparkContext.broadcast(_frequent_tokens(tokens)[1])

    def score(part: pa.RecordBatch, scorer: _Scorer, known: _Frequent) -> pa.RecordBatch:
        texts = [x or b"" for x in part.column(2).to_pylist()]
        sums, words, rare = [], [], []
        for text in texts:
            known.rare = []
            split = text.lower().split()
            sums.append(sum(map(known.__getitem__, split)) + known[b""])
            words.append(len(split) + 1)
            rare.append(known.rare)
        return pa.RecordBatch.from_arrays(
            [
                part.column(0), part.column(1), pa.array(list(map(len, texts)), pa.int64()), pa.array(words, pa.int64()),
                pa.array(sums, pa.float64()), pa.array(rare, pa.list_(pa.binary())), pa.array(scorer.log10(texts)),
            ],
            ["id", "learned", "n_bytes", "n_tokens", "frequent", "rare", "score"],
        )

    def run(values: pa.Table, texts: pa.Table) -> pa.Table:
        known, scorer = _Frequent(sent.value), _Scorer(values["gram"].to_numpy().view(np.uint64), values["value"].to_numpy())
        packed = (pa.ipc.open_stream(x.as_buffer()) for x in texts["packed"])
        return pa.Table.from_batches([score(part, scorer, known) for stream in packed for part in stream])

    values = placed.select("block", F.col("gram").alias("_gram")).join(gram_probabilities(grams).hint("merge"), F.col("_gram") == F.col("gram"))
    texts = stored.where("packed is not null").select(F.col("block").alias("texts"), "packed")
    blocks = values.select("block", "gram", "value").groupBy("block").cogroup(texts.groupBy("texts"))

    id_type = rows.schema["id"].dataType.simpleString()
    scored = blocks.applyInArrow(
        run, f"id {id_type}, learned boolean, n_bytes long, n_tokens long, frequent double, rare array<binary>, score double"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("_token")).join(tokens, F.col("_token") == F.col("token"), "left")
    rare = rare.groupBy(F.col("row").alias("_row")).agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"), F.count("n").alias("found"))
    all_rows = scored.join(rare, F.col("row") == F.col("_row"), "left")
    share = F.log10(F.lit(total + 0.5 * (distinct + 1)))
    return all_rows.select(
        "id", "learned", "n_bytes", "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"),
        "score",
    )
