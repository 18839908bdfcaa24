"""Conversations as single training texts, with the spans that count for the loss.

Every turn becomes ``<s>role[INST]text</s>``. Control strings that occur inside
a role or a text are escaped by a backslash after their first character (and
one more if there are some already), which :func:`unescape` takes back, so the
template can always be parsed again.

The texts of a batch are put together column-wise: from the lengths of all
segments come their offsets in the output, and one scatter per batch copies
headers, texts and ends into a buffer that Arrow then uses as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<s>", "[INST]", "</s>"
CONTROL = r"s>|/s>|INST\]|/INST\]"  # what follows the first character of <s>, </s>, [INST] and [/INST]
TURN = re.compile(r"<s>(.*?)\[INST\](.*?)</s>", re.DOTALL)
_ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{CONTROL}))")


def escape(texts: pa.Array) -> pa.Array:
    """Texts without any control string, from which :func:`unescape` restores the originals."""
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*(?:{CONTROL}))", r"\1\\\2")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets (one more than texts) and bytes of a string array without nulls."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return at, np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)


def assemble(columns: list[pa.Array | str], rows: int) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Join columns row by row; also the byte lengths of all segments, (rows, columns).

    A column is a string array without nulls, or one string that all rows share.
    """
    sources, starts, lengths, base = [], [], [], 0
    for column in columns:
        if isinstance(column, str):
            data = np.frombuffer(column.encode(), np.uint8)
            start, length = np.zeros(rows, np.int64), np.full(rows, len(data), np.int64)
        else:
            at, data = _bytes_of(column)
            start, length = at[:-1], np.diff(at)
        sources.append(data)
        starts.append(start + base)
        lengths.append(length)
        base += len(data)
    start, length = np.stack(starts, axis=1).ravel(), np.stack(lengths, axis=1)
    offsets = np.concatenate([[0], np.cumsum(length.ravel())])
    source, out = np.concatenate(sources), np.empty(offsets[-1], np.uint8)
    for at in range(0, len(start), 1 << 16):
        part = slice(at, at + (1 << 16))
        n, to = length.ravel()[part], offsets[:-1][part]
        gather = np.repeat(start[part] - to, n) + np.arange(to[0], to[0] + n.sum())
        out[to[0] : to[0] + len(gather)] = source[gather]
    ends = np.ascontiguousarray(offsets[:: len(columns)])
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(ends), pa.py_buffer(out)), length


def _format(loss_role: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            roles, texts = (pc.fill_null(batch.column(i), "") for i in (1, 2))
            turns, _ = assemble([START, escape(roles), BODY, escape(texts), END], batch.num_rows)
            first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            stop = np.append(first[1:], len(ids))
            offsets, data = _bytes_of(turns)
            whole = np.ascontiguousarray(offsets[np.append(first, len(ids))])
            texts_out = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(whole), pa.py_buffer(data))
            chars = pc.utf8_length(turns).to_numpy(zero_copy_only=False)
            ends = np.cumsum(chars) - len(END)
            begins = ends - pc.utf8_length(escape(texts)).to_numpy(zero_copy_only=False)
            counts = pc.equal(roles, loss_role).to_numpy(zero_copy_only=False)
            base = np.concatenate([[0], np.cumsum(chars)])
            spans = [
                np.stack([begins[a:b][counts[a:b]] - base[a], ends[a:b][counts[a:b]] - base[a]], axis=1).tolist()
                for a, b in zip(first, stop)
            ]
            part = part + 1 if ids[0] == last else 0
            parts = np.zeros(len(first), np.int32)
            parts[0] = part
            last, part = ids[-1], int(parts[-1])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[first], pa.int64()),
                    pa.array(parts),
                    texts_out.cast(pa.string()),
                    pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                ],
                ["conv_id", "part", "formatted", "loss_spans"],
            )

    return run


def format_conversations(
    rows: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    loss_role: str = "assistant",
) -> DataFrame:
    """(conv_id, part, formatted, loss_spans): the conversations as training texts.

    Turns are taken in the order of ``turn_col``, nulls first and ties by role
    and text, so repeated rows give repeated turns. Null roles and texts count
    as empty; rows without a conversation id are not part of any conversation.
    ``loss_spans`` are the [start, stop) code points, in ``formatted``, of the
    escaped texts of ``loss_role``.

    A conversation is streamed, never held whole: one that does not fit in an
    Arrow batch continues over several rows, numbered by ``part``. They follow
    each other in one partition of the result.
    """
    given = rows.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.col(role_col).alias("role"),
        F.col(text_col).alias("text"),
        F.col(turn_col).alias("turn"),
    )
    ordered = given.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        _format(loss_role), "conv_id long, part int, formatted string, loss_spans array<array<long>>"
    )
