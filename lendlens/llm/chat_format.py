"""Chat conversations as training text, assembled column by column.

A turn becomes ``<s>[INST:role]`` + text + ``[/INST]</s>`` and a line feed.  A
backslash follows every ``<``, ``[`` and backslash inside roles and texts (in
roles every ``]`` too), so
no control string can arise there, and taking it out again restores them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE = b"<s>[INST:", b"]\n", b"[/INST]</s>\n"
#: Characters that a backslash follows in texts, and in roles, which end at a bracket.
IN_TEXT, IN_ROLE = "<[\\", "<[]\\"
#: Longer texts are copied on their own.
LONG = 1 << 16


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the length of each value; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], np.diff(offsets)


def _escaped(column: pa.Array, escaped: str) -> tuple[np.ndarray, np.ndarray]:
    data, sizes = _bytes_of(column)
    marks, ends = np.flatnonzero(np.isin(data, np.frombuffer(escaped.encode(), np.uint8))), np.cumsum(sizes)
    return np.insert(data, marks + 1, ord("\\")), sizes + np.searchsorted(marks, ends) - np.searchsorted(marks, ends - sizes)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted turns in one buffer, and where each one's text starts and ends in it, in bytes."""
    n = len(roles)
    fixed = [np.frombuffer(x, np.uint8) for x in (OPEN, ROLE_END, CLOSE)]
    (role, role_sizes), (text, text_sizes) = _escaped(roles, IN_ROLE), _escaped(texts, IN_TEXT)
    segments = [
        (np.tile(fixed[0], n), np.full(n, len(OPEN))),
        (role, role_sizes),
        (np.tile(fixed[1], n), np.full(n, len(ROLE_END))),
        (text, text_sizes),
        (np.tile(fixed[2], n), np.full(n, len(CLOSE))),
    ]
    sizes = np.array([x for _, x in segments], np.int64).reshape(5, n).T
    ends = np.cumsum(sizes.ravel()).reshape(n, 5)
    starts = ends - sizes
    out = np.empty(int(ends[-1, -1]) if n else 0, np.uint8)
    for k, (data, own) in enumerate(segments):
        first, to = np.cumsum(own) - own, starts[:, k]
        for row in np.flatnonzero(own > LONG):
            out[to[row] : to[row] + own[row]] = data[first[row] : first[row] + own[row]]
        short = np.where(own > LONG, 0, own)
        place = np.arange(short.sum()) - np.repeat(np.cumsum(short) - short, short)
        out[place + np.repeat(to, short)] = data[place + np.repeat(first, short)]
    offsets = np.concatenate([[0], ends[:, -1]]).astype(np.int64)
    column = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(out))
    return column, starts[:, 3] - offsets[:-1], ends[:, 3] - offsets[:-1]


def format_turns(conversations: DataFrame) -> DataFrame:
    """Turns in order, formatted: ``conv_id``, ``turn``, ``formatted``, ``loss_start`` and ``loss_end``.

    A conversation is its turns' ``formatted`` one after another.  The loss
    mask covers the UTF-8 bytes from ``loss_start`` to ``loss_end`` of it: an
    assistant's text, and nothing in other turns.  A null role or text is an
    empty one.  Turns of one number are ordered by role and text, those without a
    number come last.  A
    conversation's turns lie together in one partition, sorted, and are
    streamed, so a very long one needs no more memory than others.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, turn, role, text = batch.columns
            column, starts, ends = assemble(role, text)
            ends = np.where(role.fill_null("").to_numpy(zero_copy_only=False) == "assistant", ends, starts)
            yield pa.RecordBatch.from_arrays(
                [conv, turn, column.cast(pa.string()), pa.array(starts), pa.array(ends)],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

    rows = conversations.select(
        *(F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")),
        *(F.col(name).cast("string").alias(name) for name in ("role", "text")),
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
    return rows.mapInArrow(task, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


def parse(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn, found by its control strings."""
    role_end = turn.index(ROLE_END.decode(), len(OPEN))
    if not (turn.startswith(OPEN.decode()) and turn.find(CLOSE.decode()) == len(turn) - len(CLOSE)):
        raise ValueError("not one formatted turn")
    return unescape(turn[len(OPEN) : role_end], IN_ROLE), unescape(turn[role_end + len(ROLE_END) : -len(CLOSE)])


def unescape(text: str, escaped: str = IN_TEXT) -> str:
    for c in escaped:  # the backslash last: only pairs of it are left then
        text = text.replace(f"{c}\\", c)
    return text


def read_back(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_turns`` says about each conversation, parsed from the text itself.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed per turn), ``loss_chars`` and ``loss_sha256`` (of the text under
    the loss mask) and ``formatted_chars``.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            done = []
            for conv, _, text, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                if own is None or own[0] != conv:
                    done += [own] if own else []
                    own = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                loss = unescape(text.encode()[start:end].decode()) if end > start else ""
                own[1] += 1
                own[2].update("".join(f"{part}\n" for part in parse(text)).encode())
                own[3] += len(loss)
                own[4].update(loss.encode())
                own[5] += len(text)
            yield rows(done)
        yield rows([own] if own else [])

    def rows(done: list) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        values = [[x[k].hexdigest() if k in (2, 4) else x[k] for x in done] for k in range(6)]
        return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, kinds)], names)

    return formatted.mapInArrow(
        task, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """``conversations`` (rows by turn) formatted and read back, one row per conversation."""
    return read_back(format_turns(conversations))
