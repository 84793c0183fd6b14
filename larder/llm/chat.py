"""Format conversations for training, by assembling whole columns of bytes.

A turn becomes ``### role``, a line break, its text and ``</turn>``. Inside
roles and texts the characters that control strings are made of are written as
escapes, so no text can pass for a mark, and reading back returns every text
exactly. Segment lengths, offsets and scatter indices are computed for a whole
batch of turns at once, and the contents are copied into one preallocated
Arrow buffer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.columnar import text_bytes

HEAD, BREAK, TAIL = b"### ", b"\n", b"</turn>\n"
# Escapes in the order of writing; reading applies them backwards.
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "\\n"))
LEARNED_ROLE = "assistant"
FORMATTED = "conv_id long, part long, formatted string, loss array<struct<start:long,end:long>>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def _escape(column: pa.Array, escapes: tuple) -> pa.Array:
    column = pc.fill_null(column, "")
    for plain, code in escapes:
        column = pc.replace_substring(column, plain, code)
    return column


def unescape(text: str) -> str:
    """The text that was escaped."""
    for plain, code in reversed(ROLE_ESCAPES):
        text = text.replace(code, plain)
    return text


def _scatter(out: np.ndarray, at: np.ndarray, column: pa.Array) -> np.ndarray:
    """Copy each row's bytes to its place ``at`` in ``out``; return the rows' lengths."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    out[np.arange(len(data)) + np.repeat(at - offsets[:-1], sizes)] = data
    return sizes


def assemble(roles: pa.Array, texts: pa.Array, firsts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted rows, one for each run of turns starting at ``firsts``, and each turn's text span in characters.

    Spans count from the start of the turn's own row.
    """
    learned_roles, learned_texts = _escape(roles, ROLE_ESCAPES), _escape(texts, ESCAPES)
    role_sizes = pc.binary_length(learned_roles).to_numpy(zero_copy_only=False).astype(np.int64)
    text_sizes = pc.binary_length(learned_texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(role_sizes + text_sizes + len(HEAD) + len(BREAK) + len(TAIL))
    starts = np.append(0, ends[:-1])
    buffer = pa.allocate_buffer(int(ends[-1]))
    out = np.frombuffer(buffer, np.uint8)
    role_at = starts + len(HEAD)
    text_at = role_at + role_sizes + len(BREAK)
    for at, mark in ((starts, HEAD), (role_at + role_sizes, BREAK), (text_at + text_sizes, TAIL)):
        out[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    _scatter(out, role_at, learned_roles)
    _scatter(out, text_at, learned_texts)
    chars = np.append(0, np.cumsum((out & 0xC0) != 0x80))
    row_start = np.repeat(starts[firsts], np.diff(np.append(firsts, len(starts))))
    offsets = np.append(starts[firsts], ends[-1]).astype(np.int64)
    rows = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(offsets.tobytes()), buffer)
    return rows, chars[text_at] - chars[row_start], chars[text_at + text_sizes] - chars[row_start]


def _format_turns(most_turns: int):
    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, part = None, None, 0
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        while batch is not None:
            after = next(batches, None)
            turns = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
            ids = turns["conv_id"].to_pylist()
            end = len(ids)
            # The last conversation may go on: hold it back, unless it is too long already.
            if after is not None:
                while end and ids[end - 1] == ids[-1] and len(ids) - end < most_turns:
                    end -= 1
                end = end if end == 0 or ids[end - 1] != ids[-1] else len(ids)
            held = turns.slice(end) if end < len(ids) else None
            if end:
                now = turns.slice(0, end)
                firsts = np.array([i for i in range(end) if i == 0 or ids[i] != ids[i - 1]])
                rows, begin, stop = assemble(now["role"].combine_chunks(), now["text"].combine_chunks(), firsts)
                learned = [r == LEARNED_ROLE for r in now["role"].to_pylist()]
                bounds = np.append(firsts, end)
                parts = []
                for i in firsts:
                    part = part + 1 if i == 0 and last is not None and ids[i] == last[0] else 0
                    parts.append(part)
                last = (ids[end - 1],)
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[i] for i in firsts], pa.int64()), pa.array(parts, pa.int64()), rows.cast(pa.string()),
                    pa.array([[{"start": int(begin[t]), "end": int(stop[t])} for t in range(a, b) if learned[t]]
                              for a, b in zip(bounds, bounds[1:])],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ], names=["conv_id", "part", "formatted", "loss"])
            batch = after
    return format_batches


def format_conversations(conversations: DataFrame, most_turns: int = 2000) -> DataFrame:
    """conv_id, part, formatted, loss: each conversation's turns in order as one formatted text.

    ``loss`` lists the character spans of the assistant's texts. Turns order by
    turn, then role and text, NULLs first; a NULL role or text counts as
    empty, repeated rows are turns of their own. A conversation of more than
    ``most_turns`` turns may continue in further parts, numbered from 0, so no
    task holds a whole one in memory. Rows of a conversation stay together, in order.
    """
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"),
                                 F.col("text").cast("string"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(_format_turns(most_turns), FORMATTED))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted text."""
    mark, end = HEAD.decode(), TAIL.decode()
    pairs = (turn[len(mark):].split("\n", 1) for turn in formatted.split(end)[:-1])
    return [(unescape(role), unescape(text)) for role, text in pairs]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    state = None

    def close(s: dict) -> list:
        return [s["id"], s["turns"], s["all"].hexdigest(), s["chars"], s["loss"].hexdigest(), s["formatted"]]

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["part"] == 0:
                if state:
                    done.append(close(state))
                state = {"id": row["conv_id"], "turns": 0, "chars": 0, "formatted": 0,
                         "all": hashlib.sha256(), "loss": hashlib.sha256()}
            for role, text in read_turns(row["formatted"]):
                state["turns"] += 1
                state["all"].update(f"{role}\n{text}\n".encode())
            for span in row["loss"]:
                text = unescape(row["formatted"][span["start"]:span["end"]])
                state["chars"] += len(text)
                state["loss"].update(text.encode())
            state["formatted"] += len(row["formatted"])
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in done])
    if state:
        yield pa.RecordBatch.from_pylist([dict(zip(names, close(state)))])


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation with digests of what ``format_conversations`` wrote, read back from it.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break of every
    turn), loss_chars and loss_sha256 (the texts under the loss mask, nothing
    between), formatted_chars.
    """
    return formatted.mapInArrow(_digest, DIGESTS)
