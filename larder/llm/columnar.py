"""Arrow text columns as flat numpy arrays: bytes, word hashes and window hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.sources.tables import stored

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes`` of text; a longer text has a slice of its own.

    ``text`` may also name a column of lists, of which each entry counts as four bytes.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text)
        size = pc.multiply(pc.list_value_length(column), 4) if pa.types.is_list(column.type) else pc.binary_length(column)
        size = pc.fill_null(size, 0).to_numpy(zero_copy_only=False)
        before, start = np.cumsum(size) - size, 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(before, before[start] + most_bytes)))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes one after another, and the n + 1 offsets of its rows; NULL is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    up, down = _powers(1 << max(16, (n - 1).bit_length()))
    return up[:n], down[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, equal for equal contents wherever they stand."""
    up, down = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:-1], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows, and the n + 1 offsets of each row's words.

    Words are runs of bytes above the space character; ASCII letters count in either case.
    """
    data, offsets = text_bytes(column)
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = data > 32
    edge = np.diff(solid)
    edge_start = edge[:-1] == 1
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    joined = inner[(solid[inner] == 1) & (solid[inner + 1] == 1)]  # words that meet where a row ends
    joined = joined[np.diff(joined, prepend=-1) > 0]
    starts = np.sort(np.append(np.flatnonzero(edge_start), joined), kind="stable")
    ends = np.sort(np.append(np.flatnonzero(edge == -1), joined), kind="stable")
    hashes = span_hashes(_FOLD[data], starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of k words (none if there are fewer)."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * _BASE + words[i:i + n]
    return mix(out)
