"""Find every repeated passage of a corpus with distributed enhanced suffix arrays.

Text is cut into stretches: runs of neighbouring windows of ``LEAST`` bytes whose
smallest 8-byte hash is the same. Equal windows have equal smallest hashes, so
dealing stretches by that hash brings all occurrences of a repeat together. There the
suffixes at which a maximal repeat can start are sorted with the lengths of their common prefixes,
and a scan with a stack visits the tree of common-prefix intervals. An interval
whose occurrences are preceded by different bytes is a maximal repeat; of its
occurrences, those with an earlier document in the same interval are repeats of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.columnar import mix, slices, span_hashes, text_bytes

LEAST = 50
_GRAM = 8
_STEP = LEAST - _GRAM + 1  # windows hold this many 8-byte grams
_BUCKET_BYTES = 3 << 20
_MOST_WINDOWS = 256  # longer stretches are cut, so that their suffixes stay short


def _grams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on (fewer at the end) as numbers of scrambled order."""
    padded = np.append(data, np.zeros(2 * _GRAM, np.uint8))
    out = np.empty(-(-len(data) // _GRAM) * _GRAM, np.uint64)
    for i in range(_GRAM):
        out[i::_GRAM] = np.frombuffer(padded[i:i + len(out)].tobytes(), np.uint64)
    return out[:len(data)] * np.uint64(0x9E3779B97F4A7C15)


def _smallest(grams: np.ndarray) -> np.ndarray:
    """The smallest of the grams of the window at each position."""
    size = 1
    while 2 * size <= _STEP:
        grams = np.minimum(grams[:-size], grams[size:])
        size *= 2
    return np.minimum(grams[:size - _STEP], grams[_STEP - size:]) if size < _STEP else grams


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest hash of the stretches of all texts; a text below ``LEAST`` bytes has none."""
    none = np.zeros(0, np.int64)
    if len(data) < LEAST:
        return none, none, none.astype(np.uint64)
    smallest = _smallest(_grams(data))[:len(data) - LEAST + 1]
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.flatnonzero(np.diff(offsets) >= LEAST)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - LEAST + 1, -1)
    inside = np.cumsum(inside)[:len(smallest)] > 0
    new = np.append(True, smallest[1:] != smallest[:-1])
    new[offsets[long]] = True
    edge = np.append(np.flatnonzero(new | np.append(True, inside[1:] != inside[:-1])), len(smallest))
    starts, ends = edge[:-1], edge[1:]
    held = inside[starts]
    starts, ends = starts[held], ends[held]
    parts = -(-(ends - starts) // _MOST_WINDOWS)
    last = np.cumsum(parts)
    cut = np.repeat(starts, parts) + (np.arange(parts.sum()) - np.repeat(last - parts, parts)) * _MOST_WINDOWS
    ends = np.minimum(cut + _MOST_WINDOWS, np.repeat(ends, parts))
    return cut, ends + LEAST - 1, smallest[cut]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    before = np.cumsum(sizes) - sizes
    return data[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def _first_of_each(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key the place of an entry with the smallest doc; and each entry's key number."""
    order = np.lexsort((docs, keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _runs(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans that overlap or touch within a document; spans must be ordered."""
    if not len(docs):
        return docs, starts, ends
    new = np.append(True, (docs[1:] != docs[:-1]) | (starts[1:] > ends[:-1]) | (starts[1:] < starts[:-1]))
    first = np.flatnonzero(new)
    return docs[first], starts[first], np.maximum.reduceat(ends, first)


def _deal(buckets: int):
    """Arrow mapper: texts -> for each bucket the stretches it gets, packed.

    Stretches that a smaller document of the same slice holds too are repeats at once and travel
    as spans only, so a passage in very many documents arrives once per slice.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in slices(batches, most_bytes=4 << 20):
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            starts, ends, smallest = stretches(data, offsets)
            if not len(starts):
                continue
            row = np.searchsorted(offsets, starts, side="right") - 1
            docs, at = ids[row], starts - offsets[row]
            first, number = _first_of_each(span_hashes(data, starts, ends), docs)
            again = docs > docs[first][number]
            spans = np.stack(_runs(docs[again], at[again], (at + ends - starts)[again]))
            bucket = (mix(smallest) % np.uint64(buckets)).astype(np.int64)
            order = np.flatnonzero(~again)
            order = order[np.argsort(bucket[order], kind="stable")]
            numbers, cut = np.unique(bucket[order], return_index=True)
            columns: list[list] = [[], [], [], []]
            for b, a, z in zip(numbers.tolist(), cut, np.append(cut[1:], len(order))):
                some = order[a:z]
                sizes = ends[some] - starts[some]
                for column, value in zip(columns, (b, pack(np.stack([docs[some], at[some], sizes]).tobytes()),
                                                   pack(_gather(data, starts[some], sizes).tobytes()), None)):
                    column.append(value)
            if spans.shape[1]:
                for column, value in zip(columns, (int(spans[0][0]) % buckets, None, None, pack(spans.tobytes()))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                names=["bucket", "places", "text", "spans"])
    return deal


def suffix_array(text: bytes, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes ``text[at:end]``, and the length of the prefix each has in common with the one before it.

    The first has 0 in common.
    """
    suffixes = [text[a:z] for a, z in zip(at.tolist(), end.tolist())]
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)
    at, end = at[order], end[order]
    data = np.frombuffer(text, np.uint8)
    common = np.zeros(len(order), np.int64)
    alive = np.arange(1, len(order))
    depth = 0
    while len(alive):  # compare neighbours byte by byte, all at once
        alive = alive[(at[alive] + depth < end[alive]) & (at[alive - 1] + depth < end[alive - 1])]
        alive = alive[data[at[alive] + depth] == data[at[alive - 1] + depth]]
        depth += 1
        common[alive] = depth
    return order, common


def earlier_repeats(common: np.ndarray, docs: np.ndarray, left: np.ndarray) -> list[tuple[int, int]]:
    """(suffix, length): the longest prefix of each suffix that a smaller document holds too.

    Scans the common-prefix intervals with a stack, innermost first. ``left`` is the byte
    before each suffix, or -1 where it is unknown. Intervals whose suffixes all
    follow the same byte belong to a repeat that starts further left and are not reported.
    """
    found: list[tuple[int, int]] = []
    docs, left = docs.tolist(), left.tolist()

    def join(outer: list, smallest: int, waiting: list[int], before: int) -> None:
        """Add suffixes of document ``smallest``; suffixes that now meet a smaller document are settled."""
        if outer[1] is None:
            outer[1:4] = smallest, waiting, before
            return
        outer[3] = before if outer[3] == before else -1
        if outer[1] == smallest:
            long, short = (outer[2], waiting) if len(outer[2]) >= len(waiting) else (waiting, outer[2])
            long += short
            outer[2] = long
        elif outer[1] < smallest:
            outer[4] += waiting
        else:
            outer[4] += outer[2]
            outer[1:3] = smallest, waiting

    # Open intervals: common length, smallest document, its suffixes, the byte before all, settled suffixes.
    stack = [[0, None, [], -1, []]]
    for i, depth in enumerate([*common[1:].tolist(), 0]):
        depth = depth if depth >= LEAST else 0
        if depth > stack[-1][0]:
            stack.append([depth, None, [], -1, []])
        if stack[-1][0]:
            join(stack[-1], docs[i], [i], left[i])
        while stack[-1][0] > depth:
            length, smallest, waiting, before, settled = stack.pop()
            if before < 0:
                found += [(s, length) for s in settled]
            if stack[-1][0] < depth:
                stack.append([depth, None, [], -1, []])
            if stack[-1][0]:
                join(stack[-1], smallest, waiting, before)
    return found


def _hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each stretch and of each of its windows, for stretches that lie end to end.

    Worked out for about a megabyte at a time, as either takes many times the text's memory.
    """
    contents, windows = [], []
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(1 << 20, len(data), 1 << 20)), len(ends)))
    first = 0
    for last in cuts[cuts > 0].tolist():
        begin = int(ends[first - 1]) if first else 0
        stop = ends[first:last] - begin
        start = np.append(0, stop[:-1])
        at = _window_places(start, stop)
        hashes = span_hashes(data[begin:begin + int(stop[-1])], np.append(start, at), np.append(stop, at + LEAST))
        contents.append(hashes[:len(start)])
        windows.append(hashes[len(start):])
        first = last
    return np.concatenate(contents), np.concatenate(windows)


def _window_places(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each window of each stretch starts."""
    windows = ends - starts - LEAST + 1
    return np.arange(int(windows.sum())) + np.repeat(starts - np.cumsum(windows) + windows, windows)


def _repeat_starts(hashes: np.ndarray, stretch: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Places of the windows that several documents hold and that do not all follow the same window.

    Only there can a maximal repeat start. Windows of a stretch stand in a row; ``docs`` has each stretch's document.
    """
    ordered = np.sort(hashes)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return np.zeros(0, np.int64)
    maybe = np.zeros(1 << 22, bool)  # by the upper bits, so that few hashes need a search
    maybe[repeated >> np.uint64(42)] = True
    some = np.flatnonzero(maybe[hashes >> np.uint64(42)])
    some = some[repeated[np.minimum(np.searchsorted(repeated, hashes[some]), len(repeated) - 1)] == hashes[some]]
    docs = docs[stretch[some]]
    first, number = _first_of_each(hashes[some], docs)
    several = np.bincount(number, docs > docs[first][number]) > 0
    leads = (some == 0) | (stretch[some] != stretch[some - 1])
    before = hashes[some - 1]
    diverse = np.bincount(number, leads | (before != before[first][number])) > 0
    return some[(several & diverse)[number]]


def _repeats_of_bucket(rows: pa.Table) -> pa.Table:
    """Spans of one bucket's stretches that an earlier document holds too."""
    unpack = zstandard.ZstdDecompressor().decompress
    spans = [np.frombuffer(unpack(b), np.int64).reshape(3, -1) for b in rows["spans"].to_pylist() if b]
    packed = [(p, t) for p, t in zip(rows["places"].to_pylist(), rows["text"].to_pylist()) if p]
    if packed:
        docs, at, sizes = np.concatenate([np.frombuffer(unpack(p), np.int64).reshape(3, -1) for p, _ in packed], axis=1)
        text = b"".join(unpack(t) for _, t in packed)
        data = np.frombuffer(text, np.uint8)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        contents, windows = _hashes(data, ends)
        first, number = _first_of_each(contents, docs)
        again = docs > docs[first][number]  # the whole stretch repeats: one interval of equal suffixes
        spans.append(np.stack([docs[again], at[again], (at + sizes)[again]]))
        owner = np.repeat(np.arange(len(docs), dtype=np.int32), sizes - LEAST + 1)
        fresh = ~again[owner]
        owner, windows = owner[fresh], windows[fresh]
        some = _repeat_starts(windows, owner, docs)
        if len(some):
            owner, place = owner[some], _window_places(starts[~again], ends[~again])[some]
            order, common = suffix_array(text, place, ends[owner])
            owner, place = owner[order], place[order]
            left = np.where(place > starts[owner], data[place - 1].astype(np.int64), -1)
            found = np.array(earlier_repeats(common, docs[owner], left), np.int64).reshape(-1, 2)
            suffix, length = found.T
            begin = at[owner[suffix]] + place[suffix] - starts[owner[suffix]]
            spans.append(np.stack([docs[owner[suffix]], begin, begin + length]))
    docs, begin, end = np.concatenate(spans, axis=1)
    order = np.lexsort((begin, docs))
    docs, begin, end = _runs(docs[order], begin[order], end[order])
    return pa.table({"doc_id": pa.array(docs), "start": pa.array(begin), "end": pa.array(end)})


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id, start, end: byte spans made of strings of 50 bytes or more that a document with a smaller doc_id holds too.

    Together the spans cover exactly the bytes so repeated; they may overlap or touch. Repeats never
    cross documents. NULL texts are empty; rows without a doc_id take no part.
    """
    rows = documents.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LEAST)).select(
        F.col("doc_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(12, size // _BUCKET_BYTES)
    return (rows.mapInArrow(_deal(buckets), "bucket long, places binary, text binary, spans binary")
            .groupBy("bucket").applyInArrow(_repeats_of_bucket, "doc_id long, start long, end long"))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        out = []
        for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(),
                                       batch.column("spans").to_pylist()):
            text, kept, at, runs = text.encode(), [], 0, 0
            removed = 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > at or not removed:
                    runs += 1
                if start > at:
                    kept.append(text[at:start])
                removed += max(0, end - max(at, start))
                at = max(at, end)
            kept = b"".join([*kept, text[at:]])
            out.append((doc_id, len(text), removed, runs, kept))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept: every document without what earlier ones hold.

    ``kept`` is the remaining bytes in order; ``n_spans`` counts the removed runs. A doc_id stands for
    one text: rows repeated under it are cut alike. A row without a doc_id is kept whole.
    """
    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.join(spans, "doc_id", "left").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
