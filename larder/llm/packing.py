"""Pack tokenized documents into training sequences with a grouping genetic algorithm.

Documents are tokenized and cut only where they exceed a sequence. The pieces
are dealt at random into blocks of bounded size. Several islands evolve
packings of the same block: a crossover injects whole well-filled sequences of
one parent into the other, dissolves the sequences that held the same pieces,
and places the displaced pieces where they fit best. Between epochs each
island's best packing migrates to the next island. Pieces in sequences that
stay poorly filled are pooled over blocks and packed again.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.columnar import slices, stored

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
ITEM = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long>"
WELL_FILLED = 0.97
_CACHED_WORDS = 1_500_000
# Marks after a letter or digit and before a space are tokens of their own.
_MARK, _MARK_APART = "([A-Za-z0-9ß-öø-ÿ])([.,]) ", r"\1 \2 "


def _words(texts: pa.Array) -> pa.ListArray:
    """Parts of each text whose ids in a row are the text's.

    A-Z become lower case, so that fewer parts differ, but for texts that may hold special tokens.
    """
    plain = pc.if_else(pc.match_substring(texts, "<"), texts, pc.ascii_lower(texts))
    return pc.split_pattern(pc.replace_substring_regex(pc.replace_substring(plain, "\n", " "), _MARK, _MARK_APART), " ")


class WordEncoder:
    """Token ids of texts, remembering those of words seen before.

    The tokenizer must ignore case and white space and keep words, digits and runs of
    other characters apart, so that a text's ids are those of its words in a row.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text; each token belongs to the word it starts in."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        sizes = np.array([len(word) + 1 for word in words])
        begin = np.array([offset for offset, _ in encoded.offsets], np.int64)
        cuts = 4 * np.searchsorted(begin, np.append(0, np.cumsum(sizes)))
        ids = np.array(encoded.ids, "<u4").tobytes()
        self.known.update((word, ids[a:b]) for word, a, b in zip(words, cuts.tolist(), cuts[1:].tolist()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the n + 1 offsets of the texts there.

        Each distinct word is looked up once; numpy then gathers the ids of all words.
        """
        parts = _words(texts)
        coded = parts.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        found = list(map(self.known.get, words))
        missing = [n for n, ids in enumerate(found) if ids is None]
        for at in range(0, len(missing), 1000):
            self._learn([words[n] for n in missing[at:at + 1000]])
        for n in missing:
            found[n] = self.known[words[n]]
        if len(self.known) > _CACHED_WORDS:
            self.known = {"": b""}
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begin = np.cumsum(sizes) - sizes
        size = sizes[codes]
        ends = np.append(0, np.cumsum(size))
        places = np.arange(ends[-1]) + np.repeat(begin[codes] - ends[:-1], size)
        return np.frombuffer(b"".join(found), "<u4")[places], ends[np.append(0, np.cumsum(pc.list_value_length(parts)))]


_encoders: dict[str, WordEncoder] = {}


def _cut(tokenizer_file: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.setdefault(tokenizer_file, None) or WordEncoder(tokenizer_file)
        _encoders[tokenizer_file] = encoder
        for batch in slices(batches, most_bytes=12 << 20):
            ids, offsets = encoder.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            length = np.diff(offsets)
            pieces = -(-length // capacity)
            doc = np.repeat(np.arange(len(length)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            size = np.minimum(length[doc] - start, capacity)
            first = offsets[doc] + start
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + size).tolist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                pa.array(size), pa.array(checks, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def cut_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32: the token pieces of every document.

    A document is its text's ids and then ``end_id``; a NULL text is empty. Only
    documents longer than ``capacity`` are cut.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(_cut(tokenizer_file, capacity, end_id), PIECE)


class Packing:
    """Items in bins of equal capacity, with the bins of each free space at hand."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]] = ()):
        self.lengths, self.bins = lengths, [list(b) for b in bins]
        self.free = [capacity - sum(lengths[i] for i in b) for b in self.bins]
        self.capacity, self.mask = capacity, 0
        self.with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        for b, space in enumerate(self.free):
            self.with_free[space].append(b)
            self.mask |= 1 << space

    def best_fit(self, item: int) -> None:
        """Put an item where it leaves the least space, or into a new bin."""
        need = self.lengths[item]
        fitting = self.mask >> need
        if fitting:
            space = need + (fitting & -fitting).bit_length() - 1
            b = self.with_free[space].pop()
            if not self.with_free[space]:
                self.mask &= ~(1 << space)
            self.bins[b].append(item)
        else:
            space, b = self.capacity, len(self.bins)
            self.bins.append([item])
            self.free.append(space)
        self.free[b] = space - need
        self.with_free[space - need].append(b)
        self.mask |= 1 << (space - need)

    def cost(self) -> tuple[int, float]:
        """Number of bins; then, of equal numbers, the more uneven filling is the better."""
        return len(self.bins), -sum((1 - f / self.capacity) ** 2 for f in self.free)


def cross(one: Packing, other: Packing, draw: random.Random) -> Packing:
    """Inject well-filled bins of ``other`` into ``one`` and best-fit what they displace."""
    limit = (1 - WELL_FILLED) * one.capacity
    injected = [b for b, free in zip(other.bins, other.free) if free <= limit and draw.random() < 0.5]
    moved = {i for b in injected for i in b}
    untouched = [b for b, free in zip(one.bins, one.free) if free <= limit and moved.isdisjoint(b)]
    kept = moved.union(*untouched)
    child = Packing(one.lengths, one.capacity, injected + untouched)
    displaced = [i for b in one.bins for i in b if i not in kept]
    for i in sorted(displaced, key=lambda i: -one.lengths[i] * (1 + 0.1 * draw.random())):
        child.best_fit(i)
    return child


def evolve(lengths: list[int], capacity: int, elites: list[list[int]], seed: int, generations: int = 30,
           population: int = 6) -> list[int]:
    """The bin of each item in the best packing found; ``elites`` are packings in the same form to start from.

    The others to start from are random: items fill one bin after another in random order. Crossovers
    make all better ones. It stops as soon as no packing can have fewer bins.
    """
    draw = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    pool = []
    for bin_of in elites:
        bins: list[list[int]] = [[] for _ in range(max(bin_of) + 1)]
        for i, b in enumerate(bin_of):
            bins[b].append(i)
        pool.append(Packing(lengths, capacity, bins))
    while len(pool) < population:
        bins, free = [], 0
        for i in draw.sample(range(len(lengths)), len(lengths)):
            if not bins or lengths[i] > free:
                bins.append([])
                free = capacity
            bins[-1].append(i)
            free -= lengths[i]
        pool.append(Packing(lengths, capacity, bins))
    pool.sort(key=Packing.cost)
    for _ in range(generations):
        if len(pool[0].bins) == least:
            break
        child = cross(*draw.sample(pool, 2), draw)
        pool = sorted([*pool, child], key=Packing.cost)[:population]
    out = [0] * len(lengths)
    for b, items in enumerate(pool[0].bins):
        for i in items:
            out[i] = b
    return out


def _evolve_islands(capacity: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                elites = [e for e in (row["bins"], row["migrant"]) if e]
                bins = evolve(row["lengths"], capacity, elites, hash((seed, row["block"], row["island"])))
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]], pa.int64()), pa.array([row["island"]], pa.int32()),
                    pa.array([row["lengths"]], pa.list_(pa.int32())), pa.array([bins], pa.list_(pa.int32())),
                    pa.array([max(bins) + 1], pa.int32())], names=["block", "island", "lengths", "bins", "n_bins"])
    return run


def _place(capacity: int, level: int):
    """Arrow mapper: packed blocks -> pieces with their sequence, offset and whether it is well filled."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, items, bins in zip(batch.column("block").to_pylist(), batch.column("items"),
                                          batch.column("bins").to_pylist()):
                pieces = pa.RecordBatch.from_struct_array(pa.array(items.values))
                bins = np.array(bins)
                order = np.argsort(bins, kind="stable")
                length = pieces.column("length").to_numpy()[order]
                first = np.flatnonzero(np.append(True, np.diff(bins[order]) != 0))
                before = np.cumsum(length) - length
                filled = np.add.reduceat(length, first)
                sizes = np.diff(np.append(first, len(order)))
                columns = pieces.take(pa.array(order)).columns
                yield pa.RecordBatch.from_arrays([
                    *columns, pa.array((level << 56) + (block << 20) + bins[order], pa.int64()),
                    pa.array(before - np.repeat(before[first], sizes), pa.int64()),
                    pa.array(np.repeat(filled >= WELL_FILLED * capacity, sizes))],
                    names=[*pieces.schema.names, "sequence_id", "offset", "well_filled"])
    return place


def pack_pieces(pieces: DataFrame, capacity: int = 2048, block_size: int = 4096, islands: int = 2, epochs: int = 2,
                seed: int = 11) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in about as few sequences as possible.

    Needs the columns of ``cut_documents``; repeated rows are pieces of their own. Pieces of full
    length are sequences as they are. Each pass packs blocks of about ``block_size`` pieces and
    pools those of poorly filled sequences for the next, until one block holds them all or most
    pieces stay in such sequences because of their sizes.
    """
    pieces = stored(pieces, "pieces")
    out = [pieces.where(F.col("length") >= capacity)
           .withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})]
    pool, level = pieces.where(F.col("length") < capacity), 0
    left = pool.count()
    while left:
        n = max(1, round(left / block_size))
        chosen = F.pmod(F.xxhash64("doc_id", "piece", "start", F.monotonically_increasing_id(), F.lit(seed)), F.lit(n))
        blocks = stored(pool.select(chosen.alias("block"), F.struct(*[c.split()[0] for c in PIECE.split(", ")]).alias("item"))
                        .groupBy("block").agg(F.collect_list("item").alias("items")), "packing_blocks")
        none = F.lit(None).cast("array<int>")
        state = (blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                               F.transform("items", lambda i: i["length"].cast("int")).alias("lengths"),
                               none.alias("bins"), none.alias("migrant"))
                 .repartition(n * islands if n * islands < 200 else max(200, n * islands // 8), "block", "island"))
        shape = "block long, island int, lengths array<int>, bins array<int>, n_bins int"
        for epoch in range(epochs):
            if epoch:
                migrants = state.select("block", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"),
                                        F.col("bins").alias("migrant"))
                state = state.join(migrants, ["block", "island"])
            state = stored(state.mapInArrow(_evolve_islands(capacity, seed + epoch), shape), "packing_islands")
        best = state.groupBy("block").agg(F.min_by("bins", F.struct("n_bins", "island")).alias("bins"))
        placed = stored(blocks.join(best, "block").mapInArrow(
            _place(capacity, level), f"{PIECE}, sequence_id long, offset long, well_filled boolean"), "packed")
        before, left = left, placed.where("NOT well_filled").count()
        if n == 1 or left > before / 2:
            out.append(placed.drop("well_filled"))
            break
        out.append(placed.where("well_filled").drop("well_filled"))
        pool, level = placed.where("NOT well_filled"), level + 1
    packed = out[0]
    for part in out[1:]:
        packed = packed.unionByName(part)
    return packed


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``documents`` and pack them: one row per piece with its sequence and offset there."""
    return pack_pieces(cut_documents(documents, tokenizer_file, capacity, end_id), capacity)
