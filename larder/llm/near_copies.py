"""Group near-copies of documents with Order MinHash and banded alignment.

A document's shingles (runs of five words) are labelled with how often they
occurred before. Each of several hash functions picks the document's few
smallest labelled shingles and hashes them in the order of the text, so two
documents agree when they share shingles in the same order, as edited copies do.
Documents that agree anywhere are aligned within a band and linked when
their similarity reaches the threshold; linked documents form a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.columnar import mix, shingle_hashes, slices, stored, word_hashes
from larder.operators.merge import connected_components

SHINGLE = 5
SKETCHES = 16
TAKEN = 3
_TRIPLES = np.array(list(combinations(range(SKETCHES), 3)))
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))[:, None]


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the runs of five words; a shorter text is one run, an empty one has none."""
    return shingle_hashes(words, min(SHINGLE, len(words))) if len(words) else words


def order_minhash(found: np.ndarray) -> np.ndarray:
    """One key per hash function, from a document's shingles in text order."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    if not first.all():
        at = np.arange(len(found))
        before = np.empty_like(at)
        before[order] = at - np.maximum.accumulate(np.where(first, at, 0))
        found = mix(found + before.astype(np.uint64))
    drawn = mix(found ^ _SEEDS)
    taken = min(TAKEN, len(found))
    smallest = np.argpartition(drawn, taken - 1, axis=1)[:, :taken] if taken < len(found) else np.tile(
        np.arange(len(found)), (SKETCHES, 1))
    key = _SEEDS[:, 0].copy()
    for place in np.sort(smallest, axis=1).T:
        key = mix(key + found[place])
    return key


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The most equal pairs that two sequences align in order, no pair more than ``band`` off the diagonal.

    Each row of the alignment table is one number whose bits are the columns.
    """
    short, same = min(len(a), len(b)), 0
    for _ in range(2):  # equal ends need no table
        differ = np.flatnonzero(a[:short] != b[:short])
        head = int(differ[0]) if len(differ) else short
        a, b, same, short = a[head:][::-1], b[head:][::-1], same + head, short - head
    if not short:
        return same
    places: dict[int, int] = {}
    for j, x in enumerate(b.tolist()):
        places[x] = places.get(x, 0) | 1 << j
    full, window = (1 << len(b)) - 1, (1 << 2 * band + 1) - 1
    row = full
    for i, x in enumerate(a.tolist()):
        hit = places.get(x)
        if hit:
            met = row & hit & (window << i - band if i >= band else window >> band - i)
            row = (row + met | row - met) & full
    return same + len(b) - row.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles aligned in order over all shingles of both texts (each pair counting once), or 0 if below ``least``.

    Texts that are similar enough differ in few shingles, which bounds how far an aligned
    pair can lie off the diagonal.
    """
    both = len(a) + len(b)
    needed = int(np.ceil(both * least / (1 + least) - 1e-9))
    if not both or min(len(a), len(b)) < needed:
        return 0.0
    same = aligned(a, b, both - 2 * needed)
    return same / (both - same) if same >= needed else 0.0


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, offsets = word_hashes(batch.column("text"))
        keys, sizes = [], []
        for a, b in zip(offsets, offsets[1:]):
            if b > a:
                key = order_minhash(shingles(hashes[a:b]))
                keys += [key, mix(key + np.roll(key, 1))]  # pairs of agreements tell apart what one may mix up
            sizes.append(2 * SKETCHES if b > a else 0)
        flat = pa.array(np.concatenate(keys).view(np.int64) if keys else [], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), flat)], names=["doc_id", "content", "keys"])


def _aligned(least: float):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_u"):
            sides = []
            for column in ("text_u", "text_v"):
                hashes, offsets = word_hashes(batch.column(column))
                sides.append([shingles(hashes[a:b]) for a, b in zip(offsets, offsets[1:])])
            score = np.array([similarity(a, b, least) for a, b in zip(*sides)])
            yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v"), pa.array(score)],
                                             names=["u", "v", "similarity"]).filter(pa.array(score > 0))
    return align


def _compared(rows: DataFrame, sketches: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """u, v, similarity: those of ``pairs`` (u, v) whose texts are similar enough."""
    # One document stands for each text that is to be compared; only these texts move.
    asked = pairs.select(F.col("u").alias("content")).union(pairs.select("v")).distinct()
    first = (sketches.select("content", "doc_id").join(asked, "content", "left_semi")
             .groupBy("content").agg(F.min("doc_id").alias("_first")))
    texts = stored(rows.join(first, (rows["content"] == first["content"]) & rows["doc_id"].eqNullSafe(F.col("_first")))
                   .select(rows["content"], "text").dropDuplicates(["content"]), "near_copy_texts")
    sides = (pairs.join(texts.select(F.col("content").alias("v"), F.col("text").alias("text_v")), "v")
             .join(texts.select(F.col("content").alias("u"), F.col("text").alias("text_u")), "u"))
    return stored(sides.select("u", "v", "text_u", "text_v").mapInArrow(
        _aligned(least), "u long, v long, similarity double"), "near_copy_links")


def _triple_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each of ``_TRIPLES`` of which a text has all three sketches at hand."""
    for batch in batches:
        size = np.diff(batch.column("held").offsets.to_numpy())
        flat = batch.column("held").flatten()
        row = np.repeat(np.arange(len(size)), size)
        keys, has = np.zeros((len(size), SKETCHES), np.uint64), np.zeros((len(size), SKETCHES), bool)
        at = row, flat.field("sketch").to_numpy()
        keys[at], has[at] = flat.field("key").to_numpy().view(np.uint64), True
        whole = has[:, _TRIPLES].all(axis=2)
        joint = np.zeros(whole.shape, np.uint64)
        for place in _TRIPLES.T:
            joint = mix(joint + keys[:, place])
        chosen = pa.array(np.nonzero(whole)[0])
        yield pa.RecordBatch.from_arrays([batch.column("content").take(chosen), batch.column("comp").take(chosen),
                                          pa.array(joint[whole].view(np.int64))], names=["content", "comp", "key"])


def _apart(sketches: DataFrame, links: DataFrame) -> DataFrame:
    """u, v: further texts to compare, where texts that agree in a sketch are still in different classes.

    Texts at the threshold agree in half of their sketches, those that only share a passage in few. So such groups
    are split by agreement in three sketches at once, and in each part a text of one class, drawn at random, is compared
    with one of every other class. Each triple draws anew.
    """
    classes = connected_components(links.select("u", "v")).select(F.col("node").alias("content"), "comp")
    texts = sketches.select("content", "keys").dropDuplicates(["content"]).join(classes, "content", "left")
    members = stored(texts.select("content", F.coalesce("comp", "content").alias("comp"),
                                  F.posexplode(F.slice("keys", 1, SKETCHES)).alias("sketch", "key")), "near_copy_members")
    mixed = members.groupBy("key").agg(F.min("comp").alias("_low"), F.max("comp").alias("_high")).where("_low < _high")
    held = (members.join(mixed.select("key"), "key").groupBy("content", "comp")
            .agg(F.collect_list(F.struct("sketch", "key")).alias("held")).where(F.size("held") >= 3))
    parts = stored(held.mapInArrow(_triple_keys, "content long, comp long, key long"), "near_copy_parts")
    # One text stands for each class of a part, so a large class costs no more than a small one.
    of_class = (parts.groupBy("key", "comp")
                .agg(F.min(F.struct(F.xxhash64("content", "key").alias("draw"), "content"))["content"].alias("content")))
    drawn = of_class.groupBy("key").agg(F.count(F.lit(1)).alias("_classes"), F.min(F.struct(
        F.xxhash64("comp", "key").alias("draw"), F.col("content").alias("v"))).alias("_drawn")).where("_classes > 1")
    return (of_class.join(drawn.select("key", "_drawn.v"), "key").where(F.col("content") != F.col("v"))
            .select(F.greatest("content", "v").alias("u"), F.least("content", "v").alias("v")).distinct())


def near_copy_links(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """u, v, similarity: links between different texts, by the hash of their contents.

    Within the documents that agree in a key each is compared with the first, once, however many
    keys they share. Where a key then still holds several classes, its texts are dealt anew by agreement in
    three sketches, and one text of each class there is compared with a drawn one. So the texts compared grow with the
    documents and not with their pairs, and no group is capped. Copies count as one text.
    """
    rows = documents.where(F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("content"))
    sketches = stored(rows.mapInArrow(_sketch, "doc_id long, content long, keys array<long>"), "sketches")
    keys = sketches.select("content", F.explode("keys").alias("key"))
    groups = (keys.groupBy("key").agg(F.min("content").alias("v"), F.max("content").alias("_last"))
              .where(F.col("v") < F.col("_last")).select("key", "v"))
    pairs = stored(keys.join(groups, "key").where(F.col("content") != F.col("v"))
                   .select(F.col("content").alias("u"), "v").distinct(), "near_copy_pairs")
    links = _compared(rows, sketches, pairs, least)
    rest = stored(_apart(sketches, links).join(pairs, ["u", "v"], "left_anti"), "near_copy_pairs")
    return links.unionByName(_compared(rows, sketches, rest, least))


def near_copies(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id, class_id, class_size, kept, content: one row per document, near-copies sharing a class.

    Two texts are linked when at least ``least`` of their shingles align in order; a class is
    everything linked, directly or through others, with all exact copies. ``class_id`` is
    the smallest doc_id of the class, whose document stays. Words are runs of characters other than
    white space, ASCII letters in either case. A text without words, or NULL, is in a class of its own,
    as is a document whose doc_id is NULL. ``content`` is the text's hash, by which texts that
    share a doc_id are told apart; rows repeated whole share their verdict.
    """
    links = near_copy_links(documents, least)
    classes = connected_components(links.select("u", "v")).select(F.col("node").alias("content"), "comp")
    named = F.col("doc_id").isNotNull() & F.coalesce(F.col("text").rlike(r"[^\x00-\x20]"), F.lit(False))
    rows = documents.select("doc_id", F.when(named, F.xxhash64("text")).alias("content"))
    rows = stored(rows.join(classes, "content", "left")
                  .select("doc_id", "content", F.coalesce("comp", "content").alias("comp")), "near_copy_classes")
    sizes = (rows.where(F.col("comp").isNotNull()).groupBy("comp")
             .agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size")).where("class_size > 1"))
    return rows.join(sizes, "comp", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size"),
        F.coalesce(F.col("class_id") == F.col("doc_id"), F.lit(True)).alias("kept"), "content")
