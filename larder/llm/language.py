"""Identify languages by prediction by partial matching over byte contexts.

For each language a context tree holds how often each byte class followed the
last three, two, one and no classes. A byte's probability comes from its
longest context that was seen; a byte new to that context costs an escape and
is sought in the next shorter one, leaving out what the longer one already
offered. The statistics are frozen after training into one table of exact code
lengths, and a text's language is the one that codes it shortest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columnar import slices, text_bytes

BITS = 6
CLASSES = 1 << BITS
UNKNOWN = "und"


def byte_classes() -> np.ndarray:
    """The class of each byte: white space and controls 0, letters in either case 1 to 26, digits 27,
    other ASCII 28, continuation bytes by their low five bits 29 to 60, lead bytes C2, C3 and others 61 to 63."""
    b = np.arange(256)
    out = np.where(b <= 32, 0, np.where((b >= 48) & (b < 58), 27, 28))
    for first in (65, 97):
        out[first:first + 26] = np.arange(1, 27)
    out[128:192] = 29 + (b[128:192] & 31)
    out[192:] = 63
    out[0xC2], out[0xC3] = 61, 62
    return out.astype(np.uint32)


_CLASS = byte_classes()


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte the classes of the three bytes before it and its own, as one number; rows' offsets.

    Before a text's start stands white space.
    """
    data, offsets = text_bytes(column)
    own = _CLASS[data]
    codes = own.copy()
    for back in (1, 2, 3):
        before = np.zeros_like(own)
        before[back:] = own[:-back] if len(own) > back else own[:0]
        for i in range(back):  # bytes of the text before don't count
            at = offsets[:-1] + i
            before[at[at < len(own)]] = 0
        codes |= before << np.uint32(BITS * back)
    return codes, offsets


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in slices(batches, most_bytes=4 << 20):
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            rows = batch.column("text").filter(pa.array(langs == lang))
            codes, counts = np.unique(_grams(rows)[0], return_counts=True)
            if lang in found:
                codes, place = np.unique(np.concatenate([found[lang][0], codes]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([found[lang][1], counts])).astype(np.int64)
            found[lang] = codes, counts
    for lang, (codes, counts) in found.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes, pa.int32()),
                                          pa.array(counts, pa.int64())], names=["lang", "code", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """Frozen code lengths: ``bits[context, class, language]``; ``context`` gives the longest
    context held for the last three classes."""
    languages: tuple[str, ...]
    context: np.ndarray
    bits: np.ndarray


def _with_escapes(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of each class in each context, given those of the next shorter context."""
    total = counts.sum(axis=1, keepdims=True)
    kinds = (counts > 0).sum(axis=1, keepdims=True)
    left = np.where(counts > 0, 0, shorter)
    rest = left.sum(axis=1, keepdims=True)
    escape = np.where(kinds < counts.shape[1], kinds, 0)
    seen = counts / np.maximum(total + escape, 1)
    unseen = left / np.maximum(rest, 1e-300) * escape / np.maximum(total + escape, 1)
    return np.where(total > 0, seen + unseen, shorter)


def fit(examples: DataFrame, contexts: int | None = None) -> LanguageModel:
    """Learn from all rows of ``examples`` (text, lang); rows with a NULL in either don't count.

    Each language has at most 2^24 counts, whatever the corpus's size. All contexts seen stay, so that a
    rare language keeps its own, or else the ``contexts`` most frequent ones of three classes; the others
    count in shorter ones.
    """
    rows = examples.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    counts = (rows.mapInArrow(_count_grams, "lang string, code int, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    size = len(languages)
    if not size:
        return LanguageModel((), np.zeros(CLASSES ** 3, np.int32), np.zeros((1, CLASSES, 0), np.float32))
    code, n = counts["code"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    lang = np.searchsorted(np.array(languages, object), counts["lang"].to_numpy(object))
    short = np.bincount((code & (CLASSES ** 3 - 1)) * size + lang, n, CLASSES ** 3 * size)
    two = short.reshape(CLASSES ** 2, CLASSES, size)
    one = two.reshape(CLASSES, CLASSES, CLASSES, size).sum(axis=0)
    none = one.sum(axis=0, keepdims=True)
    p0 = _with_escapes(none, np.full((1, CLASSES, size), 1 / CLASSES))
    p1 = _with_escapes(one, np.broadcast_to(p0, one.shape))
    p2 = _with_escapes(two, np.tile(p1, (CLASSES, 1, 1)))
    seen = np.bincount(code >> BITS, n, CLASSES ** 3)
    frequent = np.argsort(-seen, kind="stable")[:np.count_nonzero(seen)][:contexts]
    place = np.full(CLASSES ** 3, -1)
    place[frequent] = np.arange(len(frequent))
    held = place[code >> BITS] >= 0
    at = (place[code >> BITS] * CLASSES + (code & (CLASSES - 1))) * size + lang
    three = np.bincount(at[held], n[held], len(frequent) * CLASSES * size).reshape(-1, CLASSES, size)
    p3 = _with_escapes(three, p2[frequent & (CLASSES ** 2 - 1)])
    context = np.arange(CLASSES ** 3) & (CLASSES ** 2 - 1)
    context[frequent] = CLASSES ** 2 + np.arange(len(frequent))
    return LanguageModel(languages, context.astype(np.int32),
                         -np.log2(np.concatenate([p2, p3])).astype(np.float32))


def code_lengths(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Bits that each language needs for each text: rows by languages."""
    codes, offsets = _grams(column)
    flat = model.bits.reshape(-1, len(model.languages))
    each = flat[model.context[codes >> np.uint32(BITS)] * CLASSES + (codes & np.uint32(CLASSES - 1))]
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(each, offsets[full], axis=0, dtype=np.float64)
    return out


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score: the language of every whole text.

    ``score`` is the language's share of the total probability. A text that is
    NULL or has no letter, or any text if nothing was learned, is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in slices(batches):
            known = batch.column("letters").to_numpy(zero_copy_only=False) & (len(languages) > 1)
            best, odds = np.full(len(known), len(languages) - 1), np.zeros(len(known))
            if known.any():
                bits = code_lengths(shared.value, batch.column("text"))
                best = np.where(known, bits.argmin(axis=1), best)
                odds = np.where(known, 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1), 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages[best], pa.string()),
                                              pa.array(odds, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return (documents.select(F.col("doc_id").cast("long"), "text", has_letter(F.col("text")).alias("letters"))
            .mapInArrow(score, "doc_id long, lang_pred string, score double"))
