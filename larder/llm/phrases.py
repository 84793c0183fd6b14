"""Find collocations: phrases of two to four words that occur together more than their parts suggest.

Texts become streams of word numbers, in which only frequent words have one. Then phrases grow
level by level. A phrase can only be frequent if its first words and its
last words are, so the phrases of one level go into a double-array trie that is
broadcast, and all text positions walk it at the same time. Where a position and the
next one both reach an accepting state, the phrase one word longer is a candidate.
Tasks count the candidates they meet, and the counts are summed. More phrases than one trie
may hold are dealt into several, each with its own pass over the streams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.columnar import slices, stored, text_bytes
from larder.operators.ordering import number_rows

LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
MOST_ENTRIES = 1_000_000
SLICE_BYTES = 2 << 20
ROW_WORDS = 1 << 10
STREAMS = "slice long, stream array<int>, held array<struct<place:int,lang:string,word:string,n:long>>"
_WIDE = 16  # trie nodes with more children get a stretch of the table of their own
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?", *range(10, 14)]] = 2
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of all texts in a row, the text each stands in, and whether a new piece begins with it."""
    data, offsets = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n"))
    kind = _KIND[data]
    solid = np.zeros(len(data) + 1, bool)
    solid[1:] = kind == 0
    starts = np.flatnonzero(solid[1:] & ~solid[:-1])
    sizes = np.flatnonzero(solid[1:-1] & ~solid[2:]) + 1 - starts
    ends = np.append(0, np.cumsum(sizes)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(ends), pa.py_buffer(_FOLD[data[solid[1:]]])]).dictionary_encode()
    breaks = np.cumsum(kind == 2)[starts]
    return words, np.searchsorted(offsets, starts, side="right") - 1, np.diff(breaks, prepend=-1) > 0


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of texts a stream of its distinct words' places, and these words with their counts.

    Places count from 1, and a 0 stands before each piece of text. Both are spread over short rows.
    """
    first = TaskContext.get().partitionId() << 32
    for slice_id, batch in enumerate(slices(batches, most_bytes=SLICE_BYTES), first):
        words, row, new_piece = split_words(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        code = langs.indices.to_numpy()[row].astype(np.int64) * len(words.dictionary) + words.indices.to_numpy()
        distinct, place = np.unique(code, return_inverse=True)
        if not len(distinct):
            continue
        stream = np.zeros(len(place) + np.count_nonzero(new_piece), np.int32)
        stream[np.arange(len(place)) + np.cumsum(new_piece)] = place + 1
        lang, word = np.divmod(distinct, len(words.dictionary))
        held = pa.StructArray.from_arrays([
            pa.array(np.arange(1, len(distinct) + 1, dtype=np.int32)), langs.dictionary.take(pa.array(lang)), words.dictionary.take(pa.array(word)).cast(pa.string()),
            pa.array(np.bincount(place))], names=["place", "lang", "word", "n"])
        rows = _short_rows(stream)
        spread = np.linspace(0, len(held), len(rows) + 1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), slice_id)), rows, pa.ListArray.from_arrays(
            pa.array(spread), held)], names=["slice", "stream", "held"])


def _short_rows(stream: np.ndarray) -> pa.ListArray:
    """A stream in rows of about ``ROW_WORDS`` places, each from a 0 on, so that no piece of text is cut.

    Spark reads and sends thousands of rows at once, which must fit into memory together.
    """
    breaks = np.flatnonzero(stream == 0)
    cuts = breaks[np.diff(breaks // ROW_WORDS, prepend=0) > 0]
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], cuts, [len(stream)]]), pa.int32()), pa.array(stream))


def _numbered(streams: pa.Table, words: pa.Table) -> pa.Table:
    """One slice's streams in words' global numbers, with a single 0 wherever no phrase can go on."""
    stream, places = _joined(streams.column("stream").combine_chunks()), words.column("place").to_numpy()
    number = np.zeros(max(stream.max(), places.max(initial=0)) + 1, np.int32)
    number[places] = words.column("id").to_numpy()
    stream = number[stream]
    stream = stream[np.append(True, (stream[1:] != 0) | (stream[:-1] != 0))]
    return pa.table({"stream": _short_rows(stream)})


def _joined(streams: pa.ListArray) -> np.ndarray:
    return streams.flatten().to_numpy()


@dataclass(frozen=True)
class Trie:
    """A double-array trie over the bytes of word numbers; the last slot is the root.

    From state s, byte c leads to slot ``base[s] + c`` if that slot's ``check`` is s. At a phrase's
    end ``base`` is the phrase's place in ``phrases``. ``whole``: no other trie holds phrases of this level.
    """
    base: np.ndarray
    check: np.ndarray
    phrases: np.ndarray
    digits: int
    whole: bool


def build_trie(phrases: np.ndarray, digits: int, whole: bool = True, seed: int = 5) -> Trie:
    """The trie of ``phrases``, one row of word numbers below 256 ** ``digits`` each, all different."""
    phrases = phrases[np.lexsort(phrases.T[::-1])]
    letters = phrases.astype(">u4").view(np.uint8).reshape(len(phrases), -1, 4)[:, :, 4 - digits:].reshape(len(phrases), -1)
    fresh = np.ones(letters.shape, bool)  # whether a row is the first with its prefix of each length
    fresh[1:] = np.logical_or.accumulate(letters[1:] != letters[:-1], axis=1)
    node = np.cumsum(fresh, axis=0)
    node += np.append(0, np.cumsum(node[-1])[:-1])  # numbered level by level, 0 being the root
    above = np.concatenate([np.zeros((len(phrases), 1), node.dtype), node[:, :-1]], axis=1)
    parent, label = above.T[fresh.T], letters.T[fresh.T].astype(np.int64)

    first = np.flatnonzero(np.diff(parent, prepend=-1))
    size = np.diff(np.append(first, len(parent)))
    wide = np.flatnonzero(size > _WIDE)
    slots = 256 * (len(wide) + 2) + 4 * len(parent)
    used, start = np.zeros(slots, bool), np.zeros(len(first), np.int64)
    start[wide] = 256 * np.arange(len(wide))
    group = np.repeat(np.arange(len(first)), size)
    in_wide = size[group] > _WIDE
    used[start[group[in_wide]] + label[in_wide]] = True
    draw = np.random.default_rng(seed)
    for n in range(_WIDE, 0, -1):  # nodes with many children first, while there is most room
        waiting = np.flatnonzero(size == n)
        while len(waiting):
            tried = draw.integers(0, slots - 256, len(waiting))
            wanted = tried[:, None] + label[first[waiting][:, None] + np.arange(n)]
            alone = np.zeros(wanted.size, bool)
            alone[np.unique(wanted, return_index=True)[1]] = True
            placed = (alone.reshape(wanted.shape) & ~used[wanted]).all(axis=1)
            start[waiting[placed]] = tried[placed]
            used[wanted[placed]] = True
            waiting = waiting[~placed]

    state = np.append(slots, start[group] + label)  # by node
    base, check = np.zeros(slots + 1, np.int32), np.full(slots + 1, -1, np.int32)
    check[state[1:]] = state[parent]
    base[state[parent[first]]] = start
    base[state[node[:, -1]]] = np.arange(len(phrases))
    return Trie(base, check, phrases, digits, whole)


def walk(trie: Trie, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``stream`` where a phrase of the trie begins, and which one; all positions move on together."""
    words = trie.phrases.shape[1]
    at = np.flatnonzero(stream[:len(stream) - words + 1])
    state = np.full(len(at), len(trie.base) - 1, np.int32)
    for word in range(words):
        for digit in range(trie.digits - 1, -1, -1):
            reached = trie.base[state] + (stream[at + word] >> 8 * digit & 255)
            held = trie.check[reached] == state
            at, state = at[held], reached[held]
    return at, trie.base[state]


def _extend(broadcast) -> callable:
    """Arrow mapper: streams -> how often each phrase one word longer than those of the trie occurs."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie: Trie = broadcast.value
        words = trie.phrases.shape[1]
        for batch in slices(batches, "stream", SLICE_BYTES):
            stream = np.append(_joined(batch.column("stream")), np.int32(0))
            at, phrase = walk(trie, stream)
            following = stream[at + words]
            held = following > 0
            if trie.whole:  # the phrase's last words must be frequent too
                accepted = np.zeros(len(stream) + 1, bool)
                accepted[at] = True
                held &= accepted[at + 1]
            found, n = np.unique(phrase[held].astype(np.int64) << 32 | following[held], return_counts=True)
            columns = [*trie.phrases[found >> 32].T, (found & 0xFFFFFFFF).astype(np.int32)]
            columns += [np.zeros(len(found), np.int32)] * (LONGEST - len(columns))
            yield pa.RecordBatch.from_arrays([*[pa.array(np.ascontiguousarray(c), pa.int32()) for c in columns],
                                              pa.array(n)], names=[*WORDS, "n"])
    return extend


def _longer(streams: DataFrame, phrases: DataFrame, words: int, digits: int, least: int, most: int) -> DataFrame:
    """w1 to w4, n: the frequent phrases of ``words`` + 1 words, given those of ``words`` words."""
    context, counts = streams.sparkSession.sparkContext, None
    shards = -(-phrases.count() // most)
    for shard in range(shards):
        own = phrases.where(F.pmod(F.xxhash64(*WORDS), F.lit(shards)) == shard).select(*WORDS[:words]).toArrow()
        if own.num_rows:
            trie = build_trie(np.stack([c.to_numpy() for c in own.columns], axis=1).astype(np.int32), digits, shards == 1)
            part = streams.mapInArrow(_extend(context.broadcast(trie)), f"{' int, '.join(WORDS)} int, n long")
            part = stored(part.groupBy(*WORDS).agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")
            counts = part if counts is None else counts.unionByName(part)
    return phrases.limit(0) if counts is None else counts


def frequent_phrases(documents: DataFrame, least: int = 30, most: int = MOST_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """Words (lang, word, id, total) and phrases (words: array of ids, n) that occur ``least`` times in their language.

    Single words are among the phrases. ``total`` counts all words of the language.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    read = stored(texts.mapInArrow(_streams, STREAMS), "phrase_slices")
    held = read.select("slice", F.inline("held"))
    counted = stored(held.groupBy("lang", "word").agg(F.sum("n").alias("n")), "phrase_words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = stored(number_rows(counted.where(F.col("n") >= least), [F.col("lang"), F.col("word")], "id")
                   .withColumn("id", F.col("id").cast("int")).join(totals, "lang"), "phrase_words")
    ids = held.join(words, ["lang", "word"]).select(F.col("slice").alias("of"), "place", "id")
    streams = stored(read.select("slice", "stream").groupBy("slice").cogroup(ids.groupBy("of"))
                     .applyInArrow(_numbered, "stream array<int>"), "phrase_streams")

    digits = max(1, -(-words.count().bit_length() // 8))
    level = words.select(F.col("id").alias("w1"), *[F.lit(0).alias(w) for w in WORDS[1:]], "n")
    found = level
    for length in range(1, LONGEST):
        level = _longer(streams, level, length, digits, least, most)
        found = found.unionByName(level)
    return words.drop("n"), stored(found.select(F.filter(F.array(*WORDS), lambda w: w > 0).alias("words"), "n"), "phrases")


def _scored(phrases: DataFrame) -> DataFrame:
    """words, a, l, r, score: phrases of several words with the counts of the two parts that explain them best."""
    several = phrases.where(F.size("words") > 1).select("words", F.col("n").alias("a"))
    size = F.size("words")
    cuts = several.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("rest"))
    cuts = (cuts.join(phrases.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
            .join(phrases.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest"))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")
    return (cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("words", "a", "cut.l", "cut.r", "cut.score"))


def _longest_uses(phrases: DataFrame) -> DataFrame:
    """words, longer: how often the most frequent longer phrase around each phrase occurs."""
    size = F.size("words")
    inner = (phrases.where(size > 2).select("*", F.explode(F.sequence(F.lit(2), size - 1)).alias("k"))
             .select("*", F.explode(F.sequence(F.lit(1), size - F.col("k") + 1)).alias("start")))
    return (inner.select(F.slice("words", F.col("start"), F.col("k")).alias("words"), "n")
            .groupBy("words").agg(F.max("n").alias("longer")))


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, contained: int = 80,
                 most: int = MOST_ENTRIES) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: each language's ``top`` phrases of two to four words.

    A phrase occurs ``a`` times, at least ``least``, within pieces of text between punctuation. Of its cuts into two
    parts, that occur ``l`` and ``r`` times, the one with the lowest score 2,000,000 * a / (l + r) counts. Phrases
    of which ``contained`` percent or more stand within one longer phrase are left out. ``n`` counts the
    language's words. Letters A to Z count in either case; a NULL language is ``und``, a NULL text is empty, and
    repeated rows count each time. ``most`` bounds how many phrases are broadcast at once.
    """
    words, phrases = frequent_phrases(documents, least, most)
    kept = (_scored(phrases).join(_longest_uses(phrases), "words", "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a"))).drop("longer"))
    named = kept.join(words.select(F.col("id").alias("_first"), "lang", F.col("total").alias("n")),
                      F.col("words")[0] == F.col("_first")).drop("_first")
    # First within shares of each language, so that no task sorts a whole one; ties stay until phrases are spelt out.
    best = [F.col("score").desc(), F.col("a").desc()]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("words"), F.lit(64))).orderBy(*best)
    first = named.withColumn("_rank", F.rank().over(share)).where(F.col("_rank") <= top).drop("_rank")
    spelt = (first.select("*", F.posexplode("words").alias("_place", "id")).join(words.select("id", "word"), "id")
             .groupBy(*first.columns).agg(F.sort_array(F.collect_list(F.struct("_place", "word"))).alias("_spelt"))
             .withColumn("phrase", F.array_join(F.col("_spelt.word"), " ")))
    ranked = spelt.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")))
    return (ranked.where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
