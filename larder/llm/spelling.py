"""Group spelling variants: words that differ in one character, found by PartEnum signatures.

A word's letters, each numbered by its occurrence, are a binary vector. One
inserted or deleted character changes one place of it, a replaced one two. With
the places dealt into four parts, two parts at least are thus equal, so one
of the six pairs of parts agrees exactly and an equi-join of these signatures finds
all partners. Words of one language share many letters, so each signature is
joined with half of the word: a single change leaves one half of the shorter word
as it was. Partners are verified where they are joined.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columnar import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
PARTS = 4
SHORTEST = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(documents: DataFrame) -> DataFrame:
    """doc_id, word: every run of Latin letters in every whole text, A to Z in lower case; NULL texts have none."""
    return documents.select("doc_id", F.explode(F.regexp_extract_all(
        F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))).alias("word"))


def _with_parts(words: DataFrame) -> DataFrame:
    """``words`` with one hash for each part of the word's numbered letters."""
    def part(p: int) -> Column:
        return F.xxhash64(F.filter("_numbered", lambda h: F.pmod(h, F.lit(PARTS)) == p))

    letters = words.withColumn("_letters", F.sort_array(F.split("word", "")))
    numbered = letters.withColumn("_numbered", F.transform(
        "_letters", lambda c, i: F.xxhash64(c, i - F.array_position("_letters", c))))
    return numbered.withColumn("_parts", F.array(*map(part, range(PARTS))))


def signatures(words: DataFrame) -> DataFrame:
    """``words`` (word, n) once for each signature: ``key``, and whether it is that of a partner one shorter (``longer``)."""
    size = F.length("word")

    def ends(longer: bool) -> list[Column]:
        shorter = size - int(longer)
        head = F.floor(shorter / 2).cast("int")
        return [F.struct(F.xxhash64(shorter, F.lit(end), half).alias("half"), F.lit(longer).alias("longer"))
                for end, half in (("head", F.substring("word", F.lit(1), head)),
                                  ("tail", F.substring("word", size - (shorter - head) + 1, shorter - head)))]

    halved = _with_parts(words).select("word", "n", "_parts", F.inline(F.array(*ends(False), *ends(True))))
    pairs = [F.xxhash64("half", F.lit(i), F.lit(j), F.col("_parts")[i], F.col("_parts")[j])
             for i, j in combinations(range(PARTS), 2)]
    return halved.select("word", "n", "longer", F.explode(F.array(*pairs)).alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """a, a_n, b, b_n: each pair of ``words`` (word, n; no word twice) one inserted, deleted or replaced character apart.

    Needs words of two characters or more. Each pair comes once, ``a`` the smaller word.
    """
    keys = signatures(words)
    a, b = (keys.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("word", "n", "longer")]) for side in "ab")
    near = (~(F.col("a_longer") & F.col("b_longer")) & (F.col("a_word") < F.col("b_word"))
            & (F.levenshtein("a_word", "b_word", 1) == 1))
    # The planner takes the signatures for no larger than the words and might broadcast them.
    return (a.join(b.hint("merge"), (a["key"] == b["key"]) & near)
            .select(F.col("a_word").alias("a"), "a_n", F.col("b_word").alias("b"), "b_n").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: the last word that ``forms`` (word, form) lead to. Each round doubles how far a word sees.

    A form is at least twice as frequent as its word, so no chain is longer than a count has bits.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")),
            "spelling_roots")
        moved = not roots.where("_moved").isEmpty()
        roots = roots.drop("_moved")
        if not moved:
            return roots


def spelling_variants(occurrences: DataFrame, least_count: int = 3, least_length: int = SHORTEST) -> DataFrame:
    """word, form, root, n, n_near, form_n: the words of ``occurrences`` (word) and the form each is a variant of.

    Words count from ``least_count`` occurrences and ``least_length`` characters on. A word's ``form`` is the most
    frequent word one character apart (of equals the smallest), if that is at least twice as frequent as the word
    itself, else NULL; ``root`` is where following the forms ends. NULL words are left out, as are other columns.
    """
    if least_length < 2:
        raise ValueError("words need two characters or more")
    words = stored(occurrences.where(F.length("word") >= least_length).groupBy("word")
                   .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "spelling_words")
    pairs = near_words(words)
    both = F.array(F.struct(F.col("a").alias("word"), (-F.col("b_n")).alias("rank"), F.col("b").alias("other")),
                   F.struct(F.col("b").alias("word"), (-F.col("a_n")).alias("rank"), F.col("a").alias("other")))
    best = (pairs.select(F.inline(both)).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct("rank", "other")).alias("best")))
    has_form = -F.col("best.rank") >= 2 * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.rank")).alias("form_n")), "spelling_forms")
    return (found.join(_roots(found.where(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
