"""Sample a corpus towards target weights of source, language and topic.

Token counts are summed into cells of (source, language, topic). Iterative
proportional fitting rakes the cells' token weights until their sums match a
target for every source, every language and every topic at once. A document is
then kept with the probability its cell's weight gives it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.columnar import stored

MARGINS = ("source", "lang", "topic")

# Words that mark a topic, first match first; anything else is "general".
TOPICS: dict[str, str] = {
    "legal": r"(?i)\b(licen[sc]e|copyright|warranty)\b",
    "contact": r"[\w.+-]+@[\w-]+\.\w+",
}


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """The first topic whose pattern the whole text matches somewhere, else ``general``."""
    return F.coalesce(*[F.when(text.rlike(p), F.lit(name)) for name, p in topics.items()], F.lit("general"))


def rake(cells: DataFrame, keep: float, flatten: float, rounds: int) -> DataFrame:
    """``cells`` (the margins and ``tokens``) with ``weight``, the tokens to draw from each cell.

    ``keep`` is the share of all tokens to draw. A margin's value gets a share in
    proportion to its own tokens to the power ``flatten``: 1 keeps the corpus's
    proportions, 0 makes all values equal. No cell gives more than it has, so a
    target that a small source can't reach is approached as far as possible.
    """
    for m in MARGINS:
        cells = cells.withColumn(f"_{m}", F.sum("tokens").over(Window.partitionBy(m)))
    cells = stored(cells, "mixing_cells")
    # The sum over a margin's values, each value's cells adding up to one.
    norms = [F.sum(F.when(F.col(f"_{m}") > 0, F.col("tokens") / F.col(f"_{m}") * F.pow(f"_{m}", F.lit(flatten)))).alias(m)
             for m in MARGINS]
    total = cells.agg(F.sum("tokens").alias("tokens"), *norms).first()
    if not total["tokens"]:
        return cells.select(*MARGINS, "tokens", F.lit(0.0).alias("weight"))
    cells = cells.withColumn("weight", F.col("tokens") * F.lit(float(keep)))
    for _ in range(rounds):
        for m in MARGINS:
            target = F.pow(f"_{m}", F.lit(flatten)) * (keep * total["tokens"] / total[m])
            now = F.sum("weight").over(Window.partitionBy(m))
            cells = cells.withColumn("weight", F.when(now > 0, F.least("tokens", F.col("weight") * target / now))
                                     .otherwise(0.0))
    return cells.select(*MARGINS, "tokens", "weight")


def mix_sources(documents: DataFrame, keep: float = 0.7, flatten: float = 0.7, rounds: int = 8,
                seed: int = 17) -> DataFrame:
    """``documents`` with one more column, ``mixing``: (topic, tokens, probability, kept).

    Tokens are runs of characters other than white space. A NULL source or
    language is a value of its own. Documents without tokens are never kept.
    The draw depends only on doc_id, token count and ``seed``, so a rerun keeps the same
    documents and rows repeated exactly share their fate.
    """
    text = F.coalesce("text", F.lit(""))
    counted = documents.withColumn("mixing", F.struct(
        topic_of(text).alias("topic"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens")))
    sizes = counted.select("source", "lang", "mixing.topic", "mixing.tokens")
    cells = rake(sizes.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), keep, flatten, rounds)
    odds = stored(cells.select(*[F.col(m).alias(f"_{m}") for m in MARGINS], F.when(
        F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0).alias("_odds")), "mixing_odds")
    draw = F.pmod(F.xxhash64("doc_id", "mixing.tokens", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    match = (F.col("source").eqNullSafe(F.col("_source")) & F.col("lang").eqNullSafe(F.col("_lang"))
             & (F.col("mixing.topic") == F.col("_topic")))
    return (counted.join(odds, match, "left")
            .withColumn("mixing", F.struct("mixing.topic", "mixing.tokens", F.col("_odds").alias("probability"),
                                           ((F.col("mixing.tokens") > 0) & (draw < F.col("_odds"))).alias("kept")))
            .drop("_source", "_lang", "_topic", "_odds"))
