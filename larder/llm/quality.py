"""Quality rules kept as a ledger of failure bits, judged by versioned policies.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy is only a bit mask: judging a corpus
by another policy version, or asking what each rule alone removes, never reads
the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Rules in bit order: name and the condition under which a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines > 3 AND 10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 40 * n_words",
}
BASE_RULES = ("few_words", "repeated_words")

# Policies by version: the rules that remove a document.
POLICIES: dict[int, tuple[str, ...]] = {
    1: BASE_RULES,
    2: (*BASE_RULES, "symbols", "repeated_lines", "long_words"),
}


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows of 8 words that occur twice or more."""
    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeated(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _with(ordered, lambda rows: F.sort_array(F.transform(
            F.filter(rows, lambda r, i: (r["h"] == F.get(rows, i + 1)["h"]).eqNullSafe(True)
                     | (r["h"] == F.get(rows, i - 1)["h"]).eqNullSafe(True)), lambda r: r["i"])))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_with(starts, covered))

    def windows(ids: Column) -> Column:
        return F.transform(F.slice(ids, 1, F.size(ids) - (WINDOW - 1)),
                           lambda _, i: F.xxhash64(F.slice(ids, i + 1, WINDOW)))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        _with(F.transform(words, lambda w: F.xxhash64(w)), lambda ids: _with(windows(ids), repeated)))


def rule_ledger(documents: DataFrame) -> DataFrame:
    """``documents`` with measurements and ``failures``, the bits of the failed rules.

    Adds n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words
    and failures (in place of columns of those names). Words are runs of characters
    other than ASCII white space; a NULL or empty text has none.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    solid = F.translate(text, SPACE, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0)

    measured = _with(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                _repeated_words(w).cast("long").alias("n_repeat_words")))
    by_line = _with(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                              (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    by_char = _with(solid, lambda s: F.struct(
        F.length(s).cast("long").alias("chars"),
        (F.length(s) - F.length(F.translate(s, SYMBOLS, ""))).cast("long").alias("symbols")))
    out = (documents.withColumns({"_words": measured, "_lines": by_line, "_chars": by_char})
           .withColumns({"n_words": F.col("_words.n_words"), "word_chars": F.col("_chars.chars"),
                         "n_symbols": F.col("_chars.symbols"), "n_lines": F.col("_lines.n_lines"),
                         "n_dup_lines": F.col("_lines.dup"), "n_repeat_words": F.col("_words.n_repeat_words")})
           .drop("_words", "_lines", "_chars"))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return out.withColumn("failures", failures.cast("long"))


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def passes(version: int) -> Column:
    """Whether a ledger row passes the policy of that version."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(POLICIES[version]))) == 0


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """rule, failing, only_this_rule: what each rule of a policy removes, and removes alone."""
    mask = policy_mask(POLICIES[version])
    hit = F.col("failures").bitwiseAND(F.lit(mask))
    per_pattern = ledger.groupBy(hit.alias("hit")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(policy_mask((name,))).alias("bit"))
                                for name in POLICIES[version]]))
    return (per_pattern.select("hit", "n", rules.alias("r"))
            .groupBy("r.rule")
            .agg(F.sum(F.when(F.col("hit").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("hit") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule")))
