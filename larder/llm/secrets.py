"""Scan every version of a set of files for secrets, each distinct content once per rule version.

Contents are addressed by their SHA-256. A ledger records which (content, rule
version) pairs were scanned and what was found. A scan looks only at pairs the
ledger lacks and joins the findings back to every path that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER = "blob string, rule string, version int, spans array<struct<start:long,end:long>>"


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches, left to right without overlap; those whose group
    ``group`` has fewer than ``least`` characters are dropped. Raise ``version``
    whenever any of these changes, so that contents are scanned again."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


# In order of precedence for spans with the same start. The character runs below a
# minimum length are left out in the pattern itself where that finds the same spans.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")
_RUN = 256


def _spans(text: Column, rule: Rule) -> Column:
    """Code point spans of the rule's matches, from the stretches between matches."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    parts = F.zip_with(F.zip_with(F.split(text, rule.pattern, -1), found, lambda gap, m: F.struct(
        F.length(gap).cast("long").alias("gap"), F.length(m).cast("long").alias("size"))),
        groups, lambda s, g: F.struct(s["gap"].alias("gap"), s["size"].alias("size"), F.length(g).alias("group")))
    nothing = F.array().cast("array<struct<start:long,end:long>>")
    zero = F.lit(0).cast("long")

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(part["size"], zero)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["group"] >= rule.least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    def within(run: Column) -> Column:
        return F.aggregate(run, F.struct(zero.alias("at"), nothing.alias("spans")), step)

    def begins(runs: Column) -> Column:
        return F.aggregate(runs, F.array(zero), lambda known, run: F.concat(
            known, F.array(F.element_at(known, -1) + run["at"])))

    def shifted(run: Column, begin: Column) -> Column:
        return F.transform(run["spans"], lambda s: F.struct((s["start"] + begin).alias("start"), (s["end"] + begin).alias("end")))

    # Adding to an array copies it, so places are summed within runs of matches, and the runs' lengths after that.
    runs = F.transform(F.array(parts), lambda all_parts: F.transform(
        F.sequence(F.lit(1), F.size(all_parts), F.lit(_RUN)), lambda at: within(F.slice(all_parts, at, _RUN))))
    spans = F.transform(runs, lambda run: F.flatten(F.zip_with(
        run, F.slice(begins(run), 1, F.size(run)), shifted)))
    return F.when(text.rlike(rule.pattern), spans[0]).otherwise(nothing)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the (content, rule version) pairs of ``versions`` that ``ledger`` lacks.

    ``versions`` has a ``text`` per stored version of a file; a NULL text counts
    as empty. Each distinct content is scanned once, whole.
    """
    text = F.coalesce("text", F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "rule", "version")).alias("seen"))
        current = F.array(*[F.lit(f"{r.kind}@{r.version}") for r in rules])
        blobs = blobs.join(seen, "blob", "left").where(
            F.col("seen").isNull() | (F.size(F.array_except(current, F.col("seen"))) > 0))
    else:
        blobs = blobs.withColumn("seen", F.lit(None).cast("array<string>"))
    blobs = blobs.dropDuplicates(["blob"])
    unseen = [F.when(F.coalesce(F.array_contains("seen", f"{r.kind}@{r.version}"), F.lit(False)), None).otherwise(
        F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"),
                 _spans(F.col("text"), r).alias("spans"))) for r in rules]
    return (blobs.select("blob", F.explode(F.filter(F.array(*unseen), lambda x: x.isNotNull())).alias("scan"))
            .select("blob", "scan.rule", "scan.version", "scan.spans"))


def findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` without its text, plus ``blob`` and ``found``: the spans of all current
    rules as (kind, start, end), ordered by start, then by the order of the rules."""
    current = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(f"{r.kind}@{r.version}"), F.lit(i))])
    per_blob = (ledger.where(F.size("spans") > 0)
                .withColumn("_order", F.try_element_at(current, F.concat_ws("@", "rule", "version")))
                .where(F.col("_order").isNotNull())
                .groupBy("blob").agg(F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(
                    s["start"].alias("start"), F.col("_order").alias("order"), s["end"].alias("end"),
                    F.col("rule").alias("kind"))))).alias("found")))
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    kinds = "array<struct<kind:string,start:long,end:long>>"
    return (versions.withColumn("blob", blob).drop("text").join(per_blob, "blob", "left")
            .withColumn("found", F.coalesce(F.transform(F.array_sort("found"), lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))), F.array().cast(kinds))))
