"""From raw documents to packed training sequences, in stages that each write their result.

Run it with ``run(spark, path)``, where ``path`` is a folder with ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import exact_copies, mixing, near_copies, packing, quality
from larder.llm.columnar import stored
from larder.llm.jobs import default_tokenizer


def _set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns an operator needs, with the whole row in ``document``, so that no other column can clash with its own."""
    return docs.select(*needed, F.struct("*").alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality policy. A NULL or empty text has no words and goes."""
    return quality.rule_ledger(_set_aside(docs, "text")).where(quality.passes(max(quality.POLICIES))).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts, and one row of those repeated whole."""
    dropped = stored(exact_copies.exact_copies(docs).where(~F.col("kept"))
                     .select(F.col("doc_id").alias("_dropped"), F.col("text_sha256").alias("_sha256")).distinct(),
                     "dropped_documents")
    same = (docs["doc_id"].eqNullSafe(dropped["_dropped"])
            & (F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == dropped["_sha256"]))
    return docs.join(dropped, same, "left_anti").dropDuplicates()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-copies; texts without words and documents without a doc_id stay.

    Another text under the doc_id of a dropped one stays too.
    """
    dropped = stored(near_copies.near_copies(docs.select("doc_id", "text")).where(~F.col("kept"))
                     .select(F.col("doc_id").alias("_dropped"), F.col("content").alias("_content")).distinct(), "dropped_documents")
    same = (docs["doc_id"] == dropped["_dropped"]) & (F.xxhash64(docs["text"]) == dropped["_content"])
    return docs.join(dropped, same, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target weights; NULL is a source and language of its own."""
    return mixing.mix_sources(_set_aside(docs, "doc_id", "text", "source", "lang")).where("mixing.kept").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces, packed into sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
