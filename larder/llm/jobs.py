"""Jobs over the tables of a folder: each reads them whole and applies one operator of this subpackage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (exact_copies, language, mixing, near_copies, packing, passages, phrases, pieces, quality,
                        repeats, secrets)
from larder.llm.columnar import stored


def documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/documents.parquet")


def default_tokenizer() -> str:
    """The word tokenizer among the files of the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def default_piece_model() -> str:
    """The SentencePiece model among the files of the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pack_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document's token pieces with their sequence of at most 2048 tokens and place there."""
    return packing.pack_documents(documents(spark, path), default_tokenizer())


def secret_spans(spark: SparkSession, path: str, ledger: DataFrame | None = None) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the base kinds' spans, and all spans.

    Contents that ``ledger``, the stored result of earlier scans, already covers are not scanned again.
    """
    docs = documents(spark, path).select("doc_id", "text")
    scanned = stored(secrets.scan_unseen(docs, ledger), "secret_ledger")
    found = secrets.findings(docs, scanned if ledger is None else ledger.unionByName(scanned))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def mixed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document's sampling probability towards the target weights, and whether it was drawn."""
    return (mixing.mix_sources(documents(spark, path).select("doc_id", "text", "source", "lang")).drop("text")
            .select("doc_id", "source", "lang", "mixing.*"))


def near_copy_classes(spark: SparkSession, path: str) -> DataFrame:
    """The class of near-copies of every document."""
    return near_copies.near_copies(documents(spark, path))


def repeated_bytes(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    cut = repeats.remove_repeats(documents(spark, path))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, path: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier one, edits included."""
    return passages.shared_passages(documents(spark, path))


def exact_copy_groups(spark: SparkSession, path: str) -> DataFrame:
    """The group of identical texts of every document, and which one stays."""
    return exact_copies.exact_copies(documents(spark, path))


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = quality.rule_ledger(documents(spark, path).select("doc_id", "text"))
    base = F.col("failures").bitwiseAND(quality.policy_mask(quality.BASE_RULES)) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), quality.passes(max(quality.POLICIES)).alias("kept"), "failures")


def predicted_languages(spark: SparkSession, path: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from training."""
    docs = documents(spark, path).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    model = language.fit(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def piece_digests(spark: SparkSession, path: str) -> DataFrame:
    """How many SentencePiece ids every document has, and digests of the ids and of the text decoded from them."""
    model = default_piece_model()
    decoded = pieces.decode_ids(pieces.encode_texts(documents(spark, path), model), model)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, path: str) -> DataFrame:
    """The phrases of two to four words that are typical of each language."""
    return phrases.collocations(documents(spark, path))
