"""Find documents whose texts are identical, with mergeable counting quotient filters.

Each task turns the 64-bit fingerprints of its documents into a counting
quotient filter: the high bits (quotient) pick a slot range, the low bits
(remainder) are stored sorted with a count. Filters of the same range merge
without loss by merging their sorted remainders and adding counts. Only
documents whose fingerprint has a count above one have their texts compared,
byte for byte; all others are unique for certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _filters(range_bits: int):
    """Arrow mapper: fingerprints of one task -> one sorted filter per slot range."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if not parts:
            return
        remainders, counts = np.unique(np.concatenate(parts), return_counts=True)
        quotients = (remainders >> np.uint64(64 - range_bits)).astype(np.int64)
        slots, starts = np.unique(quotients, return_index=True)
        ends = np.append(starts[1:], len(remainders))
        yield pa.RecordBatch.from_arrays([
            pa.array(slots, pa.int64()),
            pa.array([remainders[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            pa.array([counts[a:b].astype(np.int64).tobytes() for a, b in zip(starts, ends)], pa.binary()),
        ], names=["slots", "remainders", "counts"])
    return build


def merge_filters(filters: pa.Table) -> pa.Table:
    """Merge the filters of one slot range; return the fingerprints counted more than once."""
    remainders = np.concatenate([np.frombuffer(b, np.uint64) for b in filters["remainders"].to_pylist()])
    counts = np.concatenate([np.frombuffer(b, np.int64) for b in filters["counts"].to_pylist()])
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.append(True, remainders[1:] != remainders[:-1]))
    total = np.add.reduceat(counts, first)
    return pa.table({"fingerprint": pa.array(remainders[first][total > 1].view(np.int64), pa.int64())})


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """fingerprint: values that ``fingerprints`` (one BIGINT column, no NULLs) holds more than once.

    There are about as many slot ranges as input partitions, so each merge
    handles about as many fingerprints as one input partition.
    """
    range_bits = max(3, min(24, (fingerprints.rdd.getNumPartitions() - 1).bit_length()))
    return (fingerprints.mapInArrow(_filters(range_bits), "slots long, remainders binary, counts binary")
            .groupBy("slots").applyInArrow(merge_filters, "fingerprint long"))


def exact_copies(documents: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256: one row per document.

    Texts are equal when their bytes are; a NULL text equals an empty one. Of
    equal texts the row with the largest ``doc_id`` stays (``kept``), and
    ``group_size`` counts the rows of the group. Rows repeated under one
    doc_id are the same document and share its verdict; rows without a doc_id
    stay only when no row with the same text has one. An empty table gives an
    empty result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("fingerprint"))
    repeated = repeated_fingerprints(rows.select("fingerprint"))
    # Grouping by the text itself is the comparison of bytes; copies collapse before the shuffle.
    groups = (rows.join(repeated, "fingerprint", "left_semi").groupBy("text")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (documents.select("doc_id", F.sha2(text, 256).alias("text_sha256"))
            .join(groups, "text_sha256", "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.when(F.col("group_size").isNull(), True)
                    .otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256"))
