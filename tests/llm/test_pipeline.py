"""The corpus pipeline on odd, repeated, clashing and empty documents."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import sentence

CLASHES = ["_words", "_odds", "n_words", "failures", "mixing", "kept", "document", "content", "_dropped", "_content"]


@pytest.fixture(scope="module")
def clashing(spark):
    """Made-up documents: near copies, a doc_id that two texts share, NULLs, and columns named like the operators' own."""
    draw = random.Random(12)
    texts = [sentence(draw, 120, 5000) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, f"{t} tail") for i, t in enumerate(texts[:10])]  # near copies
    rows += [(100, sentence(draw, 120, 5000)), (None, sentence(draw, 90, 5000)), (200, None), (201, ""), rows[5]]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string")})
    return df.withColumns({c: F.lit(7) for c in CLASHES}).repartition(4)


def test_stages_keep_rows_as_they_are(spark, clashing):
    given = {(r["doc_id"], r["text"]) for r in clashing.collect()}
    docs = clashing
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == clashing.columns, name
        rows = docs.collect()
        assert all(r[c] == 7 for r in rows for c in CLASHES), name
        assert {(r["doc_id"], r["text"]) for r in rows} <= given, name
        if name == "near dedup":
            left = [(r["doc_id"], r["text"]) for r in rows]
            assert len(left) == len(set(left)) == 42
            assert sum(d == 100 for d, _ in left) == 1 and sum(d is None for d, _ in left) == 1


def test_pipeline_runs_whole_and_on_an_empty_table(spark, clashing, no_docs, tmp_path):
    if not os.path.isfile(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")):
        pytest.skip("no tokenizer file")
    for name, docs in (("clashing", clashing), ("none", no_docs)):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path / name))
        assert (packed.count() > 0) == (name == "clashing")
