"""Spelling variants, SentencePiece ids and collocations against plain restatements and the library itself."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from larder.llm import phrases, pieces, spelling
from tests.llm import plain_words
from tests.llm.conftest import sentence


@pytest.fixture(params=["odd rows", "tables", "odd tables"])
def docs(request, spark, odd_docs, sf0001, odd):
    if request.param == "odd rows":
        return odd_docs
    return spark.read.parquet(f"{sf0001 if request.param == 'tables' else odd}/documents.parquet")


@pytest.fixture(scope="module")
def piece_model():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.isfile(path):
        pytest.skip("no SentencePiece model")
    return path


def test_spelling_variants(docs):
    words = spelling.text_words(docs)
    counts = Counter(r["word"] for r in words.collect())
    want = plain_words.spelling_variants({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    got = [tuple(r) for r in spelling.spelling_variants(words).collect()]
    assert len(got) == len(want) and set(got) == want


def test_spelling_chains_ties_and_repeated_letters(spark):
    """Made-up words: chains of forms, equal partners, runs of one letter, accents and the shortest length."""
    counts = {"haaaus": 3, "haaus": 6, "haus": 50, "hauus": 6, "abcde": 3, "abcdf": 6, "abcdg": 6, "éabcd": 4, "èabcd": 9,
              "aaaaa": 5, "aaaaaa": 11, "aaaaaaa": 22, "aaaaaaaa": 44, "bcdefg": 3, "cbdefg": 9, "zzzzz": 2, "xyzzy": 8}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    got = {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string"), 3, 4).collect()}
    assert got == plain_words.spelling_variants({w: n for w, n in counts.items() if n >= 3})
    assert {r[0]: r[2] for r in got}["haaaus"] == "haus" and {r[0]: r[2] for r in got}["aaaaa"] == "aaaaaaaa"


def test_piece_ids_are_those_of_the_library(docs, piece_model):
    codec = pieces.PieceCodec(piece_model)
    got = pieces.decode_ids(pieces.encode_texts(docs, piece_model), piece_model).collect()
    want = [(r["doc_id"], ids := codec.model.encode(r["text"] or ""), codec.model.decode(ids))
            for r in docs.select("doc_id", "text").collect()]
    assert codec.separable and sorted(map(tuple, got)) == sorted(want)


def test_piece_ids_of_odd_strings(piece_model, monkeypatch):
    draw = random.Random(1)
    parts = [" ", "  ", "▁", "a", "b", "é", "\n", "\t", "𝒳", "<s>", "the", ".", "\0", "①", "　"]  # made up
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(3000)] + ["", None]
    ids = [[draw.choice([0, 1, 2, 259, 264, 28705, 3, 4, 13, 229, 148, 163]) for _ in range(draw.randrange(8))]
           for _ in range(3000)]
    monkeypatch.setattr(pieces, "_KEPT_BYTES", 10_000)  # the table is emptied again and again
    codec = pieces.PieceCodec(piece_model)
    for separable in (True, False):
        codec.separable = separable
        for at in range(0, len(texts), 500):
            given = texts[at:at + 500]
            assert codec.encode(pa.array(given, pa.string())).to_pylist() == codec.model.encode([t or "" for t in given])
    assert codec.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == codec.model.decode(ids)


@pytest.mark.parametrize("most", [1_000_000, 4000])
def test_collocations(docs, most):
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    got = sorted(map(tuple, phrases.collocations(docs, 5, 200, most=most).collect()))
    assert got == plain_words.collocations(rows, 5, 200)


def test_collocations_within_longer_ones_and_across_marks(spark):
    draw = random.Random(3)
    texts = ["New York City hall, " + sentence(draw, 6, 9) + "!York City\tNew  York;\n" + "a a a a a " * draw.randrange(3)
             for _ in range(200)]
    rows = [(t, draw.choice(["en", "de", None])) for t in texts] + [(None, "en"), ("", None), ("...", "fr")]
    got = sorted(map(tuple, phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), 10).collect()))
    assert got == plain_words.collocations([(lang, text) for text, lang in rows], 10, 2000)
    assert ("en", "new york city hall") in {r[0:3:2] for r in got}


def test_word_streams_come_in_short_rows(spark):
    text = "one two three four, " * 20_000
    rows = spark.createDataFrame([(text, "en")], "text string, lang string").mapInArrow(phrases._streams, phrases.STREAMS).collect()
    assert max(len(r["stream"]) for r in rows) <= 2 * phrases.ROW_WORDS
    assert all(r["stream"][0] == 0 for r in rows)
    assert sum(p > 0 for r in rows for p in r["stream"]) == 80_000
    assert {(w["word"], w["n"]) for r in rows for w in r["held"]} == {(w, 20_000) for w in ("one", "two", "three", "four")}


@pytest.mark.parametrize("digits", [1, 2, 3])
def test_trie_finds_its_phrases_only(digits):
    import numpy as np

    draw = np.random.default_rng(digits)
    most = min(256 ** digits, 5000)
    held = np.unique(draw.integers(1, most, (3000, 2)).astype(np.int32) // np.array([[1, 7]], np.int32) + 1, axis=0)
    held = held[(held < 256 ** digits).all(axis=1)]
    trie = phrases.build_trie(held, digits)
    stream = draw.integers(0, most, 20_000).astype(np.int32)
    stream[5000:5000 + held.size] = held.ravel()
    at, phrase = phrases.walk(trie, stream)
    known = set(map(tuple, held.tolist()))
    assert at.tolist() == [i for i, pair in enumerate(zip(stream.tolist(), stream[1:].tolist())) if pair in known]
    assert (trie.phrases[phrase] == np.stack([stream[at], stream[at + 1]], axis=1)).all()


def test_empty_tables(no_docs, piece_model):
    none = [spelling.spelling_variants(spelling.text_words(no_docs)), phrases.collocations(no_docs),
            pieces.decode_ids(pieces.encode_texts(no_docs, piece_model), piece_model)]
    assert [df.count() for df in none] == [0, 0, 0]
