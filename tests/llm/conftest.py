"""Documents made up for the tests: odd rows of every kind, with extra columns that clash with result names."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept boolean, content long, "
          "bucket string, length int")


def sentence(draw: random.Random, words: int, kinds: int = 400) -> str:
    return " ".join(f"w{draw.randrange(kinds)}" for _ in range(words))


def odd_documents() -> list[tuple]:
    draw = random.Random(5)
    base = [sentence(draw, 80) for _ in range(12)]
    shared = sentence(draw, 60)
    texts = [None, "", " \n\t ", "one", "Ünï çødé " * 30, "a" * 3000, sentence(draw, 30_000, 5000), "word " * 300,
             "line one\nline one\n\nline two\nline one", "%%% ### $$$ " * 20, "0123 4567 89", None, ""]
    texts += base + base[:5] + [base[0]] * 6  # ties and many copies
    texts += [f"{t} tail{i}" for i, t in enumerate(base[:6])]  # near-copies
    texts += [f"{sentence(draw, 70)}\n{shared}\n{sentence(draw, 40)}" for _ in range(5)]
    rows = [(i * 3 % 101, t, ["en", "de", None][i % 3], ["s0", "s0", "s1", None][i % 4], -1, None, 7, "b", 0)
            for i, t in enumerate(texts)]
    return rows + [rows[14], rows[0]]  # rows repeated whole


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
