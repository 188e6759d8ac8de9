"""Small documents, made up for these tests, with nulls, empty texts, copies and long words."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, chunk string"


def make_rows() -> list[tuple]:
    rng = random.Random(5)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(1, 9)))
    shared = " ".join(word("abcdefgh") for _ in range(60))
    texts = [" ".join(word("abcdefgh" if i % 2 else "pqrstuvwéü") for _ in range(rng.randint(1, 150))) for i in range(60)]
    texts = [t + " " + shared + " " + word("xyz") if i % 7 == 0 else t for i, t in enumerate(texts)]
    texts += [texts[3], texts[3], texts[9] + " end", None, "", "   ", "...", "a" * 30_000, "ab " * 5_000, "Ωmega ẞ\n\ttab 12345"]
    rows = [(i, t, None if i % 9 == 0 else "xx" if i % 2 else "yy", None if i % 11 == 0 else f"s{i % 4}",
             len(t or ""), "extra", "column") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5]]


@pytest.fixture(scope="session")
def rows():
    return make_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
