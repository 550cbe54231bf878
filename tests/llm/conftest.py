"""Small made-up corpora, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_text(rng: random.Random, words: int, letters: str = "aeioulnrst") -> str:
    found = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(words)]
    return "".join(word + (".\n" if i % 12 == 11 else " ") for i, word in enumerate(found))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, repeated and very long texts, null columns, and columns named like internal ones."""
    rng = random.Random(7)
    texts = [None, "", " \n\t ", "one", "one", made_up_text(rng, 60_000), "x" * 100_000, "naïve 東京 🙂 text", "\n" * 500]
    texts += [made_up_text(rng, 80)] * 3 + [made_up_text(rng, 80) for _ in range(8)]
    rows = [(3 * i, text, None, (None, "a", "b")[i % 3], i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS size", "'x' AS row_id", "3 AS class_id", "4 AS keep_id", "5 AS tokens", "6 AS copies"
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
