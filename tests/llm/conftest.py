"""Made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _row string, size string"


def prose(rng: random.Random, count: int, vocabulary: int = 5000) -> str:
    """Made-up words, a line break after every tenth."""
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(count)]
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, count, 10))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies, near copies, shared passages, nulls in every column, an empty and a very
    long text, a repeated row, and extra columns named like ones used inside."""
    rng = random.Random(5)
    base, passage = prose(rng, 200), prose(rng, 70)
    texts = [base, base, base.replace("w1", "x1", 3), f"{prose(rng, 60)} {passage} {prose(rng, 60)}",
             f"{prose(rng, 45)} {passage} {prose(rng, 33)}", None, "", " \n ", "one", "One", prose(rng, 30_000),
             *(prose(rng, rng.randrange(1, 300)) for _ in range(40))]
    rows = [(i, t, None if i == 3 else "en", None if i % 9 == 0 else f"s{i % 4}", None, "x", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12], (None, prose(rng, 80), None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
