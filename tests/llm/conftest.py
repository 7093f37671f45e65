"""Small invented documents with odd rows, which every corpus operator has to take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, size long, kept boolean"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeinorstlu", k=rng.randint(1, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """Made up for the tests: copies, near copies, shared passages, blanks, nulls and a long text."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(1, 300)) for _ in range(60)]
    passage = sentence(rng, 25)
    base = sentence(rng, 200)
    texts += [base, base.replace(" ", "\n\t"), " " + base + " x", base.upper(), base + " " + sentence(rng, 10)]
    texts += [f"{sentence(rng, 40)} {passage} {sentence(rng, 5)}" for _ in range(4)]
    texts += [None, "", "  \n", "a", "a b c d", "A b  c d", "x " * 60, sentence(rng, 20_000), "é œ 中文 \x1c\x85 it's 42nd <|endoftext|>"]
    return [(i, t, (None, "b", "a", "a", "a")[i % 5], 1, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """With columns named like the operators' own."""
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
