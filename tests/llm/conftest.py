"""Made-up documents with the odd rows that every operator has to take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, label string, kept string, score string"


def sentence(seed: int, words: int) -> str:
    """A made-up text: random words that repeat for the same seed."""
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghilmnorstu", k=source.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Made-up texts: copies in another case, near copies, ties, nulls, blanks and a very long text."""
    long_text = sentence(1, 120)
    changed = long_text.split()
    changed[60] = "replaced"
    further = list(changed)
    further[20] = "again"
    return [
        (1, long_text),
        (2, long_text.upper()),
        (3, " ".join(changed)),
        (4, " ".join(further) + " and more"),
        (5, None),
        (6, ""),
        (7, " \n\t "),
        (8, "two words"),
        (9, "Two\nWords"),
        (10, "É é ÉCOLE école"),
        (11, "é é école école"),
        (12, sentence(2, 30_000)),
        (13, "... !!! ???"),
        (14, "one two three four five"),
        (15, None),
    ]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with extra columns named like those the operators add."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
