"""The session of the other tests, and small tables of made-up documents."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

WORDS = [a + b for a in "ba de fi go lu ma ne ri so tu".split() for b in "n r st lo mi ka pe vo".split()]


@pytest.fixture
def prose():
    """Draws invented texts of a given number of words; the same seed gives the same text."""
    return lambda seed, n: " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def table(spark):
    """A table of documents with columns whose names the operators might use themselves."""

    def build(texts, ids=None):
        rows = [(i, t, "x", 1.5) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, node string, score double").repartition(3)

    return build
