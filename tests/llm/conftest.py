"""Small tables for the corpus preparation tests."""

from __future__ import annotations

import random

import pytest

DOCUMENT_COLUMNS = "doc_id long, text string, print string, key long, runs int, data string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with further columns, whose names the operators use inside."""

    def make(texts):
        rows = [(n, text, "x", 1, 2, "y") for n, text in texts]
        return spark.createDataFrame(rows, DOCUMENT_COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: null, empty, blank, very long, repeated, near copies and other scripts."""
    pick = random.Random(3)
    words = ["the", "knee", "joint", "hurts", "é", "漢字", "A1", "don't", "\n", "  ", "🙂", "License"]
    texts = [None, "", "   ", "...", "x"]
    texts += [" ".join(pick.choice(words) for _ in range(pick.randint(1, 120))) for _ in range(25)]
    base = " ".join(f"w{pick.randint(0, 400)}" for _ in range(300))
    texts += [base, base, base.replace("w1", "v1", 1), base + " end", "start " + base, "Ha " * 400, base * 30]
    return [*enumerate(texts), (7, texts[7])]
