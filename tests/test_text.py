"""Normalisation, tokens and bigram formation on hand-made texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from phrasescope.functions.text import normalize_text, tokenize
from phrasescope.operators.ngrams import count_bigrams, count_unigrams, token_rows

CASES = [
    ("Knie-Gelenk, z.B. 1.200", ["kniegelenk", "zb", "1200"], 2),
    ("  Hüfte\tFuß  ", ["hüfte", "fuß"], 1),
    ("40° → $5 + x_y", ["40°", "→", "$5", "+", "xy"], 4),
    ("„Bein“ – Arm[3]", ["bein", "arm3"], 1),
    ("a\xa0b", ["a\xa0b"], 0),
    ("a\x0bb", ["a", "b"], 1),
    ("eins", ["eins"], 0),
    ("", [], 0),
    (" ", [], 0),
    ("?!", [], 0),
    (None, [], 0),
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t) for i, (t, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "id long, text string").withColumn("tokens", tokenize("text"))


def test_tokens(texts):
    got = {r["id"]: list(r["tokens"]) for r in texts.collect()}
    for i, (_, tokens, _) in enumerate(CASES):
        assert got[i] == tokens, CASES[i]


def test_bigram_counts_per_text(texts):
    pairs = count_bigrams(texts, ["id"], None).groupBy("id").agg(F.sum("n").alias("n")).collect()
    got = {r["id"]: r["n"] for r in pairs}
    for i, (_, _, n) in enumerate(CASES):
        assert got.get(i, 0) == n, CASES[i]


def test_normalize_keeps_leading_blank_and_no_break_space(spark):
    df = spark.createDataFrame([("  A.\t\tB\xa0C ",), (None,)], "text string")
    got = [r[0] for r in df.select(normalize_text("text")).collect()]
    assert got == [" a b\xa0c ", ""]


def test_token_rows_positions(spark):
    df = spark.createDataFrame([(1, "x y z")], "id long, text string").withColumn("tokens", tokenize("text"))
    rows = [tuple(r) for r in token_rows(df, ["id"]).orderBy("pos").collect()]
    assert rows == [(1, 1, "x", "y"), (1, 2, "y", "z"), (1, 3, "z", None)]


def test_bigrams_never_cross_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "c d")], "k long, text string").withColumn("tokens", tokenize("text"))
    pairs = {(r["w1"], r["w2"]) for r in count_bigrams(df, ["k"], None).collect()}
    assert pairs == {("a", "b"), ("c", "d")}
    words = {r["word"]: r["n"] for r in count_unigrams(df, ["k"], None).collect()}
    assert words == {"a": 1, "b": 1, "c": 1, "d": 1}
