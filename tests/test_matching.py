"""Substring matching as an equi-join, checked against plain substring tests."""

from __future__ import annotations

import random

from phrasescope.operators.matching import PhraseIndex, substring_matches

PIECES = ["arm", "bruch", "oberarm", "bruchstelle", "Arm", "a", "ab", "b", "knie,", "gelenk", "x", "", "  "]


def test_substring_matches_equal_brute_force(spark):
    rnd = random.Random(3)
    texts = []
    for i in range(40):
        n = rnd.randint(0, 12)
        texts.append((i, " ".join(rnd.choice(PIECES) for _ in range(n))))
    texts.append((98, None))
    texts.append((99, "arm\nbruch arm bruch"))
    phrases = [("arm", "bruch"), ("a", "b"), ("ab", "ab"), ("knie", "gelenk"), ("x", "x"), ("rm", "br"), ("oberarm", "b")]
    own = [(i, "arm", "x") for i in range(0, 40, 3)]
    df = spark.createDataFrame(texts, "id long, text string")
    shared = spark.createDataFrame(phrases, "w1 string, w2 string")
    own_df = spark.createDataFrame(own, "id long, w1 string, w2 string")
    got = {tuple(r) for r in substring_matches(df, ["id"], "text", own_phrases=own_df, shared_phrases=shared).collect()}
    expected = set()
    for i, t in texts:
        if t is None:
            continue
        for w1, w2 in phrases:
            if f"{w1} {w2}" in t:
                expected.add((i, w1, w2))
        for j, w1, w2 in own:
            if j == i and f"{w1} {w2}" in t:
                expected.add((i, w1, w2))
    assert got == expected
    unshared = substring_matches(df, ["id"], "text", own_phrases=own_df)
    assert {tuple(r) for r in unshared.collect()} == {e for e in expected if e in {(i, w1, w2) for i, w1, w2 in own}}


def test_phrases_found_in_a_text_equal_brute_force():
    rnd = random.Random(4)
    phrases = [("arm", "bruch"), ("a", "b"), ("ab", "ab"), ("knie", "gelenk"), ("x", "x"), ("rm", "br"), ("oberarm", "b")]
    for _ in range(200):
        text = " ".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 12)))
        expected = {(w1, w2) for w1, w2 in phrases if f"{w1} {w2}" in text}
        assert PhraseIndex(phrases).found_in(text) == expected
        assert PhraseIndex(phrases).found_in(text, searched_at_most=-1) == expected
