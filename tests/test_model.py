"""The phrase model on a hand-computed example, and its invariants."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from phrasescope.functions.text import tokenize
from phrasescope.operators.model import corpus_model, split_model
from phrasescope.options import COMPAT, DEFAULT
from phrasescope.sources.stopwords import StopWords

STOP = ["und", "die", "hatte", "dort"]
FG = "knie gelenk und knie gelenk schmerz"
BG = "knie gelenk bruch arm bruch"

# phrase: fg, bg, w1_fg, w2_fg, informativeness, default phraseness, compat phraseness
EXPECTED = {
    "knie gelenk": (2, 1, 2, 2, 0.196218054, 0.535168633, 0.671909801),
    "gelenk schmerz": (1, 0, 2, 1, 0.202732554, 0.356779089, 0.447939867),
    "gelenk bruch": (0, 1, 2, 0, -0.071920518, 0.178389544, 0.223969934),
    "arm bruch": (0, 1, 0, 0, -0.071920518, 0.315716081, 0.361296470),
    "bruch arm": (0, 1, 0, 0, -0.071920518, 0.315716081, 0.361296470),
}


def _corpus(spark, fg, bg):
    rows = [(True, t) for t in fg] + [(False, t) for t in bg]
    return spark.createDataFrame(rows, "is_fg boolean, text string").withColumn("tokens", tokenize("text"))


@pytest.mark.parametrize("options,column", [(DEFAULT, 5), (COMPAT, 6)])
def test_hand_computed_scores(spark, options, column):
    stop = StopWords.of(spark, STOP, substring_test=options.substring_stop_test)
    model = corpus_model(_corpus(spark, [FG], [BG]), stop, options)
    totals = model.totals.first().asDict()
    assert totals == {"v2": 5, "n2_fg": 3, "n2_bg": 4, "v1": 5 if column == 5 else 7, "n1_fg": 5}
    rows = {r["phrase"]: r for r in model.scores.collect()}
    assert set(rows) == set(EXPECTED)
    for phrase, exp in EXPECTED.items():
        r = rows[phrase]
        assert (r["fg_count"], r["bg_count"], r["w1_fg"], r["w2_fg"]) == exp[:4]
        assert r["informativeness"] == pytest.approx(exp[4], abs=1e-9)
        assert r["phraseness"] == pytest.approx(exp[column], abs=1e-9)
        assert r["score"] == pytest.approx(exp[4] + exp[column], abs=1e-9)


def test_compat_knie_gelenk_by_hand(spark):
    stop = StopWords.of(spark, STOP, substring_test=True)
    r = corpus_model(_corpus(spark, [FG], [BG]), stop, COMPAT).scores.where(F.col("phrase") == "knie gelenk").first()
    assert r["phraseness"] == pytest.approx(3 / 8 * math.log((3 / 8) / (3 / 12) ** 2), abs=1e-12)
    assert r["informativeness"] == pytest.approx(3 / 8 * math.log((3 / 8) / (2 / 9)), abs=1e-12)


def test_probabilities_sum_to_one(spark):
    stop = StopWords.of(spark, STOP)
    fg = [FG, "arm schmerz knie", "bruch bruch bruch"]
    bg = [BG, "schmerz und knie gelenk", "hüfte arm"]
    probs = corpus_model(_corpus(spark, fg, bg), stop).scores.agg(F.sum("p_fg"), F.sum("p_bg")).first()
    assert probs[0] == pytest.approx(1.0, abs=1e-12)
    assert probs[1] == pytest.approx(1.0, abs=1e-12)


def test_same_texts_have_no_informativeness(spark):
    stop = StopWords.of(spark, STOP)
    texts = [FG, BG, "arm schmerz knie"]
    scores = corpus_model(_corpus(spark, texts, texts), stop).scores
    assert all(abs(r["informativeness"]) < 1e-15 for r in scores.collect())


def test_weights(spark):
    stop = StopWords.of(spark, STOP)
    options = DEFAULT.with_weights(0.3, 0.7)
    for r in corpus_model(_corpus(spark, [FG], [BG]), stop, options).scores.collect():
        assert r["score"] == pytest.approx(0.3 * r["phraseness"] + 0.7 * r["informativeness"], abs=1e-15)


def test_repartitioning_changes_nothing(spark):
    stop = StopWords.of(spark, STOP)
    corpus = _corpus(spark, [FG, "arm schmerz knie"], [BG, "hüfte arm"])
    a = {r["phrase"]: r["score"] for r in corpus_model(corpus, stop).scores.collect()}
    b = {r["phrase"]: r["score"] for r in corpus_model(corpus.repartition(7), stop).scores.collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)


def test_best_phrases_of_groups_need_few_scores(spark):
    # Texts made up for the test: terms of two words, some far more frequent than others.
    draw, terms = random.Random(5), [f"a{n} b{n}" for n in range(60)]
    often = [1 / (n + 1) for n in range(60)]
    rows = [(n, draw.choice(["a", "b", None]), " ".join(draw.choices(terms, often, k=100))) for n in range(60)]
    # A group with fewer phrases than are asked for.
    rows.append((60, "c", "a1 b1"))
    corpus = spark.createDataFrame(rows, "id long, g string, text string").withColumn("tokens", tokenize("text"))
    stop = StopWords.of(spark, STOP)
    whole, few = split_model(corpus, "g", stop), split_model(corpus, "g", stop, row_keys=["id"], best=5)

    def top(model):
        scores = {}
        for row in model.scores.collect():
            scores.setdefault(row.g, []).append((-row.score, row.phrase, row.fg_count, row.bg_count))
        return {g: sorted(found)[:5] for g, found in scores.items()}

    assert top(few) == top(whole)
    assert few.scores.count() < whole.scores.count() / 2
