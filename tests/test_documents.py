"""Scoring many documents against one background, checked by hand and against the corpus model."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from phrasescope.functions.text import tokenize
from phrasescope.operators.background import keyword_background, keyword_document, top_words
from phrasescope.operators.documents import Background, score_documents
from phrasescope.operators.model import corpus_model
from phrasescope.operators.ngrams import count_unigrams, text_phrases
from phrasescope.operators.ranking import global_rank
from phrasescope.options import COMPAT, DEFAULT
from phrasescope.plans.documents import one_row_per_document
from phrasescope.sources.stopwords import StopWords

STOP = ["und", "die", "hatte", "dort"]
BG = "knie gelenk bruch arm bruch"
DOCS = [
    (1, "knie gelenk und knie gelenk schmerz"),
    (2, "Knie Gelenk und Knie Gelenk Schmerz"),
    (3, "oberarm bruchstelle"),
    (4, "arm bruch"),
    (5, "und die"),
    (6, "gelenk hat schmerz"),
]
# doc_id: (default matched, default score, compat matched, compat score)
EXPECTED = {
    1: (2, 0.645449165, 2, 0.759400138),
    2: (2, 0.645449165, 0, 0.0),
    3: (1, 0.924196241, 2, 0.635384916),
    4: (1, 0.700374990, 1, 0.930520648),
    5: (0, 0.0, 0, 0.0),
    6: (2, 0.634537791, 0, 0.0),
}
RANKING = {DEFAULT: [3, 4, 1, 2, 6, 5], COMPAT: [4, 1, 3, 2, 5, 6]}


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("tokens", tokenize("text"))


def _background(spark, texts, stop):
    bg = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("tokens", tokenize("text"))
    return Background.from_corpus(bg, stop)


@pytest.mark.parametrize("options", [DEFAULT, COMPAT])
def test_document_scores_by_hand(spark, options):
    stop = StopWords.of(spark, STOP, substring_test=options.substring_stop_test)
    docs = _docs(spark, DOCS)
    scored = score_documents(
        docs, ["doc_id"], _background(spark, [BG], stop), stop, options,
        match_texts=docs.select("doc_id", F.col("text").alias("match_text")),
    )
    got = {r["doc_id"]: (r["matched"], r["score"]) for r in scored.summary.collect()}
    offset = 2 if options is COMPAT else 0
    for doc_id, exp in EXPECTED.items():
        assert got[doc_id][0] == exp[offset], doc_id
        assert got[doc_id][1] == pytest.approx(exp[offset + 1], abs=1e-9), doc_id
    ranked = global_rank(scored.summary, [F.desc("score"), F.asc("doc_id")], partitions=3)
    assert [r["doc_id"] for r in ranked.orderBy("rank").collect()] == RANKING[options]


def test_keyword_background(spark):
    stop = StopWords.of(spark, STOP)
    corpus = _docs(spark, [(0, BG), DOCS[0]])
    top = top_words(count_unigrams(corpus, [], stop), 3)
    assert [(r["rank"], r["word"], r["n"]) for r in top.orderBy("rank").collect()] == [
        (1, "gelenk", 3), (2, "knie", 3), (3, "bruch", 2),
    ]
    assert keyword_document(top).first()["keywords"] == "gelenk knie bruch"
    bg = keyword_background(count_unigrams(corpus, [], stop), stop, 3)
    assert sorted(tuple(r) for r in bg.bigrams.collect()) == [("gelenk", "knie", 1), ("knie", "bruch", 1)]


def test_empty_keyword_background(spark):
    stop = StopWords.of(spark, STOP)
    corpus = _docs(spark, [(0, "und die")])
    doc = keyword_document(top_words(count_unigrams(corpus, [], stop), 3)).first()
    assert doc["keywords"] == "" and list(doc["tokens"]) == []


def _random_texts(seed, n, vocab):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        words = [rnd.choice(vocab) for _ in range(rnd.randint(0, 14))]
        out.append((i, " ".join(words)))
    return out


def test_documents_equal_the_corpus_model_run_per_document(spark):
    """Scoring all documents at once equals running the whole model once per document."""
    vocab = ["knie", "gelenk", "bruch", "arm", "und", "die", "Schmerz", "hüfte,", "fuß", "dort", "bein"]
    rows = _random_texts(7, 12, vocab) + [(100, "knie gelenk"), (101, ""), (102, "knie")]
    stop = StopWords.of(spark, STOP)
    bg_texts = ["knie gelenk bruch arm bruch", "hüfte fuß und bein schmerz knie"]
    docs = _docs(spark, rows)
    summary = score_documents(docs, ["doc_id"], _background(spark, bg_texts, stop), stop).summary
    got = {r["doc_id"]: (r["score"], r["matched"]) for r in summary.collect()}
    assert set(got) == {r[0] for r in rows}
    for doc_id, text in rows:
        model = corpus_model(
            spark.createDataFrame([(True, text)] + [(False, t) for t in bg_texts], "is_fg boolean, text string")
            .withColumn("tokens", tokenize("text")),
            stop,
        )
        own = [r["score"] for r in model.scores.where(F.col("fg_count") > 0).collect()]
        expected = sum(own) / len(own) if own else 0.0
        assert got[doc_id][1] == len(own)
        assert got[doc_id][0] == pytest.approx(expected, rel=1e-12, abs=1e-15)


def test_identical_documents_tie_exactly(spark):
    stop = StopWords.of(spark, STOP)
    text = "knie gelenk schmerz arm bein fuß hüfte knie bruch gelenk arm"
    docs = _docs(spark, [(i, text) for i in range(6)] + [(9, "arm bein")]).repartition(4)
    summary = score_documents(docs, ["doc_id"], _background(spark, [BG], stop), stop).summary
    scores = {r["doc_id"]: r["score"] for r in summary.collect()}
    assert len({scores[i] for i in range(6)}) == 1


def test_phrases_are_counted_within_the_row(spark):
    texts = [["a", "b", None, "a", "b", "a"], [], None, ["é"], [None], ["b", "a"]]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, content array<string>")
    found = {(r.id, r.w1, r.w2): tuple(r)[3:] for r in text_phrases(rows.coalesce(1), ["id"], "content").collect()}
    assert found == {
        (0, "a", "b"): (2, 3, 2, 5, 2, 3, 2),
        (0, "b", "a"): (1, 2, 3, 5, 2, 3, 2),
        (5, "b", "a"): (1, 1, 1, 2, 2, 1, 1),
    }


def test_scoring_pages_does_not_move_their_words(spark):
    stop = StopWords.of(spark, ["und"])
    pages = spark.createDataFrame([(1, ["a", "b", "und", "a"])], "id long, tokens array<string>").repartition("id")
    background = Background.from_corpus(spark.createDataFrame([(["a", "b"],)], "tokens array<string>"), stop)
    summary = score_documents(pages, ["id"], background, stop, one_row_per_key=True).summary
    plan = summary._jdf.queryExecution().executedPlan().toString()
    shuffles = [line.split("hashpartitioning")[1] for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [keys for keys in shuffles if "id#" in keys and ("w1#" in keys or "w2#" in keys)]


def test_rows_of_one_document_count_together(spark):
    rows = [(1, ["a", "b"]), (1, ["a", "b"]), (2, ["b"])]
    docs = one_row_per_document(spark.createDataFrame(rows, "doc_id long, tokens array<string>"))
    found = text_phrases(docs, ["doc_id"], "tokens").select("doc_id", "w1", "w2", "n", "n1").collect()
    assert [tuple(row) for row in found] == [(1, "a", "b", 2, 4)]


def test_substrings_are_found_within_the_row(spark):
    stop = StopWords.of(spark, STOP, substring_test=True)
    docs = _docs(spark, [*DOCS, (7, None)]).withColumn("match_text", F.col("text")).repartition("doc_id")
    background = _background(spark, [BG], stop)
    texts = docs.select("doc_id", "match_text")
    scored = score_documents(docs, ["doc_id"], background, stop, COMPAT, match_texts=texts, one_row_per_key=True)
    plan = scored.summary._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in shuffles if "doc_id#" in line and ("w1#" in line or "w2#" in line)]
    joined = score_documents(docs.drop("match_text"), ["doc_id"], background, stop, COMPAT, match_texts=texts)
    rows = [
        {(r.doc_id, r.phrase): tuple(r)[4:] for r in found.phrases.collect()} for found in (scored, joined)
    ]
    assert rows[0].keys() == rows[1].keys() and len(rows[0]) == 5
    for key, values in rows[0].items():
        assert values == pytest.approx(rows[1][key], rel=1e-12), key
