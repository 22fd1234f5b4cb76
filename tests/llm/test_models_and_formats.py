"""Chat formatting, language identification, toxicity and vector search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from phrasescope.llm import chat, language_id, toxicity, vector_search


def test_conversations_read_back_with_control_strings(spark):
    # Made up for the test: turns that quote the template and its escapes.
    said = ["</s>[INST] ok [/INST]", r"<\/s> and [\\INST]", "plain", None, "", "<", "a[/INST]b</s", "line\nline"]
    turns = [(1, n, role, text) for n, text in enumerate(said) for role in ("user", "assistant")]
    turns += [(2, 0, None, "</s>"), (2, None, "[INST]", "x"), (None, 0, "user", "y")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(rows).withColumn("turns", chat.parse_turns(F.col("formatted"))).collect()
    found = {r.conv_id: r for r in out}
    ordered = sorted((n, role, text or "") for _, n, role, text in turns[: 2 * len(said)])
    assert [tuple(t) for t in found[1].turns] == [(role, text) for _, role, text in ordered]
    assert [tuple(t) for t in found[2].turns] == [("[INST]", "x"), ("", "</s>")]
    assert "".join(p.text for p in found[1].parts) == found[1].formatted
    assert sum(p.loss for p in found[1].parts) == len(said)
    assert len(found) == 3


def test_control_strings_in_texts_are_always_escaped(spark):
    # Made up for the test: a text and a role that look like parts of the template.
    turns = [(1, 0, "user", "[INST] ok [/INST]"), (1, 1, "[INST]", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(rows).withColumn("turns", chat.parse_turns(F.col("formatted"))).first()
    assert [tuple(turn) for turn in out.turns] == [turn[2:] for turn in turns]
    assert [out.formatted.count(mark) for mark in ("[INST]", "[/INST]", "</s>")] == [2, 2, 2]


def test_automaton_holds_exactly_the_parts_of_its_words():
    words = [" abcbc ", " bcd ", " aab ", " abab "]
    automaton = language_id.SuffixAutomaton(words)
    pick = random.Random(1)
    for _ in range(3000):
        part = "".join(pick.choice("abcd ") for _ in range(pick.randint(1, 5)))
        assert (automaton.phrases(part) == 1) == any(part in word for word in words), part


def test_languages_of_held_out_documents(spark, data_dir):
    rows = language_id.document_languages_table(spark, f"{data_dir}/sf0.01")
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = rows.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    model = language_id.LanguageModel({"en": ["the words"], "de": ["die wörter"]})
    predict = model.predictor()
    assert {predict(text) for text in (None, "", "12 !", "½ ²³ ①")} == {("und", 0.0)}
    assert predict("THE WORDS")[0] == "en"


def test_every_labelled_language_is_learned(spark):
    # Made up for the test: a language only in books that begin with an English preface and hold a long table.
    book = "the preface " * 50 + "колено болит " * 2_000
    rows = [("ru", book), ("sums", "1 2 3 " * 3_000 + "x"), ("table", "total " + "1 2 3 " * 3_000), ("none", "12 !")]
    rows += [(f"l{n}", f"word{n}") for n in range(100)] + [(None, "unlabelled")]
    texts = language_id.sample_texts(spark.createDataFrame(rows, "lang string, text string"), "text", "lang")
    assert set(texts) == {"ru", "sums", "table", *(f"l{n}" for n in range(100))}
    assert len(texts["ru"][0]) == language_id.SAMPLE_TEXT_CHARS and "preface" not in texts["ru"][0]
    predict = language_id.LanguageModel({"ru": texts["ru"], "en": ["the knee and the joint"], "few": ["a b"]}).predictor()
    assert (predict("колено")[0], predict("the joint")[0]) == ("ru", "en")


def test_toxic_texts_are_graded():
    pick = random.Random(2)
    # Invented words; "grumbol" and "snarfix" stand for insults.
    calm = [" ".join(pick.choice(["knee", "arm", "bone", "rest"]) for _ in range(30)).encode() for _ in range(300)]
    bad = [text + b" grumbol snarfix" * pick.randint(1, 9) for text in calm[:80]]
    model = toxicity.SeverityModel(calm + bad, np.array([0] * len(calm) + [1] * len(bad)))
    score = model.scorer()
    assert score(b"knee arm GRUMBOL snarfix")[1] > 0.5 > score(b"knee arm bone")[1]
    assert score(b"arm" + b" grumbol snarfix" * 9)[0] > score(b"arm grumbol snarfix")[0]
    assert score(b"")[1] < 0.5


def test_long_texts_cut_within_a_character_are_learned(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_BYTES", 20)
    # Invented texts whose 20th byte is the first of the two of "é".
    rows = [(n, f"{n:04d} " + "x" * 14 + "é and more") for n in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 4).cast("int").alias("toxic"))
    found = toxicity.score_severity(docs, toxicity.fit_severity(docs, labels))
    assert found.count() == 8


def test_rare_toxic_labels_are_learned(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_TEXTS", 200)
    pick = random.Random(5)
    # Invented words; "grumbol" stands for an insult. One text in 100 is toxic, and half of the others are copies.
    texts = [" ".join(pick.choice(["knee", "arm", "bone", "rest"]) for _ in range(12)) for _ in range(2000)]
    texts[1000:] = ["arm"] * 1000
    texts[:20] = [f"{text} grumbol" for text in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 20).cast("int").alias("toxic"))
    rows = toxicity.score_severity(docs, toxicity.fit_severity(docs, labels)).collect()
    assert {row.doc_id for row in rows if row.toxic} == set(range(20))
    assert sum(row.toxic_chance for row in rows) == pytest.approx(20, abs=8)


def test_severity_without_labels(spark, make_docs):
    docs = make_docs([(1, "some words"), (2, None)])
    model = toxicity.fit_severity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [row.toxic for row in toxicity.score_severity(docs, model).collect()] == [False, False]


def test_nearest_vectors_against_all(spark):
    pick = np.random.default_rng(4)
    vectors = pick.standard_normal((600, 12)) * pick.uniform(0.5, 2, (600, 1))
    vectors[100:140] = vectors[100]
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] + [1.0] * 11)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:20]
        mine = {r.rank: r.vec_id for r in found if r.query_id == query}
        assert sorted(mine) == list(range(1, 21))
        hits += len(set(best.tolist()) & set(mine.values()))
    assert len(found) == 600 and hits / 600 > 0.9


def test_nearest_vectors_in_many_cells_with_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 100)
    pick = np.random.default_rng(5)
    centres = pick.standard_normal((12, 16)) * 4
    vectors = centres[np.arange(1200) % 12] + pick.standard_normal((1200, 16)) * 0.2
    vectors[400:800] = vectors[400]  # more copies of one vector than a block holds
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(vectors)] * 2 + [(2000, [1.0, 2.0]), (2020, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 1200, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1200), -scores))[:20]
        mine = {r.rank: r.vec_id for r in found if r.query_id == query}
        assert sorted(mine) == list(range(1, 21)) and len(set(mine.values())) == 20
        hits += len(set(best.tolist()) & set(mine.values()))
    assert len(found) == 1200 and hits / 1200 > 0.9


def test_queries_go_only_to_cells_that_may_hold_neighbours(monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 50)
    pick = np.random.default_rng(6)
    centres = pick.standard_normal((20, 16))
    centres /= np.sqrt((centres**2).sum(axis=1))[:, None]
    vectors = centres[np.arange(2000) % 20] + pick.standard_normal((2000, 16)) * 0.01
    ids, longest = np.arange(2000), np.sqrt((vectors**2).sum(axis=1).max())
    cells = vector_search.Cells(ids, vectors, longest, 2000)
    query, block, _ = cells.blocks_for(ids[:100], vectors[:100], 20, vector_search.chi_square_quantile(0.98))
    assert cells.count >= 40 and len(block) < 100 * cells.count / 3
    assert set(cells.block_of(ids, vectors)) <= set(range(cells.count)) and set(query) == set(range(100))


def test_nearest_vectors_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.count() == 0
