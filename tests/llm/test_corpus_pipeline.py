"""Stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from phrasescope.llm import language_id


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_stay_when_no_language_is_known(spark, lang):
    texts = ["the knee", "колено", None, "", "12 !"]
    docs = spark.createDataFrame([(n, text, lang) for n, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(tuple(row) for row in kept) == [(0, "the knee", lang), (1, "колено", lang)]


def test_language_of_held_out_documents_is_kept(spark):
    rows = [(n, "the knee hurts", "en") for n in range(20)] + [(n, "колено болит", "ru") for n in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.where((F.col("lang") == "en") | language_id.held_out())
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(kept) == sorted(docs.collect()) and {row.lang for row in kept} == {"en", "ru"}


def test_survivors_of_all_stages(spark, scratch):
    pick = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdfgkl" for b in ("a", "e", "ou") for c in ("ne", "rm", "st", "ck")]

    def prose(count):
        return " ".join(pick.choice(words) for _ in range(count))

    first, passage, item = prose(200), prose(60), prose(30)
    own = [prose(150) for _ in range(3)]
    texts = {
        0: first,
        1: first,  # a copy
        2: f"{own[0]} {passage}",
        3: f"{own[1]}\n{passage}",  # shares a passage with the one before
        4: f"{own[2]} {item}",  # holds a benchmark item
        5: None,
        6: "12 !",
    }
    rows = [(n, text, "en", "web", len(text or "")) for n, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {row.doc_id: row for row in corpus_pipeline.run(spark, scratch).collect()}
    assert set(kept) == {0, 2, 3}
    assert kept[0].text_sha256 == hashlib.sha256(first.encode()).hexdigest()
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in kept.values())
    assert kept[2].n_tokens < kept[0].n_tokens
