"""Text files read line by line, fused match text, and tables written and read back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from phrasescope.functions.text import normalize_text, tokenize
from phrasescope.operators.documents import Background, score_documents
from phrasescope.operators.ngrams import count_bigrams
from phrasescope.options import COMPAT
from phrasescope.plans.files import read_text_file_lines
from phrasescope.sources.stopwords import StopWords

STOP = ["und", "die", "hatte", "dort"]


def test_file_lines_and_fused_text(spark, scratch):
    path = f"{scratch}/a.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Knie Gelenk\nArm Bruch.\n")
    lines = read_text_file_lines(spark, path)
    assert [(r["line_no"], r["value"]) for r in lines.orderBy("line_no").collect()] == [(1, "Knie Gelenk"), (2, "Arm Bruch.")]
    pairs = {f"{r['w1']} {r['w2']}" for r in count_bigrams(lines, [], None).collect()}
    assert pairs == {"knie gelenk", "arm bruch"}
    fused = lines.groupBy("path").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("line_no", "value"))).getField("value"), "").alias("raw")
    )
    assert fused.select(normalize_text("raw")).first()[0] == "knie gelenkarm bruch"
    one_row = spark.createDataFrame([("Knie Gelenk Arm Bruch.",)], "text string").withColumn("tokens", tokenize("text"))
    assert "gelenk arm" in {f"{r['w1']} {r['w2']}" for r in count_bigrams(one_row, [], None).collect()}


def test_file_foreground_matches_on_normalized_text(spark, scratch):
    path = f"{scratch}/b.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Knie Gelenk und Knie Gelenk Schmerz")
    stop = StopWords.of(spark, STOP, substring_test=True)
    lines = read_text_file_lines(spark, path).withColumn("file", F.lit(1))
    bg = spark.createDataFrame([("knie gelenk bruch arm bruch",)], "text string").withColumn("tokens", tokenize("text"))
    match = lines.groupBy("file").agg(normalize_text(F.concat_ws("", F.collect_list("value"))).alias("match_text"))
    summary = score_documents(lines, ["file"], Background.from_corpus(bg, stop), stop, COMPAT, match_texts=match).summary
    assert summary.first()["score"] == pytest.approx(0.759400138, abs=1e-9)
