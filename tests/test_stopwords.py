"""Stop-word parsing and the exact and substring stop tests."""

from __future__ import annotations

from phrasescope.functions.text import tokenize
from phrasescope.operators.ngrams import count_bigrams, count_unigrams
from phrasescope.sources.stopwords import StopWords, parse_stop_lines, read_stop_word_files, substrings

STOP = ["und", "die", "hatte", "dort"]


def _counts(spark, text, substring):
    stop = StopWords.of(spark, STOP, substring_test=substring)
    df = spark.createDataFrame([(text,)], "text string").withColumn("tokens", tokenize("text"))
    words = {r["word"] for r in count_unigrams(df, [], stop).collect()}
    pairs = {f"{r['w1']} {r['w2']}" for r in count_bigrams(df, [], stop).collect()}
    return words, pairs


def test_exact_stop_test(spark):
    assert _counts(spark, "knie und gelenk", False) == ({"knie", "gelenk"}, set())
    assert _counts(spark, "gelenk hat schmerz", False) == (
        {"gelenk", "hat", "schmerz"},
        {"gelenk hat", "hat schmerz"},
    )
    assert _counts(spark, "ort knie", False) == ({"ort", "knie"}, {"ort knie"})


def test_substring_stop_test(spark):
    assert _counts(spark, "knie und gelenk", True) == ({"knie", "gelenk"}, set())
    assert _counts(spark, "gelenk hat schmerz", True) == ({"gelenk", "schmerz"}, set())
    assert _counts(spark, "ort knie", True) == ({"knie"}, set())


def test_parse_stop_lines(spark):
    # Made-up list lines: a byte-order mark, a two-word line, a repeat,
    # a blank line and a capitalised line with trailing blanks.
    lines = [("a", "\ufeffoder"), ("a", "des sie"), ("a", "oder"), ("a", ""), ("a", "Dort  "), ("b", "the")]
    df = spark.createDataFrame(lines, "list_name string, line string")
    got = sorted(tuple(r) for r in parse_stop_lines(df).collect())
    assert got == [("a", "des"), ("a", "dort"), ("a", "oder"), ("a", "sie"), ("b", "the")]


def test_read_stop_word_files(spark, scratch):
    path = f"{scratch}/stop.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("und\ndie dort\n")
    words = sorted(r["word"] for r in read_stop_word_files(spark, path, "de").collect())
    assert words == ["die", "dort", "und"]


def test_substrings(spark):
    df = spark.createDataFrame([("hat",)], "word string")
    assert sorted(r["word"] for r in substrings(df).collect()) == ["a", "at", "h", "ha", "hat", "t"]


def test_large_stop_set_uses_join(spark):
    stop = StopWords(spark.createDataFrame([(w,) for w in STOP], "word string"), max_inline=2, max_broadcast=1)
    df = spark.createDataFrame([("knie und gelenk die arm",)], "text string").withColumn("tokens", tokenize("text"))
    words = {r["word"] for r in count_unigrams(df, [], stop).collect()}
    assert words == {"knie", "gelenk", "arm"}
