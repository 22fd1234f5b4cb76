"""Places and spellings of phrases in raw text, against a plain reading of every text."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from phrasescope.plans import corpus, pages, written
from phrasescope.sources.stopwords import StopWords

BLANKS = " \t\n\v\f\r"


def is_mark(char: str) -> bool:
    return unicodedata.category(char).startswith("P")


def read_tokens(text: str | None) -> list[tuple[str, int, int]]:
    """Tokens with the places of their first and after their last character that is no mark."""
    found = []
    for match in re.finditer(f"[^{BLANKS}]+", text or ""):
        places = [at for at in range(*match.span()) if not is_mark(text[at])]
        if places:
            token = "".join(char for char in match.group().lower() if not is_mark(char))
            found.append((token, places[0], places[-1] + 1))
    return found


def test_places_in_odd_texts(spark):
    texts = {
        1: "Das „Knie – Gelenk“.",
        2: " Knie\n\t- - 𝔘nd 😀 knie, gelenk knie gelenk!!! ...",
        3: None,
        4: "",
        5: " ... ",
        6: "ΟΔΟΣ. ΟΔΟΣ' a-b c d" + "!" * 50_000 + " x" + "-" * 50_000,
        7: "a a a",
    }
    rows = spark.createDataFrame(list(texts.items()), "id long, text string")
    pieces = written.token_pieces(rows, ["id"]).orderBy("id", "pos").collect()
    by_text = defaultdict(list)
    for row in pieces:
        by_text[row.id].append(row.w1)
    assert by_text == {key: [t for t, _, _ in read_tokens(text)] for key, text in texts.items() if read_tokens(text)}

    phrases = [(key, f"{a[0]} {b[0]}") for key, text in texts.items() for a, b in zip(read_tokens(text), read_tokens(text)[1:])]
    wanted = spark.createDataFrame(sorted(set(phrases)), "id long, phrase string")
    found = written.locate_phrases(written.token_pieces(rows, ["id"]), wanted).collect()
    expected = {
        (key, f"{a[0]} {b[0]}", a[1], b[2], text[a[1] : b[2]])
        for key, text in texts.items()
        for a, b in zip(read_tokens(text), read_tokens(text)[1:])
    }
    assert len(found) == len(expected)
    assert {(r.id, r.phrase, r.start_pos, r.end_pos, r.snippet) for r in found} == expected
    assert (1, "knie gelenk", 5, 18, "Knie – Gelenk") in expected


def test_highlights_cover_every_occurrence_of_the_top_phrases(spark, small_tables):
    texts = {r.id: r.text for r in spark.read.parquet(f"{small_tables}/crawl_pages.parquet").select("id", "text").collect()}
    counts = {(r.id, r.phrase): r.fg_count for r in pages.explain_page_scores(spark, small_tables).collect()}
    top = {(r.id, r.phrase): r.rank for r in pages.top_phrases_per_page(spark, small_tables).collect()}
    found = written.highlight_page_phrases(spark, small_tables).collect()
    assert Counter((r.id, r.phrase) for r in found) == {key: counts[key] for key in top}
    for row in found:
        assert row.rank == top[row.id, row.phrase]
        assert texts[row.id][row.start_pos : row.end_pos] == row.snippet
        assert " ".join(token for token, _, _ in read_tokens(row.snippet)) == row.phrase


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spellings(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    texts = {r.id: r.text for r in spark.read.parquet(f"{tables}/crawl_pages.parquet").select("id", "text").collect()}
    stop = {r.word for r in corpus.load_stop_words(spark, tables).where("list_name = 'stop_de'").collect()}
    apart, single = defaultdict(list), defaultdict(list)
    for key, text in texts.items():
        tokens = read_tokens(text)
        for token, start, end in tokens:
            if token not in stop:
                single[token].append((text[start:end], key))
        for (a, start, _), (b, _, end) in zip(tokens, tokens[1:]):
            if not {a, b} & stop:
                apart[a, b].append((re.sub(f"[{BLANKS}]+", " ", text[start:end]), key))
    expected = {}
    for (a, b), places in apart.items():
        for joined, uses in ((False, places), (True, single.get(a + b, []))):
            for spelling, n in Counter(spelling for spelling, _ in uses).items():
                expected[f"{a} {b}", spelling] = (joined, n, len({key for form, key in uses if form == spelling}))
    found = written.phrase_spellings(spark, tables).collect()
    assert len(found) == len(expected)
    assert {(r.phrase, r.spelling): (r.joined, r.n, r.pages) for r in found} == expected


def test_locating_phrases_does_not_move_the_pieces(spark):
    texts = spark.createDataFrame([(1, "Knie-Arm, Bein. Arm Bein")], "id long, text string").repartition("id")
    phrases = spark.createDataFrame([(1, "arm bein", 1), (2, "arm bein", 1)], "id long, phrase string, rank int")
    found = written.locate_phrases(written.token_pieces(texts, ["id"]), phrases)
    assert [(r.start_pos, r.end_pos, r.snippet) for r in found.collect()] == [(16, 24, "Arm Bein")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "phrase#" in line.split("ENSURE")[0]]


@pytest.mark.parametrize("listed", [True, False])
def test_spellings_are_counted_within_a_few_texts(spark, listed):
    texts = ["(Knie)  – „Gelenk“, der Arm", "(Knie) – Gelenk! - Knie\t–\nGelenk Knie-Gelenk.", None, " ... ", "Arm", "ΟΔΟΣ, 𝔘nd"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    stop = StopWords(spark.createDataFrame([("der",), ("gelenk knie",)], "word string"), max_inline=10_000 if listed else 1)
    counts = written.spelling_counts(rows, stop).collect()
    found = {(r.phrase, r.spelling): (r.n, r.pages) for r in counts}
    assert len(found) == len(counts)
    assert found == {
        ("knie", "Knie"): (3, 2),
        ("gelenk", "Gelenk"): (3, 2),
        ("arm", "Arm"): (2, 2),
        ("kniegelenk", "Knie-Gelenk"): (1, 1),
        ("οδος", "ΟΔΟΣ"): (1, 1),
        ("𝔘nd", "𝔘nd"): (1, 1),
        ("knie gelenk", "Knie) – „Gelenk"): (1, 1),
        ("knie gelenk", "Knie) – Gelenk"): (1, 1),
        ("knie gelenk", "Knie – Gelenk"): (1, 1),
        ("gelenk knie", "Gelenk! - Knie"): (1, 1),
        ("gelenk kniegelenk", "Gelenk Knie-Gelenk"): (1, 1),
        ("οδος 𝔘nd", "ΟΔΟΣ, 𝔘nd"): (1, 1),
    }
