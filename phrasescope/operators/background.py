"""Background corpora: a table's top keywords, one page, one file, one typed text.

The keyword background is a pseudo-document made of a table's ``k`` most
frequent content words in rank order: each word occurs once, and its bigrams are
the ``k - 1`` pairs of rank neighbours. It is computed inside the plan (a
distributed word count, a top-k, and one ``k``-element row), never collected to
the driver, and its size is bounded by ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.operators.documents import Background
from phrasescope.operators.ranking import top_k
from phrasescope.sources.stopwords import StopWords

KEYWORD_BACKGROUND_SIZE = 20


def top_words(word_counts: DataFrame, k: int = KEYWORD_BACKGROUND_SIZE) -> DataFrame:
    """The ``k`` most frequent words ``rank, word, n``; ties by word, ascending."""
    ranked = top_k(word_counts, k, [F.desc("n"), F.asc("word")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", F.col("n").cast("long").alias("n"))


def keyword_document(top: DataFrame) -> DataFrame:
    """One row: ``tokens`` (the top words in rank order) and ``keywords`` (them joined by spaces).

    An empty ``top`` still gives one row, with no tokens.
    """
    ordered = F.sort_array(F.collect_list(F.struct("rank", "word")))
    doc = top.agg(ordered.alias("_ranked")).select(
        F.coalesce(F.col("_ranked.word"), F.array().cast("array<string>")).alias("tokens")
    )
    return doc.select("tokens", F.array_join("tokens", " ").alias("keywords"))


def keyword_background(word_counts: DataFrame, stop: StopWords, k: int = KEYWORD_BACKGROUND_SIZE) -> Background:
    """The keyword background of a table whose content-word counts are ``word_counts``."""
    doc = keyword_document(top_words(word_counts, k)).select("tokens")
    return Background.from_corpus(doc, stop, known_small=True)


def single_text_background(texts: DataFrame, stop: StopWords, tokens_col: str = "tokens") -> Background:
    """A background from given token rows (one page, one typed text, the lines of one file).

    Its size is checked before it is broadcast.
    """
    return Background.from_corpus(texts.select(tokens_col), stop, tokens_col=tokens_col)
