"""Stop-word lists: parsing list files and removing stop words from token tables.

A list file holds one or two words per line; a byte-order mark, case, blank
lines and repeated lines are cleaned away. Removal has two tests: exact
membership, or the substring test under which a token is a stop word when it
occurs inside any listed word.

Stop lists are small, but their size is still checked: up to ``max_inline``
terms become an in-memory hash set inside the filter expression (no join at
all); up to ``max_broadcast`` terms the removal is a broadcast anti-join, and
beyond that an ordinary shuffled anti-join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# The fixed stop set used with the shared documents table.
DOCUMENT_STOP_WORDS = ("und", "die", "hatte", "dort")


def parse_stop_lines(lines: DataFrame, line_col: str = "line", list_col: str | None = "list_name") -> DataFrame:
    """One row per distinct (list, word) of raw stop-list lines.

    Each line loses its byte-order marks, is lowercased and split on white-space
    runs; every non-empty piece is a word.
    """
    cleaned = F.lower(F.regexp_replace(F.col(line_col), BYTE_ORDER_MARK, ""))
    keep = [F.col(list_col).alias("list_name")] if list_col else []
    words = lines.select(*keep, F.explode(F.split(cleaned, r"\s+")).alias("word"))
    return words.where(F.col("word") != "").distinct()


def read_stop_word_files(spark: SparkSession, paths: str | list[str], list_name: str) -> DataFrame:
    """Read stop-word list files line by line into ``(list_name, word)`` rows."""
    lines = spark.read.text(paths).select(F.lit(list_name).alias("list_name"), F.col("value").alias("line"))
    return parse_stop_lines(lines)


def substrings(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Every non-empty substring of every word: the terms of the substring stop test."""
    w = words.select(F.col(word_col).alias("w")).where(F.length("w") > 0).distinct()
    starts = w.select("w", F.explode(F.sequence(F.lit(1), F.length("w"))).alias("i"))
    spans = starts.select(
        "w", "i", F.explode(F.sequence(F.lit(1), F.length("w") - F.col("i") + 1)).alias("n")
    )
    return spans.select(F.expr("substring(w, i, n)").alias(word_col)).distinct()


class StopWords:
    """A stop set and the rule that removes its words from token tables."""

    def __init__(
        self,
        words: DataFrame,
        substring_test: bool = False,
        max_inline: int = 10_000,
        max_broadcast: int = 5_000_000,
    ):
        self._words = words.select("word").distinct()
        self.substring_test = substring_test
        self.max_inline = max_inline
        self.max_broadcast = max_broadcast
        self._inline: list[str] | None = None
        self._checked = False

    @classmethod
    def of(cls, spark: SparkSession, words: Iterable[str], substring_test: bool = False) -> "StopWords":
        rows = [(w,) for w in sorted(set(words))]
        return cls(spark.createDataFrame(rows, "word string"), substring_test)

    def terms(self) -> DataFrame:
        """The strings a token is tested against: the words, or all their substrings."""
        return substrings(self._words) if self.substring_test else self._words

    def _inline_terms(self) -> list[str] | None:
        if not self._checked:
            head = [r[0] for r in self.terms().limit(self.max_inline + 1).collect()]
            self._inline = head if len(head) <= self.max_inline else None
            self._checked = True
        return self._inline

    def test(self) -> Callable[[Column], Column] | None:
        """A condition that is true for stop words, or None if there are too many to state one."""
        terms = self._inline_terms()
        return None if terms is None else lambda word: word.isin(terms) if terms else F.lit(False)

    def keep(self, df: DataFrame, *cols: str) -> DataFrame:
        """Rows of ``df`` in which none of ``cols`` is a stop word."""
        terms = self._inline_terms()
        if terms is not None:
            if not terms:
                return df
            cond = None
            for c in cols:
                clause = ~F.col(c).isin(terms)
                cond = clause if cond is None else cond & clause
            return df.where(cond)
        stop = self._joined_terms()
        for c in cols:
            df = df.join(stop, F.col(c) == F.col("_stop"), "left_anti")
        return df

    def blank(self, df: DataFrame, *cols: str) -> DataFrame:
        """All rows of ``df``, with null in place of every stop word in ``cols``."""
        terms = self._inline_terms()
        if terms is not None:
            return df.withColumns({c: F.when(~F.col(c).isin(terms), F.col(c)) for c in cols}) if terms else df
        stop = self._joined_terms()
        for c in cols:
            joined = df.join(stop, F.col(c) == F.col("_stop"), "left")
            df = joined.withColumn(c, F.when(F.col("_stop").isNull(), F.col(c))).drop("_stop")
        return df

    def _joined_terms(self) -> DataFrame:
        """The terms as column ``_stop``, broadcast if their number is small."""
        stop = self.terms().select(F.col("word").alias("_stop"))
        return F.broadcast(stop) if stop.limit(self.max_broadcast + 1).count() <= self.max_broadcast else stop


def keep_by_list(df: DataFrame, stop: DataFrame, list_col: str, *cols: str, max_rows: int = 1_000_000) -> DataFrame:
    """Drop rows whose ``cols`` are stop words of the list named in ``list_col``.

    ``stop`` has columns ``list_name, word``. The stop table is broadcast after
    a size check, and joined by a shuffle beyond it.
    """
    small = stop.limit(max_rows + 1).count() <= max_rows
    s = stop.select(F.col("list_name").alias("_list"), F.col("word").alias("_stop"))
    if small:
        s = F.broadcast(s)
    for c in cols:
        df = df.join(s, (F.col(list_col) == F.col("_list")) & (F.col(c) == F.col("_stop")), "left_anti")
    return df
