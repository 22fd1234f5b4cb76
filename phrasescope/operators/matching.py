"""Which phrases occur in which texts.

Whole-word matching is a plain equi-join on a text's own bigrams. Substring
matching — does ``"w1 w2"`` occur anywhere in the raw text, even inside longer
words — is a chain of equi-joins, too, so no text is ever compared with every phrase:

A phrase holds exactly one space and its words hold none. It occurs in a text
if and only if, at some space of the text, the chunk left of that space ends
with ``w1`` and the chunk right of it starts with ``w2`` (chunks being the
pieces of the text split at single spaces). A word index lists, for every distinct
chunk, the first words it ends with, and another the second words it starts with. Both
are found by exact equality, as chunks are cut to the lengths that such words have.
The pairs that two neighbouring chunks allow are then looked up among the phrases, so
the work grows in step with the text.

Where a text and its phrases are at hand in one row, :class:`PhraseIndex` makes the same
test there, and nothing is joined.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Up to so many characters in all, each phrase is searched for in the text; beyond, words are looked up in an index.
SEARCHED_AT_MOST = 10_000_000


class PhraseIndex:
    """Phrases that are looked for in texts."""

    def __init__(self, phrases: Collection[tuple[str, str]]) -> None:
        self.phrases = phrases

    @cached_property
    def followers(self) -> dict[str, set[str]]:
        """The second words of every first word."""
        found: dict[str, set[str]] = {}
        for w1, w2 in self.phrases:
            found.setdefault(w1, set()).add(w2)
        return found

    @cached_property
    def lengths(self) -> tuple[set[int], set[int]]:
        """The lengths that first and second words have."""
        return {len(w1) for w1, _ in self.phrases}, {len(w2) for _, w2 in self.phrases}

    def found_in(self, text: str, searched_at_most: int = SEARCHED_AT_MOST) -> set[tuple[str, str]]:
        """The phrases ``w1, w2`` for which ``"w1 w2"`` is a substring of the text."""
        if len(self.phrases) * len(text) <= searched_at_most:
            return {(w1, w2) for w1, w2 in self.phrases if f"{w1} {w2}" in text}
        found, chunks, (firsts, seconds) = set(), text.split(" "), self.lengths
        for left, right in set(zip(chunks, chunks[1:])):
            for w1 in {left[-n:] for n in firsts} & self.followers.keys():
                found.update((w1, w2) for w2 in {right[:n] for n in seconds} & self.followers[w1])
        return found


def chunk_pairs(texts: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Adjacent non-empty chunk pairs ``keys..., l, r`` of each text split at single spaces."""
    keys = list(keys)
    chunks = F.split(F.col(text_col), " ")
    staged = texts.where(F.col(text_col).isNotNull()).select(
        *keys,
        chunks.alias("l"),
        F.slice(chunks, 2, F.greatest(F.size(chunks) - 1, F.lit(0))).alias("r"),
    )
    pairs = staged.select(*keys, F.explode(F.arrays_zip("l", "r")).alias("z"))
    pairs = pairs.select(*keys, F.col("z.l").alias("l"), F.col("z.r").alias("r"))
    return pairs.where((F.length("l") > 0) & F.col("r").isNotNull() & (F.length("r") > 0))


def _could_be_in_token(char: F.Column) -> F.Column:
    """False for characters that no phrase word holds: upper case, punctuation and white space."""
    return (char == F.lower(char)) & ~char.rlike(r"[\p{P}\s]")


def _word_index(chunks: DataFrame, words: DataFrame, chunk: str, word: str, side: str) -> DataFrame:
    """``chunk, word`` for every word found at one ``side`` (``left`` or ``right``) of a chunk."""
    lengths = words.agg(F.collect_set(F.length(word)).alias("_lengths"))
    # One row: the different lengths of the words.
    sized = chunks.select(chunk).distinct().crossJoin(F.broadcast(lengths))
    cut = sized.select(chunk, F.explode(F.expr(f"filter(_lengths, n -> n <= length({chunk}))")).alias("_n"))
    return cut.select(chunk, F.expr(f"{side}({chunk}, _n)").alias(word)).join(words, word)


def substring_matches(
    texts: DataFrame,
    keys: Sequence[str],
    text_col: str,
    own_phrases: DataFrame | None = None,
    shared_phrases: DataFrame | None = None,
) -> DataFrame:
    """Distinct ``keys..., w1, w2`` where ``"w1 w2"`` is a substring of the text.

    ``own_phrases`` (``keys..., w1, w2``) are tested against their own text only;
    ``shared_phrases`` (``w1, w2``) against every text.
    """
    keys = list(keys)
    pairs = chunk_pairs(texts, keys, text_col)
    pairs = pairs.where(_could_be_in_token(F.right("l", F.lit(1))) & _could_be_in_token(F.left("r", F.lit(1)))).distinct()
    lists = [(phrases, on) for phrases, on in ((own_phrases, keys), (shared_phrases, [])) if phrases is not None]
    if not lists:
        raise ValueError("no phrases to match")
    words = reduce(DataFrame.unionByName, [phrases.select("w1", "w2") for phrases, _ in lists])
    ends = _word_index(pairs, words.select("w1").distinct(), "l", "w1", "right")
    starts = _word_index(pairs, words.select("w2").distinct(), "r", "w2", "left")
    possible = pairs.join(ends, "l").join(starts, "r").select(*keys, "w1", "w2").distinct()
    for n, (phrases, on) in enumerate(lists):
        listed = phrases.select(*on, "w1", "w2").distinct().withColumn(f"_list{n}", F.lit(True))
        possible = possible.join(listed, [*on, "w1", "w2"], "left")
    return possible.where(F.coalesce(*[F.col(f"_list{n}") for n in range(len(lists))])).select(*keys, "w1", "w2")


def whole_word_matches(bigrams: DataFrame, phrases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct ``keys..., phrase`` for phrases that are one of the text's own bigrams.

    ``bigrams`` holds ``keys..., w1, w2`` (counted or not); ``phrases`` holds ``w1, w2``.
    """
    keys = list(keys)
    own = bigrams.select(*keys, "w1", "w2").distinct()
    return own.join(phrases.select("w1", "w2"), ["w1", "w2"]).select(*keys, "w1", "w2")
