"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds labelled text. A word of a new text is
parsed greedily into the longest phrases that the automaton contains; a language
that fits needs few phrases. The phrase count times the bits that it takes to point
at a phrase in the largest labelled text, per character, estimates the cross entropy,
and the language with the lowest estimate wins.

Phrases end at word borders, so a word's phrase counts are found once and kept.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.llm.texts import load_table, map_texts

UNKNOWN = "und"
#: Labelled texts taken for each language at most, and characters taken from each of them.
SAMPLE_TEXTS = 60
SAMPLE_TEXT_CHARS = 5_000
CACHED_WORDS = 400_000
_WORD = regex.compile(r"\p{L}+")


class SuffixAutomaton:
    """Recognises every part of the words it was built from."""

    def __init__(self, words: list[str]) -> None:
        self._next: list[dict[str, int]] = [{}]
        self._link, self._length = [-1], [0]
        for word in words:
            last = 0
            for char in word:
                last = self._extend(last, char)
        self.bits = math.log2(len(self._next) + 1)

    def _extend(self, last: int, char: str) -> int:
        steps, link, length = self._next, self._link, self._length
        known = steps[last].get(char)
        if known is not None and length[known] == length[last] + 1:
            return known
        new = -1
        if known is None:
            new = self._add({}, length[last] + 1)
            state = last
            while state >= 0 and char not in steps[state]:
                steps[state][char] = new
                state = link[state]
            if state < 0:
                link[new] = 0
                return new
            known = steps[state][char]
            if length[known] == length[state] + 1:
                link[new] = known
                return new
        else:
            state = last
        copy = self._add(dict(steps[known]), length[state] + 1)
        link[copy], link[known] = link[known], copy
        while state >= 0 and steps[state].get(char) == known:
            steps[state][char] = copy
            state = link[state]
        if new < 0:
            return copy
        link[new] = copy
        return new

    def _add(self, steps: dict[str, int], length: int) -> int:
        self._next.append(steps)
        self._link.append(0)
        self._length.append(length)
        return len(self._next) - 1

    def phrases(self, word: str) -> int:
        """Number of phrases in the greedy parse; a character that never occurs is a phrase."""
        steps, state, count = self._next, 0, 1
        for char in word:
            state = steps[state].get(char, 0)
            if not state:
                count += 1
                state = steps[0].get(char, 0)
        return count


class LanguageModel:
    """Suffix automata of several languages."""

    def __init__(self, texts: dict[str, list[str]]) -> None:
        self.languages = sorted(texts)
        words = {lang: sorted({w for text in texts[lang] for w in marked_words(text)}) for lang in self.languages}
        self._automata = [SuffixAutomaton(words[lang]) for lang in self.languages]
        # One price for all: pointing into few labelled words is cheap, and such a language would win every text.
        self._bits = max((automaton.bits for automaton in self._automata), default=0.0)

    def phrases(self, word: str) -> tuple[int, ...]:
        return tuple(automaton.phrases(word) for automaton in self._automata)

    def predictor(self) -> Callable[[str | None], tuple[str, float]]:
        """A function that gives the language of a text and how sure it is, from 0 to 1."""
        known: dict[str, tuple[int, ...]] = {}

        def predict(text: str | None) -> tuple[str, float]:
            phrases = [0] * len(self.languages)
            counts: dict[str, int] = defaultdict(int)
            words = _WORD.findall((text or "").lower())
            if not words or not self.languages:
                return UNKNOWN, 0.0
            for word in words:
                counts[word] += 1
            for word, count in counts.items():
                found = known.get(word)
                if found is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    found = known[word] = self.phrases(f" {word} ")
                for n, value in enumerate(found):
                    phrases[n] += value * count
            totals = [self._bits * count for count in phrases]
            best = min(range(len(totals)), key=totals.__getitem__)
            weights = sum(2.0 ** max(-60.0, totals[best] - total) for total in totals)
            return self.languages[best], 1.0 / weights

        return predict


def marked_words(text: str) -> list[str]:
    """Lower-cased runs of letters with their borders."""
    return [f" {word} " for word in _WORD.findall(text.lower())]


def passage(text: Column) -> Column:
    """At most SAMPLE_TEXT_CHARS characters from a letter on; null without letters.

    Long texts are cut in the middle, as they may begin with a preface in another language.
    """
    middle = F.greatest(F.lit(0), F.floor((F.length(text) - SAMPLE_TEXT_CHARS) / 2)).cast("int") + 1
    pattern = F.lit(rf"(?s)\p{{L}}.{{0,{SAMPLE_TEXT_CHARS - 1}}}")
    return F.coalesce(F.regexp_substr(F.substring(text, middle, F.length(text)), pattern), F.regexp_substr(text, pattern))


def sample_texts(labelled: DataFrame, text_col: str, lang_col: str) -> dict[str, list[str]]:
    """Passages of a bounded sample of labelled texts for each language (see SAMPLE_TEXTS)."""
    order = F.struct(F.xxhash64(text_col).alias("hash"), passage(F.col(text_col)).alias("text"))
    labels = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), order.alias("item"))
    distinct = labels.where("item.text IS NOT NULL").distinct()
    # Two steps, so that a frequent language doesn't gather in one task.
    part = distinct.withColumn("part", F.pmod(F.col("item.hash"), F.lit(SAMPLE_TEXTS)))
    texts = defaultdict(list)
    ranked = part.groupBy("lang", "part").agg(F.min_by("item.text", "item.hash").alias("text"))
    for row in ranked.orderBy("lang", "part").toLocalIterator():
        texts[row.lang].append(row.text)
    return dict(texts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, carried: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """Language of every whole text: the columns ``carried`` and a struct ``found`` of ``lang_pred`` and ``score``.

    Null texts and texts without letters get ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        predict = shared.value.predictor()
        return lambda texts: [predict(text) for text in texts]

    return map_texts(docs, start, "lang_pred string, score double", list(carried), text_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents set aside for measuring accuracy; no model learns from them."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """A model of the labelled documents that aren't held out."""
    return LanguageModel(sample_texts(docs.where(~held_out()), "text", "lang"))


def document_languages_table(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with the mark of those held out from learning."""
    docs = load_table(spark, folder, "documents")
    found = identify_languages(docs, fit_on_documents(docs))
    return found.select("doc_id", held_out().alias("held_out"), "found.*")
