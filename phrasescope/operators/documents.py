"""Score many foreground documents, each against one shared background corpus.

Every document (a page, a file, a typed text; any rows sharing the key columns)
is its own foreground. Running the whole model once per document would copy the
background vocabulary into every document. Only the *size* of each document's
vocabulary union is needed, so the background is counted once and:

* ``v2 = |BG2| + (document bigrams absent from BG)``;
* ``v1 = |BG1| + (document words absent from BG)``, or ``|FG1| + |BG2|`` in compat;
* word counts are attached on ``(key, word)``.

Work is linear in the number of tokens. Every step is keyed by the document key,
so a page table that is hash-partitioned by id (as de-duplication leaves it)
is scored with no further shuffle. The background joins are broadcast when its
size is bounded — proven (a top-k keyword list) or checked — and shuffled
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasescope.operators.matching import substring_matches
from phrasescope.functions.scoring import independent_pair, smoothed
from phrasescope.functions.text import phrase
from phrasescope.operators.model import enrich, probabilities, score
from phrasescope.operators.ngrams import (
    bigram_occurrences,
    content_tokens,
    substring_phrases,
    text_phrases,
    text_vocabulary,
    token_rows,
    unigram_occurrences,
)
from phrasescope.options import DEFAULT, ModelOptions
from phrasescope.sources.stopwords import StopWords

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
#: A shared background of at most so many phrases is looked for inside the row of each text.
MAX_PHRASES_IN_ROW = 50_000


def ordered_mean(phrases: DataFrame, keys: Sequence[str], tie_col: str = "phrase", value: str = "score") -> DataFrame:
    """Per key, the mean of ``value`` (as ``score``) and the row count (as ``matched``).

    The values of a key are added up in ascending order (``tie_col`` breaks
    ties), so the floating-point sum does not depend on the order rows arrive
    in: two documents whose phrase scores are the same multiset always get
    bit-identical means, and rank ties between them break by key,
    deterministically. The window needs only a sort within each partition when
    the rows are already partitioned by the key.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys).orderBy(value, tie_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summed = phrases.select(*keys, F.sum(value).over(whole).alias("_sum"))
    per_key = summed.groupBy(*keys).agg(F.max("_sum").alias("_sum"), F.count(F.lit(1)).cast("long").alias("matched"))
    return per_key.select(*keys, (F.col("_sum") / F.col("matched")).alias("score"), "matched")


@dataclass
class Background:
    """Counted background corpus: ``unigrams (keys..., word, n)`` and ``bigrams (keys..., w1, w2, n)``.

    With no ``keys`` one background is shared by every document; with keys, each
    document is scored against the background rows of the same key (for
    example a user session's own background text). ``small`` says the tables
    may be broadcast: their size is bounded.
    """

    unigrams: DataFrame
    bigrams: DataFrame
    small: bool
    keys: tuple[str, ...] = ()

    @classmethod
    def from_corpus(
        cls,
        corpus: DataFrame,
        stop: StopWords | None,
        tokens_col: str = "tokens",
        max_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS,
        known_small: bool = False,
        keys: Sequence[str] = (),
    ) -> "Background":
        """Count a background corpus (one row per text or per line of ``tokens``).

        Unless ``known_small``, the number of distinct background bigrams and
        words is checked against ``max_rows`` to decide whether to broadcast.
        A keyed background grows with the data, so it is broadcast only if it is ``known_small``.
        """
        keys = tuple(keys)
        rows = token_rows(corpus, list(keys), tokens_col)
        uni = unigram_occurrences(rows, keys, stop).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))
        bi = bigram_occurrences(rows, keys, stop).groupBy(*keys, "w1", "w2").agg(F.count(F.lit(1)).alias("n"))
        small = known_small
        if not small and not keys and max_rows is not None:
            small = uni.limit(max_rows + 1).count() <= max_rows and bi.limit(max_rows + 1).count() <= max_rows
        return cls(uni, bi, small, keys)

    def bigram_side(self) -> DataFrame:
        t = self.bigrams.select(*self.keys, "w1", "w2", F.col("n").alias("bg_count"))
        return F.broadcast(t) if self.small else t

    def unigram_side(self) -> DataFrame:
        t = self.unigrams.select(*self.keys, "word", F.lit(True).alias("in_bg1"))
        return F.broadcast(t) if self.small else t

    def scalars(self) -> DataFrame:
        """Per key (one row without keys): ``b2`` distinct bigrams, ``n2_bg`` bigram total, ``b1`` distinct words."""
        k = list(self.keys)
        b = self.bigrams.groupBy(*k).agg(
            F.count(F.lit(1)).alias("b2"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n2_bg")
        )
        u = self.unigrams.groupBy(*k).agg(F.count(F.lit(1)).alias("b1"))
        if not k:
            return b.crossJoin(u)
        return u.join(b, k, "left")

    def listed(self, max_rows: int = MAX_PHRASES_IN_ROW) -> tuple["Background", list[tuple[str, str]]] | None:
        """The same background as a list of rows, and its phrases; None if it is keyed or longer than ``max_rows``."""
        if self.keys or not self.small:
            return None
        spark = self.bigrams.sparkSession
        words = self.unigrams.select("word", "n").limit(max_rows + 1).collect()
        pairs = self.bigrams.select("w1", "w2", "n").limit(max_rows + 1).collect()
        if max(len(words), len(pairs)) > max_rows:
            return None
        listed = spark.createDataFrame(words, "word string, n long"), spark.createDataFrame(pairs, "w1 string, w2 string, n long")
        return Background(*listed, small=True), [(row.w1, row.w2) for row in pairs]

    def attach_scalars(self, per_key: DataFrame) -> DataFrame:
        """Add ``b2, n2_bg, b1`` to per-document rows (zeros for a key without background)."""
        if not self.keys:
            # Background scalars: a single row.
            return per_key.crossJoin(F.broadcast(self.scalars()))
        joined = per_key.join(self.scalars(), list(self.keys), "left")
        return joined.select(
            *[c for c in joined.columns if c not in ("b2", "n2_bg", "b1")],
            F.coalesce("b2", F.lit(0)).alias("b2"),
            F.coalesce("n2_bg", F.lit(0)).cast("long").alias("n2_bg"),
            F.coalesce("b1", F.lit(0)).alias("b1"),
        )


@dataclass
class DocumentScores:
    """``phrases``: one row per document and scored phrase; ``summary``: one row per document."""

    phrases: DataFrame
    summary: DataFrame


def score_documents(
    documents: DataFrame,
    keys: Sequence[str],
    background: Background,
    stop: StopWords,
    options: ModelOptions = DEFAULT,
    all_keys: DataFrame | None = None,
    match_texts: DataFrame | None = None,
    match_text_col: str = "match_text",
    tokens_col: str = "tokens",
    one_row_per_key: bool = False,
) -> DocumentScores:
    """Score every document of ``documents`` (token rows keyed by ``keys``) against ``background``.

    Default profile: a document's phrases are its distinct candidate bigrams.
    With ``options.raw_substring_match`` they are instead the phrases of the
    document's FG2 union BG2 whose text occurs in ``match_texts`` (``keys...,
    match_text``) as a substring. ``summary`` has ``score`` (mean phrase score,
    0.0 without phrases) and ``matched`` for every key of ``all_keys`` (distinct
    keys; default: the distinct keys of ``documents``).

    ``one_row_per_key`` says every document is a single row (a page, a typed
    text), for which phrases are counted within the row. Substrings are found
    there, too, if ``documents`` has the column ``match_text_col``.
    """
    keys = list(keys)
    is_stop = stop.test() if one_row_per_key else None
    if is_stop is not None:
        content = content_tokens(tokens_col, is_stop)
        if not options.raw_substring_match:
            return _score_single_rows(documents, keys, content, background, options, all_keys)
        listed = background.listed() if match_text_col in documents.columns else None
        if listed is not None:
            return _score_single_rows(documents, keys, content, listed[0], options, all_keys, match_text_col, listed[1])
    rows = token_rows(documents, keys, tokens_col)
    fg_bi = bigram_occurrences(rows, keys, stop).groupBy(*keys, "w1", "w2").agg(F.count(F.lit(1)).alias("n"))
    fg_uni = unigram_occurrences(rows, keys, stop).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))

    bg_keys = list(background.keys)
    fb = fg_bi.join(background.bigram_side(), [*bg_keys, "w1", "w2"], "left")
    tot_bi = fb.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("n2_fg"),
        F.count(F.when(F.col("bg_count").isNull(), 1)).alias("new2"),
    )
    fu = fg_uni.join(background.unigram_side(), [*bg_keys, "word"], "left")
    tot_uni = fu.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("n1_fg"),
        F.count(F.lit(1)).alias("m1"),
        F.count(F.when(F.col("in_bg1").isNull(), 1)).alias("new1"),
    )
    per = background.attach_scalars(tot_uni.join(tot_bi, keys, "left"))
    if options.unigram_vocab_from_bigrams:
        v1 = F.col("m1") + F.col("b2")
    else:
        v1 = F.col("b1") + F.col("new1")
    totals = per.select(
        *keys,
        (F.col("b2") + F.coalesce(F.col("new2"), F.lit(0))).cast("long").alias("v2"),
        F.coalesce(F.col("n2_fg"), F.lit(0)).cast("long").alias("n2_fg"),
        F.col("n2_bg").cast("long").alias("n2_bg"),
        v1.cast("long").alias("v1"),
        "n1_fg",
    )

    if options.raw_substring_match:
        if match_texts is None:
            raise ValueError("substring matching needs the match texts")
        if bg_keys:
            own = fg_bi.select(*keys, "w1", "w2").unionByName(background.bigrams.select(*keys, "w1", "w2"))
            matched = substring_matches(match_texts, keys, match_text_col, own_phrases=own)
        else:
            matched = substring_matches(
                match_texts,
                keys,
                match_text_col,
                own_phrases=fg_bi,
                shared_phrases=background.bigrams,
            )
        aligned = (
            matched.join(fg_bi, [*keys, "w1", "w2"], "left")
            .join(background.bigram_side(), [*bg_keys, "w1", "w2"], "left")
            .select(
                *keys,
                "w1",
                "w2",
                F.coalesce("n", F.lit(0)).cast("long").alias("fg_count"),
                F.coalesce("bg_count", F.lit(0)).cast("long").alias("bg_count"),
            )
        )
    else:
        aligned = fb.select(
            *keys,
            "w1",
            "w2",
            F.col("n").cast("long").alias("fg_count"),
            F.coalesce("bg_count", F.lit(0)).cast("long").alias("bg_count"),
        )

    enriched = enrich(aligned, fg_uni.select(*keys, "word", F.col("n").cast("long").alias("n")), keys)
    scored = score(probabilities(enriched, totals, keys), options)
    phrases = scored.select(
        *keys, "phrase", "w1", "w2", "fg_count", "bg_count", "phraseness", "informativeness", "score"
    )
    per_doc = ordered_mean(phrases, keys)
    base = all_keys.select(*keys) if all_keys is not None else documents.select(*keys).distinct()
    summary = base.join(per_doc, keys, "left").select(
        *keys,
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
    )
    return DocumentScores(phrases, summary)


def _score_single_rows(
    documents: DataFrame,
    keys: list[str],
    content: Column,
    background: Background,
    options: ModelOptions,
    all_keys: DataFrame | None,
    match_text_col: str | None = None,
    shared: Sequence[tuple[str, str]] = (),
) -> DocumentScores:
    """The model for documents of one row each, whose counts are taken within the row.

    ``content`` gives a row's content tokens. The background is asked twice: how much of a
    document's vocabulary it knows, which gives one row per document, and how often it has
    each phrase. Phrases are scored as they are counted; only documents are grouped.
    With ``match_text_col``, they are those of the document and the ``shared`` ones of the
    background that are substrings of that text.
    """
    # Rows with a null key belong to no document.
    raw = [match_text_col] if match_text_col else []
    texts = documents.select(*keys, content.alias("content"), *raw).where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
    bg_keys = list(background.keys)
    # Words hold no space, so a term with one is a phrase.
    terms = background.unigrams.select(*bg_keys, F.col("word").alias("term")).unionByName(
        background.bigrams.select(*bg_keys, phrase("w1", "w2").alias("term"))
    )
    terms = F.broadcast(terms) if background.small else terms
    used = texts.select(*keys, F.explode(text_vocabulary("content")).alias("term")).join(terms, [*bg_keys, "term"])
    is_phrase = F.contains("term", F.lit(" "))
    known = used.groupBy(*keys).agg(F.count_if(~is_phrase).alias("known1"), F.count_if(is_phrase).alias("known2"))
    # One row of counts per document, so the texts need not be sorted for the join.
    texts = background.attach_scalars(texts.join(known.hint("shuffle_hash"), keys, "left"))
    carried = [*keys, "known1", "known2", "b1", "b2", "n2_bg"]
    found = (
        substring_phrases(texts, carried, "content", match_text_col, shared)
        if match_text_col
        else text_phrases(texts, carried, "content")
    )
    found = found.join(background.bigram_side(), [*bg_keys, "w1", "w2"], "left")
    v1 = F.col("m1") + (F.col("b2") if options.unigram_vocab_from_bigrams else F.col("b1") - F.coalesce("known1", F.lit(0)))
    counted = found.select(
        *keys,
        "w1",
        "w2",
        F.col("n").alias("fg_count"),
        F.coalesce("bg_count", F.lit(0)).cast("long").alias("bg_count"),
        "w1_fg",
        "w2_fg",
        (F.col("b2") + F.col("m2") - F.coalesce("known2", F.lit(0))).alias("v2"),
        F.col("n2").alias("n2_fg"),
        "n2_bg",
        v1.alias("v1"),
        F.col("n1").alias("n1_fg"),
    )
    probs = counted.select(
        *keys,
        "w1",
        "w2",
        "fg_count",
        "bg_count",
        smoothed("fg_count", "v2", "n2_fg").alias("p_fg"),
        smoothed("bg_count", "v2", "n2_bg").alias("p_bg"),
        independent_pair("w1_fg", "w2_fg", "v1", "n1_fg").alias("p_indep"),
    )
    scored = score(probs, options).select(
        *keys, "phrase", "w1", "w2", "fg_count", "bg_count", "phraseness", "informativeness", "score"
    )
    # A decimal sum doesn't depend on the order of rows, so equal sets of scores have equal means.
    total, matched = F.sum(F.col("score").cast("decimal(38,18)")).cast("double"), F.count(F.lit(1))
    per_doc = scored.groupBy(*keys).agg((total / matched).alias("score"), matched.alias("matched"))
    base = all_keys.select(*keys) if all_keys is not None else documents.select(*keys).distinct()
    summary = base.join(per_doc, keys, "left").select(
        *keys,
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
    )
    return DocumentScores(scored, summary)
