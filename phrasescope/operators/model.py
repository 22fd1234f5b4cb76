"""The phrase model over whole corpora: alignment, totals, enrichment and scores.

Given a foreground corpus FG and a background corpus BG (each a table of token
rows), with FG1/BG1 their distinct content words and FG2/BG2 their distinct
candidate phrases:

* aligned bigrams: one row per phrase of FG2 union BG2 with both counts (0 when absent);
* totals: ``v2 = |FG2 union BG2|``, ``n2_fg``, ``n2_bg`` (sums of the bigram counts),
  ``v1 = |FG1 union BG1|`` (or, in the compat profile, ``|FG1| + |BG2|``) and
  ``n1_fg`` (sum of the FG word counts);
* enriched bigrams: each aligned phrase with the FG counts of its two words;
* smoothed probabilities and the scores of :mod:`phrasescope.functions.scoring`.

Alignment never uses a full outer join: occurrences of both corpora are tagged
with their side and counted in one aggregation (partial counts are combined
map-side before the single shuffle on the n-gram). Totals are one-row
aggregates attached by a broadcast of that one row.

``split_model`` scores many foregrounds at once — every keyword against all
other pages — using that the background of a group is the complement of the
group: its counts are the whole-table counts minus the group's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasescope.functions.scoring import independent_pair, informativeness, phraseness, smoothed, weighted_score
from phrasescope.functions.text import phrase
from phrasescope.operators.ngrams import bigram_occurrences, token_rows, unigram_occurrences
from phrasescope.operators.ranking import top_k_per_group
from phrasescope.options import DEFAULT, ModelOptions
from phrasescope.session import durable
from phrasescope.sources.stopwords import StopWords


@dataclass
class PhraseModel:
    """The stages of one phrase-model run; each is a lazy DataFrame."""

    aligned_bigrams: DataFrame
    aligned_unigrams: DataFrame
    totals: DataFrame
    enriched: DataFrame
    scores: DataFrame


def _attach(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-key rows; with no keys ``other`` is a single row, broadcast to every row."""
    keys = list(keys)
    if keys:
        return df.join(other, keys, "left")
    # A one-row table of scalar totals.
    return df.crossJoin(F.broadcast(other))


def enrich(aligned: DataFrame, fg_unigrams: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Attach the FG counts ``w1_fg`` and ``w2_fg`` of each phrase's words (0 when absent).

    The counts are joined on ``(keys..., word)``, so the time grows in step with the
    number of phrases, however long a single text is.
    """
    keys = list(keys)
    u1 = fg_unigrams.select(*keys, F.col("word").alias("w1"), F.col("n").alias("w1_fg"))
    u2 = fg_unigrams.select(*keys, F.col("word").alias("w2"), F.col("n").alias("w2_fg"))
    out = aligned.join(u1, [*keys, "w1"], "left").join(u2, [*keys, "w2"], "left")
    w1_fg, w2_fg = F.col("w1_fg"), F.col("w2_fg")
    return out.select(
        *keys,
        "w1",
        "w2",
        "fg_count",
        "bg_count",
        F.coalesce(w1_fg, F.lit(0)).cast("long").alias("w1_fg"),
        F.coalesce(w2_fg, F.lit(0)).cast("long").alias("w2_fg"),
    )


def probabilities(enriched: DataFrame, totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add-one smoothed ``p_fg``, ``p_bg``, ``p_w1``, ``p_w2`` of every enriched phrase."""
    t = _attach(enriched, totals, keys)
    return t.select(
        *enriched.columns,
        smoothed("fg_count", "v2", "n2_fg").alias("p_fg"),
        smoothed("bg_count", "v2", "n2_bg").alias("p_bg"),
        smoothed("w1_fg", "v1", "n1_fg").alias("p_w1"),
        smoothed("w2_fg", "v1", "n1_fg").alias("p_w2"),
        independent_pair("w1_fg", "w2_fg", "v1", "n1_fg").alias("p_indep"),
    )


def score(probs: DataFrame, options: ModelOptions = DEFAULT) -> DataFrame:
    """Phraseness, informativeness and their weighted sum for every phrase."""
    ph = phraseness("p_fg", "p_indep")
    inf = informativeness("p_fg", "p_bg")
    out = probs.select("*", phrase("w1", "w2").alias("phrase"), ph.alias("phraseness"), inf.alias("informativeness"))
    return out.withColumn(
        "score", weighted_score("phraseness", "informativeness", options.phrase_weight, options.info_weight)
    )


def _ngram_occurrences(rows: DataFrame, keys: Sequence[str], stop: StopWords) -> DataFrame:
    """Word occurrences (``_kind`` 1, ``w2`` null) and pair occurrences (``_kind`` 2) in one table."""
    keys = list(keys)
    words = unigram_occurrences(rows, keys, stop).select(
        *keys, F.lit(1).alias("_kind"), F.col("word").alias("w1"), F.lit(None).cast("string").alias("w2")
    )
    pairs = bigram_occurrences(rows, keys, stop).select(*keys, F.lit(2).alias("_kind"), "w1", "w2")
    return words.unionByName(pairs)


def _side_counts(occurrences: DataFrame, side: Column, ngram: Sequence[str]) -> DataFrame:
    fg = F.sum(F.when(side, 1).otherwise(0)).cast("long").alias("fg_count")
    bg = F.sum(F.when(side, 0).otherwise(1)).cast("long").alias("bg_count")
    return occurrences.groupBy(*ngram).agg(fg, bg)


def corpus_model(
    corpus: DataFrame,
    stop: StopWords,
    options: ModelOptions = DEFAULT,
    side_col: str = "is_fg",
    tokens_col: str = "tokens",
) -> PhraseModel:
    """Score every phrase of FG2 union BG2 for one foreground and one background corpus.

    ``corpus`` holds the token rows of both corpora; ``side_col`` is true for
    foreground rows and false for background rows.
    """
    rows = token_rows(corpus, [side_col], tokens_col)
    side = F.col(side_col)
    # Word and pair counts come from one aggregation, checkpointed once: they
    # feed totals, enrichment and outputs, each of which prunes different
    # columns (so Spark would not share their shuffles), and the tokens are
    # counted only once.
    counts = durable(_side_counts(_ngram_occurrences(rows, [side_col], stop), side, ["_kind", "w1", "w2"]))
    bi = counts.where(F.col("_kind") == 2).select("w1", "w2", "fg_count", "bg_count")
    uni = counts.where(F.col("_kind") == 1).select(F.col("w1").alias("word"), "fg_count", "bg_count")

    bi_tot = bi.agg(
        F.count(F.lit(1)).alias("v2"),
        F.coalesce(F.sum("fg_count"), F.lit(0)).cast("long").alias("n2_fg"),
        F.coalesce(F.sum("bg_count"), F.lit(0)).cast("long").alias("n2_bg"),
        F.count(F.when(F.col("bg_count") > 0, 1)).alias("b2"),
    )
    uni_tot = uni.agg(
        F.count(F.lit(1)).alias("u1"),
        F.count(F.when(F.col("fg_count") > 0, 1)).alias("f1"),
        F.coalesce(F.sum("fg_count"), F.lit(0)).cast("long").alias("n1_fg"),
    )
    both = bi_tot.crossJoin(uni_tot)  # one row each
    v1 = (F.col("f1") + F.col("b2")) if options.unigram_vocab_from_bigrams else F.col("u1")
    totals = both.select("v2", "n2_fg", "n2_bg", v1.cast("long").alias("v1"), "n1_fg")

    if options.unigram_vocab_from_bigrams:
        aligned_uni = uni.where(F.col("fg_count") > 0).select("word", "fg_count", F.lit(0).cast("long").alias("bg_count"))
        aligned_uni = aligned_uni.unionByName(
            bi.where(F.col("bg_count") > 0).select(
                phrase("w1", "w2").alias("word"), F.lit(0).cast("long").alias("fg_count"), "bg_count"
            )
        )
    else:
        aligned_uni = uni

    fg_unigrams = uni.where(F.col("fg_count") > 0).select("word", F.col("fg_count").alias("n"))
    enriched = enrich(bi, fg_unigrams)
    scores = score(probabilities(enriched, totals), options)
    return PhraseModel(bi, aligned_uni, totals, enriched, scores)


def split_model(
    corpus: DataFrame,
    group_col: str,
    stop: StopWords,
    options: ModelOptions = DEFAULT,
    tokens_col: str = "tokens",
    row_keys: Sequence[str] = (),
    best: int | None = None,
) -> PhraseModel:
    """Score every group of a table against all rows outside the group.

    ``group_col`` names the foreground group of each row (null: in no group).
    The background of group g is every row not in g, so its counts are the
    table totals minus g's counts, and ``v2`` (and, by default, ``v1``) is the
    same for all groups: the table's whole vocabulary. Output rows are the
    phrases with a positive count in their group.

    ``row_keys`` are columns by which the table is partitioned already, so that each row's
    phrases are counted before they are moved. With ``best``, only phrases that can be among
    the ``best`` highest scores of their group are enriched and scored.
    """
    g = group_col
    keys = [*row_keys, g]
    rows = token_rows(corpus, keys, tokens_col)
    uni_g = durable(unigram_occurrences(rows, [g], stop).groupBy(g, "word").agg(F.count(F.lit(1)).alias("n")))
    # All groups' counts of a phrase meet in one partition, which tells its total, too. So phrases move once.
    in_rows = bigram_occurrences(rows, keys, stop).groupBy(*keys, "w1", "w2").agg(F.count(F.lit(1)).alias("n"))
    per_group = in_rows.select(g, "w1", "w2", "n").repartition("w1", "w2").groupBy(g, "w1", "w2").agg(F.sum("n").alias("n"))
    same = Window.partitionBy("w1", "w2")
    bi_g = durable(
        per_group.select("*", F.sum("n").over(same).alias("total"), (F.row_number().over(same.orderBy(g)) == 1).alias("first"))
    )
    scalars = bi_g.agg(
        F.count_if("first").alias("all2"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n2_all")
    ).crossJoin(uni_g.agg(F.count_distinct("word").alias("all1")))

    aligned = bi_g.where(F.col(g).isNotNull()).select(
        g, "w1", "w2", F.col("n").alias("fg_count"), (F.col("total") - F.col("n")).alias("bg_count")
    )
    fg_unigrams = uni_g.where(F.col(g).isNotNull())
    per_bi = aligned.groupBy(g).agg(
        F.sum("fg_count").cast("long").alias("n2_fg"),
        F.count(F.when(F.col("bg_count") == 0, 1)).alias("only_here"),
    )
    per_uni = fg_unigrams.groupBy(g).agg(
        F.sum("n").cast("long").alias("n1_fg"), F.count(F.lit(1)).alias("m1")
    )
    per = per_uni.join(per_bi, g, "left").crossJoin(F.broadcast(scalars))
    n2_fg = F.coalesce(F.col("n2_fg"), F.lit(0))
    if options.unigram_vocab_from_bigrams:
        v1 = F.col("m1") + F.col("all2") - F.coalesce(F.col("only_here"), F.lit(0))
    else:
        v1 = F.col("all1")
    # Stored, so that Spark knows how small it is and leaves the phrases in place when it joins them.
    totals = durable(
        per.select(
            g,
            F.col("all2").cast("long").alias("v2"),
            n2_fg.cast("long").alias("n2_fg"),
            (F.col("n2_all") - n2_fg).cast("long").alias("n2_bg"),
            v1.cast("long").alias("v1"),
            "n1_fg",
        )
    )
    scored = aligned if best is None else _contenders(aligned, fg_unigrams, totals, g, best, options)
    enriched = enrich(scored, fg_unigrams, [g])
    scores = score(probabilities(enriched, totals, [g]), options)
    return PhraseModel(aligned, uni_g, totals, enriched, scores)


def _contenders(
    aligned: DataFrame, fg_unigrams: DataFrame, totals: DataFrame, g: str, best: int, options: ModelOptions
) -> DataFrame:
    """The aligned phrases that can be among the ``best`` highest scores of their group.

    A word is at least as frequent as a phrase that holds it, so a phrase's own count bounds its
    score. Those with the highest bounds are scored; what can't reach the last of their best is left out.
    """
    if options.phrase_weight < 0:
        return aligned
    own = aligned.select("*", F.col("fg_count").alias("w1_fg"), F.col("fg_count").alias("w2_fg"))
    bounded = score(probabilities(own, totals, [g]), options).select(*aligned.columns, F.col("score").alias("at_most"))
    tried = durable(top_k_per_group(bounded, [g], 5 * best, [F.desc("at_most"), F.asc("w1"), F.asc("w2")]))
    known = score(probabilities(enrich(tried, fg_unigrams, [g]), totals, [g]), options)
    reached = top_k_per_group(known, [g], best, [F.desc("score")]).groupBy(g).agg(
        F.min("score").alias("least"), F.count(F.lit(1)).alias("found")
    )
    # Groups with fewer phrases keep them all. The margin is far above any rounding error.
    reached = durable(reached.where(F.col("found") == best).select(g, (F.col("least") - F.abs("least") * 1e-9).alias("least")))
    kept = bounded.join(reached, g, "left").where("least IS NULL OR at_most >= least")
    return kept.select(*aligned.columns)
