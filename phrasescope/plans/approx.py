"""Bounded-memory estimates for tables too large to count exactly.

* Top keywords: a frequent-items sketch (``approx_top_k``) tracks at most
  ``max_tracked`` words per partial aggregate and merges partials; its count
  error is a small multiple of ``N / max_tracked`` (N = all content-word
  occurrences), so 10,000 tracked items keep every estimate well within
  ``0.001 * N``.
* Vocabulary sizes: HyperLogLog sketches (``hll_sketch_agg``) with ``2^16``
  registers, a relative standard error of about 0.4%.

Both are single aggregation passes with fixed-size partial states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.functions.text import phrase
from phrasescope.operators.ngrams import bigram_occurrences, token_rows, unigram_occurrences
from phrasescope.operators.ranking import top_k
from phrasescope.options import DEFAULT
from phrasescope.plans.common import read_pages, stop_words

HLL_LG_K = 16
TOP_K_TRACKED = 10_000


def approx_top_words(occurrences: DataFrame, k: int = 20, max_tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The ``k`` most frequent values of ``word`` with estimated counts ``rank, word, n_est``."""
    sketch = occurrences.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_tracked)})").alias("_top"))
    items = sketch.select(F.explode("_top").alias("_i")).select(
        F.col("_i.item").alias("word"), F.col("_i.count").cast("long").alias("n_est")
    )
    ranked = top_k(items, k, [F.desc("n_est"), F.asc("word")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "n_est")


def approx_top_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The crawl's most frequent content words, estimated in one bounded-memory pass."""
    stop = stop_words(spark, tables_dir, DEFAULT)
    rows = token_rows(read_pages(spark, tables_dir), ["id"])
    return approx_top_words(unigram_occurrences(rows, ["id"], stop), k)


def approx_vocabulary_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated numbers of distinct content words and distinct phrases of the crawl."""
    stop = stop_words(spark, tables_dir, DEFAULT)
    rows = token_rows(read_pages(spark, tables_dir), ["id"])
    words = unigram_occurrences(rows, ["id"], stop).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", HLL_LG_K)).alias("words_est")
    )
    pairs = bigram_occurrences(rows, ["id"], stop).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(phrase("w1", "w2"), HLL_LG_K)).alias("bigrams_est")
    )
    # Two one-row aggregates side by side.
    return words.crossJoin(pairs).select(
        F.col("words_est").cast("long").alias("words_est"), F.col("bigrams_est").cast("long").alias("bigrams_est")
    )
