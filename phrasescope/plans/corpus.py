"""Jobs over the whole page table: normalised text, tokens, n-gram counts, top lists.

Each distinct page id counts once (redelivered rows are identical copies).
Counting jobs keep partial counts map-side and shuffle once on the n-gram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.functions.text import normalize_text, tokenize
from phrasescope.operators.background import keyword_document, top_words
from phrasescope.operators.ngrams import bigram_occurrences, count_bigrams, count_unigrams, token_rows
from phrasescope.operators.ranking import top_k
from phrasescope.options import COMPAT, DEFAULT, ModelOptions
from phrasescope.plans import sql_parts as sql
from phrasescope.plans.common import default_background_page, page_texts, read_pages, stop_lists, stop_words
from phrasescope.sources.tables import distinct_by_key, read_table


def normalize_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's text normalised for matching: lowercase, punctuation deleted, blank runs collapsed."""
    pages = distinct_by_key(read_table(spark, tables_dir, "crawl_pages").select("id", "text"), "id")
    return pages.select("id", normalize_text("text").alias("normalized"))


def tokenize_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's word tokens in text order, and their number."""
    pages = read_pages(spark, tables_dir)
    return pages.select("id", "tokens", F.size("tokens").cast("long").alias("n_tokens"))


def page_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every adjacent token pair occurrence of every page, before stop-word removal."""
    rows = token_rows(read_pages(spark, tables_dir), ["id"])
    pairs = bigram_occurrences(rows.select("id", "pos", "word", "next_word"), ["id", "pos"], None)
    return pairs.select("id", F.col("pos").cast("int").alias("pos"), "w1", "w2")


def _page_unigrams(spark: SparkSession, tables_dir: str, options: ModelOptions) -> DataFrame:
    stop = stop_words(spark, tables_dir, options)
    return count_unigrams(read_pages(spark, tables_dir), ["id"], stop).select(
        "id", "word", F.col("n").cast("long").alias("n")
    )


def filter_stop_unigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's content words (tokens not in the stop set) with their counts."""
    return _page_unigrams(spark, tables_dir, DEFAULT)


def filter_stop_unigrams_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's content words under the substring stop test, with their counts."""
    return _page_unigrams(spark, tables_dir, COMPAT)


def filter_stop_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's candidate phrases (adjacent pairs with no stop word) with their counts."""
    stop = stop_words(spark, tables_dir, DEFAULT)
    out = count_bigrams(read_pages(spark, tables_dir), ["id"], stop)
    return out.select("id", "w1", "w2", F.col("n").cast("long").alias("n"))


def word_counts(spark: SparkSession, tables_dir: str, options: ModelOptions = DEFAULT) -> DataFrame:
    """Content-word frequencies ``word, n`` over all distinct pages."""
    stop = stop_words(spark, tables_dir, options)
    out = count_unigrams(read_pages(spark, tables_dir), [], stop)
    return out.select("word", F.col("n").cast("long").alias("n"))


def unigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over the whole page table, stop words removed."""
    return word_counts(spark, tables_dir)


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase frequencies over the whole page table, stop words removed."""
    stop = stop_words(spark, tables_dir, DEFAULT)
    out = count_bigrams(read_pages(spark, tables_dir), [], stop)
    return out.select("w1", "w2", F.col("n").cast("long").alias("n"))


def ngrams_by_frequency(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent phrases, ranked by count, then words ascending."""
    top = top_k(bigram_counts(spark, tables_dir), k, [F.desc("n"), F.asc("w1"), F.asc("w2")])
    return top.select(F.col("rank").cast("int").alias("rank"), "w1", "w2", "n")


def top_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent content words of the page table: the keyword background's words."""
    return top_words(word_counts(spark, tables_dir), k)


def keyword_string(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The keyword background as one pseudo-document: the top words joined in rank order."""
    return keyword_document(top_keywords(spark, tables_dir, k)).select("keywords")


def corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the text workload: documents, characters, tokens, vocabulary, phrases, longest page."""
    # Sizes are taken where the pages are read, so that their texts move only once, for the phrases.
    raw = read_table(spark, tables_dir, "crawl_pages").where(F.col("id").isNotNull())
    sizes = distinct_by_key(raw.select("id", F.length("text").alias("length"), F.size(tokenize("text")).alias("size")), "id")
    per_page = sizes.agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("characters"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("tokens"),
        F.coalesce(F.max("size"), F.lit(0)).cast("long").alias("longest"),
    )
    rows = token_rows(read_pages(spark, tables_dir), ["id"])
    words = rows.select("word").distinct().agg(F.count(F.lit(1)).alias("distinct_words"))
    pairs = (
        rows.where(F.col("next_word").isNotNull())
        .select("word", "next_word")
        .distinct()
        .agg(F.count(F.lit(1)).alias("distinct_bigrams"))
    )
    # Three one-row aggregates side by side.
    out = per_page.crossJoin(words).crossJoin(pairs)
    return out.select(
        "documents",
        "characters",
        "tokens",
        F.col("distinct_words").cast("long").alias("distinct_words"),
        F.col("distinct_bigrams").cast("long").alias("distinct_bigrams"),
        "longest",
    )


def background_from_page(spark: SparkSession, tables_dir: str, bg_id: int | None = None) -> DataFrame:
    """One crawled page as a background corpus: its candidate phrases and counts."""
    if bg_id is None:
        bg_id = default_background_page(spark, tables_dir)
    stop = stop_words(spark, tables_dir, DEFAULT)
    out = count_bigrams(page_texts(spark, tables_dir, bg_id), [], stop)
    return out.select("w1", "w2", F.col("n").cast("long").alias("n"))


def phrase_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate phrase: the number of distinct pages it occurs in (``pages``) and its total count.

    Phrases found on a large share of all pages are common everywhere, whatever
    their score against a particular background.
    """
    stop = stop_words(spark, tables_dir, DEFAULT)
    per_page = count_bigrams(read_pages(spark, tables_dir), ["id"], stop)
    return per_page.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).cast("long").alias("pages"), F.sum("n").cast("long").alias("n")
    )


def load_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-word list lines parsed into one clean word set per list."""
    return stop_lists(spark, tables_dir)


_PAGES = sql.distinct_pages_cte()
_COUNTS = f"WITH {sql.stop_cte()},\n{_PAGES},\n{sql.ngram_ctes('pg', 'pages', 'id', 'text')}\n"

# Reference SQL (DuckDB) of the corpus-level jobs.
NORMALIZED_TEXT_SQL = f"WITH {_PAGES}\nSELECT id, {sql.normalized('text')} AS normalized FROM pages"
TOKENS_SQL = f"WITH {_PAGES}\nSELECT id, {sql.tokens('text')} AS tokens, len({sql.tokens('text')})::BIGINT AS n_tokens FROM pages"
PAGE_BIGRAMS_SQL = (
    f"WITH {_PAGES},\ntok AS (SELECT id, {sql.tokens('text')} AS t FROM pages)\n"
    "SELECT id, i::INTEGER AS pos, t[i] AS w1, t[i + 1] AS w2 FROM tok, generate_series(1, len(t) - 1) g(i)"
)
PAGE_WORD_COUNTS_SQL = _COUNTS + "SELECT id, word, n FROM pg_uni"
PAGE_WORD_COUNTS_COMPAT_SQL = (
    f"WITH {sql.stop_cte(substring=True)},\n{_PAGES},\n{sql.ngram_ctes('pg', 'pages', 'id', 'text')}\n"
    "SELECT id, word, n FROM pg_uni"
)
PAGE_PHRASE_COUNTS_SQL = _COUNTS + "SELECT id, w1, w2, n FROM pg_bi"
WORD_COUNTS_SQL = _COUNTS + "SELECT word, sum(n)::BIGINT AS n FROM pg_uni GROUP BY word"
PHRASE_COUNTS_SQL = _COUNTS + "SELECT w1, w2, sum(n)::BIGINT AS n FROM pg_bi GROUP BY w1, w2"
FREQUENT_PHRASES_SQL = (
    _COUNTS
    + "SELECT (row_number() OVER (ORDER BY n DESC, w1, w2))::INTEGER AS rank, w1, w2, n FROM "
    "(SELECT w1, w2, sum(n)::BIGINT AS n FROM pg_bi GROUP BY w1, w2) ORDER BY n DESC, w1, w2 LIMIT 100"
)
TOP_WORDS_SQL = _COUNTS.rstrip("\n") + ",\n" + sql.keyword_background_ctes("pg_uni") + "\nSELECT rank, word, n FROM top"
KEYWORD_STRING_SQL = (
    _COUNTS.rstrip("\n")
    + ",\n"
    + sql.keyword_background_ctes("pg_uni")
    + "\nSELECT coalesce(string_agg(word, ' ' ORDER BY rank), '') AS keywords FROM top"
)
CORPUS_STATISTICS_SQL = f"""WITH {_PAGES},
tok AS MATERIALIZED (SELECT id, text, {sql.tokens('text')} AS t FROM pages),
occ AS MATERIALIZED (SELECT t[i] AS w, t[i + 1] AS nx FROM tok, generate_series(1, len(t)) g(i))
SELECT (SELECT count(*) FROM tok)::BIGINT AS documents,
  (SELECT coalesce(sum(coalesce(length(text), 0)), 0) FROM tok)::BIGINT AS characters,
  (SELECT coalesce(sum(len(t)), 0) FROM tok)::BIGINT AS tokens,
  (SELECT count(DISTINCT w) FROM occ)::BIGINT AS distinct_words,
  (SELECT count(*) FROM (SELECT DISTINCT w, nx FROM occ WHERE nx IS NOT NULL))::BIGINT AS distinct_bigrams,
  (SELECT coalesce(max(len(t)), 0) FROM tok)::BIGINT AS longest"""
STOP_WORDS_SQL = f"""SELECT DISTINCT list_name, w AS word FROM (SELECT list_name, unnest(regexp_split_to_array(
  lower(replace(line, chr(65279), '')), {sql.WS_RUN})) AS w FROM stop_word_lines) s WHERE w <> ''"""
PHRASE_DOCUMENT_FREQUENCY_SQL = (
    _COUNTS + "SELECT w1, w2, count(*)::BIGINT AS pages, sum(n)::BIGINT AS n FROM pg_bi GROUP BY w1, w2"
)
PAGE_BACKGROUND_PHRASES_SQL = f"""WITH {sql.stop_cte()},
bg_src AS MATERIALIZED (SELECT any_value(text) AS text FROM crawl_pages WHERE id = (SELECT min(id) FROM crawl_pages
  WHERE len({sql.tokens('text')}) >= 2) GROUP BY id),
{sql.ngram_ctes("bg", "bg_src", "", "text")}
SELECT w1, w2, n FROM bg_bi"""
