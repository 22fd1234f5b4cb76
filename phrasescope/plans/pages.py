"""Jobs that score every crawled page as its own foreground against one background.

The flagship job ranks all pages against the crawl's keyword background (the 20
most frequent content words of the page table). Variants take the background
from one chosen page, a text file read line by line, or a text a user typed,
pick stop words by page language, or apply the compatibility rules of the
compat profile. Ranked results are written as a table and returned as read
back.

Plan shape at scale: one shuffle de-duplicates the page table by id (tokens are
computed before it); every per-page step after it is keyed by id and reuses
that partitioning; the keyword background adds one word-count shuffle and a
broadcast of at most 20 words; the global rank adds one range shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.operators.background import keyword_background, single_text_background
from phrasescope.operators.documents import Background, DocumentScores, score_documents
from phrasescope.operators.ngrams import count_unigrams
from phrasescope.operators.ranking import global_rank, top_k_per_group
from phrasescope.options import COMPAT, DEFAULT, ModelOptions
from phrasescope.plans import sql_parts as sql
from phrasescope.plans.common import (
    default_background_file,
    default_background_input,
    default_background_page,
    file_lines,
    first_with_pair,
    page_texts,
    publish,
    read_pages,
    stop_lists,
    stop_words,
    typed_text,
)
from phrasescope.sources.stopwords import StopWords, keep_by_list
from phrasescope.sources.tables import read_table


def _score_pages(
    spark: SparkSession,
    tables_dir: str,
    background: Background,
    stop: StopWords,
    options: ModelOptions,
    pages: DataFrame | None = None,
) -> DocumentScores:
    if pages is None:
        pages = read_pages(spark, tables_dir, ("text",) if options.raw_substring_match else ())
    keys, match_texts = pages.select("id"), None
    if options.raw_substring_match:
        pages = pages.withColumnRenamed("text", "match_text")
        match_texts = pages.select("id", "match_text")
    return score_documents(
        pages, ["id"], background, stop, options, all_keys=keys, match_texts=match_texts,
        one_row_per_key=True,
    )


def crawl_keyword_background(
    spark: SparkSession, tables_dir: str, stop: StopWords, k: int = 20, pages: DataFrame | None = None
) -> Background:
    """The keyword background of the crawl page table: its ``k`` most frequent content words."""
    counts = count_unigrams(pages if pages is not None else read_pages(spark, tables_dir), [], stop)
    return keyword_background(counts, stop, k)


def keyword_page_scores(
    spark: SparkSession, tables_dir: str, options: ModelOptions = DEFAULT, only_ids: DataFrame | None = None
) -> DocumentScores:
    """Every distinct page scored against the crawl's keyword background.

    The de-duplicated page table is built once and feeds both the background
    word count and the per-page scoring, so its shuffle runs once. With
    ``only_ids`` (a table of ``id``), just those pages are scored; the
    background is still counted over all pages, and a page's scores depend
    only on itself and the background.
    """
    stop = stop_words(spark, tables_dir, options)
    pages = read_pages(spark, tables_dir, ("text",) if options.raw_substring_match else ())
    background = crawl_keyword_background(spark, tables_dir, stop, pages=pages)
    foreground = pages if only_ids is None else pages.join(only_ids.select("id").distinct(), "id", "left_semi")
    return _score_pages(spark, tables_dir, background, stop, options, pages=foreground)


def rank(summary: DataFrame, key: str = "id") -> DataFrame:
    """Rank scored rows by score, descending, then key ascending, from 1."""
    ranked = global_rank(summary, [F.desc("score"), F.asc(key)])
    return ranked.select(key, *[c for c in summary.columns if c != key], "rank")


def rank_pages_keyword_background(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, options: ModelOptions = DEFAULT
) -> DataFrame:
    """Flagship: rank every crawled page against the crawl's top-20 keyword background.

    Columns ``id, score, matched, rank``: score is the mean phrase score of the
    page's distinct candidate phrases (0.0 with matched 0 when it has none).
    """
    scores = keyword_page_scores(spark, tables_dir, options).summary
    return publish(rank(scores), "rank_pages_keyword_background", output_dir)


def rank_pages_keyword_background_compat(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The flagship ranking under the compat profile's rules.

    Substring stop test (also for the keyword background), ``v1 = |FG1| +
    |BG2|``, and matched phrases found as case-sensitive substrings of the raw
    page text, background-only phrases included.
    """
    scores = keyword_page_scores(spark, tables_dir, COMPAT).summary
    return publish(rank(scores), "rank_pages_keyword_background_compat", output_dir)


def explain_page_scores(spark: SparkSession, tables_dir: str, only_ids: DataFrame | None = None) -> DataFrame:
    """Every page's matched phrases with the phraseness and informativeness behind its score."""
    phrases = keyword_page_scores(spark, tables_dir, only_ids=only_ids).phrases
    return phrases.select("id", "phrase", "fg_count", "bg_count", "phraseness", "informativeness", "score")


def explain_page_scores_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases behind every page's compat score: those found as substrings of its raw text.

    A page has as many rows as its ``matched`` says, and their mean score is its score.
    """
    phrases = keyword_page_scores(spark, tables_dir, COMPAT).phrases
    return phrases.select("id", "phrase", "fg_count", "bg_count", "phraseness", "informativeness", "score")


def top_phrases_per_page(
    spark: SparkSession, tables_dir: str, k: int = 5, only_ids: DataFrame | None = None
) -> DataFrame:
    """The ``k`` most distinctive phrases of every page against the keyword background."""
    phrases = explain_page_scores(spark, tables_dir, only_ids)
    top = top_k_per_group(phrases, ["id"], k, [F.desc("score"), F.asc("phrase")])
    return top.select("id", F.col("rank").cast("int").alias("rank"), "phrase", "score")


def export_page_scores(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the flagship ranking to a Parquet folder and return what is read back from it."""
    scores = keyword_page_scores(spark, tables_dir).summary
    return publish(rank(scores), "export_page_scores", output_dir)


def rank_pages_page_background(
    spark: SparkSession, tables_dir: str, bg_id: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Rank every page against one chosen page as background (an absent page: empty background)."""
    if bg_id is None:
        bg_id = default_background_page(spark, tables_dir)
    stop = stop_words(spark, tables_dir, DEFAULT)
    bg = single_text_background(page_texts(spark, tables_dir, bg_id), stop)
    scores = _score_pages(spark, tables_dir, bg, stop, DEFAULT).summary
    return publish(rank(scores), "rank_pages_page_background", output_dir)


def rank_pages_file_background(
    spark: SparkSession, tables_dir: str, bg_file_id: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Rank every page against a text file read line by line (no bigram spans two lines)."""
    if bg_file_id is None:
        bg_file_id = default_background_file(spark, tables_dir)
    stop = stop_words(spark, tables_dir, DEFAULT)
    bg = single_text_background(file_lines(spark, tables_dir, bg_file_id), stop)
    scores = _score_pages(spark, tables_dir, bg, stop, DEFAULT).summary
    return publish(rank(scores), "rank_pages_file_background", output_dir)


def rank_pages_typed_background(
    spark: SparkSession, tables_dir: str, bg_input_id: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Rank every page against a text a user typed (null or absent: empty background)."""
    if bg_input_id is None:
        bg_input_id = default_background_input(spark, tables_dir)
    stop = stop_words(spark, tables_dir, DEFAULT)
    bg = single_text_background(typed_text(spark, tables_dir, bg_input_id), stop)
    scores = _score_pages(spark, tables_dir, bg, stop, DEFAULT).summary
    return publish(rank(scores), "rank_pages_typed_background", output_dir)


def rank_pages_chosen_backgrounds_compat(
    spark: SparkSession,
    tables_dir: str,
    page_id: int | None = None,
    file_id: int | None = None,
    input_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Every page ranked under the compat rules against a page, a text file and a typed text.

    By default each background is the first with two tokens in a text or line. An absent
    id or a null text is an empty background. ``rank`` counts from 1 for each background.
    """
    typed = read_table(spark, tables_dir, "typed_inputs").where("side = 'bg'")
    page_id = default_background_page(spark, tables_dir) if page_id is None else page_id
    file_id = first_with_pair(read_table(spark, tables_dir, "article_lines"), "file_id", "value") if file_id is None else file_id
    input_id = first_with_pair(typed, "input_id", "text") if input_id is None else input_id
    no_lines = file_lines(spark, tables_dir).limit(0)
    chosen = {
        "page": (page_id, page_texts(spark, tables_dir, page_id)),
        "file": (file_id, no_lines if file_id is None else file_lines(spark, tables_dir, file_id)),
        "typed": (input_id, typed_text(spark, tables_dir, input_id)),
    }
    stop = stop_words(spark, tables_dir, COMPAT)
    ranked = []
    for name, (key, texts) in chosen.items():
        scores = _score_pages(spark, tables_dir, single_text_background(texts, stop), stop, COMPAT).summary
        labels = F.lit(name).alias("background"), F.lit(key).cast("long").alias("bg_id")
        ranked.append(global_rank(scores, [F.desc(F.round("score", 12)), F.asc("id")]).select(*labels, "id", "score", "matched", "rank"))
    return publish(reduce(DataFrame.unionByName, ranked), "rank_pages_chosen_backgrounds_compat", output_dir)


class ListStopWords(StopWords):
    """Stop words chosen per row by the list named in a column of the row."""

    def __init__(self, lists: DataFrame, list_col: str):
        self._lists = lists
        self._list_col = list_col
        self.substring_test = False
        self.max_inline = 10_000

    def test(self) -> Callable[[Column], Column] | None:
        rows = self._lists.limit(self.max_inline + 1).collect()
        if len(rows) > self.max_inline:
            return None
        words: dict[str, list[str]] = {}
        for row in rows:
            words.setdefault(row.list_name, []).append(row.word)

        def is_stop(word: Column) -> Column:
            found = F.lit(False)
            for name, listed in words.items():
                found = F.when(F.col(self._list_col) == name, word.isin(listed)).otherwise(found)
            return found

        return is_stop

    def keep(self, df: DataFrame, *cols: str) -> DataFrame:
        return keep_by_list(df, self._lists, self._list_col, *cols)


def score_pages_language_stop_words(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The flagship ranking with each page's stop words chosen by its language.

    A page whose language names a list (de, en, fr, es) uses that list; other
    pages, and the keyword background, use the union of all lists.
    """
    lists = stop_lists(spark, tables_dir)
    names = lists.select(F.regexp_replace("list_name", "^stop_", "").alias("_lang")).distinct()
    union_stop = stop_words(spark, tables_dir, DEFAULT, list_name=None)
    bg = crawl_keyword_background(spark, tables_dir, union_stop)

    # Per-page list keys: the page language when it names a list, else "*" (all lists).
    per_list = lists.select(F.regexp_replace("list_name", "^stop_", "").alias("list_name"), "word")
    all_lists = lists.select(F.lit("*").alias("list_name"), "word").distinct()
    stop_table = per_list.unionByName(all_lists)
    # The language names are a handful of list names: a bounded broadcast.
    pages = read_pages(spark, tables_dir, ("lang",)).join(
        F.broadcast(names.withColumn("_known", F.lit(True))),
        F.lower(F.trim(F.col("lang"))) == F.col("_lang"),
        "left",
    )
    pages = pages.select(
        "id", "tokens", F.when(F.col("_known"), F.col("_lang")).otherwise(F.lit("*")).alias("stop_list")
    )
    stop = ListStopWords(stop_table, "stop_list")
    scored = score_documents(pages, ["id", "stop_list"], bg, stop, DEFAULT, one_row_per_key=True)
    summary = scored.summary.drop("stop_list")
    return publish(rank(summary), "score_pages_language_stop_words", output_dir)


__all__ = [
    "crawl_keyword_background",
    "explain_page_scores",
    "explain_page_scores_compat",
    "export_page_scores",
    "keyword_page_scores",
    "rank_pages_chosen_backgrounds_compat",
    "rank_pages_file_background",
    "rank_pages_keyword_background",
    "rank_pages_keyword_background_compat",
    "rank_pages_page_background",
    "rank_pages_typed_background",
    "score_pages_language_stop_words",
    "top_phrases_per_page",
]


# Reference SQL (DuckDB) of the flagship ranking and its compat variant.
PAGE_RANKING_SQL = (
    "WITH "
    + ",\n".join(
        [
            sql.stop_cte(),
            sql.distinct_pages_cte(),
            sql.ngram_ctes("pg", "pages", "id", "text"),
            sql.keyword_background_ctes("pg_uni"),
            sql.document_model_ctes("pg", "id"),
        ]
    )
    + "\n"
    + sql.ranked_select("pages", "id")
)

PAGE_RANKING_COMPAT_SQL = (
    "WITH "
    + ",\n".join(
        [
            sql.stop_cte(substring=True),
            sql.distinct_pages_cte(),
            sql.ngram_ctes("pg", "pages", "id", "text"),
            sql.keyword_background_ctes("pg_uni"),
            "raw AS MATERIALIZED (SELECT id, text AS match_text FROM pages WHERE text IS NOT NULL)",
            sql.document_model_ctes("pg", "id", compat=True, match_source="raw"),
        ]
    )
    + "\n"
    + sql.ranked_select("pages", "id")
)


PAGE_PHRASES_COMPAT_SQL = PAGE_RANKING_COMPAT_SQL.rsplit("\nSELECT b.id", 1)[0] + (
    "\nSELECT id, phrase, fg_count, bg_count, phraseness, informativeness, score FROM doc_phrases"
)


def _page_ranking_sql(background: str, compat: bool = False) -> str:
    """Reference SQL of page ranking against a background given as ``bg_src(text)`` rows."""
    parts = [
        sql.stop_cte(substring=compat),
        sql.distinct_pages_cte(),
        background,
        sql.ngram_ctes("pg", "pages", "id", "text"),
        sql.ngram_ctes("bg", "bg_src", "", "text"),
        "raw AS MATERIALIZED (SELECT id, text AS match_text FROM pages WHERE text IS NOT NULL)",
        sql.document_model_ctes("pg", "id", compat=compat, match_source="raw"),
    ]
    return "WITH " + ",\n".join(parts) + "\n" + sql.ranked_select("pages", "id")


PAGE_RANKING_PAGE_BACKGROUND_SQL = _page_ranking_sql(
    "bg_src AS MATERIALIZED (SELECT text FROM pages WHERE id = (SELECT min(id) FROM crawl_pages "
    f"WHERE len({sql.tokens('text')}) >= 2))"
)
PAGE_RANKING_FILE_BACKGROUND_SQL = _page_ranking_sql(
    """lines AS MATERIALIZED (SELECT file_id, line_no, any_value(value) AS value FROM article_lines GROUP BY file_id, line_no),
bg_src AS MATERIALIZED (SELECT value AS text FROM lines WHERE file_id = (SELECT file_id FROM
  (SELECT file_id, count(*) AS c FROM lines GROUP BY file_id) ORDER BY c DESC, file_id LIMIT 1))"""
)
PAGE_RANKING_TYPED_BACKGROUND_SQL = _page_ranking_sql(
    "bg_src AS MATERIALIZED (SELECT text FROM typed_inputs WHERE input_id = "
    "(SELECT min(input_id) FROM typed_inputs WHERE side = 'bg' AND text IS NOT NULL))"
)

#: For each kind of background, the compat ranking against the first one with two tokens.
CHOSEN_BACKGROUND_COMPAT_SQL = {
    kind: _page_ranking_sql(f"bg_src AS MATERIALIZED ({texts})", compat=True)
    for kind, texts in {
        "page": f"SELECT text FROM pages WHERE id = (SELECT min(id) FROM crawl_pages WHERE len({sql.tokens('text')}) >= 2)",
        "file": "SELECT DISTINCT line_no, value AS text FROM article_lines WHERE file_id = "
        f"(SELECT min(file_id) FROM article_lines WHERE len({sql.tokens('value')}) >= 2)",
        "typed": "SELECT text FROM typed_inputs WHERE input_id = "
        f"(SELECT min(input_id) FROM typed_inputs WHERE side = 'bg' AND len({sql.tokens('text')}) >= 2)",
    }.items()
}

PAGE_PHRASES_SQL = PAGE_RANKING_SQL.rsplit("\nSELECT b.id", 1)[0] + (
    "\nSELECT id, phrase, fg_count, bg_count, phraseness, informativeness, score FROM doc_phrases"
)
TOP_PAGE_PHRASES_SQL = PAGE_RANKING_SQL.rsplit("\nSELECT b.id", 1)[0] + """
SELECT id, rank::INTEGER AS rank, phrase, score FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, phrase) AS rank FROM doc_phrases) WHERE rank <= 5"""

_LANG_STOP = f"""stop_lists AS MATERIALIZED (SELECT DISTINCT replace(list_name, 'stop_', '') AS l, w AS word FROM (
  SELECT list_name, unnest(regexp_split_to_array(lower(replace(line, chr(65279), '')), {sql.WS_RUN})) AS w
  FROM stop_word_lines) s WHERE w <> ''),
stop_by AS MATERIALIZED (SELECT l, word FROM stop_lists UNION SELECT '*', word FROM stop_lists),
stop AS MATERIALIZED (SELECT DISTINCT word FROM stop_lists)"""
LANGUAGE_STOP_RANKING_SQL = f"""WITH {_LANG_STOP},
pages AS MATERIALIZED (SELECT id, any_value(text) AS text, any_value(lang) AS lang FROM crawl_pages GROUP BY id),
pl AS MATERIALIZED (SELECT id, text, CASE WHEN lower(trim(lang)) IN (SELECT l FROM stop_lists) THEN lower(trim(lang))
  ELSE '*' END AS l FROM pages),
kw_tok AS MATERIALIZED (SELECT id, {sql.tokens('text')} AS t FROM pages),
kw_uni AS MATERIALIZED (SELECT t[i] AS word, count(*) AS n FROM kw_tok, generate_series(1, len(t)) g(i)
  WHERE t[i] NOT IN (SELECT word FROM stop) GROUP BY 1),
{sql.keyword_background_ctes("kw_uni")},
pg_tok AS MATERIALIZED (SELECT id, l, {sql.tokens('text')} AS t FROM pl),
pg_occ AS MATERIALIZED (SELECT id, l, t[i] AS w, t[i + 1] AS nx FROM pg_tok, generate_series(1, len(t)) g(i)),
pg_uni AS MATERIALIZED (SELECT id, w AS word, count(*)::BIGINT AS n FROM pg_occ o
  WHERE NOT EXISTS (SELECT 1 FROM stop_by s WHERE s.l = o.l AND s.word = o.w) GROUP BY ALL),
pg_bi AS MATERIALIZED (SELECT id, w AS w1, nx AS w2, count(*)::BIGINT AS n FROM pg_occ o WHERE nx IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stop_by s WHERE s.l = o.l AND s.word = o.w)
  AND NOT EXISTS (SELECT 1 FROM stop_by s WHERE s.l = o.l AND s.word = o.nx) GROUP BY ALL),
{sql.document_model_ctes("pg", "id")}
{sql.ranked_select("pages", "id")}"""
PAGE_SCORES_FILE_BACKGROUND_SQL = (
    PAGE_RANKING_FILE_BACKGROUND_SQL.rsplit("\nSELECT b.id", 1)[0]
    + "\nSELECT b.id, coalesce(d.score, 0.0) AS score, coalesce(d.matched, 0)::BIGINT AS matched"
    + "\nFROM pages b LEFT JOIN doc_scores d ON d.id = b.id"
)
