"""Jobs that split the page table into a foreground and the rest, and score phrases.

The keyword split takes as foreground the distinct pages whose keyword (trimmed,
lowercased) equals a chosen keyword, and as background all other distinct
pages, pages without keyword included. Its stages are jobs of their own, so a
user can inspect every step of the model: aligned counts, totals, enriched
bigrams, smoothed probabilities, and scores.

The per-keyword and per-site jobs score *every* group against the rest of the
crawl in one pass (see :func:`phrasescope.operators.model.split_model`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.operators.matching import substring_matches, whole_word_matches
from phrasescope.operators.model import PhraseModel, corpus_model, split_model
from phrasescope.operators.ngrams import count_bigrams
from phrasescope.operators.ranking import top_k, top_k_per_group
from phrasescope.options import COMPAT, DEFAULT, ModelOptions
from phrasescope.plans import sql_parts as sql
from phrasescope.plans.common import default_keyword, keyword_label, read_pages, stop_words

def _score_order() -> list[F.Column]:
    return [F.desc("score"), F.asc("phrase")]


def keyword_split(spark: SparkSession, tables_dir: str, keyword: str | None, columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct pages with ``is_fg`` true for the pages of ``keyword`` (default: the largest keyword)."""
    if keyword is None:
        keyword = default_keyword(spark, tables_dir)
    pages = read_pages(spark, tables_dir, ("keyword", *columns))
    is_fg = F.coalesce(keyword_label("keyword") == F.lit(keyword.strip().lower() if keyword else None), F.lit(False))
    return pages.withColumn("is_fg", is_fg)


def keyword_model(
    spark: SparkSession, tables_dir: str, keyword: str | None = None, options: ModelOptions = DEFAULT
) -> PhraseModel:
    """The phrase model of one keyword's pages against all other pages."""
    stop = stop_words(spark, tables_dir, options)
    return corpus_model(keyword_split(spark, tables_dir, keyword), stop, options)


def align_bigrams(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Phrase counts of a keyword's pages aligned with those of all other pages."""
    return keyword_model(spark, tables_dir, keyword).aligned_bigrams


def align_unigrams(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Content-word counts of a keyword's pages aligned with those of all other pages."""
    return keyword_model(spark, tables_dir, keyword).aligned_unigrams


def align_unigrams_compat(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """The compat profile's word alignment: foreground words next to background phrases."""
    return keyword_model(spark, tables_dir, keyword, COMPAT).aligned_unigrams


def bigram_totals(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """``v2, n2_fg, n2_bg`` of the keyword split."""
    return keyword_model(spark, tables_dir, keyword).totals.select("v2", "n2_fg", "n2_bg")


def unigram_totals(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """``v1, n1_fg`` of the keyword split."""
    return keyword_model(spark, tables_dir, keyword).totals.select("v1", "n1_fg")


def enriched_bigrams(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Aligned phrase counts with the foreground counts of both words."""
    return keyword_model(spark, tables_dir, keyword).enriched


def smoothed_probabilities(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Add-one smoothed phrase and word probabilities of the keyword split."""
    return keyword_model(spark, tables_dir, keyword).scores.select("w1", "w2", "p_fg", "p_bg", "p_w1", "p_w2")


_SCORE_COLUMNS = ("phrase", "fg_count", "bg_count", "phraseness", "informativeness", "score")


def score_phrases(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Every phrase of the keyword split scored by phraseness plus informativeness."""
    return keyword_model(spark, tables_dir, keyword).scores.select(*_SCORE_COLUMNS)


def score_phrases_compat(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Phrase scores under the compat profile (substring stop test, ``v1 = |FG1| + |BG2|``)."""
    return keyword_model(spark, tables_dir, keyword, COMPAT).scores.select(*_SCORE_COLUMNS)


def weighted_phrase_scores(
    spark: SparkSession,
    tables_dir: str,
    keyword: str | None = None,
    phrase_weight: float = 0.3,
    info_weight: float = 0.7,
) -> DataFrame:
    """Phrase scores with chosen weights for phraseness and informativeness."""
    options = DEFAULT.with_weights(phrase_weight, info_weight)
    return keyword_model(spark, tables_dir, keyword, options).scores.select(
        "phrase", "phraseness", "informativeness", "score"
    )


def top_phrases_corpus(spark: SparkSession, tables_dir: str, keyword: str | None = None, k: int = 50) -> DataFrame:
    """The ``k`` phrases that most set a keyword's pages apart from all other pages."""
    top = top_k(score_phrases(spark, tables_dir, keyword), k, _score_order())
    return top.select(F.col("rank").cast("int").alias("rank"), "phrase", "score", "phraseness", "informativeness")


def match_phrases(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Which scored phrases of the keyword split each page contains, by whole words."""
    stop = stop_words(spark, tables_dir, DEFAULT)
    page_bi = count_bigrams(read_pages(spark, tables_dir), ["id"], stop)
    phrases = keyword_model(spark, tables_dir, keyword).scores.select("w1", "w2")
    return whole_word_matches(page_bi, phrases, ["id"]).select("id", F.concat_ws(" ", "w1", "w2").alias("phrase"))


def match_phrases_compat(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Compat matching: phrases as case-sensitive substrings of the raw page text."""
    pages = read_pages(spark, tables_dir, ("text",), tokens=False)
    phrases = keyword_model(spark, tables_dir, keyword, COMPAT).scores.select("w1", "w2")
    found = substring_matches(pages, ["id"], "text", shared_phrases=phrases)
    return found.select("id", F.concat_ws(" ", "w1", "w2").alias("phrase"))


def score_pages_by_corpus_phrases(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Each page scored by the mean corpus-level score of the keyword-split phrases it contains."""
    stop = stop_words(spark, tables_dir, DEFAULT)
    pages = read_pages(spark, tables_dir)
    page_bi = count_bigrams(pages, ["id"], stop).select("id", "w1", "w2")
    scores = keyword_model(spark, tables_dir, keyword).scores.select("w1", "w2", "score")
    per_page = page_bi.join(scores, ["w1", "w2"]).groupBy("id").agg(
        F.avg("score").alias("score"), F.count(F.lit(1)).alias("matched")
    )
    return pages.select("id").join(per_page, "id", "left").select(
        "id", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("matched", F.lit(0)).cast("long").alias("matched")
    )


def _top_per_group(spark: SparkSession, tables_dir: str, group: F.Column, name: str, k: int) -> DataFrame:
    stop = stop_words(spark, tables_dir, DEFAULT)
    pages = read_pages(spark, tables_dir, ("keyword", "site")).withColumn(name, group)
    model = split_model(pages.select("id", name, "tokens"), name, stop, row_keys=["id"], best=k)
    top = top_k_per_group(model.scores.where(F.col("fg_count") > 0), [name], k, _score_order())
    return top.select(name, F.col("rank").cast("int").alias("rank"), "phrase", "fg_count", "score")


def top_phrases_per_keyword(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every crawl keyword, the ``k`` phrases that most distinguish its pages from all others."""
    return _top_per_group(spark, tables_dir, keyword_label("keyword"), "keyword", k)


def phrases_per_site(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every site, the ``k`` phrases that most set its pages apart from the rest of the crawl."""
    return _top_per_group(spark, tables_dir, F.col("site"), "site", k)


def emerging_phrases(spark: SparkSession, tables_dir: str, days: int = 30, k: int = 100) -> DataFrame:
    """Phrases that set the last ``days`` days of fetched pages apart from everything fetched before."""
    stop = stop_words(spark, tables_dir, DEFAULT)
    pages = read_pages(spark, tables_dir, ("fetched_at",))
    latest = pages.agg(F.max("fetched_at").alias("_latest"))
    # One-row aggregate: the latest fetch time.
    tagged = pages.crossJoin(F.broadcast(latest)).withColumn(
        "is_fg", F.unix_micros("_latest") - F.unix_micros("fetched_at") < int(days) * 86_400_000_000
    )
    model = corpus_model(tagged.select("is_fg", "tokens"), stop)
    top = top_k(model.scores.where(F.col("fg_count") > 0), k, _score_order())
    return top.select(F.col("rank").cast("int").alias("rank"), "phrase", "fg_count", "bg_count", "score")


def _split_sql(substring: bool = False, weights: tuple[float, float] = (1.0, 1.0), compat_v1: bool = False) -> str:
    """Reference SQL of the keyword split for the largest keyword, ending in CTE ``scored``."""
    pw, iw = weights
    v1 = (
        "(SELECT count(*) FROM uni WHERE fg_count > 0) + (SELECT count(*) FROM bi WHERE bg_count > 0)"
        if compat_v1
        else "(SELECT count(*) FROM uni)"
    )
    return f"""WITH {sql.stop_cte(substring=substring)},
pages AS MATERIALIZED (SELECT id, any_value(text) AS text, any_value(keyword) AS keyword FROM crawl_pages GROUP BY id),
kw AS MATERIALIZED (SELECT lower(trim(keyword)) AS k FROM pages WHERE keyword IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
{sql.ngram_ctes('pg', "(SELECT id, text, coalesce(lower(trim(keyword)) = (SELECT k FROM kw), false) AS is_fg FROM pages)", 'id, is_fg', 'text')},
bi AS MATERIALIZED (SELECT w1, w2, sum(n) FILTER (WHERE is_fg)::BIGINT AS fg_count, sum(n) FILTER (WHERE NOT is_fg)::BIGINT AS bg_count
  FROM pg_bi GROUP BY w1, w2),
uni AS MATERIALIZED (SELECT word, coalesce(sum(n) FILTER (WHERE is_fg), 0)::BIGINT AS fg_count,
  coalesce(sum(n) FILTER (WHERE NOT is_fg), 0)::BIGINT AS bg_count FROM pg_uni GROUP BY word),
tot AS MATERIALIZED (SELECT (SELECT count(*) FROM bi)::BIGINT AS v2, (SELECT coalesce(sum(coalesce(fg_count, 0)), 0) FROM bi)::BIGINT AS n2_fg,
  (SELECT coalesce(sum(coalesce(bg_count, 0)), 0) FROM bi)::BIGINT AS n2_bg, ({v1})::BIGINT AS v1,
  (SELECT coalesce(sum(fg_count), 0) FROM uni)::BIGINT AS n1_fg),
enriched AS MATERIALIZED (SELECT b.w1, b.w2, coalesce(b.fg_count, 0) AS fg_count, coalesce(b.bg_count, 0) AS bg_count,
  coalesce(u1.fg_count, 0) AS w1_fg, coalesce(u2.fg_count, 0) AS w2_fg
  FROM bi b LEFT JOIN uni u1 ON u1.word = b.w1 LEFT JOIN uni u2 ON u2.word = b.w2),
probs AS MATERIALIZED (SELECT e.*, (fg_count + 1.0) / (v2 + n2_fg) AS p_fg, (bg_count + 1.0) / (v2 + n2_bg) AS p_bg,
  (w1_fg + 1.0) / (v1 + n1_fg) AS p_w1, (w2_fg + 1.0) / (v1 + n1_fg) AS p_w2,
  ((w1_fg + 1.0) * (w2_fg + 1.0)) / ((v1 + n1_fg)::DOUBLE * (v1 + n1_fg)) AS p_indep FROM enriched e CROSS JOIN tot),
scored AS MATERIALIZED (SELECT *, w1 || ' ' || w2 AS phrase, p_fg * ln(p_fg / p_indep) AS phraseness,
  p_fg * ln(p_fg / p_bg) AS informativeness,
  {pw} * p_fg * ln(p_fg / p_indep) + {iw} * p_fg * ln(p_fg / p_bg) AS score FROM probs)
"""


# Reference SQL (DuckDB) of the keyword-split jobs, for the largest keyword.
ALIGNED_BIGRAMS_SQL = _split_sql() + "SELECT w1, w2, fg_count, bg_count FROM enriched"
ALIGNED_UNIGRAMS_SQL = _split_sql() + "SELECT word, fg_count, bg_count FROM uni"
ALIGNED_UNIGRAMS_COMPAT_SQL = (
    _split_sql(substring=True, compat_v1=True)
    + "SELECT word, fg_count, 0::BIGINT AS bg_count FROM uni WHERE fg_count > 0 UNION ALL "
    "SELECT w1 || ' ' || w2, 0::BIGINT, bg_count FROM bi WHERE bg_count > 0"
)
BIGRAM_TOTALS_SQL = _split_sql() + "SELECT v2, n2_fg, n2_bg FROM tot"
UNIGRAM_TOTALS_SQL = _split_sql() + "SELECT v1, n1_fg FROM tot"
ENRICHED_BIGRAMS_SQL = _split_sql() + "SELECT w1, w2, fg_count, bg_count, w1_fg, w2_fg FROM enriched"
SMOOTHED_PROBABILITIES_SQL = _split_sql() + "SELECT w1, w2, p_fg, p_bg, p_w1, p_w2 FROM probs"
PHRASE_SCORES_SQL = _split_sql() + "SELECT phrase, fg_count, bg_count, phraseness, informativeness, score FROM scored"
PHRASE_SCORES_COMPAT_SQL = (
    _split_sql(substring=True, compat_v1=True)
    + "SELECT phrase, fg_count, bg_count, phraseness, informativeness, score FROM scored"
)
WEIGHTED_PHRASE_SCORES_SQL = (
    _split_sql(weights=(0.3, 0.7)) + "SELECT phrase, phraseness, informativeness, score FROM scored"
)
TOP_PHRASES_SQL = (
    _split_sql()
    + "SELECT (row_number() OVER (ORDER BY score DESC, phrase))::INTEGER AS rank, phrase, score, phraseness, "
    "informativeness FROM scored ORDER BY score DESC, phrase LIMIT 50"
)
WHOLE_WORD_MATCHES_SQL = _split_sql() + "SELECT DISTINCT p.id, s.phrase FROM pg_bi p JOIN scored s USING (w1, w2)"
CORPUS_PHRASE_PAGE_SCORES_SQL = (
    _split_sql()
    + """, per AS (SELECT p.id, avg(s.score) AS score, count(*)::BIGINT AS matched FROM pg_bi p JOIN scored s USING (w1, w2)
  GROUP BY p.id)
SELECT pages.id, coalesce(per.score, 0.0) AS score, coalesce(per.matched, 0)::BIGINT AS matched
FROM pages LEFT JOIN per USING (id)"""
)

_GROUP_PAGES = "pages AS MATERIALIZED (SELECT id, any_value(text) AS text, any_value(keyword) AS keyword, any_value(site) AS site, any_value(fetched_at) AS fetched_at FROM crawl_pages GROUP BY id)"


def _top_per_group_sql(group_expr: str, name: str) -> str:
    return f"""WITH {sql.stop_cte()},
{_GROUP_PAGES},
{sql.group_model_ctes(f"(SELECT id, {group_expr} AS g, text FROM pages)", "g")}
SELECT g AS {name}, rank::INTEGER AS rank, phrase, fg_count, score FROM (
  SELECT *, row_number() OVER (PARTITION BY g ORDER BY score DESC, phrase) AS rank FROM grp_scored) WHERE rank <= 10"""


KEYWORD_TOP_PHRASES_SQL = _top_per_group_sql("lower(trim(keyword))", "keyword")
SITE_TOP_PHRASES_SQL = _top_per_group_sql("site", "site")
EMERGING_PHRASES_SQL = f"""WITH {sql.stop_cte()},
{_GROUP_PAGES},
{sql.two_corpus_model_ctes("(SELECT id, text, fetched_at > (SELECT max(fetched_at) FROM pages) - INTERVAL 30 DAY AS is_fg FROM pages)")}
SELECT (row_number() OVER (ORDER BY score DESC, phrase))::INTEGER AS rank, phrase, fg_count, bg_count, score
FROM scored WHERE fg_count > 0 ORDER BY score DESC, phrase LIMIT 100"""
