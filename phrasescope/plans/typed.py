"""Jobs over texts typed in by users (the ``typed_inputs`` table).

A session normally holds one background and one foreground text; a retyped
foreground replaces the earlier one. Each session is scored against its *own*
background, so the background is keyed by session and joined on the session
id (never broadcast: it grows with the number of sessions). Typed foregrounds
can also be scored against a crawled page, a text file or the crawl's keyword
background. Lines of a typed text were joined with no separator, so words at
former line ends are single tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.functions.text import tokenize
from phrasescope.operators.background import single_text_background
from phrasescope.operators.documents import Background, score_documents
from phrasescope.options import COMPAT, DEFAULT, ModelOptions
from phrasescope.plans import sql_parts as sql
from phrasescope.plans.common import (
    default_background_file,
    default_background_page,
    file_lines,
    page_texts,
    stop_words,
)
from phrasescope.plans.pages import crawl_keyword_background
from phrasescope.sources.tables import read_table


def latest_per_session(typed: DataFrame) -> DataFrame:
    """The latest row of every (session, side): by ``typed_at``, then ``input_id``."""
    latest = F.max_by(F.struct("input_id", "text"), F.struct("typed_at", "input_id"))
    picked = typed.groupBy("session_id", "side").agg(latest.alias("_row"))
    return picked.select("session_id", "side", F.col("_row.input_id").alias("input_id"), F.col("_row.text").alias("text"))


def _session_scores(spark: SparkSession, tables_dir: str, options: ModelOptions) -> DataFrame:
    typed = read_table(spark, tables_dir, "typed_inputs")
    stop = stop_words(spark, tables_dir, options)
    latest = latest_per_session(typed)
    fg = latest.where(F.col("side") == "fg").select(
        "session_id", F.col("input_id").alias("fg_input_id"), "text", tokenize("text").alias("tokens")
    )
    bg_rows = latest.where(F.col("side") == "bg").select("session_id", tokenize("text").alias("tokens"))
    bg = Background.from_corpus(bg_rows, stop, keys=["session_id"])
    sessions = typed.select("session_id").distinct()
    match = fg.select("session_id", F.col("text").alias("match_text")) if options.raw_substring_match else None
    scored = score_documents(
        fg, ["session_id"], bg, stop, options, all_keys=sessions, match_texts=match, one_row_per_key=True
    )
    return scored.summary.join(fg.select("session_id", "fg_input_id"), "session_id", "left").select(
        "session_id", "fg_input_id", "score", "matched"
    )


def score_typed_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user session, its latest typed foreground scored against its latest typed background."""
    return _session_scores(spark, tables_dir, DEFAULT)


def score_typed_sessions_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session scoring under the compat profile: phrases matched on the raw typed string."""
    return _session_scores(spark, tables_dir, COMPAT)


def _typed_foregrounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = read_table(spark, tables_dir, "typed_inputs")
    return typed.where(F.col("side") == "fg").select("input_id", tokenize("text").alias("tokens"))


def _score_typed(spark: SparkSession, tables_dir: str, background: Background) -> DataFrame:
    stop = stop_words(spark, tables_dir, DEFAULT)
    fg = _typed_foregrounds(spark, tables_dir)
    return score_documents(fg, ["input_id"], background, stop, DEFAULT, one_row_per_key=True).summary


def score_typed_page_background(spark: SparkSession, tables_dir: str, bg_id: int | None = None) -> DataFrame:
    """Every typed foreground text scored against one crawled page as background."""
    if bg_id is None:
        bg_id = default_background_page(spark, tables_dir)
    stop = stop_words(spark, tables_dir, DEFAULT)
    return _score_typed(spark, tables_dir, single_text_background(page_texts(spark, tables_dir, bg_id), stop))


def score_typed_file_background(spark: SparkSession, tables_dir: str, bg_file_id: int | None = None) -> DataFrame:
    """Every typed foreground text scored against a text file read line by line."""
    if bg_file_id is None:
        bg_file_id = default_background_file(spark, tables_dir)
    stop = stop_words(spark, tables_dir, DEFAULT)
    return _score_typed(spark, tables_dir, single_text_background(file_lines(spark, tables_dir, bg_file_id), stop))


def score_typed_keyword_background(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed foreground text scored against the crawl's top-20 keyword background."""
    stop = stop_words(spark, tables_dir, DEFAULT)
    return _score_typed(spark, tables_dir, crawl_keyword_background(spark, tables_dir, stop))


def _sessions_sql(compat: bool) -> str:
    latest = """latest AS MATERIALIZED (SELECT session_id, side, arg_max(input_id, (typed_at, input_id)) AS input_id,
  arg_max(text, (typed_at, input_id)) AS text FROM typed_inputs GROUP BY session_id, side),
fgt AS MATERIALIZED (SELECT session_id, input_id, text FROM latest WHERE side = 'fg'),
bgt AS MATERIALIZED (SELECT session_id, text FROM latest WHERE side = 'bg')"""
    parts = [
        sql.stop_cte(substring=compat),
        latest,
        sql.ngram_ctes("fg", "fgt", "session_id", "text"),
        sql.ngram_ctes("bg", "bgt", "session_id", "text"),
    ]
    if compat:
        parts.append("mt AS MATERIALIZED (SELECT session_id, text AS match_text FROM fgt WHERE text IS NOT NULL)")
    return "WITH " + ",\n".join(parts + [_keyed_model(compat)]) + """
SELECT s.session_id, f.input_id AS fg_input_id, coalesce(d.score, 0.0) AS score, coalesce(d.matched, 0)::BIGINT AS matched
FROM (SELECT DISTINCT session_id FROM typed_inputs) s LEFT JOIN fgt f USING (session_id)
LEFT JOIN doc_scores d USING (session_id)"""


def _keyed_model(compat: bool) -> str:
    """The per-document model of :func:`sql_parts.document_model_ctes` with a session-keyed background."""
    v1 = "tu.m1 + coalesce(bs.b2, 0)" if compat else "coalesce(bs.b1, 0) + tu.new1"
    if compat:
        cand = """cand AS MATERIALIZED (
  SELECT m.session_id, c.w1, c.w2 FROM mt m JOIN (SELECT session_id, w1, w2 FROM fg_bi UNION SELECT session_id, w1, w2 FROM bg_bi) c
    ON c.session_id = m.session_id WHERE contains(m.match_text, c.w1 || ' ' || c.w2)),
aligned AS MATERIALIZED (SELECT cand.session_id, cand.w1, cand.w2, coalesce(f.n, 0) AS fg_count, coalesce(b.n, 0) AS bg_count
  FROM cand LEFT JOIN fg_bi f USING (session_id, w1, w2) LEFT JOIN bg_bi b USING (session_id, w1, w2)),"""
    else:
        cand = """aligned AS MATERIALIZED (SELECT f.session_id, f.w1, f.w2, f.n AS fg_count, coalesce(b.n, 0) AS bg_count
  FROM fg_bi f LEFT JOIN bg_bi b USING (session_id, w1, w2)),"""
    return f"""bs AS MATERIALIZED (SELECT s.session_id, (SELECT count(*) FROM bg_bi b WHERE b.session_id = s.session_id) AS b2,
  (SELECT coalesce(sum(n), 0) FROM bg_bi b WHERE b.session_id = s.session_id) AS n2_bg,
  (SELECT count(*) FROM bg_uni u WHERE u.session_id = s.session_id) AS b1 FROM (SELECT DISTINCT session_id FROM typed_inputs) s),
tb AS MATERIALIZED (SELECT f.session_id, sum(f.n) AS n2_fg, count(*) FILTER (WHERE b.w1 IS NULL) AS new2
  FROM fg_bi f LEFT JOIN bg_bi b USING (session_id, w1, w2) GROUP BY f.session_id),
tu AS MATERIALIZED (SELECT f.session_id, sum(f.n) AS n1_fg, count(*) AS m1, count(*) FILTER (WHERE b.word IS NULL) AS new1
  FROM fg_uni f LEFT JOIN bg_uni b USING (session_id, word) GROUP BY f.session_id),
tot AS MATERIALIZED (SELECT tu.session_id, coalesce(bs.b2, 0) + coalesce(tb.new2, 0) AS v2, coalesce(tb.n2_fg, 0) AS n2_fg,
  coalesce(bs.n2_bg, 0) AS n2_bg, {v1} AS v1, tu.n1_fg
  FROM tu LEFT JOIN tb USING (session_id) LEFT JOIN bs USING (session_id)),
{cand}
probs AS MATERIALIZED (SELECT a.session_id, a.w1, a.w2, a.fg_count, a.bg_count,
  (a.fg_count + 1.0) / (t.v2 + t.n2_fg) AS p_fg, (a.bg_count + 1.0) / (t.v2 + t.n2_bg) AS p_bg,
  (coalesce(u1.n, 0) + 1.0) / (t.v1 + t.n1_fg) AS p_w1, (coalesce(u2.n, 0) + 1.0) / (t.v1 + t.n1_fg) AS p_w2,
  ((coalesce(u1.n, 0) + 1.0) * (coalesce(u2.n, 0) + 1.0)) / ((t.v1 + t.n1_fg)::DOUBLE * (t.v1 + t.n1_fg)) AS p_indep
  FROM aligned a JOIN tot t USING (session_id)
  LEFT JOIN fg_uni u1 ON u1.session_id = a.session_id AND u1.word = a.w1
  LEFT JOIN fg_uni u2 ON u2.session_id = a.session_id AND u2.word = a.w2),
doc_scores AS MATERIALIZED (SELECT session_id,
  sum((p_fg * ln(p_fg / p_indep) + p_fg * ln(p_fg / p_bg))::DECIMAL(38, 18))::DOUBLE / count(*) AS score,
  count(*)::BIGINT AS matched FROM probs GROUP BY session_id)"""


def _typed_sql(background: str) -> str:
    parts = [
        sql.stop_cte(),
        "fgt AS MATERIALIZED (SELECT input_id, text FROM typed_inputs WHERE side = 'fg')",
        background,
        sql.ngram_ctes("fg", "fgt", "input_id", "text"),
        sql.ngram_ctes("bg", "bg_src", "", "text"),
        sql.document_model_ctes("fg", "input_id"),
    ]
    return "WITH " + ",\n".join(parts) + """
SELECT f.input_id, coalesce(d.score, 0.0) AS score, coalesce(d.matched, 0)::BIGINT AS matched
FROM fgt f LEFT JOIN doc_scores d USING (input_id)"""


# Reference SQL (DuckDB) of the typed-text jobs, with the default background choices.
TYPED_SESSION_SCORES_SQL = _sessions_sql(False)
TYPED_SESSION_SCORES_COMPAT_SQL = _sessions_sql(True)
TYPED_SCORES_PAGE_BACKGROUND_SQL = _typed_sql(
    "bg_src AS MATERIALIZED (SELECT any_value(text) AS text FROM crawl_pages WHERE id = (SELECT min(id) FROM crawl_pages "
    f"WHERE len({sql.tokens('text')}) >= 2) GROUP BY id)"
)
TYPED_SCORES_FILE_BACKGROUND_SQL = _typed_sql(
    """lines AS MATERIALIZED (SELECT file_id, line_no, any_value(value) AS value FROM article_lines GROUP BY file_id, line_no),
bg_src AS MATERIALIZED (SELECT value AS text FROM lines WHERE file_id = (SELECT file_id FROM
  (SELECT file_id, count(*) AS c FROM lines GROUP BY file_id) ORDER BY c DESC, file_id LIMIT 1))"""
)
TYPED_SCORES_KEYWORD_BACKGROUND_SQL = (
    "WITH "
    + ",\n".join(
        [
            sql.stop_cte(),
            sql.distinct_pages_cte(),
            sql.ngram_ctes("pg", "pages", "id", "text"),
            sql.keyword_background_ctes("pg_uni"),
            "fgt AS MATERIALIZED (SELECT input_id, text FROM typed_inputs WHERE side = 'fg')",
            sql.ngram_ctes("fg", "fgt", "input_id", "text"),
            sql.document_model_ctes("fg", "input_id"),
        ]
    )
    + """
SELECT f.input_id, coalesce(d.score, 0.0) AS score, coalesce(d.matched, 0)::BIGINT AS matched
FROM fgt f LEFT JOIN doc_scores d USING (input_id)"""
)
