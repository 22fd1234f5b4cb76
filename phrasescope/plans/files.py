"""Jobs over text files read line by line (the ``article_lines`` table).

A file is a corpus of one row per line: bigrams never cross lines and empty
lines add nothing. Each file can be scored as its own foreground against a
background file, a crawled page, the crawl's keyword background, or a typed
text. The compat variant matches phrases on the file's *match text*: its lines
fused with no separator and then normalised, so the last word of a line and the
first word of the next run together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.functions.text import normalize_text, tokenize
from phrasescope.operators.background import single_text_background
from phrasescope.operators.documents import Background, score_documents
from phrasescope.options import COMPAT, DEFAULT, ModelOptions
from phrasescope.plans import sql_parts as sql
from phrasescope.plans.common import (
    default_background_file,
    default_background_input,
    default_background_page,
    file_lines,
    page_texts,
    publish,
    stop_words,
    typed_text,
)
from phrasescope.plans.pages import crawl_keyword_background, rank


def load_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text files as a tokenized corpus: one row per line, an empty array for a blank line."""
    return file_lines(spark, tables_dir).select("file_id", "line_no", "tokens")


def read_text_file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files line by line into ``path, line_no, value, tokens`` rows.

    Each file is read as one value and split at line breaks, so line numbers are
    exact (1-based) however the files are spread over tasks. A final line break
    does not start an extra line.
    """
    files = spark.read.text(paths, wholetext=True).select(F.input_file_name().alias("path"), "value")
    body = F.regexp_replace("value", r"\r?\n$", "")
    lines = files.select("path", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "value"))
    return lines.select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "value", tokenize("value").alias("tokens")
    )


def file_match_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's match text: its lines in order, joined with no separator, then normalised."""
    lines = file_lines(spark, tables_dir)
    fused = lines.groupBy("file_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("line_no", "value"))).getField("value"), "").alias("raw")
    )
    return fused.select("file_id", normalize_text("raw").alias("match_text"))


def _score_files(
    spark: SparkSession, tables_dir: str, background: Background, options: ModelOptions, with_path: bool = False
) -> DataFrame:
    stop = stop_words(spark, tables_dir, options)
    lines = file_lines(spark, tables_dir)
    files = lines.select("file_id", "path").dropDuplicates(["file_id"])
    match = file_match_text(spark, tables_dir) if options.raw_substring_match else None
    scored = score_documents(lines, ["file_id"], background, stop, options, all_keys=files, match_texts=match)
    summary = scored.summary
    if with_path:
        summary = summary.join(files, "file_id")
    ranked = rank(summary.select("file_id", *(["path"] if with_path else []), "score", "matched"), "file_id")
    return ranked


def _file_background(spark: SparkSession, tables_dir: str, bg_file_id: int | None, options: ModelOptions) -> Background:
    if bg_file_id is None:
        bg_file_id = default_background_file(spark, tables_dir)
    stop = stop_words(spark, tables_dir, options)
    return single_text_background(file_lines(spark, tables_dir, bg_file_id), stop)


def score_files_file_background(
    spark: SparkSession, tables_dir: str, bg_file_id: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Score and rank every text file against one background file, both read line by line."""
    bg = _file_background(spark, tables_dir, bg_file_id, DEFAULT)
    ranked = _score_files(spark, tables_dir, bg, DEFAULT, with_path=True)
    return publish(ranked.select("file_id", "path", "score", "matched", "rank"), "score_files_file_background", output_dir)


def score_files_file_background_compat(
    spark: SparkSession, tables_dir: str, bg_file_id: int | None = None
) -> DataFrame:
    """File-against-file scoring under the compat profile, matching on the fused file text."""
    bg = _file_background(spark, tables_dir, bg_file_id, COMPAT)
    return _score_files(spark, tables_dir, bg, COMPAT)


def score_files_page_background(spark: SparkSession, tables_dir: str, bg_id: int | None = None) -> DataFrame:
    """Score and rank every text file against one crawled page as background."""
    if bg_id is None:
        bg_id = default_background_page(spark, tables_dir)
    stop = stop_words(spark, tables_dir, DEFAULT)
    bg = single_text_background(page_texts(spark, tables_dir, bg_id), stop)
    return _score_files(spark, tables_dir, bg, DEFAULT)


def score_files_keyword_background(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and rank every text file against the crawl's top-20 keyword background."""
    stop = stop_words(spark, tables_dir, DEFAULT)
    bg = crawl_keyword_background(spark, tables_dir, stop)
    return _score_files(spark, tables_dir, bg, DEFAULT)


def score_files_typed_background(spark: SparkSession, tables_dir: str, bg_input_id: int | None = None) -> DataFrame:
    """Score and rank every text file against a typed text as background."""
    if bg_input_id is None:
        bg_input_id = default_background_input(spark, tables_dir)
    stop = stop_words(spark, tables_dir, DEFAULT)
    bg = single_text_background(typed_text(spark, tables_dir, bg_input_id), stop)
    return _score_files(spark, tables_dir, bg, DEFAULT)


_LINES = "lines AS MATERIALIZED (SELECT file_id, line_no, any_value(path) AS path, any_value(value) AS value FROM article_lines GROUP BY file_id, line_no)"
_BG_FILE = """bgf AS MATERIALIZED (SELECT file_id FROM (SELECT file_id, count(*) AS c FROM lines GROUP BY file_id)
  ORDER BY c DESC, file_id LIMIT 1)"""


def _file_scores_sql(background: str, compat: bool = False, with_path: bool = False) -> str:
    """Reference SQL of file scoring; ``background`` defines ``bg_src(text)`` rows after ``lines``."""
    parts = [
        sql.stop_cte(substring=compat),
        _LINES,
        background,
        sql.ngram_ctes("fl", "lines", "file_id", "value"),
        sql.ngram_ctes("bg", "bg_src", "", "text"),
    ]
    if compat:
        parts.append(
            "mt AS MATERIALIZED (SELECT file_id, "
            + sql.normalized("string_agg(value, '' ORDER BY line_no)")
            + " AS match_text FROM lines GROUP BY file_id)"
        )
    parts.append(sql.document_model_ctes("fl", "file_id", compat=compat, match_source="mt" if compat else None))
    parts.append("files AS MATERIALIZED (SELECT file_id, any_value(path) AS path FROM lines GROUP BY file_id)")
    return "WITH " + ",\n".join(parts) + "\n" + sql.ranked_select("files", "file_id", ", b.path" if with_path else "")


_FILE_BG = _BG_FILE + ",\nbg_src AS MATERIALIZED (SELECT value AS text FROM lines WHERE file_id = (SELECT file_id FROM bgf))"

# Reference SQL (DuckDB) of the file jobs, with the default background choices.
FILE_SCORES_FILE_BACKGROUND_SQL = _file_scores_sql(_FILE_BG, with_path=True)
FILE_SCORES_FILE_BACKGROUND_COMPAT_SQL = _file_scores_sql(_FILE_BG, compat=True)
FILE_SCORES_PAGE_BACKGROUND_SQL = _file_scores_sql(
    "bg_src AS MATERIALIZED (SELECT any_value(text) AS text FROM crawl_pages WHERE id = (SELECT min(id) FROM crawl_pages "
    f"WHERE len({sql.tokens('text')}) >= 2) GROUP BY id)"
)
FILE_SCORES_TYPED_BACKGROUND_SQL = _file_scores_sql(
    "bg_src AS MATERIALIZED (SELECT text FROM typed_inputs WHERE input_id = "
    "(SELECT min(input_id) FROM typed_inputs WHERE side = 'bg' AND text IS NOT NULL))"
)
LOAD_TEXT_FILES_SQL = f"WITH {_LINES}\nSELECT file_id, line_no, {sql.tokens('value')} AS tokens FROM lines"
_FUSED_LINES = "string_agg(value, '' ORDER BY line_no)"
FILE_MATCH_TEXT_SQL = (
    f"WITH {_LINES}\nSELECT file_id, {sql.normalized(_FUSED_LINES)} AS match_text FROM lines GROUP BY file_id"
)
FILE_SCORES_KEYWORD_BACKGROUND_SQL = (
    "WITH "
    + ",\n".join(
        [
            sql.stop_cte(),
            _LINES,
            sql.distinct_pages_cte(),
            sql.ngram_ctes("pg", "pages", "id", "text"),
            sql.keyword_background_ctes("pg_uni"),
            sql.ngram_ctes("fl", "lines", "file_id", "value"),
            sql.document_model_ctes("fl", "file_id"),
            "files AS MATERIALIZED (SELECT DISTINCT file_id FROM lines)",
        ]
    )
    + "\n"
    + sql.ranked_select("files", "file_id")
)
