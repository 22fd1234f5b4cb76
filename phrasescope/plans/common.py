"""Shared inputs of the jobs: stop sets, page corpora and default parameters.

Jobs take the folder that holds the tables. Parameters a user would choose (a
crawl keyword, a background page, file or typed text) default to a rule over
the data, so a job runs on any folder of tables:

* keyword: the crawl keyword with the most pages (ties: alphabetically first);
* background page: the smallest page id whose text has at least two tokens;
* background file: the file with the most lines (ties: smallest file id);
* background typed text: the first background text a user typed (smallest input id).

Resolving a default costs one small aggregate query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.functions.text import normalize_label, normalize_text, tokenize
from phrasescope.options import ModelOptions
from phrasescope.session import fresh_table_path, write_table
from phrasescope.sources.stopwords import DOCUMENT_STOP_WORDS, StopWords, parse_stop_lines
from phrasescope.sources.tables import distinct_by_key, read_table
from phrasescope.storage import replace_table

DEFAULT_STOP_LIST = "stop_de"


def stop_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stop lists as ``list_name, word``."""
    return parse_stop_lines(read_table(spark, tables_dir, "stop_word_lines"))


def stop_words(
    spark: SparkSession, tables_dir: str, options: ModelOptions, list_name: str | None = DEFAULT_STOP_LIST
) -> StopWords:
    """The stop set of one list (all lists together when ``list_name`` is None)."""
    words = stop_lists(spark, tables_dir)
    if list_name is not None:
        words = words.where(F.col("list_name") == list_name)
    return StopWords(words.select("word"), substring_test=options.substring_stop_test)


def document_stop_words(spark: SparkSession, options: ModelOptions) -> StopWords:
    return StopWords.of(spark, DOCUMENT_STOP_WORDS, substring_test=options.substring_stop_test)


def read_pages(
    spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = (), tokens: bool = True
) -> DataFrame:
    """Distinct crawl pages (one row per id) with ``tokens`` and the requested columns.

    A table read in many splits is normalized before the de-duplicating shuffle,
    so the regexes run once and every later branch only splits the shuffled text.
    A table read in very few splits (a small file of one or two row groups) is
    shuffled by id first, so that tokenizing runs on all cores.
    """
    # Ids are never null; stating it here keeps every branch of a job on the
    # same plan (joins would otherwise add the filter to some branches only), so
    # Spark reuses one shuffle of the page table for all of them.
    raw = read_table(spark, tables_dir, "crawl_pages").where(F.col("id").isNotNull())
    cols = ["id", *[c for c in columns if c != "id"]]
    if not tokens:
        return distinct_by_key(raw.select(*cols), "id")
    if few_splits(raw):
        spread = raw.select(*dict.fromkeys([*cols, "text"])).repartition("id")
        return spread.select(*cols, tokenize("text").alias("tokens")).distinct()
    # Plain text is much smaller than an array of its tokens.
    plain = distinct_by_key(raw.select(*cols, normalize_text("text").alias("_plain")), "id")
    return plain.select(*cols, F.array_remove(F.split("_plain", " "), "").alias("tokens"))


def few_splits(df: DataFrame, ratio: int = 4) -> bool:
    """Whether a scan has so few input splits (at most 1/``ratio`` of the cores) that
    work before its first shuffle would leave most of the cluster idle."""
    return df.rdd.getNumPartitions() * ratio <= df.sparkSession.sparkContext.defaultParallelism


def keyword_label(col: str = "keyword") -> F.Column:
    return normalize_label(col)


def default_keyword(spark: SparkSession, tables_dir: str) -> str | None:
    """The crawl keyword with the most distinct pages; ties: alphabetically first."""
    pages = distinct_by_key(read_table(spark, tables_dir, "crawl_pages").select("id", "keyword"), "id")
    row = (
        pages.select(keyword_label().alias("k"))
        .where(F.col("k").isNotNull())
        .groupBy("k")
        .count()
        .orderBy(F.desc("count"), F.asc("k"))
        .first()
    )
    return row["k"] if row else None


def first_with_pair(rows: DataFrame, key: str, text_col: str, at_once: int = 64) -> int | None:
    """The smallest ``key`` with a text of at least two tokens.

    Keys are tried in order, ever more at once, until one fits. Texts are read and
    tokenized only for the keys tried.
    """
    tried = rows
    while True:
        keys = [row[0] for row in tried.select(key).distinct().orderBy(key).limit(at_once).collect()]
        if not keys:
            return None
        here = rows.where(F.col(key).between(keys[0], keys[-1]) & (F.size(tokenize(text_col)) >= 2))
        found = here.agg(F.min(key)).first()[0]
        if found is not None:
            return found
        tried, at_once = rows.where(F.col(key) > keys[-1]), min(at_once * 16, 1 << 18)


def default_background_page(spark: SparkSession, tables_dir: str) -> int | None:
    """The smallest page id whose text has at least two tokens."""
    return first_with_pair(read_table(spark, tables_dir, "crawl_pages"), "id", "text")


def default_background_file(spark: SparkSession, tables_dir: str) -> int | None:
    """The text file with the most lines; ties: smallest file id."""
    lines = read_table(spark, tables_dir, "article_lines").select("file_id", "line_no").distinct()
    row = lines.groupBy("file_id").count().orderBy(F.desc("count"), F.asc("file_id")).first()
    return row["file_id"] if row else None


def default_background_input(spark: SparkSession, tables_dir: str) -> int | None:
    """The first typed background text (smallest input id with side ``bg`` and a text)."""
    typed = read_table(spark, tables_dir, "typed_inputs")
    row = typed.where((F.col("side") == "bg") & F.col("text").isNotNull()).agg(F.min("input_id").alias("i")).first()
    return row["i"] if row else None


def publish(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write a job's result table and return it as read back from storage.

    In ``output_dir`` it replaces what an earlier run published there
    (:func:`phrasescope.storage.read_published` reads it); by default each run has a
    folder of its own.
    """
    return replace_table(df, output_dir) if output_dir else write_table(df, fresh_table_path(df.sparkSession, name))


def page_texts(spark: SparkSession, tables_dir: str, page_id: int | None) -> DataFrame:
    """The one distinct row ``id, text, tokens`` of a page (none when absent)."""
    raw = read_table(spark, tables_dir, "crawl_pages").select("id", "text")
    if page_id is None:
        raw = raw.where(F.lit(False))
    else:
        raw = raw.where(F.col("id") == F.lit(page_id).cast("long"))
    return distinct_by_key(raw, "id").withColumn("tokens", tokenize("text"))


def file_lines(spark: SparkSession, tables_dir: str, file_id: int | None = None) -> DataFrame:
    """Distinct lines ``file_id, path, line_no, value, tokens`` of the text files (or of one file)."""
    lines = read_table(spark, tables_dir, "article_lines")
    if file_id is not None:
        lines = lines.where(F.col("file_id") == F.lit(file_id).cast("long"))
    return distinct_by_key(lines, ["file_id", "line_no"]).withColumn("tokens", tokenize("value"))


def typed_text(spark: SparkSession, tables_dir: str, input_id: int | None) -> DataFrame:
    """The typed text of one input as ``input_id, text, tokens`` (none when absent)."""
    typed = read_table(spark, tables_dir, "typed_inputs").select("input_id", "text")
    if input_id is None:
        typed = typed.where(F.lit(False))
    else:
        typed = typed.where(F.col("input_id") == F.lit(input_id).cast("long"))
    return typed.withColumn("tokens", tokenize("text"))
