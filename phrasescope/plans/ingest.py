"""Ingesting crawled pages: cleaning, and what changed on refetch.

* ``ingest_crawl_pages`` reads the raw page table with its declared schema,
  drops redelivered rows, normalises the keyword and sets aside the rows that
  cannot be scored, each with a reason, in a quarantine table.
* ``new_phrases_on_refetch`` lists, for refetched urls, the phrases the newest
  version has and the previous one lacked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasescope.functions.text import normalize_label, normalize_text, tokenize
from phrasescope.operators.ngrams import bigram_occurrences, token_rows
from phrasescope.options import DEFAULT
from phrasescope.plans import sql_parts as sql
from phrasescope.plans.common import publish, stop_words
from phrasescope.sources.tables import distinct_by_key, read_table

CLEAN_COLUMNS = ("id", "url", "site", "keyword", "lang", "text", "fetched_at", "ingested_at")


@dataclass
class IngestResult:
    pages: DataFrame
    quarantine: DataFrame


def clean_pages(raw: DataFrame) -> IngestResult:
    """Split raw page rows into clean, de-duplicated pages and quarantined rows with a reason.

    Reasons: ``missing_key`` (no id, url or fetch time), ``null_text``, ``no_tokens``
    (empty, blank or punctuation-only text).
    """
    keyed = raw.where(F.col("id").isNotNull() & F.col("url").isNotNull() & F.col("fetched_at").isNotNull())
    missing = raw.where(F.col("id").isNull() | F.col("url").isNull() | F.col("fetched_at").isNull()).select(
        "id", F.lit("missing_key").alias("reason")
    )
    pages = distinct_by_key(keyed, "id")
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.size(tokenize("text")) == 0, F.lit("no_tokens"))
        .otherwise(F.lit(None))
    )
    tagged = pages.withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).select(
        *[normalize_label("keyword").alias("keyword") if c == "keyword" else F.col(c) for c in CLEAN_COLUMNS]
    )
    quarantine = tagged.where(F.col("_reason").isNotNull()).select("id", F.col("_reason").alias("reason"))
    return IngestResult(clean, quarantine.unionByName(missing))


def ingest_crawl_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Load raw crawled pages into a clean page table; unscorable rows go to a quarantine table."""
    result = clean_pages(read_table(spark, tables_dir, "crawl_pages"))
    publish(result.quarantine, "page_quarantine", quarantine_dir)
    return publish(result.pages, "clean_pages", output_dir)


def new_phrases_on_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per refetched url, the phrases of the newest version that the previous version lacked."""
    rows = read_table(spark, tables_dir, "crawl_pages").where("id IS NOT NULL AND url IS NOT NULL")
    rows = rows.select("url", "id", "fetched_at", normalize_text("text").alias("plain"))
    order = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("id"))
    # Only the two newest versions of every url are moved, as plain text; copies of a page share its rank.
    versions = rows.withColumn("_v", F.dense_rank().over(order)).where(F.col("_v") <= 2)
    both = versions.groupBy("url").agg(
        F.max("_v").alias("_versions"),
        F.max(F.when(F.col("_v") == 1, F.col("plain"))).alias("new"),
        F.max(F.when(F.col("_v") == 2, F.col("plain"))).alias("old"),
    )
    # Both texts of a url stay in its partition, where their phrases are counted side by side.
    sides = F.array(*[F.struct(F.lit(side == "new").alias("is_new"), F.col(side).alias("plain")) for side in ("new", "old")])
    texts = both.where("_versions = 2").select("url", F.inline(sides)).select("url", "is_new", tokenize("plain").alias("tokens"))
    pairs = bigram_occurrences(token_rows(texts, ["url", "is_new"]), ["url", "is_new"], stop_words(spark, tables_dir, DEFAULT))
    counts = pairs.groupBy("url", "w1", "w2").agg(F.count_if("is_new").alias("n"), F.count_if(~F.col("is_new")).alias("before"))
    return counts.where("before = 0").select("url", "w1", "w2", "n")


# Reference SQL (DuckDB).
INGESTED_PAGES_SQL = """WITH pages AS (SELECT id, any_value(url) AS url, any_value(site) AS site, any_value(keyword) AS keyword,
  any_value(lang) AS lang, any_value(text) AS text, any_value(fetched_at) AS fetched_at, any_value(ingested_at) AS ingested_at
  FROM crawl_pages WHERE id IS NOT NULL AND url IS NOT NULL AND fetched_at IS NOT NULL GROUP BY id)
SELECT id, url, site, lower(trim(keyword)) AS keyword, lang, text, fetched_at, ingested_at FROM pages
WHERE text IS NOT NULL AND len(""" + sql.tokens("text") + """) > 0"""

NEW_REFETCH_PHRASES_SQL = f"""WITH {sql.stop_cte()},
pages AS MATERIALIZED (SELECT id, any_value(url) AS url, any_value(fetched_at) AS fetched_at, any_value(text) AS text
  FROM crawl_pages GROUP BY id),
v AS MATERIALIZED (SELECT id, url, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, id DESC) AS rn FROM pages),
newest AS MATERIALIZED (SELECT p.url, p.text FROM pages p JOIN v USING (id)
  WHERE v.rn = 1 AND p.url IN (SELECT url FROM v WHERE rn = 2)),
prev AS MATERIALIZED (SELECT p.url, p.text FROM pages p JOIN v USING (id) WHERE v.rn = 2),
{sql.ngram_ctes("nw", "newest", "url", "text")},
{sql.ngram_ctes("pv", "prev", "url", "text")}
SELECT n.url, n.w1, n.w2, n.n FROM nw_bi n ANTI JOIN pv_bi p USING (url, w1, w2)"""
