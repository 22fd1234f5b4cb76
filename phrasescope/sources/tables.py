"""Readers for the Parquet tables the jobs consume, each with a declared schema.

Declaring the schema keeps a job's input contract explicit and lets the scan
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRAWL_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PAGE_TAGS_SCHEMA = T.StructType(
    [
        T.StructField("tag_id", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("tagger", T.StringType()),
        T.StructField("tagged_at", T.TimestampType()),
    ]
)

ARTICLE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

TYPED_INPUTS_SCHEMA = T.StructType(
    [
        T.StructField("input_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("typed_at", T.TimestampType()),
    ]
)

STOP_WORD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

BENCHMARK_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "crawl_pages": CRAWL_PAGES_SCHEMA,
    "page_tags": PAGE_TAGS_SCHEMA,
    "article_lines": ARTICLE_LINES_SCHEMA,
    "typed_inputs": TYPED_INPUTS_SCHEMA,
    "stop_word_lines": STOP_WORD_LINES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies.

    Copies are combined inside each input partition before the shuffle, so even
    a key redelivered in a large share of all rows sends at most one row per
    input partition across the network. The result is hash-partitioned by the
    key, and every later per-key step reuses that partitioning.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
