"""Jobs over the shared ``documents`` table, scored with a fixed four-word stop set.

Each document is its own foreground, ranked against the table's own top-20
keyword background or against the ``benchmark`` passages; a corpus-level job
contrasts the documents of two sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.functions.text import tokenize
from phrasescope.operators.background import keyword_background, single_text_background
from phrasescope.operators.documents import Background, score_documents
from phrasescope.operators.model import corpus_model
from phrasescope.operators.ngrams import count_unigrams
from phrasescope.options import DEFAULT
from phrasescope.plans import sql_parts as sql
from phrasescope.plans.common import document_stop_words, few_splits
from phrasescope.plans.pages import rank
from phrasescope.sources.stopwords import DOCUMENT_STOP_WORDS
from phrasescope.sources.tables import read_table


def read_documents(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """The documents table with ``tokens``, hash-partitioned by ``doc_id`` (ids are unique).

    The shuffle comes before tokenizing when the table is read in few splits,
    so that tokenizing runs on all cores.
    """
    docs = read_table(spark, tables_dir, "documents").where(F.col("doc_id").isNotNull())
    if few_splits(docs):
        return docs.select("doc_id", *columns, "text").repartition("doc_id").select(
            "doc_id", *columns, tokenize("text").alias("tokens")
        )
    return docs.select("doc_id", *columns, tokenize("text").alias("tokens")).repartition("doc_id")


def one_row_per_document(docs: DataFrame) -> DataFrame:
    """``doc_id, tokens`` with the rows of a repeated id in one; a null between them keeps phrases from spanning two."""
    ended = F.concat("tokens", F.array(F.lit(None).cast("string")))
    return docs.groupBy("doc_id").agg(F.flatten(F.collect_list(ended)).alias("tokens"))


def _rank_documents(spark: SparkSession, tables_dir: str, background: Background) -> DataFrame:
    stop = document_stop_words(spark, DEFAULT)
    docs = one_row_per_document(read_documents(spark, tables_dir))
    summary = score_documents(docs, ["doc_id"], background, stop, DEFAULT, one_row_per_key=True).summary
    return rank(summary, "doc_id")


def rank_documents_keyword_background(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every document against the documents table's top-20 keyword background."""
    stop = document_stop_words(spark, DEFAULT)
    counts = count_unigrams(read_documents(spark, tables_dir), [], stop)
    return _rank_documents(spark, tables_dir, keyword_background(counts, stop))


def rank_documents_benchmark_background(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every document against the benchmark passages as background (least benchmark-like first)."""
    stop = document_stop_words(spark, DEFAULT)
    bench = read_table(spark, tables_dir, "benchmark").select(tokenize("text").alias("tokens"))
    return _rank_documents(spark, tables_dir, single_text_background(bench, stop))


def default_background_document(spark: SparkSession, tables_dir: str) -> int | None:
    """The smallest document id whose text has at least two tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    row = docs.where(F.size(tokenize("text")) >= 2).agg(F.min("doc_id").alias("d")).first()
    return row["d"] if row else None


def rank_documents_document_background(
    spark: SparkSession, tables_dir: str, bg_doc_id: int | None = None
) -> DataFrame:
    """Rank every document against one chosen document as background (absent: empty background)."""
    if bg_doc_id is None:
        bg_doc_id = default_background_document(spark, tables_dir)
    stop = document_stop_words(spark, DEFAULT)
    docs = read_table(spark, tables_dir, "documents")
    chosen = docs.where(F.col("doc_id") == F.lit(bg_doc_id).cast("long")) if bg_doc_id is not None else docs.where(F.lit(False))
    background = single_text_background(chosen.select(tokenize("text").alias("tokens")), stop)
    return _rank_documents(spark, tables_dir, background)


def phrases_src1_vs_src0(
    spark: SparkSession, tables_dir: str, foreground: str = "src1", background: str = "src0"
) -> DataFrame:
    """Phrases that set the documents of one source apart from those of another."""
    stop = document_stop_words(spark, DEFAULT)
    docs = read_documents(spark, tables_dir, ("source",)).where(F.col("source").isin(foreground, background))
    model = corpus_model(docs.withColumn("is_fg", F.col("source") == foreground), stop)
    return model.scores.select("phrase", "fg_count", "bg_count", "phraseness", "informativeness", "score")


_DOC_STOP = sql.stop_cte(words=DOCUMENT_STOP_WORDS)
_DOCS = "docs AS MATERIALIZED (SELECT doc_id, text FROM documents)"

# Reference SQL (DuckDB) of the documents jobs.
DOCUMENT_RANKING_SQL = (
    "WITH "
    + ",\n".join(
        [
            _DOC_STOP,
            _DOCS,
            sql.ngram_ctes("dc", "docs", "doc_id", "text"),
            sql.keyword_background_ctes("dc_uni"),
            sql.document_model_ctes("dc", "doc_id"),
        ]
    )
    + "\n"
    + sql.ranked_select("docs", "doc_id")
)
DOCUMENT_RANKING_BENCHMARK_SQL = (
    "WITH "
    + ",\n".join(
        [
            _DOC_STOP,
            _DOCS,
            sql.ngram_ctes("dc", "docs", "doc_id", "text"),
            sql.ngram_ctes("bg", "benchmark", "", "text"),
            sql.document_model_ctes("dc", "doc_id"),
        ]
    )
    + "\n"
    + sql.ranked_select("docs", "doc_id")
)
SOURCE_PHRASES_SQL = f"""WITH {_DOC_STOP},
{sql.ngram_ctes('dc', "(SELECT doc_id, text, source = 'src1' AS is_fg FROM documents WHERE source IN ('src1', 'src0'))", 'doc_id, is_fg', 'text')},
bi AS MATERIALIZED (SELECT w1, w2, coalesce(sum(n) FILTER (WHERE is_fg), 0)::BIGINT AS fg_count,
  coalesce(sum(n) FILTER (WHERE NOT is_fg), 0)::BIGINT AS bg_count FROM dc_bi GROUP BY w1, w2),
uni AS MATERIALIZED (SELECT word, coalesce(sum(n) FILTER (WHERE is_fg), 0)::BIGINT AS fg_count FROM dc_uni GROUP BY word),
tot AS MATERIALIZED (SELECT (SELECT count(*) FROM bi) AS v2, (SELECT sum(fg_count) FROM bi) AS n2_fg,
  (SELECT sum(bg_count) FROM bi) AS n2_bg, (SELECT count(*) FROM uni) AS v1, (SELECT sum(fg_count) FROM uni) AS n1_fg),
probs AS MATERIALIZED (SELECT b.w1, b.w2, b.fg_count, b.bg_count, (b.fg_count + 1.0) / (v2 + n2_fg) AS p_fg,
  (b.bg_count + 1.0) / (v2 + n2_bg) AS p_bg, (coalesce(u1.fg_count, 0) + 1.0) / (v1 + n1_fg) AS p_w1,
  (coalesce(u2.fg_count, 0) + 1.0) / (v1 + n1_fg) AS p_w2,
  ((coalesce(u1.fg_count, 0) + 1.0) * (coalesce(u2.fg_count, 0) + 1.0)) / ((v1 + n1_fg)::DOUBLE * (v1 + n1_fg)) AS p_indep
  FROM bi b LEFT JOIN uni u1 ON u1.word = b.w1 LEFT JOIN uni u2 ON u2.word = b.w2 CROSS JOIN tot)
SELECT w1 || ' ' || w2 AS phrase, fg_count, bg_count, p_fg * ln(p_fg / p_indep) AS phraseness,
  p_fg * ln(p_fg / p_bg) AS informativeness, p_fg * ln(p_fg / p_indep) + p_fg * ln(p_fg / p_bg) AS score FROM probs"""
DOCUMENT_RANKING_DOCUMENT_BACKGROUND_SQL = (
    "WITH "
    + ",\n".join(
        [
            _DOC_STOP,
            _DOCS,
            "bg_src AS MATERIALIZED (SELECT text FROM docs WHERE doc_id = (SELECT min(doc_id) FROM docs "
            f"WHERE len({sql.tokens('text')}) >= 2))",
            sql.ngram_ctes("dc", "docs", "doc_id", "text"),
            sql.ngram_ctes("bg", "bg_src", "", "text"),
            sql.document_model_ctes("dc", "doc_id"),
        ]
    )
    + "\n"
    + sql.ranked_select("docs", "doc_id")
)
