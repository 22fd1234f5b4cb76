"""Cleans a document corpus and encodes it for training.

Each stage takes the documents that the stage before kept, as read back from
Parquet, and returns documents with the same columns; the last returns token ids.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.llm import byte_bpe, decontamination, language_id, simhash, suffix_dedup
from phrasescope.llm.texts import load_table
from phrasescope.session import fresh_table_path, write_table


def _with_text(docs: DataFrame) -> DataFrame:
    """Whole rows as column ``doc`` beside their text, so that an operator carries them through."""
    return docs.select(F.struct(*docs.columns).alias("doc"), "text")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the language found; null texts and texts without letters go.

    Where no language could be learned, the other documents keep their ``lang``.
    """
    model = language_id.LanguageModel(language_id.sample_texts(docs, "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, model, docs.columns).where("found.score > 0")
    return found.withColumn("lang", F.col("found.lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 200 bytes and more that occur again; documents with nothing left go.

    Every copy goes: after near-duplicate removal, what documents still share is
    boilerplate such as notices and menus, of which none is worth learning.
    """
    found = suffix_dedup.remove_repeats(_with_text(docs), id_col="doc", whole_characters=True)
    rest = F.col("kept").cast("string")
    cut = found.select("doc.*", rest.alias("rest")).withColumns({"text": F.col("rest"), "n_chars": F.length("rest")})
    return cut.where(F.trim("text") != "").select([F.col(c).cast(docs.schema[c].dataType) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a window of a benchmark item."""
    items = load_table(spark, sf_dir, "benchmark")
    found = decontamination.find_items(_with_text(docs), items, id_col="doc")
    return found.where(F.size("runs") == 0).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit), with a digest of the text they decode to."""
    rank_file = Path(byte_bpe.tokenizer_file(byte_bpe.RANK_FILE)).read_bytes()
    rows = docs.select(F.struct("doc_id", "lang", "source").alias("doc"), "text")
    decoded = byte_bpe.encode_texts(rows, rank_file, id_col="doc", read_back=True)
    return decoded.select(
        "doc.*",
        F.floor(F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("text_sha256"),
    )


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; every stage's result is a table of its own."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), fresh_table_path(spark, name.replace(" ", "_")))
    return docs
