"""Finding benchmark passages in documents by a prefix-filtered containment join.

The windows of a benchmark item are its runs of ten words, and a window's shingles its runs
of four. Shingles are ordered by how rare they are in the benchmark. A document that contains
a window also contains its rarest shingle, at the same place in the window; this one prefix
shingle and its place are what windows of both sides are joined on, together with the words
themselves, which verifies the match.

A table of fixed size counts the benchmark's shingles by hash and goes to every task. Document
windows with a shingle that it lacks drop out at once. Two shingles may share an entry; then
a window takes part in the join in vain. Benchmark texts stay in Spark, so their number isn't bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasescope.llm.texts import load_table, map_rows, plain_words, saved, text_bytes

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
#: The shingle table has 2 to this power entries of one byte.
TABLE_BITS = 24
#: Array entries and rows up to which a counted table is sent to every task.
MOST_SENT = 200_000
#: What :func:`phrasescope.llm.texts.plain_words` takes as a word, before lower-casing.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def shingle_slots(words: list[bytes], size: int, table_bits: int) -> np.ndarray:
    """Table entries of the shingles at each place of ``words``, for windows of ``size`` words."""
    width = min(SHINGLE_WORDS, size)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    count = max(0, len(words) - width + 1)
    mixed = np.full(count, width, np.uint64)
    for place in range(width):
        mixed = (mixed ^ codes[place : place + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - table_bits)).astype(np.int64)


def known_windows(words: list[bytes], size: int, table: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
    """Windows of ``size`` words whose shingles are all known: begin, rarest shingle, its place, and the words."""
    table_bits = len(table).bit_length() - 1
    slots = shingle_slots(words, size, table_bits)
    counts = table[slots]
    n_shingles = size - min(SHINGLE_WORDS, size) + 1
    known = np.concatenate(([0], np.cumsum(counts > 0)))
    for begin in np.flatnonzero(known[n_shingles:] - known[:-n_shingles] == n_shingles).tolist():
        end = begin + n_shingles
        place = int(np.argmin((counts[begin:end].astype(np.int64) << table_bits) | slots[begin:end]))
        yield begin, int(slots[begin + place]), place, b" ".join(words[begin : begin + size])


def shingle_table(items: DataFrame, text_col: str, window_words: int, table_bits: int) -> Broadcast[np.ndarray]:
    """How often each shingle of the benchmark stands in it, up to 255."""

    def start():
        def count(text):
            words = plain_words(text)
            slots = shingle_slots(words, min(window_words, len(words)), table_bits) if words else np.array([], np.int64)
            return ((slot,) for slot in slots.tolist())

        return count

    slots = map_rows(items.select(text_bytes(text_col)), start, "slot int")
    # At most one row for each entry of the table.
    counts = slots.groupBy("slot").agg(F.least(F.count(F.lit(1)), F.lit(255)).cast("short").alias("n")).toArrow()
    table = np.zeros(1 << table_bits, np.uint8)
    table[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(table)


def benchmark_windows(
    items: DataFrame, item_id: str, text_col: str, window_words: int, table: Broadcast[np.ndarray]
) -> DataFrame:
    """Distinct windows ``shingle, place, words, size`` with the ``items`` that hold them."""

    def start():
        def find(item, text):
            words = plain_words(text)
            size = min(window_words, len(words))
            return ((item, size, *window[1:]) for window in known_windows(words, size, table.value)) if words else ()

        return find

    rows = items.select(F.col(item_id).cast("string"), text_bytes(text_col))
    found = map_rows(rows, start, "item string, size int, shingle int, place int, words binary")
    return found.groupBy("shingle", "place", "words", "size").agg(F.collect_set("item").alias("items"))


def _sent_if_small(rows: DataFrame, entries: F.Column) -> DataFrame:
    """Stored ``rows``, sent to every task if their ``entries`` add up to few."""
    return F.broadcast(rows) if (rows.agg(F.sum(entries)).first()[0] or 0) <= MOST_SENT else rows


def _joined_runs(hits: DataFrame) -> DataFrame:
    """For each text, its covered ``runs`` of words and ``item_ids``; runs that touch become one."""
    in_order = Window.partitionBy("text_key").orderBy("begin", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = hits.withColumn("apart", F.when(F.col("begin") <= reached, 0).otherwise(1))
    runs = apart.withColumn("run", F.sum("apart").over(in_order)).groupBy("text_key", "run").agg(
        F.struct(F.min("begin").alias("begin"), F.max("end").alias("end")).alias("covered"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    return runs.groupBy("text_key").agg(
        F.sort_array(F.collect_list("covered")).alias("runs"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
    )


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    table_bits: int = TABLE_BITS,
) -> DataFrame:
    """Benchmark items in every document: ``id_col``, ``n_words``, ``runs`` and ``item_ids``.

    ``runs`` lists the covered runs of words (``begin``, ``end``), ``item_ids`` the
    items as sorted strings. An item shorter than a window is one window, an item without
    words has none. A null text has no words; repeated rows give repeated results.
    """
    table = shingle_table(items, item_text, window_words, table_bits)
    windows = saved(benchmark_windows(items, item_id, item_text, window_words, table))
    # At most one size for each length up to a whole window.
    sizes = sorted(row.size for row in windows.select(F.col("size")).distinct().collect())

    def start():
        def find(key, text):
            words = plain_words(text)
            for size in sizes:
                if size <= len(words):
                    for begin, *window in known_windows(words, size, table.value):
                        yield key, begin, begin + size, *window

        return find

    # What a text holds doesn't depend on its document, so copies meet under one key.
    text_key = F.md5(text_bytes(text_col))
    placed = "text_key string, begin long, end long, shingle int, place int, words binary"
    found = map_rows(docs.select(text_key, text_bytes(text_col)), start, placed).distinct()
    sent = _sent_if_small(windows, 1 + F.size("items"))
    hits = found.join(sent, ["shingle", "place", "words"]).select("text_key", "begin", "end", "items")
    matched = saved(_joined_runs(hits))
    n_words = F.regexp_count(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    rows = docs.select(id_col, n_words.alias("n_words"), text_key.alias("text_key"))
    return rows.join(_sent_if_small(matched, F.size("runs") + F.size("item_ids")), "text_key", "left").select(
        id_col,
        "n_words",
        F.coalesce("runs", F.array().cast("array<struct<begin: long, end: long>>")).alias("runs"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def contamination(docs: DataFrame, items: DataFrame, table_bits: int = TABLE_BITS) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items they belong to."""
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["begin"])
    return find_items(docs, items, table_bits=table_bits).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
    )


def contaminated_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of every document."""
    return contamination(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
