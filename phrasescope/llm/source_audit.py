"""How far the sources of a language differ in the words they use.

Every group of documents, one language from one source, has a smoothed frequency for each
term that its language keeps. Two groups diverge by the sum over all terms of the squared
difference of their frequencies over the other's frequency.

A group's counts form sorted arrays of term ids, cut into ranges of ids so that no array
grows without bound. For each pair of groups and range, one task walks both arrays: terms
found in both are priced one by one, those of one side against the other's smallest
frequency, and terms that neither has all at once. It prices both directions together.

All arithmetic is on whole numbers, in units of a billionth.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasescope.llm.texts import load_table, saved, small, stored

#: A term must occur in so many documents of its language.
LEAST_DOCUMENTS = 3
#: Terms listed for each group.
TOP_TERMS = 200
#: Terms in a range of ids.
RANGE_TERMS = 1 << 16
#: Languages whose totals are sent to every task, so that a large one isn't gathered in one task to join them.
BROADCAST_LANGUAGES = 100_000
#: Different terms that a task counts before it passes them on, and bytes of text that it splits at a time.
COUNTED_TERMS = 400_000
BLOCK_BYTES = 1 << 20
#: ASCII letters in lower case; other ASCII characters become blanks.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, n long, docs long"


def blocks_of_terms(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a text: runs of letters and of all characters beyond ASCII, a bounded number at a time."""
    text = text.translate(_LETTERS)
    return (block.split() for block in re.findall(rb"(?s).{1,%d}[^ ]*" % BLOCK_BYTES, text))


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term in each group (``lang``, ``source``, ``term``, ``n``, ``docs``)."""
    columns = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("lang", "source", "text")]
    rows = docs.select(columns[0].alias("lang"), columns[1].alias("source"), columns[2].cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            groups = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            for group, text in zip(groups, batch.column(2), strict=True):
                occurrences, documents = found.setdefault(group, (Counter(), Counter()))
                seen: set[bytes] = set()
                held -= len(occurrences)
                for terms in blocks_of_terms(text.as_py()):
                    occurrences.update(terms)
                    seen.update(terms)
                documents.update(seen)
                held += len(occurrences)
                if held > COUNTED_TERMS:
                    yield from counted(found)
                    found, held = {}, 0
        yield from counted(found)

    def counted(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            terms = list(occurrences)
            columns = [
                pa.array([lang] * len(terms), pa.string()),
                pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array([occurrences[term] for term in terms], pa.int64()),
                pa.array([documents[term] for term in terms], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    counts = rows.mapInArrow(count, _COUNTS)
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def frequencies(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(10^9 * (count + 1) / total)`` in steps that stay within 64 bits for any corpus."""
    whole, rest = np.divmod((np.asarray(counts, np.int64) + 1) * 100_000, total)
    return 1 + whole * 10_000 + rest * 10_000 // total


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def price_range(ids: list, counts: list, totals: list[int], terms: int) -> tuple[int, int]:
    """Divergence of the first group from the second and of the second from the first, over one range.

    ``terms`` is the number of kept terms in the range; the sorted arrays hold those that occur.
    """
    few, many = (0, 1) if len(ids[0]) <= len(ids[1]) else (1, 0)
    # Each term of the shorter array is sought in the longer one, which skips what lies between.
    place = np.searchsorted(ids[many], ids[few])
    shared = np.append(ids[many], -1)[place] == ids[few]
    alone = np.ones(len(ids[many]), bool)
    alone[place[shared]] = False

    p = [frequencies(counts[n], totals[n]) for n in (0, 1)]
    absent = [frequencies(np.zeros(1, np.int64), totals[n]) for n in (0, 1)]
    both, only = {few: p[few][shared], many: p[many][place[shared]]}, {few: p[few][~shared], many: p[many][alone]}
    neither = terms - len(both[0]) - len(only[0]) - len(only[1])

    def price(own: int, other: int) -> int:
        priced = (both[own], both[other]), (only[own], absent[other]), (absent[own], only[other])
        return sum(int(divergence(*pair).sum()) for pair in priced) + neither * int(divergence(absent[own], absent[other])[0])

    return price(0, 1), price(1, 0)


def _price_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both divergences for each row that holds the arrays of two groups over one range."""
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        arrays = {name: columns[name] for name in ("ids_a", "ids_b", "counts_a", "counts_b")}
        plain = [columns[name].to_pylist() for name in ("total_a", "total_b", "terms")]
        values = []
        for row, (total_a, total_b, terms) in enumerate(zip(*plain, strict=True)):
            ids_a, ids_b, counts_a, counts_b = (
                np.zeros(0, np.int64) if array[row].values is None else array[row].values.to_numpy().astype(np.int64)
                for array in arrays.values()
            )
            values.append(price_range([ids_a, ids_b], [counts_a, counts_b], [total_a, total_b], terms))
        keys = [columns[name] for name in ("lang", "source_a", "source_b")]
        both = [pa.array([value[n] for value in values], pa.int64()) for n in (0, 1)]
        yield pa.RecordBatch.from_arrays([*keys, *both], names=["lang", "source_a", "source_b", "from_a", "from_b"])


def number_terms(terms: DataFrame) -> DataFrame:
    """Adds ``range``, and ``id``, a term's place within its range of about RANGE_TERMS terms of its language."""
    ranges = F.ceil(F.col("v") / RANGE_TERMS).cast("long")
    dealt = terms.withColumn("range", F.pmod(F.xxhash64("term"), ranges))
    order = Window.partitionBy("lang", "range").orderBy("term")
    return dealt.withColumn("id", F.row_number().over(order))


def _divergences(groups: DataFrame, used: DataFrame, ranges: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for every two sources of a language, both ways."""
    listed = F.sort_array(F.collect_list(F.struct("id", "n")))
    arrays = used.groupBy("lang", "source", "range").agg(listed.alias("terms"))
    arrays = arrays.select("lang", "source", "range", F.col("terms.id").alias("ids"), F.col("terms.n").alias("counts"))
    # Groups without a term in a range take part in it, and every language has a range.
    everywhere = groups.join(ranges, "lang", "left").select(
        "lang", "source", "total", F.coalesce("range", F.lit(0)).alias("range"), F.coalesce("terms", F.lit(0)).alias("terms")
    )
    sides = saved(everywhere.join(arrays, ["lang", "source", "range"], "left"))
    a, b = (
        sides.select("lang", "range", *[F.col(c).alias(f"{c}_{side}") for c in ("source", "total", "ids", "counts")], *more)
        for side, more in (("a", ["terms"]), ("b", []))
    )
    pairs = a.join(b.hint("merge"), ["lang", "range"]).where("source_a < source_b")
    priced = pairs.mapInArrow(_price_pairs, "lang string, source_a string, source_b string, from_a long, from_b long")
    both_ways = F.array(
        F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item"), F.col("from_a").alias("value")),
        F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item"), F.col("from_b").alias("value")),
    )
    return priced.select("lang", F.inline(both_ways)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _frequency(count: str, total: str) -> str:
    """SQL for what :func:`frequencies` computes."""
    scaled = f"(({count} + 1) * 100000L)"
    return f"1 + {scaled} div {total} * 10000L + {scaled} % {total} * 10000L div {total}"


def _typical_terms(groups: DataFrame, used: DataFrame) -> DataFrame:
    """Terms that a group uses more than its language, by their share of the divergence from it."""
    priced = used.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        F.col("term").alias("item"),
        F.expr(_frequency("n", "total")).alias("p"),
        F.expr(_frequency("lang_n", "lang_total")).alias("q"),
    )
    return priced.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))


def audit_sources(docs: DataFrame) -> DataFrame:
    """Divergence of every group from each other source of its language, and its most typical terms.

    Reads ``text``, ``lang`` and ``source``; nulls count as empty strings. Gives ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``: part ``pair`` has the other
    sources, part ``term`` the first TOP_TERMS terms that the group uses more than its
    language does. Groups without terms take part, with counts of zero. An empty table
    gives no rows.
    """
    names = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")]
    counts = stored(count_terms(docs), "group_terms")
    by_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = by_lang.where(F.col("docs") >= LEAST_DOCUMENTS)
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), (F.sum("lang_n") + F.count(F.lit(1))).alias("lang_total"))
    sizes = small(saved(sizes), BROADCAST_LANGUAGES)
    kept = stored(number_terms(kept.join(sizes, "lang")), "kept_terms")
    used = stored(counts.drop("docs").join(kept.drop("docs"), ["lang", "term"]), "used_terms")

    # A group's total counts each kept term once more than it occurs, as its frequencies do.
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    groups = docs.select(names).distinct().join(sizes.select("lang", "v"), "lang", "left").join(totals, ["lang", "source"], "left")
    total = F.coalesce("used", F.lit(0)) + F.coalesce("v", F.lit(0))
    groups = saved(groups.select("lang", "source", F.greatest(total, F.lit(1)).alias("total")))
    ranges = kept.groupBy("lang", "range").agg(F.count(F.lit(1)).alias("terms"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
        for part, rows in (("pair", _divergences(groups, used, ranges)), ("term", _typical_terms(groups, used)))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= TOP_TERMS))


def audit_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language in the documents table differ."""
    return audit_sources(load_table(spark, folder, "documents"))
