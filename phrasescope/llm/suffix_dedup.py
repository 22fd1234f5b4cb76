"""Removing long passages that occur more than once, by sorting suffixes.

A passage is any string of 200 bytes. Sorting a suffix for every byte of a corpus
would move each text 200 times, so suffixes are sampled by content first: every
passage picks one of its parts (50 bytes, the one with the smallest hash) as its
anchor, and equal passages pick the same. Neighbouring passages with the same
anchor form a stretch of text; a corpus has about one stretch per 75 bytes.

* A stretch that occurs again as a whole is repeated throughout.
* A stretch whose anchor occurs nowhere else has no repeated passage.
* The others are settled by sorting: sampled splitters deal the suffixes that start
  at anchors to buckets by their leading bytes, which keeps equal leads together, and
  each bucket sorts its passages by four successive keys, going on only among ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.llm.texts import load_table, map_rows, stored, text_bytes

PASSAGE_BYTES = 200
ANCHOR_BYTES = 50
#: Texts are read in blocks of this many passages.
BLOCK = 1 << 20
#: Different stretches with one anchor that a single bucket task settles; more are dealt to several.
STRETCHES_PER_SHARE = 20_000
#: Stretches that make up at least one part in so many of all stretches count as frequent; there can't be more kinds.
FREQUENT_KINDS = 1_000
_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor modulo 2**64 and of its inverse."""
    size = BLOCK + PASSAGE_BYTES + 1
    steps = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
    for step in steps:
        step[0] = 1
    return np.cumprod(steps[0], dtype=np.uint64), np.cumprod(steps[1], dtype=np.uint64)


class RollingHash:
    """Hashes of any part of a block of bytes."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self._inverse = _powers()
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=self._sums[1:])

    def parts(self, begins: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        values = (self._sums[ends] - self._sums[begins]) * self._inverse[: len(self._sums)][begins]
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        return values ^ values >> np.uint64(32)


def stretches(text: bytes) -> Iterator[tuple[int, int, int, int, int]]:
    """Anchor hash, content hash, first and last passage, and anchor place of each stretch."""
    data = np.frombuffer(text, np.uint8)
    window = PASSAGE_BYTES - ANCHOR_BYTES + 1
    for base in range(0, len(data) - PASSAGE_BYTES + 1, BLOCK):
        block = data[base : base + BLOCK + PASSAGE_BYTES - 1].astype(np.uint64)
        rolling, count = RollingHash(block), len(block) - ANCHOR_BYTES + 1
        hashes = rolling.parts(slice(0, count), slice(ANCHOR_BYTES, ANCHOR_BYTES + count))
        # The smallest hash wins, the first of equal ones: its place stands in the low bits.
        low = hashes >> np.uint64(24) << np.uint64(24) | np.arange(count, dtype=np.uint64)
        span = 1
        while span * 2 <= window:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        passages = len(block) - PASSAGE_BYTES + 1
        anchors = np.minimum(low[:passages], low[window - span :][:passages]) & np.uint64((1 << 24) - 1)
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        last = np.concatenate([first[1:], [passages]]) - 1
        places = anchors[first].astype(np.int64)
        contents = rolling.parts(first, last + PASSAGE_BYTES) ^ (places - first).astype(np.uint64)
        yield from zip(
            hashes[places].view(np.int64).tolist(),
            contents.view(np.int64).tolist(),
            (first + base).tolist(),
            (last + base).tolist(),
            (places + base).tolist(),
            strict=True,
        )


def tied(keys: np.ndarray) -> np.ndarray:
    """Rows of ``keys`` that occur more than once, found by sorting column after column among ties."""
    rows = np.arange(len(keys))
    group = np.zeros(len(keys), np.int64)
    for column in keys.T:
        order = np.lexsort((column[rows], group))
        rows, group = rows[order], group[order]
        values = column[rows]
        fresh = np.concatenate([[True], (values[1:] != values[:-1]) | (group[1:] != group[:-1])])[: len(rows)]
        group = np.cumsum(fresh) - 1
        alone = np.bincount(group, minlength=1)[group] == 1
        rows, group = rows[~alone], group[~alone]
    return rows


def _repeats_in_bucket(rows: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
    """Repeated passages of stretches that come sorted by lead and share."""
    held, size = [], 0
    for (_, share, shares), same in groupby(rows, key=lambda row: row[:3]):
        for text_id, first, single, data in (row[3:] for row in same):
            held.append((text_id, first, single, data, share, shares))
            size += len(data)
            if size >= BLOCK // 2 and shares > 1:  # keep only this share's passages of a very frequent lead
                held, size = [_passage_keys(held)], 0
        if size >= BLOCK // 2 or shares > 1:
            yield from _settle(held)
            held, size = [], 0
    yield from _settle(held)


def _passage_keys(held: list) -> tuple:
    """Ids, places, marks and sort keys of all passages in ``held``, of which the first may be such keys already."""
    done = [held[0]] if held and isinstance(held[0][0], np.ndarray) else []
    found = held[len(done) :]
    for start in range(0, len(found), 2000):
        part = found[start : start + 2000]
        sizes = np.array([len(row[3]) for row in part])
        begins = np.cumsum(sizes) - sizes
        counts = sizes - PASSAGE_BYTES + 1
        owner = np.repeat(np.arange(len(part)), counts)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = begins[owner] + inner
        rolling = RollingHash(np.frombuffer(b"".join(row[3] for row in part), np.uint8).astype(np.uint64))
        step = PASSAGE_BYTES // 4
        keys = np.stack([rolling.parts(at + n * step, at + (n + 1) * step) for n in range(4)], axis=1)
        ids, firsts, singles = (np.array([row[n] for row in part]) for n in range(3))
        shares = np.array([row[5] for row in part], np.uint64)
        mine = np.bitwise_xor.reduce(keys, axis=1) % shares[owner] == np.array([row[4] for row in part], np.uint64)[owner]
        done.append((ids[owner][mine], (firsts[owner] + inner)[mine], singles[owner][mine], keys[mine]))
    return tuple(np.concatenate(column) for column in zip(*done, strict=True))


def _settle(held: list) -> Iterator[tuple[int, int, int]]:
    if not held:
        return
    ids, places, singles, keys = _passage_keys(held)
    rows = tied(keys)
    rows = rows[singles[rows]]
    rows = rows[np.lexsort((places[rows], ids[rows]))]
    ids, places = ids[rows], places[rows]
    starts = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (places[1:] > places[:-1] + 1)])[: len(ids)])
    ends = np.concatenate([starts[1:], [len(ids)]])[: len(starts)] - 1
    yield from zip(ids[starts].tolist(), places[starts].tolist(), places[ends].tolist(), strict=True)


def repeated_passages(texts: DataFrame) -> DataFrame:
    """Runs of repeated passages (``text_id``, ``first``, ``last`` passage) in ``texts`` (``text_id``, ``data``)."""

    def cut():
        return lambda text_id, data: ((text_id, *stretch) for stretch in stretches(data))

    found = map_rows(texts, cut, "text_id long, anchor long, content long, first long, last long, place long")
    found = stored(found, "stretches")
    one = F.min(F.struct("text_id", "first", "last", "place")).alias("one")
    contents = stored(found.groupBy("anchor", "content").agg(F.count("*").alias("n"), one), "stretch_contents")
    shared = contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    # A content hash covers the whole stretch and its anchor's place in it.
    key = ["anchor", "content"]
    places = found.select(*key, "text_id", "first", "last")
    total = contents.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT_KINDS >= total
    again = contents.where("n > 1")
    # Places of the most frequent stretches are found where they are, so that none of them fills a task.
    known = F.broadcast(again.where(frequent).select(key))
    rare = places.join(known, key, "left_anti").join(again.where(~frequent).select(key), key)
    whole = places.join(known, key).unionByName(rare).drop(*key)

    open_ = contents.join(shared, "anchor").select("one.*", (F.col("n") == 1).alias("single"), "kinds")
    wanted = open_.groupBy("text_id").agg(F.collect_list(F.struct("first", "last", "place", "single", "kinds")).alias("cuts"))

    def copy_out():
        def copy(text_id, data, cuts):
            for cut in cuts:
                first, place = cut["first"], cut["place"]
                shares = -(-cut["kinds"] // STRETCHES_PER_SHARE)
                lead, part = data[place : place + ANCHOR_BYTES], data[first : cut["last"] + PASSAGE_BYTES]
                for share in range(shares):
                    yield lead, share, shares, text_id, first, cut["single"], part

        return copy

    # Rows that are equal in id and text share a text_id; one of them is enough here.
    sources = texts.join(wanted.hint("shuffle_hash"), "text_id")
    schema = "lead binary, share long, shares long, text_id long, first long, single boolean, part binary"
    # Equal rows of the table give equal suffixes; ids and places tell them apart from others.
    suffixes = map_rows(sources, copy_out, schema).dropDuplicates(["text_id", "first", "share"])
    suffixes = stored(suffixes, "suffixes")
    buckets = suffixes.repartitionByRange("lead", "share").sortWithinPartitions("lead", "share")
    return whole.unionByName(_settled(buckets))


def _settled(buckets: DataFrame) -> DataFrame:
    import pyarrow as pa

    names = ["text_id", "first", "last"]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held = []
        for run in _repeats_in_bucket(rows):
            held.append(run)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*held)], names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*held)], names)

    return buckets.mapInArrow(settle, "text_id long, first long, last long")


def covered_bytes(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Byte ranges covered by runs of passages, merged where they touch."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        end = last + PASSAGE_BYTES
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def grow_to_characters(text: bytes, begin: int, end: int) -> tuple[int, int]:
    """The byte range with the whole UTF-8 characters that it touches."""
    while text[begin] & 0xC0 == 0x80:
        begin -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return begin, end


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False
) -> DataFrame:
    """Texts without the bytes of repeated passages.

    Returns ``id_col``, ``kept`` (the remaining bytes), ``n_bytes`` and ``removed``
    (ranges ``begin``, ``end``). A passage counts as repeated wherever it starts
    again, in the same text too, so every copy goes. Null texts count as empty;
    equal rows are copies of each other. With ``whole_characters``, a character cut
    at the edge of a range goes as a whole, so the rest stays valid text.
    """
    data = text_bytes(text_col)
    texts = docs.select(id_col, F.xxhash64(F.col(id_col), data).alias("text_id"), data.alias("data"))
    runs = repeated_passages(texts.select("text_id", "data"))
    runs = runs.groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    joined = texts.join(runs.hint("shuffle_hash"), "text_id", "left").select(id_col, "data", "runs")
    kind = docs.schema[id_col].dataType.simpleString()

    def start():
        def remove(key, text, found):
            spans = covered_bytes([(run["first"], run["last"]) for run in found or ()])
            if whole_characters:
                spans = [grow_to_characters(text, *span) for span in spans]
            edges = [0, *(edge for span in spans for edge in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            return ((key, kept, len(text), [{"begin": a, "end": b} for a, b in spans]),)

        return remove

    schema = f"`{id_col}` {kind}, kept binary, n_bytes long, removed array<struct<begin: long, end: long>>"
    return map_rows(joined, start, schema)


def repeats_in_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages removed from every document: sizes and a digest of what is left."""
    return remove_repeats(load_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
