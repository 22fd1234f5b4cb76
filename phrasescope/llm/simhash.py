"""Near-duplicate texts by SimHash fingerprints, found through Golay-code keys.

A 64-bit fingerprint is read as two segments of 23 bits and one of 18. The binary
Golay code covers all 23-bit words: every word lies within three bits of exactly
one codeword. Two words at most two bits apart always have a codeword within four
bits of both, and no word has more than six such codewords, so their indices serve
as error-tolerant keys. Of two wrong bits spread over three segments, at least one
segment stays clean: its exact bits, joined with codeword indices of the others,
make keys of 30 bits and more. Pairs that share a key are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.llm.components import connected_components
from phrasescope.llm.texts import load_table, map_rows, saved, text_bytes

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Generator polynomial of the binary Golay code of length 23.
GOLAY_POLYNOMIAL = 0b101011100011
SEGMENT_BITS = 23


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    shingles = zip(*(found[n:] for n in range(words))) if len(found) > words else [found]
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.array([digest(join(s), HASH_SEED) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all 23-bit words by the generator, and the error of up to three bits behind each."""
    single = []
    for bit in range(SEGMENT_BITS):
        value = 1 << bit
        for high in range(SEGMENT_BITS - 1, 10, -1):
            if value >> high & 1:
                value ^= GOLAY_POLYNOMIAL << (high - 11)
        single.append(value)
    remainders = np.zeros(1 << SEGMENT_BITS, np.uint16)
    for bit, remainder in enumerate(single):
        remainders[1 << bit : 2 << bit] = remainders[: 1 << bit] ^ remainder
    errors = np.zeros(1 << 11, np.int64)
    for size in (1, 2, 3):
        for places in combinations(range(SEGMENT_BITS), size):
            remainder = 0
            for place in places:
                remainder ^= single[place]
            errors[remainder] = sum(1 << place for place in places)
    return remainders, errors


class GolayKeys:
    """Codeword indices near 23-bit words."""

    def __init__(self) -> None:
        self._remainders, self._errors = _golay_tables()

    def nearest(self, words: np.ndarray) -> np.ndarray:
        """Index (12 bits) of the one codeword within three bits of each word."""
        return (words ^ self._errors[self._remainders[words]]) >> 11

    def near(self, words: np.ndarray) -> np.ndarray:
        """Indices of all codewords within four bits of each word: 24 columns, repeats set to -1."""
        flips = np.concatenate([[0], 1 << np.arange(SEGMENT_BITS)])
        found = np.sort(self.nearest(words[:, None] ^ flips), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        return found


def candidate_keys(prints: np.ndarray, golay: GolayKeys) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of fingerprints: positions in ``prints``, keys, and on which side of the join each key stands."""
    unsigned = prints.view(np.uint64)
    low, mid = ((unsigned >> np.uint64(s) & np.uint64((1 << 23) - 1)).astype(np.int64) for s in (0, 23))
    high = (unsigned >> np.uint64(46)).astype(np.int64)
    near_low, near_mid = golay.near(low), golay.near(mid)
    parts = []
    for kind, side, exact, near in (
        (0, 0, low, near_mid),  # the lowest segment is clean
        (1, 0, mid, near_low),  # the middle segment is clean
        (2, 1, high << 12 | golay.nearest(mid), near_low),  # one wrong bit in each of the two lower segments
        (3, 2, high << 12 | golay.nearest(low), near_mid),
    ):
        row, column = np.nonzero(near >= 0)
        index, rest = near[row, column], exact[row]
        if kind == 3:  # the same layout as kind 2, with the roles of the segments changed
            key = (rest >> 12) << 24 | index << 12 | rest & 0xFFF
        elif kind == 2:
            key = rest << 12 | index
        else:
            key = rest << 12 | index
        parts.append((row, min(kind, 2) << 60 | key, np.full(len(row), side, np.int8)))
    return tuple(np.concatenate(column) for column in zip(*parts))


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct fingerprints that differ in at most two bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("the keys find pairs of at most two differing bits")

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        golay = GolayKeys()
        for frame in frames:
            values = frame["print"].to_numpy(np.int64)
            for start in range(0, len(values), 4096):
                block = values[start : start + 4096]
                row, key, side = candidate_keys(block, golay)
                yield pd.DataFrame({"print": block[row], "key": key, "side": side})

    keyed = saved(prints.select("print").mapInPandas(keys, "print long, key long, side tinyint"))
    left = keyed.where("side < 2").select("key", F.col("print").alias("a"), "side")
    right = keyed.where("side <> 1").select("key", F.col("print").alias("b"), F.col("side").alias("other"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    ordered = (F.col("side") == 1) | (F.col("a") < F.col("b"))
    return (
        left.join(right, (left.key == right.key) & (F.col("a") != F.col("b")) & ordered & close)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Groups of near-duplicate texts: ``id_col``, ``print`` (64 bits) and ``component_id``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id that links reach. Equal fingerprints are
    merged before the search, so copies cost one row. Texts without words, null
    included, have fingerprint 0 and are linked like others.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def start():
        return lambda key, text: ((key, np.uint64(fingerprint(text, shingle_words)).astype(np.int64)),)

    marked = saved(map_rows(docs.select(id_col, text_bytes(text_col)), start, f"`{id_col}` {kind}, print long"))
    firsts = marked.groupBy("print").agg(F.min(id_col).alias("first"))
    roots = connected_components(near_pairs(firsts, max_bits)).withColumnRenamed("node", "print")
    linked = firsts.join(roots, "print")
    lowest = linked.groupBy("root").agg(F.min("first").alias("low"))
    groups = firsts.join(linked.join(lowest, "root").select("print", "low"), "print", "left").select(
        "print", F.coalesce("low", "first").alias("component_id")
    )
    return marked.join(groups, "print").select(id_col, "print", "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Equal rows count as one. Rows that share an id but not their text stay or go together.
    Rows without an id are told apart by their contents and come after all others.
    """
    contents = F.when(F.col("doc_id").isNull(), F.xxhash64(*docs.columns))
    key = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), contents.alias("contents"))
    keyed = docs.select(key.alias("_key"), *docs.columns)
    kept = simhash_groups(keyed, id_col="_key").where("_key = component_id").select("_key").distinct()
    return keyed.join(kept, "_key", "left_semi").select(docs.columns).distinct()


def simhash_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(load_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
