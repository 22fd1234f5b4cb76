"""Token ids written as grammar-compressed files with random access.

Documents are dealt to shards by id range and packed in blocks. Each block is
compressed by Re-Pair: frequent pairs of neighbouring symbols are replaced by new
symbols, again and again. A block stores the rules, how many ids each symbol expands
to, the remaining symbols, and where each document begins among them, so a document
can be read without expanding the others. Pairs never reach across documents.

The files are Parquet, one row per block:

* ``shard``, ``block``: place of the block in document order
* ``doc_ids``: documents in the block; ``offsets``: first symbol of each
* ``lengths``: ids of each document
* ``rules``: pairs of symbols (uint32), the first rule being symbol ``n_ids``
* ``sizes``: ids that each rule expands to (uint32)
* ``symbols``: the compressed sequence (uint32)
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasescope.llm.byte_bpe import CACHE_ENTRIES, SPLIT_PATTERN, Cache, ChunkedEncoder, tokenizer_file
from phrasescope.llm.texts import load_table, map_rows
from phrasescope.session import fresh_table_path, write_table

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 2
#: Up to this character every library splits alike.
LAST_LATIN = "\u024f"
#: Symbols below this number are token ids, the others stand for rules.
FIRST_RULE = 1 << 17
BLOCK_IDS = 1 << 20
#: A pair must occur this often in a block to get a rule; replacement stops after so many passes.
LEAST_PAIRS = 64
PASSES = 6
BLOCK_SCHEMA = (
    "shard long, block long, doc_ids array<long>, offsets array<long>, lengths array<long>, "
    "rules binary, sizes binary, symbols binary"
)


def compress(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rules, expansion sizes, symbols and document starts of a sequence whose documents begin at ``starts``."""
    symbols = ids.astype(np.int64)
    first = np.zeros(len(symbols) + 1, bool)
    first[starts] = True
    rules, sizes = [np.zeros((0, 2), np.int64)], np.zeros(0, np.int64)
    for _ in range(PASSES):
        inner = ~first[1 : len(symbols)]
        pairs = np.where(inner, symbols[:-1] << 32 | symbols[1:], -1)
        found, count = np.unique(pairs, return_counts=True)
        frequent = found[(count >= LEAST_PAIRS) & (found >= 0)]
        if not len(frequent):
            break
        rank = np.minimum(np.searchsorted(frequent, pairs), len(frequent) - 1)
        at = np.flatnonzero(frequent[rank] == pairs)
        # Of pairs that overlap in a row, every other one is replaced.
        run = np.concatenate([[True], at[1:] != at[:-1] + 1])
        begin = at[run][np.cumsum(run) - 1]
        at = at[(at - begin) % 2 == 0]
        new = np.stack([frequent >> 32, frequent & 0xFFFFFFFF], axis=1)
        symbols[at] = FIRST_RULE + len(sizes) + rank[at]
        sizes = np.concatenate([sizes, expansion_sizes(new, sizes).sum(axis=1)])
        rules.append(new)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, first = symbols[keep], np.append(first[:-1][keep], False)
    return np.concatenate(rules), sizes, symbols, np.flatnonzero(first[:-1])


def expansion_sizes(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    if not len(sizes):
        return np.ones(symbols.shape, np.int64)
    return np.where(symbols < FIRST_RULE, 1, sizes[np.maximum(symbols - FIRST_RULE, 0)])


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while True:
        composed = symbols >= FIRST_RULE
        if not composed.any():
            return symbols
        width = composed + 1
        begin = np.cumsum(width) - width
        wider = np.empty(begin[-1] + width[-1], np.int64)
        wider[begin] = symbols
        halves = rules[symbols[composed] - FIRST_RULE]
        wider[begin[composed]], wider[begin[composed] + 1] = halves[:, 0], halves[:, 1]
        symbols = wider


def expand_range(symbols: np.ndarray, rules: np.ndarray, sizes: np.ndarray, begin: int, end: int) -> np.ndarray:
    """The ids from ``begin`` to before ``end`` of a sequence; only symbols that reach into the range are expanded."""
    ends = np.cumsum(expansion_sizes(symbols, sizes))
    begin, end = max(begin, 0), min(end, int(ends[-1]) if len(ends) else 0)
    if begin >= end:
        return symbols[:0]
    first, last = np.searchsorted(ends, begin, "right"), np.searchsorted(ends, end, "left")
    skipped = int(ends[first - 1]) if first else 0
    return expand(symbols[first : last + 1], rules)[begin - skipped : end - skipped]


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: chr(byte) for byte in printable} | {byte: chr(0x100 + n) for n, byte in enumerate(others)}


def chunk_encoder(vocabulary: str, entries: int = CACHE_ENTRIES) -> Callable[[str], bytes]:
    """Encodes parts of texts with the model of a byte-level tokenizer file, asking it once for each distinct piece."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    model, splitter = tokenizer.model, tokenizer.pre_tokenizer
    characters, split = byte_characters(), regex.compile(SPLIT_PATTERN)

    pieces = Cache(lambda piece: array("I", [token.id for token in model.tokenize(piece)]).tobytes(), entries)
    latin = Cache(lambda piece: pieces.make(piece.encode().decode("latin-1").translate(characters)), entries)

    def encode(chunk: str) -> bytes:
        if chunk and max(chunk) > LAST_LATIN:  # newer characters: libraries differ in which are letters
            return b"".join(pieces[piece] for piece, _ in splitter.pre_tokenize_str(chunk))
        return b"".join(map(latin.__getitem__, split.findall(chunk)))

    return encode


def vocabulary_encoder(vocabulary: str) -> ChunkedEncoder:
    """Encodes whole texts with the model of a byte-level tokenizer file."""
    return ChunkedEncoder(chunk_encoder(vocabulary))


@lru_cache(maxsize=1)
def _task_encoder(vocabulary: str) -> ChunkedEncoder:
    """One encoder for all tasks of a Python worker, which thereby share its caches."""
    return vocabulary_encoder(vocabulary)


def _pack(shard: int, block: int, keys: list, parts: list[bytes]) -> dict:
    lengths = np.array([len(part) // 4 for part in parts])
    rules, sizes, symbols, offsets = compress(np.frombuffer(b"".join(parts), "<u4"), np.cumsum(lengths) - lengths)
    packed = {"rules": rules, "sizes": sizes, "symbols": symbols}
    return {
        "shard": shard, "block": block, "doc_ids": keys, "offsets": offsets.tolist(), "lengths": lengths.tolist(),
        **{name: values.astype("<u4").tobytes() for name, values in packed.items()},
    }


def write_token_files(
    docs: DataFrame, vocabulary: str, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> DataFrame:
    """Encodes whole texts in order of ``id_col`` and writes them to ``path``; returns the blocks as read back.

    ``vocabulary`` is the content of a tokenizer file. Each document ends with
    ``end_id``; a null text has only that id. Equal ids are ordered by text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = array("I", [end_id]).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, block = _task_encoder(shared.value).encode, TaskContext.get().partitionId(), 0
        keys, parts, size = [], [], 0
        for batch in batches:
            for key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                keys.append(key)
                parts.append(encode(text or "") + end)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([_pack(shard, block, keys, parts)], schema)
                    keys, parts, size, block = [], [], 0, block + 1
        if keys:
            yield pa.RecordBatch.from_pylist([_pack(shard, block, keys, parts)], schema)

    longs = pa.list_(pa.int64())
    kinds = (pa.int64(), pa.int64(), longs, longs, longs, pa.binary(), pa.binary(), pa.binary())
    schema = pa.schema(list(zip((part.split()[0] for part in BLOCK_SCHEMA.split(", ")), kinds, strict=True)))
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    return write_table(ordered.mapInArrow(pack, BLOCK_SCHEMA), path)


def read_documents(blocks: DataFrame, read: Callable[[np.ndarray], object], kind: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the value that ``read`` makes of each document's ids.

    ``start`` counts the ids of all documents before. It comes from the totals of
    the shards and blocks, so ids are never gathered.
    """
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    totals = blocks.select("shard", "block", total.alias("n"))
    # Few rows: one per shard.
    shards = totals.groupBy("shard").agg(F.sum("n").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(
        shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "shard"
    )
    placed = blocks.join(starts.select("shard", "block", (F.col("before") + F.col("inside")).alias("start")), ["shard", "block"])

    def unpack():
        def each(keys, offsets, lengths, rules, symbols, start):
            pairs = np.frombuffer(rules, "<u4").astype(np.int64).reshape(-1, 2)
            sequence = np.frombuffer(symbols, "<u4").astype(np.int64)
            for key, begin, end, length in zip(keys, offsets, [*offsets[1:], len(sequence)], lengths, strict=True):
                yield key, start, length, read(expand(sequence[begin:end], pairs))
                start += length

        return each

    columns = ("doc_ids", "offsets", "lengths", "rules", "symbols", "start")
    return map_rows(placed.select(*columns), unpack, f"doc_id long, start long, n_tokens long, {kind}")


def read_ranges(blocks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Parts of documents: ``doc_id``, ``begin``, ``end`` and ``token_ids`` (little-endian unsigned 32-bit).

    ``ranges`` asks for ids from ``begin`` to before ``end`` of a ``doc_id``, counted
    from 0. What lies outside a document is left out, and equal requests count once.
    Documents with one id each answer. Other documents and other parts stay compressed.
    """
    places = blocks.select("shard", "block", F.posexplode("doc_ids").alias("place", "doc_id"))
    asked = places.join(ranges.select("doc_id", "begin", "end").distinct(), "doc_id").groupBy("shard", "block")
    wanted = asked.agg(F.collect_list(F.struct("doc_id", "place", "begin", "end")).alias("wanted"))

    def unpack():
        def each(offsets, rules, sizes, symbols, wanted):
            pairs = np.frombuffer(rules, "<u4").astype(np.int64).reshape(-1, 2)
            widths, sequence = (np.frombuffer(column, "<u4").astype(np.int64) for column in (sizes, symbols))
            edges = [*offsets, len(sequence)]
            for part in wanted:
                document = sequence[edges[part["place"]] : edges[part["place"] + 1]]
                ids = expand_range(document, pairs, widths, part["begin"], part["end"])
                yield part["doc_id"], part["begin"], part["end"], ids.astype("<u4").tobytes()

        return each

    found = blocks.join(wanted, ["shard", "block"]).select("offsets", "rules", "sizes", "symbols", "wanted")
    return map_rows(found, unpack, "doc_id long, begin long, end long, token_ids binary")


def ids_checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def tokenized_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back: place, length and checksum of every document's ids."""
    vocabulary = Path(tokenizer_file(VOCABULARY_FILE)).read_text(encoding="utf-8")
    path = fresh_table_path(spark, "token_files")
    blocks = write_token_files(load_table(spark, folder, "documents"), vocabulary, path)
    return read_documents(blocks, ids_checksum, "ids_crc32 long")
