"""Alignment of two tokenizers' tokens, and how firmly each pair of token ids belongs together.

Both tokenizers cut the same bytes. Wherever two of their tokens end at the same byte, a
group closes, and tokens that share a byte are linked. A link is firm if many documents
of the corpus link the same pair of ids.

A long document is cut into byte ranges that different tasks align. Each yields a
:class:`Fragment`: an open head up to its first common end, closed groups, and an open
tail. Fragments compose associatively, as the tail of one and the head of the next hold
the groups between them, so they are joined in a tree over the ranges of a document.
"""

from __future__ import annotations

import hashlib
import json
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.llm import piece_bpe, token_files
from phrasescope.llm.byte_bpe import tokenizer_file
from phrasescope.llm.piece_bpe import BLANK
from phrasescope.llm.texts import load_table, map_rows, map_texts, saved, small, stored

#: Characters in a range of a long text.
RANGE_CHARS = 1 << 16
#: Fragments joined at a time, and rounds that suffice for the longest text a column can hold.
FAN_IN = 32
ROUNDS = 3
#: Words whose ids are kept; beyond it only those of the present texts stay.
KEPT_WORDS = 100_000
#: Pairs of ids that are sent to every task to rate its links; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000
#: Places where the byte-level split rule surely begins a new piece.
_PIECE_START = re.compile(r"(?<=\S)(?=[ \n])|(?<=[A-Za-z぀-ヿ一-鿿])(?=[!-&(-/:-@\[-^{-~、。，！？])")
#: White space around a blank, which the byte-level split rule may join across it.
_WIDE_BLANK = re.compile(r"[^\S ] (?:\s|\Z)")
#: Texts without an alignment have these totals.
TOTALS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
NO_TOKENS = (0, 0, 0, 0, "", [], [])


class Tokens(NamedTuple):
    """Ids of neighbouring tokens, and the byte at which each ends."""

    ids: np.ndarray
    ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:  # type: ignore[override]
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))

    def cut(self, end: int) -> tuple[Tokens, Tokens]:
        """The tokens that end up to ``end``, and those after it."""
        at = np.searchsorted(self.ends, end, "right")
        return Tokens(self.ids[:at], self.ends[:at]), Tokens(self.ids[at:], self.ends[at:])


NOTHING = Tokens(np.zeros(0, np.int64), np.zeros(0, np.int64))


class Groups(NamedTuple):
    """What is kept of closed groups: their text, and how often each pair of ids is linked."""

    count: int = 0
    text: bytes = b""
    pairs: np.ndarray = NOTHING.ids
    times: np.ndarray = NOTHING.ids

    def __add__(self, other: Groups) -> Groups:  # type: ignore[override]
        if not self.count or not other.count:
            return self if self.count else other
        pairs, place = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.bincount(place, np.concatenate([self.times, other.times])).astype(np.int64)
        return Groups(self.count + other.count, self.text + b";" + other.text, pairs, times)


class Fragment(NamedTuple):
    """Alignment of a byte range. Without a common end ``groups`` is None and all tokens are in the head."""

    head: tuple[Tokens, Tokens]
    groups: Groups | None = None
    tail: tuple[Tokens, Tokens] = (NOTHING, NOTHING)


#: The border at the beginning of a text.
BEGIN = Fragment((NOTHING, NOTHING), Groups())


class Aligner:
    """Groups tokens of two vocabularies; a pair of ids is written as ``a * width + b``."""

    def __init__(self, size_a: int, size_b: int) -> None:
        self.width = size_b
        self._names = [b"%d%c" % (n, sign) for size in (size_a, size_b) for n in range(size) for sign in b",|;"]
        self._second = 3 * size_a

    def fragment(self, a: Tokens, b: Tokens) -> Fragment:
        """The alignment of a range whose surroundings are unknown."""
        common = np.intersect1d(a.ends, b.ends, assume_unique=True)
        if not len(common):
            return Fragment((a, b))
        (head_a, rest_a), (head_b, rest_b) = a.cut(common[0]), b.cut(common[0])
        return Fragment((head_a, head_b), *self._close(rest_a, rest_b))

    def compose(self, left: Fragment, right: Fragment) -> Fragment:
        """The alignment of two neighbouring ranges."""
        if left.groups is None:
            joined = self.fragment(left.head[0] + right.head[0], left.head[1] + right.head[1])
            if right.groups is None:
                return joined
            return Fragment(joined.head, joined.groups + right.groups, right.tail)
        groups, tail = self._close(left.tail[0] + right.head[0], left.tail[1] + right.head[1])
        if right.groups is None:
            return Fragment(left.head, left.groups + groups, tail)
        return Fragment(left.head, left.groups + groups + right.groups, right.tail)

    def _close(self, a: Tokens, b: Tokens) -> tuple[Groups, tuple[Tokens, Tokens]]:
        """The groups of tokens that follow a border, and the tokens after the last common end."""
        if not len(a.ids) or not len(b.ids):
            return Groups(), (a, b)
        first = min(a.ends[0], b.ends[0])
        ends_a, ends_b = (np.zeros(max(a.ends[-1], b.ends[-1]) - first + 1, bool) for _ in "ab")
        ends_a[a.ends - first], ends_b[b.ends - first] = True, True
        common = np.flatnonzero(ends_a & ends_b)
        if not len(common):
            return Groups(), (a, b)
        (a, rest_a), (b, rest_b) = a.cut(common[-1] + first), b.cut(common[-1] + first)
        # Every end of a token closes one link: that of the two tokens that hold the byte before it.
        ends = np.flatnonzero((ends_a | ends_b)[: common[-1] + 1])
        ends_a, ends_b = ends_a[ends], ends_b[ends]
        at_a, at_b, closes = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b, ends_a & ends_b
        pairs, times = np.unique(a.ids[at_a] * self.width + b.ids[at_b], return_counts=True)

        # Names in order: those of a group's first tokens, then of its second ones, each with the sign after it.
        last_a, last_b, group = at_a[closes], at_b[closes], np.cumsum(closes) - closes
        names = np.empty(len(a.ids) + len(b.ids), np.int64)
        signs_a, signs_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
        signs_a[last_a], signs_b[last_b] = 1, 2
        names[np.arange(len(a.ids)) + np.append(0, last_b + 1)[group[ends_a]]] = 3 * a.ids + signs_a
        names[np.arange(len(b.ids)) + last_a[group[ends_b]] + 1] = self._second + 3 * b.ids + signs_b
        text = b"".join(map(self._names.__getitem__, names.tolist()))[:-1]
        return Groups(len(common), text, pairs, times), (rest_a, rest_b)


class TextAligner:
    """Aligns the tokens that a byte-level vocabulary and a SentencePiece model give to texts."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        self._encode_a = token_files.chunk_encoder(vocabulary, KEPT_WORDS)
        self.pieces = piece_bpe.PieceEncoder(model)
        self._known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        bytes_a, bytes_b = vocabulary_bytes(vocabulary), self.pieces.token_bytes()
        self._bytes = bytes_a, bytes_b
        self._lengths = tuple(np.array([len(token) for token in tokens], np.int64) for tokens in self._bytes)
        self.aligner = Aligner(len(bytes_a), len(bytes_b))

    def _tokens(self, side: int, packed: bytes, text: str, begin: int = 0) -> Tokens | None:
        """Tokens with their ends; None if their bytes aren't those of the text."""
        ids, raw = np.frombuffer(packed, "<u4").astype(np.int64), text.encode()
        ends = np.cumsum(self._lengths[side][ids])
        if len(raw) != (ends[-1] if len(ids) else 0) or raw != b"".join(map(self._bytes[side].__getitem__, ids.tolist())):
            return None
        return Tokens(ids, ends + begin)

    def _learn(self, words: set[str]) -> None:
        """Makes the ids of both tokenizers known for ``words``, each of which follows a blank."""
        if len(self._known[0]) > KEPT_WORDS:
            kept = words & self._known[0].keys()
            self._known = tuple({word: known[word] for word in kept} for known in self._known)
        new = list(words.difference(self._known[0]))
        parts = [" " + word for word in new]
        self._known[0].update(zip(new, map(self._encode_a, parts), strict=True))
        self._known[1].update(zip(new, self.pieces.encode_parts(parts) if parts else (), strict=True))

    def totals(self, texts: list[str | None]) -> list[tuple]:
        """Counts, groups and links of whole texts (see TOTALS)."""
        found = []
        split = [piece_bpe.words_of(text or "") for text in texts]
        self._learn(set().union(*split))
        ids_a, ids_b = (known.__getitem__ for known in self._known)
        for text, words in zip(texts, split, strict=True):
            if not text:
                found.append(NO_TOKENS)
                continue
            text = " " + text
            packed_a = self._encode_a(text) if _WIDE_BLANK.search(text) or BLANK in text else b"".join(map(ids_a, words))
            a, b = self._tokens(0, packed_a, text), self._tokens(1, b"".join(map(ids_b, words)), text)
            whole = a and b and self.aligner.compose(BEGIN, Fragment((a, b)))
            found.append(summary(whole, len(a.ids), len(b.ids)) if whole else NO_TOKENS)
        return found

    def ranges(self, text: str) -> Iterator[tuple[int, str, int, int, str, int]]:
        """Number of each range of a long text, and for both tokenizers the part they encode and its first byte.

        Each tokenizer's parts begin where its own tokens do, so they differ at the borders.
        """
        text = " " + text
        begin_a = begin_b = byte_a = byte_b = 0
        for n in range(-(-len(text) // RANGE_CHARS)):
            least = (n + 1) * RANGE_CHARS
            end_a, end_b = self._cut_a(text, max(least, begin_a)), self._cut_b(text, max(least, begin_b))
            part_a, part_b = text[begin_a:end_a], text[begin_b:end_b]
            yield n, part_a, byte_a, part_b, byte_b
            byte_a, byte_b = byte_a + len(part_a.encode()), byte_b + len(part_b.encode())
            begin_a, begin_b = end_a, end_b

    @staticmethod
    def _cut_a(text: str, least: int) -> int:
        found = _PIECE_START.search(text, least)
        return found.start() if found else len(text)

    def _cut_b(self, text: str, least: int) -> int:
        while least < len(text):
            borders = self.pieces.borders(text[least - 1 : least + 4096])
            if len(borders):
                return least - 1 + int(borders[0])
            least += 4096
        return len(text)

    def range_fragment(self, part_a: str, byte_a: int, part_b: str, byte_b: int) -> tuple[Fragment, int, int] | None:
        """The alignment of one range with its numbers of tokens; None if a part isn't encoded as it stands."""
        a = self._tokens(0, self._encode_a(part_a), part_a, byte_a)
        b = self._tokens(1, self.pieces.encode_parts([part_b])[0] if part_b else b"", part_b, byte_b)
        return (self.aligner.fragment(a, b), len(a.ids), len(b.ids)) if a and b else None


def summary(whole: Fragment, n_a: int, n_b: int) -> tuple:
    """The totals of a whole text from its alignment."""
    groups = whole.groups or Groups()
    digest = hashlib.sha256(groups.text).hexdigest()
    return n_a, n_b, groups.count, int(groups.times.sum()), digest, groups.pairs, groups.times.astype(np.int32)


@lru_cache(maxsize=1)
def task_aligner(vocabulary: str, model: bytes) -> TextAligner:
    """One aligner for all tasks of a Python worker."""
    return TextAligner(vocabulary, model)


def vocabulary_bytes(vocabulary: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer file stands for."""
    as_byte = str.maketrans({char: chr(byte) for byte, char in token_files.byte_characters().items()})
    ids = json.loads(vocabulary)["model"]["vocab"]
    found = [b""] * (max(ids.values()) + 1)
    for token, n in ids.items():
        found[n] = token.translate(as_byte).encode("latin-1", "replace")
    return found


def align_texts(
    docs: DataFrame, vocabulary: str, model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Alignment of every whole text: ``row``, ``id_col`` and the columns of TOTALS.

    ``row`` numbers the input rows, so repeated ones stay apart. ``pairs`` holds the linked
    id pairs and ``times`` how often each is linked. Null and empty texts, and texts that a
    tokenizer doesn't keep as they are, have no tokens: zeros and an empty digest.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
    )
    is_long = F.coalesce(F.length("text") > RANGE_CHARS, F.lit(False))
    short = map_texts(rows.where(~is_long), lambda: task_aligner(*shared.value).totals, TOTALS, ["row", "id"])

    def cut():
        ranges = task_aligner(*shared.value).ranges
        return lambda row, key, text: ((row, key, *part) for part in ranges(text))

    def align():
        fragment = task_aligner(*shared.value).range_fragment
        return lambda row, key, part, *sides: ((row, key, part, pickle.dumps(fragment(*sides))),)

    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        joined = _joined(task_aligner(*shared.value).aligner, [pickle.loads(f) for f in group["fragment"].to_pylist()])
        part = pa.array([group["part"][0].as_py() // FAN_IN], pa.int64())
        columns = [group["row"][:1], group["id"][:1], part, pa.array([pickle.dumps(joined)], pa.binary())]
        return pa.table(columns, names=["row", "id", "part", "fragment"])

    def finish():
        aligner = task_aligner(*shared.value).aligner

        def totals(row, key, fragment):
            found = pickle.loads(fragment)
            return ((row, key, *(summary(aligner.compose(BEGIN, found[0]), *found[1:]) if found else NO_TOKENS)),)

        return totals

    begin = f"row long, id {kind}, "
    parts = map_rows(rows.where(is_long), cut, begin + "part long, a string, byte_a long, b string, byte_b long")
    fragments = map_rows(parts.repartition("row", "part"), align, begin + "part long, fragment binary")
    for _ in range(ROUNDS):
        near = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("near"))
        fragments = near.applyInArrow(join, begin + "part long, fragment binary")
    long = map_rows(fragments.select("row", "id", "fragment"), finish, begin + TOTALS)
    return short.select("row", "id", "found.*").unionByName(long).withColumnRenamed("id", id_col)


def _joined(aligner: Aligner, parts: list[tuple[Fragment, int, int] | None]) -> tuple[Fragment, int, int] | None:
    """Neighbouring fragments as one, with their numbers of tokens; None if one of them is missing."""
    found = [part for part in parts if part]
    if len(found) < len(parts):
        return None
    whole, n_a, n_b = found[0]
    for fragment, more_a, more_b in found[1:]:
        whole, n_a, n_b = aligner.compose(whole, fragment), n_a + more_a, n_b + more_b
    return whole, n_a, n_b


def link_support(aligned: DataFrame, width: int) -> DataFrame:
    """For each linked pair of ids, how many rows link it and whether its first id has no pair with more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    counts = saved(counts.withColumn("first", F.floor(F.col("pair") / width)))
    most = counts.groupBy("first").agg(F.max("docs").alias("most"))
    return counts.join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def alignment_strength(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Per document, its tokens, groups and links, and how well the whole corpus supports the links."""
    aligned = stored(align_texts(docs, vocabulary, model), "token_alignment")
    support = small(saved(link_support(aligned, piece_bpe.piece_count(model))), BROADCAST_PAIRS)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    rated = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(support, "pair")
    per_row = rated.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"),
    )
    joined = aligned.drop("pairs", "times").join(per_row, "row", "left")
    totals = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")]
    return joined.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *totals, "groups_sha256")


def aligned_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the byte-level and the SentencePiece tokens of every document."""
    vocabulary = Path(tokenizer_file(token_files.VOCABULARY_FILE)).read_text(encoding="utf-8")
    model = Path(tokenizer_file(piece_bpe.MODEL_FILE)).read_bytes()
    return alignment_strength(load_table(spark, folder, "documents"), vocabulary, model)
