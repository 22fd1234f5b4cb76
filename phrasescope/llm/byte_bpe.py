"""Byte-level BPE encoding by a lazily built transducer, and streaming decoding.

The merge ranks are compiled into a deterministic transducer that reads a piece
of text byte by byte. A state is the bytes still pending; a token is emitted as soon
as no vocabulary token can begin before its end and reach beyond it, so the lookahead
is bounded by the longest token. States and transitions are built when first needed.

Which tokens may stand side by side follows from the merges: two tokens are
compatible if merging their joined bytes gives the same two tokens back. A token
sequence is the BPE encoding of its bytes exactly if all neighbours are compatible.
States don't know the token before them, so this is checked when a token is emitted.
In the rare case that it can't follow, the pending bytes are read again from a state
that knows the token before.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import Any

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.llm.texts import load_table, map_rows, text_bytes

#: The split pattern of the rank files: contractions, words, numbers, symbols and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Entries held by each cache of a task; a full cache is emptied and filled anew.
CACHE_ENTRIES = 400_000
TOKENS_PER_BLOCK = 4096
#: Places where every piece ends: before a blank, unless white space surrounds it.
_CHUNK_STARTS = re.compile(r"(?<=\S)(?= )|(?<=\s)(?= \S)")

#: The next state, and the emitted token or -1.
Step = tuple[int, int]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks of a file with one base64 token and its rank per line."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class BpeTransducer:
    """Encodes one piece of bytes at a time with a transducer built on demand."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self._begun = {token[:n] for token in ranks for n in range(1, len(token))}
        self._halves = Cache(self._last_merge)
        self._fits = Cache(lambda pair: self._may_follow(*pair))
        self._reset()

    def _reset(self) -> None:
        #: By the token that must come before (-1: any) and the pending bytes.
        self._numbers: dict[tuple[int, bytes], int] = {}
        #: Token before; pending bytes; up to each pending byte, the last and the first token of the
        #: encoding that ends there; and the places where a token that goes on may have begun.
        self._states: list[tuple[int, bytes, tuple[int, ...], tuple[int, ...], tuple[int, ...]]] = []
        self._steps: dict[int, Step] = {}
        self._ends: dict[int, tuple[int, ...]] = {}
        self._state_of(-1, b"")

    def merge(self, piece: bytes, below: int | None = None) -> list[int]:
        """Plain BPE: join the neighbours of lowest rank until none (``below`` a rank) can be joined."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b) for a, b in zip(parts, parts[1:])]
            lowest = min((rank for rank in joined if rank is not None), default=None)
            if lowest is None or below is not None and lowest >= below:
                break
            at = joined.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        parts = self.merge(self.token_bytes[token], below=token)
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens leaves the border between them.

        Merges are undone from the latest back: at every moment, the tokens then
        touching the border must not have had a merge that comes earlier than the
        one which next changed either of them.
        """
        if left < 0:
            return True
        token_bytes, ranks, halves = self.token_bytes, self.ranks, self._halves
        until = len(ranks) + 256  # merges below this rank were still to come for the two tokens
        left_halves, right_halves = halves[left], halves[right]
        while True:
            joined = ranks.get(token_bytes[left] + token_bytes[right])
            if joined is not None and joined < until:
                return False
            if left_halves and (not right_halves or left > right):
                # A merge on the left at the same rank comes first, so equal ranks still allow it.
                until, left = left, left_halves[1]
                left_halves = halves[left]
            elif right_halves:
                until, right = right + 1, right_halves[0]
                right_halves = halves[right]
            else:
                return True

    def _path(self, lasts: tuple[int, ...], end: int) -> list[int]:
        """The tokens of the encoding of the first ``end`` pending bytes."""
        path = []
        while end:
            path.append(lasts[end - 1])
            end -= len(self.token_bytes[lasts[end - 1]])
        return path[::-1]

    def _read(self, state: tuple, byte: int) -> tuple:
        """The state's content with one more pending byte."""
        before, pending, lasts, firsts, begun_at = state
        pending += bytes((byte,))
        ranks, begun = self.ranks, self._begun
        token, first, still_begun = -1, -1, []
        # A token can only end here if the bytes before were the beginning of one.
        for start in (*begun_at, len(pending) - 1):
            tail = pending[start:]
            if tail in begun:  # a longer token may have begun here
                still_begun.append(start)
            if token < 0:
                found = ranks.get(tail, -1)
                if found >= 0 and self._fits[lasts[start - 1] if start else before, found]:
                    token, first = found, firsts[start - 1] if start else found
        if token < 0:
            raise ValueError("the ranks don't cover every byte")
        return before, pending, (*lasts, token), (*firsts, first), tuple(still_begun)

    def _number(self, state: tuple) -> int:
        number = self._numbers.setdefault(state[:2], len(self._states))
        if number == len(self._states):
            self._states.append(state)
        return number

    def _state_of(self, before: int, pending: bytes) -> int:
        """The state after reading ``pending`` behind the token ``before``."""
        number = self._numbers.get((before, pending))
        if number is None:
            state: tuple = (before, b"", (), (), ())
            for byte in pending:
                state = self._read(state, byte)
            number = self._number(state)
        return number

    def _build_step(self, number: int, byte: int) -> Step:
        state = self._read(self._states[number], byte)
        _, pending, _, firsts, begun_at = state
        first = firsts[-1]
        if all(start and firsts[start - 1] == first for start in begun_at):
            # Every encoding that can still go on begins with this token.
            step = self._state_of(-1, pending[len(self.token_bytes[first]) :]), first
        else:
            step = self._number(state), -1
        self._steps[number << 8 | byte] = step
        return step

    def _end(self, state: int) -> tuple[int, ...]:
        lasts = self._states[state][2]
        end = self._ends[state] = tuple(self._path(lasts, len(lasts)))
        return end

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if len(self._steps) >= CACHE_ENTRIES:
            self._reset()
        steps, fits, ids = self._steps, self._fits, []
        state, last, done = 0, -1, 0
        while True:
            for byte in memoryview(piece)[done:] if done else piece:
                state, token = steps.get(state << 8 | byte) or self._build_step(state, byte)
                if token >= 0:
                    if not fits[last, token]:
                        break
                    ids.append(token)
                    last = token
                    done += len(self.token_bytes[token])
            else:
                end = self._ends.get(state)
                if end is None:
                    end = self._end(state)
                if not end or fits[last, end[0]]:
                    ids += end
                    return ids
            state = self._state_of(last, b"")


class ChunkedEncoder:
    """Encodes whole texts chunk by chunk, remembering the ids of frequent chunks.

    A chunk reaches from one blank to the next. Pieces of the split pattern never
    cross such a border, except inside longer runs of white space, which stay whole.
    """

    def __init__(self, encode_chunk: Callable[[str], bytes]) -> None:
        self._whole = Cache(encode_chunk)
        self._after_blank = Cache(self._encode_after_blank)

    def _encode_after_blank(self, part: str) -> bytes | None:
        """Ids of a blank and ``part``; None if the white space around them may belong together."""
        return None if not part or part[-1].isspace() else self._whole.make(" " + part)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self._whole[first] + b"".join(map(self._after_blank.__getitem__, rest))
            except TypeError:
                pass
        return b"".join(map(self._whole.__getitem__, _CHUNK_STARTS.split(text))) if text else b""


class Cache(dict):
    """Values made when first asked for; a full cache starts anew."""

    def __init__(self, make: Callable[[Any], Any], entries: int = CACHE_ENTRIES) -> None:
        super().__init__()
        self.make, self.entries = make, entries

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self.entries:
            self.clear()
        value = self[key] = self.make(key)
        return value


def bpe_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> ChunkedEncoder:
    """An encoder of whole texts: each match of ``pattern`` is encoded separately."""
    transducer, split = BpeTransducer(ranks), regex.compile(pattern)

    pieces = Cache(lambda piece: array("I", transducer.encode(piece.encode())).tobytes())
    return ChunkedEncoder(lambda chunk: b"".join(map(pieces.__getitem__, split.findall(chunk))))


def stream_decode(blocks: Iterable[bytes]) -> Iterator[str]:
    """Text of token bytes that arrive in blocks.

    A UTF-8 state machine holds back a character that a block leaves unfinished;
    bytes that can't be UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for block in blocks:
        yield machine.decode(block)
    yield machine.decode(b"", final=True)


@lru_cache(maxsize=1)
def _task_encoder(rank_file: bytes) -> ChunkedEncoder:
    """One encoder for all tasks of a Python worker, which thereby share its caches."""
    gc.set_threshold(200_000)  # the caches hold millions of lasting objects, costly to look through often
    return bpe_encoder(parse_ranks(rank_file))


def decoder(rank_file: bytes) -> Callable[[bytes], str]:
    """A function that gives the text of packed token ids, decoded block by block."""
    token_bytes = {rank: token for token, rank in parse_ranks(rank_file).items()}

    def decode(packed: bytes) -> str:
        ids = memoryview(packed).cast("I")
        blocks = (
            b"".join(map(token_bytes.__getitem__, ids[at : at + TOKENS_PER_BLOCK]))
            for at in range(0, len(ids), TOKENS_PER_BLOCK)
        )
        return "".join(stream_decode(blocks))

    return decode


def encode_texts(
    docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text", read_back: bool = False
) -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. A null text counts
    as empty and gives no ids; repeated rows give repeated results. ``read_back``
    adds ``decoded``, the text decoded from the ids in the same task: as a step of
    its own, decoding would need a second Python worker for each task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    kind = docs.schema[id_col].dataType.simpleString()

    def start():
        encode = _task_encoder(shared.value).encode
        if not read_back:
            return lambda key, text: ((key, encode(text or "")),)
        decode = decoder(shared.value)

        def both(key, text):
            packed = encode(text or "")
            return ((key, packed, decode(packed)),)

        return both

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return map_rows(rows, start, f"`{id_col}` {kind}, token_ids binary" + ", decoded string" * read_back)


def decode_texts(encoded: DataFrame, rank_file: bytes, id_col: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the text of ``token_ids``, to tokens encoded earlier."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)
    kind = encoded.schema[id_col].dataType.simpleString()

    def start():
        decode = decoder(shared.value)
        return lambda key, packed: ((key, packed, decode(packed)),)

    rows = encoded.select(id_col, "token_ids")
    return map_rows(rows, start, f"`{id_col}` {kind}, token_ids binary, decoded string")


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: number of tokens, digest of the ids, and digest of the text decoded from them."""
    return encode_texts(docs, rank_file, read_back=True).select(
        "doc_id",
        F.floor(F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(text_bytes("decoded"), 256).alias("decoded_sha256"),
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return token_digests(load_table(spark, folder, "documents"), Path(tokenizer_file(RANK_FILE)).read_bytes())
