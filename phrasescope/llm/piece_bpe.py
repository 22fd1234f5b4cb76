"""SentencePiece encoding by merge rounds over flat arrays, and decoding.

All words of a block of texts are merged at once, as :mod:`phrasescope.llm.merge_rounds`
tells. A word's ids never depend on other words, so they are kept for later texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.llm.byte_bpe import tokenizer_file
from phrasescope.llm.merge_rounds import MergeTables
from phrasescope.llm.texts import load_table, map_texts, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
#: Stands for a blank inside pieces.
BLANK = "▁"
#: Words whose ids are kept; beyond it only those of the present texts stay.
KEPT_WORDS = 400_000
#: Longer words are unlikely to come again, so they aren't kept.
KEPT_WORD_CHARS = 64
#: A blank, then what belongs to it: further blanks and the word after them.
_AFTER_BLANK = re.compile(" ( *[^ ]*)")


class PieceEncoder:
    """Encodes blocks of whole texts with a SentencePiece BPE model, given as the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        self.pieces = [self.processor.id_to_piece(n) for n in range(size)]
        special = (self.processor.is_byte, self.processor.is_control, self.processor.is_unknown)
        plain = {piece: n for n, piece in enumerate(self.pieces) if not any(test(n) for test in special)}
        self._byte_ids = np.array([self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], "<u4")
        symbols = plain.keys() | {char for piece in plain for char in piece}
        merges = {
            (piece[:cut], piece[cut:]): -self.processor.get_score(n)
            for piece, n in plain.items()
            for cut in range(1, len(piece))
            if piece[:cut] in symbols and piece[cut:] in symbols
        }
        self._tables = MergeTables(plain, merges)
        self._known: dict[str, bytes] = {}

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        is_byte = self.processor.is_byte
        return [
            bytes([int(piece[3:5], 16)]) if is_byte(n) else piece.replace(BLANK, " ").encode()
            for n, piece in enumerate(self.pieces)
        ]

    def borders(self, text: str) -> np.ndarray:
        """Where a text may be cut without changing its ids: places whose neighbours no piece joins."""
        characters = np.frombuffer(text.replace(" ", BLANK).encode("utf-32-le"), "<u4").astype(np.int64)
        return np.flatnonzero(self._tables.borders(characters)[1:]) + 1

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of each part of a text; parts begin and end at borders."""
        text = "".join(parts).replace(" ", BLANK)
        characters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        begin = np.cumsum([0, *map(len, parts)])
        starts = self._tables.borders(characters)
        starts[begin[:-1]] = True
        symbols, at = self._tables.merge(characters, starts)

        # Characters without a piece are written as the ids of their bytes.
        ids, counts = symbols.astype("<u4"), np.ones(len(symbols), np.int64)
        spelled = np.flatnonzero(symbols >= self._tables.first_extra)
        if len(spelled):
            parts = [self._byte_ids[list(text[place].encode())] for place in at[spelled].tolist()]
            counts[spelled] = [len(part) for part in parts]
            ids = np.repeat(ids, counts)
            ends = np.cumsum(counts)[spelled]
            for end, part in zip(ends.tolist(), parts, strict=True):
                ids[end - len(part) : end] = part
        cuts = np.append(0, np.cumsum(counts))[np.searchsorted(at, begin)] * 4
        packed, cuts = ids.tobytes(), cuts.tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, without begin and end."""
        split = [words_of(text) for text in texts]
        known = self._known
        words = set().union(*split)
        if len(known) > KEPT_WORDS:
            self._known = known = {word: known[word] for word in words & known.keys()}
        new = list(words.difference(known))
        found = dict(zip(new, self.encode_parts([" " + word for word in new]), strict=True)) if new else {}
        if any(len(word) > KEPT_WORD_CHARS for word in new):
            rare = {word: ids for word, ids in found.items() if len(word) > KEPT_WORD_CHARS}
            known.update((word, ids) for word, ids in found.items() if word not in rare)
            return [b"".join([known.get(word) or rare[word] for word in words]) for words in split]
        known.update(found)
        return [b"".join(map(known.__getitem__, words)) for words in split]


def words_of(text: str) -> list[str]:
    """The words of a text, each without its first blank; the text counts as following a blank."""
    if not text:
        return []
    if BLANK in text:
        text = text.replace(BLANK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return _AFTER_BLANK.findall(" " + text)
    return text.split(" ")


@lru_cache(maxsize=1)
def task_encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, which thereby share the words it knows."""
    return PieceEncoder(model)


def piece_count(model: bytes) -> int:
    """Number of ids of a model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).get_piece_size()


def encode_texts(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", read_back: bool = False
) -> DataFrame:
    """Token ids of every whole text, with begin and end: ``id_col`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. A null text counts as
    empty: begin and end alone. Repeated rows give repeated results. ``read_back`` adds
    ``decoded``, the text that the model's own decoder makes of the ids. It shows
    U+2581 as a blank, which it can't tell apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[list[str | None]], list[tuple]]:
        encoder = task_encoder(shared.value)
        processor = encoder.processor
        begin, end = (np.uint32(n).tobytes() for n in (processor.bos_id(), processor.eos_id()))

        def encode(texts: list[str | None]) -> list[tuple]:
            packed = [begin + ids + end for ids in encoder.encode([text or "" for text in texts])]
            if not read_back:
                return [(ids,) for ids in packed]
            return [(ids, processor.decode(np.frombuffer(ids, "<u4").tolist())) for ids in packed]

        return encode

    found = map_texts(docs, start, "token_ids binary" + ", decoded string" * read_back, [id_col], text_col)
    return found.select(id_col, "found.*")


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of tokens, digest of the ids, and digest of the text decoded from them."""
    return encode_texts(docs, model, read_back=True).select(
        "doc_id",
        F.floor(F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(text_bytes("decoded"), 256).alias("decoded_sha256"),
    )


def encode_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded in pieces and decoded again, as digests."""
    return token_digests(load_table(spark, folder, "documents"), Path(tokenizer_file(MODEL_FILE)).read_bytes())
