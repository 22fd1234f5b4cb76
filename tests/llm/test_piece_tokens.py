"""SentencePiece encoding, token alignment and the source audit against plain versions of themselves."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from phrasescope.llm import piece_bpe, source_audit, token_alignment

sentencepiece = pytest.importorskip("sentencepiece")
tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], piece_bpe.MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def mixed_texts():
    """Invented texts that mix scripts, blanks, controls and repeated letters."""
    pick = random.Random(5)
    letters = "abtheandr  ▁\n\t éñ漢字か。,.'\"½<s>"
    texts = ["", " ", "   ", "a" * 70, "x" + " " * 40 + "the", "banana" * 30, "漢字かな" * 60, "\0a", "🙂🙂 a", "<s> </s>"]
    return texts + ["".join(pick.choice(letters) for _ in range(pick.randint(1, 90))) for _ in range(1500)]


def test_piece_ids_are_those_of_the_library(model, mixed_texts):
    encoder = piece_bpe.PieceEncoder(model)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(mixed_texts)]
    assert found == encoder.processor.encode(mixed_texts)


def test_piece_ids_hold_when_known_words_are_dropped(model, mixed_texts, monkeypatch):
    monkeypatch.setattr(piece_bpe, "KEPT_WORDS", 20)
    monkeypatch.setattr(piece_bpe, "KEPT_WORD_CHARS", 3)
    encoder = piece_bpe.PieceEncoder(model)
    for at in range(0, len(mixed_texts), 100):
        texts = mixed_texts[at : at + 100]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == encoder.processor.encode(texts)


def test_piece_digests_of_odd_documents(make_docs, model, odd_texts):
    rows = piece_bpe.token_digests(make_docs(odd_texts), model).collect()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = []
    for key, text in odd_texts:
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        packed, decoded = np.array(ids, "<u4").tobytes(), processor.decode(ids).encode()
        expected.append((key, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
    assert sorted(map(tuple, rows)) == sorted(expected)
    assert piece_bpe.token_digests(make_docs([]), model).count() == 0


class PlainAligner:
    """Walks both token lists of a text byte by byte."""

    def __init__(self, vocabulary, model):
        self.byte_level = tokenizers.Tokenizer.from_str(vocabulary)
        self.byte_level.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = token_alignment.vocabulary_bytes(vocabulary)
        self.bytes_b = piece_bpe.PieceEncoder(model).token_bytes()

    def __call__(self, text):
        raw = (" " + (text or "")).encode()
        a, b = self.byte_level.encode(" " + (text or ""), add_special_tokens=False).ids, self.pieces.encode(text or "")
        same = raw == b"".join(self.bytes_a[n] for n in a) == b"".join(self.bytes_b[n] for n in b)
        if not text or not same:
            return 0, 0, 0, {}, ""
        holders = [[at for at, n in enumerate(ids) for _ in size[n]] for ids, size in ((a, self.bytes_a), (b, self.bytes_b))]
        links = Counter((a[i], b[j]) for i, j in set(zip(*holders, strict=True)))
        groups, held = [], ([], [])
        for at, (i, j) in enumerate(zip(*holders, strict=True)):
            last = at + 1 == len(raw)
            ends = [last or side[at + 1] != side[at] for side in holders]
            for side, ids, n, end in zip(held, (a, b), (i, j), ends, strict=True):
                if end:
                    side.append(str(ids[n]))
            if all(ends):
                groups.append("|".join(",".join(side) for side in held))
                held = [], []
        return len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_fragments_compose_in_any_order(vocabulary, model, mixed_texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "RANGE_CHARS", 11)
    texts, plain = token_alignment.TextAligner(vocabulary, model), PlainAligner(vocabulary, model)
    pick, open_heads = random.Random(1), 0
    for text in filter(None, mixed_texts[:600]):
        parts = [texts.range_fragment(*part[1:]) for part in texts.ranges(text)]
        open_heads += sum(len(part[0].head[0].ids) > 1 for part in parts if part)
        while len(parts) > 1:
            at = pick.randrange(len(parts) - 1)
            parts[at : at + 2] = [token_alignment._joined(texts.aligner, parts[at : at + 2])]
        n_a, n_b, n_groups, links, digest = plain(text)
        if parts[0] is None:
            assert not n_a
            continue
        whole = texts.aligner.compose(token_alignment.BEGIN, parts[0][0])
        found = token_alignment.summary(whole, *parts[0][1:])
        assert found[:5] == (n_a, n_b, n_groups, links.total(), digest)
    assert open_heads > 100


def test_alignment_of_documents(make_docs, vocabulary, model, odd_texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "RANGE_CHARS", 900)  # the longest texts take several ranges
    plain = PlainAligner(vocabulary, model)
    texts = [*odd_texts, (90, "a▁b"), (91, "漢字。" * 500)]
    aligned = [(key, *plain(text)) for key, text in texts]
    support = Counter(pair for row in aligned for pair in row[4])
    most = Counter()
    for (a, _), docs in support.items():
        most[a] = max(most[a], docs)
    expected = [
        (
            key, n_a, n_b, n_groups, links.total() if links else 0,
            sum(times for pair, times in links.items() if support[pair] == most[pair[0]]),
            sum(times * support[pair] for pair, times in links.items()), digest,
        )
        for key, n_a, n_b, n_groups, links, digest in aligned
    ]
    found = token_alignment.alignment_strength(make_docs(texts), vocabulary, model).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert token_alignment.alignment_strength(make_docs([]), vocabulary, model).count() == 0


def plain_audit(rows):
    """The audit by its definition, term by term in Python's whole numbers."""
    groups, documents = {}, {}
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m.group().lower(), word) for word in words]
        groups.setdefault((lang or "", source or ""), Counter()).update(words)
        documents.setdefault(lang or "", Counter()).update(set(words))
    found = []
    for (lang, source), counts in groups.items():
        kept = [term for term, n in documents[lang].items() if n >= 3]

        def frequencies(counts, kept=kept):
            total = sum(counts[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (counts[term] + 1) // total for term in kept}

        p = frequencies(counts)
        q = frequencies(sum((other for (other_lang, _), other in groups.items() if other_lang == lang), Counter()))
        pairs = []
        for (other_lang, other), other_counts in groups.items():
            if other_lang == lang and other != source:
                r = frequencies(other_counts)
                pairs.append((other, sum((p[term] - r[term]) ** 2 // r[term] for term in kept)))
        terms = [(term, (p[term] - q[term]) ** 2 // q[term]) for term in kept if counts[term] and p[term] > q[term]]
        for part, items in (("pair", pairs), ("term", terms)):
            items.sort(key=lambda item: (-item[1], item[0].encode()))
            limit = 200 if part == "term" else None
            found += [(lang, source, part, *item, rank) for rank, item in enumerate(items[:limit], 1)]
    return found


def test_source_audit(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "RANGE_TERMS", 40)
    monkeypatch.setattr(source_audit, "COUNTED_TERMS", 100)
    monkeypatch.setattr(source_audit, "BLOCK_BYTES", 64)
    pick = random.Random(4)
    words = [f"{a}{b}{c}" for a in "KaÉz" for b in "eoß漢" for c in ("", "r", "Tt", "n", "s'", "1")] + ["...", "x y", "\n"]
    rows = []
    for lang, sources in (("en", ["a", "b", "c", "ä", None]), ("de", ["a", "b"]), (None, ["a"]), ("fr", ["a", "b"])):
        for source in sources:
            vocabulary = pick.sample(words, 25)
            for _ in range(pick.randint(2, 9)):
                rows.append((" ".join(pick.choice(vocabulary) for _ in range(pick.randint(0, 120))), lang, source))
    rows += [(None, "en", "silent"), ("", "xx", "a"), ("once", "xx", "b"), *rows[:5]]
    docs = spark.createDataFrame([(*row, 1, "t") for row in rows], "text string, lang string, source string, n int, term string")
    found = source_audit.audit_sources(docs).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, found)) == sorted(plain_audit(rows))
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_frequencies_of_very_large_counts():
    counts = np.array([0, 7, 3 * 10**12, 8 * 10**13])
    total = 9 * 10**13
    expected = [1 + 10**9 * (int(n) + 1) // total for n in counts]
    assert source_audit.frequencies(counts, total).tolist() == expected
