"""Operators on texts against plain versions that compare everything with everything."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from phrasescope.llm import byte_bpe, decontamination, licenses, simhash, suffix_dedup, token_files
from phrasescope.llm.license_signatures import ADDRESSES, NAMES, TEXTS
from phrasescope.llm.texts import plain_words
from phrasescope.session import fresh_table_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rank_file():
    with open(byte_bpe.tokenizer_file(byte_bpe.RANK_FILE), "rb") as file:
        return file.read()


def test_bpe_ids_equal_tiktoken(make_docs, odd_texts, rank_file):
    tiktoken = pytest.importorskip("tiktoken")
    plain = tiktoken.Encoding(
        "plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(rank_file), special_tokens={}
    )
    rows = byte_bpe.decode_texts(byte_bpe.encode_texts(make_docs(odd_texts), rank_file), rank_file).collect()
    at_once = byte_bpe.encode_texts(make_docs(odd_texts), rank_file, read_back=True).collect()
    assert sorted(at_once) == sorted(rows)
    got = sorted((r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in rows)
    assert got == sorted((n, plain.encode_ordinary(text or ""), text or "") for n, text in odd_texts)


def test_streamed_text_waits_for_whole_characters():
    data = "a漢🙂".encode()
    parts = list(byte_bpe.stream_decode(data[n : n + 1] for n in range(len(data))))
    assert "".join(parts) == "a漢🙂"
    assert set(parts) == {"", "a", "漢", "🙂"}


def test_simhash_groups_equal_all_pairs(make_docs, odd_texts):
    def bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        if not words:
            return 0
        shingles = [" ".join(words[n : n + 3]) for n in range(len(words) - 2)] or [" ".join(words)]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [(n, bits(text)) for n, text in odd_texts]
    group = {n: n for n, _ in prints}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    rows = simhash.simhash_groups(make_docs(odd_texts)).collect()
    assert sorted((r.doc_id, r.print % (1 << 64), r.component_id) for r in rows) == sorted(
        (n, value, group[n]) for n, value in prints
    )


def test_documents_without_id_are_kept_once_per_group(spark):
    texts = ["the knee hurts", "an arm and a bone", "rest for the joint", "more of the same"]
    rows = [(None, texts[0], "a"), (None, texts[0], "b"), (None, texts[1], "a"), (None, texts[1], "a"),
            (5, texts[1], "c"), (3, texts[2], "a"), (4, texts[2], "a"), (3, texts[3], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [(row.doc_id, row.text) for row in simhash.keep_one_per_group(docs).collect()]
    assert sorted(kept, key=str) == [(3, texts[3]), (3, texts[2]), (5, texts[1]), (None, texts[0])]


def test_golay_keys_meet_for_every_pair_of_two_wrong_bits():
    golay, pick = simhash.GolayKeys(), np.random.default_rng(1)
    words = pick.integers(0, 1 << 23, 300)
    near = [set(row[row >= 0]) for row in golay.near(words)]
    for _ in range(50):
        flips = [(1 << pick.integers(23)) ^ (1 << pick.integers(23)) for _ in words]
        other = golay.near(words ^ np.array(flips))
        assert all(a & set(b) for a, b in zip(near, other, strict=True))
    assert max(map(len, near)) == 6


def test_repeated_passages_equal_a_count_of_all_passages(make_docs, odd_texts):
    texts = [(n, (text or "").encode()) for n, text in odd_texts]
    seen = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = []
    for n, text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        expected.append((n, bytes(b for b, gone in zip(text, covered, strict=True) if not gone)))
    rows = suffix_dedup.remove_repeats(make_docs(odd_texts)).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in rows) == sorted(expected)


def test_frequent_leads_are_settled_in_shares(make_docs, odd_texts, monkeypatch):
    docs = make_docs(odd_texts)
    whole = sorted((r.doc_id, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect())
    monkeypatch.setattr(suffix_dedup, "STRETCHES_PER_SHARE", 1)
    assert sorted((r.doc_id, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()) == whole


@pytest.mark.parametrize("most_sent", [decontamination.MOST_SENT, 0])
def test_benchmark_windows_of_odd_items(spark, make_docs, monkeypatch, most_sent):
    monkeypatch.setattr(decontamination, "MOST_SENT", most_sent)
    item = "One two three, four five six seven eight nine ten eleven twelve"
    items = [(1, item), (2, "short item"), (3, None), (4, "!"), (1, item)]
    texts = [(1, f"x {item.upper()} y"), (2, "a short item b"), (3, item[:40]), (4, None), (5, ""), (6, f"{item} {item}")]
    docs = make_docs([*texts, texts[0]])
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.item_ids) for r in found.collect())
    first = (1, 14, [(1, 13)], ["1"])
    assert got == [first, first, (2, 4, [(1, 3)], ["2"]), (3, len(WORD.findall(lower(item[:40]))), [], []),
                   (4, 0, [], []), (5, 0, [], []), (6, 24, [(0, 24)], ["1"])]


@pytest.mark.parametrize("table_bits", [decontamination.TABLE_BITS, 3])
def test_benchmark_windows_equal_a_scan(spark, make_docs, table_bits):
    # With few table entries nearly every window passes them, and the join alone decides.
    draw = random.Random(11)
    words = ["a", "B", "c", "é", "漢", "7"]

    def text(n):
        return "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "--"]) for _ in range(n))

    items = [(n, text(draw.choice([0, 1, 3, 5, 9, 10, 11, 25]))) for n in range(12)]
    texts = [(n, text(draw.randint(0, 60))) for n in range(40)]
    texts += [(n + 100, f"{text(5)}{item}{text(5)}{item}") for n, item in items] + [(200, None), (201, texts[5][1])]
    expected = {}
    for key, whole in texts:
        own, covered, inside = WORD.findall(lower(whole or "")), set(), set()
        for number, item in items:
            wanted = WORD.findall(lower(item))
            size = min(10, len(wanted))
            for at in range(len(wanted) - size + 1 if wanted else 0):
                for begin in range(len(own) - size + 1):
                    if own[begin : begin + size] == wanted[at : at + size]:
                        covered.update(range(begin, begin + size))
                        inside.add(str(number))
        digest = hashlib.sha256(",".join(sorted(inside)).encode()).hexdigest()
        expected[key] = (len(own), len(covered), len(inside), digest, bool(covered))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(make_docs(texts), benchmark, table_bits)
    assert {row.doc_id: tuple(row)[1:] for row in found.collect()} == expected


def test_license_rules_and_base_phrases(make_docs):
    texts = [(1, "Licensed under CC BY-NC 4.0."), (2, "the GNU General Public License, version 3"), (3, None),
             (4, "All rights reserved. ALL RIGHTS RESERVED"), (5, "released under the MIT License"), (6, "mit mir")]
    rows = {r.doc_id: r for r in licenses.scan_licenses(make_docs(texts)).collect()}
    assert [b.label for b in rows[1].base] == ["cc-by"] and [f.label for f in rows[1].found] == ["CC-BY-NC"]
    assert [(b.word, b.label) for b in rows[2].base] == [(2, "gpl")]
    assert [b.word for b in rows[4].base] == [0, 3]
    assert [f.label for f in rows[5].found] == ["MIT"]
    assert not rows[6].found and rows[3].n_words == 0


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including the rights to use, copy and
sell copies of the Software, and to permit persons to whom the Software is furnished to do so"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in
binary form must reproduce the above copyright notice. """


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (f"{MIT_TEXT}, subject to the following conditions:", {"MIT"}),
        (f'{MIT_TEXT}. THE SOFTWARE IS PROVIDED "AS IS"', {"MIT-0"}),
        (BSD_TEXT, {"BSD"}),
        (f"{BSD_TEXT} THIS SOFTWARE IS PROVIDED BY", {"BSD-2-Clause"}),
        (f"{BSD_TEXT} 3. Neither the name may be used to endorse or promote products derived from this software "
         f"without permission. THIS SOFTWARE IS PROVIDED BY X. {BSD_TEXT} THIS SOFTWARE IS PROVIDED BY",
         {"BSD-3-Clause", "BSD-2-Clause"}),
        ("licensed under LGPLv3", {"LGPL-3.0"}),
        ("licensed under the AGPLv3 license", {"AGPL-3.0"}),
        ("released under MPLv2", {"MPL-2.0"}),
        ("licensed under the EUPLv1.2", {"EUPL-1.2"}),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"CC-BY"}),
        ("licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License", {"CC-BY-NC-ND"}),
        ("Mozilla Public License Version 2.0", {"MPL-2.0"}),
        ("redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
         "Free Software Foundation, either version 3 of the License", {"AGPL-3.0"}),
        ("under the terms of the GNU Lesser General Public Licence as published by the Free Software Foundation; either "
         "version 2.1 of the License", {"LGPL-2.1"}),
        ("https://creativecommons.org/licenses/by-sa/4.0/", {"CC-BY-SA"}),
        ("permission to speak about an apache, a boost and common copyright", set()),
    ],
)
def test_licence_texts_headings_and_headers(text, labels):
    assert {found[2] for found in licenses.detect(plain_words(text.encode()), licenses.signature_rules())} == labels


def test_written_licence_rules_can_run():
    for label, keyword, pattern in (*TEXTS, *ADDRESSES, *NAMES):
        words = re.sub(r"\(\?!(.*?)\)", "", pattern)
        while "(?:" in words:
            words, before = re.sub(r"\(\?:([^()]*)\)(\?|\{0,400\}\?)?", lambda m: "" if m[2] else m[1], words), words
            assert words != before
        words = set(re.split(r"[^a-z0-9]+", re.sub("licenses[?]", "license", words.replace("@", " "))))
        assert keyword in words, (label, keyword)
        assert not licenses.LICENSING_WORDS.isdisjoint(word.encode() for word in words), (label, pattern)


def test_token_files_read_back_as_written(spark, make_docs, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = byte_bpe.tokenizer_file(token_files.VOCABULARY_FILE)
    plain = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        blocks = token_files.write_token_files(make_docs(odd_texts), file.read(), fresh_table_path(spark, "ids"))
    whole = token_files.read_documents(blocks, lambda ids: ids.astype("<u4").tobytes(), "ids binary").collect()
    asked = [(r.doc_id, a, b) for r in whole for a, b in ((0, 5), (3, 3), (r.n_tokens // 2, r.n_tokens + 9))]
    texts_by_id = {}
    for row in whole:
        texts_by_id.setdefault(row.doc_id, set()).add(bytes(row.ids))
    parts = token_files.read_ranges(blocks, spark.createDataFrame(asked, "doc_id long, begin long, end long")).collect()
    assert {(r.doc_id, r.begin, r.end) for r in parts} == set(asked)
    assert all(bytes(r.token_ids) in {ids[4 * r.begin : 4 * r.end] for ids in texts_by_id[r.doc_id]} for r in parts)
    rows = token_files.read_documents(blocks, token_files.ids_checksum, "ids_crc32 long").collect()
    start, expected = 0, []
    for n, text in sorted(odd_texts, key=lambda row: row[0]):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((n, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in rows) == expected


def test_grammar_compression_can_be_undone():
    pick = np.random.default_rng(2)
    ids = np.concatenate([pick.integers(0, 6, 30_000), np.full(5_000, 3)])
    starts = np.sort(pick.choice(len(ids), 40, replace=False))
    starts[0] = 0
    rules, sizes, symbols, offsets = token_files.compress(ids, starts)
    assert len(symbols) < len(ids) / 2 and len(rules) == len(sizes)
    ends = [*offsets[1:], len(symbols)]
    parts = [token_files.expand(symbols[a:b], rules) for a, b in zip(offsets, ends, strict=True)]
    assert all((a == b).all() for a, b in zip(parts, np.split(ids, starts[1:]), strict=True))


def test_empty_tables_give_no_rows(make_docs, rank_file):
    none = make_docs([(1, "x")]).where("doc_id > 1")
    assert byte_bpe.token_digests(none, rank_file).count() == 0
    assert simhash.simhash_groups(none).count() == 0
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0


def test_digest_of_no_items(make_docs, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    row = decontamination.contamination(make_docs([(1, "a b")]), items).first()
    assert (row.n_hit, row.contaminated, row.items_sha256) == (0, False, hashlib.sha256(b"").hexdigest())


def test_groups_of_many_links(spark):
    from phrasescope.llm.components import connected_components

    chain = [(n, n + 1) for n in range(0, 60)] + [(100, n) for n in range(101, 160)]
    roots = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    groups = defaultdict(set)
    for row in roots:
        groups[row.root].add(row.node)
    assert groups == {0: set(range(61)), 100: set(range(100, 160))}
