"""Finding licences in texts with ordered signature rules.

Rules are patterns over a text's words. Some are written out: passages of the licences'
own texts, headers, addresses and full names. Others are made from a table of licences and
a table of the ways in which texts name a licence. A rule only runs if the text holds
the rule's keyword and some word about licensing. Where detections overlap, rules that
stand first win: a detection inside the words of an earlier rule's detection is dropped.
Three base phrases are looked up by themselves and always count.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.llm.license_signatures import ADDRESSES, NAMES, TEXTS
from phrasescope.llm.texts import load_table, map_rows, plain_words, text_bytes

#: Phrases that always count, with their labels and the word to look for first.
BASE_PHRASES = (
    ("cc by", "cc-by", 0),
    ("general public license", "gpl", 2),
    ("all rights reserved", "reserved", 2),
)

CC_VERSION = "(?: [1-4] [05])?(?: international| unported| generic)?"

#: SPDX identifier, keyword, and the name as a pattern over lower-case words.
LICENCES = (
    ("AGPL-3.0", "affero", r"(?:gnu )?affero general public licen[cs]e(?: v(?:ersion)?)?(?: ?3(?: 0)?)?"),
    ("AGPL-3.0", "agpl", r"(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("LGPL-2.1", "lesser", r"(?:gnu )?lesser general public licen[cs]e(?: v(?:ersion)?)? ?2 1"),
    ("LGPL-3.0", "lesser", r"(?:gnu )?lesser general public licen[cs]e(?:(?: v(?:ersion)?)? ?3(?: 0)?)?"),
    ("LGPL-2.1", "lgpl", r"(?:gnu )?lgpl ?v?2 1"),
    ("LGPL-3.0", "lgpl", r"(?:gnu )?lgpl(?: ?v?3(?: 0)?)?"),
    ("GPL-2.0", "general", r"(?:gnu )?general public licen[cs]e(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("GPL-3.0", "general", r"(?:gnu )?general public licen[cs]e(?: v(?:ersion)?)? ?3(?: 0)?"),
    ("GPL", "general", r"(?:gnu )?general public licen[cs]e"),
    ("GPL-2.0", "gplv2", r"(?:gnu )?gplv2(?: 0)?"),
    ("GPL-3.0", "gplv3", r"(?:gnu )?gplv3(?: 0)?"),
    ("GPL-2.0", "gpl", r"(?:gnu )?gpl v? ?2(?: 0)?"),
    ("GPL-3.0", "gpl", r"(?:gnu )?gpl v? ?3(?: 0)?"),
    ("GPL", "gpl", r"(?:gnu )?gpl"),
    ("GFDL-1.3", "documentation", r"(?:gnu )?free documentation licen[cs]e(?:(?: v(?:ersion)?)? ?1 3)?"),
    ("Apache-1.1", "apache", r"apache(?: software)?(?: licen[cs]e)?(?: v(?:ersion)?)? ?1 1"),
    ("Apache-2.0", "apache", r"apache(?: software)?(?: licen[cs]e)?(?:(?: v(?:ersion)?)? ?2(?: 0)?)?"),
    ("MIT", "mit", r"mit(?: x11)?"),
    ("MIT", "expat", r"expat"),
    ("MIT-0", "mit", r"mit(?: licen[cs]e)? no attribution"),
    ("X11", "x11", r"x11"),
    ("BSD-2-Clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)"),
    ("BSD-3-Clause", "bsd", r"(?:(?:new|modified|revised) bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("BSD-4-Clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)"),
    ("0BSD", "0bsd", r"0bsd"),
    ("BSD", "bsd", r"bsd"),
    ("ISC", "isc", r"isc"),
    ("Zlib", "zlib", r"zlib(?: libpng)?"),
    ("MPL-1.1", "mozilla", r"mozilla public licen[cs]e(?: v(?:ersion)?)? ?1 1"),
    ("MPL-2.0", "mozilla", r"mozilla public licen[cs]e(?:(?: v(?:ersion)?)? ?2(?: 0)?)?"),
    ("MPL-2.0", "mpl", r"mpl(?: ?v?2(?: 0)?)?"),
    ("EPL-1.0", "eclipse", r"eclipse public licen[cs]e(?: v(?:ersion)?)? ?1(?: 0)?"),
    ("EPL-2.0", "eclipse", r"eclipse public licen[cs]e(?:(?: v(?:ersion)?)? ?2(?: 0)?)?"),
    ("EUPL-1.2", "eupl", r"eupl(?: ?v?1 2)?"),
    ("EUPL-1.2", "european", r"european union public licen[cs]e(?:(?: v(?:ersion)?)? ?1 2)?"),
    ("CDDL-1.0", "cddl", r"cddl(?: ?v?1 0)?"),
    ("CDDL-1.0", "common", r"common development and distribution licen[cs]e(?: ?1 0)?"),
    ("BSL-1.0", "boost", r"boost(?: software)?(?: licen[cs]e)?(?: 1 0)?"),
    ("Artistic-2.0", "artistic", r"artistic(?: licen[cs]e)?(?: 2 0)?"),
    ("Unlicense", "unlicense", r"unlicense"),
    ("WTFPL", "wtfpl", r"wtfpl"),
    ("OFL-1.1", "font", r"(?:sil )?open font licen[cs]e(?: ?1 1)?"),
    ("PSF-2.0", "python", r"python software foundation(?: licen[cs]e)?(?: 2 0)?"),
    ("PostgreSQL", "postgresql", r"postgresql"),
    ("OpenSSL", "openssl", r"openssl"),
    ("PHP-3.01", "php", r"php(?: licen[cs]e)?(?: 3 01)?"),
    ("MS-PL", "microsoft", r"microsoft public"),
    ("ODbL-1.0", "database", r"open database licen[cs]e(?: 1 0)?"),
    ("ODC-By-1.0", "odc", r"odc by(?: 1 0)?"),
    ("CC0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?"),
    ("CC-BY-NC-SA", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("CC-BY-NC-ND", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("CC-BY-NC", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("CC-BY-SA", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("CC-BY-ND", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("CC-BY", "cc", r"cc by(?: [1-4] [05])?"),
    ("CC-BY-NC-SA", "commons", rf"creative commons attribution non ?commercial share ?alike{CC_VERSION}"),
    ("CC-BY-NC-ND", "commons", rf"creative commons attribution non ?commercial no ?deriv(?:ative)?s{CC_VERSION}"),
    ("CC-BY-NC", "commons", rf"creative commons attribution non ?commercial{CC_VERSION}"),
    ("CC-BY-SA", "commons", rf"creative commons attribution share ?alike{CC_VERSION}"),
    ("CC-BY-ND", "commons", rf"creative commons attribution no ?deriv(?:ative)?s{CC_VERSION}"),
    ("CC-BY", "commons", rf"creative commons attribution{CC_VERSION}"),
)

#: Ways to name a licence, the surest first, with how sure each is.
NAMINGS = (
    (r"spdx licen[cs]e identifier {name}", 1.0),
    (r"licen[cs]ed under (?:the |an? )?(?:terms of (?:the |an? )?)?{name}(?: licen[cs]e)?", 1.0),
    (r"(?:released|distributed|published|available|provided|made available) under (?:the |an? )?"
     r"(?:terms of (?:the |an? )?)?{name}(?: licen[cs]e)?", 0.95),
    (r"subject to (?:the )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)?", 0.9),
    (r"{name} licen[cs]e", 0.8),
    (r"licen[cs]e {name}", 0.7),
)

#: Every match of a rule holds one of these.
LICENSING_WORDS = frozenset(
    b"license licence licensed licenced licenses licences released distributed published available provided subject spdx "
    b"permission permitted redistributions misrepresented distribute copyright copyrighted licensee licensor "
    b"commons creativecommons affirmer deed stuff jpeg".split()
)

_ATTACHED_VERSION = re.compile(rb"v?[0-9]+$")


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    score: float


def written_rule(label: str, keyword: str, words: str, score: float) -> Rule:
    """A rule for a row of the signature tables."""
    words = words.replace("@", "(?: v(?:ersion)?)? ?").replace("license", "licen[cs]e")
    return Rule(label, keyword.encode(), re.compile(rf"(?<= ){words}(?= )".encode()), score)


def signature_rules() -> list[Rule]:
    """All rules, in order of priority: the surest first, then longer names before their parts."""
    named = [
        Rule(label, keyword.encode(), re.compile(rf"(?<= ){naming.format(name=name)}(?= )".encode()), score)
        for naming, score in NAMINGS
        for label, keyword, name in LICENCES
    ]
    return [
        *(written_rule(*row, 1.0) for row in TEXTS),
        *named,
        *(written_rule(*row, 0.9) for row in ADDRESSES),
        *(written_rule(*row, 0.7) for row in NAMES),
    ]


def detect(words: list[bytes], rules: list[Rule]) -> list[tuple[int, int, str, float]]:
    """Detections that no earlier or longer one contains: first word, end, label and score."""
    if LICENSING_WORDS.isdisjoint(words):
        return []
    # A short name may have its version attached, as in "lgplv3".
    distinct = set(words)
    distinct |= {_ATTACHED_VERSION.sub(b"", word) for word in distinct if word[-1:].isdigit()}
    present = {rule.keyword for rule in rules}.intersection(distinct)
    if not present:
        return []
    text = b" " + b" ".join(words) + b" "
    kept: list[tuple[int, int, str, float]] = []
    for rule in rules:
        if rule.keyword in present:
            for match in rule.pattern.finditer(text):
                begin, end = match.span()
                inside = [old for old in kept if old[0] < end and begin < old[1]]
                if any(old[0] <= begin and end <= old[1] for old in inside):
                    continue
                kept = [old for old in kept if not (begin <= old[0] and old[1] <= end)]
                kept.append((begin, end, rule.label, rule.score))
    return sorted((text.count(b" ", 0, a) - 1, text.count(b" ", 0, b), label, score) for a, b, label, score in kept)


def base_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Starts and labels of all base phrases."""
    found = []
    for phrase, label, sought in BASE_PHRASES:
        parts = phrase.encode().split()
        at = -1
        while True:
            try:
                at = words.index(parts[sought], at + 1)
            except ValueError:
                break
            if at >= sought and words[at - sought : at - sought + len(parts)] == parts:
                found.append((at - sought, label))
    return sorted(found)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in every whole text.

    Returns ``id_col``, ``n_words``, ``base`` (places of base phrases: ``word``,
    ``label``) and ``found`` (detections of the rules: ``begin``, ``end``, ``label``,
    ``score``). Null texts have no words.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def start():
        rules = signature_rules()

        def scan(key, text):
            words = plain_words(text)
            base = [{"word": word, "label": label} for word, label in base_places(words)]
            found = [dict(zip(("begin", "end", "label", "score"), item)) for item in detect(words, rules)]
            return ((key, len(words), base, found),)

        return scan

    schema = (
        f"`{id_col}` {kind}, n_words long, base array<struct<word: long, label: string>>, "
        "found array<struct<begin: long, end: long, label: string, score: double>>"
    )
    return map_rows(docs.select(id_col, text_bytes(text_col)), start, schema)


def document_licenses_table(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document. A base phrase alone scores 0.5."""
    found = scan_licenses(load_table(spark, folder, "documents"))
    base_score = F.when(F.size("base") > 0, F.lit(0.5)).otherwise(F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base.label", "found.label")), ",").alias("labels"),
        F.greatest(base_score, F.coalesce(F.array_max("found.score"), F.lit(0.0))).alias("score"),
    )
