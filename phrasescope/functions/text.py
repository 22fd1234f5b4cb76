"""Column expressions for text: normalisation, tokens and phrase strings.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes used by normalisation: every Unicode punctuation character
# (general category P), and a run of ASCII white space (space, tab, line feed,
# vertical tab, form feed, carriage return). U+00A0 is not white space here.
PUNCTUATION = r"\p{P}"
WHITESPACE_RUN = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Lowercase, delete punctuation (not replace it), collapse white-space runs to one space.

    No trimming: a leading blank run becomes one leading space. Null text
    becomes the empty string.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.regexp_replace(F.regexp_replace(lowered, PUNCTUATION, ""), WHITESPACE_RUN, " ")


def tokenize(text: Column | str) -> Column:
    """The word tokens of a text: its normalised form split at spaces, empty pieces dropped.

    Splitting the lowercased, punctuation-free text at white-space runs gives the
    same tokens as collapsing the runs first, with one regular-expression pass fewer.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.array_remove(F.split(F.regexp_replace(lowered, PUNCTUATION, ""), WHITESPACE_RUN), "")


def next_tokens(tokens: Column | str) -> Column:
    """The tokens shifted by one, so that zipping with ``tokens`` pairs each token with its successor."""
    t = _col(tokens)
    return F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0)))


def phrase(w1: Column | str, w2: Column | str) -> Column:
    """The text of a bigram: its two words joined by one space."""
    return F.concat_ws(" ", _col(w1), _col(w2))


def normalize_tag(tag: Column | str) -> Column:
    """An editor tag compared with phrases: trimmed, lowercased, inner blank runs collapsed."""
    return F.regexp_replace(F.lower(F.trim(_col(tag))), r"\s+", " ")


def normalize_label(value: Column | str) -> Column:
    """A crawl keyword or language code as a label: trimmed and lowercased, null stays null."""
    return F.lower(F.trim(_col(value)))
