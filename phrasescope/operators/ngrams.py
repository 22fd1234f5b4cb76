"""Token rows, n-gram occurrences and their counts.

A corpus is any DataFrame with a ``tokens`` array column plus optional key
columns. One generator pass turns each row into one output row per token,
carrying the token and its successor in the same row; unigrams are those
tokens and bigrams the (token, successor) pairs. Bigrams are formed before stop
words are removed, so ``a STOP b`` yields no ``(a, b)``, and never cross rows.

Counting is a ``groupBy`` over the keys and the n-gram. When the input is
already hash-partitioned by the keys (a page table after de-duplication by id)
the counts need no further shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from phrasescope.functions.text import next_tokens, tokenize
from phrasescope.operators.matching import PhraseIndex
from phrasescope.sources.stopwords import StopWords

#: Texts whose phrases are counted at a time.
TEXTS_AT_ONCE = 256


def with_tokens(df: DataFrame, text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """Add the token array of ``text_col``."""
    return df.withColumn(tokens_col, tokenize(text_col))


def token_rows(df: DataFrame, keys: Sequence[str] = (), tokens_col: str = "tokens") -> DataFrame:
    """One row per token occurrence: ``keys..., pos, word, next_word``.

    ``pos`` is 1-based; ``next_word`` is the following token of the same row,
    null for the last one.
    """
    keys = list(keys)
    staged = df.select(*keys, F.col(tokens_col).alias("word"), next_tokens(tokens_col).alias("next_word"))
    exploded = staged.select(*keys, F.posexplode(F.arrays_zip("word", "next_word")).alias("p", "z"))
    return exploded.select(
        *keys,
        (F.col("p") + 1).alias("pos"),
        F.col("z.word").alias("word"),
        F.col("z.next_word").alias("next_word"),
    )


def unigram_occurrences(rows: DataFrame, keys: Sequence[str], stop: StopWords | None) -> DataFrame:
    """Content-word occurrences ``keys..., word`` of token rows."""
    out = rows.select(*keys, "word")
    return stop.keep(out, "word") if stop is not None else out


def bigram_occurrences(rows: DataFrame, keys: Sequence[str], stop: StopWords | None) -> DataFrame:
    """Candidate-phrase occurrences ``keys..., w1, w2``: adjacent pairs with no stop word."""
    out = rows.where(F.col("next_word").isNotNull()).select(
        *keys, F.col("word").alias("w1"), F.col("next_word").alias("w2")
    )
    return stop.keep(out, "w1", "w2") if stop is not None else out


def count_unigrams(
    corpus: DataFrame, keys: Sequence[str] = (), stop: StopWords | None = None, tokens_col: str = "tokens"
) -> DataFrame:
    """Word frequencies ``keys..., word, n`` of a tokenized corpus, stop words removed."""
    keys = list(keys)
    occ = unigram_occurrences(token_rows(corpus, keys, tokens_col), keys, stop)
    return occ.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def count_bigrams(
    corpus: DataFrame, keys: Sequence[str] = (), stop: StopWords | None = None, tokens_col: str = "tokens"
) -> DataFrame:
    """Bigram frequencies ``keys..., w1, w2, n`` of a tokenized corpus, stop words removed."""
    keys = list(keys)
    occ = bigram_occurrences(token_rows(corpus, keys, tokens_col), keys, stop)
    return occ.groupBy(*keys, "w1", "w2").agg(F.count(F.lit(1)).alias("n"))


def content_tokens(tokens: Column | str, is_stop: Callable[[Column], Column]) -> Column:
    """The token array with null in place of every stop word."""
    return F.transform(tokens, lambda w: F.when(~is_stop(w), w))


def text_vocabulary(content: Column | str) -> Column:
    """The distinct words and phrases of one text's content tokens; a phrase is its two words with a space between."""
    pairs = F.zip_with(content, next_tokens(content), lambda w1, w2: F.concat(w1, F.lit(" "), w2))
    return F.array_compact(F.array_distinct(F.concat(content, pairs)))


def text_phrases(texts: DataFrame, carried: Sequence[str], content: str) -> DataFrame:
    """Every distinct phrase of every text, with counts that are taken within the text's row.

    ``content`` is an array of content tokens (null: a stop word). A row has the columns
    ``carried``, the phrase ``w1, w2``, its count ``n`` and those of its words ``w1_fg, w2_fg``,
    and the text's totals: ``n1`` words, ``m1`` distinct ones, ``n2`` phrases, ``m2`` distinct ones.
    Texts are counted a few at a time, so nothing is sorted or moved, however large the table is.
    """
    return _phrase_rows(texts, carried, [content], _count_phrases)


def substring_phrases(
    texts: DataFrame, carried: Sequence[str], content: str, raw: str, shared: Sequence[tuple[str, str]]
) -> DataFrame:
    """The phrases that are substrings of each raw text, of its own ones and the ``shared`` ones.

    The columns are those of :func:`text_phrases`; counts are 0 for what the tokens don't have.
    """
    index = PhraseIndex(shared)

    def count(contents: pa.ListArray, raws: pa.StringArray) -> list[pa.Array]:
        rows = []
        for at, (tokens, text) in enumerate(zip(contents.to_pylist(), raws.to_pylist(), strict=True)):
            if text is None or tokens is None:
                continue
            words = Counter(word for word in tokens if word is not None)
            pairs = Counter((w1, w2) for w1, w2 in zip(tokens, tokens[1:]) if w1 is not None and w2 is not None)
            totals = words.total(), len(words), pairs.total(), len(pairs)
            for w1, w2 in PhraseIndex(pairs).found_in(text) | index.found_in(text):
                rows.append((at, w1, w2, pairs[w1, w2], words[w1], words[w2], *totals))
        types = [pa.int64(), pa.string(), pa.string(), *[pa.int64()] * 7]
        return [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * len(types), types)]

    return _phrase_rows(texts, carried, [content, raw], count)


def _phrase_rows(
    texts: DataFrame, carried: Sequence[str], read: Sequence[str], count: Callable[..., list[pa.Array]]
) -> DataFrame:
    """Phrases with their counts, as ``count`` finds them in the columns ``read`` of a few texts at a time."""
    rows = texts.select(*carried, *read)
    counts = [T.StructField(name, T.LongType()) for name in ("n", "w1_fg", "w2_fg", "n1", "m1", "n2", "m2")]
    words = [T.StructField(name, T.StringType()) for name in ("w1", "w2")]
    schema = T.StructType([*rows.schema.fields[: len(carried)], *words, *counts])
    arrow, kept = to_arrow_schema(schema), len(carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                at, *found = count(*part.columns[kept:])
                columns = [*(column.take(at) for column in part.columns[:kept]), *found]
                yield pa.RecordBatch.from_arrays(
                    [column.cast(field.type) for column, field in zip(columns, arrow, strict=True)], schema=arrow
                )

    return rows.mapInArrow(run, schema)


def _count_phrases(texts: pa.ListArray) -> list[pa.Array]:
    """The text each phrase is from, and the columns that :func:`text_phrases` adds."""
    coded = texts.flatten().dictionary_encode()
    word = coded.indices.fill_null(-1).to_numpy().astype(np.int64)
    text = pc.list_parent_indices(texts).to_numpy()
    size, total = max(1, len(coded.dictionary)), len(texts)
    kept = word >= 0
    words, word_counts = np.unique(text[kept] * size + word[kept], return_counts=True)
    paired = np.flatnonzero(kept[:-1] & kept[1:] & (text[:-1] == text[1:]))
    pairs, n = np.unique((text[paired] * size + word[paired]) * size + word[paired + 1], return_counts=True)
    first, w2 = pairs // size, pairs % size
    at, w1 = first // size, first % size
    second = np.searchsorted(words, at * size + w2)
    found = [coded.dictionary.take(pa.array(w1)), coded.dictionary.take(pa.array(w2))]
    found += [pa.array(n), pa.array(word_counts[np.searchsorted(words, first)]), pa.array(word_counts[second])]
    totals = [np.bincount(of, minlength=total)[at] for of in (text[kept], words // size, text[paired], at)]
    return [pa.array(at), *found, *map(pa.array, totals)]


def merge_counts(counts: DataFrame, keys: Sequence[str], ngram_cols: Sequence[str]) -> DataFrame:
    """Sum per-row counts ``keys..., ngram..., n`` up to ``keys``."""
    return counts.groupBy(*keys, *ngram_cols).agg(F.sum("n").cast("long").alias("n"))
