"""Phrases as they stand in the raw text of pages: where, and in which spellings.

Counting works on tokens, which are lowercased and lack punctuation. Here every raw text is
cut into one piece for each token: the blanks and punctuation before it, then the characters
up to the next blank. Pieces lie end to end, so the raw form of a phrase is its two pieces
without the outer marks, and no position has to be searched for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasescope.functions.text import PUNCTUATION, WHITESPACE_RUN, next_tokens, phrase, tokenize
from phrasescope.operators.ngrams import TEXTS_AT_ONCE, content_tokens
from phrasescope.operators.ranking import top_k_per_group
from phrasescope.options import DEFAULT
from phrasescope.plans.common import stop_words
from phrasescope.plans.pages import explain_page_scores
from phrasescope.session import fresh_table_path, write_table
from phrasescope.sources.stopwords import StopWords
from phrasescope.sources.tables import distinct_by_key, read_table

#: Each match begins where the last one ended, so a long run of marks is read once.
PIECE = r"\G[\s\p{P}]*+[^\s\p{P}]\S*"
LEADING_MARKS = r"^[\s\p{P}]+"
UP_TO_LAST_LETTER = r"(?s)^.*\P{P}"


def _token(piece: str) -> Column:
    """The token of a piece, as :func:`phrasescope.functions.text.tokenize` gives it."""
    return F.regexp_replace(F.regexp_replace(F.lower(piece), PUNCTUATION, ""), WHITESPACE_RUN, "")


def _without_marks(raw: Column | str) -> Column:
    return F.regexp_extract(F.regexp_replace(raw, LEADING_MARKS, ""), UP_TO_LAST_LETTER, 0)


def token_pieces(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per token: ``keys..., pos, piece, next_piece, w1, w2``; the last token has no next one."""
    pieces = texts.select(*keys, F.regexp_extract_all(text_col, F.lit(PIECE), F.lit(0)).alias("piece"))
    pairs = pieces.select(*keys, F.posexplode(F.arrays_zip("piece", next_tokens("piece").alias("next_piece"))).alias("pos", "pair"))
    rows = pairs.select(*keys, "pos", F.col("pair.piece").alias("piece"), F.col("pair.next_piece").alias("next_piece"))
    return rows.select("*", _token("piece").alias("w1"), _token("next_piece").alias("w2"))


def _page_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_pieces(distinct_by_key(read_table(spark, tables_dir, "crawl_pages").select("id", "text"), "id"), ["id"])


def locate_phrases(pieces: DataFrame, phrases: DataFrame, key: str = "id") -> DataFrame:
    """Where the ``phrases`` of each text stand: their columns, ``start_pos``, ``end_pos`` and the raw ``snippet``.

    ``phrases`` has columns ``key`` and ``phrase``. Positions count characters from 0, and
    the end is exclusive. Overlapping occurrences each give a row.
    """
    # The running sum reads a text's pieces in order and spills, however long the text is.
    before = F.sum(F.length("piece")).over(Window.partitionBy(key).orderBy("pos")) - F.length("piece")
    placed = pieces.select(key, "piece", "next_piece", phrase("w1", "w2").alias("phrase"), before.alias("before"))
    # A text's phrases come to it as one list, so that its pieces stay where they are.
    others = [name for name in phrases.columns if name != key]
    wanted = phrases.groupBy(key).agg(F.collect_list(F.struct(*others)).alias("wanted"))
    found = placed.where("next_piece IS NOT NULL").withColumnRenamed("phrase", "here").join(wanted, key)
    same = F.filter("wanted", lambda one: one["phrase"] == F.col("here"))
    found = found.select(key, "piece", "next_piece", "before", F.inline(same))
    start = F.col("before") + F.length(F.regexp_extract("piece", LEADING_MARKS, 0))
    snippet = _without_marks(F.concat("piece", "next_piece"))
    found = found.select(*phrases.columns, start.cast("int").alias("start_pos"), snippet.alias("snippet"))
    return found.withColumn("end_pos", F.col("start_pos") + F.length("snippet"))


def highlight_page_phrases(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Every place where one of a page's ``k`` most distinctive phrases stands in its raw text."""
    order = [F.desc(F.round("score", 12)), F.asc("phrase")]
    top = top_k_per_group(explain_page_scores(spark, tables_dir).select("id", "phrase", "score"), ["id"], k, order)
    found = locate_phrases(_page_pieces(spark, tables_dir), top.select("id", "phrase", F.col("rank").cast("int").alias("rank")))
    return found.select("id", "rank", "phrase", "start_pos", "end_pos", "snippet")


def spelling_counts(texts: DataFrame, stop: StopWords) -> DataFrame:
    """How ``texts`` write their words and phrases: ``phrase, spelling``, ``n`` times on so many ``pages``.

    A ``phrase`` without a space is a single word. A spelling reaches from the first to the last
    character that is no mark, each run of blanks in it being one space. Spellings are counted a
    few texts at a time, so a row may be one of several to add up.
    """
    tokens, is_stop = tokenize("text"), stop.test()
    marks = F.regexp_replace("text", r"\P{P}+", "")
    content = content_tokens(tokens, is_stop) if is_stop else tokens
    cut = texts.where("text IS NOT NULL").select(content.alias("tokens"), "text", marks.alias("marks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                yield from _count_spellings(*batch.slice(begin, TEXTS_AT_ONCE).columns)

    counts = cut.mapInArrow(run, "phrase string, spelling string, n long, pages long")
    if is_stop:
        return counts
    # Stop words that are too many for a condition are joined.
    ends = [F.substring_index("phrase", " ", n).alias(name) for name, n in (("w1", 1), ("w2", -1))]
    return stop.keep(counts.select("*", *ends), "w1", "w2").drop("w1", "w2")


def _count_spellings(tokens: pa.ListArray, texts: pa.StringArray, marks: pa.StringArray) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`spelling_counts` for a few texts, single words first."""
    marks = "".join(set("".join(marks.to_pylist())))
    # Bytes are split at ASCII blanks alone, as tokens are.
    split = [text.encode().split() for text in texts.to_pylist()]
    chunks = pa.array([chunk for text in split for chunk in text], pa.binary()).dictionary_encode()
    code = chunks.indices.to_numpy().astype(np.int64)
    plain = [chunk.decode() for chunk in chunks.dictionary.to_pylist()]
    bare = pa.array([chunk.strip(marks) for chunk in plain], pa.string())
    # Every chunk that isn't all marks holds one token.
    place = np.flatnonzero((pc.utf8_length(bare).to_numpy() > 0)[code])
    code, skipped = code[place], np.diff(place, append=0) != 1
    text, word = pc.list_parent_indices(tokens).to_numpy(), tokens.flatten()
    kept = word.is_valid().to_numpy(zero_copy_only=False)

    single, forms = np.flatnonzero(kept), bare.dictionary_encode()
    form = forms.indices.to_numpy().astype(np.int64)[code[single]]
    at, n, pages = _count_places(form, text[single], len(texts))
    yield _spelling_rows(word.take(pa.array(single[at])), forms.dictionary.take(pa.array(form[at])), n, pages)

    paired = np.flatnonzero(kept[:-1] & kept[1:] & (text[:-1] == text[1:]))
    begun = pa.array([chunk.lstrip(marks) for chunk in plain], pa.string()).dictionary_encode()
    ended = pa.array([chunk.rstrip(marks) for chunk in plain], pa.string()).dictionary_encode()
    # What stands between the two chunks: a space, or chunks of marks.
    between, gap = {" ": 0}, np.zeros(len(paired), np.int64)
    for n_pair in np.flatnonzero(skipped[paired]):
        first = place[paired[n_pair]]
        inner = chunks.indices[first + 1 : place[paired[n_pair] + 1]].to_pylist()
        gap[n_pair] = between.setdefault(" ".join(["", *(plain[c] for c in inner), ""]), len(between))
    left = begun.indices.to_numpy().astype(np.int64)[code[paired]]
    right = ended.indices.to_numpy().astype(np.int64)[code[paired + 1]]
    _, form = np.unique((left * len(between) + gap) * max(1, len(plain)) + right, return_inverse=True)
    at, n, pages = _count_places(form, text[paired], len(texts))
    parts = (begun.dictionary, left), (pa.array(list(between)), gap), (ended.dictionary, right)
    spelling = pc.binary_join_element_wise(*[values.take(pa.array(codes[at])) for values, codes in parts], "")
    phrases = pc.binary_join_element_wise(word.take(pa.array(paired[at])), word.take(pa.array(paired[at] + 1)), " ")
    yield _spelling_rows(phrases, spelling, n, pages)


def _count_places(form: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each different form: one of its places, their number, and that of the texts with it."""
    found, at, n = np.unique(form * texts + text, return_index=True, return_counts=True)
    first = np.flatnonzero(np.diff(found // max(1, texts), prepend=-1))
    return at[first], np.add.reduceat(n, first) if len(first) else n, np.diff(first, append=len(found))


def _spelling_rows(phrases: pa.Array, spellings: pa.Array, n: np.ndarray, pages: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([phrases, spellings, pa.array(n), pa.array(pages)], ["phrase", "spelling", "n", "pages"])


def phrase_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How pages write each phrase: as two words, or ``joined`` into one, as in "Knie-Gelenk".

    ``n`` counts the occurrences of a spelling and ``pages`` the pages that have it. A token
    that joins the words of several phrases counts for each; pairs that no page writes as two
    words are no phrases.
    """
    stop = stop_words(spark, tables_dir, DEFAULT)
    pages = distinct_by_key(read_table(spark, tables_dir, "crawl_pages").select("id", "text"), "id")
    counts = spelling_counts(pages, stop).groupBy("phrase", "spelling").agg(F.sum("n").alias("n"), F.sum("pages").alias("pages"))
    # Split by kind, so that each of the steps below reads its part alone.
    counts = counts.withColumn("joined", ~F.contains("phrase", F.lit(" ")))
    counts = write_table(counts, fresh_table_path(spark, "phrase_spellings"), ["joined"])
    apart = counts.where("NOT joined").select("phrase", "spelling", "joined", "n", "pages")
    single = counts.where("joined").withColumnRenamed("phrase", "word")
    # Few phrases are also written as one word; only these are made distinct.
    pairs = apart.select("phrase", F.replace("phrase", F.lit(" "), F.lit("")).alias("word"))
    pairs = pairs.join(single.select("word").distinct(), "word", "left_semi").distinct()
    joined = single.join(pairs, "word").select("phrase", "spelling", "joined", "n", "pages")
    return apart.unionByName(joined)
