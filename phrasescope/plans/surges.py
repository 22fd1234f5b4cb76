"""Periods in which a phrase stood on unusually many fetched pages.

A phrase is in one of two states each day: normal, with its usual share of the fetched pages,
or raised, with twice that share. Entering the raised state has a price, so single busy days
and chance don't count; the cheapest sequence of states is the answer (Kleinberg's bursts).

A raised run always begins and ends on a day with the phrase, and the days between two such
days cost an amount that the running number of fetched pages tells. So each phrase needs one
entry for every day it occurs on, and a fold over these finds its runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasescope.functions.text import normalize_text, phrase, tokenize
from phrasescope.operators.ngrams import count_bigrams
from phrasescope.options import DEFAULT
from phrasescope.plans.common import stop_words
from phrasescope.sources.tables import distinct_by_key, read_table
from phrasescope.streaming.pages import utc_day

#: Gains closer than this are equal; then the sequence with fewer raised days holds.
EQUAL = 1e-9

RUN = "struct<first_day: date, last_day: date, pages: bigint, strength: double>"
#: The best sequence so far that may end either way, and the best that ends raised, with its last run apart.
STATE = f"struct<gain: double, runs: array<{RUN}>, open_gain: double, open_runs: array<{RUN}>, last: {RUN}, seen: bigint>"


def raised_runs(days: Column, missing: Column, price: float) -> Column:
    """The raised runs of a phrase as an array of RUN.

    ``days`` is an array, in order of time, of ``day``, ``held`` (pages with the phrase),
    ``fetched`` (all pages of the day) and ``before`` (pages of all earlier days).
    ``missing`` is what a page without the phrase adds to the gain of a raised day, at most 0.
    """
    no_runs = f"CAST(array() AS array<{RUN}>)"
    start = F.expr(f"named_struct('gain', 0D, 'runs', {no_runs}, 'open_gain', CAST('-Infinity' AS double), "
                   f"'open_runs', {no_runs}, 'last', CAST(NULL AS {RUN}), 'seen', 0L)").cast(STATE)

    def run(first: Column, day: Column, pages: Column, strength: Column) -> Column:
        return F.struct(first.alias("first_day"), day["day"].alias("last_day"), pages.alias("pages"), strength.alias("strength"))

    def step(state: Column, day: Column) -> Column:
        own = day["held"] * math.log(2) + (day["fetched"] - day["held"]) * missing
        between = (day["before"] - state["seen"]) * missing
        last = state["last"]
        goes_on = state["open_gain"] + between > state["gain"] - price + EQUAL
        open_gain = F.when(goes_on, state["open_gain"] + between).otherwise(state["gain"] - price) + own
        open_runs = F.when(goes_on, state["open_runs"]).otherwise(state["runs"])
        longer = run(last["first_day"], day, last["pages"] + day["held"], last["strength"] + between + own)
        new_last = F.when(goes_on, longer).otherwise(run(day["day"], day, day["held"], own))
        better = open_gain > state["gain"] + EQUAL
        return F.struct(
            F.when(better, open_gain).otherwise(state["gain"]).alias("gain"),
            F.when(better, F.concat(open_runs, F.array(new_last))).otherwise(state["runs"]).alias("runs"),
            open_gain.alias("open_gain"),
            open_runs.alias("open_runs"),
            new_last.alias("last"),
            (day["before"] + day["fetched"]).alias("seen"),
        ).cast(STATE)

    return F.aggregate(days, start, step, lambda state: state["runs"])


def find_surges(held: DataFrame, fetched: DataFrame) -> DataFrame:
    """Raised runs of every phrase: ``phrase, first_day, last_day, pages, strength``.

    ``held`` counts the pages with a phrase (``phrase, day, held``), ``fetched`` all pages of a
    day (``day, fetched``). Phrases on half of all pages or more have no raised state.
    """
    history = fetched.agg(F.sum("fetched"), F.datediff(F.max("day"), F.min("day")) + 1).first()
    pages, n_days = history[0] or 0, history[1] or 1
    price = math.log(n_days)
    # One row for each day of the history.
    before = F.sum("fetched").over(Window.orderBy("day")) - F.col("fetched")
    days = F.broadcast(fetched.select("day", "fetched", before.alias("before")))
    # A run gains at most ln 2 for each page with the phrase; below the price no run is possible.
    able = (F.col("total") * math.log(2) > price) & (F.col("total") * 2 < pages)
    totals = held.withColumn("total", F.sum("held").over(Window.partitionBy("phrase")))
    entries = totals.where(able).join(days, "day")
    by_phrase = entries.groupBy("phrase", "total").agg(
        F.sort_array(F.collect_list(F.struct("day", "held", "fetched", "before"))).alias("days")
    )
    share = F.col("total") / F.lit(float(pages or 1))
    missing = F.log((1 - 2 * share) / (1 - share))
    return by_phrase.select("phrase", F.inline(raised_runs(F.col("days"), missing, price)))


def phrase_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods, in UTC days of fetching, in which a phrase stood on unusually many pages.

    ``strength`` tells how much better the doubled share explains the period than the usual one.
    """
    stop = stop_words(spark, tables_dir, DEFAULT)
    rows = read_table(spark, tables_dir, "crawl_pages").select("id", utc_day(F.col("fetched_at")).alias("day"), "text")
    fetched = distinct_by_key(rows.select("id", "day"), "id").groupBy("day").agg(F.count(F.lit(1)).alias("fetched"))
    # Plain text is much smaller than an array of its tokens.
    pages = distinct_by_key(rows.select("id", "day", normalize_text("text").alias("plain")), "id")
    per_page = count_bigrams(pages.select("id", "day", tokenize("plain").alias("tokens")), ["id", "day"], stop)
    # All days of a phrase meet in one partition, where they are counted, summed up and searched for runs.
    dealt = per_page.select(phrase("w1", "w2").alias("phrase"), "day").repartition("phrase")
    return find_surges(dealt.groupBy("phrase", "day").agg(F.count(F.lit(1)).alias("held")), fetched)
