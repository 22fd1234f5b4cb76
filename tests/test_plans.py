"""Plan shape of the main jobs: no Python in the data path, one shuffle of the page table,
broadcasts only of bounded tables, filters and column pruning at the scan."""

from __future__ import annotations

import re

from phrasescope.plans import corpus, ingest, pages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = _plan(corpus.bigram_counts(spark, small_tables))
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert scans and all("keyword" not in s and "url" not in s for s in scans)


def test_page_background_filter_is_pushed_down(spark, small_tables):
    from phrasescope.plans.common import page_texts

    plan = _plan(page_texts(spark, small_tables, 12345))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,12345)]" in plan


def test_refetched_texts_are_shuffled_once(spark, small_tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ingest.new_phrases_on_refetch(spark, small_tables))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1


def test_statistics_move_no_raw_texts(spark, small_tables):
    assert "first(text#" not in _plan(corpus.corpus_statistics(spark, small_tables))
