"""Ranks and running sums computed without gathering rows in one task."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from phrasescope.operators.ranking import global_rank, sum_before, top_k, top_k_per_group


def test_global_rank_matches_sort(spark):
    rnd = random.Random(1)
    rows = [(i, float(rnd.choice([0.0, 0.0, 0.5, 1.25, rnd.random()]))) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score double")
    ranked = global_rank(df, [F.desc("score"), F.asc("id")], partitions=7)
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    expected = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_top_k_lists(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 5), ("d", 1)], "word string, n long")
    assert [r["word"] for r in top_k(df, 3, [F.desc("n"), F.asc("word")]).orderBy("rank").collect()] == ["c", "a", "b"]
    g = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (1, "c", 2.0), (2, "z", 0.0)], "g long, p string, s double")
    top = top_k_per_group(g, ["g"], 2, [F.desc("s"), F.asc("p")])
    assert sorted((r["g"], r["rank"], r["p"]) for r in top.collect()) == [(1, 1, "b"), (1, 2, "c"), (2, 1, "z")]


def test_sum_before_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(g, float(v), float(rnd.randint(0, 4))) for g in range(3) for v in rnd.sample(range(1000), 150)]
    df = spark.createDataFrame(rows, "g long, s double, neg double")
    got = {(r["g"], r["s"]): r["before"] for r in sum_before(df, "g", "s", "neg", partitions=5).collect()}
    for g, s, _ in rows:
        expected = sum(n for gg, ss, n in rows if gg == g and ss < s)
        assert got[(g, s)] == pytest.approx(expected)
