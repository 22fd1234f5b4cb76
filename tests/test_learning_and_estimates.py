"""Weight learning, keyword prediction and sketch estimates against exact answers."""

from __future__ import annotations

import os
import random

import numpy as np

from phrasescope.plans import approx, corpus


def _brute_auc(rows, w):
    pos = [w * p + (1 - w) * i for p, i, lab in rows if lab == 1]
    neg = [w * p + (1 - w) * i for p, i, lab in rows if lab == 0]
    wins = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_sketch_estimates_within_bounds(spark, small_tables):
    exact = corpus.unigram_counts(spark, small_tables).toPandas().sort_values(["n", "word"], ascending=[False, True])
    total = exact["n"].sum()
    twentieth = exact["n"].iloc[19]
    est = approx.approx_top_keywords(spark, small_tables).toPandas()
    merged = est.merge(exact, on="word")
    assert len(est) == 20 and list(est["rank"]) == list(range(1, 21))
    assert np.all(np.abs(merged["n_est"] - merged["n"]) <= 0.001 * total)
    must = set(exact[exact["n"] > twentieth + 0.002 * total]["word"])
    assert must <= set(est["word"])
    sizes = approx.approx_vocabulary_sizes(spark, small_tables).first()
    assert abs(sizes["words_est"] - len(exact)) <= 0.02 * len(exact)
    n_bigrams = corpus.bigram_counts(spark, small_tables).count()
    assert abs(sizes["bigrams_est"] - n_bigrams) <= 0.02 * n_bigrams
