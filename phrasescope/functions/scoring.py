"""Column arithmetic of the phrase model (Tomokiyo and Hurst's language-model measures).

With add-one smoothing over a vocabulary of size ``v`` and ``n`` observed tokens,
a count ``c`` has probability ``(c + 1) / (v + n)``. One term of a KL divergence
is ``p * ln(p / q)``. Phraseness compares the foreground bigram model with the
product of the foreground word models; informativeness compares the foreground
bigram model with the background one. Logarithms are natural.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def smoothed(count: Column | str, vocab: Column | str, total: Column | str) -> Column:
    """Add-one smoothed probability ``(count + 1) / (vocab + total)``."""
    return (_col(count).cast("double") + F.lit(1.0)) / (_col(vocab) + _col(total)).cast("double")


def pointwise_kl(p: Column | str, q: Column | str) -> Column:
    """One term of a KL divergence: ``p * ln(p / q)``."""
    return _col(p) * F.ln(_col(p) / _col(q))


def independent_pair(w1_count: Column | str, w2_count: Column | str, vocab: Column | str, total: Column | str) -> Column:
    """``p_w1 * p_w2``, computed as one ratio of whole numbers.

    ``(w1 + 1) * (w2 + 1) / (vocab + total)^2``: pairs whose count products are
    equal get bit-identical values, so ties between phrases stay ties.
    """
    num = (_col(w1_count).cast("double") + 1.0) * (_col(w2_count).cast("double") + 1.0)
    den = (_col(vocab) + _col(total)).cast("double")
    return num / (den * den)


def phraseness(p_fg: Column | str, p_indep: Column | str) -> Column:
    """How much more likely the pair is than its two words drawn independently (``p_indep``)."""
    return pointwise_kl(p_fg, p_indep)


def informativeness(p_fg: Column | str, p_bg: Column | str) -> Column:
    """How much more typical the pair is of the foreground than of the background."""
    return pointwise_kl(p_fg, p_bg)


def weighted_score(
    phraseness_col: Column | str,
    informativeness_col: Column | str,
    phrase_weight: float = 1.0,
    info_weight: float = 1.0,
) -> Column:
    """The final phrase score: a weighted sum of phraseness and informativeness."""
    return F.lit(float(phrase_weight)) * _col(phraseness_col) + F.lit(float(info_weight)) * _col(
        informativeness_col
    )
