"""Column expressions: text normalisation, tokens, probabilities and scores."""

from phrasescope.functions.scoring import (
    independent_pair,
    informativeness,
    phraseness,
    pointwise_kl,
    smoothed,
    weighted_score,
)
from phrasescope.functions.text import (
    next_tokens,
    normalize_label,
    normalize_tag,
    normalize_text,
    phrase,
    tokenize,
)

__all__ = [
    "independent_pair",
    "informativeness",
    "next_tokens",
    "normalize_label",
    "normalize_tag",
    "normalize_text",
    "phrase",
    "phraseness",
    "pointwise_kl",
    "smoothed",
    "tokenize",
    "weighted_score",
]
