"""Model options shared by every scoring job."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ModelOptions:
    """How phrases are counted, scored and matched.

    ``substring_stop_test``
        A token is a stop word when it occurs *inside* any stop word
        (``ort`` falls to ``dort``), instead of when it equals one.
    ``unigram_vocab_from_bigrams``
        The word vocabulary size ``v1`` is the number of distinct foreground
        words plus the number of distinct background *bigrams*, instead of the
        size of the union of both word sets.
    ``raw_substring_match``
        A document's matched phrases are all foreground and background phrases
        whose text ``"w1 w2"`` occurs as a case-sensitive substring of the raw
        document text, instead of the document's own distinct bigrams.

    The ``COMPAT`` profile switches all three on, for results that must agree
    with scores computed under those rules; ``DEFAULT`` computes the model as
    defined: exact stop words, the union vocabulary and whole-word matching.
    """

    phrase_weight: float = 1.0
    info_weight: float = 1.0
    substring_stop_test: bool = False
    unigram_vocab_from_bigrams: bool = False
    raw_substring_match: bool = False

    def with_weights(self, phrase_weight: float, info_weight: float) -> "ModelOptions":
        return replace(self, phrase_weight=phrase_weight, info_weight=info_weight)


DEFAULT = ModelOptions()
COMPAT = ModelOptions(
    substring_stop_test=True,
    unigram_vocab_from_bigrams=True,
    raw_substring_match=True,
)
