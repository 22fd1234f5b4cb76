"""phrasescope: find the two-word phrases that set one body of text apart from another.

Words and adjacent word pairs are counted in a foreground and a background corpus,
each pair is scored by phraseness (do its words belong together?) plus
informativeness (is it more typical of the foreground than of the background?),
and whole collections of texts are ranked by the mean score of their phrases.

Everything is expressed as Spark DataFrame plans, so the same code runs on a
laptop and on a cluster:

* ``functions``  Column expressions: normalisation, tokens, probabilities, scores.
* ``sources``    Readers for page tables, text files, stop-word lists, JDBC.
* ``operators``  DataFrame-in, DataFrame-out building blocks: counts, alignment,
                 the phrase model, per-document scoring, matching, ranking.
* ``plans``      Complete jobs over a folder of tables, one function per job.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

from phrasescope.options import COMPAT, DEFAULT, ModelOptions

__all__ = ["ModelOptions", "DEFAULT", "COMPAT"]
