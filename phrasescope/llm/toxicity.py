"""Severity of toxic language by cumulative-link ordinal regression.

Labels only say whether a text is toxic. Severity grades are drawn from them: words
and word beginnings that are much more frequent in toxic than in other texts are
gathered, and toxic texts are graded by how many such words they hold. One weight per
feature is shared by all grades; each grade has its own threshold. The result is the
expected grade.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasescope.llm.texts import load_table, map_rows, plain_words, saved, text_bytes

#: Labelled texts that the model is fitted on at most, those with the smallest hash; toxic texts take up to half.
SAMPLE_TEXTS = 6_000
#: A longer text teaches with its first part only; scores always cover whole texts.
SAMPLE_BYTES = 20_000
FEATURES = 600
#: Features must be more frequent in toxic texts by this many standard errors, so that calm words carry no weight.
LEAST_LIFT = 4.0
#: Lengths in bytes of the word beginnings used as features beside whole words.
BEGINNINGS = range(4, 11)
#: Marked words from which a toxic text has grade 1, 2 and 3.
GRADES = (0, 3, 8)
#: Chance from which a text counts as toxic: most texts are clean, which makes the model cautious.
TOXIC_CHANCE = 0.3
CACHED_WORDS = 400_000


def lower_words(text: bytes) -> list[bytes]:
    """Words in lower case, letters beyond ASCII included.

    A text may end within a character, as the first part of a long text does; that rest is left out.
    """
    return plain_words(text.decode(errors="ignore").lower().encode())


def word_features(word: bytes) -> list[bytes]:
    return [word + b" ", *(word[:n] for n in BEGINNINGS if n < len(word))]


class SeverityModel:
    """Proportional-odds model over counts of words and word beginnings.

    ``toxic_share`` is the share of toxic texts among all, where the given texts hold another.
    """

    def __init__(self, texts: list[bytes], toxic: np.ndarray, toxic_share: float | None = None) -> None:
        given = float(toxic.mean()) if len(toxic) else 0.0
        share = given if toxic_share is None else toxic_share
        #: How many times more frequent toxic texts are, against others, than in the given texts.
        self.odds = share * (1 - given) / (given * (1 - share)) if 0 < given < 1 and 0 < share < 1 else 1.0
        present = [Counter(), Counter()]
        for text, label in zip(texts, toxic, strict=True):
            present[int(label)].update({f for word in set(lower_words(text)) for f in word_features(word)})
        sizes = max(1, int((toxic == 0).sum())), max(1, int((toxic == 1).sum()))

        def lift(feature: bytes) -> float:
            """How far apart the shares of toxic and other texts with a feature are, in standard errors."""
            clean, bad = present[0][feature], present[1][feature]
            share = (clean + bad) / (sizes[0] + sizes[1])
            spread = (share * (1 - share) * (1 / sizes[0] + 1 / sizes[1])) ** 0.5
            return (bad / sizes[1] - clean / sizes[0]) / max(spread, 1e-9)

        common = [feature for feature, n in present[1].items() if n >= 5 and lift(feature) >= LEAST_LIFT]
        best = sorted(common, key=lambda feature: (-lift(feature), feature))[:FEATURES]
        self.number = {feature: n for n, feature in enumerate(best)}
        # Counted again for the chosen features only: all features of all texts would take much memory.
        counts = [Counter(f for w in lower_words(text) for f in word_features(w) if f in self.number) for text in texts]
        values = np.array([self.values(found) for found in counts]).reshape(len(texts), len(best))
        marks = [f for f in best if present[1][f] > 20 * present[0][f] * sizes[1] / sizes[0] and f.endswith(b" ")]
        marked = np.array([sum(found[f] for f in marks) for found in counts], int).reshape(-1)
        grades = np.where(toxic == 1, sum((marked >= least).astype(int) for least in GRADES), 0)
        self._fit(values, grades)

    def values(self, counts: Counter[bytes]) -> np.ndarray:
        values = np.zeros(len(self.number))
        for feature, count in counts.items():
            at = self.number.get(feature)
            if at is not None:
                values[at] = np.log1p(count)
        return values

    def _fit(self, values: np.ndarray, grades: np.ndarray, rounds: int = 600, penalty: float = 2e-4) -> None:
        """Gradient steps (Adam) on the logarithmic likelihood of all thresholds."""
        size, width = values.shape
        steps = len(GRADES)
        above = np.stack([grades > n for n in range(steps)], axis=1).astype(float)
        params, mean, square = np.zeros(width + steps), np.zeros(width + steps), np.zeros(width + steps)
        params[width:] = -2.0 - np.arange(steps)
        for n in range(1, rounds + 1 if size else 1):
            wrong = self._chances(values @ params[:width], params[width:]) - above
            slope = np.concatenate([values.T @ wrong.sum(axis=1), wrong.sum(axis=0)]) / size
            slope[:width] += penalty * params[:width]
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            params -= 0.05 * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
        self.weights, self.thresholds = params[:width], np.sort(params[width:])[::-1]

    @staticmethod
    def _chances(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.asarray(score)[..., None] + thresholds, -40, 40)))

    def scorer(self) -> Callable[[bytes], tuple[float, float]]:
        """A function that gives the expected grade of a text and its chance of being toxic."""
        known: dict[bytes, tuple[int, ...]] = {}
        number = self.number

        def score(text: bytes) -> tuple[float, float]:
            counts: Counter[int] = Counter()
            for word in lower_words(text):
                found = known.get(word)
                if found is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    found = known[word] = tuple(number[f] for f in word_features(word) if f in number)
                if found:
                    counts.update(found)
            total = sum(float(self.weights[n]) * np.log1p(count) for n, count in counts.items())
            chances = self._chances(np.float64(total), self.thresholds)
            chances = self.odds * chances / (1 + (self.odds - 1) * chances[0])
            return float(chances.sum()), float(chances[0])

        return score


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """A model of a bounded sample of labelled documents (see SAMPLE_TEXTS); equal texts count once."""
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = docs.select("doc_id", text_bytes("text").alias("data")).withColumn("hash", F.xxhash64("data"))
    marked = rows.select("doc_id", "hash").join(known, "doc_id")
    marked = saved(marked.groupBy("hash").agg(F.max("toxic").alias("toxic"), F.count("*").alias("n")))
    sizes = {row.toxic: row.n for row in marked.groupBy("toxic").agg(F.sum("n").alias("n")).collect()}

    def first(toxic: int, most: int) -> dict[int, int]:
        return {row.hash: toxic for row in marked.where(F.col("toxic") == toxic).orderBy("hash").limit(most).collect()}

    chosen = first(1, SAMPLE_TEXTS // 2)
    chosen |= first(0, SAMPLE_TEXTS - len(chosen))
    wanted = docs.sparkSession.createDataFrame([(key,) for key in chosen], "hash long")
    found = rows.join(F.broadcast(wanted), "hash").groupBy("hash").agg(F.min("data").alias("data"))
    found = found.select("hash", F.substring("data", 1, SAMPLE_BYTES).alias("data")).orderBy("hash").collect()
    toxic = np.array([chosen[row.hash] for row in found], int)
    return SeverityModel([bytes(row.data) for row in found], toxic, sizes.get(1, 0) / max(1, sum(sizes.values())))


def score_severity(
    docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Severity of every whole text: ``id_col``, ``severity`` (0 to 3), ``toxic_chance`` and ``toxic``.

    A null or empty text gets what a text without any feature gets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def start():
        score = shared.value.scorer()
        return lambda key, text: ((key, *score(text)),)

    rows = docs.select(id_col, text_bytes(text_col))
    found = map_rows(rows, start, f"`{id_col}` {kind}, severity double, toxic_chance double")
    return found.withColumn("toxic", F.col("toxic_chance") >= TOXIC_CHANCE)


def document_severity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = load_table(spark, folder, "documents")
    return score_severity(docs, fit_severity(docs, load_table(spark, folder, "labels")))
