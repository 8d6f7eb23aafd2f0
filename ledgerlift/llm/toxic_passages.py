"""Toxic passages as maximum-scoring segments of a text.

Every word has log-odds of occurring in toxic rather than clean documents, with Dirichlet priors:
a rare word leans on words with the same beginning, and those on the overall rate. A linear scan
finds all maximal scoring segments of a text. Extreme-value statistics of clean text turn their
scores into evidence that does not grow with text length alone, and a logistic curve fitted on
labelled documents turns the evidence into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT = (
    "doc_id long, score double, evidence double, "
    "passages array<struct<first_word:int,last_word:int,score:double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Counts of labelled documents per word slot and class, and the fitted curves.

    ``toxic`` and ``clean`` count documents that hold a word or a word beginning, by hash slot;
    their length is fixed, so the model's size is too.
    """

    toxic: np.ndarray
    clean: np.ndarray
    n_toxic: int
    n_clean: int
    scale: float = 1.0
    search_space: float = 0.1
    slope: float = 1.0
    offset: float = 0.0
    prior_weight: float = 2.0
    drift: float = 0.7


def slots_of(word: str, slots: int) -> tuple[int, int, int]:
    """Hash slots of a word's first four letters, first five letters and the whole word."""
    digest = xxhash.xxh3_64_intdigest
    return (
        digest(("4" + word[:4]).encode("utf-8", "surrogatepass")) % slots,
        digest(("5" + word[:5]).encode("utf-8", "surrogatepass")) % slots,
        digest(word.encode("utf-8", "surrogatepass")) % slots,
    )


class WordScores(dict):
    """Log-odds of words under a model, remembered for up to ``most`` words."""

    def __init__(self, model: ToxicityModel, most: int = 400_000):
        super().__init__()
        self.model, self.most, self.unknown = model, most, []

    def __missing__(self, word: str) -> float:
        self.unknown.append(word)
        return math.nan

    def of(self, words: list[str], at_once: int = 10_000) -> np.ndarray:
        """The scores of a text's words in their order; unknown ones among ``at_once`` words are computed together."""
        scores = np.empty(len(words))
        for at in range(0, len(words), at_once):
            part, found = words[at : at + at_once], scores[at : at + at_once]
            self.unknown = []
            found[:] = np.fromiter(map(self.__getitem__, part), np.float64, len(part))
            if self.unknown:
                new = list(set(self.unknown))
                if len(self) + len(new) > self.most:
                    self.clear()
                self.update(zip(new, self._computed(new)))
                found[np.isnan(found)] = [self[w] for w in self.unknown]
        return scores

    def _computed(self, words: list[str]) -> list[float]:
        m = self.model
        rate = overall = (m.n_toxic + 1) / (m.n_toxic + m.n_clean + 2)
        for slot in np.array([slots_of(w, len(m.toxic)) for w in words]).T:
            toxic = m.toxic[slot]
            rate = (toxic + m.prior_weight * rate) / (toxic + m.clean[slot] + m.prior_weight)
        return [math.log(odds) - math.log(overall / (1 - overall)) - m.drift for odds in (rate / (1 - rate)).tolist()]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) in order, by Ruzzo and Tompa's scan."""
    before = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before the first, sum up to the last
    # For each candidate, the index of the nearest earlier one with a smaller sum before it.
    smaller: list[int] = []
    positive = np.flatnonzero(scores > 0)
    for k, left, right in zip(positive.tolist(), before[positive].tolist(), before[positive + 1].tolist()):
        first = k
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = smaller[j]
            if j < 0 or found[j][3] >= right:
                found.append((first, k, left, right))
                smaller.append(j)
                break
            first, left = found[j][0], found[j][2]
            del found[j:], smaller[j:]
    return [(a, b, r - l) for a, b, l, r in found]


def text_words(text: str | None) -> list[str]:
    return [w.strip(".,;:!?\"'()[]") for w in text.lower().split()] if text else []


def passages_of(text: str | None, known: WordScores) -> tuple[float, list[tuple[int, int, float]]]:
    """The text's evidence and its significant passages.

    A passage is significant if clean text of that length would hold one as good with a
    probability under a half; the evidence adds up how far each exceeds that.
    """
    words = text_words(text)
    if not words:
        return 0.0, []
    m = known.model
    level = math.log(max(math.e, m.search_space * len(words) / math.log(2)))
    segments = maximal_segments(known.of(words))
    good = [(a, b, s) for a, b, s in segments if m.scale * s > level]
    return sum(m.scale * s - level for _, _, s in good), good


def segment_statistics(values: np.ndarray) -> tuple[float, float]:
    """Scale and search space of the extreme-value law for segments of independent words.

    The scale solves E[exp(scale * score)] = 1 over the scores of clean words; the search space
    follows the usual approximation from the same scores.
    """
    low, high = 1e-3, 1.0
    excess = lambda t: float(np.mean(np.exp(np.minimum(t * values, 500)))) - 1
    if values.max(initial=0) <= 0:
        return 1.0, 0.1
    while excess(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high, float(np.clip(np.mean(values > 0) * 2, 1e-4, 0.5))


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, most_labels: int = 30_000,
                   slots: int = 1 << 20) -> ToxicityModel:
    """Learn from a bounded sample of labelled documents (columns ``doc_id``, ``toxic``).

    The sample is the ``most_labels`` labels first by hash of their id among those that
    ``learn_from`` admits; null labels and repeats are left out. Four fifths of it give the word
    counts, one fifth the curve from evidence to probability.
    """
    chosen = (
        labels.filter(learn_from & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("fit"), F.col("toxic").cast("int").alias("toxic"), "text"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, slots), np.int32)
        seen = [0, 0]
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = {s for w in set(text_words(text.as_py())) if w for s in slots_of(w, slots)}
                totals[int(label > 0), np.fromiter(found, np.int64, len(found))] += 1
                seen[int(label > 0)] += 1
        at = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, slots)), *(pa.array(np.append(totals[k, at], seen[k]).astype(np.int64)) for k in (0, 1))],
            names=["slot", "clean", "toxic"],
        )

    rows = (
        sample.filter(~F.col("fit")).select("toxic", "text").mapInArrow(count, "slot long, clean long, toxic long")
        .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    )
    slot = rows.column("slot").to_numpy()
    counts = np.zeros((2, slots + 1), np.float32)
    counts[0, slot], counts[1, slot] = rows.column("clean").to_numpy(), rows.column("toxic").to_numpy()
    model = ToxicityModel(counts[1, :-1], counts[0, :-1], int(counts[1, -1]), int(counts[0, -1]))

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model)
        for batch in batches:
            out = []
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                kept = np.round(known.of(text_words(text.as_py())), 1)
                bins, times = np.unique(kept, return_counts=True)
                out.append((int(label > 0), bins.tolist(), times.tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in out], pa.int32()), pa.array([x[1] for x in out], pa.list_(pa.float64())),
                 pa.array([x[2] for x in out], pa.list_(pa.int64()))], names=["label", "bins", "times"],
            )

    clean = (
        sample.filter(F.col("fit")).select("toxic", "text").mapInArrow(examine, "label int, bins array<double>, times array<long>")
        .filter("label = 0").select(F.explode(F.arrays_zip("bins", "times")).alias("x"))
        .groupBy("x.bins").agg(F.sum("x.times").alias("times")).toPandas()
    )
    if len(clean):
        values = np.repeat(clean["bins"].to_numpy(), np.ceil(clean["times"].to_numpy() * 1e5 / clean["times"].sum()).astype(int))
        scale, space = segment_statistics(values)
        model = ToxicityModel(**(model.__dict__ | {"scale": scale, "search_space": space}))
    fitted = detect_toxicity(sample.filter(F.col("fit")).select(F.col("toxic").alias("doc_id"), "text"), model)
    pairs = fitted.select("doc_id", "evidence").toPandas().to_numpy(dtype=float)
    slope, offset = logistic_curve(pairs[:, 1], pairs[:, 0] > 0) if len(pairs) else (1.0, -2.0)
    return ToxicityModel(**(model.__dict__ | {"slope": slope, "offset": offset}))


def logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (at least 0.01) and offset of P(y) = 1 / (1 + exp(-(slope * log1p(x) + offset)))."""
    features = np.column_stack([np.log1p(x), np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ weights))
        curvature = (features * (p * (1 - p))[:, None]).T @ features + np.eye(2) * 0.05
        weights += np.linalg.solve(curvature, features.T @ (y - p) - 0.05 * weights)
    return max(0.01, float(weights[0])), float(weights[1])


def detect_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every document (columns ``doc_id``, ``text``) and its toxic passages by word.

    Null and empty texts have no passage and get the score of a text without evidence. Repeated
    rows give repeated results; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model)
        for batch in batches:
            found = [passages_of(text.as_py(), known) for text in batch.column(1)]
            evidence = np.array([x[0] for x in found], np.float64)
            score = 1 / (1 + np.exp(-(model.slope * np.log1p(evidence) + model.offset)))
            passage = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array(evidence),
                 pa.array([[dict(first_word=a, last_word=b, score=s) for a, b, s in x[1]] for x in found], pa.list_(passage))],
                names=["doc_id", "score", "evidence", "passages"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RESULT)
