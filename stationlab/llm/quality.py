"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: one weight vector over hashed text features gives a text's score,
and ordered thresholds cut the scores into grades, P(grade >= k) = sigmoid(score - cut_k).
The grades share the weights, so rare grades borrow strength from the others. A text gets
its expected grade and the tail probability that decides on its selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.sampling import labelled_texts
from stationlab.llm.texts import _MIX, as_bytes, chunks, scramble, text_udf, words_of

BUCKETS = 4096
#: Beside the hashed byte triples: shares of words that repeat the word 1 to 4 places earlier,
#: share of three-word runs seen earlier in the text, and the text's length class.
LAGS = (1, 2, 3, 4)
LENGTH_CLASSES = 12
EXTRA = len(LAGS) + 1 + LENGTH_CLASSES

#: Most labelled rows that a fit reads.
FIT_ROWS = 5000


def _triples(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each run of three bytes, and each text's bounds; texts are led by two breaks."""
    data = np.frombuffer(b"\n\n" + b"\n\n".join(texts) + b"\n", dtype=np.uint8).astype(np.uint32)
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 2 for t in texts], out=bounds[1:])
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(20), np.minimum(bounds, len(code))


def _habits(texts: list[bytes]) -> np.ndarray:
    """The features beside the byte triples, a row for each text."""
    words, bounds = words_of(texts)
    starts, counts = bounds[:-1], np.diff(bounds)
    out = np.zeros((len(texts), EXTRA), dtype=np.float32)
    place = np.arange(len(words)) - np.repeat(starts, counts)
    for f, lag in enumerate(LAGS):
        same = np.zeros(len(words) + 1, dtype=np.int64)
        if len(words) > lag:
            again = (words[lag:] == words[:-lag]) & (place[lag:] >= lag)
            same[lag + 1 :] = np.cumsum(again)
        out[:, f] = (same[bounds[1:]] - same[bounds[:-1]]) / np.maximum(counts, 1)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if b - a > 3:
            runs = scramble(words[a : b - 2] * _MIX[0] + words[a + 1 : b - 1]) ^ words[a + 2 : b]
            out[i, len(LAGS)] = 1 - len(np.unique(runs)) / len(runs)
    size = np.minimum(np.log2(counts + 1).astype(int), LENGTH_CLASSES - 1)
    out[np.arange(len(texts)), len(LAGS) + 1 + size] = 1
    return out


def feature_matrix(texts: list[bytes]) -> np.ndarray:
    """Shares of the hashed byte triples and the habits, for fitting: one array, filled in place."""
    out = np.empty((len(texts), BUCKETS + EXTRA), dtype=np.float32)
    for part in chunks(texts):
        buckets, bounds = _triples(texts[part])
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), part.start):
            out[i, :BUCKETS] = np.bincount(buckets[a:b], minlength=BUCKETS) / (b - a)
        out[part, BUCKETS:] = _habits(texts[part])
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Shared ``weights`` and the ascending ``cuts`` between grades 0, 1, ..., len(cuts)."""

    weights: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, z: np.ndarray, grades: np.ndarray, turns: int = 400, penalty: float = 1e-4):
        """Maximum likelihood with a small squared penalty, by full-batch Adam steps.

        ``z``, the largest object of a fit, is standardised in place.
        """
        top = int(grades.max()) if len(grades) else 0
        if top < 1:
            raise ValueError("graded ratings need at least two grades, 0 and 1")
        middle = z.mean(axis=0)
        z -= middle
        scale = np.sqrt(np.einsum("ij,ij->j", z, z) / len(z)) + np.float32(1e-4)
        z /= scale
        above = np.array([(grades > k).mean() for k in range(top)]).clip(1e-4, 1 - 1e-4)
        cuts = -np.log(above / (1 - above))
        gaps = np.log(np.maximum(np.diff(cuts), 1e-3))
        state = np.concatenate([np.zeros(z.shape[1]), cuts[:1], gaps]).astype(np.float64)
        speed, energy = np.zeros_like(state), np.zeros_like(state)
        rows, width = np.arange(len(z)), z.shape[1]
        for turn in range(1, turns + 1):
            w, first, gaps = state[:width], state[width : width + 1], state[width + 1 :]
            cuts = np.concatenate([first, first + np.cumsum(np.exp(gaps))])
            score = z @ w.astype(np.float32)
            reach = np.ones((len(z), top + 2))
            reach[:, 1:-1] = _sigmoid(score[:, None] - cuts)
            reach[:, -1] = 0
            slope = reach * (1 - reach)
            mass = np.maximum(reach[rows, grades] - reach[rows, grades + 1], 1e-9)
            by_score = -(slope[rows, grades] - slope[rows, grades + 1]) / mass
            by_cut = np.zeros((len(z), top + 2))
            by_cut[rows, grades] += slope[rows, grades] / mass
            by_cut[rows, grades + 1] -= slope[rows, grades + 1] / mass
            down = by_cut[:, 1:-1].mean(axis=0)
            tail = np.cumsum(down[::-1])[::-1]
            gradient = np.concatenate(
                [
                    by_score.astype(np.float32) @ z / len(z) + penalty * w,
                    tail[:1],
                    tail[1:] * np.exp(gaps),
                ]
            )
            speed = 0.9 * speed + 0.1 * gradient
            energy = 0.999 * energy + 0.001 * gradient**2
            step = speed / (1 - 0.9**turn) / (np.sqrt(energy / (1 - 0.999**turn)) + 1e-8)
            state -= 0.02 * step
        weights = state[:width] / scale
        return cls(weights, cuts + float(middle @ weights))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Each text's linear score, without building its feature vector."""
        out = []
        for part in chunks(texts):
            buckets, bounds = _triples(texts[part])
            total = np.concatenate([[0.0], np.cumsum(self.weights[buckets])])
            shares = (total[bounds[1:]] - total[bounds[:-1]]) / np.diff(bounds)
            out.append(shares + _habits(texts[part]) @ self.weights[BUCKETS:])
        return np.concatenate(out) if out else np.zeros(0)

    def tails(self, texts: list[bytes]) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ...; a row for each text."""
        return _sigmoid(self.scores(texts)[:, None] - self.cuts)


def fit_quality(documents: DataFrame, ratings: DataFrame, rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on at most ``rows`` rows of ``ratings`` (doc_id, grade: 0, 1, ... without nulls).

    Without any document there is nothing to rate, and the model gives grade 0. Documents
    without ratings of at least two grades raise an error.
    """
    drawn = labelled_texts(documents, ratings, rows)
    if drawn.empty and documents.isEmpty():
        return OrdinalModel(np.zeros(BUCKETS + EXTRA), np.full(1, np.inf))
    grades = drawn["grade"].to_numpy(int)
    texts = as_bytes(drawn.pop("text"))
    features = feature_matrix(texts)
    del texts, drawn
    return OrdinalModel.fit(features, grades)


def rate_quality(model: OrdinalModel, grade: int = 1):
    """A column function of a text: ``expected_grade`` and ``tail``, P(at least ``grade``).

    A null text is rated as an empty one.
    """

    @text_udf("expected_grade double, tail double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            tails = model.tails(as_bytes(texts))
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "tail": tails[:, grade - 1]})

    return rate


def graded(labels: DataFrame) -> DataFrame:
    """Ratings from the two judgements of a label row: 0 poor, 1 readable but toxic, 2 good."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    known = labels.where("doc_id is not null and quality is not null and toxic is not null")
    return known.select("doc_id", grade.alias("grade"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's expected grade, its probability of being readable, and the selection."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_quality(documents, graded(labels))
    rated = documents.select("doc_id", rate_quality(model)("text").alias("rated"))
    return rated.select(
        "doc_id",
        "rated.expected_grade",
        F.col("rated.tail").alias("readable"),
        (F.col("rated.tail") >= 0.5).alias("selected"),
    )
