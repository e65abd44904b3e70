"""Toxicity of texts by compression distance.

Two zstandard dictionaries are made, one from what marks toxic texts and one from ordinary
text. Each window of a text (one word) is compressed with both. The bytes that the toxic
dictionary saves over the ordinary one say how much the window belongs to toxic text. A
text's counts of windows above each threshold are turned into a probability by a logistic
calibration on labelled texts.

A match costs zstandard about as much as a short word spelled out. Each character is
therefore written as a code of four bytes, which lets whole-word matches stand out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from sys import intern

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.sampling import fold, labelled_texts
from stationlab.llm.texts import kept, text_udf

#: A word. Longer runs of letters make several windows, so that none is cut short.
WINDOW = re.compile(r"[^\W\d_]{1,40}")
#: Saved bytes are kept within 0 and 31 after adding this.
SHIFT = 8
THRESHOLDS = range(SHIFT - 2, SHIFT + 14, 2)

#: Most labelled rows that a fit reads, and most windows a task remembers.
FIT_ROWS = 6000
REMEMBERED = 1_000_000


@lru_cache(maxsize=20_000)
def _code(character: str) -> bytes:
    return blake2b(character.encode("utf-8", "surrogatepass"), digest_size=4).digest()


def _spell(window: str) -> bytes:
    return b"".join(map(_code, f" {window} "))


#: Ends every window and both dictionaries: zstandard finds no match in the last bytes.
_END = _code("|") * 4


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=17,
        dict_data=zstandard.ZstdCompressionDict(
            content + _END, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        ),
        write_content_size=False,
        write_dict_id=False,
    )


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None = None
    _saved: dict[str, int] = field(default_factory=dict, repr=False)
    _compress: tuple | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_saved": {}, "_compress": None}

    def digest(self) -> bytes:
        return blake2b(self.toxic + self.ordinary + self.weights.tobytes()).digest()

    def _learn(self, windows: set[str]) -> None:
        if self._compress is None:
            self._compress = _compressor(self.toxic).compress, _compressor(self.ordinary).compress
        toxic, ordinary = self._compress
        for window in windows:
            data = _spell(window) + _END
            saved = len(ordinary(data)) - len(toxic(data)) + SHIFT
            self._saved[window] = min(max(saved, 0), 31)

    def features(self, texts: Iterator[str | None]) -> np.ndarray:
        """For each threshold the log count and the share of windows that reach it."""
        out = []
        for text in texts:
            windows = WINDOW.findall((text or "").lower())
            new = set(windows).difference(self._saved)
            if len(self._saved) + len(new) > REMEMBERED:
                self._saved.clear()
                new = set(windows)
            self._learn(new)
            saved = np.frombuffer(bytes(map(self._saved.__getitem__, windows)), dtype=np.uint8)
            reached = np.cumsum(np.bincount(saved, minlength=32)[::-1])[::-1][THRESHOLDS]
            n = len(windows)
            out.append([*np.log1p(reached), *(reached / max(n, 1)), np.log1p(n), 1.0])
        return np.array(out, dtype=float).reshape(-1, 2 * len(THRESHOLDS) + 2)

    def score(self, texts: Iterator[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -40, 40)))


def logistic_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a penalised logistic regression by Newton steps; the last column is constant."""
    middle, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    middle[-1], scale[-1] = 0, 1
    z = (x - middle) / scale
    w = np.zeros(z.shape[1])
    ridge = penalty * len(z) * np.eye(len(w))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + ridge
        w -= np.linalg.solve(hessian, z.T @ (p - y) + ridge @ w)
    w /= scale
    w[-1] -= middle[:-1] @ w[:-1]
    return w


def train(texts: list[str], toxic: np.ndarray, size: int = 16_000) -> ToxicityModel:
    """Make both dictionaries from one half of the texts and calibrate on the other.

    The toxic dictionary holds the windows that toxic texts have far more often than others,
    the ordinary one the most frequent windows of the others. ``size`` bounds the windows
    in each.
    """
    toxic = np.asarray(toxic, dtype=bool)
    if toxic.all() or not toxic.any():
        raise ValueError("toxicity needs labelled texts of both kinds")
    # All texts share one copy of each word, as thousands of sets of strings fill the memory.
    windows = [tuple({intern(w) for w in WINDOW.findall((t or "").lower())}) for t in texts]

    def dictionaries(rows: np.ndarray) -> ToxicityModel:
        seen = {True: Counter(), False: Counter()}
        for i in rows:
            seen[bool(toxic[i])].update(windows[i])
        n = {kind: max(1, int((toxic[rows] == kind).sum())) for kind in seen}
        share = {w: (c + 0.1) / n[True] for w, c in seen[True].items() if c >= 3}
        marks = [w for w, s in share.items() if s > 5 * (seen[False][w] + 0.5) / n[False]]
        marks = sorted(marks, key=lambda w: (seen[True][w], w))[-size:]
        common = sorted(seen[False], key=lambda w: (-seen[False][w], w))[: size // 4]
        return ToxicityModel(
            b"".join(map(_spell, marks)), b"".join(_spell(w) for w in reversed(common))
        )

    halves = np.arange(len(texts)) % 2
    x, y = [], []
    for half in (0, 1):
        model = dictionaries(np.flatnonzero(halves != half))
        rows = np.flatnonzero(halves == half)
        x.append(model.features(texts[i] for i in rows))
        y.append(toxic[rows])
    final = dictionaries(np.arange(len(texts)))
    final.weights = logistic_weights(np.vstack(x), np.concatenate(y).astype(float))
    return final


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` rows of ``labels`` (doc_id, toxic: 0 or 1 without nulls).

    Without any document there is nothing to score. Documents without labelled texts of both
    kinds raise an error.
    """
    drawn = labelled_texts(documents, labels, rows)
    if drawn.empty and documents.isEmpty():
        return ToxicityModel(b"", b"", np.zeros(2 * len(THRESHOLDS) + 2))
    return train(drawn["text"].tolist(), drawn["toxic"].to_numpy() == 1)


def toxicity_score(model: ToxicityModel):
    """A column function: probability that a text is toxic; a null text counts as empty."""

    @text_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = kept(model.digest(), lambda: model)
        for texts in batches:
            yield pd.Series(own.score(texts))

    return score


def document_toxicity(spark: SparkSession, source_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document; a third of the ids is held out from the fit to judge it."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    learnable = labels.select("doc_id", "toxic").dropna().where(fold("doc_id", 3) != 1)
    model = fit_toxicity(documents, learnable)
    scored = documents.select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        toxicity_score(model)("text").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
