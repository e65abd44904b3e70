"""Language of texts by prediction by partial matching.

For each language, a tree of byte contexts up to three bytes deep predicts the next byte.
A byte new to a context costs an escape to the next shorter one, down to an even spread
over all byte values. Bytes already offered by the longer context are excluded there. The
statistics are frozen after the fit, so a text's code length in a language is an exact sum
over its bytes, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.sampling import fold
from stationlab.llm.texts import _LOWER, as_bytes, chunks, text_udf

DEPTH = 3
UNDETERMINED = "und"

#: Most documents of each language that a fit reads, and most characters of one of them.
FIT_ROWS = 500
FIT_CHARS = 60_000

#: Contexts seen less often in the fit are merged into the next shorter one.
LEAST_SEEN = 4


@dataclass
class ContextTrees:
    """Frozen code lengths of all languages' context trees.

    Bytes seen in the fit have a symbol each, all others share the last one. ``node`` maps the
    last three symbols to the deepest context kept for them. ``bits[node, symbol]`` holds
    the code length of the symbol there in each language.
    """

    languages: list[str]
    symbol: np.ndarray
    node: np.ndarray
    bits: np.ndarray

    @classmethod
    def fit(cls, texts: dict[str, list[bytes]]) -> ContextTrees:
        """Count the contexts of each language's texts and derive the code lengths."""
        languages = sorted(texts)
        if not languages:
            return cls([], np.zeros(256, dtype=np.uint8), np.zeros(1, dtype=np.int32), np.zeros((1, 1, 0)))
        joined = {k: (b"\n" * DEPTH + (b"\n" * DEPTH).join(texts[k])).translate(_LOWER) for k in texts}
        seen = np.unique(np.frombuffer(b"".join(joined.values()), dtype=np.uint8))
        size = len(seen) + 1
        symbol = np.full(256, size - 1, dtype=np.uint8)
        symbol[seen] = np.arange(len(seen))
        spread = np.full(size, 1 / 256)
        spread[-1] = 1 - len(seen) / 256 or 1 / 256
        spread /= spread.sum()
        shares = [np.tile(spread, (1, len(languages), 1))]
        contexts = [np.zeros(1, dtype=np.int64)]
        for depth in range(DEPTH + 1):
            counts = []
            for k in languages:
                s = symbol[np.frombuffer(joined[k], dtype=np.uint8)].astype(np.int64)
                code = np.zeros(len(s) - DEPTH, dtype=np.int64)
                for back in range(depth, -1, -1):
                    code = code * size + s[DEPTH - back : len(s) - back]
                counts.append(np.unique(code, return_counts=True))
            every = np.concatenate([c // size for c, _ in counts])
            kept, places = np.unique(every, return_inverse=True)
            often = np.bincount(places, np.concatenate([n for _, n in counts])) >= LEAST_SEEN
            kept = kept[often]
            shorter = kept % size ** max(depth - 1, 0)
            parent = np.searchsorted(contexts[-1], shorter) if depth else np.zeros(len(kept), int)
            prior = shares[-1][np.minimum(parent, len(contexts[-1]) - 1)]
            table = np.zeros((len(kept), len(languages), size))
            for k, (code, n) in enumerate(counts):
                at = np.minimum(np.searchsorted(kept, code // size), max(len(kept) - 1, 0))
                ok = kept[at] == code // size if len(kept) else np.zeros(len(code), bool)
                table[at[ok], k, (code % size)[ok]] = n[ok]
            shares.append(_with_escape(table, prior))
            contexts.append(kept)
        return cls(languages, symbol, *cls._flat(contexts, shares, size))

    @staticmethod
    def _flat(contexts, shares, size) -> tuple[np.ndarray, np.ndarray]:
        """One table of code lengths for all depths, and the node of every three symbols."""
        node = np.zeros(size**DEPTH, dtype=np.int32)
        start = 0
        every = np.arange(size**DEPTH)
        for depth, (kept, share) in enumerate(zip(contexts[1:], shares[1:], strict=True)):
            wanted = every % size**depth
            at = np.minimum(np.searchsorted(kept, wanted), len(kept) - 1)
            found = kept[at] == wanted
            node[found] = start + at[found]
            start += len(share)
        bits = -np.log2(np.concatenate(shares[1:])).transpose(0, 2, 1)
        return node, np.ascontiguousarray(bits, dtype=np.float32)

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes in each language; a row for each text."""
        size, lead = self.bits.shape[1], b"\n" * DEPTH
        flat = self.bits.reshape(-1, len(self.languages))
        out = [np.zeros((0, len(self.languages)))]
        for part in chunks(texts, 1_000_000):
            data = np.frombuffer((lead + lead.join(texts[part])).translate(_LOWER), dtype=np.uint8)
            s = self.symbol[data].astype(np.int32)
            context = (s[:-3] * size + s[1:-2]) * size + s[2:-1]
            bits = flat[self.node[context] * size + s[3:]]
            total = np.zeros((len(bits) + 1, len(self.languages)))
            np.cumsum(bits, axis=0, dtype=float, out=total[1:])
            lengths = np.array([len(t) for t in texts[part]])
            starts = np.concatenate([[0], np.cumsum(lengths[:-1] + DEPTH)])
            out.append(total[starts + lengths] - total[starts])
        return np.vstack(out)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the probability.

        A null text, and one without a letter, is undetermined, with score 0. So are all texts
        if no language was learned.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        bits = self.code_lengths(as_bytes(texts))
        odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
        score = odds.max(axis=1) / odds.sum(axis=1)
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        best = [self.languages[i] for i in bits.argmin(axis=1)]
        names = [b if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
        return names, np.where(lettered, score, 0.0)


def _with_escape(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Shares of all symbols after an escape with the weight of the distinct symbols seen."""
    seen = counts > 0
    kinds, total = seen.sum(axis=-1, keepdims=True), counts.sum(axis=-1, keepdims=True)
    rest = np.where(seen, 0, prior)
    left = rest.sum(axis=-1, keepdims=True)
    weight = np.where(left > 0, kinds, 0)
    escaped = weight * rest / np.maximum(left, 1e-300)
    return np.where(total > 0, (counts + escaped) / np.maximum(total + weight, 1), prior)


def fit_languages(labelled: DataFrame, rows: int = FIT_ROWS) -> ContextTrees:
    """Fit on about ``rows`` texts of each language of ``labelled`` (doc_id, text, lang).

    The texts are picked by a hash of the id, with a share that follows from the language's
    number of rows, so no language's rows meet in one task.
    """
    usable = labelled.dropna(subset=["text", "lang"]).where(F.length("text") <= FIT_CHARS)
    sizes = labelled.dropna(subset=["lang"]).groupBy("lang").count()
    place = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) / 1_000_000
    drawn = (
        usable.join(F.broadcast(sizes), "lang")
        .where(place * F.col("count") < rows)
        .select("lang", "text")
        .toPandas()
    )
    return ContextTrees.fit({k: as_bytes(g["text"]) for k, g in drawn.groupby("lang")})


def identify_language(model: ContextTrees):
    """A column function of a text: ``lang`` and ``score``."""

    @text_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, score = model.predict(texts.tolist())
            yield pd.DataFrame({"lang": names, "score": score})

    return identify


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the ids is held out from the fit."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit_languages(documents.where(fold("doc_id", 4) != 2).select("doc_id", "text", "lang"))
    found = documents.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        identify_language(model)("text").alias("found"),
    )
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
