"""Vectorised access to the words of many texts at once, for use inside Spark tasks.

Texts are handled as UTF-8 bytes. A batch is cut into chunks of half a megabyte, so the
working arrays stay small however long a batch is; one text longer than that is a chunk
of its own. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 500_000

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_LOWER = bytes(range(256)).replace(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_rng = np.random.default_rng(20)
_BYTE_CODE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_MIX = [np.uint64(int(x) | 1) for x in _rng.integers(0, 2**64, 8, dtype=np.uint64)]
_ODD = _rng.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


#: Rows that Spark sends to a Python worker at a time, where the session sets no number.
#: Spark's own default suits short rows; ten thousand long texts would not fit.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def text_udf(returns: str):
    """``pandas_udf`` for functions of whole texts, with batches that stay small."""
    session = SparkSession.getActiveSession()
    if session is not None and session.conf.get(BATCH_SETTING, None) is None:
        session.conf.set(BATCH_SETTING, BATCH_ROWS)
    return F.pandas_udf(returns)


_KEPT: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What a reused Python worker remembers from task to task: one object at a time.

    Asking for another object lets go of the last one, so that a worker does not carry the
    memory of every operator that it has served.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the rolling base and of its inverse, grown on demand."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = powers(_BASE, n), powers(pow(_BASE, -1, 2**64), n)
        return cls.up, cls.down


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def as_bytes(texts: Iterable[str | None]) -> list[bytes]:
    return [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of texts of at most ``limit`` bytes together, or a single longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def encoded(texts: Iterable[str | None], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The texts in chunks as above, each encoded only when its turn comes."""
    part, size = [], 0
    for text in texts:
        data = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if part and size + len(data) > limit:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data)
    if part:
        yield part


def words_of(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every white-space separated word, and each text's bounds among them.

    The words of text i are ``hashes[bounds[i]:bounds[i + 1]]``. With ``lower``, A-Z count
    as a-z.
    """
    joined = b"\n".join(texts)
    if lower:
        joined = joined.translate(_LOWER)
    data = np.frombuffer(joined, dtype=np.uint8)
    begins = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _Powers.upto(len(data) + 1)
    rolling = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=rolling[1:])
    hashes = scramble((rolling[ends] - rolling[starts]) * down[starts])
    return hashes, np.searchsorted(starts, begins)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole word sequence as its only shingle; a text
    without words has none. The worker lets go of what it remembered for other operators.
    """
    _KEPT.clear()
    for part in encoded(texts):
        words, bounds = words_of(part)
        runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            runs += words[k : k + len(runs)] * _MIX[k % 8] ** np.uint64(1 + k // 8)
        runs = scramble(runs)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                marked = words[a:b] * _ODD[: b - a] + np.uint64(b - a)
                yield scramble(scramble(marked).sum(keepdims=True, dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
