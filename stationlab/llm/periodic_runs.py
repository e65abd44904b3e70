"""Periodic runs: stretches of a text in which the same words come back again and again.

A run repeats its first ``period`` words at least three times. A word inside a run therefore
occurs at least three times there, so any rarer word is a place where no run can pass. Such
words split the text; within each piece words are rarer than before, so the pieces are split
again until nothing changes. Ordinary prose falls apart in this way, and only what is left
is scanned for the distance at which its words recur.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm.texts import text_udf

#: A run has at least so many words and repeats its period so often.
SHORTEST, REPEATS = 24, 3

#: Splitting reads a text's words at most so often. Further splits would only save time.
MOST_PASSES = 64


def splits(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the pieces in which every word occurs often enough for a run.

    ``words`` holds a number for each word, equal for equal words. Every run of the whole
    text lies within one piece, and none can be continued beyond its piece.
    """
    left, budget = [(0, len(words))], MOST_PASSES * len(words)
    while left:
        start, end = left.pop()
        if end - start < SHORTEST:
            continue
        budget -= end - start
        _, place, count = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[place] < REPEATS) if budget >= 0 else []
        if not len(rare):
            yield start, end
            continue
        cuts = np.concatenate([[-1], rare, [end - start]]) + start
        wide = np.flatnonzero(np.diff(cuts) > SHORTEST)
        left += [(int(cuts[i]) + 1, int(cuts[i + 1])) for i in wide]


def scan(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, length and smallest period of every run in one piece.

    Periods are scanned in classes: up to 1, 2, 4, 8 and so on. A run whose period q lies
    between size / 2 and size holds every window of ``size`` words again q words later, and
    not earlier, as q is its smallest period. So the runs of a class are the stretches of
    windows that all recur first after the same q words. A window can only recur if both its
    halves do, so each class looks at fewer windows than the last: the time is nearly
    proportional to the words, whatever the periods are.
    """
    size, at = 1, np.arange(len(words))
    name = np.unique(words, return_inverse=True)[1]
    while len(at) and size < 2 * len(words) // REPEATS + 2:
        order = np.argsort(name, kind="stable")
        again = np.flatnonzero(name[order[1:]] == name[order[:-1]])
        lag = np.zeros(len(at), dtype=np.int64)
        lag[order[again]] = at[order[again + 1]] - at[order[again]]
        found = np.flatnonzero((lag > size // 2) & (lag <= size))
        breaks = np.flatnonzero((np.diff(at[found]) != 1) | (np.diff(lag[found]) != 0)) + 1
        for stretch in np.split(found, breaks) if len(found) else []:
            start, period = int(at[stretch[0]]), int(lag[stretch[0]])
            length = len(stretch) - 1 + size + period
            if length >= max(SHORTEST, REPEATS * period):
                yield start, length, period
        shared = np.zeros(len(at), dtype=bool)
        shared[order[again]] = shared[order[again + 1]] = True
        named = np.full(len(words) + size, -1, dtype=np.int64)
        named[at[shared]] = name[shared]
        at = at[shared]
        at = at[named[at + size] >= 0]
        pairs = named[at] * len(words) + named[at + size]
        name = np.unique(pairs, return_inverse=True)[1]
        size *= 2


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start, then period."""
    if len(words) < SHORTEST:
        return []
    numbers: dict = {}
    coded = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    return sorted((a + s, n, q) for a, b in splits(coded) for s, n, q in scan(coded[a:b]))


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: of each run its first period stays."""
    drop = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return list(compress(words, np.cumsum(drop[:-1]) == 0)) if runs else words


def find_runs(text: Column) -> Column:
    """``runs`` (start, length, period; counted in words from 0) and the ``collapsed`` text.

    Words are separated by ASCII white space and compared as they are. The collapsed text
    joins the words that stay by single blanks. A null or empty text has no runs and an
    empty collapsed text. A text is held whole, with about 150 bytes for each word.
    """

    @text_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = (text or "").encode("utf-8", "surrogatepass").split()
                runs = runs_of(words)
                short = b" ".join(collapsed(words, runs)).decode("utf-8", "surrogatepass")
                rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], short))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return find(text)


def run_report(documents: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repeated one, and digests of all results.

    The most repeated run has the greatest length / period; of equal ones the first counts,
    then the one with the smaller period. Its columns are null where a document has no run.
    The digests are SHA-256 of the runs, one ``start,length,period`` a line, and of the
    collapsed text, so that two versions of a corpus can be compared without their texts.
    """
    found = documents.select("doc_id", find_runs(F.col("text")).alias("found"))
    runs = F.col("found.runs")

    def more_repeated(a: Column, b: Column) -> Column:
        gap = b["length"] * a["period"] - a["length"] * b["period"]
        order = F.when(gap != 0, gap).when(a["start"] != b["start"], a["start"] - b["start"])
        return F.signum(order.otherwise(a["period"] - b["period"])).cast("int")

    best = F.get(F.array_sort(runs, more_repeated), F.lit(0))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    reported = found.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("found.collapsed"), 256).alias("collapsed_sha256"),
    )
    return reported.select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
