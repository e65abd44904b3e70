"""Periodic runs against brute force over all periods, on word sequences made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from stationlab.llm.periodic_runs import REPEATS, SHORTEST, collapsed, find_runs, run_report, runs_of, splits


def brute_force(words):
    """Try every period at every place; the smallest period of a stretch is the one that counts."""
    found, n = {}, len(words)
    for period in range(1, n // REPEATS + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(SHORTEST, REPEATS * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def sequences():
    rng = random.Random(12)
    yield from ([], ["a"], ["a"] * 23, ["a"] * 24, ["a", "b"] * 12, ["a", "b", "a"] * 40)
    for size in (30, 60, 150, 400):
        for letters in (2, 3, 12, 200):
            for _ in range(12):
                words = rng.choices(range(letters), k=size)
                for _ in range(rng.randrange(4)):
                    period, at = rng.randint(1, size // 4), rng.randrange(size)
                    again = words[at : at + period] * rng.randint(2, 6)
                    words[at : at + len(again)] = again
                yield words


def test_runs_equal_brute_force():
    kinds = set()
    for words in sequences():
        runs = runs_of(words)
        assert runs == brute_force(words)
        inside = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert collapsed(words, runs) == [w for i, w in enumerate(words) if i not in inside]
        kinds |= {q for _, _, q in runs}
    assert len(kinds) > 30


def test_rare_words_split_until_nothing_changes():
    # "1" occurs three times, but only twice on the left of the lone 9; the rest then falls too.
    words = np.array([0, 1] * 2 + [0] * 30 + [9] + [1] + [0] * 30)
    assert sorted(splits(words)) == [(4, 34), (36, 66)]


def test_report_of_odd_rows(spark):
    run = "x y z " * 10
    rows = [
        (1, None, 0), (2, "", 0), (3, " \t\x0b ", 0), (4, "one", 0), (4, "one", 0),
        (5, run, 0), (6, "so it goes " + run + "and on   \x1f", 0), (7, "w " * 300_000, 0),
        (8, "a b " * 12 + "c d " * 12, 0), (None, run, 0),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = {r.doc_id: r for r in run_report(documents).collect()}
    assert len(found) == 9 and run_report(documents).count() == 10
    for empty in (1, 2, 3):
        assert found[empty][1:6] == (0, None, None, None, None)
        assert found[empty].runs_sha256 == found[empty].collapsed_sha256 == found[1].runs_sha256
    assert found[5][1:6] == (1, 0, 30, 3, 10_000)
    assert found[6][1:6] == (1, 3, 30, 3, 10_000)
    assert found[7][1:6] == (1, 0, 300_000, 1, 300_000_000)
    assert found[8][1:6] == (2, 0, 24, 2, 12_000)
    shown = documents.where("doc_id = 6").select(find_runs(F.col("text")).alias("f")).select("f.*").first()
    assert shown.collapsed == "so it goes x y z and on   \x1f"
    digests = spark.createDataFrame([("3,30,3\n", shown.collapsed)], "r string, c string").select(
        F.sha2("r", 256), F.sha2("c", 256)
    )
    assert tuple(digests.first()) == (found[6].runs_sha256, found[6].collapsed_sha256)


def test_no_documents(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
