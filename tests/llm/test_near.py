"""Similarity joins against brute force, on small rows made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab.llm import near_texts
from stationlab.llm import near_vectors as vector_join
from stationlab.llm.components import connected_components
from stationlab.llm.near_texts import near_duplicates, without_near_duplicates
from stationlab.llm.near_vectors import near_vectors

DOCUMENTS = "doc_id long, text string, class string, kept string"


def roots(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[find(a)] = find(b)
    return [find(i) for i in range(n)]


def edited_texts():
    """Random texts with exact copies, edited copies, shared passages and odd rows."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=12))
    texts = [None, "", " \n\t", "one", "One", "one two", "one two", "x" * 5000]
    for size in (5, 9, 11, 14, 20, 33, 60, 120, 300):
        for _ in range(3):
            text = rng.choices(words, k=size)
            texts += [" ".join(text)] * 2 + [" ".join(text).upper().replace("W", "w")]
            for edits in (1, 1, 2, size // 40 + 1, size // 20 + 1):
                changed = list(text)
                for _ in range(edits):
                    changed[rng.randrange(len(changed))] = rng.choice(words)
                texts.append(" ".join(changed))
            texts.append(passage + " " + " ".join(text[: size // 2]))
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(3, 90, 2048), (5, 80, 2048), (5, 80, 3), (1, 50, 8)]
)
def test_text_components_equal_brute_force(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_texts, "BLOCK", block)
    texts = edited_texts()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    root = roots(len(texts), links)
    lowest = {r: min(i for i, q in enumerate(root) if q == r) for r in root}
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, DOCUMENTS), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), lowest[r], lowest[r] == i) for i, (s, r) in enumerate(zip(sets, root))
    }


def test_one_text_of_each_group_stays_with_all_columns(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, long, "a", "b"),
        (1, long, "a", "b"),
        (2, long + " end", "a", "b"),
        (None, long, "a", "b"),
        (3, None, "a", "b"),
        (3, None, "a", "b"),
        (1, "another text under a repeated id", "a", "b"),
    ]
    left = without_near_duplicates(spark.createDataFrame(rows, DOCUMENTS))
    assert left.columns == ["doc_id", "text", "class", "kept"]
    texts = sorted((r.text or "") for r in left.collect())
    assert len(texts) == 4 and texts[:3] == ["", "", "another text under a repeated id"]


def test_no_texts_and_no_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_long_paths_are_one_component(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 100), (201, 200), (200, 201)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == dict.fromkeys(range(61), 0) | {200: 200, 201: 200}
    assert len(found) == 63


def test_vectors_are_sent_once_for_each_region(spark):
    blocks = 2 * vector_join.REGION
    pairs = [(a, b) for a in range(blocks) for b in range(a, blocks)]
    near = vector_join._by_region(spark.createDataFrame(pairs, "a long, b long"))
    assert vector_join._blocks_of_regions(near).count() == 2 * blocks


@pytest.mark.parametrize(("block", "region"), [(512, 32), (16, 3)])
def test_vector_links_equal_brute_force(spark, monkeypatch, block, region):
    monkeypatch.setattr(vector_join, "BLOCK", block)
    monkeypatch.setattr(vector_join, "REGION", region)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 8))
    vectors = centres[rng.integers(0, 30, 700)] + rng.normal(size=(700, 8)) * 0.2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist()) for i in range(5)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    usable = len(rows) - len(odd)
    unit = np.array([v for _, v in rows[:usable]], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = roots(len(rows), [(i, j) for i, j in np.argwhere(linked) if i < j])
    ids = [i for i, _ in rows]
    lowest = {r: min(ids[i] for i, q in enumerate(root) if q == r) for r in root}
    links = [*(linked.sum(axis=1) - 1).tolist(), *[0] * len(odd)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(data).collect()}
    assert found == {
        i: (n, lowest[r], lowest[r] == i) for i, n, r in zip(ids, links, root, strict=True)
    }


def test_quoted_passage_does_not_gather_unlike_texts(spark):
    passage = list(range(1000, 1060))
    sets = [(i, passage + [100 * i + k for k in range(40)]) for i in range(9)]
    sets += [(9, [*sets[8][1][:-1], 7])]
    rows = spark.createDataFrame(sets, "class long, shingles array<long>")
    assert {r["class"] for r in near_texts.rarest_keys(rows, 80).collect()} == {8, 9}


def test_counts_are_looked_up_for_sets_that_may_have_a_link_only(spark):
    passage = list(range(1000, 1060))
    sets = [(i, passage + [100 * i + k for k in range(40)]) for i in range(9)]
    sets += [(9, [*sets[8][1][:-1], 7])]
    rows = spark.createDataFrame(sets, "class long, shingles array<long>")
    counts = rows.selectExpr("class", "explode(shingles) as shingle").groupBy("shingle")
    counts = counts.agg(F.min("class").alias("low"), F.max("class").alias("high"))
    found = near_texts.linkable(rows, counts, 80).select("class", "left").collect()
    assert sorted(map(tuple, found)) == [(8, 20), (9, 21)]


@pytest.mark.parametrize("percent", [60, 67, 80, 87])
def test_linked_sets_have_a_common_key(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(2, 40)] * 8:
        union = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        others = rng.permutation(size)[: size * (100 - percent) // 100]
        cut = rng.integers(0, len(others) + 1)
        a, b = (np.delete(union, part) for part in (others[:cut], others[cut:]))
        keys = [set(near_texts.neighbour_keys(s, percent).tolist()) for s in (a, b)]
        assert keys[0] & keys[1]


def test_common_key_is_not_sorted_in_one_task(spark):
    rows = [(5, [1, 2]), (3, [1]), (9, [2, 7]), (4, [8]), (3, [1]), (6, [])]
    links = near_texts.shared_keys(spark.createDataFrame(rows, "class long, keys array<long>"))
    assert {tuple(r) for r in links.collect()} == {(5, 3), (9, 5)}
    assert "Window" not in links._jdf.queryExecution().toString()
