"""Scoring, extraction, tokens, leaks and shards on small rows made up for the tests."""

import os
import random
import tracemalloc
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab.llm import decontamination, html_text, language, pieces, quality, sharding
from stationlab.llm import texts, token_counts, toxicity

ODD_TEXTS = [None, "", " ", "\n\n", "a  b\tc\n d ", "é▁ü ▁", "벨뷁🎉  ", "x" * 3000, "a\x00b"]


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [(i, t, "n") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_pieces_without_dropout_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    path = token_counts.default_vocabulary()
    texts = ["The quick  brown fox\njumps", " leading", "trailing ", "Straße, naïve 12.5%", "벨뷁🎉"]
    ours = pieces.Pieces(path).encode(texts)
    library = SentencePieceProcessor(model_file=path)
    assert [a.tolist() for a in ours] == [library.encode(t) for t in texts]


def test_dropout_varies_pieces_and_decodes(odd_rows, documents):
    vocabulary = pieces.Pieces(token_counts.default_vocabulary())
    text = "internationalisation of understandable representations"
    variants = {tuple(vocabulary.encode([text], key, 0.2)[0].tolist()) for key in range(8)}
    assert len(variants) > 1
    assert {vocabulary.decode(v) for v in variants} == {text}
    for table in (odd_rows, documents):
        coded = table.select("text", pieces.encode_pieces(0.3)("text").alias("c"))
        back = coded.withColumn("back", pieces.decode_pieces()("c.ids"))
        assert back.where("not c.lossless or back != coalesce(text, '')").count() == 0


def test_dropout_varies_within_a_text():
    vocabulary = pieces.Pieces(token_counts.default_vocabulary())
    whole = vocabulary.encode(["the"])[0].tolist()
    assert len(whole) == 1
    text = "the " * 2000
    ids = vocabulary.encode([text], 0, 0.1)[0]
    assert 0.7 < (ids == whole[0]).sum() / 2000 < 0.95
    assert vocabulary.decode(ids.tolist()) == text
    assert vocabulary.encode(["x", text], 0, 0.1)[1].tolist() == ids.tolist()


def test_both_agendas_merge_alike():
    vocabulary = pieces.Pieces(token_counts.default_vocabulary())
    words = ["▁understanding"[:12], "▁representation"[:12], "qqqqzzzzxxxx"]
    together = vocabulary.merge(words, 9, 0.3)
    for word, row in zip(words, together, strict=True):
        alone = vocabulary.merge_long(word, 9, 0.3)
        assert row[row != pieces._NONE].tolist() == alone.tolist()


def test_worker_keeps_one_operators_memory():
    first = texts.kept("a", list)
    assert texts.kept("a", list) is first
    texts.kept("b", list)
    again = texts.kept("a", list)
    assert again is not first
    list(texts.shingle_sets(["some words"], 2))
    assert texts.kept("a", list) is not again


def test_token_counts_equal_exhaustive_search(odd_rows):
    scores = token_counts.piece_scores(token_counts.default_vocabulary())
    trie = token_counts.PrefixTrie(scores)

    def best(word):
        @lru_cache(None)
        def rest(start):
            if start == len(word):
                return 0.0, 0
            size = len(word[start].encode())
            score, n = rest(start + 1)
            options = [(score + size * trie.byte_score, -(n + size))]
            for end in range(start + 1, len(word) + 1):
                if word[start:end] in scores:
                    score, n = rest(end)
                    options.append((score + scores[word[start:end]], -(n + 1)))
            top = max(options)
            return top[0], -top[1]

        return rest(0)[1]

    words = ["▁the", "▁there", "▁therefore", "▁thereforth", "▁", "벨뷁", "▁x벨", "▁internationally"]
    trie.insert(words)
    assert trie.counts == {w: best(w) for w in words}
    counts = odd_rows.select(token_counts.token_count()("text").alias("n")).collect()
    assert [r.n for r in counts[:2]] == [0, 0] and all(r.n > 0 for r in counts[2:])


def test_ordinal_model_recovers_grades():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 5)).astype(np.float32)
    score = x @ np.array([2.0, -1.0, 0.5, 0, 0]) + rng.logistic(size=3000)
    grades = np.digitize(score, [-1.0, 1.5])
    model = quality.OrdinalModel.fit(x, grades)
    assert np.allclose(model.weights, [2.0, -1.0, 0.5, 0, 0], atol=0.25)
    assert np.allclose(model.cuts, [-1.0, 1.5], atol=0.25)


def test_quality_on_held_out_labels(spark, data_dir, documents, odd_rows):
    labels = quality.graded(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.fit_quality(documents, labels.where(~held))
    texts = labels.where(held).join(documents, "doc_id")
    rated = texts.select("grade", quality.rate_quality(model)("text")["tail"].alias("p")).toPandas()
    assert ((rated["p"] >= 0.5) == (rated["grade"] >= 1)).mean() > 0.95
    assert odd_rows.where(quality.rate_quality(model)("text")["tail"].between(0, 1)).count() == 9


def test_toxicity_fit_shares_the_words_of_its_texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=9)) for _ in range(600)]
    texts = [" ".join(draw.sample(words, 400)) for _ in range(300)]
    tracemalloc.start()
    toxicity.train(texts, np.arange(300) % 3 == 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000


def test_toxicity_on_held_out_labels(spark, data_dir, odd_rows):
    source = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet")
    scored = toxicity.document_toxicity(spark, source).where("held_out").join(labels, "doc_id")
    rows = scored.toPandas()
    toxic = rows["toxic"] == 1
    assert (rows["predicted"] == rows["toxic"]).mean() > 0.95
    assert rows["predicted"][toxic].mean() > 0.7 and rows["predicted"][~toxic].mean() < 0.01


def test_languages_on_held_out_documents(spark, data_dir, documents):
    found = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    rows = found.join(documents, "doc_id")
    assert rows.where("lang = lang_pred").count() > 0.98 * rows.count()


def test_code_lengths_are_exact():
    trees = language.ContextTrees.fit({"a": [b"abracadabra " * 9], "b": [b"zig zag zug " * 9]})
    shares = np.exp2(-trees.bits.astype(float))
    assert np.allclose(shares.sum(axis=1), 1, atol=1e-5)
    assert trees.predict(["abra", "zag zug", "12 34", None])[0] == ["a", "b", "und", "und"]


def test_page_text():
    page = """<html><head><title>T</title><script>if (a<b) "<p>no</p>"</script></head><body>
    <nav><ul><li><a href=/>Home</a><li><a href=/x>More</a></ul></nav><div class="ad">Buy this</div>
    <article><h1>The title</h1><p>First  part<br>goes <b>on &amp; on</b><p>Second.</article>
    <div class="comments"><p>I am a reader who disagrees with all of it, and at length.</p></div>
    <footer>&copy; Someone</footer></body></html>"""
    assert html_text.main_text(page) == "The title\n\nFirst part goes on & on\n\nSecond."
    assert [html_text.main_text(p) for p in (None, "", "<p", "<nav>x</nav>")] == [""] * 4


def test_article_with_compound_class_names():
    text = "The river rose by two metres in one night and flooded the lower part of the town."
    inner = f'<article class="post tag-search"><p>{text}</p></article>'
    assert html_text.main_text(f'<main class="has-sidebar">{inner}</main>') == text
    assert html_text.main_text(f'<article class="first comment"><p>{text}</p></article>') == ""


FIRST = "The river rose by two metres in one night and flooded the lower part of the town."
SECOND = "Nobody was hurt."
PLAIN = f"<h1>Flood</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/x>More of it</a></li><li><a href=/y>Us</a></li></ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<!DOCTYPE html><title>T</title>{MENU}{PLAIN}",
        f"<html><head><meta charset=utf-8><title>T</title>{PLAIN}",
        f"<body><a name=top>{MENU}{PLAIN}{MENU}",
        f"<body><p><a href=/start>Start</p>{PLAIN}",
        f'<div class="page search-enabled"><div class="with-sidebar">{PLAIN}</div></div>',
        f'{MENU}{PLAIN}<div class="site-footer"><p>All rights reserved by the owners.</p></div>',
        PLAIN.replace("two metres", "two<button>Copy</button> metres").replace("hurt", "<script>x()</script>hurt"),
    ],
)
def test_articles_on_pages_without_article_tags(page):
    text = html_text.main_text(page)
    assert text.removeprefix("Start\n\n") == f"Flood\n\n{FIRST}\n\n{SECOND}"


def test_neighbours_decide_on_blocks_of_one_link():
    """A paragraph that is a link belongs to the text around it, one among links to the menu."""
    link = "<p><a href=/report>Read the report</a></p>"
    assert html_text.main_text(f"<p>{FIRST}</p>{link}<p>{SECOND}</p>") == f"{FIRST}\n\nRead the report\n\n{SECOND}"
    assert html_text.main_text(f"<p>{FIRST}</p>{link}{link}{link}") == FIRST
    inside = f"<article><p>{FIRST}</p><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></article>"
    assert html_text.main_text(inside) == f"{FIRST}\n\nOne\n\nTwo"
    split_on = str(html_text.default_tree())
    assert any(split_on.count(f"({html_text.FEATURES.index(f)}, ") for f in ("links_before", "links_after"))


def test_formulas_stay_in_their_sentence():
    formula = "<math><mrow><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn></mrow></math>"
    page = f"<article><p>The equation {formula} has two solutions.</p></article>"
    assert html_text.main_text(page) == "The equation x2=4 has two solutions."


def test_leaks_with_changed_values(spark):
    question = (
        "A train leaves the station with {a} wagons and later {b} more join while {c} of the "
        "first {a} are left behind near the river"
    )
    items = [(1, question.format(a=12, b=30, c=5)), (2, None), (3, "too short")]
    texts = [
        question.format(a=12, b=30, c=5),
        "Some words before. " + question.format(a=17, b=44, c=8).upper().capitalize() + " and after",
        "with 17 wagons and later 44 more join while",
        "An entirely different text that has no passage of any item at all in it",
        None,
        "",
        "too short",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = decontamination.leaked_items(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(0, 1), (1, 1), (2, 1), (6, 3)}
    kept = decontamination.without_leaks(documents, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]


def leaks_of(spark, texts, items):
    """Pairs of places in both lists."""
    found = decontamination.leaked_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    return {(r.doc_id, r.item_id) for r in found.where("verbatim").collect()}


def test_copies_of_short_items_and_of_many_numbers(spark):
    items = ["Compute 12 times 7 plus 30 minus 4 times 9 plus 2", "What is 6 times 7?", "", "?!"]
    texts = [f"He asked: {items[0]}. Nobody knew", "So what is 6 times 7", "what is 6 times 8", "", "."]
    assert leaks_of(spark, texts, items) == {(0, 0), (1, 1)}


def test_copies_in_other_letter_case(spark):
    item = "We saw that Anna met Boris near Paris while Clara left Rome with David for Berlin"
    assert leaks_of(spark, [item.lower(), item.upper(), item], [item]) == {(0, 0), (1, 0), (2, 0)}


def test_slots_must_agree(spark):
    """One benchmark value that stands for two values in the document is another question."""
    items = [(1, "from 5 to 5 go all the red boats and ships")]
    texts = [(1, "from 9 to 9 go all the red boats"), (2, "from 9 to 8 go all the red boats")]
    leaks = decontamination.leaked_items(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert [r.doc_id for r in leaks.collect()] == [1]


def all_leaks(spark, texts, items):
    found = decontamination.leaked_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_short_items_need_a_line_of_their_own(spark):
    items = ["Yes", "Paris, France", "What is 6 times 7?"]
    texts = ["yes and no", "Yes", "He lives in Paris France now", "Where?\nParis, France.\nRight", "So what is 9 times 8?"]
    assert all_leaks(spark, texts, items) == {(3, 1), (4, 2)}


def test_slots_must_agree_over_all_windows_of_a_copy(spark):
    """Each window alone agrees, but the item's 5 stands for 9 in one and for 8 in the other."""
    item = "the first 5 red boats and old ships met 5 blue boats and new ships there"
    wrong = item.replace("first 5", "first 9").replace("met 5", "met 8")
    right = item.replace("5", "9")
    twice = f"{right}. {right.replace('9', '7')}"
    assert all_leaks(spark, [wrong, right, twice], [item]) == {(1, 0), (2, 0)}


def test_many_numbers_are_found_where_windows_agree(spark):
    item = "Compute 12 times 7 plus 30 minus 4 times 9 plus 2 and then divide by 3"
    changed = "Compute 13 times 8 plus 31 minus 5 times 6 plus 1 and then divide by 4"
    assert all_leaks(spark, [changed, "plus 3 minus 4 times 5 plus"], [item]) == {(0, 0)}


def test_columns_with_clashing_names_stay(spark):
    rows = [(1, "he said that the quick brown fox jumps over it", 5, 6, 7), (2, "other", 5, 6, 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, id int, key int, text_key int")
    benchmark = spark.createDataFrame([(1, rows[0][1])], "item_id long, text string")
    assert decontamination.without_leaks(documents, benchmark).collect() == [documents.collect()[1]]


def test_rows_without_text_spread_over_buckets(spark, tmp_path):
    empty = spark.range(2000).select("id", F.lit(None).cast("string").alias("text"))
    wide = spark.range(20).select(F.lit("").alias("text"), F.array_repeat("id", 2000).alias("more"))
    for name, table in (("empty", empty), ("wide", wide)):
        sharding.write_shuffled(table, str(tmp_path / name), bucket_bytes=10_000)
        stored = spark.read.parquet(str(tmp_path / name))
        assert stored.count() == table.count()
        assert stored.select("bucket").distinct().count() > 5


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_hold_every_row_once(spark, odd_rows, documents, tmp_path, shards):
    for name, table in (("odd", odd_rows), ("documents", documents), ("none", odd_rows.limit(0))):
        path = str(tmp_path / name)
        sharding.write_shuffled(table, path, seed=5, bucket_bytes=200_000)
        rows = sharding.read_shards(spark, path, shards).toPandas()
        assert sorted(r.doc_id for r in rows["record"]) == sorted(
            r.doc_id for r in table.select("doc_id").collect()
        )
        slots = rows.groupby("shard")["slot"].apply(lambda s: sorted(s) == list(range(len(s))))
        assert slots.all()
        if len(rows):
            sizes = np.bincount(rows["shard"], minlength=shards)
            assert len(sizes) == shards and sizes.max() - sizes.min() <= 1


def test_leaks_equal_brute_force(spark):
    """Random texts of few words, numbers and item passages, with values changed here and there."""
    rng = np.random.default_rng(6)
    vocabulary = [f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"]

    def sentence(size):
        return [str(rng.integers(10, 99)) if rng.random() < 0.2 else str(rng.choice(vocabulary)) for _ in range(size)]

    items = [sentence(int(rng.integers(5, 20))) for _ in range(12)]
    texts = []
    for _ in range(150):
        item = items[rng.integers(len(items))]
        start = int(rng.integers(0, max(1, len(item) - 7)))
        passage = list(item[start : start + int(rng.integers(6, 20))])
        swap = {w: str(rng.integers(10, 99)) for w in set(passage) if w.isdigit() and rng.random() < 0.8}
        passage = [swap.get(w, w) if rng.random() < 0.95 else "5" for w in passage]
        texts.append(sentence(int(rng.integers(0, 12))) + passage + sentence(int(rng.integers(0, 12))))

    def leaks(text, item):
        n = min(8, len(item))
        copies = {}
        for i in range(len(item) - n + 1):
            for j in range(len(text) - n + 1):
                a, b = item[i : i + n], text[j : j + n]
                if a == b:
                    return True
                plain = sum(not w.isdigit() for w in a)
                if 3 <= plain < n and all(v == w or (v.isdigit() and w.isdigit()) for v, w in zip(a, b)):
                    copies.setdefault(j - i, []).append((plain, {p for p in zip(a, b) if p[0].isdigit()}))
        for windows in copies.values():
            pairs = set().union(*(p for _, p in windows))
            one_to_one = len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
            if one_to_one and (len(windows) >= 3 or n < 8 or max(k for k, _ in windows) >= 5):
                return True
        return False

    wanted = {(i, k) for i, t in enumerate(texts) for k, item in enumerate(items) if leaks(t, item)}
    assert all_leaks(spark, [" ".join(t) for t in texts], [" ".join(t) for t in items]) == wanted
    assert 40 < len(wanted)
