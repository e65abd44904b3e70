"""Benchmark items in documents, found also when numbers, names or units were changed.

Windows of lower-case words are hashed and joined, which finds every passage with an item's
very words, whatever they are. An item shorter than a window is looked for as a whole.

To find changed passages, too, texts are turned into templates: numbers, units after a number,
and names become typed placeholders, other words are kept in lower case without punctuation.
Windows of template words are joined as well. The windows that belong to one copy are then
compared together: one benchmark value must stand for one document value throughout, and the
other way round. Everything is expressed in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.components import sized_broadcast
from stationlab.sources.catalog import materialize

#: Words of a window. Items of fewer than LEAST_RUN words only count as a whole line.
WINDOW = 8
LEAST_RUN = 5
#: Words of a template's window that must be no placeholders: LEAST_PLAIN if one window is to
#: tell a copy, or FEW_PLAIN if SEVERAL windows agree.
LEAST_PLAIN, FEW_PLAIN, SEVERAL = 5, 3, 3

#: Placeholders: signs that no plain word holds.
NUMBER, UNIT, NAME = "#", "~", "@"
#: Units that count as such after a number.
UNITS = """mm cm m km in ft yd mi mg g kg t lb oz ml l s min h ms hz kb mb gb tb
second seconds minute minutes hour hours day days week weeks month months year years
metre metres meter meters kilometre kilometres kilometer kilometers mile miles foot feet
inch inches gram grams kilogram kilograms pound pounds ounce ounces litre litres liter
liters gallon gallons degree degrees percent dollar dollars euro euros cent cents""".split()


def unpunctuated(text: Column) -> Column:
    """The text without signs other than letters, digits and sentence ends."""
    return F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\s.!?]+", "")


def as_words(text: Column) -> Column:
    """Lower-case words, without sentence ends."""
    bare = F.lower(F.regexp_replace(text, "[.!?]+", ""))
    return F.split(F.btrim(bare, F.lit(" \t\n\r\f\v")), r"\s+")


def template_words(text: Column) -> Column:
    """A template word for each of the words of an ``unpunctuated`` text.

    A word with a digit is a number. A name is a capitalised word that starts no sentence.
    """
    named = F.regexp_replace(text, r"\p{Lu}(?<=[^\s.!?]\s.)\p{Ll}+(?![^\s.!?])", NAME)
    numbered = F.regexp_replace(named, r"(?<!\S)[^\s\p{N}]*+\p{N}\S*", NUMBER)
    units = "|".join(UNITS)
    return as_words(
        F.regexp_replace(numbered, rf"{NUMBER}(\s)(?i:{units})(?![^\s.!?])", f"{NUMBER}$1{UNIT}")
    )


def window_hashes(words: Column, length: int = WINDOW) -> Column:
    """A hash for each run of ``length`` words; none if the text is shorter.

    The words are bound to a variable first. Inside the loop over the windows, their
    expression would be computed anew for every window.
    """

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (length - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, length)))

    bound = F.filter(F.array(words), lambda w: F.size(w) >= length)
    return F.flatten(F.transform(bound, hashes))


def is_placeholder(word: Column) -> Column:
    return word.isin(NUMBER, UNIT, NAME)


def replaced_hashes(words: Column, template: Column) -> Column:
    """A hash of the words of each window that has placeholders in the template.

    A template window without any holds the very words. Together with ``window_hashes`` of
    the template, these are therefore the hashes of all windows of words.
    """

    def hashes(text: Column) -> Column:
        n = F.size(text["words"])
        slots = F.filter(
            F.sequence(F.lit(1), n), lambda i: is_placeholder(F.get(text["template"], i - 1))
        )
        around = F.transform(
            slots,
            lambda i: F.sequence(
                F.greatest(i - (WINDOW - 1), F.lit(1)), F.least(i, n - (WINDOW - 1))
            ),
        )
        starts = F.array_distinct(F.flatten(around))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(text["words"], i, WINDOW)))

    both = F.array(F.struct(words.alias("words"), template.alias("template")))
    bound = F.filter(both, lambda text: F.size(text["words"]) >= WINDOW)
    return F.flatten(F.transform(bound, hashes))


def windows_at(words: str, place: str) -> Column:
    """The window of an array of words at a place counted from 0."""
    return F.slice(F.col(words), F.col(place) + 1, WINDOW)


def line_hashes(text: Column) -> Column:
    """A hash for the words of each line of an ``unpunctuated`` text.

    It differs from the hash of the same words as a window.
    """
    return F.transform(F.split(text, r"[\r\n]+"), lambda line: F.xxhash64(F.lit("line"), as_words(line)))


def exact_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``window`` and ``length`` of each run of WINDOW lower-case words of an item.

    A shorter item is one window of all its words. If it has fewer than LEAST_RUN words, these
    have to be a whole line of a document, and ``length`` is 0. One word alone is no evidence:
    items of a single word, or none, have no window.
    """
    items = benchmark.select("item_id", as_words(unpunctuated(F.col("text"))).alias("words"))
    size = F.size("words")
    hashes = (
        F.when(size < LEAST_RUN, F.array(F.xxhash64(F.lit("line"), "words")))
        .when(size < WINDOW, F.array(F.xxhash64("words")))
        .otherwise(window_hashes(F.col("words")))
    )
    length = F.when(size < LEAST_RUN, 0).otherwise(F.least(size, F.lit(WINDOW)))
    return items.where(size > 1).select("item_id", F.explode(hashes).alias("window"), length.alias("length")).distinct()


def template_windows(benchmark: DataFrame) -> DataFrame:
    """The windows with placeholders of each item, for items of LEAST_RUN words or more.

    ``item_id``, ``window``, its place ``item_at``, its words ``item_words``, ``slots`` (for each
    word, whether it is a placeholder) and ``plain``, the number of words that are none. A
    window has at least FEW_PLAIN of them. An item shorter than WINDOW is one window.
    """
    text = unpunctuated(F.col("text"))
    items = benchmark.select(
        "item_id", as_words(text).alias("words"), template_words(text).alias("template")
    ).where(F.size("words") >= LEAST_RUN)
    whole = F.array(F.xxhash64("template"))
    hashes = F.when(F.size("words") < WINDOW, whole).otherwise(window_hashes(F.col("template")))
    placed = items.select("*", F.posexplode(hashes).alias("item_at", "window")).select(
        "item_id",
        "window",
        "item_at",
        windows_at("words", "item_at").alias("item_words"),
        F.transform(windows_at("template", "item_at"), is_placeholder).alias("slots"),
    )
    plain = F.size(F.filter("slots", lambda s: ~s))
    return placed.withColumn("plain", plain).where((plain >= FEW_PLAIN) & (plain < F.size("slots")))


def slot_values(one: Column, two: Column, slots: Column) -> Column:
    """Pairs of the words that stand in two windows' slots, with the kinds of the pairs."""
    both = F.zip_with(one, two, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.filter(F.zip_with(both, slots, lambda p, s: F.when(s, p)), lambda p: p.isNotNull())


def consistent(pairs: Column) -> Column:
    """Whether each value on one side stands for one value on the other, both ways."""
    kinds = F.size(F.array_distinct(pairs))
    return (kinds == F.size(F.array_distinct(F.transform(pairs, lambda p: p["a"])))) & (
        kinds == F.size(F.array_distinct(F.transform(pairs, lambda p: p["b"])))
    )


def _windows_found(documents: DataFrame, exact: DataFrame, changeable: DataFrame) -> DataFrame:
    """Distinct windows of the benchmark in each document: ``doc_id``, ``text_key``, ``window`` and
    ``open``, true for windows of templates."""
    exact_lengths = {r.length for r in exact.select("length").distinct().collect()}
    open_lengths = {r[0] for r in changeable.select(F.size("slots")).distinct().collect()}
    bare = documents.where("text is not null").select(
        "doc_id", "text_key", unpunctuated(F.col("text")).alias("bare")
    )
    words = bare.select(
        "*", as_words(F.col("bare")).alias("words"), template_words(F.col("bare")).alias("template")
    )
    windows = F.concat(
        window_hashes(F.col("template")),
        replaced_hashes(F.col("words"), F.col("template")),
        *(window_hashes(F.col("words"), n) for n in sorted(exact_lengths - {0, WINDOW})),
        *(window_hashes(F.col("template"), n) for n in sorted(open_lengths - {WINDOW})),
        *([line_hashes(F.col("bare"))] if 0 in exact_lengths else []),
    )
    hashes = exact.select("window", F.lit(False).alias("open")).union(
        changeable.select("window", F.lit(True))
    )
    return materialize(
        words.select("doc_id", "text_key", F.explode(windows).alias("window"))
        .join(sized_broadcast(hashes.distinct(), exact.count() + changeable.count()), "window")
        .distinct()
    )


def _changed_copies(documents: DataFrame, found: DataFrame, changeable: DataFrame) -> DataFrame:
    """Copies of items with other values: ``doc_id``, ``text_key``, ``item_id`` and ``n_windows``.

    Windows that lie equally far apart in both texts belong to one copy. All its values are
    compared together, so windows that contradict each other are no copy. A copy has a
    window with LEAST_PLAIN plain words, or SEVERAL windows, or it is a whole short item.
    """
    similar = found.where("open").select("doc_id", "text_key").distinct()
    side = sized_broadcast(similar.toDF("id", "key"), similar.count())
    same = documents["doc_id"].eqNullSafe(side["id"]) & (documents["text_key"] == side["key"])
    lengths = sorted(r[0] for r in changeable.select(F.size("slots")).distinct().collect())
    words = documents.join(side, same, "left_semi").select(
        "doc_id", "text_key", unpunctuated(F.col("text")).alias("bare")
    ).select("doc_id", "text_key", as_words(F.col("bare")).alias("words"), template_words(F.col("bare")).alias("template"))
    placed = [
        words.select("doc_id", "text_key", "words", F.posexplode(window_hashes(F.col("template"), n)).alias("at", "window"))
        for n in lengths
    ]
    if not placed:
        return found.where("false").select("doc_id", "text_key", F.lit(None).alias("item_id"), F.lit(0).alias("n_windows"))
    every = placed[0]
    for more in placed[1:]:
        every = every.union(more)
    met = every.join(sized_broadcast(changeable, changeable.count()), "window").select(
        "doc_id",
        "text_key",
        "item_id",
        (F.col("at") - F.col("item_at")).alias("shift"),
        "item_at",
        ((F.col("plain") >= LEAST_PLAIN) | (F.size("slots") < WINDOW)).alias("telling"),
        slot_values(F.col("item_words"), F.slice("words", F.col("at") + 1, F.size("slots")), F.col("slots")).alias("pairs"),
    )
    copies = met.groupBy("doc_id", "text_key", "item_id", "shift").agg(
        F.flatten(F.collect_set("pairs")).alias("pairs"),
        F.max("telling").alias("telling"),
        F.count_distinct("item_at").alias("n_windows"),
    )
    return (
        copies.where(consistent(F.col("pairs")) & (F.col("telling") | (F.col("n_windows") >= SEVERAL)))
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.max("n_windows").alias("n_windows"))
    )


def _prepared(documents: DataFrame, benchmark: DataFrame):
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    exact, changeable = materialize(exact_windows(benchmark)), materialize(template_windows(benchmark))
    found = _windows_found(documents, exact, changeable)
    return exact, found, _changed_copies(documents, found, changeable)


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a passage of.

    Returns ``doc_id``, ``text_key`` (a hash of the text, which tells repeated ids apart),
    ``item_id``, ``n_windows`` (the item's windows found word for word, or else those of its
    longest changed copy) and ``verbatim`` (whether the very words were found, in upper or
    lower case). Null texts, and items of one word or none, are in no pair.
    """
    exact, found, changed = _prepared(documents, benchmark)
    same = found.where("not open").join(exact, "window").groupBy("doc_id", "text_key", "item_id")
    same = same.agg(F.count_distinct("window").alias("n_windows"), F.lit(True).alias("verbatim"))
    return (
        same.union(changed.withColumn("verbatim", F.lit(False)))
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.max(F.struct("verbatim", "n_windows")).alias("best"))
        .select("doc_id", "text_key", "item_id", "best.n_windows", "best.verbatim")
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, that hold no passage of the benchmark.

    Rows with a null or empty text stay. Repeated rows stay or go together; rows of one id
    with different texts are judged one by one. The items of a passage are not listed, so a
    phrase that many items share costs no more than another.
    """
    _, found, changed = _prepared(documents, benchmark)
    leaks = found.where("not open").select("doc_id", "text_key").union(changed.select("doc_id", "text_key"))
    leaks = materialize(leaks.distinct())
    side = sized_broadcast(leaks.toDF("id", "key"), leaks.count())
    same = documents["doc_id"].eqNullSafe(side["id"]) & (
        F.xxhash64(documents["text"]) == side["key"]
    )
    return documents.join(side, same, "left_anti")


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return leaked_items(documents, benchmark).drop("text_key")
