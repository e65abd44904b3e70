"""How text filters interact: what each one removes, in every order that they can run in.

Filters overlap, so what one seems to remove depends on those before it. Each document is
reduced to a mask, the letters of the filters that it fails. Documents of equal masks share
one cell, and a cell is replayed through all orders at once with higher-order functions. The work after
the count is therefore the same for a thousand and for a trillion documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.sources.catalog import materialize

#: The filters, by letter.
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]

#: What is counted for every order and step.
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column) -> Column:
    """The letters of the filters A to D that a text fails; a null text counts as empty.

    A: under 100 words. B: under 80 distinct words in 100. C: over 10 capital letters A-Z in
    100 characters. D: any of ``#$%&*|``. Words are separated by ASCII white space.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")

    def mask(words: Column) -> Column:
        n, length = F.size(words), F.length(text)
        capitals = length - F.length(F.translate(text, UPPER, ""))
        fails = {
            "A": n < 100,
            "B": 100 * F.size(F.array_distinct(words)).cast("long") < 80 * n.cast("long"),
            "C": 100 * capitals.cast("long") > 10 * length.cast("long"),
            "D": text.rlike(r"[#$%&*|]"),
        }
        return F.concat_ws("", *[F.when(fail, letter) for letter, fail in fails.items()])

    # A one-element array hands the words on by name, so that a text is split only once.
    return F.transform(F.array(words), mask)[0]


def document_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, ``good`` and ``toxic`` of every document.

    Filter E fails a document if one with a smaller doc_id has the same text, in whatever
    language. The first of each text is found by an aggregate, which a text with very many
    copies does not slow down, and goes back to its document by doc_id. A document without
    id neither fails E nor makes others fail it. One without label, or with a null one,
    is neither good nor toxic; of several labels each counts if any row has it.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = materialize(
        documents.select(
            "doc_id",
            F.coalesce("lang", F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            text_failures(F.col("text")).alias("mask"),
        )
    )
    first = narrow.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).dropna()
    judged = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    first = first.withColumn("first", F.lit(True))
    joined = narrow.join(first, ["doc_id", "digest"], "left").join(judged, "doc_id", "left")
    repeat = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return joined.select(
        "part",
        F.concat_ws("", "mask", F.when(repeat, "E")).alias("mask"),
        F.coalesce("good", F.lit(False)).cast("long").alias("good"),
        F.coalesce("toxic", F.lit(False)).cast("long").alias("toxic"),
    )


def replayed(orders: Column) -> Column:
    """The steps of all orders for one cell (``mask``, ``n``, ``good``, ``toxic``), as one array.

    Each order is folded from its first filter to its last. The state is whether the cell's
    documents are still there, and the steps so far.
    """
    none = F.lit(0).cast("long")
    n, mask = F.col("n"), F.col("mask")

    def step(state: Column, letter: Column) -> Column:
        fails, there = F.contains(mask, letter), state["there"]
        counts = {
            "kept": F.when(there & ~fails, n),
            "removed": F.when(there & fails, n),
            "redundant": F.when(~there & fails, n),
            "unique_fails": F.when(mask == letter, n),
            "good_lost": F.when(there & fails, F.col("good")),
            "toxic_lost": F.when(there & fails, F.col("toxic")),
        }
        row = F.struct(*[F.coalesce(counts[m], none).alias(m) for m in MEASURES])
        return F.struct((there & ~fails).alias("there"), F.concat(state["steps"], F.array(row)).alias("steps"))

    fields = ", ".join(f"{m}: bigint" for m in MEASURES)
    start = F.struct(
        F.lit(True).alias("there"), F.array().cast(f"array<struct<{fields}>>").alias("steps")
    )
    return F.flatten(
        F.transform(orders, lambda order: F.aggregate(F.split(order, ""), start, step, lambda s: s["steps"]))
    )


def audit_filters(failures: DataFrame) -> DataFrame:
    """A row for every part, order of the filters and step, from each document's failures.

    ``failures`` has part, mask, good and toxic, without nulls; see ``document_failures``.
    A part has at most 32 cells. Their arrays are merged by adding up element by element.
    ``shapley`` adds up what the step's filter removes over all orders; divided by their
    number it is the filter's fair share of the part's losses.
    """
    cells = failures.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    )
    cells = cells.select("part", replayed(F.lit(ORDERS)).alias("steps"))

    def added(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: F.struct(*[(x[m] + y[m]).alias(m) for m in MEASURES]))

    merged = cells.groupBy("part").agg(F.collect_list("steps").alias("cells"))
    merged = merged.select("part", F.reduce(F.slice("cells", 2, 32), F.col("cells")[0], added).alias("steps"))
    named = F.zip_with(
        F.flatten(F.transform(F.lit(ORDERS), lambda order: F.transform(
            F.sequence(F.lit(1), F.lit(len(FILTERS))), lambda k: F.struct(order.alias("filter_order"), k.alias("step"))
        ))),
        F.col("steps"),
        lambda place, counts: F.struct(
            place["filter_order"].alias("filter_order"),
            place["step"].alias("step"),
            F.substring(place["filter_order"], place["step"], F.lit(1)).alias("letter"),
            *[counts[m].alias(m) for m in MEASURES],
        ),
    )
    merged = merged.select("part", named.alias("steps"))
    removed = F.map_from_arrays(
        F.lit(list(FILTERS)),
        F.transform(
            F.lit(list(FILTERS)),
            lambda letter: F.reduce(
                F.filter("steps", lambda s: s["letter"] == letter),
                F.lit(0).cast("long"),
                lambda total, s: total + s["removed"],
            ),
        ),
    )
    rows = merged.select("part", removed.alias("shares"), F.explode("steps").alias("s"))
    return rows.select(
        "part", "s.filter_order", "s.step", *[f"s.{m}" for m in MEASURES],
        F.col("shares")[F.col("s.letter")].alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The interaction of the five filters over all documents, for each language."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return audit_filters(document_failures(documents, labels))
