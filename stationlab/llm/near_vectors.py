"""Similarity join of vectors by an epsilon grid order.

For unit vectors, a cosine of at least c means a distance of at most eps = sqrt(2 - 2 c).
The vectors are sorted by the grid cells, eps wide, in which their leading principal
components lie, and cut into blocks of the sorted sequence. Starting from the whole
sequence, pairs of intervals are split again and again. A pair is dropped as soon as the
bounding boxes of its intervals are more than eps apart. The remaining pairs of blocks are
compared in full, so no link is missed and none is made up. A task compares the blocks of two
regions of the sequence, so a vector is sent once for each region near it, not for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from stationlab.llm.components import connected_components
from stationlab.llm.texts import text_udf
from stationlab.sources.catalog import materialize

#: Vectors of a block, blocks of a region, intervals that an interval is split into, and
#: components of the grid and of the boxes.
BLOCK = 512
REGION = 32
SPLIT = 16
GRID = 3
BOX = 12


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors in double precision, scaled to length 1; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _apart(low_a, high_a, low_b, high_b) -> F.Column:
    """Squared distance of two boxes."""
    gaps = F.zip_with(
        F.zip_with(low_a, high_b, lambda x, y: x - y),
        F.zip_with(low_b, high_a, lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0)),
    )
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)


def _near_blocks(blocks: DataFrame, eps: float) -> DataFrame:
    """Pairs a <= b of blocks (block, low, high) whose boxes are at most ``eps`` apart."""
    levels = [blocks]
    sides = range(len(blocks.first()["low"]))
    while levels[-1].count() > 1:
        above = levels[-1].withColumn("block", F.floor(F.col("block") / SPLIT))
        boxes = above.groupBy("block").agg(
            F.array(*[F.min(F.col("low")[i]) for i in sides]).alias("low"),
            F.array(*[F.max(F.col("high")[i]) for i in sides]).alias("high"),
        )
        levels.append(materialize(boxes))
    pairs = levels[-1].select(F.col("block").alias("a"), F.col("block").alias("b"))
    for level in reversed(levels[:-1]):
        parts = level.withColumn("parent", F.floor(F.col("block") / SPLIT))
        one = parts.toDF("a", "low_a", "high_a", "parent_a")
        two = parts.toDF("b", "low_b", "high_b", "parent_b")
        pairs = materialize(
            pairs.toDF("parent_a", "parent_b")
            .join(one, "parent_a")
            .join(two, "parent_b")
            .where("a <= b")
            .where(_apart("low_a", "high_a", "low_b", "high_b") <= eps * eps + 1e-9)
            .select("a", "b")
        )
    return pairs


def links_between(
    one: np.ndarray, two: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which vectors of two blocks are linked, and for each the smallest row of ``one`` that
    it is connected to within the two (len(one) for none)."""
    linked = one @ two.T >= cosine
    none = len(one)
    if not linked.any():
        return linked, np.full(none, none), np.full(len(two), none)
    rows = np.where(linked.any(axis=1), np.arange(none), none)
    while True:
        columns = np.where(linked, rows[:, None], none).min(axis=0, initial=none)
        lower = np.minimum(rows, np.where(linked, columns, none).min(axis=1, initial=none))
        if (lower == rows).all():
            return linked, rows, columns
        rows = lower


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` (above 0).

    One row for each row of ``vectors`` (vec_id, embedding): ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (the smallest vec_id reachable by links) and
    ``kept``, whether that is the row itself. Vectors that are null, empty or zero, or hold a
    null or non-finite number, have no links. Equal vectors are compared once and counted
    as often as they occur. A shorter vector is compared as if filled up with zeros.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("v").isNotNull() & ~odd & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("class", F.when(usable, F.xxhash64("v")))
    classes = materialize(
        rows.where("class is not null")
        .groupBy("class")
        .agg(F.first("v").alias("v"), F.count("*").alias("copies"), F.min("vec_id").alias("low"))
    )
    width = classes.agg(F.max(F.size("v"))).first()[0]
    ids = rows.select("vec_id", "class")
    if width is None:
        return ids.select(
            "vec_id",
            F.lit(0).cast("long").alias("n_links"),
            F.col("vec_id").alias("component_id"),
            F.lit(True).alias("kept"),
        )
    single = vectors.schema["embedding"].dataType == ArrayType(FloatType())
    sent = "array<float>" if single else "array<double>"
    found = materialize(_compare(classes, width, cosine, sent))
    counts = found.groupBy("class").agg((F.sum("links") - 1).alias("n_links"))
    roots = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    placed = classes.select("class", "low").join(
        roots.withColumnRenamed("node", "class"), "class", "left"
    )
    placed = placed.withColumn("root", F.coalesce("root", "class"))
    lowest = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    results = placed.join(lowest, "root").join(counts, "class")
    linked = ids.join(results, "class").select("vec_id", "n_links", "component_id")
    alone = ids.where("class is null").select(
        "vec_id", F.lit(0).cast("long"), F.col("vec_id").alias("component_id")
    )
    return linked.union(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _by_region(pairs: DataFrame) -> DataFrame:
    """Pairs a, b of blocks with their regions."""
    region = [F.floor(F.col(side) / REGION).alias(f"region_{side}") for side in ("a", "b")]
    return pairs.select(*region, "a", "b")


def _blocks_of_regions(near: DataFrame) -> DataFrame:
    """The blocks that each pair of regions (one, two) compares, each of them once."""
    regions = ["region_a", "region_b"]
    return near.select(*regions, "a").union(near.select(*regions, "b")).distinct().toDF("one", "two", "block")


def _compare(classes: DataFrame, width: int, cosine: float, sent: str) -> DataFrame:
    """For each class and block pair with links: links counted with copies, and a root class.

    Vectors are sent to the comparisons as type ``sent``, which must hold them exactly.
    """
    eps = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    size = min(BOX, width)
    filled = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    largest = F.array_max(F.transform("v", F.abs))
    scaled = F.transform(filled, lambda x: x / F.col("largest"))
    length = F.sqrt(F.aggregate("s", F.lit(0.0), lambda total, x: total + x * x))
    unit = (
        classes.withColumn("largest", largest)
        .withColumn("s", scaled)
        .select(array_to_vector(F.transform("s", lambda x: x / length)).alias("u"))
    )
    axes = PCA(k=size, inputCol="u", outputCol="p").fit(unit).pc.toArray()

    @text_udf("array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(_unit(batch, width) @ axes), dtype=object)

    cells = [F.floor(F.col("p")[i] / eps) if eps else F.col("p")[i] for i in range(min(GRID, size))]
    ordered = (
        classes.withColumn("p", project("v"))
        .repartitionByRange(*cells, "class")
        .sortWithinPartitions(*cells, "class")
        .withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id() % 2**33)
        .withColumn("run", F.floor(F.col("place") / BLOCK))
    )
    ordered = materialize(ordered.select("class", "v", "copies", "p", "part", "run"))
    boxes = ordered.groupBy("part", "run").agg(
        F.array(*[F.min(F.col("p")[i]) for i in range(size)]).alias("low"),
        F.array(*[F.max(F.col("p")[i]) for i in range(size)]).alias("high"),
    )
    numbered = materialize(
        boxes.withColumn("block", F.row_number().over(Window.orderBy("part", "run")) - 1)
    )
    pairs = _near_blocks(numbered.select("block", "low", "high"), eps)
    members = ordered.join(numbered.select("part", "run", "block"), ["part", "run"]).select(
        "block", "class", F.col("v").cast(sent), "copies"
    )
    near = _by_region(pairs)

    def compare(tile: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("block")
        units, copies = _unit(tile["v"], width), tile["copies"].to_numpy()
        classes, blocks = tile["class"].to_numpy(), tile["block"].to_numpy()
        found = [(classes[:0], classes[:0], copies[:0])]
        for a, b in zip(near["a"], near["b"], strict=True):
            one, two = (slice(*np.searchsorted(blocks, [x, x + 1])) for x in (a, b))
            linked, rows, columns = links_between(units[one], units[two], cosine)
            sums = [(one, rows, linked @ copies[two])]
            if a != b:
                sums.append((two, columns, copies[one] @ linked))
            for side, root, links in sums:
                some = links > 0
                found.append((classes[side][some], classes[one][root[some]], links[some]))
        return pd.DataFrame(dict(zip(["class", "root", "links"], map(np.concatenate, zip(*found)))))

    return (
        _blocks_of_regions(near)
        .join(members, "block")
        .groupBy("one", "two")
        .cogroup(near.groupBy("region_a", "region_b"))
        .applyInPandas(compare, "class long, root long, links long")
    )


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
