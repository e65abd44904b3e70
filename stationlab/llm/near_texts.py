"""Similarity join of texts by the Jaccard index of their word shingles.

Every pair of texts whose shingle sets overlap enough is linked, none is missed:

1. Texts with equal sets form a class. Only classes are compared.
2. Each set gets keys of which linked sets have at least one in common, and classes that
   share a key are gathered in candidate groups. For high thresholds the keys are parts of
   the set (``part_keys``), for lower ones neighbouring shingles (``neighbour_keys``).
3. Groups are cut into tiles of two blocks of sets in equal or neighbouring size bands. In a
   tile, hashed bitmaps bound each overlap from above by counting differing bits. Only pairs
   that pass, and that are not connected yet, have their sorted sets intersected.
4. The links' connected components are the result.

Passages that many texts quote tie unlike texts to each other, the more the larger the
collection is. Groups of more sets than one block are therefore gathered again by their rarest
shingles, counted over all sets of such groups. What is still large is broken up by bitmaps
alone, which are a small part of the sets' size. Only what stays together is sent to tiles
with its whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.components import connected_components, release_files, sized_broadcast
from stationlab.llm.texts import scramble, shingle_sets, text_udf
from stationlab.sources.catalog import materialize

#: Most sets of one block of a tile.
BLOCK = 2048

#: From this percentage on, parts hold enough shingles to be equal in near copies only.
PARTS_FROM = 88

#: From this percentage on, linked sets have enough neighbouring shingles in common.
NEIGHBOURS_FROM = 67


@lru_cache(maxsize=8)
def size_bands(percent: int, largest: int = 2**31) -> np.ndarray:
    """Lower ends of the size bands: a linked set is in the same band or the next."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, -(-ends[-1] * 100 // percent)))
    return np.array(ends)


def band_of(size: int, percent: int) -> int:
    return int(np.searchsorted(size_bands(percent), size, side="right")) - 1


def most_differing(band: int, percent: int) -> int:
    """Most shingles that are in only one of two linked sets, the smaller one of this band.

    Sets of a and b shingles with an intersection of i are linked if 100 i >= percent * (a +
    b - i). Then a + b - 2 i is at most (100 - percent) / (100 + percent) * (a + b).
    """
    smaller = int(size_bands(percent)[band + 1]) - 1
    larger = smaller * 100 // percent
    return (100 - percent) * (smaller + larger) // (100 + percent)


def class_of(shingles: np.ndarray) -> int:
    """One number for a set of shingles: equal for equal sets."""
    total = scramble(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(scramble(np.array([total]))[0].astype(np.int64))


def neighbour_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which linked, unequal sets have at least one in common.

    Place the union of two linked sets, u shingles, in a circle by their hashes. At least
    percent / 100 * u are in both sets, and each of the others parts one pair of neighbours.
    So (2 * percent - 100) / 100 * u pairs are neighbours in either set. Two sets of n pairs
    that share t of them cannot differ in all of their lowest n - t + 1 pairs. Texts that
    only quote the same passage rarely have a pair in common, as their other shingles lie
    between. For percentages that promise no pairs, single shingles take their place.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, dtype=np.int64)
    if percent >= NEIGHBOURS_FROM:
        pairs, promised = scramble(shingles) + np.roll(shingles, -1), 2 * percent - 100
    else:
        pairs, promised = shingles, percent
    first = n - -(-n * promised // 100) + 1
    return np.sort(scramble(pairs))[:first].view(np.int64)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which linked, unequal sets have at least one in common.

    Two linked sets differ in at most d shingles, where d follows from their size band. Each
    set is cut by hash ranges into d + 1 parts, so linked sets have an equal part.

    A set takes part in the comparisons of its own band and of the one below. An empty part
    says nothing about a set. When sets share one, a pair may have all its equal parts
    empty; some other part then differs in just one shingle. Sets with an empty part
    therefore also get a key for each part with one shingle left out.
    """
    if not len(shingles):
        return np.zeros(0, dtype=np.int64)
    own = band_of(len(shingles), percent)
    spread = scramble(shingles)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
    keys = []
    for band in {own, max(own - 1, 0)}:
        parts = most_differing(band, percent) + 1
        if parts < 2:
            continue
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        sums = running[ends[1:]] - running[ends[:-1]]
        salt = np.arange(parts, dtype=np.uint64) * np.uint64(2 * band + 1) + np.uint64(band << 40)
        filled = ends[1:] > ends[:-1]
        keys.append(scramble(sums + scramble(salt))[filled])
        empty = int((~filled).sum())
        if empty:
            near = scramble(salt + np.uint64(1 << 60))
            less = sums[part.astype(np.int64)] - spread + near[part.astype(np.int64)]
            keys += [scramble(less), scramble(sums + near)]
            if 2 * empty >= parts + 1:
                keys.append(scramble(np.array([(band << 32) + (1 << 61)], dtype=np.uint64)))
    return np.concatenate(keys).astype(np.int64) if keys else np.zeros(0, dtype=np.int64)


def describe_sets(width: int):
    """A column function of a text: its number of shingles, its class and its bitmap.

    Class and bitmap are null for a text without shingles.
    """

    @text_udf("size long, class long, map binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = list(shingle_sets(texts, width))
            classes = [class_of(s) if len(s) else None for s in sets]
            maps = [bitmap(s, bitmap_bits(len(s))).tobytes() if len(s) else None for s in sets]
            yield pd.DataFrame(
                {
                    "size": [len(s) for s in sets],
                    "class": pd.array(classes, dtype="Int64"),
                    "map": pd.Series(maps, dtype=object),
                }
            )

    return describe


def keys_of_sets(width: int, percent: int):
    """A column function of a text: its class and keys; no keys for a class met before.

    What was met counts within one task only, and each task's input is the same when it is
    run again. A class copied any number of times so yields a few rows for each key.
    """

    @text_udf("class long, keys array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        met: set[int] = set()
        for texts in batches:
            rows = []
            for s in shingle_sets(texts, width):
                own = class_of(s)
                if own in met:
                    found = []
                elif percent >= PARTS_FROM:
                    found = part_keys(s, percent)
                else:
                    found = neighbour_keys(s, percent)
                rows.append((own, found))
                if len(met) < 1_000_000:
                    met.add(own)
            yield pd.DataFrame(rows, columns=["class", "keys"])

    return keys


def sets_of_texts(width: int):
    """A column function of a text: its class and its sorted shingles."""

    @text_udf("class long, shingles array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(class_of(s), s.view(np.int64)) for s in shingle_sets(texts, width)]
            yield pd.DataFrame(rows, columns=["class", "shingles"])

    return sets


def bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Mark each shingle in ``bits`` bits, a power of two of at least 64, by its lowest bits."""
    row = np.zeros(bits, dtype=np.uint8)
    row[shingles.view(np.uint64) & np.uint64(bits - 1)] = 1
    return np.packbits(row).view(np.uint64)


def bitmap_bits(shingles: int) -> int:
    return max(64, 1 << (2 * shingles - 1).bit_length())


def spanning_forest(
    classes: np.ndarray,
    sizes: np.ndarray,
    maps: np.ndarray,
    percent: int,
    linked: Callable[[int, int], bool],
) -> list[tuple[int, int]]:
    """Pairs that the bitmaps let through and ``linked`` confirms, as few as connect them all.

    The sets are in ascending order of size.
    """
    root = np.arange(len(sizes))
    links = []
    for i in range(len(sizes) - 1):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        near = np.arange(i + 1, last)
        near = near[root[near] != root[i]]
        if not len(near):
            continue
        differing = np.bitwise_count(maps[near] ^ maps[i]).sum(axis=1, dtype=np.int64)
        both = sizes[near] + sizes[i]
        most = (both - differing) // 2
        for j in near[100 * most >= percent * (both - most)]:
            if root[j] != root[i] and linked(i, j):
                links.append((classes[i], classes[j]))
                root[root == root[j]] = root[i]
    return links


def links_in_tile(classes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among a tile's sets.

    The bitmaps are as wide as the largest set asks for, but no wider than four bits for each
    shingle of an average set. One very long text among many short ones so costs no memory;
    narrow bitmaps only let more pairs through to the exact intersection.
    """
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), classes[i]))
    classes, sets = [classes[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bits = min(bitmap_bits(int(sizes[-1])), bitmap_bits(2 * int(sizes.mean())))
    maps = np.array([bitmap(s, bits) for s in sets])

    def linked(i: int, j: int) -> bool:
        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * shared >= percent * (sizes[i] + sizes[j] - shared)

    return spanning_forest(classes, sizes, maps, percent, linked)


def candidates_in_tile(
    classes: np.ndarray, sizes: np.ndarray, maps: list[bytes], percent: int
) -> list[tuple[int, int]]:
    """A spanning forest of the pairs that may be linked as far as their bitmaps tell.

    Wider bitmaps are folded to the narrowest one's width.
    """
    order = np.lexsort((classes, sizes))
    words = min(map(len, maps)) // 8
    folded = [
        np.bitwise_or.reduce(np.frombuffer(maps[i], dtype=np.uint64).reshape(-1, words), axis=0)
        for i in order
    ]
    return spanning_forest(classes[order], sizes[order], np.array(folded), percent, lambda i, j: True)


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Assign each member (group, class, size) to its tiles: column ``tile``.

    A group of up to BLOCK sets is one tile. In a larger one each size band is dealt into
    blocks by hash, and every two blocks of the same or neighbouring bands meet in a tile.
    """
    ends = F.array(*[F.lit(int(e)) for e in size_bands(percent)])
    banded = members.withColumn("band", F.size(F.filter(ends, lambda e: e <= F.col("size"))))
    counts = banded.groupBy("group", "band").agg(F.count("*").alias("n"))
    totals = counts.groupBy("group").agg(F.sum("n").alias("total"))
    blocks = counts.join(totals, "group").select(
        "group", "band", "total", F.ceil(F.col("n") / BLOCK).alias("blocks")
    )

    def at(step: int, name: str) -> DataFrame:
        return blocks.select(
            "group", (F.col("band") + step).alias("band"), F.col("blocks").alias(name)
        )

    placed = (
        banded.join(blocks, ["group", "band"])
        .join(at(1, "below"), ["group", "band"], "left")
        .join(at(-1, "above"), ["group", "band"], "left")
        .withColumn("block", F.pmod(F.xxhash64("class", F.lit(3)), F.col("blocks")))
    )

    def meet(count: str, tile) -> F.Column:
        n = F.coalesce(F.col(count), F.lit(0)).cast("long")
        return F.when(n > 0, F.transform(F.sequence(F.lit(0).cast("long"), n - 1), tile)).otherwise(
            F.array().cast("array<struct<band:int,a:bigint,side:int,b:bigint>>")
        )

    def tile(band, a, side: int, b) -> F.Column:
        return F.struct(
            band.cast("int").alias("band"),
            a.cast("long").alias("a"),
            F.lit(side).alias("side"),
            b.cast("long").alias("b"),
        )

    band, block = F.col("band"), F.col("block")
    several = F.concat(
        meet("blocks", lambda j: tile(band, F.least(block, j), 0, F.greatest(block, j))),
        meet("above", lambda j: tile(band, block, 1, j)),
        meet("below", lambda j: tile(band - 1, j, 1, block)),
    )
    zero = F.lit(0)
    single = F.array(tile(zero, zero, 0, zero))
    return placed.select(
        "group",
        "class",
        F.explode(F.when(F.col("total") <= BLOCK, single).otherwise(several)).alias("tile"),
    )


def _closer_groups(members: DataFrame, percent: int) -> DataFrame:
    """Members (group, class, size, doc_id), with groups of over BLOCK sets broken up.

    In such a group, sets stay together if a chain of pairs connects them whose bitmaps allow
    a link. Linked sets always do. A set without any such pair has no link and is left out.
    """
    large = members.groupBy("group").count().where(F.col("count") > BLOCK).select("group")
    crowded = members.join(large, "group", "left_semi")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        found = candidates_in_tile(
            tile["class"].to_numpy(), tile["size"].to_numpy(), tile["map"].tolist(), percent
        )
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    pairs = (
        _tiles(crowded, percent)
        .join(crowded.select("class", "size", "map"), "class")
        .groupBy("group", "tile")
        .applyInPandas(compare, "a long, b long")
    )
    closer = connected_components(pairs).toDF("class", "group")
    columns = ["group", "class", "size", "doc_id"]
    return (
        members.join(large, "group", "left_anti")
        .select(*columns)
        .union(crowded.drop("group").join(closer, "class").select(*columns))
    )


def shared_keys(keyed: DataFrame) -> DataFrame:
    """Links (a, b) from each class to the smallest one with the same key.

    ``keyed`` has ``class`` and its array of ``keys``. The smallest class is aggregated before
    it is joined, so a key of very many classes is no single task's work.
    """
    keys = keyed.select("class", F.explode("keys").alias("key"))
    lowest = keys.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    return (
        keys.join(lowest.where("low < high"), "key")
        .where("class != low")
        .select(F.col("class").alias("a"), F.col("low").alias("b"))
    )


def _sets_of(documents: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """``class`` and ``shingles`` of the texts with the members' doc_ids.

    A repeated doc_id brings other texts along, and a repeated row comes more than once.
    """
    wanted = sized_broadcast(
        members.select(F.col("doc_id").alias("wanted_id")).distinct(), members.count()
    )
    return (
        documents.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
        .select(sets_of_texts(width)("text").alias("s"))
        .select("s.class", "s.shingles")
    )


def linkable(sets: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """The ``sets`` that may have a link, with the number ``left`` of shingles to search by.

    Linked sets of at least n shingles share percent / 100 * n of them, so they cannot differ
    in all of their n - percent / 100 * n + 1 rarest ones. A shingle of one set only is rarest
    of all and nothing to search by. A set with enough of them has no link.
    """
    single = counts.where("low = high").groupBy("low").agg(F.count("*").alias("single"))
    n = F.size("shingles")
    left = n - F.ceil(n * percent / 100) + 1 - F.coalesce("single", F.lit(0))
    return (
        sets.join(single.withColumnRenamed("low", "class"), "class", "left")
        .select("class", "shingles", left.cast("int").alias("left"))
        .where("left > 0")
    )


def rarest_keys(sets: DataFrame, percent: int) -> DataFrame:
    """``class`` and those rarest ``keys`` of its set (class, shingles) that a linked set may share.

    Counts are only looked up for the shingles of sets that may have a link, which are few.
    """
    counts = (
        sets.select("class", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("count"), F.min("class").alias("low"), F.max("class").alias("high"))
    )
    return (
        linkable(sets, counts, percent)
        .select("class", "left", F.explode("shingles").alias("shingle"))
        .join(counts.where("low < high").select("shingle", "count"), "shingle")
        .groupBy("class", "left")
        .agg(F.sort_array(F.collect_set(F.struct("count", "shingle"))).alias("repeated"))
        .select("class", F.slice("repeated.shingle", F.lit(1), F.col("left")).alias("keys"))
    )


def _regrouped(documents: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Members with groups of over BLOCK sets gathered again by their rarest shingles."""
    large = members.groupBy("group").count().where(F.col("count") > BLOCK).select("group")
    crowded = materialize(members.join(F.broadcast(large), "group", "left_semi"))
    if crowded.isEmpty():
        return members
    sets = materialize(_sets_of(documents, crowded, width))
    keys = materialize(rarest_keys(sets, percent))
    closer = connected_components(shared_keys(keys)).toDF("class", "group")
    columns = members.columns
    return materialize(
        members.join(F.broadcast(large), "group", "left_anti")
        .select(*columns)
        .union(crowded.drop("group").join(closer, "class").select(*columns))
    )


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose sets of ``width``-word shingles have a Jaccard index of percent / 100.

    One row for each row of ``documents`` (doc_id, text): ``doc_id``, ``text_key`` (a hash of
    the text), ``n_shingles``, ``component_id`` (the smallest doc_id reachable by links) and
    ``kept``, true for the one text that stands for its component. A null text, or one without
    words, has no shingles and no links; it is its own component and is kept. Repeated ids
    are told apart by their texts; fully repeated rows get equal results.
    """
    documents = documents.select("doc_id", "text")
    rows = materialize(
        documents.select(
            "doc_id", F.xxhash64("text").alias("text_key"), describe_sets(width)("text").alias("s")
        ).select("doc_id", "text_key", F.col("s.size").alias("n_shingles"), "s.class", "s.map")
    )
    keys = materialize(
        documents.select(keys_of_sets(width, percent)("text").alias("k")).select("k.*")
    )
    groups = connected_components(shared_keys(keys)).toDF("class", "group")
    members = materialize(
        rows.groupBy("class")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("size"),
            F.min("map").alias("map"),
        )
        .join(groups, "class")
    )
    if percent < PARTS_FROM:
        members = _regrouped(documents, members, width, percent)
    members = materialize(_closer_groups(members, percent))
    release_files(documents.sparkSession)
    sets = (
        _sets_of(documents, members, width)
        .groupBy("class")
        .agg(F.first("shingles").alias("shingles"))
    )

    def verify(tile: pd.DataFrame) -> pd.DataFrame:
        found = links_in_tile(tile["class"].tolist(), tile["shingles"].tolist(), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = (
        _tiles(members, percent)
        .join(sets, "class")
        .groupBy("group", "tile")
        .applyInPandas(verify, "a long, b long")
    )
    return _labelled(rows, connected_components(links).toDF("class", "root"))


def _labelled(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Give each row its component and pick the one that is kept."""
    one = F.struct("doc_id", "text_key")
    classes = (
        rows.where("class is not null")
        .groupBy("class")
        .agg(F.min("doc_id").alias("low"), F.min(one).alias("chosen"))
        .join(roots, "class", "left")
        .withColumn("root", F.coalesce("root", "class"))
    )
    components = classes.groupBy("root").agg(
        F.min("low").alias("component_id"), F.min("chosen").alias("chosen")
    )
    placed = classes.select("class", "root").join(components, "root").drop("root")
    columns = ["doc_id", "text_key", "n_shingles"]
    linked = rows.join(placed, "class").select(
        *columns, "component_id", one.eqNullSafe(F.col("chosen")).alias("kept")
    )
    alone = rows.where("class is null").select(
        *columns, F.col("doc_id").alias("component_id"), F.lit(True).alias("kept")
    )
    return linked.union(alone)


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents``, all columns, with one text of each component left.

    Of a kept text's fully repeated rows (same doc_id and text) one is left. Rows without
    words are all kept, as they are near nothing.
    """
    found = materialize(near_duplicates(documents, width, percent))
    release_files(documents.sparkSession)

    def matching(keys: DataFrame, how: str, of: DataFrame) -> DataFrame:
        side = sized_broadcast(keys.toDF("id", "key"), keys.count())
        same = of["doc_id"].eqNullSafe(side["id"]) & (F.xxhash64(of["text"]) == side["key"])
        return of.join(side, same, how)

    rest = matching(
        found.where("not kept").select("doc_id", "text_key").distinct(), "left_anti", documents
    )
    repeated = found.where("kept and n_shingles > 0").groupBy("doc_id", "text_key").count()
    repeated = repeated.where("count > 1").drop("count")
    if repeated.isEmpty():
        return rest
    once = matching(repeated, "left_semi", rest).dropDuplicates(["doc_id", "text"])
    return matching(repeated, "left_anti", rest).union(once)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicates(documents, width=3, percent=90).select(
        "doc_id", "n_shingles", "component_id"
    )
