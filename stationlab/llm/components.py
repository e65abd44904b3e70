"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.sources.catalog import materialize


#: Links that one task of the component search handles at least.
LINKS_PER_TASK = 200_000


def release_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so when the driver collects garbage, which a driver with memory to spare seldom
    does. Searches of many steps would fill the executors' disks until then.
    """
    spark.sparkContext._jvm.System.gc()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node with a link.

    ``edges`` has columns a and b of one type, without nulls; direction, repeats and
    self-links do not matter. Alternating star steps: each node's neighbours are linked to
    the smallest of them, first the larger neighbours, then the smaller ones. The graph
    becomes one star for each component in a few rounds, however long its paths are. Minima
    are aggregated before they are joined, so a node with very many links is no single
    task's work.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(links.distinct())
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if now == mark or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        mark = now
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (
            both.join(lowest, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = lowest.union(smaller).toDF("a", "b").where("a != b").distinct()
        # The number of links hardly grows, so a few tasks are enough for a small graph.
        links = materialize(links.coalesce(1 + now[0] // LINKS_PER_TASK))
        release_files(links.sparkSession)


def sized_broadcast(side: DataFrame, rows: int, most: int = 2_000_000) -> DataFrame:
    """Mark a narrow side of a join for broadcast if its counted ``rows`` are at most ``most``.

    A larger side is left as it is, and both sides are shuffled by the key.
    """
    return F.broadcast(side) if rows <= most else side
