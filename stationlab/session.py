"""Session settings the jobs are designed around.

Adaptive execution re-plans at run time from measured shuffle sizes: it
coalesces small partitions, splits skewed join partitions, and turns a join
into a broadcast only when the measured side is small. The jobs set no
partition counts of their own, and writes that must replace only some
partitions say so per write. These defaults apply only where the session or
cluster has not set the key already.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set each recommended runtime setting that the session does not set yet."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
