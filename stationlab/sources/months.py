"""Stored tables whose months are replaced together, in one step.

A merge writes the months that it touches to a new folder. Then it appends one small file to
the table of published months, which tells readers where each month now lies. The file also
holds the merge's mark. Until it is there, readers see the old months; from then on they see
the new ones, and the mark with them. A merge that dies at any point leaves the old state.

Folders of replaced months stay, as readers may still use them. One writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationlab.sources.catalog import read_parquet_if_exists

PUBLISHED = "version bigint, month_key int, folder string, mark bigint"


def month_key(day: Column | str) -> Column:
    """The month of a day as a number, such as 202403."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


@dataclass(frozen=True)
class MonthStore:
    """Rows with a ``month_key`` under one folder of a shared file system."""

    spark: SparkSession
    path: str

    def _published(self) -> DataFrame | None:
        return read_parquet_if_exists(self.spark, f"{self.path}/published")

    def mark(self) -> int | None:
        """The greatest mark of the published merges; None before the first one."""
        published = self._published()
        return None if published is None else published.agg(F.max("mark")).first()[0]

    def months_since(self, mark: int | None) -> set[int]:
        """The months published with a greater mark; all of them without one."""
        published = self._published()
        if published is None:
            return set()
        later = published.where(F.col("month_key").isNotNull())
        if mark is not None:
            later = later.where(F.col("mark") > mark)
        return {r[0] for r in later.select("month_key").distinct().collect()}

    def read(self, months: list[int] | None = None) -> DataFrame | None:
        """The published rows, of the given months or of all; None where there are none.

        The list of months that the driver reads has one entry for each month and merge.
        """
        published = self._published()
        if published is None:
            return None
        if months is not None:
            published = published.where(F.col("month_key").isin(months))
        current = published.groupBy("month_key").agg(F.max_by("folder", "version").alias("folder"))
        folders = sorted(f"{self.path}/{r.folder}/month={r.month_key}" for r in current.collect() if r.folder)
        return self.spark.read.parquet(*folders) if folders else None

    def publish(self, rows: DataFrame, mark: int, months: list[int] | None = None) -> None:
        """Put ``rows`` in the place of the stored rows of their months.

        ``rows`` may come from this store: its files are never overwritten. Of the ``months``
        given, those without rows become empty. The rows of a month are brought together
        first, so that a small month is one file, while Spark splits a large one.
        """
        folder = f"months-{uuid.uuid4().hex}"
        written = Observation(folder)
        (
            rows.withColumn("month", F.col("month_key"))
            .hint("rebalance", "month_key")
            .observe(written, F.collect_set("month_key").alias("months"))
            .write.partitionBy("month")
            .parquet(f"{self.path}/{folder}")
        )
        full = set(written.get["months"])
        published = self._published()
        version = 1 + (0 if published is None else published.agg(F.max("version")).first()[0])
        entries = [(version, m, folder if m in full else None, mark) for m in sorted(full.union(months or []))]
        entries = entries or [(version, None, None, mark)]
        self.spark.createDataFrame(entries, PUBLISHED).coalesce(1).write.mode("append").parquet(f"{self.path}/published")
