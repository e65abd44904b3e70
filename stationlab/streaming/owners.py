"""Which stream a folder belongs to.

A stream with a new checkpoint counts its batches from 0 again. Folders that remember batch
ids can therefore serve one stream only.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from stationlab.sources.catalog import read_parquet_if_exists


class ForeignStoreError(RuntimeError):
    """A stream would merge into a store that another stream's batches have built."""


def claim(spark: SparkSession, store_dir: str, owner: str) -> None:
    """Record the stream that builds a store, or check that it is this one."""
    path = f"{store_dir}/_owner"
    known = read_parquet_if_exists(spark, path)
    if known is None:
        spark.createDataFrame([(owner,)], "owner string").coalesce(1).write.parquet(path)
    elif (builder := known.first()[0]) != owner:
        raise ForeignStoreError(
            f"{store_dir} was built by the stream with checkpoint {builder}; batches of {owner} "
            "count from 0 again and would be taken for merged ones. Use a new store."
        )
