"""Shuffled shards of equal row counts by an external shuffle in two passes.

The first pass scatters the records by seeded hashes into buckets that fit into memory. The
second one takes each bucket, applies a Fisher-Yates shuffle, and writes it. The buckets in
their order are then one random order of all records. Shards are even stretches of it, so
their row counts differ by at most one, whatever the records hold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from stationlab.llm.components import sized_broadcast
from stationlab.sources.catalog import checkpoint_root

#: Bytes of records of a bucket, on average.
BUCKET_BYTES = 16_000_000
#: Bytes that a record takes besides its values, and those of a value of fixed size.
ROW_BYTES, VALUE_BYTES = 32, 8


def record_bytes(records: DataFrame) -> Column:
    """About the bytes of a record, from all its columns; nested values by their length as text."""
    size = F.lit(ROW_BYTES + VALUE_BYTES * len(records.columns)).cast("long")
    for field in records.schema:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = value.cast("string")
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        size += F.coalesce(F.octet_length(value), F.lit(0))
    return size


def write_shuffled(
    records: DataFrame, path: str, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> None:
    """Write the records to ``path``, a new folder, as buckets shuffled within.

    ``records`` should come straight from stored tables: a record is scattered by its place in
    them, so that rows which are equal in every column spread over the buckets, too. The
    output has the columns ``bucket``, ``place`` (from 0 within the bucket) and ``record``.
    """
    total = records.agg(F.sum(record_bytes(records))).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    scattered = (
        records.select(F.struct("*").alias("record"))
        .withColumn("ticket", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
        .withColumn("bucket", F.pmod("ticket", F.lit(buckets)))
    )
    (
        scattered.repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", "ticket")
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
        .write.parquet(path)
    )


def read_shards(spark: SparkSession, path: str, shards: int) -> DataFrame:
    """The records written by ``write_shuffled`` with their ``shard`` and ``slot``.

    Shard k holds the k-th stretch of the shuffled order; slots count from 0 without a gap.
    The first shards have one row more if the rows do not divide evenly.
    """
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    buckets, rows = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    short, longer = divmod(rows, shards)
    at, cut = F.col("at"), longer * (short + 1)
    least = max(short, 1)
    return (
        stored.join(sized_broadcast(starts, buckets), "bucket")
        .withColumn("at", F.col("start") + F.col("place"))
        .select(
            "record",
            F.when(at < cut, F.floor(at / (short + 1)))
            .otherwise(longer + F.floor((at - cut) / least))
            .cast("int")
            .alias("shard"),
            F.when(at < cut, at % (short + 1)).otherwise((at - cut) % least).alias("slot"),
        )
    )


def document_shards(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """Shuffle all documents into shards and list what each one holds.

    The shards themselves are kept in a new folder of the shared checkpoint folder.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    path = f"{checkpoint_root(spark)}/shards-{uuid.uuid4().hex}"
    write_shuffled(documents, path, seed=11)
    text = F.coalesce("record.text", F.lit(""))
    return read_shards(spark, path, shards).select(
        "record.doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
