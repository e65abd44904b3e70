"""Daily precipitation totals maintained from the reading stream.

Readings more than thirty days late (received after the end of their day
plus thirty days) go to a side folder. The rest are reduced per reading
(station, day, time of day) to the latest received row and merged into a
readings store; totals per station and day are rebuilt for the months a batch
touched. Both merges are idempotent (a max over the reading's candidates, then
a recomputation), so a batch replayed after a failure changes nothing, and
progress lives in the stream's checkpoint. Late rows are stored by batch, so
their folder can serve one stream only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.dates import day_end_epoch_seconds, epoch_seconds, seconds_of_day
from stationlab.operators.station_day import valid_readings
from stationlab.sources.months import MonthStore, month_key
from stationlab.streaming.owners import claim

DAILY_SCHEMA = "station string, date date, precipitation double, readings bigint, last_received timestamp"


def lateness_days(received_at: F.Column, day: F.Column) -> F.Column:
    return (epoch_seconds(received_at) - day_end_epoch_seconds(day)) / F.lit(86400.0)


def daily_batch_merger(store_dir: str, late_dir: str, max_late_days: float = 30.0, owner: str | None = None):
    """``foreachBatch`` function merging one micro-batch into the readings and daily stores.

    ``owner`` names the stream whose batch ids the folder of late rows holds.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if owner is not None:
            claim(spark, store_dir, owner)
        # The batch can be re-read from its source files, so caching is enough here.
        valid = (
            valid_readings(batch)
            .withColumn("late", lateness_days(F.col("received_at"), F.col("day")) > max_late_days)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            _merge_batch(spark, valid, batch_id, store_dir, late_dir)
        finally:
            valid.unpersist()

    return merge


def _merge_batch(spark: SparkSession, valid: DataFrame, batch_id: int, store_dir: str, late_dir: str) -> None:
    (
        valid.where("late")
        .drop("late")
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(late_dir)
    )
    fresh = valid.where(~F.col("late")).select(
        "station",
        "day",
        seconds_of_day(F.col("date")).alias("second"),
        F.struct("received_at", "precipitation").alias("kept"),
        month_key("day").alias("month_key"),
    )
    months = [r[0] for r in fresh.select("month_key").distinct().collect()]
    if not months:
        return
    store = MonthStore(spark, f"{store_dir}/readings")
    stored = store.read(months)
    combined = fresh if stored is None else fresh.unionByName(stored.select(*fresh.columns))
    # Rows of one reading meet first: sorting them before the shuffle as well would find few copies.
    readings = combined.repartition("station", "day").groupBy("station", "day", "second", "month_key")
    store.publish(readings.agg(F.max("kept").alias("kept")), batch_id, months)
    daily = store.read(months).groupBy("station", F.col("day").alias("date"), "month_key").agg(
        F.sum("kept.precipitation").alias("precipitation"),
        F.count(F.lit(1)).alias("readings"),
        F.max("kept.received_at").alias("last_received"),
    )
    MonthStore(spark, f"{store_dir}/daily").publish(daily, batch_id, months)


def daily_stream_writer(readings: DataFrame, store_dir: str, late_dir: str, checkpoint_dir: str):
    return (
        readings.writeStream.foreachBatch(daily_batch_merger(store_dir, late_dir, owner=checkpoint_dir))
        .option("checkpointLocation", checkpoint_dir)
    )


def read_daily_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored totals; an empty table before the first batch that brought any."""
    stored = MonthStore(spark, f"{store_dir}/daily").read()
    if stored is None:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return stored.select("station", "date", "precipitation", "readings", "last_received")
