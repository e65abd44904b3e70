"""The raw reading stream: Parquet files landing in a folder, read with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

# Columns of a raw reading as delivered to the landing folder.
READING_SCHEMA = StructType(
    [
        StructField("station", StringType()),
        StructField("date", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("elevation", DoubleType()),
        StructField("name", StringType()),
        StructField("precipitation", DoubleType()),
        StructField("snowfall", DoubleType()),
        StructField("tmax", DoubleType()),
        StructField("tmin", DoubleType()),
        StructField("snow_depth", DoubleType()),
        StructField("qflag", StringType()),
        StructField("received_at", TimestampType()),
    ]
)


def reading_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw readings; each new file in ``landing_dir`` is read once."""
    reader = spark.readStream.schema(READING_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def run_to_end(writer, available_now: bool = True):
    """Start a stream writer, process everything available, and stop."""
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
