"""Continuous bronze ingestion with lineage, exactly once across stops and restarts.

The file sink commits each micro-batch to its metadata log together with the
source offsets in the checkpoint, so a restarted stream resumes after the last
committed batch and readers of the sink folder never see a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.settings import DEFAULTS

BRONZE_STREAM_COLUMNS = DEFAULTS.source_columns + ("received_at", "_ingestion_timestamp", "_source_table")


def bronze_stream_writer(readings: DataFrame, bronze_dir: str, checkpoint_dir: str, source_name: str = DEFAULTS.source_name):
    """Writer appending each reading once with ``_source_table`` and the batch's write time."""
    rows = readings.select(
        *DEFAULTS.source_columns,
        "received_at",
        F.current_timestamp().alias("_ingestion_timestamp"),
        F.lit(source_name).alias("_source_table"),
    )
    return (
        rows.writeStream.format("parquet")
        .option("path", bronze_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )


def read_bronze_stream_output(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Committed bronze rows (the sink's log hides files of uncommitted batches)."""
    return spark.read.parquet(bronze_dir).select(*BRONZE_STREAM_COLUMNS)
