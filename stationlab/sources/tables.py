"""Reading the landing tables.

Tables are Parquet datasets named after the table in a source folder
(``<folder>/<name>.parquet``); a catalog table name works too. Reading selects
only the columns a job needs, so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.settings import DEFAULTS

OBSERVATIONS = "observations"
STATIONS = "stations"
COUNTRIES = "countries"
OBSERVATION_UPDATES = "observation_updates"


class MissingColumnsError(ValueError):
    """The source lacks a column the job declares."""


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def select_declared(df: DataFrame, columns) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"source lacks declared columns: {', '.join(missing)}")
    return df.select(*columns)


def read_source(spark: SparkSession, source, columns=DEFAULTS.source_columns) -> DataFrame:
    """The declared source columns of a DataFrame, catalog table or Parquet path."""
    if isinstance(source, DataFrame):
        df = source
    elif "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return select_declared(df, columns)


def observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, OBSERVATIONS)


def stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, STATIONS)


def countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, COUNTRIES)


def observation_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, OBSERVATION_UPDATES)
