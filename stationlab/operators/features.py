"""Model-ready gold features of clean station-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions.cyclic import cyclical

GOLD_COLUMNS = (
    "station",
    "date",
    "latitude",
    "longitude",
    "elevation",
    "elevation_km",
    "absolute_latitude",
    "year",
    "month",
    "day_of_year",
    "month_sin",
    "month_cos",
    "day_of_year_sin",
    "day_of_year_cos",
    "precipitation",
)


def gold_features(silver: DataFrame, keep=()) -> DataFrame:
    """One row per silver row with the fifteen gold columns, in order.

    Months cycle with period 12 and days of year with period 365 in every year;
    NaN inputs give NaN features. Of the other silver columns, only those named in ``keep``
    follow.
    """
    month_sin, month_cos = cyclical(F.col("month"), 12)
    doy_sin, doy_cos = cyclical(F.col("day_of_year"), 365)
    return silver.select(
        "station",
        "date",
        "latitude",
        "longitude",
        "elevation",
        (F.col("elevation") / F.lit(1000)).cast("double").alias("elevation_km"),
        F.abs("latitude").alias("absolute_latitude"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day_of_year").cast("int").alias("day_of_year"),
        month_sin.alias("month_sin"),
        month_cos.alias("month_cos"),
        doy_sin.alias("day_of_year_sin"),
        doy_cos.alias("day_of_year_cos"),
        "precipitation",
        *keep,
    )
