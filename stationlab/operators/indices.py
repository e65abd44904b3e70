"""Yearly climate indices of each station, from daily precipitation and temperatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.numeric import is_finite
from stationlab.operators.station_day import latest_readings


def _days(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def annual_climate_indices(observations: DataFrame) -> DataFrame:
    """One row for each station and calendar year with a station-day.

    Null, NaN and infinite values count as missing. ``max_5day`` is the greatest total of five
    consecutive calendar days without a missing one. A total belongs to the year of its fifth
    day, so the first days of January use the last of December. ``intensity`` is the mean of
    days with 1 mm or more. Both are null where nothing qualifies.
    """
    chosen = latest_readings(observations, "tmax", "tmin")
    days = chosen.select("station", "day", *[F.when(is_finite(F.col(c)), F.col(c)).alias(c) for c in ("precipitation", "tmax", "tmin")])
    last_five = Window.partitionBy("station").orderBy(F.unix_date("day")).rangeBetween(-4, 0)
    total = F.when(F.count("precipitation").over(last_five) == 5, F.sum("precipitation").over(last_five))
    p, tmax, tmin = F.col("precipitation"), F.col("tmax"), F.col("tmin")
    return (
        days.withColumn("total_5day", total)
        .groupBy("station", F.year("day").alias("year"))
        .agg(
            F.count(p).alias("precipitation_days"),
            F.count(tmax).alias("tmax_days"),
            F.count(tmin).alias("tmin_days"),
            _days(p >= 10).alias("heavy_days"),
            F.avg(F.when(p >= 1, p)).alias("intensity"),
            F.max("total_5day").alias("max_5day"),
            _days(tmin < 0).alias("frost_days"),
            _days(tmin > 20).alias("tropical_nights"),
            _days(tmax < 0).alias("ice_days"),
            _days(tmax > 25).alias("summer_days"),
        )
    )
