"""Change log of the station-day table between two arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.operators.station_day import best_reading, valid_readings

COMPARED = ("latitude", "longitude", "elevation", "precipitation", "snowfall", "snow_depth", "qflag")


def changes_between(observations: DataFrame, t1, t2) -> DataFrame:
    """Station-days that readings received in (t1, t2] add ('insert') or change ('update').

    One pass over the readings keeps the preferred reading of each station-day as of both
    times. Values compare with null equal to null and NaN equal to NaN.
    """
    lo, hi = F.lit(t1).cast("timestamp"), F.lit(t2).cast("timestamp")
    versions = (
        valid_readings(observations.where(F.col("received_at") <= hi))
        .groupBy("station", "day")
        .agg(
            F.max(F.when(F.col("received_at") <= lo, best_reading())).alias("old"),
            F.max(best_reading()).alias("new"),
        )
    )
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(F.col("old").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    return (
        versions.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "station",
            F.col("day").alias("date"),
            "change",
            F.col("old.precipitation").alias("old_precipitation"),
            F.col("new.precipitation").alias("new_precipitation"),
            "new.received_at",
        )
    )
