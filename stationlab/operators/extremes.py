"""Daily precipitation to be expected once in many years, for drainage and flood design."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.numeric import is_finite
from stationlab.operators.station_day import latest_readings

RETURN_YEARS = (2, 10, 50)


def return_levels(observations: DataFrame, percent: int = 95, years=RETURN_YEARS) -> DataFrame:
    """One row for each station with at least one peak above its threshold.

    The threshold is the nearest-rank percentile of the station's wet days. Consecutive days
    above it are one spell of weather and give one peak, their greatest value; a missing day ends
    the spell. What peaks exceed the threshold by is taken to be exponentially distributed. A
    level is null where peaks are so rare that it would lie below the threshold.

    All windows share one shuffle by station, whose rows are bounded by its days on record.
    """
    days = latest_readings(observations).where(is_finite(F.col("precipitation")))
    p, wet = F.col("precipitation"), F.col("precipitation") > 0
    station = Window.partitionBy("station")
    up_to_amount = station.orderBy("precipitation").rangeBetween(Window.unboundedPreceding, 0)
    reached = wet & (F.col("up_to") * 100 >= F.count(F.when(wet, 1)).over(station) * percent)
    above = (
        days.withColumn("up_to", F.count(F.when(wet, 1)).over(up_to_amount))
        .withColumn("days", F.count(F.lit(1)).over(station))
        .withColumn("reached", F.when(reached, p))
        .withColumn("threshold", F.min("reached").over(station))
        .where(p > F.col("threshold"))
    )
    # Consecutive days have the same difference between their date and their place in order.
    spell = F.unix_date("day") - F.row_number().over(station.orderBy("day"))
    peaks = above.withColumn("spell", spell).groupBy("station", "threshold", "days", "spell").agg(F.max("precipitation").alias("peak"))
    fitted = peaks.groupBy("station", "threshold", "days").agg(
        F.count(F.lit(1)).alias("peaks"), F.avg(F.col("peak") - F.col("threshold")).alias("mean_excess")
    )
    observed = F.col("days") / 365.25
    levels = []
    for t in years:
        expected = t * F.col("peaks") / observed
        levels.append(F.when(expected >= 1, F.col("threshold") + F.col("mean_excess") * F.ln(expected)).alias(f"level_{t}"))
    return fitted.select("station", "threshold", "peaks", observed.alias("observed_years"), "mean_excess", *levels)
