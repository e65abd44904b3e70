"""Wet-day precipitation percentiles per station, exact and approximate.

The exact form works on a value histogram: readings collapse to one row per
(station, amount) with a count before the shuffle, and the nearest-rank
percentile is the smallest amount whose cumulative count reaches q * n. Only
distinct amounts (tenths of a millimetre in practice) are ever ordered, so a
station with a great many days costs no more than its number of distinct
amounts. The approximate form is Spark's mergeable quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.numeric import is_finite

# Percentiles reported, in whole percent: compared as cumulative * 100 >= q * n
# so the rank test is exact integer arithmetic.
REPORTED_PERCENTS = (50, 90, 99)


def wet_days(station_days: DataFrame) -> DataFrame:
    p = F.col("precipitation")
    return station_days.where(is_finite(p) & (p > 0))


def nearest_rank_percentiles(wet: DataFrame, percents=REPORTED_PERCENTS, key: str = "station") -> DataFrame:
    """Per ``key``: wet_days = n and, per percent q, the smallest v with count(<= v) * 100 >= q * n."""
    hist = wet.groupBy(key, "precipitation").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(key).orderBy("precipitation").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("n").over(w)).withColumn(
        "total", F.sum("n").over(Window.partitionBy(key))
    )
    aggs = [F.first("total").cast("long").alias("wet_days")]
    for q in percents:
        aggs.append(F.min(F.when(F.col("cum") * 100 >= F.col("total") * q, F.col("precipitation"))).alias(f"p{q}"))
    return cum.groupBy(key).agg(*aggs)


def station_percentiles(station_days: DataFrame) -> DataFrame:
    return nearest_rank_percentiles(wet_days(station_days))


def approx_station_percentiles(station_days: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based percentiles; rank error at most n / ``accuracy`` per station."""
    quantiles = [q / 100 for q in REPORTED_PERCENTS]
    est = F.percentile_approx("precipitation", quantiles, accuracy)
    return (
        wet_days(station_days)
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("wet_days"), est.alias("p"))
        .select("station", "wet_days", *[F.col("p")[i].alias(f"p{q}") for i, q in enumerate(REPORTED_PERCENTS)])
    )


def heavy_precipitation_days(station_days: DataFrame, percent: int = 95) -> DataFrame:
    """Per station and year, wet days above the station's own nearest-rank percentile.

    Everything comes from one (station, year, amount) histogram: a range
    window over each station's amounts gives cumulative counts across years,
    hence the threshold, and the per-year counts and totals follow from it.
    """
    hist = wet_days(station_days).groupBy("station", F.year("date").alias("year"), "precipitation").agg(
        F.count(F.lit(1)).alias("n")
    )
    by_amount = Window.partitionBy("station").orderBy("precipitation").rangeBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("station")
    ranked = hist.withColumn("cum", F.sum("n").over(by_amount)).withColumn("total", F.sum("n").over(whole))
    reached = F.when(F.col("cum") * 100 >= F.col("total") * percent, F.col("precipitation"))
    with_threshold = ranked.withColumn("threshold", F.min(reached).over(whole))
    heavy = F.col("precipitation") > F.col("threshold")
    return with_threshold.groupBy("station", "year").agg(
        F.first("threshold").alias("threshold"),
        F.sum("n").alias("wet_days"),
        F.coalesce(F.sum(F.when(heavy, F.col("n"))), F.lit(0)).cast("long").alias("heavy_days"),
        F.coalesce(F.sum(F.when(heavy, F.col("precipitation") * F.col("n"))), F.lit(0.0)).alias("heavy_total"),
    )


def approx_stations_per_day(valid_dates: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct stations per day from a HyperLogLog++ sketch, clamped to [1, rows]."""
    return (
        valid_dates.groupBy("day")
        .agg(F.approx_count_distinct("station", relative_sd).alias("est"), F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("day").alias("date"),
            F.least(F.col("rows"), F.greatest(F.lit(1).cast("long"), F.col("est"))).alias("stations"),
            "rows",
        )
    )
