"""Whether each station's precipitation rises or falls over the years.

Only months of the same name are compared, so seasons play no part, and a missing month only
costs its own pairs. The slope is the median over all pairs, which single odd years hardly move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.numeric import is_finite
from stationlab.operators.station_day import latest_readings

#: Monthly means closer than this are equal: sums of the same days can differ in their last bits.
SAME_MEAN = 1e-9


def _tie_term(n: Column) -> Column:
    """One month's part of n(n-1)(2n+5), the variance term of n exchangeable values."""
    return (n - 1) * (2 * n + 5)


def _slopes(months: Column) -> Column:
    """Yearly change between each month and every earlier one."""

    def since(earlier: Column, later: Column) -> Column:
        rise = later["mean"] - earlier["mean"]
        return F.when(F.abs(rise) <= SAME_MEAN, 0.0).otherwise(rise / (later["year"] - earlier["year"]))

    def with_earlier(later: Column) -> Column:
        return F.transform(F.filter(months, lambda m: m["year"] < later["year"]), lambda m: since(m, later))

    return F.flatten(F.transform(months, with_earlier))


def _variance(months: Column) -> Column:
    """Eighteen times the variance of rising minus falling pairs, ties taken into account."""

    def part(month: Column) -> Column:
        equal = F.size(F.filter(months, lambda m: F.abs(m["mean"] - month["mean"]) <= SAME_MEAN))
        return (_tie_term(F.size(months)) - _tie_term(equal)).cast("long")

    return F.aggregate(F.transform(months, part), F.lit(0).cast("long"), lambda total, x: total + x)


def precipitation_trends(observations: DataFrame, least_days: int = 20) -> DataFrame:
    """One row for each station with two counting months of one name in different years.

    A month counts with ``least_days`` days of finite precipitation. ``slope`` is in millimetres
    a day and year. ``z`` is Kendall's seasonal test value: beyond 1.96 on either side, chance
    alone explains the trend in fewer than one of twenty cases.

    Readings are reduced to monthly means first. The arrays after that hold one entry for each
    year, or for each pair of years, of a single station.
    """
    days = latest_readings(observations).where(is_finite(F.col("precipitation")))
    means = (
        days.groupBy("station", F.month("day").alias("month"), F.year("day").alias("year"))
        .agg(F.avg("precipitation").alias("mean"), F.count(F.lit(1)).alias("days"))
        .where(F.col("days") >= least_days)
    )
    seasons = means.groupBy("station", "month").agg(F.collect_list(F.struct("year", "mean")).alias("months"))
    stations = (
        seasons.select("station", _slopes(F.col("months")).alias("slopes"), _variance(F.col("months")).alias("variance"))
        .groupBy("station")
        .agg(F.sort_array(F.flatten(F.collect_list("slopes"))).alias("slopes"), (F.sum("variance") / 18).alias("variance"))
        .withColumn("pairs", F.size("slopes").cast("long"))
        .where(F.col("pairs") > 0)
    )
    middle = [F.get("slopes", F.floor((F.col("pairs") - odd) / 2).cast("int")) for odd in (1, 0)]
    surplus = F.col("rising") - F.col("falling")
    return stations.select(
        "station",
        "pairs",
        ((middle[0] + middle[1]) / 2).alias("slope"),
        F.size(F.filter("slopes", lambda s: s > 0)).cast("long").alias("rising"),
        F.size(F.filter("slopes", lambda s: s < 0)).cast("long").alias("falling"),
        "variance",
    ).select(
        "station",
        "pairs",
        "slope",
        "rising",
        "falling",
        F.when(surplus == 0, 0.0).otherwise((surplus - F.signum(surplus)) / F.sqrt("variance")).alias("z"),
    )
