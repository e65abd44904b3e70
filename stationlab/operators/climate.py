"""Precipitation and snow summaries over the unique station-day table.

Distinct-station counts are computed in two levels (first per station, then
per group) instead of ``count(distinct)``, so each level is a plain partial
aggregation and a hot station collapses to one row per group before the
second shuffle. Registry and country joins happen after aggregation, on the
reduced rows, and Spark broadcasts the registry only when its measured size is
under the session's broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.dates import days_in_year
from stationlab.functions.numeric import is_finite


def without_nan_precipitation(station_days: DataFrame) -> DataFrame:
    return station_days.where(~F.isnan("precipitation"))


def _wet(col: str = "precipitation"):
    return F.count(F.when(F.col(col) > 0, 1))


def station_monthly_climatology(station_days: DataFrame) -> DataFrame:
    """Per station and calendar month: days, wet days, wet share, mean and max."""
    return (
        without_nan_precipitation(station_days)
        .groupBy("station", F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            _wet().alias("wet_days"),
            F.avg("precipitation").alias("mean_precipitation"),
            F.max("precipitation").alias("max_precipitation"),
        )
        .withColumn("wet_share", F.col("wet_days") / F.col("days"))
        .select("station", "month", "days", "wet_days", "wet_share", "mean_precipitation", "max_precipitation")
    )


def station_annual_totals(station_days: DataFrame) -> DataFrame:
    """Per station and year: days, total, wettest day, wet days and completeness."""
    return (
        without_nan_precipitation(station_days)
        .groupBy("station", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("precipitation").alias("total_precipitation"),
            F.max("precipitation").alias("max_daily"),
            _wet().alias("wet_days"),
        )
        .withColumn("completeness", F.col("days") / days_in_year(F.col("year")))
    )


def with_country(station_days: DataFrame, stations: DataFrame, how: str = "left") -> DataFrame:
    """Attach the registry's country code; unregistered stations get null (or drop with inner)."""
    return station_days.join(stations.select("station", "country_code"), "station", how)


def country_monthly_precipitation(station_days: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country, year and month: stations, station-days, total and mean daily amount."""
    per_station = (
        without_nan_precipitation(station_days)
        .groupBy("station", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("days"), F.sum("precipitation").alias("total"))
    )
    per_country = (
        with_country(per_station, stations)
        .groupBy("country_code", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.sum("days").cast("long").alias("days"),
            F.sum("total").alias("total_precipitation"),
        )
    )
    names = countries.select(F.col("code").alias("country_code"), F.col("name").alias("country_name"))
    return per_country.join(names, "country_code", "left").select(
        "country_code",
        "year",
        "month",
        "country_name",
        "stations",
        "days",
        "total_precipitation",
        (F.col("total_precipitation") / F.col("days")).alias("mean_daily"),
    )


def _banded_summary(rows: DataFrame, band, extra_aggs=(), extra_second=()) -> DataFrame:
    per_station = rows.groupBy(*band, "station").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("precipitation").alias("total"),
        _wet().alias("wet"),
        *extra_aggs,
    )
    return per_station.groupBy(*band).agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("days").cast("long").alias("days"),
        (F.sum("total") / F.sum("days")).alias("mean_precipitation"),
        (F.sum("wet") / F.sum("days")).alias("wet_share"),
        *extra_second,
    )


def latitude_band_season(station_days: DataFrame) -> DataFrame:
    """Ten-degree latitude band by calendar month: the seasonal cycle of each hemisphere."""
    rows = station_days.where(
        is_finite(F.col("precipitation")) & is_finite(F.col("latitude")) & F.col("latitude").between(-90.0, 90.0)
    ).select(
        "station",
        "precipitation",
        F.least(F.floor(F.col("latitude") / 10) * 10, F.lit(80)).cast("int").alias("band"),
        F.month("date").alias("month"),
    )
    return _banded_summary(rows, ["band", "month"]).select(
        "band", "month", "stations", "days", "mean_precipitation", "wet_share"
    )


def elevation_band_precipitation(station_days: DataFrame, width: float = 500.0) -> DataFrame:
    """Precipitation and snowfall by elevation band of ``width`` metres."""
    snow_ok = is_finite(F.col("snowfall")) & (F.col("snowfall") >= 0)
    rows = without_nan_precipitation(station_days).select(
        "station",
        "precipitation",
        F.when(snow_ok, F.col("snowfall")).alias("snow"),
        (F.floor(F.col("elevation") / width) * width).cast("int").alias("band"),
    )
    return _banded_summary(
        rows,
        ["band"],
        extra_aggs=[F.count("snow").alias("snow_days"), F.sum("snow").alias("snow_total")],
        extra_second=[
            F.sum("snow_days").cast("long").alias("snow_days"),
            (F.sum("snow_total") / F.sum("snow_days")).alias("mean_snowfall"),
        ],
    ).select("band", "stations", "days", "mean_precipitation", "wet_share", "snow_days", "mean_snowfall")


def daily_network_summary(station_days: DataFrame) -> DataFrame:
    """Per date: reporting stations, wet stations, mean and max, and the wettest station."""
    return (
        without_nan_precipitation(station_days)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            _wet().alias("wet_stations"),
            F.avg("precipitation").alias("mean_precipitation"),
            F.max("precipitation").alias("max_precipitation"),
            # Largest amount first, then the smallest station id.
            F.min(F.struct((-F.col("precipitation")).alias("neg"), F.col("station"))).alias("top"),
        )
        .select(
            "date",
            "stations",
            "wet_stations",
            "mean_precipitation",
            "max_precipitation",
            F.col("top.station").alias("wettest_station"),
        )
    )


def monthly_anomaly(station_days: DataFrame, min_days: int = 20) -> DataFrame:
    """Each well-covered station-month's total against the station's normal for that month."""
    months = (
        without_nan_precipitation(station_days)
        .groupBy("station", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("days"), F.sum("precipitation").alias("total"))
        .where(F.col("days") >= min_days)
    )
    # A station has at most one row per year for a calendar month, so this window is small.
    same_month = Window.partitionBy("station", "month")
    return months.select(
        "station",
        "year",
        "month",
        "total",
        F.avg("total").over(same_month).alias("normal"),
        (F.col("total") - F.avg("total").over(same_month)).alias("anomaly"),
        F.count(F.lit(1)).over(same_month).alias("years_in_normal"),
    )


def snow_season_totals(station_days: DataFrame) -> DataFrame:
    """Snowfall per station and July-to-June season, with first and last snow dates."""
    season = (F.year("date") - F.when(F.month("date") < 7, 1).otherwise(0)).cast("int")
    snowy = F.col("snowfall") > 0
    return (
        station_days.where(is_finite(F.col("snowfall")) & (F.col("snowfall") >= 0))
        .groupBy("station", season.alias("season"))
        .agg(
            F.count(F.lit(1)).alias("days_reported"),
            F.count(F.when(snowy, 1)).alias("snow_days"),
            F.sum("snowfall").alias("total_snowfall"),
            F.min(F.when(snowy, F.col("date"))).alias("first_snow"),
            F.max(F.when(snowy, F.col("date"))).alias("last_snow"),
        )
    )


def grid_cell_daily_precipitation(station_days: DataFrame) -> DataFrame:
    """Mean and max daily precipitation on a one-degree grid of reported positions."""
    rows = station_days.where(
        is_finite(F.col("precipitation"))
        & is_finite(F.col("latitude"))
        & is_finite(F.col("longitude"))
        & F.col("latitude").between(-90.0, 90.0)
        & F.col("longitude").between(-180.0, 180.0)
    )
    return rows.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
        "date",
    ).agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg("precipitation").alias("mean_precipitation"),
        F.max("precipitation").alias("max_precipitation"),
    )


# Lower bounds of the wet-day amount classes, in mm; each class ends at the next bound.
HISTOGRAM_BOUNDS = (0.0, 1.0, 2.5, 5.0, 10.0, 20.0, 50.0, 100.0)


def precipitation_histogram(station_days: DataFrame, stations: DataFrame, bounds=HISTOGRAM_BOUNDS) -> DataFrame:
    """Wet days per country and amount class."""
    p = F.col("precipitation")
    low = F.lit(bounds[0])
    for b in bounds[1:]:
        low = F.when(p >= b, F.lit(b)).otherwise(low)
    high = F.lit(None).cast("double")
    for lo, hi in reversed(list(zip(bounds[:-1], bounds[1:]))):
        high = F.when(F.col("bin_low") == lo, F.lit(hi)).otherwise(high)
    wet = station_days.where(is_finite(p) & (p > 0)).select("station", low.alias("bin_low"))
    per_station = wet.groupBy("station", "bin_low").agg(F.count(F.lit(1)).alias("n"))
    return (
        with_country(per_station, stations)
        .groupBy("country_code", "bin_low")
        .agg(F.sum("n").cast("long").alias("days"))
        .select("country_code", "bin_low", high.alias("bin_high"), "days")
    )


def wettest_days_top(station_days: DataFrame, stations: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` wettest station-days of each country (the limit is the report)."""
    ranked = with_country(without_nan_precipitation(station_days), stations, "inner")
    order = Window.partitionBy("country_code").orderBy(F.desc("precipitation"), "station", "date")
    # A map-side group limit keeps at most ``top`` rows per country and task before the shuffle.
    return (
        ranked.select("country_code", "station", "date", "precipitation")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("country_code", F.col("rank").cast("int"), "station", "date", "precipitation")
    )


def station_dimension(stations: DataFrame, countries: DataFrame, station_days: DataFrame) -> DataFrame:
    """One descriptive row per registered station with country name and observed period."""
    observed = station_days.groupBy("station").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("observed_days")
    )
    names = countries.select(F.col("code").alias("country_code"), F.col("name").alias("country_name"))
    return (
        stations.join(names, "country_code", "left")
        .join(observed, "station", "left")
        .select(
            "station",
            F.trim("name").alias("name"),
            "latitude",
            "longitude",
            F.when(F.col("elevation") != F.lit(-999.9), F.col("elevation")).alias("elevation"),
            "country_code",
            "country_name",
            "state",
            "wmo_id",
            "network_flag",
            "first_date",
            "last_date",
            F.coalesce("observed_days", F.lit(0)).cast("long").alias("observed_days"),
        )
    )
