"""The unique station-day table and daily totals of sub-daily readings.

Both reduce raw readings with a grouped ``max`` over a struct whose field
order encodes the preference (latest received first), so each map task
collapses its own copies before the shuffle and the reduction is exact and
repeatable on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions.dates import parse_date_text, seconds_of_day
from stationlab.functions.numeric import is_finite
from stationlab.operators.cleaning import elevation_ok, precipitation_ok, required_present

STATION_DAY_COLUMNS = (
    "station",
    "date",
    "latitude",
    "longitude",
    "elevation",
    "precipitation",
    "snowfall",
    "snow_depth",
    "qflag",
    "received_at",
    "reports",
)

STATION_DAY_SCHEMA = (
    "station string, date date, latitude double, longitude double, elevation double, precipitation double, "
    "snowfall double, snow_depth double, qflag string, received_at timestamp, reports bigint"
)


def valid_readings(observations: DataFrame) -> DataFrame:
    """Raw rows passing every silver check, with ``day`` parsed from the date text.

    The checks are plain conditions, so that the scan can skip row groups by them.
    """
    checked = observations.where(required_present() & precipitation_ok() & elevation_ok())
    return checked.withColumn("day", parse_date_text(F.col("date"))).where(F.col("day").isNotNull())


def best_reading() -> F.Column:
    """A reading as a struct whose greatest value is the preferred one of its station-day."""
    # Latest received wins; then the greater precipitation (NaN above numbers);
    # then the greater raw date text; the remaining fields only make it total.
    return F.struct(
        "received_at",
        "precipitation",
        F.col("date").alias("date_text"),
        "latitude",
        "longitude",
        "elevation",
        "snowfall",
        "snow_depth",
        "qflag",
    )


def station_day_partials(valid: DataFrame) -> DataFrame:
    """Per (station, day): the preferred row as a struct and the report count.

    Partials of disjoint inputs combine by ``max`` of ``best`` and sum of
    ``reports``, which is what the incremental and streaming merges rely on.
    """
    return valid.groupBy("station", "day").agg(
        F.max(best_reading()).alias("best"), F.count(F.lit(1)).alias("reports")
    )


def latest_readings(observations: DataFrame, *measures: str) -> DataFrame:
    """``station``, ``day``, ``precipitation`` and further measures of each station-day's reading.

    Chosen as in ``latest_station_days``. Readings that are equal in arrival, precipitation and
    date text go by the greater measures, in their order; missing and non-finite ones count
    least. Only the named columns are shuffled.
    """
    ranked = [F.when(is_finite(F.col(m)), F.col(m)).alias(m) for m in measures]
    best = F.struct("received_at", "precipitation", F.col("date").alias("date_text"), *ranked)
    kept = valid_readings(observations).groupBy("station", "day").agg(F.max(best).alias("best"))
    return kept.select("station", "day", "best.precipitation", *[f"best.{m}" for m in measures])


def station_days_from_partials(partials: DataFrame) -> DataFrame:
    return partials.select(
        "station",
        F.col("day").alias("date"),
        "best.latitude",
        "best.longitude",
        "best.elevation",
        "best.precipitation",
        "best.snowfall",
        "best.snow_depth",
        "best.qflag",
        "best.received_at",
        F.col("reports").cast("long").alias("reports"),
    )


def latest_station_days(observations: DataFrame) -> DataFrame:
    """One row per (station, parsed day): the latest received valid reading.

    ``reports`` counts every valid row of the station-day, repeats included.
    """
    return station_days_from_partials(station_day_partials(valid_readings(observations)))


def daily_totals(valid: DataFrame) -> DataFrame:
    """Sum sub-daily readings into one precipitation total per station and day.

    A reading is (station, day, time of day); each keeps its latest received
    row, ties to the greater precipitation. The sum is NaN if any reading is NaN.
    A day's rows are brought together first, so no task sorts a whole file split.
    """
    readings = (
        valid.select("station", "day", seconds_of_day(F.col("date")).alias("second"), "received_at", "precipitation")
        .repartition("station", "day")
        .groupBy("station", "day", "second")
        .agg(F.max(F.struct("received_at", "precipitation")).alias("kept"))
    )
    return readings.groupBy("station", F.col("day").alias("date")).agg(
        F.sum("kept.precipitation").alias("precipitation"),
        F.count(F.lit(1)).alias("readings"),
        F.max("kept.received_at").alias("last_received"),
    )
