"""Gold features: column order and exact cyclical values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlab.operators.cleaning import with_calendar_parts
from stationlab.operators.features import GOLD_COLUMNS, gold_features

SILVER = "station string, date date, latitude double, longitude double, elevation double, name string, precipitation double, snowfall double"


def silver(spark, day, latitude=20.0, elevation=100.0):
    df = spark.createDataFrame([("S1", day, latitude, 80.0, elevation, "Station 1", 10.0, 0.0)], SILVER)
    return with_calendar_parts(df)


def test_column_order(spark):
    assert tuple(gold_features(silver(spark, dt.date(2024, 1, 15))).columns) == GOLD_COLUMNS


def test_geographic_features(spark):
    out = gold_features(silver(spark, dt.date(2024, 1, 15), latitude=-20.0)).first()
    assert out.elevation_km == pytest.approx(0.1)
    assert out.absolute_latitude == 20.0


def test_integer_elevation_gives_fractional_km(spark):
    df = spark.createDataFrame([("S1", dt.date(2024, 1, 15), 20.0, 80.0, 100, 10)], "station string, date date, latitude double, longitude double, elevation long, precipitation long")
    out = gold_features(with_calendar_parts(df)).first()
    assert out.elevation_km == pytest.approx(0.1)


@pytest.mark.parametrize(
    "day,doy,values",
    [
        (dt.date(2024, 1, 15), 15, (0.5, 0.866025, 0.255353, 0.966848)),
        (dt.date(2024, 2, 29), 60, (0.866025, 0.5, 0.858764, 0.512371)),
        (dt.date(2023, 6, 30), 181, (0.0, -1.0, 0.025818, -0.999667)),
        (dt.date(2023, 12, 31), 365, (0.0, 1.0, 0.0, 1.0)),
        (dt.date(2024, 12, 31), 366, (0.0, 1.0, 0.017213, 0.999852)),
        (dt.date(2025, 1, 1), 1, (0.5, 0.866025, 0.017213, 0.999852)),
    ],
)
def test_cyclical_values(spark, day, doy, values):
    out = gold_features(silver(spark, day)).first()
    assert out.day_of_year == doy
    got = (out.month_sin, out.month_cos, out.day_of_year_sin, out.day_of_year_cos)
    assert [round(v, 6) + 0.0 for v in got] == list(values)


def test_sin_cos_identity(spark):
    days = spark.range(0, 800).select(F.date_add(F.lit(dt.date(2023, 1, 1)), F.col("id").cast("int")).alias("date"))
    df = with_calendar_parts(days.select(F.lit("S").alias("station"), "date", F.lit(1.0).alias("latitude"), F.lit(1.0).alias("longitude"), F.lit(1.0).alias("elevation"), F.lit(0.0).alias("precipitation")))
    g = gold_features(df)
    worst = g.select(
        F.max(F.abs(F.col("month_sin") ** 2 + F.col("month_cos") ** 2 - 1)).alias("m"),
        F.max(F.abs(F.col("day_of_year_sin") ** 2 + F.col("day_of_year_cos") ** 2 - 1)).alias("d"),
    ).first()
    assert worst.m < 1e-12 and worst.d < 1e-12


def test_nan_inputs_give_nan_features(spark):
    out = gold_features(silver(spark, dt.date(2024, 1, 15), latitude=float("nan"))).first()
    assert out.absolute_latitude != out.absolute_latitude
