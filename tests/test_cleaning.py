"""Silver rules on small built rows, including the awkward cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stationlab.functions.dates import parse_date_text, seconds_of_day
from stationlab.operators.cleaning import keep_one_per_key, rejected_rows, silver_transform, validate

RAW = "station string, date string, latitude double, longitude double, elevation double, name string, precipitation double, snowfall double"


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def row(**over):
    base = dict(
        station="S1",
        date="2024-01-15",
        latitude=20.0,
        longitude=80.0,
        elevation=100.0,
        name="Station 1",
        precipitation=10.0,
        snowfall=0.0,
    )
    base.update(over)
    return tuple(base.values())


def test_null_required_fields_drop_the_row(spark):
    rows = [row(station="S1"), row(station="S2", latitude=None), row(station="S3", precipitation=None)]
    out = silver_transform(raw(spark, rows)).collect()
    assert [(r.station, r.year, r.month, r.day_of_year) for r in out] == [("S1", 2024, 1, 15)]


@pytest.mark.parametrize("column", ["station", "date", "latitude", "longitude", "elevation", "precipitation"])
def test_each_required_column(spark, column):
    assert validate(raw(spark, [row(**{column: None})])).count() == 0


def test_name_and_snowfall_may_be_null(spark):
    assert validate(raw(spark, [row(name=None, snowfall=None)])).count() == 1


@pytest.mark.parametrize(
    "value,kept", [(-1.0, False), (0.0, True), (float("nan"), True), (123456.0, True)]
)
def test_precipitation_bound(spark, value, kept):
    assert validate(raw(spark, [row(precipitation=value)])).count() == int(kept)


@pytest.mark.parametrize(
    "value,kept",
    [(-500.0, False), (-499.0, True), (8999.0, True), (9000.0, False), (float("nan"), False)],
)
def test_elevation_open_interval(spark, value, kept):
    assert validate(raw(spark, [row(elevation=value)])).count() == int(kept)


def test_unchecked_columns_pass(spark):
    assert validate(raw(spark, [row(latitude=999.0, snowfall=-1.0)])).count() == 1


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-1-5", dt.date(2024, 1, 5)),
        ("2024-01-05 10:00:00", dt.date(2024, 1, 5)),
        ("2024-1-5T08:00", dt.date(2024, 1, 5)),
        (" 2024-01-05 ", dt.date(2024, 1, 5)),
        ("2024", dt.date(2024, 1, 1)),
        ("2024-07", dt.date(2024, 7, 1)),
        ("2000-06-22T07:48:00Z", dt.date(2000, 6, 22)),
        ("junk", None),
        ("2023-02-30", None),
        ("20240105", None),
        ("05/01/2024", None),
        ("", None),
        ("N/A", None),
        (None, None),
        ("2024-13-01", None),
        ("2024-1-5x", None),
    ],
)
def test_date_texts(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_date_text(F.col("t")).alias("d")).first().d
    assert got == expected


def test_time_of_day_of_a_reading(spark):
    df = spark.createDataFrame([("2003-4-7",), ("2003-04-07",), ("2003-04-07 06:30",), ("2003-04-07T06:30:15Z",)], "t string")
    got = [r.s for r in df.select(seconds_of_day(F.col("t")).alias("s")).collect()]
    assert got == [0, 0, 6 * 3600 + 30 * 60, 6 * 3600 + 30 * 60 + 15]


def test_dedup_keeps_one_row_per_raw_key(spark):
    out = keep_one_per_key(raw(spark, [row(precipitation=7.0), row(precipitation=3.0)])).collect()
    assert len(out) == 1 and out[0].precipitation in (7.0, 3.0)


def test_dedup_runs_before_validation(spark):
    # The survivor is the greatest row on the non-key columns; here the copy with
    # a null latitude sorts below, so force the invalid copy to win on latitude.
    rows = [row(latitude=21.0, precipitation=-1.0), row(latitude=20.0, precipitation=7.0)]
    assert silver_transform(raw(spark, rows)).count() == 0


def test_two_times_on_one_day_both_survive(spark):
    rows = [row(date="2024-01-15 08:00:00"), row(date="2024-01-15 20:00:00")]
    out = silver_transform(raw(spark, rows)).collect()
    assert [r.date for r in out] == [dt.date(2024, 1, 15)] * 2


def test_dedup_is_repeatable_and_ignores_partitioning(spark):
    rows = [row(precipitation=float(i % 5), latitude=float(i % 3)) for i in range(200)]
    a = sorted(keep_one_per_key(raw(spark, rows).repartition(1)).collect())
    b = sorted(keep_one_per_key(raw(spark, rows).repartition(7)).collect())
    assert a == b
    again = sorted(keep_one_per_key(keep_one_per_key(raw(spark, rows))).collect())
    assert again == a


def test_null_keys_group_together(spark):
    rows = [row(station=None, date=None), row(station=None, date=None, precipitation=1.0)]
    assert keep_one_per_key(raw(spark, rows)).count() == 1


def test_rejects_carry_the_first_failing_check(spark):
    obs = raw(spark, [row(station=None, date="junk"), row(date="junk"), row(precipitation=-1.0), row(elevation=9000.0), row()])
    obs = obs.withColumn("received_at", F.lit(dt.datetime(2024, 1, 16)).cast("timestamp"))
    reasons = [r.reason for r in rejected_rows(obs).collect()]
    assert sorted(reasons) == sorted(
        ["missing_required", "bad_date", "negative_precipitation", "elevation_out_of_range"]
    )


def test_nan_precipitation_is_kept_in_silver(spark):
    out = silver_transform(raw(spark, [row(precipitation=float("nan"))])).first()
    assert math.isnan(out.precipitation)
