"""Climate indices, reconciliation, repairs and reports on stored refreshes, on rows made up for the tests."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from stationlab.models import diagnostics
from stationlab.models.evaluation_sql import REFRESH_DIAGNOSTICS
from stationlab.models.linear import FittedModel, regression_metrics
from stationlab.operators.cleaning import rejected_rows
from stationlab.operators.indices import annual_climate_indices
from stationlab.operators.reconciliation import READING_COLUMNS, reconcile_by_month
from stationlab.operators.repair import recover_readings
from stationlab.plans import layers
from stationlab.sources.catalog import Workspace

READINGS = (
    "station string, date string, latitude double, longitude double, elevation double, name string, "
    "precipitation double, snowfall double, tmax double, tmin double, received_at timestamp"
)
NOW = dt.datetime(2024, 3, 1, 12)


def reading(station="A", date="2024-01-01", latitude=1.0, longitude=2.0, elevation=3.0, precipitation=0.0, **more):
    row = dict(station=station, date=date, latitude=latitude, longitude=longitude, elevation=elevation, name="n",
               precipitation=precipitation, snowfall=None, tmax=None, tmin=None, received_at=NOW) | more
    return tuple(row.values())


def test_indices_equal_a_loop_over_days(spark):
    """Two winters with gaps, missing and infinite values, across two year ends."""
    rng = random.Random(2)
    pick = lambda *odd: rng.choice([rng.uniform(-5, 30)] * 12 + list(odd))
    days, rows = {}, []
    for station in ("A", "B"):
        for i in range(430):
            if rng.random() < 0.06:
                continue
            day = dt.date(2022, 11, 20) + dt.timedelta(days=i)
            p, tmax, tmin = abs(pick(math.nan, math.inf)), pick(None, math.nan), pick(None, -math.inf)
            days[station, day] = [v if v is not None and math.isfinite(v) else None for v in (p, tmax, tmin)]
            rows.append(reading(station, day.isoformat(), precipitation=p, tmax=tmax, tmin=tmin))
            rows.append(reading(station, day.isoformat(), precipitation=99.0, tmax=40.0, received_at=NOW - dt.timedelta(1)))
    wanted = {}
    for station, year in {(s, d.year) for s, d in days}:
        own = {d: v for (s, d), v in days.items() if s == station}
        year_days = [v for d, v in own.items() if d.year == year]
        p, tmax, tmin = ([v[i] for v in year_days if v[i] is not None] for i in range(3))
        fives = []
        for d in own:
            last = [own.get(d - dt.timedelta(days=k), [None])[0] for k in range(5)]
            if d.year == year and None not in last:
                fives.append(sum(last))
        rain = [v for v in p if v >= 1]
        wanted[station, year] = (
            len(p), len(tmax), len(tmin), sum(v >= 10 for v in p), sum(rain) / len(rain), max(fives),
            sum(v < 0 for v in tmin), sum(v > 20 for v in tmin), sum(v < 0 for v in tmax), sum(v > 25 for v in tmax),
        )
    found = {(r[0], r[1]): tuple(r[2:]) for r in annual_climate_indices(spark.createDataFrame(rows, READINGS)).collect()}
    assert found.keys() == wanted.keys() and len(found) == 6
    for key, values in wanted.items():
        assert found[key] == pytest.approx(values)


def test_dry_station_has_no_intensity(spark):
    rows = [reading(date=f"2024-01-0{i}", precipitation=0.4) for i in range(1, 5)]
    found = annual_climate_indices(spark.createDataFrame(rows, READINGS)).first()
    assert (found.precipitation_days, found.intensity, found.max_5day) == (4, None, None)


def test_lost_doubled_and_altered_rows_show_in_their_month(spark):
    """Months are those of UTC; nulls, NaN and repeats are ordinary values."""
    at = lambda month, hour=0: dt.datetime(2024, month, 1, hour)
    source = [
        reading("lost", received_at=at(1)), reading("kept", received_at=at(1)), reading("kept", received_at=at(1)),
        reading("doubled", precipitation=math.nan, received_at=at(2)), reading("altered", name="é", received_at=at(3)),
        reading(None, None, None, math.nan, received_at=at(4) - dt.timedelta(microseconds=1)),
    ]
    stored = source[1:4] + [source[3], reading("altered", name="é", received_at=at(3)), source[5]]
    stored += [reading("made up", received_at=at(5))]
    tables = [spark.createDataFrame(rows, READINGS) for rows in (source, stored)]
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found = {r[0].month: tuple(r[1:]) for r in reconcile_by_month(*tables).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert found == {1: (3, 2, 1, 0), 2: (1, 2, 0, 1), 3: (2, 2, 1, 1), 5: (0, 1, 0, 1)}
    assert reconcile_by_month(tables[0], tables[0].select(*READING_COLUMNS)).where("missing_rows + surplus_rows > 0").isEmpty()


def test_each_repair_alone_and_all_together(spark):
    stations = spark.createDataFrame(
        [("A", 10.0, 20.0, 30.0), ("U", 10.0, 20.0, -999.9)], "station string, latitude double, longitude double, elevation double"
    )
    rows = [
        reading(date=" 20240229 "), reading(date="29/02/2024"), reading(date="20230229"), reading(date="31/04/2024"),
        reading(date="1/2/2024"), reading(latitude=None), reading(longitude=None), reading(longitude=None),
        *[reading(elevation=e) for e in (None, math.nan, -500.0, 9000.0, math.inf)],
        reading("U", elevation=None), reading("U", latitude=None), reading("X", latitude=None), reading(None),
        reading(precipitation=None, latitude=None), reading(date="20240301", precipitation=-1.0), reading(date=None),
        reading(date="20240301", latitude=None, longitude=None, elevation=9999.0, precipitation=math.nan),
    ]
    found = recover_readings(rejected_rows(spark.createDataFrame(rows, READINGS)), stations).collect()
    shown = sorted((r.station, str(r.date), r.latitude, r.longitude, r.elevation, *r[-3:]) for r in found)
    assert shown == sorted([
        *[("A", "2024-02-29", 1.0, 2.0, 3.0, True, False, False)] * 2,
        ("A", "2024-01-01", 10.0, 2.0, 3.0, False, True, False),
        *[("A", "2024-01-01", 1.0, 20.0, 3.0, False, True, False)] * 2,
        *[("A", "2024-01-01", 1.0, 2.0, 30.0, False, False, True)] * 5,
        ("U", "2024-01-01", 10.0, 2.0, 3.0, False, True, False),
        ("A", "2024-03-01", 10.0, 20.0, 30.0, True, True, True),
    ])


@pytest.fixture(scope="module")
def refreshed(spark, data_dir):
    ws = Workspace.fresh(spark)
    layers.full_refresh(ws, os.path.join(data_dir, "odd", "observations.parquet"))
    return ws


def test_baselines_fall_back_for_unseen_stations_and_months(spark):
    training = spark.createDataFrame(
        [("A", 1, 1.0), ("A", 1, 3.0), ("A", 2, 10.0), ("B", 1, 8.0)], "station string, month int, precipitation double"
    )
    test = [("A", 1, 2.0, 0.0), ("B", 2, 9.0, 9.0), ("C", 1, 4.0, 5.0), ("C", 7, 0.0, 1.0)]
    guesses = {"model": [0, 9, 5, 1], "overall_mean": [5.5] * 4, "month_mean": [4, 10, 4, 5.5], "station_month_mean": [2, 10, 4, 5.5]}
    predictions = spark.createDataFrame(
        test, "station string, month int, actual_precipitation double, predicted_precipitation double"
    )
    found = {r.method: tuple(r[1:]) for r in diagnostics.baseline_comparison(training, predictions).collect()}
    mse = {m: sum((t[2] - g) ** 2 for t, g in zip(test, v)) / 4 for m, v in guesses.items()}
    for method, values in guesses.items():
        mae = sum(abs(t[2] - g) for t, g in zip(test, values)) / 4
        assert found[method] == pytest.approx((4, math.sqrt(mse[method]), mae, 1 - mse[method] / mse["overall_mean"]))
    exact = predictions.withColumn("actual_precipitation", F.lit(5.5))
    assert {r.skill for r in diagnostics.baseline_comparison(training, exact).collect()} == {None}


@pytest.mark.parametrize(("year", "days"), [(2024, 366), (2025, 365)])
def test_forecast_covers_the_year_of_every_located_station(spark, refreshed, year, days):
    stations = spark.createDataFrame(
        [("new", 1.0, 2.0, 3.0), ("same", 1.0, 2.0, 3.0), ("pole", -90.0, 2.0, 3.0), ("beyond", 91.0, 2.0, 3.0),
         ("nowhere", 1.0, math.nan, 3.0), ("unknown", 1.0, 2.0, -999.9)],
        "station string, latitude double, longitude double, elevation double",
    )
    model = FittedModel.load(layers.model_path(refreshed))
    found = diagnostics.forecast_year(model, stations, year).toPandas()
    assert found.groupby("station")["date"].nunique().to_dict() == dict.fromkeys(("new", "same", "pole"), days)
    by_day = found.pivot(index="date", columns="station", values="predicted_precipitation")
    assert len(found) == 3 * days and (by_day["new"] == by_day["same"]).all()
