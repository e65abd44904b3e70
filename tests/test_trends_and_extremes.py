"""Trends, return levels, forecast ranges, tree forests and rebuilt months, on rows made up for the tests."""

import datetime as dt
import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from stationlab.models.forest import forest_predictions
from stationlab.models.intervals import prediction_intervals
from stationlab.models.linear import EmptyTrainingSetError, fit_linear_model, regression_metrics
from stationlab.operators.extremes import return_levels
from stationlab.operators.features import gold_features
from stationlab.operators.station_day import latest_station_days
from stationlab.operators.trends import precipitation_trends
from stationlab.plans import incremental
from stationlab.sources.months import MonthStore, month_key

READINGS = (
    "station string, date string, latitude double, longitude double, elevation double, precipitation double, "
    "snowfall double, snow_depth double, qflag string, received_at timestamp"
)
NOW = dt.datetime(2024, 3, 1, 12)


def readings(spark, days, received_at=NOW):
    rows = [(s, d.isoformat(), 1.0, 2.0, 3.0, p, None, None, None, received_at) for (s, d), p in days.items()]
    return spark.createDataFrame(rows, READINGS)


def days_from(start, count):
    return [start + dt.timedelta(days=i) for i in range(count)]


def test_trends_equal_a_loop_over_pairs(spark):
    """Months with equal means, missing months, a month of 19 days and a station with one year only."""
    rng, days = random.Random(5), {}
    for year, month in itertools.product(range(2010, 2017), (1, 2, 7)):
        if (year, month) == (2013, 7):
            continue
        amount = rng.choice([1.0, 1.0, 2.5, year - 2008.0])
        for day in days_from(dt.date(year, month, 1), 19 if (year, month) == (2015, 1) else 22):
            days["A", day] = amount
    days |= {("once", d): 1.0 for d in days_from(dt.date(2020, 1, 1), 300)}
    days |= {("odd", d): math.nan for d in days_from(dt.date(2020, 1, 1), 500)}

    means = {(d.year, d.month): p for (s, d), p in days.items() if s == "A" and (d.year, d.month) != (2015, 1)}
    slopes = [(q - p) / (b[0] - a[0]) for a, p in means.items() for b, q in means.items() if a[1] == b[1] and a[0] < b[0]]
    variance = 0
    for month in (1, 2, 7):
        values = [p for key, p in means.items() if key[1] == month]
        n, ties = len(values), [values.count(v) for v in set(values)]
        variance += (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in ties)) / 18
    rising, falling = sum(s > 0 for s in slopes), sum(s < 0 for s in slopes)
    s = rising - falling
    (row,) = precipitation_trends(readings(spark, days)).collect()
    assert (row.station, row.pairs, row.rising, row.falling) == ("A", len(slopes), rising, falling)
    assert row.slope == pytest.approx(statistics.median(slopes))
    assert s != 0 and row.z == pytest.approx((s - math.copysign(1, s)) / math.sqrt(variance))


def test_return_levels_take_one_peak_from_each_spell(spark):
    start = dt.date(2020, 1, 1)
    days = {("A", d): 1.0 for d in days_from(start, 200)}
    # Two days in a row, then a missing day, then a third: two peaks.
    days["A", start + dt.timedelta(10)], days["A", start + dt.timedelta(11)] = 5.0, 9.0
    del days["A", start + dt.timedelta(12)]
    days["A", start + dt.timedelta(13)] = 4.0
    days |= {("dry", d): 0.0 for d in days_from(start, 50)}
    (row,) = return_levels(readings(spark, days)).collect()
    assert (row.station, row.threshold, row.peaks, row.mean_excess) == ("A", 1.0, 2, 5.5)
    assert row.observed_years == pytest.approx(199 / 365.25)
    assert row.level_10 == pytest.approx(1 + 5.5 * math.log(10 * 2 / (199 / 365.25)))
    (double,) = return_levels(readings(spark, {k: 2 * p for k, p in days.items()})).collect()
    assert [double[c] for c in ("threshold", "mean_excess", "level_2", "level_50")] == pytest.approx(
        [2 * row[c] for c in ("threshold", "mean_excess", "level_2", "level_50")]
    )


def gold(spark, rows):
    """Gold rows of (station, date, latitude, precipitation)."""
    silver = spark.createDataFrame(rows, "station string, date date, latitude double, precipitation double")
    return gold_features(
        silver.withColumns(
            {
                "longitude": F.lit(5.0),
                "elevation": F.lit(100.0),
                "year": F.year("date"),
                "month": F.month("date"),
                "day_of_year": F.dayofyear("date"),
            }
        )
    )


def test_intervals_equal_sorted_errors(spark):
    """March has no calibration rows, so it uses the errors of all months."""
    rng = random.Random(3)
    days = [d for d in days_from(dt.date(2016, 1, 1), 2500) if not (2019 <= d.year <= 2021 and d.month == 3)]
    rows = gold(spark, [("A", d, rng.uniform(-50, 50), rng.expovariate(0.3)) for d in days]).cache()
    model = fit_linear_model(rows.where("year <= 2018"))
    scored = {r.date: r for r in model.transform(rows).collect()}
    errors = {d: r.precipitation - r.predicted_precipitation for d, r in scored.items() if 2019 <= d.year <= 2021}

    def limits(month):
        chosen = sorted(e for d, e in errors.items() if month == 3 or d.month == month)
        return [chosen[math.ceil(len(chosen) * q / 100) - 1] for q in (5, 95)]

    got = prediction_intervals(rows).collect()
    assert {r.date for r in got} == {d for d in days if d.year > 2021}
    for r in got:
        predicted = scored[r.date].predicted_precipitation
        expected = [max(0.0, predicted + e) for e in limits(r.date.month)]
        assert [r.predicted_precipitation, r.lower, r.upper] == pytest.approx([predicted, *expected], abs=0.01)


def test_intervals_without_calibration_rows_are_null(spark):
    rows = gold(spark, [("A", dt.date(y, m, 5), float(m), float(y % m)) for y in (2017, 2018, 2023) for m in range(1, 13)])
    got = prediction_intervals(rows).collect()
    assert len(got) == 12 and all(r.lower is None and r.upper is None for r in got)
    with pytest.raises(EmptyTrainingSetError):
        prediction_intervals(rows.where("year > 2018"))


def test_forest_learns_where_and_when(spark):
    """Rain falls in the northern summer half only, which no weighted sum of the features can say."""
    days = days_from(dt.date(2019, 1, 1), 365)
    rows = []
    for i in range(20_000):
        latitude, day = -60 + 120 * (i * 0.618034 % 1), days[i % 365]
        rows.append((f"S{i}", day, latitude, 10.0 if latitude > 0 and 4 <= day.month <= 9 else 0.0))
    data = gold(spark, rows)
    metrics = regression_metrics(forest_predictions(data), "actual_precipitation", "predicted_precipitation").first()
    assert metrics.r2 >= 0.9 and 3_000 < metrics.rows < 5_000
    with pytest.raises(EmptyTrainingSetError):
        forest_predictions(data.limit(0))


def test_backfill_replaces_only_its_months(spark, tmp_path, monkeypatch):
    path, late = str(tmp_path / "store"), NOW + dt.timedelta(days=9)
    early = readings(spark, {("A", dt.date(2023, m, 3)): 1.0 for m in range(1, 7)})
    more = readings(spark, {(s, dt.date(2023, m, 3)): 7.0 for s in "AB" for m in range(1, 9)}, late)
    with pytest.raises(ValueError, match="no station-days"):
        incremental.backfill_months(early, path, 202302, 202304)
    incremental.merge_station_day_window(early, path, None, NOW + dt.timedelta(days=1))
    stored = lambda: sorted(incremental.read_station_day_store(spark, path).collect())

    before = stored()
    with monkeypatch.context() as stopped:
        # The new months are written, but the run dies before it can publish them.
        stopped.setattr(type(spark), "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.backfill_months(early.union(more), path, 202302, 202304)
    assert stored() == before

    inside = month_key("date").between(202302, 202304)
    old, new = latest_station_days(early), latest_station_days(early.union(more))
    expected = sorted(old.where(~inside).union(new.where(inside)).collect())
    for _ in range(2):
        incremental.backfill_months(early.union(more), path, 202302, 202304)
        assert [r[:2] + r[5:6] + r[9:] for r in stored()] == [r[:2] + r[5:6] + r[9:] for r in expected]
    assert MonthStore(spark, path).mark() == incremental.as_micros(NOW + dt.timedelta(days=1))
