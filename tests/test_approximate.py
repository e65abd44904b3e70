"""Sketches, samples and percentiles against brute force on the same rows."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab import queries as q
from stationlab.operators import percentiles, sampling
from stationlab.operators.station_day import latest_station_days
from stationlab.sources.tables import observations


def nearest_rank(values, quantile):
    values = np.sort(values)
    n = len(values)
    for v_i, v in enumerate(values):
        if (v_i + 1) * 100 >= quantile * 100 * n - 1e-9:
            return v
    return values[-1]


@pytest.fixture(scope="module")
def days(spark, data_dir):
    return latest_station_days(observations(spark, os.path.join(data_dir, "sf0.01"))).cache()


def test_exact_percentiles_match_brute_force(spark, days):
    got = {r.station: r for r in percentiles.station_percentiles(days).collect()}
    wet = percentiles.wet_days(days).select("station", "precipitation").toPandas()
    for station, grp in wet.groupby("station"):
        v = grp.precipitation.to_numpy()
        r = got[station]
        assert r.wet_days == len(v)
        for q_, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert p == nearest_rank(v, q_)


def test_approximate_percentiles_within_rank_error(spark, days):
    got = {r.station: r for r in percentiles.approx_station_percentiles(days).collect()}
    wet = percentiles.wet_days(days).select("station", "precipitation").toPandas()
    for station, grp in wet.groupby("station"):
        v = grp.precipitation.to_numpy()
        r = got[station]
        for q_, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert p in set(v)
            assert nearest_rank(v, max(q_ - 0.01, 0)) <= p <= nearest_rank(v, min(q_ + 0.01, 1))


def test_approximate_stations_per_day(spark, data_dir):
    got = q.approx_stations_per_day(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    from stationlab.functions.dates import parse_date_text

    obs = observations(spark, os.path.join(data_dir, "sf0.01"))
    exact = (
        obs.select("station", parse_date_text(F.col("date")).alias("date"))
        .where("station IS NOT NULL AND date IS NOT NULL")
        .groupBy("date")
        .agg(F.countDistinct("station").alias("exact"), F.count(F.lit(1)).alias("rows"))
        .toPandas()
    )
    m = got.merge(exact, on=["date", "rows"])
    assert len(m) == len(got) == len(exact)
    within = (abs(m.stations - m.exact) <= 0.05 * m.exact).mean()
    assert within >= 0.99 and (m.stations <= m.rows).all() and (m.stations >= 1).all()


def test_stratified_sample_sizes_and_stability(spark, days):
    strata = days.withColumn("m", F.month("date"))
    a = sampling.stratified_sample(strata.repartition(3), ["m"], 0.01, 42)
    b = sampling.stratified_sample(strata.repartition(11), ["m"], 0.01, 42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == a.dropDuplicates(["station", "date"]).count()
    n = {r.m: r["count"] for r in strata.groupBy("m").count().collect()}
    k = {r.m: r["count"] for r in a.groupBy("m").count().collect()}
    for m_, size in n.items():
        assert abs(k.get(m_, 0) - 0.01 * size) <= 3 * math.sqrt(size * 0.01 * 0.99) + 1


def test_sample_with_null_stratum(spark):
    df = spark.createDataFrame([(f"S{i}", None if i % 2 else "AA") for i in range(1000)], "station string, cc string")
    df = df.withColumn("date", F.lit("2020-01-01").cast("date"))
    out = sampling.stratified_sample(df, ["cc"], 0.1, 42)
    counts = {r.cc: r["count"] for r in out.groupBy("cc").count().collect()}
    assert counts == {None: 50, "AA": 50}
