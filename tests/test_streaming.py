"""Streams over a landing folder: exactly once across restarts and batch replays."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stationlab.operators import station_day
from stationlab.plans.merges import materialize
from stationlab.sources.tables import observations
from stationlab.streaming import bronze, daily, readings, station_days

SPLIT = dt.datetime(2008, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def base():
    return tempfile.mkdtemp(prefix="stationlab-stream-")


def land(obs, landing, first):
    cut = F.lit(SPLIT).cast("timestamp")
    rows = obs.where(F.col("received_at") < cut) if first else obs.where(F.col("received_at") >= cut)
    rows.repartitionByRange(4, "received_at").write.mode("append").parquet(landing)


def run_in_two_waves(spark, obs, base, make_writer):
    landing = os.path.join(base, "landing")
    for first in (True, False):
        land(obs, landing, first)
        readings.run_to_end(make_writer(readings.reading_stream(spark, landing, max_files_per_trigger=1)))


def test_bronze_stream_holds_each_row_once(spark, data_dir, base):
    obs = observations(spark, os.path.join(data_dir, "odd"))
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_in_two_waves(spark, obs, base, lambda s: bronze.bronze_stream_writer(s, f"{base}/bronze", f"{base}/ckpt", "observations"))
    # A third start with nothing new adds nothing.
    readings.run_to_end(bronze.bronze_stream_writer(readings.reading_stream(spark, f"{base}/landing"), f"{base}/bronze", f"{base}/ckpt"))
    out = bronze.read_bronze_stream_output(spark, f"{base}/bronze")
    cols = [c for c in bronze.BRONZE_STREAM_COLUMNS if not c.startswith("_")]
    assert out.select(*cols).exceptAll(obs.select(*cols)).count() == 0
    assert obs.select(*cols).exceptAll(out.select(*cols)).count() == 0
    assert out.where(F.col("_ingestion_timestamp") < F.lit(started)).count() == 0
    assert out.select("_source_table").distinct().collect()[0][0] == "observations"


def expected_daily(obs):
    valid = station_day.valid_readings(obs)
    on_time = valid.where(daily.lateness_days(F.col("received_at"), F.col("day")) <= 30)
    return station_day.daily_totals(on_time)


def test_daily_stream_equals_rule(spark, data_dir, base):
    obs = observations(spark, os.path.join(data_dir, "odd"))
    run_in_two_waves(spark, obs, base, lambda s: daily.daily_stream_writer(s, f"{base}/store", f"{base}/late", f"{base}/ckpt"))
    got = daily.read_daily_totals(spark, f"{base}/store")
    exp = expected_daily(obs)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    late = spark.read.parquet(f"{base}/late")
    assert late.count() == station_day.valid_readings(obs).where(
        daily.lateness_days(F.col("received_at"), F.col("day")) > 30
    ).count()


def test_daily_batch_replay_changes_nothing(spark, data_dir, base):
    obs = observations(spark, os.path.join(data_dir, "odd"))
    first = obs.where(F.col("received_at") < F.lit(SPLIT))
    second = obs.where(F.col("received_at") >= F.lit(SPLIT))
    merger = daily.daily_batch_merger(f"{base}/store", f"{base}/late")
    merger(first, 0)
    merger(second, 1)
    once = materialize(daily.read_daily_totals(spark, f"{base}/store"))
    late_once = spark.read.parquet(f"{base}/late").count()
    merger(second, 1)
    again = daily.read_daily_totals(spark, f"{base}/store")
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0
    assert spark.read.parquet(f"{base}/late").count() == late_once
    exp = expected_daily(obs)
    assert exp.exceptAll(once).count() == 0 and once.exceptAll(exp).count() == 0


def test_station_day_stream_equals_batch_table(spark, data_dir, base):
    obs = observations(spark, os.path.join(data_dir, "odd"))
    run_in_two_waves(spark, obs, base, lambda s: station_days.station_day_stream_writer(s, f"{base}/store", f"{base}/ckpt"))
    got = station_days.read_station_day_store(spark, f"{base}/store")
    exp = station_day.latest_station_days(obs)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_station_day_batch_replay_counts_reports_once(spark, data_dir, base):
    obs = observations(spark, os.path.join(data_dir, "odd"))
    merger = station_days.upsert_batch_merger(f"{base}/store")
    merger(obs.where(F.col("received_at") < F.lit(SPLIT)), 0)
    merger(obs.where(F.col("received_at") >= F.lit(SPLIT)), 1)
    merger(obs.where(F.col("received_at") >= F.lit(SPLIT)), 1)
    got = station_days.read_station_day_store(spark, f"{base}/store")
    exp = station_day.latest_station_days(obs)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_late_rows_of_one_stream_are_safe_from_another(spark, data_dir, base):
    obs = observations(spark, os.path.join(data_dir, "odd"))
    daily.daily_batch_merger(f"{base}/store", f"{base}/late", owner="first")(obs, 0)
    late = spark.read.parquet(f"{base}/late").count()
    with pytest.raises(station_days.ForeignStoreError):
        daily.daily_batch_merger(f"{base}/store", f"{base}/late", owner="second")(obs.limit(5), 0)
    assert spark.read.parquet(f"{base}/late").count() == late > 0
