"""Incremental loads, in-place merges and restarts leave exactly one copy of each row."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stationlab.operators import cleaning, corrections, station_day
from stationlab.plans import incremental, layers, merges
from stationlab.sources.catalog import Workspace
from stationlab.sources.tables import observation_updates, observations
from stationlab.streaming import station_days

UTC = dt.timezone.utc
CUTS = [dt.datetime(y, 1, 1, tzinfo=UTC) for y in (1995, 2005, 2015)] + [dt.datetime(2030, 1, 1, tzinfo=UTC)]


def test_station_day_merge_equals_batch_table(spark, data_dir):
    obs = observations(spark, os.path.join(data_dir, "odd"))
    ws = Workspace.fresh(spark)
    path = ws.path("store")
    incremental.run_windows(incremental.merge_station_day_window, obs, path, CUTS[:3], layers.run_timestamp)
    # A restarted window: the marks log lost its last entry, so the window merges again.
    fresh = station_day.station_day_partials(
        station_day.valid_readings(obs.where((F.col("received_at") > F.lit(CUTS[1])) & (F.col("received_at") <= F.lit(CUTS[2]))))
    )
    incremental.merge_station_day_partials(fresh, path, incremental.as_micros(CUTS[2]))
    incremental.merge_station_day_window(obs, path, CUTS[2], CUTS[3], layers.run_timestamp())
    got = incremental.read_station_day_store(spark, path)
    expected = station_day.latest_station_days(obs)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_corrections_merge_is_idempotent(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    days = station_day.latest_station_days(observations(spark, src))
    eff = corrections.effective_corrections(observation_updates(spark, src))
    ws = Workspace.fresh(spark)
    once = merges.apply_corrections_in_place(ws, days, eff)
    snapshot = merges.materialize(once)
    twice = merges.apply_corrections_in_place(ws, days, eff)
    assert twice.exceptAll(snapshot).count() == 0 and snapshot.exceptAll(twice).count() == 0
    assert snapshot.where("corrected").count() > 0


def test_monthly_corrections_merge_matches_full_merge_and_is_idempotent(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    days = station_day.latest_station_days(observations(spark, src))
    eff = merges.materialize(corrections.effective_corrections(observation_updates(spark, src)))
    expected = merges.materialize(corrections.apply_corrections(days, eff).select(*corrections.MERGED_COLUMNS))
    path = Workspace.fresh(spark).path("store")
    once = merges.materialize(merges.apply_corrections_by_month(path, days, eff))
    twice = merges.apply_corrections_by_month(path, days, eff)
    assert once.exceptAll(expected).count() == 0 and expected.exceptAll(once).count() == 0
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


class StoppedError(Exception):
    """Stands for a process that dies."""


def stop_before_publishing(monkeypatch):
    """Let the next merge write all its files, but die before readers are told of them."""

    def die(self, *args, **kwargs):
        raise StoppedError

    monkeypatch.setattr(SparkSession, "createDataFrame", die)


def test_a_stopped_merge_leaves_the_old_months(spark, data_dir, monkeypatch):
    """The run after the stop has a later cutoff, and still counts every report once."""
    obs = observations(spark, os.path.join(data_dir, "odd"))
    path = Workspace.fresh(spark).path("store")
    incremental.merge_station_day_window(obs, path, None, CUTS[1])
    before = merges.materialize(incremental.read_station_day_store(spark, path))
    with monkeypatch.context() as patched, pytest.raises(StoppedError):
        stop_before_publishing(patched)
        incremental.merge_station_day_window(obs, path, CUTS[1], CUTS[2])
    after = incremental.read_station_day_store(spark, path)
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    incremental.merge_station_day_window(obs, path, CUTS[1], CUTS[3])
    # A caller that lost count of its windows repeats one with a later end.
    incremental.merge_station_day_window(obs, path, CUTS[2], CUTS[3] + dt.timedelta(days=1))
    got, expected = incremental.read_station_day_store(spark, path), station_day.latest_station_days(obs)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_a_half_written_corrections_store_is_built_again(spark, data_dir, monkeypatch):
    src = os.path.join(data_dir, "odd")
    days = merges.materialize(station_day.latest_station_days(observations(spark, src)))
    eff = merges.materialize(corrections.effective_corrections(observation_updates(spark, src)))
    whole = merges.materialize(merges.apply_corrections_by_month(Workspace.fresh(spark).path("store"), days, eff))
    path = Workspace.fresh(spark).path("store")
    with monkeypatch.context() as patched, pytest.raises(StoppedError):
        stop_before_publishing(patched)
        merges.apply_corrections_by_month(path, days, eff)
    again = merges.apply_corrections_by_month(path, days, eff)
    assert again.exceptAll(whole).count() == 0 and whole.exceptAll(again).count() == 0


def test_corrections_stay_without_success_files(spark, data_dir, monkeypatch):
    """Some clusters write no _SUCCESS files; a later merge must still find the store."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        src = os.path.join(data_dir, "odd")
        days = merges.materialize(station_day.latest_station_days(observations(spark, src)))
        eff = merges.materialize(corrections.effective_corrections(observation_updates(spark, src)))
        path = Workspace.fresh(spark).path("store")
        once = merges.apply_corrections_by_month(path, days, eff)
        corrected = once.where("corrected").count()
        assert merges.apply_corrections_by_month(path, days, eff.limit(0)).where("corrected").count() == corrected > 0
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_empty_stores(spark, data_dir):
    obs = observations(spark, os.path.join(data_dir, "odd")).limit(0)
    path = Workspace.fresh(spark).path("store")
    assert incremental.merge_station_day_window(obs, path, None, CUTS[0]) == 0
    assert incremental.read_station_day_store(spark, path).columns == list(station_day.STATION_DAY_COLUMNS)


def test_a_second_stream_may_not_merge_into_a_store(spark, data_dir):
    readings = observations(spark, os.path.join(data_dir, "odd"))
    path = Workspace.fresh(spark).path("store")
    station_days.upsert_batch_merger(path, "first")(readings, 0)
    with pytest.raises(station_days.ForeignStoreError):
        station_days.upsert_batch_merger(path, "second")(readings, 0)


def test_quarantine_is_replaced_by_a_rerun(spark, data_dir):
    readings = observations(spark, os.path.join(data_dir, "odd"))
    ws = Workspace.fresh(spark)
    for _ in range(2):
        stored = layers.quarantine(ws, readings)
    expected = cleaning.rejected_rows(readings)
    assert stored.count() == expected.count() > 0
    assert stored.exceptAll(expected).count() == 0
