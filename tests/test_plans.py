"""Physical plans of the core jobs: shuffles, Python evaluation and scan pruning."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from stationlab.functions.dates import seconds_of_day
from stationlab.models.split import with_holdout_label
from stationlab.operators import audits, cleaning, reconciliation, station_day
from stationlab.operators.features import gold_features
from stationlab.plans import layers
from stationlab.sources.tables import observations, read_source


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", physical(df)))


@pytest.fixture(scope="module")
def source(spark, data_dir):
    # Other modules cache equal plans; the checks here are about the plans themselves.
    spark.catalog.clearCache()
    return os.path.join(data_dir, "sf0.01")


def test_bronze_has_no_shuffle_and_reads_eight_columns(spark, source):
    bronze = layers.with_lineage(read_source(spark, observations(spark, source)), layers.run_timestamp(), "s")
    assert shuffles(bronze) == 0
    scan = [line for line in physical(bronze).splitlines() if "FileScan" in line]
    assert scan and all(c not in scan[0] for c in ("tmax", "tmin", "snow_depth", "qflag", "received_at"))


def test_silver_has_exactly_one_shuffle(spark, source):
    silver = cleaning.silver_transform(read_source(spark, observations(spark, source)))
    assert shuffles(silver) == 1


def test_gold_and_split_add_no_shuffle(spark, source):
    silver = cleaning.silver_transform(read_source(spark, observations(spark, source)))
    assert shuffles(gold_features(silver)) == 1
    assert shuffles(with_holdout_label(gold_features(silver))) == 1


def test_station_day_table_has_one_shuffle_and_prunes_columns(spark, source):
    days = station_day.latest_station_days(observations(spark, source))
    assert shuffles(days) == 1
    scan = [line for line in days._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scan and "name" not in scan[0].split("ReadSchema:")[-1] and "tmax" not in scan[0]


def test_station_day_checks_reach_the_scan(spark, source):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        filters = physical(station_day.latest_station_days(observations(spark, source))).split("PushedFilters:")[1]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "IsNotNull(station)" in filters and "GreaterThanOrEqual(precipitation" in filters


@pytest.mark.parametrize("build", ["silver", "station_days", "gold"])
def test_no_python_evaluation_in_core_plans(spark, source, build):
    obs = observations(spark, source)
    df = {
        "silver": lambda: cleaning.silver_transform(read_source(spark, obs)),
        "station_days": lambda: station_day.latest_station_days(obs),
        "gold": lambda: gold_features(cleaning.silver_transform(read_source(spark, obs))),
    }[build]()
    plan = physical(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_date_parsing_is_not_repeated_by_pushed_filters(spark, source):
    from stationlab.models.linear import usable_rows

    gold = gold_features(cleaning.silver_transform(read_source(spark, observations(spark, source))))
    plan = usable_rows(gold)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") <= 2




@pytest.mark.parametrize(
    "name",
    [
        "clean_latest_per_day",
        "monthly_anomaly",
        "heavy_precipitation_days",
        "station_name_variants",
        "station_monthly_climatology",
        "wettest_days_top10",
        "duplicate_conflicts",
        "station_day_changes",
    ],
)
def test_queries_read_the_readings_once(spark, source, name):
    from stationlab import queries as q

    df = getattr(q, name)(spark, source)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet [^\n]*observations", plan)) == 1


@pytest.mark.parametrize("name", ["exact_repeat_rows", "duplicate_conflicts", "daily_totals", "reconcile_by_month"])
def test_mostly_distinct_rows_are_not_collected_before_the_shuffle(spark, source, name):
    """Aggregating before it would hold nearly all rows of a file split in one task's memory."""
    obs = observations(spark, source)
    df = {
        "exact_repeat_rows": lambda: audits.exact_repeat_rows(obs),
        "duplicate_conflicts": lambda: audits.duplicate_conflicts(obs),
        "daily_totals": lambda: station_day.daily_totals(station_day.valid_readings(obs)),
        "reconcile_by_month": lambda: reconciliation.reconcile_by_month(obs, obs),
    }[name]()
    assert "Aggregate" not in physical(df).split("Exchange hashpartitioning")[-1]


def test_time_of_day_matches_each_text_once(spark):
    times = spark.createDataFrame([("2003-4-7 12:30",)], "t string").select(seconds_of_day(F.col("t")).alias("s"))
    assert times._jdf.queryExecution().analyzed().toString().count("regexp_extract") == 1
