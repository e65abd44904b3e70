"""The nightly job: new readings and corrections in, corrected and scored station-days out.

Two stores lie under one folder. ``readings`` holds the station-days as reported and grows by
merging. ``scored`` holds what readers see. A run recomputes only those of its months that got
new readings or corrections, each from the reported days and all corrections known by then, so
the order in which both arrive makes no difference.

Each store is published in one step together with the cutoff reached. A run that stops between
the two is finished by the next one, which finds the changed months by comparing both cutoffs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.models.linear import FittedModel
from stationlab.operators.corrections import apply_corrections, effective_corrections
from stationlab.operators.features import gold_features
from stationlab.operators.station_day import STATION_DAY_SCHEMA
from stationlab.plans.incremental import Instant, arrived_between, as_micros, merge_station_day_window
from stationlab.plans.merges import uncorrected
from stationlab.sources.months import MonthStore, month_key

SCORED_COLUMNS = ("station", "date", "precipitation", "predicted_precipitation", "received_at", "corrected")
SCORED_SCHEMA = (
    "station string, date date, precipitation double, predicted_precipitation double, received_at timestamp, corrected boolean"
)


def score_station_days(station_days: DataFrame, model: FittedModel) -> DataFrame:
    """Corrected station-days with the saved model's prediction, null where a feature is missing."""
    calendar = {"year": F.year("date"), "month": F.month("date"), "day_of_year": F.dayofyear("date")}
    features = gold_features(station_days.withColumns(calendar), keep=("received_at", "corrected"))
    return features.withColumn("predicted_precipitation", model.prediction()).select(*SCORED_COLUMNS)


def run_night(observations: DataFrame, updates: DataFrame, model: FittedModel, path: str, cutoff: Instant) -> None:
    """Take in what both tables received up to ``cutoff``; a repeated run changes nothing.

    After a stop, a run goes at least as far as the stopped one had got with the readings.
    """
    spark = observations.sparkSession
    reported, scored = MonthStore(spark, f"{path}/readings"), MonthStore(spark, f"{path}/scored")
    merged, done = reported.mark(), scored.mark()
    until = as_micros(cutoff) if merged is None else max(merged, as_micros(cutoff))
    if done is not None and done >= until:
        return
    merge_station_day_window(observations, reported.path, None, until)
    corrected = arrived_between(updates, done, until).select(month_key("date")).distinct().collect()
    months = sorted(reported.months_since(done) | {r[0] for r in corrected})
    days = reported.read(months)
    if days is None:
        days = spark.createDataFrame([], STATION_DAY_SCHEMA)
    known = arrived_between(updates, None, until).where(month_key("date").isin(months))
    current = apply_corrections(uncorrected(days), effective_corrections(known))
    scored.publish(score_station_days(current, model).withColumn("month_key", month_key("date")), until, months)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    """The corrected and scored station-days after the last finished run."""
    stored = MonthStore(spark, f"{path}/scored").read()
    return spark.createDataFrame([], SCORED_SCHEMA) if stored is None else stored.select(*SCORED_COLUMNS)
