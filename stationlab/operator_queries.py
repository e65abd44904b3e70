"""Single operators of the layer pipeline, each applied to the whole landing tables.

Where :mod:`stationlab.queries` answers questions, these expose one step of
the bronze-silver-gold-model chain on its own (a scan, one filter, one
derived column, one metric), so each step can be inspected and checked in
isolation. Each takes a Spark session and the folder of landing tables.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab import queries as q
from stationlab.functions.dates import parse_date_text
from stationlab.models.linear import FittedModel, regression_metrics
from stationlab.models.split import with_holdout_label
from stationlab.operators import cleaning
from stationlab.plans import layers
from stationlab.settings import DEFAULTS
from stationlab.sources import tables


def _source(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_source(spark, tables.observations(spark, source_dir), DEFAULTS.source_columns)


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight declared source columns of every raw reading."""
    return _source(spark, source_dir)


def lineage_stamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows with the run timestamp and source name attached, not written."""
    return layers.with_lineage(_source(spark, source_dir), layers.run_timestamp(), DEFAULTS.source_name)


def required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows holding station, date, position, elevation and precipitation."""
    return _source(spark, source_dir).where(cleaning.required_present())


def normalize_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows with ``date`` read as a date in place; null where the text is not a date."""
    return _source(spark, source_dir).withColumn("date", parse_date_text(F.col("date")))


def valid_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows whose date text names a real day, with the date parsed."""
    return normalize_date(spark, source_dir).where(F.col("date").isNotNull())


def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a readable date plus year, month and day of year."""
    return cleaning.with_calendar_parts(valid_dates(spark, source_dir))


def non_negative_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows with precipitation >= 0 (NaN passes, null does not)."""
    return _source(spark, source_dir).where(cleaning.precipitation_ok())


def open_range_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows with -500 < elevation < 9000 (NaN fails)."""
    return _source(spark, source_dir).where(cleaning.elevation_ok())


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One source row per raw key (station, date text); nulls form keys of their own."""
    return cleaning.keep_one_per_key(_source(spark, source_dir))


def cyclical_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sine and cosine of each valid station-day's month (period 12)."""
    return q.station_day_features(spark, source_dir).select("station", "date", "month", "month_sin", "month_cos")


def cyclical_day_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sine and cosine of each valid station-day's day of year (period 365)."""
    return q.station_day_features(spark, source_dir).select(
        "station", "date", "day_of_year", "day_of_year_sin", "day_of_year_cos"
    )


def absolute_latitude(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance from the equator in degrees of each valid station-day."""
    return q.station_day_features(spark, source_dir).select("station", "date", "latitude", "absolute_latitude")


def unit_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elevation in kilometres of each valid station-day."""
    return q.station_day_features(spark, source_dir).select("station", "date", "elevation", "elevation_km")


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold rows packed into the twelve-feature vector, shown as scalar columns.

    Rows with a null or NaN feature are skipped, as the assembler does.
    """
    features = list(DEFAULTS.feature_columns)
    gold = q.station_day_features(spark, source_dir)
    packed = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip").transform(gold)
    values = vector_to_array("features")
    return packed.select("station", "date", *[values[i].alias(name) for i, name in enumerate(features)])


def score_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold test rows with the model's prediction added (not yet shaped as records)."""
    ws = q._refreshed(spark, source_dir)
    model = FittedModel.load(layers.model_path(ws))
    test = with_holdout_label(ws.read(DEFAULTS.gold_table)).where(F.col("dataset_split") == "test").drop("dataset_split")
    return model.transform(test.where(F.expr("isnotnull(precipitation) AND NOT isnan(precipitation) AND abs(precipitation) != double('inf')")))


def _metric(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    predictions = q._refreshed(spark, source_dir).read(DEFAULTS.predictions_table)
    return regression_metrics(predictions, "actual_precipitation", "predicted_precipitation").select("rows", name)


def metric_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root mean squared error of the stored predictions."""
    return _metric(spark, source_dir, "rmse")


def metric_mae(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean absolute error of the stored predictions."""
    return _metric(spark, source_dir, "mae")


def metric_r2(spark: SparkSession, source_dir: str) -> DataFrame:
    """R squared of the stored predictions about their own mean."""
    return _metric(spark, source_dir, "r2")
