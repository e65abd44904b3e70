"""Ranges around the precipitation model's forecasts, taken from its errors on later years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.models.linear import fit_linear_model, usable_rows
from stationlab.operators.percentiles import nearest_rank_percentiles
from stationlab.settings import DEFAULTS

#: Errors are counted in steps of this many millimetres, so that any number of rows gives a small table.
ERROR_STEP = 0.005
ALL_MONTHS = 0


def error_limits(errors: DataFrame, percents: tuple[int, int]) -> dict[int, tuple[float, float]]:
    """Two nearest-rank percentiles of ``error`` for each ``month``, and under 0 for all months together.

    They are exact to half of ``ERROR_STEP``. The driver receives at most thirteen rows.
    """
    counted = errors.select(
        F.explode(F.array("month", F.lit(ALL_MONTHS))).alias("month"),
        (F.round(F.col("error") / ERROR_STEP) * ERROR_STEP).alias("precipitation"),
    )
    low, high = percents
    return {r["month"]: (r[f"p{low}"], r[f"p{high}"]) for r in nearest_rank_percentiles(counted, percents, "month").collect()}


def prediction_intervals(
    gold: DataFrame, last_training_year: int = 2018, last_calibration_year: int = 2021, percents: tuple[int, int] = (5, 95)
) -> DataFrame:
    """Forecasts of the years after calibration, each with the range that should hold the true amount.

    The model learns from the years up to ``last_training_year``. Its errors in the calibration
    years give the range, by calendar month; a month without such rows uses those of all months.
    The range is null where there are none at all. Limits below zero are raised to zero, the
    forecast itself is not. Rows with a missing or non-finite feature or label are left out.
    """
    usable = usable_rows(gold)
    model = fit_linear_model(usable.where(F.col("year") <= last_training_year))
    actual, predicted = F.col(DEFAULTS.label_column), F.col(DEFAULTS.prediction_column)
    calibration = usable.where((F.col("year") > last_training_year) & (F.col("year") <= last_calibration_year))
    limits = error_limits(model.transform(calibration).select("month", (actual - predicted).alias("error")), percents)
    by_month = [(m, *limits.get(m, limits.get(ALL_MONTHS, (None, None)))) for m in range(1, 13)]
    ranges = gold.sparkSession.createDataFrame(by_month, "month int, low double, high double")

    def limit(error: str):
        value = predicted + F.col(error)
        return F.when(value < 0, 0.0).otherwise(value)

    return (
        model.transform(usable.where(F.col("year") > last_calibration_year))
        .join(F.broadcast(ranges), "month")
        .select(
            "station",
            "date",
            actual.alias("actual_precipitation"),
            predicted.alias("predicted_precipitation"),
            limit("low").alias("lower"),
            limit("high").alias("upper"),
        )
    )
