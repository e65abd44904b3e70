"""What a stored refresh tells about its model, and what the saved model tells about next year.

Nothing here runs a stage, fits a model or changes a table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.numeric import is_finite
from stationlab.models.linear import FittedModel, usable_rows
from stationlab.models.split import with_holdout_label
from stationlab.operators.cleaning import elevation_ok, with_calendar_parts
from stationlab.operators.features import gold_features
from stationlab.settings import DEFAULTS, PipelineSettings
from stationlab.sources.catalog import Workspace


class MissingLayerError(LookupError):
    """A refresh lacks a table that its diagnostics need."""


def stored_layers(ws: Workspace, *names: str) -> list[DataFrame]:
    """The named tables of an existing refresh; raises :class:`MissingLayerError` naming absent ones."""
    missing = [ws.table(name) for name in names if not ws.exists(name)]
    if missing:
        raise MissingLayerError(f"no stored table {', '.join(missing)}: run a full refresh of this namespace first")
    return [ws.read(name) for name in names]


def refresh_diagnostics(ws: Workspace, settings: PipelineSettings = DEFAULTS) -> DataFrame:
    """Rows and test errors of a stored refresh: in all, and by station, year and calendar month.

    Gold rows and predictions go through one aggregation over four grouping sets. A slice
    without predictions has null measures. ``r2`` is null, too, where all actual values are
    equal. Two empty tables give no row.
    """
    gold, predictions = stored_layers(ws, settings.gold_table, settings.predictions_table)
    keys = ["station", "year", "month"]
    nothing = F.lit(None).cast("double")
    rows = gold.select(*keys, nothing.alias("actual"), nothing.alias("predicted"), F.lit(1).alias("gold")).union(
        predictions.select(*keys, "actual_precipitation", "predicted_precipitation", F.lit(0))
    )
    error = F.col("actual") - F.col("predicted")
    squared = F.avg(error * error)
    sets = rows.groupingSets([[], ["station"], ["year"], ["month"]], *keys).agg(
        F.grouping_id().alias("set"),
        F.sum("gold").alias("gold_rows"),
        F.sum(1 - F.col("gold")).alias("scored_rows"),
        F.avg(error).alias("mean_error"),
        F.sqrt(squared).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(F.min("actual") < F.max("actual"), 1 - squared / F.var_pop("actual")).alias("r2"),
    )
    # Bits of the grouping id, from the first key: 1 where the key is not grouped by.
    scope = F.when(F.col("set") == 0b011, "station").when(F.col("set") == 0b101, "year").when(F.col("set") == 0b110, "month")
    return sets.select(
        F.coalesce(scope, F.lit("all")).alias("scope"),
        F.coalesce("station", F.col("year").cast("string"), F.col("month").cast("string"), F.lit("all")).alias("value"),
        "gold_rows", "scored_rows", "mean_error", "rmse", "mae", "r2",
    )


def baseline_comparison(training: DataFrame, predictions: DataFrame, label: str = DEFAULTS.label_column) -> DataFrame:
    """Errors of the stored predictions beside those of three averages of the training rows.

    The averages are over all training rows, over those of the same calendar month, and over
    those of the same station and month. Where one has no rows, the next wider one takes its
    place. ``skill`` is the share of the overall mean's squared error that a method avoids; it
    is null where that error is 0. All four methods score the same test rows in one pass.
    """
    local = training.groupBy("station", "month").agg(F.sum(label).alias("total"), F.count(label).alias("n"))
    monthly = local.groupBy("month").agg(F.sum("total").alias("month_total"), F.sum("n").alias("month_n"))
    overall = monthly.agg(F.sum("month_total"), F.sum("month_n")).first()
    mean = F.lit(overall[0] / overall[1] if overall[1] else None).cast("double")
    joined = predictions.join(local, ["station", "month"], "left").join(monthly, "month", "left")
    of_month = F.coalesce(F.col("month_total") / F.col("month_n"), mean)
    methods = {
        "model": F.col("predicted_precipitation"),
        "overall_mean": mean,
        "month_mean": of_month,
        "station_month_mean": F.coalesce(F.col("total") / F.col("n"), of_month),
    }

    def errors(guess: Column) -> Column:
        error = F.col("actual_precipitation") - guess
        return F.struct(F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"))

    scored = joined.agg(F.count("*").alias("rows"), *[errors(guess).alias(name) for name, guess in methods.items()])
    listed = F.array(*[F.struct(F.lit(name).alias("method"), F.col(name).alias("e")) for name in methods])
    skill = F.when(F.col("base") > 0, 1 - F.col("m.e.mse") / F.col("base"))
    return scored.select("rows", F.col("overall_mean.mse").alias("base"), F.explode(listed).alias("m")).select(
        "m.method", "rows", F.sqrt("m.e.mse").alias("rmse"), "m.e.mae", skill.alias("skill")
    )


def compare_with_baselines(ws: Workspace, settings: PipelineSettings = DEFAULTS) -> DataFrame:
    """The comparison for a stored refresh, with the training rows that its model was fitted on."""
    gold, predictions = stored_layers(ws, settings.gold_table, settings.predictions_table)
    labelled = with_holdout_label(gold, settings.seed, settings.test_fraction)
    training = usable_rows(labelled, settings.feature_columns, settings.label_column)
    return baseline_comparison(training.where("dataset_split = 'train'"), predictions, settings.label_column)


def forecast_year(model: FittedModel, stations: DataFrame, year: int) -> DataFrame:
    """The saved model's prediction for each station and day of a calendar year.

    Stations need no readings, but a registered position within bounds and a known elevation.
    Predictions are as the model gives them, and can be negative.
    """
    located = stations.where(
        F.col("latitude").between(-90, 90) & is_finite(F.col("longitude")) & elevation_ok()
    ).select("station", *[F.col(c).cast("double").alias(c) for c in ("latitude", "longitude", "elevation")])
    days = F.sequence(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 31)))
    unmeasured = F.lit(None).cast("double").alias("precipitation")
    rows = with_calendar_parts(located.select("*", F.explode(days).alias("date"), unmeasured))
    return model.transform(gold_features(rows)).select(
        "station", "date", F.col(DEFAULTS.prediction_column).alias("predicted_precipitation")
    )
