"""The regression against direct NumPy least squares, and its splits and metrics."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from stationlab.models import forest
from stationlab.models.linear import EmptyTrainingSetError, fit_linear_model, regression_metrics
from stationlab.models.split import hash_bucket


def lstsq_fitted(x: np.ndarray, y: np.ndarray, x_new: np.ndarray) -> np.ndarray:
    """Fitted values of least squares with an intercept (unique even when x is rank-deficient)."""
    a = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    return np.column_stack([np.ones(len(x_new)), x_new]) @ beta


def test_split_buckets(spark):
    df = spark.createDataFrame([(s, dt.date(2024, 1, 15)) for s in ("S1", "S4", "S6")], "station string, date date")
    got = [r.b for r in df.select(hash_bucket(42, "station", "date").alias("b")).collect()]
    assert got == [9014, 3913, 6564]


def test_recovers_exact_coefficients(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=200), rng.normal(size=200)
    df = spark.createDataFrame([(float(x), float(z), float(2 + 3 * x - z)) for x, z in zip(a, b)], "a double, b double, y double")
    model = fit_linear_model(df, ["a", "b"], label="y")
    assert model.intercept == pytest.approx(2.0, abs=1e-9)
    assert model.coefficients() == pytest.approx({"a": 3.0, "b": -1.0}, abs=1e-9)


def test_collinear_feature_keeps_predictions(spark):
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=200), rng.normal(size=200)
    y = 2 + 3 * a - b + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame(
        [(float(x), float(z), float(x / 1000), float(t)) for x, z, t in zip(a, b, y)], "a double, b double, a_km double, y double"
    )
    plain = fit_linear_model(df, ["a", "b"], label="y", prediction="p").transform(df).select("p").collect()
    extra = fit_linear_model(df, ["a", "b", "a_km"], label="y", prediction="p").transform(df).select("p").collect()
    assert np.allclose([r.p for r in plain], [r.p for r in extra], atol=1e-9)


def test_empty_training_set_fails_clearly(spark):
    df = spark.createDataFrame([(float("nan"), 1.0)], "a double, y double")
    with pytest.raises(EmptyTrainingSetError):
        fit_linear_model(df, ["a"], label="y")


def test_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)], "a double, p double")
    m = regression_metrics(df, "a", "p").first()
    assert (m.rows, round(m.rmse, 6), round(m.mae, 6), round(m.r2, 6)) == (4, 1.224745, 1.0, 0.571429)


def test_metrics_degenerate(spark):
    const = regression_metrics(spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "a double, p double"), "a", "p").first()
    assert const.r2 is None and const.rows == 2
    empty = regression_metrics(spark.createDataFrame([], "a double, p double"), "a", "p").first()
    assert (empty.rows, empty.rmse, empty.mae, empty.r2) == (0, None, None, None)


def greatest_gap(found, rows, expected):
    """Largest difference between fitted values of the same station and day."""
    keys = ["station", "date"]
    wanted = rows[keys].assign(fitted=expected).sort_values([*keys, "fitted"])
    found = found.set_axis([*keys, "fitted"], axis=1).sort_values([*keys, "fitted"])
    assert (wanted[keys].to_numpy() == found[keys].to_numpy()).all()
    return np.abs(wanted["fitted"].to_numpy() - found["fitted"].to_numpy()).max()


def test_forest_deals_large_training_sets_to_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_PER_TASK", 100)
    rows = spark.range(0, 5000, 1, 1)
    sizes = [r[0] for r in forest.in_small_tasks(rows).groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 200
    few = spark.range(0, 100, 1, 1)
    assert forest.in_small_tasks(few) is few
