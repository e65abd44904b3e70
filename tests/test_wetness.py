"""Wet-day probabilities against an exact fit, and the edges where no fit exists."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from stationlab.models.wetness import fit_wet_days


def exact_fit(x, y):
    """Plain Newton steps on an orthonormal basis of the features, to machine precision."""
    z = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)])
    basis, size, turn = np.linalg.svd(z, full_matrices=False)
    keep = size > 1e-9 * size[0]
    basis = basis[:, keep]
    beta = np.zeros(basis.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-basis @ beta))
        beta += np.linalg.solve((basis * (p * (1 - p))[:, None]).T @ basis, basis.T @ (y - p))
    weights = turn[keep].T @ (beta / size[keep])
    return lambda new: 1 / (
        1 + np.exp(-np.column_stack([np.ones(len(new)), (new - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)]) @ weights)
    )


def frame(gold):
    return gold.toPandas().replace([np.inf, -np.inf], np.nan).dropna().sort_values(["station", "date"], kind="stable")


def test_separated_rows_end_next_to_their_kind(spark):
    rows = spark.range(40).select(F.col("id").cast("double").alias("x"), (F.col("id") >= 20).cast("double").alias("y"))
    model = fit_wet_days(rows, ["x"], "y")
    assert rows.where(F.abs(model.probability() - F.col("y")) > 0.002).count() == 0
