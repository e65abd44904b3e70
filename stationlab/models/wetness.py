"""The chance of precipitation, by logistic regression without penalty.

Newton's method needs a handful of passes, where gradient methods need hundreds on features
as correlated as month and day of year. Each pass adds up the gradient and the Hessian inside
the tasks. Their size depends on the number of features, never on rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.models.kernels import Moments, independent_columns, logistic_sums
from stationlab.models.linear import EmptyTrainingSetError, moment_aggregates, usable_rows
from stationlab.models.split import with_holdout_label
from stationlab.settings import DEFAULTS

#: A fit ends when its last step moved no row's log odds by more, or when it explains every
#: row to within as much. Chances that only tend to 0 or 1 get next to them in all steps.
CLOSE = 1e-5
MOST_STEPS = 40


@dataclass
class WetDayModel:
    """Coefficients of the features in standard units, led by the intercept."""

    features: list[str]
    mean: np.ndarray
    scale: np.ndarray
    beta: np.ndarray

    def probability(self) -> Column:
        """Chance that a row is wet."""
        odds = F.lit(float(self.beta[0]))
        for name, m, s, b in zip(self.features, self.mean, self.scale, self.beta[1:], strict=True):
            odds = odds + (F.col(name).cast("double") - F.lit(float(m))) / F.lit(float(s)) * F.lit(float(b))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def fit_wet_days(
    train: DataFrame, features=DEFAULTS.feature_columns, label: str = DEFAULTS.label_column
) -> WetDayModel:
    """Maximum likelihood for ``label > 0`` on the usable rows.

    Features that are combinations of earlier ones are left out, which changes no
    probability. If all rows are wet the chance is 1 everywhere, if all are dry it is 0.
    Where the features separate wet from dry rows, the likelihood has no greatest value, and
    the chances of these rows end next to 1 and 0. Raises :class:`EmptyTrainingSetError`
    without any usable row.
    """
    features = list(features)
    wet = (F.col(label) > 0).cast("double").alias("wet")
    rows = usable_rows(train, features, label).select(*[F.col(f).cast("double") for f in features], wet)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ends = [end(f).alias(f"{end.__name__}_{f}") for f in features for end in (F.min, F.max)]
        first = rows.agg(*moment_aggregates(features), F.sum("wet").alias("wet"), *ends).first()
        m = Moments.from_row(first, len(features))
        if m.n == 0:
            raise EmptyTrainingSetError("the training set has no row with finite features and label")
        share = first["wet"] / m.n
        if share in (0.0, 1.0):
            return WetDayModel([], np.zeros(0), np.zeros(0), np.array([np.inf if share else -np.inf]))
        used = independent_columns(m, features)
        at = [features.index(f) for f in used]
        mean, scale = m.mean[at], np.sqrt(np.diag(m.cov)[at])
        extent = [max(first[f"max_{f}"] - a, a - first[f"min_{f}"]) / s for f, a, s in zip(used, mean, scale)]
        start = np.zeros(len(used) + 1)
        start[0] = np.log(share / (1 - share))
        beta = _newton(rows, used, mean, scale, start, np.array([1.0, *extent]))
        return WetDayModel(used, mean, scale, beta)
    finally:
        rows.unpersist()


def _newton(rows: DataFrame, used: list[str], mean, scale, beta: np.ndarray, extent: np.ndarray) -> np.ndarray:
    """Newton steps from ``beta``, halved where they overshoot.

    ``extent`` is the greatest absolute value of each standardised feature. It bounds how far
    a step moves the log odds of any row.
    """
    k = len(beta)

    def sums(at: np.ndarray) -> np.ndarray:
        def add(batches):
            total = np.zeros(1 + k + k * k)
            for batch in batches:
                x = np.ones((len(batch), k))
                x[:, 1:] = (batch[used].to_numpy(float) - mean) / scale
                total += logistic_sums(x, batch["wet"].to_numpy(float), at)
            yield pd.DataFrame({"sums": [total]})

        parts = rows.select(*used, "wet").mapInPandas(add, "sums array<double>")
        totals = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total"))
        return np.array([r.total for r in totals.orderBy("pos").collect()])

    likelihood, step = -np.inf, np.zeros(k)
    for _ in range(MOST_STEPS):
        found = sums(beta)
        if found[0] < likelihood - 1e-9 * abs(likelihood):
            step = step / 2
            beta = beta - step
            continue
        likelihood = found[0]
        step = np.linalg.pinv(found[1 + k :].reshape(k, k), hermitian=True) @ found[1 : 1 + k]
        beta = beta + step
        if np.abs(step) @ extent < CLOSE or -likelihood < CLOSE:
            break
    return beta


def wet_day_probabilities(gold: DataFrame, seed: int = DEFAULTS.seed, test_fraction: float = DEFAULTS.test_fraction) -> DataFrame:
    """Chance of precipitation for each usable test row of the holdout split, fitted on the others."""
    usable = usable_rows(with_holdout_label(gold, seed, test_fraction))
    model = fit_wet_days(usable.where("dataset_split = 'train'"))
    return usable.where("dataset_split = 'test'").select(
        "station",
        "date",
        F.col(DEFAULTS.label_column).alias("actual_precipitation"),
        model.probability().alias("wet_probability"),
    )
