"""Least squares for precipitation.

The main model is MLlib's ``LinearRegression`` (normal equations, intercept,
no penalty). The twelve features are not linearly independent: elevation_km
is elevation / 1000, and on some data absolute_latitude equals latitude or
year is constant. MLlib's Cholesky solve fails on such input and falls back to
an iterative solver, so before fitting we find the aliased features from one
distributed pass of sufficient statistics (means and the covariance matrix,
a features x features aggregate whose size does not grow with rows) and fit on
the independent ones; aliased features get coefficient 0. Fitted values are
unique either way.

The same sufficient statistics, grouped by fold, station or split, solve many
small least-squares problems in one pass (cross-validation, per-station
seasonal fits, a penalty search) with no per-group refit over the rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.numeric import all_finite
from stationlab.models.kernels import LeastSquares, Moments, independent_columns, pair_name
from stationlab.settings import DEFAULTS



class EmptyTrainingSetError(ValueError):
    """No usable training row is left to fit."""


def usable_rows(df: DataFrame, features=DEFAULTS.feature_columns, label=DEFAULTS.label_column) -> DataFrame:
    """Rows whose features and label are all finite (not null, NaN or infinite)."""
    return df.where(all_finite(list(features) + [label]))


# ---------------------------------------------------------------------------
# Sufficient statistics


def moment_aggregates(columns) -> list[Column]:
    """count, sum of each column and sum of each product of two columns."""
    cols = list(columns)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(F.col(c).cast("double")).alias(f"_s_{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(
                F.sum(F.col(cols[i]).cast("double") * F.col(cols[j]).cast("double")).alias(pair_name(i, j))
            )
    return aggs


def moments(df: DataFrame, columns) -> Moments:
    row = df.agg(*moment_aggregates(columns)).collect()[0]
    return Moments.from_row(row, len(list(columns)))




def prediction_column(fit: LeastSquares) -> Column:
    """Column expression of a solved fit's prediction."""
    expr = F.lit(fit.intercept)
    for name, b in zip(fit.features, fit.coefficients):
        expr = expr + F.lit(float(b)) * F.col(name).cast("double")
    return expr


# ---------------------------------------------------------------------------
# MLlib model


@dataclass
class FittedModel:
    """A fitted pipeline plus the coefficient of every requested feature."""

    pipeline: PipelineModel
    features: list[str]
    used_features: list[str]
    training_rows: int

    @property
    def regression(self):
        return self.pipeline.stages[-1]

    @property
    def intercept(self) -> float:
        return float(self.regression.intercept)

    def coefficients(self) -> dict[str, float]:
        used = dict(zip(self.used_features, self.regression.coefficients.toArray().tolist()))
        return {f: float(used.get(f, 0.0)) for f in self.features}

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df.where(all_finite(self.features))).drop("features")

    def weighted_sum(self) -> Column:
        """The prediction as an expression over features that are known to be finite."""
        total = F.lit(self.intercept)
        for name, weight in self.coefficients().items():
            total = total + F.lit(weight) * F.col(name)
        return total

    def prediction(self) -> Column:
        """The prediction as an expression over the features; null where one is missing or not finite."""
        return F.when(all_finite(self.features), self.weighted_sum())

    def save(self, path: str) -> None:
        """Save the pipeline and a description listing every feature and coefficient."""
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        card = {
            "features": self.features,
            "used_features": self.used_features,
            "intercept": self.intercept,
            "coefficients": self.coefficients(),
            "training_rows": self.training_rows,
        }
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(card),)], "card string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{path}/card")

    @classmethod
    def load(cls, path: str) -> "FittedModel":
        spark = SparkSession.getActiveSession()
        card = json.loads(spark.read.text(f"{path}/card").first()[0])
        return cls(PipelineModel.load(f"{path}/pipeline"), card["features"], card["used_features"], card["training_rows"])


def fit_linear_model(
    train: DataFrame,
    features=DEFAULTS.feature_columns,
    label: str = DEFAULTS.label_column,
    prediction: str = DEFAULTS.prediction_column,
    solver: str = "normal",
    max_iter: int = 100,
    tol: float = 1e-6,
) -> FittedModel:
    """Fit least squares with an intercept and no penalty on the usable training rows.

    Raises :class:`EmptyTrainingSetError` when no usable row is left.
    """
    features = list(features)
    # The solvers make several passes (one per iteration for L-BFGS); keep
    # only the fit columns, spilling to disk when they do not fit in memory.
    rows = usable_rows(train, features, label).select(*features, label)
    if not train.is_cached:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        m = moments(rows, features + [label]) if solver == "normal" else None
        count = rows.count() if m is None else m.n
        if count == 0:
            raise EmptyTrainingSetError("the training set has no row with finite features and label")
        used = features if m is None else independent_columns(m, features)
        if not used:
            # Every feature is constant: the fit is the label's mean.
            used = features[:1]
        assembler = VectorAssembler(inputCols=used, outputCol="features", handleInvalid="skip")
        regression = LinearRegression(
            featuresCol="features",
            labelCol=label,
            predictionCol=prediction,
            solver=solver,
            regParam=0.0,
            elasticNetParam=0.0,
            fitIntercept=True,
            standardization=True,
            maxIter=max_iter,
            tol=tol,
        )
        pipeline = Pipeline(stages=[assembler, regression]).fit(rows)
    finally:
        if not train.is_cached:
            rows.unpersist()
    return FittedModel(pipeline, features, used, count)


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: rows, rmse, mae and r2 (about the rows' own mean), all in one pass.

    Metrics are null with no rows; r2 is null when every actual value is equal.
    """
    e = F.col(actual) - F.col(predicted)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(F.var_pop(actual) > 0, F.lit(1.0) - F.avg(e * e) / F.var_pop(actual)).alias("r2"),
    )
