"""Profiling, diagnostics and alternative evaluations of the precipitation model.

Several of these solve many small least-squares problems (one per fold,
station or penalty). They share one idea: a single grouped aggregation
produces the sufficient statistics (count, sums and cross-products) of each
group, whose size depends on the number of features and not on rows; the tiny
solves happen per group, and a second pass scores rows with the resulting
coefficients. No group's rows are ever collected in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.numeric import all_finite, is_finite
from stationlab.models.kernels import LeastSquares, Moments
from stationlab.models.linear import (
    EmptyTrainingSetError,
    fit_linear_model,
    moment_aggregates,
    moments,
    prediction_column,
    usable_rows,
)
from stationlab.models.split import hash_bucket, md5_fraction, with_fold, with_holdout_label
from stationlab.operators.sampling import stratified_sample
from stationlab.plans.merges import materialize
from stationlab.settings import DEFAULTS

PROFILED = DEFAULTS.feature_columns + (DEFAULTS.label_column,)


def feature_summary(gold: DataFrame, columns=PROFILED) -> DataFrame:
    """Per column: finite rows, mean, sample stddev, min, max and non-finite rows."""
    aggs, rows = [], []
    for i, name in enumerate(columns):
        c = F.col(name).cast("double")
        finite = F.when(is_finite(c), c)
        aggs += [
            F.count(finite).alias(f"n{i}"),
            F.avg(finite).alias(f"mean{i}"),
            F.stddev_samp(finite).alias(f"sd{i}"),
            F.min(finite).alias(f"min{i}"),
            F.max(finite).alias(f"max{i}"),
            F.count(F.when(~is_finite(c), 1)).alias(f"bad{i}"),
        ]
        rows.append(f"'{name}', n{i}, mean{i}, sd{i}, min{i}, max{i}, bad{i}")
    return gold.agg(*aggs).selectExpr(
        f"stack({len(columns)}, {', '.join(rows)}) as (feature, rows, mean, stddev, min, max, nonfinite)"
    )


def feature_correlation_matrix(gold: DataFrame, columns=PROFILED, collinear_within: float = 1e-9) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over rows where all are finite.

    One pass gathers the count, sums and cross-products; the 13 x 13 matrix
    follows from them. Correlation is null for a constant column or fewer
    than two rows, the diagonal is exactly 1 otherwise, and the matrix is
    exactly symmetric.
    """
    cols = list(columns)
    m = moments(gold.where(all_finite(cols)), cols)
    sd = np.sqrt(np.clip(np.diag(m.cov), 0, None))
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            value = None
            if m.n >= 2 and sd[i] > 0 and sd[j] > 0:
                lo, hi = min(i, j), max(i, j)
                value = 1.0 if i == j else float(np.clip(m.cov[lo, hi] / (sd[lo] * sd[hi]), -1.0, 1.0))
            collinear = value is not None and abs(value) >= 1 - collinear_within
            rows.append((a, b, value, collinear))
    return gold.sparkSession.createDataFrame(
        rows, "feature_a string, feature_b string, correlation double, collinear boolean"
    )


def residuals_by(predictions: DataFrame, key: str) -> DataFrame:
    e = F.col("actual_precipitation") - F.col("predicted_precipitation")
    return predictions.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("actual_precipitation").alias("mean_actual"),
        F.avg("predicted_precipitation").alias("mean_predicted"),
        F.avg(e).alias("mean_error"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    )


def residuals_by_station(predictions: DataFrame) -> DataFrame:
    return residuals_by(predictions, "station").select("station", "rows", "mean_error", "rmse", "mae")


def residuals_by_month(predictions: DataFrame) -> DataFrame:
    return residuals_by(predictions, "month").select(
        "month", "rows", "mean_actual", "mean_predicted", "mean_error", "rmse"
    )


def time_holdout(gold: DataFrame, last_training_year: int = 2018, features=DEFAULTS.feature_columns) -> DataFrame:
    """Train on years up to ``last_training_year``, score the later years."""
    usable = usable_rows(gold, features)
    model = fit_linear_model(usable.where(F.col("year") <= last_training_year), features)
    return model.transform(usable.where(F.col("year") > last_training_year)).select(
        "station",
        "date",
        "year",
        F.col(DEFAULTS.label_column).alias("actual_precipitation"),
        F.col(DEFAULTS.prediction_column).alias("predicted_precipitation"),
    )


def station_holdout(
    gold: DataFrame, seed: int = 42, test_fraction: float = 0.2, features=DEFAULTS.feature_columns
) -> DataFrame:
    """Hold out round(test_fraction * stations) stations; every row follows its station.

    Test stations are those with the smallest ``md5(seed|station)`` scores, found
    without sorting all stations, so the choice does not depend on partitioning.
    """
    stations = gold.select("station").distinct()
    test_stations = stratified_sample(
        stations, [], test_fraction, seed, keys=("station",), score=md5_fraction(seed, "station")
    ).withColumn("_test", F.lit(True))
    labelled = usable_rows(gold, features).join(test_stations, "station", "left")
    model = fit_linear_model(labelled.where(F.col("_test").isNull()), features)
    return model.transform(labelled.where(F.col("_test"))).select(
        "station",
        "date",
        F.col(DEFAULTS.label_column).alias("actual_precipitation"),
        F.col(DEFAULTS.prediction_column).alias("predicted_precipitation"),
    )


class NotConvergedError(RuntimeError):
    """An iterative fit ended too far from the exact one."""


def iterative_fit(
    gold: DataFrame, max_iter: int = 100, tol: float = 1e-6, features=DEFAULTS.feature_columns, within: float = 0.01
) -> DataFrame:
    """Twelve-feature least squares by MLlib's L-BFGS on standardized features.

    The solver stops when the loss changes by a share of less than ``tol``, which can leave
    large gaps where the loss is flat. Each fit is therefore compared with the exact solution
    row by row, and repeated with a smaller ``tol`` until no fitted value is off by more than
    ``within`` millimetres. Raises :class:`NotConvergedError` if none of three fits is.
    """
    usable = usable_rows(gold, features)
    columns = [*features, DEFAULTS.label_column]
    # Every fit and comparison reads these columns: compute them once.
    rows = usable.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        exact = prediction_column(LeastSquares.solve(moments(rows, columns), list(features)))
        for closer in (tol, tol * 1e-3, tol * 1e-6):
            model = fit_linear_model(rows, features, solver="l-bfgs", max_iter=max_iter, tol=closer)
            gap = rows.agg(F.max(F.abs(model.weighted_sum() - exact))).first()[0]
            if gap <= within:
                break
        else:
            raise NotConvergedError(f"fitted values are off by up to {gap} mm after {max_iter} iterations")
    finally:
        rows.unpersist()
    return usable.select("station", "date", model.weighted_sum().alias("fitted_precipitation"))


def _moments_by(df: DataFrame, key: str, columns) -> dict:
    rows = df.groupBy(key).agg(*moment_aggregates(columns)).collect()
    return {r[key]: Moments.from_row(r, len(columns)) for r in rows}


def _total(parts) -> Moments:
    parts = list(parts)
    n, s, xx = parts[0].raw()
    for m in parts[1:]:
        n2, s2, x2 = m.raw()
        n, s, xx = n + n2, s + s2, xx + x2
    return Moments.from_raw(n, s, xx)


def _coefficient_frame(spark: SparkSession, key: str, key_type: str, fits: dict, features) -> DataFrame:
    schema = f"{key} {key_type}, intercept double, " + ", ".join(f"b_{i} double" for i in range(len(features)))
    data = [(k, fit.intercept, *[float(b) for b in fit.coefficients]) for k, fit in fits.items()]
    return spark.createDataFrame(data, schema)


def _predict_with(frame_features) -> F.Column:
    expr = F.col("intercept")
    for i, name in enumerate(frame_features):
        expr = expr + F.col(f"b_{i}") * F.col(name).cast("double")
    return expr


def cross_validate(
    gold: DataFrame, folds: int = 5, seed: int = 42, features=DEFAULTS.feature_columns
) -> DataFrame:
    """k-fold cross-validated error of the least-squares model.

    One pass gathers each fold's sufficient statistics; a fold's training
    statistics are the total minus its own, so all k fits cost no further
    pass. A second pass scores every row with its fold's coefficients.
    """
    features = list(features)
    label = DEFAULTS.label_column
    # Statistics and scoring both read these columns: compute them once.
    rows = materialize(with_fold(usable_rows(gold, features), folds, seed).select("fold", *features, label))
    per_fold = _moments_by(rows, "fold", features + [label])
    total = _total(per_fold.values())
    fits = {f: LeastSquares.solve(total.minus(m), features) for f, m in per_fold.items() if total.n - m.n > 0}
    coefs = _coefficient_frame(gold.sparkSession, "fold", "int", fits, features)
    scored = rows.join(F.broadcast(coefs), "fold").withColumn("pred", _predict_with(features))
    e = F.col(label) - F.col("pred")
    y = F.col(label)
    sums = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("see"),
        F.sum(F.abs(e)).alias("sae"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
    )
    sums = materialize(sums)
    pooled = sums.agg(*[F.sum(c).alias(c) for c in ("n", "see", "sae", "sy", "syy")]).select(
        F.lit("pooled").alias("fold"), "*"
    )
    fold_sums = sums.select(F.col("fold").cast("string").alias("fold"), "n", "see", "sae", "sy", "syy")
    var_y = F.col("syy") / F.col("n") - F.pow(F.col("sy") / F.col("n"), 2)
    metrics = fold_sums.unionByName(pooled).select(
        "fold",
        F.col("n").alias("test_rows"),
        F.sqrt(F.col("see") / F.col("n")).alias("rmse"),
        (F.col("sae") / F.col("n")).alias("mae"),
        F.when(var_y > 0, F.lit(1.0) - (F.col("see") / F.col("n")) / var_y).alias("r2"),
    )
    train_rows = gold.sparkSession.createDataFrame(
        [(str(f), int(total.n - m.n)) for f, m in per_fold.items()] + [("pooled", int(total.n))],
        "fold string, train_rows bigint",
    )
    return metrics.join(train_rows, "fold").select("fold", "train_rows", "test_rows", "rmse", "mae", "r2")


def _mse(m: Moments, fit: LeastSquares) -> float:
    """Mean squared error of ``fit`` on the rows summarised by ``m`` (features then label)."""
    k = len(fit.coefficients)
    b = fit.coefficients
    bias = m.mean[k] - fit.intercept - float(b @ m.mean[:k])
    var_e = m.cov[k, k] - 2 * float(b @ m.cov[:k, k]) + float(b @ m.cov[:k, :k] @ b)
    return max(var_e, 0.0) + bias * bias


PENALTY_GRID = (0.0, 0.001, 0.01, 0.1, 1.0, 10.0)


def penalty_search(
    gold: DataFrame,
    grid=PENALTY_GRID,
    seed: int = 42,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
    features=DEFAULTS.feature_columns,
) -> DataFrame:
    """Ridge penalty chosen on validation error, reported with its test error.

    Gold splits into the usual training and test rows; the training rows split
    again into fitting and validation rows. One pass gathers the statistics of
    all three parts; every penalty is fitted and evaluated from them.
    """
    features = list(features)
    label = DEFAULTS.label_column
    cut = int(round(validation_fraction * 10_000))
    parts = with_holdout_label(usable_rows(gold, features), seed, test_fraction).withColumn(
        "part",
        F.when(F.col("dataset_split") == "test", F.lit("test"))
        .when(hash_bucket(seed + 1, "station", "date") < cut, F.lit("validation"))
        .otherwise(F.lit("fit")),
    )
    m = _moments_by(parts, "part", features + [label])
    empty = Moments(0, np.zeros(len(features) + 1), np.zeros((len(features) + 1,) * 2))
    fit_m, val_m, test_m = (m.get(p, empty) for p in ("fit", "validation", "test"))
    if fit_m.n == 0:
        raise EmptyTrainingSetError("no usable rows to fit the penalty search")
    results = []
    for lam in grid:
        fit = LeastSquares.solve(fit_m, features, ridge=lam)
        val = float(np.sqrt(_mse(val_m, fit))) if val_m.n else None
        test = float(np.sqrt(_mse(test_m, fit))) if test_m.n else None
        results.append((float(lam), val, test))
    best = min((r for r in results if r[1] is not None), key=lambda r: (r[1], r[0]), default=None)
    rows = [
        (lam, val, test, fit_m.n, val_m.n, test_m.n, best is not None and lam == best[0])
        for lam, val, test in results
    ]
    return gold.sparkSession.createDataFrame(
        rows,
        "reg_param double, validation_rmse double, test_rmse double, fit_rows bigint, "
        "validation_rows bigint, test_rows bigint, chosen boolean",
    )


SEASONAL_FEATURES = ("year", "month_sin", "month_cos", "day_of_year_sin", "day_of_year_cos")


def per_station_seasonal(gold: DataFrame, min_rows: int = 730, features=SEASONAL_FEATURES) -> DataFrame:
    """A seasonal least-squares fit per long-reporting station, with its fitted values.

    Statistics are aggregated per station in one pass; each station's small
    system is solved in an Arrow batch (minimum-norm, so fitted values are
    unique even when a station's features are collinear or constant).
    """
    features = list(features)
    label = DEFAULTS.label_column
    cols = features + [label]
    # Statistics and fitted values both read these columns: compute them once.
    kept = materialize(usable_rows(gold, features, label).select("station", "date", *features, label))
    stats = kept.groupBy("station").agg(*moment_aggregates(cols)).where(F.col("_n") >= min_rows)
    k = len(cols)
    out_schema = "station string, intercept double, " + ", ".join(f"b_{i} double" for i in range(len(features)))

    def solve(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                m = Moments.from_row(rec, k)
                fit = LeastSquares.solve(m, features)
                out.append((rec["station"], fit.intercept, *[float(b) for b in fit.coefficients]))
            yield pd.DataFrame(out, columns=["station", "intercept"] + [f"b_{i}" for i in range(len(features))])

    coefs = stats.mapInPandas(solve, out_schema)
    return kept.join(coefs, "station").select(
        "station",
        "date",
        F.col(label).alias("actual_precipitation"),
        _predict_with(features).alias("fitted_precipitation"),
    )


def climate_clusters(climatology: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means over each station's standardized monthly mean precipitation and wet share."""
    pivot = climatology.groupBy("station").pivot("month", list(range(1, 13))).agg(
        F.first("mean_precipitation").alias("mean"), F.first("wet_share").alias("wet")
    )
    overall = climatology.groupBy("station").agg(
        (F.sum(F.col("mean_precipitation") * F.col("days")) / F.sum("days")).alias("mean_precipitation"),
        (F.sum("wet_days") / F.sum("days")).alias("wet_share"),
        F.count(F.lit(1)).alias("months"),
    )
    table = pivot.join(overall, "station")
    inputs = []
    for mth in range(1, 13):
        table = table.withColumn(f"m{mth}", F.coalesce(F.col(f"{mth}_mean"), F.col("mean_precipitation")))
        table = table.withColumn(f"w{mth}", F.coalesce(F.col(f"{mth}_wet"), F.col("wet_share")))
        inputs += [f"m{mth}", f"w{mth}"]
    # One row per station; the scaler, the count and k-means each pass over it.
    table = materialize(table)
    vec = VectorAssembler(inputCols=inputs, outputCol="raw", handleInvalid="skip").transform(table)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "station", F.col("cluster").cast("int"), "months", "mean_precipitation", "wet_share"
    )
