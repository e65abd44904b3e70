"""Precipitation from a forest of regression trees, which learn curves and interactions."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.models.linear import EmptyTrainingSetError, usable_rows
from stationlab.models.split import with_holdout_label
from stationlab.settings import DEFAULTS

#: Most training rows of one task, which keeps them in memory with their place in every tree.
ROWS_PER_TASK = 500_000


def in_small_tasks(train: DataFrame) -> DataFrame:
    """The rows, dealt out anew where they are more than one task should hold."""
    tasks = -(-train.count() // ROWS_PER_TASK)
    return train if tasks < 2 else train.repartition(max(tasks, train.sparkSession.sparkContext.defaultParallelism))


def forest_predictions(gold: DataFrame, trees: int = 20, depth: int = 8, least_rows: int = 20, seed: int = 42) -> DataFrame:
    """Predictions for the held-out gold rows of a forest fitted on the training rows.

    All trees grow together, one level with each pass over the rows. No leaf has fewer than
    ``least_rows`` rows, which keeps single wet days from becoming rules. Rows with a missing or
    non-finite feature or label are left out.

    Raises :class:`EmptyTrainingSetError` when no training row is left.
    """
    assembler = VectorAssembler(inputCols=list(DEFAULTS.feature_columns), outputCol="features")
    rows = assembler.transform(with_holdout_label(usable_rows(gold), seed, 0.2))
    train = rows.where(F.col("dataset_split") == "train").select("features", DEFAULTS.label_column)
    train = in_small_tasks(train)
    if train.isEmpty():
        raise EmptyTrainingSetError("the training set has no row with finite features and label")
    forest = RandomForestRegressor(
        labelCol=DEFAULTS.label_column,
        predictionCol="predicted_precipitation",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=least_rows,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    return (
        forest.fit(train)
        .transform(rows.where(F.col("dataset_split") == "test"))
        .select("station", "date", F.col(DEFAULTS.label_column).alias("actual_precipitation"), "predicted_precipitation")
    )
