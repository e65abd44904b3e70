"""The four layer jobs and the full refresh that runs them in order.

Each job reads the table the previous one stored, replaces its own table in
full and returns the stored table (not the lazy plan), so the rows a caller
sees carry exactly the stored run timestamp. Row counts are collected during
the writes; the model metrics are one aggregate over the stored predictions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.models.linear import FittedModel, fit_linear_model, regression_metrics, usable_rows
from stationlab.models.split import with_holdout_label
from stationlab.operators.cleaning import rejected_rows, silver_transform
from stationlab.operators.features import GOLD_COLUMNS, gold_features
from stationlab.settings import DEFAULTS, PipelineSettings
from stationlab.sources.catalog import SchemaMismatchError, Workspace, overwrite_table, replace_table
from stationlab.sources.tables import read_source

PREDICTION_COLUMNS = GOLD_COLUMNS[:-1] + (
    "actual_precipitation",
    "predicted_precipitation",
    "dataset_split",
    "prediction_timestamp",
)


def run_timestamp() -> datetime:
    """Current UTC time at microsecond precision, the stamp of one run."""
    return datetime.now(timezone.utc)


@dataclass
class StageResult:
    table: str
    rows: int


@dataclass
class ModelResult:
    table: str
    rows: int
    model: FittedModel
    metrics: dict = field(default_factory=dict)


def with_lineage(source: DataFrame, run_ts: datetime, source_name: str) -> DataFrame:
    return source.withColumns(
        {
            "_ingestion_timestamp": F.lit(run_ts).cast("timestamp"),
            "_source_table": F.lit(source_name),
        }
    )


def bronze_stage(
    ws: Workspace, source, run_ts: datetime, settings: PipelineSettings = DEFAULTS, source_name: str | None = None
) -> StageResult:
    """Copy the declared source columns, add lineage and replace the bronze rows."""
    ws.ensure()
    raw = read_source(ws.spark, source, settings.source_columns)
    bronze = with_lineage(raw, run_ts, source_name or settings.source_name)
    rows = overwrite_table(ws, settings.bronze_table, bronze)
    return StageResult(ws.table(settings.bronze_table), rows)


def silver_stage(ws: Workspace, settings: PipelineSettings = DEFAULTS) -> StageResult:
    """Deduplicate, validate and date-stamp the stored bronze rows."""
    silver = silver_transform(ws.read(settings.bronze_table))
    rows = overwrite_table(ws, settings.silver_table, silver)
    return StageResult(ws.table(settings.silver_table), rows)


QUARANTINE_TABLE = "quarantine"


def quarantine(ws: Workspace, readings: DataFrame) -> DataFrame:
    """Store the readings that fail a silver check, in place of those stored before."""
    replace_table(ws, QUARANTINE_TABLE, rejected_rows(readings))
    return ws.read(QUARANTINE_TABLE)


def gold_stage(ws: Workspace, settings: PipelineSettings = DEFAULTS) -> StageResult:
    """Recreate the gold table from the stored silver rows."""
    gold = gold_features(ws.read(settings.silver_table))
    rows = replace_table(ws, settings.gold_table, gold)
    return StageResult(ws.table(settings.gold_table), rows)


def score_records(scored: DataFrame, run_ts: datetime, settings: PipelineSettings = DEFAULTS) -> DataFrame:
    return scored.select(
        *GOLD_COLUMNS[:-1],
        F.col(settings.label_column).alias("actual_precipitation"),
        F.col(settings.prediction_column).alias("predicted_precipitation"),
        F.lit("test").alias("dataset_split"),
        F.lit(run_ts).cast("timestamp").alias("prediction_timestamp"),
    )


def model_stage(ws: Workspace, run_ts: datetime, settings: PipelineSettings = DEFAULTS) -> ModelResult:
    """Split gold 80/20, fit on the training rows, store the scored test rows.

    Rows with a non-finite feature or label are left out of fitting and scoring.
    Metrics are computed once, over the stored predictions.
    """
    gold = ws.read(settings.gold_table)
    labelled = with_holdout_label(gold, settings.seed, settings.test_fraction)
    usable = usable_rows(labelled, settings.feature_columns, settings.label_column)
    model = fit_linear_model(usable.where(F.col("dataset_split") == "train"), settings.feature_columns)
    scored = model.transform(usable.where(F.col("dataset_split") == "test"))
    rows = replace_table(ws, settings.predictions_table, score_records(scored, run_ts, settings))
    model.save(model_path(ws, settings))
    metrics = regression_metrics(
        ws.read(settings.predictions_table), "actual_precipitation", "predicted_precipitation"
    ).first().asDict()
    return ModelResult(ws.table(settings.predictions_table), rows, model, metrics)


def model_path(ws: Workspace, settings: PipelineSettings = DEFAULTS) -> str:
    """Where the model stage saves the fitted model, beside the predictions table."""
    return ws.path(f"{settings.predictions_table}_model")


REFRESH_COLUMNS = "bronze_rows bigint, silver_rows bigint, gold_rows bigint, prediction_rows bigint, rmse double, mae double, r2 double"


def refresh_report(spark, bronze: int, silver: int, gold: int, model: ModelResult) -> DataFrame:
    m = model.metrics
    return spark.createDataFrame(
        [(bronze, silver, gold, model.rows, m.get("rmse"), m.get("mae"), m.get("r2"))], REFRESH_COLUMNS
    )


def full_refresh(
    ws: Workspace, source, run_ts: datetime | None = None, settings: PipelineSettings = DEFAULTS
) -> DataFrame:
    """Run bronze, silver, gold and model stages in order with one run timestamp.

    Returns one row with the four stored layer sizes and the model metrics.
    """
    run_ts = run_ts or run_timestamp()
    bronze = bronze_stage(ws, source, run_ts, settings)
    silver = silver_stage(ws, settings)
    gold = gold_stage(ws, settings)
    model = model_stage(ws, run_ts, settings)
    return refresh_report(ws.spark, bronze.rows, silver.rows, gold.rows, model)


def layer_row_counts(ws: Workspace, settings: PipelineSettings = DEFAULTS) -> DataFrame:
    """Rows stored in each layer table; null for a missing table."""
    layers = [
        ("bronze", settings.bronze_table),
        ("silver", settings.silver_table),
        ("gold", settings.gold_table),
        ("predictions", settings.predictions_table),
    ]
    parts = []
    for layer, table in layers:
        if ws.exists(table):
            parts.append(ws.read(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(layer).alias("layer"), "rows"))
        else:
            parts.append(ws.spark.createDataFrame([(layer, None)], "layer string, rows bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_partitioned(gold: DataFrame, target: str) -> None:
    """Write gold rows to ``target`` partitioned by year and month, replacing earlier contents."""
    # Static mode: the whole folder is replaced even if the session overwrites
    # partitions dynamically by default.
    (
        gold.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year", "month")
        .parquet(target)
    )


def read_partitioned(spark, target: str) -> DataFrame:
    """Read an export back with the gold column order and types."""
    return spark.read.parquet(target).select(
        *[F.col(c).cast("int").alias(c) if c in ("year", "month") else F.col(c) for c in GOLD_COLUMNS]
    )


def guarded_layer_write(ws: Workspace, table: str, rows: DataFrame) -> tuple[DataFrame, Exception | None]:
    """Replace a bronze or silver table's rows unless their schema differs.

    Returns the rows stored after the attempt and the refusal, if any; a
    refused write leaves the table exactly as it was.
    """
    try:
        overwrite_table(ws, table, rows)
        error = None
    except SchemaMismatchError as exc:
        error = exc
    return ws.read(table), error


def model_coefficients(model: FittedModel) -> DataFrame:
    """Intercept and coefficient of every feature of a fitted model; aliased features show 0."""
    spark = SparkSession.getActiveSession()
    coefs = model.coefficients()
    rows = [("intercept", model.intercept, True)] + [
        (name, value, name in model.used_features) for name, value in coefs.items()
    ]
    return spark.createDataFrame(rows, "term string, coefficient double, estimated boolean")
