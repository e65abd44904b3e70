"""A full refresh that can be restarted after stopping part way.

A run log (an append-only table in the workspace) records when a run starts,
with its timestamp and a fingerprint of the source files, and each layer the
run finished, with its row count. A restart resumes the latest unfinished run
if the source is unchanged: layers the run finished are kept, and the first
unfinished layer and everything after it are rewritten with the run's own
timestamp. A changed source, or a finished latest run, starts a new run. The
result is the same four tables and report as one uninterrupted refresh.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.plans import layers
from stationlab.settings import DEFAULTS, PipelineSettings
from stationlab.sources.catalog import Workspace, append_table
from stationlab.sources.tables import read_source

RUN_LOG = "refresh_run_log"
LAYERS = ("bronze", "silver", "gold", "predictions")
LOG_SCHEMA = "run_id string, run_ts timestamp, event string, rows bigint, fingerprint string, logged_at timestamp"


def source_fingerprint(spark: SparkSession, source) -> str:
    """Digest of the source's files (path, size, modification time); changes when the data does."""
    df = read_source(spark, source)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for f in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        parts.append(f"{f}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


@dataclass
class RunLog:
    ws: Workspace

    def _log(self, run_id: str, run_ts: datetime, event: str, rows, fingerprint: str) -> None:
        entry = self.ws.spark.createDataFrame(
            [(run_id, run_ts, event, rows, fingerprint, layers.run_timestamp())], LOG_SCHEMA
        )
        append_table(self.ws, RUN_LOG, entry.coalesce(1))

    def begin(self, fingerprint: str, run_ts: datetime | None = None) -> tuple[str, datetime]:
        run_id, run_ts = uuid.uuid4().hex, run_ts or layers.run_timestamp()
        self._log(run_id, run_ts, "start", None, fingerprint)
        return run_id, run_ts

    def finish(self, run_id: str, run_ts: datetime, layer: str, rows: int, fingerprint: str) -> None:
        self._log(run_id, run_ts, layer, rows, fingerprint)

    def latest(self):
        """(run_id, run_ts, fingerprint, {layer: rows}) of the most recently started run, or None."""
        if not self.ws.exists(RUN_LOG):
            return None
        log = self.ws.read(RUN_LOG)
        start = log.where(F.col("event") == "start").orderBy(F.desc("logged_at")).limit(1).collect()
        if not start:
            return None
        run_id, run_ts, fingerprint = start[0]["run_id"], start[0]["run_ts"], start[0]["fingerprint"]
        done = {
            r["event"]: r["rows"]
            for r in log.where((F.col("run_id") == run_id) & (F.col("event") != "start")).collect()
        }
        return run_id, run_ts, fingerprint, done


def restartable_full_refresh(ws: Workspace, source, settings: PipelineSettings = DEFAULTS) -> DataFrame:
    """Finish the latest unfinished run (or start a new one) and report as :func:`layers.full_refresh`."""
    ws.ensure()
    spark = ws.spark
    log = RunLog(ws)
    fingerprint = source_fingerprint(spark, source)
    latest = log.latest()
    if latest is not None and latest[2] == fingerprint and "predictions" not in latest[3]:
        run_id, run_ts, _, done = latest
    else:
        run_id, run_ts = log.begin(fingerprint)
        done = {}
    tables = {
        "bronze": settings.bronze_table,
        "silver": settings.silver_table,
        "gold": settings.gold_table,
        "predictions": settings.predictions_table,
    }
    rows: dict[str, int] = {}
    redo = False
    model = None
    for layer in LAYERS:
        if not redo and layer in done and ws.exists(tables[layer]):
            rows[layer] = int(done[layer])
            continue
        redo = True
        if layer == "bronze":
            rows[layer] = layers.bronze_stage(ws, source, run_ts, settings).rows
        elif layer == "silver":
            rows[layer] = layers.silver_stage(ws, settings).rows
        elif layer == "gold":
            rows[layer] = layers.gold_stage(ws, settings).rows
        else:
            model = layers.model_stage(ws, run_ts, settings)
            rows[layer] = model.rows
        log.finish(run_id, run_ts, layer, rows[layer], fingerprint)
    metrics = layers.regression_metrics(
        ws.read(settings.predictions_table), "actual_precipitation", "predicted_precipitation"
    ).first()
    return spark.createDataFrame(
        [(rows["bronze"], rows["silver"], rows["gold"], rows["predictions"], metrics["rmse"], metrics["mae"], metrics["r2"])],
        layers.REFRESH_COLUMNS,
    )
