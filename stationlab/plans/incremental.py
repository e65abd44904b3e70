"""Incremental loads by arrival windows, safe to rerun and restart.

Rows arrive with ``received_at``; a run handles the window
``previous cutoff < received_at <= cutoff``.

Bronze append: each window's rows go to their own partition, written with
dynamic partition overwrite, so rerunning or restarting a window replaces
that partition instead of appending twice. A log of finished windows (the
high-water marks) lets a rerun of a finished window skip entirely.

Station-day merge: the unique station-day table is stored by the month of the
day. A window's readings are reduced to per-station-day partials (the preferred
row and a report count) and combined with the stored rows of the months they
touch; only those months are rewritten. All of them are published in one step,
together with the cutoff they go up to. The next window begins there, so no
report is counted twice, wherever a run stopped and whatever cutoff the next
one has.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationlab.operators.station_day import (
    STATION_DAY_COLUMNS,
    STATION_DAY_SCHEMA,
    station_day_partials,
    valid_readings,
)
from stationlab.settings import DEFAULTS
from stationlab.sources.catalog import read_parquet_if_exists
from stationlab.sources.months import MonthStore, month_key

BRONZE_APPEND_COLUMNS = DEFAULTS.source_columns + ("received_at", "_ingestion_timestamp", "_source_table")


#: A point in time: microseconds since the epoch, or a datetime, where one without a zone is UTC.
Instant = int | datetime
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_micros(when: Instant) -> int:
    """Whole microseconds since the epoch, whatever the driver's local zone is."""
    if isinstance(when, int):
        return when
    aware = when if when.tzinfo is not None else when.replace(tzinfo=timezone.utc)
    return (aware - _EPOCH) // timedelta(microseconds=1)


def arrived_between(rows: DataFrame, previous: Instant | None, cutoff: Instant) -> DataFrame:
    """Rows received after ``previous``, if given, and up to ``cutoff``."""
    at = F.timestamp_micros(F.lit(as_micros(cutoff)).cast("long"))
    cond = F.col("received_at") <= at
    if previous is not None:
        after = F.timestamp_micros(F.lit(as_micros(previous)).cast("long"))
        cond = cond & (F.col("received_at") > after)
    return rows.where(cond)


def finished_through(spark: SparkSession, marks_path: str) -> int | None:
    """Latest cutoff recorded as finished, in microseconds since the epoch, or None."""
    marks = read_parquet_if_exists(spark, marks_path)
    if marks is None:
        return None
    return marks.agg(F.max("cutoff")).first()[0]


def _record(spark: SparkSession, marks_path: str, cutoff: Instant, rows: int, run_ts: datetime) -> None:
    spark.createDataFrame(
        [(as_micros(cutoff), rows, run_ts)], "cutoff bigint, rows bigint, finished_at timestamp"
    ).coalesce(1).write.mode("append").parquet(marks_path)


def _covered(done: int | None, cutoff: Instant) -> bool:
    return done is not None and done >= as_micros(cutoff)


def append_bronze_window(
    observations: DataFrame,
    bronze_path: str,
    previous: Instant | None,
    cutoff: Instant,
    run_ts: datetime,
    source_name: str = DEFAULTS.source_name,
) -> int:
    """Append one arrival window to a bronze folder; returns the rows written (0 when skipped)."""
    spark = observations.sparkSession
    marks_path = f"{bronze_path}/_marks"
    if _covered(finished_through(spark, marks_path), cutoff):
        return 0
    window_key = as_micros(cutoff)
    rows = (
        arrived_between(observations, previous, cutoff)
        .select(*DEFAULTS.source_columns, "received_at")
        .withColumns(
            {
                "_ingestion_timestamp": F.lit(run_ts).cast("timestamp"),
                "_source_table": F.lit(source_name),
                "_window": F.lit(window_key).cast("long"),
            }
        )
    )
    obs = Observation(f"bronze_window_{window_key}")
    (
        rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_window")
        .parquet(f"{bronze_path}/data")
    )
    written = int(obs.get["rows"])
    _record(spark, marks_path, cutoff, written, run_ts)
    return written


def read_bronze_folder(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.parquet(f"{bronze_path}/data").select(*BRONZE_APPEND_COLUMNS)


def _stored_partials(stored: DataFrame) -> DataFrame:
    return stored.select(
        "station",
        F.col("date").alias("day"),
        F.struct(
            "received_at",
            "precipitation",
            "date_text",
            "latitude",
            "longitude",
            "elevation",
            "snowfall",
            "snow_depth",
            "qflag",
        ).alias("best"),
        "reports",
    )


def _store_rows(partials: DataFrame) -> DataFrame:
    """Station-day rows plus the raw date text, which later merges need."""
    return partials.select(
        "station",
        F.col("day").alias("date"),
        "best.latitude",
        "best.longitude",
        "best.elevation",
        "best.precipitation",
        "best.snowfall",
        "best.snow_depth",
        "best.qflag",
        "best.received_at",
        F.col("reports").cast("long").alias("reports"),
        F.col("best.date_text").alias("date_text"),
        month_key("day").alias("month_key"),
    )


def merge_station_day_partials(fresh: DataFrame, store_path: str, mark: int) -> int:
    """Upsert per-station-day partials into the station-day store.

    ``mark`` increases with every merge (a window cutoff or a stream batch id). A store that
    has this mark holds these partials already, so a replayed merge changes nothing. Returns
    the number of months rewritten.
    """
    store = MonthStore(fresh.sparkSession, store_path)
    done = store.mark()
    if done is not None and done >= mark:
        return 0
    # Used twice, and cheap to recompute from the source where an executor is lost.
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = [r[0] for r in fresh.select(month_key("day")).distinct().collect()]
        stored = store.read(months)
        combined = fresh if stored is None else fresh.unionByName(_stored_partials(stored))
        merged = combined.groupBy("station", "day").agg(F.max("best").alias("best"), F.sum("reports").alias("reports"))
        store.publish(_store_rows(merged), mark, months)
        return len(months)
    finally:
        fresh.unpersist()


def merge_station_day_window(
    observations: DataFrame, store_path: str, previous: Instant | None, cutoff: Instant, run_ts: datetime | None = None
) -> int:
    """Upsert the station-days touched by one arrival window; returns the months rewritten.

    The window begins where the stored readings end, if that is after ``previous``.
    """
    done = MonthStore(observations.sparkSession, store_path).mark()
    if done is not None:
        previous = done if previous is None else max(done, as_micros(previous))
        if previous >= as_micros(cutoff):
            return 0
    fresh = station_day_partials(valid_readings(arrived_between(observations, previous, cutoff)))
    return merge_station_day_partials(fresh, store_path, as_micros(cutoff))


def backfill_months(observations: DataFrame, store_path: str, first: int, last: int) -> None:
    """Rebuild the stored months from ``first`` to ``last`` (such as 202207) from all readings.

    The months appear together, in one step. A run that stops before it leaves all of them as
    they were, and a second run gives the same rows. Months without valid readings become empty;
    those outside the range are not touched.

    The store's mark stays. Later merges would count readings that arrived after the mark a
    second time in ``reports``, so merge up to the last arrival before a backfill of a store that
    goes on growing.
    """
    store = MonthStore(observations.sparkSession, store_path)
    mark = store.mark()
    if mark is None:
        raise ValueError(f"no station-days are stored in {store_path}")
    chosen = valid_readings(observations).where(month_key("day").between(first, last))
    months = [m for m in range(first, last + 1) if 1 <= m % 100 <= 12]
    store.publish(_store_rows(station_day_partials(chosen)), mark, months)


def read_station_day_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored station-days; an empty table before the first merge that brought any."""
    stored = MonthStore(spark, store_path).read()
    return spark.createDataFrame([], STATION_DAY_SCHEMA) if stored is None else stored.select(*STATION_DAY_COLUMNS)


def run_windows(step, observations: DataFrame, path: str, cutoffs, run_ts_factory) -> None:
    """Run ``step`` for each consecutive window of ``cutoffs`` in order."""
    previous = None
    for cutoff in cutoffs:
        step(observations, path, previous, cutoff, run_ts_factory())
        previous = cutoff
