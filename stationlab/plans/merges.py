"""Merging into stored tables without a transactional table format.

A whole table is written to a new folder and switched to. A table of months keeps the months
that a merge does not touch, and publishes the others together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.operators.corrections import MERGED_COLUMNS, apply_corrections
from stationlab.sources.catalog import Workspace, materialize, overwrite_table
from stationlab.sources.months import MonthStore, month_key

STATION_DAYS_TABLE = "station_days"


def uncorrected(station_days: DataFrame) -> DataFrame:
    """Station-days as a correction store first holds them."""
    return station_days.withColumn("corrected", F.lit(False)).select(*MERGED_COLUMNS)


def apply_corrections_in_place(
    ws: Workspace, station_days: DataFrame, corrections: DataFrame, table: str = STATION_DAYS_TABLE, repeat: int = 1
) -> DataFrame:
    """Store ``station_days`` if absent, then merge corrections into it ``repeat`` times.

    Corrections apply only when newer than the row they change and
    ``corrected`` sticks once set, so every merge after the first changes nothing.
    """
    if not ws.exists(table):
        overwrite_table(ws, table, uncorrected(station_days))
    for _ in range(repeat):
        merged = materialize(apply_corrections(ws.read(table), corrections).select(*MERGED_COLUMNS))
        overwrite_table(ws, table, merged)
    return ws.read(table)


def apply_corrections_by_month(store_path: str, station_days: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge corrections into a station-day store, rewriting the months that they address.

    The store is created from ``station_days`` unless it is there already. The merge is
    idempotent, and all its months appear at once, so it can stop at any point and run again.
    """
    store = MonthStore(corrections.sparkSession, store_path)
    base = uncorrected(station_days).withColumn("month_key", month_key("date"))
    if store.mark() is None:
        store.publish(base, mark=0)
    months = [r[0] for r in corrections.select(month_key("date")).distinct().collect()]
    if months:
        stored = store.read(months) or base.limit(0)
        merged = apply_corrections(stored.drop("month_key"), corrections).select(*MERGED_COLUMNS)
        store.publish(merged.withColumn("month_key", month_key("date")), store.mark() + 1, months)
    return (store.read() or base.limit(0)).select(*MERGED_COLUMNS)
