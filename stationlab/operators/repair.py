"""Repairing quarantined readings from the station registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.dates import parse_date_text
from stationlab.operators.cleaning import elevation_ok, precipitation_ok, required_present
from stationlab.sources.catalog import Workspace, replace_table

RECOVERED_TABLE = "recovered_readings"


def repaired_date(text: Column) -> Column:
    """Day named by ``yyyymmdd`` or ``dd/mm/yyyy`` between blanks; null for all else."""
    bare = F.trim(text)
    compact = F.try_to_date(F.regexp_extract(bare, r"^(\d{8})\z", 1), "yyyyMMdd")
    return F.coalesce(compact, F.try_to_date(F.regexp_extract(bare, r"^(\d{2}/\d{2}/\d{4})\z", 1), "dd/MM/yyyy"))


def recover_readings(rejected: DataFrame, stations: DataFrame) -> DataFrame:
    """Quarantined readings that pass all checks once dates, positions and elevations are repaired.

    A date text in one of two other forms is read; a null coordinate and an elevation that is
    null or out of range take the registered value. Nothing else is changed, so a reading
    without station or with null or negative precipitation stays out. So does one whose
    station has no usable registered value. Repeated readings stay repeated.
    """
    registry = stations.select(
        "station", *[F.col(c).alias(f"registered_{c}") for c in ("latitude", "longitude", "elevation")]
    )
    joined = rejected.join(registry, "station", "left")
    as_sent = parse_date_text(F.col("date"))
    no_position = F.col("latitude").isNull() | F.col("longitude").isNull()
    elevation_failed = ~F.coalesce(elevation_ok(), F.lit(False))
    repaired = joined.select(
        "station",
        F.coalesce(as_sent, repaired_date(F.col("date"))).alias("date"),
        F.coalesce("latitude", "registered_latitude").alias("latitude"),
        F.coalesce("longitude", "registered_longitude").alias("longitude"),
        F.when(elevation_failed, F.col("registered_elevation")).otherwise(F.col("elevation")).alias("elevation"),
        "name",
        "precipitation",
        "snowfall",
        "received_at",
        as_sent.isNull().alias("date_repaired"),
        no_position.alias("position_repaired"),
        elevation_failed.alias("elevation_repaired"),
    )
    return repaired.where(required_present() & precipitation_ok() & elevation_ok())


def store_recovered(ws: Workspace, quarantine: str, stations: DataFrame) -> DataFrame:
    """Recover what a stored quarantine table allows and store it beside that table."""
    replace_table(ws, RECOVERED_TABLE, recover_readings(ws.read(quarantine), stations))
    return ws.read(RECOVERED_TABLE)
