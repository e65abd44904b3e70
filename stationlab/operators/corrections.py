"""Corrections to past readings: the one in force per measurement, and merging them.

PRCP, SNOW and SNWD address precipitation, snowfall and snow depth of a
station-day. A correction applies only when it arrived after the station-day
row it would change, which makes applying the same corrections twice a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Correction element codes and the station-day column each one addresses.
ELEMENT_COLUMNS = {"PRCP": "precipitation", "SNOW": "snowfall", "SNWD": "snow_depth"}


def effective_corrections(updates: DataFrame) -> DataFrame:
    """One correction in force per (station, date, element): latest received, then greatest id."""
    element = F.upper(F.trim("element"))
    kept = (
        updates.dropDuplicates(["update_id"])
        .withColumn("element", element)
        .where(F.col("element").isin(*ELEMENT_COLUMNS))
        .where(~((F.col("action") == "upsert") & (F.col("value").isNull() | (F.col("value") < 0))))
    )
    return (
        kept.groupBy("station", "date", "element")
        .agg(
            F.max(F.struct("received_at", "update_id", "action", "value")).alias("top"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(
            "station",
            "date",
            "element",
            F.col("top.action").alias("action"),
            F.when(F.col("top.action") != "delete", F.col("top.value")).alias("value"),
            F.col("top.update_id").alias("update_id"),
            F.col("top.received_at").alias("received_at"),
            (F.col("n") - 1).alias("superseded"),
        )
    )


MERGED_COLUMNS = (
    "station",
    "date",
    "latitude",
    "longitude",
    "elevation",
    "precipitation",
    "snowfall",
    "snow_depth",
    "received_at",
    "corrected",
)


def apply_corrections(station_days: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge corrections in force into station-days as single-measurement upserts and deletes.

    A correction applies when it arrived after the row's ``received_at``; an
    upsert for an absent station-day adds a row holding only that measurement.
    ``corrected`` stays true once set, so a repeated merge changes nothing.
    """
    pivot = corrections.groupBy("station", "date").agg(
        *[
            F.max(F.when(F.col("element") == code, F.struct("received_at", "action", "value"))).alias(code)
            for code in ELEMENT_COLUMNS
        ]
    )
    base = station_days
    if "corrected" not in base.columns:
        base = base.withColumn("corrected", F.lit(False))
    base = base.select(*MERGED_COLUMNS).withColumn("_present", F.lit(True))
    joined = base.join(pivot, ["station", "date"], "full_outer")
    present = F.col("_present").isNotNull()
    applies = {}
    for code in ELEMENT_COLUMNS:
        c = F.col(code)
        applies[code] = c.isNotNull() & (~present | (c["received_at"] > F.col("received_at")))
    any_applies = F.lit(False)
    for cond in applies.values():
        any_applies = any_applies | cond
    any_upsert = F.lit(False)
    for code, cond in applies.items():
        any_upsert = any_upsert | (cond & (F.col(code)["action"] == "upsert"))
    updated = {}
    for code, column in ELEMENT_COLUMNS.items():
        c = F.col(code)
        new_value = F.when(c["action"] == "upsert", c["value"])
        updated[column] = F.when(applies[code], new_value).otherwise(F.col(column))
    applied_times = [F.when(applies[code], F.col(code)["received_at"]) for code in ELEMENT_COLUMNS]
    received = F.greatest(F.col("received_at"), *applied_times)
    return (
        joined.where(present | any_upsert)
        .select(
            "station",
            "date",
            "latitude",
            "longitude",
            "elevation",
            updated["precipitation"].alias("precipitation"),
            updated["snowfall"].alias("snowfall"),
            updated["snow_depth"].alias("snow_depth"),
            received.alias("received_at"),
            (F.coalesce(F.col("corrected"), F.lit(False)) | any_applies).alias("corrected"),
        )
    )
