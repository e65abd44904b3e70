"""Data-quality audits of the raw readings and the station registry.

Every audit pre-aggregates the readings on the columns it needs (raw key,
row content, position triple or name) before anything else, so repeated
readings collapse map-side and joins and Python steps see distinct values
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.dates import day_end_epoch_seconds, epoch_seconds, parse_date_text
from stationlab.functions.geo import great_circle_km
from stationlab.functions.numeric import is_finite
from stationlab.functions.text import canonical_name_form, comparable_name
from stationlab.settings import DEFAULTS
from stationlab.sources.catalog import materialize

OBSERVATION_COLUMNS = (
    "station",
    "date",
    "latitude",
    "longitude",
    "elevation",
    "name",
    "precipitation",
    "snowfall",
    "tmax",
    "tmin",
    "snow_depth",
    "qflag",
    "received_at",
)
# Missing-value markers of the landing feed.
ELEVATION_MARKER = -999.9
MEASURE_MARKER = -9999.0


def duplicate_conflicts(observations: DataFrame, source_columns=DEFAULTS.source_columns) -> DataFrame:
    """Raw keys held by two or more rows, and whether their copies disagree.

    Grouping treats null as equal to null and NaN as equal to NaN, so the
    number of groups over the source columns is the number of distinct rows.
    Equal rows are brought together before they are counted, so no task holds
    the distinct rows of a whole file split.
    """
    per_row = observations.repartition("station", "date", "name").groupBy(*source_columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("station", "date")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("precipitation").alias("precipitation_values"),
            F.min("precipitation").alias("min_precipitation"),
            F.max("precipitation").alias("max_precipitation"),
        )
        .where(F.col("rows") >= 2)
        .withColumn("conflicting", F.col("distinct_rows") > 1)
        .select(
            "station",
            "date",
            F.col("rows").cast("long").alias("rows"),
            "distinct_rows",
            "precipitation_values",
            "min_precipitation",
            "max_precipitation",
            "conflicting",
        )
    )


def exact_repeat_rows(observations: DataFrame, columns=OBSERVATION_COLUMNS) -> DataFrame:
    """Per station value, rows that exactly repeat another row of all columns.

    Equal rows are brought together before they are counted, so no task holds the distinct
    rows of a whole file split.
    """
    per_row = observations.select(*columns).repartition(*columns[:2]).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("station")
        .agg(F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("surplus", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("surplus") > 0)
    )


def date_parse_audit(observations: DataFrame) -> DataFrame:
    """Each raw date text that does not read as a date, with its rows and stations."""
    bad = observations.where(parse_date_text(F.col("date")).isNull())
    per_station = bad.groupBy("date", "station").agg(F.count(F.lit(1)).alias("n"))
    return per_station.groupBy(F.col("date").alias("value")).agg(
        F.sum("n").cast("long").alias("rows"), F.count("station").alias("stations")
    )


def station_attribute_drift(observations: DataFrame) -> DataFrame:
    """Stations whose reported position triple or (normalised) name varies.

    Readings collapse to distinct (station, position) triples and distinct
    (station, name) pairs first; a window over each station's few triples
    finds the triple of its earliest received reading.
    """
    obs = observations.where(F.col("station").isNotNull())
    # One small pre-aggregate over (station, position, name), computed once,
    # feeds both branches, so the readings are scanned once.
    base = materialize(
        obs.groupBy("station", "latitude", "longitude", "elevation", "name").agg(
            F.min("received_at").alias("first_received")
        )
    )
    triples = base.groupBy("station", "latitude", "longitude", "elevation").agg(
        F.min("first_received").alias("first_received")
    )
    by_arrival = Window.partitionBy("station").orderBy("first_received", "latitude", "longitude", "elevation")
    origin = F.first(F.struct("latitude", "longitude", "elevation")).over(by_arrival)
    complete = (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("elevation").isNotNull()
        & ~F.isnan("latitude")
        & ~F.isnan("longitude")
        & ~F.isnan("elevation")
    )
    moved = ~(
        F.col("latitude").eqNullSafe(F.col("origin.latitude"))
        & F.col("longitude").eqNullSafe(F.col("origin.longitude"))
        & F.col("elevation").eqNullSafe(F.col("origin.elevation"))
    )
    positions = (
        triples.withColumn("origin", origin)
        .groupBy("station")
        .agg(
            F.count(F.when(complete, 1)).alias("positions"),
            F.min(F.when(moved, F.col("first_received"))).alias("first_change"),
        )
    )
    raw_names = base.where(F.col("name").isNotNull()).select("station", "name").distinct()
    names = (
        raw_names.withColumn("norm", comparable_name(F.col("name")))
        .groupBy("station", "norm")
        .agg(F.count(F.lit(1)).alias("raw"))
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("names"), F.sum("raw").alias("raw_names"))
    )
    return (
        positions.join(names, "station", "left")
        .select(
            "station",
            "positions",
            F.coalesce("names", F.lit(0)).cast("long").alias("names"),
            F.coalesce("raw_names", F.lit(0)).cast("long").alias("raw_names"),
            "first_change",
        )
        .where((F.col("positions") > 1) | (F.col("names") > 1))
    )


def registry_mismatch(observations: DataFrame, stations: DataFrame, tolerance_deg: float = 0.001) -> DataFrame:
    """Stations whose reported positions or elevations disagree with the registry."""
    lat_ok = is_finite(F.col("latitude")) & F.col("latitude").between(-90.0, 90.0) & is_finite(F.col("longitude"))
    per_position = (
        observations.where(lat_ok & F.col("station").isNotNull())
        .groupBy("station", "latitude", "longitude", "elevation")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    reg = stations.select(
        "station",
        F.col("latitude").alias("reg_lat"),
        F.col("longitude").alias("reg_lon"),
        F.col("elevation").alias("reg_elev"),
    )
    joined = per_position.join(reg, "station")
    moved = (F.abs(F.col("latitude") - F.col("reg_lat")) > tolerance_deg) | (
        F.abs(F.col("longitude") - F.col("reg_lon")) > tolerance_deg
    )
    elev_known = (
        F.col("elevation").isNotNull()
        & ~F.isnan("elevation")
        & F.col("reg_elev").isNotNull()
        & (F.col("reg_elev") != F.lit(ELEVATION_MARKER))
    )
    elev_off = elev_known & (F.abs(F.col("elevation") - F.col("reg_elev")) > 1.0)
    return (
        joined.groupBy("station")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.sum(F.when(moved, F.col("n")).otherwise(0)).cast("long").alias("mismatched_rows"),
            F.max(great_circle_km(F.col("latitude"), F.col("longitude"), F.col("reg_lat"), F.col("reg_lon"))).alias(
                "max_distance_km"
            ),
            F.sum(F.when(elev_off, F.col("n")).otherwise(0)).cast("long").alias("elevation_rows"),
        )
        .where((F.col("mismatched_rows") > 0) | (F.col("elevation_rows") > 0))
    )


def unregistered_stations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Station values of the readings that the registry lacks, null included."""
    per_station = observations.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_station.join(stations.select("station"), "station", "left_anti")


def value_range_audit(observations: DataFrame) -> DataFrame:
    """Nulls, NaN, missing-value markers and impossible values per measured column."""
    checks = {
        "latitude": (None, lambda c: (c < -90) | (c > 90)),
        "longitude": (None, lambda c: (c < -180) | (c > 180)),
        "elevation": (ELEVATION_MARKER, lambda c: (c <= -500) | (c >= 9000)),
        "precipitation": (MEASURE_MARKER, lambda c: c < 0),
        "snowfall": (MEASURE_MARKER, lambda c: c < 0),
    }
    aggs, labels = [], []
    for name, (marker, impossible) in checks.items():
        c = F.col(name)
        is_marker = (c == F.lit(marker)) if marker is not None else F.lit(False)
        conditions = {
            "null": c.isNull(),
            "nan": F.isnan(c),
            "marker": c.isNotNull() & is_marker,
            "out_of_range": is_finite(c) & ~is_marker & impossible(c),
        }
        for issue, cond in conditions.items():
            alias = f"{name}__{issue}"
            aggs.append(F.count(F.when(cond, 1)).alias(alias))
            labels.append((name, issue, alias))
    totals = observations.agg(*aggs)
    stack = ", ".join(f"'{n}', '{i}', `{a}`" for n, i, a in labels)
    return totals.selectExpr(f"stack({len(labels)}, {stack}) as (column_name, issue, rows)")


def station_name_variants(observations: DataFrame) -> DataFrame:
    """One canonical name per station: the normalised name held by the most rows.

    Readings collapse to distinct (station, name) pairs with counts; windows
    over a station's few names find the canonical one, so the readings are
    scanned once and the normalisation runs on distinct names only.
    """
    per_name = (
        observations.where(F.col("station").isNotNull() & F.col("name").isNotNull())
        .groupBy("station", "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", canonical_name_form(F.col("name")))
    )
    norm_rows = F.sum("n").over(Window.partitionBy("station", "norm"))
    ranked = per_name.withColumn("norm_rows", norm_rows).withColumn(
        "canonical_name",
        F.min(F.struct((-F.col("norm_rows")).alias("neg_rows"), F.col("norm")))
        .over(Window.partitionBy("station"))
        .getField("norm"),
    )
    return ranked.groupBy("station", "canonical_name").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum(F.when(F.col("name") != F.col("canonical_name"), F.col("n")).otherwise(0))
        .cast("long")
        .alias("rows_not_canonical"),
    )


def late_arrival_report(observations: DataFrame, late_days: float = 2, very_late_days: float = 30) -> DataFrame:
    """Per station, how long after the end of the reading's day it reached the landing table."""
    day = parse_date_text(F.col("date"))
    lag = (epoch_seconds(F.col("received_at")) - day_end_epoch_seconds(day)) / F.lit(86400.0)
    rows = observations.where(F.col("station").isNotNull() & day.isNotNull()).select("station", lag.alias("lag"))
    return (
        rows.groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag") > late_days, 1)).alias("late_rows"),
            F.count(F.when(F.col("lag") > very_late_days, 1)).alias("very_late_rows"),
            F.max("lag").alias("max_lag_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def lineage_audit(bronze: DataFrame) -> DataFrame:
    """Rows and stations per (source, ingestion run) of a bronze table."""
    per_station = bronze.groupBy("_source_table", "_ingestion_timestamp", "station").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_station.groupBy("_source_table", "_ingestion_timestamp").agg(
        F.sum("n").cast("long").alias("rows"), F.count("station").alias("stations")
    )
