"""Deduplication and validation of raw readings (the silver rules).

Silver keeps one row per raw key (station, date text) *before* validating, so
a key whose surviving copy is invalid leaves no row even if another copy was
valid, and two reports of one station at different times of one day both
survive with the same date. The operators are separate, so callers can
reorder them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.dates import date_column, parse_date_text
from stationlab.settings import DEFAULTS

MISSING_REQUIRED = "missing_required"
BAD_DATE = "bad_date"
NEGATIVE_PRECIPITATION = "negative_precipitation"
ELEVATION_OUT_OF_RANGE = "elevation_out_of_range"
REJECTION_REASONS = (MISSING_REQUIRED, BAD_DATE, NEGATIVE_PRECIPITATION, ELEVATION_OUT_OF_RANGE)


def keep_one_per_key(df: DataFrame, keys=DEFAULTS.raw_key, prefer=None) -> DataFrame:
    """One row per key; null key parts group together.

    The survivor is the greatest row when compared on ``prefer`` (default: the
    non-key columns in schema order), so the choice is repeatable across runs
    and partitionings. It is an aggregate, so each map task first reduces its
    own copies of a key before the shuffle, which keeps hot keys cheap.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(prefer) if prefer else rest
    ordered = order + [c for c in rest if c not in order]
    if not ordered:
        return df.select(*keys).distinct()
    kept = df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_kept"))
    return kept.select(*[F.col(k) for k in keys], *[F.col(f"_kept.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def required_present(columns=DEFAULTS.required_columns) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def precipitation_ok(column: str = "precipitation", low: float = DEFAULTS.min_precipitation) -> Column:
    """``>= low``; NaN passes, as NaN sorts above every number."""
    return F.col(column) >= F.lit(low)


def elevation_ok(column: str = "elevation", bounds=DEFAULTS.elevation_bounds) -> Column:
    """Strictly inside the bounds; NaN fails the upper bound."""
    low, high = bounds
    return (F.col(column) > F.lit(low)) & (F.col(column) < F.lit(high))


def rejection_reason(date_text: str = "date") -> Column:
    """First silver check a raw row fails, or null when it passes them all."""
    return (
        F.when(~required_present(), F.lit(MISSING_REQUIRED))
        .when(parse_date_text(F.col(date_text)).isNull(), F.lit(BAD_DATE))
        .when(~precipitation_ok(), F.lit(NEGATIVE_PRECIPITATION))
        .when(~elevation_ok(), F.lit(ELEVATION_OUT_OF_RANGE))
    )


def with_calendar_parts(df: DataFrame, date: str = "date") -> DataFrame:
    return df.withColumns(
        {
            "year": F.year(date),
            "month": F.month(date),
            "day_of_year": F.dayofyear(date),
        }
    )


def _validate_parsed(df: DataFrame, parsed: str) -> DataFrame:
    """Drop rows failing the required, date and range checks; ``parsed`` holds the parsed date."""
    checked = (
        df.where(required_present())
        .where(F.col(parsed).isNotNull())
        .where(precipitation_ok())
        .where(elevation_ok())
    )
    columns = [F.col(parsed).alias("date") if c == "date" else F.col(c) for c in df.columns if c != parsed]
    return with_calendar_parts(checked.select(*columns))


def validate(df: DataFrame) -> DataFrame:
    """Drop rows failing the required, date and range checks; parse ``date``."""
    parsed = df.withColumn("_day", date_column(df.schema["date"].dataType, "date"))
    return _validate_parsed(parsed, "_day")


def silver_transform(bronze: DataFrame) -> DataFrame:
    """Bronze rows to silver: one row per raw key, then validated and date-stamped.

    Output keeps the input columns in order, ``date`` as a date, followed by
    ``year``, ``month`` and ``day_of_year``. The date text is parsed once,
    before the deduplication, and carried through it as an aggregated value (it
    is a function of the key, so every copy agrees). Being an aggregate output
    rather than a key, it stops Spark from pushing later filters on dates and
    features below the aggregation and repeating the parsing there.
    """
    parsed = bronze.withColumn("_day", date_column(bronze.schema["date"].dataType, "date"))
    kept = keep_one_per_key(parsed)
    return _validate_parsed(kept, "_day")


def rejected_rows(observations: DataFrame) -> DataFrame:
    """Every raw row failing a silver check, with the first reason it fails."""
    cols = ["station", "date", "latitude", "longitude", "elevation", "name", "precipitation", "snowfall", "received_at"]
    return (
        observations.select(*cols)
        .withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
    )


def rejection_summary(observations: DataFrame) -> DataFrame:
    """Rows per validation outcome, plus the surplus rows of repeated raw keys.

    One pass: the outcome counts come from a pre-aggregate per raw key, whose
    row count is also the number of distinct raw keys.
    """
    per_key = observations.groupBy("station", "date").agg(
        *[
            F.count(F.when(F.coalesce(rejection_reason(), F.lit("passed")) == o, 1)).alias(o)
            for o in ("passed",) + REJECTION_REASONS
        ],
        F.count(F.lit(1)).alias("_rows"),
    )
    totals = per_key.agg(
        *[F.sum(o).alias(o) for o in ("passed",) + REJECTION_REASONS],
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_key"),
    )
    outcomes = ("passed",) + REJECTION_REASONS + ("repeated_key",)
    stack = ", ".join(f"'{o}', cast(coalesce(`{o}`, 0) as bigint)" for o in outcomes)
    return totals.selectExpr(f"stack({len(outcomes)}, {stack}) as (outcome, rows)")
