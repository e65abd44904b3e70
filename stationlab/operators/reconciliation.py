"""Comparing two tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.settings import DEFAULTS

READING_COLUMNS = DEFAULTS.source_columns + ("received_at",)


def utc_month(at: Column) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone is."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def reconcile_by_month(source: DataFrame, stored: DataFrame, columns=READING_COLUMNS) -> DataFrame:
    """Copies that each table holds beyond the other, by month of arrival.

    Rows are equal when all ``columns`` are; null equals null and NaN equals NaN. A value
    changed on the way shows as one missing and one surplus row. Both tables go through one
    aggregation, so no join can multiply them. Equal rows are brought together before they are
    counted, so no task holds the distinct rows of a whole file split.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    both = source.select(*columns, one.alias("of_source"), zero.alias("of_stored")).union(
        stored.select(*columns, zero, one)
    )
    copies = both.repartition(*columns[:2]).groupBy(*columns).agg(F.sum("of_source").alias("source"), F.sum("of_stored").alias("stored"))
    return copies.groupBy(utc_month(F.col("received_at")).alias("month")).agg(
        F.sum("source").alias("source_rows"),
        F.sum("stored").alias("bronze_rows"),
        F.sum(F.greatest(F.col("source") - F.col("stored"), zero)).alias("missing_rows"),
        F.sum(F.greatest(F.col("stored") - F.col("source"), zero)).alias("surplus_rows"),
    )
