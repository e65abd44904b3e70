"""Numeric predicates. In Spark NaN is not null, passes ``>= 0`` and fails ``<``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(columns) -> Column:
    cond = F.lit(True)
    for name in columns:
        cond = cond & is_finite(F.col(name))
    return cond


def null_safe_equal(a: Column, b: Column) -> Column:
    """Equality where null equals null; Spark already treats NaN as equal to NaN."""
    return a.eqNullSafe(b)
