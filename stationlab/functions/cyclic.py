"""Cyclical encodings of calendar positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# pi to double precision, as used by the encodings.
PI = 3.141592653589793

def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """(sin, cos) of the angle 2*pi*value/period, evaluated as ((2*pi)*value)/period.

    The period is fixed, so day 366 of a leap year encodes like day 1 when the
    period is 365, and the last month encodes as (0, 1) when the period is 12.
    """
    angle = (F.lit(2) * F.lit(PI) * value) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)

