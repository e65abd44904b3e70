"""Reading raw observation date texts.

A date text is accepted when, after trimming blanks, it is ``yyyy``,
``yyyy-m[m]`` or ``yyyy-m[m]-d[d]`` naming a real calendar day, optionally
followed by a space or ``T`` and any text. A missing month or day means 1.
Everything else (compact ``20240105``, ``dd/MM/yyyy``, ``N/A``, impossible days)
reads as null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

# The date part of an accepted text (year, optional month, optional day), then an
# optional suffix that starts with a space or "T".
DATE_TEXT_PATTERN = r"(?s)^(\d{4}(?:-\d{1,2}(?:-\d{1,2})?)?)(?:[ T](.*))?\z"


def parse_date_text(text: Column) -> Column:
    """Date named by a raw date text, or null when the text is not accepted.

    One regular-expression match isolates the date part ('' when the text is
    not accepted) and one cast turns it into a date: a missing month or day
    reads as 1, and impossible days such as 2021-02-30 give null. Each sub-expression is used once:
    Spark does not share repeated sub-expressions inside conditional
    branches, and this parse often sits inside one.
    """
    return F.regexp_extract(F.trim(text), DATE_TEXT_PATTERN, 1).try_cast("date")


def date_column(data_type: DataType, column: str) -> Column:
    """Parse ``column`` to a date whatever type it arrives as."""
    if isinstance(data_type, DateType):
        return F.col(column)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.to_date(F.col(column))
    if isinstance(data_type, StringType):
        return parse_date_text(F.col(column))
    return parse_date_text(F.col(column).cast("string"))


# Time of day right after the date part of an accepted text: hours, minutes, optional seconds.
TIME_OF_DAY_TEXT = r"(?s)^\d{4}(?:-\d{1,2}(?:-\d{1,2})?)?[ T](\d{1,2}:\d{2}(?::\d{2})?)"


def seconds_of_day(text: Column) -> Column:
    """Time of day carried by a date text, in seconds; 0 (midnight) when absent.

    Two texts naming the same day and time are the same reading, so
    ``2003-4-7`` and ``2003-04-07`` both give day 2003-04-07 at second 0.
    The text is matched once, and only if it has a colon.
    """
    clock = F.concat(F.regexp_extract(F.trim(text), TIME_OF_DAY_TEXT, 1), F.lit(":0"))
    parts = F.slice(F.split(clock, ":"), 1, 3)
    seconds = F.aggregate(parts, F.lit(0), lambda sum_, part: sum_ * 60 + F.coalesce(part.try_cast("int"), F.lit(0)))
    return F.when(F.contains(text, F.lit(":")), seconds).otherwise(F.lit(0))


def day_end_epoch_seconds(day: Column) -> Column:
    """Seconds since the epoch at 24:00 UTC of ``day``, independent of session time zone."""
    return (F.unix_date(day).cast("long") + 1) * 86400


def epoch_seconds(ts: Column) -> Column:
    """Fractional seconds since the epoch of a timestamp."""
    return F.unix_micros(ts).cast("double") / 1e6


def days_in_year(year: Column) -> Column:
    return F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))
