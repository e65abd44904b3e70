"""Station name normalisation.

Unicode composition (NFC) has no built-in Spark function, so it runs as an
Arrow-batched pandas UDF. Callers apply it to distinct names only, after a
grouping has collapsed repeated readings.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def comparable_name(name: Column) -> Column:
    """Upper-cased, trimmed and composed: case, blanks and accents' encoding ignored."""
    return nfc(F.upper(F.trim(name)))


def canonical_name_form(name: Column) -> Column:
    """As :func:`comparable_name`, with inner runs of white space collapsed to one space."""
    return nfc(F.upper(F.trim(F.regexp_replace(name, r"\s+", " "))))
