"""Independent SQL (DuckDB dialect) for the single-operator queries."""

from stationlab.operators.station_day_sql import GOLD_SELECT, REQUIRED_PRESENT, SILVER_ROWS_CTE, parsed_date

SOURCE_COLUMNS = "station, date, latitude, longitude, elevation, name, precipitation, snowfall"
_REST = "latitude, longitude, elevation, name, precipitation, snowfall"

SOURCE_SCAN = f"SELECT {SOURCE_COLUMNS} FROM observations"
REQUIRED_FIELDS = f"{SOURCE_SCAN} WHERE {REQUIRED_PRESENT}"
NORMALIZE_DATE = f"SELECT station, {parsed_date('date')} AS date, {_REST} FROM observations"
VALID_DATES = f"SELECT * FROM ({NORMALIZE_DATE}) WHERE date IS NOT NULL"
CALENDAR_PARTS = f"""SELECT *, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
  CAST(dayofyear(date) AS INT) AS day_of_year FROM ({VALID_DATES})"""
NON_NEGATIVE_MEASURE = f"{SOURCE_SCAN} WHERE precipitation >= 0"
OPEN_RANGE_FILTER = f"{SOURCE_SCAN} WHERE elevation > -500 AND elevation < 9000"
DEDUP_BY_KEY = f"""SELECT {SOURCE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY latitude DESC NULLS LAST,
    longitude DESC NULLS LAST, elevation DESC NULLS LAST, name DESC NULLS LAST,
    precipitation DESC NULLS LAST, snowfall DESC NULLS LAST) AS rn
  FROM observations
) WHERE rn = 1"""

_GOLD = f"WITH {SILVER_ROWS_CTE}, gold AS ({GOLD_SELECT})"
CYCLICAL_MONTH = f"{_GOLD} SELECT station, date, month, month_sin, month_cos FROM gold"
CYCLICAL_DAY_OF_YEAR = f"{_GOLD} SELECT station, date, day_of_year, day_of_year_sin, day_of_year_cos FROM gold"
ABSOLUTE_LATITUDE = f"{_GOLD} SELECT station, date, latitude, absolute_latitude FROM gold"
UNIT_SCALE = f"{_GOLD} SELECT station, date, elevation, elevation_km FROM gold"

_FEATURES = (
    "latitude",
    "longitude",
    "elevation",
    "elevation_km",
    "absolute_latitude",
    "year",
    "month",
    "day_of_year",
    "month_sin",
    "month_cos",
    "day_of_year_sin",
    "day_of_year_cos",
)
ASSEMBLE_FEATURES = (
    f"{_GOLD} SELECT station, date, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURES)
    + " FROM gold WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in _FEATURES)
)
