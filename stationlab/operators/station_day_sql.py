"""Independent SQL (DuckDB dialect) for the raw-reading rules and the station-day table.

Used by the tests to check the DataFrame operators against an independent
formulation over the same tables, registered as views named after them.
"""


def parsed_date(col: str) -> str:
    """SQL expression: the date a raw date text names, or NULL when not accepted."""
    t = f"trim({col}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '(?s)(\\d{{4}})(?:-(\\d{{1,2}})(?:-(\\d{{1,2}}))?)?(?:[ T].*)?') "
        f"THEN try_cast(regexp_extract({t}, '^(\\d{{4}})', 1) || '-' || "
        f"lpad(coalesce(nullif(regexp_extract({t}, '^\\d{{4}}-(\\d{{1,2}})', 1), ''), '1'), 2, '0') || '-' || "
        f"lpad(coalesce(nullif(regexp_extract({t}, '^\\d{{4}}-\\d{{1,2}}-(\\d{{1,2}})', 1), ''), '1'), 2, '0') "
        f"AS DATE) END"
    )


REQUIRED_PRESENT = (
    "station IS NOT NULL AND date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
    "AND elevation IS NOT NULL AND precipitation IS NOT NULL"
)

# First silver check a raw row fails, NULL when it passes.
REJECTION_REASON = f"""CASE
  WHEN NOT ({REQUIRED_PRESENT}) THEN 'missing_required'
  WHEN ({parsed_date('date')}) IS NULL THEN 'bad_date'
  WHEN NOT (precipitation >= 0) THEN 'negative_precipitation'
  WHEN NOT (elevation > -500 AND elevation < 9000) THEN 'elevation_out_of_range'
END"""

def valid_readings_cte(source: str = "observations", name: str = "valid_readings") -> str:
    """CTE text: raw rows of ``source`` passing every silver check, with their parsed day."""
    return f"""{name} AS (
  SELECT *, {parsed_date('date')} AS day FROM {source} WHERE ({REJECTION_REASON}) IS NULL
)"""


def station_days_cte(source: str = "observations", name: str = "station_days") -> str:
    """CTE text: the unique station-day table (latest received valid reading per station and day)."""
    return f"""{valid_readings_cte(source, name + '_valid')},
{name}_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY station, day ORDER BY received_at DESC, precipitation DESC, date DESC,
      latitude DESC NULLS LAST, longitude DESC NULLS LAST, elevation DESC NULLS LAST,
      snowfall DESC NULLS LAST, snow_depth DESC NULLS LAST, qflag DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY station, day) AS reports
  FROM {name}_valid
),
{name} AS (
  SELECT station, day AS date, latitude, longitude, elevation, precipitation, snowfall, snow_depth, qflag,
         received_at, reports
  FROM {name}_ranked WHERE rn = 1
)"""


VALID_READINGS_CTE = valid_readings_cte()
STATION_DAYS_CTE = station_days_cte()

CLEAN_LATEST_PER_DAY = f"WITH {STATION_DAYS_CTE} SELECT * FROM station_days"

SILVER_REJECTS = f"""SELECT station, date, latitude, longitude, elevation, name, precipitation, snowfall, received_at,
  {REJECTION_REASON} AS reason
FROM observations WHERE ({REJECTION_REASON}) IS NOT NULL"""

REJECTION_SUMMARY = f"""WITH o AS (SELECT coalesce({REJECTION_REASON}, 'passed') AS outcome FROM observations),
outcomes(outcome) AS (VALUES ('passed'), ('missing_required'), ('bad_date'), ('negative_precipitation'),
  ('elevation_out_of_range'))
SELECT outcomes.outcome, (SELECT count(*) FROM o WHERE o.outcome = outcomes.outcome) AS rows FROM outcomes
UNION ALL
SELECT 'repeated_key', (SELECT count(*) FROM observations) -
  (SELECT count(*) FROM (SELECT DISTINCT station, date FROM observations))"""

# Sub-daily readings summed per station and day, each reading counted once.
DAILY_TOTALS_FROM_READINGS = f"""WITH {VALID_READINGS_CTE},
r AS (
  SELECT *,
    regexp_extract(regexp_extract(trim(date, ' '), '(?s)^\\d{{4}}(?:-\\d{{1,2}}(?:-\\d{{1,2}})?)?[ T](.*)$', 1),
      '^(\\d{{1,2}}):(\\d{{2}})(?::(\\d{{2}}))?', ['h', 'm', 's']) AS tod
  FROM valid_readings
),
k AS (
  SELECT *, CASE WHEN tod.h <> '' THEN try_cast(tod.h AS INT) * 3600 + try_cast(tod.m AS INT) * 60
    + coalesce(try_cast(nullif(tod.s, '') AS INT), 0) ELSE 0 END AS second FROM r
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY station, day, second ORDER BY received_at DESC, precipitation DESC) AS rn
  FROM k
)
SELECT station, day AS date, sum(precipitation) AS precipitation, count(*) AS readings,
  max(received_at) AS last_received
FROM kept WHERE rn = 1 GROUP BY station, day"""

# Gold features of every valid station-day, straight from observations.
SILVER_ROWS_CTE = f"""dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY latitude DESC NULLS LAST,
      longitude DESC NULLS LAST, elevation DESC NULLS LAST, name DESC NULLS LAST,
      precipitation DESC NULLS LAST, snowfall DESC NULLS LAST) AS rn
    FROM (SELECT station, date, latitude, longitude, elevation, name, precipitation, snowfall FROM observations)
  ) WHERE rn = 1
),
silver AS (
  SELECT station, {parsed_date('date')} AS date, latitude, longitude, elevation, name, precipitation, snowfall
  FROM dedup
  WHERE {REQUIRED_PRESENT} AND ({parsed_date('date')}) IS NOT NULL
    AND precipitation >= 0 AND elevation > -500 AND elevation < 9000
)"""

GOLD_SELECT = """SELECT station, date, latitude, longitude, elevation, elevation / 1000 AS elevation_km,
  abs(latitude) AS absolute_latitude, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
  CAST(dayofyear(date) AS INT) AS day_of_year,
  sin(2 * 3.141592653589793 * month(date) / 12) AS month_sin,
  cos(2 * 3.141592653589793 * month(date) / 12) AS month_cos,
  sin(2 * 3.141592653589793 * dayofyear(date) / 365) AS day_of_year_sin,
  cos(2 * 3.141592653589793 * dayofyear(date) / 365) AS day_of_year_cos,
  precipitation
FROM silver"""

STATION_DAY_FEATURES = f"WITH {SILVER_ROWS_CTE} {GOLD_SELECT}"

# The 80/20 holdout: md5 of 'seed|station|date', first 8 hex digits, modulo 10,000, below 8,000 trains.
HOLDOUT_SPLIT = f"""WITH {SILVER_ROWS_CTE}, gold AS ({GOLD_SELECT})
SELECT *, CASE WHEN CAST(('0x' || substr(md5('42|' || station || '|' || CAST(date AS VARCHAR)), 1, 8)) AS BIGINT)
  % 10000 < 8000 THEN 'train' ELSE 'test' END AS dataset_split
FROM gold"""

# Daily totals of readings that arrived within thirty days of the end of their day.
ON_TIME_DAILY_TOTALS = DAILY_TOTALS_FROM_READINGS.replace(
    "FROM valid_readings\n)",
    "FROM valid_readings\n  WHERE (epoch(received_at) - (day - DATE '1970-01-01' + 1) * 86400.0) / 86400.0 <= 30\n)",
)
