"""Independent SQL (DuckDB dialect) for the per-station day series."""

from stationlab.operators.station_day_sql import STATION_DAYS_CTE

COVERAGE_GAPS_CTE = """gaps AS (
  SELECT station, prev + 1 AS gap_start, date - 1 AS gap_end, CAST(date - prev - 1 AS INT) AS gap_days
  FROM (SELECT station, date, lag(date) OVER (PARTITION BY station ORDER BY date) AS prev FROM station_days)
  WHERE date - prev > 1
)"""

STATION_COVERAGE_GAPS = f"WITH {STATION_DAYS_CTE}, {COVERAGE_GAPS_CTE} SELECT * FROM gaps"

LONGEST_SPELLS = f"""WITH {STATION_DAYS_CTE},
c AS (
  SELECT station, date, CASE WHEN isnan(precipitation) THEN NULL WHEN precipitation = 0 THEN 'dry'
    WHEN precipitation > 0 THEN 'wet' END AS kind
  FROM station_days
),
runs AS (
  SELECT station, kind, count(*) AS length, min(date) AS start FROM (
    SELECT *, (date - DATE '1970-01-01') - row_number() OVER (PARTITION BY station, kind ORDER BY date) AS run
    FROM c WHERE kind IS NOT NULL
  ) GROUP BY station, kind, run
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station, kind ORDER BY length DESC, start) AS rn FROM runs
  ) WHERE rn = 1
)
SELECT s.station, CAST(coalesce(d.length, 0) AS INT) AS longest_dry_days, d.start AS dry_start,
  CAST(coalesce(w.length, 0) AS INT) AS longest_wet_days, w.start AS wet_start
FROM (SELECT DISTINCT station FROM station_days) s
LEFT JOIN best d ON d.station = s.station AND d.kind = 'dry'
LEFT JOIN best w ON w.station = s.station AND w.kind = 'wet'"""

ROLLING_30DAY_PRECIPITATION = f"""WITH {STATION_DAYS_CTE}
SELECT station, date, precipitation,
  sum(precipitation) OVER w AS total_30d, CAST(count(*) OVER w AS INT) AS days_30d
FROM station_days WHERE NOT isnan(precipitation)
WINDOW w AS (PARTITION BY station ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""
