"""Independent SQL (DuckDB dialect) for wet-day percentiles."""

from stationlab.operators.station_day_sql import STATION_DAYS_CTE

_RANKED = """wet AS (
  SELECT station, date, precipitation FROM station_days WHERE isfinite(precipitation) AND precipitation > 0
),
ranked AS (
  SELECT station, precipitation,
    count(*) OVER (PARTITION BY station ORDER BY precipitation RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    count(*) OVER (PARTITION BY station) AS n
  FROM wet
)"""

STATION_PRECIPITATION_PERCENTILES = f"""WITH {STATION_DAYS_CTE}, {_RANKED}
SELECT station, max(n) AS wet_days,
  min(precipitation) FILTER (WHERE cum * 100 >= n * 50) AS p50,
  min(precipitation) FILTER (WHERE cum * 100 >= n * 90) AS p90,
  min(precipitation) FILTER (WHERE cum * 100 >= n * 99) AS p99
FROM ranked GROUP BY station"""

HEAVY_PRECIPITATION_DAYS = f"""WITH {STATION_DAYS_CTE}, {_RANKED},
t AS (SELECT station, min(precipitation) FILTER (WHERE cum * 100 >= n * 95) AS threshold FROM ranked GROUP BY station)
SELECT w.station, CAST(year(w.date) AS INT) AS year, t.threshold, count(*) AS wet_days,
  count(*) FILTER (WHERE w.precipitation > t.threshold) AS heavy_days,
  coalesce(sum(w.precipitation) FILTER (WHERE w.precipitation > t.threshold), 0) AS heavy_total
FROM wet w JOIN t USING (station) GROUP BY w.station, year(w.date), t.threshold"""
