"""Independent SQL (DuckDB dialect) for precipitation trends."""

from stationlab.operators.station_day_sql import STATION_DAYS_CTE

PRECIPITATION_TRENDS = f"""WITH {STATION_DAYS_CTE},
months AS (
  SELECT station, month(date) AS m, year(date) AS y, avg(precipitation) AS x
  FROM station_days WHERE isfinite(precipitation) GROUP BY ALL HAVING count(*) >= 20
),
pairs AS (
  SELECT a.station, CASE WHEN abs(b.x - a.x) <= 1e-9 THEN 0 ELSE (b.x - a.x) / (b.y - a.y) END AS slope
  FROM months a JOIN months b ON a.station = b.station AND a.m = b.m AND a.y < b.y
),
ties AS (
  SELECT a.station, a.m, a.y, count(*) AS n, count(*) FILTER (WHERE abs(b.x - a.x) <= 1e-9) AS t
  FROM months a JOIN months b ON a.station = b.station AND a.m = b.m GROUP BY ALL
),
variances AS (SELECT station, sum((n - 1) * (2 * n + 5) - (t - 1) * (2 * t + 5)) / 18 AS v FROM ties GROUP BY station),
counted AS (
  SELECT station, count(*) AS pairs, median(slope) AS slope, count(*) FILTER (WHERE slope > 0) AS rising,
    count(*) FILTER (WHERE slope < 0) AS falling
  FROM pairs GROUP BY station
)
SELECT station, pairs, slope, rising, falling,
  CASE WHEN rising > falling THEN (rising - falling - 1) / sqrt(v)
    WHEN rising < falling THEN (rising - falling + 1) / sqrt(v) ELSE 0.0 END AS z
FROM counted JOIN variances USING (station)"""
