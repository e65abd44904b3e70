"""Independent SQL (DuckDB dialect) for the yearly climate indices."""

from stationlab.operators.station_day_sql import VALID_READINGS_CTE

_FINITE = ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in ("tmax", "tmin"))

# Each day's five-day total comes from a self-join on the four days before it.
ANNUAL_CLIMATE_INDICES = f"""WITH {VALID_READINGS_CTE},
kept AS (SELECT station, day, date, received_at, precipitation AS raw, {_FINITE} FROM valid_readings),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, day ORDER BY received_at DESC, raw DESC, date DESC,
    tmax DESC NULLS LAST, tmin DESC NULLS LAST) AS rn
  FROM kept
),
days AS (
  SELECT station, day, CASE WHEN isfinite(raw) THEN raw END AS p, tmax, tmin FROM ranked WHERE rn = 1
),
fives AS (
  SELECT a.station, a.day, CASE WHEN count(b.p) = 5 THEN sum(b.p) END AS total
  FROM days a JOIN days b ON a.station = b.station AND b.day BETWEEN a.day - 4 AND a.day
  GROUP BY a.station, a.day
)
SELECT station, CAST(year(day) AS INT) AS year, count(p) AS precipitation_days, count(tmax) AS tmax_days,
  count(tmin) AS tmin_days, count(*) FILTER (WHERE p >= 10) AS heavy_days, avg(p) FILTER (WHERE p >= 1) AS intensity,
  max(total) AS max_5day, count(*) FILTER (WHERE tmin < 0) AS frost_days,
  count(*) FILTER (WHERE tmin > 20) AS tropical_nights, count(*) FILTER (WHERE tmax < 0) AS ice_days,
  count(*) FILTER (WHERE tmax > 25) AS summer_days
FROM days JOIN fives USING (station, day) GROUP BY station, year(day)"""
