"""Independent SQL (DuckDB dialect) for precipitation return levels."""

from stationlab.operators.station_day_sql import STATION_DAYS_CTE

_LEVELS = ", ".join(
    f"CASE WHEN ln({t} * peaks / years) >= 0 THEN threshold + mean_excess * ln({t} * peaks / years) END AS level_{t}"
    for t in (2, 10, 50)
)

PRECIPITATION_RETURN_LEVELS = f"""WITH {STATION_DAYS_CTE},
days AS (SELECT station, date, precipitation AS p FROM station_days WHERE isfinite(precipitation)),
wet AS (
  SELECT station, p, count(*) OVER (PARTITION BY station ORDER BY p) AS cum, count(*) OVER (PARTITION BY station) AS n
  FROM days WHERE p > 0
),
limits AS (SELECT station, min(p) FILTER (WHERE cum * 100 >= n * 95) AS threshold FROM wet GROUP BY station),
above AS (SELECT * FROM days JOIN limits USING (station) WHERE p > threshold),
starts AS (
  SELECT *, coalesce(date - lag(date) OVER (PARTITION BY station ORDER BY date) > 1, true) AS first_day FROM above
),
spells AS (SELECT *, sum(first_day::INT) OVER (PARTITION BY station ORDER BY date) AS spell FROM starts),
tops AS (SELECT station, threshold, spell, max(p) AS peak FROM spells GROUP BY ALL),
fitted AS (
  SELECT station, threshold, count(*) AS peaks, avg(peak - threshold) AS mean_excess FROM tops GROUP BY ALL
),
observed AS (SELECT station, count(*) / 365.25::DOUBLE AS years FROM days GROUP BY station)
SELECT station, threshold, peaks, years AS observed_years, mean_excess, {_LEVELS}
FROM fitted JOIN observed USING (station)"""
