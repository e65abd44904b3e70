"""Independent SQL (DuckDB dialect) for the station-day summaries."""

from stationlab.operators.station_day_sql import STATION_DAYS_CTE

_NO_NAN = "SELECT * FROM station_days WHERE NOT isnan(precipitation)"

STATION_MONTHLY_CLIMATOLOGY = f"""WITH {STATION_DAYS_CTE}
SELECT station, CAST(month(date) AS INT) AS month, count(*) AS days, count(*) FILTER (WHERE precipitation > 0) AS wet_days,
  count(*) FILTER (WHERE precipitation > 0) / count(*) AS wet_share, avg(precipitation) AS mean_precipitation,
  max(precipitation) AS max_precipitation
FROM ({_NO_NAN}) GROUP BY station, month(date)"""

STATION_ANNUAL_TOTALS = f"""WITH {STATION_DAYS_CTE}
SELECT station, CAST(year(date) AS INT) AS year, count(*) AS days, sum(precipitation) AS total_precipitation,
  max(precipitation) AS max_daily, count(*) FILTER (WHERE precipitation > 0) AS wet_days,
  count(*) / dayofyear(make_date(year(date), 12, 31)) AS completeness
FROM ({_NO_NAN}) GROUP BY station, year(date)"""

COUNTRY_MONTHLY_PRECIPITATION = f"""WITH {STATION_DAYS_CTE},
d AS (SELECT sd.*, s.country_code FROM ({_NO_NAN}) sd LEFT JOIN stations s ON sd.station = s.station)
SELECT d.country_code, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, c.name AS country_name,
  count(DISTINCT d.station) AS stations, count(*) AS days, sum(precipitation) AS total_precipitation,
  sum(precipitation) / count(*) AS mean_daily
FROM d LEFT JOIN countries c ON d.country_code = c.code
GROUP BY d.country_code, year(date), month(date), c.name"""

LATITUDE_BAND_SEASON = f"""WITH {STATION_DAYS_CTE},
d AS (
  SELECT *, CAST(least(floor(latitude / 10) * 10, 80) AS INT) AS band FROM station_days
  WHERE isfinite(precipitation) AND isfinite(latitude) AND latitude BETWEEN -90 AND 90
)
SELECT band, CAST(month(date) AS INT) AS month, count(DISTINCT station) AS stations, count(*) AS days,
  avg(precipitation) AS mean_precipitation, count(*) FILTER (WHERE precipitation > 0) / count(*) AS wet_share
FROM d GROUP BY band, month(date)"""

ELEVATION_BAND_PRECIPITATION = f"""WITH {STATION_DAYS_CTE},
d AS (
  SELECT *, CAST(floor(elevation / 500) * 500 AS INT) AS band,
    CASE WHEN isfinite(snowfall) AND snowfall >= 0 THEN snowfall END AS snow
  FROM ({_NO_NAN})
)
SELECT band, count(DISTINCT station) AS stations, count(*) AS days, avg(precipitation) AS mean_precipitation,
  count(*) FILTER (WHERE precipitation > 0) / count(*) AS wet_share, count(snow) AS snow_days,
  avg(snow) AS mean_snowfall
FROM d GROUP BY band"""

DAILY_NETWORK_SUMMARY = f"""WITH {STATION_DAYS_CTE}
SELECT date, count(*) AS stations, count(*) FILTER (WHERE precipitation > 0) AS wet_stations,
  avg(precipitation) AS mean_precipitation, max(precipitation) AS max_precipitation,
  arg_min(station, (-precipitation, station)) AS wettest_station
FROM ({_NO_NAN}) GROUP BY date"""

MONTHLY_ANOMALY = f"""WITH {STATION_DAYS_CTE},
m AS (
  SELECT station, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, count(*) AS days,
    sum(precipitation) AS total
  FROM ({_NO_NAN}) GROUP BY station, year(date), month(date) HAVING count(*) >= 20
)
SELECT station, year, month, total, avg(total) OVER w AS normal, total - avg(total) OVER w AS anomaly,
  count(*) OVER w AS years_in_normal
FROM m WINDOW w AS (PARTITION BY station, month)"""

SNOW_SEASON_TOTALS = f"""WITH {STATION_DAYS_CTE}
SELECT station, CAST(year(date) - CASE WHEN month(date) < 7 THEN 1 ELSE 0 END AS INT) AS season,
  count(*) AS days_reported, count(*) FILTER (WHERE snowfall > 0) AS snow_days, sum(snowfall) AS total_snowfall,
  min(date) FILTER (WHERE snowfall > 0) AS first_snow, max(date) FILTER (WHERE snowfall > 0) AS last_snow
FROM station_days WHERE isfinite(snowfall) AND snowfall >= 0 GROUP BY ALL"""

GRID_CELL_DAILY_PRECIPITATION = f"""WITH {STATION_DAYS_CTE}
SELECT CAST(floor(latitude) AS INT) AS cell_lat, CAST(floor(longitude) AS INT) AS cell_lon, date,
  count(*) AS stations, avg(precipitation) AS mean_precipitation, max(precipitation) AS max_precipitation
FROM station_days
WHERE isfinite(precipitation) AND isfinite(latitude) AND isfinite(longitude) AND latitude BETWEEN -90 AND 90
  AND longitude BETWEEN -180 AND 180
GROUP BY ALL"""

PRECIPITATION_HISTOGRAM = f"""WITH {STATION_DAYS_CTE},
d AS (
  SELECT s.country_code,
    CASE WHEN precipitation >= 100 THEN 100 WHEN precipitation >= 50 THEN 50 WHEN precipitation >= 20 THEN 20
      WHEN precipitation >= 10 THEN 10 WHEN precipitation >= 5 THEN 5 WHEN precipitation >= 2.5 THEN 2.5
      WHEN precipitation >= 1 THEN 1 ELSE 0 END::DOUBLE AS bin_low
  FROM station_days sd LEFT JOIN stations s ON sd.station = s.station
  WHERE isfinite(precipitation) AND precipitation > 0
)
SELECT country_code, bin_low,
  CASE bin_low WHEN 0 THEN 1 WHEN 1 THEN 2.5 WHEN 2.5 THEN 5 WHEN 5 THEN 10 WHEN 10 THEN 20 WHEN 20 THEN 50
    WHEN 50 THEN 100 END::DOUBLE AS bin_high,
  count(*) AS days
FROM d GROUP BY country_code, bin_low"""

WETTEST_DAYS_TOP10 = f"""WITH {STATION_DAYS_CTE},
d AS (
  SELECT s.country_code, sd.station, sd.date, sd.precipitation,
    row_number() OVER (PARTITION BY s.country_code ORDER BY sd.precipitation DESC, sd.station, sd.date) AS rank
  FROM ({_NO_NAN}) sd JOIN stations s ON sd.station = s.station
)
SELECT country_code, CAST(rank AS INT) AS rank, station, date, precipitation FROM d WHERE rank <= 10"""

STATION_DIMENSION = f"""WITH {STATION_DAYS_CTE},
o AS (SELECT station, min(date) AS first_date, max(date) AS last_date, count(*) AS observed_days
  FROM station_days GROUP BY station)
SELECT s.station, trim(s.name, ' ') AS name, s.latitude, s.longitude,
  CASE WHEN s.elevation <> -999.9 THEN s.elevation END AS elevation, s.country_code, c.name AS country_name,
  s.state, s.wmo_id, s.network_flag, o.first_date, o.last_date, coalesce(o.observed_days, 0) AS observed_days
FROM stations s LEFT JOIN countries c ON s.country_code = c.code LEFT JOIN o ON s.station = o.station"""
