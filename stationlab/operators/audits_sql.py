"""Independent SQL (DuckDB dialect) for the raw-reading audits."""

from stationlab.operators.station_day_sql import parsed_date

DUPLICATE_CONFLICTS = """WITH per_row AS (
  SELECT station, date, precipitation, count(*) AS copies
  FROM observations GROUP BY station, date, latitude, longitude, elevation, name, precipitation, snowfall
)
SELECT station, date, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
  count(DISTINCT precipitation) AS precipitation_values, min(precipitation) AS min_precipitation,
  max(precipitation) AS max_precipitation, count(*) > 1 AS conflicting
FROM per_row GROUP BY station, date HAVING sum(copies) >= 2"""

EXACT_REPEAT_ROWS = """WITH per_row AS (
  SELECT station, count(*) AS copies FROM observations
  GROUP BY station, date, latitude, longitude, elevation, name, precipitation, snowfall, tmax, tmin,
    snow_depth, qflag, received_at
)
SELECT station, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows, sum(copies)::BIGINT - count(*) AS surplus
FROM per_row GROUP BY station HAVING sum(copies) > count(*)"""

DATE_PARSE_AUDIT = f"""SELECT date AS value, count(*) AS rows, count(DISTINCT station) AS stations
FROM observations WHERE ({parsed_date('date')}) IS NULL GROUP BY date"""

STATION_ATTRIBUTE_DRIFT = """WITH obs AS (SELECT * FROM observations WHERE station IS NOT NULL),
triples AS (
  SELECT station, latitude, longitude, elevation, min(received_at) AS first_received
  FROM obs GROUP BY station, latitude, longitude, elevation
),
origin AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY first_received, latitude NULLS FIRST,
      longitude NULLS FIRST, elevation NULLS FIRST) AS rn FROM triples
  ) WHERE rn = 1
),
pos AS (
  SELECT station, count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND elevation IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(elevation)) AS positions
  FROM triples GROUP BY station
),
changes AS (
  SELECT t.station, min(t.first_received) AS first_change FROM triples t JOIN origin o USING (station)
  WHERE NOT (t.latitude IS NOT DISTINCT FROM o.latitude AND t.longitude IS NOT DISTINCT FROM o.longitude
    AND t.elevation IS NOT DISTINCT FROM o.elevation)
  GROUP BY t.station
),
names AS (
  SELECT station, count(DISTINCT nfc_normalize(upper(trim(name, ' ')))) AS names, count(DISTINCT name) AS raw_names
  FROM obs WHERE name IS NOT NULL GROUP BY station
)
SELECT pos.station, positions, coalesce(names, 0) AS names, coalesce(raw_names, 0) AS raw_names, first_change
FROM pos LEFT JOIN names USING (station) LEFT JOIN changes USING (station)
WHERE positions > 1 OR coalesce(names, 0) > 1"""

REGISTRY_MISMATCH = """WITH r AS (
  SELECT o.station, o.latitude, o.longitude, o.elevation, s.latitude AS reg_lat, s.longitude AS reg_lon,
    s.elevation AS reg_elev
  FROM observations o JOIN stations s ON o.station = s.station
  WHERE o.latitude IS NOT NULL AND NOT isnan(o.latitude) AND isfinite(o.latitude) AND o.latitude BETWEEN -90 AND 90
    AND o.longitude IS NOT NULL AND isfinite(o.longitude)
)
SELECT station, count(*) AS rows,
  count(*) FILTER (WHERE abs(latitude - reg_lat) > 0.001 OR abs(longitude - reg_lon) > 0.001) AS mismatched_rows,
  max(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(reg_lat - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(reg_lat)) * pow(sin(radians(reg_lon - longitude) / 2), 2))))) AS max_distance_km,
  count(*) FILTER (WHERE elevation IS NOT NULL AND NOT isnan(elevation) AND reg_elev IS NOT NULL
    AND reg_elev <> -999.9 AND abs(elevation - reg_elev) > 1) AS elevation_rows
FROM r GROUP BY station
HAVING mismatched_rows > 0 OR elevation_rows > 0"""

UNREGISTERED_STATIONS = """SELECT o.station, count(*) AS rows, min(received_at) AS first_received,
  max(received_at) AS last_received
FROM observations o WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station = o.station)
GROUP BY o.station"""

VALUE_RANGE_AUDIT = """WITH spec(column_name, marker) AS (
  VALUES ('latitude', NULL), ('longitude', NULL), ('elevation', -999.9), ('precipitation', -9999.0),
    ('snowfall', -9999.0)
),
v AS (
  SELECT 'latitude' AS column_name, latitude AS x FROM observations
  UNION ALL SELECT 'longitude', longitude FROM observations
  UNION ALL SELECT 'elevation', elevation FROM observations
  UNION ALL SELECT 'precipitation', precipitation FROM observations
  UNION ALL SELECT 'snowfall', snowfall FROM observations
),
c AS (
  SELECT v.column_name,
    CASE
      WHEN x IS NULL THEN 'null'
      WHEN isnan(x) THEN 'nan'
      WHEN x = spec.marker THEN 'marker'
      WHEN isfinite(x) AND (
        (v.column_name = 'latitude' AND (x < -90 OR x > 90))
        OR (v.column_name = 'longitude' AND (x < -180 OR x > 180))
        OR (v.column_name = 'elevation' AND (x <= -500 OR x >= 9000))
        OR (v.column_name IN ('precipitation', 'snowfall') AND x < 0)) THEN 'out_of_range'
    END AS issue
  FROM v JOIN spec USING (column_name)
),
grid AS (
  SELECT column_name, issue FROM spec, (VALUES ('null'), ('nan'), ('marker'), ('out_of_range')) i(issue)
)
SELECT grid.column_name, grid.issue, count(c.issue) AS rows
FROM grid LEFT JOIN c ON grid.column_name = c.column_name AND grid.issue = c.issue
GROUP BY grid.column_name, grid.issue"""

STATION_NAME_VARIANTS = """WITH per_name AS (
  SELECT station, name, count(*) AS n,
    upper(trim(regexp_replace(nfc_normalize(name), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ')) AS norm
  FROM observations WHERE station IS NOT NULL AND name IS NOT NULL GROUP BY station, name
),
per_norm AS (SELECT station, norm, sum(n) AS n FROM per_name GROUP BY station, norm),
canonical AS (
  SELECT station, norm AS canonical_name FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY n DESC, norm) AS rn FROM per_norm
  ) WHERE rn = 1
)
SELECT p.station, c.canonical_name, count(*) AS variants,
  sum(CASE WHEN p.name <> c.canonical_name THEN n ELSE 0 END)::BIGINT AS rows_not_canonical
FROM per_name p JOIN canonical c USING (station) GROUP BY p.station, c.canonical_name"""

LATE_ARRIVAL_REPORT = f"""WITH r AS (
  SELECT station, (epoch(received_at) - (CAST(({parsed_date('date')}) AS DATE) - DATE '1970-01-01' + 1) * 86400.0)
    / 86400.0 AS lag
  FROM observations WHERE station IS NOT NULL AND ({parsed_date('date')}) IS NOT NULL
)
SELECT station, count(*) AS rows, count(*) FILTER (WHERE lag > 2) AS late_rows,
  count(*) FILTER (WHERE lag > 30) AS very_late_rows, max(lag) AS max_lag_days,
  count(*) FILTER (WHERE lag > 2) / count(*) AS late_share
FROM r GROUP BY station"""
