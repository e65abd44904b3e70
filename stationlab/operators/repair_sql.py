"""Independent SQL (DuckDB dialect) for the recovery of quarantined readings."""

from stationlab.operators.station_day_sql import REJECTION_REASON, parsed_date

_OTHER_FORMS = r"""coalesce(
    CASE WHEN regexp_full_match(trim(date, ' '), '\d{8}') THEN try_strptime(trim(date, ' '), '%Y%m%d') END,
    CASE WHEN regexp_full_match(trim(date, ' '), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(date, ' '), '%d/%m/%Y') END
  )"""

RECOVERED_READINGS = f"""WITH rejected AS (SELECT * FROM observations WHERE ({REJECTION_REASON}) IS NOT NULL),
checked AS (
  SELECT r.*, {parsed_date('r.date')} AS as_sent, CAST({_OTHER_FORMS.replace('date,', 'r.date,')} AS DATE) AS other,
    s.latitude AS lat, s.longitude AS lon, s.elevation AS ele,
    r.elevation IS NULL OR NOT (r.elevation > -500 AND r.elevation < 9000) AS bad_elevation
  FROM rejected r LEFT JOIN stations s ON s.station = r.station
),
repaired AS (
  SELECT station, coalesce(as_sent, other) AS date, coalesce(latitude, lat) AS latitude,
    coalesce(longitude, lon) AS longitude, CASE WHEN bad_elevation THEN ele ELSE elevation END AS elevation, name,
    precipitation, snowfall, received_at, as_sent IS NULL AS date_repaired,
    latitude IS NULL OR longitude IS NULL AS position_repaired, bad_elevation AS elevation_repaired
  FROM checked
)
SELECT * FROM repaired
WHERE station IS NOT NULL AND date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND elevation > -500 AND elevation < 9000 AND precipitation >= 0"""
