"""Independent SQL (DuckDB dialect) for station neighbourhoods, by brute force over all pairs."""

from stationlab.operators.series_sql import COVERAGE_GAPS_CTE
from stationlab.operators.station_day_sql import STATION_DAYS_CTE


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return (
        f"2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({lat_b} - {lat_a}) / 2), 2) "
        f"+ cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"
    )


POSITIONS_CTE = """positions AS (
  SELECT station, latitude, longitude FROM stations
  WHERE isfinite(latitude) AND latitude BETWEEN -90 AND 90 AND isfinite(longitude)
)"""

ALL_PAIRS_CTE = f"""all_pairs AS (
  SELECT a.station, b.station AS neighbor,
    {great_circle_km('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
  FROM positions a JOIN positions b ON a.station <> b.station
)"""

NEAREST_STATIONS = f"""WITH {POSITIONS_CTE}, {ALL_PAIRS_CTE}
SELECT station, CAST(rank AS INT) AS rank, neighbor, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance_km, neighbor) AS rank FROM all_pairs
) WHERE rank <= 5"""

NEIGHBOR_PRECIPITATION_CORRELATION = f"""WITH {STATION_DAYS_CTE}, {POSITIONS_CTE}, {ALL_PAIRS_CTE},
pairs AS (SELECT station AS station_a, neighbor AS station_b, distance_km FROM all_pairs
  WHERE station < neighbor AND distance_km < 50),
daily AS (SELECT station, date, precipitation FROM station_days WHERE isfinite(precipitation)),
common AS (
  SELECT p.station_a, p.station_b, p.distance_km, a.precipitation AS pa, b.precipitation AS pb
  FROM pairs p JOIN daily a ON a.station = p.station_a JOIN daily b ON b.station = p.station_b AND b.date = a.date
)
SELECT station_a, station_b, any_value(distance_km) AS distance_km, count(*) AS common_days,
  CASE WHEN stddev_pop(pa) > 0 AND stddev_pop(pb) > 0 THEN corr(pa, pb) END AS correlation
FROM common GROUP BY station_a, station_b HAVING count(*) >= 365"""

NEIGHBOR_GAP_FILL = f"""WITH {STATION_DAYS_CTE}, {COVERAGE_GAPS_CTE}, {POSITIONS_CTE}, {ALL_PAIRS_CTE},
missing AS (
  SELECT station, CAST(unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY)) AS DATE) AS date
  FROM gaps WHERE station IN (SELECT station FROM positions)
),
cand AS (
  SELECT m.station, m.date, p.neighbor AS donor, p.distance_km, sd.precipitation
  FROM missing m JOIN all_pairs p ON p.station = m.station AND p.distance_km <= 100
  JOIN station_days sd ON sd.station = p.neighbor AND sd.date = m.date
  WHERE isfinite(sd.precipitation)
),
taken AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY distance_km, donor) AS rn FROM cand
  ) WHERE rn <= 3
)
SELECT station, date,
  CASE WHEN count(*) FILTER (WHERE distance_km = 0) > 0 THEN avg(precipitation) FILTER (WHERE distance_km = 0)
    ELSE sum((1.0 / (distance_km * distance_km)) * precipitation) / sum(1.0 / (distance_km * distance_km)) END AS imputed,
  CAST(count(*) AS INT) AS donors
FROM taken GROUP BY station, date"""
