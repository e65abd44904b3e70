"""Independent SQL (DuckDB dialect) for the station-day change log between two arrival times."""

from stationlab.operators.station_day_sql import station_days_cte


def station_day_changes(t1: str, t2: str) -> str:
    """Changes between the tables as of ``t1`` and ``t2`` (UTC timestamps as 'YYYY-MM-DD HH:MM:SS')."""
    compared = ("latitude", "longitude", "elevation", "precipitation", "snowfall", "snow_depth", "qflag")
    same = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in compared)
    return f"""WITH obs_a AS (SELECT * FROM observations WHERE received_at <= TIMESTAMPTZ '{t1}+00'),
obs_b AS (SELECT * FROM observations WHERE received_at <= TIMESTAMPTZ '{t2}+00'),
{station_days_cte('obs_a', 'sd_a')}, {station_days_cte('obs_b', 'sd_b')}
SELECT b.station, b.date, CASE WHEN a.station IS NULL THEN 'insert' ELSE 'update' END AS change,
  a.precipitation AS old_precipitation, b.precipitation AS new_precipitation, b.received_at
FROM sd_b b LEFT JOIN sd_a a ON a.station = b.station AND a.date = b.date
WHERE a.station IS NULL OR NOT ({same})"""


STATION_DAY_CHANGES = station_day_changes("2021-01-01 00:00:00", "2022-01-01 00:00:00")
