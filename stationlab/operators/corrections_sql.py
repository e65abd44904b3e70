"""Independent SQL (DuckDB dialect) for corrections in force and their merge."""

from stationlab.operators.station_day_sql import STATION_DAYS_CTE

EFFECTIVE_CORRECTIONS_CTE = """effective AS (
  SELECT station, date, element, action, CASE WHEN action <> 'delete' THEN value END AS value, update_id,
    received_at, n - 1 AS superseded
  FROM (
    SELECT *, row_number() OVER (PARTITION BY station, date, element ORDER BY received_at DESC, update_id DESC) AS rn,
      count(*) OVER (PARTITION BY station, date, element) AS n
    FROM (
      SELECT update_id, station, date, upper(trim(element, ' ')) AS element, value, action, received_at
      FROM (SELECT DISTINCT ON (update_id) * FROM observation_updates)
    )
    WHERE element IN ('PRCP', 'SNOW', 'SNWD') AND NOT (action = 'upsert' AND (value IS NULL OR value < 0))
  ) WHERE rn = 1
)"""

EFFECTIVE_CORRECTIONS = f"WITH {EFFECTIVE_CORRECTIONS_CTE} SELECT * FROM effective"


def _applies(p: str) -> str:
    return f"({p}_t IS NOT NULL AND (NOT present OR {p}_t > received_at))"


APPLY_OBSERVATION_UPDATES = f"""WITH {STATION_DAYS_CTE}, {EFFECTIVE_CORRECTIONS_CTE},
piv AS (
  SELECT station AS c_station, date AS c_date,
    max(received_at) FILTER (WHERE element = 'PRCP') AS p_t, max(action) FILTER (WHERE element = 'PRCP') AS p_a,
    max(value) FILTER (WHERE element = 'PRCP') AS p_v,
    max(received_at) FILTER (WHERE element = 'SNOW') AS s_t, max(action) FILTER (WHERE element = 'SNOW') AS s_a,
    max(value) FILTER (WHERE element = 'SNOW') AS s_v,
    max(received_at) FILTER (WHERE element = 'SNWD') AS d_t, max(action) FILTER (WHERE element = 'SNWD') AS d_a,
    max(value) FILTER (WHERE element = 'SNWD') AS d_v
  FROM effective GROUP BY station, date
),
j AS (
  SELECT coalesce(sd.station, c_station) AS k_station, coalesce(sd.date, c_date) AS k_date, sd.*, piv.*,
    sd.station IS NOT NULL AS present
  FROM station_days sd FULL OUTER JOIN piv ON sd.station = piv.c_station AND sd.date = piv.c_date
),
a AS (SELECT *, {_applies('p')} AS p_ap, {_applies('s')} AS s_ap, {_applies('d')} AS d_ap FROM j)
SELECT k_station AS station, k_date AS date, latitude, longitude, elevation,
  CASE WHEN p_ap THEN CASE WHEN p_a = 'upsert' THEN p_v END ELSE precipitation END AS precipitation,
  CASE WHEN s_ap THEN CASE WHEN s_a = 'upsert' THEN s_v END ELSE snowfall END AS snowfall,
  CASE WHEN d_ap THEN CASE WHEN d_a = 'upsert' THEN d_v END ELSE snow_depth END AS snow_depth,
  greatest(received_at, CASE WHEN p_ap THEN p_t END, CASE WHEN s_ap THEN s_t END, CASE WHEN d_ap THEN d_t END)
    AS received_at,
  p_ap OR s_ap OR d_ap AS corrected
FROM a
WHERE present OR (p_ap AND p_a = 'upsert') OR (s_ap AND s_a = 'upsert') OR (d_ap AND d_a = 'upsert')"""
