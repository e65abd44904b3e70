"""Independent SQL (DuckDB dialect) for profiles of the gold features."""

from stationlab.models.least_squares_sql import coefficients_ctes, prediction
from stationlab.operators.station_day_sql import GOLD_SELECT, SILVER_ROWS_CTE

PROFILED = (
    "latitude",
    "longitude",
    "elevation",
    "elevation_km",
    "absolute_latitude",
    "year",
    "month",
    "day_of_year",
    "month_sin",
    "month_cos",
    "day_of_year_sin",
    "day_of_year_cos",
    "precipitation",
)

_GOLD = f"WITH {SILVER_ROWS_CTE}, gold AS ({GOLD_SELECT})"


def _finite(c: str) -> str:
    return f"isfinite(CAST({c} AS DOUBLE))"


FEATURE_SUMMARY = _GOLD + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, count(*) FILTER (WHERE {_finite(c)}) AS rows,
  avg({c}) FILTER (WHERE {_finite(c)}) AS mean, stddev_samp({c}) FILTER (WHERE {_finite(c)}) AS stddev,
  CAST(min({c}) FILTER (WHERE {_finite(c)}) AS DOUBLE) AS min, CAST(max({c}) FILTER (WHERE {_finite(c)}) AS DOUBLE) AS max,
  count(*) FILTER (WHERE {c} IS NULL OR NOT {_finite(c)}) AS nonfinite FROM gold"""
    for c in PROFILED
)

_KEPT = " AND ".join(_finite(c) for c in PROFILED)

FEATURE_CORRELATION_MATRIX = (
    _GOLD
    + f", kept AS (SELECT * FROM gold WHERE {_KEPT})\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, corr_value AS correlation,
  coalesce(abs(corr_value) >= 1 - 1e-9, false) AS collinear FROM (
  SELECT CASE WHEN count(*) >= 2 AND stddev_pop({a}) > 0 AND stddev_pop({b}) > 0
    THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS corr_value FROM kept)"""
        for a in PROFILED
        for b in PROFILED
    )
)

EXPORT_GOLD_PARTITIONED = _GOLD + "\nSELECT year, month, count(*) AS rows FROM gold GROUP BY year, month"

_FEATURES = PROFILED[:-1]

LAYER_ROW_COUNTS = (
    _GOLD
    + """,
split AS (
  SELECT *, CAST(('0x' || substr(md5('42|' || station || '|' || CAST(date AS VARCHAR)), 1, 8)) AS BIGINT) % 10000
    AS bucket FROM gold
)
SELECT 'bronze' AS layer, (SELECT count(*) FROM observations) AS rows
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold', (SELECT count(*) FROM gold)
UNION ALL SELECT 'predictions', (SELECT count(*) FROM split WHERE bucket >= 8000 AND """
    + " AND ".join(_finite(c) for c in PROFILED)
    + ")"
)

# -- least-squares fits -------------------------------------------------------

_USABLE = " AND ".join(_finite(c) for c in PROFILED)
_BUCKET = "CAST(('0x' || substr(md5('42|' || station || '|' || CAST(date AS VARCHAR)), 1, 8)) AS BIGINT) % 10000"
_STATION_BUCKET = "CAST(('0x' || substr(md5('42|' || station), 1, 8)) AS BIGINT) % 10000"


_FITTED_COLUMNS = list(_FEATURES)


def _fit(train_where: str, source: str = "usable") -> str:
    return (
        f", usable AS (SELECT *, 1 AS g, {_BUCKET} AS bucket, {_STATION_BUCKET} AS station_bucket FROM gold WHERE {_USABLE}),\n"
        f"train AS (SELECT * FROM {source} WHERE {train_where}),\n"
        + coefficients_ctes("train", _FITTED_COLUMNS, "precipitation")
    )

_PREDICTIONS = _GOLD + _fit("bucket < 8000") + f""",
predictions AS (
  SELECT u.*, u.precipitation AS actual_precipitation, {prediction(_FEATURES)} AS predicted_precipitation
  FROM usable u JOIN coefs c ON c.g = u.g WHERE u.bucket >= 8000
)"""

_METRICS = """SELECT count(*) AS rows, sqrt(avg(pow(actual_precipitation - predicted_precipitation, 2))) AS rmse,
  avg(abs(actual_precipitation - predicted_precipitation)) AS mae,
  CASE WHEN var_pop(actual_precipitation) > 0 THEN 1 - avg(pow(actual_precipitation - predicted_precipitation, 2))
    / var_pop(actual_precipitation) END AS r2
FROM predictions"""

MODEL_METRICS = _PREDICTIONS + "\n" + _METRICS
METRIC_RMSE = _PREDICTIONS + "\nSELECT rows, rmse FROM (" + _METRICS + ")"
METRIC_MAE = _PREDICTIONS + "\nSELECT rows, mae FROM (" + _METRICS + ")"
METRIC_R2 = _PREDICTIONS + "\nSELECT rows, r2 FROM (" + _METRICS + ")"

RESIDUALS_BY_STATION = _PREDICTIONS + """
SELECT station, count(*) AS rows, avg(actual_precipitation - predicted_precipitation) AS mean_error,
  sqrt(avg(pow(actual_precipitation - predicted_precipitation, 2))) AS rmse,
  avg(abs(actual_precipitation - predicted_precipitation)) AS mae
FROM predictions GROUP BY station"""

RESIDUALS_BY_MONTH = _PREDICTIONS + """
SELECT month, count(*) AS rows, avg(actual_precipitation) AS mean_actual, avg(predicted_precipitation) AS mean_predicted,
  avg(actual_precipitation - predicted_precipitation) AS mean_error,
  sqrt(avg(pow(actual_precipitation - predicted_precipitation, 2))) AS rmse
FROM predictions GROUP BY month"""

SCORE_WITH_SAVED_MODEL = (
    _GOLD
    + _fit("bucket < 8000")
    + f"""
SELECT station, date, {prediction(_FEATURES)} AS predicted_precipitation
FROM gold JOIN coefs c ON c.g = 1
WHERE """
    + " AND ".join(_finite(c) for c in _FEATURES)
)

SCORE_HOLDOUT = _PREDICTIONS + """
SELECT station, date, latitude, longitude, elevation, elevation_km, absolute_latitude, year, month, day_of_year,
  month_sin, month_cos, day_of_year_sin, day_of_year_cos, precipitation, predicted_precipitation
FROM predictions"""

TIME_HOLDOUT_MODEL = (
    _GOLD
    + _fit("year <= 2018")
    + f"""
SELECT station, date, year, precipitation AS actual_precipitation, {prediction(_FEATURES)} AS predicted_precipitation
FROM usable u JOIN coefs c ON c.g = u.g WHERE u.year > 2018"""
)

# Test stations: the round(0.2 * n) stations with the smallest md5('42|' || station) scores, ties by id.
_TEST_STATIONS = """test_stations AS (
  SELECT station FROM (
    SELECT station, row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42|' || station), 1, 8)) AS BIGINT), station)
      AS r, count(*) OVER () AS n
    FROM (SELECT DISTINCT station FROM gold)
  ) WHERE r <= round(n * 0.2)
)"""

STATION_HOLDOUT_MODEL = (
    _GOLD
    + ",\n"
    + _TEST_STATIONS
    + _fit("station NOT IN (SELECT station FROM test_stations)")
    + f"""
SELECT station, date, precipitation AS actual_precipitation, {prediction(_FEATURES)} AS predicted_precipitation
FROM usable u JOIN coefs c ON c.g = u.g WHERE u.station IN (SELECT station FROM test_stations)"""
)

_SEASONAL = ("year", "month_sin", "month_cos", "day_of_year_sin", "day_of_year_cos")
_SEASONAL_KEPT = " AND ".join(_finite(c) for c in _SEASONAL + ("precipitation",))

PER_STATION_SEASONAL_MODELS = (
    _GOLD
    + f""",
kept AS (SELECT * FROM gold WHERE {_SEASONAL_KEPT}),
long_kept AS (SELECT k.*, k.station AS g FROM kept k WHERE station IN (
  SELECT station FROM kept GROUP BY station HAVING count(*) >= 730)),
"""
    + coefficients_ctes("long_kept", list(_SEASONAL), "precipitation")
    + f"""
SELECT k.station, k.date, k.precipitation AS actual_precipitation, {prediction(_SEASONAL)} AS fitted_precipitation
FROM long_kept k JOIN coefs c ON c.g = k.g"""
)

_FOLD = "CAST(('0x' || substr(md5('42|' || station || '|' || CAST(date AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 % 5"

CROSS_VALIDATED_MODEL = (
    _GOLD
    + f""",
usable AS (SELECT *, {_FOLD} AS fold FROM gold WHERE {_USABLE}),
folds AS (SELECT DISTINCT fold AS g FROM usable),
complement AS (SELECT f.g, u.* FROM folds f JOIN usable u ON u.fold <> f.g),
"""
    + coefficients_ctes("complement", _FITTED_COLUMNS, "precipitation")
    + f""",
scored AS (SELECT u.fold, u.precipitation AS y, {prediction(_FEATURES)} AS pred
  FROM usable u JOIN coefs c ON c.g = u.fold),
per AS (
  SELECT CAST(fold AS VARCHAR) AS fold, count(*) AS test_rows, sqrt(avg(pow(y - pred, 2))) AS rmse,
    avg(abs(y - pred)) AS mae, CASE WHEN var_pop(y) > 0 THEN 1 - avg(pow(y - pred, 2)) / var_pop(y) END AS r2
  FROM scored GROUP BY fold
  UNION ALL
  SELECT 'pooled', count(*), sqrt(avg(pow(y - pred, 2))), avg(abs(y - pred)),
    CASE WHEN var_pop(y) > 0 THEN 1 - avg(pow(y - pred, 2)) / var_pop(y) END FROM scored
),
train_rows AS (
  SELECT CAST(g AS VARCHAR) AS fold, (SELECT count(*) FROM usable) - (SELECT count(*) FROM usable u WHERE u.fold = g)
    AS train_rows FROM folds
  UNION ALL SELECT 'pooled', (SELECT count(*) FROM usable)
)
SELECT per.fold, train_rows, test_rows, rmse, mae, r2 FROM per JOIN train_rows USING (fold)"""
)

FULL_REFRESH = (
    _PREDICTIONS
    + """,
m AS ("""
    + _METRICS
    + """)
SELECT (SELECT count(*) FROM observations) AS bronze_rows, (SELECT count(*) FROM silver) AS silver_rows,
  (SELECT count(*) FROM gold) AS gold_rows, m.rows AS prediction_rows, m.rmse, m.mae, m.r2
FROM m"""
)

_ERRORS = """count(p) AS scored_rows, avg(a - p) AS mean_error, sqrt(avg(pow(a - p, 2))) AS rmse, avg(abs(a - p)) AS mae,
  CASE WHEN min(a) < max(a) THEN 1 - avg(pow(a - p, 2)) / var_pop(a) END AS r2"""

REFRESH_DIAGNOSTICS = _PREDICTIONS + """,
slices AS (
  SELECT station, year, month, 1 AS g, NULL::DOUBLE AS a, NULL::DOUBLE AS p FROM gold
  UNION ALL SELECT station, year, month, 0, actual_precipitation, predicted_precipitation FROM predictions
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{scope}' AS scope, CAST({value} AS VARCHAR) AS value, CAST(sum(g) AS BIGINT) AS gold_rows, {_ERRORS} FROM slices GROUP BY 1, 2"
    for scope, value in (("all", "'all'"), ("station", "station"), ("year", "year"), ("month", "month"))
)

BASELINE_COMPARISON = _PREDICTIONS + """,
guesses AS (
  SELECT actual_precipitation AS a, predicted_precipitation AS model,
    (SELECT avg(precipitation) FROM train) AS overall_mean,
    (SELECT avg(precipitation) FROM train t WHERE t.month = p.month) AS by_month,
    (SELECT avg(precipitation) FROM train t WHERE t.month = p.month AND t.station = p.station) AS by_station
  FROM predictions p
),
filled AS (
  SELECT a, model, overall_mean, coalesce(by_month, overall_mean) AS month_mean,
    coalesce(by_station, by_month, overall_mean) AS station_month_mean
  FROM guesses
),
methods AS (UNPIVOT filled ON model, overall_mean, month_mean, station_month_mean INTO NAME method VALUE p),
errors AS (SELECT method, count(*) AS rows, avg(pow(a - p, 2)) AS mse, avg(abs(a - p)) AS mae FROM methods GROUP BY method)
SELECT method, rows, sqrt(mse) AS rmse, mae,
  CASE WHEN base > 0 THEN 1 - mse / base END AS skill
FROM errors, (SELECT mse AS base FROM errors WHERE method = 'overall_mean')"""

STATION_YEAR_FORECAST = (
    _GOLD
    + _fit("bucket < 8000")
    + f""",
days AS (
  SELECT station, CAST(d AS DATE) AS date, latitude, longitude, elevation
  FROM stations, range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d)
  WHERE latitude BETWEEN -90 AND 90 AND isfinite(longitude) AND elevation > -500 AND elevation < 9000
),
features AS ({GOLD_SELECT.replace("precipitation\nFROM silver", "0 AS g FROM days")})
SELECT station, date, {prediction(_FEATURES)} AS predicted_precipitation FROM features, coefs c"""
)
