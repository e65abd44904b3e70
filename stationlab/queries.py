"""Named queries over a folder of landing tables.

Each function takes a Spark session and the folder holding ``observations``,
``stations``, ``countries`` and ``observation_updates`` (as
``<folder>/<table>.parquet``) and returns a DataFrame. Queries that store
layers do so in a fresh namespace of the session catalog, so runs never share
or clobber each other's tables, and return the stored rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.dates import parse_date_text
from stationlab.models import diagnostics, evaluation, forest, intervals, wetness
from stationlab.models.linear import FittedModel, regression_metrics
from stationlab.models.split import with_holdout_label
from stationlab.operators import (
    audits,
    changes,
    cleaning,
    climate,
    corrections,
    extremes,
    indices,
    percentiles,
    reconciliation,
    repair,
    sampling,
    station_day,
    trends,
)
from stationlab.operators.features import gold_features
from stationlab.plans import incremental, layers, merges
from stationlab.sources import tables
from stationlab.sources.catalog import Workspace


LINEAGE_COLUMNS = ("_ingestion_timestamp", "_source_table")


def _observations_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/{tables.OBSERVATIONS}.parquet"


def _stored_gold(spark: SparkSession, source_dir: str) -> Workspace:
    """A new namespace with the bronze, silver and gold tables of the folder's observations."""
    ws = Workspace.fresh(spark)
    layers.bronze_stage(ws, _observations_path(source_dir), layers.run_timestamp())
    layers.silver_stage(ws)
    layers.gold_stage(ws)
    return ws


def _refreshed(spark: SparkSession, source_dir: str) -> Workspace:
    ws = Workspace.fresh(spark)
    layers.full_refresh(ws, _observations_path(source_dir))
    return ws


# -- layers ------------------------------------------------------------------


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four stages in order; layer sizes and model metrics in one row."""
    ws = Workspace.fresh(spark)
    return layers.full_refresh(ws, _observations_path(source_dir))


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows stored per layer after a full refresh."""
    return layers.layer_row_counts(_refreshed(spark, source_dir))


# -- cleaning and audits -----------------------------------------------------


def clean_latest_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unique station-day table: latest received valid reading per station and day."""
    return station_day.latest_station_days(tables.observations(spark, source_dir))


def silver_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw readings failing a silver check, with the first failing check, as quarantined."""
    return layers.quarantine(Workspace.fresh(spark), tables.observations(spark, source_dir))


def recover_rejected_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined readings made usable with the registry's help, as stored."""
    ws = Workspace.fresh(spark)
    layers.quarantine(ws, tables.observations(spark, source_dir))
    return repair.store_recovered(ws, layers.QUARANTINE_TABLE, tables.stations(spark, source_dir))


def rejection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw readings per validation outcome and surplus rows of repeated raw keys."""
    return cleaning.rejection_summary(tables.observations(spark, source_dir))


def daily_totals_from_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sub-daily and repeated reports summed into one total per station and day."""
    valid = station_day.valid_readings(tables.observations(spark, source_dir))
    return station_day.daily_totals(valid)


def duplicate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw keys reported more than once and whether their copies disagree."""
    return audits.duplicate_conflicts(tables.observations(spark, source_dir))


def exact_repeat_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station, raw rows that exactly repeat another row."""
    return audits.exact_repeat_rows(tables.observations(spark, source_dir))


def date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw date texts that do not read as a date, with rows and stations."""
    return audits.date_parse_audit(tables.observations(spark, source_dir))


def station_attribute_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations whose reported position or name varies across readings."""
    return audits.station_attribute_drift(tables.observations(spark, source_dir))


def registry_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations whose reported positions or elevations disagree with the registry."""
    return audits.registry_mismatch(tables.observations(spark, source_dir), tables.stations(spark, source_dir))


def unregistered_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station ids in the readings that the registry lacks."""
    return audits.unregistered_stations(tables.observations(spark, source_dir), tables.stations(spark, source_dir))


def value_range_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, NaN, markers and impossible values per measured column."""
    return audits.value_range_audit(tables.observations(spark, source_dir))


def station_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """One canonical name per station from its readings' names."""
    return audits.station_name_variants(tables.observations(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station, how late readings reach the landing table."""
    return audits.late_arrival_report(tables.observations(spark, source_dir))


def lineage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and stations per source and ingestion run of a bronze table loaded in arrival windows."""
    ws = Workspace.fresh(spark)
    path = ws.path("bronze_increments")
    obs = tables.observations(spark, source_dir)
    incremental.run_windows(incremental.append_bronze_window, obs, path, _arrival_cutoffs(obs), layers.run_timestamp)
    return audits.lineage_audit(incremental.read_bronze_folder(spark, path))


# -- station-day analytics ---------------------------------------------------


def _station_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_day.latest_station_days(tables.observations(spark, source_dir))


def station_monthly_climatology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's typical precipitation per calendar month."""
    return climate.station_monthly_climatology(_station_days(spark, source_dir))


def station_annual_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's yearly precipitation with a completeness measure."""
    return climate.station_annual_totals(_station_days(spark, source_dir))


def country_monthly_precipitation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precipitation per country and month."""
    return climate.country_monthly_precipitation(
        _station_days(spark, source_dir), tables.stations(spark, source_dir), tables.countries(spark, source_dir)
    )


def latitude_band_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precipitation by ten-degree latitude band and calendar month."""
    return climate.latitude_band_season(_station_days(spark, source_dir))


def elevation_band_precipitation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precipitation and snowfall by 500-metre elevation band."""
    return climate.elevation_band_precipitation(_station_days(spark, source_dir))


def daily_network_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day across the network: reporting, wet and wettest station."""
    return climate.daily_network_summary(_station_days(spark, source_dir))


def monthly_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well-covered station-months against the station's monthly normal."""
    return climate.monthly_anomaly(_station_days(spark, source_dir))


def heavy_precipitation_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days above each station's own 95th percentile of wet-day amounts, per year."""
    return percentiles.heavy_precipitation_days(_station_days(spark, source_dir))


def station_precipitation_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank wet-day percentiles per station."""
    return percentiles.station_percentiles(_station_days(spark, source_dir))


def approx_precipitation_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based wet-day percentiles per station."""
    return percentiles.approx_station_percentiles(_station_days(spark, source_dir))


def approx_stations_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reporting stations per day from raw readings."""
    obs = tables.observations(spark, source_dir)
    valid = obs.select("station", parse_date_text(F.col("date")).alias("day")).where(
        F.col("station").isNotNull() & F.col("day").isNotNull()
    )
    return percentiles.approx_stations_per_day(valid)


def snow_season_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snowfall per station and July-to-June season."""
    return climate.snow_season_totals(_station_days(spark, source_dir))


def grid_cell_daily_precipitation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily precipitation on a one-degree grid."""
    return climate.grid_cell_daily_precipitation(_station_days(spark, source_dir))


def precipitation_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wet days by amount class per country."""
    return climate.precipitation_histogram(_station_days(spark, source_dir), tables.stations(spark, source_dir))


def wettest_days_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten wettest station-days of each country."""
    return climate.wettest_days_top(_station_days(spark, source_dir), tables.stations(spark, source_dir), 10)


def station_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean descriptive row per registered station."""
    return climate.station_dimension(
        tables.stations(spark, source_dir), tables.countries(spark, source_dir), _station_days(spark, source_dir)
    )


def effective_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The correction in force per station, day and element."""
    return corrections.effective_corrections(tables.observation_updates(spark, source_dir))


def apply_observation_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-days with the corrections in force merged in, month by month, in a stored table."""
    ws = Workspace.fresh(spark)
    return merges.apply_corrections_by_month(
        ws.path("station_days"),
        _station_days(spark, source_dir),
        corrections.effective_corrections(tables.observation_updates(spark, source_dir)),
    )


def annual_climate_indices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly counts of heavy, frost, ice and summer days and precipitation extremes per station."""
    return indices.annual_climate_indices(tables.observations(spark, source_dir))


def station_precipitation_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each station's precipitation has risen or fallen over the years."""
    return trends.precipitation_trends(tables.observations(spark, source_dir))


def precipitation_return_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily precipitation exceeded once in 2, 10 and 50 years at each station."""
    return extremes.return_levels(tables.observations(spark, source_dir))


def stratified_station_day_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable one-percent sample stratified by country and calendar month."""
    days = climate.with_country(_station_days(spark, source_dir), tables.stations(spark, source_dir))
    strata = days.withColumn("_month", F.month("date"))
    return sampling.stratified_sample(strata, ["country_code", "_month"], 0.01, 42).drop("_month")


# -- spatial -----------------------------------------------------------------


# -- model diagnostics and evaluations ---------------------------------------


def model_baseline_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test errors of the precipitation model beside those of simple averages."""
    return diagnostics.compare_with_baselines(_refreshed(spark, source_dir))


def station_year_forecast(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Daily precipitation that the saved model predicts for every registered station in a year."""
    model = FittedModel.load(layers.model_path(_refreshed(spark, source_dir)))
    return diagnostics.forecast_year(model, tables.stations(spark, source_dir), year)


def station_climate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations grouped by similar monthly precipitation climatology."""
    return evaluation.climate_clusters(climate.station_monthly_climatology(_station_days(spark, source_dir)))


# -- incremental loads, change logs and exports -------------------------------

# Arrival cutoffs for the incremental queries: every tenth year, then the end of the feed.
DECADE_CUTOFFS = ("2000-01-01", "2010-01-01", "2020-01-01")


def _arrival_cutoffs(observations: DataFrame) -> list[int]:
    """The decade cutoffs before the last arrival, and that arrival, as microseconds in UTC."""
    last = observations.agg(F.max(F.unix_micros("received_at"))).first()[0]
    cuts = [incremental.as_micros(datetime.fromisoformat(c)) for c in DECADE_CUTOFFS]
    return cuts if last is None else [c for c in cuts if c < last] + [last]


def incremental_bronze_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze built by appending arrival windows; the last window is rerun and adds nothing."""
    ws = Workspace.fresh(spark)
    path = ws.path("bronze_increments")
    obs = tables.observations(spark, source_dir)
    cutoffs = _arrival_cutoffs(obs)
    incremental.run_windows(incremental.append_bronze_window, obs, path, cutoffs, layers.run_timestamp)
    incremental.append_bronze_window(obs, path, cutoffs[-2] if len(cutoffs) > 1 else None, cutoffs[-1], layers.run_timestamp())
    return incremental.read_bronze_folder(spark, path)


def bronze_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings lost, doubled or altered on their way into incrementally appended bronze, by month."""
    ws = Workspace.fresh(spark)
    path = ws.path("bronze_increments")
    obs = tables.observations(spark, source_dir)
    incremental.run_windows(incremental.append_bronze_window, obs, path, _arrival_cutoffs(obs), layers.run_timestamp)
    return reconciliation.reconcile_by_month(obs, incremental.read_bronze_folder(spark, path))


def incremental_station_day_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unique station-day table kept current by merging arrival windows."""
    ws = Workspace.fresh(spark)
    path = ws.path("station_day_store")
    obs = tables.observations(spark, source_dir)
    cutoffs = _arrival_cutoffs(obs)
    incremental.run_windows(incremental.merge_station_day_window, obs, path, cutoffs, layers.run_timestamp)
    return incremental.read_station_day_store(spark, path)


# The change-log query reports what the feed changed during 2021.
CHANGES_FROM, CHANGES_TO = "2021-01-01", "2022-01-01"


def station_day_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-days inserted or changed by readings received between two times."""
    t1 = datetime.fromisoformat(CHANGES_FROM).replace(tzinfo=timezone.utc)
    t2 = datetime.fromisoformat(CHANGES_TO).replace(tzinfo=timezone.utc)
    return changes.changes_between(tables.observations(spark, source_dir), t1, t2)


def model_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intercept and coefficients of the precipitation model a full refresh fits."""
    ws = _refreshed(spark, source_dir)
    return layers.model_coefficients(FittedModel.load(layers.model_path(ws)))
