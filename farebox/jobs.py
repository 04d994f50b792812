"""Job entry points over a folder of trip tables.

Every function takes a SparkSession and the folder holding ``raw_trips``,
``taxi_zones`` and ``landing_files`` as Parquet, runs one job, and returns its
result as a DataFrame. Jobs that publish tables write them into a fresh
folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import minutes_between
from farebox.plans import audits, checks, demand, history, marts, reports, revenue, staging, summaries
from farebox.schemas import LOADED_AT, SOURCE_FILE
from farebox.session import apply_job_settings, checkpoint_root, materialize, new_work_dir, read_raw, read_zone_table
from farebox.sources import landing
from farebox.sources.versions import publish, read_table

AS_OF = "2026-04-20 00:00:00"


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    apply_job_settings(spark)
    return read_raw(spark, f"{tables}/raw_trips.parquet")


def _zones(spark: SparkSession, tables: str) -> DataFrame:
    return read_zone_table(spark, f"{tables}/taxi_zones.parquet")


def staged_trips(spark: SparkSession, tables: str, measures: Sequence[str] | None = None) -> DataFrame:
    """Staging built from the folder's raw trips and zones (lazy), whole or with only the
    named measures."""
    return staging.build_staging_trips(_raw(spark, tables), _zones(spark, tables), measures=measures)


def _daily(spark: SparkSession, tables: str) -> DataFrame:
    return marts.daily_summary(staged_trips(spark, tables, marts.DAILY_MEASURES))


def _hourly(spark: SparkSession, tables: str) -> DataFrame:
    return marts.hourly_patterns(staged_trips(spark, tables, marts.HOURLY_MEASURES))


def _zone_activity(spark: SparkSession, tables: str) -> DataFrame:
    return marts.zone_analysis(staged_trips(spark, tables, marts.ZONE_MEASURES))


def _latest(spark: SparkSession, tables: str) -> DataFrame:
    return staging.dedup_latest_trips(_raw(spark, tables))


def _trip_keys(spark: SparkSession, tables: str) -> DataFrame:
    return staging.distinct_trips(_raw(spark, tables))


# -- staging steps -----------------------------------------------------------

def valid_trip_filter(spark: SparkSession, tables: str) -> DataFrame:
    from farebox.operators.validity import valid_trips

    return valid_trips(_raw(spark, tables))


def quarantine_invalid_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the rejected rows to a quarantine table and returns it."""
    path = new_work_dir(spark, "quarantine")
    audits.quarantine_invalid_trips(_raw(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedup_latest_trips(spark: SparkSession, tables: str) -> DataFrame:
    return _latest(spark, tables)


def trip_surrogate_key(spark: SparkSession, tables: str) -> DataFrame:
    return staging.trip_surrogate_key(_trip_keys(spark, tables))


def trip_measures(spark: SparkSession, tables: str) -> DataFrame:
    return staging.trip_measures(_latest(spark, tables))


def trip_time_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    return staging.trip_time_dimensions(_trip_keys(spark, tables))


def trip_categories(spark: SparkSession, tables: str) -> DataFrame:
    return staging.trip_categories(_latest(spark, tables))


def enrich_zones(spark: SparkSession, tables: str) -> DataFrame:
    return staging.enrich_zones_of_trips(_trip_keys(spark, tables), _zones(spark, tables))


def build_staging_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Publishes staging as the temporary view ``stg_yellow_trips`` and returns it."""
    stg = staged_trips(spark, tables)
    stg.createOrReplaceTempView("stg_yellow_trips")
    return spark.table("stg_yellow_trips")


# -- marts -------------------------------------------------------------------

def _publish(spark: SparkSession, df: DataFrame, name: str, warehouse: str | None) -> DataFrame:
    """Replace the table ``name`` in the ``warehouse`` folder and read it back; until it is
    written in full, readers keep the old one. Without a folder, the application's own one
    under the checkpoint folder is used."""
    root = warehouse or f"{checkpoint_root(spark)}/warehouse-{spark.sparkContext.applicationId}"
    publish(spark, root, {name: df})
    return read_table(spark, root, name)


def build_daily_summary(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """Replaces the table ``daily_summary`` in full."""
    return _publish(spark, _daily(spark, tables), "daily_summary", warehouse)


def build_hourly_patterns(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """Replaces the table ``hourly_patterns`` in full."""
    published = _publish(spark, _hourly(spark, tables), "hourly_patterns", warehouse)
    return published.orderBy("pickup_month", "is_weekend", "pickup_hour")


def build_zone_analysis(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """Replaces the table ``zone_analysis`` in full."""
    published = _publish(spark, _zone_activity(spark, tables), "zone_analysis", warehouse)
    return published.orderBy(published.total_zone_activity.desc(), "location_id")


def _marts(spark: SparkSession, tables: str):
    """Staging with what marts and checks read, and the three marts, each computed once:
    the marts are small (one row per day and borough, hour, or zone)."""
    read = {*marts.DAILY_MEASURES, *marts.HOURLY_MEASURES, *marts.ZONE_MEASURES, LOADED_AT, SOURCE_FILE}
    stg = materialize(staged_trips(spark, tables, sorted(read)), "staging")
    return (
        stg,
        materialize(marts.daily_summary(stg), "daily_summary"),
        materialize(marts.hourly_patterns(stg), "hourly_patterns"),
        materialize(marts.zone_analysis(stg), "zone_analysis"),
    )


# -- checks ------------------------------------------------------------------

def check_not_null(spark: SparkSession, tables: str) -> DataFrame:
    stg, daily, hourly, zone = _marts(spark, tables)
    return checks.check_not_null(
        {"stg_yellow_trips": stg, "daily_summary": daily, "hourly_patterns": hourly, "zone_analysis": zone}
    )


def check_unique_keys(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_unique_keys(staged_trips(spark, tables, []), _zone_activity(spark, tables))


def check_accepted_payment_codes(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_accepted_payment_codes(staged_trips(spark, tables, ["payment_type_id"]))


def check_daily_grain_unique(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_daily_grain_unique(_daily(spark, tables))


def check_no_negative_amounts(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_no_negative_amounts(staged_trips(spark, tables, ["total_amount"]))


def check_rush_above_offpeak(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_rush_above_offpeak(_hourly(spark, tables))


def check_zone_activity_coherent(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_zone_activity_coherent(_zone_activity(spark, tables))


def check_manhattan_busiest(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_manhattan_busiest(_daily(spark, tables))


def check_weekday_exceeds_weekend(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_weekday_exceeds_weekend(_daily(spark, tables))


def check_manhattan_tip_floor(spark: SparkSession, tables: str) -> DataFrame:
    return checks.check_manhattan_tip_floor(_daily(spark, tables))


def monthly_borough_rollup(spark: SparkSession, tables: str) -> DataFrame:
    return checks.monthly_borough_rollup(_daily(spark, tables))


def source_freshness(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    return checks.source_freshness(_raw(spark, tables), as_of)


def data_quality_report(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    stg, daily, hourly, zone = _marts(spark, tables)
    return checks.data_quality_report(_raw(spark, tables), stg, daily, hourly, zone, as_of)


def mart_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return checks.mart_reconciliation(*_marts(spark, tables))


def zone_reference_check(spark: SparkSession, tables: str) -> DataFrame:
    return checks.zone_reference_check(staged_trips(spark, tables, []), _zones(spark, tables))


# -- reports -----------------------------------------------------------------

def weekday_hour_profile(spark: SparkSession, tables: str) -> DataFrame:
    return reports.weekday_hour_profile(staged_trips(spark, tables, ["speed_kmh"]))


def top_zones_by_borough(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_zones_by_borough(_zone_activity(spark, tables))


def borough_flow_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return reports.borough_flow_matrix(staged_trips(spark, tables, ["trip_distance_km", "total_amount"]))


def top_routes_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_routes_by_month(staging.staged_keys(_trip_keys(spark, tables)))


def monthly_kpi_trend(spark: SparkSession, tables: str) -> DataFrame:
    return reports.monthly_kpi_trend(staged_trips(spark, tables, ["payment_type_id", "tip_percentage", "total_amount"]))


def payment_mix_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return reports.payment_mix_by_month(staged_trips(spark, tables, ["payment_type_id", "tip_amount", "total_amount"]))


def airport_trips_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reports.airport_trips_summary(staged_trips(spark, tables, ["tolls_amount", "total_amount"]))


def cbd_fee_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reports.cbd_fee_summary(staged_trips(spark, tables, ["cbd_congestion_fee"]))


def low_volume_days(spark: SparkSession, tables: str) -> DataFrame:
    return reports.low_volume_days(staging.staged_keys(_trip_keys(spark, tables)))


def approx_fare_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return reports.approx_fare_quantiles(staged_trips(spark, tables, []))


def category_mix_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return reports.category_mix_by_month(staged_trips(spark, tables, ["distance_category", "tip_category", "party_size", "speed_category"]))


def tip_rate_by_distance_bucket(spark: SparkSession, tables: str) -> DataFrame:
    measures = ["distance_category", "payment_type_id", "tip_percentage", "tip_category"]
    return reports.tip_rate_by_distance_bucket(staged_trips(spark, tables, measures))


def hourly_demand_by_service_zone(spark: SparkSession, tables: str) -> DataFrame:
    return reports.hourly_demand_by_service_zone(
        staging.staged_keys(_trip_keys(spark, tables), _zones(spark, tables))
    )


def zone_hourly_demand(spark: SparkSession, tables: str) -> DataFrame:
    return reports.zone_hourly_demand(staging.staged_keys(_trip_keys(spark, tables)))


# -- raw audits --------------------------------------------------------------

def vendor_reject_rates(spark: SparkSession, tables: str) -> DataFrame:
    return audits.vendor_reject_rates(_raw(spark, tables))


def raw_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    return audits.raw_column_profile(_raw(spark, tables))


def load_audit_by_file(spark: SparkSession, tables: str) -> DataFrame:
    return audits.load_audit_by_file(_raw(spark, tables))


def rejects_by_file_and_reason(spark: SparkSession, tables: str) -> DataFrame:
    return audits.rejects_by_file_and_reason(_raw(spark, tables))


def rows_for_file(spark: SparkSession, tables: str) -> DataFrame:
    return audits.rows_for_file(_raw(spark, tables))


def late_row_lag_by_file(spark: SparkSession, tables: str) -> DataFrame:
    return audits.late_row_lag_by_file(_raw(spark, tables))


def duplicate_trip_report(spark: SparkSession, tables: str) -> DataFrame:
    return audits.duplicate_trip_report(_raw(spark, tables))


# -- landing listing ---------------------------------------------------------

def _listing(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/landing_files.parquet")


def pending_files(spark: SparkSession, tables: str) -> DataFrame:
    return landing.pending_files(_listing(spark, tables), _raw(spark, tables))


def latest_available_month(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    return landing.latest_available_month(_listing(spark, tables), as_of)


# -- end-to-end builds -------------------------------------------------------

def build_models(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Writes staging and the marts to a fresh warehouse folder; returns the report."""
    from farebox.plans.pipeline import build_models as build

    return build(spark, _raw(spark, tables), _zones(spark, tables), new_work_dir(spark, "warehouse"), as_of)


# -- streaming ---------------------------------------------------------------

def _raw_stream(spark: SparkSession, tables: str):
    from farebox.streaming.trip_streams import raw_stream

    apply_job_settings(spark)
    # The pattern matches the table both as one file, which a stream refuses as a plain path, and as a folder of files.
    return raw_stream(spark, f"{tables}/raw_trips.parque[t]")


def stream_validate_and_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    from farebox.streaming.trip_streams import read_routed, validate_and_route

    work = new_work_dir(spark, "validate_stream")
    validate_and_route(_raw_stream(spark, tables), f"{work}/clean", f"{work}/quarantine", f"{work}/_checkpoint")
    return read_routed(spark, f"{work}/clean", f"{work}/quarantine")


def stream_dedup_trips(spark: SparkSession, tables: str) -> DataFrame:
    from farebox.schemas import RAW_COLUMNS
    from farebox.streaming.trip_streams import upsert_latest

    work = new_work_dir(spark, "dedup_stream")
    upsert_latest(_raw_stream(spark, tables), f"{work}/trips", f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/trips").select(*RAW_COLUMNS)


def stream_daily_borough_counts(spark: SparkSession, tables: str) -> DataFrame:
    from farebox.streaming.trip_streams import daily_borough_counts

    work = new_work_dir(spark, "daily_counts_stream")
    daily_borough_counts(_raw_stream(spark, tables), _zones(spark, tables), f"{work}/counts", f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/counts").select("pickup_date", "pickup_borough", "trips")


def stream_zone_hourly_pickups(spark: SparkSession, tables: str) -> DataFrame:
    from farebox.streaming.trip_streams import zone_hourly_pickups

    work = new_work_dir(spark, "zone_hourly_stream")
    zone_hourly_pickups(_raw_stream(spark, tables), f"{work}/counts", f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/counts").select("location_id", "hour_start", "trips")


# -- forecasting ---------------------------------------------------------------

def demand_forecast_zone_hour(
    spark: SparkSession,
    tables: str,
    horizon_start: str = "2025-12-01 00:00:00",
    zones_from: str = "2025-11-01 00:00:00",
) -> DataFrame:
    """Fits the demand model on trips before ``horizon_start``, stores it, and
    forecasts the following week for zones active since ``zones_from``."""
    from farebox.plans import forecast

    stg = staging.staged_keys(_trip_keys(spark, tables))
    model_path = new_work_dir(spark, "demand_model")
    forecast.fit_demand_model(stg, horizon_start).write.mode("overwrite").parquet(model_path)
    model = spark.read.parquet(model_path)
    zones = forecast.zones_active_in(stg, zones_from, horizon_start)
    return forecast.forecast_demand(model, zones, horizon_start)


def trip_cutoff_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    from farebox.plans.audits import trip_cutoff_percentiles as cutoffs

    return cutoffs(_raw(spark, tables))


def estimate_trip_duration(spark: SparkSession, tables: str, estimate_from: str = "2025-11-01 00:00:00") -> DataFrame:
    """Learns from trips before ``estimate_from``, stores the model, and estimates the
    minutes of every later trip from what is known at pickup."""
    from farebox.plans import duration
    from farebox.schemas import STAGED_KEY

    stg = staging.staged_keys(_trip_keys(spark, tables)).withColumn(
        "trip_duration_minutes", minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    )
    model = materialize(duration.fit_duration_model(stg, estimate_from), "duration_model")
    later = stg.where(F.col("pickup_datetime") >= F.lit(estimate_from).cast("timestamp_ntz"))
    return duration.estimate_durations(later.select(*STAGED_KEY), model)


# -- changes and demand --------------------------------------------------------

def kpi_revisions_by_load(spark: SparkSession, tables: str) -> DataFrame:
    return history.kpi_revisions_by_load(_raw(spark, tables))


def volume_incidents(spark: SparkSession, tables: str) -> DataFrame:
    return history.volume_incidents(staging.staged_keys(_trip_keys(spark, tables)))


def cabs_needed_by_zone_day(spark: SparkSession, tables: str) -> DataFrame:
    return demand.cabs_needed_by_zone_day(staging.staged_keys(_trip_keys(spark, tables)))


def congestion_fee_effect(spark: SparkSession, tables: str) -> DataFrame:
    return revenue.congestion_fee_effect(staged_trips(spark, tables, ["cbd_congestion_fee", "speed_kmh"]))


# -- stored summaries ------------------------------------------------------------

def build_dashboard_cube(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """Replaces the table ``dashboard_cube`` in full."""
    cube = summaries.dashboard_cube(staged_trips(spark, tables, summaries.CUBE_MEASURES))
    return _publish(spark, cube, "dashboard_cube", warehouse)


def fare_quantiles_any_period(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """Replaces the table ``daily_value_summaries`` and answers months, quarters and years
    from it."""
    daily = summaries.daily_value_summaries(staged_trips(spark, tables, []))
    return summaries.quantiles_by_period(_publish(spark, daily, "daily_value_summaries", warehouse))
