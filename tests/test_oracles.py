"""Jobs against DuckDB SQL over the same tables.

Staging and the zone mart are tested with hand-computed rows elsewhere; here they are
inputs of the reports, marts and checks.
"""

import os

import pytest

from farebox import jobs as J
from farebox.plans import audits, checks, reports
from farebox.schemas import LOADED_AT, RAW_COLUMNS, TRIP_KEY
from tests.compare import TABLES, assert_same, duck

CASES = {
    "valid_trip_filter": (J.valid_trip_filter, audits.VALID_TRIPS_SQL),
    "check_not_null": (J.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_unique_keys": (J.check_unique_keys, checks.CHECK_UNIQUE_KEYS_SQL),
    "monthly_borough_rollup": (J.monthly_borough_rollup, checks.MONTHLY_BOROUGH_ROLLUP_SQL),
    "source_freshness": (J.source_freshness, checks.SOURCE_FRESHNESS_SQL),
    "mart_reconciliation": (J.mart_reconciliation, checks.MART_RECONCILIATION_SQL),
    "zone_reference_check": (J.zone_reference_check, checks.ZONE_REFERENCE_CHECK_SQL),
    "weekday_hour_profile": (J.weekday_hour_profile, reports.WEEKDAY_HOUR_PROFILE_SQL),
    "top_zones_by_borough": (J.top_zones_by_borough, reports.TOP_ZONES_BY_BOROUGH_SQL),
    "borough_flow_matrix": (J.borough_flow_matrix, reports.BOROUGH_FLOW_MATRIX_SQL),
    "top_routes_by_month": (J.top_routes_by_month, reports.TOP_ROUTES_BY_MONTH_SQL),
    "monthly_kpi_trend": (J.monthly_kpi_trend, reports.MONTHLY_KPI_TREND_SQL),
    "payment_mix_by_month": (J.payment_mix_by_month, reports.PAYMENT_MIX_BY_MONTH_SQL),
    "airport_trips_summary": (J.airport_trips_summary, reports.AIRPORT_TRIPS_SUMMARY_SQL),
    "cbd_fee_summary": (J.cbd_fee_summary, reports.CBD_FEE_SUMMARY_SQL),
    "low_volume_days": (J.low_volume_days, reports.LOW_VOLUME_DAYS_SQL),
    "category_mix_by_month": (J.category_mix_by_month, reports.CATEGORY_MIX_BY_MONTH_SQL),
    "zone_hourly_demand": (J.zone_hourly_demand, reports.ZONE_HOURLY_DEMAND_SQL),
    "tip_rate_by_distance_bucket": (J.tip_rate_by_distance_bucket, reports.TIP_RATE_BY_DISTANCE_BUCKET_SQL),
    "hourly_demand_by_service_zone": (J.hourly_demand_by_service_zone, reports.HOURLY_DEMAND_BY_SERVICE_ZONE_SQL),
    "vendor_reject_rates": (J.vendor_reject_rates, audits.VENDOR_REJECT_RATES_SQL),
    "raw_column_profile": (J.raw_column_profile, audits.RAW_COLUMN_PROFILE_SQL),
    "load_audit_by_file": (J.load_audit_by_file, audits.LOAD_AUDIT_BY_FILE_SQL),
    "rejects_by_file_and_reason": (J.rejects_by_file_and_reason, audits.REJECTS_BY_FILE_AND_REASON_SQL),
    "rows_for_file": (J.rows_for_file, audits.ROWS_FOR_FILE_SQL),
    "duplicate_trip_report": (J.duplicate_trip_report, audits.DUPLICATE_TRIP_REPORT_SQL),
    "late_row_lag_by_file": (J.late_row_lag_by_file, audits.LATE_ROW_LAG_BY_FILE_SQL),
    "quarantine_invalid_trips": (J.quarantine_invalid_trips, audits.QUARANTINE_INVALID_TRIPS_SQL),
}


def without_open_ties(tables: str, folder: str) -> str:
    """The tables, but of copies of a trip that were loaded at one time and differ, only
    one version: which of them staging keeps is open. Exact repeats stay."""
    for name in set(TABLES) - {"raw_trips"}:
        os.symlink(f"{tables}/{name}.parquet", f"{folder}/{name}.parquet")
    version = f"dense_rank() OVER (PARTITION BY {', '.join([*TRIP_KEY, LOADED_AT])} ORDER BY {', '.join(RAW_COLUMNS)})"
    duck(tables).execute(f"COPY (SELECT * FROM raw_trips QUALIFY {version} = 1) TO '{folder}/raw_trips.parquet'")
    return folder


@pytest.fixture(scope="module")
def database(spark, data_root, tmp_path_factory):
    """Per table set its folder and a connection that has the staging table and marts, too."""
    connections = {}
    jobs = {
        "staged_trips": J.build_staging_trips,
        "daily_summary": J.build_daily_summary,
        "hourly_patterns": J.build_hourly_patterns,
        "zone_analysis": J.build_zone_analysis,
    }
    for scale in ("sf0.001", "odd"):
        tables = without_open_ties(f"{data_root}/{scale}", str(tmp_path_factory.mktemp(scale)))
        out, connection = tmp_path_factory.mktemp("tables"), duck(tables)
        for name, job in jobs.items():
            job(spark, tables).write.parquet(f"{out}/{name}")
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{out}/{name}/*.parquet')")
        connections[scale] = tables, connection
    return connections


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, database, scale, name):
    job, sql = CASES[name]
    tables, connection = database[scale]
    assert_same(job(spark, tables), connection, sql)
