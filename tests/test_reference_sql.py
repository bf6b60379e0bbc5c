"""Each query equals its reference SQL, run by DuckDB over the same tables.

Runs on the smallest tables and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duckdb_frame
from tripyard.plans import batch, checks, incremental, report_refresh, steps
from tripyard.plans import reference_sql as sql

MONEY = 0.0100001  # results rounded to cents may differ by one cent at exact halves

CASES = [
    (batch.staged_trips, sql.STAGE_TRIPS_SQL, 1e-9),
    (batch.staged_zones, sql.STAGE_ZONES_SQL, 1e-9),
    (batch.silver_trips, sql.SILVER_TRIPS_SQL, 1e-9),
    (batch.fact_trip, sql.FACT_TRIP_SQL, 1e-9),
    (batch.dim_zone, sql.DIM_ZONE_SQL, 1e-9),
    (batch.dim_date, sql.DIM_DATE_SQL, 1e-9),
    (batch.dim_date_named, sql.DIM_DATE_NAMED_SQL, 1e-9),
    (batch.daily_metrics, sql.DAILY_METRICS_SQL, MONEY),
    (batch.payment_share_star, sql.PAYMENT_SHARE_STAR_SQL, MONEY),
    (batch.payment_share_by_borough, sql.PAYMENT_SHARE_BY_BOROUGH_SQL, MONEY),
    (batch.tip_rate, sql.TIP_RATE_SQL, MONEY),
    (batch.route_totals, sql.ROUTE_TOTALS_SQL, MONEY),
    (batch.route_totals_named, sql.ROUTE_TOTALS_NAMED_SQL, MONEY),
    (batch.top_routes, sql.TOP_ROUTES_SQL, MONEY),
    (batch.top_pickup_zones, sql.TOP_PICKUP_ZONES_SQL, MONEY),
    (batch.hourly_zone_demand, sql.HOURLY_ZONE_DEMAND_SQL, MONEY),
    (batch.borough_daily_metrics, sql.BOROUGH_DAILY_METRICS_SQL, MONEY),
    (batch.weekday_hour_profile, sql.WEEKDAY_HOUR_PROFILE_SQL, MONEY),
    (batch.zone_activity, sql.ZONE_ACTIVITY_SQL, 1e-9),
    (batch.zone_quarantine, sql.ZONE_QUARANTINE_SQL, 1e-9),
    (checks.staging_gate, sql.STAGING_GATE_SQL, 0),
    (checks.gate_check, sql.GATE_CHECK_SQL, 0),
    (checks.dq_unique, sql.DQ_UNIQUE_SQL, 0),
    (checks.dq_accepted_values, sql.DQ_ACCEPTED_VALUES_SQL, 0),
    (checks.dq_distance_range, sql.DQ_DISTANCE_RANGE_SQL, 1e-9),
    (checks.dq_duration_range, sql.DQ_DURATION_RANGE_SQL, 1e-9),
    (checks.cleaning_funnel, sql.CLEANING_FUNNEL_SQL, 0),
    (checks.duration_rule_diff, sql.DURATION_RULE_DIFF_SQL, 0),
    (checks.stray_date_trips, sql.STRAY_DATE_TRIPS_SQL, 0),
    (checks.ingest_lag, sql.INGEST_LAG_SQL, 0),
    (checks.restated_trips, sql.RESTATED_TRIPS_SQL, MONEY),
    (checks.report_reconciliation, sql.REPORT_RECONCILIATION_SQL, 0),
    (checks.source_freshness, sql.SOURCE_FRESHNESS_SQL, 0),
    (steps.stage_trips_narrow, sql.STAGE_TRIPS_NARROW_SQL, 1e-9),
    (steps.valid_trips, sql.VALID_TRIPS_SQL, 1e-9),
    (steps.dedupe_latest, sql.DEDUPE_LATEST_SQL, 1e-9),
    (steps.validate_zones, sql.VALIDATE_ZONES_SQL, 1e-9),
    (steps.surrogate_key, sql.SURROGATE_KEY_SQL, 1e-9),
    (checks.raw_column_profile, sql.RAW_COLUMN_PROFILE_SQL, 0),
    (incremental.withdraw_month, sql.WITHDRAW_MONTH_SQL, 1e-9),
    (report_refresh.month_report_refresh, sql.MONTH_REPORT_REFRESH_SQL, MONEY),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.exists(f"{path}/trip_records.parquet"):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.mark.parametrize("query,statement,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, statement, tol):
    assert_same_rows(query(spark, folder), duckdb_frame(folder, statement), tol)
