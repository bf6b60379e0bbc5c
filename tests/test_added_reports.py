"""Zone-pair symmetry, restatement lag and cutoff-skipped rows checked against plain counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import at, trips, updates, zones
from tripyard.operators import audit, reports, star
from tripyard.operators.cleaning import silver_trips
from tripyard.operators.staging import stage_trips, stage_trips_with_ingestion, stage_zones
from tripyard.plans import checks, incremental, merge
from tripyard.plans.model import TripModel


def test_zone_pair_symmetry_conserves_trips(spark, small_dir):
    fact = TripModel(spark, small_dir).fact
    out = reports.zone_pair_symmetry(fact)
    total = out.agg(F.sum(F.col("a_to_b") + F.col("b_to_a"))).first()[0]
    assert total == fact.where(F.col("pu_zone_id") != F.col("do_zone_id")).count()
    assert out.where(F.col("zone_a") >= F.col("zone_b")).count() == 0
    assert out.where(F.abs("imbalance") > 1).count() == 0


def test_zone_pair_symmetry_small(spark):
    rows = [at("2024-01-01 08:00:00", PULocationID=1, DOLocationID=2),
            at("2024-01-01 09:00:00", PULocationID=1, DOLocationID=2),
            at("2024-01-01 10:00:00", PULocationID=2, DOLocationID=1),
            at("2024-01-01 11:00:00", PULocationID=3, DOLocationID=3)]
    fact = star.fact_trip(silver_trips(stage_trips(trips(spark, *rows)), stage_zones(zones(spark))))
    got = [tuple(r) for r in reports.zone_pair_symmetry(fact).collect()]
    assert got == [("2024-01", 1, 2, 2, 1, 0.3333)]


def test_restatement_lag_small(spark):
    base = at("2024-01-10 08:00:00")
    landed = trips(spark, {**base, "ingested_at": dt.datetime(2024, 2, 5, 6)},
                   {**base, "ingested_at": dt.datetime(2024, 3, 5, 6), "source_month": "2024-02"})
    feed = updates(spark, {**base, "update_id": 1, "ingested_at": dt.datetime(2024, 2, 6, 6)},
                   {**base, "update_id": 1, "ingested_at": dt.datetime(2024, 2, 6, 6)},
                   {**at("2024-01-11 08:00:00"), "update_id": 2,
                    "ingested_at": dt.datetime(2024, 2, 7, 6)})
    out = audit.restatement_lag(stage_trips_with_ingestion(landed),
                                merge.stage_restatements(feed)).collect()
    assert [(r["source_month"], r["restatements"], r["p50_lag_hours"]) for r in out] == \
        [("2024-01", 1, 24.0), (None, 1, None)]


def test_cutoff_skipped_rows_equal_drift(spark, small_dir):
    drift = incremental.incremental_drift(spark, small_dir)
    n = drift.count()
    out = checks.cutoff_skipped_rows(spark, small_dir)
    assert out.agg(F.sum("trips")).first()[0] == n


def test_profile_distinct_estimates_stay_close(spark, small_dir):
    raw = TripModel(spark, small_dir).raw_trips
    exact = {(r[0], r[1]): r[4] for r in audit.raw_column_profile(raw).collect()}
    approx = audit.raw_column_profile(raw, exact_distinct=False).collect()
    assert len(approx) == len(exact)
    for r in approx:
        want = exact[(r["source_month"], r["column_name"])]
        assert abs(r["distinct_values"] - want) <= max(2, 0.05 * want)


def test_source_freshness_thresholds(spark):
    # Made-up landing times: 10, 50 and 100 days before the check time.
    as_of = dt.datetime(2024, 9, 1)
    fresh = trips(spark, {"ingested_at": as_of - dt.timedelta(days=10)})
    stale = trips(spark, {"ingested_at": as_of - dt.timedelta(days=50, minutes=30)})
    old = trips(spark, {"ingested_at": as_of - dt.timedelta(days=100)})
    out = {r["source_name"]: (r["age_hours"], r["status"]) for r in audit.source_freshness(
        {"a": fresh, "b": stale, "c": old}, as_of, 1000, 2000).collect()}
    assert out == {"a": (240, "pass"), "b": (1200, "warn"), "c": (2400, "error")}


def test_profile_never_sorts_whole_rows(spark, small_dir):
    plan = audit.raw_column_profile(TripModel(spark, small_dir).raw_trips)._jdf.queryExecution().sparkPlan().toString()
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "trip_distance" in line]
