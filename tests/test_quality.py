"""Checks that raise, the staging gate and the declared data tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import at, trips, ts, zones
from tripyard.operators import quality
from tripyard.operators.staging import stage_trips, stage_trips_narrow
from tripyard.plans.jobs import GateFailure, run_gated_batch_job


def test_own_checks_name_the_first_failure(spark):
    stops = spark.createDataFrame([(4, 0.0), (None, 7.5), (6, 7.6), (None, None)], "kind int, load double")
    kinds = quality.Check(1, "kind", "accepted_values", accepted=(4, 6))
    loads = quality.Check(2, "load", "range", 0.0, 7.5)
    quality.enforce_gate(stops, "stops", [kinds])  # NULL passes value checks
    with pytest.raises(quality.QualityError, match="stops.load has 1 rows"):
        quality.enforce_gate(stops, "stops", [kinds, loads])
    with pytest.raises(quality.QualityError, match="stops.kind has 2 rows"):
        quality.enforce_gate(stops, "stops", [quality.Check(0, "kind", "not_null"), loads])


def test_gate_counts_every_check_in_one_row_each(spark):
    raw = trips(spark, {}, {"tpep_pickup_datetime": None}, {"payment_type": 0},
                {"trip_distance": 150.0}, {"trip_distance": 100.0})
    rows = quality.gate_violations(stage_trips_narrow(raw)).orderBy("check_order").collect()
    assert [r["failures"] for r in rows] == [1, 0, 0, 0, 1, 0, 1]
    first = quality.first_failing_check(quality.gate_violations(stage_trips_narrow(raw))).collect()
    assert [r["check_order"] for r in first] == [1]
    with pytest.raises(quality.QualityError, match="stg_trips.pickup_ts has 1 rows"):
        quality.enforce_gate(stage_trips_narrow(raw))


def test_gate_passes_on_clean_input(spark):
    quality.enforce_gate(stage_trips_narrow(trips(spark, {})))
    assert quality.first_failing_check(
        quality.gate_violations(stage_trips_narrow(trips(spark, {})))).count() == 0


def test_range_tests_on_staged_rows(spark):
    raw = trips(spark, {"trip_distance": 100.0}, {"trip_distance": 150.0},
                {"trip_distance": None},
                {"tpep_pickup_datetime": ts("2024-01-01 10:00:30"),
                 "tpep_dropoff_datetime": ts("2024-01-01 10:00:10")},
                {"tpep_dropoff_datetime": ts("2024-01-01 15:00:20")},
                {"tpep_dropoff_datetime": ts("2024-01-01 15:01:00")})
    staged = stage_trips(raw)
    assert [r["trip_distance"] for r in quality.distance_out_of_range(staged).collect()] == [150.0]
    assert quality.duration_out_of_range(staged).count() == 1


def test_orphans_and_repeats(spark):
    z = stage = zones(spark, (1, 2), extra=[(2, "Queens", "Zone 2", "Yellow Zone")])
    stage = z.select(F.col("LocationID").alias("location_id"))
    child = spark.createDataFrame([(1,), (7,), (7,), (None,)], "pu_location_id int")
    tables = {"silver_trips": child.withColumn("do_location_id", F.lit(1)),
              "stg_zones": stage,
              "fact_trip": child.select(F.col("pu_location_id").alias("pu_zone_id"),
                                        F.lit(1).alias("do_zone_id")),
              "dim_zone": stage.select(F.col("location_id").alias("zone_id"))}
    orphans = {(r["table_name"], r["column_name"], r["value"], r["occurrences"])
               for r in quality.orphan_keys(tables).collect()}
    assert orphans == {("silver_trips", "pu_location_id", 7, 2), ("fact_trip", "pu_zone_id", 7, 2)}


def test_gated_job_stops_at_gate_and_writes_only_raw(spark, small_dir, tmp_out):
    with pytest.raises(GateFailure) as err:
        run_gated_batch_job(spark, small_dir, tmp_out)
    summary = {r["output_name"]: r for r in err.value.summary.collect()}
    assert set(summary) == {"raw_trips", "raw_zones"}
    assert all(r["gate_failed"] for r in summary.values())
    import os
    assert not os.path.exists(f"{tmp_out}/silver")


def test_gated_job_writes_everything_when_gate_passes(spark, tmp_out):
    from tests.rows import write_tables

    folder = write_tables(f"{tmp_out}/in", trips(spark, {}, at("2024-01-02 09:00:00", 30, payment_type=2)),
                          zones(spark))
    out = run_gated_batch_job(spark, folder, f"{tmp_out}/out")
    counts = {r["output_name"]: r["row_count"] for r in out.collect()}
    assert counts == {"raw_trips": 2, "raw_zones": 3, "silver_trips": 2, "silver_zones": 3,
                      "daily_metrics": 2, "card_vs_cash_share": 2}
    import glob
    assert len(glob.glob(f"{tmp_out}/out/output/csv_daily_metrics/*.csv")) == 1


def test_null_counts_per_column(spark):
    silver = spark.createDataFrame([(ts("2024-01-01 10:00:00"), None, None, 1, None, 2.0, None), (None, None, None, 1, 2, 2.0, None)],
                                   "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_date date, pu_location_id int, do_location_id int, trip_distance double, fare_amount double")
    tables = {"silver_trips": silver, "dim_zone": spark.createDataFrame([(None,), (1,)], "zone_id int"),
              "dim_date": spark.createDataFrame([], "date_day date"), "fact_trip": spark.createDataFrame([("k", None)], "trip_sk string, pickup_date date")}
    found = {(r.table_name, r.column_name): (r.failures, r.passed) for r in quality.not_null_counts(tables).collect()}
    nulls = {"pickup_ts": 1, "dropoff_ts": 2, "pickup_date": 2, "pu_location_id": 0, "do_location_id": 1, "trip_distance": 0, "fare_amount": 2}
    assert found == {**{("silver_trips", c): (n, n == 0) for c, n in nulls.items()}, ("dim_zone", "zone_id"): (1, False),
                     ("dim_date", "date_day"): (0, True), ("fact_trip", "trip_sk"): (0, True), ("fact_trip", "pickup_date"): (1, False)}
