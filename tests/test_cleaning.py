"""Durations, the validity filter, deduplication and zone validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import at, trips, ts, zones
from tripyard.functions.columns import boundary_minutes, elapsed_minutes
from tripyard.operators import cleaning
from tripyard.operators.staging import stage_trips, stage_trips_narrow, stage_zones


def silver(spark, *rows, zone_ids=(1, 2, 3)):
    return cleaning.silver_trips(stage_trips(trips(spark, *rows)),
                                 stage_zones(zones(spark, zone_ids)))


@pytest.mark.parametrize("start,end,boundary,elapsed", [
    ("2024-01-01 10:00:59", "2024-01-01 10:01:00", 1, 1 / 60),
    ("2024-01-01 10:00:00", "2024-01-01 15:00:20", 300, 300 + 20 / 60),
    ("2024-01-01 10:00:30", "2024-01-01 10:00:10", 0, -20 / 60),
    ("2024-03-10 01:50:00", "2024-03-10 03:10:00", 80, 80.0),
    ("1969-12-31 23:59:30", "1970-01-01 00:00:30", 1, 1.0),
])
def test_durations(spark, start, end, boundary, elapsed):
    row = spark.createDataFrame([(ts(start), ts(end))], "a timestamp_ntz, b timestamp_ntz") \
        .select(boundary_minutes("a", "b").alias("b"), elapsed_minutes("a", "b").alias("e")).first()
    assert row["b"] == boundary
    assert row["e"] == pytest.approx(elapsed)


def test_validity_rules(spark):
    rows = [
        {"tpep_dropoff_datetime": ts("2024-01-01 15:00:20")},                       # 300 boundary: kept
        {"tpep_pickup_datetime": ts("2024-01-01 11:00:30"),
         "tpep_dropoff_datetime": ts("2024-01-01 11:00:10")},                        # dropoff first
        {"tpep_pickup_datetime": ts("2024-01-01 12:00:00"),
         "tpep_dropoff_datetime": ts("2024-01-01 12:00:00")},                        # equal: kept
        at("2024-01-01 13:00:00", fare_amount=0.0),
        at("2024-01-01 13:01:00", fare_amount=-5.0),
        at("2024-01-01 13:02:00", fare_amount=None),
        {"tpep_pickup_datetime": None},
        at("2024-01-01 14:00:00", trip_distance=0.0),                                # kept
        at("2024-01-01 14:01:00", trip_distance=150.0),                              # kept
        at("2024-01-01 14:02:00", trip_distance=-1.0),
    ]
    out = silver(spark, *rows)
    kept = sorted(str(r["pickup_ts"]) for r in out.collect())
    assert kept == ["2024-01-01 10:00:00", "2024-01-01 12:00:00", "2024-01-01 14:00:00",
                    "2024-01-01 14:01:00"]


def test_elapsed_rule_drops_300_minutes_20_seconds(spark):
    raw = trips(spark, {"tpep_dropoff_datetime": ts("2024-01-01 15:00:20")})
    out = cleaning.silver_trips_elapsed(raw, stage_zones(zones(spark)))
    assert out.count() == 0


def test_latest_file_wins_with_null_vendor(spark):
    out = silver(spark,
                 {"VendorID": None, "source_month": "2024-01", "tip_amount": 1.0},
                 {"VendorID": None, "source_month": "2024-02", "tip_amount": 2.0})
    rows = out.collect()
    assert len(rows) == 1 and rows[0]["source_month"] == "2024-02" and rows[0]["tip_amount"] == 2.0


def test_invalid_newer_copy_never_displaces_valid_older(spark):
    out = silver(spark,
                 {"source_month": "2024-01", "trip_distance": 2.0},
                 {"source_month": "2024-02", "trip_distance": -1.0})
    rows = out.collect()
    assert len(rows) == 1 and rows[0]["source_month"] == "2024-01"


def test_exact_repeats_collapse(spark):
    assert silver(spark, {}, {}, {}).count() == 1


def test_unknown_and_null_zones_dropped_repeated_zone_not_multiplied(spark):
    z = zones(spark, (1, 2), extra=[(2, "Queens", "Zone 2", "Yellow Zone")])
    rows = [{}, at("2024-01-01 11:00:00", PULocationID=None),
            at("2024-01-01 12:00:00", DOLocationID=99)]
    out = cleaning.silver_trips(stage_trips(trips(spark, *rows)), stage_zones(z))
    assert out.count() == 1
    quarantine = cleaning.zone_quarantine(stage_trips(trips(spark, *rows)), stage_zones(z))
    assert sorted(r["reason"] for r in quarantine.collect()) == ["dropoff_zone", "pickup_zone"]


def test_silver_schema(spark):
    out = silver(spark, {})
    assert out.columns == cleaning.SILVER_COLUMNS
    types = dict(out.dtypes)
    assert types["pickup_hour"] == "bigint" and types["trip_duration_min"] == "bigint"
    assert types["pickup_ts"] == "timestamp_ntz" and types["payment_type"] == "int"


def test_narrow_stage_keeps_every_row(spark):
    raw = trips(spark, {}, {}, {"tpep_pickup_datetime": None})
    narrow = stage_trips_narrow(raw)
    assert narrow.count() == 3
    assert dict(narrow.dtypes)["trip_duration_min"] == "double"
    assert dict(narrow.dtypes)["pickup_hour"] == "int"


def test_empty_input(spark):
    raw = trips(spark, {}).where(F.lit(False))
    assert cleaning.silver_trips(stage_trips(raw), stage_zones(zones(spark))).count() == 0


def test_durations_ignore_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist on the wall clock in New York that night; the meter still shows it.
        df = spark.createDataFrame([(ts("2024-03-10 02:30:00"), ts("2024-03-10 03:10:00"))],
                                   "a timestamp_ntz, b timestamp_ntz")
        row = df.select(boundary_minutes("a", "b").alias("b"),
                        elapsed_minutes("a", "b").alias("e"),
                        F.hour("a").alias("h")).first()
        assert (row["b"], row["e"], row["h"]) == (40, 40.0, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_dedupe_any_keeps_one_whole_row_per_key(spark):
    rows = [at("2024-01-01 10:00:00", tip_amount=float(i), passenger_count=float(i)) for i in range(4)] + [at("2024-01-01 10:00:00", VendorID=None)] * 3
    kept = cleaning.dedupe_any(stage_trips(trips(spark, *rows))).collect()
    assert sorted((r.vendor_id is None, r.tip_amount == r.passenger_count or r.vendor_id is None) for r in kept) == [(False, True), (True, True)]
