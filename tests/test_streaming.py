"""Streaming jobs: exactly-once results across a stop and restart, order independence."""

from __future__ import annotations

import datetime as dt

from tests.rows import at, trips, updates, zones
from tripyard.operators import reports, star
from tripyard.operators.cleaning import silver_trips
from tripyard.operators.staging import stage_trips, stage_zones
from tripyard.plans import incremental, merge
from tripyard.sources.sinks import write_partitioned
from tripyard.streaming import jobs


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bronze_ingest_exactly_once_across_restart(spark, tmp_out):
    landing, bronze, ckpt = f"{tmp_out}/landing", f"{tmp_out}/bronze", f"{tmp_out}/ckpt"
    first = trips(spark, {}, {}, at("2024-01-02 08:00:00"))            # an exact repeat stays
    second = trips(spark, at("2024-01-03 08:00:00", source_month="2024-02"))
    land(first, landing, "f1")
    jobs.ingest_bronze(spark, f"{landing}/*", bronze, ckpt)
    jobs.ingest_bronze(spark, f"{landing}/*", bronze, ckpt)            # nothing new: no change
    land(second, landing, "f2")
    jobs.ingest_bronze(spark, f"{landing}/*", bronze, ckpt)
    from tripyard.operators.staging import stage_trips_with_ingestion
    want = stage_trips_with_ingestion(first.unionByName(second))
    assert rows_of(jobs.read_bronze(spark, bronze)) == rows_of(want)


def test_silver_stream_latest_file_wins_whatever_the_arrival_order(spark, tmp_out):
    landing, out, ckpt = f"{tmp_out}/landing", f"{tmp_out}/out", f"{tmp_out}/ckpt"
    newer = trips(spark, {"source_month": "2024-02", "tip_amount": 3.0},
                  at("2024-01-05 08:00:00", DOLocationID=99))           # unknown zone
    older = trips(spark, {"source_month": "2024-01", "tip_amount": 1.0},
                  at("2024-01-06 08:00:00"), at("2024-01-06 08:00:00"))
    z = stage_zones(zones(spark))
    land(newer, landing, "f1")
    jobs.maintain_silver(spark, f"{landing}/*", z, out, ckpt, quarantine=True,
                         reports=("daily_metrics", "hourly_windows", "top_routes"))
    land(older, landing, "f2")
    jobs.maintain_silver(spark, f"{landing}/*", z, out, ckpt, quarantine=True,
                         reports=("daily_metrics", "hourly_windows", "top_routes"))
    everything = stage_trips(newer.unionByName(older))
    want = silver_trips(everything, z)
    assert rows_of(jobs.read_silver(spark, out)) == rows_of(want)
    tip = jobs.read_silver(spark, out).where("pickup_date = '2024-01-01'").first()["tip_amount"]
    assert tip == 3.0
    assert [r["reason"] for r in jobs.read_silver(spark, out, "quarantine").collect()] == \
        ["dropoff_zone"]
    daily = spark.read.parquet(f"{out}/daily_metrics").select(
        "pickup_date", "trip_count", "revenue", "avg_fare_per_mile")
    assert rows_of(daily) == rows_of(reports.daily_metrics(want))
    routes = spark.read.parquet(f"{out}/top_routes").select(
        "pickup_month", "pu_zone_id", "do_zone_id", "trip_count", "revenue", "rank_in_month")
    assert rows_of(routes) == rows_of(reports.top_routes(star.fact_trip(want)))
    windows = spark.read.parquet(f"{out}/hourly_windows").collect()
    assert sum(r["trip_count"] for r in windows) == want.count()


def test_gate_counts_never_double_count(spark, tmp_out):
    landing, counts, ckpt = f"{tmp_out}/landing", f"{tmp_out}/counts", f"{tmp_out}/ckpt"
    land(trips(spark, {}, {"payment_type": 0}), landing, "f1")
    jobs.maintain_gate_counts(spark, f"{landing}/*", counts, ckpt)
    land(trips(spark, {"payment_type": 0}, {"trip_distance": 150.0}), landing, "f2")
    jobs.maintain_gate_counts(spark, f"{landing}/*", counts, ckpt)
    jobs.maintain_gate_counts(spark, f"{landing}/*", counts, ckpt)
    got = {r["check_order"]: (r["failures"], r["rows_checked"])
           for r in jobs.read_gate_counts(spark, counts).collect()}
    assert got[5] == (2, 4) and got[7] == (1, 4) and got[1] == (0, 4)


def test_restatement_stream_equals_batch_merge(spark, tmp_out):
    base = at("2024-01-10 08:00:00")
    fact = star.fact_trip(silver_trips(stage_trips(trips(spark, base, at("2024-01-11 08:00:00"))),
                                       stage_zones(zones(spark))))
    stream_fact, batch_fact = f"{tmp_out}/sfact", f"{tmp_out}/bfact"
    write_partitioned(fact, stream_fact, "pickup_date")
    write_partitioned(fact, batch_fact, "pickup_date")
    early = updates(spark, {**base, "update_id": 2, "tip_amount": 7.0,
                            "ingested_at": dt.datetime(2024, 3, 2)})
    late = updates(spark, {**base, "update_id": 1, "tip_amount": 5.0,
                           "ingested_at": dt.datetime(2024, 3, 1)},
                   {**base, "update_id": 3, "tip_amount": 9.0, "payment_type": 3,
                    "ingested_at": dt.datetime(2024, 3, 3)})
    landing = f"{tmp_out}/landing"
    land(early, landing, "u1")
    jobs.merge_restatement_stream(spark, f"{landing}/*", stream_fact, f"{tmp_out}/state",
                                  f"{tmp_out}/ckpt")
    land(late, landing, "u2")
    jobs.merge_restatement_stream(spark, f"{landing}/*", stream_fact, f"{tmp_out}/state",
                                  f"{tmp_out}/ckpt")
    merge.merge_restatements(spark, batch_fact, early.unionByName(late))
    assert rows_of(incremental.read_fact(spark, stream_fact)) == \
        rows_of(incremental.read_fact(spark, batch_fact))
    row = incremental.read_fact(spark, stream_fact).where("pickup_date = '2024-01-10'").first()
    assert (row["tip_amount"], row["payment_type"]) == (9.0, 3)


def test_a_file_missing_a_column_fails_the_batch(spark, tmp_out):
    import pytest
    from pyspark.errors import StreamingQueryException

    landing = f"{tmp_out}/landing"
    land(trips(spark, {}).drop("fare_amount"), landing, "f1")
    with pytest.raises(StreamingQueryException, match="fare_amount"):
        jobs.ingest_bronze(spark, f"{landing}/*", f"{tmp_out}/bronze", f"{tmp_out}/ckpt")
