"""High-water-mark refresh, partition-scoped upserts, reloads and restatement merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import at, trips, updates, write_tables, zones
from tripyard.operators import star
from tripyard.operators.cleaning import silver_trips
from tripyard.operators.staging import stage_trips, stage_zones
from tripyard.plans import incremental, merge


def fact_of(spark, *rows):
    return star.fact_trip(silver_trips(stage_trips(trips(spark, *rows)), stage_zones(zones(spark))))


def snapshot(spark, path):
    return sorted(tuple(r) for r in incremental.read_fact(spark, path).collect())


def test_cutoff_skips_older_upserts_on_and_inserts_after(spark, tmp_out):
    target = f"{tmp_out}/fact"
    first = fact_of(spark, at("2024-01-10 08:00:00"), at("2024-01-20 08:00:00", tip_amount=1.0))
    assert incremental.refresh_fact(spark, target, first)["mode"] == "full"
    second = fact_of(spark,
                     at("2024-01-05 08:00:00"),                      # before the cutoff: skipped
                     at("2024-01-20 08:00:00", tip_amount=5.0),      # on the cutoff: upserted
                     at("2024-01-25 08:00:00"))                      # after: inserted
    info = incremental.refresh_fact(spark, target, second)
    assert info["cutoff"] == dt.date(2024, 1, 20)
    rows = {r["pickup_date"]: r["tip_amount"] for r in incremental.read_fact(spark, target).collect()}
    assert rows == {dt.date(2024, 1, 10): 2.0, dt.date(2024, 1, 20): 5.0, dt.date(2024, 1, 25): 2.0}
    before = snapshot(spark, target)
    incremental.refresh_fact(spark, target, second)
    assert snapshot(spark, target) == before


def test_given_cutoff_replaces_computed_one(spark, tmp_out):
    target = f"{tmp_out}/fact"
    incremental.refresh_fact(spark, target, fact_of(spark, at("2024-01-20 08:00:00")))
    incremental.refresh_fact(spark, target, fact_of(spark, at("2024-01-05 08:00:00")),
                             cutoff=dt.date(2024, 1, 1))
    assert incremental.read_fact(spark, target).count() == 2


def test_in_order_incremental_load_equals_full_build(spark, tmp_out):
    jan = [at("2024-01-10 08:00:00"), at("2024-01-31 23:50:00")]
    feb = [at("2024-01-31 23:55:00", source_month="2024-02"), at("2024-02-03 08:00:00",
                                                                  source_month="2024-02")]
    target = f"{tmp_out}/fact"
    incremental.refresh_fact(spark, target, fact_of(spark, *jan))
    incremental.refresh_fact(spark, target, fact_of(spark, *jan, *feb))
    full = sorted(tuple(r) for r in fact_of(spark, *jan, *feb).collect())
    assert snapshot(spark, target) == full


def test_reload_month_replaces_only_its_dates(spark, tmp_out):
    rows = [at("2024-01-10 08:00:00", tip_amount=1.0),
            at("2024-01-31 23:00:00", tip_amount=1.0),
            at("2024-01-31 23:00:00", tip_amount=3.0, source_month="2024-02"),
            at("2024-02-02 08:00:00", source_month="2024-02")]
    folder = write_tables(f"{tmp_out}/in", trips(spark, *rows), zones(spark))
    from tripyard.plans.model import TripModel
    from tripyard.sources.sinks import write_partitioned
    path = f"{tmp_out}/silver"
    write_partitioned(TripModel(spark, folder, F.col("source_month") < "2024-02").silver, path,
                      "pickup_date")
    once = incremental.reload_silver_month(spark, folder, path, "2024-02").collect()
    got = sorted((str(r["pickup_ts"]), r["tip_amount"]) for r in once)
    assert got == [("2024-01-10 08:00:00", 1.0), ("2024-01-31 23:00:00", 3.0),
                   ("2024-02-02 08:00:00", 2.0)]
    twice = incremental.reload_silver_month(spark, folder, path, "2024-02")
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once)


def test_restatement_merge_latest_wins_and_is_idempotent(spark, tmp_out):
    base = at("2024-01-10 08:00:00")
    fact = fact_of(spark, base, at("2024-01-11 08:00:00"))
    path = f"{tmp_out}/fact"
    incremental.refresh_fact(spark, path, fact)
    late = dt.datetime(2024, 3, 1)
    feed = updates(spark,
                   {**base, "update_id": 1, "tip_amount": 4.0, "ingested_at": late},
                   {**base, "update_id": 2, "tip_amount": 6.0, "payment_type": 2,
                    "ingested_at": late},
                   {**base, "update_id": 2, "tip_amount": 6.0, "payment_type": 2,
                    "ingested_at": late},
                   {**at("2024-01-12 08:00:00"), "update_id": 3, "ingested_at": late},
                   {**at("2024-01-12 08:00:00"), "update_id": 4, "ingested_at": late})
    merge.merge_restatements(spark, path, feed)
    first = snapshot(spark, path)
    row = incremental.read_fact(spark, path).where(F.col("pickup_date") == "2024-01-10").first()
    assert (row["tip_amount"], row["payment_type"], row["total_amount"]) == (6.0, 2, 13.5)
    merge.merge_restatements(spark, path, feed)
    assert snapshot(spark, path) == first
    older = updates(spark, {**base, "update_id": 0, "tip_amount": 9.0,
                            "ingested_at": dt.datetime(2024, 2, 1)})
    merge.merge_restatements(spark, path, older)
    assert snapshot(spark, path) == first
    status = {r["update_id"]: r["status"] for r in merge.restatement_status(spark, path).collect()}
    assert status == {0: "superseded", 1: "superseded", 2: "applied", 3: "waiting", 4: "waiting"}


def test_restatements_stay_in_force_after_a_refresh(spark, tmp_out):
    base = at("2024-01-10 08:00:00")
    path, fact = f"{tmp_out}/fact", fact_of(spark, base, at("2024-01-09 08:00:00"))
    incremental.refresh_fact(spark, path, fact)
    feed = updates(spark, {**base, "update_id": 1, "tip_amount": 9.0, "ingested_at": dt.datetime(2024, 3, 1)})
    tips = lambda: sorted(r["tip_amount"] for r in incremental.read_fact(spark, path).collect())
    merge.merge_restatements(spark, path, feed)
    merged = tips()
    assert merged[-1] == 9.0
    incremental.refresh_fact(spark, path, fact)
    assert tips() == merged
    merge.merge_restatements(spark, path, feed)
    assert tips() == merged


def test_trip_versions(spark):
    base = at("2024-01-10 08:00:00")
    fact = fact_of(spark, base)
    feed = updates(spark,
                   {**base, "update_id": 5, "ingested_at": dt.datetime(2024, 3, 2)},
                   {**base, "update_id": 4, "ingested_at": dt.datetime(2024, 3, 1)},
                   {**base, "update_id": 4, "ingested_at": dt.datetime(2024, 3, 1)})
    rows = merge.trip_versions(fact, feed).collect()
    assert [(r["update_id"], r["version"], r["is_current"]) for r in rows] == \
        [(4, 1, False), (5, 2, True)]
    assert rows[0]["valid_to"] == rows[1]["valid_from"] and rows[1]["valid_to"] is None


def test_sequencing_splits_a_hot_key_and_matches_a_window(spark):
    from pyspark.sql import Window

    from tripyard.operators.sequencing import sequence_within_groups

    # One made-up key holds most rows; ties on the first order column are broken by the second.
    rows = [("hot", i // 3, i) for i in range(300)] + [(f"k{i}", i, i) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, t long, u long")
    got = sequence_within_groups(df, "k", ["t", "u"], "t", partitions=8)
    w = Window.partitionBy("k").orderBy("t", "u")
    want = (df.withColumn("_seq", F.row_number().over(w))
              .withColumn("_next", F.lead("t").over(w))
              .withColumn("_count", F.count(F.lit(1)).over(Window.partitionBy("k"))))
    cols = ["k", "t", "u", "_seq", "_next", "_count"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in want.select(*cols).collect())


def test_drift_names_missing_extra_and_changed_trips(spark):
    same, gone, new = at("2024-01-10 08:00:00"), at("2024-01-11 08:00:00"), at("2024-01-12 08:00:00")
    moved = at("2024-01-13 08:00:00")
    drift = incremental.fact_drift(fact_of(spark, same, gone, {**moved, "tip_amount": 1.0}), fact_of(spark, same, new, moved))
    assert {(r.pickup_date.day, r.status) for r in drift.collect()} == {(11, "extra"), (12, "missing"), (13, "changed")}


def test_reload_without_any_valid_trip(spark, tmp_out):
    folder = write_tables(f"{tmp_out}/in", trips(spark, at("2024-01-10 08:00:00", fare_amount=-1.0)), zones(spark))
    assert incremental.reload_month(spark, folder).collect() == []
