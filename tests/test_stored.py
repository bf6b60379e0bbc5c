"""Changes of stored tables that are stopped at every step, and loads by landing time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.rows import at, trips, updates, write_tables, zones
from tripyard.operators import quality, star
from tripyard.operators.cleaning import silver_trips
from tripyard.operators.staging import stage_trips, stage_zones
from tripyard.plans import corrections, incremental, merge
from tripyard.plans.model import TripModel
from tripyard.sources import files
from tripyard.sources.sinks import rebalanced
from tripyard.sources.stored import StoredTable


class Stopped(RuntimeError):
    """Stands for a lost driver."""


def stop_at(step, count=1):
    seen = []

    def on_step(done):
        seen.append(done)
        if seen.count(step) == count:
            raise Stopped(step)
    return on_step


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def days(spark, *rows):
    return spark.createDataFrame(list(rows), "id int, value string, pickup_date date")


D1, D2, D3, D4 = (dt.date(2024, 1, d) for d in (1, 2, 3, 4))


@pytest.mark.parametrize("step,count,changed", [("staged", 1, False), ("decided", 1, True), ("stored", 1, True), ("stored", 2, True), ("finished", 1, True)])
def test_a_stop_loses_and_doubles_no_row(spark, tmp_out, step, count, changed):
    path = f"{tmp_out}/table"
    old = days(spark, (1, "a", D1), (2, "b", D2), (3, "c", D2), (4, "d", D3))
    batch = days(spark, (2, "B", D2), (4, "D", D3), (5, "E", D4))
    StoredTable(spark, path).load(old, {"until": 1})
    want = rows_of(days(spark, (1, "a", D1), (2, "B", D2), (3, "c", D2), (4, "D", D3), (5, "E", D4)))
    for _ in range(2):  # it may also stop twice
        with pytest.raises(Stopped):
            incremental.upsert_partitions(spark, StoredTable(spark, path, on_step=stop_at(step, count), at_once=1), batch, ["id"])
        assert rows_of(StoredTable(spark, path).read()) == (want if changed else rows_of(old))
    incremental.upsert_partitions(spark, path, batch, ["id"])
    table = StoredTable(spark, path)
    assert rows_of(spark.read.parquet(path)) == rows_of(table.read()) == want
    assert not table.recover() and not table.partitions(table.staging)
    assert table.note() == {"until": 1}


def test_a_change_writes_its_rows_once(spark, tmp_out):
    path, staged = f"{tmp_out}/table", {}
    data = lambda folder: [name for name, _ in files.entries(spark, folder) if name.startswith("part-")]
    StoredTable(spark, path).load(days(spark, (1, "a", D1), (2, "b", D2)))

    def on_step(step):
        if step == "decided":
            staged.update({d: data(f"{path}__changes/rows/pickup_date={d}") for d in (D2, D3)})
    StoredTable(spark, path, on_step=on_step).replace(days(spark, (3, "c", D2), (4, "d", D3)))
    assert all(staged.values()) and {d: data(f"{path}/pickup_date={d}") for d in (D2, D3)} == staged
    assert rows_of(spark.read.parquet(path)) == rows_of(days(spark, (1, "a", D1), (3, "c", D2), (4, "d", D3)))


def test_restating_leaves_stored_rows_where_they_lie(spark, tmp_out):
    rows = [at(f"2024-01-{d:02d} 08:00:00") for d in (1, 2, 2, 3)]
    fact = star.fact_trip(silver_trips(stage_trips(trips(spark, *rows)), stage_zones(zones(spark))))
    incremental.refresh_fact(spark, f"{tmp_out}/fact", fact)
    stored = incremental.read_fact(spark, f"{tmp_out}/fact")
    feed = [{**rows[i], "update_id": n, "tip_amount": float(n), "ingested_at": dt.datetime(2024, 3, n)} for n, i in enumerate((0, 1, 1, 3), 1)]
    restatements = merge.stage_restatements(updates(spark, *feed)).localCheckpoint()
    want = rows_of(incremental.restated(stored, restatements))
    for most in (1, 2, 100):  # with 1, the day with two restatements is shuffled to meet them
        parts = list(incremental.restated_in_place(stored, restatements, most))
        assert sorted(row for part in parts for row in rows_of(part)) == want
    assert len(parts) == 1 and "SortMergeJoin" not in parts[0]._jdf.queryExecution().executedPlan().toString()
    assert sorted(row[13] for row in want) == [1.0, 3.0, 4.0]


def test_the_hashed_key_stays_out_of_the_shuffle(spark):
    fact = star.fact_trip(silver_trips(stage_trips(trips(spark, at("2024-01-10 08:00:00", VendorID=None), at("2024-01-11 08:00:00"))), stage_zones(zones(spark))))
    moved = rebalanced(fact, "pickup_date")
    plan = moved._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" in plan.split("RebalancePartitions")[0] and "md5" not in plan.split("RebalancePartitions")[1]
    assert moved.columns == fact.columns and rows_of(moved.fillna(0)) == rows_of(fact.fillna(0))


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum(plan.count(f"Exchange {kind}") for kind in ("range", "hash", "round", "single", "Single", "Round"))


def test_trips_move_once_to_be_stored_by_date(spark, tmp_out):
    rows = [at(f"2024-01-{d:02d} 08:00:00", tip_amount=float(tip), source_month=f"2024-0{tip}") for d in (1, 2, 3) for tip in (1, 2)]
    m = TripModel(spark, write_tables(f"{tmp_out}/in", trips(spark, *rows), zones(spark)))
    assert shuffles(m.fact_by_time) == 1
    assert rows_of(m.fact_by_time) == rows_of(m.fact) and m.fact.count() == 3


def test_an_upsert_stores_its_batch_without_a_copy(spark, tmp_out, monkeypatch):
    path = f"{tmp_out}/table"
    StoredTable(spark, path).load(days(spark, (1, "a", D1), (2, "b", D1), (3, "c", D2)))
    monkeypatch.setattr(incremental, "materialize", None)
    assert incremental.upsert_partitions(spark, path, days(spark, (2, "B", D1), (4, "d", D3)), ["id"]) == 2
    assert rows_of(StoredTable(spark, path).read()) == rows_of(days(spark, (1, "a", D1), (2, "B", D1), (3, "c", D2), (4, "d", D3)))
    assert incremental.upsert_partitions(spark, path, days(spark, (1, "a", D1)).where("id > 1"), ["id"]) == 0


def test_landed_trips_meet_stored_ones_in_one_shuffle(spark, tmp_out, monkeypatch):
    landed, lookup, path, seen = landings(spark), stage_zones(zones(spark)), f"{tmp_out}/fact", []
    incremental.refresh_by_landing(spark, path, landed, lookup, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))
    monkeypatch.setattr(StoredTable, "replace", lambda self, rows, *rest: seen.extend(map(shuffles, rows)))
    incremental.refresh_by_landing(spark, path, landed, lookup)
    assert seen == [1]


def test_charges_are_compared_and_stored_after_one_shuffle(spark, tmp_out):
    m = TripModel(spark, write_tables(f"{tmp_out}/in", trips(spark, at("2024-01-10 08:00:00"), at("2024-01-10 08:00:00", fare_amount=11.0)), zones(spark)))
    charges = corrections.distinct_charges(m.raw_trips, m.stg_zones)
    assert shuffles(charges) == 1 and charges.count() == 2
    assert shuffles(corrections.trips_by_latest_charge(charges.localCheckpoint())) == 1


def test_facts_are_compared_without_shuffling_their_hashed_keys(spark):
    fact = star.fact_trip(silver_trips(stage_trips(trips(spark, at("2024-01-10 08:00:00"))), stage_zones(zones(spark)))).localCheckpoint()
    drift = incremental.fact_drift(fact, fact)
    assert shuffles(drift) == 1 and "Join" not in drift._jdf.queryExecution().executedPlan().toString() and not drift.collect()


def test_only_values_that_may_repeat_are_compared_as_text(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), ("c",)], "trip_sk string")
    assert rows_of(quality.may_repeat(keys, "trip_sk")) == [("b",), ("b",), ("c",), ("c",)]
    assert quality.may_repeat(keys, "trip_sk", most=1).count() == 5
    assert quality.may_repeat(keys.distinct(), "trip_sk").count() == 0


def test_stopped_first_load_starts_anew(spark, tmp_out):
    table = StoredTable(spark, f"{tmp_out}/table")
    table.load(days(spark, (1, "a", D1)))
    last = [name for name, _ in files.entries(spark, table.changes) if name.endswith(".done")][0]
    files.delete(spark, f"{table.changes}/{last}")  # as if stopped before the end
    assert not table.exists()
    assert incremental.load_or_upsert(spark, table.path, days(spark, (2, "b", D2)), ["id"]) == "full"
    assert rows_of(table.read()) == [(2, "b", D2)]


def test_compaction_keeps_rows_and_runs_once(spark, tmp_out):
    path = f"{tmp_out}/table"
    rng = random.Random(1)
    for part in range(4):
        days(spark, *[(i, str(rng.random()), D1 if i % 50 else D2) for i in range(part * 1000, part * 1000 + 1000)]) \
            .coalesce(1).write.mode("append").partitionBy("pickup_date").parquet(path)
    days(spark, (-1, "x", D3)).coalesce(1).write.mode("append").partitionBy("pickup_date").parquet(path)
    table, count = StoredTable(spark, path), lambda d: len([f for f, _ in files.entries(spark, f"{path}/pickup_date={d}") if f.startswith("part-")])
    before, untouched = rows_of(table.read()), files.entries(spark, f"{path}/pickup_date={D3}")
    with pytest.raises(Stopped):
        StoredTable(spark, path, on_step=stop_at("stored"), at_once=1).compact(0.02)
    assert rows_of(table.read()) == before
    table.compact(0.02)
    assert rows_of(table.read()) == before
    assert count(D1) > 1 and count(D2) == 1 and files.entries(spark, f"{path}/pickup_date={D3}") == untouched
    assert table.compact(0.02) == []
    assert sorted(table.compact()) == [f"pickup_date={D1}"] and count(D1) == 1 and rows_of(table.read()) == before


def landings(spark):
    """A late row of an older file, a restated copy in the next file, a stray date and an unknown zone."""
    on = lambda day: {"ingested_at": dt.datetime(2024, 3, day)}
    return trips(spark, {**at("2024-01-10 08:00:00", tip_amount=1.0), **on(1)},
                 {**at("2030-01-01 08:00:00"), **on(1)},
                 {**at("2024-01-10 08:00:00", tip_amount=2.0, source_month="2024-02"), **on(2)},
                 {**at("2024-01-10 08:00:00", tip_amount=3.0), **on(3)},
                 {**at("2024-01-02 08:00:00"), **on(4)},
                 {**at("2024-02-02 08:00:00", PULocationID=77, source_month="2024-02"), **on(5)})


@pytest.mark.parametrize("splits", [(1,), (2, 4), (1, 2, 3, 4, 5)])
def test_refresh_by_landing_equals_full_build(spark, tmp_out, splits):
    landed, lookup, path = landings(spark), stage_zones(zones(spark)), f"{tmp_out}/fact"
    for day in splits:
        incremental.refresh_by_landing(spark, path, landed, lookup, dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc))
    incremental.refresh_by_landing(spark, path, landed, lookup)
    full = rows_of(star.fact_trip(silver_trips(stage_trips(landed), lookup)))
    assert rows_of(incremental.read_fact(spark, path)) == full and len(full) == 3
    assert incremental.refresh_by_landing(spark, path, landed, lookup)["mode"] == "none"
    assert rows_of(incremental.read_fact(spark, path)) == full


@pytest.mark.parametrize("before", [0, 1, 2, 3])
def test_restatements_wait_for_their_trip(spark, tmp_out, before):
    """``before`` of the three restatements come before the refresh, the others after it."""
    early, late, path = at("2024-01-10 08:00:00"), at("2024-02-03 08:00:00", source_month="2024-02"), f"{tmp_out}/fact"
    fact = lambda *rows: star.fact_trip(silver_trips(stage_trips(trips(spark, *rows)), stage_zones(zones(spark))))
    landed = dt.datetime(2024, 4, 1)
    feed = [{**late, "update_id": 1, "tip_amount": 7.0, "passenger_count": None, "ingested_at": landed},
            {**late, "update_id": 2, "tip_amount": 5.0, "ingested_at": dt.datetime(2024, 3, 1)},
            {**early, "tpep_pickup_datetime": None, "update_id": 3, "ingested_at": landed}]
    incremental.refresh_fact(spark, path, fact(early))
    for restatement in feed[:before]:
        merge.merge_restatements(spark, path, updates(spark, restatement))
    for _ in range(2):
        incremental.refresh_fact(spark, path, fact(early, late), dt.date(2024, 1, 1))
        merge.merge_restatements(spark, path, updates(spark, *feed[before:], feed[0]))
    status = {r.update_id: (r.status, r.tip_amount, r.passenger_count) for r in merge.restatement_status(spark, path).collect()}
    assert status == {1: ("applied", 7.0, None), 2: ("superseded", 7.0, None), 3: ("waiting", None, None)}
    assert sorted(r.tip_amount for r in incremental.read_fact(spark, path).collect()) == [2.0, 7.0]


def test_stored_rows_are_not_sorted_by_partition_first(spark, tmp_out):
    """A task that changes many stored trips would spill that sort."""
    table = StoredTable(spark, f"{tmp_out}/table")
    written = spark._jsparkSession.sharedState().statusStore()
    seen = written.executionsCount()
    table.load(days(spark, (1, "a", D1), (2, "b", D2), (3, "c", D1)), placed=True)
    table.replace([days(spark, (4, "d", D1)), days(spark, (5, "e", D2), (6, "f", D3))])
    runs = written.executionsList(int(seen), 1000)
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    plans = [plan for plan in plans if "WriteFiles" in plan and "value" in plan]
    assert len(plans) >= 3 and not any("Sort" in plan for plan in plans)
    assert rows_of(table.read()) == [(4, "d", D1), (5, "e", D2), (6, "f", D3)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
