"""Withdrawn files, corrected fares, refreshed reports and audited publishing on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import at, trips, write_tables, zones
from tests.test_stored import Stopped, stop_at
from tripyard.operators import completeness, reports, star
from tripyard.operators.cleaning import silver_trips
from tripyard.operators.staging import stage_trips, stage_zones
from tripyard.plans import corrections, incremental, publishing, report_refresh, zone_history
from tripyard.plans.model import TripModel
from tripyard.sources.stored import StoredTable


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def of(month, pickup, **values):
    return at(pickup, source_month=month, **values)


FILES = [of("2024-01", "2024-01-10 08:00:00", tip_amount=1.0), of("2024-02", "2024-01-10 08:00:00", tip_amount=2.0),
         of("2024-03", "2024-01-10 08:00:00", tip_amount=3.0), of("2024-03", "2024-01-10 09:00:00"),
         of("2024-03", "2024-03-05 08:00:00"), of("2024-02", "2024-03-06 08:00:00"), of("2024-02", "2024-02-07 08:00:00", fare_amount=-1.0),
         of("2024-03", "2024-02-07 08:00:00")]


def built(spark, rows):
    return star.fact_trip(silver_trips(stage_trips(trips(spark, *rows)), stage_zones(zones(spark))))


@pytest.mark.parametrize("order", [("2024-02", "2024-03"), ("2024-03", "2024-02")])
def test_withdrawn_files_leave_what_the_others_hold(spark, tmp_out, order):
    landed, lookup, path = trips(spark, *FILES), stage_zones(zones(spark)), f"{tmp_out}/fact"
    incremental.refresh_fact(spark, path, built(spark, FILES))
    gone = set()
    for month in order:
        gone.add(month)
        assert incremental.withdraw_file(spark, path, landed, lookup, month) > 0
        want = rows_of(built(spark, [r for r in FILES if r["source_month"] not in gone]))
        assert rows_of(incremental.read_fact(spark, path)) == want
        assert incremental.withdraw_file(spark, path, landed, lookup, month) == 0
    for month in order:
        incremental.take_in_file(spark, path, landed, lookup, month)
    assert rows_of(incremental.read_fact(spark, path)) == rows_of(built(spark, FILES))
    assert incremental.withdrawn_files(StoredTable(spark, path)) == []


@pytest.mark.parametrize("step,count,changed", [("staged", 1, False), ("decided", 1, True), ("stored", 1, True), ("stored", 2, True)])
def test_stopped_withdrawal_is_finished_or_dropped(spark, tmp_out, step, count, changed):
    landed, lookup, path = trips(spark, *FILES), stage_zones(zones(spark)), f"{tmp_out}/fact"
    incremental.refresh_fact(spark, path, built(spark, FILES))
    with pytest.raises(Stopped):
        incremental.withdraw_file(spark, StoredTable(spark, path, on_step=stop_at(step, count)), landed, lookup, "2024-03")
    left = rows_of(built(spark, [r for r in FILES if r["source_month"] != "2024-03"]))
    assert rows_of(incremental.read_fact(spark, path)) == (left if changed else rows_of(built(spark, FILES)))
    incremental.withdraw_file(spark, path, landed, lookup, "2024-03")
    assert rows_of(incremental.read_fact(spark, path)) == rows_of(spark.read.parquet(path).select(star.FACT_COLUMNS)) == left


def test_withdrawing_the_only_file_empties_the_fact(spark, tmp_out):
    only, path = FILES[:1], f"{tmp_out}/fact"
    incremental.refresh_fact(spark, path, built(spark, only))
    incremental.withdraw_file(spark, path, trips(spark, *only), stage_zones(zones(spark)), "2024-01")
    assert rows_of(incremental.read_fact(spark, path)) == []
    incremental.refresh_fact(spark, path, built(spark, only))
    assert rows_of(incremental.read_fact(spark, path)) == rows_of(built(spark, only))


def test_corrected_fares_replace_earlier_ones_in_any_order(spark, tmp_out):
    day = lambda n: dt.datetime(2024, 5, n)
    same = "2024-01-10 08:00:00"
    deliveries = [[of("2024-01", same, fare_amount=10.0, ingested_at=day(9)), of("2024-01", "2024-01-11 08:00:00", VendorID=None)],
                  [of("2024-02", same, fare_amount=11.0, total_amount=None, ingested_at=day(2)), of("2024-02", same, fare_amount=12.0, total_amount=1.0, ingested_at=day(2))],
                  [of("2024-02", same, fare_amount=13.0, total_amount=9.0, ingested_at=day(1)), of("2024-03", same, fare_amount=-14.0),
                   of("2024-01", same, fare_amount=10.0, ingested_at=day(9))]]
    for first in range(3):
        path = f"{tmp_out}/{first}"
        for rows in [*deliveries[first:], *deliveries[:first], deliveries[first]]:
            corrections.take_in_charges(spark, path, trips(spark, *rows), stage_zones(zones(spark)))
        got = corrections.read_trips(spark, path).select("vendor_id", "fare_amount", "source_month", "earlier_charges")
        assert rows_of(got) == [(1, 12.0, "2024-02", 3), (None, 10.0, "2024-01", 0)]


def test_refunds_cancel_exactly_opposite_trips(spark):
    sold = [at("2024-01-10 08:00:00", total_amount=20.0), at("2024-01-10 09:00:00", total_amount=None), at("2024-01-10 10:00:00", total_amount=5.0)]
    back = [at("2024-01-10 08:00:00", fare_amount=-10.0, total_amount=-20.0)] * 2 + [
        at("2024-01-10 09:00:00", fare_amount=-10.0, total_amount=None), at("2024-01-10 10:00:00", fare_amount=-10.0, total_amount=-4.0),
        {"tpep_pickup_datetime": None, "fare_amount": -1.0}]
    net = lambda rows: [tuple(r) for r in reports.net_revenue(built(spark, sold), stage_trips(trips(spark, *rows))).collect()]
    day = dt.date(2024, 1, 10)
    assert net(back) == [(None, 0, 0.0, 0, 0.0, 1), (day, 3, 25.0, 2, 5.0, 1)]
    assert net(back[:0]) == [(day, 3, 25.0, 0, 25.0, 0)]


def test_zone_versions_follow_deliveries(spark, tmp_out):
    path, day = f"{tmp_out}/zones", lambda n: dt.date(2024, 1, n)
    lookup = lambda *rows: stage_zones(spark.createDataFrame(list(rows), zones(spark).schema))
    a, b, moved = (1, "North", "A", None), (2, "South", "B", "x"), (2, "south", "B", "x")
    zone_history.take_in_zones(spark, path, lookup(a, b, b), day(1))
    zone_history.take_in_zones(spark, path, lookup(), day(3))  # is delivered again on the same day
    for _ in range(2):
        zone_history.take_in_zones(spark, path, lookup(a, moved), day(3))
    zone_history.take_in_zones(spark, path, lookup(moved), day(5))
    zone_history.take_in_zones(spark, path, lookup(a, moved), day(7))
    with pytest.raises(ValueError):
        zone_history.take_in_zones(spark, path, lookup(a), day(6))
    fact = built(spark, [at(f"{d} 08:00:00", PULocationID=z) for d, z in (("2023-12-01", 2), ("2024-01-02", 2), ("2024-01-03", 2), ("2024-01-05", 1), ("2024-01-07", 1))])
    got = zone_history.pickups_by_version(fact, zone_history.read_history(spark, path), zone_history.first_delivery(spark, path))
    assert [tuple(r) for r in got.select("zone_id", "valid_from", "valid_to", "borough", "pickups").collect()] == [
        (1, day(1), day(5), "North", 0), (1, day(7), None, "North", 1), (2, day(1), day(3), "South", 2), (2, day(3), None, "south", 1)]


def test_late_trips_are_forecast_from_older_files(spark):
    as_of = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    landed = lambda month, day, n: [of(month, "2024-01-10 08:00:00", ingested_at=day)] * n
    known = trips(spark, *landed("2024-01", dt.datetime(2024, 2, 5, 6), 6), *landed("2024-01", dt.datetime(2024, 2, 20), 2),
                  *landed("2024-02", dt.datetime(2024, 3, 5, 6), 3))
    later = trips(spark, *landed("2024-02", dt.datetime(2024, 3, 20), 9))
    growth = completeness.growth_ahead(known.unionByName(later), as_of)
    assert growth == pytest.approx({"2024-01": 1.0, "2024-02": 8 / 6})
    fact = built(spark, [of("2024-02", f"2024-02-01 0{h}:00:00") for h in range(3)])
    assert [tuple(r) for r in completeness.expected_trips(fact, growth).collect()] == [(dt.date(2024, 2, 1), 3, pytest.approx(4.0))]


def test_reports_follow_a_reloaded_month(spark, tmp_out):
    old = [r for r in FILES if r["source_month"] < "2024-03"]
    silver_of = lambda rows: silver_trips(stage_trips(trips(spark, *rows)), stage_zones(zones(spark)))
    silver, kept, batch = f"{tmp_out}/silver", f"{tmp_out}/reports", silver_of([r | {"payment_type": 3} for r in FILES if r["source_month"] == "2024-03"])
    incremental.load_or_upsert(spark, silver, silver_of(old), [])
    report_refresh.store_reports(spark, spark.read.parquet(silver), kept)
    read = lambda name: StoredTable(spark, f"{kept}/{name}", "pickup_month").read()
    for _ in range(2):
        dates = report_refresh.reload_month_with_reports(spark, silver, kept, batch)
        assert sorted(map(str, dates)) == ["2024-01-10", "2024-02-07", "2024-03-05"]
        whole = spark.read.parquet(silver)
        daily = reports.daily_metrics(whole)
        share = reports.payment_share(whole)
        assert rows_of(read("daily_metrics").select(daily.columns)) == rows_of(daily) and daily.count() == 4
        assert rows_of(read("card_vs_cash_share").select(share.columns)) == rows_of(share)  # January's only card trip is gone


def test_published_tables_change_together_or_not_at_all(spark, tmp_out):
    good, root = write_tables(f"{tmp_out}/good", trips(spark, *FILES), zones(spark)), f"{tmp_out}/root"
    bad = write_tables(f"{tmp_out}/bad", trips(spark, *[r | {"payment_type": 9} for r in FILES + [at("2024-01-01 08:00:00")]]), zones(spark))
    seen = lambda: {name: rows_of(table.select([F.col(c).cast("string") for c in table.columns]).fillna("")) for name, table in publishing.read_published(spark, root).items()}
    assert publishing.build_and_publish(spark, TripModel(spark, bad), root)[0] is False
    assert publishing.published(spark, root) == {}
    assert publishing.build_and_publish(spark, TripModel(spark, good), root) == (True, {})
    before = seen()
    accepted, shares = publishing.build_and_publish(spark, TripModel(spark, bad), root)
    assert not accepted and shares == {"silver_trips.payment_type accepted_values": 1.0}
    assert seen() == before and spark.table("stg_trips").count() == len(FILES)
    assert publishing.build_and_publish(spark, TripModel(spark, bad), root, max_share=1.0)[0] and seen() != before
