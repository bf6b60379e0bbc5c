"""Surrogate key, date dimension and report semantics on small inputs."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tests.rows import at, trips, zones
from tripyard.functions.columns import plain_double_text
from tripyard.operators import reports, star
from tripyard.operators.cleaning import silver_trips
from tripyard.operators.staging import stage_trips, stage_zones


def fact_of(spark, *rows, zone_ids=(1, 2, 3)):
    return star.fact_trip(silver_trips(stage_trips(trips(spark, *rows)),
                                       stage_zones(zones(spark, zone_ids))))


def test_plain_double_text(spark):
    df = spark.createDataFrame([(12.5,), (10.0,), (-3.0,), (1.0e7,), (123456789.25,), (None,)],
                               "x double")
    got = [r[0] for r in df.select(plain_double_text("x")).collect()]
    assert got == ["12.5", "10.0", "-3.0", "10000000.0", "123456789.25", None]


def test_surrogate_key_text_and_null_vendor(spark):
    row = fact_of(spark, {"VendorID": None, "fare_amount": 12.5, "total_amount": 16.0}).first()
    text = "|2024-01-01 10:00:00|2024-01-01 10:20:00|1|2|12.5|16.0"
    assert row["trip_sk"] == hashlib.md5(text.encode()).hexdigest()
    assert row["pu_zone_id"] == 1 and row["do_zone_id"] == 2


def test_week_numbers_and_weekend(spark):
    rows = [at("2009-01-01 08:00:00"), at("2023-12-31 08:00:00"), at("2024-01-01 08:00:00")]
    silver = silver_trips(stage_trips(trips(spark, *rows)), stage_zones(zones(spark)))
    got = {r["date_day"]: (r["week_of_year"], r["is_weekend"])
           for r in star.dim_date(silver).collect()}
    assert got == {dt.date(2009, 1, 1): ("00", False), dt.date(2023, 12, 31): ("52", True),
                   dt.date(2024, 1, 1): ("01", False)}
    named = {r["date_day"]: (r["day_of_week_num"], r["day_name"], r["is_weekend"])
             for r in star.dim_date_named(silver).collect()}
    assert named[dt.date(2023, 12, 31)] == (0, "Sunday", 1)
    assert named[dt.date(2024, 1, 1)] == (1, "Monday", 0)


def test_payment_share_counts_every_type_in_denominator(spark):
    rows = [at("2024-01-01 08:00:00", payment_type=1), at("2024-01-02 08:00:00", payment_type=2),
            at("2024-01-03 08:00:00", payment_type=3), at("2024-01-04 08:00:00", payment_type=None)]
    got = [(r["payment_label"], r["trip_count"], r["month_trip_count"], r["share_pct"])
           for r in reports.payment_share(fact_of(spark, *rows)).collect()]
    assert got == [("card", 1, 4, 25.0), ("cash", 1, 4, 25.0)]


def test_stray_year_reported_under_its_month(spark):
    rows = [at("2002-12-31 23:00:00", source_month="2024-01"), at("2024-01-05 08:00:00")]
    months = [r["pickup_month"] for r in reports.payment_share(fact_of(spark, *rows)).collect()]
    assert months == ["2002-12", "2024-01"]


def test_eleven_tied_routes_keep_lowest_zone_ids(spark):
    ids = tuple(range(1, 13))
    rows = [at(f"2024-01-01 {h:02d}:00:00", PULocationID=i, DOLocationID=i + 1)
            for h, i in enumerate(range(1, 12))]
    top = reports.top_routes(fact_of(spark, *rows, zone_ids=ids)).collect()
    assert [r["pu_zone_id"] for r in top] == list(range(1, 11))
    assert [r["rank_in_month"] for r in top] == list(range(1, 11))


def test_daily_metrics_zero_distance(spark):
    rows = [at("2024-01-01 08:00:00", trip_distance=0.0, total_amount=10.005),
            at("2024-01-02 08:00:00", trip_distance=2.0, fare_amount=10.0),
            at("2024-01-02 09:00:00", trip_distance=0.0)]
    got = {r["pickup_date"]: (r["trip_count"], r["avg_fare_per_mile"])
           for r in reports.daily_metrics(fact_of(spark, *rows)).collect()}
    assert got == {dt.date(2024, 1, 1): (1, None), dt.date(2024, 1, 2): (2, 5.0)}


def test_tip_rate_null_borough_last_and_repeated_zone_once(spark):
    z = zones(spark, (1, 2), extra=[(1, "Manhattan", "Zone 1", "Yellow Zone")])
    fact = star.fact_trip(silver_trips(stage_trips(trips(spark, at("2024-01-01 08:00:00"))),
                                       stage_zones(z)))
    dim = star.dim_zone(stage_zones(z))
    rows = reports.tip_rate(fact, dim).collect()
    assert [(r["pickup_borough"], r["trip_count"], r["tip_rate_pct"]) for r in rows] == \
        [("Manhattan", 1, 20.0)]
    orphan = fact.withColumn("pu_zone_id", F.lit(77))
    rows = reports.tip_rate(orphan.unionByName(fact), dim).collect()
    assert [r["pickup_borough"] for r in rows] == ["Manhattan", None]


def test_empty_reports(spark):
    fact = fact_of(spark, {}).where(F.lit(False))
    assert reports.daily_metrics(fact).count() == 0
    assert reports.top_routes(fact).count() == 0
    assert reports.payment_share(fact).count() == 0
