"""Invariants and physical-plan properties of the core jobs."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tripyard.operators import cleaning
from tripyard.operators.staging import stage_zones
from tripyard.plans.model import TripModel


def plan_text(df) -> str:
    """The physical plan as ``DataFrame.explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(TripModel(spark, small_dir).silver)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows(TripModel(spark, small_dir).silver)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_cleaning_is_idempotent(spark, small_dir):
    m = TripModel(spark, small_dir)
    silver = m.silver
    again = cleaning.silver_trips(silver.drop("pickup_date", "pickup_hour", "trip_duration_min"),
                                  m.stg_zones)
    assert rows(again) == rows(silver)


def test_zone_checks_are_broadcast_semi_joins(spark, small_dir):
    text = plan_text(TripModel(spark, small_dir).silver)
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_top_routes_limits_each_month_before_and_after_the_shuffle(spark, small_dir):
    m = TripModel(spark, small_dir)
    from tripyard.operators.reports import top_routes
    text = plan_text(top_routes(m.fact))
    assert text.count("WindowGroupLimit") >= 2


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    staged = TripModel(spark, small_dir).stg_trips.where(F.col("fare_amount") > 100)
    text = plan_text(staged.select("pickup_ts", "fare_amount"))
    assert "PushedFilters: [IsNotNull(fare_amount), GreaterThan(fare_amount,100.0)]" in text
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,fare_amount:double>" in text


def test_core_plans_stay_on_the_jvm(spark, small_dir):
    m = TripModel(spark, small_dir)
    from tripyard.operators import reports
    for df in (m.stg_trips, m.silver, m.fact, reports.daily_metrics(m.fact),
               reports.tip_rate(m.fact, m.dim_zone)):
        text = plan_text(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text
        assert "BatchEvalPython" not in text


def test_zone_lookup_repeats_never_multiply_trips(spark, small_dir):
    m = TripModel(spark, small_dir)
    doubled = m.stg_zones.unionByName(m.stg_zones)
    assert cleaning.silver_trips(m.stg_trips, doubled).count() == m.silver.count()
    assert stage_zones(m.raw_zones).count() == m.raw_zones.count()
