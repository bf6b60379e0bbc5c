"""Trip files of different schemas, quoted CSV text, exports, and reports worked out by hand."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.rows import at, trips, ts, updates, write_tables, zones
from tripyard.operators import audit, occupancy
from tripyard.operators.staging import UNSTAGED_TRIP_COLUMNS, stage_trips
from tripyard.plans import checks, jobs
from tripyard.plans.model import TripModel
from tripyard.sources import readers, sinks
from tripyard.sources.readers import TripTables


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_trip_files_of_different_schemas(spark, tmp_out):
    landed = trips(spark, at("2024-01-10 08:00:00", VendorID=None), at("2024-01-10 08:00:00", VendorID=None),
                   at("2024-02-10 08:00:00", source_month="2024-02"), at("2024-03-10 08:00:00", source_month="2024-03"),
                   at("2024-04-10 08:00:00", source_month="2024-04"))
    month = lambda m: landed.where(F.col("source_month") == m).drop("source_month", "ingested_at")
    wide = month("2024-01")
    wide = wide.select(*[F.col(c).cast("long").alias(c) if kind == "int" else F.col(c) for c, kind in wide.dtypes])
    mixed = month("2024-02")
    mixed = mixed.select(F.lit("x").alias("note"), *[F.col(c).alias(c.upper()) for c in reversed(mixed.columns) if c != "RatecodeID"])
    for name, df in {"2024-01": wide, "2024-02": mixed, "2024-03": month("2024-03").drop("fare_amount", "extra"), "2024-04": month("2024-04")}.items():
        df.write.parquet(f"{tmp_out}/trips/{name}")
    rejected = []
    read = readers.read_landed_trip_folder(spark, f"{tmp_out}/trips", optional=UNSTAGED_TRIP_COLUMNS, rejected=rejected)
    assert rows_of(stage_trips(read)) == rows_of(stage_trips(landed).where("source_month != '2024-03'"))
    assert {(r.month, tuple(r.missing)) for r in rejected} == {("2024-03", ("fare_amount", "extra"))}
    with pytest.raises(readers.MissingColumnError):
        readers.read_landed_trip_folder(spark, f"{tmp_out}/trips", optional=UNSTAGED_TRIP_COLUMNS)
    none = readers.read_landed_trip_folder(spark, f"{tmp_out}/trips/2024-03", rejected=[])
    assert none.count() == 0 and none.columns == read.columns


def test_csv_lookup_lands_as_delivered(spark, tmp_out):
    text = [("1", 'The "Old" Pier, North', " x ", "a\nb"), ("2", "N/A", None, ""), ("2", "N/A", None, ""), ("003", "Café", "Café", '"')]
    lines = io.StringIO()
    lines.write("LocationID,Borough,Zone,service_zone\n")
    for row in text:
        lines.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + "\n")
    path = f"{tmp_out}/zones.csv"
    with open(path, "w", newline="") as file:
        file.write(lines.getvalue())
    for _ in range(2):
        assert rows_of(jobs.land_zone_csv(spark, path, f"{tmp_out}/raw")) == sorted(text, key=repr)
    tables = TripTables(spark, write_tables(f"{tmp_out}/in", trips(spark, at("2024-01-10 08:00:00")), zones(spark)), zone_csv=path)
    jobs.land_raw(spark, tables, f"{tmp_out}/raw2")
    assert rows_of(spark.read.parquet(f"{tmp_out}/raw2/raw_zones")) == sorted(text, key=repr)
    assert [z.location_id for z in TripModel(spark, tables).stg_zones.collect()] == [1, 2, 2, 3]


def test_csv_reports_are_plain_and_quote_only_where_needed(spark, tmp_out):
    rows = [(1, 50.0, "a,b", dt.date(2024, 1, 2)), (2, 12345678.9, 'say "x"', None), (3, None, " plain ", None), (4, 1e-5, "two\nlines", None), (5, 0.1, "", None)]
    sinks.write_single_csv(spark.createDataFrame(rows, "id int, n double, t string, d date"), f"{tmp_out}/report")
    lines = [r.line for r in sinks.csv_lines(spark, f"{tmp_out}/report").collect()]
    assert lines == ["id,n,t,d", '1,50.0,"a,b",2024-01-02', '2,12345678.9,"say ""x""",', "3,, plain ,", '4,0.00001,"two\nlines",', "5,0.1,,"]


def test_exports_hold_what_their_queries_return(spark, tmp_out):
    folder = write_tables(f"{tmp_out}/in", trips(spark, at("2024-01-10 08:00:00"), at("2024-01-11 08:00:00", payment_type=2)),
                          zones(spark, extra=[(9, "Queens", 'A "b", c ', None)]))
    model = TripModel(spark, folder)
    for _ in range(2):
        lines = jobs.export_reports(spark, model, f"{tmp_out}/out").collect()
    of = lambda name: list(csv.reader(io.StringIO("\n".join(r.line for r in lines if r.export_name == name))))
    assert of("analytics_daily_metrics") == [["pickup_date", "trip_count", "revenue", "avg_fare_per_mile"],
                                             ["2024-01-10", "1", "13.5", "4.0"], ["2024-01-11", "1", "13.5", "4.0"]]
    assert sorted(of("dim_zone"))[3] == ["9", "Queens", 'A "b", c ', ""]
    assert len({r.export_name for r in lines}) == 6 and len(of("analytics_card_vs_cash_share_month")) == 3


def test_trips_in_progress_equals_counting_every_second(spark):
    rng = random.Random(6)
    spans = [(ts("2024-03-10 00:30:00") + dt.timedelta(seconds=rng.choice([0, 1800, rng.randrange(15000)])), rng.choice([0, 1, 60, 1800, 3600, rng.randrange(9000)]))
             for _ in range(60)] + [(ts("2024-03-12 01:00:00"), 4 * 3600 + 1)]
    spans = [(start, start + dt.timedelta(seconds=length)) for start, length in spans]
    want, hour = [], ts("2024-03-10 00:00:00")
    while hour < ts("2024-03-13 00:00:00"):
        busy = [(a, b) for a, b in spans if a < b and a < hour + dt.timedelta(hours=1) and b > hour]
        if busy:
            instants = sorted({hour, *(a for a, _ in busy if a >= hour)})
            counts = [sum(a <= t < b for a, b in busy) for t in instants]
            want.append((hour, len(busy), max(counts), instants[counts.index(max(counts))]))
        hour += dt.timedelta(hours=1)
    df = spark.createDataFrame(spans, "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz")
    assert sorted(map(tuple, occupancy.trips_in_progress(df).collect())) == want
    assert occupancy.trips_in_progress(df.limit(0)).count() == 0


def test_charge_balance(spark):
    parts = {"fare_amount": 10.1, "extra": 0.2, "mta_tax": 0.5, "tip_amount": 0.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0, "congestion_surcharge": 2.5}
    rows = [{**parts, "total_amount": t} for t in (14.3, 15.3, 14.0, None)] + [{**parts, "total_amount": 14.3, "congestion_surcharge": None}, {**parts, "total_amount": 14.3, "VendorID": None}]
    assert rows_of(audit.charge_balance(trips(spark, *rows))) == [("2024-01", 1, 5, 1, 2, 2, 0.7), ("2024-01", None, 1, 1, 0, 0, 0.0)]


def test_published_figures_drift(spark, tmp_out):
    on = lambda day: {"ingested_at": dt.datetime(2024, 3, day)}
    first = at("2024-01-10 08:00:00")
    landed = trips(spark, {**first, **on(1)}, {**at("2024-01-10 09:00:00", trip_distance=0.0), **on(5)}, {**at("2024-01-11 09:00:00", trip_distance=0.0), **on(5)})
    folder = write_tables(f"{tmp_out}/in", landed, zones(spark), updates(spark, {**first, "trip_distance": 5.0, **on(6)}))
    drift = lambda day: rows_of(checks.published_figures_drift(spark, folder, dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)))
    assert drift(2) == [(dt.date(2024, 1, 10), 1, 2, 13.5, 27.0, 4.0, 2.0), (dt.date(2024, 1, 11), None, 1, None, 13.5, None, None)]
    assert all(a == b for row in drift(7) for a, b in zip(row[1::2], row[2::2]))
