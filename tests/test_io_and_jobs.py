"""Sources and sinks round trips, monthly ingest, and the composite jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import at, trips, write_tables, zones
from tripyard.operators import graph
from tripyard.operators.staging import stage_zones
from tripyard.plans import batch, incremental, jobs
from tripyard.plans.model import TripModel
from tripyard.sources import readers
from tripyard.sources.schemas import RAW_TRIP_COLUMNS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_zone_csv_scans(spark, small_dir, tmp_out):
    zones = readers.TripTables(spark, small_dir).zones
    (zones.coalesce(1).write.option("header", True).option("ignoreTrailingWhiteSpace", False)
          .option("ignoreLeadingWhiteSpace", False).csv(f"{tmp_out}/zones_csv"))
    as_text = readers.read_zone_csv(spark, f"{tmp_out}/zones_csv")
    assert dict(as_text.dtypes)["LocationID"] == "string"
    inferred = readers.read_zone_csv(spark, f"{tmp_out}/zones_csv", infer_types=True)
    assert dict(inferred.dtypes)["LocationID"] == "int"
    want = rows(stage_zones(zones).fillna(""))
    assert rows(stage_zones(as_text).fillna("")) == want


def test_monthly_files_are_tagged_with_the_file_month(spark, tmp_out):
    jan = trips(spark, at("2024-01-31 23:50:00"), at("2002-12-31 10:00:00")).drop("source_month")
    feb = trips(spark, at("2024-02-01 08:00:00")).drop("source_month").withColumn("extra_col", F.lit(1))
    jan.write.parquet(f"{tmp_out}/landed/yellow_2024-01.parquet")
    feb.write.parquet(f"{tmp_out}/landed/yellow_2024-02.parquet")
    tagged = readers.read_monthly_trip_files(spark, {
        "2024-01": f"{tmp_out}/landed/yellow_2024-01.parquet",
        "2024-02": f"{tmp_out}/landed/yellow_2024-02.parquet"})
    months = sorted(r["source_month"] for r in tagged.collect())
    assert months == ["2024-01", "2024-01", "2024-02"]
    assert "extra_col" not in tagged.columns
    folder = readers.read_landed_trip_folder(spark, f"{tmp_out}/landed")
    assert sorted(r["source_month"] for r in folder.collect()) == months
    with pytest.raises(readers.MissingColumnError):
        readers.conform(jan.drop("fare_amount"), readers.TRIP_RECORD_SCHEMA, "trips")


def test_raw_landing_round_trip(spark, small_dir, tmp_out):
    out = {r["output_name"]: r["row_count"] for r in
           jobs.raw_landing(spark, small_dir, tmp_out).collect()}
    source = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    copy = spark.read.parquet(f"{tmp_out}/raw/raw_trips")
    assert copy.dtypes == source.dtypes and out["raw_trips"] == source.count()
    assert copy.exceptAll(source).count() == 0 and source.exceptAll(copy).count() == 0
    assert set(RAW_TRIP_COLUMNS) <= set(copy.columns)


def test_star_build_counts_equal_the_queries_and_refresh_is_idempotent(spark, small_dir, tmp_out):
    built = {r["table_name"]: r["row_count"] for r in jobs.run_star_schema(
        spark, TripModel(spark, small_dir), f"{tmp_out}/star").collect()}
    assert built["stg_trips"] == batch.staged_trips(spark, small_dir).count()
    assert built["silver_trips"] == built["fact_trip"] == batch.silver_trips(spark, small_dir).count()
    assert built["dim_date"] == batch.dim_date(spark, small_dir).count()
    assert built["analytics_top_od_pairs_monthly"] == batch.top_routes(spark, small_dir).count()
    assert built["analytics_tip_rate_borough_hour"] == batch.tip_rate(spark, small_dir).count()
    fact_path = f"{tmp_out}/star/marts/fact_trip"
    before = rows(incremental.read_fact(spark, fact_path))
    again = {r["table_name"]: r["row_count"] for r in jobs.run_star_schema(
        spark, TripModel(spark, small_dir), f"{tmp_out}/star").collect()}
    assert again == built
    assert rows(incremental.read_fact(spark, fact_path)) == before


def test_backfill_resumes_after_the_last_completed_month(spark, small_dir, tmp_out):
    target = f"{tmp_out}/fact"
    incremental.backfill_fact(spark, small_dir, target, ["2024-01", "2024-02"])
    resumed = incremental.backfill_fact(spark, small_dir, target,
                                        ["2024-01", "2024-02", "2024-03", "2024-04"])
    fresh = incremental.backfill_fact(spark, small_dir, f"{tmp_out}/fresh",
                                      ["2024-01", "2024-02", "2024-03", "2024-04"])
    assert rows(resumed) == rows(fresh)
    done = sorted(r[0] for r in spark.read.parquet(target + "__progress").collect())
    assert done == ["2024-01", "2024-02", "2024-03", "2024-04"]


def test_reachability_matches_union_find(spark, small_dir):
    m = TripModel(spark, small_dir)
    got = {r["zone_id"]: (r["component_id"], r["component_size"])
           for r in graph.zone_reachability(m.fact, m.dim_zone).collect()}
    parent = {z: z for z in got}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in m.fact.select("pu_zone_id", "do_zone_id").distinct().collect():
        a, b = find(r[0]), find(r[1])
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for z in got:
        members.setdefault(find(z), []).append(z)
    for z in got:
        comp = members[find(z)]
        assert got[z] == (min(comp), len(comp))


def test_gated_job_query_reports_gate_failure(spark, small_dir):
    out = {r["output_name"]: r["gate_failed"] for r in jobs.gated_batch_job(spark, small_dir).collect()}
    assert out == {"raw_trips": True, "raw_zones": True}


def test_folder_scan_refuses_incomplete_files(spark, tmp_out):
    whole = trips(spark, {}).drop("source_month", "ingested_at")
    whole.write.parquet(f"{tmp_out}/trips/2024-01")
    assert [r["source_month"] for r in readers.read_landed_trip_folder(spark, f"{tmp_out}/trips").collect()] == ["2024-01"]
    whole.drop("fare_amount").write.parquet(f"{tmp_out}/trips/2024-02")
    with pytest.raises(readers.MissingColumnError, match="fare_amount"):
        readers.read_landed_trip_folder(spark, f"{tmp_out}/trips")


def test_jobs_work_when_no_trip_survives(spark, tmp_out):
    trips(spark, {"trip_distance": -1.0}).write.parquet(f"{tmp_out}/trip_records.parquet")
    zones(spark).write.parquet(f"{tmp_out}/zone_lookup.parquet")
    assert batch.fact_trip(spark, tmp_out).count() == 0
    assert batch.silver_trips_elapsed(spark, tmp_out).count() == 0
    built = {r["table_name"]: r["row_count"] for r in jobs.star_schema_build(spark, tmp_out).collect()}
    assert built["fact_trip"] == 0 and built["stg_trips"] == 1


def test_jobs_read_monthly_files_and_a_csv_lookup(spark, tmp_out):
    landed = trips(spark, at("2024-01-05 08:00:00"), at("2024-01-31 23:55:00", source_month="2024-02"),
                   at("2024-02-03 09:00:00", DOLocationID=3, source_month="2024-02"),
                   at("2024-02-03 09:00:00", DOLocationID=99, source_month="2024-02"))
    lookup = zones(spark, extra=[(4, "Unknown", "N/A", None)])
    folder = write_tables(f"{tmp_out}/tables", landed, lookup)
    for month in ("2024-01", "2024-02"):
        (landed.where(F.col("source_month") == month).drop("source_month", "ingested_at")
               .write.parquet(f"{tmp_out}/monthly/trips_{month}.parquet"))
    lookup.coalesce(1).write.option("header", True).csv(f"{tmp_out}/zones_csv")
    files = readers.TripTables(spark, f"{tmp_out}/none", f"{tmp_out}/monthly", f"{tmp_out}/zones_csv")
    assert files.trips.where("ingested_at is null").count() == 0

    built = [rows(jobs.run_star_schema(spark, TripModel(spark, tables), f"{tmp_out}/star{i}"))
             for i, tables in enumerate((folder, files))]
    assert built[0] == built[1]
    for table in ("silver/silver_trips", "marts/fact_trip", "marts/dim_zone"):
        one, other = (rows(spark.read.parquet(f"{tmp_out}/star{i}/{table}")) for i in range(2))
        assert one == other and one
    gated = [rows(jobs.run_gated_batch_job(spark, tables, f"{tmp_out}/gated{i}"))
             for i, tables in enumerate((folder, files))]
    assert gated[0] == gated[1] and ("raw_trips", 4, False) in gated[0]
    one, other = (rows(spark.read.parquet(f"{tmp_out}/gated{i}/raw/raw_trips").drop("ingested_at")) for i in range(2))
    assert one == other
    assert rows(spark.read.parquet(f"{tmp_out}/gated1/raw/raw_zones")) == rows(lookup.withColumn("LocationID", F.col("LocationID").cast("string")))


def test_quality_suite_sets_the_exit_status(spark, tmp_out, capsys):
    from tripyard.__main__ import main

    good = write_tables(f"{tmp_out}/good", trips(spark, at("2024-01-05 08:00:00")), zones(spark))
    assert main(["quality-suite", good]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 21 and all(line.endswith(": 0") for line in lines)
    far = write_tables(f"{tmp_out}/far", trips(spark, at("2024-01-05 08:00:00", trip_distance=100.5)), zones(spark))
    assert main(["quality-suite", far]) == 1
    assert [line for line in capsys.readouterr().out.splitlines() if not line.endswith(": 0")] == [
        "stg_trips.trip_distance distance_range: 1"]


def test_writing_jobs_need_an_output_folder():
    from tripyard.__main__ import main

    with pytest.raises(SystemExit):
        main(["star-build", "anywhere"])
