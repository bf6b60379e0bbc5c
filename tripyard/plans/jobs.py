"""Composite jobs: raw landing, the gated batch job, and the star-schema build and refresh.

Each job writes its tables below an output folder and returns one row per
table written with its row count. Expensive intermediates (silver, the fact)
are written once and read back by everything downstream.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import quality, reports
from tripyard.operators.star import fact_trip
from tripyard.plans.incremental import read_fact, refresh_fact
from tripyard.plans.model import TripModel
from tripyard.session import new_work_dir
from tripyard.sources import readers
from tripyard.sources.readers import TripTables
from tripyard.sources.sinks import (
    csv_lines,
    publish_view,
    write_partitioned,
    write_single_csv,
    write_table,
)


class GateFailure(quality.QualityError):
    """The staging gate stopped a batch job; ``summary`` lists what was written."""

    def __init__(self, cause: quality.QualityError, summary: DataFrame):
        super().__init__(cause.table, cause.column, cause.rule, cause.failures)
        self.summary = summary


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def land_raw(spark: SparkSession, tables: str | TripTables, raw_dir: str) -> list[tuple[str, int]]:
    """Write Parquet copies of the trip and zone inputs, replacing earlier copies.

    Copies of Parquet tables keep every column, type, NULL and repeated row, and
    a CSV lookup is landed as delivered, all of it text. Monthly trip files are
    landed with the declared columns and types, so that they can be read like the
    Parquet table.
    """
    tables = TripTables.of(spark, tables)
    trips = tables.trips if tables.trip_files else spark.read.parquet(tables.path("trip_records"))
    zones = readers.read_zone_csv(spark, tables.zone_csv) if tables.zone_csv else spark.read.parquet(tables.path("zone_lookup"))
    out = []
    for name, source in (("raw_trips", trips), ("raw_zones", zones)):
        path = f"{raw_dir}/{name}"
        write_table(source, path)
        out.append((name, spark.read.parquet(path).count()))
    return out


def land_zone_csv(spark: SparkSession, csv: str, raw_dir: str) -> DataFrame:
    """Land a Parquet copy of a CSV zone lookup as delivered, replacing an earlier copy, and return it."""
    write_table(readers.read_zone_csv(spark, csv), f"{raw_dir}/raw_zones")
    return spark.read.parquet(f"{raw_dir}/raw_zones")


def raw_landing(spark: SparkSession, tables: str | TripTables, out_dir: str | None = None) -> DataFrame:
    """Land raw copies and report their row counts."""
    out_dir = out_dir or new_work_dir(spark, "raw_landing")
    return _summary(spark, land_raw(spark, tables, f"{out_dir}/raw"),
                    "output_name string, row_count bigint")


def run_gated_batch_job(spark: SparkSession, tables: str | TripTables, out_dir: str,
                        raise_on_failure: bool = True, min_duration: float = 0.0,
                        max_duration: float = 300.0) -> DataFrame:
    """Land, stage, gate, clean, then write silver and two reports as Parquet and CSV.

    The gate runs before any cleaning; when a check fails nothing downstream
    of it is written (earlier silver and reports stay as they were) and, with
    ``raise_on_failure``, :class:`GateFailure` is raised carrying the summary.
    Silver is computed once and read back for every later output.
    """
    schema = "output_name string, row_count bigint, gate_failed boolean"
    landed = land_raw(spark, tables, f"{out_dir}/raw")
    m = TripModel(spark, tables)
    checks = quality.gate_checks(min_duration, max_duration)
    try:
        quality.enforce_gate(m.stg_trips_narrow, "stg_trips", checks)
    except quality.QualityError as err:
        summary = _summary(spark, [(n, c, True) for n, c in landed], schema)
        if raise_on_failure:
            raise GateFailure(err, summary) from None
        return summary
    silver_path, zones_path = f"{out_dir}/silver/trips", f"{out_dir}/silver/zones"
    write_partitioned(m.silver_elapsed, silver_path, "pickup_date")
    write_table(m.stg_zones.select("location_id", "borough", "zone"), zones_path)
    silver = spark.read.schema(m.silver_elapsed.schema).parquet(silver_path)
    rows = landed + [("silver_trips", silver.count()),
                     ("silver_zones", spark.read.parquet(zones_path).count())]
    for name, report in (("daily_metrics", reports.daily_metrics(silver)),
                         ("card_vs_cash_share", reports.payment_share(silver))):
        path = f"{out_dir}/output/{name}"
        write_table(report, path)
        stored = spark.read.parquet(path)
        write_single_csv(stored, f"{out_dir}/output/csv_{name}")
        rows.append((name, stored.count()))
    return _summary(spark, [(n, c, False) for n, c in rows], schema)


def gated_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gated batch job into a fresh work folder; returns what it wrote.

    A gate failure is reported through ``gate_failed`` rather than raised.
    """
    return run_gated_batch_job(spark, tables_dir, new_work_dir(spark, "gated_batch"),
                               raise_on_failure=False)


# Star schema: (table, layer) in build order.
STAR_TABLES = [("stg_trips", "staging"), ("stg_zones", "staging"), ("silver_trips", "silver"),
               ("dim_zone", "marts"), ("dim_date", "marts"), ("fact_trip", "marts"),
               ("analytics_daily_metrics", "marts"), ("analytics_top_od_pairs_monthly", "marts"),
               ("analytics_tip_rate_borough_hour", "marts")]


def star_table_paths(warehouse: str) -> dict[str, str]:
    """Where each table of the star schema is stored below ``warehouse``."""
    return {name: f"{warehouse}/{layer}/{name}" for name, layer in STAR_TABLES}


def run_star_schema(spark: SparkSession, model: TripModel, warehouse: str,
                    stage: Callable[[DataFrame, str], DataFrame] = publish_view) -> DataFrame:
    """Build or refresh the star schema below ``warehouse`` (one folder per layer).

    Staging is published as views, or as ``stage`` does it; silver, dimensions and reports are rebuilt
    in full; the fact is loaded incrementally by ``trip_sk`` (full load when
    missing). Reports read the stored fact. A failing step raises and leaves
    the tables of earlier steps in place.
    """
    paths = star_table_paths(warehouse)
    staged = {"stg_trips": stage(model.stg_trips, "stg_trips"), "stg_zones": stage(model.stg_zones, "stg_zones")}
    # Each file of silver covers a short time, so the fact is stored by date from there as it lies.
    write_table(model.silver_by_time, paths["silver_trips"])
    silver = spark.read.schema(model.silver_by_time.schema).parquet(paths["silver_trips"])
    model.__dict__["silver"] = silver
    write_table(model.dim_zone, paths["dim_zone"])
    write_table(model.dim_date, paths["dim_date"])
    model.__dict__.pop("fact", None)
    refresh_fact(spark, paths["fact_trip"], model.fact, placed=True)
    fact = read_fact(spark, paths["fact_trip"], model.fact.schema)
    dim = spark.read.parquet(paths["dim_zone"])
    write_table(reports.daily_metrics(fact), paths["analytics_daily_metrics"])
    write_table(reports.top_routes(fact), paths["analytics_top_od_pairs_monthly"])
    write_table(reports.tip_rate(fact, dim), paths["analytics_tip_rate_borough_hour"])
    counts = [(name, "staging", table.count()) for name, table in staged.items()]
    # An empty partitioned table has no file to take a schema from.
    counts += [(name, layer, (fact if name == "fact_trip" else spark.read.parquet(paths[name])).count())
               for name, layer in STAR_TABLES if layer != "staging"]
    return _summary(spark, counts, "table_name string, layer string, row_count bigint")


def export_reports(spark: SparkSession, model: TripModel, out_dir: str) -> DataFrame:
    """Export the reports and dimensions as one CSV file each below ``out_dir``, replacing earlier ones.

    Returns every line of every file with the name of its export.
    """
    exports = {"analytics_card_vs_cash_share_month": model.payment_share_star(), "analytics_daily_metrics": model.daily_metrics(),
               "analytics_tip_rate_borough_hour": model.tip_rate(), "analytics_top_od_pairs_monthly": model.top_routes(),
               "dim_date": model.dim_date_named, "dim_zone": model.dim_zone}
    lines = []
    for name, table in exports.items():
        write_single_csv(table, f"{out_dir}/{name}")
        lines.append(csv_lines(spark, f"{out_dir}/{name}").select(F.lit(name).alias("export_name"), "line"))
    return reduce(DataFrame.unionByName, lines)


def report_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All exports of the landed tables, line by line."""
    model = TripModel(spark, tables_dir)
    silver = model.persist_silver()  # read by every export
    model.__dict__["fact"] = fact_trip(silver)
    return export_reports(spark, model, new_work_dir(spark, "exports"))


def star_schema_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First full build of the star schema from every landed trip row."""
    return run_star_schema(spark, TripModel(spark, tables_dir), new_work_dir(spark, "star"))


def star_schema_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build from the files up to 2024-03, then refresh after the 2024-04 file lands."""
    warehouse = new_work_dir(spark, "star")
    run_star_schema(spark, TripModel(spark, tables_dir, F.col("source_month") <= "2024-03"),
                    warehouse)
    return run_star_schema(spark, TripModel(spark, tables_dir), warehouse)
