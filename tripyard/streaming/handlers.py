"""Per-micro-batch handlers for ``foreachBatch``.

Silver is kept partitioned by pickup date. A micro-batch touches only the
dates of its rows: those partitions are re-derived as the latest-file
survivor per business key over (stored rows + batch rows) and swapped in with
dynamic partition overwrite. "Latest file wins" is a maximum, so the result
does not depend on arrival order and replaying a batch changes nothing.
Reports are recomputed for the touched dates or months only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import month_label, round_half_away
from tripyard.operators import quality, reports
from tripyard.operators.cleaning import (
    SILVER_COLUMNS,
    dedupe_latest,
    known_zone_ids,
    valid_trips,
    with_boundary_duration,
    with_zone_flags,
    zone_reason,
)
from tripyard.operators.staging import stage_trips, stage_trips_narrow, stage_trips_with_ingestion
from tripyard.plans.merge import merge_restatements
from tripyard.sources.schemas import TRIP_UPDATE_SCHEMA
from tripyard.sources.sinks import table_exists, write_partitioned
from tripyard.streaming.sources import require_declared_columns


def _touched(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column in one micro-batch (dates or months)."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


class BronzeAppend:
    """Append staged rows (with ``ingested_at``) to the bronze table, once per batch id.

    Each batch writes its own ``batch_id=`` partition with overwrite, so a
    replayed batch replaces its earlier attempt instead of adding to it.
    """

    def __init__(self, bronze_path: str):
        self.bronze_path = bronze_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = require_declared_columns(batch)
        (stage_trips_with_ingestion(batch).write.mode("overwrite")
            .parquet(f"{self.bronze_path}/batch_id={batch_id}"))


def merge_latest(spark: SparkSession, path: str, rows: DataFrame, dates: list) -> None:
    """Merge ``rows`` into the silver-shaped table at ``path`` (latest file wins per key)."""
    if not table_exists(spark, path):
        write_partitioned(dedupe_latest(rows).select(*rows.columns), path, "pickup_date")
        return
    stored = spark.read.parquet(path).select(*rows.columns).where(F.col("pickup_date").isin(dates))
    merged = dedupe_latest(stored.unionByName(rows)).select(*rows.columns)
    write_partitioned(merged, path, "pickup_date", dynamic=True)


class SilverMerge:
    """Clean each micro-batch and merge it into silver (and optionally the quarantine).

    ``reports`` may name 'daily_metrics', 'hourly_windows' and 'top_routes';
    each is refreshed for the dates or months the batch touched.
    """

    def __init__(self, spark: SparkSession, zones: DataFrame, out_dir: str,
                 quarantine: bool = False, reports: tuple[str, ...] = ()):
        self.spark = spark
        self.zone_ids = known_zone_ids(zones)
        self.out_dir = out_dir
        self.quarantine = quarantine
        self.reports = reports

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch = require_declared_columns(batch)
        valid = valid_trips(with_boundary_duration(stage_trips(batch)))
        cleaned = (with_zone_flags(valid, self.zone_ids)
                   .withColumn("reason", zone_reason())
                   .withColumn("pickup_date", F.to_date("pickup_ts"))
                   .withColumn("pickup_hour", F.hour("pickup_ts").cast("long"))
                   .select(*SILVER_COLUMNS, "reason"))
        # Read three times below; a lost block is recomputed from the replayable batch.
        cleaned = cleaned.persist()
        try:
            dates = _touched(cleaned, "pickup_date")
            if not dates:
                return
            good = cleaned.where(F.col("reason").isNull()).drop("reason")
            merge_latest(spark, self.path("silver"), good, dates)
            if self.quarantine:
                bad = cleaned.where(F.col("reason").isNotNull())
                merge_latest(spark, self.path("quarantine"), bad, dates)
            self._refresh_reports(dates)
        finally:
            cleaned.unpersist()

    def _refresh_reports(self, dates: list) -> None:
        spark = self.spark
        if not self.reports:
            return
        if not table_exists(spark, self.path("silver")):
            return  # no trip with known zones yet
        silver = spark.read.parquet(self.path("silver"))
        touched = silver.where(F.col("pickup_date").isin(dates))
        if "daily_metrics" in self.reports:
            write_partitioned(reports.daily_metrics(touched), self.path("daily_metrics"),
                              "pickup_date", dynamic=True)
        if "hourly_windows" in self.reports:
            write_partitioned(hourly_windows(touched), self.path("hourly_windows"),
                              "pickup_date", dynamic=True)
        if "top_routes" in self.reports:
            months = sorted({d.strftime("%Y-%m") for d in dates})
            in_months = silver.where(month_label("pickup_date").isin(months))
            fact_like = in_months.withColumnRenamed("pu_location_id", "pu_zone_id") \
                                 .withColumnRenamed("do_location_id", "do_zone_id")
            write_partitioned(reports.top_routes(fact_like), self.path("top_routes"),
                              "pickup_month", dynamic=True)


def hourly_windows(silver: DataFrame) -> DataFrame:
    """Tumbling one-hour windows of wall-clock pickup time: trips and revenue (2 dp)."""
    w = F.window("pickup_ts", "1 hour")
    return (silver.groupBy(w.alias("w"))
                  .agg(F.count(F.lit(1)).alias("trip_count"),
                       round_half_away(F.sum("total_amount"), 2).alias("revenue"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "trip_count", "revenue",
                          F.to_date(F.col("w.start")).alias("pickup_date")))


class RestatementMerge:
    """Merge each micro-batch of restatements into the stored fact."""

    def __init__(self, spark: SparkSession, fact_path: str, state_path: str):
        self.spark, self.fact_path, self.state_path = spark, fact_path, state_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merge_restatements(self.spark, self.fact_path, require_declared_columns(batch, TRIP_UPDATE_SCHEMA), self.state_path)


def running_gate_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per file month, violations of each gate check and rows checked.

    Kept in the query's state store; in update mode each micro-batch emits the
    new running totals of the months it touched.
    """
    narrow = stage_trips_narrow(stream, extra=["source_month"])
    checks = quality.gate_checks()
    return narrow.groupBy("source_month").agg(
        *[F.count_if(ch.violation()).alias(f"f{ch.order}") for ch in checks],
        F.count(F.lit(1)).alias("rows_checked"))


def gate_counts_by_check(counts: DataFrame) -> DataFrame:
    """Running counts as one row per (file month, gate check)."""
    rows = F.array(*[F.struct(F.lit(ch.order).cast("int").alias("check_order"),
                              F.lit(ch.column).alias("column_name"), F.lit(ch.rule).alias("rule"),
                              F.col(f"f{ch.order}").cast("long").alias("failures"))
                     for ch in quality.gate_checks()])
    return (counts.select("source_month", F.col("rows_checked").cast("long").alias("rows_checked"),
                          F.inline(rows))
                  .select("source_month", "check_order", "column_name", "rule", "failures",
                          "rows_checked")
                  .orderBy("source_month", "check_order"))


class CountsUpsert:
    """Write the changed running counts (update mode) into a table keyed by file month."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_partitioned(batch, self.path, "source_month", dynamic=True)
