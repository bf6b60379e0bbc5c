"""Quality and audit queries over a folder of landed tables: ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import audit, quality, reports
from tripyard.plans.model import TripModel
from tripyard.sources.readers import TripTables


def _star_tables(m: TripModel) -> dict[str, DataFrame]:
    """Silver and fact written once, so the tests read stored tables instead of recomputing."""
    m.persist_silver()
    m.persist_fact()
    return {"stg_trips": m.stg_trips, "stg_zones": m.stg_zones, "silver_trips": m.silver,
            "dim_zone": m.dim_zone, "dim_date": m.dim_date, "fact_trip": m.fact}


def staging_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of the seven staging gate checks, all from one scan."""
    return quality.gate_violations(TripModel(spark, tables_dir).stg_trips_narrow)


def gate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failing staging gate check (no row when the gate passes).

    :func:`tripyard.operators.quality.enforce_gate` raises on the same check.
    """
    return quality.first_failing_check(staging_gate(spark, tables_dir))


def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the eleven not-null tested columns."""
    m = TripModel(spark, tables_dir)
    m.persist_silver()
    return quality.not_null_counts({"silver_trips": m.silver, "dim_zone": m.dim_zone,
                                    "dim_date": m.dim_date, "fact_trip": m.fact})


def dq_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of the star schema's keys."""
    m = TripModel(spark, tables_dir)
    return quality.repeated_values({"dim_zone": m.dim_zone, "dim_date": m.dim_date,
                                    "fact_trip": m.fact})


def dq_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver payment types outside 1-6 with their counts."""
    return quality.unaccepted_payment_types(TripModel(spark, tables_dir).silver)


def dq_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone foreign keys of silver and fact without a parent zone."""
    m = TripModel(spark, tables_dir)
    m.persist_silver()
    return quality.orphan_keys({"silver_trips": m.silver, "stg_zones": m.stg_zones,
                                "fact_trip": m.fact, "dim_zone": m.dim_zone})


def dq_distance_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with distance outside 0-100 miles."""
    return quality.distance_out_of_range(TripModel(spark, tables_dir).stg_trips)


def dq_duration_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with clock-minute duration outside 0-300."""
    return quality.duration_out_of_range(TripModel(spark, tables_dir).stg_trips)


def quality_suite(spark: SparkSession, tables: str | TripTables) -> DataFrame:
    """All 21 declared data tests after a full build, with failure counts."""
    return quality.quality_suite(_star_tables(TripModel(spark, tables)))


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, trip totals of the fact and of the three reports, and whether they agree."""
    m = TripModel(spark, tables_dir)
    m.persist_fact()
    return audit.report_reconciliation(m.fact, m.daily_metrics(), m.tip_rate(),
                                       reports.payment_share(m.fact))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each cleaning step, per file month."""
    m = TripModel(spark, tables_dir)
    return audit.cleaning_funnel(m.stg_trips, m.stg_zones)


def duration_rule_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows kept by one duration rule and dropped by the other."""
    return audit.duration_rule_diff(TripModel(spark, tables_dir).stg_trips)


def restated_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips delivered in more than one monthly file."""
    return audit.restated_trips(TripModel(spark, tables_dir).stg_trips)


def charge_balance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose charge parts add up to the amount charged, per file month and vendor."""
    return audit.charge_balance(TripModel(spark, tables_dir).raw_trips)


def published_figures_drift(spark: SparkSession, tables_dir: str,
                            as_of: _dt.datetime = _dt.datetime(2024, 4, 6, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """How far each day's figures have moved since ``as_of``, through late rows, new files and restatements."""
    from tripyard.plans.merge import fact_as_of

    return audit.figures_drift(fact_as_of(spark, tables_dir, as_of), fact_as_of(spark, tables_dir))


def stray_date_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose pickup month differs from their file's month."""
    return audit.stray_date_trips(TripModel(spark, tables_dir).raw_trips)


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing times and late rows per monthly file."""
    return audit.ingest_lag(TripModel(spark, tables_dir).raw_trips)


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, distinct values and extremes of every raw trip column per file."""
    return audit.raw_column_profile(TripModel(spark, tables_dir).raw_trips)


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest landing and event time per source against age thresholds."""
    m = TripModel(spark, tables_dir)
    return audit.source_freshness({"trip_records": m.raw_trips, "trip_updates": m.tables.updates})


def restatement_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from a trip's first landing to its restatements, per file month of the trip."""
    from tripyard.operators.staging import stage_trips_with_ingestion
    from tripyard.plans.merge import stage_restatements

    m = TripModel(spark, tables_dir)
    return audit.restatement_lag(stage_trips_with_ingestion(m.raw_trips),
                                 stage_restatements(m.tables.updates))


def cutoff_skipped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file month, fact trips the incremental refresh skipped or left stale."""
    from tripyard.plans.incremental import incremental_drift

    return audit.cutoff_skipped_rows(incremental_drift(spark, tables_dir))
