"""Stored reports that follow a reloaded month without being made anew.

The daily report and the card and cash share are kept as tables partitioned by month.
After a reload, only the dates and months among the file's cleaned rows are computed
again, from the silver partitions of these dates and months alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import month_label
from tripyard.operators.cleaning import BUSINESS_KEY, SILVER_COLUMNS
from tripyard.operators.reports import daily_metrics, payment_share
from tripyard.plans.incremental import load_or_upsert, partition_values, table_schema
from tripyard.plans.model import TripModel, discard, materialize
from tripyard.session import new_work_dir
from tripyard.sources.sinks import write_partitioned
from tripyard.sources.stored import StoredTable


def _daily(silver: DataFrame) -> DataFrame:
    return daily_metrics(silver).withColumn("pickup_month", month_label("pickup_date"))


def _reports(spark: SparkSession, path: str) -> tuple[StoredTable, StoredTable]:
    return StoredTable(spark, f"{path}/daily_metrics", "pickup_month"), StoredTable(spark, f"{path}/card_vs_cash_share", "pickup_month")


def store_reports(spark: SparkSession, silver: DataFrame, path: str) -> None:
    """Make both reports from the whole silver table and store them below ``path``."""
    daily, share = _reports(spark, path)
    daily.load(_daily(silver))
    share.load(payment_share(silver))


def reload_month_with_reports(spark: SparkSession, silver_path: str, reports_path: str, batch: DataFrame) -> list[_dt.date]:
    """Reload one monthly file's cleaned rows ``batch`` into stored silver trips and refresh the stored reports.

    A stray pickup date refreshes that date and its month, not the dates between. All
    other report rows stay as stored. A run that was stopped is simply started again.
    Returns the refreshed dates.
    """
    cleaned = materialize(spark, batch, "reloaded_month")
    dates = partition_values(cleaned, "pickup_date")
    load_or_upsert(spark, silver_path, cleaned, BUSINESS_KEY, null_safe=True)
    months = sorted({f"{d:%Y-%m}" for d in dates})
    silver = StoredTable(spark, silver_path).read(table_schema(cleaned)).select(*SILVER_COLUMNS)
    in_months = silver.where(month_label("pickup_date").isin(months))
    daily, share = _reports(spark, reports_path)
    daily.recover()
    share.recover()
    made = _daily(silver.where(F.col("pickup_date").isin(dates)))
    kept = daily.read(table_schema(made, "pickup_month")).where(F.col("pickup_month").isin(months) & ~F.col("pickup_date").isin(dates))
    daily.replace(made.unionByName(kept), whole=months)
    share.replace(payment_share(in_months), whole=months)
    discard(cleaned)
    return dates


def month_report_refresh(spark: SparkSession, tables_dir: str, month: str = "2024-04") -> DataFrame:
    """The stored daily report after ``month`` was reloaded, and which of its dates were computed again."""
    silver_path, reports_path = new_work_dir(spark, "silver_reload"), new_work_dir(spark, "reports")
    before, batch = (TripModel(spark, tables_dir, months).silver for months in (F.col("source_month") < month, F.col("source_month") == month))
    write_partitioned(before, silver_path)
    store_reports(spark, spark.read.schema(table_schema(before)).parquet(silver_path), reports_path)
    dates = reload_month_with_reports(spark, silver_path, reports_path, batch)
    daily = _reports(spark, reports_path)[0].read(table_schema(_daily(before), "pickup_month"))
    return (daily.select("pickup_date", "trip_count", "revenue", "avg_fare_per_mile", F.col("pickup_date").isin(dates).alias("refreshed"))
                 .orderBy("pickup_date"))
