"""Streaming jobs over a landing folder of trip (or restatement) files.

Each function starts a query that processes every file available now, in
landing order, and stops; calling it again with the same checkpoint resumes
with the files that landed since. Pass ``until_caught_up=False`` to keep the
query running instead. ``files_per_batch`` bounds how many files one micro-batch
takes; the more, the less often a date's stored partition is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.operators.cleaning import SILVER_COLUMNS, finish_silver
from tripyard.operators.staging import STAGED_NAMES, stage_trips
from tripyard.operators.star import FACT_COLUMNS
from tripyard.sources.schemas import TRIP_RECORD_SCHEMA
from tripyard.sources.sinks import table_exists
from tripyard.streaming.handlers import (
    BronzeAppend,
    CountsUpsert,
    RestatementMerge,
    SilverMerge,
    gate_counts_by_check,
    running_gate_counts,
)
from tripyard.streaming.sources import FILES_PER_BATCH, run_batches, trip_file_stream, update_file_stream


def ingest_bronze(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str,
                  until_caught_up: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Append every landed trip row, staged and with ``ingested_at``, to bronze exactly once."""
    return run_batches(trip_file_stream(spark, landing, files_per_batch), BronzeAppend(bronze_path), checkpoint,
                       until_caught_up=until_caught_up)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.parquet(bronze_path).select(*STAGED_NAMES, "ingested_at")


def maintain_silver(spark: SparkSession, landing: str, zones: DataFrame, out_dir: str,
                    checkpoint: str, quarantine: bool = False, reports: tuple[str, ...] = (),
                    until_caught_up: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep silver (and optionally the quarantine and reports) current as trip files land.

    ``zones`` is the staged zone lookup (static). Tables are written below
    ``out_dir``: ``silver``, ``quarantine``, ``daily_metrics``,
    ``hourly_windows``, ``top_routes``.
    """
    handler = SilverMerge(spark, zones, out_dir, quarantine, reports)
    return run_batches(trip_file_stream(spark, landing, files_per_batch), handler, checkpoint,
                       until_caught_up=until_caught_up)


def read_silver(spark: SparkSession, out_dir: str, name: str = "silver") -> DataFrame:
    """The stream's silver (or quarantine) table; empty and typed if nothing was written yet."""
    cols = SILVER_COLUMNS + (["reason"] if name == "quarantine" else [])
    path = f"{out_dir}/{name}"
    if table_exists(spark, path):
        return spark.read.parquet(path).select(*cols)
    empty = finish_silver(stage_trips(spark.createDataFrame([], TRIP_RECORD_SCHEMA)))
    return empty.withColumn("reason", F.lit(None).cast("string")).select(*cols)


def maintain_gate_counts(spark: SparkSession, landing: str, counts_path: str, checkpoint: str,
                  until_caught_up: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep running staging-gate violation counts per file month (state in the checkpoint)."""
    return run_batches(running_gate_counts(trip_file_stream(spark, landing, files_per_batch)),
                       CountsUpsert(counts_path), checkpoint, output_mode="update",
                       until_caught_up=until_caught_up)


def read_gate_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return gate_counts_by_check(spark.read.parquet(counts_path))


def merge_restatement_stream(spark: SparkSession, landing: str, fact_path: str, state_path: str,
                             checkpoint: str, until_caught_up: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Merge landed restatement files into the stored fact, micro-batch by micro-batch."""
    return run_batches(update_file_stream(spark, landing, files_per_batch),
                       RestatementMerge(spark, fact_path, state_path), checkpoint,
                       until_caught_up=until_caught_up)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)
