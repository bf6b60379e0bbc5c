"""Streaming scans of landed trip and restatement files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.sources.readers import MissingColumnError, file_schemas, missing_columns
from tripyard.sources.schemas import TRIP_RECORD_SCHEMA, TRIP_UPDATE_SCHEMA


SOURCE_FILE = "_source_file"
#: Files that one micro-batch takes unless the caller says otherwise.
FILES_PER_BATCH = 200


def trip_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Landed trip files as a stream, oldest file first, with the declared raw schema.

    Each row carries the path of its file in ``_source_file`` so a handler can
    check the files of a micro-batch (see :func:`require_declared_columns`).
    """
    return (spark.readStream.schema(TRIP_RECORD_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing)
            .withColumn(SOURCE_FILE, F.col("_metadata.file_path")))


def require_declared_columns(batch: DataFrame, schema=TRIP_RECORD_SCHEMA) -> DataFrame:
    """Fail the micro-batch when one of its files lacks a declared column.

    A stream scan fills a missing column with NULLs; this reads the footers of
    the batch's files (at most as many as the micro-batch may take) and raises instead. Returns
    the batch without the file column.
    """
    spark = batch.sparkSession
    files = [row[0] for row in batch.select(SOURCE_FILE).distinct().collect()]
    for file, present in file_schemas(spark, files).items():
        if missing := missing_columns(present.names, schema):
            raise MissingColumnError(f"{file}: missing column(s) {', '.join(missing)}")
    return batch.drop(SOURCE_FILE)


def update_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Landed restatement files as a stream, oldest file first, with each row's file as for trips."""
    return (spark.readStream.schema(TRIP_UPDATE_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing)
            .withColumn(SOURCE_FILE, F.col("_metadata.file_path")))


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", until_caught_up: bool = True) -> StreamingQuery:
    """Run ``handler`` on each micro-batch with progress kept in ``checkpoint``.

    With ``until_caught_up`` the query processes everything available (in
    micro-batches) and stops, the way a scheduled incremental job runs; it
    resumes from the checkpoint next time. Otherwise it keeps running.
    """
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint).outputMode(output_mode))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query
