"""Late restatements: merge the correction feed into the fact, and version history.

A restatement carries the business key of the trip it corrects, hence the
same ``trip_sk``. Per trip the winner is the restatement with the greatest
``(ingested_at, update_id)``; a redelivered identical row counts once.

Merging keeps every distinct restatement in a table next to the fact, with the
greatest merged ingestion time as its watermark. Those merged before are skipped
on the next run, an older one that arrives later never overrides a newer one, and
one without a fact row waits there: it applies once a refresh loads its trip.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.sequencing import sequence_within_groups
from tripyard.operators.staging import STAGED_TRIP_COLUMNS
from tripyard.operators.star import trip_surrogate_key
from tripyard.plans.incremental import (
    EMPTY_TARGET_CUTOFF,
    RESTATED_COLUMNS,
    dates_at_once,
    latest_restatements,
    merge_state_path,
    partition_values,
    read_fact,
    refresh_fact,
    restated,
    restated_in_place,
    table_schema,
)
from tripyard.plans.model import TripModel, discard, materialize
from tripyard.session import new_work_dir
from tripyard.sources import files
from tripyard.sources.sinks import write_partitioned
from tripyard.sources.stored import StoredTable

#: What is kept of a restatement.
RESTATEMENT_COLUMNS = ["trip_sk", "update_id", "ingested_at", *RESTATED_COLUMNS, "pickup_date"]


def stage_restatements(updates: DataFrame) -> DataFrame:
    """Typed restatements with ``trip_sk`` and the pickup date of the trip they correct."""
    typed = updates.select(
        "update_id", "ingested_at",
        *[F.col(src).cast(t).alias(dst) for src, dst, t in STAGED_TRIP_COLUMNS
          if dst != "source_month"])
    return (typed.withColumn("trip_sk", trip_surrogate_key())
                 .withColumn("pickup_date", F.to_date("pickup_ts")))


def merge_restatements(spark: SparkSession, fact_path: str, updates: DataFrame,
                       state_path: str | None = None) -> dict:
    """Apply restatements to the stored fact at ``fact_path``.

    ``updates`` are raw restatement rows (the landed feed). The fact rows of a
    matched trip take the winner's payment type, tip, distance and passenger
    count; nothing else changes. Only date partitions of restated trips are
    read and rewritten. The fact comes first and the restatements second: a run
    stopped in between applies the same winners again.
    """
    fact, known = StoredTable(spark, fact_path), StoredTable(spark, state_path or merge_state_path(fact_path))
    fact.recover()
    known.recover()
    # Those without a pickup time can't match a trip; they are kept under a date before all trips.
    undated = F.coalesce("pickup_date", F.lit(EMPTY_TARGET_CUTOFF))
    received = stage_restatements(updates).withColumn("pickup_date", undated).dropDuplicates(["update_id"])
    if known.partitions():
        received = received.join(known.read().select("pickup_date", "update_id"), ["pickup_date", "update_id"], "left_anti")
    new = materialize(spark, received.select(*RESTATEMENT_COLUMNS), "restatements")
    dates, latest = partition_values(new, "pickup_date"), new.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
    mark = max(filter(None, (latest, known.note().get("merged_until"))), default=None)
    partitions = 0
    if dates:
        on_dates = F.col("pickup_date").isin(dates)
        of_dates = new
        if known.partitions():
            of_dates = new.unionByName(known.read(table_schema(new)).where(on_dates))
        if set(fact.partitions()) & {f"pickup_date={d}" for d in dates}:
            partitions = fact.replace(restated_in_place(fact.read().where(on_dates), of_dates))
        note = {"merged_until": mark}
        if known.exists():
            known.replace(of_dates, note)
        else:
            known.load(new, note)
    discard(new)
    return {"partitions": partitions, "watermark": mark}


def restated_trips(spark: SparkSession, fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Present values of the fact rows that have a restatement; ``latest`` holds one per trip.

    Some dates at a time, few enough restatements to go to the fact rows, which stay where they lie.
    """
    path, columns = new_work_dir(spark, "restated_trips"), ["trip_sk", "pickup_date", *RESTATED_COLUMNS]
    for dates, few in dates_at_once(latest):
        on_dates = F.col("pickup_date").isin(dates)
        keys = latest.select("trip_sk", "pickup_date").where(on_dates)
        found = fact.select(*columns).where(on_dates).join(F.broadcast(keys) if few else keys, ["trip_sk", "pickup_date"], "left_semi")
        found.write.mode("append").parquet(path)
    return spark.read.schema(fact.select(*columns).schema).parquet(path) if files.exists(spark, path) else fact.select(*columns)


def restatement_status(spark: SparkSession, fact_path: str, state_path: str | None = None) -> DataFrame:
    """What became of every restatement merged so far, one row per ``update_id``.

    'waiting' if the fact lacks its trip, 'applied' for the latest of a trip, else
    'superseded'; with the fact's present values, NULL while waiting.
    """
    known = StoredTable(spark, state_path or merge_state_path(fact_path)).read().select(*RESTATEMENT_COLUMNS)
    latest = latest_restatements(known).select("trip_sk", "pickup_date", F.col("update_id").alias("_latest"))
    fact = restated_trips(spark, read_fact(spark, fact_path), latest)
    status = (F.when(F.col("_stored").isNull(), "waiting")
               .when(F.col("update_id") == F.col("_latest"), "applied").otherwise("superseded"))
    return (known.select("update_id", "trip_sk", "pickup_date").join(latest, ["trip_sk", "pickup_date"])
                 .join(fact.withColumn("_stored", F.lit(True)), ["trip_sk", "pickup_date"], "left")
                 .select("update_id", "trip_sk", status.alias("status"), *RESTATED_COLUMNS))


def fact_as_of(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """The fact with its restatements as it stood at ``as_of``: made from what had landed by then."""
    landed = None if as_of is None else F.col("ingested_at") <= F.lit(as_of)
    m = TripModel(spark, tables_dir, landed)
    updates = m.tables.updates if landed is None else m.tables.updates.where(landed)
    return restated(m.fact, stage_restatements(updates))


def late_update_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact in full, merge the restatement feed into it, return the merged fact."""
    m = TripModel(spark, tables_dir)
    fact_path = new_work_dir(spark, "fact_merge")
    write_partitioned(m.fact_by_time, fact_path, "pickup_date", placed=True)
    merge_restatements(spark, fact_path, m.tables.updates)
    return read_fact(spark, fact_path, m.fact.schema)


def restated_fact_refresh(spark: SparkSession, tables_dir: str, until: str = "2024-03",
                          cutoff: _dt.date = _dt.date(2024, 3, 1)) -> DataFrame:
    """Load the fact from the files up to ``until``, merge all restatements, then refresh it from all files.

    Returns what became of every restatement: those of trips that only later
    files bring wait for them, and all stay in force through the refresh.
    """
    fact_path = new_work_dir(spark, "fact_restated")
    refresh_fact(spark, fact_path, TripModel(spark, tables_dir, F.col("source_month") <= until).fact_by_time, placed=True)
    m = TripModel(spark, tables_dir)
    merge_restatements(spark, fact_path, m.tables.updates)
    refresh_fact(spark, fact_path, m.fact, cutoff)
    return restatement_status(spark, fact_path)


def trip_versions(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Version history of restated fact trips, one row per distinct matched restatement.

    Versions are numbered per trip in ``(ingested_at, update_id)`` order;
    ``valid_to`` is the next version's landing time (NULL for the current one).
    Numbering splits a trip with very many restatements over several tasks.
    """
    staged = stage_restatements(updates.dropDuplicates(["update_id"]))
    matched = staged.join(fact.select("trip_sk", "pickup_date"), ["trip_sk", "pickup_date"],
                          "left_semi")
    seq = sequence_within_groups(matched, "trip_sk", ["ingested_at", "update_id"], "ingested_at")
    return (seq.select("trip_sk", "update_id", F.col("_seq").cast("int").alias("version"),
                       F.col("ingested_at").alias("valid_from"), F.col("_next").alias("valid_to"),
                       (F.col("_seq") == F.col("_count")).alias("is_current"),
                       *RESTATED_COLUMNS)
            .orderBy("trip_sk", "version"))


def trip_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of restated trips over the full fact."""
    m = TripModel(spark, tables_dir)
    return trip_versions(m.fact, m.tables.updates)
