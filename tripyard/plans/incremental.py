"""Incremental maintenance of date-partitioned tables.

* ``upsert_partitions`` replaces rows by key, rewriting only the date
  partitions that receive rows (dynamic partition overwrite); every other
  partition is untouched, and the same batch applied twice changes nothing.
* ``refresh_fact`` is the high-water-mark load of the trip fact: the first run
  takes everything, later runs take rows dated on or after the target's latest
  date and upsert them by ``trip_sk``. Older late rows are skipped, exactly as
  the cutoff implies; callers may pass their own cutoff.
* ``refresh_by_landing`` takes the rows that landed since the last run instead,
  so that late rows and stray dates skip nothing.
* ``withdraw_file`` takes a faulty monthly file back out of the fact, and
  ``take_in_file`` brings a single one in.

A batch is written once, as the partitions that it will become; the stored rows that it
leaves in place join it there.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.cleaning import BUSINESS_KEY, SILVER_COLUMNS, dedupe_latest, in_time_ranges, silver_trips
from tripyard.operators.staging import stage_trips
from tripyard.operators.star import FACT_COLUMNS, fact_trip
from tripyard.plans.model import TripModel, discard, materialize
from tripyard.sources.sinks import rebalanced, shuffled, table_exists, write_partitioned
from tripyard.sources.stored import StoredTable

#: What a late restatement changes of a trip.
RESTATED_COLUMNS = ["payment_type", "tip_amount", "trip_distance", "passenger_count"]
EMPTY_TARGET_CUTOFF = _dt.date(1900, 1, 1)
#: As many restatements are held in memory by every executor at once, about 50 MB.
RESTATEMENTS_AT_ONCE = 300_000


def high_water_mark(target: DataFrame, date_col: str = "pickup_date",
                    default: _dt.date = EMPTY_TARGET_CUTOFF) -> _dt.date:
    """Greatest ``date_col`` of the target, or ``default`` when it is empty."""
    return target.agg(F.coalesce(F.max(date_col), F.lit(default))).first()[0]


def _key_match(left: DataFrame, right: DataFrame, key: list[str], null_safe: bool):
    conds = [(left[c].eqNullSafe(right[c]) if null_safe else left[c] == right[c]) for c in key]
    return reduce(lambda a, b: a & b, conds)


def partition_values(df: DataFrame, partition_col: str) -> list:
    """Distinct values of a partition column, such as the dates of a batch: bounded by the calendar."""
    return [r[0] for r in df.select(partition_col).distinct().collect()]


def upsert_partitions(spark: SparkSession, target: str | StoredTable, batch: DataFrame,
                      key: list[str], partition_col: str = "pickup_date",
                      null_safe: bool = False, placed: bool = False) -> int:
    """Upsert ``batch`` into the partitioned Parquet table ``target`` (or at that path) by ``key``.

    For each ``partition_col`` value in the batch, the partition becomes its
    existing rows whose key is not in the batch plus the batch rows; no other
    partition is read or written. A key must determine its partition (true for
    trips: the pickup time is part of every trip key). A stop at any point loses
    and doubles no row: the change is then finished or dropped as a whole.
    A ``placed`` batch has few partitions per task already and is written as it is.
    Returns the number of partitions rewritten.
    """
    table = target if isinstance(target, StoredTable) else StoredTable(spark, target, partition_col)
    schema = table_schema(batch, partition_col)

    def rows() -> Iterator[DataFrame]:
        yield batch if placed else rebalanced(batch, partition_col)
        if set(table.partitions(table.staging)) & set(table.partitions()):
            keys = spark.read.schema(schema).parquet(table.staging).select(partition_col, *key)
            # The batch's dates become a literal partition filter, so only the touched
            # partitions of the target are listed and read.
            touched = table.read(schema).select(*batch.columns).where(F.col(partition_col).isin(partition_values(keys, partition_col)))
            kept = touched.join(keys, _key_match(touched, keys, [partition_col, *key], null_safe), "left_anti")
            yield rebalanced(kept, partition_col)

    return table.replace(rows())


def table_schema(rows: DataFrame, partition_col: str = "pickup_date") -> T.StructType:
    """Columns of a stored table of such rows, which can then be read without any file."""
    fields = [f for f in rows.schema if f.name != partition_col]
    return T.StructType(fields + [rows.schema[partition_col]])


def load_or_upsert(spark: SparkSession, target_path: str, rows: DataFrame, key: list[str],
                   partition_col: str = "pickup_date", null_safe: bool = False) -> str:
    """Full load when the target is missing, else a partition-scoped upsert. Returns the mode."""
    table = StoredTable(spark, target_path, partition_col)
    if not table.exists():
        table.load(rows)
        return "full"
    upsert_partitions(spark, table, rows, key, partition_col, null_safe)
    return "upsert"


def merge_state_path(fact_path: str) -> str:
    """Where restatements of the fact at ``fact_path`` are kept."""
    return fact_path.rstrip("/") + "__merge_state"


def latest_restatements(staged: DataFrame) -> DataFrame:
    """One winner per trip: greatest ``(ingested_at, update_id)``; aggregated map-side."""
    w = staged.groupBy("trip_sk", "pickup_date").agg(
        F.max(F.struct("ingested_at", "update_id", *RESTATED_COLUMNS)).alias("_w"))
    return w.select("trip_sk", "pickup_date", "_w.ingested_at", "_w.update_id",
                    *[F.col(f"_w.{c}").alias(c) for c in RESTATED_COLUMNS])


def restated(fact: DataFrame, restatements: DataFrame, few: bool = False) -> DataFrame:
    """Fact rows with the values of each trip's latest restatement, its NULLs included.

    ``few`` restatements, known to fit into memory, go to the fact rows instead of meeting them in a shuffle.
    """
    latest = latest_restatements(restatements).select(
        "trip_sk", "pickup_date", F.struct(*RESTATED_COLUMNS).alias("_restated"))
    latest = F.broadcast(latest) if few else latest
    return fact.join(latest, ["trip_sk", "pickup_date"], "left").select(*[
        F.when(F.col("_restated").isNotNull(), F.col(f"_restated.{c}")).otherwise(F.col(c)).alias(c)
        if c in RESTATED_COLUMNS else F.col(c) for c in FACT_COLUMNS])


def dates_at_once(rows: DataFrame, most: int = RESTATEMENTS_AT_ONCE) -> list[tuple[list, bool]]:
    """The dates of ``rows`` in groups of at most ``most`` rows (True), a date with more than that by itself (False)."""
    groups, size = [], most
    for date, count in sorted(map(tuple, rows.groupBy("pickup_date").count().collect())):
        if size + count > most:
            groups, size = [*groups, ([], count <= most)], 0
        groups[-1][0].append(date)
        size += count
    return groups


def restated_in_place(stored: DataFrame, restatements: DataFrame, most: int = RESTATEMENTS_AT_ONCE) -> Iterator[DataFrame]:
    """:func:`restated` for stored fact rows, some dates at a time, so that the fact stays where it lies.

    Only a date with more than ``most`` restatements is shuffled to meet them.
    """
    for dates, few in dates_at_once(restatements, most):
        on_dates = F.col("pickup_date").isin(dates)
        part = restated(stored.where(on_dates), restatements.where(on_dates), few)
        yield part if few else rebalanced(part, "pickup_date")


def with_restatements(spark: SparkSession, fact: DataFrame, state_path: str) -> DataFrame:
    """Fact rows with all restatements received so far, also those that came before their trip."""
    return restated(fact, StoredTable(spark, state_path).read()) if _waiting(spark, state_path) else fact


def _waiting(spark: SparkSession, state_path: str) -> bool:
    """True if restatements are kept there, which fact rows must meet before they are stored."""
    known = StoredTable(spark, state_path)
    return known.exists() and bool(known.partitions())


def refresh_fact(spark: SparkSession, target: str | StoredTable, fact: DataFrame,
                 cutoff: _dt.date | None = None, placed: bool = False) -> dict:
    """High-water-mark refresh of the stored fact ``target`` (or at that path) from a full fact build.

    Missing or empty target: full load. Otherwise rows with ``pickup_date`` on
    or after the cutoff (the target's greatest date unless given) replace rows
    with the same ``trip_sk`` or are added. The cutoff is also applied to the
    wall-clock pickup so Catalyst pushes it to the trip scan. A refresh that was
    stopped is finished or dropped first, so starting it again gives what an
    unbroken run gives. A ``placed`` fact lies in ranges of time and is stored as it is.
    """
    table = target if isinstance(target, StoredTable) else StoredTable(spark, target)
    placed = placed and not _waiting(spark, merge_state_path(table.path))
    fact = with_restatements(spark, fact.select(*FACT_COLUMNS), merge_state_path(table.path))
    if not table.exists() or not table.partitions():
        table.load(fact, placed=placed)
        return {"mode": "full", "cutoff": None}
    table.recover()
    if cutoff is None:
        cutoff = high_water_mark(table.read())
    start = _dt.datetime.combine(cutoff, _dt.time())
    batch = fact.where((F.col("pickup_ts") >= F.lit(start)) & (F.col("pickup_date") >= F.lit(cutoff)))
    n = upsert_partitions(spark, table, batch, ["trip_sk"], "pickup_date", placed=placed)
    return {"mode": "upsert", "cutoff": cutoff, "partitions": n}


def refresh_by_landing(spark: SparkSession, target: str | StoredTable, trips: DataFrame, zones: DataFrame,
                       until: _dt.datetime | None = None) -> dict:
    """Merge the trip rows that landed since the last run into the stored fact, whatever their pickup date.

    ``trips`` are landed rows, ``zones`` the staged lookup; ``until`` leaves out what
    landed later. The watermark, the greatest landing time taken in, is stored with the
    rows and moves only when they do. The copy from the latest file wins, not the one
    that landed last, so the fact equals a full build wherever the runs were split.
    Only date partitions that receive rows are read and rewritten.
    """
    table = target if isinstance(target, StoredTable) else StoredTable(spark, target)
    table.recover()
    mark = table.note().get("landed_until")
    landed = trips if until is None else trips.where(F.col("ingested_at") <= F.lit(until))
    if mark is not None:
        landed = landed.where(F.col("ingested_at") > F.timestamp_micros(F.lit(mark)))
    latest = landed.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
    if latest is None and table.exists():
        return {"mode": "none", "landed_until": mark}
    fact = fact_trip(silver_trips(stage_trips(landed), zones, by_time=True))
    note = {"landed_until": latest}
    if not table.exists():
        state = merge_state_path(table.path)
        table.load(with_restatements(spark, fact, state), note, placed=not _waiting(spark, state))
        return {"mode": "full", **note}
    return {"mode": "merge", "partitions": merge_copies(spark, table, fact, note), **note}


def merge_copies(spark: SparkSession, table: StoredTable, fact: DataFrame, note: dict) -> int:
    """Merge fact rows into the stored fact, the copy from the latest file winning; returns the number of dates rewritten."""
    new = materialize(spark, fact, "landed_trips")
    dates = partition_values(new, "pickup_date")
    stored = table.read(table_schema(new)).select(*FACT_COLUMNS).where(F.col("pickup_date").isin(dates))
    # The key holds both times, so naming them changes no group and spares a second shuffle.
    merged = dedupe_latest(shuffled(stored.unionByName(new), in_time_ranges), ["trip_sk", "pickup_date", "pickup_ts", "dropoff_ts"])
    state = merge_state_path(table.path)
    n = table.replace(with_restatements(spark, merged, state) if _waiting(spark, state) else [merged], note)
    discard(new)
    return n


def withdrawn_files(table: StoredTable) -> list[str]:
    """Months of the files that are withdrawn from the stored fact. Leave them out of later refreshes too."""
    return table.note().get("withdrawn", [])


def withdraw_file(spark: SparkSession, target: str | StoredTable, trips: DataFrame, zones: DataFrame, month: str) -> int:
    """Take the monthly file of ``month`` out of the stored fact, bringing back the older copies that it had replaced.

    ``trips`` are the landed rows of all files, ``zones`` the staged lookup. Only dates
    with trips from the file are read and rewritten, and only trips of these dates are
    cleaned again. A trip that no other file holds leaves the fact. Files withdrawn
    earlier bring nothing back, so the order doesn't matter, and a second run changes
    nothing. Returns the number of dates rewritten.
    """
    table = target if isinstance(target, StoredTable) else StoredTable(spark, target)
    table.recover()
    withdrawn = sorted({month, *withdrawn_files(table)})
    stored, of_file = table.read().select(*FACT_COLUMNS), F.col("source_month") == month
    dates = partition_values(stored.where(of_file), "pickup_date")
    if not dates and withdrawn == withdrawn_files(table):
        return 0
    touched = stored.where(F.col("pickup_date").isin(dates))
    others = stage_trips(trips.where(~F.col("source_month").isin(withdrawn))).where(F.to_date("pickup_ts").isin(dates))
    gone = touched.where(of_file).select("trip_sk", "pickup_date")
    older = fact_trip(silver_trips(others, zones)).join(gone, ["trip_sk", "pickup_date"], "left_semi").select(*FACT_COLUMNS)
    rows = touched.where(~of_file).unionByName(with_restatements(spark, older, merge_state_path(table.path)))
    return table.replace(rows, {"withdrawn": withdrawn}, whole=dates)


def take_in_file(spark: SparkSession, target: str | StoredTable, trips: DataFrame, zones: DataFrame, month: str) -> int:
    """Merge one monthly file of the landed ``trips`` into the stored fact, also one that was withdrawn.

    Returns the number of dates rewritten.
    """
    table = target if isinstance(target, StoredTable) else StoredTable(spark, target)
    table.recover()
    fact = fact_trip(silver_trips(stage_trips(trips.where(F.col("source_month") == month)), zones))
    return merge_copies(spark, table, fact, {"withdrawn": [m for m in withdrawn_files(table) if m != month]})


def read_fact(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The stored fact; with ``schema`` also one without any row, which has no file to tell its columns."""
    return StoredTable(spark, path).read(schema).select(*FACT_COLUMNS)


def incremental_fact(spark: SparkSession, tables_dir: str, target_path: str,
                     first_months_until: str = "2024-03", cutoff: _dt.date | None = None) -> DataFrame:
    """Load the fact from the files up to ``first_months_until``, then refresh it from all files."""
    first = TripModel(spark, tables_dir, F.col("source_month") <= first_months_until)
    refresh_fact(spark, target_path, first.fact_by_time, placed=True)
    refresh_fact(spark, target_path, TripModel(spark, tables_dir).fact_by_time, cutoff, placed=True)
    return read_fact(spark, target_path, first.fact.schema)


def reload_silver_month(spark: SparkSession, tables_dir: str, silver_path: str, month: str) -> DataFrame:
    """Reload one monthly file into the date-partitioned silver table.

    The file's rows are cleaned alone by the silver rules; for each pickup date
    in that batch, existing rows with a batch business key are replaced and the
    others kept; all other dates stay untouched. Idempotent.
    """
    batch = TripModel(spark, tables_dir, F.col("source_month") == month).silver
    load_or_upsert(spark, silver_path, batch, BUSINESS_KEY, "pickup_date", null_safe=True)
    return StoredTable(spark, silver_path).read(table_schema(batch)).select(*SILVER_COLUMNS)


def file_months(spark: SparkSession, tables_dir: str) -> list[str]:
    """The distinct file months of the landed trips, in order (one per delivered file)."""
    rows = TripModel(spark, tables_dir).raw_trips.select("source_month").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def backfill_fact(spark: SparkSession, tables_dir: str, target_path: str,
                  months: list[str] | None = None) -> DataFrame:
    """Replay monthly refreshes in order: for each month M, refresh from files up to M.

    Progress is recorded next to the target after each month, so a restarted
    backfill resumes after the last completed month.
    """
    months = months or file_months(spark, tables_dir)
    progress_path = target_path.rstrip("/") + "__progress"
    done = set()
    if table_exists(spark, progress_path):
        done = {r[0] for r in spark.read.parquet(progress_path).collect()}
    for month in months:
        if month in done:
            continue
        refresh_fact(spark, target_path, TripModel(spark, tables_dir,
                                                   F.col("source_month") <= month).fact_by_time, placed=True)
        spark.createDataFrame([(month,)], "month string").write.mode("append").parquet(progress_path)
    return read_fact(spark, target_path, TripModel(spark, tables_dir).fact.schema)


def fact_drift(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Trips missing from, extra in, or different in the incremental fact versus a full build.

    ``status`` is 'missing' (full only), 'extra' (incremental only) or
    'changed' (some column differs, NULLs equal). Both facts are shuffled
    together, without their hashed keys.
    """
    cols = [c for c in FACT_COLUMNS if c != "trip_sk"]
    both = incremental.select(*FACT_COLUMNS, F.lit(False).alias("_full")).unionByName(full.select(*FACT_COLUMNS, F.lit(True).alias("_full")))
    row = F.struct(*cols)
    j = shuffled(both, in_time_ranges).groupBy("trip_sk", "pickup_ts", "dropoff_ts").agg(
        F.max(F.when(~F.col("_full"), row)).alias("a"), F.max(F.when(F.col("_full"), row)).alias("b"))
    same = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in cols])
    status = (F.when(F.col("a").isNull(), "missing").when(F.col("b").isNull(), "extra")
               .when(~same, "changed"))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
             .select("trip_sk", "status",
                     F.coalesce(F.col("b.pickup_date"), F.col("a.pickup_date")).alias("pickup_date"),
                     F.coalesce(F.col("b.source_month"), F.col("a.source_month")).alias("source_month")))


# --- queries over a folder of landed tables -------------------------------------

def fact_trip_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact loaded from the files up to 2024-03, then refreshed after 2024-04 lands."""
    from tripyard.session import new_work_dir

    return incremental_fact(spark, tables_dir, new_work_dir(spark, "fact_incremental"))


def watermark_refresh(spark: SparkSession, tables_dir: str,
                      first_run_until: _dt.datetime = _dt.datetime(2024, 4, 6, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """Fact from the rows landed up to ``first_run_until``, then refreshed with those that landed later."""
    from tripyard.session import new_work_dir

    m, path = TripModel(spark, tables_dir), new_work_dir(spark, "fact_by_landing")
    refresh_by_landing(spark, path, m.raw_trips, m.stg_zones, first_run_until)
    refresh_by_landing(spark, path, m.raw_trips, m.stg_zones)
    return read_fact(spark, path, m.fact.schema)


def withdraw_month(spark: SparkSession, tables_dir: str, month: str = "2024-03") -> DataFrame:
    """The fact built from all files, after the file of ``month`` was taken back out of it."""
    from tripyard.session import new_work_dir

    m, path = TripModel(spark, tables_dir), new_work_dir(spark, "fact_withdrawn")
    refresh_fact(spark, path, m.fact_by_time, placed=True)
    withdraw_file(spark, path, m.raw_trips, m.stg_zones, month)
    return read_fact(spark, path, m.fact.schema)


def reload_month(spark: SparkSession, tables_dir: str, month: str = "2024-04") -> DataFrame:
    """Silver built from the files before ``month``, then ``month`` reloaded into it."""
    from tripyard.session import new_work_dir

    path = new_work_dir(spark, "silver_reload")
    write_partitioned(TripModel(spark, tables_dir, F.col("source_month") < month).silver,
                      path, "pickup_date")
    return reload_silver_month(spark, tables_dir, path, month)


def monthly_backfill_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact backfilled by replaying every monthly file in order."""
    from tripyard.session import new_work_dir

    return backfill_fact(spark, tables_dir, new_work_dir(spark, "fact_backfill"))


def incremental_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the incrementally refreshed fact and a full rebuild."""
    return fact_drift(fact_trip_incremental(spark, tables_dir), TripModel(spark, tables_dir).fact)
