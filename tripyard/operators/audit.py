"""Audits of the landed inputs and of the build: where rows go and whether reports agree.

Each audit is a small number of grouped aggregations; where a per-group value
(such as a file's first landing time) feeds a second pass, it is computed as
its own tiny aggregate and joined back, never as a window that would pull a
whole file into one task.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import (
    boundary_minutes,
    elapsed_minutes,
    guarded_ratio,
    month_label,
    plain_double_text,
    round_half_away,
)
from tripyard.operators.cleaning import (
    BUSINESS_KEY,
    dedupe_latest,
    known_zone_ids,
    valid_trips,
    validity_condition,
    with_boundary_duration,
    with_zone_flags,
)
from tripyard.sources.schemas import RAW_TRIP_FIELDS


CHARGE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge"]


def charge_balance(raw: DataFrame) -> DataFrame:
    """Per file month and vendor: rows whose charge parts add up to the amount charged, in whole cents, and the sum of the gaps.

    A row with an unknown total or part has no gap and counts as unknown.
    """
    cents = lambda c: F.round(F.col(c) * 100).cast("long")
    gap = cents("total_amount") - reduce(add, map(cents, CHARGE_PARTS))
    return (raw.select("source_month", F.col("VendorID").cast("int").alias("vendor_id"), gap.alias("gap"))
               .groupBy("source_month", "vendor_id")
               .agg(F.count("*").alias("trip_count"), F.count_if(F.col("gap") == 0).alias("balanced_trips"),
                    F.count_if(F.col("gap") != 0).alias("unbalanced_trips"), F.count_if(F.col("gap").isNull()).alias("unknown_trips"),
                    (F.coalesce(F.sum("gap"), F.lit(0)) / 100.0).cast("double").alias("gap_amount")))


def figures_drift(published: DataFrame, current: DataFrame) -> DataFrame:
    """Each day's trips, revenue and mean fare per mile in two states of the fact; the earlier ones NULL for a day without trips then."""
    def figures(fact: DataFrame, state: str) -> DataFrame:
        return fact.groupBy("pickup_date").agg(
            F.count("*").alias(f"{state}_trips"), F.sum("total_amount").alias(f"{state}_revenue"),
            F.avg(guarded_ratio("fare_amount", "trip_distance")).alias(f"{state}_fare_per_mile"))

    return figures(current, "current").join(figures(published, "published"), "pickup_date", "left").select(
        "pickup_date", *[f"{state}_{figure}" for figure in ("trips", "revenue", "fare_per_mile") for state in ("published", "current")])


def stray_date_trips(raw: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their file's month, per (file month, pickup month)."""
    pickup_month = month_label("tpep_pickup_datetime")
    return (raw.where(F.col("tpep_pickup_datetime").isNotNull())
               .select("source_month", pickup_month.alias("pickup_month"))
               .where(F.col("pickup_month") != F.col("source_month"))
               .groupBy("source_month", "pickup_month").agg(F.count(F.lit(1)).alias("trips"))
               .orderBy("source_month", "pickup_month"))


def ingest_lag(raw: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per file month: row count, first and last landing, rows landing late, latest pickup.

    A row is late when it landed more than ``late_after_hours`` after the
    file's first row.
    """
    first = raw.groupBy("source_month").agg(F.min("ingested_at").alias("first_ingested_at"))
    late = F.col("ingested_at") > F.col("first_ingested_at") + F.expr(
        f"INTERVAL {int(late_after_hours)} HOURS")
    # One row per delivered monthly file: bounded by the calendar, so it is
    # broadcast; a shuffle join on the month would put each file in one task.
    return (raw.join(F.broadcast(first), "source_month", "inner")
               .groupBy("source_month")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.min("first_ingested_at").alias("first_ingested_at"),
                    F.max("ingested_at").alias("last_ingested_at"),
                    F.count_if(late).alias("late_rows"),
                    F.max("tpep_pickup_datetime").alias("max_pickup_ts"))
               .orderBy("source_month"))


def _profile_text(name: str, dtype) -> F.Column:
    c = F.col(name)
    if dtype.typeName() == "double":
        return plain_double_text(c + F.lit(0.0))  # -0.0 and 0.0 are one value
    return c.cast("string")


def raw_column_profile(raw: DataFrame, fields=RAW_TRIP_FIELDS,
                       exact_distinct: bool = True) -> DataFrame:
    """Per file month and raw column: rows, NULLs, distinct values, least and greatest value.

    NULL counts and extremes come from one wide aggregation (values compared in
    their own type), those of texts from the distinct texts, because Spark would sort
    all rows for them; exact distinct counts from one long-form aggregation of
    (month, column number, value) that combines repeats map-side before shuffling,
    for a third of the columns at a time, so that a task holds fewer values at once.
    That second pass moves every value of high-cardinality columns through a
    shuffle; with ``exact_distinct=False`` the distinct counts are HyperLogLog
    estimates (about 1% error) kept inside the wide aggregation instead.
    """
    names = [n for n, _ in fields]
    texts = [n for n, t in fields if t.typeName() == "string"]
    wide = raw.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(n).isNull()).alias(f"_n_{n}") for n in names],
        *[F.min(n).alias(f"_lo_{n}") for n in names if n not in texts],
        *[F.max(n).alias(f"_hi_{n}") for n in names if n not in texts],
        *([] if exact_distinct else
          [F.approx_count_distinct(n, 0.01).alias(f"_d_{n}") for n in names]))
    for n in texts:
        extremes = raw.select(F.col("source_month").alias("_month"), n).distinct().groupBy("_month").agg(
            F.min(n).alias(f"_lo_{n}"), F.max(n).alias(f"_hi_{n}"))
        wide = wide.join(extremes, F.col("source_month").eqNullSafe(F.col("_month")), "left").drop("_month")
    long_stats = wide.select("source_month", F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col("_rows").alias("rows"),
                 F.col(f"_n_{n}").cast("long").alias("nulls"),
                 (F.lit(None) if exact_distinct else F.col(f"_d_{n}")).cast("long")
                 .alias("_approx_distinct"),
                 _profile_text(f"_lo_{n}", t).alias("min_value"),
                 _profile_text(f"_hi_{n}", t).alias("max_value"))
        for n, t in fields])))
    if not exact_distinct:
        return (long_stats.select("source_month", "column_name", "rows", "nulls",
                                  F.col("_approx_distinct").alias("distinct_values"),
                                  "min_value", "max_value")
                          .orderBy("source_month", "column_name"))
    # For counting, any one-to-one text form will do: Spark's own cast (a
    # double's shortest round-trip digits, -0.0 folded into 0.0) is cheaper
    # than the plain-decimal form printed for the extremes.
    numbered = list(enumerate(fields))

    def distinct_values(some: list) -> DataFrame:
        values = raw.select("source_month", F.inline(F.array(*[
            F.struct(F.lit(i).alias("_column"),
                     ((F.col(n) + F.lit(0.0)) if t.typeName() == "double" else F.col(n))
                     .cast("string").alias("v"))
            for i, (n, t) in some])))
        return (values.where(F.col("v").isNotNull())
                      .select("source_month", "_column", "v").distinct()
                      .groupBy("source_month", "_column")
                      .agg(F.count(F.lit(1)).alias("distinct_values")))

    counted = reduce(DataFrame.unionByName, [distinct_values(numbered[k::3]) for k in range(3) if numbered[k::3]])
    distinct = counted.select("source_month", F.array(*map(F.lit, names))[F.col("_column")].alias("column_name"), "distinct_values")
    return (long_stats.drop("_approx_distinct")
                      .join(distinct, ["source_month", "column_name"], "left")
                      .select("source_month", "column_name", "rows", "nulls",
                              F.coalesce("distinct_values", F.lit(0)).cast("long")
                              .alias("distinct_values"),
                              "min_value", "max_value")
                      .orderBy("source_month", "column_name"))


DEFAULT_AS_OF = _dt.datetime(2024, 9, 1, 0, 0, 0)


def source_freshness(sources: dict[str, DataFrame], as_of: _dt.datetime = DEFAULT_AS_OF,
                     warn_after_hours: int = 1440, error_after_hours: int = 2160) -> DataFrame:
    """Per source: rows, latest landing, latest wall-clock pickup, age in whole hours, status.

    ``as_of`` is a UTC instant given as a naive datetime. Age is rounded down;
    status is 'error' past ``error_after_hours``, 'warn' past
    ``warn_after_hours``, else 'pass'.
    """
    as_of_seconds = int((as_of - _dt.datetime(1970, 1, 1)).total_seconds())
    parts = []
    for name, df in sources.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.max("ingested_at").alias("max_ingested_at"),
                            F.max("tpep_pickup_datetime").alias("max_pickup_ts"))
                       .select(F.lit(name).alias("source_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.floor((F.lit(as_of_seconds) - F.unix_seconds("max_ingested_at")) / F.lit(3600)).cast("long")
    return (out.withColumn("age_hours", age)
               .withColumn("status", F.when(F.col("age_hours") > error_after_hours, "error")
                                      .when(F.col("age_hours") > warn_after_hours, "warn")
                                      .otherwise("pass")))


def cleaning_funnel(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Per file month: raw rows, valid rows, surviving deduplicated rows, silver rows.

    A deduplicated key is credited to the file of its surviving copy.
    """
    with_dur = with_boundary_duration(staged)
    counts = with_dur.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(validity_condition()).alias("valid_rows"))
    flagged = with_zone_flags(valid_trips(with_dur).drop("trip_duration_min"), known_zone_ids(zones))
    survivors = dedupe_latest(flagged.select(*BUSINESS_KEY, "source_month", "_pu_known", "_do_known"))
    kept = survivors.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("deduped_rows"),
        F.count_if(F.col("_pu_known") & F.col("_do_known")).alias("silver_rows"))
    return (counts.join(kept, "source_month", "left")
                  .select("source_month", "raw_rows", "valid_rows",
                          F.coalesce("deduped_rows", F.lit(0)).cast("long").alias("deduped_rows"),
                          F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"))
                  .orderBy("source_month"))


def duration_rule_diff(staged: DataFrame) -> DataFrame:
    """How many staged rows pass the validity filter under each duration rule.

    Outcomes 'both', 'boundary_only', 'elapsed_only' and 'neither' (only those
    that occur); a NULL operand fails a rule.
    """
    def passes(duration):
        return F.coalesce(
            (F.col("fare_amount") > 0) & (F.col("trip_distance") >= 0)
            & (F.col("dropoff_ts") >= F.col("pickup_ts")) & duration.between(0, 300),
            F.lit(False))
    b = passes(boundary_minutes("pickup_ts", "dropoff_ts"))
    e = passes(elapsed_minutes("pickup_ts", "dropoff_ts"))
    outcome = (F.when(b & e, "both").when(b, "boundary_only")
                .when(e, "elapsed_only").otherwise("neither"))
    return (staged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("trips"))
                  .orderBy("outcome"))


def restated_trips(staged: DataFrame) -> DataFrame:
    """Business keys delivered in two or more files: files, copies, latest file, tip change.

    ``tip_change`` is a latest-file copy's tip minus an earliest-file copy's
    tip. One aggregation on the key with map-side combine.
    """
    agg = staged.groupBy(*BUSINESS_KEY).agg(
        F.array_sort(F.collect_set("source_month")).alias("months"),
        F.count(F.lit(1)).alias("copies"),
        # Within the latest file prefer the greatest non-NULL tip, within the
        # earliest the smallest non-NULL tip (copies of one file rarely differ).
        F.max(F.struct("source_month", F.col("tip_amount").isNotNull().alias("_has"),
                       "tip_amount")).alias("_last"),
        F.min(F.struct("source_month", F.col("tip_amount").isNull().alias("_none"),
                       "tip_amount")).alias("_first"))
    return (agg.where(F.size("months") >= 2)
               .select(*BUSINESS_KEY, "months", "copies",
                       F.col("_last.source_month").alias("latest_month"),
                       round_half_away(F.col("_last.tip_amount") - F.col("_first.tip_amount"), 2)
                       .alias("tip_change")))


def report_reconciliation(fact: DataFrame, daily: DataFrame, tip: DataFrame,
                          share: DataFrame) -> DataFrame:
    """Per month: fact trips, daily-report trips, card/cash denominator, tip-report total.

    ``consistent`` holds when the daily report and the card/cash denominator
    (where present) match the fact, and all fact trips equal the tip-report total.
    """
    fact_m = fact.groupBy(month_label("pickup_date").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("fact_trips"))
    daily_m = daily.groupBy(month_label("pickup_date").alias("pickup_month")).agg(
        F.sum("trip_count").cast("long").alias("daily_trips"))
    share_m = share.groupBy("pickup_month").agg(F.max("month_trip_count").alias("share_month_trips"))
    tip_total = tip.agg(F.sum("trip_count").cast("long").alias("tip_rate_trips")).select(
        F.lit(None).cast("string").alias("pickup_month"), "tip_rate_trips")
    months = (fact_m.join(daily_m, "pickup_month", "left")
                    .join(share_m, "pickup_month", "left"))
    # The single tip-report total travels as one extra row; a window over the
    # month-level rows (one row per month) spreads it to every month.
    everything = Window.partitionBy()
    joined = (months.unionByName(tip_total, allowMissingColumns=True)
                    .withColumn("tip_rate_trips", F.max("tip_rate_trips").over(everything))
                    .withColumn("_all_fact", F.sum("fact_trips").over(everything))
                    .where(F.col("pickup_month").isNotNull()))
    ok = ((F.col("fact_trips") == F.coalesce("daily_trips", F.lit(-1)))
          & (F.col("share_month_trips").isNull() | (F.col("share_month_trips") == F.col("fact_trips")))
          & (F.col("_all_fact") == F.col("tip_rate_trips")))
    return (joined.select("pickup_month", "fact_trips", "daily_trips", "share_month_trips",
                          "tip_rate_trips", F.coalesce(ok, F.lit(False)).alias("consistent"))
                  .orderBy("pickup_month"))


def restatement_lag(staged_with_ingestion: DataFrame, restatements: DataFrame) -> DataFrame:
    """How long after a trip first landed its restatements arrive, per file month of the trip.

    ``staged_with_ingestion`` are staged trip rows with ``ingested_at``; ``restatements``
    the typed feed with ``trip_sk`` (see ``tripyard.plans.merge.stage_restatements``).
    A trip's landing is its earliest delivery; redelivered restatements count once.
    Lags are in hours; restatements of trips never delivered are counted apart.
    """
    from tripyard.operators.star import trip_surrogate_key

    landed = (staged_with_ingestion.withColumn("trip_sk", trip_surrogate_key())
              .groupBy("trip_sk")
              .agg(F.min(F.struct("ingested_at", "source_month")).alias("_first")))
    feed = restatements.dropDuplicates(["update_id"]).select("trip_sk", "update_id", "ingested_at")
    joined = feed.join(landed, "trip_sk", "left")
    lag = (F.unix_seconds("ingested_at") - F.unix_seconds(F.col("_first.ingested_at"))) / F.lit(3600.0)
    return (joined.withColumn("lag_hours", lag)
                  .groupBy(F.col("_first.source_month").alias("source_month"))
                  .agg(F.count(F.lit(1)).alias("restatements"),
                       F.countDistinct("trip_sk").alias("trips"),
                       F.percentile_approx("lag_hours", 0.5, 10000).alias("p50_lag_hours"),
                       F.percentile_approx("lag_hours", 0.9, 10000).alias("p90_lag_hours"),
                       F.max("lag_hours").alias("max_lag_hours"))
                  .orderBy(F.asc_nulls_last("source_month")))


def cutoff_skipped_rows(drift: DataFrame) -> DataFrame:
    """Per file month and drift status, how many fact trips an incremental refresh got wrong.

    ``drift`` is the output of ``tripyard.plans.incremental.fact_drift``: 'missing' rows
    were dated before the cutoff and skipped, 'changed' rows kept an older copy.
    """
    return (drift.groupBy("source_month", "status").agg(F.count(F.lit(1)).alias("trips"))
                 .orderBy("source_month", "status"))
