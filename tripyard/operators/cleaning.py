"""Silver cleaning: derive, filter, deduplicate on the business key, validate zones.

Order of the rules matters: rows are filtered before deduplication, so an
invalid newer copy of a trip never displaces a valid older one.

Scale notes
-----------
* Deduplication is one aggregation on the business key. Spark combines rows
  map-side before the shuffle, so a key (or a zone) holding a large share of
  all rows is reduced in every task instead of landing whole in one.
* Zone ids are part of the business key, so every copy of a trip has the same
  zones; the zone check therefore commutes with deduplication and runs first,
  as a broadcast semi join that shrinks what the deduplication shuffles.
* Trips that are to be stored by date are deduplicated in ranges of time: then they
  move once for both, and each task writes few dates.
* The zone id set is broadcast only when Spark's size check allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import boundary_minutes

BUSINESS_KEY = ["vendor_id", "pickup_ts", "dropoff_ts", "pu_location_id",
                "do_location_id", "fare_amount", "total_amount"]

SILVER_COLUMNS = ["vendor_id", "pickup_ts", "dropoff_ts", "pickup_date", "pickup_hour",
                  "pu_location_id", "do_location_id", "passenger_count", "trip_distance",
                  "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "improvement_surcharge", "total_amount", "payment_type",
                  "trip_duration_min", "source_month"]

SILVER_ELAPSED_COLUMNS = ["vendor_id", "pickup_ts", "dropoff_ts", "pickup_date", "pickup_hour",
                          "pu_location_id", "do_location_id", "trip_distance", "fare_amount",
                          "tip_amount", "total_amount", "payment_type", "trip_duration_min"]


def known_zone_ids(zones: DataFrame, id_col: str = "location_id") -> DataFrame:
    """Non-NULL zone ids of the lookup, one column ``zone_key`` (repeats possible).

    Repeats are harmless on the build side of a semi join; lookups that must
    not multiply rows take :func:`distinct_zone_ids`.
    """
    return zones.select(F.col(id_col).alias("zone_key")).where(F.col("zone_key").isNotNull())


def distinct_zone_ids(zone_ids: DataFrame) -> DataFrame:
    """One row per zone id."""
    return zone_ids.distinct()


def with_pickup_parts(df: DataFrame, hour_type: str = "long") -> DataFrame:
    """Add ``pickup_date`` and ``pickup_hour`` (0-23) from the wall-clock pickup."""
    return (df.withColumn("pickup_date", F.to_date("pickup_ts"))
              .withColumn("pickup_hour", F.hour("pickup_ts").cast(hour_type)))


def with_boundary_duration(df: DataFrame, name: str = "trip_duration_min") -> DataFrame:
    """Add the clock-minute duration as a bigint."""
    return df.withColumn(name, boundary_minutes("pickup_ts", "dropoff_ts"))


def validity_condition(duration_col: str = "trip_duration_min",
                       min_duration: float = 0, max_duration: float = 300):
    """Fare > 0, distance >= 0, dropoff >= pickup, duration in the bounds (inclusive).

    A NULL operand makes the condition NULL, which a filter drops.
    """
    return ((F.col("fare_amount") > 0)
            & (F.col("trip_distance") >= 0)
            & (F.col("dropoff_ts") >= F.col("pickup_ts"))
            & F.col(duration_col).between(min_duration, max_duration))


def valid_trips(df: DataFrame, duration_col: str = "trip_duration_min",
                min_duration: float = 0, max_duration: float = 300) -> DataFrame:
    """Keep trips passing :func:`validity_condition`."""
    return df.where(validity_condition(duration_col, min_duration, max_duration))


def in_time_ranges(df: DataFrame) -> DataFrame:
    """Trips dealt to tasks in ranges of their times: few dates per task, and a busy date in several."""
    return df.repartitionByRange("pickup_ts", "dropoff_ts")


def dedupe_latest(df: DataFrame, key: list[str] = BUSINESS_KEY,
                  order_col: str = "source_month") -> DataFrame:
    """One row per ``key`` (NULLs equal): the row with the greatest ``order_col``.

    Ties on ``order_col`` go to the greatest remaining columns, so the survivor
    does not depend on partitioning. One aggregation with map-side combine, or without
    any further shuffle for rows :func:`in_time_ranges` whose ``key`` holds both times.
    """
    others = [c for c in df.columns if c not in key and c != order_col]
    picked = df.groupBy(*key).agg(F.max(F.struct(order_col, *others)).alias("_latest"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_latest.{c}").alias(c)
                           for c in df.columns])


def dedupe_any(df: DataFrame, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """One arbitrary row per ``key`` (NULLs equal)."""
    return df.dropDuplicates(key)


def keep_known_zones(df: DataFrame, zone_ids: DataFrame,
                     pu_col: str = "pu_location_id", do_col: str = "do_location_id") -> DataFrame:
    """Trips whose pickup and dropoff zones both occur in ``zone_ids``.

    Semi joins: a zone listed twice never multiplies a trip; NULL ids drop.
    """
    return (df.join(zone_ids, F.col(pu_col) == zone_ids["zone_key"], "left_semi")
              .join(zone_ids, F.col(do_col) == zone_ids["zone_key"], "left_semi"))


def with_zone_flags(df: DataFrame, zone_ids: DataFrame,
                    pu_col: str = "pu_location_id", do_col: str = "do_location_id") -> DataFrame:
    """Add booleans ``_pu_known`` and ``_do_known`` (lookups against distinct ids)."""
    ids = distinct_zone_ids(zone_ids)
    pu = ids.select(F.col("zone_key").alias("_pu_key"), F.lit(True).alias("_pu_known"))
    do = ids.select(F.col("zone_key").alias("_do_key"), F.lit(True).alias("_do_known"))
    return (df.join(pu, F.col(pu_col) == F.col("_pu_key"), "left")
              .join(do, F.col(do_col) == F.col("_do_key"), "left")
              .withColumn("_pu_known", F.coalesce("_pu_known", F.lit(False)))
              .withColumn("_do_known", F.coalesce("_do_known", F.lit(False)))
              .drop("_pu_key", "_do_key"))


def zone_reason() -> F.Column:
    """Quarantine reason from the zone flags; NULL when both zones are known."""
    return (F.when(~F.col("_pu_known") & ~F.col("_do_known"), "both_zones")
             .when(~F.col("_pu_known"), "pickup_zone")
             .when(~F.col("_do_known"), "dropoff_zone"))


def deduped_valid_trips(staged: DataFrame) -> DataFrame:
    """Staged trips after the validity filter and latest-file deduplication.

    The set the zone step splits into silver and quarantine; silver columns.
    """
    valid = valid_trips(with_boundary_duration(staged))
    latest = dedupe_latest(valid.drop("trip_duration_min"))
    return finish_silver(latest)


def finish_silver(deduped: DataFrame) -> DataFrame:
    """Derive date, hour and duration (all functions of the key) and order columns."""
    return with_boundary_duration(with_pickup_parts(deduped)).select(*SILVER_COLUMNS)


def known_valid_trips(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged trips that pass the validity filter and whose zones are known, with all copies of a trip."""
    valid = valid_trips(with_boundary_duration(staged))
    return keep_known_zones(valid, known_zone_ids(zones)).drop("trip_duration_min")


def silver_trips(staged: DataFrame, zones: DataFrame, by_time: bool = False) -> DataFrame:
    """Clean staged trips into silver: one valid trip per business key, known zones only.

    Boundary duration in [0, 300] minutes, fare > 0, distance >= 0 and dropoff
    not before pickup; the copy from the latest ``source_month`` wins; both zone
    ids must occur in the zone lookup (``zones`` is the staged lookup). With
    ``by_time`` the result lies :func:`in_time_ranges`, ready to be stored by date.
    """
    known = known_valid_trips(staged, zones)
    return finish_silver(dedupe_latest(in_time_ranges(known) if by_time else known))


def zone_quarantine(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid, deduplicated trips whose pickup or dropoff zone is NULL or unknown.

    The complement of :func:`silver_trips` within :func:`deduped_valid_trips`,
    with ``reason`` 'pickup_zone', 'dropoff_zone' or 'both_zones'.
    """
    valid = valid_trips(with_boundary_duration(staged))
    flagged = with_zone_flags(valid, known_zone_ids(zones))
    bad = flagged.where(~(F.col("_pu_known") & F.col("_do_known")))
    bad = bad.withColumn("reason", zone_reason()).drop("_pu_known", "_do_known")
    latest = dedupe_latest(bad.drop("trip_duration_min"))
    return with_boundary_duration(with_pickup_parts(latest)).select(*SILVER_COLUMNS, "reason")


def silver_trips_elapsed(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Narrow cleaning: elapsed duration, validity filter, one arbitrary row per key, known zones.

    ``raw`` are landed trip rows; ``zones`` the staged lookup. The survivor of
    a key is any one of its valid rows.
    """
    from tripyard.operators.staging import stage_trips_narrow

    valid = valid_trips(stage_trips_narrow(raw))
    known = keep_known_zones(valid, known_zone_ids(zones))
    return dedupe_any(known).select(*SILVER_ELAPSED_COLUMNS)
