"""Star schema: the trip fact with its surrogate key, and the zone and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import (
    is_weekend,
    md5_key,
    monday_week_of_year,
    sunday_day_of_week,
)

# Business key parts of the surrogate key, with the type that decides their text.
TRIP_KEY_PARTS = [("vendor_id", "int"), ("pickup_ts", "timestamp"), ("dropoff_ts", "timestamp"),
                  ("pu_location_id", "int"), ("do_location_id", "int"),
                  ("fare_amount", "double"), ("total_amount", "double")]

FACT_COLUMNS = ["trip_sk", "vendor_id", "pickup_ts", "dropoff_ts", "pickup_date", "pickup_hour",
                "pu_zone_id", "do_zone_id", "passenger_count", "trip_distance", "fare_amount",
                "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                "total_amount", "payment_type", "trip_duration_min", "source_month"]

# Day names in Sunday = 0 order, as the exported date dimension spells them.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def trip_surrogate_key(pu_col: str = "pu_location_id", do_col: str = "do_location_id") -> F.Column:
    """MD5 hex of ``vendor|pickup|dropoff|pu|do|fare|total``, NULL parts as empty text."""
    names = {"pu_location_id": pu_col, "do_location_id": do_col}
    return md5_key([(F.col(names.get(c, c)), t) for c, t in TRIP_KEY_PARTS])


def fact_trip(silver: DataFrame) -> DataFrame:
    """Silver trips with ``trip_sk`` first and zone ids renamed ``pu_zone_id``/``do_zone_id``."""
    return (silver.withColumn("trip_sk", trip_surrogate_key())
                  .withColumnRenamed("pu_location_id", "pu_zone_id")
                  .withColumnRenamed("do_location_id", "do_zone_id")
                  .select(*FACT_COLUMNS))


def dim_zone(staged_zones: DataFrame) -> DataFrame:
    """One row per staged zone row, ``location_id`` renamed ``zone_id``; repeats kept."""
    return staged_zones.select(F.col("location_id").alias("zone_id"), "borough", "zone", "service_zone")


def zone_names(dim: DataFrame) -> DataFrame:
    """One row per zone id (repeated identical rows merged), size-checked for broadcast."""
    return dim.dropDuplicates(["zone_id"])


def with_zone_names(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact trips with borough and name of their pickup and dropoff zone; NULL for a zone that isn't in ``dim``."""
    for side, zone_id in (("pickup", "pu_zone_id"), ("dropoff", "do_zone_id")):
        names = zone_names(dim).select(F.col("zone_id").alias(zone_id), F.col("borough").alias(f"{side}_borough"), F.col("zone").alias(f"{side}_zone"))
        fact = fact.join(names, zone_id, "left")
    return fact


def pickup_dates(silver: DataFrame) -> DataFrame:
    """Distinct pickup dates, aggregated map-side before the shuffle."""
    return silver.select(F.col("pickup_date").alias("date_day")).where(
        F.col("date_day").isNotNull()).distinct()


def dim_date(silver: DataFrame) -> DataFrame:
    """Calendar attributes of each pickup date that occurs (gaps stay gaps)."""
    d = F.col("date_day")
    return pickup_dates(silver).select(
        d,
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        monday_week_of_year(d).alias("week_of_year"),
        is_weekend(d).alias("is_weekend"),
    )


def dim_date_named(silver: DataFrame) -> DataFrame:
    """The exported date dimension: numeric parts, Sunday-based weekday and its English name."""
    d = F.col("date_day")
    dow = sunday_day_of_week(d)
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return pickup_dates(silver).select(
        d,
        F.year(d).cast("int").alias("year_num"),
        F.month(d).cast("int").alias("month_num"),
        F.dayofmonth(d).cast("int").alias("day_num"),
        dow.alias("day_of_week_num"),
        F.element_at(names, dow + 1).alias("day_name"),
        F.when(dow.isin(0, 6), 1).otherwise(0).cast("int").alias("is_weekend"),
    )
