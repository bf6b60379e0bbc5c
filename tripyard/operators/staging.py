"""Staging: rename and type raw columns without dropping a row.

Staging is a single projection, so Catalyst collapses it into the scan and a
later filter or column choice still reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import elapsed_minutes

# (raw column, staged column, staged type) of the staged trip table, in order.
STAGED_TRIP_COLUMNS = [
    ("VendorID", "vendor_id", "int"),
    ("tpep_pickup_datetime", "pickup_ts", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "dropoff_ts", "timestamp_ntz"),
    ("PULocationID", "pu_location_id", "int"),
    ("DOLocationID", "do_location_id", "int"),
    ("passenger_count", "passenger_count", "double"),
    ("trip_distance", "trip_distance", "double"),
    ("fare_amount", "fare_amount", "double"),
    ("extra", "extra", "double"),
    ("mta_tax", "mta_tax", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("improvement_surcharge", "improvement_surcharge", "double"),
    ("total_amount", "total_amount", "double"),
    ("payment_type", "payment_type", "int"),
    ("source_month", "source_month", "string"),
]

#: Raw columns that staging doesn't carry, so that a trip file may lack them.
UNSTAGED_TRIP_COLUMNS = ("RatecodeID", "store_and_fwd_flag", "congestion_surcharge")

STAGED_NAMES = [name for _, name, _ in STAGED_TRIP_COLUMNS]

# The narrow staged form keeps these raw columns.
NARROW_RAW = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
              "PULocationID", "DOLocationID", "trip_distance", "fare_amount",
              "tip_amount", "total_amount", "payment_type"]

STAGED_ZONE_COLUMNS = [
    ("LocationID", "location_id", "int"),
    ("Borough", "borough", "string"),
    ("Zone", "zone", "string"),
    ("service_zone", "service_zone", "string"),
]


def stage_trips(raw: DataFrame) -> DataFrame:
    """Typed, renamed trips: 16 columns, every input row kept.

    ``source_month`` is the month of the delivering file. Ratecode, store flag,
    congestion surcharge and ingestion time are not carried.
    """
    return raw.select(*[F.col(src).cast(t).alias(dst) for src, dst, t in STAGED_TRIP_COLUMNS])


def stage_trips_with_ingestion(raw: DataFrame) -> DataFrame:
    """Staged trips plus the landing instant ``ingested_at`` (the bronze form)."""
    return raw.select(*[F.col(src).cast(t).alias(dst) for src, dst, t in STAGED_TRIP_COLUMNS],
                      F.col("ingested_at").cast("timestamp").alias("ingested_at"))


def stage_trips_narrow(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The narrow staged form: ten raw columns plus pickup date, hour and elapsed duration.

    ``trip_duration_min`` is elapsed wall-clock seconds / 60 as a double and
    ``pickup_hour`` an int; no row is dropped. ``extra`` raw columns are
    carried unchanged at the end.
    """
    typed = {dst: F.col(src).cast(t) for src, dst, t in STAGED_TRIP_COLUMNS if src in NARROW_RAW}
    pickup, dropoff = typed["pickup_ts"], typed["dropoff_ts"]
    return raw.select(
        typed["vendor_id"].alias("vendor_id"),
        pickup.alias("pickup_ts"),
        dropoff.alias("dropoff_ts"),
        F.to_date(pickup).alias("pickup_date"),
        F.hour(pickup).cast("int").alias("pickup_hour"),
        typed["pu_location_id"].alias("pu_location_id"),
        typed["do_location_id"].alias("do_location_id"),
        typed["trip_distance"].alias("trip_distance"),
        typed["fare_amount"].alias("fare_amount"),
        typed["tip_amount"].alias("tip_amount"),
        typed["total_amount"].alias("total_amount"),
        typed["payment_type"].alias("payment_type"),
        elapsed_minutes(pickup, dropoff).alias("trip_duration_min"),
        *[F.col(c) for c in (extra or [])],
    )


def stage_zones(raw: DataFrame, with_service_zone: bool = True) -> DataFrame:
    """Zones with an integer id and lower-case names; every row kept, text unchanged."""
    cols = [F.col(src).cast(t).alias(dst) for src, dst, t in STAGED_ZONE_COLUMNS
            if with_service_zone or dst != "service_zone"]
    return raw.select(*cols)
