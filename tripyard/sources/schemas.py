"""Declared raw schemas of the landed inputs.

Readers enforce these types: a missing column is an error, an extra column is
ignored, and every declared column is cast to its declared type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 trip columns as delivered in a monthly trip file, in file order.
RAW_TRIP_FIELDS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]

RAW_TRIP_COLUMNS = [name for name, _ in RAW_TRIP_FIELDS]

# Landed trip rows also carry the file month and the landing instant.
TRIP_RECORD_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS]
    + [T.StructField("source_month", T.StringType(), True),
       T.StructField("ingested_at", T.TimestampType(), True)]
)

TRIP_UPDATE_SCHEMA = T.StructType(
    [T.StructField("update_id", T.LongType(), True)]
    + [T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS]
    + [T.StructField("ingested_at", T.TimestampType(), True)]
)

ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType(), True),
    T.StructField("Borough", T.StringType(), True),
    T.StructField("Zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])
