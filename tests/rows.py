"""Builders of small landed inputs for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripyard.sources.schemas import TRIP_RECORD_SCHEMA, TRIP_UPDATE_SCHEMA, ZONE_LOOKUP_SCHEMA

DEFAULT_TRIP = {
    "VendorID": 1, "tpep_pickup_datetime": dt.datetime(2024, 1, 1, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 1, 10, 20, 0), "passenger_count": 1.0,
    "trip_distance": 2.5, "RatecodeID": 1.0, "store_and_fwd_flag": "N", "PULocationID": 1,
    "DOLocationID": 2, "payment_type": 1, "fare_amount": 10.0, "extra": 0.0, "mta_tax": 0.5,
    "tip_amount": 2.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 13.5,
    "congestion_surcharge": 0.0, "source_month": "2024-01",
    "ingested_at": dt.datetime(2024, 2, 5, 6, 0, 0),
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def at(pickup: str, minutes: float = 10, **other) -> dict:
    """A trip row starting at ``pickup`` and lasting ``minutes``."""
    start = ts(pickup)
    return {"tpep_pickup_datetime": start,
            "tpep_dropoff_datetime": start + dt.timedelta(minutes=minutes), **other}


def trips(spark: SparkSession, *rows: dict) -> DataFrame:
    """Landed trip rows: each dict overrides the defaults."""
    names = TRIP_RECORD_SCHEMA.fieldNames()
    data = [tuple({**DEFAULT_TRIP, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, TRIP_RECORD_SCHEMA)


def updates(spark: SparkSession, *rows: dict) -> DataFrame:
    names = TRIP_UPDATE_SCHEMA.fieldNames()
    data = [tuple({**DEFAULT_TRIP, "update_id": 1, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, TRIP_UPDATE_SCHEMA)


def zones(spark: SparkSession, ids=(1, 2, 3), extra: list[tuple] = ()) -> DataFrame:
    data = [(i, "Manhattan" if i % 2 else "Queens", f"Zone {i}", "Yellow Zone") for i in ids]
    return spark.createDataFrame(data + list(extra), ZONE_LOOKUP_SCHEMA)


def write_tables(folder: str, trip_df: DataFrame, zone_df: DataFrame,
                 update_df: DataFrame | None = None) -> str:
    """Write the inputs as a folder of landed tables (one Parquet table each)."""
    trip_df.write.mode("overwrite").parquet(f"{folder}/trip_records.parquet")
    zone_df.write.mode("overwrite").parquet(f"{folder}/zone_lookup.parquet")
    if update_df is not None:
        update_df.write.mode("overwrite").parquet(f"{folder}/trip_updates.parquet")
    return folder
