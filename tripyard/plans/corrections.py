"""A trip table in which a corrected fare replaces the earlier one.

The fact knows a trip by its fare too, so a trip whose fare is corrected counts twice
there. Here vendor, times and zones alone make a trip. Every distinct charge of a trip is
kept in a table of its own, from which the trips of touched dates are made anew: so it
doesn't matter in which order files arrive. Rows are shuffled in ranges of time, which
serves both to compare a trip's charges and to store them by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.cleaning import (
    BUSINESS_KEY,
    dedupe_latest,
    in_time_ranges,
    keep_known_zones,
    known_zone_ids,
    valid_trips,
    with_boundary_duration,
    with_pickup_parts,
)
from tripyard.operators.staging import stage_trips_with_ingestion
from tripyard.plans.incremental import partition_values, table_schema
from tripyard.plans.model import discard, materialize
from tripyard.sources.stored import StoredTable

TRIP_KEY = ["vendor_id", "pickup_ts", "dropoff_ts", "pu_zone_id", "do_zone_id"]
#: What decides between a trip's copies, greatest first; the remaining columns break ties.
_ORDER = ["source_month", "ingested_at", "total_amount", "fare_amount"]


def distinct_charges(landed: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips with known zones, one row per distinct charge: the latest file's copy, then the last landed.

    ``landed`` are landed trip rows, ``zones`` the staged lookup.
    """
    valid = valid_trips(with_boundary_duration(stage_trips_with_ingestion(landed)))
    known = keep_known_zones(valid, known_zone_ids(zones))
    latest = dedupe_latest(in_time_ranges(known.select("ingested_at", *[c for c in known.columns if c != "ingested_at"])))
    return with_pickup_parts(latest).withColumnsRenamed({"pu_location_id": "pu_zone_id", "do_location_id": "do_zone_id"})


def trips_by_latest_charge(charges: DataFrame) -> DataFrame:
    """One row per trip (NULLs equal) with the values of its latest charge and the number of other ones."""
    others = [c for c in charges.columns if c not in (*TRIP_KEY, *_ORDER)]
    trips = in_time_ranges(charges).groupBy(*TRIP_KEY).agg(F.max(F.struct(*_ORDER, *others)).alias("_latest"),
                                           (F.count(F.lit(1)) - 1).alias("earlier_charges"))
    return trips.select(*TRIP_KEY, "_latest.*", "earlier_charges")


def take_in_charges(spark: SparkSession, path: str, landed: DataFrame, zones: DataFrame) -> int:
    """Merge landed trip rows into the trips stored below ``path``; returns the number of dates rewritten.

    Only dates with new rows are read and rewritten. Taking rows in again changes
    nothing; do so after a run that was stopped.
    """
    charges, trips = StoredTable(spark, f"{path}/charges"), StoredTable(spark, f"{path}/trips")
    charges.recover()
    trips.recover()
    new = distinct_charges(landed, zones)
    schema = table_schema(new)
    if charges.exists():
        new = materialize(spark, new, "charges")
        dates = partition_values(new, "pickup_date")
        stored = charges.read(schema).select(*new.columns).where(F.col("pickup_date").isin(dates))
        key = [{"pu_location_id": "pu_zone_id", "do_location_id": "do_zone_id"}.get(c, c) for c in BUSINESS_KEY]
        charges.replace([dedupe_latest(in_time_ranges(stored.unionByName(new)), key)])
        discard(new)
    else:
        charges.load(new, placed=True)
        dates = partition_values(charges.read(schema), "pickup_date")
    known = charges.read(schema).select(*new.columns)
    if trips.exists():
        trips.replace([trips_by_latest_charge(known.where(F.col("pickup_date").isin(dates)))])
    else:
        trips.load(trips_by_latest_charge(known), placed=True)
    return len(dates)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The stored trips, one row each."""
    return StoredTable(spark, f"{path}/trips").read()
