"""Single cleaning steps as queries over a folder of landed tables, for inspection.

Each returns the trips after one step of the silver build, so a data team can
see what a step keeps or how a key is formed without running the whole build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import cleaning
from tripyard.operators.star import trip_surrogate_key
from tripyard.plans.incremental import EMPTY_TARGET_CUTOFF
from tripyard.plans.model import TripModel


def stage_trips_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row in the narrow staged form (elapsed duration, int hour)."""
    return TripModel(spark, tables_dir).stg_trips_narrow


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips passing the validity filter under the clock-minute duration."""
    return cleaning.valid_trips(cleaning.with_boundary_duration(
        TripModel(spark, tables_dir).stg_trips))


def dedupe_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips reduced to the latest file's copy per business key (before the zone step)."""
    return cleaning.deduped_valid_trips(TripModel(spark, tables_dir).stg_trips)


def dedupe_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business keys of valid trips (elapsed rule), one row each.

    Only key columns: which copy of a key survives this rule is arbitrary.
    """
    m = TripModel(spark, tables_dir)
    valid = cleaning.valid_trips(m.stg_trips_narrow)
    return cleaning.dedupe_any(valid.select(*cleaning.BUSINESS_KEY))


def validate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips whose pickup and dropoff zones are both in the lookup (semi joins)."""
    m = TripModel(spark, tables_dir)
    valid = cleaning.valid_trips(cleaning.with_boundary_duration(m.stg_trips))
    return cleaning.keep_known_zones(valid, cleaning.known_zone_ids(m.stg_zones))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged trip's business key with its hashed surrogate key."""
    staged = TripModel(spark, tables_dir).stg_trips
    return staged.select(trip_surrogate_key().alias("trip_sk"), *cleaning.BUSINESS_KEY)


def incremental_cutoff(spark: SparkSession, tables_dir: str,
                       first_months_until: str = "2024-03") -> DataFrame:
    """The high-water mark a refresh would use after loading the files up to a month.

    One row: the greatest pickup date of the fact built from those files
    (1900-01-01 when it is empty), and how many fact rows fall on it.
    """
    fact = TripModel(spark, tables_dir, F.col("source_month") <= first_months_until).fact
    mark = fact.agg(F.coalesce(F.max("pickup_date"), F.lit(EMPTY_TARGET_CUTOFF)).alias("cutoff"))
    per_date = fact.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("rows_on_cutoff"))
    return (mark.join(per_date, mark["cutoff"] == per_date["pickup_date"], "left")
                .select("cutoff", F.coalesce("rows_on_cutoff", F.lit(0)).alias("rows_on_cutoff")))
