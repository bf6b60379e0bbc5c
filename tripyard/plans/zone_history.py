"""The zone dimension with its history, so that a trip counts under the borough that held on its date.

A version of a zone is an unbroken run of deliveries of the lookup in which its borough,
name and service zone stay the same. It holds from the day of its first delivery until the
delivery that changed or dropped the zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.star import dim_zone
from tripyard.sources.stored import StoredTable

ATTRIBUTES = ["borough", "zone", "service_zone"]
_VERSION = ["zone_id", "valid_from", "valid_to", *ATTRIBUTES]
#: All versions are one partition, which a delivery replaces as a whole.
_PARTITION = ("dimension", "zone")


def _table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, _PARTITION[0])


def with_delivery(history: DataFrame, zones: DataFrame, delivered: _dt.date) -> DataFrame:
    """The versions after the lookup ``zones`` (staged) was delivered on a day not before the latest delivery.

    A delivery of the same day is replaced by this one. Repeated rows count once, and
    rows without an id don't count; of different rows for one id, the greatest does.
    """
    day = F.lit(delivered)
    before = history.where(F.col("valid_from") < day).withColumn("valid_to", F.when(F.col("valid_to") < day, F.col("valid_to")))
    held = before.where(F.col("valid_to").isNull()).select("zone_id", "valid_from", F.struct(*ATTRIBUTES).alias("held"))
    new = dim_zone(zones).where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(F.max(F.struct(*ATTRIBUTES)).alias("new"))
    either = held.join(new, "zone_id", "full_outer")
    same = F.col("held").eqNullSafe(F.col("new"))
    return (before.where(F.col("valid_to").isNotNull()).select(*_VERSION)
            .unionByName(either.where(F.col("held").isNotNull()).select(
                "zone_id", "valid_from", F.when(~same, day).alias("valid_to"), "held.*"))
            .unionByName(either.where(F.col("new").isNotNull() & ~same).select(
                "zone_id", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "new.*")))


def take_in_zones(spark: SparkSession, path: str, zones: DataFrame, delivered: _dt.date) -> None:
    """Bring the history stored at ``path`` up to date with a delivery of the lookup.

    Taking in the latest delivery again changes nothing; one older than that is an error.
    """
    table = _table(spark, path)
    table.recover()
    note = table.note()
    if note.get("latest", "") > str(delivered):
        raise ValueError(f"zone lookup of {delivered} comes after that of {note['latest']}")
    history = read_history(spark, path) if table.exists() else spark.createDataFrame(
        [], "zone_id int, valid_from date, valid_to date, borough string, zone string, service_zone string")
    name, value = _PARTITION
    rows, note = with_delivery(history, zones, delivered).withColumn(name, F.lit(value)), {"first": note.get("first", str(delivered)), "latest": str(delivered)}
    if table.exists():
        table.replace(rows, note, whole=[value])
    else:
        table.load(rows, note)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all zones."""
    return _table(spark, path).read().select(*_VERSION)


def first_delivery(spark: SparkSession, path: str) -> _dt.date:
    return _dt.date.fromisoformat(_table(spark, path).note()["first"])


def pickups_by_version(fact: DataFrame, history: DataFrame, first: _dt.date) -> DataFrame:
    """Each version with the trips picked up in its zone while it held.

    Versions of the ``first`` delivery also take earlier trips. Trips are counted per zone
    and date before they meet the versions, so a busy zone stays small.
    """
    per_date = fact.groupBy("pu_zone_id", "pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    held = ((F.col("pickup_date") >= F.col("valid_from")) | (F.col("valid_from") == F.lit(first))) & (
        F.col("valid_to").isNull() | (F.col("pickup_date") < F.col("valid_to")))
    return (history.join(per_date, (F.col("zone_id") == F.col("pu_zone_id")) & held, "left")
                   .groupBy(*_VERSION).agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("pickups"))
                   .orderBy("zone_id", "valid_from"))
