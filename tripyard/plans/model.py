"""The layered model of one folder of landed tables, built lazily.

``TripModel`` composes staging, silver, the star schema and the reports so
that each job names only what it needs; Catalyst sees one plan per action and
prunes everything else. ``materialize`` writes an intermediate to the shared
work folder and reads it back, cutting lineage where several outputs share
one expensive input (a lost executor then recomputes nothing upstream).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import cleaning, reports, star
from tripyard.operators.staging import stage_trips, stage_trips_narrow, stage_zones
from tripyard.session import new_work_dir
from tripyard.sources import files
from tripyard.sources.readers import TripTables


def materialize(spark: SparkSession, df: DataFrame, name: str,
                partition_col: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and return the re-read table."""
    from tripyard.sources.sinks import write_partitioned, write_table

    path = new_work_dir(spark, name)
    if partition_col:
        write_partitioned(df, path, partition_col)
    else:
        write_table(df, path)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_in = path
    return table


def discard(table: DataFrame) -> None:
    """Delete what ``materialize`` wrote for ``table``, once nothing is left to read it."""
    files.delete(table.sparkSession, table.stored_in)


class TripModel:
    """Staging, silver, star schema and reports over landed tables.

    ``tables`` is the folder that holds them, or a ``TripTables`` where some
    come in another form.

    ``month_filter`` restricts the trip rows read (by file month) before
    anything else, e.g. ``F.col('source_month') <= '2024-03'``.
    """

    def __init__(self, spark: SparkSession, tables: str | TripTables, month_filter=None):
        self.spark = spark
        self.tables = TripTables.of(spark, tables)
        self.month_filter = month_filter

    @property
    def raw_trips(self) -> DataFrame:
        raw = self.tables.trips
        return raw.where(self.month_filter) if self.month_filter is not None else raw

    @property
    def raw_zones(self) -> DataFrame:
        return self.tables.zones

    @property
    def stg_trips(self) -> DataFrame:
        return stage_trips(self.raw_trips)

    @property
    def stg_trips_narrow(self) -> DataFrame:
        return stage_trips_narrow(self.raw_trips)

    @property
    def stg_zones(self) -> DataFrame:
        return stage_zones(self.raw_zones)

    @cached_property
    def silver(self) -> DataFrame:
        return cleaning.silver_trips(self.stg_trips, self.stg_zones)

    @cached_property
    def silver_elapsed(self) -> DataFrame:
        return cleaning.silver_trips_elapsed(self.raw_trips, self.stg_zones)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_trip(self.silver)

    @cached_property
    def silver_by_time(self) -> DataFrame:
        """Silver in ranges of time, to be stored by date without moving again."""
        return cleaning.silver_trips(self.stg_trips, self.stg_zones, by_time=True)

    @property
    def fact_by_time(self) -> DataFrame:
        """The fact in ranges of time, to be stored by date without moving again."""
        return star.fact_trip(self.silver_by_time)

    @property
    def dim_zone(self) -> DataFrame:
        return star.dim_zone(self.stg_zones)

    @property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.silver)

    @property
    def dim_date_named(self) -> DataFrame:
        return star.dim_date_named(self.silver)

    def persist_fact(self) -> DataFrame:
        """Write the fact once (partitioned by date) and use the stored copy from now on."""
        self.__dict__["fact"] = materialize(self.spark, self.fact, "fact_trip", "pickup_date") \
            .select(*star.FACT_COLUMNS)
        return self.fact

    def persist_silver(self) -> DataFrame:
        """Write silver once and use the stored copy from now on."""
        self.__dict__["silver"] = materialize(self.spark, self.silver, "silver_trips") \
            .select(*cleaning.SILVER_COLUMNS)
        return self.silver

    # reports over the fact
    def daily_metrics(self) -> DataFrame:
        return reports.daily_metrics(self.fact)

    def tip_rate(self) -> DataFrame:
        return reports.tip_rate(self.fact, self.dim_zone)

    def top_routes(self) -> DataFrame:
        return reports.top_routes(self.fact)

    def payment_share_star(self) -> DataFrame:
        return reports.payment_share(self.fact)
