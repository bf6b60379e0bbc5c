"""Scans of the landed inputs: Parquet trip files, the zone lookup, restatements.

Every reader returns a lazy DataFrame; Catalyst prunes the columns and pushes
filters into the Parquet scan of whatever a caller selects later.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Container, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.sources.schemas import (
    TRIP_RECORD_SCHEMA,
    TRIP_UPDATE_SCHEMA,
    ZONE_LOOKUP_SCHEMA,
)

_log = logging.getLogger(__name__)


class MissingColumnError(ValueError):
    """An input lacks a column its declared schema requires."""


def missing_columns(present: list[str], schema: T.StructType, optional: Container[str] = ()) -> list[str]:
    """Declared columns that are absent in any case of letters, but for ``optional`` ones."""
    names = {name.lower() for name in present}
    return [f.name for f in schema.fields if f.name.lower() not in names and f.name not in optional]


def conform(df: DataFrame, schema: T.StructType, what: str, optional: Container[str] = ()) -> DataFrame:
    """Select the declared columns with their declared types, in order.

    Raises ``MissingColumnError`` when a declared column is absent; one in
    ``optional`` is NULL instead. Names match in any case of letters, extra input
    columns are dropped. Casts to the type a column already has are removed by
    the optimizer, so a conforming input costs nothing extra.
    """
    if missing := missing_columns(df.columns, schema, optional):
        raise MissingColumnError(f"{what}: missing column(s) {', '.join(missing)}")
    absent = missing_columns(df.columns, schema)
    return df.select(*[(F.lit(None) if f.name in absent else F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed trip rows (raw columns plus ``source_month`` and ``ingested_at``)."""
    return conform(spark.read.parquet(path), TRIP_RECORD_SCHEMA, "trip_records")


def read_trip_updates(spark: SparkSession, path: str) -> DataFrame:
    """The late restatement feed."""
    return conform(spark.read.parquet(path), TRIP_UPDATE_SCHEMA, "trip_updates")


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup as Parquet."""
    return conform(spark.read.parquet(path), ZONE_LOOKUP_SCHEMA, "zone_lookup")


def read_zone_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """The zone lookup as a CSV file with a header.

    With ``infer_types`` False every column is a string, as the raw lookup is
    delivered; with True the CSV reader samples the file to type it. Staging
    casts the id either way. Text is kept as it is: blanks, commas, doubled quotes
    and line breaks within quotes. An empty field is NULL, a quoted one empty text.
    """
    return (spark.read.option("header", True)
            .option("inferSchema", infer_types)
            .option("escape", '"').option("multiLine", True)
            .option("nullValue", "\0")  # else quoted empty text would be NULL too
            .csv(path))


def read_monthly_trip_files(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Union monthly trip files, tagging each row with its file's month.

    ``files`` maps ``yyyy-MM`` to a Parquet path. The tag is the month of the
    file, not of the pickup; files are aligned by column name after their
    declared types are enforced.
    """
    raw_schema = T.StructType([f for f in TRIP_RECORD_SCHEMA.fields
                               if f.name not in ("source_month", "ingested_at")])
    parts = [conform(spark.read.parquet(path), raw_schema, f"trip file {month}")
             .withColumn("source_month", F.lit(month))
             for month, path in sorted(files.items())]
    if not parts:
        raise ValueError("no monthly trip files given")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def file_schemas(spark: SparkSession, paths: list[str], at_once: int = 16) -> dict[str, T.StructType]:
    """The schema of each Parquet file. Tasks read the footers, those of ``at_once`` files at a time."""
    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(paths, pool.map(lambda path: spark.read.parquet(path).schema, paths)))


class RejectedFile(NamedTuple):
    """A trip file that was left out whole, and the columns it lacks."""

    path: str
    month: str
    missing: list[str]


def read_landed_trip_folder(spark: SparkSession, folder: str,
                            month_pattern: str = r".*(?<![0-9A-Za-z])(\d{4}-\d{2})(?![0-9A-Za-z-])",
                            landing_time: bool = False, optional: Container[str] = (),
                            rejected: list[RejectedFile] | None = None) -> DataFrame:
    """A folder of monthly trip files, the month taken from each file's path.

    Files may differ: columns match by name in any case of letters and any position,
    extra ones are ignored, and values are cast to the declared types. Files of one
    schema share a scan, so thousands of files need few.

    The month is the last ``yyyy-MM`` in the path that is not part of a longer
    token, so one in a folder or in a file name both work; a file without a month
    is an error. So is one that lacks a declared column not in ``optional``, unless
    ``rejected`` is a list: then the file is left out and added to it. With
    ``landing_time``, ``ingested_at`` is when the row's file was written.
    """
    raw_schema = T.StructType([f for f in TRIP_RECORD_SCHEMA.fields
                               if f.name not in ("source_month", "ingested_at")])
    # With a declared schema, listing the files opens none of them.
    paths = spark.read.schema(raw_schema).option("recursiveFileLookup", True).parquet(folder).inputFiles()
    alike: dict[str, list[str]] = {}
    schemas = file_schemas(spark, sorted(paths))
    for path, schema in schemas.items():
        month = re.match(month_pattern, path)
        if not month:
            raise ValueError(f"{path}: no month in the path")
        if missing := missing_columns(schema.names, raw_schema, optional):
            if rejected is None:
                raise MissingColumnError(f"{path}: missing column(s) {', '.join(missing)}")
            _log.warning("%s (%s) is left out: missing column(s) %s", path, month[1], ", ".join(missing))
            rejected.append(RejectedFile(path, month[1], missing))
        else:
            alike.setdefault(schema.json(), []).append(path)
    kept = T.StructType(raw_schema.fields + [T.StructField("_file", T.StringType()), T.StructField("_written", T.TimestampType())])
    parts = [conform(spark.read.schema(schemas[same[0]]).parquet(*same).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_written")),
        kept, "trip folder", optional) for same in alike.values()]
    trips = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], kept)
    trips = trips.withColumn("source_month", F.regexp_extract("_file", month_pattern, 1))
    if landing_time:
        trips = trips.withColumn("ingested_at", F.col("_written"))
    return trips.drop("_file", "_written")


class TripTables:
    """The landed inputs: trips, zones and restatements.

    Each is a Parquet table in ``folder`` unless it is given in another form:
    ``trip_files`` is a folder of monthly trip files, whose rows count as
    ingested when their file was written, and ``zone_csv`` a CSV zone lookup.
    """

    def __init__(self, spark: SparkSession, folder: str, trip_files: str | None = None,
                 zone_csv: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.trip_files = trip_files
        self.zone_csv = zone_csv

    @classmethod
    def of(cls, spark: SparkSession, tables: str | TripTables) -> TripTables:
        """``tables`` itself, or the tables of the folder it names."""
        return tables if isinstance(tables, cls) else cls(spark, tables)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def trips(self) -> DataFrame:
        if self.trip_files:
            return conform(read_landed_trip_folder(self.spark, self.trip_files, landing_time=True),
                           TRIP_RECORD_SCHEMA, "trip files")
        return read_trip_records(self.spark, self.path("trip_records"))

    @property
    def zones(self) -> DataFrame:
        if self.zone_csv:
            return conform(read_zone_csv(self.spark, self.zone_csv), ZONE_LOOKUP_SCHEMA, "zone CSV")
        return read_zone_lookup(self.spark, self.path("zone_lookup"))

    @property
    def updates(self) -> DataFrame:
        return read_trip_updates(self.spark, self.path("trip_updates"))
