"""Forecast of the trips that recent days will have once their late ones have landed.

Trips of a monthly file keep landing for weeks. How much a file grows on each day after
its month is learned from all files that were watched for so long, so that young files
count as far as they go. A file's known trips times the growth still ahead of it are its
final ones.
"""

from __future__ import annotations

import datetime as _dt
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DAY = 86_400_000_000


def growth_ahead(landed: DataFrame, as_of: _dt.datetime) -> dict[str, float]:
    """Per file month, the factor by which its rows known at ``as_of`` will still grow.

    ``landed`` are landed trip rows; those that land after ``as_of`` are ignored. Only
    their counts per file and day of landing reach the driver, which the calendar bounds.
    """
    month_end = F.unix_date(F.add_months(F.to_date(F.concat("source_month", F.lit("-01"))), 1)) * F.lit(_DAY)
    counts = (landed.where(F.col("ingested_at") <= F.lit(as_of))
                    .groupBy("source_month", F.ceil((F.unix_micros("ingested_at") - month_end) / _DAY).alias("day"),
                             F.floor((F.unix_micros(F.lit(as_of)) - month_end) / _DAY).alias("watched"))
                    .agg(F.count(F.lit(1)).alias("n")).collect())
    growth = {}
    for day in {r.day for r in counts}:
        watched = [r for r in counts if r.watched >= day]
        until, before = (sum(r.n for r in watched if r.day <= last) for last in (day, day - 1))
        growth[day] = until / before if before else 1.0
    return {r.source_month: prod((g for day, g in growth.items() if day > r.watched), start=1.0) for r in counts}


def expected_trips(known: DataFrame, growth: dict[str, float]) -> DataFrame:
    """Known and expected final trips per pickup date of the fact ``known``."""
    factors = known.sparkSession.createDataFrame(list(growth.items()), "source_month string, growth double")
    return (known.groupBy("pickup_date", "source_month").agg(F.count(F.lit(1)).alias("n"))
                 .join(factors, "source_month", "left")
                 .groupBy("pickup_date").agg(F.sum("n").alias("known_trips"),
                                             F.sum(F.col("n") * F.coalesce("growth", F.lit(1.0))).alias("estimated_trips")))
