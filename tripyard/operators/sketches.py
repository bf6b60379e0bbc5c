"""Cheap estimates at scale: distinct routes, fare quantiles, heavy-hitter routes, sampling.

All estimates are built-in mergeable aggregates (HyperLogLog++ and Greenwald-
Khanna quantile summaries), so each task keeps a fixed-size sketch and only
sketches cross the shuffle. Sampling hashes each row's key, so the same seed
keeps the same rows whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import month_label


def approx_distinct_routes(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog estimate of distinct directed routes, and exact trips.

    ``rsd`` is the relative standard deviation of the estimate (1% keeps
    every month well inside a 5% error bound).
    """
    route = F.struct("pu_zone_id", "do_zone_id")
    return (fact.groupBy(month_label("pickup_date").alias("pickup_month"))
                .agg(F.approx_count_distinct(route, rsd).cast("double").alias("est_distinct_routes"),
                     F.count(F.lit(1)).alias("trip_count"))
                .orderBy("pickup_month"))


def fare_quantiles_daily(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pickup date: trips and approximate 50th, 90th and 99th percentile fares.

    Rank error is at most ``1 / accuracy`` of the date's trips.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (fact.groupBy("pickup_date")
                .agg(F.count(F.lit(1)).alias("trip_count"), q.alias("_q"))
                .select("pickup_date", "trip_count",
                        F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"),
                        F.col("_q")[2].alias("fare_p99"))
                .orderBy("pickup_date"))


def heavy_hitter_routes(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``min_share`` of their month's trips.

    Counts are exact: one aggregation per (month, route) with map-side
    combine, so memory per task is bounded by the routes it sees, and the
    month totals come from a window over that (route-sized) result.
    """
    month = month_label("pickup_date").alias("pickup_month")
    routes = fact.groupBy(month, "pu_zone_id", "do_zone_id").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("pickup_month"))
    return (routes.withColumn("_month_n", total)
                  .where(F.col("n") >= F.lit(min_share) * F.col("_month_n"))
                  .select("pickup_month", "pu_zone_id", "do_zone_id",
                          F.col("n").cast("double").alias("est_trip_count"),
                          (F.lit(100.0) * F.col("n") / F.col("_month_n")).alias("est_share_pct"))
                  .orderBy("pickup_month", F.desc("est_trip_count"), "pu_zone_id", "do_zone_id"))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of ``key`` and ``seed``.

    Reproducible across runs and partitionings, unlike ``DataFrame.sample``.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)).cast("double") / float(1 << 30)
    return df.where(bucket < F.lit(fraction))


def sampled_daily_metrics(fact: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Daily trips and revenue estimated from a reproducible sample of the fact."""
    sample = hash_sample(fact, "trip_sk", fraction, seed)
    return (sample.groupBy("pickup_date")
                  .agg(F.count(F.lit(1)).alias("sampled_trips"),
                       F.sum("total_amount").alias("_rev"))
                  .select("pickup_date", "sampled_trips",
                          (F.col("sampled_trips") / F.lit(fraction)).alias("est_trip_count"),
                          (F.col("_rev") / F.lit(fraction)).alias("est_revenue"))
                  .orderBy("pickup_date"))
