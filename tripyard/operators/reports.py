"""Reports over the trip fact (or the narrow silver trips).

Every report is one partial/final aggregation on its grouping keys; lookups of
zone names use the zone dimension deduplicated by id, which Spark broadcasts
when its size check allows, so the hot pickup zone never forms a skewed join
partition.
Shares of a total are computed as one aggregation followed by a window over
its (small) result instead of a second pass over the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import (
    guarded_ratio,
    month_label,
    round_half_away,
    share_pct,
    sunday_day_of_week,
)
from tripyard.operators.star import zone_names

PAYMENT_LABELS = {1: "card", 2: "cash"}


def _borough_lookup(fact: DataFrame, dim: DataFrame, zone_col: str = "pu_zone_id",
                    name: str = "pickup_borough") -> DataFrame:
    zones = zone_names(dim).select(F.col("zone_id").alias("_z"), F.col("borough").alias(name))
    return fact.join(zones, F.col(zone_col) == F.col("_z"), "left").drop("_z")


def daily_metrics(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, revenue (2 dp) and mean per-trip fare per mile (4 dp).

    Zero-distance trips count in the first two columns only; the mean is NULL
    for a date without a trip of positive distance.
    """
    return (trips.groupBy("pickup_date")
                 .agg(F.count(F.lit(1)).alias("trip_count"),
                      round_half_away(F.sum("total_amount"), 2).alias("revenue"),
                      round_half_away(F.avg(guarded_ratio("fare_amount", "trip_distance")), 4)
                      .alias("avg_fare_per_mile"))
                 .orderBy("pickup_date"))


def net_revenue(fact: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per pickup date: revenue before and after the trips that refunds cancel, and refunds that cancel none.

    ``refunds`` are staged trip rows with negative fares, not cleaned. A refund cancels
    the trip that is equal to it in vendor, times and zones, with both amounts exactly
    opposite. One delivered twice counts once, and one without a pickup time has a NULL
    date. Trips and refunds meet by one aggregation on the trip's key, without a join.
    """
    key = ["vendor_id", "pickup_ts", "dropoff_ts", "pu_zone_id", "do_zone_id", "fare_amount", "total_amount"]
    cancelling = (refunds.withColumnsRenamed({"pu_location_id": "pu_zone_id", "do_location_id": "do_zone_id"})
                         .withColumns({"fare_amount": -F.col("fare_amount"), "total_amount": -F.col("total_amount")}))
    known = (fact.select(*key, F.lit(True).alias("is_trip"), F.lit(False).alias("is_refund"))
                 .unionByName(cancelling.select(*key, F.lit(False).alias("is_trip"), F.lit(True).alias("is_refund")))
                 .groupBy(*key).agg(F.max("is_trip").alias("is_trip"), F.max("is_refund").alias("is_refund")))
    trip, refund = F.col("is_trip"), F.col("is_refund")
    revenue = lambda of: round_half_away(F.coalesce(F.sum(F.when(of, F.col("total_amount"))), F.lit(0.0)), 2)
    return (known.groupBy(F.to_date("pickup_ts").alias("pickup_date"))
                 .agg(F.count_if(trip).alias("trip_count"), revenue(trip).alias("gross_revenue"),
                      F.count_if(trip & refund).alias("cancelled_trips"), revenue(trip & ~refund).alias("net_revenue"),
                      F.count_if(refund & ~trip).alias("unmatched_refunds"))
                 .orderBy("pickup_date"))


def borough_daily_metrics(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily metrics per pickup borough; an unknown pickup zone gives a NULL borough."""
    return (_borough_lookup(fact, dim)
            .groupBy("pickup_date", "pickup_borough")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 round_half_away(F.sum("total_amount"), 2).alias("revenue"),
                 round_half_away(F.avg(guarded_ratio("fare_amount", "trip_distance")), 4)
                 .alias("avg_fare_per_mile"))
            .orderBy("pickup_date", F.asc_nulls_last("pickup_borough")))


def _payment_share(trips: DataFrame, group: list[str], total_name: str) -> DataFrame:
    """Card/cash counts with the group's count of all trips of any payment type."""
    counts = (trips.withColumn("pickup_month", month_label("pickup_date"))
                   .groupBy(*group, "payment_type").agg(F.count(F.lit(1)).alias("trip_count")))
    per_group = Window.partitionBy(*group)
    label = F.when(F.col("payment_type") == 1, "card").otherwise("cash")
    return (counts.withColumn(total_name, F.sum("trip_count").over(per_group))
                  .where(F.col("payment_type").isin(*PAYMENT_LABELS))
                  .select(*group, "payment_type", label.alias("payment_label"), "trip_count",
                          total_name, share_pct("trip_count", total_name).alias("share_pct"))
                  .orderBy(*[F.asc_nulls_last(c) for c in group], "payment_type"))


def payment_share(trips: DataFrame) -> DataFrame:
    """Card (type 1) and cash (type 2) share of each month's trips.

    The denominator counts every trip of the month, other and NULL types
    included, so the two shares can sum to less than 100.
    """
    return _payment_share(trips, ["pickup_month"], "month_trip_count")


def payment_share_by_borough(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Card and cash share of each month's trips per pickup borough."""
    return _payment_share(_borough_lookup(fact, dim), ["pickup_month", "pickup_borough"],
                          "group_trip_count")


def tip_rate(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean of per-trip 100 * tip / fare (fare > 0) per pickup borough and hour.

    Trips of every payment type count; no outlier cap.
    """
    return (_borough_lookup(fact, dim)
            .groupBy("pickup_borough", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 round_half_away(F.avg(F.lit(100.0) * guarded_ratio("tip_amount", "fare_amount")), 2)
                 .alias("tip_rate_pct"))
            .select("pickup_borough", F.col("pickup_hour").cast("long"), "trip_count",
                    "tip_rate_pct")
            .orderBy(F.asc_nulls_last("pickup_borough"), "pickup_hour"))


def _route_sums(fact: DataFrame) -> DataFrame:
    return (fact.withColumn("pickup_month", month_label("pickup_date"))
                .groupBy("pickup_month", "pu_zone_id", "do_zone_id")
                .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("_revenue")))


def route_totals(fact: DataFrame) -> DataFrame:
    """Trips and revenue per directed (pickup zone, dropoff zone) per month."""
    return (_route_sums(fact)
            .select("pickup_month", "pu_zone_id", "do_zone_id", "trip_count",
                    round_half_away("_revenue", 2).alias("revenue"))
            .orderBy("pickup_month", "pu_zone_id", "do_zone_id"))


def route_totals_named(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Route totals with pickup and dropoff borough and zone names attached."""
    names = zone_names(dim)
    pu = names.select(F.col("zone_id").alias("_pu"), F.col("borough").alias("pu_borough"),
                      F.col("zone").alias("pu_zone"))
    do = names.select(F.col("zone_id").alias("_do"), F.col("borough").alias("do_borough"),
                      F.col("zone").alias("do_zone"))
    return (route_totals(fact)
            .join(pu, F.col("pu_zone_id") == F.col("_pu"), "left")
            .join(do, F.col("do_zone_id") == F.col("_do"), "left")
            .select("pickup_month", "pu_zone_id", "do_zone_id", "pu_borough", "pu_zone",
                    "do_borough", "do_zone", "trip_count", "revenue")
            .orderBy("pickup_month", "pu_zone_id", "do_zone_id"))


def rank_top_k(df: DataFrame, partition: list[str], order: list, k: int,
               name: str = "rank_in_month") -> DataFrame:
    """Gap-free ranks 1..k within each partition; the filter plans as a group limit."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w).cast("long"))
              .where(F.col(name) <= k))


def top_routes(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` directed routes per month by trips, then exact revenue, both descending.

    Full ties are broken by zone ids, lowest first. Revenue is output at 2 dp.
    """
    ranked = rank_top_k(_route_sums(fact), ["pickup_month"],
                        [F.desc("trip_count"), F.desc("_revenue"), "pu_zone_id", "do_zone_id"], k)
    return (ranked.select("pickup_month", "pu_zone_id", "do_zone_id", "trip_count",
                          round_half_away("_revenue", 2).alias("revenue"), "rank_in_month")
                  .orderBy("pickup_month", "rank_in_month"))


def top_pickup_zones(fact: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones per month by trips, then revenue, with their names."""
    sums = (fact.withColumn("pickup_month", month_label("pickup_date"))
                .groupBy("pickup_month", "pu_zone_id")
                .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("_revenue")))
    ranked = rank_top_k(sums, ["pickup_month"],
                        [F.desc("trip_count"), F.desc("_revenue"), "pu_zone_id"], k)
    names = zone_names(dim).select(F.col("zone_id").alias("_z"), "borough", "zone")
    return (ranked.join(names, F.col("pu_zone_id") == F.col("_z"), "left")
                  .select("pickup_month", "pu_zone_id", "borough", "zone", "trip_count",
                          round_half_away("_revenue", 2).alias("revenue"), "rank_in_month")
                  .orderBy("pickup_month", "rank_in_month"))


def hourly_zone_demand(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date, hour and pickup zone (only hours with trips)."""
    return (fact.groupBy("pickup_date", "pickup_hour", "pu_zone_id")
                .agg(F.count(F.lit(1)).alias("trip_count"),
                     round_half_away(F.sum("total_amount"), 2).alias("revenue"))
                .select("pickup_date", F.col("pickup_hour").cast("long"), "pu_zone_id",
                        "trip_count", "revenue")
                .orderBy("pickup_date", "pickup_hour", "pu_zone_id"))


def weekday_hour_profile(fact: DataFrame, dates_named: DataFrame) -> DataFrame:
    """Average trips per day for each weekday (Sunday = 0) and pickup hour.

    ``days`` counts the fact's distinct pickup dates of that weekday (any
    hour), taken from the named date dimension.
    """
    counts = (fact.groupBy(sunday_day_of_week("pickup_date").alias("day_of_week_num"),
                           F.col("pickup_hour").cast("long").alias("pickup_hour"))
                  .agg(F.count(F.lit(1)).alias("trip_count")))
    days = (dates_named.groupBy("day_of_week_num")
                       .agg(F.count(F.lit(1)).alias("days"), F.first("day_name").alias("day_name")))
    # At most seven rows, one per weekday.
    return (counts.join(F.broadcast(days), "day_of_week_num", "inner")
                  .select("day_of_week_num", "day_name", "pickup_hour", "trip_count", "days",
                          round_half_away(F.col("trip_count") / F.col("days"), 2)
                          .alias("avg_trips_per_day"))
                  .orderBy("day_of_week_num", "pickup_hour"))


def zone_activity(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per zone: pickups, dropoffs and first/last pickup date of trips touching it.

    Every zone id of the dimension appears once; zones without trips get zero
    counts and NULL dates. Both trip ends are aggregated in one shuffle.
    """
    ends = (fact.select(F.col("pu_zone_id").alias("zone_id"), "pickup_date",
                        F.lit(1).alias("p"), F.lit(0).alias("d"))
                .unionByName(fact.select(F.col("do_zone_id").alias("zone_id"), "pickup_date",
                                         F.lit(0).alias("p"), F.lit(1).alias("d"))))
    stats = (ends.groupBy("zone_id")
                 .agg(F.sum("p").cast("long").alias("pickups"),
                      F.sum("d").cast("long").alias("dropoffs"),
                      F.min("pickup_date").alias("first_date"),
                      F.max("pickup_date").alias("last_date")))
    zones = zone_names(dim).select("zone_id", "borough", "zone")
    return (zones.join(stats, "zone_id", "left")
                 .select("zone_id", "borough", "zone",
                         F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"),
                         F.coalesce("dropoffs", F.lit(0)).cast("long").alias("dropoffs"),
                         "first_date", "last_date")
                 .orderBy("zone_id"))


def zone_pair_symmetry(fact: DataFrame) -> DataFrame:
    """Per month and unordered zone pair: trips each way and the directional imbalance.

    ``zone_a`` < ``zone_b``; ``imbalance`` = (a_to_b - b_to_a) / (a_to_b + b_to_a), from -1
    (all trips towards ``zone_a``) to 1. Trips within one zone are left out. One aggregation.
    """
    a = F.least("pu_zone_id", "do_zone_id")
    b = F.greatest("pu_zone_id", "do_zone_id")
    return (fact.where(F.col("pu_zone_id") != F.col("do_zone_id"))
                .groupBy(month_label("pickup_date").alias("pickup_month"),
                         a.alias("zone_a"), b.alias("zone_b"))
                .agg(F.count_if(F.col("pu_zone_id") == a).alias("a_to_b"),
                     F.count_if(F.col("pu_zone_id") == b).alias("b_to_a"))
                .withColumn("imbalance", round_half_away(
                    (F.col("a_to_b") - F.col("b_to_a")) / (F.col("a_to_b") + F.col("b_to_a")), 4))
                .orderBy("pickup_month", "zone_a", "zone_b"))
