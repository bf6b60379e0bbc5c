"""How many trips are under way at once.

Starts and ends are summed per second before anything is ordered, so what is
ordered is bounded by the calendar, however many trips there are: running totals go
over hours first, then over the seconds within each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trips_in_progress(trips: DataFrame, start: str = "pickup_ts", end: str = "dropoff_ts") -> DataFrame:
    """Per clock hour: trips under way at any time in it, the most at one instant, and the first such instant.

    A trip is under way from ``start`` until just before ``end``. Hours without a trip
    under way have no row. ``peak_at`` is ``hour_start`` if the peak carries over from
    the hour before.
    """
    event = lambda at, begins: F.struct(F.col(at).alias("at"), F.lit(begins).alias("starts"), F.lit(1 - begins).alias("ends"))
    one_hour = F.make_dt_interval(hours=F.lit(1))
    hour = F.expr("at - make_dt_interval(0, 0, minute(at), extract(SECOND FROM at))")
    events = (trips.where(F.col(end) > F.col(start)).select(F.inline(F.array(event(start, 1), event(end, 0))))
              .groupBy("at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")).withColumn("hour_start", hour))
    net = F.col("starts") - F.col("ends")
    on_the_hour = F.when(F.col("at") == F.col("hour_start"), F.col("ends")).otherwise(0)
    in_order = Window.orderBy("hour_start")
    hours = (events.groupBy("hour_start").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"), F.sum(on_the_hour).alias("over"))
             .withColumn("before", F.coalesce(F.sum(net).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("next", F.coalesce(F.lead("hour_start").over(in_order), F.col("hour_start") + one_hour)))
    # Hours in which nothing starts or ends go on with the trips of the hour before.
    filled = hours.select("*", F.explode(F.sequence("hour_start", F.col("next") - one_hour, one_hour)).alias("hour"))
    own = F.col("hour") == F.col("hour_start")
    filled = filled.select(F.col("hour").alias("hour_start"), F.when(own, F.col("before")).otherwise(F.col("before") + net).alias("before"),
                           F.when(own, F.col("starts") - F.col("over")).otherwise(0).alias("change"))
    filled = filled.withColumn("trips_under_way", F.col("before") + F.col("change")).where("trips_under_way > 0")
    so_far = Window.partitionBy("hour_start").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    levels = (events.select("hour_start", "at", net.alias("net")).unionByName(filled.select("hour_start", F.col("hour_start").alias("at"), F.lit(0).alias("net")))
              .select("hour_start", "at", F.sum("net").over(so_far).alias("level")))
    peaks = levels.groupBy("hour_start").agg(F.min(F.struct((-F.col("level")).alias("fewer"), "at")).alias("peak"))
    return filled.join(peaks, "hour_start").select(
        "hour_start", "trips_under_way", (F.col("before") - F.col("peak.fewer")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))
